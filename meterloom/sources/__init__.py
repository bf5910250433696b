"""Readers for the landed tables and the files and documents they contain."""
