"""Structured Streaming jobs that incrementally update warehouse tables as data lands.

The jobs accept arbitrarily late data, so they use no watermarks. State that grows with the number
of meters or messages is kept in Spark's state store. State that grows with the number of readings
is kept in tables, and each micro-batch reads only the days or months it affects.
"""
