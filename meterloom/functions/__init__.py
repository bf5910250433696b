"""Column expressions using only built-in functions. Invalid input yields null, never an error."""
