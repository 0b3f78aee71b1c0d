"""Column expressions for parsing numbers and codes from strings, and for election domain rules."""
