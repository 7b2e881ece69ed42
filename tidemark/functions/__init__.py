"""Column functions: tokenising, parsing and user-defined functions."""
