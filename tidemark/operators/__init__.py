"""DataFrame -> DataFrame operators.  Each takes its key, time and order columns as arguments."""
