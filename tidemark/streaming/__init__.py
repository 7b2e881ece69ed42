"""Running the library's jobs as Structured Streaming queries that stop when their input is exhausted."""
