"""Writers: files, message topics, upsert tables, key-value and document stores, JDBC and user sinks."""
