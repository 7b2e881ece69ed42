"""tidemark: keyed event analytics on Spark.

A library of DataFrame -> DataFrame operators for keyed event logs, for stored
tables and live streams alike: rolling aggregates, time, session and count
windows, watermarks and late data, stateful alerts and timers, sequence
patterns, stream reconciliation, traffic and marketing metrics, SQL, user
functions, and file, message-topic and table connectors.

Every operator takes its key, time and order columns as arguments, so it can be
applied with ``df.transform``.  Order-dependent operators never rely on the
physical order of a DataFrame: they take an explicit arrival-order column
(``seq``) or an event-time column.
"""

__version__ = "0.1.0"
