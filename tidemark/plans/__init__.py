"""Query plans: each ``name(spark, base_dir)`` reads the event logs under
``base_dir`` and returns the query's DataFrame.  Reference SQL, where a query's
result can be stated in SQL, sits beside its plan as a ``*_SQL`` constant over
views named like the tables."""
