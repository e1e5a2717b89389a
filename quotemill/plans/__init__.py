"""Jobs and queries, each a function of ``(spark, root)`` over the tables in ``root``."""
