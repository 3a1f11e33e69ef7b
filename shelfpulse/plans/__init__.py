"""Predefined queries. Each takes a Spark session and the source tables, as a directory path or ``Tables``.

Queries that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Most queries have a ``.sql`` file in the same package with an independent reference
implementation used by the tests.
"""
