"""Named queries and jobs over the stored tables.

Each query is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and composes operators; nothing is
collected to the driver.  Jobs write their outputs and return where.
"""
