"""Table-building jobs, descriptive queries, quality checks and report entry points.

Functions named after a table take DataFrames and return a DataFrame.  Functions
ending in ``_job`` take ``(spark, root)``, where ``root`` is a folder holding
the extracts as ``<table>.parquet``, and run the whole job from the raw files.
Constants ending in ``_SQL`` state the same result in plain SQL over the raw
tables; the test suite compares each job with its SQL.
"""
