"""Jobs by domain. Each is a function ``job(spark, data_dir, **settings)`` returning a DataFrame.

Within a domain, ``jobs`` modify tables or write requests and files, ``reports`` are read-only, and
``steps`` expose the output of individual rules. The ``sql`` directory contains a DuckDB reference
query for each job, and the tests validate the job's output against it.
"""
