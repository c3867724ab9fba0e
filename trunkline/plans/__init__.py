"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame; all other parameters are optional
keyword arguments. Jobs that write tables save them under ``output``, or by default in a new directory under
``spark.checkpoint.dir``.

The ``sql`` directory contains DuckDB reference queries, each defining the result of the job it is named after.
"""

from datetime import datetime

# Default run timestamp. Jobs never read the system clock, so runs are reproducible.
AS_OF = datetime(2024, 11, 1)
