"""PySpark jobs for customer churn, call transcription and model-endpoint policy.

The package is layered, and each layer depends only on those listed above it:

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: input tables, directory trees, persisted tables and the catalog.
* ``plans``: batch jobs that read a directory of tables, apply operators and write results.
* ``streaming``: streaming jobs that update tables incrementally.
"""

__version__ = "0.1.0"
