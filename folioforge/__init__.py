"""folioforge: portfolio, token-feed and workforce analytics on Apache Spark.

The package is organised by role:

* ``sources``   - reading and writing tables, delimited export files and feed pages
* ``functions`` - column expressions (key cleaning, deterministic ids and draws)
* ``operators`` - reusable DataFrame operators (key checks, NOT IN, sampling, graphs)
* ``plans``     - the analytical and posting jobs built from those pieces
* ``streaming`` - Structured Streaming versions of the incremental jobs

Every job is a plain function from DataFrames to DataFrames; the ``run_*``
functions in ``plans`` and ``streaming`` bind those to the Parquet tables of a
data folder so they can be scheduled as batch jobs.
"""

__version__ = "0.1.0"
