"""cadenza: Spark-native item-item rating prediction and incremental clustering.

The package is organised by role:

* ``sources``   - readers and writers (Parquet tables, CSV text, report lines).
* ``functions`` - column expressions shared by many jobs (hashes, validity
  rules, vector arithmetic).
* ``operators`` - DataFrame -> DataFrame building blocks (ratings cleaning,
  similarities, predictions, clustering steps, cluster quality).
* ``plans``     - whole jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the loading and
  incremental jobs.
"""

__version__ = "0.1.0"
