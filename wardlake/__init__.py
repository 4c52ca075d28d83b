"""wardlake: a Spark-native clinical observation pipeline.

Raw ward-monitoring CSV exports are normalised into landed NDJSON events
(bronze), refined into typed and flagged rows (silver), aggregated into daily
metrics (gold) and a dashboard, and turned into hourly features for a
random-forest model of next-12-hour deterioration volume.

Sub-packages:

* ``functions`` - column expressions (parsing, casting, clinical rules).
* ``operators`` - ``DataFrame -> DataFrame`` steps of the pipeline.
* ``sources`` - scans and sinks (NDJSON, Parquet, CSV, catalog tables).
* ``plans`` - whole jobs that read tables from a folder and write layers.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
