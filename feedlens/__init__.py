"""feedlens: product analytics and online-experiment jobs over feed and messenger event logs.

The library is a set of DataFrame -> DataFrame functions built on Spark SQL:

* ``sources``    declared schemas, log readers, table sinks and the shared work folder
* ``functions``  column expressions (UTC days, 15-minute buckets, labels, hashes, p-values)
* ``operators``  reports, daily ETL, monitoring, experiment statistics, resampling, dashboards
* ``plans``      scheduled jobs that chain operators and write their outputs
* ``streaming``  Structured Streaming versions of the alerting and daily tables
"""

__version__ = "0.1.0"
