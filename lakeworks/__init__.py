"""lakeworks: Spark jobs for taxi marts, streaming marts, log analytics, data
quality, retail metrics, item-to-item recommendations and Spark ML pipelines.

Every job is a plain ``DataFrame -> DataFrame`` composition on Spark's public
API.  Sub-packages:

* ``sources``   - typed scans, text/XML readers and table sinks
* ``functions`` - column expressions (text cleaning, parsing, calendars)
* ``operators`` - reusable relational, statistical and ML operators
* ``streaming`` - Structured Streaming sources, marts and sinks
* ``plans``     - the end-to-end jobs, each runnable as ``job(spark, data_dir)``
"""

__version__ = "0.1.0"
