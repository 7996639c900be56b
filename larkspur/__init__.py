"""larkspur: clickstream and event-log analytics on Spark DataFrames.

The library turns web-shop event tables (behaviour events, web server logs,
ad clicks, logins, orders, app marketing events and raw feed lines) into
trending items and pages, page views, unique visitors, channel and regional
statistics, click-fraud filtering, repeated login failures and unpaid
orders.  Every job is a chain of DataFrame operations that Catalyst plans;
the same operators serve batch tables and Structured Streaming.

Layout:

* ``sources``   -- table readers, line ingestion, Kafka and table sinks
* ``functions`` -- Column expressions (event time, UTC day, offsets, ...)
* ``operators`` -- reusable DataFrame -> DataFrame operators
* ``plans``     -- the end-to-end batch jobs, one function per job
* ``streaming`` -- the continuous versions of the jobs
"""

__version__ = "0.1.0"
