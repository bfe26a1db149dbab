"""tachyard: fleet telemetry analytics on Spark.

The package turns raw vehicle speed readings into typed tables, averages each
vehicle's speed over sliding event-time windows, publishes the windows above a
speed limit as JSON alerts, and maintains the fleet dashboard's views (latest
speed per vehicle, the share of the fleet speeding, recent speed series and a
filterable alert history).  Every job is a DataFrame transformation, so the
same logic runs over stored tables and over Structured Streaming sources.

Layout:

* ``functions``  column expressions: line validation, rounding, time text, labels.
* ``sources``    table readers, stream sources and sinks.
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``plans``      batch jobs over a folder of tables, one function per job.
* ``streaming``  streaming jobs (detection, alert consumers, live views).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
