"""callscope: call-quality metric analytics on Apache Spark.

The package reshapes and profiles tables, rolls voice-call quality metrics up
into event-time windows (in batch or as a watermarked, checkpointed stream),
and turns Spark event logs and run telemetry into health reports.  Every
operator is a function from DataFrame to DataFrame built from Spark's own
DataFrame, SQL and Structured Streaming operations.

Layout:

* ``functions``  column expressions (epoch conversion, UTC calendar helpers,
  rate rounding, percentile labels)
* ``operators``  DataFrame-to-DataFrame building blocks (reshape, profile,
  rollup, quantiles, telemetry)
* ``sources``    readers: table loader, fixed metric schema, file stream
  source, Spark event-log parser
* ``streaming``  the streaming rollup: watermark, sinks, triggers, resume
* ``plans``      named jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
