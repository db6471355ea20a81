"""opsframe: Spark jobs for moving and analysing operational data.

The package turns the daily data work of a small operations team into
DataFrame and Structured Streaming jobs:

* exporting database tables and REST extracts to CSV and Parquet,
* maintaining a keyed customer table from a log of write requests,
* building and sending image-and-prompt requests to a vision model,
* turning job logs into tables for outcome, timing, archiving and retention.

Every operator is a ``DataFrame -> DataFrame`` function, so Catalyst plans
and optimises the work; Python runs on executors only where a remote call
or a strictly sequential scan needs it.
"""

__all__ = ["session"]
