"""Job entry points. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Some accept additional keyword arguments:

``out_dir``
    Directory for the job's tables, topics and checkpoints. Rerunning with the same directory
    resumes the job. Defaults to a new directory under ``spark.checkpoint.dir``.
``now``
    Reference time for lookback windows and expiry. It is never read from the system clock, but in
    continuously running alert and timeout jobs it advances with elapsed time.
``pace``
    Streaming trigger configuration. By default the job processes all available input and returns.
"""

from datetime import UTC, datetime

# Default for ``now``: the snapshot time of the platform's exported tables.
EXPORT_TIME = datetime(2025, 5, 31, 20, 0, tzinfo=UTC)
