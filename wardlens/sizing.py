"""Size-based heuristics for broadcast joins and task counts.

Spark derives the size of a stored table from its files, but greatly overestimates the size of a
join result. Stage join results before estimating their size.
"""

import math

from pyspark.sql import DataFrame, SparkSession

# Minimum parallelism even for small inputs, since opening each file has an overhead.
_MIN_TASKS = 8

# Up to this many partitions, Spark's bypass-merge shuffle skips the sort and so does not spill.
_UNSORTED_SHUFFLE_TASKS = 200

ROWS_PER_TASK = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without reading any data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def tasks_for(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count targeting ``bytes_per_task``, capped at the shuffle partition count."""
    required_tasks = math.ceil(estimated_bytes(df) / bytes_per_task)
    return min(max(required_tasks, _MIN_TASKS), shuffle_partitions(df.sparkSession))


def tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to sort or hash ``row_count`` rows in memory.

    The result is capped at 200 or the shuffle partition count, whichever is larger.
    """
    session_partitions = shuffle_partitions(spark)
    required_tasks = max(
        math.ceil(row_count / ROWS_PER_TASK), min(_MIN_TASKS, session_partitions)
    )
    return min(required_tasks, max(session_partitions, _UNSORTED_SHUFFLE_TASKS))
