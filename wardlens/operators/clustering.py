"""Co-locate related rows using a compression-friendly shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sizing import tasks_for_rows

MAX_NUMBERED_LABELS = 255


def cluster(rows: DataFrame, by: Sequence[str], label: str | None = None) -> DataFrame:
    """Range-partition on ``by``, so grouping by any superset of those columns needs no shuffle.

    ``label`` names a string column, such as a metric name, that is dictionary-encoded for the
    shuffle if it has low cardinality. The input is counted and sampled first, so it should be
    cheap to read.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(label).count().take(MAX_NUMBERED_LABELS + 1) if label else []
    names = sorted(name for name, _ in counts if name is not None)
    if not names or len(counts) > MAX_NUMBERED_LABELS:
        return rows.repartitionByRange(tasks_for_rows(spark, rows.count()), *by)

    num_partitions = tasks_for_rows(spark, sum(count for _, count in counts))
    labels = F.lit(names)
    # Keep the varying columns adjacent so the others compress as one repeated byte sequence.
    measures = [name for name, dtype in rows.dtypes if dtype == "double"]
    label_code = F.array_position(labels, F.col(label)).cast("int").alias(label)
    encoded = rows.select(*rows.drop(label, *measures).columns, *measures, label_code)
    shuffled = encoded.repartitionByRange(num_partitions, *by)
    return shuffled.withColumn(label, F.try_element_at(labels, F.col(label))).select(
        rows.columns
    )
