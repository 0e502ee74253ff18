"""Helpers for comparing Spark results with DuckDB results and with each other."""

from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute a query and return the column names and row count of each shuffle."""

    def walk_plan(node) -> Iterator[tuple[set[str], int]]:
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield set(node.schema().fieldNames()), records_written
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.toArrow()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_shuffled_and_written_rows(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Run a job and return the total rows shuffled and written across all its stages."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        job_group = uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "mark")
        spark.range(1).collect()
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds)

    first_stage_id = run_marker_stage()
    job()
    stage_ids = range(first_stage_id, run_marker_stage())
    # Above 1,000 stages Spark evicts 10%: skipped stages (which moved no rows), then the oldest.
    assert len(stage_ids) < 800
    retained_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.outputRecords() for s in stages
    )


def _get_column_types(table: pa.Table) -> list[tuple]:
    def normalize_type(data_type: pa.DataType) -> object:
        return [data_type.value_type] if pa.types.is_list(data_type) else data_type

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(date_as_object=False)
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = [repr(value) for value in table[field.name].to_pylist()]
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [name for name in pdf if name not in float_columns] + float_columns
    sort_keys = pdf.round(dict.fromkeys(float_columns, 7))
    return pdf.loc[sort_keys.sort_values(sort_columns).index].reset_index(drop=True)
