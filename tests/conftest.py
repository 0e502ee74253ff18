"""Fixtures for the shared Spark session and the sample tables under TEST_DATA_DIR."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from wardlens.session import local_session
from wardlens.sources.schemas import SCHEMAS, WEATHER_MEASURES

NULLABLE_COLUMNS = {
    "sheet_cells": ["cell_text", "cell_date"],
    "bed_extract": ["region_name", "trust_code", "trust_name", "raw_value"],
    "landed_files": ["body"],
    "fact_daily": ["date_key", "org_key", "service_key", "region_name", "metric_value"],
    "dim_org": ["region_name"],
    "weather": list(WEATHER_MEASURES),
    "trends": ["search_volume"],
}
TABLES_WITH_DUPLICATES = ["bed_extract", "fact_daily", "weather", "trends"]


@pytest.fixture(scope="session")
def spark():
    """Create a session in a zone far from UTC with DST, to expose time-zone-dependent results."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = local_session(8, conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate cluster-scale lookup tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample tables in random row order, injecting duplicates and nulls where allowed."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        order = rng.permutation(table.num_rows)
        duplicates = (
            order[: table.num_rows // 20]
            if name in TABLES_WITH_DUPLICATES
            else order[:0]
        )
        table = table.take(np.concatenate([order, duplicates]))
        for column in NULLABLE_COLUMNS.get(name, []):
            null_mask = pa.array(rng.random(table.num_rows) < 0.02)
            with_nulls = pc.if_else(null_mask, None, table[column])
            table = table.set_column(
                table.column_names.index(column), column, with_nulls
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
