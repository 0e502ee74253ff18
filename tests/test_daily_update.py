"""Test incremental warehouse updates, including reruns and recovery after interruptions."""

import pytest

from tests.builders import (
    at,
    beds,
    day,
    make_complete_reports,
    region_city_row,
    save_tables,
    searches,
    table,
    tables,
    temperature,
    trust,
)
from tests.compare import assert_same_rows, rows, count_shuffled_and_written_rows
from wardlens.cli import main
from wardlens.plans.daily_update import StoredWarehouse
from wardlens.sources.tables import TableFolder
from wardlens.views.capacity import capacity_view
from wardlens.views.feature_store import CapacityStore
from wardlens.warehouse.merges import CurrentBedValues

SERVICE = {"service_name": "General", "service_category": "Beds"}

# org_key 3 has no dim_org row, and day 1 is missing from dim_date.
REPORTS = [
    *beds(0, 1, 50),
    *beds(1, 1, 60),
    *beds(2, 1, 70),
    *beds(1, 2, 9),
    *beds(0, 3, 1),
]
INITIAL_TABLES = {
    "fact_daily": REPORTS,
    "dim_org": [trust(1), trust(2)],
    "dim_date": [{"cal_date": day(0)}, {"cal_date": day(2)}],
    "metric_map": [{"metric": "Used", "metric_name": "beds_occupied", **SERVICE}],
    "trends": [searches(0, 40)],
}


def figure(day_offset, value, name="Trust 1"):
    attributes = {
        "trust_code": "T1",
        "trust_name": name,
        "region_name": "North",
        "metric": "Used",
    }
    return {
        "report_date": day(day_offset),
        "raw_value": value,
        "published_at": at(9),
        **attributes,
    }


EXTRACT = [
    figure(1, "90"),
    figure(1, "90"),
    figure(2, "5"),
    figure(3, "80", name="Renamed"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    stored_warehouse = StoredWarehouse(spark, str(tmp_path))
    stored_warehouse.start(tables(spark, **INITIAL_TABLES))
    return stored_warehouse


def test_retrying_interrupted_update_matches_full_rebuild(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    first_day_files = set(tmp_path.glob(f"*/report_date={day(0)}/*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CapacityStore, "refresh", raise_interrupted)
        warehouse.apply(table(spark, "bed_extract", EXTRACT))
    warehouse.start({})
    warehouse.apply(table(spark, "bed_extract", EXTRACT[::-1]))

    stored_tables = TableFolder(spark, str(tmp_path))
    features = warehouse.features()
    columns = [
        "report_date",
        "org_key",
        "previous_key",
        "ga_occupied_lag_1",
        "trend_cold_flu",
    ]
    assert rows(features, *columns, "is_new") == [
        (day(0), 1, 1, None, 40, False),
        (day(1), 1, 1, 50, 40, False),
        (day(1), 2, 2, None, 40, False),
        (day(2), 1, 1, 90, 40, False),
        (day(3), 4, None, 70, 40, True),
    ]
    assert_same_rows(
        features.drop("previous_key", "is_new"), capacity_view(stored_tables)
    )
    assert stored_tables["fact_daily"].count() == 14
    assert rows(stored_tables["dim_service"]) == [(1, "General", "Beds")]

    upserted = CurrentBedValues(spark, str(tmp_path)).read().filter("outcome <> 'kept'")
    assert rows(upserted, "metric_value", "outcome") == [
        (5, "updated"),
        (80, "inserted"),
        (90, "updated"),
    ]
    assert first_day_files and first_day_files == set(
        tmp_path.glob(f"*/report_date={day(0)}/*.parquet")
    )


def test_cli_applies_successive_extracts(spark, tmp_path):
    source_dir = save_tables(tmp_path, **INITIAL_TABLES, bed_extract=EXTRACT)
    warehouse_dir = f"{tmp_path}/stored"
    main(
        [
            "update",
            warehouse_dir,
            f"{source_dir}/bed_extract.parquet",
            "--start-from",
            source_dir,
        ]
    )
    save_tables(tmp_path, bed_extract=[figure(4, "1", name="Again")])
    main(["update", warehouse_dir, f"{source_dir}/bed_extract.parquet"])

    stored_tables = TableFolder(spark, warehouse_dir)
    assert rows(stored_tables["dim_org"], "org_key", "trust_name")[2:] == [
        (4, "Renamed"),
        (5, "Again"),
    ]
    assert stored_tables["fact_daily"].count() == 15
    with pytest.raises(ValueError, match="already holds tables"):
        StoredWarehouse(spark, source_dir).start(TableFolder(spark, source_dir))


def test_initial_load_shuffles_facts_once_without_redundant_writes(spark, tmp_path):
    reports = make_complete_reports(days=3, trusts=20, metrics=50)
    source_tables = tables(
        spark, fact_daily=reports, dim_org=[trust(key) for key in range(20)]
    )
    stored_warehouse = StoredWarehouse(spark, str(tmp_path))

    shuffled_rows, written_rows = count_shuffled_and_written_rows(
        spark, lambda: stored_warehouse.start(source_tables)
    )
    assert shuffled_rows < 1.5 * len(reports) and written_rows < 2.5 * len(reports)


def test_refresh_without_broadcast_joins_rewrites_only_changed_partitions(
    spark, tmp_path, no_broadcasts
):
    initial_facts = [
        row
        for offset in range(20, 42)
        for key in (1, 2)
        for row in beds(offset, key, offset)
    ]
    late_facts = [*beds(29, 1, 99), *beds(30, 3, 5), *beds(40, 2, 1), *beds(30, 9, 1)]
    lookups = {
        "dim_org": [trust(1), trust(2, region=None), trust(3, code="T1")],
        "region_city": [region_city_row()],
        "weather": [temperature(30, 2), temperature(30, 4), temperature(31, 7)],
    }
    store = CapacityStore(spark, str(tmp_path), tables(spark, **lookups))
    store.build(table(spark, "fact_daily", initial_facts))
    files_before = set(tmp_path.glob("features/*/*.parquet"))
    store.refresh(table(spark, "fact_daily", late_facts))

    rebuilt = capacity_view(
        tables(spark, fact_daily=initial_facts + late_facts, **lookups)
    )
    assert_same_rows(store.read().drop("is_new"), rebuilt)
    rewritten_partitions = {
        path.parent.name
        for path in set(tmp_path.glob("features/*/*.parquet")) - files_before
    }
    assert rewritten_partitions == {
        f"report_date={day(offset)}" for offset in range(29, 37)
    }
