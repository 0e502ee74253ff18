"""End-to-end CLI tests, from raw input files to printed results."""

import pytest

from tests.builders import (
    day,
    write_landing_folder,
    landed_file_row,
    save_tables,
    sheet_xml,
    weather_body,
    xlsx,
)
from wardlens.catalog import get_all_queries
from wardlens.cli import main

METRIC_MAP_CSV = """metric,metric_name,service_name,service_category
Total G&A beds_Open,beds_open,General and acute,Beds
Total G&A beds_Occupied,beds_occupied,General and acute,Beds
"""


@pytest.fixture
def wardlens(spark, capsys):
    def run_cli(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_list_prints_all_queries(wardlens):
    output = wardlens("list")
    assert all(name in output for name in get_all_queries())


def test_warehouse_built_from_files_supports_sql_and_updates(wardlens, tmp_path):
    sheet_rows = {
        13: [None] * 5 + [day(0)],
        14: [None] * 5 + ["Open", "Occupied"],
        15: [None, "South East", None, "T1", "Alpha", 200, 190],
    }
    (tmp_path / "returns").mkdir()
    (tmp_path / "returns" / "week.xlsx").write_bytes(
        xlsx({"Total G&A beds": sheet_xml(sheet_rows)})
    )
    (tmp_path / "metrics.csv").write_text(METRIC_MAP_CSV)
    write_landing_folder(
        tmp_path / "landing",
        [landed_file_row("1.json", "weather", weather_body(), subject="London")],
    )

    folders = [tmp_path / name for name in ("returns", "landing", "out")]
    build_output = wardlens("build", *folders, "--metric-map", tmp_path / "metrics.csv")
    sql_output = wardlens(
        "sql",
        tmp_path / "out" / "warehouse",
        "SELECT trust_name, occupancy_rate, weather_temp_mean_c "
        "FROM hospital_capacity JOIN fact_ga_beds USING (trust_code)",
    )

    assert "|2024-01-01|200.0|190.0|0.95|1|1|NULL|NULL|20.0|NULL|" in build_output
    assert "|Alpha|0.95|20.0|" in sql_output

    record = {"trust_code": "T1", "trust_name": "Alpha", "region_name": "South East"}
    record |= {
        "report_date": day(1),
        "metric": "Total G&A beds_Open",
        "raw_value": "210",
    }
    extract_path = f"{save_tables(tmp_path, bed_extract=[record])}/bed_extract.parquet"
    update_output = wardlens(
        "update",
        tmp_path / "live",
        extract_path,
        "--start-from",
        folders[2] / "warehouse",
    )
    assert (
        "|2024-01-02|1|1|T1|Alpha|SouthEast|210.0|NULL|NULL|0|0.95|190.0|"
        in update_output
    )


def test_accepts_custom_sheets_layout_and_thresholds(wardlens, spark, tmp_path):
    def make_sheet(**metrics):
        data_row = [None, "North", None, "T1", "Alpha", *metrics.values()]
        return sheet_xml(
            {0: [None] * 5 + [day(0)], 1: [None] * 5 + list(metrics), 2: data_row}
        )

    sheets = {
        "Total G&A beds": make_sheet(Open=100, Occupied=88),
        "Norovirus": make_sheet(Closed=6),
    }
    for name in ("returns", "landing"):
        (tmp_path / name).mkdir()
    (tmp_path / "returns" / "_jan.xlsx").write_bytes(xlsx(sheets))
    (tmp_path / "metrics.csv").write_text(
        f"{METRIC_MAP_CSV}Norovirus_Closed,closed,Noro,Infection\n"
    )
    options = ["--metric-map", tmp_path / "metrics.csv"]
    options += ["--layout", "date_row=0,label_row=1,first_body_row=2"]

    folders = [tmp_path / name for name in ("returns", "landing", "out")]
    build_options = ["--thresholds", "high_pressure=0.9", "--sheets", *sheets]
    assert "|100.0|88.0|0.88|0|1|" in wardlens(
        "build", *folders, *options, *build_options
    )
    assert "|closed|6.0|" in wardlens(
        "sql", tmp_path / "out" / "warehouse", "TABLE fact_daily"
    )
    assert "|closed|6.0|" in wardlens(
        "load-sheets", folders[0], tmp_path / "star", *options
    )


def test_ingest_filters_by_extract_date(wardlens, tmp_path):
    files = [
        landed_file_row("1.json", "weather", weather_body(), run=run) for run in (0, 7)
    ]
    landing_dir = write_landing_folder(tmp_path / "landing", files)
    wardlens("ingest", landing_dir, tmp_path / "out", "--extract-date", day(7))

    partitions = tmp_path.glob("out/weather/parquet/extract_date=*")
    assert [partition.name for partition in partitions] == [f"extract_date={day(7)}"]


def test_run_saves_query_result(wardlens, spark, small_dir, tmp_path):
    assert "peak_region" in wardlens("run", "executive_kpis", small_dir, tmp_path)
    assert spark.read.parquet(f"{tmp_path}/executive_kpis.parquet").count() == 1


def test_run_rejects_unsupported_query_option(wardlens, small_dir):
    with pytest.raises(SystemExit, match="takes no interval"):
        wardlens("run", "executive_kpis", small_dir, "--interval", "1 minute")
