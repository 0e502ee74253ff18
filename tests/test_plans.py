"""End-to-end tests for the multi-phase jobs, from raw input folders to saved reports."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import write_landing_folder
from tests.compare import assert_same_rows, run_sql
from wardlens.crosscheck import statement
from wardlens.plans import queries
from wardlens.plans.end_to_end import EndToEndRun, run_from_folders
from wardlens.plans.phases import run_phases
from wardlens.plans.report_pack import CONTROL_COLUMNS
from wardlens.sources.tables import TableFolder
from wardlens.warehouse.facts import FACT_NAMES


def expected_report(data_dir: str, tmp_dir: Path):
    """Compute the daily report with reference SQL over a brute-force extract of the workbooks."""
    columns = [
        "path",
        "report_date",
        "region_name",
        "trust_code",
        "trust_name",
        "metric",
        "value",
    ]
    pd.DataFrame(brute_force.extract(data_dir), columns=columns).to_parquet(
        tmp_dir / "figures"
    )
    extracted_cte = f"WITH extracted AS (FROM read_parquet('{tmp_dir}/figures')) "
    return run_sql(extracted_cte + statement("extracted_system_pressure"), data_dir)


def stop(*_):
    raise InterruptedError


def test_daily_report_from_raw_tables_matches_reference(spark, awkward_dir, tmp_path):
    report_df = queries.raw_files_to_system_pressure(spark, awkward_dir)
    assert_same_rows(report_df, expected_report(awkward_dir, tmp_path))


def test_interrupted_run_from_folders_resumes_at_failed_phase(
    spark, small_dir, tmp_path, monkeypatch
):
    for name, content in brute_force.read_spreadsheet_files(small_dir).items():
        (tmp_path / "returns" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "returns" / name).write_bytes(content)
    responses = pq.read_table(f"{small_dir}/landed_files.parquet").to_pylist()
    landing_dir = write_landing_folder(tmp_path / "landing", responses)
    output_dir = tmp_path / "out"

    def run():
        lookups = TableFolder(spark, small_dir)
        return run_from_folders(
            spark, f"{tmp_path}/returns", landing_dir, lookups, str(output_dir)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EndToEndRun, "build_views", stop)
        run()
    assert (output_dir / "quality" / "scorecard.parquet").exists()
    assert all(
        (output_dir / "warehouse" / f"{name}.csv").exists() for name in FACT_NAMES
    )
    assert list(output_dir.glob("feeds/search/csv/extract_date=*"))

    for completed_phase in ("extract", "structure", "check"):
        monkeypatch.setattr(EndToEndRun, completed_phase, stop)
    assert_same_rows(run(), expected_report(small_dir, tmp_path))
    assert not spark.table("regional_pressure").isEmpty()


def test_only_incomplete_runs_are_resumed(spark, tmp_path):
    def run(failing=False, resume=True):
        calls = []
        phases = {
            "a": lambda: calls.append("a"),
            "b": stop if failing else lambda: calls.append("b"),
        }
        try:
            run_phases(spark, str(tmp_path), phases, resume)
        except InterruptedError:
            calls.append("stop")
        return calls

    assert run(failing=True) == ["a", "stop"]
    assert run() == ["b"]
    assert run(failing=True) == ["a", "stop"]
    assert run(resume=False) == ["a", "b"]


def test_report_pack_overwrites_each_report_with_full_result(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        queries.publish_report_pack(spark, small_dir, str(tmp_path))

    for report_name in CONTROL_COLUMNS:
        saved_df = spark.read.parquet(f"{tmp_path}/{report_name}.parquet")
        assert_same_rows(saved_df, run_sql(statement(report_name), small_dir))
