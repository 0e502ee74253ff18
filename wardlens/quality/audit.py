"""Audit jobs that save integrity check findings for follow-up."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.reshape import records, union_by_name
from wardlens.quality.integrity import ORPHAN_FLAGS, capacity_groups, with_orphan_flags
from wardlens.session import run_concurrently
from wardlens.sources.formats import write_parquet, write_table
from wardlens.sources.tables import Tables, literal_table
from wardlens.warehouse.facts import CC_ADULT, GA_BEDS, WIDE_GRAIN

# Maps each row-level fact check to its failure condition.
_ROW_CHECKS = {
    "orphan_org": "missing_org",
    "orphan_service": "missing_service",
    "orphan_date": "missing_date",
    "null_value": "metric_value IS NULL",
    "negative_value": "metric_value < 0",
}
_CAPACITY_CHECKS = {"ga_over_capacity": GA_BEDS, "cc_over_capacity": CC_ADULT}
_DUPLICATE_CHECKS = {
    "repeated_code": ("dim_org", "trust_code"),
    "repeated_category": ("dim_service", "service_category"),
}
_CONFLICT_CHECKS = {
    "code_with_many_names": ("trust_code", "trust_name"),
    "name_with_many_codes": ("trust_name", "trust_code"),
}
CHECK_NAMES = [*_ROW_CHECKS, *_CAPACITY_CHECKS, *_DUPLICATE_CHECKS, *_CONFLICT_CHECKS]


def run_audit(tables: Tables, output_dir: str) -> DataFrame:
    """Run every check, write the findings and a ``scorecard``, and return the scorecard.

    ``findings`` holds the failing ``rows``, trust-day ``groups`` and dimension ``identifiers``,
    each with its ``check_name``. The scorecard is aggregated from them to guarantee consistency.
    """
    spark = tables["fact_daily"].sparkSession
    findings = {
        "rows": _row_findings(tables),
        "groups": _capacity_findings(tables),
        "identifiers": _dimension_findings(tables),
    }
    rows, groups, identifiers = run_concurrently(
        spark,
        [
            partial(write_parquet, df, f"{output_dir}/findings/{name}.parquet")
            for name, df in findings.items()
        ],
    )
    issues = [
        literal_table(
            spark, [(name, 0) for name in CHECK_NAMES], "check_name string, issues int"
        ),
        *[df.select("check_name", F.lit(1).alias("issues")) for df in (rows, groups)],
        identifiers.select("check_name", "issues"),
    ]
    counts = (
        union_by_name(issues)
        .groupBy("check_name")
        .agg(F.sum("issues").alias("issue_count"))
    )
    scorecard = counts.withColumn("passed", F.col("issue_count") == 0)
    return write_table(scorecard, output_dir, "scorecard")


def quarantine_orphans(tables: Tables, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the long fact into unchanged ``accepted`` rows and flagged ``quarantine`` rows."""
    flagged = with_orphan_flags(tables)
    is_orphan = F.greatest(*ORPHAN_FLAGS)
    valid_df = flagged.filter(~is_orphan).drop(*ORPHAN_FLAGS)
    accepted, quarantined = run_concurrently(
        flagged.sparkSession,
        [
            partial(write_parquet, valid_df, f"{output_dir}/accepted.parquet"),
            partial(
                write_parquet,
                flagged.filter(is_orphan),
                f"{output_dir}/quarantine.parquet",
            ),
        ],
    )
    return accepted, quarantined


def _row_findings(tables: Tables) -> DataFrame:
    failures = [
        F.when(F.expr(condition), name) for name, condition in _ROW_CHECKS.items()
    ]
    return (
        with_orphan_flags(tables)
        .filter(F.coalesce(*failures).isNotNull())
        .select(
            F.explode(F.array(*failures)).alias("check_name"),
            *tables["fact_daily"].columns,
        )
        .filter(F.col("check_name").isNotNull())
    )


def _capacity_findings(tables: Tables) -> DataFrame:
    bed_counts = records(
        {
            "check_name": name,
            **dict(zip(["occupied", "open"], map(F.col, fact.capacity))),
        }
        for name, fact in _CAPACITY_CHECKS.items()
    )
    groups = capacity_groups(tables["fact_daily"]).select(
        *WIDE_GRAIN, F.inline(bed_counts)
    )
    return groups.filter(F.col("occupied") > F.col("open"))


def _dimension_findings(tables: Tables) -> DataFrame:
    def find_duplicates(
        check_name: str, df: DataFrame, key: str, issues: Column
    ) -> DataFrame:
        return (
            df.groupBy(
                F.lit(check_name).alias("check_name"), F.col(key).alias("identifier")
            )
            .agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .withColumn("issues", issues)
        )

    duplicates = [
        find_duplicates(name, tables[dimension], key, issues=F.col("occurrences") - 1)
        for name, (dimension, key) in _DUPLICATE_CHECKS.items()
    ]
    conflicts = [
        find_duplicates(
            name,
            tables["dim_org"].select(key, value_col).distinct(),
            key,
            issues=F.lit(1),
        )
        for name, (key, value_col) in _CONFLICT_CHECKS.items()
    ]
    return union_by_name(duplicates + conflicts)
