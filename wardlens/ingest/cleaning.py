"""Cleaning rules for the bed extract, and reconciliation of the rows each rule removes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.parsing import parse_decimal, trim_to_null
from wardlens.operators.joins import flag_orphans, join_lookup

IDENTITY_COLUMNS = ("trust_code", "trust_name", "region_name")

# National totals are mixed in with trust rows; their region or trust name has one of these prefixes.
SUMMARY_LABELS = ("ENGLAND",)


def is_summary_row(labels: Sequence[str] = SUMMARY_LABELS) -> Column:
    """Check if region or name starts with a label, ignoring case and leading spaces; never null."""
    pattern = rf"(?i)\A *({'|'.join(map(re.escape, labels))})"
    matches = F.col("region_name").rlike(pattern) | F.col("trust_name").rlike(pattern)
    return F.coalesce(matches, F.lit(False))


def is_unidentified() -> Column:
    """Check if the trust code or trust name is null."""
    return F.col("trust_code").isNull() | F.col("trust_name").isNull()


def trim_identity(df: DataFrame) -> DataFrame:
    """Trim the trust code, trust name and region, converting empty strings to null."""
    return df.withColumns(
        {column: trim_to_null(F.col(column)) for column in IDENTITY_COLUMNS}
    )


def keep_trust_rows(
    df: DataFrame, summary_labels: Sequence[str] = SUMMARY_LABELS
) -> DataFrame:
    """Drop rows missing a trust code or name, and national totals to avoid double counting."""
    return df.filter(~is_unidentified() & ~is_summary_row(summary_labels))


def coerce_numeric(
    df: DataFrame, input_col: str, output_col: str, drop_nulls: bool = True
) -> DataFrame:
    """Replace a string column with a numeric one. Unparseable rows are dropped, or kept as null."""
    coerced_df = df.withColumn(
        input_col, parse_decimal(F.col(input_col))
    ).withColumnRenamed(input_col, output_col)
    return (
        coerced_df.filter(F.col(output_col).isNotNull()) if drop_nulls else coerced_df
    )


def standardize_metric_names(df: DataFrame, metric_map: DataFrame) -> DataFrame:
    """Add the canonical metric name and service for each sheet label; drop unmapped labels."""
    return join_lookup(df, metric_map, ["metric"], "inner")


def clean_extract(bed_extract: DataFrame, metric_map: DataFrame) -> DataFrame:
    """Clean the bed extract for loading into the warehouse.

    Non-numeric values are kept as null so that the data quality checks can count them.
    """
    readings = standardize_metric_names(
        keep_trust_rows(trim_identity(bed_extract)), metric_map
    )
    readings = coerce_numeric(readings, "raw_value", "metric_value", drop_nulls=False)
    return readings.withColumnRenamed("published_at", "reported_at")


def reconcile_row_counts(bed_extract: DataFrame, metric_map: DataFrame) -> DataFrame:
    """Count rows per file and cleaning rule, assigning each row to the first rule it matches."""
    df = flag_orphans(trim_identity(bed_extract), metric_map, "metric", "is_unmapped")
    df = coerce_numeric(df, "raw_value", "value", drop_nulls=False)
    rules = {
        "summary_rows": is_summary_row(),
        "unidentified_rows": is_unidentified(),
        "unmapped_rows": F.col("is_unmapped"),
        "numeric_rows": F.col("value").isNotNull(),
        "non_numeric_rows": F.lit(True),
    }
    matched_rule = F.col("fate")
    counts_df = (
        df.withColumn(
            "fate",
            F.coalesce(*[F.when(condition, name) for name, condition in rules.items()]),
        )
        .withColumn(
            "unmapped_metric", F.when(matched_rule == "unmapped_rows", F.col("metric"))
        )
        .groupBy("file_name", "fate", "unmapped_metric")
        .agg(F.count("*").alias("rows"), F.sum("value").alias("value"))
    )
    return counts_df.groupBy("file_name").agg(
        F.sum("rows").alias("total_rows"),
        *[
            F.sum(F.when(matched_rule == name, F.col("rows")).otherwise(0)).alias(name)
            for name in rules
        ],
        F.sum(F.when(matched_rule == "numeric_rows", F.col("value"))).alias(
            "value_sum"
        ),
        F.sort_array(F.collect_list("unmapped_metric")).alias("unmapped_metrics"),
    )


def extraction_summary(readings: DataFrame) -> DataFrame:
    """Summarize a long table's record count, dates, trust names, metrics and regions in one row."""
    columns = ["report_date", "trust_name", "metric", "region_name"]
    # In one pass, grouping sets yield a row per distinct value of each column, with the rest null.
    value_counts_df = readings.groupingSets(
        [[column] for column in columns], *columns
    ).count()

    def concat_sorted_values(column: str) -> Column:
        return F.array_join(F.sort_array(F.collect_list(column)), "\n")

    rows_per_date = F.when(F.col("report_date").isNotNull(), F.col("count"))
    return value_counts_df.agg(
        F.zeroifnull(F.sum(rows_per_date)).alias("records"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count("report_date").alias("total_days"),
        F.count("trust_name").alias("unique_trusts"),
        F.count("metric").alias("unique_metrics"),
        concat_sorted_values("metric").alias("metrics"),
        concat_sorted_values("region_name").alias("regions"),
    )
