"""The date, organisation and service dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions import calendar
from wardlens.ingest.cleaning import IDENTITY_COLUMNS
from wardlens.operators.joins import join_lookup
from wardlens.operators.ordering import number_rows

SERVICE_COLUMNS = ("service_name", "service_category")


def build_date_dimension(readings: DataFrame) -> DataFrame:
    """Build the date dimension with one row per observed ``report_date``; gaps aren't filled."""
    dates = readings.select(F.col("report_date").alias("cal_date")).distinct()
    return dates.select(
        calendar.date_key("cal_date").alias("date_key"),
        "cal_date",
        F.year("cal_date").alias("cal_year"),
        F.month("cal_date").alias("cal_month"),
        F.weekofyear("cal_date").alias("iso_week"),
        calendar.weekday_name("cal_date").alias("weekday_name"),
        calendar.season("cal_date").alias("season"),
        calendar.is_weekend("cal_date").alias("is_weekend"),
    )


def build_organisation_dimension(readings: DataFrame) -> DataFrame:
    """Build one row per distinct code, name and region. Conflicts are left to quality checks."""
    return assign_surrogate_keys(readings, IDENTITY_COLUMNS, "org_key")


def build_service_dimension(readings: DataFrame) -> DataFrame:
    """Build the service dimension with one row per distinct service and category."""
    return assign_surrogate_keys(readings, SERVICE_COLUMNS, "service_key")


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], key_col: str
) -> DataFrame:
    """Number the distinct natural keys from 1 in sorted order, so rebuilds are deterministic."""
    members = df.select(*natural_key).distinct()
    return number_rows(members, key_col, order=natural_key).select(
        key_col, *natural_key
    )


def with_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    key_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Look up the surrogate key ``key_col`` by joining on all other dimension columns."""
    # Joining on a struct is null-safe, so a trust with a null region still matches.
    join_key = F.struct(*dimension.drop(key_col).columns).alias("member")
    skew_reference = (df if skewed_like is None else skewed_like).select("*", join_key)
    lookup = dimension.select(join_key, key_col)
    return join_lookup(
        df.select("*", join_key), lookup, ["member"], "left", skew_reference
    ).drop("member")


def extend_organisation_dimension(dim_org: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append a row for each new natural key, with a surrogate key above all existing keys.

    A trust whose name or region changes gets a new row and keeps its old one, preserving history
    for existing facts. ``is_new`` and ``previous_key`` distinguish new rows from existing ones.
    """
    existing = dim_org.select("org_key", *IDENTITY_COLUMNS)
    return (
        existing.withColumn("previous_key", F.col("org_key"))
        .unionByName(
            build_new_members(existing, incoming, "org_key"), allowMissingColumns=True
        )
        .select(
            "org_key",
            *IDENTITY_COLUMNS,
            F.isnull("previous_key").alias("is_new"),
            "previous_key"
        )
    )


def build_new_members(
    dimension: DataFrame, incoming: DataFrame, key_col: str, above: int | None = None
) -> DataFrame:
    """Return incoming members not in the dimension, with keys exceeding its max and ``above``."""
    natural_key = dimension.drop(key_col).columns
    join_key = F.struct(*natural_key).alias("member")
    new_members = (
        incoming.select(join_key)
        .distinct()
        .join(dimension.select(join_key), "member", "left_anti")
    )
    numbered = number_rows(
        new_members.select("member.*"), "position", order=natural_key
    )
    key_offset = dimension.agg(
        F.zeroifnull(F.greatest(F.max(key_col), F.lit(above)))
    ).scalar()
    return numbered.select(
        (key_offset + F.col("position")).alias(key_col), *natural_key
    )


def deduplicate_by_latest_key(dimension: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a dimension, keeping the highest surrogate key for each member."""
    return dimension.groupBy(*dimension.drop(key_col).columns).agg(
        F.max(key_col).alias(key_col)
    )
