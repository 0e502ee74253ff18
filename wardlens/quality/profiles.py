"""Table profiling: columns, row counts, date ranges, domains and distributions."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from wardlens.functions.parsing import is_date_key, parse_count, parse_iso_date
from wardlens.operators.ordering import number_rows
from wardlens.operators.quantiles import describe
from wardlens.operators.reshape import aggregate_to_rows, union_by_name
from wardlens.sources.tables import Tables, literal_table
from wardlens.warehouse.facts import (
    FACT_NAMES,
    LONG_FACT,
    WIDE_FACTS,
    build_combined_facts,
)

# Maps each source table to its date column.
DATE_COLUMNS = {
    "fact_daily": "report_date",
    "weather": "obs_date",
    "trends": "week_start",
}

# Maps each domain to its source table and column.
DOMAINS = {
    "metric": ("fact_daily", "metric_name"),
    "region": ("dim_org", "region_name"),
    "city": ("weather", "city"),
    "keyword": ("trends", "keyword"),
}

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_COLUMN_KEY = ["table_name", "column_name"]
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def column_profile(tables: Tables) -> DataFrame:
    """Profile each column's position, type, nulls and max string length in one scan per table."""

    def profile_field(
        table: str, position: int, field: StructField
    ) -> dict[str, object]:
        is_string = isinstance(field.dataType, StringType)
        return {
            "table_name": table,
            "column_name": field.name,
            "ordinal_position": position,
            **_type_and_counts(field),
            "max_length": (
                F.max(F.length(_quoted_column(field)))
                if is_string
                else F.lit(None).cast("int")
            ),
        }

    return union_by_name(
        aggregate_to_rows(
            df, [profile_field(name, *field) for field in enumerate(df.schema, 1)]
        )
        for name, df in tables.items()
    )


def date_column_profile(
    tables: Tables, name_pattern: str = "date|^week_start$"
) -> DataFrame:
    """Report the type and invalid date count of each column matching ``name_pattern``.

    Integers must parse as yyyyMMdd; strings may be yyyyMMdd or yyyy-MM-dd.
    """

    def profile_field(table: str, field: StructField) -> dict[str, object]:
        return {
            "table_name": table,
            "column_name": field.name,
            **_type_and_counts(field),
            "invalid_count": F.count(_quoted_column(field))
            - F.count_if(_is_valid_date(field)),
        }

    profiles = []
    for name, df in tables.items():
        fields = [
            field for field in df.schema if re.search(name_pattern, field.name, re.I)
        ]
        if fields:
            profiles.append(
                aggregate_to_rows(df, [profile_field(name, field) for field in fields])
            )
    return union_by_name(profiles)


def numeric_profile(tables: Tables) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    column_keys, long_dfs = [], []
    for name, df in tables.items():
        numeric_fields = [
            field for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        numeric_df = df.select(
            *[_quoted_column(field).cast("double") for field in numeric_fields]
        )
        long_df = numeric_df.unpivot([], None, "column_name", "value")
        long_dfs.append(long_df.withColumn("table_name", F.lit(name)))
        column_keys += [(name, field.name) for field in numeric_fields]

    stats = describe(union_by_name(long_dfs), "value", _COLUMN_KEY, QUARTILES)
    all_columns = literal_table(
        stats.sparkSession, column_keys, "table_name string, column_name string"
    )
    return all_columns.join(stats, _COLUMN_KEY, "left").fillna({"value_count": 0})


def domain_counts(
    tables: Tables, domains: Mapping[str, tuple[str, str]] = DOMAINS
) -> DataFrame:
    """Return each domain's non-null values with their frequency and sort position."""
    counts = union_by_name(
        tables[table]
        .filter(F.col(column).isNotNull())
        .groupBy(
            F.lit(domain).alias("domain_name"), F.col(column).alias("domain_value")
        )
        .agg(F.count("*").alias("row_count"))
        for domain, (table, column) in domains.items()
    )
    return number_rows(
        counts, "sort_position", order=["domain_value"], by=["domain_name"]
    )


def date_ranges(tables: Tables) -> DataFrame:
    """Return each source's earliest date, latest date and distinct date count."""
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("source"),
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            F.count_distinct(date_col).alias("days"),
        )
        for name, date_col in DATE_COLUMNS.items()
    )


def warehouse_summary(tables: Tables) -> DataFrame:
    """Report size, date range and exact distinct counts of the four facts and two feed tables."""
    feed_summaries = [
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_records"),
            F.count_distinct(DATE_COLUMNS[name]).alias("distinct_dates"),
            F.min(DATE_COLUMNS[name]).alias("min_date"),
            F.max(DATE_COLUMNS[name]).alias("max_date"),
            F.count_distinct(key).alias(count_alias),
        )
        for name, key, count_alias in [
            ("weather", "city", "distinct_cities"),
            ("trends", "keyword", "distinct_keywords"),
        ]
    ]
    return union_by_name([_fact_summary(tables[LONG_FACT]), *feed_summaries]).fillna(0)


def preview_latest_rows(fact_daily: DataFrame, limit: int = 1000) -> DataFrame:
    """Preview the latest reports, sorted by every output column for a deterministic result."""
    sort_order = [
        F.desc("report_date"),
        F.asc("trust_code"),
        F.asc("metric_name"),
        F.desc("reported_at"),
        F.desc_nulls_last("metric_value"),
    ]
    output_cols = [
        "report_date",
        "trust_code",
        "metric_name",
        "reported_at",
        "metric_value",
    ]
    return fact_daily.select(output_cols).orderBy(sort_order).limit(limit)


def _fact_summary(fact_daily: DataFrame) -> DataFrame:
    keys = ["report_date", "trust_code", "region_name"]
    # One row per distinct value of each key, with its row count in every fact.
    counts_by_key = (
        build_combined_facts(fact_daily)
        .groupingSets([[key] for key in keys], *keys)
        .agg(*[F.sum(name).alias(name) for name in FACT_NAMES])
    )
    metric_counts = {
        LONG_FACT: fact_daily.agg(F.count_distinct("metric_name")).scalar(),
        **{fact.name: F.lit(len(fact.measures)) for fact in WIDE_FACTS},
    }

    def summarize_fact(name: str) -> dict[str, object]:
        date, code, region = (F.when(F.col(name) > 0, F.col(key)) for key in keys)
        return {
            "table_name": name,
            "total_records": F.sum(F.when(date.isNotNull(), F.col(name))),
            "distinct_dates": F.count(date),
            "min_date": F.min(date),
            "max_date": F.max(date),
            "distinct_trusts": F.count(code),
            "distinct_regions": F.count(region),
        }

    count_exprs = [
        F.when(F.col("table_name") == name, count)
        for name, count in metric_counts.items()
    ]
    summaries = aggregate_to_rows(counts_by_key, map(summarize_fact, FACT_NAMES))
    return summaries.withColumn("distinct_metrics", F.coalesce(*count_exprs))


def _quoted_column(field: StructField) -> Column:
    return F.col("`{}`".format(field.name.replace("`", "``")))


def _is_valid_date(field: StructField) -> Column:
    if isinstance(field.dataType, _TIME_TYPES):
        return _quoted_column(field).isNotNull()
    if isinstance(field.dataType, IntegralType):
        return is_date_key(_quoted_column(field))
    text = _quoted_column(field).cast("string")
    return parse_iso_date(text).isNotNull() | is_date_key(parse_count(text))


def _type_and_counts(field: StructField) -> dict[str, object]:
    return {
        "data_type": field.dataType.simpleString(),
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(_quoted_column(field)),
    }
