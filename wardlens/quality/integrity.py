"""Integrity checks on the facts and dimensions."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.rates import percent_of
from wardlens.operators.joins import flag_orphans
from wardlens.operators.reshape import aggregate_to_rows, union_by_name
from wardlens.sources.tables import Tables
from wardlens.warehouse.facts import (
    FACT_NAMES,
    LONG_FACT,
    WIDE_FACTS,
    WideFact,
    build_combined_facts,
)


@dataclass(frozen=True)
class ForeignKey:
    """A fact column, the dimension column it references, and the flag column for orphan rows."""

    column: str
    dimension: str
    dimension_column: str
    orphan_flag: str


FOREIGN_KEYS = (
    ForeignKey("org_key", "dim_org", "org_key", "missing_org"),
    ForeignKey("service_key", "dim_service", "service_key", "missing_service"),
    ForeignKey("report_date", "dim_date", "cal_date", "missing_date"),
)
ORPHAN_FLAGS = [key.orphan_flag for key in FOREIGN_KEYS]

# Maps each dimension to its business key, which should be unique.
BUSINESS_KEYS = {"dim_org": "trust_code", "dim_service": "service_category"}

CAPACITY_FACTS = [fact for fact in WIDE_FACTS if fact.capacity]

# A day is reported when its null count exceeds this threshold.
NULL_HEAVY_DAY_THRESHOLD = 50


def with_orphan_flags(tables: Tables) -> DataFrame:
    """Return the long fact with one orphan flag column per foreign key."""
    return _flag_orphan_keys(tables[LONG_FACT], tables)


def count_orphans(tables: Tables) -> DataFrame:
    """Count rows with no dimension match per fact and foreign key, including zero counts.

    Rows are pre-aggregated by key so that only the counts are joined.
    """
    groups = build_combined_facts(tables[LONG_FACT]).groupBy("org_key", "report_date")
    trust_day_counts = groups.agg(*[F.sum(name).alias(name) for name in FACT_NAMES])
    service_counts = (
        tables[LONG_FACT].groupBy("service_key").agg(F.count("*").alias(LONG_FACT))
    )

    def summarize_orphans(row_counts: DataFrame) -> DataFrame:
        findings = (
            {
                "table_name": fact,
                "column_name": key.column,
                "dimension": key.dimension,
                "mismatched_count": _sum_or_zero(
                    F.when(F.col(key.orphan_flag), F.col(fact))
                ),
            }
            for fact in FACT_NAMES
            for key in FOREIGN_KEYS
            if {fact, key.column}.issubset(row_counts.columns)
        )
        return aggregate_to_rows(_flag_orphan_keys(row_counts, tables), findings)

    return union_by_name(
        [summarize_orphans(trust_day_counts), summarize_orphans(service_counts)]
    )


def count_nulls_and_negatives(fact_daily: DataFrame) -> DataFrame:
    """Count each fact's rows with a null required measure and those with a negative one."""
    value = F.col("metric_value")
    combined_facts = build_combined_facts(
        fact_daily,
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(value < 0).alias("negatives"),
    )

    def build_finding(
        name: str, nulls: Column, negatives: Column
    ) -> dict[str, Column | str]:
        return {
            "table_name": name,
            "total_rows": _sum_or_zero(F.col(name)),
            "null_metrics": _sum_or_zero(nulls),
            "negative_metrics": _sum_or_zero(negatives),
        }

    def build_wide_finding(fact: WideFact) -> dict[str, Column | str]:
        measures = [F.col(metric) for metric in fact.required_metrics]
        row_count = F.col(fact.name)
        any_null = reduce(or_, [measure.isNull() for measure in measures])
        return build_finding(
            fact.name,
            F.when(any_null, row_count),
            F.when(F.least(*measures) < 0, row_count),
        )

    long_finding = build_finding(LONG_FACT, F.col("nulls"), F.col("negatives"))
    return aggregate_to_rows(
        combined_facts, [long_finding, *map(build_wide_finding, WIDE_FACTS)]
    )


def capacity_groups(fact_daily: DataFrame) -> DataFrame:
    """Return open and occupied counts for both bed types, at the grain of the wide facts."""
    metrics = [metric for fact in CAPACITY_FACTS for metric in fact.capacity]
    return build_combined_facts(fact_daily.filter(F.col("metric_name").isin(metrics)))


def count_over_capacity(fact_daily: DataFrame) -> DataFrame:
    """Count over-capacity rows and find peak occupancy, where both bed counts are non-null.

    ``total_issues`` counts all rows checked, and ``max_occupancy_rate`` is a percentage.
    """

    def build_finding(fact: WideFact) -> dict[str, Column | str]:
        occupied, capacity = map(F.col, fact.capacity)
        has_both_counts = occupied.isNotNull() & capacity.isNotNull()
        return {
            "table_name": fact.name,
            "total_issues": F.count_if(has_both_counts),
            "occupancy_exceeds_capacity": F.count_if(occupied > capacity),
            "max_occupancy_rate": F.max(
                F.when(has_both_counts, percent_of(occupied, capacity))
            ),
        }

    return aggregate_to_rows(
        capacity_groups(fact_daily), map(build_finding, CAPACITY_FACTS)
    )


def count_business_keys(tables: Tables) -> DataFrame:
    """Count each dimension's rows and distinct business keys. The two counts should match."""
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total"),
            F.count_distinct(key).alias("unique_codes"),
        )
        for name, key in BUSINESS_KEYS.items()
    )


def code_name_conflicts(dim_org: DataFrame) -> DataFrame:
    """Find trust codes with multiple names, and names with multiple codes."""
    pairs = dim_org.select("trust_code", "trust_name").distinct()

    def find_conflicts(issue_type: str, key: str, value_col: str) -> DataFrame:
        return (
            pairs.groupBy(
                F.lit(issue_type).alias("issue_type"), F.col(key).alias("identifier")
            )
            .agg(
                F.count("*").alias("conflict_count"),
                F.sort_array(F.collect_list(value_col)).alias("conflicts"),
            )
            .filter(F.col("conflict_count") > 1)
        )

    return union_by_name(
        [
            find_conflicts("Duplicate Names for Code", "trust_code", "trust_name"),
            find_conflicts("Duplicate Codes for Name", "trust_name", "trust_code"),
        ]
    )


def nulls_per_region(fact_daily: DataFrame) -> DataFrame:
    """Return the regions that have null values, by descending null count."""
    return _count_nulls(fact_daily, "Nulls by Region", "region_name", above=0)


def null_heavy_days(
    fact_daily: DataFrame, above: int = NULL_HEAVY_DAY_THRESHOLD
) -> DataFrame:
    """Return the days with more than ``above`` null values, by descending null count."""
    with_date_str = fact_daily.withColumn(
        "date_str", F.col("report_date").cast("string")
    )
    return _count_nulls(with_date_str, "Nulls by Date", "date_str", above)


def _count_nulls(
    fact_daily: DataFrame, analysis_type: str, key: str, above: int
) -> DataFrame:
    return (
        fact_daily.filter(F.col("metric_value").isNull())
        .groupBy(F.lit(analysis_type).alias("analysis_type"), key)
        .agg(F.count("*").alias("null_count"))
        .filter(F.col("null_count") > above)
        .orderBy(F.desc("null_count"), key)
    )


def _flag_orphan_keys(df: DataFrame, tables: Tables) -> DataFrame:
    for key in FOREIGN_KEYS:
        if key.column in df.columns:
            dim_keys = tables[key.dimension].select(
                F.col(key.dimension_column).alias(key.column)
            )
            df = flag_orphans(
                df, dim_keys, key.column, key.orphan_flag, tables[LONG_FACT]
            )
    return df


def _sum_or_zero(counts: Column) -> Column:
    return F.zeroifnull(F.sum(counts))
