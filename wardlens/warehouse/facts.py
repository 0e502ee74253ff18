"""The long fact table (one row per reported value) and the wide fact tables pivoted from it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.calendar import date_key
from wardlens.operators.reshape import pivot_max_aggregates

LONG_FACT = "fact_daily"
WIDE_GRAIN = ["report_date", "org_key", "trust_code", "region_name"]


@dataclass(frozen=True)
class WideFact:
    """A wide fact table definition. ``capacity`` names its (occupied, open) bed columns, if any."""

    name: str
    metrics: tuple[str, ...]
    capacity: tuple[str, str] | None = None
    has_rate: bool = False

    @property
    def measures(self) -> tuple[str, ...]:
        """All measure columns, including derived ones."""
        return (*self.metrics, "occupancy_rate") if self.has_rate else self.metrics

    @property
    def required_metrics(self) -> tuple[str, ...]:
        """The metrics required for a row to be valid."""
        return self.capacity or self.metrics

    def covers_row(self) -> Column:
        """Return a predicate for long fact rows that hold one of this table's metrics."""
        return F.col("metric_name").isin(*self.metrics)


GA_BEDS = WideFact(
    "fact_ga_beds",
    ("beds_open", "beds_unavailable_non_covid", "beds_occupied"),
    capacity=("beds_occupied", "beds_open"),
    has_rate=True,
)
CC_ADULT = WideFact(
    "fact_cc_adult",
    ("cc_adult_beds_open", "cc_adult_beds_occupied"),
    capacity=("cc_adult_beds_occupied", "cc_adult_beds_open"),
)
FLU_BEDS = WideFact("fact_flu_beds", ("flu_beds_occupied", "flu_cc_beds_occupied"))
WIDE_FACTS = (GA_BEDS, CC_ADULT, FLU_BEDS)
FACT_NAMES = (LONG_FACT, *(fact.name for fact in WIDE_FACTS))


def build_long_fact(keyed_readings: DataFrame, *lineage_cols: str) -> DataFrame:
    """Select the fact columns from readings with dimension keys, keeping duplicates and nulls."""
    return keyed_readings.select(
        "report_date",
        date_key("report_date").alias("date_key"),
        "org_key",
        "service_key",
        "trust_code",
        "region_name",
        "metric_name",
        "metric_value",
        "reported_at",
        *lineage_cols,
    )


def build_wide_fact(fact_daily: DataFrame, fact: WideFact) -> DataFrame:
    """Pivot to each metric's maximum per date and organisation that reported any of the metrics."""
    pivoted = (
        fact_daily.filter(fact.covers_row())
        .groupBy(*WIDE_GRAIN)
        .agg(*_build_pivot_columns(fact))
    )
    if fact.has_rate:
        pivoted = pivoted.withColumn("occupancy_rate", F.try_divide(*fact.capacity))
    return pivoted


def build_combined_facts(fact_daily: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute all four facts in a single scan, so checks don't have to build each separately.

    Returns one row per ``WIDE_GRAIN`` group with every wide metric. A column named after each
    fact table holds the group's row count in that table.
    """
    return fact_daily.groupBy(*WIDE_GRAIN).agg(
        F.count("*").alias(LONG_FACT),
        *[
            F.max(fact.covers_row().cast("bigint")).alias(fact.name)
            for fact in WIDE_FACTS
        ],
        *[metric for fact in WIDE_FACTS for metric in _build_pivot_columns(fact)],
        *aggregates,
    )


def _build_pivot_columns(fact: WideFact) -> list[Column]:
    return pivot_max_aggregates(
        "metric_name", "metric_value", {name: name for name in fact.metrics}
    )
