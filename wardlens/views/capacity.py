"""The capacity view: bed counts, rates, history and regional context per trust-day."""

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK
from wardlens.functions.rates import occupancy_rate, scenario_uplift
from wardlens.operators.joins import join_lookup
from wardlens.operators.series import (
    calendar_window,
    value_at_day_offset,
    with_trailing_rows,
)
from wardlens.sources.tables import Tables
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds
from wardlens.views.context import with_trust_cities, with_regional_context
from wardlens.views.days import CONTEXT_COLUMNS, TRUST_DAY_KEYS, trust_days

# The moving average covers the current row and this many preceding rows.
PRECEDING_ROWS = 6

CALENDAR_LAGS = (1, 7, 14)

# A trust code has one row per day and organisation key. Up to this many keys, its history fits in
# one task. Hot codes with more, such as placeholders, have each day split into blocks of keys.
MAX_KEYS_PER_CODE = 100
KEYS_PER_BLOCK = 100_000

MODEL_FEATURES = [
    *TRUST_DAY_KEYS,
    "trust_code",
    "region_name",
    "ga_beds_occupied",
    "ga_beds_open",
    "ga_occupancy_rate",
    "is_high_pressure_event",
    "ga_occupancy_7day_avg",
    "ga_occupied_lag_1",
    "region_temp_mean",
    "trend_cold_flu",
    "current_flu_beds",
    "simulated_flu_beds_spike",
]


def capacity_view(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per trust-day with all the columns that dashboards and reports need."""
    days = trust_days(with_trust_cities(tables), thresholds)
    return with_capacity_columns(days, tables, thresholds).select(
        *TRUST_DAY_KEYS,
        "trust_code",
        "trust_name",
        "region_name",
        "ga_beds_open",
        "ga_beds_occupied",
        "ga_occupancy_rate",
        "is_high_pressure_event",
        "ga_occupancy_7day_avg",
        "ga_occupied_lag_1",
        "cc_beds_open",
        "cc_beds_occupied",
        "cc_occupancy_rate",
        "flu_beds_occupied",
        "simulated_flu_beds_spike",
        *CONTEXT_COLUMNS,
    )


def with_capacity_columns(
    days: DataFrame, tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add history, regional context, the critical care rate and the flu scenario to trust-days."""
    enriched = with_regional_context(with_history(days, tables["dim_org"]), tables)
    return with_care_metrics(enriched, thresholds)


def with_care_metrics(
    days: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the critical care occupancy rate and the simulated flu bed count."""
    cc_rate = occupancy_rate(F.col("cc_beds_occupied"), F.col("cc_beds_open"))
    flu_spike = scenario_uplift(F.col("flu_beds_occupied"), thresholds.flu_scenario)
    return days.withColumns(
        {"cc_occupancy_rate": cc_rate, "simulated_flu_beds_spike": flu_spike}
    )


def model_features(capacity: DataFrame) -> DataFrame:
    """Select the model training features from the capacity view."""
    renamed = capacity.withColumnRenamed("flu_beds_occupied", "current_flu_beds")
    return renamed.select(MODEL_FEATURES)


def with_history(days: DataFrame, dim_org: DataFrame) -> DataFrame:
    """Add the moving average of the occupancy rate and the lagged occupied bed count.

    The window is partitioned by trust code, so history is preserved when a trust is renamed. It is
    row-based and therefore spans date gaps; see ``calendar_features`` for the date-based version.

    To handle skew, only hot trust codes are sorted in blocks. The dimension is checked first, so
    the query plan omits that branch when there are none.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-PRECEDING_ROWS, 0)
        return {
            "ga_occupancy_7day_avg": F.avg("ga_occupancy_rate").over(trailing_window),
            "ga_occupied_lag_1": F.lag("ga_beds_occupied").over(window),
        }

    add_history = partial(
        with_trailing_rows,
        by=["trust_code"],
        order=TRUST_DAY_KEYS,
        reach=PRECEDING_ROWS,
        columns=build_columns,
    )
    hot_codes = _hot_trust_codes(dim_org)
    if hot_codes.isEmpty():
        return add_history(days)

    block = F.width_bucket("org_key", "first_key", F.col("last_key") + 1.0, "blocks")
    hot_orgs = join_lookup(dim_org, hot_codes, ["trust_code"], "inner")
    tagged = days.join(
        hot_orgs.select("org_key", block.alias("key_block")), "org_key", "left"
    )
    tagged = tagged.select(*days.columns, "key_block")
    is_hot = F.isnotnull("key_block")
    hot_history = add_history(
        tagged.filter(is_hot), block=F.struct("report_date", "key_block")
    )
    return (
        add_history(tagged.filter(~is_hot)).unionByName(hot_history).drop("key_block")
    )


def _hot_trust_codes(dim_org: DataFrame) -> DataFrame:
    code_stats = dim_org.groupBy("trust_code").agg(
        F.count("*").alias("keys"),
        F.min("org_key").alias("first_key"),
        F.max("org_key").alias("last_key"),
        F.ceil(F.count("*") / KEYS_PER_BLOCK).alias("blocks"),
    )
    return code_stats.filter(F.col("keys") > MAX_KEYS_PER_CODE)


def calendar_features(days: DataFrame) -> DataFrame:
    """Compute a moving average and lags per organisation key, based on calendar days."""
    date_window = calendar_window(["org_key"], "report_date")
    trailing_week = date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return days.select(
        *TRUST_DAY_KEYS,
        "ga_occupancy_rate",
        F.avg("ga_occupancy_rate").over(trailing_week).alias("occupancy_7day_avg"),
        F.count("ga_occupancy_rate").over(trailing_week).alias("days_in_window"),
        *[
            value_at_day_offset("ga_beds_occupied", -lag, date_window).alias(
                f"occupied_lag_{lag}"
            )
            for lag in CALENDAR_LAGS
        ],
    )
