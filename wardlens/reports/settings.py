"""Sensitivity analysis for tuning alert rule thresholds."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.rates import (
    NORMAL_RANGE,
    classify_deviation,
    round_for_comparison,
    is_spike,
)
from wardlens.operators.reshape import aggregate_to_rows, union_by_name
from wardlens.reports.signals import EARLIER_TREND, RECENT_TREND, early_warnings
from wardlens.reports.trusts import compare_to_region
from wardlens.sources.scratch import stage
from wardlens.sources.tables import Tables
from wardlens.thresholds import DEFAULT_THRESHOLDS
from wardlens.views.context import with_regional_context
from wardlens.views.days import filter_known_regions, region_days, trust_days

# Candidate thresholds for each rule. The first value is the baseline for comparison.
DEFAULT_SETTINGS = {
    "high_pressure": (DEFAULT_THRESHOLDS.high_pressure, 0.9, 0.95),
    "peer_deviation": (DEFAULT_THRESHOLDS.peer_tolerance, 0.02, 0.1),
    "search_spike": (DEFAULT_THRESHOLDS.search_spike, 1.1, 1.5),
    "trust_mean": (DEFAULT_THRESHOLDS.alert, 0.9, 0.95),
    "regional_occupancy": (DEFAULT_THRESHOLDS.alert, 0.9, 0.95),
    "cold_day": (DEFAULT_THRESHOLDS.cold_day, 0.0, 10.0),
}

Test = Callable[[float], Column]


def compare_settings(
    tables: Tables, settings: Mapping[str, Sequence[float]] = DEFAULT_SETTINGS
) -> DataFrame:
    """Return tested and flagged row counts per rule and threshold, with the change from baseline.

    The fact table is read once, and all thresholds for a rule are evaluated in a single pass.
    """
    if unknown_rules := settings.keys() - DEFAULT_SETTINGS.keys():
        raise ValueError(f"There is no alert rule {' or '.join(sorted(unknown_rules))}")
    if not settings or not all(settings.values()):
        raise ValueError("Give at least one rule, and at least one setting for each")
    rules = _rules(tables)
    return union_by_name(
        _count_flags(name, *rules[name], values) for name, values in settings.items()
    )


def _rules(tables: Tables) -> dict[str, tuple[DataFrame, Test]]:
    """Map each rule name to the input DataFrame and predicate used by its report."""
    trust_days_df = stage(trust_days(tables), "trust-days")
    region_days_df = stage(
        with_regional_context(filter_known_regions(region_days(trust_days_df)), tables),
        "region-days",
    )
    means = (
        trust_days_df.groupBy("trust_code")
        .agg(F.avg("ga_occupancy_rate").alias("mean"))
        .dropna()
    )
    trust_rate = F.col("trust_occupancy")
    region_rate = F.col("regional_average")
    return {
        "high_pressure": (
            trust_days_df,
            lambda rate: F.col("ga_occupancy_rate") > rate,
        ),
        "peer_deviation": (
            compare_to_region(trust_days_df),
            lambda tolerance: classify_deviation(trust_rate, region_rate, tolerance)
            != NORMAL_RANGE,
        ),
        "search_spike": (
            early_warnings(region_days_df),
            lambda factor: is_spike(F.col(RECENT_TREND), F.col(EARLIER_TREND), factor),
        ),
        "trust_mean": (means, lambda rate: round_for_comparison(F.col("mean")) > rate),
        "regional_occupancy": (
            region_days_df,
            lambda rate: F.col("region_occupancy_rate") > rate,
        ),
        "cold_day": (
            region_days_df,
            lambda threshold_c: F.col("region_temp_mean") < threshold_c,
        ),
    }


def _count_flags(
    rule: str, df: DataFrame, predicate: Test, settings: Sequence[float]
) -> DataFrame:
    flag_counts = {
        float(setting): F.count_if(predicate(setting)) for setting in settings
    }
    return aggregate_to_rows(
        df,
        (
            {
                "rule": rule,
                "setting": setting,
                "is_default": setting == settings[0],
                "tested": F.count("*"),
                "flagged": count,
                "flagged_share": F.try_divide(count, F.count("*")),
                "change_from_default": count - flag_counts[settings[0]],
            }
            for setting, count in flag_counts.items()
        ),
    )
