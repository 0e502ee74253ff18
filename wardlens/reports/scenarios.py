"""Regional what-if scenarios for a flu surge, early discharge around cold snaps, or both."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK
from wardlens.functions.rates import round_for_comparison, is_spike
from wardlens.operators.reshape import records
from wardlens.reports.actions import city_snaps
from wardlens.sources.tables import Tables
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds
from wardlens.views.context import with_trust_cities, with_city_days
from wardlens.views.days import has_valid_occupancy, trust_days
from wardlens.views.search import with_flu_interest

# Simulated bed counts are fractional, so rates are rounded to this precision for comparison.
_RATE_DECIMALS = 9


@dataclass(frozen=True)
class Interventions:
    """Scenario parameters: flu surge uplift and share of patients left after early discharge."""

    surge_share: float = 0.05
    discharge_factor: float = 0.92


DEFAULT_INTERVENTIONS = Interventions()


def winter_scenarios(
    tables: Tables,
    interventions: Interventions = DEFAULT_INTERVENTIONS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Simulate each region's bed-days, occupancy and high-pressure days under four scenarios.

    A surge applies on days with a week-over-week spike in flu searches. Early discharge applies
    from a cold snap's planning date to its end date. Each day is simulated independently. The
    scenarios are aggregated before unpivoting to avoid exploding the trust-day rows.
    """
    df = trust_days(with_trust_cities(tables)).filter(has_valid_occupancy())
    df = with_city_days(
        df, tables, _discharge_days(tables["weather"], thresholds.cold_day)
    )
    df = with_flu_interest(df, tables["trends"], "interest")
    df = with_flu_interest(
        df, tables["trends"], "earlier_interest", delay=DAYS_PER_WEEK
    )

    occupied = F.col("ga_beds_occupied")
    flu = F.col("flu_beds_occupied")
    is_surge = is_spike(
        F.col("interest"), F.col("earlier_interest"), thresholds.search_spike
    )
    surge_beds = F.when(
        is_surge & (flu > 0), flu * interventions.surge_share
    ).otherwise(0.0)
    retention_rate = F.when(
        F.col("discharges"), interventions.discharge_factor
    ).otherwise(1.0)
    scenarios = {
        "baseline": occupied,
        "flu_surge": occupied + surge_beds,
        "early_discharge": occupied * retention_rate,
        "combined": (occupied + surge_beds) * retention_rate,
    }
    high_pressure_days = {
        name: F.count_if(
            round_for_comparison(beds / F.col("ga_beds_open"), _RATE_DECIMALS)
            > thresholds.high_pressure
        )
        for name, beds in scenarios.items()
    }
    outcomes = records(
        {
            "scenario": name,
            "trust_days": F.count("*"),
            "bed_days": F.sum(beds),
            "occupancy_rate": F.sum(beds) / F.sum("ga_beds_open"),
            "high_pressure_days": high_pressure_days[name],
            "pressure_days_change": high_pressure_days[name]
            - high_pressure_days["baseline"],
        }
        for name, beds in scenarios.items()
    )
    regional_outcomes = df.groupBy("region_name").agg(outcomes.alias("outcomes"))
    return regional_outcomes.select("region_name", F.inline("outcomes"))


def _discharge_days(weather: DataFrame, threshold_c: float) -> DataFrame:
    dates = F.explode(F.sequence("planning_date", "end_date")).alias("obs_date")
    city_days_df = city_snaps(weather, threshold_c).select("city", dates).distinct()
    return city_days_df.withColumn("discharges", F.lit(True))
