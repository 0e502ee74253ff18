"""Report queries over a table directory. Each reads only the tables and columns it needs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.reports import (
    actions,
    regions,
    scenarios,
    settings,
    signals,
    system,
    trusts,
)
from wardlens.sources.scratch import stage
from wardlens.sources.tables import TableFolder
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds
from wardlens.views import context
from wardlens.views.days import (
    drop_non_ga_measures,
    region_days,
    trust_days,
    get_valid_trust_days,
)


def daily_system_pressure(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the daily system-wide overview for an operations centre, latest date first."""
    tables = TableFolder(spark, data_dir)
    partial_aggs = system.overview_partial_aggregates(trust_days(tables, thresholds))
    return system.merge_overview_aggregates(
        context.with_regional_context(partial_aggs, tables)
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly changes in occupied beds and mean regional occupancy, latest week first."""
    return system.weekly_change(region_days(trust_days(TableFolder(spark, data_dir))))


def executive_kpis(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return overall occupancy, the share of trusts above 92% and the peak region-day."""
    return system.headline_figures(
        trust_days(TableFolder(spark, data_dir)), thresholds.alert
    )


def weekly_region_ranking(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank regions each week by occupancy and by high-pressure trust-days."""
    tables = TableFolder(spark, data_dir)
    many_regions = regions.has_many_regions(tables["dim_org"])
    return regions.weekly_ranking(
        region_days(trust_days(tables, thresholds)), many_regions
    )


def regional_risk_summary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each region's risk level and number of days above 92% occupancy."""
    region_days_df = region_days(trust_days(TableFolder(spark, data_dir)))
    return regions.risk_summary(region_days_df, thresholds.alert)


def seasonal_occupancy_profile(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate occupancy by region, season, month and weekday."""
    tables = TableFolder(spark, data_dir)
    return regions.seasonal_profile(
        get_valid_trust_days(tables, thresholds), tables["dim_date"]
    )


def infection_bed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region's occupied beds used by flu and RSV patients."""
    return regions.infection_share(trust_days(TableFolder(spark, data_dir)))


def year_on_year_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional occupancy with the same weekday a year earlier, using matched trusts."""
    return regions.year_on_year(get_valid_trust_days(TableFolder(spark, data_dir)))


def trust_vs_region(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Benchmark each trust's daily occupancy against its region's."""
    trust_days_df = drop_non_ga_measures(trust_days(TableFolder(spark, data_dir)))
    return trusts.compare_to_region(
        stage(trust_days_df, "trust-days"), thresholds.peer_tolerance
    )


def high_pressure_spells(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each trust's runs of consecutive days above 85% occupancy."""
    return trusts.pressure_spells(
        get_valid_trust_days(TableFolder(spark, data_dir), thresholds)
    )


def top_pressured_trusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trusts by occupancy for each region and week."""
    return trusts.top_trusts_by_occupancy(
        get_valid_trust_days(TableFolder(spark, data_dir))
    )


def service_load_by_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and peak daily values for each trust, service and metric."""
    return trusts.service_load(TableFolder(spark, data_dir))


def early_warning_signals(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag region-days where flu search interest spiked a week earlier."""
    tables = TableFolder(spark, data_dir)
    region_days_df = context.with_regional_search_interest(
        region_days(trust_days(tables)), tables
    )
    return signals.early_warnings(region_days_df, thresholds.search_spike)


def temperature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean critical care, flu and general bed demand by temperature band."""
    tables = TableFolder(spark, data_dir)
    region_days_df = context.with_regional_weather(
        region_days(trust_days(tables)), tables
    )
    return signals.demand_by_temperature(region_days_df)


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate critical care demand with lagged temperature, and flu with lagged searches."""
    tables = TableFolder(spark, data_dir)
    return signals.correlation_by_lag(region_days(trust_days(tables)), tables)


def signal_hit_rate(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the share of flu search spikes followed by more flu patients a week later."""
    tables = TableFolder(spark, data_dir)
    region_days_df = region_days(trust_days(tables))
    return signals.spike_hit_rate(
        region_days_df, tables["trends"], factor=thresholds.search_spike
    )


def threshold_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return alerts for region-days above 92% or 95% occupancy, or below 5 degrees Celsius."""
    tables = TableFolder(spark, data_dir)
    region_days_df = context.with_regional_weather(
        region_days(trust_days(tables)), tables
    )
    return actions.regional_alerts(region_days_df, thresholds)


def cold_snap_planning(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each region's cold snaps and their discharge planning start dates."""
    tables = TableFolder(spark, data_dir)
    return actions.cold_snaps(
        tables["weather"], tables["region_city"], thresholds.cold_day
    )


def plan_regional_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan daily patient transfers from regions above 95% occupancy to those with spare beds."""
    return actions.transfer_plan(get_valid_trust_days(TableFolder(spark, data_dir)))


def patient_flow_by_pressure(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate A&E closures and diverts, long stays and norovirus closures by occupancy band."""
    return regions.flow_by_pressure(TableFolder(spark, data_dir), thresholds)


def compare_alert_settings(
    spark: SparkSession,
    data_dir: str,
    thresholds_by_rule: Mapping[str, Sequence[float]] = settings.DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the rows flagged by each alert rule at its default and alternative thresholds."""
    return settings.compare_settings(TableFolder(spark, data_dir), thresholds_by_rule)


def simulate_winter_scenarios(
    spark: SparkSession,
    data_dir: str,
    interventions: scenarios.Interventions = scenarios.DEFAULT_INTERVENTIONS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Simulate regional bed-days and pressure with flu surge, early discharge, both or neither."""
    return scenarios.winter_scenarios(
        TableFolder(spark, data_dir), interventions, thresholds
    )
