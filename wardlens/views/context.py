"""Enrich DataFrames that have a ``report_date`` and a region with weather and search interest.

Both sources are aggregated to daily grain and then left joined, so duplicate source rows never
fan out a trust-day, and missing context never drops one.
"""

from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.clustering import cluster
from wardlens.operators.joins import (
    WEIGHT,
    join_by_date,
    join_salted_by_counts,
    join_lookup,
    join_salted_by_members,
)
from wardlens.sizing import fits_broadcast
from wardlens.sources.scratch import stage
from wardlens.sources.tables import Tables
from wardlens.views import search

_REGIONAL_SEARCHES = {
    name: search.KEYWORDS[name] for name in ("trend_ae_wait", "trend_cold_flu")
}


def daily_city_weather(weather: DataFrame) -> DataFrame:
    """Average ``temp_mean`` and ``rain_sum`` by ``city`` and ``obs_date``."""
    return weather.groupBy("city", "obs_date").agg(
        F.avg("temp_mean").alias("temp_mean"), F.avg("rain_sum").alias("rain_sum")
    )


def trust_cities(tables: Tables) -> DataFrame:
    """Return the organisation dimension with each region's weather ``city``."""
    return _with_weather_city(tables["dim_org"], tables)


def with_trust_cities(tables: Tables) -> Tables:
    """Pre-join ``city`` to ``dim_org`` if joining it to trust-days would require a shuffle."""
    if fits_broadcast(tables["region_city"]):
        return tables
    return ChainMap({"dim_org": trust_cities(tables)}, tables)


def with_city_days(
    df: DataFrame, tables: Tables, daily_weather: DataFrame, on: str = "report_date"
) -> DataFrame:
    """Join ``daily_weather`` to trust-days or region-days by city and the date column ``on``."""
    lookup = daily_weather.withColumnRenamed("obs_date", on)
    with_city = _with_weather_city(df, tables)
    return join_salted_by_members(
        with_city, lookup, ["city", on], trust_cities(tables)
    ).drop("city")


def enrich_with_city_weather(
    reports: DataFrame,
    trusts: DataFrame,
    daily_weather: DataFrame,
    superset: DataFrame | None = None,
    together: Sequence[str] = (),
    thin_out: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left join ``trusts`` (from ``trust_cities``) and their weather to reports or trust-days.

    Weather is first filtered to the report dates. Unless both lookups can be broadcast, they are
    combined per trust and month, so the reports are shuffled once and trust names aren't shuffled
    for every day. Pass ``superset`` to take the dates and trusts from a DataFrame that is cheaper
    to scan. For ``together`` and ``thin_out``, see ``join_salted_by_counts``.
    """
    source = reports if superset is None else superset
    dates = source.select("report_date").distinct()
    lookup = daily_weather.withColumnRenamed("obs_date", "report_date")
    lookup = stage(
        join_by_date(lookup, dates, "report_date", "left_semi"), "reported-weather"
    )
    if fits_broadcast(trusts) and fits_broadcast(lookup):
        filtered = thin_out(cluster(reports, together) if together else reports)
        joined = join_lookup(filtered, trusts, ["org_key"])
        return join_lookup(joined, lookup, ["city", "report_date"]).drop("city")

    month = F.trunc("report_date", "month").alias("_month")
    key_counts = stage(
        source.groupBy("org_key", month).agg(F.count("*").alias(WEIGHT)), "volumes"
    )
    city_months = (
        lookup.groupBy("city", "report_date")
        .agg(
            F.collect_list(F.struct(*lookup.drop("city", "report_date").columns)).alias(
                "rows"
            )
        )
        .groupBy("city", month)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("report_date", "rows"))).alias(
                "_weather"
            )
        )
    )
    trust_months = key_counts.drop(WEIGHT).join(trusts, "org_key")
    monthly_lookup = join_salted_by_members(
        trust_months, city_months, ["city", "_month"], trusts
    ).drop("city")
    joined = join_salted_by_counts(
        reports.select("*", month), monthly_lookup, key_counts, together, thin_out
    )
    weather = F.inline_outer(F.try_element_at("_weather", "report_date"))
    return joined.select(*joined.drop("_month", "_weather").columns, weather)


def with_temperature(
    df: DataFrame, tables: Tables, output_col: str, on: str = "report_date"
) -> DataFrame:
    """Add the region's mean temperature on the date in column ``on``."""
    daily_temps = daily_city_weather(tables["weather"]).select(
        "city", "obs_date", F.col("temp_mean").alias(output_col)
    )
    return with_city_days(df, tables, daily_temps, on)


def regional_weather(tables: Tables) -> DataFrame:
    """Return ``daily_city_weather`` with columns ``region_temp_mean`` and ``region_rain_sum``."""
    renames = {"temp_mean": "region_temp_mean", "rain_sum": "region_rain_sum"}
    return daily_city_weather(tables["weather"]).withColumnsRenamed(renames)


def with_regional_weather(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``region_temp_mean`` and ``region_rain_sum``."""
    return with_city_days(df, tables, regional_weather(tables))


def with_regional_search_interest(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``trend_ae_wait`` and ``trend_cold_flu``, for known regions and calendar dates only."""
    interest = search.compute_daily_interest(tables["trends"], _REGIONAL_SEARCHES)
    interest = search.filter_calendar_dates(interest, tables["dim_date"], "report_date")
    has_region = F.col("region_name").isNotNull()
    return join_by_date(df, interest, "report_date").withColumns(
        {name: F.when(has_region, F.col(name)) for name in _REGIONAL_SEARCHES}
    )


def with_regional_context(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the regional weather and search interest columns."""
    return with_regional_search_interest(with_regional_weather(df, tables), tables)


def _with_weather_city(df: DataFrame, tables: Tables) -> DataFrame:
    if "city" in df.columns:
        return df
    cities = tables["region_city"].select("region_name", "city")
    return join_lookup(df, cities, ["region_name"], skewed_like=tables["dim_org"])
