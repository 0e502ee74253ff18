"""Views at the grain of the long fact table: one row per reported value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import join_by_date, join_lookup
from wardlens.sources.scratch import stage
from wardlens.sources.tables import Tables
from wardlens.views.context import enrich_with_city_weather, trust_cities
from wardlens.views.search import expand_weeks_to_days

_WEATHER_COLUMNS = ["temp_mean", "rain_sum", "wind_speed_max"]


def enrich_readings(tables: Tables) -> DataFrame:
    """Enrich every reading with its organisation, local weather and weekly search interest.

    Rows are neither filtered nor deduplicated: unmatched readings are kept, and duplicate weather
    rows or overlapping weeks fan out to one row per match.
    """
    readings = tables["fact_daily"].select(
        "report_date", "org_key", "metric_name", "metric_value"
    )
    weather = tables["weather"].select("city", "obs_date", *_WEATHER_COLUMNS)
    daily_interest = expand_weeks_to_days(tables["trends"], tables["dim_date"])

    enriched = enrich_with_city_weather(
        readings, stage(trust_cities(tables), "trust-cities"), weather
    )
    interest_lookup = daily_interest.withColumnRenamed("cal_date", "report_date")
    return join_by_date(enriched, interest_lookup, "report_date").select(
        "report_date",
        "trust_code",
        "trust_name",
        "region_name",
        "metric_name",
        "metric_value",
        *_WEATHER_COLUMNS,
        "trend_ae_wait",
        "trend_cold_flu",
        "trend_fever",
    )


def fill_with_regional_mean(fact_daily: DataFrame) -> DataFrame:
    """Impute null values with the mean for their date, region and metric, where available.

    Only rows with a null value are joined to the means, so the other rows avoid a shuffle.
    """
    group_keys = ["report_date", "region_name", "metric_name"]
    columns = ["report_date", "org_key", "trust_code", "region_name", "metric_name"]
    is_missing = F.col("metric_value").isNull()

    non_null = fact_daily.filter(~is_missing).withColumnRenamed(
        "metric_value", "filled_value"
    )
    means = non_null.groupBy(*group_keys).agg(
        F.avg("filled_value").alias("filled_value")
    )
    imputed = join_lookup(
        fact_daily.filter(is_missing).select(columns), means, group_keys
    )
    return non_null.select(
        *columns, "filled_value", F.lit(False).alias("is_imputed")
    ).unionByName(imputed.withColumn("is_imputed", F.col("filled_value").isNotNull()))
