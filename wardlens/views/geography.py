"""Map hospital regions to the cities used for their weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.joins import join_lookup
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.tables import literal_table

# England's hospital regions, as (region, weather city, is proxy, other cities).
ENGLAND_REGION_CITIES = [
    ("Midlands", "Birmingham", False, []),
    ("South West", "Bristol", False, []),
    ("North East and Yorkshire", "Leeds", False, []),
    ("North West", "Liverpool", False, ["Manchester"]),
    ("London", "London", False, []),
    ("South East", "London", True, []),
    ("East of England", "Norwich", False, []),
    ("Other", "Edinburgh", False, []),
]


def build_england_region_city(spark: SparkSession) -> DataFrame:
    """Build a default ``region_city`` table for England, for use when none is provided."""
    return literal_table(spark, ENGLAND_REGION_CITIES, SCHEMAS["region_city"])


def count_trusts_by_region(dim_org: DataFrame) -> DataFrame:
    """Count the distinct trust codes in each region."""
    return dim_org.groupBy("region_name").agg(
        F.count_distinct("trust_code").alias("trust_count")
    )


def get_weather_coverage(dim_org: DataFrame, region_city: DataFrame) -> DataFrame:
    """Return each region's weather city and coverage status, with unmapped regions first."""
    is_unmapped = F.col("city").isNull()
    coverage_status = (
        F.when(is_unmapped, "Unknown Coverage")
        .when(F.col("is_proxy"), F.format_string("Missing - Using %s as proxy", "city"))
        .otherwise(
            F.format_string("Covered - %s", F.concat_ws("/", "city", "other_cities"))
        )
    )
    return (
        count_trusts_by_region(dim_org)
        .join(region_city, "region_name", "left")
        .select(
            "region_name",
            "trust_count",
            F.col("city").alias("mapped_city"),
            F.when(is_unmapped, "NO MAPPING").otherwise("MAPPED").alias("status"),
            coverage_status.alias("weather_coverage_status"),
        )
        .orderBy(F.desc("status"), "region_name")
    )


def count_weather_records(weather: DataFrame, region_city: DataFrame) -> DataFrame:
    """Count weather records by region and city, excluding proxy mappings."""
    non_proxy_city = F.when(~F.col("is_proxy"), F.col("city"))
    cities = F.array_union(F.array(non_proxy_city), "other_cities")
    counts = weather.groupBy("city").agg(F.count("*").alias("weather_records"))
    region_city_pairs = region_city.select(
        "region_name", F.explode(cities).alias("city")
    )
    return join_lookup(region_city_pairs, counts, ["city"], "inner").select(
        "region_name", "city", "weather_records"
    )
