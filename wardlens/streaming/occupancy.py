"""Live occupancy tables: regional pressure, traffic lights and cold-weather alerts.

Bed counts are the maximum values reported for each trust-day. Taking the maximum is idempotent and
order-independent, so late, duplicate or replayed reports need no special handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK
from wardlens.functions.rates import label_above
from wardlens.operators.joins import join_lookup
from wardlens.operators.reshape import pivot_max_aggregates, union_by_name
from wardlens.sources.scratch import briefly_staged, stage
from wardlens.sources.tables import Tables
from wardlens.streaming.live import LiveTable, distinct_dates, month_starts
from wardlens.thresholds import ALERT_RATE, COLD_DAY_C, HIGH_PRESSURE_RATE
from wardlens.views.context import trust_cities
from wardlens.views.days import (
    GA_MEASURES,
    TRUST_DAY_KEYS,
    filter_ga_reports,
    has_valid_occupancy,
    pivot_metrics,
    region_days,
    with_occupancy,
)

# Each light applies above its occupancy threshold. The default is green.
TRAFFIC_LIGHT_THRESHOLDS = {"red": ALERT_RATE, "amber": HIGH_PRESSURE_RATE}

_REPORT_COLUMNS = [*TRUST_DAY_KEYS, "metric_name", "metric_value"]
_BEDS_SCHEMA = (
    "report_date date, org_key bigint, ga_beds_open double, ga_beds_occupied double"
)


class RegionalPressure(LiveTable):
    """Bed counts and pressure per region-day, recomputed whenever a report for that day arrives."""

    SCHEMA = """
        report_date date, region_name string, region_beds_open double, region_beds_occupied double,
        region_occupancy_rate double, count_trusts_reporting bigint,
        count_trusts_high_pressure bigint
    """

    def __init__(self, spark: SparkSession, folder: str, dim_org: DataFrame):
        super().__init__(spark, folder)
        self._beds = self.table("trust_beds", _BEDS_SCHEMA, "report_date")
        self._regions = self.table("regional_pressure", self.SCHEMA, "report_date")
        self._dim_org = dim_org

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("org_key").isNotNull()).select(_REPORT_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with briefly_staged(_pivot_bed_reports(batch), "beds") as beds:
            dates = self._beds.merge(beds, _max_beds_per_trust_day)
        days = with_occupancy(self._beds.read(dates).join(self._dim_org, "org_key"))
        renames = {
            "ga_beds_open": "region_beds_open",
            "ga_beds_occupied": "region_beds_occupied",
        }
        self._regions.replace(region_days(days).withColumnsRenamed(renames))

    def read(self) -> DataFrame:
        return self._regions.read()


class TrafficLights(LiveTable):
    """Each trust's traffic light and seven-day average on its latest day with valid occupancy.

    That date only moves forward, so days outside its seven-day window can be evicted. The rest
    are stored in the status row, which keeps the state per trust small.

    A batch overwrites only the hash buckets that contain its trusts. The bucket count is set on
    the first run, by default from the number of trusts, and is persisted with the table.
    """

    TRUSTS_PER_BUCKET = 100_000
    SCHEMA = """
        org_key bigint, trust_code string, report_date date, occupancy_rate double, light string,
        occupancy_7day_avg double, previous_light string, bucket int,
        recent_days array<struct<report_date: date, ga_beds_open: double, ga_beds_occupied: double>>
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dim_org: DataFrame,
        buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        self._status = self.table("trust_status", self.SCHEMA, "bucket")
        self._codes = dim_org.select("org_key", "trust_code")
        self._buckets = self.lasting_number(
            "buckets", lambda: buckets or dim_org.count() // self.TRUSTS_PER_BUCKET + 1
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_ga_reports(stream)
            .filter(F.col("org_key").isNotNull())
            .select(_REPORT_COLUMNS)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def update_status(existing: DataFrame) -> DataFrame:
            recent_beds = existing.select("org_key", F.inline("recent_days"))
            return self._summarize(
                _max_beds_per_trust_day(union_by_name([recent_beds, beds]))
            )

        with briefly_staged(_pivot_bed_reports(batch), "beds") as beds:
            self._status.update(
                self._status.partitions_of(beds.select(self._bucket())), update_status
            )

    def read(self) -> DataFrame:
        return (
            self._status.read()
            .filter(F.col("light").isNotNull())
            .drop("bucket", "recent_days")
        )

    def _summarize(self, beds: DataFrame) -> DataFrame:
        rate = F.when(has_valid_occupancy(), F.col("ga_occupancy_rate"))
        age = F.col("age")
        valid_date = F.when(has_valid_occupancy(), F.col("report_date"))
        latest_date = F.max(valid_date).over(Window.partitionBy("org_key"))
        latest_rate, prev_rate = (F.max(F.when(age == lag, rate)) for lag in (0, 1))
        return (
            with_occupancy(beds)
            .select("*", latest_date.alias("newest"))
            .withColumn("age", F.datediff("newest", "report_date"))
            .filter(age.isNull() | (age < DAYS_PER_WEEK))
            .groupBy("org_key")
            .agg(
                F.max("newest").alias("report_date"),
                latest_rate.alias("occupancy_rate"),
                label_above(latest_rate, TRAFFIC_LIGHT_THRESHOLDS, "green").alias(
                    "light"
                ),
                F.avg(rate).alias("occupancy_7day_avg"),
                label_above(prev_rate, TRAFFIC_LIGHT_THRESHOLDS, "green").alias(
                    "previous_light"
                ),
                F.collect_list(F.struct("report_date", *GA_MEASURES)).alias(
                    "recent_days"
                ),
            )
            .join(self._codes, "org_key")
            .select("*", self._bucket())
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash("org_key"), self._buckets).alias("bucket")


class ColdPressureAlerts(LiveTable):
    """Alerts for trust-days with occupancy above 92% and mean temperature below 5 degrees Celsius.

    Bed and weather data can arrive in either order, and late data from either feed can invalidate
    an alert. Retracted alerts are soft-deleted by setting ``is_standing`` to false.
    """

    SCHEMA = """
        report_date date, org_key bigint, trust_code string, region_name string, city string,
        occupancy_rate double, temp_mean double, is_standing boolean
    """
    TEMPERATURE_SCHEMA = (
        "city string, obs_date date, total double, readings bigint, obs_month date"
    )

    def __init__(self, spark: SparkSession, folder: str, tables: Tables):
        super().__init__(spark, folder)
        self._beds = self.table("trust_beds", _BEDS_SCHEMA, "report_date")
        self._temperatures = self.table(
            "temperatures", self.TEMPERATURE_SCHEMA, "obs_month"
        )
        self._alerts = self.table("alerts", self.SCHEMA, "report_date")
        self._trusts = stage(trust_cities(tables).dropna(subset="city"), "trust-cities")

    @staticmethod
    def both_feeds(reports: DataFrame, weather: DataFrame) -> DataFrame:
        """Union the report and weather feeds into one input stream, so they share a checkpoint."""
        return union_by_name([reports, weather])

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_relevant = F.col("metric_name").isin(*GA_MEASURES.values()) | F.isnotnull(
            "temp_mean"
        )
        return stream.filter(is_relevant).select(
            *_REPORT_COLUMNS, "city", "obs_date", "temp_mean"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Aggregate both feeds in one pass: reports by trust-day and weather readings by city-day.
        aggregated = batch.groupBy(*TRUST_DAY_KEYS, "city", "obs_date").agg(
            *pivot_max_aggregates("metric_name", "metric_value", GA_MEASURES),
            F.sum("temp_mean").alias("total"),
            F.count("temp_mean").alias("readings"),
            F.trunc("obs_date", "month").alias("obs_month"),
            F.coalesce("report_date", "obs_date").alias("day"),
        )
        with briefly_staged(aggregated, "days") as days:
            self._temperatures.merge(
                days.filter(F.isnotnull("city")), self._add_up, batch_id
            )
            self._beds.merge(
                days.filter(F.isnotnull("org_key")), _max_beds_per_trust_day
            )
            dates = distinct_dates(days, "day")

        def update_alerts(existing: DataFrame) -> DataFrame:
            temperatures = self._temperatures.read(month_starts(dates))
            active = self._standing(self._beds.read(dates), temperatures)
            retracted = existing.join(active, TRUST_DAY_KEYS, "left_anti")
            return union_by_name(
                [active, retracted.withColumn("is_standing", F.lit(False))]
            )

        self._alerts.update(dates, update_alerts)

    def read(self) -> DataFrame:
        return self._alerts.read().filter("is_standing").drop("is_standing")

    def _standing(self, beds: DataFrame, temperatures: DataFrame) -> DataFrame:
        cold_days = temperatures.select(
            "city",
            F.col("obs_date").alias("report_date"),
            F.try_divide("total", "readings").alias("temp_mean"),
        ).filter(F.col("temp_mean") < COLD_DAY_C)
        high_occupancy = (
            with_occupancy(beds)
            .withColumnRenamed("ga_occupancy_rate", "occupancy_rate")
            .filter(F.col("occupancy_rate") > ALERT_RATE)
            .join(self._trusts, "org_key")
        )
        alerts = join_lookup(
            high_occupancy, cold_days, ["city", "report_date"], "inner", self._trusts
        )
        return alerts.withColumn("is_standing", F.lit(True))

    @staticmethod
    def _add_up(readings: DataFrame) -> DataFrame:
        return readings.groupBy("obs_month", "city", "obs_date").agg(
            F.sum("total").alias("total"), F.sum("readings").alias("readings")
        )


def _pivot_bed_reports(reports: DataFrame) -> DataFrame:
    return pivot_metrics(reports).select(*TRUST_DAY_KEYS, *GA_MEASURES)


def _max_beds_per_trust_day(beds: DataFrame) -> DataFrame:
    return beds.groupBy(*TRUST_DAY_KEYS).agg(
        *[F.max(measure).alias(measure) for measure in GA_MEASURES]
    )
