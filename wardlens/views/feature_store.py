"""Persisted feature tables that support incremental refresh."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import date_literal, is_among
from wardlens.operators.joins import join_lookup
from wardlens.operators.reshape import union_by_name
from wardlens.sources.scratch import briefly_staged, scratch_scope, stage
from wardlens.sources.stored import ClusteredTable, StoredTable
from wardlens.sources.tables import Tables
from wardlens.views.capacity import PRECEDING_ROWS, with_care_metrics, with_history
from wardlens.views.context import (
    enrich_with_city_weather,
    regional_weather,
    trust_cities,
    with_regional_search_interest,
)
from wardlens.views.days import (
    GA_MEASURES,
    TRUST_DAY_KEYS,
    pivot_metrics,
    trust_days,
    with_occupancy,
)


class FeatureStore:
    """Occupancy, its moving average and its lag per trust-day, partitioned by date.

    After any sequence of refreshes the table equals a full rebuild from all reports. Refreshes are
    idempotent because measures are aggregated with max. ``is_new`` flags the rows that were
    inserted after the initial load.
    """

    LABELS = ("trust_code",)
    MEASURES = tuple(GA_MEASURES)
    SCHEMA = """
        report_date date, org_key bigint, trust_code string, ga_beds_open double,
        ga_beds_occupied double, ga_occupancy_rate double, ga_occupancy_7day_avg double,
        ga_occupied_lag_1 double, is_new boolean
    """

    def __init__(self, spark: SparkSession, store_dir: str, dim_org: DataFrame):
        self._table = StoredTable(
            spark, f"{store_dir}/features", self.SCHEMA, "report_date"
        )
        self._dim_org = dim_org

    def build(self, reports: DataFrame) -> None:
        """Run the initial load of the feature table."""
        features = self._derive(self._trust_days(reports))
        self._table.replace(features.withColumn("is_new", F.lit(False)))

    def refresh(self, reports: DataFrame) -> None:
        """Upsert new, late-arriving and corrected reports, rewriting only changed partitions."""
        self._table.recover()
        with briefly_staged(self._trust_days(reports), "incoming-days") as incoming:
            dates = self._table.partitions_of(incoming)
            if dates:
                with briefly_staged(
                    self._changed_rows(incoming, dates), "changed-days"
                ) as changed:
                    self._table.upsert(changed, TRUST_DAY_KEYS)

    def read(self) -> DataFrame:
        """Read the current feature table."""
        return self._table.read()

    def _derive(self, df: DataFrame) -> DataFrame:
        """Add feature columns to trust-days that have the ``LABELS`` and ``MEASURES`` columns."""
        return with_history(with_occupancy(df), self._dim_org)

    def _changed_rows(self, incoming: DataFrame, dates: list) -> DataFrame:
        trust_codes = incoming.select("trust_code").distinct()
        org_keys = join_lookup(
            self._dim_org, trust_codes, ["trust_code"], "inner"
        ).select("org_key")
        row_struct = F.struct(*self._table.read().columns)
        existing = (
            self._table.read()
            .join(org_keys, "org_key", "left_semi")
            .withColumn("was", row_struct)
        )
        is_affected = F.col("report_date") >= date_literal(dates[0])
        combined = union_by_name(
            [
                _get_lookback_rows(existing.filter(~is_affected)),
                existing.filter(is_affected),
                incoming,
            ]
        )
        merged = combined.groupBy(*TRUST_DAY_KEYS, *self.LABELS).agg(
            *[F.max(measure).alias(measure) for measure in self.MEASURES],
            F.coalesce(F.max("is_new"), F.lit(True)).alias("is_new"),
            F.max("was").alias("was"),
        )
        has_changed = is_affected & ~row_struct.eqNullSafe(F.col("was"))
        return self._derive(merged).filter(has_changed).drop("was")

    def _trust_days(self, reports: DataFrame) -> DataFrame:
        daily_metrics = trust_days({"fact_daily": reports, "dim_org": self._dim_org})
        return daily_metrics.select(*TRUST_DAY_KEYS, *self.LABELS, *self.MEASURES)


class CapacityStore:
    """The full capacity view, persisted with the same guarantees as ``FeatureStore``.

    Adding a date to the date dimension populates search interest for every trust on that date. A
    refresh therefore recomputes entire partitions from stored measures and rejoins their context.
    """

    MEASURES = (*GA_MEASURES, "cc_beds_open", "cc_beds_occupied", "flu_beds_occupied")
    SCHEMA = """
        report_date date, org_key bigint, trust_code string, trust_name string, region_name string,
        ga_beds_open double, ga_beds_occupied double, ga_occupancy_rate double,
        is_high_pressure_event int, ga_occupancy_7day_avg double, ga_occupied_lag_1 double,
        cc_beds_open double, cc_beds_occupied double, cc_occupancy_rate double,
        flu_beds_occupied double, simulated_flu_beds_spike double, region_temp_mean double,
        region_rain_sum double, trend_ae_wait int, trend_cold_flu int, is_new boolean
    """

    def __init__(self, spark: SparkSession, store_dir: str, tables: Tables):
        path = f"{store_dir}/features"
        self._table = ClusteredTable(
            spark, path, self.SCHEMA, "report_date", "trust_code"
        )
        self._spark = spark
        self._tables = tables

    def build(self, reports: DataFrame) -> None:
        """Run the initial load of the feature table."""
        with scratch_scope(self._spark):
            self._table.replace(
                self._derive(self._measures(reports, is_new=False), reports)
            )

    def refresh(self, reports: DataFrame) -> None:
        """Upsert new, late-arriving and corrected reports, rewriting only changed partitions."""
        self._table.recover()
        dates = self._table.partitions_of(reports)
        if not dates:
            return
        existing = self.read()
        is_affected = F.col("report_date") >= date_literal(dates[0])
        incoming = self._measures(reports, is_new=True)
        merged = (
            union_by_name(
                [existing.filter(is_affected).select(incoming.columns), incoming]
            )
            .groupBy(*TRUST_DAY_KEYS)
            .agg(
                *[F.max(m).alias(m) for m in self.MEASURES],
                F.min("is_new").alias("is_new"),
            )
        )
        history = existing.filter(~is_affected).select(
            *TRUST_DAY_KEYS, "trust_code", *GA_MEASURES
        )
        with scratch_scope(self._spark):
            combined = stage(
                union_by_name([merged, _get_lookback_rows(history).drop("trust_code")]),
                "merged-days",
            )
            features = (
                self._derive(combined, combined)
                .filter(is_affected)
                .select(existing.columns)
            )
            recomputed = stage(features, "renewed-days")
            changed_digests = _compute_partition_digests(
                recomputed
            ) - _compute_partition_digests(existing.filter(is_affected))
            if changed_digests:
                self._table.replace(
                    recomputed.filter(
                        is_among("report_date", [d[0] for d in changed_digests])
                    )
                )

    def read(self) -> DataFrame:
        """Read the current feature table."""
        return self._table.read()

    def _measures(self, reports: DataFrame, is_new: bool) -> DataFrame:
        daily_metrics = pivot_metrics(reports)
        return daily_metrics.select(
            *TRUST_DAY_KEYS, *self.MEASURES, F.lit(is_new).alias("is_new")
        )

    def _derive(self, df: DataFrame, superset: DataFrame) -> DataFrame:
        """Add trust attributes, context and features, dropping rows with no ``dim_org`` match."""
        trusts = stage(
            trust_cities(self._tables).withColumn("known", F.lit(True)), "trust-cities"
        )
        enriched = enrich_with_city_weather(
            df, trusts, regional_weather(self._tables), superset
        )
        # Sort by trust so that its repeated names compress well in the with_history shuffle.
        matched = enriched.filter("known").sortWithinPartitions("org_key")
        features = with_history(with_occupancy(matched), self._tables["dim_org"])
        return with_care_metrics(with_regional_search_interest(features, self._tables))


def _compute_partition_digests(features: DataFrame) -> set[tuple]:
    """Return (date, row count, checksum) tuples. Rows are hashed as JSON so null position matters."""
    row_hash = F.xxhash64(F.to_json(F.struct(*features.columns))).cast("decimal(38, 0)")
    digests = features.groupBy("report_date").agg(F.count("*"), F.sum(row_hash))
    return set(map(tuple, digests.collect()))


def _get_lookback_rows(history: DataFrame) -> DataFrame:
    """Return each trust code's latest rows for window lookback. Spark limits them pre-shuffle."""
    newest_first = Window.partitionBy("trust_code").orderBy(
        *map(F.desc, TRUST_DAY_KEYS)
    )
    ranked = history.withColumn("age", F.row_number().over(newest_first))
    return ranked.filter(F.col("age") <= PRECEDING_ROWS).drop("age")
