"""Incremental warehouse loads, with cost roughly proportional to the size of each extract."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.ingest import cleaning
from wardlens.session import run_concurrently
from wardlens.sources import filesystem
from wardlens.sources.formats import write_parquet
from wardlens.sources.scratch import briefly_staged
from wardlens.sources.stored import WholeTable
from wardlens.sources.tables import TableFolder, Tables
from wardlens.views.feature_store import CapacityStore
from wardlens.warehouse import dimensions
from wardlens.warehouse.facts import build_long_fact
from wardlens.warehouse.merges import CurrentBedValues

_DIMENSIONS = ("dim_org", "dim_service", "dim_date")
_LOOKUPS = ("metric_map", "region_city", "weather", "trends")


class StoredWarehouse:
    """A table folder that supports every query, plus its current values and capacity features.

    Facts are partitioned by ``delivery``, a content hash of the delivered rows. Every update step
    is idempotent, so an interrupted update can be rerun safely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def is_started(self) -> bool:
        """Return whether ``start`` has completed."""
        return filesystem.exists(self._spark, f"{self._folder}/_started")

    def start(self, tables: Tables) -> None:
        """Copy an existing warehouse and build its derived tables, unless already initialised."""
        if self.is_started():
            return
        self._claim_folder()
        facts = tables["fact_daily"]
        copy_tasks = [
            partial(self._save, tables[n], f"{n}.parquet")
            for n in (*_DIMENSIONS, *_LOOKUPS)
        ]
        build_tasks = [
            partial(CapacityStore(self._spark, self._folder, tables).build, facts),
            partial(CurrentBedValues(self._spark, self._folder).add_warehouse, facts),
            partial(self._save, facts, "fact_daily.parquet/delivery=first"),
            partial(self._save, _max_keys(tables), "first_keys.parquet"),
        ]
        run_concurrently(self._spark, build_tasks + copy_tasks)
        filesystem.touch(self._spark, f"{self._folder}/_started")

    def apply(self, bed_extract: DataFrame) -> None:
        """Extend the dimensions, append the facts, and update the current values and features.

        Existing keys are preserved, and dates before the extract's earliest date aren't rewritten.
        """
        if not self.is_started():
            raise ValueError(f"{self._folder} holds no stored warehouse")
        metric_map = TableFolder(self._spark, self._folder)["metric_map"]
        cleaned = cleaning.clean_extract(bed_extract, metric_map)
        with briefly_staged(cleaned, "delivery") as readings:
            self._extend_dimensions(bed_extract, readings)
            tables = TableFolder(self._spark, self._folder)
            keyed = readings
            # Join services first to keep their names out of any shuffle by organisation.
            for name, key in (("dim_service", "service_key"), ("dim_org", "org_key")):
                deduped_dim = dimensions.deduplicate_by_latest_key(tables[name], key)
                keyed = dimensions.with_surrogate_key(
                    keyed, deduped_dim, key, skewed_like=readings
                )
            facts = self._save(
                build_long_fact(keyed),
                f"fact_daily.parquet/delivery={_content_fingerprint(readings)}",
            )

        update_tasks = [
            partial(CurrentBedValues(self._spark, self._folder).add_revisions, facts),
            partial(CapacityStore(self._spark, self._folder, tables).refresh, facts),
        ]
        run_concurrently(self._spark, update_tasks)

    def features(self) -> DataFrame:
        """Return capacity features. ``previous_key`` and ``is_new`` refer to the initial load."""
        store = CapacityStore(
            self._spark, self._folder, TableFolder(self._spark, self._folder)
        )
        features, key = store.read(), F.col("org_key")
        previous_key = F.when(key <= F.lit(self._first_keys()["known_org_key"]), key)
        other_cols = features.drop("report_date", "org_key").columns
        return features.select(
            "report_date", key, previous_key.alias("previous_key"), *other_cols
        )

    def _claim_folder(self) -> None:
        """Mark the folder as initialising, or raise if unrelated tables could be overwritten."""
        names = filesystem.list_names(self._spark, self._folder)
        if "_starting" not in names and any(
            name.endswith(".parquet") for name in names
        ):
            raise ValueError(
                f"{self._folder} already holds tables; store the warehouse elsewhere"
            )
        filesystem.touch(self._spark, f"{self._folder}/_starting")

    def _extend_dimensions(self, bed_extract: DataFrame, readings: DataFrame) -> None:
        """Add new dimension members. New keys also exceed orphan fact keys, to prevent reuse."""
        dim_org, dim_service, dim_date = (
            WholeTable(self._spark, self._folder, name) for name in _DIMENSIONS
        )
        initial_max_keys = self._first_keys()

        def add_members(table: WholeTable, source_df: DataFrame, key: str) -> None:
            existing = table.read()
            new_members = dimensions.build_new_members(
                existing, source_df, key, above=initial_max_keys[key]
            )
            table.replace(existing.unionByName(new_members))

        def add_dates() -> None:
            existing = dim_date.read()
            new_dates = dimensions.build_date_dimension(readings).join(
                existing, "cal_date", "left_anti"
            )
            dim_date.replace(existing.unionByName(new_dates))

        trust_rows = cleaning.keep_trust_rows(cleaning.trim_identity(bed_extract))
        run_concurrently(
            self._spark,
            [
                partial(add_members, dim_org, trust_rows, "org_key"),
                partial(add_members, dim_service, readings, "service_key"),
                add_dates,
            ],
        )

    def _first_keys(self) -> dict[str, int | None]:
        return (
            self._spark.read.parquet(f"{self._folder}/first_keys.parquet")
            .first()
            .asDict()
        )

    def _save(self, df: DataFrame, path: str) -> DataFrame:
        return write_parquet(df, f"{self._folder}/{path}")


def _max_keys(tables: Tables) -> DataFrame:
    max_org_key = tables["dim_org"].agg(F.max("org_key")).scalar()
    max_fact_keys = tables["fact_daily"].agg(
        *[F.max(key).alias(key) for key in ("org_key", "service_key")]
    )
    return max_fact_keys.withColumn("known_org_key", max_org_key)


def _content_fingerprint(readings: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order."""
    hash_sum = F.sum(
        F.xxhash64(F.struct(*sorted(readings.columns))).cast("decimal(38, 0)")
    )
    row_count, checksum = readings.agg(F.count("*"), F.zeroifnull(hash_sum)).first()
    return f"{row_count}-rows-{int(checksum) % 2**64:016x}"
