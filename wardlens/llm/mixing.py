"""Mixing sources to target weights by Poisson replication. Built-in functions only."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import let
from wardlens.llm.frames import (
    pack_row_struct,
    join_skewed_groups,
    materialize,
    unpack_row_struct,
)
from wardlens.sizing import shuffle_partitions

# Gives a source its weight, from its name and its amount of data. Weights need not sum to 1.
Weighting = Callable[[Column, Column], Column]

# Up to this repetition rate, a document's copies are made by the task that reads it.
MAX_RATE_IN_PLACE = 8


def fixed_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Weights by name. Every other source, the null one included, weighs ``others``."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("A weight can't be negative")

    def weigh(source: Column, _amount: Column) -> Column:
        names = F.lit(list(weights)).cast("array<string>")
        values = F.lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(names, values), source), F.lit(others)
        )

    return weigh


def tempered_weights(exponent: float = 0.5) -> Weighting:
    """Weights in proportion to a power of the amounts: 1 keeps the shares, 0 makes them equal."""
    return lambda _source, amount: F.pow(amount, exponent)


def character_count() -> Column:
    """An amount to mix by: ``n_chars``, or the text's length where that is missing."""
    return F.coalesce("n_chars", F.length("text"))


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    amount: Column | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat or omit documents so that each ``source`` gets its share, and shuffle them all.

    Shares are of ``amount``, such as a count of tokens, or else of documents. The result is
    expected to hold ``epochs`` times the input's amount. Each document occurs a Poisson number of
    times, whose mean is its source's target amount over its present one. The number comes from a
    hash of ``seed`` and ``doc_id``, so retries and other partitionings give the same rows.

    Returns the input's columns with ``copy`` (from 0) and ``shuffle_key``, ordered by the latter.
    These replace any columns of the same names.

    Null is one source. A null, zero or negative amount counts as 1. A row without an id draws by
    its text, and rows that share an id draw alike. Texts pass unchanged, null or not. An empty
    table, or weights that are all 0, give no rows.
    """
    rows = pack_row_struct(
        docs,
        F.struct(F.col("source").alias("name")).alias("source"),
        (F.lit(1) if amount is None else F.greatest(amount, F.lit(1))).alias("amount"),
        F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))).alias("draw"),
    )
    rates = _compute_sampling_rates(rows, weighting, epochs)
    rated = _repartition_oversampled_sources(
        join_skewed_groups(rows, rates, ["source"]), rates
    )
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    repeats = F.array_repeat(F.lit(True), poisson_quantile(uniform, F.col("rate")))
    copies = rated.select("row", "draw", F.posexplode(repeats).alias("copy", "present"))
    mixed = unpack_row_struct(
        copies, {"copy": F.col("copy"), "shuffle_key": F.xxhash64("draw", "copy")}
    )
    return mixed.orderBy("shuffle_key", "doc_id")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The least count at which a Poisson distribution function exceeds ``probability``.

    Masses are carried as logarithms, since that of 0 underflows for means beyond 745.
    """

    def step(state: Column, count: Column) -> Column:
        def advanced(log_mass: Column) -> Column:
            return _poisson_state(count, log_mass, state["total"] + F.exp(log_mass))

        onward = let(state["log_mass"] + F.log(mean / count), advanced)
        return F.when(state["total"] > probability, state).otherwise(onward)

    # Less mass lies beyond this count than a double can tell from 0 when taken from 1.
    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 12).cast("int"))
    return F.aggregate(counts, _poisson_state(F.lit(0), -mean, F.exp(-mean)), step)[
        "count"
    ]


def _poisson_state(count: Column, log_mass: Column, total: Column) -> Column:
    return F.struct(
        count.alias("count"), log_mass.alias("log_mass"), total.alias("total")
    )


def _compute_sampling_rates(
    rows: DataFrame, weighting: Weighting, epochs: float
) -> DataFrame:
    sources = rows.groupBy("source").agg(
        F.count("*").alias("size"), F.sum("amount").alias("amount")
    )
    weight = weighting(F.col("source.name"), F.col("amount")).cast("double")
    sources = materialize(sources.withColumn("weight", weight), "sources")
    amount, weight = sources.agg(F.sum("amount"), F.sum("weight")).first()
    amount_per_weight = epochs * float(amount) / weight if weight else 0.0
    rate = F.zeroifnull("weight") * amount_per_weight / F.col("amount")
    return sources.select("source", "size", rate.alias("rate"))


def _repartition_oversampled_sources(rated: DataFrame, rates: DataFrame) -> DataFrame:
    """Deal the documents of much repeated sources to all tasks before they are copied.

    A small source with a large weight lies in a few files, yet may make up most of the result.
    """
    is_much_repeated = F.col("rate") > MAX_RATE_IN_PLACE
    if rates.filter(is_much_repeated).isEmpty():
        return rated
    tasks = shuffle_partitions(rated.sparkSession)
    dealt = rated.filter(is_much_repeated).repartition(tasks, "draw")
    return rated.filter(~is_much_repeated).union(dealt)
