"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.tables import literal_table

_SYLLABLES = "ba be di do fu ga ke li lo mu na ne po ra ri sa ti to vu ze é ñ".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_with_ids(spark, list(enumerate(texts)))


def make_docs_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples."""
    return literal_table(spark, rows, "doc_id bigint, text string")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate words of one to four random syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences with ``n_words`` words in total."""
    words = generate_words(rng, n_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def run_corpus_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan has a Python operator, which runs outside the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "InPandas", "InArrow"))
