"""Deterministic row hashing, so that partitioning is stable across task retries."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXCLUDED_TYPES_PATTERN = re.compile(r"\b(double|float|map|variant)\b")


def deterministic_row_hash(df: DataFrame) -> Column:
    """Hash each row, excluding floating-point columns and types that Spark can't hash.

    A floating-point sum recomputed after executor loss may differ in its low-order bits. If that
    moved the row to another partition, it could be dropped or duplicated.
    """
    hash_columns = [
        name for name, dtype in df.dtypes if not _EXCLUDED_TYPES_PATTERN.search(dtype)
    ]
    return F.xxhash64(F.lit(0), *hash_columns)
