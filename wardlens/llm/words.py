"""Represent batches of texts as word arrays for NumPy-based operators."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.expressions import text_or_empty

# Bytes of text processed at a time, since intermediate arrays are many times larger than the text.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Texts must not be null."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    codes = np.delete(codes, empty_indices).astype(np.intp)
    return Words(
        encoded.dictionary, codes, bounds - np.searchsorted(empty_indices, bounds)
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive whole texts that start in the same ``slice_bytes`` block."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.unique(
        (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
    )[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def release_memory() -> None:
    """Release freed array memory to the OS, since a reused worker would otherwise retain it.

    Arrow allocates from its default pool, and NumPy from the system allocator.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(func: Callable[[pa.Array], Mapping], fields: str) -> Column:
    """Apply ``func`` to batches of the ``text`` column and return a struct of ``fields``.

    Nulls are passed as empty strings. ``func`` returns one array per field, one element per text.
    """
    return_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(return_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(func(texts[chunk])), schema)
            for chunk in slice_by_bytes(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(apply_in_slices, return_type)(text_or_empty())


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def segment_count(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each segment between consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into existing ``hashes``. The result depends on argument order."""
    return mix64(
        hashes + values.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    )


def run_indices_and_offsets(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and offset within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(lengths) - lengths)[run_indices],
    )
