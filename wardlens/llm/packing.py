"""Pack document pieces into training sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing", Journal of the ACM, 2006.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import pack_row_struct, unpack_row_struct
from wardlens.llm.tokens import SEQUENCE_TOKENS
from wardlens.sizing import shuffle_partitions

# A group of this size wastes about one sequence in ten thousand.
DOCUMENTS_PER_GROUP = 16_384

# Each document leaves at most one sequence open, so this limits per-task state to about 40 MB.
MAX_DOCUMENTS_PER_GROUP = 1 << 20

# Size of the sequence id range reserved for each group.
_SEQUENCES_PER_GROUP = 1 << 36


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity (gap).

    Each piece is placed to minimize the sum, over all gap sizes, of the squared number of sequences
    with that gap. Ties go to the smallest gap. This keeps gaps of every size available, so that
    later pieces can fit exactly.

    A new sequence is opened only if the piece fits no existing one, unless ``open_early`` is set,
    in which case a new sequence is always considered. That suits pieces in random order; sorted
    pieces pack more tightly without it.
    """

    def __init__(self, capacity: int, open_early: bool = False):
        self.opened = 0
        self._capacity = capacity
        self._open_early = open_early
        self._counts = np.zeros(capacity, np.int64)
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence number and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence, self.opened = self.opened, self.opened + 1
        else:
            sequence = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        residual_gaps = self._counts[length:].nonzero()[0]
        if not len(residual_gaps):
            return self._capacity
        # Incrementing a count n adds 2n + 1 to the sum of squares; decrementing subtracts 2n - 1.
        cost_increase = (2 * self._counts[residual_gaps] + 1) * (residual_gaps > 0)
        cost_delta = cost_increase - (2 * self._counts[residual_gaps + length] - 1)
        best = cost_delta.argmin()
        if (
            self._open_early
            and 2 * self._counts[self._capacity - length] + 1 < cost_delta[best]
        ):
            return self._capacity
        return int(residual_gaps[best]) + length


def count_packing_groups(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of groups at the target size, capped at the shuffle partition count.

    The count is raised, even beyond the cap, if a group would otherwise exceed ``max_documents``.
    """
    num_docs = docs.count()
    target_groups = math.ceil(num_docs / DOCUMENTS_PER_GROUP)
    min_groups = math.ceil(num_docs / max_documents)
    return max(1, min_groups, min(target_groups, shuffle_partitions(docs.sparkSession)))


def pack_pieces(
    pieces: DataFrame,
    groups: int,
    capacity: int = SEQUENCE_TOKENS,
    open_early: bool = False,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing each sequence contiguously.

    Pieces are distributed round-robin across ``groups`` partitions, regardless of id or length.
    Each task streams its pieces longest first and stores only the numbers of its open sequences.
    Only lengths are sent to Python, so token ids stay in Spark-managed memory, which can spill.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are passed through, and existing columns with the output names are replaced. Pieces of equal
    length are ordered by id, and duplicate rows are packed separately. Empty input returns no rows.
    """

    def pack_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sequences = OpenSequences(capacity, open_early)
        for lengths in filter(len, batches):
            placements = map(sequences.place, lengths.fill_null(0).to_numpy().tolist())
            sequence_numbers, offsets = np.array(list(placements), np.int64).T
            yield pa.StructArray.from_arrays(
                [sequence_numbers, offsets], ["number", "offset"]
            )

    # Placement depends on earlier rows, so Spark must not push filters down or eliminate the sort.
    pack_udf = F.arrow_udf(
        pack_partition, "number bigint, offset bigint"
    ).asNondeterministic()
    sorted_pieces = (
        pieces.drop("sequence_id", "offset")
        .repartition(groups)
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    )
    base_id = F.spark_partition_id() * F.lit(_SEQUENCES_PER_GROUP)
    output_columns = {
        "sequence_id": base_id + F.col("place.number"),
        "offset": F.col("place.offset"),
    }
    return unpack_row_struct(
        pack_row_struct(sorted_pieces, pack_udf("length").alias("place")),
        output_columns,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    pieces = F.col("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )
