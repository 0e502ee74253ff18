"""Word shingle bags (multisets), BagMinHash signatures and exact weighted Jaccard similarity.

See Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", KDD 2018.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.words import (
    combine_hashes,
    hash_strings,
    run_indices_and_offsets,
    mix64,
    split_words,
)

# Memory limits: points sampled per iteration and cells per incidence matrix.
_POINTS_PER_BATCH = 1 << 18
_CELLS_PER_BATCH = 1 << 22

# Each point is packed into a uint64: float32 arrival time in the high 32 bits, ID in the low 32.
_HIGH_BITS_SHIFT = np.uint64(32)
_ID_MASK = np.uint64(0xFFFFFFFF)
_EMPTY_POINT_SENTINEL = (
    np.uint64(np.float32(np.inf).view(np.uint32)) << _HIGH_BITS_SHIFT
)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's ``shingle_size``-word shingles, with duplicates.

    Case is ignored. A shorter or empty text produces a single zero-padded shingle.
    """
    words = split_words(texts)
    padded_lengths = np.maximum(words.counts, shingle_size)
    starts = np.cumsum(padded_lengths) - padded_lengths
    text_idx, word_idx = run_indices_and_offsets(words.counts)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[starts[text_idx] + word_idx] = hash_strings(pc.utf8_lower(words.vocabulary))[
        words.codes
    ]

    num_shingles = len(padded) - shingle_size + 1
    shingles = padded[:num_shingles]
    for offset in range(1, shingle_size):
        shingles = combine_hashes(shingles, padded[offset : offset + num_shingles])
    ends = starts + padded_lengths - shingle_size + 1
    return [
        np.sort(shingles[start:end]) for start, end in zip(starts, ends, strict=True)
    ]


def signatures(bags: Sequence[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``num_hashes`` values for each bag.

    Two bags match in any given slot with probability equal to their weighted Jaccard similarity.

    Each item has one Poisson process per integer weight level up to its count. Points are assigned
    to random slots, and each slot stores the ID of its earliest point. Rather than being sampled
    individually, levels are grouped into ranges (0, 1], (1, 2], (2, 4] and so on, each with one
    process at the summed rate. Random bits bisect the range to select a point's level, and the
    point is accepted if that level is within the item's count. A process stops once its time
    exceeds that of every slot in its bag, so n items need about n + num_hashes * log(num_hashes)
    points, regardless of their counts.
    """
    bag_idx, items, counts = _count_distinct_items(bags)
    item_idx, range_idx = run_indices_and_offsets(np.frexp(counts - 1)[1] + 1)
    range_start = (1 << range_idx) >> 1
    rate = np.maximum(range_start, 1)
    level_limit = counts[item_idx] - range_start
    bag_idx = bag_idx[item_idx]
    seeds = combine_hashes(items[item_idx], range_idx)

    min_points = np.full((len(bags), num_hashes), _EMPTY_POINT_SENTINEL)
    elapsed = np.zeros(len(item_idx))
    active = np.arange(len(item_idx))
    num_drawn = 0
    while len(active):
        stride = max(1, min(num_drawn // 3, _POINTS_PER_BATCH // len(active)))
        bits = combine_hashes(
            seeds[active], np.arange(num_drawn + 1, num_drawn + stride + 1)[:, None]
        )
        intervals = (
            np.log(((bits >> np.uint64(16)).view(np.int64) + 1) * 2.0**-48)
            / -rate[active]
        )
        intervals[0] += elapsed
        times = np.cumsum(intervals, axis=0) if stride > 1 else intervals

        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64)
            << _HIGH_BITS_SHIFT
        )
        last_points = points[-1].copy()
        points |= bits & _ID_MASK
        partial_idx = np.flatnonzero(level_limit[active] < rate[active])
        levels = mix64(bits[:, partial_idx]).view(np.int64) & (
            rate[active[partial_idx]] - 1
        )
        is_accepted = levels < level_limit[active[partial_idx]]
        points[:, partial_idx] = np.where(
            is_accepted, points[:, partial_idx], _EMPTY_POINT_SENTINEL
        )
        slots = ((bits.view(np.int64) & 0xFFFF) * num_hashes >> 16) + bag_idx[
            active
        ] * num_hashes
        np.minimum.at(min_points.reshape(-1), slots.ravel(), points.ravel())

        keep_idx = np.flatnonzero(
            last_points <= min_points.max(axis=1)[bag_idx[active]]
        )
        elapsed = times[-1][keep_idx]
        active = active[keep_idx]
        num_drawn = num_drawn + stride
    return min_points & _ID_MASK


def compute_band_keys(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band together with its band number."""
    banded = signature_matrix.reshape(len(signature_matrix), num_bands, -1)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = combine_hashes(keys, banded[:, :, row])
    return keys.view(np.int64)


def compute_pairwise_jaccard(bags: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of every pair of bags in a block."""
    bag_idx, items, counts = _count_distinct_items(bags)
    # Numbering each occurrence of an item reduces multiset intersection to set intersection.
    item_idx, occurrence = run_indices_and_offsets(counts)
    elements = (
        pa.array(combine_hashes(items[item_idx], occurrence))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_shared = np.bincount(elements) > 1
    keep_mask = is_shared[elements]
    rows = bag_idx[item_idx][keep_mask]
    columns = (np.cumsum(is_shared) - 1)[elements[keep_mask]]

    intersections = np.zeros((len(bags), len(bags)))
    num_shared = is_shared.sum()
    batch_size = max(1, _CELLS_PER_BATCH // len(bags))
    for start in range(0, num_shared, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(bags), min(batch_size, num_shared - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    sizes = np.array([len(bag) for bag in bags])
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _count_distinct_items(
    bags: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag index, hash and count of each bag's distinct items. Bags must be sorted."""
    items = np.concatenate(bags)
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    is_first = np.concatenate(
        [[True], (items[1:] != items[:-1]) | (bag_idx[1:] != bag_idx[:-1])]
    )
    run_starts = np.flatnonzero(is_first)
    return (
        bag_idx[run_starts],
        items[run_starts],
        np.diff(run_starts, append=len(items)),
    )
