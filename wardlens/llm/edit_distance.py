"""Edit distance as a column expression.

See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", Nordic
Journal of Computing, 2003.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.llm.expressions import let

# The band has 2 * limit + 1 diagonals, which must fit in a signed long with room for a carry bit.
MAX_DISTANCE_LIMIT = 30


def banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute the Levenshtein distance of two strings in code points, capped at ``limit + 1``."""
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(
            f"The limit must be from 0 to {MAX_DISTANCE_LIMIT}, not {limit}"
        )

    def strip_prefix_and_reverse(pair: Column) -> Column:
        return let(
            common_prefix_length(pair[0], pair[1]),
            lambda prefix_len: F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_len + 1))
            ),
        )

    # Stripping the common prefix and suffix preserves the distance, as does reversing both strings.
    stripped = let(
        let(F.array(left, right), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    # Prepend the same sentinel to both strings so that an empty string doesn't split into [""].
    char_arrays = F.transform(
        stripped, lambda text: F.split(F.concat(F.lit("^"), text), "")
    )
    return let(char_arrays, lambda pair: _sweep_band(pair[0], pair[1], limit))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Compute the common prefix length of two strings in code points, using binary search."""

    def binary_search(min_len: Column) -> Column:
        def extend_prefix(prefix_len: Column, step: Column) -> Column:
            is_match = F.substr(left, prefix_len + 1, step) == F.substr(
                right, prefix_len + 1, step
            )
            return F.when(
                (step <= min_len - prefix_len) & is_match, prefix_len + step
            ).otherwise(prefix_len)

        exponents = F.sequence(F.floor(F.log2(min_len + 1)), F.lit(0))
        steps = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return F.aggregate(steps, F.lit(0), extend_prefix)

    return let(F.least(F.length(left), F.length(right)), binary_search)


def ngram_parity_sketch(text: Column, n: int) -> Column:
    """Hash the text's n-grams into 64 buckets and set a bit for each bucket with an odd count.

    One edit flips at most ``2 * n`` bits, so the Hamming distance between two sketches rules out
    most dissimilar pairs.
    """

    def build_sketch(code_points: Column) -> Column:
        def ngram_bit(_: Column, i: Column) -> Column:
            ngram_hash = F.hash(
                *[F.get(code_points, i + offset) for offset in range(n)]
            )
            return F.call_function(
                "shiftleft",
                _long_literal(1),
                ngram_hash if n > 1 else F.get(code_points, i),
            )

        return F.aggregate(
            F.transform(code_points, ngram_bit),
            _long_literal(0),
            lambda acc, x: acc.bitwiseXOR(x),
        )

    return let(F.transform(F.split(text, ""), lambda char: F.ascii(char)), build_sketch)


def _sweep_band(rows: Column, columns: Column, limit: int) -> Column:
    """Compute a band around the main diagonal of the distance matrix, one column at a time.

    Bit k represents the row ``limit - k`` above the main diagonal. ``rises`` and ``falls`` are the
    vertical delta vectors: they mark cells that are one more or one less than the cell above. The
    distance is accumulated along the diagonal that ends in the matrix's last cell.
    """
    band_mask = _long_literal((1 << (2 * limit + 1)) - 1)
    length_diff = F.size(rows) - F.size(columns)

    def step(state: Column, char: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def update_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                diagonal_zero.bitwiseOR(vertical_pos).bitwiseXOR(band_mask)
            )
            shifted = F.shiftright(diagonal_zero, 1)
            return _band_state(
                state["column"] + 1,
                diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                    shifted.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
                ),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - F.getbit(diagonal_zero, limit + length_diff),
            )

        match_mask = sum(
            F.get(rows, state["column"] + (bit - limit)).eqNullSafe(char).cast("long")
            * 2**bit
            for bit in range(2 * limit + 1)
        )
        next_state = let(let(match_mask, compute_diagonal_zero), update_state)
        return F.when(state["distance"] > limit, state).otherwise(next_state)

    initial_vertical_pos = F.shiftleft(F.shiftright(band_mask, limit), limit)
    initial_state = _band_state(
        F.lit(0),
        initial_vertical_pos,
        _long_literal(0),
        F.greatest(length_diff, F.lit(0)),
    )
    distance = F.aggregate(columns, initial_state, step)["distance"]
    return F.when(F.abs(length_diff) > limit, limit + 1).otherwise(distance)


def _band_state(
    column: Column, vertical_pos: Column, vertical_neg: Column, distance: Column
) -> Column:
    return F.struct(
        column.alias("column"),
        vertical_pos.alias("rises"),
        vertical_neg.alias("falls"),
        distance.alias("distance"),
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
