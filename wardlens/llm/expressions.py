"""Column expression helpers shared by the native operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    # Fast path: the first character is nearly always enough, which avoids decoding for the regex.
    return (F.ascii(text) > ord(" ")) | text.rlike(f"[^{WHITE_SPACE}]")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark doesn't eliminate common subexpressions inside lambda functions, so it would otherwise
    re-evaluate ``value`` at every use.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array.

    Uses log n passes, doubling the offset of the added element each time, because appending to an
    array n times would copy it n times.
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - offset))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
        return F.aggregate(exponents, values, scan_step)

    return let(numbers.cast("array<int>"), scan)
