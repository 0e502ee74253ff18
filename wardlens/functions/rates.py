"""Column expressions for rates, flags and labels."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens import thresholds

# The low-order bits of a mean depend on summation order, so means are rounded to this many
# decimal places before comparison and ranking.
COMPARISON_DECIMALS = 12

NORMAL_RANGE = "Within Normal Range"


def occupancy_rate(occupied: Column, capacity: Column) -> Column:
    """Return the occupancy rate: 0 without positive capacity, null if only ``occupied`` is null."""
    return F.when(capacity > 0, F.try_divide(occupied, capacity)).otherwise(0.0)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 unless ``total`` is positive."""
    return occupancy_rate(part * 100.0, total)


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Return a group's weighted rate, or null for a zero denominator. Each sum skips its nulls."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def pressure_flag(
    rate: Column, threshold: float = thresholds.HIGH_PRESSURE_RATE
) -> Column:
    """Return 1 if the rate is strictly above the threshold, otherwise 0; never null."""
    return F.when(rate > threshold, 1).otherwise(0)


def scenario_uplift(
    beds: Column, factor: float = thresholds.FLU_SCENARIO_FACTOR
) -> Column:
    """Scale bed demand by ``factor``, without rounding."""
    return beds * factor


def is_spike(
    recent: Column, earlier: Column, factor: float = thresholds.SEARCH_SPIKE_FACTOR
) -> Column:
    """Return whether ``recent > earlier * factor`` for integers, using exact decimal arithmetic."""
    return recent > earlier * F.lit(Decimal(str(factor)))


def round_for_comparison(value: Column, decimals: int = COMPARISON_DECIMALS) -> Column:
    """Round a value to remove floating-point noise before ranking or threshold checks."""
    return F.round(value, decimals)


def label_below(value: Column, limits: Mapping[str, float], default: str) -> Column:
    """Return the first label with ``value < limit``, else ``default``; null for a null value."""
    cases = [F.when(value < limit, label) for label, limit in limits.items()]
    return F.coalesce(*cases, F.when(value.isNotNull(), default))


def label_above(value: Column, limits: Mapping[str, float], default: str) -> Column:
    """Return the first label with ``value > limit``, else ``default``; null for a null value."""
    return label_below(
        -value, {label: -limit for label, limit in limits.items()}, default
    )


def classify_deviation(
    rate: Column, baseline: Column, tolerance: float = thresholds.PEER_TOLERANCE
) -> Column:
    """Label a rate as above, below or within an absolute tolerance of its baseline."""
    tolerance_label = f"{tolerance * 100:g}%"
    return (
        F.when(rate > baseline + tolerance, f"Above Average (+{tolerance_label})")
        .when(rate < baseline - tolerance, f"Below Average (-{tolerance_label})")
        .otherwise(NORMAL_RANGE)
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def has_variation(min_value: Column, max_value: Column) -> Column:
    """Return whether the range of a series exceeds floating-point noise."""
    scale = F.greatest(F.abs(min_value), F.abs(max_value), F.lit(1.0))
    return max_value - min_value > scale * 10.0**-COMPARISON_DECIMALS


def date_of_peak(value_col: str, date_col: str) -> Column:
    """Return the earliest date on which a group reaches its maximum. Values must not be null."""
    return F.min(F.struct(-F.col(value_col), date_col))[date_col]
