"""Operational thresholds shared by views, reports, alerts and forecasts."""

from dataclasses import dataclass

# Occupancy thresholds. A rate must be strictly greater than a threshold to breach it.
HIGH_PRESSURE_RATE = 0.85
ALERT_RATE = 0.92
EMERGENCY_RATE = 0.95

# Maximum absolute difference in occupancy for a trust to count as in line with its region.
PEER_TOLERANCE = 0.05

# Mean temperature below which a day counts as cold, in degrees Celsius.
COLD_DAY_C = 5.0

# The what-if scenario multiplies flu beds by this factor.
FLU_SCENARIO_FACTOR = 1.05

# Search interest has spiked when it exceeds this multiple of its level a week earlier.
SEARCH_SPIKE_FACTOR = 1.2

# A report is on time if it arrives at most this many days after its report date.
ON_TIME_DAYS = 1

# Retention period for weather and search history, in days before the latest date.
HISTORY_DAYS = 730


@dataclass(frozen=True)
class Thresholds:
    """User-configurable thresholds for a view or report; see the constants above."""

    high_pressure: float = HIGH_PRESSURE_RATE
    alert: float = ALERT_RATE
    emergency: float = EMERGENCY_RATE
    peer_tolerance: float = PEER_TOLERANCE
    cold_day: float = COLD_DAY_C
    flu_scenario: float = FLU_SCENARIO_FACTOR
    search_spike: float = SEARCH_SPIKE_FACTOR


DEFAULT_THRESHOLDS = Thresholds()
