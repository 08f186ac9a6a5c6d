"""Fixed business rules of the mobility and coverage jobs.

Every value here is a default that callers can override through function
parameters; they are kept together so a reader can check them at a glance.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Band:
    """A time-of-day band: local hours ``first_hour`` to ``last_hour`` inclusive."""

    name: str
    label: str
    first_hour: int
    last_hour: int

    @property
    def hours(self) -> int:
        return self.last_hour - self.first_hour + 1


# Time-of-day bands (name, label, first hour, last hour), in the order of the day.
BANDS: tuple[Band, ...] = (
    Band("Home_1", "Time: 00.00 - 06.00", 0, 5),
    Band("Commute_1", "Time: 06.00 - 08.00", 6, 7),
    Band("Working", "Time: 08.00 - 18.00", 8, 17),
    Band("Commute_2", "Time: 18.00 - 21.00", 18, 20),
    Band("Home_2", "Time: 21.00 - 24.00", 21, 23),
)

# Local wall-clock time is UTC plus this many hours (fixed, no daylight saving).
UTC_OFFSET_HOURS = 7

# Text layout of a raw local time: four-digit year, two-digit other fields.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Attractiveness score weights: presence, point-of-interest density,
# built-up proximity and road proximity.
ATTRACTIVENESS_WEIGHTS = {
    "norm_devices": 0.50,
    "poi_norm": 0.45,
    "builtup_norm": 0.03,
    "road_norm": 0.02,
}

# Attractiveness classes: a score below each break gets that label; the last
# label takes every score from the last break up.
ATTRACTIVENESS_BREAKS = (0.25, 0.5, 0.75)
ATTRACTIVENESS_LABELS = ("Low", "Moderate", "High", "Very High")

# Score precision: taken to 9 decimals, then rounded half up to 3.
SCORE_EXACT_SCALE = 9
SCORE_ROUND_DIGITS = 3

# Demand clusters (local Moran's I categories) that can hold a blank spot.
DEMAND_CLUSTERS = ("High-High", "High-Low", "Low-High", "Low-Low", "Insignificant")

# The weakest signal category, and the text put before the cluster name.
WEAK_SIGNAL_CATEGORY = "P4"
BLANK_SPOT_PREFIX = "Blank Spot in "

# Operator code given to the modelled (mean) signal layer, which has no operator column.
HOME_OPERATOR = "OP_HOME"

# Width in metres of the square bins used to index polygons for spatial joins;
# near the typical cell width keeps each polygon in a handful of bins.
DEFAULT_BIN_SIZE = 1000.0

# Streaming: a ping is on time when it arrives at most this long after the end
# of its local clock hour.
ON_TIME_ALLOWANCE_HOURS = 2
