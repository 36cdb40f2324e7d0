"""SMART telemetry definitions shared by the disk jobs: metric groups, windows, periods and alert defaults."""

import re
from collections.abc import Iterable

from spindlecast.period import Period

METRIC_PATTERN = r"smart_[0-9]+(?:raw|_normalized)"


def is_metric(name: str) -> bool:
    return re.fullmatch(METRIC_PATTERN, name) is not None


def get_metric_columns(columns: Iterable[str]) -> tuple[str, ...]:
    return tuple(name for name in columns if is_metric(name))


def get_attribute_columns(*attribute_ids: int) -> tuple[str, ...]:
    """Return the normalized and raw column names for each SMART attribute."""
    return tuple(
        f"smart_{attribute_id}{suffix}"
        for attribute_id in attribute_ids
        for suffix in ("_normalized", "raw")
    )


# Attributes reported across the fleet, those in the daily feed, and those present in only some deliveries.
_COMMON_ATTRIBUTES = (
    1,
    3,
    4,
    5,
    7,
    9,
    10,
    12,
    184,
    187,
    188,
    189,
    190,
    191,
    192,
    193,
    194,
    195,
    197,
    198,
    199,
    240,
    241,
    242,
)
COMMON_METRICS = get_attribute_columns(*_COMMON_ATTRIBUTES)
FEED_METRICS = get_attribute_columns(*sorted([*_COMMON_ATTRIBUTES, 196]))
RARE_METRICS = get_attribute_columns(2, 8, 11, 183, 196, 200)

# The archive schema contains all common metrics plus these rare ones.
_RARE_ARCHIVE_ATTRIBUTES = (2, 8, 11, 183, 200)
RARE_ARCHIVE_METRICS = get_attribute_columns(*_RARE_ARCHIVE_ATTRIBUTES)
ARCHIVE_METRICS = get_attribute_columns(
    *sorted([*_COMMON_ATTRIBUTES, *_RARE_ARCHIVE_ATTRIBUTES])
)

# Metrics not used by any model.
UNUSED_METRICS = (
    "smart_3raw",
    "smart_10raw",
    "smart_240_normalized",
    "smart_241_normalized",
    "smart_242_normalized",
)
USED_METRICS = tuple(name for name in COMMON_METRICS if name not in UNUSED_METRICS)

# Reallocated sectors, uncorrectable errors, command timeouts, pending sectors, uncorrectable sectors and CRC errors.
ERROR_COUNTERS = (
    "smart_5raw",
    "smart_187raw",
    "smart_188raw",
    "smart_197raw",
    "smart_198raw",
    "smart_199raw",
)

# The forest's training table contains the values of LEVEL_METRICS and the change rates of RATE_METRICS.
LEVEL_METRICS = (
    "smart_1_normalized",
    "smart_5raw",
    "smart_5_normalized",
    "smart_7_normalized",
    "smart_9raw",
    "smart_12raw",
    "smart_187raw",
    "smart_188raw",
    "smart_192raw",
    "smart_193raw",
    "smart_194raw",
    "smart_195_normalized",
    "smart_197raw",
    "smart_198raw",
    "smart_199raw",
    "smart_241raw",
    "smart_242raw",
)
RATE_METRICS = (
    "smart_1_normalized",
    "smart_5raw",
    "smart_7_normalized",
    "smart_9raw",
    "smart_187raw",
    "smart_188raw",
    "smart_192raw",
    "smart_197raw",
    "smart_198raw",
    "smart_199raw",
    "smart_241raw",
    "smart_242raw",
)

# Metrics for the boosted model's features: trailing means, trailing maxima and deviations from the means.
MEAN_METRICS = (
    "smart_1_normalized",
    "smart_1raw",
    "smart_3_normalized",
    "smart_5_normalized",
    "smart_5raw",
    "smart_7raw",
    "smart_7_normalized",
    "smart_10_normalized",
    "smart_187raw",
    "smart_193raw",
    "smart_192_normalized",
    "smart_194_normalized",
    "smart_195_normalized",
    "smart_197_normalized",
    "smart_197raw",
    "smart_198_normalized",
    "smart_199raw",
    "smart_240raw",
    "smart_242raw",
)
MAX_METRICS = (
    "smart_3_normalized",
    "smart_194_normalized",
    "smart_195_normalized",
    "smart_197_normalized",
    "smart_197raw",
    "smart_199raw",
)
DEVIATION_METRICS = (
    "smart_1_normalized",
    "smart_5_normalized",
    "smart_7raw",
    "smart_187raw",
    "smart_192_normalized",
    "smart_194_normalized",
    "smart_195_normalized",
    "smart_197_normalized",
)

# Trailing window lengths in days. Maxima and standard deviations skip the 1-day window.
MONTH_DAYS = 30
WINDOWS = (1, 3, 5, 7, 15, 30)
MULTI_DAY_WINDOWS = (3, 5, 7, 15, 30)
ABS_DEVIATION_WINDOWS = (1, 5, 15, 30)

# A reading is positive if its disk fails within the horizon. The negatives just before the horizon are too similar
# to the positives to train on.
HORIZON_DAYS = 30
AMBIGUOUS_NEGATIVE_ROWS = 30

# The tag for readings without a fault record, and the fault types used to train the forest, by disk model.
NO_FAULT_TAG = -1
TRAINABLE_TAGS = {1: (-1, 0, 1, 2, 3, 4, 5), 2: (-1, 0, 3, 4)}

# Minimum absolute correlation with the label for a change rate to be selected as a feature.
MIN_CORRELATION = 0.05

# Fill value for missing model inputs.
MISSING_FILL_VALUE = -1.0

# Lookback window and number of alerts per day for daily scoring.
LOOKBACK_DAYS = 21
ALERTS_PER_DAY = 19

# Disk models covered by threshold alerts. The threshold is specific to the saved boosted model; retraining selects
# a new one.
THRESHOLD_MODELS = (2,)
SAVED_MODEL_THRESHOLD = 0.00866

# The manufacturer code on every alert.
MANUFACTURER = "A"

# Default date ranges for both models, and the test set scored by the boosted model.
FOREST_TRAINING = Period.parse("2018-03..2018-05")
FOREST_VALIDATION = Period.parse("2018-06..2018-07")
FOREST_SCORING = Period.parse("2018-09")
BOOSTED_TRAINING = Period.parse("2018-06")
BOOSTED_VALIDATION = Period.parse("2018-07")
BOOSTED_SCORING = Period.parse("2018-08")
SCORED_TEST_SET = "b"
