"""Label and cohort expressions based on a reading's `dt` and `model` and a fault record's `fault_time` and `tag`."""

from collections.abc import Mapping, Sequence

from spindlecast.functions.columns import listed
from spindlecast.period import Period
from spindlecast.smart import HORIZON_DAYS, NO_FAULT_TAG, TRAINABLE_TAGS

DAYS_TO_FAULT = "datediff(fault_time, dt)"

# The 'watched' cohort contains negative examples from disks that have a fault record.
IS_WATCHED = f"(label = 0 AND tag != {NO_FAULT_TAG})"
COHORT = f"CASE WHEN label = 1 THEN 'failing' WHEN tag = {NO_FAULT_TAG} THEN 'healthy' ELSE 'watched' END"


def fails_within(horizon: int = HORIZON_DAYS) -> str:
    """Return 1 if the fault occurs before the reading or at most `horizon` days after it, otherwise 0."""
    return f"if({DAYS_TO_FAULT} <= {horizon}, 1, 0)"


def capped_days_to_fault(horizon: int = HORIZON_DAYS) -> str:
    """Return the days until the fault, clamped to [0, `horizon`]. Disks without a fault get `horizon`."""
    return f"greatest(least({DAYS_TO_FAULT}, {horizon}), 0)"


def is_timely(horizon: int = HORIZON_DAYS) -> str:
    """Check whether an alert on this day would precede the fault by 0 to `horizon` days."""
    return f"coalesce({DAYS_TO_FAULT} BETWEEN 0 AND {horizon}, false)"


def is_trainable(tags_by_model: Mapping[int, Sequence[int]] = TRAINABLE_TAGS) -> str:
    """Check whether the row's (disk model, fault type) pair is included in training."""
    conditions = [
        f"(model = {model} AND tag IN ({listed(tags)}))"
        for model, tags in tags_by_model.items()
        if tags
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def split_name(periods: Mapping[str, Period]) -> str:
    """Return the name of the first period containing the reading, or null if none does."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {period.holds()} THEN '{name}'" for name, period in periods.items()
        )
        + " END"
    )
