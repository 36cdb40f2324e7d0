"""Wear and workload features derived from a single reading."""

from spindlecast.functions.metrics import finite

POWER_ON_DAYS = "(smart_9raw / 24)"
_TOTAL_IO_BLOCKS = "(smart_241raw + smart_242raw)"


def per_power_cycle(amount: str) -> str:
    """Divide `amount` by the power cycle count. With zero cycles, return -1 if `amount` is nonzero, otherwise null."""
    return f"if(smart_12raw = 0, if({amount} != 0, -1D, NULL), try_divide({amount}, smart_12raw))"


USAGE_FEATURES = {
    "remap_cnt": finite("smart_5raw - smart_197raw"),
    "bad_sector_cnt": finite("smart_197raw + smart_198raw"),
    "io_total": finite(_TOTAL_IO_BLOCKS),
    "io_avg": finite(f"try_divide({_TOTAL_IO_BLOCKS}, {POWER_ON_DAYS})"),
    "io_avg_start": finite(per_power_cycle(_TOTAL_IO_BLOCKS)),
    "time_per_start": finite(per_power_cycle(POWER_ON_DAYS)),
}
