"""Column roles and skew metadata for panel data of daily readings."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Skew:
    """Describes a table's skewed entities, i.e. those too large for a single task. Defaults to no skew.

    `heavy` is a SQL predicate that matches their rows. `n_rows` and `position_span` estimate the largest row count and
    position range of such an entity. `heavy_in_part` is like `heavy`, but counts only a requested subset of the rows.
    """

    heavy: str | None = None
    n_rows: float = 0
    position_span: float = 0
    heavy_in_part: str | None = None


@dataclass(frozen=True)
class Panel:
    """Describes a table with one time series per entity.

    `keys` identify the entity and `day` is the reading date. An entity may report several times a day, so ties are
    broken by `position`, a unique integer that increases in delivery order. None of these columns may be null.

    Operators measure `skew` themselves unless it is provided, so a multi-step job can measure it once and reuse it.
    """

    keys: tuple[str, ...]
    day: str = "dt"
    position: str = "row_id"
    skew: Skew | None = None

    @property
    def order(self) -> tuple[str, str]:
        """The sort columns for an entity's readings."""
        return self.day, self.position

    @property
    def entity_day(self) -> tuple[str, ...]:
        return *self.keys, self.day

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify a reading."""
        return self.position, *self.keys, self.day

    def within(self, *columns: str) -> Panel:
        """Return a panel whose series are further partitioned by `columns`, such as a time split."""
        return replace(self, keys=(*self.keys, *columns))


# A serial number can occur under two models, so a disk needs a composite key.
DISKS = Panel(("serial_number", "model"))
