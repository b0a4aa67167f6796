"""Table, dimension and load window definitions that configure the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioning, sort order and Bloom filters.

    ``folder_by`` is a SQL expression that yields non-null integers, at most a few thousand. Rows are partitioned into
    ``<folder_name>=<value>`` directories, and each file holds a contiguous range of ``sort_by``. Columns in
    ``looked_up_by`` get Parquet Bloom filters, for lookups on keys with too many values for dictionary encoding.
    """

    sort_by: tuple[str, ...] = ()
    folder_name: str | None = None
    folder_by: str | None = None
    looked_up_by: tuple[str, ...] = ()


def id_range_layout(key: str, sort_by: tuple[str, ...] = ()) -> TableLayout:
    """Return a layout with 256 id-range partitions. Ids increase over time, so recent changes touch few partitions."""
    return TableLayout(
        sort_by,
        f"{key.partition('_')[0]}_block",
        f"pmod(coalesce({key}, 0) div 1048576, 256)",
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema (column name to SQL type), constraints and file layout.

    Columns are non-nullable unless listed in ``optional``. ``foreign_keys`` maps a column to the table whose
    primary key it references. A table with no declared columns, such as a report, uses the schema of its input.
    An auxiliary table, such as a quarantine or ledger, names its parent in ``belongs_to`` and is dropped with it.
    ``is_copy`` marks a re-sorted copy of the parent, which is invalidated as soon as the parent changes.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    primary_key: str | None = None
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    layout: TableLayout = TableLayout()
    belongs_to: Table | None = None
    is_copy: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def with_column(self, name: str, sql_type: str, optional: bool = False) -> Table:
        """Return a copy of this table definition with an additional column."""
        return replace(
            self,
            columns={**self.columns, name: sql_type},
            optional=(*self.optional, name) if optional else self.optional,
        )


@dataclass(frozen=True)
class FlagLabel:
    """Human-readable labels for a boolean attribute."""

    flag: str
    if_true: str
    if_false: str


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension whose members are the distinct attribute combinations in the source rows.

    ``attributes`` maps each source column to its name in the dimension; ``labels`` maps description columns
    to the flags they describe.
    """

    table: Table
    attributes: Mapping[str, str]
    labels: Mapping[str, FlagLabel] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.table.primary_key


@dataclass(frozen=True)
class LoadWindow:
    """The date range a warehouse covers.

    By default the window ends at 00:00 on ``last_day``, and undated rows are excluded.
    ``whole_last_day`` includes the rest of that day, and ``keep_undated`` loads undated rows under the unknown date.
    """

    first_day: date
    last_day: date
    whole_last_day: bool = False
    keep_undated: bool = False

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the window starts on {self.first_day}, after its end on {self.last_day}"
            )
