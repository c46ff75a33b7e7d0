"""Column definitions and helpers for keyed time series tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    isnull,
    struct,
    when,
)

CODE_COL = "country_code"
TIME_COL = "date_utc"
VALUE_COL = "load_value"
ROW_ID_COL = "row_id"


@dataclass(frozen=True)
class SeriesSpec:
    """The key, ordering and value columns of a time series.

    Rows are ordered by ``time`` (nulls last), then ``tiebreak``; together these must be unique
    within a series. Rows with a null key belong to no series, and every operator returns null for them.
    """

    keys: tuple[str, ...] = (CODE_COL,)
    time: str = TIME_COL
    value: str = VALUE_COL
    tiebreak: str | None = ROW_ID_COL

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, self.tiebreak) if self.tiebreak else (self.time,)

    @property
    def keyed_value(self) -> Column:
        """The value column, or null if any series key is null."""
        return when(all_not_null(self.keys), col(self.value))


READINGS_SPEC = SeriesSpec()


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return col("`{}`".format(name.replace("`", "``")))


def all_not_null(col_names: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, [named(name).isNotNull() for name in col_names])


def asc_nulls_last_keys(*col_names: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(name) for name in col_names]


def sort_key(order_cols: Sequence[str]) -> Column:
    """Build a struct that sorts by ``order_cols``, with nulls last."""
    return struct(
        *[
            field
            for name in order_cols
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        ]
    )


def add_columns_without_inlining(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated only once per row.

    Catalyst inlines a projected column's expression into every filter on it, but does not inline generator output.
    """
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def add_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but raise instead of overwriting a column whose name differs only in case."""
    new_names = {name.lower(): name for name in columns}
    for name in df.columns:
        if new_names.get(name.lower(), name) != name:
            raise ValueError(
                f"Column {name!r} clashes with the new column {new_names[name.lower()]!r}; rename it."
            )
    return df.withColumns(dict(columns))


def make_unique_column_names(
    headers: Sequence[str], reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map each header to a column name, appending underscores until it is non-empty and unique, ignoring case."""
    used_names = {"", *map(str.lower, reserved_names)}
    header_to_name = {}
    for header in headers:
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        header_to_name[header] = name
    return header_to_name
