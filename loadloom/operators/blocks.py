"""Exact row-based window functions over series of any length.

A window partitioned by the series key sends a whole series to one task. ``Blocks`` range-partitions
long series by their sort order, so that windows can be partitioned by (key, block):

* Block boundaries come from a sample of the sort keys, including the tiebreaker. Blocks stay balanced
  even when readings are concentrated in one hour, share one timestamp or have no timestamp.
* Adjacent ranges overlap. There are at least n rows between a sampled row and the n-th next one, so
  widening a range by n sampled rows always gives a bounded frame the neighbouring rows it needs.
* Unbounded computations, such as a row position or the nearest valid value, are aggregated to one row
  per block, accumulated across blocks and joined back.

The sample only determines the boundaries; results do not depend on it. When an initial count shows
that every series fits into one block, a plain window is used instead.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from loadloom.functions.clock import floor_div
from loadloom.series import add_columns, asc_nulls_last_keys, sort_key
from loadloom.session import BLOCK_ROWS, COMPACT_PARQUET_OPTIONS, materialize, stage

POSITION_COL = "_position"
LENGTH_COL = "_length"
PREV_ANCHOR_COL = "_before"
NEXT_ANCHOR_COL = "_after"

# The block size grows to keep the block count within this limit, which bounds the size of every
# broadcast table in this module. Even with 100 TB of split series, a block is only about 200 MB.
MAX_BLOCKS = 1 << 19
# Rows are assigned to blocks by a few joins, each comparing a row with about _FAN_OUT ranges. With
# more than _MAX_LEVELS joins, the generated method would be too long for the JIT compiler.
_FAN_OUT = 16
_MAX_LEVELS = 3
# Sampled rows per block: enough to balance the blocks and keep the overlap below 10%.
_MIN_SAMPLES = 64
_SAMPLES_PER_MARGIN_ROW = 10
# Sample at most one in _THINNING rows. Split the sample too if one series' sample exceeds _SAMPLE_BLOCKS blocks.
_THINNING, _SAMPLE_BLOCKS = 4, 16

_BLOCK_COL = "_block"
_IS_OWNED_COL = "_own"
_SLOT_COL = "_slot"
_BOUND_COLS = ("_low", "_start", "_end", "_high")


@dataclass(frozen=True)
class Blocks:
    """A range partitioning of a table's series. Valid for any DataFrame with the same rows, or a few extra."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ranges: DataFrame | None = None
    levels: int = 0
    fan_out: int = _FAN_OUT

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        before: int = 0,
        after: int = 0,
        at_most: float = math.inf,
    ) -> "Blocks":
        """Compute the blocks of ``rows`` for frames of at most ``before`` preceding and ``after`` following rows.

        ``order`` is ascending with nulls last, and must be unique within a series. ``at_most`` is a known
        upper bound on the row count; if it fits into one block, the counting pass is skipped.
        """
        keys, order = tuple(keys), tuple(order)
        if at_most <= BLOCK_ROWS.of(rows):
            return cls(keys, order)
        series_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
        total_rows, max_length = (
            series_counts.filter(col("_rows") > BLOCK_ROWS.of(rows))
            .agg(F.sum("_rows"), F.max("_rows"))
            .first()
        )
        block_size = max(
            BLOCK_ROWS.of(rows),
            math.ceil((total_rows or 0) / MAX_BLOCKS),
            _THINNING * max(before, after, 1),
        )
        if (max_length or 0) <= block_size:
            return cls(keys, order)
        stride = min(
            block_size // _THINNING,
            max(_MIN_SAMPLES, _SAMPLES_PER_MARGIN_ROW * (before + after)),
        )
        sample = rows.select(*keys, *order).sample(
            fraction=stride / block_size, seed=max_length
        )
        sample_blocks = cls(keys, order)
        if max_length * stride / block_size > _SAMPLE_BLOCKS * block_size:
            sample = materialize(sample)
            sample_blocks = cls.of(sample, keys, order, before, after)
        levels = min(
            math.ceil(math.log(max_length / block_size, _FAN_OUT)), _MAX_LEVELS
        )
        fan_out = math.ceil((max_length / block_size) ** (1 / levels))
        return cls(
            keys,
            order,
            materialize(
                _compute_block_ranges(sample, sample_blocks, stride, before, after)
            ),
            levels,
            fan_out,
        )

    @property
    def is_split(self) -> bool:
        return self.ranges is not None

    @property
    def window(self) -> WindowSpec:
        """The window over one block's rows, in series order."""
        partition_cols = (*self.keys, _BLOCK_COL) if self.is_split else self.keys
        return Window.partitionBy(*partition_cols).orderBy(
            *asc_nulls_last_keys(*self.order)
        )

    def with_frames(self, rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add columns computed over ``window``. Frames must stay within the ``before`` and ``after`` given to ``of``."""
        # Position and length are relative to the block until `_carry` corrects them.
        row_number = F.row_number().over(self.window).cast("long")
        columns = {
            **columns,
            _SLOT_COL: row_number,
            LENGTH_COL: F.count("*").over(_whole(self.window)),
        }
        if self.is_split:
            rows = (
                add_columns(self._place(self.release(rows)), columns)
                .filter(_IS_OWNED_COL)
                .drop(_IS_OWNED_COL)
            )
        else:
            rows = add_columns(rows, columns)
        return rows.withColumn(POSITION_COL, col(_SLOT_COL))

    def with_position(self, rows: DataFrame) -> DataFrame:
        """Add each row's 1-based position in its series (``POSITION_COL``) and the series length (``LENGTH_COL``)."""
        rows = self._placed(rows)
        return (
            self._carry(rows, lit(False), [], {}).drop("_shift")
            if self.is_split
            else rows
        )

    def with_anchors(
        self,
        rows: DataFrame,
        is_anchor: Column,
        gaps_only: bool = False,
        **fields: Column,
    ) -> DataFrame:
        """Add the nearest anchor rows strictly before (``PREV_ANCHOR_COL``) and after (``NEXT_ANCHOR_COL``) each row.

        Also adds ``POSITION_COL`` and ``LENGTH_COL``. An anchor is a struct of its ``position`` and ``fields``,
        or null if the series has none in that direction. The cost does not depend on the distance to the anchor.
        With ``gaps_only``, anchor rows get null for both, which stages far less data when most rows are anchors.
        """
        anchor_struct = struct(
            col(_SLOT_COL).alias("position"),
            *[field.alias(name) for name, field in fields.items()],
        )
        # lead() finds the next anchor in a single pass; a frame to the end of the block would be quadratic.
        nearest_anchors = {
            PREV_ANCHOR_COL: expr("lag(_anchor) IGNORE NULLS").over(self.window),
            NEXT_ANCHOR_COL: expr("lead(_anchor) IGNORE NULLS").over(self.window),
        }
        rows = (
            self._placed(rows)
            .withColumn("_anchor", when(is_anchor, anchor_struct))
            .withColumns(nearest_anchors)
        )
        gap_anchors = {
            name: when(isnull("_anchor"), col(name))
            for name in nearest_anchors
            if gaps_only
        }
        rows = rows.withColumns(
            {
                **gap_anchors,
                "_anchor": when(
                    isnull(PREV_ANCHOR_COL) | isnull(NEXT_ANCHOR_COL), col("_anchor")
                ),
            }
        )
        if not self.is_split:
            return rows.drop("_anchor")
        boundary_anchors = [
            F.min("_anchor").alias("_first"),
            F.max("_anchor").alias("_last"),
        ]
        reverse_window = Window.partitionBy(*self.keys).orderBy(desc(_BLOCK_COL))
        cross_block_cols = {
            "_earlier": F.max(_shift_anchor_position("_last")).over(
                _earlier(self._across)
            ),
            "_later": F.min(_shift_anchor_position("_first")).over(
                _earlier(reverse_window)
            ),
        }
        nearest_anchors = {
            PREV_ANCHOR_COL: coalesce(
                _shift_anchor_position(PREV_ANCHOR_COL), "_earlier"
            ),
            NEXT_ANCHOR_COL: coalesce(
                _shift_anchor_position(NEXT_ANCHOR_COL), "_later"
            ),
        }
        rows = self._carry(
            rows, isnotnull("_anchor"), boundary_anchors, cross_block_cols
        )
        return rows.withColumns(nearest_anchors).drop(
            "_anchor", "_shift", *cross_block_cols
        )

    def with_earlier_max(self, rows: DataFrame, name: str, column: Column) -> DataFrame:
        """Add the maximum of ``column`` over the preceding rows of the series; null for the first row."""
        return self._with_earlier(rows, name, column, F.max, greatest)

    def with_earlier_sum(self, rows: DataFrame, name: str, column: Column) -> DataFrame:
        """Add the sum of ``column`` over the preceding rows of the series; 0 for the first row."""
        rows = self._with_earlier(
            rows, name, column, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )
        return rows.withColumn(name, zeroifnull(name))

    def with_last_values(
        self, rows: DataFrame, name: str, column: Column, count: int
    ) -> DataFrame:
        """Add an array of the last ``count`` non-null values in the preceding rows of the series, newest first."""

        def take_latest(*arrays: Column) -> Column:
            return F.slice(
                concat(*[coalesce(values, array()) for values in arrays]), 1, count
            )

        def collect_preceding_values(window: WindowSpec) -> Column:
            return take_latest(
                *[
                    expr(f"lag(_values, {offset}) IGNORE NULLS").over(window)
                    for offset in range(1, count + 1)
                ]
            )

        rows = self._placed(rows).withColumn(
            "_values", when(column.isNotNull(), array(column))
        )
        rows = rows.withColumn(name, collect_preceding_values(self.window))
        if not self.is_split:
            return rows.drop("_values")
        block_tail = max_by(
            take_latest(col("_values"), col(name)),
            when(column.isNotNull(), col(_SLOT_COL)),
        )
        cross_block_cols = {"_earlier": collect_preceding_values(self._across)}
        rows = self._carry(
            rows, column.isNotNull(), [block_tail.alias("_values")], cross_block_cols
        )
        return rows.withColumn(name, take_latest(col(name), col("_earlier"))).drop(
            "_values", "_shift", "_earlier"
        )

    @staticmethod
    def release(rows: DataFrame) -> DataFrame:
        """Drop the helper columns that let consecutive steps share one shuffle."""
        return rows.drop(
            _BLOCK_COL,
            _SLOT_COL,
            POSITION_COL,
            LENGTH_COL,
            PREV_ANCHOR_COL,
            NEXT_ANCHOR_COL,
        )

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK_COL)

    def _with_earlier(
        self,
        rows: DataFrame,
        name: str,
        column: Column,
        agg_func: Callable,
        merge_func: Callable,
    ) -> DataFrame:
        rows = self._placed(rows).withColumn(
            name, agg_func(column).over(_earlier(self.window))
        )
        if not self.is_split:
            return rows
        cross_block_cols = {"_earlier": agg_func("_all").over(_earlier(self._across))}
        rows = self._carry(
            rows, column.isNotNull(), [agg_func(column).alias("_all")], cross_block_cols
        )
        return rows.withColumn(name, merge_func(col(name), col("_earlier"))).drop(
            "_shift", "_earlier"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows if _SLOT_COL in rows.columns else self.with_frames(rows, {})

    def _place(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its block (null for unsplit series) and replicate it to overlapping blocks."""
        rows = rows.withColumn(_BLOCK_COL, lit(0))
        for level in reversed(range(self.levels)):
            spans = self._spans(self.fan_out**level)
            join_condition = self._within("_low", "_high")
            if level < self.levels - 1:
                join_condition &= col(_BLOCK_COL) == floor_div(
                    col("_span"), self.fan_out
                )
            assignment_cols = {
                _BLOCK_COL: col("_span"),
                _IS_OWNED_COL: self._within("_start", "_end"),
            }
            rows = (
                self._join(rows, spans, join_condition)
                .withColumns(assignment_cols)
                .drop(*spans.drop(*self.keys).columns)
            )
        return rows

    def _spans(self, blocks_per_span: int) -> DataFrame:
        """Merge the ranges of every ``blocks_per_span`` consecutive blocks into one span.

        Each bound is flattened into one column per sort key, plus a flag that is null if it is unbounded.
        """
        spans = self.ranges.groupBy(
            *self.keys, floor_div(col(_BLOCK_COL), blocks_per_span).alias("_span")
        ).agg(
            *[min_by(bound, _BLOCK_COL).alias(bound) for bound in ("_low", "_start")],
            *[max_by(bound, _BLOCK_COL).alias(bound) for bound in ("_end", "_high")],
        )
        bound_fields = {
            f"{bound}_{name}": col(bound)[name]
            for bound in _BOUND_COLS
            for name in self.order
        }
        return spans.withColumns(
            {
                **bound_fields,
                **{bound: when(isnotnull(bound), True) for bound in _BOUND_COLS},
            }
        )

    def _within(self, lower_bound: str, upper_bound: str) -> Column:
        """Return whether a row's sort key is in [``lower_bound``, ``upper_bound``); true if the row has no span."""

        def precedes(bound: str) -> Column:
            result = lit(False)
            for name in reversed(self.order):
                value = col(name)
                limit = col(f"{bound}_{name}")
                result = when(value.eqNullSafe(limit), result).otherwise(
                    coalesce(value < limit, limit.isNull())
                )
            return result

        return (isnull(lower_bound) | ~precedes(lower_bound)) & (
            isnull(upper_bound) | precedes(upper_bound)
        )

    def _carry(
        self,
        rows: DataFrame,
        agg_filter: Column,
        block_aggs: Sequence[Column],
        cross_block_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate the rows matching ``agg_filter`` per block, compute ``cross_block_cols`` and join them back.

        Also sets ``POSITION_COL`` and ``LENGTH_COL``, and adds ``_shift``, the offset from block row numbers to series
        positions. The rows are staged so that the aggregation does not repeat the shuffle and window. Aggregating
        structs requires a sort, so the row counts per block are computed separately.
        """
        rows = stage(rows, "blocks", **COMPACT_PARQUET_OPTIONS)
        split_rows = rows.filter(col(_BLOCK_COL).isNotNull())
        block_sizes = split_rows.groupBy(*self.keys, _BLOCK_COL).agg(
            F.count("*").alias("_size"), F.max(_SLOT_COL).alias("_last_slot")
        )
        block_summaries = (
            block_sizes.unionByName(
                split_rows.filter(agg_filter), allowMissingColumns=True
            )
            .groupBy(*self.keys, _BLOCK_COL)
            .agg(
                F.max("_size").alias("_size"),
                F.max("_last_slot").alias("_last_slot"),
                *block_aggs,
            )
            .withColumn("_shift", F.sum("_size").over(self._across) - col("_last_slot"))
            .withColumns(
                {
                    "_total": F.sum("_size").over(_whole(self._across)),
                    **cross_block_cols,
                }
            )
            .select(
                *self.keys,
                col(_BLOCK_COL).alias("_span"),
                "_shift",
                "_total",
                *cross_block_cols,
            )
        )
        rows = self._join(
            rows, materialize(block_summaries), col(_BLOCK_COL) == col("_span")
        )
        offset = zeroifnull("_shift")
        series_cols = {
            "_shift": offset,
            POSITION_COL: col(_SLOT_COL) + offset,
            LENGTH_COL: coalesce("_total", LENGTH_COL),
        }
        return rows.withColumns(series_cols).drop("_span", "_total")

    def _join(
        self, rows: DataFrame, block_df: DataFrame, condition: Column
    ) -> DataFrame:
        """Broadcast left join a table of at most about ``MAX_BLOCKS`` rows, using null-safe key equality."""
        key_aliases = {key: f"_key_{key}" for key in self.keys}
        key_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        block_df = broadcast(block_df.withColumnsRenamed(key_aliases))
        return rows.join(block_df, [*key_conditions, condition], "left").drop(
            *key_aliases.values()
        )


def _compute_block_ranges(
    sample: DataFrame, sample_blocks: Blocks, stride: int, before: int, after: int
) -> DataFrame:
    """Return one row per block, which owns [_start, _end) and reads [_low, _high). Null means unbounded."""
    keys = sample_blocks.keys
    start_key = sort_key(sample_blocks.order)
    overlap_bounds = {
        "_low": lag(start_key, before).over(sample_blocks.window),
        "_beyond": lead(start_key, after).over(sample_blocks.window),
    }
    indexed = sample_blocks.with_position(
        sample_blocks.with_frames(sample, overlap_bounds)
    )
    indexed = indexed.select(
        *keys,
        start_key.alias("_start"),
        *overlap_bounds,
        (col(POSITION_COL) - 1).alias("_index"),
    )
    series_window = Window.partitionBy(*keys).orderBy("_start")
    block_starts = indexed.filter(
        (col("_index") % stride == 0) & col("_beyond").isNotNull()
    )
    block_ranges = block_starts.withColumns(
        {
            "_end": lead("_start").over(series_window),
            "_high": lead("_beyond").over(series_window),
        }
    )
    has_previous_block = col("_index") > 0
    return block_ranges.filter(has_previous_block | col("_end").isNotNull()).select(
        *keys,
        floor_div(col("_index"), stride).alias(_BLOCK_COL),
        *[
            when(has_previous_block, col(bound)).alias(bound)
            for bound in ("_low", "_start")
        ],
        "_end",
        "_high",
    )


def _shift_anchor_position(anchor_col: str) -> Column:
    return col(anchor_col).withField(
        "position", col(anchor_col)["position"] + col("_shift")
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
