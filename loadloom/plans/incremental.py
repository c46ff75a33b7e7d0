"""Incremental updates of cleaned readings and features, without reprocessing the full history.

Both depend on neighbouring *rows*, which may be arbitrarily far apart in time. Each table therefore
maintains a small index of row counts per series and week. Given the weeks that a delivery touches, the
index determines which weeks can change and which others are needed as window context; only those are read.
Within those weeks, features are computed and compared only for the days that can change.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    date_add,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadloom.functions.clock import epoch_day, floor_div, week_start
from loadloom.functions.values import finite_or_null, is_measured
from loadloom.operators.blocks import Blocks
from loadloom.operators.features import DEFAULT_HISTORY_CONFIG, History, build_features
from loadloom.operators.lookup import LookupTable, PeriodBitmap, sparse_join
from loadloom.operators.readings import (
    parse_feed_readings,
    has_invalid_time,
    filter_keyed_readings,
)
from loadloom.operators.repair import repair_readings
from loadloom.operators.revisions import READING_KEY
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.plans.revising import RevisedReadings
from loadloom.series import (
    CODE_COL,
    READINGS_SPEC,
    ROW_ID_COL,
    TIME_COL,
    VALUE_COL,
    SeriesSpec,
    make_unique_column_names,
    named,
)
from loadloom.session import COMPACT_PARQUET_OPTIONS, materialize, scratch_scope, stage
from loadloom.sources.stored_table import NULL_DATE_SENTINEL, Selection, TableStore
from loadloom.sources.tables import FEED_SCHEMA

WEEK = "week"
DAY = "day"
REWRITE_COL = "rewrite"


def _week_key() -> Column:
    return coalesce(week_start(col(TIME_COL)), lit(NULL_DATE_SENTINEL))


def _day_key() -> Column:
    return coalesce(col(TIME_COL).cast("date"), lit(NULL_DATE_SENTINEL))


class PeriodSelection(Selection):
    """A selection of weeks or days per series, with those to rewrite flagged in ``REWRITE_COL``."""

    def pick(self, df: DataFrame) -> DataFrame:
        if self.lookup.is_small or not self._marks.lookup.is_small:
            return super().pick(df)
        return (
            self._marks.add_to(df.withColumns(dict(self.derived)))
            .filter("_wanted")
            .drop("_wanted")
        )

    @cached_property
    def _marks(self) -> PeriodBitmap:
        period_index = (
            floor_div(epoch_day(col(WEEK)), 7)
            if WEEK in self.derived
            else epoch_day(col(DAY))
        )
        return PeriodBitmap(
            self.lookup.table,
            [CODE_COL],
            period_index,
            **{"_wanted": lit(True), REWRITE_COL: col(REWRITE_COL)},
        )


class WeekIndex:
    """An index of the number of eligible rows per series and week."""

    def __init__(self, store: TableStore, name: str):
        self.table = store.declare(
            name, "country_code string, week date, rows bigint", (CODE_COL, WEEK)
        )

    def around(
        self, changed_df: DataFrame, changes: tuple[int, int], needs: tuple[int, int]
    ) -> Selection:
        """Select the weeks to read for the (code, time) rows in ``changed_df``, flagging those to rewrite.

        ``changes`` is the number of eligible rows (before, after) that a changed row can affect.
        ``needs`` is the number of context rows (before, after) required to compute a row.
        """
        affected_weeks = _find_affected_periods(
            changed_df.withColumn(WEEK, _week_key()),
            self.table.read(),
            WEEK,
            changes,
            needs,
        )
        return PeriodSelection.of(
            affected_weeks,
            [CODE_COL, WEEK],
            col(WEEK),
            date_add(WEEK, 6),
            **{WEEK: _week_key()},
        )

    def recount(self, weeks: Selection, eligible_df: DataFrame) -> None:
        """Upsert the row count of ``eligible_df`` for each of the ``weeks`` flagged for rewrite."""
        counts = eligible_df.groupBy(CODE_COL, _week_key().alias(WEEK)).agg(
            count("*").alias("rows")
        )
        self.table.upsert(
            weeks.lookup.table.filter(REWRITE_COL)
            .join(counts, [CODE_COL, WEEK], "left")
            .fillna(0, "rows")
        )


def _find_affected_periods(
    changed_df: DataFrame,
    counts: DataFrame,
    period: str,
    changes: tuple[int, int],
    needs: tuple[int, int],
) -> DataFrame:
    """Find the periods to read and rewrite from row ``counts`` per series and ``period``; see ``WeekIndex.around``."""
    changed_periods = (
        changed_df.filter(isnotnull(CODE_COL))
        .select(CODE_COL, period, lit(True).alias("hit"))
        .distinct()
    )
    periods = (
        counts.join(changed_periods, CODE_COL, "left_semi")
        .join(changed_periods, [CODE_COL, period], "full")
        .fillna({"rows": 0, "hit": False})
    )
    periods = periods.withColumn(REWRITE_COL, col("hit")).transform(
        _expand_marked_periods, period, REWRITE_COL, *changes
    )
    periods = periods.withColumn("wanted", col(REWRITE_COL)).transform(
        _expand_marked_periods, period, "wanted", *needs
    )
    return periods.filter("wanted").select(CODE_COL, period, REWRITE_COL)


def _expand_marked_periods(
    periods: DataFrame, period: str, mark: str, before: int, after: int
) -> DataFrame:
    """Extend ``mark`` to periods separated from a marked period by fewer than ``before`` or ``after`` rows."""
    is_in_range = col(mark)
    for cumsum_col, order, max_distance in (
        ("_from_start", asc(period), after),
        ("_from_end", desc(period), before),
    ):
        cumulative_window = (
            Window.partitionBy(CODE_COL)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        periods = periods.withColumn(cumsum_col, F.sum("rows").over(cumulative_window))
        rows_between = (
            col(cumsum_col)
            - col("rows")
            - F.max(when(col(mark), col(cumsum_col))).over(cumulative_window)
        )
        is_in_range |= coalesce(rows_between < max_distance, lit(False))
    return periods.withColumn(mark, is_in_range).drop("_from_start", "_from_end")


class IncrementalCleaner(TableStore):
    """An incrementally cleaned table in ``folder`` that always matches a full batch run over all deliveries.

    ``schema`` describes the deliveries: an id of any orderable type, time as a string, code, value and extra columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: SpikeRule = CLEANING_RULE,
        schema: str = FEED_SCHEMA,
    ):
        super().__init__(spark, folder)
        input_schema = StructType.fromDDL(schema)
        payload_schema = StructType(
            [
                field
                for field in input_schema
                if field.name not in (ROW_ID_COL, TIME_COL, CODE_COL)
            ]
        )
        table_schema = (
            f"{StructType([input_schema[ROW_ID_COL]]).toDDL()}, date_utc timestamp_ntz, country_code string, "
            f"load_value double, was_spike boolean, delivered struct<{payload_schema.toDDL()}>"
        )
        self.rule, self.delivered = rule, payload_schema
        self.table = self.declare(
            "cleaned", table_schema, (ROW_ID_COL,), dated_by=TIME_COL
        )
        self.index = WeekIndex(self, "kept_per_week")
        self.quarantine = self.declare("quarantine", schema, (ROW_ID_COL,))

    def apply(self, delivery: DataFrame) -> None:
        """Parse and ``add`` a delivery of feed rows, quarantining rows with an invalid timestamp."""
        self.quarantine.upsert(delivery.filter(has_invalid_time()))
        self.add(parse_feed_readings(delivery))

    @scratch_scope()
    def add(self, readings: DataFrame) -> None:
        """Insert typed readings and update the stored rows whose repair changes as a result.

        The operation is idempotent, so it is safe to retry after an interruption.
        """
        # The index counts valid, non-spike values. New rows can turn the nearest `reach` of them into spikes;
        # the next one remains an anchor, so no repair beyond it changes.
        context_rows = (self.rule.reach + 1,) * 2
        weeks = self.index.around(readings, changes=context_rows, needs=context_rows)

        repair_result = struct(VALUE_COL, "was_spike")
        raw_value = col("delivered")[VALUE_COL]
        existing_df = self.table.read(weeks).select(
            ROW_ID_COL,
            TIME_COL,
            CODE_COL,
            "delivered",
            REWRITE_COL,
            repair_result.alias("old_outcome"),
        )
        existing_df = stage(existing_df, "context", **COMPACT_PARQUET_OPTIONS)
        payload = struct(*map(named, self.delivered.names)).alias("delivered")
        incoming_df = readings.select(
            ROW_ID_COL, TIME_COL, CODE_COL, payload, lit(True).alias(REWRITE_COL)
        )
        new_df = sparse_join(
            incoming_df, existing_df.select(ROW_ID_COL), [ROW_ID_COL], "anti"
        )
        combined_df = stage(
            existing_df.unionByName(new_df, allowMissingColumns=True),
            "unrepaired",
            **COMPACT_PARQUET_OPTIONS,
        )

        blocks = Blocks.of(
            combined_df,
            READINGS_SPEC.keys,
            READINGS_SPEC.order,
            self.rule.reach,
            self.rule.reach,
        )
        repaired_df = repair_readings(
            combined_df.withColumn(VALUE_COL, raw_value),
            self.rule,
            flag="was_spike",
            blocks=blocks,
        )
        # When series are split into blocks, the repair has already staged its window results.
        repaired_df = (
            repaired_df
            if blocks.is_split
            else stage(repaired_df, "repaired", **COMPACT_PARQUET_OPTIONS)
        ).filter(REWRITE_COL)
        self.table.upsert(
            repaired_df.filter(~repair_result.eqNullSafe(col("old_outcome")))
        )
        self.index.recount(
            weeks, repaired_df.filter(is_measured(raw_value) & ~col("was_spike"))
        )

    def read(self, pass_through: bool = False) -> DataFrame:
        """Return the cleaned readings with ``was_spike``, plus the extra input columns if ``pass_through`` is set."""
        base_cols = [ROW_ID_COL, CODE_COL, TIME_COL, VALUE_COL, "was_spike"]
        extra_aliases = make_unique_column_names(
            [
                name
                for name in self.delivered.names
                if pass_through and name != VALUE_COL
            ],
            base_cols,
        )
        extra_cols = [
            col("delivered")[field].alias(name) for field, name in extra_aliases.items()
        ]
        return self.table.read().select(*base_cols, *extra_cols)


class FeatureTable:
    """A feature table kept in sync with inserts, updates and deletes in its source readings."""

    def __init__(
        self,
        store: TableStore,
        series: SeriesSpec,
        history: History = DEFAULT_HISTORY_CONFIG,
    ):
        tiebreak_ddl = f"{series.tiebreak} bigint, " if series.tiebreak else ""
        schema = (
            f"{tiebreak_ddl}country_code string, date_utc timestamp_ntz, load_value double, "
            "hour int, day_of_week int, month int, is_weekend int, "
            + ", ".join(f"{name} double" for name in history.columns)
        )
        self.series, self.history = series, history
        self.table = store.declare(
            "features", schema, series.order[1:] or READING_KEY, dated_by=TIME_COL
        )
        self.index = WeekIndex(store, "rows_per_week")

    def refresh(
        self, changed_df: DataFrame, read_readings: Callable[[Selection], DataFrame]
    ) -> None:
        """Recompute the features affected by the (code, time) rows in ``changed_df``, using ``read_readings`` for input."""
        lookback = self.history.reach
        weeks = self.index.around(
            changed_df, changes=(0, lookback), needs=(lookback, 0)
        )
        readings = materialize(
            read_readings(weeks).select(
                CODE_COL,
                *self.series.order,
                finite_or_null(col(VALUE_COL)).alias(VALUE_COL),
                REWRITE_COL,
            )
        )
        existing_df = self.table.read(weeks).filter(REWRITE_COL)
        existing_weeks = LookupTable(
            existing_df.select(CODE_COL, WEEK).distinct(), [CODE_COL, WEEK]
        )
        # When most weeks are new, computing the windows twice is cheaper than comparing all their rows.
        if not existing_weeks.size:
            self.table.upsert(self._features(readings))
        elif existing_weeks.is_small and 2 * existing_weeks.size < weeks.lookup.size:
            features = self._features(readings).withColumn(WEEK, _week_key())
            self.table.replace(
                existing_df,
                existing_weeks.join(features, "semi"),
                added=existing_weeks.join(features, "anti"),
            )
        else:
            counts = readings.groupBy(CODE_COL, _day_key().alias(DAY)).agg(
                count("*").alias("rows")
            )
            affected_days = _find_affected_periods(
                changed_df.withColumn(DAY, _day_key()),
                counts,
                DAY,
                changes=(0, lookback),
                needs=(lookback, 0),
            )
            days = PeriodSelection.of(
                affected_days, [CODE_COL, DAY], col(DAY), **{DAY: _day_key()}
            )
            self.table.replace(
                self.table.read(days).filter(REWRITE_COL),
                self._features(days.pick(readings.drop(REWRITE_COL))),
            )
        self.index.recount(weeks, readings)

    def read(self) -> DataFrame:
        return self.table.read()

    def _features(self, readings: DataFrame) -> DataFrame:
        return build_features(readings.drop(DAY), self.history, self.series).filter(
            REWRITE_COL
        )


class RevisedFeatures(RevisedReadings):
    """A readings table that accepts revisions and keeps a feature table in sync with them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: History = DEFAULT_HISTORY_CONFIG,
    ):
        super().__init__(spark, folder)
        self.features = FeatureTable(self, SeriesSpec(tiebreak=None), history)

    def start(self, readings: DataFrame) -> None:
        """Initialize the store with the unrevised readings and their features."""
        super().start(readings)
        self.features.refresh(filter_keyed_readings(readings), self.read)

    def merge(self, revisions: DataFrame) -> None:
        """Merge revisions, then update, insert and delete the affected feature rows."""
        super().merge(revisions)
        self.features.refresh(filter_keyed_readings(revisions), self.read)
