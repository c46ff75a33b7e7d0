"""Streaming jobs that evaluate each feed row against the rows that arrived before it.

Arrival order is defined by batch, then by ``row_id`` within a batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from loadloom.functions import clock
from loadloom.functions.values import is_spike, measured, median_of_sorted
from loadloom.operators.blocks import PREV_ANCHOR_COL, POSITION_COL, Blocks
from loadloom.operators.lookup import LookupTable, lookup_join
from loadloom.operators.ordering import top_n_per_group
from loadloom.operators.readings import get_keyed_feed_rows, get_unkeyed_feed_rows
from loadloom.operators.repair import (
    VALID_VALUE_COL,
    REPAIRED_VALUE_COL,
    add_repair_columns,
)
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.series import (
    CODE_COL,
    ROW_ID_COL,
    TIME_COL,
    VALUE_COL,
    add_columns_without_inlining,
)
from loadloom.session import materialize
from loadloom.sources.stored_table import TableStore
from loadloom.sources.tables import FEED_SCHEMA, HISTORY_SCHEMA
from loadloom.streaming.job import StreamJob

LATE_THRESHOLD_HOURS = 72

_READING_COLS = (ROW_ID_COL, TIME_COL, CODE_COL, VALUE_COL)
_ARRIVAL_ORDER_COLS = ("is_new", ROW_ID_COL)
# Number of the commit that finalizes a stream; higher than any batch ID.
_MAX_COMMIT_NUMBER = 9_999_999_999


def _prepare_new_rows(batch_df: DataFrame) -> DataFrame:
    return get_keyed_feed_rows(batch_df).select(
        *_READING_COLS, lit(True).alias("is_new")
    )


def _union_with_state(state_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union the new rows with the state rows that summarize earlier arrivals of the same series."""
    previous_df = state_df.join(
        new_df.select(CODE_COL).distinct(), CODE_COL, "left_semi"
    ).withColumn("is_new", lit(False))
    return new_df.unionByName(previous_df, allowMissingColumns=True)


def _build_oldest_batch_lookup(progress_df: DataFrame) -> LookupTable:
    return LookupTable(
        progress_df.select(CODE_COL, "since"), [CODE_COL], oldest=F.min("since")
    )


class LateArrivalBacklog:
    """Stores rows that are more than ``hours`` older than an earlier arrival of the same series."""

    def __init__(self, store: TableStore, hours: int):
        self.hours = hours
        self.table = store.declare(
            "backlog", f"{HISTORY_SCHEMA}, newest_time timestamp_ntz"
        )
        self.newest = store.declare(
            "newest", "country_code string, date_utc timestamp_ntz", (CODE_COL,)
        )

    def set_aside(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's late rows to the backlog and return its on-time rows."""
        new_df = materialize(_prepare_new_rows(batch_df))
        combined_df = _union_with_state(self.newest.read(before=batch_id), new_df)
        with_max_time_df = (
            Blocks.of(new_df, [CODE_COL], _ARRIVAL_ORDER_COLS)
            .with_earlier_max(combined_df, "newest_time", col(TIME_COL))
            .filter("is_new")
        )
        is_late = coalesce(
            col(TIME_COL) < col("newest_time") - clock.hours(self.hours), lit(False)
        )
        self.table.upsert(with_max_time_df.filter(is_late), batch_id)
        self.newest.upsert(
            combined_df.groupBy(CODE_COL).agg(F.max(TIME_COL).alias(TIME_COL)), batch_id
        )
        return with_max_time_df.filter(~is_late).select(*_READING_COLS)

    def horizons(self, batch_id: int) -> DataFrame:
        """Return each series' watermark (``horizon``) after a batch: the earliest event time that is not late."""
        watermark = col(TIME_COL) - clock.hours(self.hours)
        return self.newest.read(before=batch_id + 1).select(
            CODE_COL, watermark.alias("horizon")
        )

    def read(self) -> DataFrame:
        seconds_behind = (
            clock.seconds_between(col(TIME_COL), col("newest_time"))
            .cast("long")
            .alias("seconds_behind")
        )
        return self.table.read().select(
            ROW_ID_COL, CODE_COL, TIME_COL, "newest_time", seconds_behind
        )


class LateRows(StreamJob):
    """Collects rows that arrive too late for streaming cleaning, to be repaired by a batch run."""

    def __init__(
        self, spark: SparkSession, folder: str, hours: int = LATE_THRESHOLD_HOURS
    ):
        super().__init__(spark, folder)
        self.backlog = LateArrivalBacklog(self, hours)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.backlog.set_aside(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.backlog.read()


class FaultAlerts(StreamJob):
    """Emits an alert for each dropout, and each spike relative to the median of the last valid arrivals."""

    def __init__(
        self, spark: SparkSession, folder: str, rule: SpikeRule = CLEANING_RULE
    ):
        super().__init__(spark, folder)
        self.rule = rule
        schema = (
            "row_id bigint, country_code string, date_utc timestamp_ntz, "
            "alert_type string, load_value double, baseline double"
        )
        self.alerts = self.declare("alerts", schema)
        self.recent = self.declare(
            "recent", "country_code string, recent array<double>", (CODE_COL,)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            _prepare_new_rows(batch_df).withColumn(VALUE_COL, measured(col(VALUE_COL)))
        )
        recent_df = self.recent.read(before=batch_id).select(
            CODE_COL, posexplode("recent").alias(ROW_ID_COL, VALUE_COL)
        )
        combined_df = _union_with_state(recent_df, new_df)
        self.alerts.upsert(self._find_alerts(combined_df, new_df), batch_id)
        self.recent.upsert(self._last_values(combined_df), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _find_alerts(self, df: DataFrame, new_df: DataFrame) -> DataFrame:
        value = col(VALUE_COL)
        window_size = self.rule.window
        df = Blocks.of(new_df, [CODE_COL], _ARRIVAL_ORDER_COLS).with_last_values(
            df, "latest", value, window_size
        )
        df = add_columns_without_inlining(df, {"in_order": sort_array("latest")})
        baseline = when(
            size("in_order") == window_size, median_of_sorted(col("in_order"))
        )
        alert_type = when(value.isNull(), "dropout").when(
            is_spike(value, baseline, self.rule.threshold), "spike"
        )
        alerts_df = df.filter(col("is_new") & alert_type.isNotNull())
        return alerts_df.withColumns({"alert_type": alert_type, "baseline": baseline})

    def _last_values(self, df: DataFrame) -> DataFrame:
        """Collect each series' last valid values, oldest first."""
        newest_first = [desc(name) for name in _ARRIVAL_ORDER_COLS]
        recent_df = top_n_per_group(
            df.filter(isnotnull(VALUE_COL)),
            [CODE_COL],
            newest_first,
            self.rule.window,
            "age",
        )
        oldest_first = sort_array(collect_list(struct("age", VALUE_COL)), asc=False)
        return recent_df.groupBy(CODE_COL).agg(oldest_first[VALUE_COL].alias("recent"))


class LiveCleaner(StreamJob):
    """Cleans readings and writes each exactly once, as soon as no on-time arrival can change it.

    A series' watermark trails its latest timestamp by ``hours``, and no row can be inserted before it.
    A valid value whose whole median window precedes the watermark is therefore final, as is every row
    up to it. Later rows are buffered, along with the few written rows that they need as window context.

    A batch repairs only the series that it contains, and rewrites their buffered rows under its ID.
    A series is idle once the median windows of all its measured values precede the watermark. Further
    rows with missing values then change nothing and are only appended, so a failed sensor costs no
    more per batch than a working one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: SpikeRule = CLEANING_RULE,
        hours: int = LATE_THRESHOLD_HOURS,
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.backlog = LateArrivalBacklog(self, hours)
        schema = "row_id bigint, country_code string, date_utc timestamp_ntz, load_value double, was_replaced boolean"
        self.cleaned = self.declare("cleaned", schema)
        self.waiting = self.declare(
            "waiting", f"{HISTORY_SCHEMA}, is_written boolean, batch bigint"
        )
        self.progress = self.declare(
            "progress",
            "country_code string, since bigint, is_idle boolean",
            (CODE_COL,),
        )
        self.quarantine = self.declare("quarantine", f"{FEED_SCHEMA}, reason string")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.cleaned.next_number() > _MAX_COMMIT_NUMBER:
            raise RuntimeError(
                f"The stream in {self.folder} was finished; its rows cannot take new neighbours."
            )
        self.quarantine.upsert(get_unkeyed_feed_rows(batch_df), batch_id)
        on_time_df = materialize(
            self.backlog.set_aside(batch_df, batch_id).withColumn(
                "is_written", lit(False)
            )
        )
        batch_series_df = on_time_df.groupBy(CODE_COL).agg(
            count(measured(col(VALUE_COL))).alias("values")
        )
        batch_series_df = batch_series_df.join(
            self.progress.read(before=batch_id), CODE_COL, "left"
        )
        active_lookup = _build_oldest_batch_lookup(
            batch_series_df.filter("values > 0 OR is_idle IS NOT TRUE")
        )
        repaired_df = materialize(
            self._repair(
                self._waiting(active_lookup, batch_id).unionByName(
                    active_lookup.join(on_time_df, "semi")
                )
            )
        )
        repaired_df = lookup_join(
            repaired_df, self._last_final(repaired_df, batch_id), [CODE_COL], "left"
        )
        offset_from_final = col(POSITION_COL) - zeroifnull("last_final")
        self._write(repaired_df.filter(offset_from_final <= 0), batch_id)
        is_pending = measured(col(VALUE_COL)).isNotNull() & (
            col(POSITION_COL) > zeroifnull("last_settled")
        )
        progress_df = repaired_df.groupBy(CODE_COL).agg(
            bool_and(~is_pending).alias("is_idle")
        )
        self.progress.upsert(progress_df.withColumn("since", lit(batch_id)), batch_id)
        retained_df = repaired_df.filter(offset_from_final >= -self.rule.reach).select(
            *_READING_COLS, (offset_from_final <= 0).alias("is_written")
        )
        buffered_df = retained_df.unionByName(active_lookup.join(on_time_df, "anti"))
        self.waiting.upsert(buffered_df.withColumn("batch", lit(batch_id)), batch_id)

    def finish(self) -> None:
        self._write(
            self._repair(
                self._waiting(
                    _build_oldest_batch_lookup(self.progress.read()), _MAX_COMMIT_NUMBER
                )
            ),
            _MAX_COMMIT_NUMBER,
        )

    def read(self) -> DataFrame:
        return self.cleaned.read()

    def _waiting(self, series_lookup: LookupTable, before: int) -> DataFrame:
        """Read the given series' buffered rows: those stored ``since`` each series was last repaired."""
        oldest_batch_id = (
            before
            if series_lookup.facts["oldest"] is None
            else series_lookup.facts["oldest"]
        )
        buffered_df = self.waiting.read(before=before).filter(
            col("batch") >= oldest_batch_id
        )
        return (
            series_lookup.join(buffered_df)
            .filter("batch >= since")
            .select(*_READING_COLS, "is_written")
        )

    def _repair(self, df: DataFrame) -> DataFrame:
        was_replaced = isnull(VALID_VALUE_COL)
        last_valid_position = when(
            was_replaced, col(PREV_ANCHOR_COL)["position"]
        ).otherwise(col(POSITION_COL))
        repair_cols = [
            POSITION_COL,
            REPAIRED_VALUE_COL,
            was_replaced.alias("was_replaced"),
            last_valid_position.alias("last_kept"),
        ]
        return add_repair_columns(df, self.rule).select(*df.columns, *repair_cols)

    def _last_final(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the positions of each series' last row and last valid value whose median window precedes the watermark."""
        before_watermark_df = lookup_join(
            df, self.backlog.horizons(batch_id), [CODE_COL]
        ).filter(col(TIME_COL) < col("horizon"))
        tail_df = top_n_per_group(
            before_watermark_df,
            [CODE_COL],
            [desc(POSITION_COL)],
            self.rule.reach + 1,
            "from_end",
        )
        position_cols = [
            col(POSITION_COL).alias("last_settled"),
            col("last_kept").alias("last_final"),
        ]
        return tail_df.filter(col("from_end") > self.rule.reach).select(
            CODE_COL, *position_cols
        )

    def _write(self, df: DataFrame, commit_number: int) -> None:
        self.cleaned.upsert(
            df.filter(~col("is_written")).withColumn(
                VALUE_COL, col(REPAIRED_VALUE_COL)
            ),
            commit_number,
        )
