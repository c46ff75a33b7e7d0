"""Streaming tables whose content is independent of row arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lead,
    lit,
    try_divide,
    unix_date,
)

from loadloom.functions import clock
from loadloom.functions.values import measured, nan_to_null
from loadloom.operators.features import DEFAULT_HISTORY_CONFIG, History
from loadloom.operators.readings import (
    has_key,
    filter_keyed_readings,
    get_keyed_feed_rows,
    measurements,
    get_unkeyed_feed_rows,
)
from loadloom.operators.revisions import (
    READING_KEY,
    get_latest_revisions,
    latest_readings,
    messages,
)
from loadloom.plans.incremental import FeatureTable
from loadloom.series import CODE_COL, READINGS_SPEC, TIME_COL, VALUE_COL
from loadloom.session import materialize
from loadloom.sources.stored_table import Selection
from loadloom.sources.tables import FEED_SCHEMA, HISTORY_SCHEMA, REVISIONS_SCHEMA
from loadloom.streaming.job import StreamJob

SILENCE_THRESHOLD_HOURS = 3

_DATE_COL = "load_date"
_DAILY_KEY_COLS = (CODE_COL, _DATE_COL)


class LatestReadings(StreamJob):
    """Deduplicates feed rows by code and timestamp. A resent reading replaces the earlier one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "country_code string, date_utc timestamp_ntz, row_id bigint, load_value double, deliveries bigint"
        self.readings = self.declare("readings", schema, READING_KEY, dated_by=TIME_COL)
        self.quarantine = self.declare("quarantine", f"{FEED_SCHEMA}, reason string")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(get_unkeyed_feed_rows(batch_df), batch_id)
        new_df = get_keyed_feed_rows(batch_df).withColumns(
            {VALUE_COL: nan_to_null(col(VALUE_COL)), "deliveries": lit(1)}
        )
        new_df = new_df.select(self.readings.columns)
        day = col(TIME_COL).cast("date")
        day_selection = Selection.of(
            new_df.select(CODE_COL, day.alias(_DATE_COL)).distinct(),
            _DAILY_KEY_COLS,
            col(_DATE_COL),
            **{_DATE_COL: day},
        )
        stored_df = self.readings.read(day_selection, before=batch_id).select(
            self.readings.columns
        )
        combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
            stored_df, allowMissingColumns=True
        )
        merged_df = latest_readings(
            combined_df,
            F.sum("deliveries").alias("deliveries"),
            bool_or("is_new").alias("is_new"),
        )
        self.readings.upsert(merged_df.filter("is_new"), batch_id)

    def read(self) -> DataFrame:
        return self.readings.read()


class DailyTotals(StreamJob):
    """Aggregates feed rows into daily load statistics and missing-value counts per series."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "country_code string, load_date date, row_count bigint, missing_count bigint, "
            "total_load double, min_load double, max_load double"
        )
        self.days = self.declare("days", schema, _DAILY_KEY_COLS, dated_by=_DATE_COL)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        value = measured(col(VALUE_COL))
        row_stat_cols = (
            CODE_COL,
            col(TIME_COL).cast("date"),
            lit(1),
            value.isNull().cast("int"),
            value,
            value,
            value,
        )
        new_df = materialize(
            self._add_up(
                get_keyed_feed_rows(batch_df)
                .select(*row_stat_cols)
                .toDF(*self.days.columns)
            )
        )
        stored_df = self.days.read(
            Selection.of(
                new_df.select(*_DAILY_KEY_COLS), _DAILY_KEY_COLS, col(_DATE_COL)
            ),
            before=batch_id,
        )
        self.days.upsert(self._add_up(new_df.unionByName(stored_df)), batch_id)

    def read(self) -> DataFrame:
        mean_load = try_divide("total_load", col("row_count") - col("missing_count"))
        return (
            self.days.read()
            .withColumn("total_load", mean_load)
            .withColumnRenamed("total_load", "mean_load")
        )

    @staticmethod
    def _add_up(totals_df: DataFrame) -> DataFrame:
        sum_aggs = [
            F.sum(name).alias(name)
            for name in ("row_count", "missing_count", "total_load")
        ]
        min_max_aggs = [
            F.min("min_load").alias("min_load"),
            F.max("max_load").alias("max_load"),
        ]
        return totals_df.groupBy(*_DAILY_KEY_COLS).agg(*sum_aggs, *min_max_aggs)


class FeedSilences(StreamJob):
    """Detects feed gaps longer than ``hours`` in which a series sent no valid reading.

    The table stores each series' activity sessions along with the gap that follows each one. Merging
    new readings into the sessions is enough to shorten, split or close a gap.
    """

    def __init__(
        self, spark: SparkSession, folder: str, hours: int = SILENCE_THRESHOLD_HOURS
    ):
        super().__init__(spark, folder)
        self.hours = hours
        schema = "country_code string, active_from timestamp_ntz, last_seen timestamp_ntz, resumed_at timestamp_ntz"
        self.spells = self.declare("silences", schema, (CODE_COL, "last_seen"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A bucket of `hours` is too short to contain a gap, so only its first and last readings matter.
        time_bucket = clock.floor_div(clock.hour_number(col(TIME_COL)), self.hours)
        new_intervals = measurements(get_keyed_feed_rows(batch_df)).groupBy(
            CODE_COL, time_bucket.alias("period")
        )
        new_intervals = materialize(
            new_intervals.agg(
                F.min(TIME_COL).alias("active_from"), F.max(TIME_COL).alias("last_seen")
            ).drop("period")
        )
        stored_df = self.spells.read(
            Selection.of(new_intervals.select(CODE_COL).distinct(), [CODE_COL]),
            before=batch_id,
        )

        series_window = Window.partitionBy(CODE_COL).orderBy("active_from")
        previous_end = F.max("last_seen").over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals_df = new_intervals.unionByName(stored_df.drop("resumed_at"))
        intervals_df = intervals_df.withColumn(
            "resumes", col("active_from") > previous_end + clock.hours(self.hours)
        )
        sessions = intervals_df.withColumn(
            "spell", count_if("resumes").over(series_window)
        ).groupBy(CODE_COL, "spell")
        sessions = sessions.agg(
            F.min("active_from").alias("active_from"),
            F.max("last_seen").alias("last_seen"),
        )
        self.spells.replace(
            stored_df,
            sessions.withColumn("resumed_at", lead("active_from").over(series_window)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return closed gaps, and open gaps measured up to the latest reading of any series."""
        sessions_df = self.spells.read()
        gap_end = coalesce("resumed_at", sessions_df.agg(F.max("last_seen")).scalar())
        gap_seconds = clock.seconds_between(col("last_seen"), gap_end).cast("long")
        gaps_df = sessions_df.select(
            CODE_COL, "last_seen", "resumed_at", gap_seconds.alias("silent_seconds")
        )
        return gaps_df.filter(col("silent_seconds") > self.hours * 3600)


class ForecastErrors(StreamJob):
    """Tracks the daily errors of a seasonal naive forecast (the reading 24 hours earlier) on feed rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "country_code string, load_date date, pairs bigint, mae double, max_error double"
        self.measurements = self.declare(
            "measurements", HISTORY_SCHEMA, dated_by=TIME_COL
        )
        self.errors = self.declare(
            "errors", schema, _DAILY_KEY_COLS, dated_by=_DATE_COL
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            measurements(get_keyed_feed_rows(batch_df)).select(
                self.measurements.columns
            )
        )
        self.measurements.upsert(new_df, batch_id)
        # A new reading affects the errors of its day and the next; rescoring those also needs the previous day.
        day = col(TIME_COL).cast("date")
        day_offsets_df = (
            new_df.select(CODE_COL, day.alias("day"))
            .distinct()
            .withColumn("shift", explode(lit([-1, 0, 1])))
        )
        days_df = day_offsets_df.groupBy(
            CODE_COL, date_add("day", "shift").alias(_DATE_COL)
        ).agg((F.max("shift") >= 0).alias("rescore"))
        stored_df = self.measurements.read(
            Selection.of(days_df, _DAILY_KEY_COLS, col(_DATE_COL), **{_DATE_COL: day}),
            before=batch_id + 1,
        )
        readings_df = latest_readings(stored_df, bool_or("rescore").alias("rescore"))

        time_of_day_window = Window.partitionBy(
            CODE_COL, col(TIME_COL) - day.cast("timestamp_ntz")
        ).orderBy(unix_date(day))
        abs_error = F.abs(
            col(VALUE_COL)
            - F.max(VALUE_COL).over(time_of_day_window.rangeBetween(-1, -1))
        )
        scored_df = readings_df.withColumn("error", abs_error).filter(
            col("rescore") & isnotnull("error")
        )
        daily_errors_df = scored_df.groupBy(CODE_COL, day.alias(_DATE_COL)).agg(
            count("*").alias("pairs"),
            avg("error").alias("mae"),
            F.max("error").alias("max_error"),
        )
        self.errors.upsert(daily_errors_df, batch_id)

    def read(self) -> DataFrame:
        return self.errors.read()


class LiveFeatures(StreamJob):
    """Maintains calendar, lag and rolling-mean features of typed readings. A late row updates the rows after it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: History = DEFAULT_HISTORY_CONFIG,
    ):
        super().__init__(spark, folder)
        self.readings = self.declare("readings", HISTORY_SCHEMA, dated_by=TIME_COL)
        self.features = FeatureTable(self, READINGS_SPEC, history)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.upsert(filter_keyed_readings(batch_df), batch_id)
        self.features.refresh(filter_keyed_readings(batch_df), self.readings.read)

    def read(self) -> DataFrame:
        return self.features.read()


class CorrectionsInForce(StreamJob):
    """Maintains each reading's latest revision from revision messages, deleting it if that revision is a withdrawal."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_schema = "country_code string, date_utc timestamp_ntz, revision_id bigint, issued_at timestamp_ntz"
        self.messages = self.declare(
            "messages",
            f"{base_schema}, load_value double, withdrawn boolean",
            dated_by=TIME_COL,
        )
        self.in_force = self.declare(
            "corrections",
            f"{base_schema}, load_value double, revisions bigint",
            READING_KEY,
        )
        self.quarantine = self.declare("quarantine", REVISIONS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(batch_df.filter(~has_key()), batch_id)
        self.messages.upsert(messages(batch_df).distinct(), batch_id)
        key_selection = Selection.of(
            messages(batch_df).select(*READING_KEY).distinct(),
            READING_KEY,
            col(TIME_COL),
        )
        messages_df = self.messages.read(key_selection, before=batch_id + 1).distinct()
        self.in_force.upsert(
            get_latest_revisions(messages_df, count("*").alias("revisions")),
            batch_id,
            delete=col("withdrawn"),
        )

    def read(self) -> DataFrame:
        return self.in_force.read()
