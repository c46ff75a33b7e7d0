"""Run the load data jobs from the command line. Paths may name any storage that Spark can reach."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadloom.forecasting.day_ahead import publish_next_day
from loadloom.forecasting.day_ratios import DayRatios
from loadloom.forecasting.selection import load_selected_forecasters, search_models
from loadloom.operators.audit import PREVIEW_ROWS
from loadloom.operators.features import DEFAULT_HISTORY_CONFIG, History
from loadloom.operators.hourly import aggregate_hourly_loads
from loadloom.operators.spikes import AUDIT_RULE, CLEANING_RULE, SpikeRule
from loadloom.plans import publishing
from loadloom.plans.auditing import audit_files
from loadloom.plans.cleaning import clean_files
from loadloom.plans.delivery_cleaning import (
    CleanedDeliveryTable,
    clean_parquet_delivery,
)
from loadloom.plans.feature_files import (
    build_feature_files,
    clean_into_feature_files,
    convert_to_sheet_files,
)
from loadloom.plans.incremental import RevisedFeatures
from loadloom.plans.ingestion import DeliveryStore
from loadloom.plans.revising import RevisedReadings
from loadloom.plans.stages import run_stages
from loadloom.quality.validation import validate_and_split_feed
from loadloom.queries.catalog import get_all_queries
from loadloom.session import build_session
from loadloom.sources import files, tables
from loadloom.sources.csv_files import (
    DEFAULT_CSV_FORMAT,
    NUMBER_PARSERS,
    SHEET_CSV_FORMAT,
    STORED_CSV_FORMAT,
    TIME_PARSERS,
    CsvFormat,
)
from loadloom.sources.inbox import BATCH_BYTES
from loadloom.streaming import arrivals
from loadloom.streaming import tables as live
from loadloom.streaming.forecasts import MODEL_DIR, LiveForecasts

# Each streaming job with the columns that it uses.
STREAMS = {
    "latest-readings": (live.LatestReadings, tables.BARE_FEED_SCHEMA),
    "daily-totals": (live.DailyTotals, tables.BARE_FEED_SCHEMA),
    "silences": (live.FeedSilences, tables.BARE_FEED_SCHEMA),
    "forecast-errors": (live.ForecastErrors, tables.BARE_FEED_SCHEMA),
    "late-rows": (arrivals.LateRows, tables.BARE_FEED_SCHEMA),
    "alerts": (arrivals.FaultAlerts, tables.BARE_FEED_SCHEMA),
    "clean": (arrivals.LiveCleaner, tables.BARE_FEED_SCHEMA),
    "forecasts": (LiveForecasts, tables.BARE_FEED_SCHEMA),
    "features": (live.LiveFeatures, tables.HISTORY_SCHEMA),
    "corrections": (live.CorrectionsInForce, tables.REVISIONS_SCHEMA),
}


def clean(spark: SparkSession, args: Namespace) -> None:
    """Repair dropouts and spikes in raw CSV readings."""
    print(
        clean_files(
            spark,
            args.source,
            args.target,
            args.quarantine,
            _build_spike_rule(args),
            _build_csv_format(args),
        )
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report what a repair would change in stored CSV readings."""
    if args.report:
        files.require_disjoint_paths(spark, args.source, args.report)
    report = audit_files(
        spark,
        args.source,
        _build_spike_rule(args),
        _build_csv_format(args),
        args.tolerance,
    )
    print(
        f"{report.rows} rows, {report.rejected} unreadable, {report.spikes} spikes, {report.changed} changes"
    )
    report.preview().show(PREVIEW_ROWS, truncate=False)
    if args.report:
        report.save(args.report)


def features(spark: SparkSession, args: Namespace) -> None:
    """Add calendar, lag and rolling-mean features to CSV readings."""
    print(
        build_feature_files(
            spark,
            args.source,
            args.target,
            args.quarantine,
            _build_history(args),
            _build_csv_format(args),
        )
    )


def raw_to_features(spark: SparkSession, args: Namespace) -> None:
    """Clean raw CSV readings and add features in one go."""
    paths = args.source, args.target, args.quarantine
    print(
        clean_into_feature_files(
            spark,
            *paths,
            _build_spike_rule(args),
            _build_history(args),
            _build_csv_format(args),
        )
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Clean, audit and build features, skipping the stages that are up to date."""
    auditing = SpikeRule(args.audit_threshold, args.window)
    run_stages(
        spark,
        args.source,
        args.folder,
        _build_spike_rule(args),
        auditing,
        _build_history(args),
        _build_csv_format(args),
    ).show()


def to_sheet(spark: SparkSession, args: Namespace) -> None:
    """Rewrite CSV readings with semicolons and day-first times."""
    rejected = convert_to_sheet_files(
        spark, args.source, args.target, args.quarantine, _build_csv_format(args)
    )
    print(f"{rejected} rows rejected")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the new CSV deliveries of an inbox, of any dialect, into one table."""
    store = DeliveryStore(spark, args.folder)
    store.ingest(args.inbox).show(truncate=False)
    _write_or_show(store.readings.read(), args.output)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split a Parquet feed into passing and quarantined rows."""
    files.require_disjoint_paths(spark, args.source, args.target)
    print(validate_and_split_feed(spark.read.parquet(args.source), args.target))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish Parquet readings to a table divided by year, replacing the years that they cover."""
    files.require_disjoint_paths(spark, args.source, args.target, args.quarantine)
    publishing.publish(spark.read.parquet(args.source), args.target, args.quarantine)


def clean_delivery(spark: SparkSession, args: Namespace) -> None:
    """Add one Parquet delivery, with any further columns, to a cleaned table."""
    _write_or_show(
        clean_parquet_delivery(
            spark, args.source, args.folder, _build_spike_rule(args)
        ),
        args.output,
    )


def clean_inbox(spark: SparkSession, args: Namespace) -> None:
    """Add one CSV delivery, or the new ones of an inbox, with any further columns to a cleaned table."""
    store = CleanedDeliveryTable(spark, args.folder, _build_spike_rule(args))
    if args.stream or args.every:
        store.follow(args.inbox, args.every).awaitTermination()
    else:
        store.ingest(args.inbox)
    _write_or_show(store.read(args.infer_types), args.output)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet corrections into stored readings."""
    store = (RevisedFeatures if args.with_features else RevisedReadings)(
        spark, args.folder
    )
    if args.start_from:
        store.start(spark.read.parquet(args.start_from))
    store.merge(spark.read.schema(tables.REVISIONS_SCHEMA).parquet(args.revisions))
    _write_or_show(
        store.features.read() if args.with_features else store.read(), args.output
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Learn from Parquet readings and publish every series' next 24 hours."""
    forecaster = load_selected_forecasters(spark, args.chosen) if args.chosen else None
    _write_or_show(
        publish_next_day(
            aggregate_hourly_loads(spark.read.parquet(args.source)),
            args.folder,
            forecaster,
        ),
        args.output,
    )


def choose_models(spark: SparkSession, args: Namespace) -> None:
    """Find and store the best day-ahead forecaster for each series of Parquet readings."""
    search_models(
        aggregate_hourly_loads(spark.read.parquet(args.source)), args.folder
    ).show(truncate=False)


def train_live_model(spark: SparkSession, args: Namespace) -> None:
    """Learn from Parquet readings the model that "stream forecasts" serves from the same folder."""
    DayRatios.train(
        aggregate_hourly_loads(spark.read.parquet(args.source)),
        f"{args.folder}/{MODEL_DIR}",
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on an inbox of comma CSV files with any further columns."""
    job_type, schema = STREAMS[args.job]
    job = job_type(spark, args.folder)
    job.follow(args.inbox, schema, args.every, args.batch_bytes).awaitTermination()
    if args.finish:
        job.finish()
    _write_or_show(job.read_with_further_fields(), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.data_dir), args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loadloom", description=__doc__)
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str, **options) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    conversion = "source", "target", "quarantine"
    _add_options(command(clean, *conversion), CLEANING_RULE, DEFAULT_CSV_FORMAT)
    _add_options(
        command(features, *conversion), None, SHEET_CSV_FORMAT, DEFAULT_HISTORY_CONFIG
    )
    _add_options(
        command(raw_to_features, *conversion),
        CLEANING_RULE,
        DEFAULT_CSV_FORMAT,
        DEFAULT_HISTORY_CONFIG,
    )
    _add_options(command(to_sheet, *conversion), None, STORED_CSV_FORMAT)
    cleaner = _add_options(command(clean_delivery, "source", "folder"), CLEANING_RULE)
    loader = command(ingest, "inbox", "folder")
    command(validate, "source", "target")
    command(publish, *conversion)
    command(choose_models, "source", "folder")
    command(train_live_model, "source", "folder")

    forecaster = command(forecast, "source", "folder")
    forecaster.add_argument(
        "--chosen",
        help="folder of choose-models, to forecast each series with its own winner",
    )

    inbox_cleaner = _add_options(command(clean_inbox, "inbox", "folder"), CLEANING_RULE)
    inbox_cleaner.add_argument(
        "--infer-types",
        action="store_true",
        help="type the further columns by their values",
    )
    inbox_cleaner.add_argument(
        "--stream",
        action="store_true",
        help="read the inbox as a stream until it is drained",
    )

    auditor = _add_options(command(audit, "source"), AUDIT_RULE, STORED_CSV_FORMAT)
    auditor.add_argument(
        "--tolerance", type=float, default=0.0, help="ignore changes up to this size"
    )
    auditor.add_argument("--report", help="CSV folder to overwrite with all changes")

    runner = _add_options(
        command(run_all, "source", "folder"),
        CLEANING_RULE,
        DEFAULT_CSV_FORMAT,
        DEFAULT_HISTORY_CONFIG,
    )
    runner.add_argument("--audit-threshold", type=float, default=AUDIT_RULE.threshold)

    merger = command(merge, "revisions", "folder")
    merger.add_argument(
        "--start-from", help="Parquet readings to begin a new table with"
    )
    merger.add_argument(
        "--with-features", action="store_true", help="also keep a feature table current"
    )

    streamer = command(stream)
    streamer.add_argument("job", choices=STREAMS)
    streamer.add_argument("inbox")
    streamer.add_argument("folder")
    streamer.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="size of the batches of a backlog",
    )
    streamer.add_argument(
        "--finish",
        action="store_true",
        help="end the stream for good and settle waiting rows",
    )

    listing = "\n".join(
        f"  {name}: {inspect.getdoc(function)}"
        for name, function in get_all_queries().items()
    )
    asker = command(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    asker.add_argument("name", choices=get_all_queries(), metavar="name")
    asker.add_argument("data_dir")

    for continuous in (streamer, inbox_cleaner):
        continuous.add_argument(
            "--every", help='keep running at an interval such as "5 minutes"'
        )
    for with_result in (
        cleaner,
        inbox_cleaner,
        loader,
        forecaster,
        merger,
        streamer,
        asker,
    ):
        with_result.add_argument(
            "--output",
            help="new Parquet folder for the result, instead of showing a few rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _add_options(
    parser: ArgumentParser,
    rule: SpikeRule | None,
    form: CsvFormat | None = None,
    history: History | None = None,
) -> ArgumentParser:
    """Add the options that override the given defaults."""
    add = parser.add_argument
    if rule:
        add(
            "--threshold",
            type=float,
            default=rule.threshold,
            help="relative deviation that makes a spike",
        )
        add(
            "--window", type=int, default=rule.window, help="rows in the centred median"
        )
    if form:
        add("--separator", default=form.separator)
        add("--times", choices=TIME_PARSERS, default=form.times)
        add("--numbers", choices=NUMBER_PARSERS, default=form.numbers)
        add(
            "--schema",
            default=form.schema,
            help='types of other columns, such as "coverage_pct int"',
        )
        add(
            "--missing-tokens",
            nargs="*",
            default=form.missing_tokens,
            help="text that stands for no value",
        )
        add(
            "--infer-types",
            action="store_true",
            help="type the other columns by their values",
        )
        add(
            "--no-line-breaks",
            action="store_true",
            help="save the pass that looks for line breaks in quoted fields",
        )
    if history:
        add(
            "--lags",
            type=int,
            nargs="+",
            default=history.lags,
            help="rows to look back",
        )
        add(
            "--mean-rows",
            type=int,
            default=history.mean_rows,
            help="rows in the rolling mean",
        )
    return parser


def _build_spike_rule(args: Namespace) -> SpikeRule:
    return SpikeRule(args.threshold, args.window)


def _build_history(args: Namespace) -> History:
    return History(tuple(args.lags), args.mean_rows)


def _build_csv_format(args: Namespace) -> CsvFormat:
    styles = (
        args.separator,
        args.times,
        args.numbers,
        args.schema,
        tuple(args.missing_tokens),
    )
    return CsvFormat(
        *styles, line_breaks=not args.no_line_breaks, infer_types=args.infer_types
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
