"""Command-line interface for the jobs: `python -m spindlecast <command> --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spindlecast import smart
from spindlecast.models.ensemble import BOOSTED, FOREST
from spindlecast.models.inputs import BOOSTED_INPUTS, FOREST_INPUTS
from spindlecast.models.training import BoostingSettings, ForestSettings
from spindlecast.period import ALL_DAYS, Period
from spindlecast.plans import (
    alerting,
    forest_training,
    history_tables,
    imports,
    ingest,
    screening,
)
from spindlecast.plans.boosted_training import BoostedRun
from spindlecast.plans.first_seen import build_first_seen
from spindlecast.plans.training_set import build_training_set
from spindlecast.queries import get_all_queries
from spindlecast.settings import tune_for_wide_tables
from spindlecast.sources import files
from spindlecast.sources.csv_lines import read_lines
from spindlecast.sources.feed import FEED_SCHEMA, DailyFeed
from spindlecast.sources.fleet import (
    DAILY,
    EXTRA_FAULTS,
    FAULTS,
    LOGS,
    TEST_LOGS,
    Fleet,
)
from spindlecast.sources.model_store import load_feature_lists, load_model
from spindlecast.sources.scratch import create_scratch_folder
from spindlecast.sources.tables import write_table
from spindlecast.streaming.ingest import ingest_feed
from spindlecast.streaming.lookback import stream_top_alerts

_COMMANDS: dict[str, Callable[..., DataFrame]] = {}

_HELP = {
    "data": "folder with the fleet's input tables",
    "out": "location to write to",
    "model": "folder with a saved model",
    "features": "folder with saved feature lists to train on, in place of the standard inputs",
    "template": "path with strftime fields, such as logs/smart_%%Y%%m.csv",
    "period": "a day, a month or a run of either, such as 2018-03..2018-05",
    "training": "period to train on",
    "validation": "later period to validate on",
    "k": "alerts per day",
    "trees": "number of trees",
    "threshold": "scores strictly above this raise an alert",
    "test_set": "name of the set of disks to score",
    "csv": "CSV file, folder or glob",
    "quarantine": "location for what cannot be read",
    "report": "location for the list of refused files",
    "correlation": "the weakest correlation with the label that keeps a change rate",
    "day": "the day of the delivery, such as 2018-09-01",
    "first_day": "the first day to raise alerts for; earlier deliveries only build history",
    "feed": "folder of the daily feed",
    "work": "folder for the stream's checkpoint and state",
    "every": "trigger interval such as '10 minutes'; without it the stream ends once it has caught up",
}


def command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a subcommand. Its parameters after the SparkSession become CLI options."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _get_model_inputs(
    spark: SparkSession, features: str, model_type: str
) -> Sequence[str]:
    if features:
        return load_feature_lists(spark, features, model_type).inputs
    return FOREST_INPUTS if model_type == FOREST else BOOSTED_INPUTS


def _feed(spark: SparkSession, location: str) -> DailyFeed:
    return DailyFeed(spark, location, StructType.fromDDL(FEED_SCHEMA))


@command
def import_logs(
    spark: SparkSession, template: str, period: Period, data: str, quarantine: str = ""
) -> DataFrame:
    """Import monthly CSV logs as the fleet archive. Use --quarantine to divert malformed lines instead of failing."""
    archive_path = Fleet(spark, data).location(LOGS)
    if not quarantine:
        return imports.import_monthly_logs(spark, template, period, archive_path)
    input_globs = [
        pattern
        for pattern in ingest.resolve_period_files(template, period)
        if files.glob_exists(spark, pattern)
    ]
    if not input_globs:
        raise FileNotFoundError(f"{template} names no file in {period}")
    lines = read_lines(spark, input_globs, short_names=True)
    return imports.import_monthly_lines(
        lines, template.rpartition("/")[2], period, archive_path, quarantine
    ).archive


@command
def import_daily(
    spark: SparkSession, template: str, period: Period, data: str
) -> DataFrame:
    """Import daily CSV files into the fleet's daily table."""
    return imports.import_daily_files(
        spark, template, period, Fleet(spark, data).location(DAILY)
    )


@command
def import_test_sets(
    spark: SparkSession, set_a: str, set_b: str, data: str
) -> DataFrame:
    """Import the CSV files for the two test sets."""
    return imports.import_test_sets(
        spark, {"a": set_a, "b": set_b}, Fleet(spark, data).location(TEST_LOGS)
    )


@command
def import_faults(
    spark: SparkSession, csv: str, data: str, extra: bool = False
) -> DataFrame:
    """Import the main fault file, or the later supplementary file with --extra."""
    return imports.import_faults(
        spark, csv, Fleet(spark, data).location(EXTRA_FAULTS if extra else FAULTS)
    )


@command
def audit_csv(spark: SparkSession, csv: str) -> DataFrame:
    """Count valid and malformed lines in telemetry CSV files."""
    return ingest.audit_lines(read_lines(spark, [csv]))


@command
def load_csv(spark: SparkSession, csv: str, out: str, quarantine: str) -> DataFrame:
    """Load telemetry CSV files into a typed table and quarantine malformed lines."""
    return ingest.load_files(spark, [csv], out, quarantine)


@command
def first_seen(spark: SparkSession, data: str, out: str) -> DataFrame:
    """Write each disk's first-seen date."""
    return build_first_seen(Fleet(spark, data), out)


@command
def history_training_table(
    spark: SparkSession, data: str, out: str, period: Period = smart.BOOSTED_TRAINING
) -> DataFrame:
    """Write the boosted model's labelled training table."""
    return history_tables.build_training_table(Fleet(spark, data), out, period)


@command
def history_scoring_table(
    spark: SparkSession,
    data: str,
    out: str,
    period: Period = smart.BOOSTED_SCORING,
    test_set: str = smart.SCORED_TEST_SET,
) -> DataFrame:
    """Write the boosted model's feature table for a test set."""
    return history_tables.build_scoring_table(Fleet(spark, data), out, period, test_set)


@command
def training_set(
    spark: SparkSession,
    data: str,
    out: str,
    training: Period = smart.FOREST_TRAINING,
    validation: Period = smart.FOREST_VALIDATION,
    features: str = "",
) -> DataFrame:
    """Write the random forest's training and validation tables."""
    return build_training_set(
        Fleet(spark, data),
        out,
        _get_model_inputs(spark, features, FOREST),
        training,
        validation,
    ).train


@command
def train_forest(
    spark: SparkSession,
    data: str,
    out: str,
    training: Period = smart.FOREST_TRAINING,
    validation: Period = smart.FOREST_VALIDATION,
    features: str = "",
    trees: int = ForestSettings.n_trees,
) -> DataFrame:
    """Train, validate and save the random forest."""
    tables = build_training_set(
        Fleet(spark, data),
        out,
        _get_model_inputs(spark, features, FOREST),
        training,
        validation,
    )
    return forest_training.train_and_validate(
        tables, out, ForestSettings(n_trees=trees)
    ).validation_scores


@command
def train_screened_forest(
    spark: SparkSession,
    data: str,
    out: str,
    training: Period = smart.FOREST_TRAINING,
    validation: Period = smart.FOREST_VALIDATION,
    correlation: float = smart.MIN_CORRELATION,
    features: str = "",
    trees: int = ForestSettings.n_trees,
) -> DataFrame:
    """Select change-rate features by correlation with the label, then train, validate and save the random forest."""
    inputs = _get_model_inputs(spark, features, FOREST)
    settings = ForestSettings(n_trees=trees)
    forest = screening.train_screened_forest(
        Fleet(spark, data), out, inputs, training, validation, correlation, settings
    )
    return forest.trained.validation_scores


@command
def daily_alerts(
    spark: SparkSession,
    data: str,
    model: str,
    out: str,
    period: Period = smart.FOREST_SCORING,
    k: int = smart.ALERTS_PER_DAY,
) -> DataFrame:
    """Score readings with a saved random forest and export the top k per day."""
    return alerting.raise_daily_alerts(
        Fleet(spark, data), load_model(spark, model, FOREST), out, period, k
    )


@command
def alerts_from_csv(
    spark: SparkSession,
    csv: str,
    model: str,
    out: str,
    report: str,
    period: Period = ALL_DAYS,
    k: int = smart.ALERTS_PER_DAY,
) -> DataFrame:
    """Export the top k alerts per day directly from daily CSV files, reading only the columns the model needs."""
    lines = read_lines(spark, [csv], short_names=True)
    forest = load_model(spark, model, FOREST)
    return alerting.raise_daily_alerts_from_lines(lines, forest, out, report, period, k)


@command
def backfill_alerts(
    spark: SparkSession,
    data: str,
    model: str,
    out: str,
    period: Period,
    k: int = smart.ALERTS_PER_DAY,
) -> DataFrame:
    """Backfill past days of an existing alert table to account for late-arriving rows."""
    return alerting.backfill_daily_alerts(
        Fleet(spark, data), load_model(spark, model, FOREST), out, period, k
    )


@command
def retrain_and_alert(
    spark: SparkSession,
    data: str,
    out: str,
    training: Period = smart.FOREST_TRAINING,
    validation: Period = smart.FOREST_VALIDATION,
    period: Period = smart.FOREST_SCORING,
    k: int = smart.ALERTS_PER_DAY,
    features: str = "",
    trees: int = ForestSettings.n_trees,
) -> DataFrame:
    """Retrain the random forest and export its daily alerts."""
    inputs = _get_model_inputs(spark, features, FOREST)
    settings = ForestSettings(n_trees=trees)
    return forest_training.retrain_and_raise_alerts(
        Fleet(spark, data), out, inputs, training, validation, period, k, settings
    )


@command
def threshold_alerts(
    spark: SparkSession,
    data: str,
    model: str,
    out: str,
    threshold: float,
    period: Period = smart.BOOSTED_SCORING,
    test_set: str = smart.SCORED_TEST_SET,
) -> DataFrame:
    """Score readings with a saved boosted model and export each disk's first threshold crossing."""
    fleet = Fleet(spark, data)
    boosted_model = load_model(spark, model, BOOSTED)
    first_seen_df = build_first_seen(fleet, create_scratch_folder(spark, "first-seen"))
    return alerting.raise_threshold_alerts(
        fleet, boosted_model, first_seen_df, out, threshold, period, test_set
    )


@command
def boost_and_alert(
    spark: SparkSession,
    data: str,
    out: str,
    training: Period = smart.BOOSTED_TRAINING,
    period: Period = smart.BOOSTED_SCORING,
    test_set: str = smart.SCORED_TEST_SET,
    features: str = "",
    trees: int = BoostingSettings.n_trees,
) -> DataFrame:
    """Train the boosted model in restartable stages, and export its threshold alerts."""
    run = BoostedRun(
        Fleet(spark, data),
        out,
        _get_model_inputs(spark, features, BOOSTED),
        training,
        BoostingSettings(n_trees=trees),
    )
    return run.raise_alerts(period, test_set)


@command
def deliver(spark: SparkSession, csv: str, day: date, feed: str) -> DataFrame:
    """Publish one day's CSV file to a daily feed and mark it ready for streaming consumers."""
    return imports.deliver_daily_file(_feed(spark, feed), csv, day)


@command
def stream_ingest(
    spark: SparkSession,
    feed: str,
    out: str,
    quarantine: str,
    work: str,
    every: str = "",
) -> DataFrame:
    """Stream files from a daily feed into a typed table."""
    return ingest_feed(_feed(spark, feed), out, quarantine, work, every=every).finish()


@command
def stream_alerts(
    spark: SparkSession,
    feed: str,
    model: str,
    out: str,
    work: str,
    first_day: date,
    k: int = smart.ALERTS_PER_DAY,
    every: str = "",
) -> DataFrame:
    """Publish each day's top k alerts once its data is marked ready in the feed."""
    forest = load_model(spark, model, FOREST)
    return stream_top_alerts(
        _feed(spark, feed), forest, out, work, first_day, k, every=every
    ).finish()


@command
def query(spark: SparkSession, name: str, data: str, out: str) -> DataFrame:
    """Run a predefined query, such as class_balance, and write the result as Parquet."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return write_table(queries[name](spark, data), out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spindlecast", description="Predict disk failures from SMART telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            help_text = _HELP.get(parameter.name, "")
            arg_type = {Period: Period.parse, date: date.fromisoformat}.get(
                parameter.annotation, parameter.annotation
            )
            if arg_type is bool:
                subparser.add_argument(flag, action="store_true", help=help_text)
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    flag, type=arg_type, required=True, help=help_text
                )
            else:
                help_text += " (default: %(default)s)" if parameter.default else ""
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the SparkSession configured by `spark-submit` and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spindlecast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("spindlecast").getOrCreate()
    tune_for_wide_tables(spark)
    result = _COMMANDS[options.pop("command")](spark, **options)
    result.select(result.columns[:8]).show(truncate=60)
