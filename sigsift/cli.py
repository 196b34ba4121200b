"""Run the jobs from the command line: ``python -m sigsift COMMAND --help``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sigsift import queries
from sigsift.operators.scoring import predict_by_ids, score_with_model
from sigsift.operators.splits import TEST_SHARE, label_events
from sigsift.plans import comparison, preparation, resuming, selection, training, tuning
from sigsift.runtime import build_session, create_small_df
from sigsift.schema import EVENT_ID, FEATURES, LEARNERS
from sigsift.sources import files
from sigsift.sources.csv_import import import_csv
from sigsift.sources.events import discover_features, load_validated_events, read_events
from sigsift.sources.models import load_model
from sigsift.sources.runs_csv import read_runs

SEARCH_SPACES = {
    "tree-grid": tuning.TREE_GRID,
    "forest-grid": tuning.FOREST_GRID,
    "forest-random": tuning.FOREST_RANDOM,
    "depthwise": tuning.DEPTHWISE_RANDOM,
    "leafwise": tuning.LEAFWISE_RANDOM,
    "stochastic": tuning.STOCHASTIC_RANDOM,
}


def discover_queries() -> dict[str, Callable]:
    """Return the query modules' public functions by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name not in ("fragments", "inputs"):
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    registry[name] = function
    return registry


def _json_object(text: str) -> dict:
    """Parse a JSON object from an inline string or a file path."""
    return json.loads(text if text.lstrip().startswith("{") else Path(text).read_text())


def _features(spark: SparkSession, args: argparse.Namespace) -> Sequence[str]:
    if args.features == "auto":
        return discover_features(spark, args.events)
    return args.features.split(",") if args.features else FEATURES


def _events(
    spark: SparkSession, args: argparse.Namespace, features: Sequence[str]
) -> DataFrame:
    return load_validated_events(spark, args.events, features, f"{args.out}/import")


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import CSV exports into a typed table, quarantining malformed input."""
    return import_csv(
        spark, args.events, f"{args.out}/import", _features(spark, args)
    ).files


def _check_ids(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify repeated event ids as duplicates or conflicts before merging sources."""
    features = _features(spark, args)
    sources = {
        path: read_events(spark, path, features) for path in (args.events, *args.more)
    }
    report = files.publish_table(
        preparation.check_ids(sources, args.out, features), f"{args.out}/repeated_ids"
    )
    return report.filter("is_conflict")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train one learner and publish the model with its test report."""
    features = _features(spark, args)
    train_args = (
        _events(spark, args, features),
        args.learner,
        f"{args.out}/models",
        args.name,
        args.params,
        features,
    )
    train_fn = (
        training.train
        if args.prune is None
        else partial(training.train_pruned, threshold=args.prune)
    )
    trained = train_fn(*train_args, test_share=args.test_share)
    return trained.result("summary").drop("features")


def _tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune hyperparameters with cross-validation, then refit and publish the best model."""
    space = args.space and {
        name: tuning.Between(**choices) if isinstance(choices, dict) else choices
        for name, choices in args.space.items()
    }
    overrides = {
        "space": space,
        "n_trials": args.trials,
        "n_folds": args.folds,
        "fixed": args.params,
    }
    search = replace(
        SEARCH_SPACES[args.search],
        **{name: value for name, value in overrides.items() if value is not None},
    )
    features = _features(spark, args)
    tuned = tuning.tune(
        _events(spark, args, features),
        search,
        args.out,
        args.name,
        features,
        args.test_share,
    )
    return tuned.trials.orderBy("trial_no")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score events with a published model, or show actual and predicted classes for specific ids."""
    model = load_model(spark, args.models or f"{args.out}/models", args.name)
    events = read_events(spark, args.events, model.features, f"{args.out}/import")
    if args.ids:
        ids = create_small_df(
            spark, [(event_id,) for event_id in args.ids], f"{EVENT_ID} long"
        )
        return predict_by_ids(label_events(events, model.features), ids, model)
    scores = score_with_model(events, model, args.raw).select(
        EVENT_ID, "score", "prediction"
    )
    return files.publish_table(scores, f"{args.out}/scores")


def _make_study_command(job: Callable) -> Callable:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        features = _features(spark, args)
        cli_options = {
            name: getattr(args, name, None) for name in ("params", "methods", "booster")
        }
        options = {name: value for name, value in cli_options.items() if value}
        return job(
            _events(spark, args, features),
            args.out,
            features,
            test_share=args.test_share,
            **options,
        )

    run.__doc__ = job.__doc__
    return run


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Resume a study from its saved feature sets and run log."""
    if files.find_latest_version(spark, args.lists):
        feature_sets = files.read_published(spark, args.lists, "feature_sets")
    else:
        feature_sets = spark.read.parquet(args.lists)
    runs = (
        read_runs(spark, args.runs)
        if files.find_latest_version(spark, args.runs)
        else spark.read.parquet(args.runs)
    )
    features = _features(spark, args)
    events = _events(spark, args, features)
    return resuming.resume_study(
        events,
        feature_sets,
        runs,
        args.out,
        args.study,
        features,
        args.params,
        args.test_share,
    )


def _rank(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the saved runs of a study without retraining."""
    runs = read_runs(spark, f"{args.out}/runs")
    rankings = selection.rank_runs(runs, runs.groupBy().max("num_features").first()[0])
    if args.ranking not in rankings:
        raise ValueError(
            f"Unknown ranking {args.ranking!r}; choose from {', '.join(rankings)}"
        )
    return rankings[args.ranking]


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of tables and publish its result."""
    query = discover_queries()[args.name]
    output_dir = f"{args.out}/{args.name}"
    options = (
        {"out": output_dir} if "out" in inspect.signature(query).parameters else {}
    )
    return files.publish_table(
        query(spark, args.data, **options), f"{output_dir}/result"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sigsift", description="Separate signal from background with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name, handler, with_events=True, with_features=True, with_test_share=True
    ):
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument("--out", required=True, help="folder for the results")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if with_events:
            subparser.add_argument(
                "--events",
                required=True,
                help="Parquet table, CSV file or folder of CSV files",
            )
        if with_events and with_features:
            subparser.add_argument(
                "--features",
                help="comma-separated names, or auto for all numeric columns",
            )
        if with_events and with_features and with_test_share:
            test_share_help = "share of each class to hold out, unless the events have a split_name column"
            subparser.add_argument(
                "--test-share", type=float, default=TEST_SHARE, help=test_share_help
            )
        return subparser.add_argument

    params_kwargs = {
        "type": _json_object,
        "help": "JSON text or file with parameters that differ from the defaults",
    }
    add_command("import", _import, with_test_share=False)
    add_command("check-ids", _check_ids, with_test_share=False)(
        "--more", nargs="+", default=[], help="further tables or CSV folders"
    )

    add_option = add_command("train", _train)
    add_option("--learner", required=True, choices=LEARNERS)
    add_option("--name", help="name to publish under; the learner's by default")
    add_option("--params", **params_kwargs)
    add_option(
        "--prune",
        type=float,
        metavar="R",
        help="first drop features whose correlation exceeds R",
    )

    add_option = add_command("tune", _tune)
    add_option("--search", required=True, choices=SEARCH_SPACES)
    add_option("--name", help="name to publish under; the learner's by default")
    add_option(
        "--space",
        type=_json_object,
        help='JSON text or file: a list or {"low": a, "high": b} per parameter',
    )
    add_option("--trials", type=int)
    add_option("--folds", type=int)
    add_option("--params", **params_kwargs)

    add_option = add_command("score", _score, with_features=False)
    add_option("--name", required=True, help="name of the model")
    add_option("--models", help="folder of published models; OUT/models by default")
    add_option(
        "--ids",
        type=int,
        nargs="+",
        help="show actual and predicted class of these events only",
    )
    add_option("--raw", action="store_true", help="give a booster's log-odds")

    add_study_option = {
        "compare": add_command(
            "compare", _make_study_command(comparison.compare_learners)
        ),
        "compare-reduced": add_command(
            "compare-reduced", _make_study_command(comparison.compare_full_and_reduced)
        ),
        "select": add_command("select", _make_study_command(selection.select_features)),
        "study": add_command(
            "study", _make_study_command(selection.select_and_retrain)
        ),
        "resume": add_command("resume", _resume),
    }
    add_study_option["resume"](
        "--lists",
        required=True,
        help="Parquet table of feature lists, or a study's selection folder",
    )
    add_study_option["resume"](
        "--runs", required=True, help="Parquet table of runs, or a study's runs folder"
    )
    add_study_option["resume"](
        "--study",
        type=int,
        help="the study's id; by default the highest that lacks a fit",
    )
    for name in ("select", "study"):
        add_study_option[name]("--methods", nargs="+", choices=selection.SELECTORS)
        add_study_option[name]("--booster", **params_kwargs)
    for name in ("compare", "compare-reduced", "study", "resume"):
        add_study_option[name](
            "--params",
            type=_json_object,
            help="JSON text or file with parameter overrides by learner",
        )

    add_command("rank", _rank, with_events=False)("--ranking", default="recommendation")
    add_option = add_command("query", _query, with_events=False)
    add_option(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_option("--data", required=True, help="folder of Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    args.run(spark, args).show(50, truncate=60)
