"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matinee.evaluation.evaluator import METRICS, Evaluator
from matinee.evaluation.prediction_metrics import PREDICTION_METRICS, MetricSettings
from matinee.evaluation.tuning import GridSearch, SearchSettings, read_best_results
from matinee.models.cold_start import ColdStartRanker
from matinee.models.families import MODEL_FAMILIES, fit_router
from matinee.models.router import Router, RoutingSettings
from matinee.operators.lists import DEFAULT_LIST_SIZE
from matinee.operators.ratings import get_latest_ratings
from matinee.operators.splits import SplitSettings
from matinee.plans import merging, serving, studies
from matinee.plans.cleaning import CleaningSettings, Delivery
from matinee.plans.export import export_lists, read_template_header
from matinee.plans.intake import ingest_raw_files
from matinee.plans.neighbor_store import NeighborStore
from matinee.plans.splitting import split_and_save
from matinee.session import build_session
from matinee.sources.csv import read_ratings, read_requests, read_template, write_csv
from matinee.streaming.accuracy import DailyAccuracyStream
from matinee.streaming.base import StreamJob, read_file_stream
from matinee.streaming.ratings import (
    CleanRatingStream,
    MovieScoreStream,
    UserHistoryStream,
)
from matinee.streaming.requests import FallbackRecommendationStream

# Console output is truncated to this many rows; jobs with larger results save them in full.
_PRINTED_ROWS = 200

# Shared option definitions. Options without a default here use the default of the settings field of the same name.
_OPTION_SPECS: dict[str, dict[str, Any]] = {
    "movies": {"help": "movie CSV file or folder"},
    "ratings": {"help": "rating CSV file or folder"},
    "train": {"help": "CSV file or folder of the ratings to fit on"},
    "validation": {"help": "CSV file or folder of the ratings to measure on"},
    "template": {"help": "CSV file or folder of the users who are due a list"},
    "requests": {
        "help": "CSV file or folder of list requests, to answer in place of --user-id"
    },
    "output-dir": {"help": "folder to save results in"},
    "store": {"help": "folder of the stored tables"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "model": {"choices": list(MODEL_FAMILIES), "default": "factor"},
    "models": {
        "type": lambda text: [name.strip() for name in text.split(",")],
        "help": "comma-separated",
    },
    "tfidf": {"action": "store_true", "help": "add a TF-IDF column per genre"},
    "time-decay": {
        "action": argparse.BooleanOptionalAction,
        "help": "add a weight that falls with age",
    },
    "half-life-days": {"type": float},
    "strict": {
        "action": "store_true",
        "help": "save nothing if a ratio is above its limit",
    },
    "max-orphan-ratio": {"type": float},
    "max-duplicate-ratio": {"type": float},
    "movies-name": {"help": "name of the saved movies within the output folder"},
    "ratings-name": {"help": "name of the saved ratings within the output folder"},
    "validation-fraction": {"type": float},
    "min-ratings": {"type": int, "help": "leave out users with fewer ratings"},
    "max-validation-users": {"type": int},
    "seed": {"type": int},
    "top-n": {
        "type": int,
        "dest": "list_size",
        "default": DEFAULT_LIST_SIZE,
        "help": "list length",
    },
    "relevance-threshold": {
        "type": float,
        "help": "the rating from which a movie counts as relevant",
    },
    "min-history": {
        "type": int,
        "help": "users with fewer ratings get the fallback list",
    },
    "heavy-history": {
        "type": int,
        "help": "users with this many ratings may get an injection",
    },
    "injection-probability": {"type": float},
    "user-id": {"type": int},
    "preferred-genres": {"default": "", "help": "comma-separated"},
    "metric": {"choices": METRICS, "help": "what to choose the best trial by"},
    "influence-on": {"choices": PREDICTION_METRICS, "default": "rmse_value"},
    "max-trials": {"type": int, "help": "try only the first settings of each model"},
    "trials-at-once": {
        "type": int,
        "help": "how many trials are measured, and so saved, together",
    },
}
_CLEANING_OPTIONS = [
    "tfidf",
    "time-decay",
    "half-life-days",
    "strict",
    "max-orphan-ratio",
    "max-duplicate-ratio",
]
_REQUEST_OPTIONS = ["user-id", "preferred-genres", "requests", "output-dir"]
_ROUTING_OPTIONS = ["min-history", "heavy-history", "injection-probability", "seed"]
_METRIC_OPTIONS = ["top-n", "relevance-threshold"]
_EXPERIMENT_OPTIONS = ["train", "validation", "movies", "output-dir"]
_STREAM_OPTIONS = ["arrivals", "store"]

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 1 for invalid settings, file errors or failed data checks, otherwise 0."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        "matinee", description="Rating analytics and movie recommendation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, required, optional in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in [*required, *optional]:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTION_SPECS[option]
            )
    return parser


def _register_command(
    required: Sequence[str], optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS.append((command, required, optional))
        return command

    return register


@_register_command(["movies", "ratings", "output-dir"])
def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest raw movie and rating files into tables, preserving every record and its position."""
    records = ingest_raw_files(
        spark, options.movies, options.ratings, options.output_dir
    )
    _print_table(records.groupBy("table_name").count())


@_register_command(
    ["movies", "ratings", "output-dir"],
    [*_CLEANING_OPTIONS, "movies-name", "ratings-name"],
)
def clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean raw movie and rating files, add features, and report what was removed."""
    settings = _settings(CleaningSettings, options)
    delivery = Delivery.from_files(spark, options.movies, options.ratings)
    result = delivery.save(options.output_dir, settings)
    _print_values(
        {"movies": result.movies_path, "ratings": result.ratings_path}
        | asdict(result.report)
    )


@_register_command(["movies", "ratings", "store"])
def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a batch of raw files and upsert it into the catalog and current ratings tables."""
    delivery = Delivery.from_files(spark, options.movies, options.ratings)
    movie_actions = merging.merge_movies(
        merging.movie_table(spark, f"{options.store}/movies"), delivery.movies
    )
    _print_table(movie_actions.groupBy("action", "conflict").count())
    rating_actions = merging.merge_ratings(
        merging.RatingTable(spark, f"{options.store}/ratings"), delivery.ratings
    )
    _print_table(rating_actions.groupBy("action").count())


@_register_command(["movies", "ratings", "store"], ["train"])
def update_neighbors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a saved item-neighbor model from a batch of raw files; with --train, fit and save the model first."""
    delivery = Delivery.from_files(spark, options.movies, options.ratings)
    store = NeighborStore(spark, options.store)
    if options.train is not None:
        store.fit(get_latest_ratings(read_ratings(spark, options.train)))
    store.update(delivery.ratings)
    _print_values(
        {
            "ratings": store.ratings().count(),
            "movie_pairs": store.similarities().count(),
        }
    )


@_register_command(
    ["ratings", "output-dir"],
    ["validation-fraction", "min-ratings", "max-validation-users", "seed"],
)
def split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split each user's ratings into train and validation files."""
    settings = _settings(SplitSettings, options)
    ratings = get_latest_ratings(read_ratings(spark, options.ratings)).drop(
        "superseded_rows"
    )
    result = split_and_save(ratings, options.output_dir, settings)
    _print_values({"train": result.train_path, "validation": result.validation_path})


@_register_command(
    ["train", "validation", "movies"],
    ["model", *_METRIC_OPTIONS, *_ROUTING_OPTIONS, *_REQUEST_OPTIONS],
)
def evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report all eleven metrics for a model with its fallback, and serve any requests from the same fitted model."""
    settings = _settings(MetricSettings, options), _settings(RoutingSettings, options)
    requests = (
        None
        if options.user_id is None and options.requests is None
        else _load_requests(spark, options)
    )
    paths = options.train, options.validation, options.movies
    router, metrics = serving.evaluate_files(spark, options.model, *paths, *settings)
    _print_values(metrics.asDict())
    if requests is not None:
        _serve_requests(router, requests, options)


@_register_command(
    ["train", "movies"], ["model", "top-n", *_ROUTING_OPTIONS, *_REQUEST_OPTIONS]
)
def recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recommend movies for one user, or for every request in a file."""
    routing = _settings(RoutingSettings, options)
    requests = _load_requests(spark, options)
    router = fit_router(
        options.model,
        *serving.load_training_files(spark, options.train, options.movies),
        routing,
    )
    _serve_requests(router, requests, options)


@_register_command(
    ["train", "movies", "template", "output-dir"], ["model", "top-n", *_ROUTING_OPTIONS]
)
def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export recommendations for every user in the template, both as movie ids and as titles."""
    routing = _settings(RoutingSettings, options)
    template = read_template(spark, options.template)
    router = fit_router(
        options.model,
        *serving.load_training_files(spark, options.train, options.movies),
        routing,
    )
    header = read_template_header(spark, options.template, options.list_size)
    _print_values(
        export_lists(
            router, template, options.output_dir, options.list_size, header=header
        ).paths
    )


@_register_command(
    _EXPERIMENT_OPTIONS,
    ["models", "metric", "max-trials", "trials-at-once", *_METRIC_OPTIONS],
)
def tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a hyperparameter grid search for each model, resuming from any saved trials."""
    settings = _settings(SearchSettings, options)
    GridSearch(
        *_load_experiment_inputs(spark, options), options.output_dir, settings
    ).run()
    best = read_best_results(spark, options.output_dir)
    _print_table(
        best.select(
            "model_name",
            "best_trial_index",
            "best_parameters",
            f"best_metrics.{settings.metric}",
        )
    )


@_register_command(_EXPERIMENT_OPTIONS, ["models", *_METRIC_OPTIONS])
def compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate several models without routing and compute an overall score for each."""
    models = options.models or list(MODEL_FAMILIES)
    _print_table(
        studies.study_models(
            *_load_experiment_inputs(spark, options), options.output_dir, models
        )
    )


@_register_command(_EXPERIMENT_OPTIONS, ["influence-on", *_METRIC_OPTIONS])
def influence(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a feature ablation by refitting the feature-hybrid model without each movie feature in turn."""
    results = studies.study_features(
        *_load_experiment_inputs(spark, options),
        options.output_dir,
        options.influence_on,
    )
    _print_table(results.orderBy("influence_rank"))


@_register_command(
    ["ratings", "movies", "output-dir"], [*_METRIC_OPTIONS, *_ROUTING_OPTIONS]
)
def routing_study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Hold out a cohort of users from training and compare recommendations with and without routing."""
    settings = {
        "metrics": _settings(MetricSettings, options),
        "routing": _settings(RoutingSettings, options),
    }
    ratings = get_latest_ratings(read_ratings(spark, options.ratings))
    catalog = serving.load_catalog(spark, options.movies)
    results = studies.study_routing(ratings, catalog, options.output_dir, **settings)
    _print_table(results.orderBy("model_name", "evaluation_mode"))


@_register_command([*_STREAM_OPTIONS, "movies"], ["interval"])
def stream_ratings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a stream of raw ratings and upsert them into the current ratings table."""
    _run_streaming_job(
        CleanRatingStream(
            spark, options.store, serving.load_catalog(spark, options.movies).ids()
        ),
        options,
    )


@_register_command(_STREAM_OPTIONS, ["interval"])
def stream_scores(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update each movie's Bayesian score from a stream of ratings."""
    _run_streaming_job(MovieScoreStream(spark, options.store), options)


@_register_command(_STREAM_OPTIONS, ["interval", "min-history", "heavy-history"])
def stream_users(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update each user's history size and routing tier from a stream of ratings."""
    _run_streaming_job(
        UserHistoryStream(spark, options.store, _settings(RoutingSettings, options)),
        options,
    )


@_register_command([*_STREAM_OPTIONS, "train", "movies"], ["interval", "min-history"])
def stream_answers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Serve blended fallback recommendations for a stream of requests from cold-start users."""
    ranker = ColdStartRanker(
        *serving.load_training_files(spark, options.train, options.movies)
    )
    _run_streaming_job(
        FallbackRecommendationStream(
            spark, options.store, ranker, _settings(RoutingSettings, options)
        ),
        options,
    )


@_register_command(_STREAM_OPTIONS, ["interval"])
def stream_accuracy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update each model's daily RMSE and MAE from a stream of scored predictions."""
    _run_streaming_job(DailyAccuracyStream(spark, options.store), options)


def _settings(settings_cls: type, options: argparse.Namespace) -> Any:
    option_values = {
        field.name: getattr(options, field.name, None) for field in fields(settings_cls)
    }
    return settings_cls(
        **{name: value for name, value in option_values.items() if value is not None}
    )


def _load_requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if (options.user_id is None) == (options.requests is None):
        raise ValueError("give either --user-id or --requests")
    if options.requests is None:
        request = {
            "user_id": options.user_id,
            "top_n": options.list_size,
            "preferred_genres": options.preferred_genres,
        }
        return spark.createDataFrame(
            pa.Table.from_pylist([request | {"request_id": options.user_id}])
        )
    if options.output_dir is None:
        raise ValueError("--requests needs --output-dir")
    return read_requests(spark, options.requests)


def _serve_requests(
    router: Router, requests: DataFrame, options: argparse.Namespace
) -> None:
    responses = serving.serve_requests(router, requests)
    if options.output_dir is None:
        _print_table(
            responses.select(
                "list_rank", "movie_id", "score", "title", "source"
            ).orderBy("list_rank")
        )
    else:
        _print_values(
            {"answers": write_csv(responses, f"{options.output_dir}/answers")}
        )


def _load_experiment_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Evaluator, DataFrame]:
    settings = _settings(MetricSettings, options)
    holdout = get_latest_ratings(read_ratings(spark, options.validation))
    return (
        Evaluator(
            *serving.load_training_files(spark, options.train, options.movies), settings
        ),
        holdout,
    )


def _run_streaming_job(job: StreamJob, options: argparse.Namespace) -> None:
    job.start(
        read_file_stream(job.spark, options.arrivals, job.source_table),
        options.interval,
    ).awaitTermination()
    _print_values({"rows": job.result().count()})


def _print_values(values: dict[str, Any]) -> None:
    for name, value in values.items():
        print(
            f"{name}: {value:.4f}" if isinstance(value, float) else f"{name}: {value}"
        )


def _print_table(df: DataFrame) -> None:
    df.show(_PRINTED_ROWS, truncate=False)
