"""Queries that evaluate, compare and tune the built-in models on the holdout ratings."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.evaluation.comparison import (
    compare_routing,
    compare_strategies,
    routing_deltas,
)
from matinee.evaluation.evaluator import METRICS, Evaluator
from matinee.evaluation.tuning import GridSearch, SearchSettings, read_best_results
from matinee.models.families import fit_router
from matinee.models.knn import KnnModel
from matinee.models.router import RoutingSettings
from matinee.operators.ratings import get_latest_ratings
from matinee.plans.serving import evaluate_files, serve_lists_with_titles
from matinee.plans.studies import (
    study_features,
    study_models,
    study_routing,
    tune_and_recommend,
)
from matinee.queries.inputs import QueryInputs
from matinee.sources.scratch import job_scope, keeps_only_result


def evaluate_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for the item-KNN model as served, with fallback and injection."""
    return _evaluate(QueryInputs(spark, data_dir), "knn", "fallback_users")


def evaluate_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for the matrix factorization model as served."""
    return _evaluate(QueryInputs(spark, data_dir), "factor", "mean_rmse")


def evaluate_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for the hybrid model as served."""
    return _evaluate(QueryInputs(spark, data_dir), "hybrid", "mean_rmse")


@keeps_only_result
def evaluate_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the item-KNN model once and return each request's recommendations with titles and the model's metrics."""
    inputs = QueryInputs(spark, data_dir)
    router, metrics = evaluate_files(
        spark, "knn", *inputs.as_csv("ratings", "holdout_ratings", "movies")
    )
    return (
        serve_lists_with_titles(router, inputs.table("list_requests"))
        .withColumn("scored_rows", F.lit(metrics.scored_rows).cast("bigint"))
        .withColumns({name: F.lit(metrics[name]) for name in METRICS})
    )


@keeps_only_result
def evaluate_knn_unrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for the item-KNN model without routing, on holdout users seen in training."""
    inputs = QueryInputs(spark, data_dir)
    evaluator = inputs.evaluator()
    metrics = evaluator.evaluate(KnnModel(evaluator.train), inputs.holdout())
    return metrics.select("scored_rows", "list_users", *METRICS)


@keeps_only_result
def fallback_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the list metrics of the two fallback strategies across all target users."""
    inputs = QueryInputs(spark, data_dir)
    ranker = inputs.ranker()
    return compare_strategies(
        Evaluator(ranker.ratings, ranker.catalog), ranker, inputs.table("target_users")
    )


@keeps_only_result
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models without routing on all metrics and an aggregate score."""
    inputs = QueryInputs(spark, data_dir)
    return study_models(inputs.evaluator(), inputs.holdout(), inputs.output_dir())


@keeps_only_result
def routing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two models with and without routing, holding a cohort of users out of training."""
    inputs = QueryInputs(spark, data_dir)
    return study_routing(
        get_latest_ratings(inputs.table("ratings")),
        inputs.catalog(),
        inputs.output_dir(),
    )


@keeps_only_result
def routing_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each item-KNN metric from enabling the fallback and injecting for every heavy user."""
    inputs = QueryInputs(spark, data_dir)
    evaluator = inputs.evaluator()
    router = fit_router(
        "knn",
        evaluator.train,
        evaluator.catalog,
        RoutingSettings(injection_probability=1),
    )
    return routing_deltas(compare_routing(evaluator, router, inputs.holdout()))


@keeps_only_result
def feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation: refit the hybrid model without each movie feature and report the RMSE change."""
    inputs = QueryInputs(spark, data_dir)
    return study_features(inputs.evaluator(), inputs.holdout(), inputs.output_dir())


@keeps_only_result
def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 18 item-KNN configurations and flag the one with the lowest RMSE."""
    return _run_hyperparameter_search(QueryInputs(spark, data_dir), "knn").drop(
        "scored_rows", "mean_rmse"
    )


@keeps_only_result
def grid_search_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 16 matrix factorization configurations and flag the one with the lowest RMSE."""
    return _run_hyperparameter_search(QueryInputs(spark, data_dir), "factor").drop(
        "scored_rows"
    )


@keeps_only_result
def grid_search_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 108 hybrid model configurations and flag the one with the lowest RMSE."""
    return _run_hyperparameter_search(QueryInputs(spark, data_dir), "hybrid").drop(
        "mean_rmse"
    )


@keeps_only_result
def grid_search_best_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-trial search per model, optimizing NDCG, and read back the saved best results."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = inputs.output_dir()
    settings = SearchSettings(metric="ndcg_at_k", max_trials=3)
    GridSearch(inputs.evaluator(), inputs.holdout(), output_dir, settings).run()
    return read_best_results(spark, output_dir).selectExpr(
        "model_name",
        "metric_name",
        "trials_run",
        "best_trial_index",
        "best_parameters",
        "best_metrics.ndcg_at_k",
        "trial_values AS trial_ndcg",
    )


@keeps_only_result
def grid_search_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three trials of the item-KNN grid search, then resume the remaining trials in a second run."""
    inputs = QueryInputs(spark, data_dir)
    search_args = (
        inputs.evaluator(),
        inputs.holdout(),
        inputs.output_dir(),
        SearchSettings(models=["knn"]),
    )
    GridSearch(*search_args).run_trials("knn", budget=3)
    trials = GridSearch(*search_args).run()["knn"]
    return trials.select(
        "trial_index",
        "finished_in_run",
        "rmse_value",
        "mae_value",
        "ndcg_at_k",
        "is_best",
    )


@keeps_only_result
def tuned_knn_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best item-KNN configuration on all ratings and recommend 10 movies per target user."""
    inputs = QueryInputs(spark, data_dir)
    rating_logs = inputs.table("ratings"), inputs.table("holdout_ratings")
    return tune_and_recommend(
        "knn", *rating_logs, inputs.catalog(), inputs.table("target_users")
    )


def _evaluate(inputs: QueryInputs, model: str, extra_column: str) -> DataFrame:
    with job_scope(inputs.spark):
        _, metrics = evaluate_files(
            inputs.spark, model, *inputs.as_csv("ratings", "holdout_ratings", "movies")
        )
    columns = ["scored_rows", "list_users", extra_column, *METRICS]
    return inputs.spark.createDataFrame(
        pa.table({name: [metrics[name]] for name in columns})
    )


def _run_hyperparameter_search(inputs: QueryInputs, model: str) -> DataFrame:
    search = GridSearch(
        inputs.evaluator(),
        inputs.holdout(),
        inputs.output_dir(),
        SearchSettings(models=[model]),
    )
    return search.run()[model].drop("finished_in_run")
