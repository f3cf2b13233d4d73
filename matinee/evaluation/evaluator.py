"""Compute all eleven metrics as a single row, for a model or for arbitrary predictions and recommendation lists."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.evaluation.list_metrics import (
    LIST_METRICS,
    GenreVectorSpace,
    compute_popularity_metrics,
)
from matinee.evaluation.prediction_metrics import (
    ERROR_METRICS,
    PREDICTION_METRICS,
    MetricSettings,
    compute_error_metrics,
    compute_ideal_dcg,
    compute_ranking_metrics,
    rmse,
)
from matinee.models.base import Recommender, build_user_requests
from matinee.models.router import Router, build_default_requests
from matinee.operators.catalog import Catalog
from matinee.operators.ratings import USER_MOVIE_KEYS, RatingSet, of_users
from matinee.session import run_concurrently
from matinee.sources.scratch import (
    materialize_on_driver,
    materialize,
    job_cached_property,
)
from matinee.validation import require_choice, require_columns

METRICS = PREDICTION_METRICS + LIST_METRICS

_VARIANT_KEYS = ["variant"]


def predict_holdout(
    model: Recommender, train: RatingSet, holdout: DataFrame
) -> DataFrame:
    """Return holdout predictions alongside ``true_rating``, or no rows if the training set is empty."""
    require_columns(holdout.columns, [*USER_MOVIE_KEYS, "rating"], "the holdout table")
    pairs = holdout.select(*USER_MOVIE_KEYS, F.col("rating").alias("true_rating"))
    return model.predict(pairs.filter(F.lit(train.size > 0)))


class PreparedHoldout(NamedTuple):
    """Materialized holdout ``rows`` for known users, and those ``users`` with their ideal DCG."""

    rows: DataFrame
    users: DataFrame


class Evaluator:
    """Evaluates models against the training ratings and catalog they were fitted on."""

    def __init__(
        self,
        train: RatingSet,
        catalog: Catalog,
        settings: MetricSettings = MetricSettings(),
    ) -> None:
        self.train = train
        self.catalog = catalog
        self.settings = settings

    @job_cached_property
    def genre_space(self) -> GenreVectorSpace:
        """The genre vectors used for list similarity and distance metrics."""
        return GenreVectorSpace(self.catalog)

    def prepare(
        self, holdout: DataFrame, rating_filter: Callable[[DataFrame], DataFrame]
    ) -> PreparedHoldout:
        """Precompute :meth:`evaluate` inputs for models that train and predict on ratings passing ``rating_filter``."""
        rows = materialize(of_users(holdout, rating_filter(self.train.rows)), "holdout")
        ideals = compute_ideal_dcg(
            rating_filter(rows).withColumnRenamed("rating", "true_rating"),
            ["user_id"],
            self.settings,
        )
        users = build_user_requests(rows, self.settings.list_size).join(
            ideals, "user_id", "left"
        )
        return PreparedHoldout(rows, materialize(users, "holdout-users"))

    def evaluate(
        self, model: Recommender, holdout: DataFrame | PreparedHoldout
    ) -> DataFrame:
        """Evaluate each model ``variant`` without routing, on the holdout users known to the model (``list_users``).

        The result is computed eagerly and does not depend on any scratch table.
        """
        if isinstance(holdout, PreparedHoldout):
            (rows, ideals), users = holdout, holdout.users.select("user_id", "top_n")
        else:
            rows = self._stored(self._of_known_users(model, holdout))
            ideals = None
            users = build_user_requests(rows, self.settings.list_size)
        return self._evaluate(
            model,
            rows,
            lambda: model.recommend(users),
            "count(*) AS list_users",
            ideals=ideals,
        )

    def evaluate_routed(self, router: Router, holdout: DataFrame) -> DataFrame:
        """Evaluate a model as served, including fallback and injection, on all holdout users.

        ``fallback_users`` counts the users with too little history for personalized recommendations.
        """
        holdout = self._stored(holdout.filter(F.lit(self.train.size > 0)))
        requests = build_default_requests(holdout, self.settings.list_size)
        metrics = self._evaluate(
            router.model,
            holdout,
            lambda: router.answer(requests).withColumn("variant", F.lit(0)),
            "count(*) AS list_users",
            f"count_if(history_size < {router.settings.min_history}) AS fallback_users",
        )
        return metrics.filter("variant = 0")

    def evaluate_metric(
        self, model: Recommender, holdout: DataFrame, metric: str
    ) -> DataFrame:
        """Return ``variant, value`` for one prediction metric, matching :meth:`evaluate` without generating lists."""
        require_choice("metric", metric, PREDICTION_METRICS)
        holdout = materialize(self._of_known_users(model, holdout), "holdout")
        predictions = predict_holdout(model, self.train, holdout)
        if metric in ERROR_METRICS:
            metrics = compute_error_metrics(predictions, _VARIANT_KEYS)
        else:
            metrics = self._rankings(
                materialize(predictions, "predictions"), _VARIANT_KEYS
            )
        metrics = self._variants(model).join(metrics, "variant", "left")
        return metrics.select("variant", F.coalesce(metric, F.lit(0.0)).alias("value"))

    def evaluate_logs(
        self, predictions: DataFrame, lists: DataFrame, model_names: DataFrame
    ) -> DataFrame:
        """Evaluate external models from their valid predictions and lists; one row per row of ``model_names``."""
        keys = model_names.columns
        prediction_metrics, list_metrics = run_concurrently(
            self.train.spark,
            lambda: self.measure_predictions(predictions, keys),
            lambda: self.measure_lists(lists, keys),
        )
        return combine_metrics(model_names, prediction_metrics, list_metrics)

    def measure_predictions(
        self,
        predictions: DataFrame,
        keys: Sequence[str],
        ideals: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize the prediction metrics per key, plus ``mean_rmse``, the RMSE of the global-mean baseline."""
        columns = [
            *keys,
            *USER_MOVIE_KEYS,
            "true_rating",
            "predicted_rating",
            "predicted_score",
        ]
        predictions = materialize(predictions.select(columns), "predictions")
        error_metrics = compute_error_metrics(
            predictions, keys, rmse(F.lit(self.train.mean)).alias("mean_rmse")
        )
        ranking_metrics = self._rankings(predictions, keys, ideals)
        return _materialize_metrics(
            error_metrics.join(ranking_metrics, list(keys)), keys
        )

    def measure_lists(self, lists: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Materialize the list metrics per key."""
        return self._measure_stored_lists(
            self._stored(lists.select(*keys, "user_id", "movie_ids")), keys
        )

    def _measure_stored_lists(self, lists: DataFrame, keys: Sequence[str]) -> DataFrame:
        genre_metrics = self.genre_space.metrics(lists, keys, self.train.rows)
        return _materialize_metrics(
            compute_popularity_metrics(lists, keys, self.train).join(
                genre_metrics, list(keys)
            ),
            keys,
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` while initializing the genre vectors concurrently."""
        return run_concurrently(
            self.train.spark,
            lambda: materialize(df, "measured"),
            lambda: self.genre_space,
        )[0]

    def _evaluate(
        self,
        model: Recommender,
        holdout: DataFrame,
        build_lists: Callable[[], DataFrame],
        *count_exprs: str,
        ideals: DataFrame | None = None,
    ) -> DataFrame:
        """Compute prediction and list metrics concurrently; ``count_exprs`` are SQL aggregates over the lists."""

        def evaluate_lists() -> list:
            lists = self._stored(build_lists().drop("scores", "base_movie_ids"))
            counts = lists.filter("variant = 0").selectExpr(*count_exprs)
            return run_concurrently(
                self.train.spark,
                lambda: self._measure_stored_lists(lists, _VARIANT_KEYS),
                counts.first,
            )

        (list_metrics, counts), prediction_metrics = run_concurrently(
            self.train.spark,
            evaluate_lists,
            lambda: self.measure_predictions(
                predict_holdout(model, self.train, holdout), _VARIANT_KEYS, ideals
            ),
        )
        counts = {
            name: F.lit(count).cast("bigint") for name, count in counts.asDict().items()
        }
        return combine_metrics(
            self._variants(model).withColumns(counts), prediction_metrics, list_metrics
        )

    def _rankings(
        self,
        predictions: DataFrame,
        keys: Sequence[str],
        ideals: DataFrame | None = None,
    ) -> DataFrame:
        """Compute ranking metrics, reusing each user's ideal DCG across variants since they predict the same pairs."""
        if ideals is None and list(keys) == _VARIANT_KEYS:
            ideals = compute_ideal_dcg(
                predictions.filter("variant = 0"), ["user_id"], self.settings
            )
        return compute_ranking_metrics(predictions, keys, self.settings, ideals)

    def _of_known_users(self, model: Recommender, holdout: DataFrame) -> DataFrame:
        return holdout.join(model.known_users(), "user_id", "left_semi")

    def _variants(self, model: Recommender) -> DataFrame:
        return self.train.spark.range(
            0, len(model.variants), numPartitions=1
        ).selectExpr("int(id) AS variant")


def _materialize_metrics(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        materialize_on_driver(metrics)
        if list(keys) == _VARIANT_KEYS
        else materialize(metrics, "metrics")
    )


def with_list_metrics(df: DataFrame, list_metrics: DataFrame) -> DataFrame:
    """Left-join list metrics on the shared columns; missing metrics default to 0, and diversity (1 - similarity) to 1."""
    keys = [name for name in df.columns if name in list_metrics.columns]
    defaults = dict.fromkeys(LIST_METRICS, 0.0) | {"diversity_at_k": 1.0}
    return df.join(list_metrics.select(*keys, *LIST_METRICS), keys, "left").fillna(
        defaults
    )


def combine_metrics(
    df: DataFrame, prediction_metrics: DataFrame, list_metrics: DataFrame
) -> DataFrame:
    """Join ``scored_rows``, ``mean_rmse`` and all metrics on the shared columns; all are 0 if no rows were scored."""
    keys = [name for name in df.columns if name in prediction_metrics.columns]
    return (
        with_list_metrics(df, list_metrics)
        .join(prediction_metrics, keys, "left")
        .selectExpr(
            *df.columns,
            *[
                f"if(scored_rows > 0, {name}, 0) AS {name}"
                for name in ("scored_rows", "mean_rmse", *METRICS)
            ],
        )
    )
