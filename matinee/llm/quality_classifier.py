"""Positive-unlabelled (PU) quality classifier, trained on trusted documents and the unlabelled corpus.

Each text is scored on two feature views, form and wording, and gets the lower score. In a single joint model,
clean formatting would compensate for gibberish, of which a corpus may have no examples. Each view is a logistic
model, piecewise linear in its features, that minimises the non-negative unbiased risk under an estimated class
prior (:mod:`matinee.llm.unlabelled_risk`).

The texts are scanned twice and never shuffled. Each training iteration reads a dozen features per document,
aggregates the loss, gradient and curvature, and collects only the sums to the driver.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import column_to_matrix, values
from matinee.llm.documents import select_texts
from matinee.llm.key_filter import KeyFilter
from matinee.llm.tasks import small_arrow_batches, infer_task_count
from matinee.llm.text_features import (
    NUM_INTERVALS,
    FEATURE_KNOTS,
    FEATURE_VIEWS,
    text_features,
)
from matinee.llm.text_profile import build_trusted_profile
from matinee.llm.unlabelled_risk import (
    estimate_prior,
    loss_sums,
    minimise,
    ranking_branches,
    risk_branches,
    sigmoid,
)
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize, scratch_scope, workspace
from matinee.validation import require_positive

MIN_QUALITY_SCORE = 0.3
MAX_TRUSTED_DOCUMENTS = 250_000

_LEAST_PENALTY = 1e-3
_PENALTY_PER_EXAMPLE = 0.2
_INTERCEPT_PENALTY = 1e-6
_RANKING_TOLERANCE, _RISK_TOLERANCE = 1e-2, 1e-4
_SCORE_BINS = 4096
_EXAMPLES_PER_TASK = 40_000


class FeaturizedCorpus(NamedTuple):
    """Materialized ``doc_id, is_trusted, features`` rows, and the profile used to compute the features."""

    rows: DataFrame
    profile: Broadcast


class ViewModel(NamedTuple):
    """Weights for a view's :func:`expand_basis` terms, and its class prior (estimated fraction of good documents)."""

    weights: np.ndarray
    prior: float


@dataclass(frozen=True)
class QualityModel:
    """One fitted model per feature view, and the broadcast profile of the trusted texts."""

    views: Mapping[str, ViewModel]
    profile: Broadcast

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality."""
        return _min_view_probability(
            {view: model.weights for view, model in self.views.items()}, features
        )

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Return the rows whose ``text`` scores at least ``min_score``, with all columns and without a shuffle."""
        # The generator stops Spark from pushing the expensive scoring filter below joins that reduce the row count.
        rows = documents.select(F.explode(F.array(F.struct("*"))).alias("row"))
        return rows.filter(
            self.score(text_features(F.col("row.text"), self.profile)) >= min_score
        ).select("row.*")


def featurize_documents(
    documents: DataFrame, trusted: DataFrame, most_trusted: int = MAX_TRUSTED_DOCUMENTS
) -> FeaturizedCorpus:
    """Compute features for every document and flag those whose ``doc_id`` is in ``trusted``.

    At most ``most_trusted`` ids are sampled by hash to bound the broadcast size; the rest are treated as
    unlabelled. Trusted ids may be null, duplicated or missing from the corpus. Features are computed on the full
    text without truncation, and other columns are ignored. Null text is treated as an empty string. The output
    has one row per input row, so empty input gives empty output.
    """
    require_positive(most_trusted=most_trusted)
    trusted_ids = trusted.select(F.col("doc_id").cast("long")).dropna().distinct()
    trusted_ids = F.broadcast(
        materialize(
            trusted_ids.orderBy(F.xxhash64("doc_id")).limit(most_trusted), "trusted"
        )
    )
    profile = build_trusted_profile(
        select_texts(documents).join(trusted_ids, "doc_id", "left_semi")
    )
    profile = documents.sparkSession.sparkContext.broadcast(profile)
    labelled = select_texts(documents).join(
        trusted_ids.withColumn("mark", F.lit(True)), "doc_id", "left"
    )
    features = text_features(F.col("text"), profile).alias("features")
    rows = labelled.select(
        "doc_id", F.col("mark").isNotNull().alias("is_trusted"), features
    )
    return FeaturizedCorpus(materialize(rows, "features"), profile)


def fit_quality_model(featurized: FeaturizedCorpus) -> QualityModel:
    """Train a quality model on all documents of a featurized corpus.

    Examples are deduplicated so that a heavily duplicated document cannot skew the weights. If there are no
    trusted documents, as in an empty corpus, the model scores every text 0.5.
    """
    spark = featurized.rows.sparkSession
    with scratch_scope(spark):
        examples = TrainingExamples(featurized.rows)
        models = run_concurrently(
            spark, *(partial(examples.fit, view) for view in FEATURE_VIEWS)
        )
    return QualityModel(dict(zip(FEATURE_VIEWS, models)), featurized.profile)


def drop_low_quality_documents(
    documents: DataFrame, corpus: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Filter ``documents`` with a model trained on ``corpus`` and its ``trusted`` ids, preserving all columns.

    If ``documents`` is the training corpus, the training features are reused for scoring. Features are then
    recomputed only for rows that may have a rejected id.
    """
    with workspace(documents.sparkSession, "quality-model") as persist:
        featurized = featurize_documents(corpus, trusted)
        model = fit_quality_model(featurized)
        if not documents.sameSemantics(corpus):
            return model.keep_good(documents)
        rejected_ids = persist(
            featurized.rows.filter(
                model.score(F.col("features")) < MIN_QUALITY_SCORE
            ).select("doc_id")
        )
    rows = select_texts(documents, F.struct("*").alias("row"))
    rejected_filter = KeyFilter(rejected_ids, "doc_id")
    with small_arrow_batches(documents.sparkSession):
        accepted = materialize(
            model.keep_good(rejected_filter.hits(rows)).select("row"), "cleared"
        )
    return rejected_filter.misses(rows).select("row.*").union(accepted.select("row.*"))


def expand_basis(view: str, features: np.ndarray) -> np.ndarray:
    """Build a view's piecewise linear design matrix: an intercept, then a 0-to-1 ramp per feature and interval."""
    view_features = features[
        :, [list(FEATURE_KNOTS).index(name) for name in FEATURE_VIEWS[view]]
    ]
    ramps = np.clip(view_features[:, :, None] - np.arange(NUM_INTERVALS), 0, 1).reshape(
        -1, _n_weights(view) - 1
    )
    return np.column_stack([np.ones(len(features)), ramps])


class TrainingExamples:
    """The deduplicated ``features`` of a corpus, materialized for iterative training."""

    def __init__(self, features_df: DataFrame) -> None:
        rows = materialize(
            features_df.groupBy("features").agg(
                F.max("is_trusted").alias("is_trusted")
            ),
            "examples",
        )
        self.n_trusted, self.n_documents = rows.agg(
            F.count_if("is_trusted"), F.count("*")
        ).first()
        self._rows = rows.coalesce(
            min(
                infer_task_count(features_df),
                1 + self.n_documents // _EXAMPLES_PER_TASK,
            )
        )

    def fit(self, view: str) -> ViewModel:
        """Fit a ranking model, estimate the class prior from its top-scoring documents, then minimise the PU risk."""
        initial_weights = np.zeros(_n_weights(view))
        if not self.n_trusted:
            return ViewModel(initial_weights, 0.5)
        penalty = _LEAST_PENALTY + _PENALTY_PER_EXAMPLE / self.n_trusted
        penalties = np.append(_INTERCEPT_PENALTY, initial_weights[1:] + penalty)
        loss_fn = partial(self.mean_losses, view)
        ranking_weights = minimise(
            lambda weights: ranking_branches(loss_fn(weights)),
            initial_weights,
            penalties,
            _RANKING_TOLERANCE,
        )
        prior = estimate_prior(*self._histogram(view, ranking_weights))
        final_weights = minimise(
            lambda weights: risk_branches(loss_fn(weights), prior),
            ranking_weights,
            penalties,
            _RISK_TOLERANCE,
        )
        return ViewModel(final_weights, prior)

    def mean_losses(self, view: str, weights: np.ndarray) -> np.ndarray:
        """Aggregate :func:`loss_sums` over all examples and divide by the corresponding example counts."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_sums = (
                loss_sums(
                    expand_basis(view, column_to_matrix(batch, "features")),
                    values(batch, "is_trusted"),
                    weights,
                )
                for batch in filter(len, batches)
            )
            sums = np.ravel(sum(batch_sums, 0.0))
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

        partial_sums = self._rows.mapInArrow(sum_partition, "place long, part double")
        totals = (
            partial_sums.groupBy("place")
            .agg(F.sum("part").alias("total"))
            .coalesce(1)
            .toArrow()
            .sort_by("place")
        )
        return values(totals, "total").reshape(3, -1) / [
            [self.n_trusted],
            [self.n_trusted],
            [self.n_documents],
        ]

    def _histogram(
        self, view: str, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the trusted and total example counts per score bin, in descending score order."""
        bins = self._rows.groupBy(
            F.floor(
                _SCORE_BINS * _min_view_probability({view: weights}, F.col("features"))
            ).alias("bin")
        )
        counts = bins.agg(
            F.count_if("is_trusted").alias("trusted"), F.count("*").alias("documents")
        ).coalesce(1)
        counts = counts.toArrow().sort_by([("bin", "descending")])
        return values(counts, "trusted"), values(counts, "documents")


def _n_weights(view: str) -> int:
    return 1 + NUM_INTERVALS * len(FEATURE_VIEWS[view])


def _min_view_probability(
    weights: Mapping[str, np.ndarray], features: Column
) -> Column:
    @F.arrow_udf("double")
    def predict_probability(column: pa.Array) -> pa.Array:
        matrix = np.asarray(column.flatten()).reshape(-1, len(FEATURE_KNOTS))
        return pa.array(
            sigmoid(
                np.min(
                    [expand_basis(view, matrix) @ weights[view] for view in weights],
                    axis=0,
                )
            )
        )

    return predict_probability(features)
