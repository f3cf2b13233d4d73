"""Tests for the positive-unlabelled classifier: held-out accuracy, class prior estimation and data leakage."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.quality_classifier import (
    TrainingExamples,
    expand_basis,
    drop_low_quality_documents,
    fit_quality_model,
    featurize_documents,
)
from matinee.llm.tables import read_table, read_trusted_ids
from matinee.llm.text_features import (
    FEATURE_KNOTS,
    FEATURE_VIEWS,
    compute_feature_matrix,
)
from matinee.llm.text_profile import (
    PROFILE_CELLS,
    gram_cells,
    profile_from_counts,
    compute_rarity_scores,
)
from matinee.llm.unlabelled_risk import loss_sums, minimise, risk_branches
from matinee.llm.words import Words
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

N_WEIGHTS = 1 + 4 * len(FEATURE_VIEWS["wording"])


def build_profile(texts):
    return profile_from_counts(np.bincount(gram_cells(texts), minlength=PROFILE_CELLS))


def generate_mixture(size, prior, overlap=0):
    """Return synthetic positive and negative features, and a mask marking about 10% of the positives as trusted."""
    rng = np.random.default_rng(0)
    is_positive = np.arange(size) < prior * size
    features = (
        rng.uniform(0, 2 + overlap, (size, len(FEATURE_KNOTS)))
        + (2 - overlap) * ~is_positive[:, None]
    )
    return features, is_positive & (rng.random(size) < 0.1)


def examples(spark, features, is_trusted):
    df = spark.createDataFrame(
        pa.table({"features": features.tolist(), "is_trusted": is_trusted})
    )
    return TrainingExamples(df.repartition(5))


def reference_risk(features, is_trusted, prior, weights):
    """Return the wording view's non-negative risk, computed row by row, and whether its negative-class term was clipped to zero."""
    positive_losses = []
    trusted_negative_losses = []
    all_negative_losses = []
    for row, trusted in zip(features.tolist(), is_trusted):
        features_by_name = dict(zip(FEATURE_KNOTS, row))
        ramps = [
            min(max(features_by_name[name] - interval, 0), 1)
            for name in FEATURE_VIEWS["wording"]
            for interval in range(4)
        ]
        logit = weights[0] + sum(
            weight * ramp for weight, ramp in zip(weights[1:], ramps)
        )
        all_negative_losses.append(math.log1p(math.exp(logit)))
        if trusted:
            positive_losses.append(math.log1p(math.exp(-logit)))
            trusted_negative_losses.append(all_negative_losses[-1])
    negative_risk = np.mean(all_negative_losses) - prior * np.mean(
        trusted_negative_losses
    )
    return prior * np.mean(positive_losses) + max(negative_risk, 0), negative_risk < 0


@pytest.fixture(scope="module")
def scores(spark, supplied):
    return sorted(queries.quality_scores(spark, supplied("sf0.01")).collect())


def test_held_out_recall_meets_per_class_thresholds(scores, supplied):
    label_columns = pq.read_table(f"{supplied('sf0.01')}/labels.parquet").to_pydict()
    labels = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_scores_ignore_held_out_labels_negative_labels_and_extra_columns(
    spark, scores, supplied, tmp_path
):
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    labels = pq.read_table(f"{supplied('sf0.01')}/labels.parquet").to_pylist()
    modified_labels = [
        row | {"quality": 1 - row["quality"]}
        for row in labels
        if row["doc_id"] in held_out_ids
    ]
    modified_labels += [
        row
        for row in labels
        if row["doc_id"] not in held_out_ids and row["quality"] == 1
    ]
    pq.write_table(pa.Table.from_pylist(modified_labels), tmp_path / "labels.parquet")
    documents = pq.read_table(
        f"{supplied('sf0.01')}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    recomputed_scores = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in recomputed_scores] == pytest.approx(
        [row.score for row in scores], abs=1e-9
    )


def test_rejects_well_formatted_gibberish_and_blank_texts(spark, supplied):
    folder, rng = supplied("sf0.01"), random.Random(0)
    corpus_df = read_table(spark, folder, "documents")
    trusted_df = read_trusted_ids(spark, folder)
    model = fit_quality_model(featurize_documents(corpus_df, trusted_df))
    trusted_texts = [
        row.text
        for row in corpus_df.join(trusted_df, "doc_id").orderBy("doc_id").collect()
    ]
    # Generate synthetic gibberish by replacing each lowercase letter in the trusted texts with a random consonant.
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in trusted_texts
    ]
    filtered_df = model.keep_good(
        create_documents_df(
            spark, list(enumerate([*trusted_texts, *gibberish, None, "", " \n"]))
        )
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(trusted_texts))
    )


@pytest.mark.parametrize("prior, is_cut", [(0.3, False), (0.9, True)])
def test_risk_and_gradient_match_per_document_reference(spark, prior, is_cut):
    features, is_trusted = generate_mixture(300, 0.6, overlap=0.5)
    weights = np.append(4, np.random.default_rng(1).uniform(-1, 0, N_WEIGHTS - 1))
    examples_with_duplicates = examples(
        spark,
        np.vstack([features, features[:50]]),
        np.append(is_trusted, is_trusted[:50]),
    )
    risk, *gradient = max(
        risk_branches(
            examples_with_duplicates.mean_losses("wording", weights), prior
        ).tolist()
    )[: 1 + N_WEIGHTS]

    def compute_risk(trial_weights):
        return reference_risk(features, is_trusted, prior, trial_weights)[0]

    assert reference_risk(features, is_trusted, prior, weights) == (
        pytest.approx(risk),
        is_cut,
    )
    numerical_gradient = [
        (compute_risk(weights + delta) - compute_risk(weights - delta)) / 2e-5
        for delta in 1e-5 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize(
    "prior", [0.3, 0.9], ids=["estimate above zero", "estimate at zero"]
)
def test_fitted_weights_are_local_minimum_of_regularized_risk(prior):
    features, is_trusted = generate_mixture(300, 0.6, overlap=0.5)
    design_matrix = expand_basis("wording", features)
    sample_counts = [[is_trusted.sum()], [is_trusted.sum()], [len(features)]]
    initial_weights = np.zeros(N_WEIGHTS)
    penalties = np.full(N_WEIGHTS, 0.01)
    deltas = 0.01 * np.eye(N_WEIGHTS)
    fitted_weights = minimise(
        lambda weights: risk_branches(
            loss_sums(design_matrix, is_trusted, weights) / sample_counts, prior
        ),
        initial_weights,
        penalties,
        1e-9,
    )

    def compute_objective(weights):
        return (
            reference_risk(features, is_trusted, prior, weights)[0]
            + penalties @ weights**2 / 2
        )

    assert all(
        compute_objective(fitted_weights + delta) > compute_objective(fitted_weights)
        for delta in np.vstack([deltas, -deltas])
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_class_prior_estimate_is_tight_lower_bound(spark, prior):
    assert (
        0.9 * prior
        <= examples(spark, *generate_mixture(100_000, prior)).fit("form").prior
        <= prior
    )


def test_features_are_independent_of_batching():
    texts = [
        (text or "").encode() for text in [*EDGE_CASE_TEXTS, "go go", "go go go go", ""]
    ]
    profile = build_profile(texts)
    assert np.array_equal(
        compute_feature_matrix(texts, profile),
        np.vstack([compute_feature_matrix([text], profile) for text in texts]),
    )


def test_rarity_scores_exclude_the_scored_text_and_its_duplicates():
    text = generate_text(0, 300, 50).encode()
    other_texts = [generate_text(seed, 300, 50).encode() for seed in range(1, 40)]
    assert np.all(
        np.array(
            compute_rarity_scores([text], Words([text]), build_profile([text] * 40))
        )
        == 1
    )
    assert np.all(
        np.array(
            compute_rarity_scores([text], Words([text]), build_profile(other_texts))
        )
        < 0.2
    )


def test_trusted_documents_above_limit_are_treated_as_unlabelled(spark):
    corpus_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(30)]
    )
    featurized = featurize_documents(corpus_df, corpus_df, most_trusted=7)
    assert to_multiset(featurized.rows.select("is_trusted")) == {
        (True,): 7,
        (False,): 23,
    }


@pytest.mark.parametrize(
    "trusted", [[5, 5, None, 13, 12345], []], ids=["odd trusted ids", "nothing trusted"]
)
def test_scores_every_edge_case_row(spark, trusted):
    rows = make_edge_case_rows()
    featurized = featurize_documents(
        create_documents_df(spark, rows),
        create_df(spark, "doc_id bigint", zip(trusted)),
    )
    scored = featurized.rows.select(
        "doc_id", fit_quality_model(featurized).score(F.col("features"))
    ).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= score <= 1 if trusted else score == 0.5 for _, score in scored)


def test_filtering_training_corpus_matches_scoring_every_row(spark, supplied):
    folder = supplied("sf0.001")
    rows = [
        (row.doc_id, row.text)
        for row in read_table(spark, folder, "documents").collect()
    ]
    corpus_df = create_documents_df(spark, rows + rows[:9] + make_edge_case_rows())
    trusted_df = read_trusted_ids(spark, folder)
    expected = to_multiset(
        fit_quality_model(featurize_documents(corpus_df, trusted_df)).keep_good(
            corpus_df
        )
    )
    assert (
        to_multiset(drop_low_quality_documents(corpus_df, corpus_df, trusted_df))
        == expected
    )
    assert len(rows) / 2 < expected.total() < len(rows)


def test_model_trained_on_empty_corpus_keeps_all_rows(spark):
    featurized = featurize_documents(
        create_documents_df(spark, []), create_df(spark, "doc_id bigint", [(1,)])
    )
    assert featurized.rows.isEmpty()
    assert fit_quality_model(featurized).keep_good(
        create_documents_df(spark, make_edge_case_rows())
    ).count() == len(make_edge_case_rows())
