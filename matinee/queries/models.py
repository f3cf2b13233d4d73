"""Queries for the fitted parameters, predictions and recommendations of the three models with default settings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.evaluation.evaluator import predict_holdout
from matinee.models.base import Recommender, build_user_requests
from matinee.models.baseline import fit_biases
from matinee.models.factor import FactorModel
from matinee.models.hybrid import HybridModel
from matinee.models.hybrid_block import HybridSettings
from matinee.models.knn import KnnModel
from matinee.operators.lists import explode_lists
from matinee.operators.rater_sketch import estimate_item_similarity
from matinee.operators.ratings import USER_MOVIE_KEYS, RatingSet, get_latest_ratings
from matinee.operators.similarity import item_similarity
from matinee.plans.cleaning import Delivery
from matinee.plans.neighbor_store import NeighborStore
from matinee.plans.splitting import split_and_save
from matinee.queries.inputs import QueryInputs
from matinee.session import run_concurrently
from matinee.sources.csv import read_ratings


def item_similarity_msd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared difference (MSD) similarity of each co-rated movie pair."""
    return _similarity(QueryInputs(spark, data_dir), "msd")


def item_similarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each co-rated movie pair over the users who rated both."""
    return _similarity(QueryInputs(spark, data_dir), "cosine")


def item_similarity_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each co-rated movie pair over the users who rated both."""
    return _similarity(QueryInputs(spark, data_dir), "pearson")


def item_similarity_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate MSD similarity for pairs with at least 20 co-raters, using a sketch of each movie's raters."""
    estimates = estimate_item_similarity(
        QueryInputs(spark, data_dir).train(), ["msd"], 20
    )
    return estimates.withColumnRenamed("msd", "similarity").drop("sample")


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout rating with the item-KNN model."""
    inputs = QueryInputs(spark, data_dir)
    train = inputs.train()
    return predict_holdout(KnnModel(train), train, inputs.holdout()).drop(
        "variant", "predicted_score"
    )


def knn_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen movies per user with the item-KNN model."""
    return _recommend_for_all_users(KnnModel(QueryInputs(spark, data_dir).train()))


def knn_top_n_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate approximate item-KNN recommendations from the nearest neighbors of each user's rated movies."""
    return _recommend_for_all_users(
        KnnModel(QueryInputs(spark, data_dir).train(), near_best=True)
    )


def update_neighbor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the item-KNN model, update it with the cleaned batch and return each pair's new and previous similarity."""
    inputs = QueryInputs(spark, data_dir)
    model_dir = inputs.output_dir()
    existing_ratings = get_latest_ratings(inputs.table("ratings"))
    delivery, _ = run_concurrently(
        spark,
        inputs.delivery,
        lambda: NeighborStore(spark, model_dir).fit(existing_ratings),
    )
    store = NeighborStore(spark, model_dir)
    store.update(delivery.ratings)
    return store.similarities(with_previous=True)


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases to convergence."""
    return fit_biases(QueryInputs(spark, data_dir).train())


def factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the matrix factorization model and return its user and movie parameters."""
    return (
        FactorModel(QueryInputs(spark, data_dir).train()).parameters().drop("variant")
    )


def factor_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout rating with the matrix factorization model, including unknown users and movies."""
    inputs = QueryInputs(spark, data_dir)
    train = inputs.train()
    return predict_holdout(FactorModel(train), train, inputs.holdout()).drop(
        "variant", "predicted_score"
    )


def factor_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen movies per user with the matrix factorization model."""
    return _recommend_for_all_users(FactorModel(QueryInputs(spark, data_dir).train()))


def factor_top_n_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend with matrix factorization, pruning candidates that cannot improve a list's scores by more than 0.001."""
    model = FactorModel(QueryInputs(spark, data_dir).train())
    return explode_lists(
        model.recommend(build_user_requests(model.known_users()), tolerance=0.001),
        "user_id",
    )


def hybrid_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hybrid model with logistic loss and return its user and feature parameters."""
    return _fit_hybrid_parameters(QueryInputs(spark, data_dir), HybridSettings())


def hybrid_fit_bpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid model parameters fitted with BPR loss, which ranks rated movies above unrated ones."""
    settings = HybridSettings(components=32, epochs=30, learning_rate=0.01, loss="bpr")
    return _fit_hybrid_parameters(QueryInputs(spark, data_dir), settings)


def hybrid_fit_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid model parameters fitted with WARP loss, which optimizes the top of the ranking."""
    settings = HybridSettings(components=32, epochs=30, learning_rate=0.01, loss="warp")
    return _fit_hybrid_parameters(QueryInputs(spark, data_dir), settings)


def hybrid_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hybrid model score and calibrated rating for holdout pairs with a known user and movie."""
    inputs = QueryInputs(spark, data_dir)
    train = inputs.train()
    return predict_holdout(
        HybridModel(train, inputs.catalog()), train, inputs.holdout()
    ).drop("variant")


def hybrid_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen catalog movies per user with the hybrid model."""
    inputs = QueryInputs(spark, data_dir)
    return _recommend_for_all_users(HybridModel(inputs.train(), inputs.catalog()))


def raw_to_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based pipeline: clean and split the raw batch, fit on the train set and predict both sets."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = inputs.output_dir()
    cleaned = Delivery.from_files(
        spark, *inputs.as_csv("movies_raw", "ratings_raw")
    ).save(output_dir)
    split = split_and_save(read_ratings(spark, cleaned.ratings_path), output_dir)
    model = FactorModel(RatingSet.of(read_ratings(spark, split.train_path)))
    return model.predict(split.rows).select(
        *USER_MOVIE_KEYS, "rating", "split", "predicted_rating"
    )


def _similarity(inputs: QueryInputs, measure: str) -> DataFrame:
    return item_similarity(inputs.train(), [measure]).withColumnRenamed(
        measure, "similarity"
    )


def _recommend_for_all_users(model: Recommender) -> DataFrame:
    return explode_lists(
        model.recommend(build_user_requests(model.known_users())), "user_id"
    )


def _fit_hybrid_parameters(inputs: QueryInputs, settings: HybridSettings) -> DataFrame:
    return (
        HybridModel(inputs.train(), inputs.catalog(), [settings])
        .parameters()
        .drop("variant")
    )
