"""Common interface for recommendation models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.lists import DEFAULT_LIST_SIZE


class Recommender(ABC):
    """Base class for fitted models that score user-movie pairs and generate recommendations in batch.

    One instance holds the fits for one or more hyperparameter configurations (*variants*), because fitting and
    serving them together shares most of the work. Every result has a ``variant`` column with the index of the
    configuration in ``variants``. Subclass this to route and evaluate a custom model.
    """

    variants: Sequence[Any]
    fallback_strategy: str

    @staticmethod
    def groundwork(*args: Any) -> dict[str, Any]:
        """Given the fit arguments, materialize data shared by separate variant fits and return it as their kwargs."""
        return {}

    @abstractmethod
    def known_users(self) -> DataFrame:
        """Return the ``user_id`` of every user the model can generate recommendations for."""

    @abstractmethod
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``variant``, ``predicted_rating`` and the ``predicted_score`` used to rank a user's movies.

        Pairs that the model cannot score are dropped for all variants.
        """

    @abstractmethod
    def recommend(self, users: DataFrame) -> DataFrame:
        """Return the top unseen movies as ``variant, user_id, movie_ids, scores`` for distinct ``user_id, top_n``.

        Every known user gets one list per variant, even if it is empty. Unknown users are omitted.
        """

    def per_variant(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per variant, adding a ``variant`` column."""
        n_variants = len(self.variants)
        return df.withColumn(
            "variant", F.explode(F.sequence(F.lit(0), F.lit(n_variants - 1)))
        )


def build_user_requests(users: DataFrame, top_n: int = DEFAULT_LIST_SIZE) -> DataFrame:
    """Return one ``user_id, top_n`` row per distinct user, as input for :meth:`Recommender.recommend`."""
    return users.select("user_id").distinct().withColumn("top_n", F.lit(top_n))
