"""Registry of the three model families and their hyperparameter grids."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, product
from typing import Any

from pyspark.sql import DataFrame

from matinee.models.base import Recommender
from matinee.models.cold_start import ColdStartRanker
from matinee.models.factor import FactorModel, FactorSettings
from matinee.models.hybrid import HybridModel
from matinee.models.hybrid_block import HybridSettings
from matinee.models.knn import KnnModel, KnnSettings
from matinee.models.router import Router, RoutingSettings
from matinee.models.training import max_variants_per_model
from matinee.operators.catalog import Catalog
from matinee.operators.ratings import RatingSet
from matinee.session import run_concurrently
from matinee.validation import require_choice


@dataclass(frozen=True)
class ModelFamily:
    """A model class with its settings class and hyperparameter grid.

    Attributes:
        trials_at_once: Maximum number of trials that a search evaluates in one pass over the data.
        shared_settings: Trials that differ only in these settings share most of their computation.
        separate_settings: Settings that need separate movie-side data per value, so are constant within a batch.
    """

    model: type[Recommender]
    settings: type
    grid: Mapping[str, Sequence[Any]]
    trials_at_once: int
    shared_settings: Sequence[str] = ("epochs",)
    needs_catalog: bool = False
    separate_settings: Sequence[str] = ()

    def fit(
        self,
        ratings: RatingSet,
        catalog: Catalog,
        variants: Sequence[Any],
        **precomputed: Any
    ) -> Recommender:
        """Fit one model covering all the given variants."""
        inputs = (ratings, catalog) if self.needs_catalog else (ratings,)
        return self.model(*inputs, variants, **precomputed)

    def groundwork(
        self, ratings: RatingSet, catalog: Catalog, variants: Sequence[Any]
    ) -> dict[str, Any]:
        """Precompute the inputs shared by separate fits of these variants, as keyword arguments for :meth:`fit`."""
        inputs = (ratings, catalog) if self.needs_catalog else (ratings,)
        return self.model.groundwork(*inputs, variants)

    def usable(self, catalog: Catalog, ratings: DataFrame) -> DataFrame:
        """Filter the ratings to movies that this family can train on and predict."""
        return catalog.restrict(ratings) if self.needs_catalog else ratings

    def work_order(self, trial: Any) -> list[int]:
        """Return a sort key that groups the grid's trials that share computation."""
        unshared_settings = (
            name for name in self.grid if name not in self.shared_settings
        )
        return [
            self.grid[name].index(getattr(trial, name)) for name in unshared_settings
        ]

    def batch_size(self, ratings: RatingSet) -> int:
        """Return ``trials_at_once``, reduced for large user counts without splitting trials that share computation."""
        group_size = math.prod(len(self.grid[name]) for name in self.shared_settings)
        return min(
            self.trials_at_once,
            group_size * max(1, max_variants_per_model(ratings) // group_size),
        )

    def batches(self, trials: Mapping[int, Any], size: int) -> list[dict[int, Any]]:
        """Sort numbered trials by :meth:`work_order` and split them into training batches of at most ``size``."""
        sorted_trials = sorted(
            trials.items(), key=lambda entry: self.work_order(entry[1])
        )
        grouped = groupby(
            sorted_trials,
            lambda entry: [getattr(entry[1], name) for name in self.separate_settings],
        )
        groups = [list(entries) for _, entries in grouped]
        return [
            dict(group[start : start + size])
            for group in groups
            for start in range(0, len(group), size)
        ]

    def trials(self) -> list[Any]:
        """Return every combination of grid values, with the last setting varying fastest."""
        return [
            self.settings(**dict(zip(self.grid, values)))
            for values in product(*self.grid.values())
        ]


MODEL_FAMILIES = {
    "knn": ModelFamily(
        KnnModel,
        KnnSettings,
        {
            "neighbors": (60, 120, 200),
            "min_neighbors": (1, 5),
            "similarity": ("msd", "cosine", "pearson"),
        },
        trials_at_once=6,
        shared_settings=("neighbors", "min_neighbors"),
        separate_settings=("similarity",),
    ),
    "factor": ModelFamily(
        FactorModel,
        FactorSettings,
        {
            "factors": (20, 50),
            "epochs": (10, 20),
            "learning_rate": (0.002, 0.005),
            "regularization": (0.02, 0.05),
        },
        trials_at_once=4,
    ),
    "hybrid": ModelFamily(
        HybridModel,
        HybridSettings,
        {
            "components": (16, 32, 48, 64),
            "epochs": (15, 30, 45),
            "learning_rate": (0.001, 0.005, 0.01),
            "loss": ("warp", "bpr", "logistic"),
        },
        trials_at_once=27,
        needs_catalog=True,
    ),
}


def fit_model(
    name: str, ratings: RatingSet, catalog: Catalog, settings: Any = None
) -> Recommender:
    """Fit a single variant of the named family, using its default settings if none are given."""
    require_choice("model", name, MODEL_FAMILIES)
    family = MODEL_FAMILIES[name]
    return family.fit(ratings, catalog, [settings or family.settings()])


def fit_router(
    name: str,
    ratings: RatingSet,
    catalog: Catalog,
    routing: RoutingSettings = RoutingSettings(),
) -> Router:
    """Fit the named family and the cold-start ranker concurrently, and combine them in a router."""
    require_choice("model", name, MODEL_FAMILIES)
    ranker = ColdStartRanker(ratings, catalog)
    strategy = MODEL_FAMILIES[name].model.fallback_strategy
    model, _ = run_concurrently(
        ratings.spark,
        lambda: fit_model(name, ratings, catalog),
        lambda: ranker.movies_for(strategy),
    )
    return Router(model, ranker, routing)
