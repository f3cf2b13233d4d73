"""Plain-Python versions of the models' rules, one user and one movie at a time, to check the jobs against."""

import math
import statistics
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from matinee.models.knn import KnnSettings


def mean(values):
    values = list(values)
    return statistics.fmean(values) if values else 0.0


def clip(value):
    return min(max(value, 0.5), 5.0)


def get_latest_ratings(log):
    """``{(user, movie): rating}`` of the newest valid row of each pair."""
    valid = [row for row in log if None not in row and 0 <= row[2] <= 5]
    return {
        (user, movie): rating
        for user, movie, rating, _ in sorted(valid, key=lambda row: (row[3], row[2]))
    }


def read_rows(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def parse_preferences(text):
    return {piece.strip().lower() for piece in (text or "").split(",")} - {""}


class ReferenceDataset:
    """Training ratings, holdout ratings and a catalogue as dictionaries."""

    def __init__(self, ratings, holdout, movies):
        self.ratings, self.holdout = ratings, holdout
        self.mean = mean(ratings.values())
        self.titles = {movie: title for movie, title, _ in movies}
        self.pieces = {
            movie: set(genres.split("|")) - {""} for movie, _, genres in movies
        }
        self.genres = {
            movie: (
                set()
                if genres == "(no genres listed)"
                else {piece.strip() for piece in genres.split("|")} - {""}
            )
            for movie, _, genres in movies
        }
        self.by_user, self.by_movie = {}, {}
        for (user, movie), rating in ratings.items():
            self.by_user.setdefault(user, {})[movie] = rating
            self.by_movie.setdefault(movie, {})[user] = rating
        self.similarity = cache(self._similarity)
        self.fallback_scores = cache(self._fallback_scores)

    @classmethod
    def read(cls, folder):
        logs = (
            get_latest_ratings(read_rows(folder, name))
            for name in ("ratings", "holdout_ratings")
        )
        return cls(*logs, read_rows(folder, "movies"))

    def seen(self, user):
        return self.by_user.get(user, {})

    def best(self, user, candidates, score, top_n=10, tie=int, decimals=None):
        """The unseen candidates with the highest ``score(movie)``."""
        scored = [
            (movie, score(movie))
            for movie in candidates
            if movie not in self.seen(user)
        ]
        key = (
            (lambda value: value)
            if decimals is None
            else (lambda value: round(value, decimals))
        )
        return sorted(scored, key=lambda entry: (-key(entry[1]), tie(entry[0])))[
            : max(top_n, 0)
        ]

    def _similarity(self, a, b, measure):
        raters = sorted(
            self.by_movie.get(a, {}).keys() & self.by_movie.get(b, {}).keys()
        )
        x, y = ([self.by_movie[movie][user] for user in raters] for movie in (a, b))
        if not raters or a == b:
            return float(bool(raters))
        if measure == "msd":
            return 1 / (1 + mean((p - q) ** 2 for p, q in zip(x, y)))
        if measure == "cosine":
            return (
                float(np.dot(x, y)) / (math.hypot(*x) * math.hypot(*y))
                if any(x) and any(y)
                else 0.0
            )
        correlation = (
            statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else 0.0
        )
        return correlation if abs(correlation) >= 1e-9 else 0.0

    def knn_estimate(self, user, movie, settings=KnnSettings()):
        """The clipped estimate and the number of neighbours behind it."""
        near = [
            (self.similarity(movie, other, settings.similarity), other)
            for other in self.seen(user)
        ]
        near = sorted(near, key=lambda entry: (-round(entry[0], 9), entry[1]))[
            : settings.neighbors
        ]
        near = [
            (weight, self.ratings[user, other]) for weight, other in near if weight > 0
        ]
        if len(near) < settings.min_neighbors:
            return clip(self.mean), len(near)
        return clip(
            sum(weight * rating for weight, rating in near)
            / sum(weight for weight, _ in near)
        ), len(near)

    def knn_list(self, user, top_n=10, settings=KnnSettings()):
        estimates = {
            movie: self.knn_estimate(user, movie, settings)[0]
            for movie in self.by_movie
        }
        return self.best(user, estimates, estimates.get, top_n, decimals=9)

    def knn_predictions(self, holdout, settings=KnnSettings()):
        estimates = {pair: self.knn_estimate(*pair, settings)[0] for pair in holdout}
        return [
            (*pair, holdout[pair], estimate, round(estimate, 9))
            for pair, estimate in estimates.items()
        ]

    def _fallback_scores(self):
        """``{movie: (count, Bayesian score, combined score)}``."""
        prior = float(
            np.quantile([len(raters) for raters in self.by_movie.values()], 0.6)
        )

        def smooth(movies):
            stars = [
                rating
                for movie in movies
                for rating in self.by_movie.get(movie, {}).values()
            ]
            return (sum(stars) + prior * self.mean) / (len(stars) + prior)

        def scaled(values):
            low = min(values.values())
            high = max(values.values())
            return {
                key: (value - low) / (high - low) if high > low else 1.0
                for key, value in values.items()
            }

        of_genre = cache(
            lambda genre: smooth(
                movie for movie, genres in self.genres.items() if genre in genres
            )
        )
        own = {movie: smooth([movie]) for movie in self.genres}
        trend = scaled(
            {
                movie: mean(map(of_genre, genres)) or self.mean
                for movie, genres in self.genres.items()
            }
        )
        return {
            movie: (
                len(self.by_movie.get(movie, {})),
                own[movie],
                0.8 * value + 0.2 * trend[movie],
            )
            for movie, value in scaled(own).items()
        }

    def blended_list(self, user, top_n=10, preferences=frozenset(), offered=()):
        scores = self.fallback_scores()
        candidates = scores.keys() - self.seen(user).keys() - set(offered)
        overlap = {
            movie: len(preferences & {genre.lower() for genre in self.genres[movie]})
            for movie in candidates
        }
        low = min(overlap.values(), default=0)
        high = max(overlap.values(), default=0)

        def score(movie):
            boost = (overlap[movie] - low) / (high - low) if high > low else 1.0
            return (
                0.9 * scores[movie][2] + 0.1 * boost
                if preferences
                else scores[movie][2]
            )

        return self.best(
            user,
            candidates,
            score,
            top_n,
            lambda m: (-round(scores[m][1], 9), -scores[m][0], m),
            9,
        )

    def coverage_list(self, user, top_n=10, preferences=frozenset(), offered=()):
        scores = self.fallback_scores()
        counts = {movie: scores[movie][0] for movie in scores.keys() - set(offered)}
        popular = self.best(
            user,
            counts,
            counts.get,
            len(counts),
            lambda movie: (-round(scores[movie][1], 9), movie),
        )
        picks, others, covered = [], [], set()
        for movie, count in popular:
            if self.genres[movie] - covered or not self.genres[movie]:
                picks.append((movie, count))
                covered |= self.genres[movie]
            else:
                others.append((movie, count))
        return (picks + others)[: max(top_n, 0)]

    def injected(self, user, entries, fallback, preferences=frozenset()):
        """A model list after its injection, or ``None`` if the fallback has nothing to add."""
        counts = Counter(
            genre for movie in self.seen(user) for genre in self.genres.get(movie, ())
        )
        favourites = {
            genre.lower()
            for genre in sorted(counts, key=lambda genre: (-counts[genre], genre))[:3]
        }
        extra = fallback(
            user, 1, preferences or favourites, [movie for movie, _ in entries]
        )
        return entries[:-1] + extra if extra else None

    def cosine(self, a, b):
        return len(self.pieces[a] & self.pieces[b]) / math.sqrt(
            len(self.pieces[a]) * len(self.pieces[b]) or 1
        )

    def list_metrics(self, lists):
        """The six list metrics of ``{user: [movie, ...]}``."""
        entries = [movie for movies in lists.values() for movie in movies]
        similarities, distances = [], []
        for user, movies in lists.items():
            listed = [movie for movie in movies if movie in self.pieces]
            history = self.seen(user).keys() & self.pieces.keys()
            if len(listed) > 1:
                similarities.append(
                    mean(self.cosine(a, b) for a, b in combinations(listed, 2))
                )
            if listed and history:
                distances.append(
                    mean(1 - max(self.cosine(a, b) for b in history) for a in listed)
                )
        shares = [
            max(len(self.by_movie.get(movie, {})), 1) / len(self.ratings)
            for movie in entries
        ]
        return {
            "novelty_at_k": mean(-math.log2(share) for share in shares),
            "diversity_at_k": 1 - mean(similarities),
            "item_coverage_at_k": len(self.by_movie.keys() & entries)
            / len(self.by_movie),
            "intra_list_similarity_at_k": mean(similarities),
            "item_to_history_distance_at_k": mean(distances),
            "serendipity_at_k": mean(distances),
        }


def prediction_metrics(predictions, k=10):
    """The five prediction metrics of rows ``(user, movie, truth, predicted rating, score)``."""
    truths = defaultdict(list)
    for user, _, truth, _, _ in sorted(
        predictions, key=lambda row: (-row[4], row[1], -row[2])
    ):
        truths[user].append(truth)

    def relevant(ratings):
        return sum(rating >= 4 for rating in ratings)

    def gain(ratings):
        return sum(
            (2 ** max(rating - 3, 0) - 1) / math.log2(place)
            for place, rating in enumerate(ratings[:k], 2)
        )

    return {
        "rmse_value": math.sqrt(mean((row[3] - row[2]) ** 2 for row in predictions)),
        "mae_value": mean(abs(row[3] - row[2]) for row in predictions),
        "precision_at_k": mean(relevant(ranked[:k]) / k for ranked in truths.values()),
        "recall_at_k": mean(
            relevant(ranked[:k]) / (relevant(ranked) or 1) for ranked in truths.values()
        ),
        "ndcg_at_k": mean(
            gain(ranked) / (gain(sorted(ranked, reverse=True)) or 1)
            for ranked in truths.values()
        ),
    }
