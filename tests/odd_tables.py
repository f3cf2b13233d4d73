"""Small rating service tables that cover edge cases. All data, including the malformed values, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_RATING_COLUMNS = {"user_id": _ID, "movie_id": _ID, "rating": _REAL, "rated_at": _ID}
COLUMNS = {
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "ratings": _RATING_COLUMNS,
    "holdout_ratings": _RATING_COLUMNS,
    "movies_raw": {"line_no": _ID, "movie_id": _TEXT, "title": _TEXT, "genres": _TEXT},
    "ratings_raw": {"line_no": _ID} | dict.fromkeys(_RATING_COLUMNS, _TEXT),
    "target_users": {"line_no": _ID, "user_id": _ID},
    "list_requests": {
        "request_id": _ID,
        "user_id": _ID,
        "top_n": _INT,
        "preferred_genres": _TEXT,
        "requested_at": _TIME,
    },
    "prediction_log": {
        "user_id": _ID,
        "movie_id": _ID,
        "model_name": _TEXT,
        "true_rating": _REAL,
        "predicted_rating": _REAL,
        "predicted_score": _REAL,
        "scored_at": _TIME,
    },
    "served_lists": {
        "user_id": _ID,
        "model_name": _TEXT,
        "slot": _INT,
        "movie_id": _ID,
    },
}

GENRES = [
    "Saga",
    "Farce",
    "Chase",
    "Quest",
    "Fable",
    "Song & Dance",
    "Docu.Essay",
    "Épopée",
    "Siege",
    "Caper",
]
WITHDRAWN_MOVIES = [901, 902, 903]
COMPLETIST = 2**40
ONLY_WITHDRAWN = 501
ONLY_INVALID = 502
STRANGER = 503

_EDGE_CASE_MOVIES = [
    ("No Year", "(no genres listed)"),
    ("Twice (1990) (1995)", "saga|SAGA|Saga"),
    ("\u3000Spaced (2001)\xa0\t", " Chase |Farce\xa0"),
    ('Comma, "Quote" \\ (1984)', "Saga||Saga|"),
    ("Line\nBreak\r\nAgain (2010)", "|"),
    ("(1977)", "(no genres listed)|Quest"),
    ("Late (1999) [restored]", "|".join(GENRES)),
    ("Wide Digits (１９９９)", "|".join(GENRES[:9])),
    ("Long " * 900 + "(2020)", "(no genres listed)"),
]
_EDGE_CASE_ID_FORMATS = [
    "+{}",
    "{}.0",
    "{}.9",
    "00{}",
    " {}\t",
    "{}e0",
    "id{}",
    "{}d",
    "0x{}",
    "{},0",
    "NA",
    "",
    None,
    "9" * 25,
]
_EDGE_CASE_RATINGS = [
    "4.",
    ".5",
    " 3.5E0",
    "4,5",
    "4.5f",
    "45.0",
    "-0.5",
    "four",
    ".",
    "nan",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    "0",
    "-1",
    "1500000000.7",
    "1500000000000",
    "2015-01-31",
    "9e9",
    "-8999999999",
    "N/A",
]
_PREFERENCES = [
    None,
    None,
    "saga",
    "Farce, QUEST\xa0,farce,",
    "Mumblewave",
    " , ",
    "Saga|Chase",
    ",".join(GENRES),
]
_START_TIME = datetime(2024, 12, 1, tzinfo=UTC)


def generate_tables(seed=7):
    """Generate the rows of all nine tables, keyed by table name."""
    rng = random.Random(seed)
    movie_metadata = [
        (
            f"Film {i} ({rng.randint(1950, 2020)})",
            "|".join(rng.sample(GENRES[:7], rng.randint(1, 3))),
        )
        for i in range(74)
    ]
    movie_metadata += [("Twin (2000)", "Saga|Farce")] * 7 + _EDGE_CASE_MOVIES
    movie_ids = [-3, 2**53 + 1, *rng.sample(range(1, 900), len(movie_metadata) - 2)]
    movies = [
        (movie_id, *fields) for movie_id, fields in zip(movie_ids, movie_metadata)
    ]
    users = [-8, 2**62, *range(1, 59)]
    rated_ids = rng.sample(movie_ids, 80) + WITHDRAWN_MOVIES
    all_users = [*users, COMPLETIST, ONLY_WITHDRAWN, ONLY_INVALID, STRANGER]

    def make_rating(user_id, movie_id):
        rating = (
            3.2 + (user_id % 5 - 2) / 3 + (movie_id % 7 - 3) / 3 + rng.gauss(0, 0.5)
        )
        return (
            user_id,
            movie_id,
            min(max(round(2 * rating) / 2, 0), 5),
            1_500_000_000 + rng.randrange(40) * 10**6,
        )

    ratings = [
        make_rating(user, movie)
        for user in users
        for movie in rng.sample(rated_ids, rng.choice([1, 2, 4, 7, 12, 25]))
    ]
    ratings += [make_rating(COMPLETIST, movie) for movie in rated_ids] + [
        make_rating(ONLY_WITHDRAWN, movie) for movie in rated_ids[-3:]
    ]
    ratings += rng.sample(ratings, 20) + [
        make_rating(user, movie) for user, movie, *_ in rng.sample(ratings, 60)
    ]
    ratings += [
        (user, movie, 3.3, rated_at)
        for user, movie, _, rated_at in rng.sample(ratings, 10)
    ]
    ratings += [
        (user, movie, rating, rated_at + 1)
        for rating in (None, math.nan, 7, -1)
        for user, movie, _, rated_at in ratings[:2]
    ]
    ratings += [
        (None, rated_ids[0], 4, 1),
        (1, None, 4, 1),
        (ONLY_INVALID, rated_ids[0], 4, None),
        (2, rated_ids[1], 0, 2**31),
    ]
    holdout = [
        make_rating(user, rng.choice([*movie_ids, 901, 999]))
        for user in all_users
        for _ in range(1 + user % 14)
    ]
    holdout += [(1, rated_ids[0], None, 1), (2, rated_ids[0], 9, 1), *holdout[:5]]

    return {
        "movies": movies,
        "ratings": ratings,
        "holdout_ratings": holdout,
        "target_users": list(enumerate([*all_users[::2], *all_users[-4:], 1, 1])),
        "list_requests": _generate_requests(rng, all_users),
        "prediction_log": _generate_predictions(rng, holdout),
        "served_lists": _generate_served_lists(rng, all_users, [*movie_ids, 901, 999]),
    } | _generate_raw_tables(rng, movies, ratings)


def write(tables, data_dir):
    """Write each table to a Parquet file in `data_dir`. Missing tables are written with no rows."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{data_dir}/{name}.parquet"
        )


def _generate_raw_tables(rng, movies, ratings):
    def format_raw(value, edge_case_formats):
        template = rng.choice(edge_case_formats) if rng.random() < 0.08 else "{}"
        return None if template is None or value is None else template.format(value)

    source_movies = movies[:40] + movies[-30:]
    source_movies += [(2000 + i, f"New {i} (2024)", "Caper|Saga") for i in range(14)]
    raw_movies = [
        (format_raw(movie_id, _EDGE_CASE_ID_FORMATS), title, genres)
        for movie_id, title, genres in source_movies
    ]
    raw_movies += [
        (f"{movie_id}.5", f"Recut: {title}", None)
        for movie_id, title, _ in movies[35:45]
    ]
    raw_movies += [("3000", "None", "Saga"), ("3000", " ", "n/a")]
    raw_movies += [("x", None, "Saga"), (str(2**63 - 1), "Last", "Saga")]
    raw_ratings = [
        (
            format_raw(user, _EDGE_CASE_ID_FORMATS),
            format_raw(movie, _EDGE_CASE_ID_FORMATS),
            format_raw(rating, _EDGE_CASE_RATINGS),
            format_raw(rated_at, _EDGE_CASE_TIMESTAMPS),
        )
        for user, movie, rating, rated_at in rng.choices(ratings, k=500)
    ]
    raw_ratings += [
        (str(700 + i % 5), str(2000 + i), "4.5", "1600000000") for i in range(14)
    ]
    raw_tables = {"movies_raw": raw_movies, "ratings_raw": raw_ratings}
    return {
        name: rng.sample([(3 * i, *row) for i, row in enumerate(rows)], len(rows))
        for name, rows in raw_tables.items()
    }


def _generate_requests(rng, users):
    requests = [
        (
            request_id,
            user,
            rng.choice([10, 10, None, 1, 3, 200, 0, -1]),
            rng.choice(_PREFERENCES),
            _random_timestamp(rng),
        )
        for request_id, user in enumerate(
            [*users, *users, *users[-4:] * 3, None, None, None]
        )
    ]
    return requests + rng.sample(requests, 15)


def _generate_predictions(rng, holdout):
    scorers = {
        "amber": lambda x: x,
        "Amber": lambda x: round(x) * 100,
        "flat": lambda x: 1e6 + 0.1,
    }
    rows = []
    for user, movie, rating, _ in holdout:
        prediction = (rating or 3) + rng.gauss(0, 0.7)
        rows += [
            (
                user,
                movie,
                name,
                rating,
                prediction,
                scorer(prediction),
                _random_timestamp(rng),
            )
            for name, scorer in scorers.items()
        ]
    invalid_rows = [
        (1, 1, "broken", 4, prediction, 1, _START_TIME)
        for prediction in (None, math.nan, math.inf)
    ]
    return [
        *rows,
        *rows[:20],
        *invalid_rows,
        (1, 1, "pilot", 4, 3, 3, _START_TIME),
        (1, 1, "amber", 4, 3, -math.inf, _START_TIME),
    ]


def _generate_served_lists(rng, users, movie_ids):
    rows = [(1, "blank", 1, None), (COMPLETIST, "blank", 1, None)]
    for model_name in ("amber", "Amber", "flat", "unscored"):
        for user in users:
            slots = rng.sample(range(1, 40), rng.choice([1, 2, 10, 10, 15]))
            rows += [
                (
                    user,
                    model_name,
                    slot,
                    rng.choice(movie_ids) if rng.random() < 0.9 else None,
                )
                for slot in slots
            ]
    return rows


def _random_timestamp(rng):
    return _START_TIME + timedelta(minutes=rng.randrange(3 * 24 * 60))
