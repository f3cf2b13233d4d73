"""Column expressions for titles, genre lists and user preferences.

Genres can be parsed in three ways, and results depend on which one is used: as raw tokens
(:func:`genre_pieces`), as search terms (:func:`genre_terms`) or as a set of names (:func:`genre_set`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue's placeholder for a movie without genres.
NO_GENRES = "(no genres listed)"

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_YEAR_SUFFIX_PATTERN = r"\((\d{4})\)\z"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def release_year(title: Column) -> Column:
    """Extract the year from a title's ``(yyyy)`` suffix; null if there is none."""
    return F.nullif(
        F.regexp_extract(trim(title), _YEAR_SUFFIX_PATTERN, 1), F.lit("")
    ).cast("int")


def strip_release_year(title: Column) -> Column:
    """Remove the ``(yyyy)`` suffix and surrounding whitespace from a title."""
    return trim(F.regexp_replace(trim(title), _YEAR_SUFFIX_PATTERN, ""))


def genre_pieces(genres: Column) -> Column:
    """Split genres into distinct non-empty tokens without normalising them; the placeholder is kept."""
    return F.array_distinct(F.array_remove(F.split(genres, r"\|"), ""))


def genre_terms(genres: Column) -> Column:
    """Split genres into trimmed, lowercase terms, keeping duplicates and dropping the placeholder."""
    terms = F.transform(F.split(genres, r"\|"), lambda token: F.lower(trim(token)))
    return F.array_remove(F.array_remove(terms, ""), NO_GENRES)


def genre_set(genres: Column) -> Column:
    """Return the distinct trimmed names, preserving case; empty if the input is null or just the placeholder."""
    cleaned_genres = F.when(genres != NO_GENRES, genres).otherwise("")
    return F.array_distinct(
        F.array_remove(F.transform(F.split(cleaned_genres, r"\|"), trim), "")
    )


def to_lowercase_set(names: Column) -> Column:
    """Lowercase, deduplicate and sort an array of names, so that equal sets compare as equal arrays."""
    return F.sort_array(
        F.array_distinct(F.transform(names, lambda name: F.lower(name)))
    )


def preference_set(text: Column) -> Column:
    """Parse comma-separated genre names and normalise them with :func:`to_lowercase_set`; empty for null."""
    tokens = F.transform(F.split(F.coalesce(text, F.lit("")), ","), trim)
    return to_lowercase_set(F.array_remove(tokens, ""))
