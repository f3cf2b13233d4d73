"""Main-text extraction from web pages, using per-host template detection.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Pages on the
same host share a template, so each page scores its containers and votes for the tag-and-class path of the best
one. Votes are aggregated per host, and each page is then parsed again using its host's top paths. The same
voting detects *fixtures*: boilerplate inside the article that has the same text and path on most pages.
"""

from collections.abc import Collection, Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.documents import text_or_empty
from matinee.llm.html_page import ParsedPage
from matinee.llm.tasks import map_rows
from matinee.operators.skew import salted_join, with_group_stats
from matinee.session import get_broadcast_limit
from matinee.sources.scratch import materialize
from matinee.validation import require_columns, require_positive, require_fraction

# Estimated broadcast overhead per host row, in addition to its string data.
_ROW_OVERHEAD_BYTES = 200
# Minimum share of a host's pages, and minimum number of distinct articles, that a fixture must appear in.
_FIXTURE_SHARE, _FIXTURE_ARTICLES = 0.5, 3


def learn_host_paths(
    pages: DataFrame, least_share: float = 0.2, least_votes: int = 2
) -> DataFrame:
    """Return the content ``paths`` and boilerplate ``fixtures`` for each ``host``.

    A path is selected if it has at least ``least_share`` of its host's votes and at least ``least_votes`` votes,
    so a host with multiple templates can have multiple paths. Paths are sorted by descending vote count, then
    alphabetically. Pages with no host or no text do not vote.
    """
    require_fraction(least_share=least_share)
    require_positive(least_share=least_share, least_votes=least_votes)

    def emit_votes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, html in rows:
            page = ParsedPage(html.decode(errors="replace"))
            if container := page.best_container():
                yield host, container.path(), None, None
                if fingerprints := page.inset_fingerprints(container):
                    article_hash = xxhash.xxh32_intdigest(page.text_of(container))
                    yield from (
                        (host, None, fingerprint, article_hash)
                        for fingerprint in fingerprints
                    )

    pages_with_host = _with_host(pages).filter("host != ''").select("host", "html")
    raw_votes = map_rows(
        pages_with_host,
        emit_votes,
        "host string, path string, fixture long, article long",
        by="html",
    )
    # Count duplicate pages only once per fixture; otherwise their whole article would be treated as boilerplate.
    vote_count = F.sum(F.expr("if(fixture IS NULL, count, 1)")).alias("count")
    votes = materialize(
        raw_votes.groupBy(raw_votes.columns)
        .count()
        .groupBy(raw_votes.columns[:3])
        .agg(vote_count),
        "votes",
    )
    total = F.sum(F.expr("if(fixture IS NULL, count, 0)")).alias("total")
    path_threshold, fixture_threshold = (
        F.greatest(F.col("total") * share, F.lit(min_count))
        for share, min_count in (
            (least_share, least_votes),
            (_FIXTURE_SHARE, _FIXTURE_ARTICLES),
        )
    )
    selected = with_group_stats(votes, ["host"], [total], ["path", "fixture"]).filter(
        F.col("count")
        >= F.when(F.col("fixture").isNull(), path_threshold).otherwise(
            fixture_threshold
        )
    )
    ranked_paths = F.sort_array(
        F.collect_list(
            F.when(F.col("fixture").isNull(), F.struct(-F.col("count"), "path"))
        )
    )
    fixtures = F.sort_array(F.collect_list("fixture"))
    return selected.groupBy("host").agg(
        ranked_paths["path"].alias("paths"), fixtures.alias("fixtures")
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``), using :func:`learn_host_paths`.

    Text is taken from the first host path that yields any, starting at the headline and excluding the host's
    fixtures. A page that matches no host path falls back to its own best container. Blocks are separated by a
    blank line, character references are decoded and whitespace within a block is collapsed to a single space.

    Null, empty or boilerplate-only html yields an empty string. Malformed markup and pages of any size are
    parsed in full. A null or unparseable url has no host. Null ids and duplicate rows pass through.
    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    paths = materialize(
        (
            learn_host_paths(pages)
            if paths is None
            else paths.select("host", "paths", "fixtures")
        ),
        "host-paths",
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", "host", "paths"))
        + 8 * F.size("fixtures")
        + _ROW_OVERHEAD_BYTES
    )
    estimated_bytes = paths.agg(F.sum(row_bytes)).first()[0] or 0
    if estimated_bytes <= get_broadcast_limit(pages.sparkSession):
        pages_with_paths = _with_host(pages).join(F.broadcast(paths), "host", "left")
    else:
        pages_with_paths = salted_join(
            _with_host(pages), paths, ["host"], ["page_id", "url"], "left"
        )

    def extract_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html, content_paths, fixtures in rows:
            yield page_id, url, extract_page_text(
                html.decode(errors="replace"), content_paths or [], set(fixtures or [])
            )

    pages_with_paths = pages_with_paths.select(
        "page_id", "url", "html", "paths", "fixtures"
    )
    return map_rows(
        pages_with_paths,
        extract_texts,
        "page_id long, url string, text string",
        by="html",
    )


def extract_page_text(
    html: str, content_paths: list[str], fixtures: Collection[int] = ()
) -> str:
    """Extract the main text of a single page, given its host's content paths and fixtures."""
    page = ParsedPage(html)
    containers = list(filter(None, map(page.find, content_paths))) or filter(
        None, [page.best_container()]
    )
    return next(
        filter(None, (page.text_of(container, fixtures) for container in containers)),
        "",
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a url, without ``www.``. Return an empty string if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.coalesce(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _with_host(pages: DataFrame) -> DataFrame:
    require_columns(pages.columns, ["page_id", "url", "html"], "pages")
    url = F.col("url").cast("string")
    html = text_or_empty("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        url,
        extract_host(url).alias("host"),
        html.alias("html"),
    )
