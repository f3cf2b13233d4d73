"""Tests for main-text extraction on synthetic pages and the supplied dataset."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.html_extraction import (
    extract_main_text,
    learn_host_paths,
    extract_page_text,
)
from matinee.llm.html_page import ParsedPage
from matinee.session import BROADCAST_BYTES_KEY
from tests.helpers import configured, create_df
from tests.llm.corpus import to_multiset, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
FILLER = "Words that are no part of the article at all. " * 20
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <svg> </svg> <header> <h1> <br> x".split()

BOILERPLATE_PAGE = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head>
<body class="with-sidebar"><form><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div id="cookieNotice">{FILLER}</div><div class="page has-sidebar"><main><article class="post tag-social">
<header><h1>The  title</h1><p>Share this</p></header><!-- <p>old</p> --><script>var a = "</article>";</script>
<P title="a > b">One &amp; <b>t</b>wo&nbsp;&#233;&#x1F600; &lt;p&gt; 1 < 2<br>three<p>Four <a href="x">five</a>
<span class="ad">Buy</span><button>Click</button><div class="ad-slot">{FILLER}</div><p hidden>Secret</p>
<section><ul><li>Six<li>Seven</ul>Eight<br> <br>Nine</section><form><p>Sign up</p><input></form>
<ul><li><a href=a>More</a><li><a href=b>And more</a><li><a href=c>Still more</a></ul>
<section id="comments"><article><p>{FILLER}</p></article></section></article></main>
<aside><p>{FILLER}</p></aside></div><footer>&copy; Site</footer></form></body></html>"""


# Maps each host to its HTML template and expected article blocks. The fields t, a, b, c and x vary by page.
SITE_TEMPLATES = {
    "state": (
        '<article class="post comments-open"><h1>{t}</h1><p>{a}</article>',
        "{t}|{a}",
    ),
    "paid": (
        '<div class="sponsored"><header><h1>{t}</h1></header><p>{a}</div>',
        "{t}|{a}",
    ),
    "paper": (
        '<article><h1>{t}</h1><p>{a}<h2 id="side-effects">Side effects</h2><p>{b}<section id="discussion">'
        '<h2>Discussion</h2><p>{c}</section><section id="comments"><h2>Comments</h2><p>{x}</section></article>',
        "{t}|{a}|Side effects|{b}|Discussion|{c}",
    ),
    "code": (
        '<article><h1>{t}</h1><p>{a}<pre><code>n = 1 <span class="hljs-comment"># one</span></code></pre></article>',
        "{t}|{a}|n = 1 # one",
    ),
    "beside": (
        '<div class="x"><h1>{t}</h1><div class="intro">{b}</div><div class="body"><p>{a}<p>{c}<p>{a}</div>'
        '<div class="y">{x}</div></div>',
        "{t}|{b}|{a}|{c}|{a}",
    ),
    "lead": (
        "<article><header><h1>{t}</h1><p>{b}<p>Print</header><p>{a}</article>",
        "{t}|{b}|{a}",
    ),
    "sources": (
        '<article><h1>{t}</h1><p>{a}<ol><li><a href="https://a.example/">A {t}</a><li><a href="//b.example/">B {t}</a>'
        '<li><a href="/c">C {t}</a></ol><ul><li><a href="https://x.example/">Follow us</a>'
        '<li><a href="https://y.example/">Like us</a><li><a href="https://z.example/">Mail us</a></ul></article>',
        "{t}|{a}|A {t}|B {t}|C {t}",
    ),
    "joined": (
        '<article><h1>{t}</h1><p>{a}<div class="adbox">{x}</div><p>{b}<ol class="commentlist"><li>{x}</ol></article>',
        "{t}|{a}|{b}",
    ),
    "german": (
        '<article><h1>{t}</h1><div class="werbung">{x}</div><p>{a}<div id="kommentare"><p>{x}</div></article>',
        "{t}|{a}",
    ),
    "fixed": (
        '<h1>The Site</h1><div class="k"><h2>{t}</h2><p>{a}<div class="q"><h3>Offer</h3><p>Buy our socks today.</div>'
        '<div class="r"><h3>Method</h3><p>{b}</div><p>{c}</div>',
        "{t}|{a}|Method|{b}|{c}",
    ),
}


def make_templated_page(seed, article_words, reply_words):
    article = " ".join(generate_text(seed, article_words).split())
    reply = generate_text(-seed, reply_words)
    return (
        f'<div class="a{1000 + seed} box"><p>{article}</p></div><div class="b"><p>{reply}</p></div>',
        article,
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            BOILERPLATE_PAGE,
            "The title|One & two é😀 <p> 1 < 2 three|Four five|Six|Seven|Eight|Nine",
        ),
        ("just  text", "just text"),
        ("<p>one<p>two<div", "one|two"),
        ("</div></p><p>kept</span><script>never closed", "kept"),
        (f"<nav>{FILLER}</nav><footer><div>{FILLER}</div></footer>", ""),
        (
            "<table><tr><td><a href=a>Menu</a><td><h2>Head</h2>Body<tr><td>c</table>",
            "Head|Body",
        ),
        (
            "<div class=text>First part</div><div class=x>no</div><div class=text>Second</div>",
            "First part|Second",
        ),
        (
            "<div><h1>Title</h1><p>A short story</div><div><p>A reply that is much longer</div>",
            "Title|A short story",
        ),
        (
            "<main><div class=post-header><h1>Title</h1>By me</div><h2 class=sub-header>Part</h2>Text",
            "Title|Part|Text",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>word</p>" * 20_000 + '<a b="' * 20_000, "|".join(["word"] * 20_000)),
    ],
    ids="cluttered bare cut unbalanced empty table parts headline headers deep long".split(),
)
def test_extracts_page_text_without_host_paths(page, expected):
    assert extract_page_text(page, []) == expected.replace("|", "\n\n")


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_only_text(tokens):
    assert re.fullmatch(
        r"(x+( x+)*(\n\nx+( x+)*)*)?", extract_page_text("".join(tokens), [])
    )


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES_KEY: 1}], ids=["broadcast", "salted"]
)
def test_learned_host_paths_override_per_page_heuristic(spark, limits):
    typical = [make_templated_page(n, 80, 5) for n in range(1, 12)]
    misleading = make_templated_page(12, 5, 80)
    blank = make_templated_page(13, 0, 9)
    assert extract_page_text(misleading[0], []) != misleading[1]
    rows = [(n, f"https://Example.org/{n}", *page) for n, page in enumerate(typical)]
    rows += [
        (20, "http://user@www.example.org:80/?a", *misleading),
        (21, "//example.org", *blank),
    ]
    rows += [
        (
            22,
            "https://example.org/other",
            "<article>Another template</article>",
            "Another template",
        )
    ]
    rows += [(None, None, "<p>No host", "No host")] * 2
    rows += [(23, "no url", None, ""), (24, "https://example.org", "", "")]
    pages = create_df(spark, PAGES_SCHEMA, [row[:3] for row in rows]).withColumns(
        {c: F.lit(c) for c in ("host", "paths", "text")}
    )
    with configured(spark, limits):
        host_paths = learn_host_paths(pages)
        assert host_paths.collect() == [("example.org", ["div.a#.box"], [])]
        assert to_multiset(extract_main_text(pages, host_paths)) == to_multiset(
            (page_id, url, text) for page_id, url, _, text in rows
        )


def test_extracts_full_articles_without_boilerplate_across_templates(spark):
    rows, expected = [], {}
    for host, (template, blocks) in SITE_TEMPLATES.items():
        for page_id in range(5):
            fields = {
                name: " ".join(generate_text(f"{host}{page_id}{name}", 30).split())
                + "."
                for name in "abcx"
            }
            fields["t"], url = f"Title {page_id}", f"https://{host}.example/{page_id}"
            page = f"<nav><a href=/>Home</a></nav>{template.format(**fields)}<div>All rights reserved</div>"
            rows.append((page_id, url, page))
            expected[url] = blocks.format(**fields).replace("|", "\n\n")
    assert {
        row.url: row.text
        for row in extract_main_text(create_df(spark, PAGES_SCHEMA, rows)).collect()
    } == expected


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    page = f'<article><h1>Title</h1><p class="lead">Lead.</p><p>{FILLER}</article>'
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, f"https://example.org/{page_id}", page) for page_id in range(5)],
    )
    assert {row.text for row in extract_main_text(pages).collect()} == {
        f"Title\n\nLead.\n\n{FILLER.strip()}"
    }


def test_host_path_voting_matches_reference_counts(spark):
    rows = [
        (
            n,
            f"//host{n % 7}/",
            f'<div class="c{n * n % 13 % (1 + n % 7)}">{FILLER}</div>',
        )
        for n in range(200)
    ]
    votes = Counter(
        (url.strip("/"), ParsedPage(page).best_container().path())
        for _, url, page in rows
    )
    totals = Counter(host for host, _ in votes.elements())
    expected = {}
    for (host, path), count in sorted(
        votes.items(), key=lambda vote: (-vote[1], vote[0])
    ):
        if count >= max(0.2 * totals[host], 2):
            expected.setdefault(host, []).append(path)
    assert {
        row.host: row.paths
        for row in learn_host_paths(create_df(spark, PAGES_SCHEMA, rows)).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_articles_from_supplied_pages(spark, supplied):
    expected = []
    for page in pq.read_table(f"{supplied('sf0.01')}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.page_texts(spark, supplied("sf0.01"))) == to_multiset(
        expected
    )
