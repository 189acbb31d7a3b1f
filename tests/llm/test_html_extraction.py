"""HTML extraction tests. All sites and pages are synthetic, and malformed markup is intentional."""

from __future__ import annotations

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftline.llm import queries
from siftline.llm.html_extraction import extract_main_text, infer_wrappers
from siftline.llm.html_tree import parse_page
from siftline.llm.main_text import main_text
from siftline.llm.wrappers import expression_of, from_json, generalise, to_json
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, read_rows_by_key, values

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{noise}</div><main>
        <article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div>{more}<footer>{noise}</footer>
        </article><section id="comments">{comments}</section></main><aside>{noise}</aside><form>Sign up</form>""",
    "named boxes": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="post-header">
        <h1>{title}</h1></div><div class="story">{body}<div class="sponsored">{noise}</div>{more}</div>
        <div class="comment-list">{comments}</div><div class="sidebar">{noise}</div></div>""",
    "meaningless names": """<div class="qa">{menu}</div><div class="qb">{standing}</div><div class="qc">
        <div class="qd"><h1>{title}</h1>{body}<div class="qe">Tell a friend about this page</div>{more}</div>
        <div class="qf">{comments}</div></div><div class="qg">{noise}</div>""",
    "comments inside": """<div class="za">{menu}</div><div class="zb comments-open"><h1>{title}</h1>{body}{more}
        <h3>Responses</h3>{comments}</div><div class="zc">{standing}</div>""",
    "no names": """<div>{menu}</div><div><p>{standing}</p></div><div><h1>{title}</h1>{body}{more}
        <p>Thank you for reading.</p></div><div><p>All rights reserved.</p></div>""",
    "table": """<table><tr><td colspan=2>{standing}<tr><td>{menu}<td><h1>{title}</h1>{body}{more}
        <tr><td colspan=2>Best viewed with any browser</table>""",
}
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h1> <article> <td> <nav> a b <".split()
BOILERPLATE_TEXT = random_text(random.Random(0), 400)


def make_page_and_text(layout: str, rng: random.Random) -> tuple[str, str]:
    title = random_text(rng, 5)
    body = [random_text(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 6))]
    extra_blocks = (
        [random_text(rng, count) for count in (3, 6, 6, 30)]
        if rng.random() < 0.5
        else []
    )
    comment_template = "<div class='r'><div class='s'>{}</div><p>{}</p></div>"
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in body),
        more=(
            "<h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p>".format(*extra_blocks)
            if extra_blocks
            else ""
        ),
        menu=f"<ul>{''.join(f'<li><a href=/x>{random_text(rng, 2)}</a>' for _ in range(rng.randint(3, 9)))}</ul>",
        comments="".join(
            comment_template.format(random_text(rng, 1), random_text(rng, 50))
            for _ in range(rng.randint(0, 9))
        ),
        noise=random_text(rng, 12),
        standing=BOILERPLATE_TEXT,
    )
    return f"<html><head><title>{title}</title></head><body>{page}", "\n\n".join(
        [title, *body, *extra_blocks]
    )


def pages(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id INT, url STRING, html STRING",
    )


def induce_wrapper(*sources: str):
    return reduce(generalise, (expression_of(parse_page(source)) for source in sources))


@pytest.mark.parametrize(
    ("sources", "expected"),
    [
        (
            ["<h1>Books</h1><p>one", "<h1>Books</h1><p>two"],
            "<h1>#constant</><p>#slot</>",
        ),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><div>new</div><p>d"],
            "<h1>#slot</>(<div>#constant</>)?<p>#slot</>",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#slot</>)+</>"),
        (
            ["<ul><li>a<li>b</ul>", "<ul><li>c</ul>", "<ul></ul>"],
            "<ul>(<li>#slot</>)*</>",
        ),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g"], "(<dt>#slot</>(<dd>#slot</>)+)+"),
    ],
    ids=["slot", "optional", "repeated", "repeated or absent", "nested groups"],
)
def test_mismatches_become_slots_and_groups(sources, expected):
    for ordered_sources in (sources, sources[::-1]):
        assert (
            str(from_json(to_json(induce_wrapper(*ordered_sources))))
            == f"<body>{expected}</>"
        )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>caf&eacute; &amp;amp; &#x41;&#66;&nbsp;&lt;p&gt;", "café &amp; AB <p>"),
        (
            "<P>  one\n\t<B>tw</B>o <a href='x>y'>three</a><br>four<br> <br>five",
            "one two three four\n\nfive",
        ),
        (
            "<p>a<!-- <p>no --><script>if (a<b) '</p>'</script>b<style>p{}</style><svg><text>no</text></svg>c",
            "abc",
        ),
        (
            "<article><h1>A</h1><p><b>b<br><p>c</div></span>d</article><footer>no",
            "A\n\nb\n\nc\n\nd",
        ),
        (
            "<p>1 < 2 and 3 > 2<p hidden>no<p>cut off <a href='",
            "1 < 2 and 3 > 2\n\ncut off",
        ),
        ("<form><div><h1>Framed</h1><p>by a form</div></form>", "Framed\n\nby a form"),
        ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("no markup at all", "no markup at all"),
    ],
    ids=[
        "references",
        "spaces",
        "unseen",
        "unclosed",
        "brackets",
        "frame",
        "no article",
        "deep",
        "plain",
    ],
)
def test_extracts_main_text_without_wrapper(source, text):
    assert main_text(parse_page(source), None) == text


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_wrapper_induction_and_extraction_handle_malformed_html(fragment_lists):
    sources = ["".join(fragments) for fragments in fragment_lists]
    wrapper = from_json(to_json(induce_wrapper(*sources)))
    for source in sources:
        assert main_text(parse_page(source), wrapper).count("b") <= source.count("b")


def test_extracts_articles_from_all_layouts(spark, either_way, small_batches):
    rng = random.Random(1)
    sites = [
        (f"site{i}.example", layout)
        for i, layout in enumerate(LAYOUTS)
        for _ in range(40)
    ]
    sites += [
        ("mixed.example", layout)
        for layout in ("semantic", "meaningless names")
        for _ in range(100)
    ]
    cases = [
        (f"https://{host}/{rng.random()}", *make_page_and_text(layout, rng))
        for host, layout in sites
    ]
    rng.shuffle(cases)
    extracted_df = extract_main_text(pages(spark, [case[:2] for case in cases]))
    assert values(extracted_df, "text") == [text for _, _, text in cases]


def test_boilerplate_is_removed_from_unseen_page_only_with_host_wrapper(spark):
    rng = random.Random(2)
    (unseen_page, expected_text), *training_examples = (
        make_page_and_text("no names", rng) for _ in range(9)
    )
    wrappers_df = infer_wrappers(
        pages(
            spark,
            [
                ("http://user@WWW.Site.example:80/a", page)
                for page, _ in training_examples
            ],
        )
    )
    assert [
        (row.host, from_json(row.wrapper).pages) for row in wrappers_df.collect()
    ] == [("site.example", 8)]
    pages_df = pages(
        spark,
        [
            ("https://site.example/new", unseen_page),
            ("https://other.example/", unseen_page),
        ],
    )
    with_wrapper, without_wrapper = values(
        extract_main_text(pages_df, wrappers=wrappers_df), "text"
    )
    assert with_wrapper == expected_text and BOILERPLATE_TEXT in without_wrapper


def test_outlier_pages_do_not_turn_boilerplate_into_slot():
    rng = random.Random(3)
    cases = [make_page_and_text("meaningless names", rng) for _ in range(50)]
    outlier_pages = [
        page.replace(BOILERPLATE_TEXT, random_text(rng, 5)) for page, _ in cases[:20]
    ]
    wrapper = induce_wrapper(*outlier_pages, *(page for page, _ in cases))
    assert all(main_text(parse_page(page), wrapper) == text for page, text in cases)


def test_handles_edge_case_rows(spark):
    paragraphs = [f"paragraph {i}" for i in range(30_000)]
    cases = [
        ("http://a.example/", None, ""),
        ("http://a.example/", "", ""),
        (None, "<p>no address", "no address"),
        (":::", "<p>bad address", "bad address"),
        *[("http://copies.example/", "<nav>menu</nav><div><p>same</p></div>", "same")]
        * 5,
        (
            "http://a.example/long",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:2] for case in cases]), "text")
    )
    assert_same_rows(extracted_df.select("url", "html", "text"), cases)
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_page_texts_extracts_article_from_every_sample_page(spark, data_dir):
    extracted_rows = collect_by_key(queries.page_texts(spark, data_dir))
    source_rows = read_rows_by_key(data_dir, "pages")
    assert set(extracted_rows) == set(source_rows)
    for key, row in extracted_rows.items():
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", source_rows[key]["html"], re.DOTALL)[
                1
            ],
        )
        expected_text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            source_rows[key]["url"],
            expected_text,
            len(expected_text),
        )
