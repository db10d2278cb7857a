import html
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from airtally.llm import queries
from airtally.llm.corpus import read_table
from airtally.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    learn_weights,
    extract_page_text,
)
from airtally.llm.min_cut import find_source_side
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, collect_by_id, generate_text

# All HTML pages in this module are synthetic test data.
FIRST = generate_text(1, 48)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 64)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href='/a>b'>News and more</a></ul>"


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return learn_weights(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_finds_minimum_cost_labelling(seed):
    rng = random.Random(seed)
    node_scores = [rng.randint(-6, 6) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 4)) for _ in range(12)]

    def compute_cut_cost(source_side):
        unary_cost = sum(
            max(-score if node in source_side else score, 0)
            for node, score in enumerate(node_scores)
        )
        return unary_cost + sum(
            capacity
            for a, b, capacity in edges
            if (a in source_side) != (b in source_side)
        )

    subsets = [
        set(subset) for size in range(9) for subset in combinations(range(8), size)
    ]
    assert find_source_side(node_scores, edges) == min(subsets, key=compute_cut_cost)


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1><p>{NOISE}</header><nav>{MENU_HTML}</nav><div id=cookieNotice><p>{NOISE}</div>
        <main><article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot">{NOISE}</div><ul><li>Short</ul>
        <p>{SECOND}<p><a href=/next>Read the next story</a><footer>Tags</footer></article>
        <section class=comments><article><p>{NOISE}</p></article></section><form><p>{NOISE}</p></form></main>
        <aside><p>{NOISE}</aside><div><p>{NOISE}</div><footer>{NOISE}</footer>""",
        f"""<body class=sidebar-left><div class="wrap has-sidebar"><div id=header>Site</div>
        <div class=post><h2>Title</h2><div>{FIRST}</div><div>Short</div><div>{SECOND}</div></div>
        <div class=sidebar2><p>{NOISE}</div></div>""",
        f"""<div>{MENU_HTML}</div><div><div><h1>Title</h1><p>{FIRST}</p><p>Short</p><p>{SECOND}</p></div></div>
        <div>{MENU_HTML}<div>All our pages are made with great care.</div>{MENU_HTML}</div>""",
        f"""<div>{generate_text(4, 8)}</div><div><div><h1>Title</h1><p>{FIRST}</p><ul><li>Short</ul><div>{SECOND}</div></div>
        <div><h3>Two remarks</h3><div><b>Ana</b><p>{generate_text(5, 8)}</div><div><b>Bo</b><p>{generate_text(6, 16)}</div>""",
        f"""<form><div id=main><header><p>{NOISE}</header><article><h1>Title</h1><p>{FIRST}<p>Short<p>{SECOND}
        <div class=commentlist><p>{NOISE}</div></article><div><p>{NOISE}</div></div></form>""",
    ],
    ids=["landmarks", "class names", "no hints", "unmarked comments", "wrappers"],
)
def test_extracts_article_from_different_layouts(learned, page):
    assert (
        extract_page_text(page)
        == extract_page_text(page, learned)
        == f"Title {FIRST} Short {SECOND}"
    )


def test_keeps_short_line_only_between_content_blocks():
    page = f"<p>{FIRST}</p><div>Short</div><p>{SECOND}</p><div>Short</div>"
    assert extract_page_text(page) == f"{FIRST} Short {SECOND}"


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<title>No</title><ARTICLE><script>var a="</p><p>no";</script><style>p{}</style><!-- <p>no -->
    <p title="a>b"> Fish\n&amp;\t<b>ch</b>ips&#33;<br>1 < 2 &lt;p&gt;</span></div><span hidden><span>no</span>no</span>
    <table><tr><td>&eacute;<td>x</table><button>No</button><svg/><p>cut <i class="""
    assert extract_page_text(page) == "Fish & chips! 1 < 2 <p> é x cut"


def test_handles_long_deeply_nested_and_malformed_pages_without_truncation():
    assert extract_page_text("<article>" + "<div>word" * 30_000) == " ".join(
        ["word"] * 30_000
    )
    assert (
        extract_page_text("<article>a" + '<b x="' * 50_000)
        == extract_page_text("<article>a" + "<!--" * 50_000)
        == "a"
    )
    assert extract_page_text("<article>a&#" + "9" * 5000 + ";") == "a�"


def test_handles_edge_case_rows_and_empty_input(spark):
    page = f"<article><p>{FIRST}"
    rows = [
        (1, "u", page),
        (1, "u", page),
        (None, None, page),
        (2, None, None),
        (3, "v", ""),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "text", "lot")}
    )
    assert learn_weights(pages_df) == learn_weights(pages_df.limit(0)) == PRIOR_WEIGHTS
    assert Counter(map(tuple, extract_main_text(pages_df).collect())) == Counter(
        (page_id, url, FIRST if page_html else "") for page_id, url, page_html in rows
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def extract_article_words(page):
    return html.unescape(
        re.sub("<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1])
    ).split()


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    articles = {
        row.page_id: " ".join(extract_article_words(row.html))
        for row in read_table(spark, sample_dir, "pages").collect()
    }
    actual = collect_by_id(queries.page_texts(spark, sample_dir), "text", "n_chars")
    assert actual == {page_id: (text, len(text)) for page_id, text in articles.items()}


def test_accuracy_on_held_out_pages_without_semantic_markup(spark, small_dir, learned):
    actual, expected = Counter(), Counter()
    for row in read_table(spark, small_dir, "pages").collect():
        stripped_html = re.sub(
            "<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", row.html
        )
        actual.update(
            (row.page_id, word)
            for word in extract_page_text(stripped_html, learned).split()
        )
        expected.update((row.page_id, word) for word in extract_article_words(row.html))
    assert learned != PRIOR_WEIGHTS
    assert (actual & expected).total() > 0.97 * max(actual.total(), expected.total())
