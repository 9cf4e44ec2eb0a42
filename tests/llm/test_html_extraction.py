import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, load_sample_rows, with_extra_columns
from tests.support import assert_same_rows, data_dir
from tillscope.llm import html_extraction, queries
from tillscope.llm.html_extraction import (
    LABELLED_PAGE_SCHEMA,
    Weights,
    best_subsequence,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_training_examples,
    select_main_text,
)
from tillscope.llm.html_practice import build_labelled_pages

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 14)
EXPECTED_TEXT = f"Title {FIRST} {SECOND} End."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
LINKS = "<ul>" + "<li><a href='/'>home page</a></li>" * 5 + "</ul>"
COMMENTS = f"<div><b>someone</b><p>{NOISE}</p></div>" * 12
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><main><article><h1>Title</h1>{BODY}</article>{COMMENTS}</main>",
    "named": f"<div id=topMenu>{NOISE}</div><div><h1>Title</h1>{BODY}</div><div class='comments'>{NOISE * 30}</div>",
    "nameless": f"<div>{LINKS}</div><div>{NOISE}</div><div><h1>Title</h1>{BODY}</div><div>{COMMENTS}</div>",
    "title outside the body": f"<div>{NOISE}</div><div><h1>Title</h1><div>{BODY}</div></div><div>{NOISE}</div>",
    "in parts": f"<div><h1>Title</h1><div class=k7><p>{FIRST}</div><div class=k7><p>{SECOND}<p>End.</div></div>{NOISE}",
    "with a lead": f"<p>{NOISE}<div><h1>Title</h1><p>{FIRST}<div class=post-body><p>{SECOND}<p>End.</div></div>",
    "short": f"<div id=content><h2>Title</h2>{BODY}</div><div><p>{NOISE * 15}</div>",
    "table": f"<table><tr><td>{LINKS}<td>Title<br>{FIRST}<br>{SECOND}<br>End.<tr><td>{NOISE}</table>",
    "paragraphs as divs": f"<div>{NOISE}</div><div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div>{NOISE}</div>",
    "interrupted": f"<article><header><h1>Title</h1></header><p>{FIRST}<div class='ad-slot'><p>{NOISE}</div>{LINKS}"
    f"<form>{NOISE}</form><p hidden>{NOISE}<p>{SECOND}<aside>{NOISE}</aside><p>End.<footer>{NOISE}</footer></article>",
    "wrapped": f"<form><div class='sidebar-layout'><div><h1>Title</h1>{BODY}</div><aside>{NOISE}</aside></div></form>",
    "teasers": f"<article><h2>Other</h2>{NOISE}</article><article><h1>Title</h1>{BODY}</article><article>{NOISE}",
    "unclosed": f"<NAV>{LINKS}</NAV></b></div><ARTICLE><H1>Title</H1><P><b>{FIRST}<P>{SECOND}<P>End.<a href='x",
    "named wrapper": f"<div class='layout no-sidebar'><article><h2>Title</h2>{BODY}</article></div><footer>{NOISE}",
    "page-wide form": f"<form><nav>{LINKS}</nav><article><h2>Title</h2>{BODY}</article><div>{NOISE}</div></form>",
    "misleading class": f"<h1>Title</h1><article class='post comments-open'>{BODY}</article>",
    "read next": f"<div class='post-content'><h2>Title</h2>{BODY}</div><article><h2>Read next</h2><p>{NOISE}</article>",
    **{
        name: f"<article><h1>Title</h1><p>{FIRST}<section id='{name}'><p>{SECOND}</section><p>End.</article>"
        for name in ("discussion", "related-work", "Social_history")
    },
}


@pytest.fixture(scope="module")
def weights(spark):
    labelled_pages = label_by_markup(
        queries.read_table(spark, data_dir("sf0.01"), "pages")
    )
    return fit_weights(labelled_pages.union(build_labelled_pages(spark)))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_subsequence_matches_brute_force(scores):
    spans = [
        slice(start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[best_subsequence(scores)]) == max(
        sum(scores[span]) for span in spans
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(weights, layout):
    assert select_main_text(LAYOUTS[layout], weights) == EXPECTED_TEXT


def test_ablating_weights_or_subsequence_search_degrades_extraction(
    weights, monkeypatch
):
    def count_errors(model_weights):
        return sum(
            select_main_text(html, model_weights) != EXPECTED_TEXT
            for html in LAYOUTS.values()
        )

    untrained = Weights.of({})
    assert count_errors(weights._replace(content=untrained.content)) >= 8
    assert count_errors(weights._replace(furniture=untrained.furniture)) >= 1
    monkeypatch.setattr(html_extraction, "best_subsequence", lambda scores: slice(None))
    assert count_errors(weights) >= 8


def test_handles_html_entities_whitespace_and_inline_markup(weights):
    html = """<title>no</title><script>"<article>"</script><article><p>a&amp;b&nbsp;\n 1 < 2 &lt;i&gt;<!-- <p>no -->
        <p title="x > y">un<i>bro</i>ken<br>&#x1F600;&#0000000065;<style>p{}</style></article>"""
    assert select_main_text(html, weights) == "a&b 1 < 2 <i> unbroken 😀A"


def test_weights_are_learned_from_labels(spark):
    html = f"<div><p>{FIRST}</p><blockquote>{NOISE}</blockquote></div>"
    for end_marker, expected in [
        ("<blockquote>", FIRST),
        ("</div>", f"{FIRST} {NOISE}"),
    ]:
        rows = [(html, 5, html.index(end_marker), [])] * 300 + [
            (None, 0, 1, []),
            (html, None, 9, None),
        ]
        assert (
            select_main_text(
                html, fit_weights(spark.createDataFrame(rows, LABELLED_PAGE_SCHEMA))
            )
            == expected
        )


def test_boilerplate_is_learned_from_labels():
    html = f"<div><p>{FIRST}</p><aside>{NOISE}</aside><p>{SECOND}</p></div>"
    for boilerplate_offsets, expected_aside in [
        ([html.index("<aside>")], ""),
        ([], f"{NOISE} "),
    ]:
        trained_weights = Weights.of(
            Counter(
                [*extract_training_examples(html, 5, len(html), boilerplate_offsets)]
                * 300
            )
        )
        assert (
            select_main_text(html, trained_weights)
            == f"{FIRST} {expected_aside}{SECOND}"
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <!-- = ' & &# / p li td tr a h1 article nav script body x".split()
            + [" "]
        )
    )
)
def test_malformed_html_yields_whitespace_normalised_text(weights, fragments):
    text = select_main_text("".join(fragments), weights)
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark, weights):
    long_text = generate_text(5, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    cases += [
        ("<div>" * 20_000 + long_text, long_text),
        ("<p>&#" + "9" * 9000, "\ufffd"),
        ("<a " * 20_000, ""),
    ]
    pages = with_extra_columns(
        spark.createDataFrame([(html,) for html, _ in cases], "html string"),
        "text",
        "n_chars",
        "note",
    )
    assert label_by_markup(pages).isEmpty()
    assert_same_rows(
        extract_main_text(pages, weights),
        [(html, text, len(text), "extra") for html, text in cases],
    )
    assert (
        extract_main_text(pages.limit(0), fit_weights(label_by_markup(pages))).collect()
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for page in load_sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir("sf0.01")), expected)
