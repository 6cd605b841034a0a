"""Tests for main text extraction from synthetic HTML layouts, some deliberately malformed."""

import math

import pytest

from payloom.llm.extraction import (
    compute_densities,
    extract_main_text,
    html_to_main_text,
)
from payloom.llm.markup import parse_page
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan

PAGE = "page_id long, url string, html string"
BLOCKS = [generate_text(0, 60), "Short.", generate_text(1, 40), generate_text(2, 80)]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 3)}</a>" for i in range(9))
    + "</ul>"
)
NOISE = "".join(f"<p>{generate_text(('noise', i), 90)}</p>" for i in range(9))

HTML_LAYOUTS = {
    "marked by elements": f"""<head><title>t</title><style>p {{}}</style></head><header>
        <h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article><header><h1>Title</h1></header>{BODY}
        <aside>{NOISE}</aside><form><label>Name</label><input></form><footer>by</footer></article>
        <section id="comments"><article>{NOISE}</article></section></main><footer>end</footer>""",
    "marked by classes": f"""<div class="page has-sidebar"><div id="cookieNotice">{NOISE}</div>
        <div class="post"><h1>Title</h1><div>{BODY}<div class="ad-slot">buy</div>{LINKS}</div></div>
        <div class="right_sidebar">{NOISE}</div><div hidden>{NOISE}</div></div>""",
    "not marked": f"""<div>{LINKS}</div><div>{generate_text(5, 12)}</div><div><h1>Title</h1>{BODY}</div>
        <div><p>{generate_text(6, 8)} <a href="/">more</a></p>{LINKS}</div><div>{generate_text(7, 9)}</div>""",
    "not marked and without a top heading": f"""<div>{LINKS}</div><div><h2>Title</h2>{BODY}</div>
        <div>{generate_text(7, 9)}</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>{generate_text(8, 7)}</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "wrapped in a misleading class": f'<div class="sidebar-left">{LINKS}<h1>Title</h1>{BODY}</div>',
    "unmarked comments": f"<div><h1>Title</h1>{BODY}<div><h3>9 Comments</h3>{NOISE}</div></div>",
    "in sections": f"""{LINKS}<div><h1>Title</h1>
        <div><p>{BLOCKS[0]}<p>{BLOCKS[1]}<p>{BLOCKS[2]}</div><div><p>{BLOCKS[3]}</div></div>""",
    "broken": f"""</div></p><![x]><script>"</p><p>no"</script><!-- <p>no --><article><h1>Title</h1>
        <p><b>{BLOCKS[0]}<br>{BLOCKS[1]}<p><i>{BLOCKS[2]}</b></span><p>{BLOCKS[3]}""",
}


@pytest.mark.parametrize("layout", HTML_LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert html_to_main_text(HTML_LAYOUTS[layout]).split("\n") == ["Title", *BLOCKS]


def test_extracts_single_paragraph_and_drops_unmarked_notice():
    page = (
        f"{LINKS}<div><p>{BLOCKS[0]}</p></div><div>{generate_text('notice', 9)}</div>"
    )
    assert html_to_main_text(page) == BLOCKS[0]


def test_decodes_html_entities_and_collapses_whitespace_within_blocks():
    page = "<article><p> a&amp;b\n\t&lt;c&gt; <b>&#x1F642;</b>d <a href=/>&eacute;</a> </p>"
    assert html_to_main_text(f"{page}<p> <ol><li>1") == "a&b <c> 🙂d é\n1"


def test_text_density_matches_formula_and_sums_over_children():
    nodes, _ = parse_page(
        f"<div><p>{'x' * 90}<a>{'y' * 10}</a><b></b></p><p><a>{'z' * 100}</a></div>"
    )
    _, parent, mixed, link_only = compute_densities(nodes).values()
    log_base = math.log(100 / 90 * 10 + 110 / 200 * 100 + math.e)
    assert mixed.density == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, log_base)
    )
    assert (link_only.density, parent.density_sum) == (0, mixed.density)


def test_extracts_edge_case_pages_without_shuffle(spark):
    long_text = generate_text("long", 100_000)
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{NOISE}</nav>{LINKS}": "",
        "bare 🙂": "bare 🙂",
        f"<p>{long_text}": long_text,
        "<div>" * 20_000 + "deep": "deep",
        f"<p>a&#{'9' * 5_000};": "a�",
        "<article>first</article><article>other</article>": "first",
    }
    rows = [(None, None, html) for html in text_by_html] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGE)).selectExpr(
            "*", "1 AS text"
        )
    )
    expected = [
        (None, None, text_by_html[html], len(text_by_html[html]), "extra")
        for *_, html in rows
    ]
    assert_rows_equal(
        extracted_df.select("page_id", "url", "text", "n_chars", "`a.b`"), expected
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(make_df(spark, [], PAGE)).isEmpty()
