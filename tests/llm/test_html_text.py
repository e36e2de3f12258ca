"""Tests for HTML text extraction. The malformed markup is synthetic."""

import html
import random
import re

import pytest

from phraselight.llm import plans
from phraselight.llm.html_text import extract_text, render_page
from tests.comparing import assert_same_rows
from tests.llm.helpers import table, add_conflicting_columns

LAYOUT_CASES = {
    "<h1>A</h1><p>b  \n c<p>d<br>e<br><br>f<div>g</div><div>h</div>": (
        "A\n\nb c\n\nd\ne\n\nf\n\ng\nh"
    ),
    "wo<b>r</b>d <i> next</i>&nbsp;&amp;&#x41;&copy 1 < 2": "word next\xa0&A© 1 < 2",
    "<b>a<p>b</b>c</p>d</p>e": "a\n\nbc\n\nd\n\ne",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f": (
        "- a\n  9. b\n  10. c\n      d\n- e\n\nf"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e": "a\n  b\nc\n\n> d\n>\n> e",
    "x<pre>\n a  <b>b</b>\n\n c</pre>": "x\n\n a  b\n\n c",
    "<table><caption>T<tr><th>name<th>n<tr><td>語<td>10</table>": "T\nname | n\n語   | 10",
    "<table><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>e<td>f": (
        "a | b | d\n  | c |\n  | e     | f"
    ),
    "<table>out<tr><td><table><td>a<td>b</table><td>c</table><td>d": "out\na | b | c\n\nd",
    "a<script>x='</p>'</script><!-- c --><style>p{}</style><template><p>t</template>b": "ab",
    "<![if x]>a<?php ?><a title='>' HIDDEN href=x/>c</a>b<!-- <p>d": "ab",
    "<p hidden>a<p>b<li hidden>c<li>d": "b\n\n- d",
    '<div style="color:red; DISPLAY : none"><p>a</div>b<dialog>c</dialog>': "b",
    '<i style="visibility:hidden">a<b style="visibility:visible">b</b></i>': "b",
    'a<span style="display:block">b</span><div style="display:inline">c</div>d': "a\nb\ncd",
    "<head><title>t</title><meta charset=x>a<br/>b<svg><title>i</title></svg><a href='": "a\nb",
}


@pytest.mark.parametrize("source", LAYOUT_CASES)
def test_renders_expected_layout(source):
    assert render_page(source)[1] == LAYOUT_CASES[source]


STYLED_HTML = (
    '<p class="note ad">a <b id=x class=on>b</b></p><span class=note>c</span><i>d</i>'
)
STYLESHEET_CASES = {
    "p{margin:0}": "a b\n\ncd",
    "/* i{display:none} */ @import 'x'; .ad, q { DISPLAY: none }": "cd",
    "SPAN.note{display:none} .AD{display:none}": "a b\n\nd",
    ".note.ad{display:block} .note{display:none}": "a b\n\nd",
    "#x{display:none} b.on{display:inline}": "a\n\ncd",
    "i{display:none} i{display:block}": "a b\n\nc\nd",
    "b{display:none !important} #x{display:inline}": "a\n\ncd",
    "p{visibility:hidden} .on{visibility:visible}": "b\n\ncd",
    "i{display:inherit}": "a b\n\ncd",
    "@media print{p{display:none}} div i, b:hover, span[x]{display:none}": "a b\n\ncd",
    "div :is(q, i, u){display:none}": "a b\n\ncd",
    ".note{display:none} @media (min-width:9em){.ad{display:block}}": "a b\n\nd",
    "i{display:none} .open > i{display:block}": "a b\n\ncd",
    "}} i{display:none} b{display:none": "a b\n\nc",
}


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheets_apply_regardless_of_position(sheet):
    style = f"<style>{sheet}</style>"
    assert (
        render_page(style + STYLED_HTML)[1]
        == render_page(STYLED_HTML + style)[1]
        == STYLESHEET_CASES[sheet]
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        "<style media=print>%s</style>",
        "<!-- <style>%s</style> -->",
        "<noscript><style>%s</style></noscript>",
        "<template><style>%s</style></template>",
    ],
)
def test_ignores_inactive_stylesheets(wrapper):
    assert render_page(wrapper % "p{display:none}" + "<p>a")[1] == "a"


def test_only_important_rules_override_inline_styles():
    sheet = "<style>#a{display:none} #b{display:none!important}</style>"
    body = "<p id=a style=display:block>a<p id=b style=display:block>b"
    assert render_page(sheet + body)[1] == "a"


def test_scales_to_many_css_rules_and_elements():
    sheet = "".join(f".row.n{i}{{display:none}}" for i in range(0, 40_000, 2))
    body = "".join(f"<p class='row n{i}'>{i}" for i in range(40_000))
    visible_words = render_page(f"<style>{sheet}</style>{body}")[1].split()
    assert visible_words == [str(i) for i in range(1, 40_000, 2)]


def test_malformed_html_does_not_drop_or_duplicate_words():
    rng = random.Random(5)
    tags = "p div b a ul ol li table tr td th caption tbody pre br h1 h2 dd select option".split()
    for _ in range(300):
        parts = (
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{i} " for i in range(80)
        )
        word_ids = re.findall(r"w(\d+)", render_page("".join(parts))[1])
        assert sorted(map(int, word_ids)) == list(range(80))


@pytest.mark.parametrize(
    "opening", ["<b>", "<div>", "<ul><li>", "<table><td>", "<td colspan=99>"]
)
def test_deep_nesting_preserves_text(opening):
    source = "<table>" + f"{opening}x " * 3000 + "<script>x</script>&#" + "1" * 5000
    assert render_page(source)[1].count("x") == 3000


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", "<a x='", "<script>", "</"])
def test_unterminated_markup_is_not_rescanned(unfinished):
    assert render_page("kept" + unfinished * 500_000)[1] == "kept"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A\nB </title>c"),
        (4, "<p>x" * 100_000),
        (2, ""),
    ]
    pages_df = table(spark, rows, "page_id bigint, html string")
    long_text = "\n\n".join("x" * 100_000)
    assert_same_rows(
        extract_text(add_conflicting_columns(pages_df, "text title page")),
        [
            (1, None, ""),
            (2, None, ""),
            (None, "A B", "c"),
            (4, None, long_text),
            (2, None, ""),
        ],
    )
    assert extract_text(pages_df.filter("page_id = 9")).collect() == []


def test_plan_preserves_all_words_in_sample_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = {
        row.page_id: row.text for row in plans.page_texts(spark, data_dir).collect()
    }
    for page in plans.read_table(spark, data_dir, "pages").collect():
        body = html.unescape(re.sub(r"<[^>]*>", " ", page.html.partition("<body>")[2]))
        assert re.sub(r"(?m)^- ", "", texts[page.page_id]).split() == body.split()
