"""Test main text extraction with and without semantic markup. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.html.main_text import extract_main_text, main_text
from tests.builders import create_df
from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns

FIRST_PARAGRAPH = (
    "The river rose in the night and by the morning it had reached the old mill. " * 3
).strip()
SECOND_PARAGRAPH = (
    "Das Wasser stand bis zu der Brücke, und die Leute gingen nicht hinaus. " * 3
).strip()
ASIDE = (
    "This is what one of the readers had to say about it, and it was not brief. " * 3
).strip()
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>World news</a></ul>"
KEYWORDS = "cheap flights hotels deals insurance loans casino bonus pills watches replica outlet"
BODY = f"<p>Tuesday.<p>{FIRST_PARAGRAPH}<h2>Later</h2><p>It fell.<p>{SECOND_PARAGRAPH}<p>The end."
STORY = f"<h1>Flood</h1>{BODY}"
EXPECTED_BLOCKS = [
    "Flood",
    "Tuesday.",
    FIRST_PARAGRAPH,
    "Later",
    "It fell.",
    SECOND_PARAGRAPH,
    "The end.",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}
        <footer>Share this</footer></article><section><p>{ASIDE}</section></main>
        <aside><p>{ASIDE}</aside><form><p>{ASIDE}<input></form>""",
    "class names": f"""<div id=siteHeader>Site</div><div class="cookie-notice">{ASIDE}</div>
        <div class="post tag-cookies">{STORY}<div class=ad>{ASIDE}</div></div>
        <div id=comments><article><p>{ASIDE}</article></div>""",
    "no hints": f"""<div>Site</div>{LINKS}<div>{STORY}</div><div><h3>More</h3>{LINKS}</div>
        <div>{KEYWORDS}</div><div>&copy; Site</div>""",
    "unnamed prose": f"""<div class=c1>{ASIDE}</div>{LINKS}<div class=c2>{ASIDE[:90]}</div>
        <div class=c3>{STORY}</div><div class=c4><h3>Views</h3><div><b>Jo</b><p>{ASIDE}</div></div>
        <div class=c5><p>{ASIDE}</p>{LINKS}</div><div class=c6><p>{ASIDE}</div>""",
    "table": f"<table><tr><td>Menu{LINKS}<td>{STORY}<td>Offers{LINKS}<tr><td>Imprint</table>",
    "sections": f"{LINKS}<section>{STORY.replace('<h2>', '</section><section><h2>')}</section>",
    "all in a form": f"<form>{LINKS}<div>{STORY}</div><div class=sidebar>{ASIDE}</div></form>",
    "articles around": f"""<article><header><h1>Flood</h1></header><div itemprop=articleBody>{BODY}
        </div><article><p>{ASIDE}</article></article><article><h2>Next</h2><p>{ASIDE}</article>""",
    "header of a post": f"{LINKS}<div><div class=post-header><h1>Flood</h1></div>{BODY}</div>",
    "teasers": f"<div>{STORY}</div>{LINKS}<article><p>Next week</article>{LINKS}",
    "links inside": f"<article>{STORY}<div><h3>Read also</h3>{LINKS}</div></article>",
    "title outside": f"<h1>Flood</h1><article>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body class=nav>{LAYOUTS[layout]}"
    assert main_text(page).split("\n\n") == EXPECTED_BLOCKS


def test_classifies_short_blocks_by_adjacent_blocks():
    page = f"{LINKS}<div>Short</div>{LINKS}<div>{FIRST_PARAGRAPH}</div><div>Short</div><div>{SECOND_PARAGRAPH}</div>"
    assert main_text(page).split("\n\n") == [FIRST_PARAGRAPH, "Short", SECOND_PARAGRAPH]


def test_classifies_similar_length_blocks_by_stop_word_and_link_density():
    spam = " ".join([KEYWORDS] * 3)
    link_block = f"<a href=x>{ASIDE}</a>"
    page = "".join(
        f"<div>{block}</div>"
        for block in (FIRST_PARAGRAPH, spam, link_block, SECOND_PARAGRAPH)
    )
    assert main_text(page).split("\n\n") == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p> </p>", "a b c"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &am &copy",
            "<b> &amp; ééé &am ©",
        ),
        (
            "<p>in<B>line</b> <a href='x>y' title=\"<p>\">l</a>ink 1 < 2",
            "inline link 1 < 2",
        ),
        ("<p>one<br>two<br> <br/>three", "one two\n\nthree"),
        ("<p>a<script>x='</p>'</script><!-- <p> -->b<style>p{}</style><svg/>c", "abc"),
        ("<p>a<span hidden>b</span><i style='display: none'>c</i></div></b>d", "ad"),
        (
            "<p><b>open<p>again<ul><li>one<li>two</ul>tail",
            "open\n\nagain\n\none\n\ntwo\n\ntail",
        ),
        (
            "<header><h1><a href=x>Title</a></h1></header><p>text<!-- cut",
            "Title\n\ntext",
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
    ],
    ids=range(9),
)
def test_decoding_and_whitespace_match_browser_rendering(markup, text):
    assert main_text(f"<article>{markup}") == text


def test_keeps_short_and_unknown_language_articles():
    assert (
        main_text(f"{LINKS}<div><h1>Note</h1><p>Closed.</div>{LINKS}")
        == "Note\n\nClosed."
    )
    assert (
        main_text(f"{LINKS}<div><p>{'水' * 200}<p>河</div>{LINKS}")
        == f"{'水' * 200}\n\n河"
    )
    assert main_text(LINKS) == ""


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a ", "<!--", "</b>", "<a b='", "<script ", "<p><b>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.thread_time()
    main_text(unit * 50_000)
    assert time.thread_time() - start_time < 5


FUZZ_FRAGMENTS = [
    *"<>/='\" &#;!-ap",
    "<p>",
    "</p>",
    "<a>",
    "<td>",
    "<li>",
    "<article>",
    "<form>",
    FIRST_PARAGRAPH,
]


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)).map("".join))
def test_normalizes_block_whitespace_for_arbitrary_markup(page):
    assert all(
        block == " ".join(block.split()) for block in main_text(page).split("\n\n")
    )


@pytest.mark.parametrize("n_rows", [5, 0])
def test_extracts_text_for_every_row(spark, n_rows):
    cases = [(None, ""), ("", ""), *[(f"<p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH)] * 2]
    cases = [
        *cases,
        (f"<p>{FIRST_PARAGRAPH}" * 9000, "\n\n".join([FIRST_PARAGRAPH] * 9000)),
    ][:n_rows]
    input_rows = [(None, html, "old") for html, _ in cases]
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string, text string", input_rows)
    )
    assert_rows(extract_main_text(pages)["html", "text"], cases)
