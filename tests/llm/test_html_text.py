"""Tests for extracting the same synthetic article from different HTML page layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table
from wearcast.llm import jobs
from wearcast.llm.html_text import extract_articles
from wearcast.llm.tag_paths import extract_main_text
from wearcast.sources.tables import read_table

FIRST_PARAGRAPH = (
    "The pump ran hot for days, yet nobody noticed. " * 4 + "Then it stopped."
)
LAST_PARAGRAPH = (
    "Spare parts came late, as usual, and cost more. " * 3 + "Work went on."
)
ARTICLE = (
    f"<h1>Pump fails</h1><p>{FIRST_PARAGRAPH}<h2>What we <em>lea</em>rned</h2>"
    "<ul><li>Check oil<li>Listen</ul><p>Yes.</p>"
    "<blockquote><p>Heat &amp; noise &#8211; see\n <a href='/log'>the log</a>.</blockquote>"
    f"<div><pre>limit  = 85</pre></div><table><tr><td>Bearing<td>worn</table><p>{LAST_PARAGRAPH}</p>"
)
EXPECTED = (
    f"Pump fails\n{FIRST_PARAGRAPH}\nWhat we learned\nCheck oil\nListen\nYes.\n"
    f"Heat & noise – see the log.\nlimit = 85\nBearing\nworn\n{LAST_PARAGRAPH}"
)
HEAD = "<head><title>Pump fails | Works</title><style>p{}</style><script>'<p>x.'</script></head>"
MENU = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news, every day.</a></ul>"
)
USER_COMMENT = (
    "<p>Well, I always said so. Nobody listens to me, though. Great post, thanks!</p>"
)
FORM = (
    "<form><p>Sign up, today.</p><label>Mail</label><input><button>Go</button></form>"
)

PAGES = {
    "semantic": (
        f"{HEAD}<header><h1>Works</h1>{USER_COMMENT}</header><nav>{MENU}</nav><main><article>{ARTICLE}"
        f"<aside>{USER_COMMENT}</aside><footer>{USER_COMMENT}</footer></article><section id='comments'>"
        f"<article>{USER_COMMENT * 40}</article></section></main>{FORM}<footer>{USER_COMMENT}</footer>"
    ),
    "named boxes": (
        f"<div class='cookieNotice'>{USER_COMMENT}</div><div class='page has-sidebar'><div class='post'>"
        f"{ARTICLE}<div class='ad-slot'>{USER_COMMENT * 9}</div><p hidden>No.</p></div>"
        f"<div id='sidebar'>{USER_COMMENT * 20}</div></div>"
    ),
    "meaningless names": (
        f"{HEAD}<div class='q1'>{MENU}</div><div class='q2'>{USER_COMMENT}</div><div class='q3'>"
        f"{ARTICLE}<div class='q4'>Buy now, pay later.</div>"
        "<ol><li><a href='/x'>Read on.</a></ol></div>"
        f"<div class='q5'>{f'<div class=q6>{USER_COMMENT}</div>' * 25}</div>"
    ),
    "no names": "".join(
        f"<div>{section}</div>"
        for section in (MENU, USER_COMMENT * 2, ARTICLE, USER_COMMENT)
    ),
    "layout table": (
        f"{HEAD}<table><tr><td>{MENU}<td>{ARTICLE}<td>{USER_COMMENT * 2}<tr><td>All ours.</table>"
    ),
    "wrapped in furniture": (
        f"<form><div class='content-sidebar-wrap'><div>{ARTICLE}</div>{MENU}</div></form>"
    ),
    "split around an unmarked advert": (
        f"{HEAD}<div>{USER_COMMENT}</div><article><h1>Pump fails</h1><div><p>{FIRST_PARAGRAPH}</div>"
        f"<div class='q7'><p>Buy now.</p></div><div>{ARTICLE.partition(FIRST_PARAGRAPH)[2]}</div></article>"
    ),
    "headline apart": (
        f"{HEAD}<article><header><h1>Pump fails</h1><p>By us, today.</p></header>"
        f"<div class='entry-content'>{ARTICLE.partition('</h1>')[2]}</div></article>"
    ),
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(layout):
    assert extract_main_text(PAGES[layout]) == EXPECTED


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;![-x. ", "<p>", "</p>", "<a href>", "<td>", "<h1>", "</b>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    for line in extract_main_text("".join(fragments)).splitlines():
        assert line and line == " ".join(line.split())


def test_extract_articles_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{USER_COMMENT}</footer>", ""),
        ("plain \n text 😀", "plain text 😀"),
        ("<p>same<br>same<p>same", "same\nsame\nsame"),
        ("<p>1 < 2, cut short" + "<a href='x" * 50_000, "1 < 2, cut short"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<![odd[ x ]]>&#" + "9" * 5000 + ";&#xD800;", "��"),
        (f"<p>{FIRST_PARAGRAPH}" * 6000, "\n".join([FIRST_PARAGRAPH] * 6000)),
    ] * 2
    schema = "page_id bigint, url string, html string, text string"
    pages_df = table(spark, [(None, None, html, "clash") for html, _ in cases], schema)

    assert extract_articles(pages_df).collect() == [
        (None, None, text, len(text)) for _, text in cases
    ]
    assert extract_articles(table(spark, [], schema)).isEmpty()


def test_sample_page_articles_match_source_documents(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("text").collect()
    source_texts = {" ".join(text.split()) for (text,) in rows}

    for page in jobs.page_articles(spark, medium_dir).collect():
        assert " ".join(page.text.partition("\n")[2].split()) in source_texts
