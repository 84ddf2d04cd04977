"""Tests for main text extraction. All pages and reader comments here are synthetic."""

import html
import math
import re

import pytest

from freshet.llm import queries
from freshet.llm.main_text import composite_density, extract_main_text, main_text
from tests.llm.texts import generate_text, read_test_rows
from tests.support import create_df, collect_sorted_rows, get_test_data_dir

BLOCKS = ["A headline", generate_text(1, 60), "Short.", generate_text(2, 40)]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 3)}</a>' for i in range(8))
COMMENTS = "".join(
    f"<div><b>reader {i}</b><p>{generate_text(i, 90)}</p></div>" for i in range(5)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE}</article><footer>Legal</footer>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div><ul>{LINKS}</ul></div></div><div>Legal</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Legal</table>",
    "longer comments": f'<div class="post">{ARTICLE}</div><div id="comments">{COMMENTS}</div>',
    "inner furniture": f'<main>{ARTICLE}<div class="ad-box">Buy</div><ul>{LINKS}</ul><form>Mail<input></form></main>',
    "wrapped in a form": f'<form><div class="has-sidebar">{ARTICLE}</div><aside>{generate_text(3, 30)}</aside></form>',
    "unnamed comments": f"<div>{ARTICLE}</div><div><h3>{generate_text(4, 2)}</h3>{COMMENTS}</div>",
    "comments within": f"<article>{ARTICLE}<div><h2>2 Comments</h2><p>{generate_text(4, 200)}</p></div></article>",
    "comments as articles": f"<article>{ARTICLE}<article><p>{generate_text(4, 20)}</p></article></article>",
    "unnamed advert and notice": f'<div>{ARTICLE}<div class="x7">Try <a href="/">it</a></div><div>© 2024</div></div>',
    "longer unnamed sidebar": f'<div class="a">{ARTICLE}</div><div class="b"><p>{generate_text(4, 150)}</p></div>',
    "headline in a header": "<div><header>"
    + ARTICLE.replace("</h1>", "</h1></header>")
    + "</div>",
    "headline in a box": '<div><div>{}</h1></div><div class="x">{}</div></div>'.format(
        *ARTICLE.split("</h1>")
    ),
    "unseen parts": f'<title>T</title><script>"</p>"</script><div>{ARTICLE}<p hidden>No</p><!-- no --></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    assert (
        main_text(f"<html><body>{LAYOUTS[layout]}</body></html>").split("\n") == BLOCKS
    )


def test_handles_entities_whitespace_inline_markup_and_unclosed_tags():
    page = "<article><p> Fish &amp;\n chips&#33; <b>Bo</b>ld <a href=x>link</a><p>&lt;p&gt;<ul><li>one<li>two</ul>"
    assert main_text(page) == "Fish & chips! Bold link\n<p>\none\ntwo"


def test_keeps_article_content_resembling_comments_or_ads():
    terms = "<ul><li><b>One:</b> first<li><b>Two:</b> second</ul>"
    sections = "".join(
        f'<section><h2 class="t">Part {n}</h2><p>See <a href=x>this</a>.</p></section>'
        for n in (1, 2)
    )
    extra_blocks = [
        "One: first",
        "Two: second",
        "Part 1",
        "See this.",
        "Part 2",
        "See this.",
        "Ends in a link",
    ]
    page = f"<div>{ARTICLE}{terms}<div>{sections}</div><p>Ends in <a href=x>a link</a></p></div>"
    assert main_text(page).split("\n") == BLOCKS + extra_blocks
    assert main_text(f"<h1>A thread</h1><div>{COMMENTS}</div>").count("reader") == 5


def test_composite_density_matches_formula_and_penalizes_links():
    log_base = math.log(200 / 180 * 20 + 0.25 * 200 + math.e)
    assert composite_density(200, 20, 4, 2, 0.25) == pytest.approx(
        50 * math.log(10 * 2, log_base)
    )
    assert composite_density(200, 200, 4, 4, 0.25) == 0


def test_page_texts_extracts_article_from_every_page(spark):
    def extract_article(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in re.split("</?(?:p|h1)>", inner_html)
        ]
        return "\n".join(" ".join(block.split()) for block in blocks if block.strip())

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_test_rows("sf0.01", "pages")
    ]
    assert collect_sorted_rows(
        queries.page_texts(spark, get_test_data_dir("sf0.01"))
    ) == sorted((*row, len(row[2])) for row in expected)


def test_handles_edge_case_pages_duplicates_and_column_name_collision(spark):
    long_text = generate_text(0, 150_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("bare words", "bare words"),
        ("bare words", "bare words"),
        ("</div><![odd]><p>broken", "broken"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{long_text}</p>", long_text),
    ]
    pages = create_df(
        spark,
        "id int, html string, text int",
        [(n, page, 0) for n, (page, _) in enumerate(cases)],
    )
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (n, *case) for n, case in enumerate(cases)
    ]
    assert collect_sorted_rows(extract_main_text(pages.limit(0))) == []
