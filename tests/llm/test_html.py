"""Tests for main text extraction on handwritten HTML layouts and generated pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.llm.html.extraction import extract_main_text, main_text
from starloom.llm.html.tree import PageTree
from starloom.llm.queries import page_texts
from tests.llm.support import make_df, read_parquet_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The harbour reopened on Monday, after a winter of repairs, and the first ferries left on time."
SECOND_PARAGRAPH = "Fishermen, who had moored up the coast, said that the new quay was worth the long wait."
COMMENT_TEXT = "Well, I think, as always, that this is far, far too late, and I have said so for years, to anyone. "
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
TOLD = f"{FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
COMMENT_THREAD = f"<p>{COMMENT_TEXT}</p>" * 5
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, also worth reading, from our archive</a>" * 8
    + "</ul>"
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>News</h1>{STORY}</article>"
        f"<aside><p>{COMMENT_TEXT}</p></aside></main><footer><p>{COMMENT_TEXT}</p></footer>",
        f"News {TOLD}",
    ),
    "nameless divs": (
        f"<div>{LINKS}</div><div><div>{STORY}</div></div><div>All rights reserved</div>",
        TOLD,
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br>Yes.<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        TOLD,
    ),
    "longer comments": (
        f"<div class=post>{STORY}</div><div id=comments>{f'<article><p>{COMMENT_TEXT * 9}</p></article>' * 30}</div>",
        TOLD,
    ),
    "interruptions": (
        f"<article><p>{FIRST_PARAGRAPH}</p><div class='inlineAd'>{COMMENT_TEXT}</div><script>a='</p>'</script><p>Yes.<p hidden>No."
        f"<form><p>{COMMENT_TEXT}</p><button>Go</button></form>{LINKS}<p>{SECOND_PARAGRAPH}<!-- x --></article>",
        TOLD,
    ),
    "split in siblings": (
        f"<div class=part><p>{FIRST_PARAGRAPH}</p></div><div class=cookie-notice>{COMMENT_TEXT}</div><h2>Yes.</h2>"
        f"<div class=part><p>{SECOND_PARAGRAPH}</p></div><div>Imprint</div>",
        TOLD,
    ),
    "sections": (
        f"<article><section><p>{FIRST_PARAGRAPH * 9}</section><section><p>End</section></article>",
        f"{FIRST_PARAGRAPH * 9} End",
    ),
    "headline beside": (
        f"<div><h1>News</h1><div class=text>{STORY}</div></div>",
        f"News {TOLD}",
    ),
    "misleading wrapper": (
        f"<form><div class=sidebar-left><div><h1>News</h1>{STORY}</div><div class=sidebar>{COMMENT_TEXT}</div></form>",
        f"News {TOLD}",
    ),
    "topics as classes": (
        f"<article class='post has-comments tag-social'>{STORY}</article>",
        TOLD,
    ),
    "nameless thread": (
        f"<div>{STORY}</div><div><h3>12 Comments</h3>{COMMENT_THREAD}</div>",
        TOLD,
    ),
    "thread in the article": (
        f"<article>{STORY}<section><h2>Kommentare (5)</h2>{COMMENT_THREAD}</section></article>",
        TOLD,
    ),
    "chapter about comments": (
        f"<article><section><h2>Comments</h2><p>{FIRST_PARAGRAPH}</section><section><h2>Loops</h2><p>{SECOND_PARAGRAPH}</section></article>",
        f"Comments {FIRST_PARAGRAPH} Loops {SECOND_PARAGRAPH}",
    ),
    "nested replies": (
        f"<article>{STORY}<section><article>{COMMENT_THREAD}</article></section></article>",
        TOLD,
    ),
    "nested body after a lead": (
        f"<article><h1>News</h1><p>{SECOND_PARAGRAPH}</p><article>{STORY}</article></article>",
        f"News {SECOND_PARAGRAPH} {TOLD}",
    ),
    "compound names": (
        f"<div class=commentary>{STORY}</div><div class=commentlist>{COMMENT_THREAD}</div>",
        TOLD,
    ),
    "microdata": (
        f"<div itemprop=articleBody>{STORY}</div><div itemprop=comment>{COMMENT_THREAD}</div>",
        TOLD,
    ),
    "inline adverts": (
        f"<article aria-label='On social life'><p>{FIRST_PARAGRAPH}<span class=ad>Buy</span></p><ins class=adsbygoogle>Buy</ins>"
        f"<div aria-label=Advertisement>Buy</div><pre><span class=comment>Yes.</span></pre><p>{SECOND_PARAGRAPH}</article>",
        TOLD,
    ),
    "custom elements": (
        f"<cookie-banner>{COMMENT_TEXT}</cookie-banner><p>{FIRST_PARAGRAPH} <a-word>Yes</a-word>. {SECOND_PARAGRAPH}",
        TOLD,
    ),
    "wrapper around main": (
        f"<div class=sidebar-left><main>{STORY}</main></div><div>{COMMENT_TEXT}</div>",
        TOLD,
    ),
    "split in cousins": (
        f"<div><div class=text>{STORY * 3}</div></div><div class=ad>Buy</div><div><div class=text>End</div></div>"
        "<div>Imprint</div>",
        f"{TOLD} {TOLD} {TOLD} End",
    ),
    "wrapped paragraphs": (
        f"<div>{''.join(f'<div><div><p>{text}</div></div>' for text in (FIRST_PARAGRAPH, 'Yes.', SECOND_PARAGRAPH))}</div><div>Imprint</div>",
        TOLD,
    ),
    "wrapped chapters": (
        f"<div><div><div>{STORY * 3}</div></div></div><div><div>{STORY}</div></div><div><div>Imprint</div></div>",
        " ".join([TOLD] * 4),
    ),
    "wrapped headline": (
        f"<div><div><h1>News</h1></div><div><div>{STORY}</div></div></div><p>Imprint",
        f"News {TOLD}",
    ),
    "headline in a header": (
        f"<header><h1>Site</h1></header><article><header><h1>News</h1><p>By the desk</header>{STORY}</article>",
        f"News {TOLD}",
    ),
    "teasers": (
        f"<main><article><h1>News</h1>{STORY}</article><article><h3><a href=x>More</a></h3>{COMMENT_THREAD}</article></main>",
        f"News {TOLD}",
    ),
    "thread after the text": (
        f"<div>{STORY}<h3>3 Comments</h3><div>{COMMENT_THREAD}</div>{COMMENT_THREAD}<h3>Leave a reply</h3><p>Sign in first.</div>",
        TOLD,
    ),
    "last chapter about comments": (
        f"<div>{STORY}<h2>Comments</h2><p>{FIRST_PARAGRAPH}</div>",
        f"{TOLD} Comments {FIRST_PARAGRAPH}",
    ),
    "middle chapter about comments": (
        f"<article>{STORY}<h2>Comments</h2><div>{FIRST_PARAGRAPH}</div><h2>Loops</h2><p>{SECOND_PARAGRAPH}</article>",
        f"{TOLD} Comments {FIRST_PARAGRAPH} Loops {SECOND_PARAGRAPH}",
    ),
    "spans between paragraphs": (
        f"<article><span class=cookie-notice>Agree</span>{STORY}<span class=share>Share</span>"
        "<p>A <span class=notice>word</span>.</article>",
        f"{TOLD} A word.",
    ),
    "nameless notices": (
        "<div>We use cookies to count visits, to show adverts, and to keep you signed in.</div>"
        "<div><p>Brief.</p><div>Advertisement</div><p>We use cookies for the base.</p></div><div>© 2020 Site</div>",
        "Brief. We use cookies for the base.",
    ),
    "empty article": (
        f"<nav>{LINKS}</nav><article></article><div>Copyright 2020, all rights reserved.</div>",
        "",
    ),
    "lists and quotes": (
        f"<div><p>Yes.<ul><li>{FIRST_PARAGRAPH}<li>{SECOND_PARAGRAPH}<li>{FIRST_PARAGRAPH}</ul><blockquote>So.</blockquote><pre>a\n  b</pre></div>",
        f"Yes. {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {FIRST_PARAGRAPH} So. a b",
    ),
    "references": (
        "<p> caf&eacute;&#x21; <b>bo</b>ld\n&amp;amp; a <a href=x>link</a>",
        "café! bold &amp; a link",
    ),
    "only furniture": (
        f"<title>T</title><nav>{LINKS}</nav><footer>{COMMENT_TEXT}</footer>",
        "",
    ),
    "bare text": ("1 < 2", "1 < 2"),
    "broken": (
        f"</div><![odd[ x ]]><div><p>{FIRST_PARAGRAPH}</i></span><p>&#{'9' * 5000};<p",
        f"{FIRST_PARAGRAPH} �",
    ),
    "deep": ("<div><b>" * 20_000 + STORY, TOLD),
    "long": (f"<article>{STORY * 10_000}</article>", " ".join([TOLD] * 10_000)),
}
HTML_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "article main div p h1 h2 header ul li td span".split()
        for slash in ("", "/")
    ),
    *(
        "<div class=text>",
        "<span class=share>",
        "<a href=x>",
        "Comments",
        "Advertisement",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ),
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(layout):
    page, expected = LAYOUTS[layout]
    assert main_text(page) == expected


CHAPTERS = {
    "introduction": "Introduction",
    "related-work": "2. Related Work",
    "comments": "Comments",
    "social_impact": "Social impact ¶",
    "sec-discussion": "IV. Discussion",
}


@pytest.mark.parametrize(
    "around", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"]
)
@pytest.mark.parametrize(
    "chapter",
    [
        "<section id={}><h2>{}</h2>{}</section>",
        "<div id={}><h2>{}</h2>{}</div>",
        "<h2 id={}>{}</h2>{}",
    ],
)
def test_keeps_sections_with_ids_derived_from_headings(around, chapter):
    article = around.format(
        "".join(
            chapter.format(section_id, title, STORY)
            for section_id, title in CHAPTERS.items()
        )
    )
    comments_section = (
        f"<section id=responses><h3>Responses</h3>{COMMENT_THREAD * 9}</section>"
    )
    assert main_text(article + comments_section) == " ".join(
        f"{title} {TOLD}" for title in CHAPTERS.values()
    )


@pytest.mark.parametrize(
    "box",
    [
        f"<section id=related><h2>Related</h2>{LINKS}</section>",
        f"<section id=comments><h2>Comments</h2>{COMMENT_THREAD}</section>",
        f"<section id=newsletter><h2>Stay in touch</h2><p>{COMMENT_TEXT}</section>",
        f"<section id=offers class=promo><h2>Offers</h2><p>{COMMENT_TEXT}</section>",
    ],
    ids=["links", "thread", "other heading", "class"],
)
def test_removes_boilerplate_among_article_sections(box):
    page = f"<article><section id=discussion><h2>Discussion</h2>{STORY}</section>{box}</article><div>Imprint</div>"
    assert main_text(page) == f"Discussion {TOLD}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_outside_article_even_if_id_matches_heading(tag):
    page = f"<{tag} class=post><h2>News</h2>{STORY}</{tag}><div id=discussion><h2>Discussion</h2>{COMMENT_THREAD}</div>"
    assert main_text(page) == f"News {TOLD}"


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_main_text_is_subsequence_of_page_text_for_arbitrary_html(fragments):
    page = "".join(fragments)
    words = iter(" ".join(block.text for block in PageTree(page).blocks).split())
    assert all(word in words for word in main_text(page).split())


def test_extracts_exact_article_text_from_generated_pages(spark, data_dir):
    expected = []
    for page_id, url, page in sorted(
        read_parquet_rows(data_dir, "pages", "page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, data_dir)) == expected


def test_handles_null_empty_and_duplicate_pages(spark):
    pages = make_df(
        spark,
        "pages",
        [
            (1, None, None),
            (2, "u", ""),
            (3, "u", STORY),
            (3, "u", STORY),
            (None, "u", "x"),
        ],
    )
    extracted = extract_main_text(
        with_conflicting_columns(pages).withColumn("text", lit(0))
    )
    assert collect_sorted_rows(extracted, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, TOLD),
        (3, TOLD),
        (None, "x"),
    ]
