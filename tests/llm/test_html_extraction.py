"""Tests for HTML main-content extraction. All pages except the sample pages are synthetic."""

import re
from html import unescape
from math import sqrt

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import create_df, rows, get_sample_folder
from titlebridge.llm.html_extraction import (
    ScoredPage,
    extract_content_blocks,
    extract_main_text,
)
from titlebridge.llm.page_tree import Page

FIRST, SECOND, THIRD = (
    ", ".join(generate_text(seed + i, 12) for i in range(4)) + "."
    for seed in (10, 20, 30)
)
ARTICLE = f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}<ul><li>one<li>two</ul><blockquote>Quite.</blockquote><p>{THIRD}"
EXPECTED_BLOCKS = ["Headline", FIRST, "Part two", SECOND, "one", "two", "Quite.", THIRD]
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(30))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div class="c{i}"><b>Reader</b><p>{FIRST} {SECOND}</p></div>' for i in range(9)
)
POSTS = (
    f'<div><div><a href="/reader">Reader</a>, 3 May</div><p>{FIRST} {SECOND}</p></div>'
    * 9
)
TEASERS = (
    f'<article><h3><a href="/other">Another story</a></h3><p>{SECOND}</p></article>' * 3
)
TAGS = "div p h1 h2 article main section li td table title nav button script".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<a href=x>",
    "Comments",
    "Yes.",
    *" <>&'",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>All the news, every day.</p></header><nav>{MENU}</nav>
        <div role="dialog">We use cookies, sorry.</div><main><article><header><h1>Headline</h1></header>
        <section>{ARTICLE}</section><div class="ad-slot">{FIRST}</div><footer>Filed under: news.</footer></article>
        <section id="comments">{COMMENTS}</section></main><aside>{FIRST}</aside>
        <form><p>{SECOND}</p><input name="q"><button>Go</button></form><footer>{THIRD}</footer>""",
    "named divs": f"""<form><div class="page with-sidebar"><div id="siteHeader">{FIRST}</div>
        <div class="menu">{MENU}</div><div class="post"><h1>Headline</h1><div class="body">{ARTICLE}</div></div>
        <div class="commentList">{COMMENTS}</div>
        <div class="sidebar"><p>{SECOND}</p></div></div></form>""",
    "nameless divs": f"""<div class="a"><div class="b">{MENU}</div></div><div class="c">Buy now, pay later!</div>
        <div class="d"><div class="e"><h1>Headline</h1>{ARTICLE}</div><div class="f"><div><p>Nice, thanks.</p></div>
        <div><p>{generate_text(1, 20)}.</p></div></div></div><div class="g"><p>All rights reserved.</p></div>""",
    "table": f"""<table><tr><td class="l">{MENU}<p>Weather: fine.</p><td class="m"><h1>Headline</h1>{ARTICLE}
        <td class="r">Buy now, pay later!</table><center>All rights reserved.</center>""",
    "flat": f"{MENU}<h1>Headline</h1>{ARTICLE}",
    "teasers": f"""<main><article><h1>Headline</h1>{ARTICLE}<section><article><p>Nice, thanks.</article>
        </section></article><div><article><p>{generate_text(1, 9)}.</p></article></div><p>Page 1 of 2.</main>""",
    "only teasers are articles": f'<div class="a"><h1>Headline</h1>{ARTICLE}</div><div class="b">{TEASERS}</div>',
    "nameless prose around": f"""<div class="a"><p>{FIRST} {SECOND}</div><div class="b"><h1>Headline</h1>{ARTICLE}</div>
        <div class="c"><h3>About</h3><p>{THIRD} {FIRST}</div><div class="d">{COMMENTS}</div>""",
    "signed posts inside": f'<div class="a"><h1>Headline</h1>{ARTICLE}<div class="b">{POSTS}</div></div>',
    "comments under a heading": f"<article><h1>Headline</h1>{ARTICLE}<section><h2>9 Comments</h2>{COMMENTS}</article>",
    "comments in any language": f"<article><h1>Headline</h1>{ARTICLE}<section><h2>Komentáře</h2>{COMMENTS}</article>",
    "comments without a wrapper": f"<article><h1>Headline</h1>{ARTICLE}<h2>コメント</h2>{POSTS}</article>",
    "nothing but divs": f"<div>{MENU}</div><div><h1>Headline</h1>{ARTICLE}</div><div><p>All rights reserved.</div>",
    "a thousand comments": f"<article><h1>Headline</h1>{ARTICLE}<div>{POSTS * 111}</div></article>",
    "unsigned comments": f"<article><h1>Headline</h1>{ARTICLE}<div><h2>1 Comment</h2><p>{FIRST}</article>",
    "only the site has an h1": f"<header><h1>Site</h1><p>All the news.</header><div><h2>Headline</h2>{ARTICLE}</div>",
    "notice below": f'<div><h1>Headline</h1>{ARTICLE}</div><div class="cookie-bar"><p>{FIRST}<p>{THIRD}</div>',
    "flat with links below": f"<h1>Headline</h1>{ARTICLE}{MENU}",
    "class of traits": f'<h1>Headline</h1><article class="post has-comments tag-social">{ARTICLE}</article>',
    "site name as heading": f"""<div class="a"><h1>Site</h1><p>All the news, every day.</div>
        <div class="b"><h1>Headline</h1>{ARTICLE}</div><div class="c">{COMMENTS}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Title</title><style>p{}</style><script>var a="</p><p>no"</script></head>'
    assert (
        extract_content_blocks(f"{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}")
        == EXPECTED_BLOCKS
    )


@pytest.fixture(scope="module")
def sample_pages():
    """Map each sample page's HTML to the text blocks in its ``<article>`` element."""
    pages = pq.read_table(f"{get_sample_folder('sf0.1')}/pages.parquet")[
        "html"
    ].to_pylist()
    articles = (
        re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
        for page in pages
    )
    words = (
        [unescape(re.sub("<[^>]*>", " ", block)).split() for block in article]
        for article in articles
    )
    return {
        page: [" ".join(block) for block in article if block]
        for page, article in zip(pages, words)
    }


def strip_semantic_hints(page):
    return re.sub(
        r"<(/?)(article|nav|aside|footer)>",
        r"<\1div>",
        re.sub(' class="[^"]*"', "", page),
    )


def test_extracts_sample_pages_with_and_without_semantic_hints(sample_pages):
    for page, blocks in sample_pages.items():
        assert (
            extract_content_blocks(page)
            == extract_content_blocks(strip_semantic_hints(page))
            == blocks
        )


def test_boilerplate_removal_depends_on_threshold(sample_pages):
    for page, blocks in sample_pages.items():
        assert blocks not in (
            extract_content_blocks(page, threshold=0),
            extract_content_blocks(strip_semantic_hints(page), threshold=0),
        )


def test_tag_path_score_uses_total_and_per_block_length_and_punctuation():
    page = Page(
        '<div><p>One, two.</p><h2>Three</h2></div><div><p>Four! <a href="x">five</a></p></div>'
    )
    scores, (paragraph, heading, other_paragraph) = ScoredPage(page).paths, (
        block.element for block in page.blocks
    )
    assert paragraph.path == other_paragraph.path
    assert scores == pytest.approx(
        {paragraph.path: (15 * 15 / 2 * 4 * 4 / 2) ** 0.25, heading.path: sqrt(5)}
    )


def labelled(tag, *labels):
    markup = "".join(f"<{tag}>{label}<p>{SECOND}</p></{tag}>" for label in labels)
    return markup, [
        block for label in labels for block in (re.sub("<[^>]*>", "", label), SECOND)
    ]


PASSAGES = {
    "steps": (
        f"<ol>{labelled('li', 'Step one:', 'Step two:')[0]}</ol>",
        labelled("li", "Step one:", "Step two:")[1],
    ),
    "bold steps": (
        f"<ol>{labelled('li', '<b>Mix</b>', '<b>Bake</b>')[0]}</ol>",
        labelled("li", "Mix", "Bake")[1],
    ),
    "sublists": (
        "<ul><li>Fruit:<ul><li>fig</ul><li>Nuts:<ul><li>pine</ul></ul>",
        ["Fruit:", "fig", "Nuts:", "pine"],
    ),
    "interview": labelled("div", "<b>Question:</b>", "<div>Answer:</div>"),
    "years": labelled("div", "<div>1914-1918</div>", "<div>1939-1945</div>"),
    "linked items": (
        '<ul><li><a href="a">One</a><li><a href="b">Two</a></ul>',
        ["One", "Two"],
    ),
    "linked cell": ('<table><tr><td><a href="a">One</a><td>1</table>', ["One", "1"]),
    "short divs": (
        '<div class="x">Yes</div><div id="end"><h2>End</h2><p>No.</div>',
        ["Yes", "End", "No."],
    ),
    "subjects as names": (
        '<h2 id="social">Social</h2><div id="market-share"><p>Up.</div>',
        ["Social", "Up."],
    ),
    "attribution": (
        "<blockquote><p>Quite.<footer>Someone</footer></blockquote>",
        ["Quite.", "Someone"],
    ),
    "wordy advert": (
        f'<div class="ad-slot"><h3>Offer</h3><p>{FIRST}<p>{THIRD}</div>',
        [],
    ),
    "inline advert": (
        '<p>Read <span class="ad">Buy <span>now</span>!</span> on.</p>',
        ["Read on."],
    ),
    "coloured code": (
        '<pre>x = 1 <span class="comment"># one</span></pre>',
        ["x = 1 # one"],
    ),
    "buttons": (
        '<div><a href="a">Tell</a> <a href="b">Print</a></div><p class="ad">Buy now.</p>',
        [],
    ),
} | {
    name: (
        f'<section id="{name}"><h2>Part</h2><p>In brief.</section>',
        ["Part", "In brief."],
    )
    for name in ("related-work", "social-history", "market-share")
}


@pytest.mark.parametrize("passage", PASSAGES)
@pytest.mark.parametrize(
    "opening", ['<article class="post social-policy"><h2>', '<div class="a"><h1>']
)
@pytest.mark.parametrize("ending", [[], [THIRD]], ids=["last", "within"])
def test_keeps_article_passages_and_drops_ads(passage, opening, ending):
    markup, blocks = PASSAGES[passage]
    page = f"<div>{MENU}</div>{opening}Headline</h1></h2><p>{FIRST}</p>{markup}<p>{''.join(ending)}"
    assert extract_content_blocks(page) == ["Headline", FIRST, *blocks, *ending]


@pytest.mark.parametrize("names", [("", ""), ("text", "text"), ("intro", "rest")])
@pytest.mark.parametrize(
    "advert",
    ['<div class="ad"><p>Buy now, pay later!</p></div>', "<div>Buy now!</div>"],
)
@pytest.mark.parametrize("paragraphs", [1, 4, 40])
def test_extracts_article_body_split_by_ad(names, advert, paragraphs):
    sections = f"<h1>Headline</h1><p>{FIRST}<p>{SECOND}", f"<p>{THIRD}" * paragraphs
    page = advert.join(
        f'<div class="{name}">{section}</div>' for name, section in zip(names, sections)
    )
    assert extract_content_blocks(page) == [
        "Headline",
        FIRST,
        SECOND,
        *[THIRD] * paragraphs,
    ]


def test_boilerplate_class_name_alone_does_not_drop_content():
    assert extract_content_blocks(
        f'<div class="sidebar"><p>{FIRST}<p>{SECOND}</div><div>Fin</div>'
    ) == [FIRST, SECOND]


def test_keeps_short_lead_and_headline_matching_page_title():
    header = '<div class="a"><h2>A made-up headline</h2><p>In short.</p></div>'
    page = f'<div class="b">{header}<div class="c">{ARTICLE}</div></div><div class="d">{COMMENTS}</div>'
    actual = extract_content_blocks(f"<title>A made-up headline | Site</title>{page}")
    assert actual == ["A made-up headline", "In short.", *EXPECTED_BLOCKS[1:]]


def test_sections_with_anchor_link_headings_are_not_treated_as_posts():
    sections = f'<section><h2><a href="#part">Part</a></h2><p>{SECOND}</section>' * 2
    assert extract_content_blocks(f"<article><p>{FIRST}{sections}") == [
        FIRST,
        "Part",
        SECOND,
        "Part",
        SECOND,
    ]


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!--", "</", '<a b="', "<script>", "<a b= "]
)
def test_parsing_stops_at_repeated_unterminated_markup(unfinished):
    assert extract_content_blocks("<p>Text." + unfinished * 200_000) == ["Text."]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60))
def test_arbitrary_markup_yields_non_empty_whitespace_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_content_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p> a &amp;amp;\n\tb&#233;&#x1F600;&lt;p&gt; &am </p>",
            ["a &amp; bé😀<p> &am"],
        ),
        pytest.param(
            f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"], id="endless numbers"
        ),
        (
            "<P CLASS=a>One<BR/>two<svg/> <SCRIPT>if (a<b) '<p>'</Script >three<!-->.",
            ["One two three."],
        ),
        (
            "<p><b>un<i>clo</i>sed<br>line<p>next</b></div></p></p>",
            ["unclosed line", "next"],
        ),
        (
            '<p title="a>b">1 < 2, see <a href="x">it</a><span hidden>no</span>.',
            ["1 < 2, see it."],
        ),
        (
            '<p>Long enough, surely.<p><a href="x">Link</a>',
            ["Long enough, surely.", "Link"],
        ),
        (
            "<p>Text.<table><tr><th>a<th>b<tr><td>1<td>2</table>",
            ["Text.", "a", "b", "1", "2"],
        ),
        ("<div><button><div>Go</div>, unclosed</div><p>Seen again.", ["Seen again."]),
        ("<p>Same.<p>Same.<![if x]><![bogus[ y ]]>", ["Same.", "Same."]),
    ],
)
def test_handles_markup_edge_cases_within_article(markup, blocks):
    assert (
        extract_content_blocks(
            f'<div class="ad">{FIRST}</div><article>{markup}</article><footer>{FIRST}</footer>'
        )
        == blocks
    )


def test_extract_main_text_handles_edge_cases_and_empty_input(spark):
    boilerplate = f"<nav>{MENU}</nav><footer>{FIRST}</footer>"
    deeply_nested = "<div>" * 20_000 + "deep"
    cases = {None: "", "": "", "plain": "plain", boilerplate: "", deeply_nested: "deep"}
    cases[f"<p>{LONG_TEXT}<p>x"] = f"{LONG_TEXT}\n\nx"
    pages_df = with_conflicting_columns(
        create_df(spark, "html STRING", list(zip(cases)) * 2)
    )
    actual = rows(pages_df.select("html", extract_main_text("html")))
    assert dict(actual) == cases and len(actual) == 2 * len(cases)
    assert rows(pages_df.limit(0).select(extract_main_text("html"))) == []
