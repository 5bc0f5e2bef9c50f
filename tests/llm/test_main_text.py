"""Test that the full article is extracted, without boilerplate, from synthetic pages with various layouts."""

import html
import re

import pytest

from railtempo.llm.main_text import extract_main_text, extract_page_text
from railtempo.llm.queries import page_texts
from tests.llm.corpus import prose, read_sample_rows
from tests.support.compare import assert_rows_equal


def line(seed, num_words):
    return " ".join(prose(seed, num_words).split())


MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">{line(n, 2)}</a>' for n in range(8)) + "</ul>"
)
TEASERS = (
    "<h3>More</h3><ul>"
    + "".join(f'<li><a href="/{n}">{line(n, 12)}</a></li>' for n in range(5))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div class="r7"><b>{line(n, 2)}</b><p>{line(-n, 60)}</p></div>'
    for n in range(1, 12)
)
PARTS = {
    "menu": MENU,
    "teasers": TEASERS,
    "remarks": COMMENTS,
    "note": line("note", 25),
    "ad": line("ad", 12),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}<p>By me</p></header>"
    "{body}<aside>{ad}</aside><footer>{note}</footer></article><section id=comments>{remarks}</section></main>",
    "named boxes": '<div class="page with-sidebar"><div id="mainNav">{menu}</div><div class="cookie-notice"><p>{note}'
    '</div><div class=post>{title}<div class="entry">{body}<div class="ad-slot">{ad}</div></div></div>'
    '<div class="comments">{remarks}</div><div class=sidebar><p>{note}</p>{teasers}</div></div>',
    "meaningless names": '<div class="x1">{menu}</div><div class="x2"><p>{note}</p></div><div class="x3">'
    '<div class="x4">{title}{body}</div><div class="x5">{remarks}</div>'
    '<div class="x6">{teasers}<p>{ad}</p></div></div>',
    "boxed title": "<div id=header><h1>Site</h1></div><div class=post><div class=post-header>{title}<p>By me</p></div>"
    "<div class=post-body>{body}</div></div>",
    "no names": "<div>{menu}</div><div>{title}{body}</div><div><p>{note}</p></div><div>{ad}</div>",
    "table": "<table><tr><td colspan=2>{ad}<tr><td>{menu}<td>{title}{body}</table><center>{note}</center>",
    "flat": "{menu}{title}{body}<div>{note}</div><form><p>{note}</p><input><button>Send</button></form>",
    "within a form": "<form><div>{menu}</div><div>{title}{body}</div></form><div hidden>{remarks}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("paragraph_words", [30, 200])
def test_extracts_article_from_each_layout(layout, paragraph_words):
    first, second, third = (line(seed, paragraph_words) for seed in "abc")
    body = (
        f'<p>{first}<h2 id="comments-on-ads">Part two</h2><p>{second} <a href="/x">A link</a>.</p><p>Short.</p>'
        f"<ul><li>one<li>two</ul><blockquote><p>Quoted</p></blockquote><p>{third}</p>"
    )
    page = "<html><head><title>Tab</title><body>" + LAYOUTS[layout].format(
        title="<h1>Title</h1>", body=body, **PARTS
    )
    expected_blocks = [
        "Title",
        first,
        "Part two",
        f"{second} A link.",
        "Short.",
        "one",
        "two",
        "Quoted",
        third,
    ]
    assert extract_page_text(page).split("\n\n") == expected_blocks


@pytest.mark.parametrize(
    "layout",
    [
        "{story}<article>{teaser}</article>",
        "<main>{teaser}</main>{story}",
        "<article><h1>Elsewhere</h1>{teaser}</article>{story}",
    ],
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_long_story_outscores_teaser_in_semantic_tag(layout, heading):
    paragraphs = [line(seed, 60) for seed in "abc"]
    story = (
        f"<div class=post><{heading}>Title</{heading}><p>{'<p>'.join(paragraphs)}</div>"
    )
    page = layout.format(story=story, teaser=f"<p>{line('teaser', 12)}.</p>")
    assert extract_page_text(page).split("\n\n") == ["Title", *paragraphs]


@pytest.mark.parametrize("title", ["", "<h1>Title</h1>"])
def test_article_tag_outscores_moderately_longer_div(title):
    page = f"<div class=x>{line(1, 40)}</div><article>{title}<p>{line(2, 25)}</p></article>"
    assert extract_page_text(page) == ("Title\n\n" if title else "") + line(2, 25)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain text", "plain text"),
        (
            "<p> a &amp;lt; b &lt;i&gt;\n&#233;&#x1F642;&nbsp;<b>c</b>d<br>e </p>",
            "a &lt; b <i> é🙂 cd e",
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes<p>too</i></div>',
            "yes\n\ntoo",
        ),
        (
            f"<nav>{MENU}</nav><div class=ad>Buy, now!</div><article><h1></h1></article><footer>Us.</footer>",
            "",
        ),
        (f"<div class=x>{line(1, 40)}</div><article><p>Hi</p></article>", line(1, 40)),
        ("<p>1 < 2 <![odd]> holds</p><p>cut off <a href='", "1 < 2 holds\n\ncut off"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert extract_page_text(page) == text


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected_rows = [
        (row["page_id"], row["url"], extract_expected_text(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert_rows_equal(
        page_texts(spark, sample_dir), [(*row, len(row[2])) for row in expected_rows]
    )


def test_preserves_edge_case_rows(spark):
    paragraphs = [line(n, 100) for n in range(2000)]
    input_rows = [
        (None, None),
        (1, ""),
        (2, "<p>🙂"),
        (2, "<p>🙂"),
        (3, "<p>".join(["", *paragraphs])),
    ]
    schema = "page_id long, html string, text int, row string"
    pages = spark.createDataFrame([(*row, 0, "mine") for row in input_rows], schema)
    expected_texts = ["", "", "🙂", "🙂", "\n\n".join(paragraphs)]
    assert_rows_equal(
        extract_main_text(pages),
        [
            (*row, text, "mine", len(text))
            for row, text in zip(input_rows, expected_texts)
        ],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
