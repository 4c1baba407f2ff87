"""Tests for main text extraction from HTML pages. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm import queries
from pawledger.llm.main_text import extract_content_blocks, extract_main_text
from pawledger.llm.tag_paths import Page
from pawledger.operators.relational import create_local_df
from tests.llm.support import prose, with_conflicting_columns
from tests.support import read_records, rows

NAV_MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
SIGNUP_FORM_HTML = "<form><p>Sign up for our letter, it is free.</p><input name=mail><button>Go</button></form>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <li> <td> <nav> <a\thref=x> <br> <![x < &# text.".split(
    " "
)
PAGE_SECTIONS = (
    "top",
    "notice",
    "wrap",
    "story",
    "advert",
    "talk",
    "remark",
    "side",
    "bottom",
)
LAYOUTS = {
    "semantic tags": (
        *("header", 'div role="dialog"', "main", "article", "aside"),
        *('section id="comments"', "article", "aside", "footer"),
    ),
    "telling classes": tuple(
        f'div class="{name}"'
        for name in "site-header cookieBar has-sidebar post ad-slot comments comment sidebar footer".split()
    ),
    "meaningless classes": tuple(
        f'div class="x{i}f"' for i in range(len(PAGE_SECTIONS))
    ),
    "bare containers": ("div",) * len(PAGE_SECTIONS),
    "a table": ("div", "div", "table><tr", "td", "div", "td", "div", "td", "div"),
}


def build_html_page(layout, blocks, comment_words):
    tags = dict(zip(PAGE_SECTIONS, LAYOUTS[layout]))

    def render_section(name, inner_html):
        return f"<{tags[name]}>{inner_html}</{re.match('[a-z]+', tags[name])[0]}>"

    headline, lead, *paragraphs = blocks
    ad = render_section(
        "advert", '<p><a href="/buy">Buy two kennels, pay for one.</a> Today only.</p>'
    )
    article = render_section(
        "story",
        f"<h1>{headline}</h1><p>{lead}</p>{ad}"
        + "".join(f"<p>{text}</p>" for text in paragraphs),
    )
    comments = render_section(
        "talk",
        "".join(
            render_section("remark", f"<b>Wob</b><p>{prose(n, comment_words)}</p>")
            for n in range(4)
        ),
    )
    return "".join(
        (
            "<html><head><title>Site</title><script>let end = '</p>';</script></head><body>",
            render_section("top", f"Pet news{NAV_MENU_HTML}"),
            render_section("notice", f"<p>{prose(90, 25)}</p>"),
            render_section(
                "wrap",
                article
                + comments
                + render_section(
                    "side",
                    f"<h3>More</h3><p>{prose(91, 20)}</p>{NAV_MENU_HTML}{SIGNUP_FORM_HTML}",
                ),
            ),
            render_section("bottom", f"<p>&copy; 2031 Fenby. {prose(92, 15)}</p>"),
        )
    )


def extracted(markup):
    return extract_content_blocks(Page(markup))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    ("lengths", "comment_words"), [((60, 3, 90, 40), 20), ((60, 45), 70), ((30,), 20)]
)
def test_extracts_article_without_boilerplate(layout, lengths, comment_words):
    blocks = [
        "A headline",
        *(prose(50 + i, length) for i, length in enumerate(lengths)),
    ]
    assert extracted(build_html_page(layout, blocks, comment_words)) == blocks


def test_short_blocks_inherit_article_score():
    body = f"""<article><header><h1><a href=/>Title</a></h1></header><div class=b><p>{prose(1)}<h2>Next</h2>
        <ul><li>one<li>two</ul><blockquote><p>Said so.</blockquote><div class=code><pre>a  =\n1</pre></div>
        <table><tr><td>cell</table><p>See <a href=/x>this</a>.</p>{NAV_MENU_HTML}</div></article>"""
    assert extracted(body) == [
        "Title",
        prose(1),
        "Next",
        "one",
        "two",
        "Said so.",
        "a = 1",
        "cell",
        "See this.",
    ]


def test_splits_paragraphs_on_divs_and_line_breaks():
    blocks = [prose(1), "Short.", prose(2)]
    for article in (
        "".join(f"<div>{text}</div>" for text in blocks),
        "<br>\n<br>".join(blocks),
    ):
        assert (
            extracted(
                f"<div>{NAV_MENU_HTML}</div><div class=a>{article}</div><div class=b>Imprint</div>"
            )
            == blocks
        )


def test_extracts_full_article_split_across_containers():
    blocks = ["A lead.", prose(1), prose(2), "The end."]
    body = "<article><div class=a><p>{}</div><div class=b><p>{}<p>{}</div><div><p>{}</div></article>".format(
        *blocks
    )
    assert (
        extracted(
            f"<div class='page with-sidebar'>{body}<div><p>{prose(3)}</div></div>"
        )
        == blocks
    )


def test_title_tag_distinguishes_headline_from_site_name():
    comments = "".join(f"<div><p>{prose(i, 50)}</div>" for i in range(3))
    article = f"<h2>Lost hen found</h2><p>{prose(9, 30)}"
    body = f"<div><div><h1>Pets</h1></div>{NAV_MENU_HTML}</div><div>{article}</div><div>{comments}</div>"
    assert extracted(f"<title>Lost hen found | Pets</title>{body}") == [
        "Lost hen found",
        prose(9, 30),
    ]


def test_prefers_opening_section_over_longer_comment():
    blocks = ["A headline", prose(1, 30), prose(2, 60)]
    article = "<div><div><h1>{}</h1><p>{}</div><div><p>{}</div></div>".format(*blocks)
    assert (
        extracted(
            f"{article}<div><h3>One reply</h3><div><p>{prose(3, 300)}</div></div>"
        )
        == blocks
    )


@pytest.mark.parametrize("wrapper", ["div", "main", "article"])
@pytest.mark.parametrize("heading", [[], ["First part"]])
@pytest.mark.parametrize(
    ("lead_words", "lengths"), [(12, (40,)), (12, (60, 80, 50)), (60, (40, 30))]
)
def test_extracts_lead_and_body_from_separate_containers(
    wrapper, heading, lead_words, lengths
):
    lead = prose(1, lead_words)
    body = [prose(2 + i, length) for i, length in enumerate(lengths)]
    body_html = "".join(f"<h2>{text}</h2>" for text in heading) + "".join(
        f"<p>{text}" for text in body
    )
    article = f"<{wrapper}><div class=a><h1>A headline</h1><p>{lead}</div><div>{body_html}</div></{wrapper}>"
    assert extracted(f"{NAV_MENU_HTML}{article}<div><p>{prose(9, 15)}</div>") == [
        "A headline",
        lead,
        *heading,
        *body,
    ]


@pytest.mark.parametrize(
    ("story", "neighbour"),
    [
        ("div", "<div><h2>Comments (1)</h2><p>{}</div>"),
        ("div", "<div><div><p>{}</div></div>"),
        ("div", f"<div><p>{{}}{NAV_MENU_HTML}</div>"),
        ("div", "<div><b>Wob</b><p>{}</div>"),
        ("article", "<div><p>{}</div>"),
    ],
)
def test_single_paragraph_article_is_not_merged_with_sibling(story, neighbour):
    markup = f"<div><{story} class=a><h1>A headline</h1><p>{prose(1, 30)}</{story}>{neighbour.format(prose(2, 40))}"
    assert extracted(markup) == ["A headline", prose(1, 30)]


def test_decodes_entities_normalizes_whitespace_and_drops_hidden_text():
    body = "<p>\n Fish&nbsp;&amp;\tch<b>i</b>ps<br>&#233;&lt;p&gt;<!-- no --><span hidden>no</span><style>no</style> "
    assert extracted(body) == ["Fish & chips é<p>"]


@pytest.mark.parametrize(
    "intruder",
    [
        '<ins class="ad">Buy a kennel.</ins>',
        '<span id="sponsoredLink"><b>Buy</b> a kennel.</span>',
        "<site-ad>Buy a kennel.</site-ad>",
        "<video>This video cannot be played.</video>",
        "<label>Your name</label>",
        '<div style="Visibility : hidden">Buy a kennel.</div>',
    ],
)
def test_drops_inline_ads_and_hidden_elements(intruder):
    code = '<pre>a = 1 <span class="comment"># one</span></pre>'
    markup = f'<html class="ads"><article><p>{prose(1)}</p>{intruder}{code}<p>{prose(2)} {intruder}</article>'
    assert extracted(markup) == [prose(1), "a = 1 # one", prose(2)]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tolerates_malformed_markup(fragments):
    assert all(block == block.strip() != "" for block in extracted("".join(fragments)))


def test_handles_edge_case_rows(spark):
    long_text = prose(3, 100_000)
    pages = [
        None,
        "",
        f"<nav>{NAV_MENU_HTML}</nav><footer>Bye.</footer>",
        "<div>" * 5000 + long_text,
        "<p>𝒳.",
        "<p>𝒳.",
    ]
    pages_df = with_conflicting_columns(
        create_local_df(
            spark, zip([0, 1, 2, 3, None, None], pages), "id long, html string"
        ),
        "text",
    )
    assert rows(extract_main_text(pages_df), "id", "text", "n_chars", "text_2") == [
        *((page_id, "", 0, "mine") for page_id in range(3)),
        (3, long_text, len(long_text), "mine"),
        *[(None, "𝒳.", 2, "mine")] * 2,
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, data_dir):
    def extract_article_text(markup):
        blocks = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].split("<p>")
        return "\n\n".join(
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_records(data_dir, "pages")
    }
    assert (
        dict(rows(queries.page_texts(spark, data_dir), "page_id", "text")) == expected
    )
