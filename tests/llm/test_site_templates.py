"""Tests for malformed HTML parsing and frequency-based site template detection. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskwatch.llm.article import main_text
from deskwatch.llm.html_tree import Page
from deskwatch.llm.site_templates import extract_main_text
from tests.build import create_df, physical_plan
from tests.llm.texts import collect_by_id, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = random_text(0, 40)
FRAGMENTS = [*"<>/=\"'&;#x \n", *"p div li a h1 nav article script <!-- -->".split()]

MARKUP_CASES = {
    "plain  text": "plain text",
    "<p>a<b>b</b> c\n d<p>e<br>f</p><ul><li>g<li>h</ul>": "ab c d\ne\nf\ng\nh",
    "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;&unknown; 1 < 2 &amp</p>": "<p> &amp; ééé &unknown; 1 < 2 &",
    '<title>t</title><script>var a="</p><p>x";</script><STYLE>p{}</STYLE><!-- <p>c</p> --><p>kept': "kept",
    "<p title=\"a > b\" data-x='<p>'>kept</p></div></span><p>too<!-- cut off": "kept\ntoo",
    "<nav>n</nav><header><h1>site</h1></header><article><header><h1>title</h1></header><p>body</p>"
    "<aside>s</aside><form>f</form><footer>t</footer></article><p>elsewhere</p>": "title\nbody",
    '<main class="has-sidebar"><p>a<span class="ad">b<span>c</span>d</span>e</p><div hidden>h</div>'
    f'<p style="display: none">i</p><section id="userComments"><article>{LONG_TEXT}</article></section></main>': "ae",
    '<form><div class="sidebar-layout"><main><p>wrapped</p></main></div></form>': "wrapped",
    f'<div><a href="/">home</a> <a href="/x">more</a></div><div><h1>title</h1><div><p>{LONG_TEXT}</p><p>end</p></div></div>'
    "<div>small print</div>": f"title\n{LONG_TEXT}\nend",
    f'<div class="a"><h2 id="social-life">title</h2><p>{LONG_TEXT}</p></div>'
    + f'<div class="b"><b>reader</b><p>{LONG_TEXT}!</p></div>'
    * 3: f"title\n{LONG_TEXT}",
    f"<h1>title</h1><div><section><p>{LONG_TEXT}</p></section><section><h2>part</h2><ul><li>item</ul></section></div>"
    "<div><p>elsewhere</p></div>": f"title\n{LONG_TEXT}\npart\nitem",
    f'<table><tr><td><a href="/">home</a><br>about us<td>{LONG_TEXT}<br>more<tr><td>small print</table>': f"{LONG_TEXT}\nmore",
    f'<h1>Site</h1><div>We bake</div><div class="t"><h2>a longer title</h2><p>{LONG_TEXT}</p></div>'
    f'<div class="u"><p>{LONG_TEXT}</p><p>{LONG_TEXT}</p></div><div><article>teaser</article></div>': "\n".join(
        ["a longer title", LONG_TEXT, LONG_TEXT, LONG_TEXT]
    ),
    '<pre>x = 1 <span class="comment"># one</span><button>copy</button></pre>': "x = 1 # one",
    "<div>" * 20_000 + "deep" + "<b></i>" * 20_000: "deep",
    f"<p>&#{'9' * 5000};</p>": "�",
}


@pytest.mark.parametrize("html", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_extracts_main_text_from_single_page(html):
    assert main_text(Page(html), {}) == (MARKUP_CASES[html], 0)


ARTICLE_HTML = f"<h1>a longer title</h1><p>{LONG_TEXT}</p><p>{LONG_TEXT}</p>"
COMMENT_HTML = f"<p>{random_text('remark', 30)}</p>"
MENU_HTML = '<div><a href="/">home</a> <a href="/x">more</a></div>'
USER_COMMENTS_HTML = "".join(
    f'<div class="c"><div>reader {number}</div>{COMMENT_HTML}</div>'
    for number in range(3)
)

LAYOUTS = {
    "in a form": f'<form>{MENU_HTML}<div>{ARTICLE_HTML}</div><form class="search">find</form></form><div>{COMMENT_HTML}</div>',
    "in a sidebar's wrapper": f'<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div><div id="sidebar">{COMMENT_HTML}</div>',
    "wrapped, under a lesser title": '<h1>Site</h1><div class="layout sidebar-right">'
    f"<article>{ARTICLE_HTML.replace('h1', 'h2')}</article><aside>{COMMENT_HTML}</aside></div>",
    "open for comments": f'{MENU_HTML}<article class="post comments-open">{ARTICLE_HTML}</article>',
    "beside a titled sidebar": f'<div class="sidebar-content"><h2>all about us</h2>{COMMENT_HTML * 9}</div><div>{ARTICLE_HTML}',
    "above a titled form": f"<main>{ARTICLE_HTML}<form><h2>write to us today</h2>{COMMENT_HTML}</form></main>",
    "with a header of its own": '<div class="post"><header>'
    + ARTICLE_HTML.replace("</h1>", "</h1></header>"),
    "with articles as comments": f"<article>{ARTICLE_HTML}<section><h2>2 thoughts</h2>{f'<article>{COMMENT_HTML}</article>' * 2}",
    "with named comments": f'<main>{ARTICLE_HTML}<ol class="commentlist"><li>{COMMENT_HTML}</ol><div id="kommentare">{COMMENT_HTML}',
    "with unnamed comments": f"<main><div>{ARTICLE_HTML}</div><div><h3>3 remarks</h3>{USER_COMMENTS_HTML}</div></main>",
    "with a film": f"<article>{ARTICLE_HTML}<video>Your browser cannot show this.</video></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(Page(LAYOUTS[layout]), {})[0]
        == f"a longer title\n{LONG_TEXT}\n{LONG_TEXT}"
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<main>{ARTICLE_HTML}{USER_COMMENTS_HTML}</main>",
        f"<main><div>{ARTICLE_HTML}</div>"
        + f'<div class="part"><h2>part</h2>{COMMENT_HTML}</div>' * 2,
        f"<article>{ARTICLE_HTML}<div><h2>the end</h2></div></article>",
    ],
    ids=["interview", "sections", "closing heading"],
)
def test_keeps_article_sections_that_resemble_comments(html):
    page = Page(html)
    assert main_text(page, {})[0].split("\n") == [block.text for block in page.blocks]


def test_boilerplate_only_page_yields_empty_text():
    boilerplate = f'<div class="comments-wrapper"><h2>what readers say</h2>{COMMENT_HTML}</div><form><h2>join</h2>{COMMENT_HTML}</form>'
    assert main_text(Page(MENU_HTML + boilerplate), {})[0] == ""


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(html):
    text, _ = main_text(Page(html), {})
    assert all(
        block and block == " ".join(block.split()) for block in text.split("\n") if text
    )


def make_page(page_number, site, *paragraphs):
    """Build a page whose template blocks cannot be identified from the markup alone."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="x{page_number}"><p>{random_text(site, 90)}</p><p>Welcome</p></div>'
        f'<div>{body}<div class="q">{random_text(f"offer{page_number % 3}", 9)}</div><p>Thanks for reading {site}</p></div>'
    )


@pytest.mark.parametrize("most_broadcast", [10**6, 0], ids=["broadcast", "joined"])
def test_removes_per_host_template_blocks_and_keeps_articles(spark, most_broadcast):
    quote = random_text("quote", 12)
    rows = []
    expected = []

    def add_page(url, html, *paragraphs):
        rows.append((len(rows), url, html))
        expected.append("\n".join(paragraphs))

    for n in range(24):
        paragraphs = [
            random_text(n, 30),
            random_text(f"second{n}", 30) if n % 4 else quote,
        ] + ["Thanks for reading b"] * (n == 1)
        page_url = f"https://A.example/{n}" if n % 2 else f"http://me@a.example:80/?{n}"
        add_page(page_url, make_page(n, "a", *paragraphs), *paragraphs)
    for _ in range(30):
        add_page("https://a.example/mirror", rows[2][2], expected[2])
    for n in range(12):
        paragraphs = random_text(f"b{n}", 30), random_text(n, 30)
        add_page(f"https://b.example/{n}", make_page(n, "b", *paragraphs), *paragraphs)
    for n, url in enumerate([None, "no address"] * 4):
        add_page(url, f"<p>shared</p><p>{n}</p>", "shared", str(n))
    add_page("https://a.example/null", None)
    add_page(
        "https://a.example/long", f"<p>{LONG_TEXT}</p>" * 10_000, *[LONG_TEXT] * 10_000
    )

    extracted_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, rows), most_broadcast=most_broadcast
    )
    result = collect_by_id(extracted_df, "text", "n_template_blocks", key="page_id")
    assert [text for text, _ in result] == expected
    assert [count for _, count in result] == [4] * 66 + [0] * 10
    assert ("Exchange" in physical_plan(extracted_df)) == (most_broadcast == 0)
