"""Test main-text extraction on synthetic sites, with and without semantic markup."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidhouse.llm import frames
from bidhouse.llm.html_tree import Page
from bidhouse.llm.site_templates import extract_main_text
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_rows, make_df, settings

FURNITURE = (
    "<header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>Cookies</div>"
    "<aside>More</aside><div id=adSlot>Buy</div><form><label>Mail</label></form>"
    "<div role=navigation>Up</div><section class=comments><article>First!</article></section>"
    "<footer>Imprint</footer>"
)
EXPECTED_TEXT_BY_HTML = {
    "<p>a  <b>b</b>c\n d<p>e<br>f": "a bc d\ne\nf",
    "<P>&lt;b&gt; &amp;amp; &#233;&#x1F4E6;&nbsp;x &nope</P>": "<b> &amp; é📦 x &nope",
    '<title>t</title><script>"</p>"</script><STYLE>p{}</STYLE >a<!-- <p>b -->c': "ac",
    "<p title='a>b'>1 < 2</p></div></b><ul><li>x<li>y</ul>": "1 < 2\nx\ny",
    "<p>a<span hidden>b</span><svg><title/><text>c</text></svg>d<script>never closed": "ad",
    "<ul><li class=ad>x<li>y</ul><table><tr><td class=menu>m<td>z</table>": "y\nz",
    f"{FURNITURE}<div><a>One</a> | <a>Two</a></div><div>Text, <a>linked</a></div>": "Text, linked",
    f"{FURNITURE}<div>x</div><article><header><h1>T</h1></header>a<p><a>b</a></article>": "T\na\nb",
    "<main>x<article>a<div class=ad>b</div>c<div id=comments>d</div></article></main>": "a\nc",
    "<form><div class=has-sidebar><main><h2 id=related-work>a</h2></main>b</div></form>": "a",
    "<article class='post has-comments'><div class=tag-social>a</div></article>b": "a",
    FURNITURE: "",
    "<div>" * 20_000 + "deep" + "</b><a x='" * 20_000: "deep",
}


def make_pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows).repartition(3)
    )


def make_non_semantic_page(page_id):
    """Return HTML with no semantic markup, and its main text. A third of pages share a paragraph."""
    blocks = [
        f"Title {page_id}",
        random_text(page_id, 20),
        *["Said before."] * (page_id % 3 == 0),
    ]
    html = (
        f"<div class=a><div>Welcome</div><p>All our news</div><div class=b>Offer {page_id % 4}</div>"
        f"<div class=c>{''.join(f'<p>{block}' for block in blocks)}<p>Tell a friend</div>"
    )
    return html, "\n".join(blocks)


@pytest.mark.parametrize(
    "html", EXPECTED_TEXT_BY_HTML, ids=range(len(EXPECTED_TEXT_BY_HTML))
)
def test_extracts_main_text_using_only_markup(html):
    page = Page(html)
    assert "\n".join(page.blocks(page.outside_article())) == EXPECTED_TEXT_BY_HTML[html]


@given(
    st.lists(st.sampled_from([*"<>/ ='\"&!-x", "p", "div", "li", "article", "script"]))
)
def test_parses_arbitrary_input(fragments):
    page = Page("".join(fragments))
    assert all(
        block == block.strip() != "" for block in page.blocks(page.outside_article())
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_removes_static_and_rotating_boilerplate_using_only_frequency(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (i, f"http://News.example/{i}", make_non_semantic_page(i)[0]) for i in range(30)
    ]
    other_site_row = (99, "http://other.example/", make_non_semantic_page(1)[0])
    full_text = (
        f"Welcome\nAll our news\nOffer 1\n{make_non_semantic_page(1)[1]}\nTell a friend"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        extracted_df = extract_main_text(
            make_pages(spark, [*rows, other_site_row]), use_markup=False
        )
        assert_rows(
            extracted_df.select("page_id", "text", "n_template_blocks"),
            [
                *((i, make_non_semantic_page(i)[1], 4) for i in range(30)),
                (99, full_text, 0),
            ],
        )


def test_duplicates_are_not_boilerplate_and_edge_cases_return_non_null_text(spark):
    long_text = random_text(0, 50_000)
    cases = [
        *[(1, "http://same.example/", "<div>Crawled often</div>", "Crawled often")] * 9,
        *(
            (2, "http://one.example/", f"<p>{n}<article>Same</article>", "Same")
            for n in range(9)
        ),
        (None, None, "<p>📦 é", "📦 é"),
        (3, "no host", None, ""),
        (4, "http://one.example/", "", ""),
        (5, "", f"<p>{long_text}", long_text),
    ]
    extracted_df = extract_main_text(make_pages(spark, [case[:3] for case in cases]))
    assert_rows(
        extracted_df.select("page_id", "url", "text", "n_chars"),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
