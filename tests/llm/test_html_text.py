"""All HTML pages in these tests are synthetic."""

import pytest

from stockwarden.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = (
    "The harbour opened again on Monday after a week of storms. " * 4
    + "Boats went out."
)
SECOND_PARAGRAPH = (
    "Fishers said that the catch was the best they had seen in years. " * 3
    + "Prices fell."
)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)


def test_extracts_main_text_without_semantic_markup():
    html = f"""<div><ul>{MENU_HTML}</ul></div><div>We bake biscuits for you.</div>
        <div><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<p>Short.<div><p>{SECOND_PARAGRAPH}</div></div>
        <div><p>Printed in Exampleton</p></div>"""
    assert main_text(html) == f"Harbour\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"


def test_extracts_article_interrupted_by_menu():
    html = f"<div><p>{FIRST_PARAGRAPH}</p></div><div><ul>{MENU_HTML}</ul></div><div><p>{SECOND_PARAGRAPH}</p></div>"
    assert main_text(html) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_excludes_long_notices_and_comments_with_obfuscated_class_names():
    comments = f'<div class="qz"><p>{SECOND_PARAGRAPH * 2}</p></div>' * 9
    html = f"""<div class="xa"><p>{SECOND_PARAGRAPH}</p></div>
        <div class="xb"><div class="xc"><h1>Harbour</h1></div><div><p>{FIRST_PARAGRAPH}</p></div></div>
        <div class="xd">{comments}</div><article><p>Read this too</p></article>"""
    assert main_text(html) == f"Harbour\n{FIRST_PARAGRAPH}"


def test_keeps_article_inside_wrapper_with_sidebar_in_class_name():
    html = f"""<div class="content-sidebar-wrap"><article class="post comments-open">
        <h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><div class="share">Tell a friend</div></article>
        <div class="sidebar"><p>{SECOND_PARAGRAPH}</p></div></div>"""
    assert main_text(html) == f"Harbour\n{FIRST_PARAGRAPH}"


def test_excludes_sidebar_teaser_with_headline():
    teaser = "<article><h1>Read this too</h1><p>Biscuits are back.</p></article>"
    assert (
        main_text(
            f'<div><p>{FIRST_PARAGRAPH}</p></div><div class="sidebar">{teaser}</div>'
        )
        == FIRST_PARAGRAPH
    )
    assert main_text(f"<aside>{teaser}</aside>") == ""


def test_supports_div_and_table_layouts():
    div_html = f"<div><div>Hi.</div><div>{FIRST_PARAGRAPH}</div><div>Bye.</div></div><div>Imprint</div>"
    table_html = (
        f"<table><tr><td>Left<td>Hi.<br>{FIRST_PARAGRAPH}<br>Bye.<td>Right</table>"
    )
    assert (
        main_text(div_html) == main_text(table_html) == f"Hi.\n{FIRST_PARAGRAPH}\nBye."
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input></form>",
        '<div class="ad-slot"><div>{}</div></div>',
        "<div id=cookieNotice>{}</div>",
        '<p class="sponsored">{}',
        '<section id="comments"><article><p>{}</p></article></section>',
        '<div style="display: none">{}</div>',
        '<script>let end = "</p>"; // {}</script>',
        "<STYLE>/* {} */</STYLE>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_regardless_of_length(furniture, container):
    boilerplate = furniture.format("Buy more biscuits today. " * 100)
    html = f"{boilerplate}<{container}><p>{FIRST_PARAGRAPH}</p>{boilerplate}<p>{SECOND_PARAGRAPH}</p></{container}>{boilerplate}"
    assert main_text(html) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a&amp;b &lt;i&gt;\n\t&#x1F600;&nbsp; &amp;lt; </p>", "a&b <i> 😀 &lt;"),
        (
            "<p>un<b>bro</b>ken <i title='a > b'>1 < 2</i><br>next",
            "unbroken 1 < 2\nnext",
        ),
        (
            '<article><header><h1>Hi</h1></header><a href="/">more</a></article>',
            "Hi\nmore",
        ),
        (
            f"<header>{FIRST_PARAGRAPH}</header><article>Tiny</article><div>{SECOND_PARAGRAPH}</div>",
            "Tiny",
        ),
        (
            '<body class="sidebar"><form><article class="has-comments">Kept</article>',
            "Kept",
        ),
        ("<article>Cut off<p>here<a href='", "Cut off\nhere"),
        ("</div></p>stray ends<svg/> stay", "stray ends stay"),
        ("a&#" + "9" * 5000 + ";", "a�"),
        (f"<title>Title</title><ul>{MENU_HTML}</ul>", ""),
    ],
    ids=range(9),
)
def test_blocks_are_decoded_and_joined(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("junk", ["<div>", "<a ", '<a b="', "<!--", "</b>", "<script "])
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    assert main_text("<p>start</p>" + junk * 100_000) == "start"


def test_returns_one_row_per_edge_case_page(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}</p>" * 10_000
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (3, long_page),
        (4, "<p>twin"),
        (4, "<p>twin"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df["page_id"]))
    expected = ["", "", "plain", "\n".join([FIRST_PARAGRAPH] * 10_000), "twin", "twin"]
    assert [row.text for row in result_df.collect()] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
