"""Tests for HTML main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from medalake.llm.html_extraction import learn_content_paths, extract_main_text
from medalake.llm.html_page import Page
from tests.llm.corpora import passed_through, prose, text, with_clashing_columns

FIRST = text(prose(1, 30))
SECOND = text(prose(2, 30))
STORY = f"<p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE = f"Title\n\n{FIRST}\n\n{SECOND}"
FILLER_HTML = f"<p>{text(prose(3, 200))}</p>"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/a>b'>Some section</a>" * 4 + "</ul>"


def alone(markup):
    page = Page(markup, {})
    return page.text_in(page.ranked_containers()[:1])


def pages(spark, rows):
    rows = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


@pytest.mark.parametrize(
    "markup",
    [
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1>{STORY}</article>",
        f"<main><article><header><h1>Title</h1><p>By us</p></header><div><div>{STORY}</div></div>"
        f"<footer>Tags</footer><section id=comments>{FILLER_HTML}</section></article></main>",
        f"<div class='page has-sidebar'><div class=x><h1>Title</h1><div class=entry>{STORY}</div>"
        f"</div><div class=rightSidebar>{FILLER_HTML}</div></div><div class=cookie-bar>We use</div>",
        f"<form><main><h1>Title</h1>{STORY}<form><label>Mail</label></form></main></form>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td><H1>Title</H1><P>{FIRST}<P>{SECOND}<tr><td>Legal</table>",
        f"<article><h1>Title</h1><p>{FIRST}<span hidden>x<span>y</span>z</span><div class=ad>Buy"
        f"</div>{NAV_LINKS_HTML}<script>'</p>'</script><!-- <p>no --><p>{SECOND}<button>Go</button>",
        f"<div><header><h1>Site</h1></header><div><h2>Title</h2>{STORY}</div><div>Us</div></div>",
        f"<div class=sidebar-left><div><h1>Title</h1>{STORY}</div><div class=side>Us</div></div>",
        f"<title>Tab</title><style>p{{}}</style><h1>Title</h1>{STORY}<aside>{FILLER_HTML}</aside>",
    ],
    ids=range(9),
)
def test_extracts_article_from_common_layouts(markup):
    assert alone(markup) == ARTICLE


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p> a\n\tb<br>c <b>d</b>e &amp;lt; &#233;&#x41; 1 < 2",
            "a b c de &lt; éA 1 < 2",
        ),
        ("<p><b>open<br><p>next</div></p>", "open\n\nnext"),
        ("<p>See</p><p><a href=x>only a link</a></p>", "See\n\nonly a link"),
        ("<nav>Home</nav><footer>Legal</footer>", ""),
        ("<p>cut off <a href='", "cut off"),
        pytest.param("&#" + "9" * 5000 + ";", "�", id="endless number"),
    ],
)
def test_decodes_and_normalizes_text_blocks(markup, expected):
    assert alone(markup) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/='\" &#;", "<p", "<li>", "</p>", "</body>", "<a", "<!--"])
    )
)
def test_parser_handles_malformed_html(fragments):
    assert alone("".join(fragments)) == alone("".join(fragments)).strip()


def make_site_page(page_number, article, boilerplate):
    return (
        f"<div class='a b-{page_number}'><div class=q><p>{article}</p></div></div>"
        f"<div class=r><p>{boilerplate}</p></div>"
    )


def test_host_consensus_overrides_per_page_ranking(spark, any_size):
    articles = [text(prose(i, 400)) for i in range(3)] + ["Brief news"] * 6 + [""]
    boilerplate = text(prose("notice", 40))
    markups = [
        make_site_page(i * 7, article, boilerplate)
        for i, article in enumerate(articles)
    ]
    pages_df = pages(
        spark, [(f"https://News.example/{i}", m) for i, m in enumerate(markups)]
    )
    assert alone(markups[5]) == boilerplate
    content_paths = learn_content_paths(pages_df).select("host", "path", "share")
    assert content_paths.collect() == [("news.example", "body div.a.b-# div.q", 3 / 6)]
    assert [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ] == articles


def test_class_numbers_shared_by_all_pages_distinguish_containers(spark):
    articles = [text(prose(i, length)) for i, length in enumerate([300, 300, 300, 5])]
    markups = [
        f"<div class=c1><p>{article}</p></div><div class=c2><p>{text(prose(article, 60))}</p></div>"
        for article in articles
    ]
    extracted = extract_main_text(
        pages(spark, [("http://h/", markup) for markup in markups])
    )
    assert [row.text for row in extracted.orderBy("page_id").collect()] == articles


def test_minority_template_does_not_use_majority_content_path(spark):
    articles = [text(prose(i, 100)) for i in range(9)]
    markups = [f"<div><p>{article}</p></div>" for article in articles[:6]]
    markups += [
        f"<div>Offer {article[:9]}</div><section>{article}</section>"
        for article in articles[6:]
    ]
    extracted = extract_main_text(
        pages(spark, [("http://h/", markup) for markup in markups])
    )
    assert [row.text for row in extracted.orderBy("page_id").collect()] == articles


def extract_single_host_texts(spark, markups):
    extracted = extract_main_text(
        pages(spark, [("http://h/", markup) for markup in markups])
    )
    return [row.text for row in extracted.orderBy("page_id").collect()]


@pytest.mark.parametrize(
    "box", ["Offer {}", "<a href=x>Offer {}</a>"], ids=["prose", "link"]
)
def test_small_container_penalizes_its_path_even_if_article_is_deeply_nested(
    spark, box
):
    articles = [text(prose(i, 100)) for i in range(9)]
    wrappers = "".join(f"<div class={name}>" for name in "wxyz")
    markups = [f"<div><p>{article}</p></div>" for article in articles[:6]]
    markups += [
        f"<div>{box.format(i)}</div>{wrappers}<section>{articles[i]}" for i in (6, 7, 8)
    ]
    assert extract_single_host_texts(spark, markups) == articles


def test_repeated_containers_on_one_page_do_not_skew_consensus(spark):
    articles = [text(prose(i, 400)) for i in range(3)] + ["Brief news"]
    markups = [
        make_site_page(i, article, text(prose("notice", 40)))
        for i, article in enumerate(articles)
    ]
    listing = "".join(make_site_page(i, f"Teaser {i}", "") for i in range(10, 60))
    assert extract_single_host_texts(spark, [*markups, listing])[:4] == articles


def test_consensus_is_preserved_for_every_host_template(spark, any_size):
    articles = [text(prose(i, 400)) for i in range(3)] + ["Brief news"] * 6
    markups = [
        make_site_page(i, article, text(prose("notice", 40)))
        for i, article in enumerate(articles)
    ]
    other_articles = [f"Story {i}" for i in range(200)]
    markups += [
        f"<article class=cat-{i // 2}>{article}"
        for i, article in enumerate(other_articles)
    ]
    assert extract_single_host_texts(spark, markups) == articles + other_articles


def test_learned_paths_apply_only_to_new_pages_from_the_same_host(spark):
    boilerplate = text(prose("notice", 40))
    training_rows = [
        ("http://h/", make_site_page(i, text(prose(i, 400)), boilerplate))
        for i in range(3)
    ]
    new_rows = [
        (url, make_site_page(9, "Brief news", boilerplate))
        for url in ("http://h/9", "http://other/9")
    ]
    extracted = extract_main_text(
        pages(spark, new_rows), learn_content_paths(pages(spark, training_rows))
    )
    assert [row.text for row in extracted.orderBy("page_id").collect()] == [
        "Brief news",
        boilerplate,
    ]


def test_edge_case_rows(spark):
    normal_rows = [
        ("http://h/", f"<article><p>Story {i}</p></article>") for i in (1, 2, 2)
    ]
    nested_html = "<div>" * 50_000 + "deep"
    long_html = "<article>" + "<p>word</p>" * 100_000
    edge_case_rows = [
        ("http://h/", None),
        ("http://h/", ""),
        (None, "plain"),
        ("//h", nested_html),
        ("?", long_html),
    ]
    pages_df = with_clashing_columns(pages(spark, normal_rows + edge_case_rows))
    rows = (
        extract_main_text(pages_df.withColumn("text", pages_df.page_id))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in rows] == (
        [
            "Story 1",
            "Story 2",
            "Story 2",
            "",
            "",
            "plain",
            "deep",
            "\n\n".join(["word"] * 100_000),
        ]
    )
    assert passed_through(rows[0])


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
