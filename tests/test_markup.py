"""Tests for HTML extraction. The malformed markup is synthetic."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscan import SiteLayout
from shelfscan.functions.markup import cards_in, parse_links
from tests import brute_force
from tests.shop_pages import card

FRAGMENTS = [
    *(
        '<article class="product_pod">',
        "<ARTICLE CLASS=product_pod>",
        "<article class='ad product_pod_ad'>",
    ),
    *(
        "</article>",
        "<h3>",
        "</H3>",
        '<a title=" A &amp; B > C " href=x/>',
        "<a data-title='no' href>",
        "</a>",
    ),
    *(
        "<a title=\"first\" TITLE = 'last'>",
        '<a href="closed"/>',
        '<p class="price_color">',
        "</p>",
        "<div>",
    ),
    *(
        '<p class="Two star-rating\tbig">',
        '<p class=" star-rating">',
        '<p class="availability  instock">',
    ),
    *(
        '<p class="availability">',
        "<br>",
        "<img src=a>",
        "</br>",
        "<b>",
        "</b>",
        " text ",
        "&nbsp;&#163;5\n",
        "1 < 2",
    ),
    *(
        '<!-- <article class="product_pod"> -->',
        "<script>'<h3><a title=x></p>'</SCRIPT>",
        "<style>a>b{}</style>",
    ),
    *(
        "<!DOCTYPE html>",
        "<?xml?>",
        '<script src="x"/>',
        "<scripted>",
        "<ul>",
        "<li class=next>",
    ),
    *("</ul>", "</div >", "<a title=it's>"),
]


def extract(spark, column_fn, pages):
    pages_df = spark.createDataFrame(list(enumerate(pages)), "n int, html string")
    rows = pages_df.select("n", column_fn(pages_df["html"])).collect()
    return [[tuple(item) for item in items] for _, items in sorted(rows)]


@pytest.fixture(scope="module")
def tag_soup():
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(3000)]


def test_card_extraction_matches_stdlib_parser_on_malformed_html(spark, tag_soup):
    expected = [brute_force.cards(page) for page in tag_soup]
    assert sum(None not in item for items in expected for item in items) > 10
    assert extract(spark, cards_in, tag_soup) == expected


@pytest.mark.parametrize(
    "selector", ["li.next a", "div div a", ".product_pod .star-rating", "ul li ul li a"]
)
def test_link_extraction_matches_stdlib_parser_on_malformed_html(
    spark, tag_soup, selector
):
    expected = [brute_force.links(page, selector) for page in tag_soup]
    assert any(expected)
    assert (
        extract(spark, lambda html: parse_links(html, selector), tag_soup) == expected
    )


def test_extracts_card_fields(spark):
    expected_by_page = {
        card("\xa0 A & B ", "£12.50", "Four", "In <b>stock</b>"): [
            ("A & B", "£12.50", "Four", "Instock")
        ],
        '<article class="product_pod"><h3></h3><h3><a title="second">': [
            (None, None, None, None)
        ],
        '<li><article class="product_pod"></li><p class="price_color">outside': [
            (None, None, None, None)
        ],
        '<article class="product_pod"><p class="price_color">£1<a title="cut > off': [
            (None, "£1", None, None)
        ],
        "<!-- never closed " + card("Hidden"): [],
        "<script>" + card("Hidden"): [],
        "": [],
        None: [],
    }
    assert extract(spark, cards_in, expected_by_page) == list(expected_by_page.values())


def test_extracts_cards_with_custom_layout(spark):
    layout = SiteLayout(
        card="div.tile",
        heading="h2",
        price=".cost",
        rating="span.stars.big",
        availability="em",
    )
    page = '<div class=tile><h2><a title=T></a></h2><b class=cost>$2</b><span class="big stars Two"></span><em>Yes</em>'
    assert extract(spark, lambda html: cards_in(html, layout), [page]) == [
        [("T", "$2", "Two", "Yes")]
    ]


def test_pathological_html_is_fully_parsed(spark):
    page = "<div>" * 200_000 + "</b>" * 200_000 + "<" * 200_000 + " " + card("Last")
    assert extract(spark, cards_in, [page]) == [
        [("Last", "£10.00", "Three", "In stock")]
    ]


def test_handles_oversized_character_references_and_invalid_bytes(spark):
    page = f"<a>&#{'1' * 5000};&#{'0' * 5000}65;"
    links = extract(
        spark,
        lambda html: parse_links(F.concat(html, F.expr("string(X'FF')")), "a"),
        [page],
    )
    assert links == [[("\N{REPLACEMENT CHARACTER}A\N{REPLACEMENT CHARACTER}", None)]]


@pytest.mark.parametrize("selector", ["", "ul > li", "a[href]", "#menu a", "a,b", "p."])
def test_rejects_unsupported_selectors(spark, selector):
    with pytest.raises(ValueError, match="tags, classes and descendants"):
        parse_links(F.col("html"), selector)


def test_arrow_batch_is_not_fully_materialized_as_python_objects(spark, monkeypatch):
    captured_fns, original_arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda fn, return_type: captured_fns.append(fn)
        or original_arrow_udf(fn, return_type),
    )
    parse_links(F.col("html"), "a")
    pages = pa.array(
        [f"<a href={n}>£</a>{' ' * 20_000}" if n % 9 else None for n in range(2000)]
    )
    tracemalloc.start()
    try:
        links = captured_fns[0](pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert links.to_pylist() == [
        [{"text": "£", "href": str(n)}] if n % 9 else [] for n in range(2000)
    ]
    assert peak_bytes < pages.nbytes / 10
