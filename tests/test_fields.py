"""Value-level tests for column expressions. The mojibake samples are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscan import CleaningRules, SiteLayout
from shelfscan.functions.fields import (
    has_digits_after_price,
    has_minus_before_price,
    parse_availability,
    parse_price,
    parse_rating,
)
from shelfscan.functions.links import build_category_url, build_next_page_url
from shelfscan.functions.money import convert_currency
from shelfscan.functions.text import has_text, repair_misdecoded
from tests.brute_force import repair_mojibake


def assert_maps(spark, column_fn, expected, data_type="string"):
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(df["value"])).collect()) == expected


def test_parse_price_uses_first_sequence_of_digits_and_dots(spark):
    valid_cases = {
        "£51.77": 51.77,
        "Â£10.00": 10.0,
        "GBP 1,234.50": 1.0,
        "-5.00": 5.0,
        "2e2": 2.0,
        "12.": 12.0,
        ".75": 0.75,
    }
    invalid_cases = dict.fromkeys(
        ["Free", "1.2.3", "Approx. 40", ".", "", None, "NaN", "Infinity", "٤٠"]
    )
    assert_maps(
        spark, parse_price, valid_cases | invalid_cases | {"Was\n£9 now £7": 9.0}
    )


def test_detects_trailing_digits_and_leading_minus_in_prices(spark):
    assert_maps(
        spark,
        has_digits_after_price,
        {"1,234.50": True, "9\nor 8": True, "£12.50": False, "12. net": False},
    )
    assert_maps(
        spark,
        has_minus_before_price,
        {"-5": True, "x\n-.5": True, "-£5": False, "5-6": False},
    )


def test_parse_rating_requires_exact_match(spark):
    invalid_cases = dict.fromkeys(["five", "Zero", "Two ", "3", "", None])
    assert_maps(
        spark,
        parse_rating,
        {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5} | invalid_cases,
    )


def test_parse_availability_prioritizes_in_stock_phrase(spark):
    in_stock_cases = dict.fromkeys(
        [
            "In stock (3)",
            "IN STOCK",
            "Not in stock",
            "Out of stock - back in stock soon",
        ],
        True,
    )
    invalid_cases = dict.fromkeys(
        ["Instock", "In  stock", "In\xa0stock", "Pre-order", "", None]
    )
    assert_maps(
        spark,
        parse_availability,
        in_stock_cases | invalid_cases | {"Sorry, OUT OF STOCK": False},
    )


def test_parsers_support_custom_vocabulary(spark):
    rules = CleaningRules(
        rating_words=("Un", "Deux"),
        in_stock_phrase="En stock",
        out_of_stock_phrase="Épuisé",
    )
    assert_maps(spark, lambda word: parse_rating(word, rules), {"Deux": 2, "Two": None})
    assert_maps(
        spark,
        lambda text: parse_availability(text, rules),
        {"EN STOCK": True, "épuisé": False},
    )


def test_convert_currency_rounds_near_ties_in_double_precision(spark):
    # GBP/INR pairs where round, bround, decimal arithmetic or a combined factor would change the last digit.
    near_ties = {
        49.43: 5214.86,
        37.33: 3938.31,
        38.95: 4109.23,
        10.69: 1127.79,
        21.07: 2222.89,
    }
    edge_cases = {0.0: 0.0, -2.0: -211.0, None: None}
    assert_maps(
        spark,
        lambda price: convert_currency(price, 105.5),
        near_ties | edge_cases,
        "double",
    )


def test_convert_currency_matches_pandas_at_penny_increments(spark):
    prices_df = spark.range(200_000).select((F.col("id") / 100).alias("pounds"))
    converted_pdf = (
        prices_df.withColumn("rupees", convert_currency(prices_df["pounds"], 105.5))
        .toArrow()
        .to_pandas()
    )
    assert converted_pdf["rupees"].equals((converted_pdf["pounds"] * 105.5).round(2))


def test_build_category_url(spark):
    expected = {
        "../../shelf/index.html": "http://s/catalogue/shelf/index.html",
        "../catalogue/a/../b": "http://s/catalogue/a/b",
        "http://far/x": "http://s/catalogue/http://far/x",
        "": "http://s/catalogue/",
        None: None,
    }
    assert_maps(
        spark, lambda href: build_category_url(F.lit("http://s/"), href), expected
    )
    flat_layout = SiteLayout(catalogue_folder="")
    assert_maps(
        spark,
        lambda href: build_category_url(F.lit("http://s/"), href, flat_layout),
        {"../a": "http://s/a"},
    )


def test_build_next_page_url(spark):
    expected = {
        "http://s/a/1.html": "http://s/a/../$1",
        "http://s/a/": "http://s/a/../$1",
        "plain\n": "plain\n/../$1",
    }
    assert_maps(spark, lambda url: build_next_page_url(url, F.lit("../$1")), expected)


def test_has_text_accepts_whitespace(spark):
    assert_maps(spark, has_text, {"a": True, " ": True, "": False, None: False})


@pytest.mark.parametrize(
    "broken",
    ["\xc0\x80", "\xed\xa0\x80", "\xf4\x90\x80\x80", "\xe2\x80", "Â£ and £", "Ã©港"],
)
def test_repair_misdecoded_requires_fully_valid_utf8(spark, broken):
    assert_maps(
        spark,
        repair_misdecoded,
        {broken: None, "Â£1": "£1", "plain": None, "": None, None: None},
    )


@given(
    st.lists(
        st.text() | st.text().map(lambda text: text.encode().decode("latin-1")),
        min_size=50,
    )
)
def test_repair_misdecoded_matches_python_reference(spark, texts):
    assert_maps(
        spark, repair_misdecoded, {text: repair_mojibake(text) for text in texts}
    )
