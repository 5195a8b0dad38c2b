"""Parsers for the scraped price, rating and availability fields. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscan.settings import DEFAULT_RULES, CleaningRules


def parse_price(text: Column) -> Column:
    """Parse the first run of digits and dots as a double: ``£1,234.50`` is 1; ``1.2.3`` and ``Free`` are null."""
    return F.regexp_extract(text, "[0-9.]+", 0).try_cast("double")


def has_digits_after_price(text: Column) -> Column:
    """Check whether more digits follow the number matched by :func:`parse_price`, as in ``1,234.50``."""
    return text.rlike("^(?>[^0-9.]*[0-9.]+[^0-9]*)[0-9]")


def has_minus_before_price(text: Column) -> Column:
    """Check whether a minus sign directly precedes the number matched by :func:`parse_price`, which ignores signs."""
    return text.rlike("^[^0-9.]*-[0-9.]")


def parse_rating(word: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Map a rating word to its numeric value. Matching is case- and whitespace-sensitive."""
    ratings = [
        *enumerate(rules.rating_words, start=1),
        *enumerate(rules.more_rating_words, start=1),
    ]
    return F.coalesce(*(F.when(word == label, rating) for rating, label in ratings))


def parse_availability(text: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return true if the text contains an in-stock phrase, false for an out-of-stock phrase, and null otherwise.

    Matching is case-insensitive, and in-stock phrases take precedence.
    """
    phrase_flags = [
        (phrase, True)
        for phrase in (rules.in_stock_phrase, *rules.more_in_stock_phrases)
    ]
    phrase_flags += [
        (phrase, False)
        for phrase in (rules.out_of_stock_phrase, *rules.more_out_of_stock_phrases)
    ]
    return F.coalesce(
        *(
            F.when(F.lower(text).contains(phrase.lower()), in_stock)
            for phrase, in_stock in phrase_flags
        )
    )
