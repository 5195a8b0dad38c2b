"""User-configurable settings: site layout, scrape quota and cleaning rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteLayout:
    """The addresses and CSS selectors of a shop. Selectors may use tags, classes and descendants."""

    index_page: str = "index.html"
    catalogue_folder: str = "catalogue/"
    category_link: str = "div.side_categories ul li ul li a"
    card: str = "article.product_pod"
    heading: str = "h3"
    price: str = "p.price_color"
    rating: str = "p.star-rating"
    availability: str = "p.instock.availability"
    next_link: str = "li.next a"


@dataclass(frozen=True)
class Quota:
    """Minimum category and row counts. A scrape stops at the end of the first category where both are met."""

    min_categories: int = 3
    min_rows: int = 60


@dataclass(frozen=True)
class CleaningRules:
    """Rules for parsing raw text into typed values.

    ``rate`` is the exchange rate in INR per GBP. ``rating_words`` and ``more_rating_words`` each list rating labels
    from 1 upwards. The defaults are used when a field fails to parse in every row, leaving no median to impute.
    """

    rate: float = 105.5
    rating_words: tuple[str, ...] = ("One", "Two", "Three", "Four", "Five")
    in_stock_phrase: str = "in stock"
    out_of_stock_phrase: str = "out of stock"
    default_price: float = 0.0
    default_rating: int = 3
    more_rating_words: tuple[str, ...] = ()
    more_in_stock_phrases: tuple[str, ...] = ()
    more_out_of_stock_phrases: tuple[str, ...] = ()


DEFAULT_LAYOUT = SiteLayout()
DEFAULT_QUOTA = Quota()
DEFAULT_RULES = CleaningRules()
