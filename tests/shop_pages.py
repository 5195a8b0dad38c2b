"""Helpers to build HTML pages and crawl records for a mock shop."""

from html import escape

from tests.support import timestamp_at

BASE_URL = "http://shop.example/"


def card(title, price="£10.00", rating="Three", availability="In stock"):
    return (
        f'<article class="product_pod"><img src="cover.jpg"><p class="star-rating {rating}"><i></i></p>'
        f'<h3><a href="item.html" title="{escape(title)}">More</a></h3><p class="price_color">{escape(price)}</p>'
        f'<p class="availability instock"><i></i> {availability} </p></article>'
    )


def _anchor(text, href):
    return f"<a>{text}</a>" if href is None else f'<a href="{escape(href)}">{text}</a>'


def next_link(href):
    return f'<ul><li class="next">{_anchor("next", href)}</li></ul>'


def sidebar(*links):
    items = "".join(f"<li>{_anchor(escape(name), href)}</li>" for name, href in links)
    return f'<div class="side_categories"><ul><li><a href="all.html">All</a><ul>{items}</ul></li></ul></div>'


def make_fetches(crawl_id, pages):
    """Build HTTP 200 fetch records from ``(path, html)`` pairs, with IDs starting at ``10 * crawl_id``."""
    indexed_pages = enumerate(pages, start=10 * crawl_id)
    return [
        (fetch_id, crawl_id, 1, BASE_URL + path, 200, timestamp_at(0), html)
        for fetch_id, (path, html) in indexed_pages
    ]


def build_single_crawl_tables():
    """Build one crawl with an unnamed category and a two-book category; one book has a nonstandard rating and availability."""
    maps_html = card("A") + card("B", "£30.00", "five", "Sold out")
    pages = [
        ("index.html", sidebar(("", "1"), ("Maps", "2"))),
        ("catalogue/1", card("N")),
        ("catalogue/2", maps_html),
    ]
    return {
        "crawls": [(1, 1, BASE_URL, timestamp_at(0))],
        "fetched_pages": make_fetches(1, pages),
    }
