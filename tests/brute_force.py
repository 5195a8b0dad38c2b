"""Brute-force reference implementations of logic SQL cannot express, using the stdlib HTML and CSV parsers."""

import csv
import io
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from itertools import accumulate
from operator import itemgetter

from tests.support import read_dicts

HEADER = "title,price,star_rating,availability,category"
CARD_FIELD_SELECTORS = [
    "h3",
    "p.price_color",
    "p.star-rating",
    "p.instock.availability",
]


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)

    @property
    def classes(self):
        return self.attributes.get("class", "").split()

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def matches(self, selector_parts):
        tag, *classes = selector_parts[-1].split(".")
        if tag not in ("", self.tag) or not set(classes) <= set(self.classes):
            return False
        ancestor = self.parent
        while (
            selector_parts[:-1]
            and ancestor
            and not ancestor.matches(selector_parts[:-1])
        ):
            ancestor = ancestor.parent
        return ancestor is not None

    def all(self, selector):
        return [node for node in self.descendants() if node.matches(selector.split())]

    def first(self, selector):
        return next(iter(self.all(selector)), None)

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child.text() if isinstance(child, Node) else child.strip()
            for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("document", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs}, self.current)
        self.current.children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        self.current = node.parent if node else self.current
        self.handle_comment("")

    def handle_comment(self, data):
        self.current.children.append("")

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        children = self.current.children
        children.append(
            (children.pop() if children and isinstance(children[-1], str) else "")
            + data
        )


@cache
def tree(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def links(html, selector):
    return [
        (node.text(), node.attributes.get("href")) for node in tree(html).all(selector)
    ]


@cache
def cards(html):
    records = []
    for card in tree(html).all("article.product_pod"):
        heading, price, stars, stock = map(card.first, CARD_FIELD_SELECTORS)
        anchor = heading and heading.first("a")
        title = anchor and anchor.attributes.get("title")
        rating_classes = [
            name for name in (stars.classes if stars else []) if name != "star-rating"
        ] or [None]
        records.append(
            (
                title and title.strip(),
                price and price.text(),
                rating_classes[0],
                stock and stock.text(),
            )
        )
    return records


def next_hrefs(fetch):
    return [href for _, href in links(fetch["html"], "li.next a")]


def next_url(fetch):
    href = (next_hrefs(fetch) or [None])[0]
    parent_url, slash, _ = fetch["url"].rpartition("/")
    return None if href is None else f"{parent_url if slash else fetch['url']}/{href}"


def is_listing(fetch):
    return fetch["status"] == 200 and bool(cards(fetch["html"]))


@dataclass
class Chain:
    category: str
    url: str | None
    pages: list
    reason: str
    stop_url: str | None

    @property
    def cards(self):
        return [card for page in self.pages for card in cards(page["html"])]


class Crawl:
    def __init__(self, row, fetches, min_categories=3, min_rows=60):
        self.crawl_id = row["crawl_id"]
        self.shop_id = row["shop_id"]
        self.started_at = row["started_at"]
        self.fetches = fetches
        self.pages = {
            fetch["url"]: fetch for fetch in sorted(fetches, key=itemgetter("fetch_id"))
        }
        self.index_url = row["base_url"] + "index.html"
        index = self.pages.get(self.index_url)
        self.has_index = (
            bool(index) and index["status"] is not None and index["status"] < 400
        )
        category_links = (
            links(index["html"], "div.side_categories ul li ul li a")
            if self.has_index
            else []
        )
        self.chains = [
            self._chain(category, href, row["base_url"])
            for category, href in category_links
        ]
        self.totals = list(accumulate(len(chain.cards) for chain in self.chains))
        valid_cutoffs = [
            n
            for n, total in enumerate(self.totals, 1)
            if n >= min_categories and total >= min_rows
        ]
        self.cut = min(valid_cutoffs, default=0)
        self.rows = [
            (*card, chain.category)
            for chain in self.chains[: self.cut]
            for card in chain.cards
        ]

    def _chain(self, category, href, base_url):
        start = (
            href
            if href is None
            else f"{base_url}catalogue/{href.replace('../', '').removeprefix('catalogue/')}"
        )
        visited, url = {}, start
        while not (stop_reason := self._refusal(url, visited)):
            visited[url] = self.pages[url]
            url = next_url(visited[url])
        return Chain(category, start, list(visited.values()), stop_reason, url)

    def _refusal(self, url, visited):
        if url is None:
            return (
                "last_page"
                if visited and not next_hrefs(list(visited.values())[-1])
                else "no_href"
            )
        if url in visited:
            return "cycle"
        if url not in self.pages:
            return "not_fetched"
        if self.pages[url]["status"] != 200:
            return "bad_status"
        return None if cards(self.pages[url]["html"]) else "no_cards"


@cache
def distinct_fetches(data_dir):
    return list(
        {
            fetch["fetch_id"]: fetch for fetch in read_dicts(data_dir, "fetched_pages")
        }.values()
    )


def served_fetches(data_dir):
    return [fetch for fetch in distinct_fetches(data_dir) if fetch["status"] == 200]


@cache
def crawls(data_dir, min_categories=3, min_rows=60):
    fetches_by_crawl = defaultdict(list)
    for fetch in distinct_fetches(data_dir):
        fetches_by_crawl[fetch["crawl_id"]].append(fetch)
    rows = sorted(read_dicts(data_dir, "crawls"), key=itemgetter("crawl_id"))
    return [
        Crawl(row, fetches_by_crawl[row["crawl_id"]], min_categories, min_rows)
        for row in rows
    ]


def csv_records(text):
    """Return the records after the header, or None if the header is missing or invalid."""
    first_line, line_end, body = (
        (text or "").removeprefix("\N{BYTE ORDER MARK}").partition("\n")
    )
    if first_line + line_end not in (HEADER, HEADER + "\n", HEADER + "\r\n"):
        return None
    # The csv module treats a lone carriage return as a record terminator, so mask those while parsing.
    masked = body.replace("\r\n", "\1").replace("\r", "\2").replace("\1", "\r\n")
    records = filter(None, csv.reader(io.StringIO(masked, newline="")))
    return [[value.replace("\2", "\r") for value in record] for record in records]


def csv_rows(text):
    """Return a tuple of ``record_no`` and the five field values for each loaded record."""
    numbered = enumerate(csv_records(text) or [], start=1)
    return [
        (n, *[value or None for value in [*record, *[""] * 5][:5]])
        for n, record in numbered
        if len(record) <= 5
    ]


def repair_mojibake(text):
    try:
        return (
            None
            if text is None or text.isascii()
            else text.encode("latin-1").decode("utf-8")
        )
    except UnicodeError:
        return None
