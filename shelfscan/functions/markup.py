"""Extract links and product cards from an HTML column.

Spark cannot parse HTML that is not well-formed XML, so this step runs in Python on Arrow batches.
A single regex tokenizes each page into tags and text, and elements are represented as token spans; no DOM tree
is built. Markup inside comments, scripts and styles is ignored, and an unclosed element ends with its parent.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from html import unescape
from itertools import accumulate, chain, groupby, starmap

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfscan.schemas import CARD_FIELDS
from shelfscan.settings import DEFAULT_LAYOUT, SiteLayout

# Bytes of HTML per chunk. Batches are chunked because Python objects use several times the memory of Arrow data.
CHUNK_BYTES = 2**20

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["']))[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?: (/[a-zA-Z][^\s/>]*+ | (?!(?i:script|style)[\s/>])[a-zA-Z][^\s/>]*+) (|{_ATTRIBUTES}) >
            | (?i: script{_ATTRIBUTES} (?: (?<=/)> | >.*?(?:</script\s*>|\Z) ))
            | (?i: style{_ATTRIBUTES} (?: (?<=/)> | >.*?(?:</style\s*>|\Z) ))
            | !--.*?(?:-->|\Z)    # a comment
            | [!?/][^>]*+>?       # a doctype or other declaration
            | [a-zA-Z].*          # a tag that the end of the page cuts off
        )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_UNQUOTED_LAST_VALUE = re.compile(r"""=\s*[^\s"'=]+\Z""")

_LINKS = pa.list_(pa.struct({"text": pa.string(), "href": pa.string()}))
_CARDS = pa.list_(pa.struct(dict.fromkeys(CARD_FIELDS, pa.string())))

_Selector = list[tuple[str, frozenset[str]]]


class _Page:
    """A parsed HTML page. Each element is identified by the index of its start tag in the page's tag list."""

    def __init__(self, html: str | None):
        tokens = _MARKUP.split(html or "")
        tags, attributes = tokens[1::3], tokens[2::3]
        self._texts = tokens[0::3]
        self._attributes = attributes
        self._classes = {}
        self._by_tag = by_tag = defaultdict(list)
        self._ends = ends = [len(tags)] * len(tags)
        open_elements = []
        pending_end_tags = defaultdict(int)
        for position, tag in enumerate(tags):
            if tag is None:
                continue
            tag = tag.lower()
            if pending_end_tags.get(tag):
                end_tag = None
                while end_tag != tag:
                    end_tag, element = open_elements.pop()
                    pending_end_tags[end_tag] -= 1
                    ends[element] = position
            elif tag[0] != "/":
                by_tag[tag].append(position)
                attr_text = attributes[position]
                if tag in _VOID_TAGS or (
                    attr_text.endswith("/")
                    and not _UNQUOTED_LAST_VALUE.search(attr_text)
                ):
                    ends[position] = position
                else:
                    end_tag = "/" + tag
                    open_elements.append((end_tag, position))
                    pending_end_tags[end_tag] += 1

    def select(self, selector: _Selector) -> list[int]:
        """Return the elements matching the selector, in document order."""
        selected, raw_attrs = None, self._attributes
        for tag, classes in selector:
            matches = (
                self._by_tag[tag] if tag else sorted(chain(*self._by_tag.values()))
            )
            if selected is not None:
                max_ends = [
                    0,
                    *accumulate([self._ends[parent] for parent in selected], max),
                ]
                matches = [
                    element
                    for element in matches
                    if element < max_ends[bisect_left(selected, element)]
                ]
            if classes:
                by_attrs = {raw_attrs[element]: element for element in matches}
                matching_attrs = {
                    text
                    for text, element in by_attrs.items()
                    if classes.issubset(self.classes(element))
                }
                matches = [
                    element
                    for element in matches
                    if raw_attrs[element] in matching_attrs
                ]
            selected = matches
        return selected

    def first_inside(self, parent: int | None, elements: list[int]) -> int | None:
        if parent is None:
            return None
        index = bisect_right(elements, parent)
        return (
            elements[index]
            if index < len(elements) and elements[index] < self._ends[parent]
            else None
        )

    def attribute(self, element: int | None, name: str) -> str | None:
        if element is not None:
            for key, double_quoted, single_quoted, unquoted in reversed(
                _ATTRIBUTE.findall(self._attributes[element])
            ):
                if key.lower() == name:
                    return _unescape_html(double_quoted or single_quoted or unquoted)
        return None

    def classes(self, element: int | None) -> list[str]:
        attr_text = "" if element is None else self._attributes[element]
        if attr_text not in self._classes:
            self._classes[attr_text] = (self.attribute(element, "class") or "").split()
        return self._classes[attr_text]

    def text(self, element: int | None) -> str | None:
        """Return the element's text nodes, each stripped, concatenated without a separator."""
        if element is None:
            return None
        return "".join(
            [
                _unescape_html(node).strip()
                for node in self._texts[element + 1 : self._ends[element] + 1]
            ]
        )


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. No valid code point needs that many, so truncate them.
        return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))


def _parse_selector(selector: str) -> _Selector:
    """Parse a CSS selector such as ``div.menu ul a`` into one ``(tag, classes)`` pair per step."""
    steps = selector.split()
    if not steps or not all(re.fullmatch(r"[\w-]*(\.[\w-]+)*", step) for step in steps):
        raise ValueError(
            f"a selector may only use tags, classes and descendants: {selector!r}"
        )
    return [
        (tag.lower(), frozenset(classes))
        for tag, *classes in (step.split(".") for step in steps)
    ]


def _make_link_extractor(selector: str) -> Callable[[_Page], list[tuple]]:
    steps = _parse_selector(selector)
    return lambda page: [
        (page.text(link), page.attribute(link, "href")) for link in page.select(steps)
    ]


def _make_card_extractor(layout: SiteLayout) -> Callable[[_Page], list[tuple]]:
    raw_selectors = (
        layout.card,
        layout.heading,
        "a",
        layout.price,
        layout.rating,
        layout.availability,
    )
    selectors = [_parse_selector(selector) for selector in raw_selectors]
    _, rating_classes = _parse_selector(layout.rating)[-1]

    def extract_cards(page: _Page) -> list[tuple]:
        cards, headings, anchors, prices, ratings, stock_labels = map(
            page.select, selectors
        )
        find_first, rows = page.first_inside, []
        for card in cards:
            title = page.attribute(
                find_first(find_first(card, headings), anchors), "title"
            )
            rating_words = (
                word
                for word in page.classes(find_first(card, ratings))
                if word not in rating_classes
            )
            price = page.text(find_first(card, prices))
            availability = page.text(find_first(card, stock_labels))
            rows.append(
                (title and title.strip(), price, next(rating_words, None), availability)
            )
        return rows

    return extract_cards


def _chunk_pages(pages: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive pages, each with at most ``CHUNK_BYTES`` of HTML excluding its first page."""
    start = 0
    for _, chunk in groupby(
        size // CHUNK_BYTES
        for size in accumulate(pc.binary_length(pages).fill_null(0).to_pylist())
    ):
        end = start + len(list(chunk))
        yield slice(start, end)
        start = end


def _apply_page_extractor(
    extractor: Callable, return_type: pa.DataType, html: Column, *extra_cols: Column
) -> Column:
    def parse_chunk(*arrays: pa.Array) -> pa.Array:
        extract_cached = cache(lambda text, *args: extractor(_Page(text), *args))
        rows = zip(*(array.to_pylist() for array in arrays), strict=True)
        return pa.array(starmap(extract_cached, rows), return_type)

    def parse_pages(*arrays: pa.Array) -> pa.Array:
        parsed_chunks = [
            parse_chunk(*(array[chunk] for array in arrays))
            for chunk in _chunk_pages(arrays[0])
        ]
        return pa.chunked_array(parsed_chunks, return_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and parse each page twice.
    parse_udf = F.arrow_udf(
        parse_pages, from_arrow_type(return_type)
    ).asNondeterministic()
    return parse_udf(F.make_valid_utf8(html), *extra_cols)


def parse_links(html: Column, selector: str) -> Column:
    """Return an array of ``(text, href)`` structs for the elements matching the selector, in document order."""
    return _apply_page_extractor(_make_link_extractor(selector), _LINKS, html)


def cards_in(html: Column, layout: SiteLayout = DEFAULT_LAYOUT) -> Column:
    """Extract product cards as an array of ``(title, price, star_rating, availability)``. Missing fields are null."""
    return _apply_page_extractor(_make_card_extractor(layout), _CARDS, html)


def parse_page_content(
    html: Column,
    with_sidebar: Column,
    with_cards: bool,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> Column:
    """Parse each page once and return a struct of ``n_items``, ``next_links``, ``sidebar`` and ``cards``."""
    card_selector = _parse_selector(layout.card)
    extract_cards = _make_card_extractor(layout)
    extract_next_links = _make_link_extractor(layout.next_link)
    extract_sidebar = _make_link_extractor(layout.category_link)

    def extract_content(page: _Page, include_sidebar: bool) -> dict:
        return {
            "n_items": len(page.select(card_selector)),
            "next_links": extract_next_links(page),
            "sidebar": extract_sidebar(page) if include_sidebar else None,
            "cards": extract_cards(page) if with_cards else None,
        }

    return_type = pa.struct(
        {
            "n_items": pa.int32(),
            "next_links": _LINKS,
            "sidebar": _LINKS,
            "cards": _CARDS,
        }
    )
    return _apply_page_extractor(extract_content, return_type, html, with_sidebar)
