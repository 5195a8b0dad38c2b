"""Small input tables covering edge cases: nulls, ties, duplicates, broken pagination, large ids and hot keys.

All data, including the mis-decoded and malformed text, is synthetic.
"""

import csv
import io
import random

from shelfscan.schemas import RAW_FIELDS
from tests.shop_pages import card, next_link, sidebar
from tests.support import timestamp_at

HOT_SHOP = 2**40
SHOPS = [HOT_SHOP] * 4 + [-7, 0, 3, 4, 5, 6]
TITLES = [
    *(f"Book {n}" for n in range(25)),
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        " Book 1 ",
        "book 1",
        "#1 Book",
        'The "Quoted", Book',
        "Back\\slash\\",
        '\\"x\\"',
    ),
    *(
        "Two\nLines",
        "Two\r\nLines",
        "Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "CafÃ©",
        "港町",
        "Long " * 3000,
    ),
]
PRICES = [
    *(
        f"£{pounds}.{pence}"
        for pounds in (9, 20, 37, 40)
        for pence in ("00", "33", "95")
    ),
    *(
        None,
        "",
        "Free",
        "Â£49.43",
        "£1,234.50",
        "-5.00",
        "£1.2.3",
        "Approx. 40",
        "12.",
        ".75",
        "2e2",
        "£0.00",
        "£900",
    ),
]
RATINGS = ["One", "Two", "Three", "Four", "Five"] * 2 + [
    None,
    "",
    "five",
    "Zero",
    "Two ",
    "3",
]
STOCK = ["In stock"] * 4 + [
    "Out of stock",
    "IN STOCK (3)",
    "Not in stock",
    None,
    "",
    "Pre-order",
    "In\xa0stock",
]
CATEGORIES = ["Maps"] * 5 + [
    "maps",
    "Maps ",
    "Zines",
    "atlas",
    "Ｚｉｎｅ",
    "📚 Sets",
    "MÃ¤rchen",
    " ",
    "",
    None,
]


def build_edge_case_tables(seed=1):
    rng = random.Random(seed)
    crawls, fetches = _build_crawls(rng)
    names = [
        None,
        None,
        "",
        "Maps",
        "Maps",
        "Zines",
        "Zines ",
        "Unused",
        "📚 Sets",
        "Ｚｉｎｅ",
    ]
    return {
        "crawls": crawls,
        "fetched_pages": fetches,
        "pages": _build_navigation_pages(),
        "raw_items": _build_raw_items(rng),
        "raw_files": _build_raw_files(rng),
        "books": _build_books(rng),
        "categories": list(zip([9, 1, 2, 7, 3, 2**35, 5, 6, 4, 8], names, strict=True)),
    }


def _random_fields(rng):
    return tuple(
        rng.choice(values) for values in (TITLES, PRICES, RATINGS, STOCK, CATEGORIES)
    )


def _build_raw_items(rng):
    scrapes = [
        (rng.choice(SHOPS), rng.choice([1, 2, 5, 8]), _random_fields(rng))
        for _ in range(1500)
    ]
    baseline = [_random_fields(rng) for _ in range(12)]
    for scrape_no, items in enumerate(
        [baseline, baseline, baseline[::-1], baseline + baseline[:2]], start=1
    ):
        scrapes += [(70, scrape_no, fields) for fields in items]
    scrapes += [(71, 1, ("Priceless", "Free", "Zero", "In stock", "Maps"))]
    scrapes += [
        (72, 1, ("Gone", "£1", "One", "In stock", "Maps")),
        (72, 2, (None, "£1", "One", "In stock", "Maps")),
    ]
    row_ids = sorted(rng.sample(range(-(2**61), 2**61), len(scrapes)))
    rows = [
        (row_id, shop_id, scrape_no, timestamp_at(rng.randrange(12) * 30), *fields)
        for row_id, (shop_id, scrape_no, fields) in zip(row_ids, scrapes, strict=True)
    ]
    return rng.sample(rows, len(rows))


def _build_books(rng):
    prices = [
        None,
        -3.5,
        0.0,
        19.999,
        20.0,
        20.0,
        25.5,
        25.5,
        38.95,
        40.0,
        40.001,
        49.43,
    ]
    return [
        (
            book_id,
            rng.choice(TITLES),
            rng.choice(prices),
            rng.choice([None, -1.0, 2110.0, float("inf")]),
            rng.choice([None, 0, 1, 2, 3, 4, 4, 5, 5, 6]),
            rng.choice([None, 0, 1, 1, 1, 2]),
            rng.choice([3, 3, 3, 3, 7, 1, 9, 2, 2**35, 4, None, 404]),
        )
        for book_id in rng.sample(range(2**50), 400)
    ] + [(2**50 + 1, "Alone", None, None, None, None, 8)]


def _build_raw_files(rng):
    header = ",".join(RAW_FIELDS)
    texts = [
        None,
        "",
        header,
        header + "\n",
        "\n" + header,
        header.replace(",", ";") + "\na;b",
        header + ",x\na",
    ]
    texts += [
        f'"{header}"\na',
        f'\N{BYTE ORDER MARK}{header}\r\n\r\n""\r\n \n,,,,\n,,,,,\n#a,b\rc',
    ]
    for _ in range(20):
        body = io.StringIO()
        newline = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            body,
            lineterminator=newline,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows(
            (*_random_fields(rng), "", "x")[: rng.choice([5] * 8 + [0, 2, 6, 7])]
            for _ in range(25)
        )
        texts.append(
            header + newline + body.getvalue().removesuffix(rng.choice(["", newline]))
        )
    shops = [3, 4, 80, 81, 82, 83]
    texts += texts[-2:]
    files = [
        (2**34 + 3 * n, rng.choice(shops), timestamp_at(rng.randrange(3)), text)
        for n, text in enumerate(texts)
    ]
    return [
        *files,
        (1, 5, timestamp_at(0), header),
        (2, 6, timestamp_at(0), "no header"),
    ]


def _build_crawls(rng):
    crawls, responses = [], []
    for crawl_id in [2**45, *range(1, 16)]:
        shop_id = rng.choice(SHOPS)
        base_url = f"http://shop{shop_id}.example/store/"
        if crawl_id != 15:
            crawls.append((crawl_id, shop_id, base_url, timestamp_at(rng.randrange(3))))
        if crawl_id != 14:
            responses += [
                (crawl_id, shop_id, *response)
                for response in _build_site(rng, base_url, crawl_id)
            ]
    rng.shuffle(responses)
    fetches = [
        (
            2**33 + n,
            crawl_id,
            shop_id,
            url,
            status,
            timestamp_at(rng.randrange(8) * 30),
            html,
        )
        for n, (crawl_id, shop_id, url, status, html) in enumerate(responses)
    ]
    fetches += (
        rng.sample(fetches, 40)
        + [next(fetch for fetch in fetches if fetch[4] == 200)] * 150
    )
    return crawls, rng.sample(fetches, len(fetches))


def _build_site(rng, base_url, crawl_id):
    category_ids = range(rng.randrange(3, 8))
    prefixes = ["", "../../", "catalogue/"]
    links = [
        (rng.choice(CATEGORIES) or "", f"{rng.choice(prefixes)}s{n}/index.html")
        for n in category_ids
    ]
    edge_case_links = [
        ("No href", None),
        ("Again", links[0][1]),
        ("Away", "http://far.example/"),
    ]
    links.insert(rng.randrange(3), rng.choice(edge_case_links))
    index_html = (
        None if crawl_id == 5 else sidebar(*links) + card("Shown") + next_link("p.html")
    )
    index_status = {1: 404, 2: None, 3: 203}.get(crawl_id, 200)
    if crawl_id != 4:
        yield base_url + "index.html", index_status, index_html
    for category_id in category_ids:
        is_long = crawl_id == 2**45 and category_id == 0
        names = [
            "index.html",
            *(
                f"page-{n}.html?a=1&b=2"
                for n in range(2, 140 if is_long else rng.randrange(2, 6))
            ),
        ]
        last_footer = rng.choice(
            [
                "",
                "",
                next_link(None),
                next_link("missing.html"),
                next_link(rng.choice(names)),
            ]
        )
        footers = [*map(next_link, names[1:]), last_footer, next_link("lost.html")]
        for name, footer in zip([*names, "orphan.html"], footers, strict=True):
            url = f"{base_url}catalogue/s{category_id}/{name}"
            n_cards = 1 if is_long else rng.choice([0] + [9, 14, 20] * 5)
            cards = "".join(
                card(*((text or "")[:40] for text in _random_fields(rng)[:4]))
                for _ in range(n_cards)
            )
            yield url, 200, sidebar(*links) + cards + rng.choice(
                ["", '<article class="product_pod">']
            ) + footer
            if not is_long and rng.random() < 0.15:
                yield url, *rng.choice(
                    [(None, None), (503, cards), (200, None), (200, card("Refetched"))]
                )


def _build_navigation_pages():
    bodies = [
        None,
        "",
        "<NAV><UL><LI><A HREF=/a> A &amp; <b>B</b> </A><li><a>open<li><a href=''>last</ul><a>outside</a></nav>",
        "<!-- <nav><ul><li><a>hidden</a> --><nav><ul><li><a href=' x?a=1&amp;b '>x<script>y</script>z",
    ]
    return [(page_id, None, html) for page_id, html in enumerate(bodies * 2)]
