"""Declared schemas and the column groups that the operators share. No reader infers a schema."""

CARD_FIELDS = ("title", "price", "star_rating", "availability")
RAW_FIELDS = (*CARD_FIELDS, "category")
CLEAN_FIELDS = ("title", "category", "price_gbp", "rating", "in_stock", "price_inr")
BOOK_COLUMNS = (
    "book_id",
    "title",
    "price_gbp",
    "price_inr",
    "rating",
    "in_stock",
    "category_id",
)

# Composite keys for a scrape of a shop, a page of a crawl, a sidebar link with its pagination chain,
# and a record of a saved file.
SCRAPE_KEY = ("shop_id", "scrape_no")
PAGE_KEY = ("crawl_id", "url")
CHAIN_KEY = ("crawl_id", "category_pos")
RECORD_KEY = ("file_id", "record_no")

CARD_SCHEMA = "title string, price string, star_rating string, availability string"
RAW_SCHEMA = f"{CARD_SCHEMA}, category string"
CLEAN_SCHEMA = "title string, category string, price_gbp double, rating int, in_stock boolean, price_inr double"

TABLE_SCHEMAS = {
    "crawls": "crawl_id bigint, shop_id bigint, base_url string, started_at timestamp",
    "fetched_pages": (
        "fetch_id bigint, crawl_id bigint, shop_id bigint, url string, status int, fetched_at timestamp, "
        "html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "raw_items": f"row_id bigint, shop_id bigint, scrape_no int, scraped_at timestamp, {RAW_SCHEMA}",
    "raw_files": "file_id bigint, shop_id bigint, saved_at timestamp, csv_text string",
    "books": (
        "book_id bigint, title string, price_gbp double, price_inr double, rating int, in_stock int, "
        "category_id bigint"
    ),
    "categories": "category_id bigint, category_name string",
}
