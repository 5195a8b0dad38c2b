"""Track listing changes across each shop's scrapes, and query current offers from the latest scrapes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.text import has_text
from shelfscan.operators.analytics import DEFAULT_TOP_K, ranking_order
from shelfscan.operators.cleaning import clean_by_group, parse_fields
from shelfscan.operators.lookup import Lookup, find_hot_key_values
from shelfscan.operators.numbering import top_n
from shelfscan.schemas import RAW_FIELDS, SCRAPE_KEY
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.scratch import materialize

LISTING_KEY = ("shop_id", "title")

_PARSED_COLUMNS = ("price_gbp", "rating", "in_stock")
# High enough to keep a bucket of non-skewed listings well below the hot key threshold of a quarter of a partition.
_BUCKETS_PER_PARTITION = 16


def build_scrape_calendar(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Return one row per scrape with its ``n_rows`` and the shop's ``previous_no`` and ``next_no``.

    For pre-aggregated input, ``count_col`` names the row count column.
    """
    window = Window.partitionBy("shop_id").orderBy("scrape_no")
    scrapes = df.groupBy(*SCRAPE_KEY).agg(
        (F.sum(count_col) if count_col else F.count("*")).alias("n_rows")
    )
    return scrapes.withColumns(
        {
            "previous_no": F.lag("scrape_no").over(window),
            "next_no": F.lead("scrape_no").over(window),
        }
    )


def get_latest_scrapes(raw: DataFrame) -> DataFrame:
    """Return the rows with each shop's highest ``scrape_no``."""
    latest = raw.groupBy("shop_id").agg(F.max("scrape_no").alias("scrape_no"))
    return Lookup(latest, SCRAPE_KEY).join_to(raw, ["row_id"], "left_semi")


def scrape_changes(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the titles ``added``, ``removed`` or ``changed`` in each scrape since the shop's previous one.

    A first pass counts rows per scrape and detects hot listings. A single shuffle and sort then keeps each listing's
    first row per scrape, compares it with the adjacent scrapes and joins the shop's scrape calendar.
    """
    counts = _with_bucket(raw).groupingSets(
        [SCRAPE_KEY, ["_bucket"]], *SCRAPE_KEY, "_bucket"
    )
    counts = materialize(counts.agg(F.count("*").alias("n_rows")))
    calendar_lookup = _build_calendar_lookup(
        build_scrape_calendar(counts.dropna(subset=SCRAPE_KEY), "n_rows")
    )
    hot_deduped = _deduplicate_hot_listings(
        parse_fields(raw, rules),
        has_text("title"),
        _PARSED_COLUMNS,
        _find_hot_buckets(counts, "n_rows"),
    )
    values = F.struct(*_PARSED_COLUMNS)

    def with_adjacent_observations(
        df: DataFrame, listing_key: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*listing_key).orderBy("scrape_no")
        return _get_first_row_per_listing(df, _PARSED_COLUMNS, listing_key).withColumns(
            {
                "last_seen": F.lag("scrape_no").over(window),
                "last_values": F.lag(values).over(window),
                "next_seen": F.lead("scrape_no").over(window),
            }
        )

    calendar_entry = F.try_element_at("turns", "scrape_no")
    compared = calendar_lookup.join_to(
        hot_deduped, ["title"], per_group=with_adjacent_observations
    ).withColumns(
        {
            "previous_no": calendar_entry["previous_no"],
            "next_no": calendar_entry["next_no"],
            "before": F.when(
                F.col("last_seen") == calendar_entry["previous_no"],
                F.col("last_values"),
            ),
            "stays": F.col("next_seen").eqNullSafe(calendar_entry["next_no"]),
        }
    )

    def build_change(
        condition: Column, scrape_no_col: str, old: Column, new: Column
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.col(scrape_no_col).alias("scrape_no"),
                old.alias("old"),
                new.alias("new"),
            ),
        )

    previous_values = compared["before"]
    added_or_changed = build_change(
        F.isnotnull("previous_no") & ~previous_values.eqNullSafe(values),
        "scrape_no",
        previous_values,
        values,
    )
    removed = build_change(~compared["stays"], "next_no", values, F.lit(None))
    changes = compared.select(
        *LISTING_KEY, F.inline(F.array(added_or_changed, removed))
    ).filter("scrape_no IS NOT NULL")
    return changes.selectExpr(
        *SCRAPE_KEY,
        "title",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in _PARSED_COLUMNS
            for side in ("old", "new")
        ),
    )


def listing_history(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 history of each listing's price and stock status, using one observation per scrape.

    A first pass over shops and titles detects hot listings. The rows are then shuffled once, by listing key.
    """
    is_valid = has_text("title") & F.isnotnull("price_gbp") & F.isnotnull("in_stock")
    observed_cols = ("scraped_at", "price_gbp", "in_stock")
    hot_deduped = _deduplicate_hot_listings(
        parse_fields(raw, rules),
        is_valid,
        observed_cols,
        _find_hot_buckets(_with_bucket(raw)),
    )
    observations = _get_first_row_per_listing(
        hot_deduped.repartition(*LISTING_KEY), ("row_id", *observed_cols)
    )
    window = Window.partitionBy(*LISTING_KEY).orderBy("scraped_at", "row_id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(window)

    def is_unchanged(name: str) -> Column:
        return F.lag(name).over(window).eqNullSafe(F.col(name))

    version_starts = observations.withColumns(
        {
            "n_remaining": F.count("*").over(unbounded_window) - row_number + 1,
            "is_same": (row_number > 1)
            & is_unchanged("price_gbp")
            & is_unchanged("in_stock"),
        }
    ).filter("NOT is_same")
    return version_starts.select(
        *LISTING_KEY,
        F.row_number().over(window).alias("version_no"),
        "price_gbp",
        "in_stock",
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(window).alias("valid_to"),
        (F.col("n_remaining") - F.lead("n_remaining", default=0).over(window)).alias(
            "n_scrapes"
        ),
    )


def category_price_index(raw: DataFrame) -> DataFrame:
    """Compute a chained like-for-like price index (base 100) per category and scrape number.

    ``price_ratio`` is the geometric mean of the price ratios of listings that also had a price in the same shop and
    category at the preceding scrape number. Adding or removing books or shops therefore does not affect the index.
    """
    listing_key = [*LISTING_KEY, "category"]
    price = F.col("price_gbp")
    priced = parse_fields(raw).filter(
        has_text("title") & has_text("category") & (price > 0) & (price < float("inf"))
    )
    prices = priced.groupBy(*listing_key, "scrape_no").agg(
        F.ln(F.min_by(price, "row_id")).alias("log_price")
    )
    window = Window.partitionBy(*listing_key).orderBy("scrape_no")
    is_matched = F.lag("scrape_no").over(window) + 1 == F.col("scrape_no")
    changes = prices.withColumn(
        "change",
        F.when(is_matched, F.col("log_price") - F.lag("log_price").over(window)),
    )
    means = changes.groupBy("category", "scrape_no").agg(
        F.count("*").alias("n_listings"),
        F.count("change").alias("n_matched"),
        F.avg("change").alias("change"),
    )
    cumulative_change = F.coalesce(
        F.sum("change").over(Window.partitionBy("category").orderBy("scrape_no")),
        F.lit(0.0),
    )
    return means.withColumns(
        {"price_ratio": F.exp("change"), "price_index": 100 * F.exp(cumulative_change)}
    ).drop("change")


def top_n_per_shop_category(
    raw: DataFrame, n: int = DEFAULT_TOP_K, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top books per category in each shop's latest scrape; ``imputed`` flags a filled price or rating."""
    latest = materialize(
        get_latest_scrapes(raw).select("row_id", "shop_id", *RAW_FIELDS)
    )
    cleaned = clean_by_group(latest, ["shop_id"], rules)
    top_books = top_n(cleaned, ["shop_id", "category"], ranking_order("row_id"), n)
    columns = ("shop_id", "category", "place", "row_id", "title", "rating", "price_gbp")
    return top_books.selectExpr(*columns, "price_imputed OR rating_imputed AS imputed")


def get_current_offers(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the parsed, in-stock rows of the latest scrapes that have a title and a price."""
    parsed = parse_fields(get_latest_scrapes(raw), rules)
    return parsed.filter(
        has_text("title") & F.isnotnull("price_gbp") & parsed["in_stock"]
    )


def get_cheapest_offers(offers: DataFrame, book_col: str = "title") -> DataFrame:
    """Return the cheapest offer, number of shops and maximum price for each value of ``book_col``."""
    per_shop = offers.groupBy(book_col, "shop_id").agg(
        F.min(F.struct("price_gbp", "row_id", "shop_id")).alias("best"),
        F.max("price_gbp").alias("highest"),
    )
    per_book = per_shop.groupBy(book_col).agg(
        F.min("best").alias("best"),
        F.count("*").alias("n_shops"),
        F.max("highest").alias("max_price_gbp"),
    )
    return per_book.select(
        book_col,
        "best.shop_id",
        "best.row_id",
        "best.price_gbp",
        "n_shops",
        "max_price_gbp",
    )


def _build_calendar_lookup(calendar: DataFrame) -> Lookup:
    """Build a per-shop lookup whose ``turns`` column maps each scrape number to its ``previous_no`` and ``next_no``."""
    calendar_map = F.map_from_entries(
        F.collect_list(F.struct("scrape_no", F.struct("previous_no", "next_no")))
    )
    shops = calendar.groupBy("shop_id").agg(
        F.sum("n_rows").alias("n_rows"), calendar_map.alias("turns")
    )
    # Estimated row size: eight 8-byte words per shop, plus five per scrape.
    return Lookup(
        shops, ["shop_id"], weight="n_rows", row_bytes=8 * (8 + 5 * F.size("turns"))
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    """Add the listing key's hash ``_bucket``, null without a title. Bucket counts detect hot listings cheaply."""
    n_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(
        "_bucket",
        F.when(has_text("title"), F.pmod(F.xxhash64(*LISTING_KEY), n_buckets)),
    )


def _find_hot_buckets(bucketed: DataFrame, count_col: str | None = None) -> list[int]:
    return find_hot_key_values(
        bucketed.dropna(subset="_bucket"), F.col("_bucket"), count_col
    )


def _deduplicate_hot_listings(
    parsed: DataFrame,
    condition: Column,
    columns: Sequence[str],
    hot_buckets: Sequence[int],
) -> DataFrame:
    """Select the keys and ``columns`` of matching rows, keeping only a listing's first row per scrape in hot buckets.

    Deduplication starts map-side, so even a heavily duplicated listing cannot skew downstream tasks.
    """

    def filter_and_project(df: DataFrame) -> DataFrame:
        return df.filter(condition).select(
            *LISTING_KEY, "scrape_no", "row_id", *columns
        )

    if not hot_buckets:
        return filter_and_project(parsed)
    # Filter on the bucket first, so each branch parses only its own rows.
    bucketed = _with_bucket(parsed)
    is_hot = F.col("_bucket").isin(*hot_buckets)
    hot_rows = filter_and_project(bucketed.filter(is_hot))
    other_rows = filter_and_project(bucketed.filter(~is_hot))
    first_row_aggs = (
        F.min_by(name, "row_id").alias(name) for name in ("row_id", *columns)
    )
    return other_rows.unionByName(
        hot_rows.groupBy(*LISTING_KEY, "scrape_no").agg(*first_row_aggs)
    )


def _get_first_row_per_listing(
    parsed: DataFrame, columns: Sequence[str], listing_key: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Return ``columns`` from the row with the lowest ``row_id`` for each listing and scrape.

    Spark uses sort-based aggregation for structs, so it builds no hash table and the output stays sorted by listing.
    """
    first_row = F.min_by(F.struct(*columns), "row_id").alias("first")
    return (
        parsed.groupBy(*listing_key, "scrape_no")
        .agg(first_row)
        .select(*listing_key, "scrape_no", "first.*")
    )
