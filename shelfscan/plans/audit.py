"""Row-level lineage: trace each fetched product card to its loaded books, or to the pipeline step that excluded it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.cleaning import drop_invalid_rows, parse_fields
from shelfscan.operators.extraction import is_successful_fetch
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.numbering import add_row_numbers_by_id
from shelfscan.plans.scrape import Scrape
from shelfscan.schemas import CHAIN_KEY, PAGE_KEY
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.scratch import materialize

_CARD_KEY = ["fetch_id", "item_pos"]


def trace_cards(scrape: Scrape, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per card in each distinct successful fetch, with its outcome in ``fate``.

    The outcome is the first that applies: ``superseded`` by a later attempt, ``unreached`` by any pagination chain,
    ``quota_missed`` by its crawl, ``beyond_quota``, ``dropped`` by cleaning, or ``loaded``. A card on several chains
    produces ``n_books`` books, the first of which is ``book_id``. ``imputed`` flags an imputed price or rating.
    """
    successful = (
        scrape.parsed.filter(is_successful_fetch())
        .select("fetch_id", *PAGE_KEY, "cards.title")
        .distinct()
    )
    with_reasons = successful.join(_page_exclusion_reasons(scrape), "fetch_id", "left")
    cards = with_reasons.selectExpr(
        "fetch_id",
        *PAGE_KEY,
        "if(is_current, loss, 'superseded') AS loss",
        "posexplode(title) AS (place, title)",
    ).withColumn("item_pos", F.col("place") + 1)
    return cards.join(_books_by_card(scrape, rules), _CARD_KEY, "left").selectExpr(
        *_CARD_KEY,
        *PAGE_KEY,
        "title",
        "coalesce(loss, if(book_id IS NULL, 'dropped', 'loaded')) AS fate",
        "zeroifnull(n_books) AS n_books",
        "book_id",
        "coalesce(imputed, false) AS imputed",
    )


def _page_exclusion_reasons(scrape: Scrape) -> DataFrame:
    """Return the exclusion reason for the current fetch of each URL, or null if the scrape includes it."""
    links = scrape.marked_links.withColumn(
        "has_cut", F.bool_or("taken").over(Window.partitionBy("crawl_id"))
    )
    chain_pages = Lookup(
        links.select(*CHAIN_KEY, "taken", "has_cut"), CHAIN_KEY
    ).join_to(scrape.chains, ["page_no"])
    reached = chain_pages.groupBy(*PAGE_KEY).agg(
        F.bool_or("taken").alias("taken"), F.bool_or("has_cut").alias("has_cut")
    )
    reason = F.when(F.isnull("taken"), "unreached").when(
        ~F.col("has_cut"), "quota_missed"
    )
    return scrape.pages.join(reached, list(PAGE_KEY), "left").select(
        "fetch_id",
        F.lit(True).alias("is_current"),
        reason.when(~F.col("taken"), "beyond_quota").alias("loss"),
    )


def _books_by_card(scrape: Scrape, rules: CleaningRules) -> DataFrame:
    """Aggregate the loaded books by card. Keys and outcomes do not depend on fill values, so medians are skipped."""
    valid_df = drop_invalid_rows(parse_fields(scrape.traced_rows(), rules))
    flagged_df = materialize(
        valid_df.selectExpr(
            "row_id", *_CARD_KEY, "price_gbp IS NULL OR rating IS NULL AS imputed"
        )
    )
    books = add_row_numbers_by_id(flagged_df, ["row_id"], "book_id").groupBy(
        *_CARD_KEY, "imputed"
    )
    return books.agg(F.count("*").alias("n_books"), F.min("book_id").alias("book_id"))
