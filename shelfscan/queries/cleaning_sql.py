"""DuckDB reference SQL for cleaning, plus CTEs and expressions shared with the other SQL modules."""

PARSED_CTE = """
parsed AS (
    SELECT *,
           TRY_CAST(regexp_extract(price, '[0-9.]+') AS DOUBLE) AS price_gbp,
           nullif(list_position(['One', 'Two', 'Three', 'Four', 'Five'], star_rating), 0)::INT AS rating,
           CASE WHEN contains(lower(availability), 'in stock') THEN true
                WHEN contains(lower(availability), 'out of stock') THEN false END AS in_stock,
           in_stock IS NOT NULL AND coalesce(title <> '' AND category <> '', false) AS usable
    FROM raw_items
)"""


def median(expr: str) -> str:
    """Build a median aggregate that averages the two middle values, since DuckDB's built-in median interpolates."""
    return f"((quantile_disc({expr}, 0.5) - quantile_disc(-{expr}, 0.5)) / 2)"


def gbp_to_inr(gbp_expr: str) -> str:
    """Build a SQL expression that converts a GBP price to INR."""
    return f"round_even({gbp_expr} * 105.5::DOUBLE * 100, 0) / 100"


def build_clean_ctes(group_expr: str = "0") -> str:
    """Build the ``parsed``, ``fills``, ``filled`` and ``clean`` CTEs, computing medians per ``group_expr`` value."""
    return f"""{PARSED_CTE},
fills AS (
    SELECT {group_expr} AS fill_group,
           coalesce({median("price_gbp")}, 0) AS fill_price,
           coalesce(round_even({median("rating")}, 0), 3)::INT AS fill_rating
    FROM parsed GROUP BY fill_group
),
filled AS (
    SELECT parsed.* REPLACE (coalesce(price_gbp, fill_price) AS price_gbp, coalesce(rating, fill_rating) AS rating),
           price_gbp IS NULL AS price_imputed, rating IS NULL AS rating_imputed
    FROM parsed JOIN fills ON fill_group = {group_expr}
),
clean AS (SELECT *, {gbp_to_inr("price_gbp")} AS price_inr FROM filled WHERE usable)"""


CLEAN_CTES = build_clean_ctes()
CLEAN_PER_SCRAPE_CTES = build_clean_ctes("[shop_id, scrape_no]")
CLEAN_COLUMNS = "title, category, price_gbp, rating, in_stock, price_inr"
IN_LATEST_SCRAPE = "(shop_id, scrape_no) IN (SELECT (shop_id, max(scrape_no)) FROM raw_items GROUP BY shop_id)"

CLEAN_ITEMS = f"WITH {CLEAN_CTES} SELECT row_id, {CLEAN_COLUMNS} FROM clean"

CLEAN_EACH_SCRAPE = f"WITH {CLEAN_PER_SCRAPE_CTES} SELECT row_id, shop_id, scrape_no, {CLEAN_COLUMNS} FROM clean"

PARSE_FIELDS = (
    f"WITH {PARSED_CTE} SELECT row_id, price_gbp, rating, in_stock FROM parsed"
)

PARSE_PRICE = f"WITH {PARSED_CTE} SELECT row_id, price, price_gbp FROM parsed"

PARSE_RATING = f"WITH {PARSED_CTE} SELECT row_id, star_rating, rating FROM parsed"

PARSE_AVAILABILITY = (
    f"WITH {PARSED_CTE} SELECT row_id, availability, in_stock FROM parsed"
)

IMPUTE_MEDIAN = f"WITH {CLEAN_CTES} SELECT row_id, price_gbp, rating, price_imputed, rating_imputed FROM filled"

DROP_INVALID_ROWS = f"""
WITH {PARSED_CTE} SELECT row_id, title, price, star_rating, availability, category FROM parsed WHERE usable
"""

QUARANTINE_INVALID_ROWS = f"""
WITH {PARSED_CTE}
SELECT row_id, shop_id, title, price, star_rating, availability, category, in_stock IS NULL AS bad_availability,
       coalesce(title, '') = '' AS no_title, coalesce(category, '') = '' AS no_category
FROM parsed WHERE NOT usable
"""
