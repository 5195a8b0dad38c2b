"""The data quality reports in plain DuckDB SQL."""

from shelfscan.queries.cleaning_sql import PARSED_CTE, median

FAILURE_COUNTS = """
count(*) - count(price_gbp) AS price_failures, count(*) - count(rating) AS rating_failures,
count(*) - count(in_stock) AS availability_failures, count(*) FILTER (NOT usable) AS dropped_rows"""

CLEANING_SUMMARY = f"WITH {PARSED_CTE} SELECT {FAILURE_COUNTS} FROM parsed"

STAGE_COUNTS = f"""
WITH {PARSED_CTE}
SELECT count(*) AS raw_rows, count(DISTINCT category) AS raw_categories, count(*) FILTER (usable) AS clean_rows
FROM parsed
"""

SCRAPE_QUALITY_TREND = f"""
WITH {PARSED_CTE},
scrapes AS (
    SELECT shop_id, scrape_no, count(*) AS n_rows, {FAILURE_COUNTS},
           count(*) FILTER (price_gbp IS NULL OR rating IS NULL OR NOT usable) / count(*) AS faulty_share
    FROM parsed GROUP BY shop_id, scrape_no
)
SELECT * EXCLUDE (availability_failures),
       lag(faulty_share) OVER (PARTITION BY shop_id ORDER BY scrape_no) AS previous_share
FROM scrapes
"""

PARSE_FAILURE_VALUES = f"""
WITH {PARSED_CTE},
failures AS (
    SELECT 'price' AS field_name, price AS raw_value, shop_id, row_id FROM parsed WHERE price_gbp IS NULL
    UNION ALL SELECT 'star_rating', star_rating, shop_id, row_id FROM parsed WHERE rating IS NULL
    UNION ALL SELECT 'availability', availability, shop_id, row_id FROM parsed WHERE in_stock IS NULL
)
SELECT field_name, raw_value, count(*) AS n_rows, count(DISTINCT shop_id) AS n_shops, min(row_id) AS first_row_id
FROM failures GROUP BY field_name, raw_value
"""

SUSPECT_PRICES = f"""
WITH {PARSED_CTE},
medians AS (
    SELECT category, {median("price_gbp")} AS category_median FROM parsed WHERE category <> '' GROUP BY category
)
SELECT row_id, price, price_gbp, category_median,
       regexp_matches(regexp_replace(price, '[0-9.]+', ''), '[0-9]') AS more_digits,
       starts_with(regexp_extract(price, '-?[0-9.]+'), '-') AS minus_sign,
       coalesce(price_gbp > 4 * category_median OR price_gbp < category_median / 4, false) AS outlier
FROM parsed LEFT JOIN medians USING (category)
WHERE price_gbp IS NOT NULL AND (more_digits OR minus_sign OR outlier)
"""

DUPLICATE_LISTINGS = """
SELECT shop_id, scrape_no, title, count(*) AS n_rows,
       count(DISTINCT [price, star_rating, availability, category]) AS n_versions, min(row_id) AS first_row_id
FROM raw_items WHERE title <> '' GROUP BY shop_id, scrape_no, title HAVING count(*) > 1
"""
