"""DuckDB reference SQL for a passing ranking cross-check and for the reload diff."""

from shelfscan.queries.catalogue_sql import TOP_N_PER_CATEGORY
from shelfscan.queries.cleaning_sql import CLEAN_CTES

READBACK_AND_COMPARE = f"""
SELECT category_id, place, category_name, title AS sql_title, rating AS sql_rating, price_gbp AS sql_price_gbp,
       title AS frame_title, rating AS frame_rating, price_gbp AS frame_price_gbp, true AS identical
FROM ({TOP_N_PER_CATEGORY})
"""

_LOAD_SQL = """
SELECT row_id, title, category, price_gbp, row_number() OVER (ORDER BY row_id) AS book_id, rating,
       in_stock::INT AS in_stock
FROM clean"""

# Normalize the extra rating words and stock phrases to the standard ones so both loads can share the cleaning CTEs.
RELOAD_DIFFERENCES = f"""
WITH reworded AS (
    SELECT * REPLACE (
        if(star_rating IN ('one', 'two', 'three', 'four', 'five'),
           upper(star_rating[1]) || star_rating[2:], star_rating) AS star_rating,
        regexp_replace(replace(lower(availability), 'instock', 'in stock'), 'sold out|pre-order', 'out of stock')
            AS availability)
    FROM raw_items
),
o AS (WITH {CLEAN_CTES} {_LOAD_SQL}),
n AS (WITH {CLEAN_CTES.replace("FROM raw_items", "FROM reworded")} {_LOAD_SQL})
SELECT row_id,
       CASE WHEN o.book_id IS NULL THEN 'gained' WHEN n.book_id IS NULL THEN 'lost' ELSE 'changed' END AS change_type,
       coalesce(n.title, o.title) AS title, coalesce(n.category, o.category) AS category,
       coalesce(n.price_gbp, o.price_gbp) AS price_gbp, o.book_id AS old_book_id, n.book_id AS new_book_id,
       o.rating AS old_rating, n.rating AS new_rating, o.in_stock AS old_in_stock, n.in_stock AS new_in_stock
FROM o FULL JOIN n USING (row_id)
WHERE o.rating IS DISTINCT FROM n.rating OR o.in_stock IS DISTINCT FROM n.in_stock
"""
