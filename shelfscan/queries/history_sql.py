"""DuckDB reference SQL for the scrape comparison queries."""

from shelfscan.queries.cleaning_sql import (
    CLEAN_PER_SCRAPE_CTES,
    IN_LATEST_SCRAPE,
    PARSED_CTE,
)

COMPARE_RESULTS = """
WITH items AS (
    SELECT shop_id, scrape_no, row_id, [title, price, star_rating, availability, category] AS item FROM raw_items
),
pairs AS (
    SELECT shop_id, scrape_no, lag(scrape_no) OVER shop AS previous_no,
           lag(listed) OVER shop IS NOT DISTINCT FROM listed AS identical
    FROM (SELECT shop_id, scrape_no, list(item ORDER BY row_id) AS listed FROM items GROUP BY ALL)
    WINDOW shop AS (PARTITION BY shop_id ORDER BY scrape_no)
    QUALIFY previous_no IS NOT NULL
),
earlier AS (
    SELECT p.shop_id, p.scrape_no, item
    FROM pairs p JOIN items i ON i.shop_id = p.shop_id AND i.scrape_no = p.previous_no
),
later AS (SELECT shop_id, scrape_no, item FROM items),
gone AS (SELECT shop_id, scrape_no, count(*) AS n FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL),
come AS (SELECT shop_id, scrape_no, count(*) AS n FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL)
SELECT shop_id, scrape_no, previous_no, coalesce(gone.n, 0) AS only_previous,
       coalesce(come.n, 0) AS only_current, identical
FROM pairs LEFT JOIN gone USING (shop_id, scrape_no) LEFT JOIN come USING (shop_id, scrape_no)
"""

SCRAPE_CHANGES = f"""
WITH {PARSED_CTE},
listings AS (
    SELECT * FROM parsed WHERE title <> ''
    QUALIFY row_number() OVER (PARTITION BY shop_id, scrape_no, title ORDER BY row_id) = 1
),
pairs AS (
    SELECT shop_id, scrape_no, lag(scrape_no) OVER (PARTITION BY shop_id ORDER BY scrape_no) AS previous_no
    FROM (SELECT DISTINCT shop_id, scrape_no FROM raw_items) QUALIFY previous_no IS NOT NULL
),
o AS (
    SELECT l.* REPLACE (p.scrape_no AS scrape_no)
    FROM listings l JOIN pairs p ON l.shop_id = p.shop_id AND l.scrape_no = p.previous_no
),
n AS (SELECT * FROM listings SEMI JOIN pairs USING (shop_id, scrape_no))
SELECT shop_id, scrape_no, title,
       CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.price_gbp AS old_price_gbp, n.price_gbp AS new_price_gbp, o.rating AS old_rating, n.rating AS new_rating,
       o.in_stock AS old_in_stock, n.in_stock AS new_in_stock
FROM o FULL JOIN n USING (shop_id, scrape_no, title)
WHERE change_type <> 'changed' OR o.price_gbp IS DISTINCT FROM n.price_gbp
   OR o.rating IS DISTINCT FROM n.rating OR o.in_stock IS DISTINCT FROM n.in_stock
"""

LISTING_HISTORY = f"""
WITH {PARSED_CTE},
sightings AS (
    SELECT * FROM parsed WHERE title <> '' AND price_gbp IS NOT NULL AND in_stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id, scrape_no, title ORDER BY row_id) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id, title ORDER BY scraped_at, row_id) AS turn,
           row_number() OVER (PARTITION BY shop_id, title, price_gbp, in_stock ORDER BY scraped_at, row_id)
               AS turn_of_value
    FROM sightings
),
runs AS (
    SELECT shop_id, title, price_gbp, in_stock, min(turn) AS first_turn, min(scraped_at) AS valid_from,
           count(*) AS n_scrapes
    FROM numbered GROUP BY shop_id, title, price_gbp, in_stock, turn - turn_of_value
)
SELECT shop_id, title, (row_number() OVER listing)::INT AS version_no, price_gbp, in_stock, valid_from,
       lead(valid_from) OVER listing AS valid_to, n_scrapes
FROM runs WINDOW listing AS (PARTITION BY shop_id, title ORDER BY first_turn)
"""

TOP_N_PER_SHOP_CATEGORY = f"""
WITH {CLEAN_PER_SCRAPE_CTES}
SELECT shop_id, category,
       row_number() OVER (PARTITION BY shop_id, category ORDER BY rating DESC, price_gbp, row_id) AS place,
       row_id, title, rating, price_gbp, price_imputed OR rating_imputed AS imputed
FROM clean WHERE {IN_LATEST_SCRAPE} QUALIFY place <= 10
"""

CHEAPEST_OFFERS = f"""
WITH {PARSED_CTE}
SELECT title, shop_id, row_id, price_gbp, count(DISTINCT shop_id) OVER (PARTITION BY title) AS n_shops,
       max(price_gbp) OVER (PARTITION BY title) AS max_price_gbp
FROM parsed WHERE {IN_LATEST_SCRAPE} AND title <> '' AND price_gbp IS NOT NULL AND in_stock
QUALIFY row_number() OVER (PARTITION BY title ORDER BY price_gbp, row_id) = 1
"""

CATEGORY_PRICE_INDEX = f"""
WITH {PARSED_CTE},
prices AS (
    SELECT shop_id, title, category, scrape_no, arg_min(price_gbp, row_id) AS price
    FROM parsed WHERE title <> '' AND category <> '' AND price_gbp > 0 AND isfinite(price_gbp) GROUP BY ALL
),
ratios AS (
    SELECT category, scrape_no, count(*) AS n_listings, count(earlier) AS n_matched,
           geomean(price / earlier) AS price_ratio
    FROM prices
    LEFT JOIN (SELECT shop_id, title, category, scrape_no + 1 AS scrape_no, price AS earlier FROM prices)
    USING (shop_id, title, category, scrape_no)
    GROUP BY ALL
)
SELECT *, 100 * coalesce(product(price_ratio) OVER (PARTITION BY category ORDER BY scrape_no), 1) AS price_index
FROM ratios
"""
