"""The expected output of the streaming jobs once all input is processed, in plain DuckDB SQL."""

from shelfscan.queries.cleaning_sql import (
    CLEAN_COLUMNS,
    CLEAN_PER_SCRAPE_CTES,
    IN_LATEST_SCRAPE,
    PARSED_CTE,
    median,
    gbp_to_inr,
)
from shelfscan.queries.quality_sql import FAILURE_COUNTS

FETCH_HEALTH = """
SELECT shop_id, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS n_fetches,
       count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status IS NULL) AS n_timeouts,
       count(*) FILTER (status <> 200) AS n_other
FROM (SELECT DISTINCT fetch_id, shop_id, fetched_at, status FROM fetched_pages) GROUP BY ALL
"""

CLEAN_WITH_STORED_MEDIANS = f"""
WITH {PARSED_CTE},
filled AS (
    SELECT row_id, title, category,
           coalesce(price_gbp, (SELECT {median("b.price_gbp")} FROM books b), 0) AS price_gbp,
           coalesce(rating, (SELECT round_even({median("b.rating")}, 0) FROM books b), 3)::INT AS rating, in_stock
    FROM parsed WHERE usable
)
SELECT *, {gbp_to_inr("price_gbp")} AS price_inr FROM filled
"""

LATEST_CLEAN_SCRAPES = f"""
WITH {CLEAN_PER_SCRAPE_CTES} SELECT row_id, shop_id, scrape_no, {CLEAN_COLUMNS} FROM clean WHERE {IN_LATEST_SCRAPE}
"""

LAST_KNOWN_LISTINGS = f"""
WITH {PARSED_CTE}
SELECT shop_id, title, row_id, category, price_gbp, rating, in_stock,
       min(scraped_at) OVER (PARTITION BY shop_id, title) AS first_seen, scraped_at AS last_seen
FROM parsed WHERE usable
QUALIFY row_number() OVER (PARTITION BY shop_id, title ORDER BY scraped_at DESC, row_id DESC) = 1
"""

TOP_TITLES = f"""
WITH {PARSED_CTE},
best AS (
    SELECT * FROM parsed WHERE usable AND price_gbp IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, title ORDER BY rating DESC, price_gbp, row_id) = 1
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY rating DESC, price_gbp, row_id) AS place,
       row_id, title, rating, price_gbp
FROM best QUALIFY place <= 10
"""

HOURLY_CLEANING_SUMMARY = f"""
WITH {PARSED_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, scraped_at) AS window_start, count(*) AS n_rows, {FAILURE_COUNTS}
FROM parsed GROUP BY window_start
"""

QUOTA_PROGRESS = """
WITH running AS (
    SELECT *, count(*) OVER so_far >= 60 AND count(DISTINCT category) OVER so_far >= 3 AS is_met
    FROM raw_items WINDOW so_far AS (PARTITION BY shop_id, scrape_no ORDER BY scraped_at)
)
SELECT shop_id, scrape_no, count(*) AS n_rows, count(DISTINCT category) AS n_categories,
       min(scraped_at) FILTER (is_met) AS met_at
FROM running GROUP BY shop_id, scrape_no
"""
