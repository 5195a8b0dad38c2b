"""DuckDB reference SQL for the catalogue queries."""

from shelfscan.queries.cleaning_sql import median, gbp_to_inr

_RANKING_ORDER = "rating DESC NULLS LAST, price_gbp NULLS FIRST, book_id"

TOP_PRICED_IN_STOCK = """
SELECT row_number() OVER (ORDER BY price_gbp DESC NULLS LAST, book_id) AS place,
       book_id, title, rating, price_gbp, price_inr
FROM books WHERE in_stock = 1 AND rating >= 4 QUALIFY place <= 10
"""

DISTINCT_CATEGORIES = """
SELECT row_number() OVER (ORDER BY category_name NULLS FIRST) AS place, category_name
FROM categories GROUP BY category_name
"""

PRICE_RANGE = """
SELECT row_number() OVER (ORDER BY price_gbp, book_id) AS place, book_id, title, price_gbp
FROM books WHERE price_gbp BETWEEN 20 AND 40
"""

RATING_IN = f"""
SELECT row_number() OVER (ORDER BY {_RANKING_ORDER}) AS place, book_id, title, rating, price_gbp
FROM books WHERE rating IN (4, 5)
"""

TOP_N_PER_CATEGORY = f"""
SELECT category_id, category_name, row_number() OVER (PARTITION BY category_id ORDER BY {_RANKING_ORDER}) AS place,
       book_id, title, rating, price_gbp
FROM books JOIN categories USING (category_id) QUALIFY place <= 10
"""

STORED_BOOKS = "SELECT * FROM books"

JOIN_CATEGORIES = (
    "SELECT books.*, category_name FROM books JOIN categories USING (category_id)"
)

CONVERT_CURRENCY = f"""
SELECT book_id, price_gbp, price_inr AS old_price_inr, {gbp_to_inr("price_gbp")} AS price_inr FROM books
"""

CATEGORY_PROFILE = f"""
SELECT category_id, category_name, count(book_id) AS n_books,
       count(*) FILTER (in_stock = 1) AS n_in_stock, count(*) FILTER (rating IN (4, 5)) AS n_top_rated,
       min(price_gbp) AS min_price, {median("price_gbp")} AS median_price, avg(price_gbp) AS mean_price,
       max(price_gbp) AS max_price, avg(rating) AS mean_rating
FROM categories LEFT JOIN books USING (category_id) GROUP BY category_id, category_name
"""

PRICE_BAND_RATINGS = """
WITH banded AS (
    SELECT *,
           CASE WHEN price_gbp IS NULL THEN 'unknown' WHEN price_gbp < 20 THEN 'low'
                WHEN price_gbp > 40 THEN 'high' ELSE 'mid' END AS band,
           CASE WHEN rating IN (1, 2, 3, 4, 5) THEN rating::VARCHAR ELSE 'unknown' END AS stars
    FROM books
)
SELECT coalesce(band, 'all') AS price_band, coalesce(stars, 'all') AS rating_group, count(*) AS n_books,
       count(*) FILTER (in_stock = 1) AS n_in_stock, avg(price_gbp) AS mean_price
FROM banded GROUP BY CUBE (band, stars) HAVING count(*) > 0
"""

VALIDATE_TABLES = """
WITH c AS (
    SELECT count(*) FILTER (category_id IS NULL OR with_id > 1) AS category_key,
           count(*) FILTER (coalesce(category_name, '') = '' OR with_name > 1) AS category_name
    FROM (SELECT *, count(*) OVER (PARTITION BY category_id) AS with_id,
                 count(*) OVER (PARTITION BY category_name) AS with_name FROM categories)
),
b AS (
    SELECT count(*) FILTER (book_id IS NULL OR with_id > 1) AS book_key,
           count(*) FILTER (NOT has_category) AS book_category,
           count(*) FILTER (coalesce(title, '') = '') AS title,
           count(*) FILTER (price_gbp IS NULL OR price_gbp < 0 OR NOT isfinite(price_gbp)) AS price_gbp,
           count(*) FILTER (price_inr IS NULL OR price_inr < 0 OR NOT isfinite(price_inr)) AS price_inr,
           count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS rating,
           count(*) FILTER (in_stock IS NULL OR in_stock NOT IN (0, 1)) AS in_stock
    FROM (SELECT *, count(*) OVER (PARTITION BY book_id) AS with_id,
                 EXISTS (FROM categories k WHERE k.category_id = books.category_id) AS has_category FROM books)
)
SELECT *, n_violations = 0 AS passed FROM (
    FROM (UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE n_violations)
    UNION ALL
    FROM (UNPIVOT b ON COLUMNS(*) INTO NAME check_name VALUE n_violations)
)
"""
