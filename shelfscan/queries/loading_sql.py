"""DuckDB reference SQL for loading the normalized tables."""

from shelfscan.queries.cleaning_sql import CLEAN_CTES

_DIMENSION_CTE = """
dimension AS (
    SELECT row_number() OVER (ORDER BY category) AS category_id, category AS category_name
    FROM (SELECT DISTINCT category FROM clean)
)"""

_EXTENDED_DIMENSION_CTE = """
extended AS (
    SELECT category_id, category_name, false AS is_new FROM categories
    UNION ALL
    SELECT (SELECT coalesce(max(category_id), 0) FROM categories) + row_number() OVER (ORDER BY category),
           category, true
    FROM (SELECT category FROM clean EXCEPT SELECT category_name FROM categories)
)"""

BUILD_DIMENSION = f"WITH {CLEAN_CTES}, {_DIMENSION_CTE} SELECT * FROM dimension"

BUILD_FACT = f"""
WITH {CLEAN_CTES}, {_DIMENSION_CTE}
SELECT row_number() OVER (ORDER BY row_id) AS book_id, title, price_gbp, price_inr, rating,
       in_stock::INT AS in_stock, category_id
FROM clean JOIN dimension ON category = category_name
"""

EXTEND_DIMENSION = (
    f"WITH {CLEAN_CTES}, {_EXTENDED_DIMENSION_CTE} SELECT * FROM extended"
)

UPSERT_BOOKS = f"""
WITH {CLEAN_CTES}, {_EXTENDED_DIMENSION_CTE},
updates AS (
    SELECT row_id, title, price_gbp, price_inr, rating, in_stock::INT AS in_stock,
           (SELECT min(category_id) FROM extended WHERE category_name = category) AS category_id
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY title, category ORDER BY scraped_at DESC, row_id DESC) = 1
)
SELECT book_id, u.* EXCLUDE (row_id), 'updated' AS merge_action
FROM books b JOIN updates u ON b.title = u.title AND b.category_id = u.category_id
UNION ALL
SELECT *, 'kept' FROM books ANTI JOIN updates USING (title, category_id)
UNION ALL
SELECT (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY row_id),
       * EXCLUDE (row_id), 'inserted'
FROM updates ANTI JOIN books USING (title, category_id)
"""
