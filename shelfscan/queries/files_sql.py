"""DuckDB reference SQL for a CSV stage round trip."""

CSV_SINK = """
SELECT row_id, nullif(title, '') AS title, nullif(price, '') AS price, nullif(star_rating, '') AS star_rating,
       nullif(availability, '') AS availability, nullif(category, '') AS category
FROM raw_items
"""
