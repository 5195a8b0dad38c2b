"""Run named SQL queries against the stored catalogue, save their full results and list them in a manifest."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from textwrap import dedent

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.concurrency import run_concurrently
from shelfscan.operators.numbering import add_row_numbers_presorted
from shelfscan.plans.outputs import Outputs
from shelfscan.sources.catalogue import Catalogue


@dataclass(frozen=True)
class NamedQuery:
    """A SQL query over ``books`` and ``categories``.

    Saved tables do not preserve row order. With ``numbered``, the query's final ``ORDER BY`` is recorded in a
    leading ``place`` column, without the single-partition window that a global ``ROW_NUMBER`` would require.
    """

    sql: str
    numbered: bool = False

    def run(self, catalogue: Catalogue) -> DataFrame:
        """Run the query against the catalogue's tables."""
        result = catalogue.sql(self.sql)
        return add_row_numbers_presorted(result, "place") if self.numbered else result


STANDARD_QUERIES: Mapping[str, NamedQuery] = {
    "top_priced_in_stock": NamedQuery("""
        WITH dearest AS (
            SELECT * FROM books WHERE in_stock = 1 AND rating >= 4 ORDER BY price_gbp DESC, book_id LIMIT 10
        )
        SELECT bigint(row_number() OVER (PARTITION BY in_stock ORDER BY price_gbp DESC, book_id)) AS place,
               book_id, title, rating, price_gbp, price_inr
        FROM dearest
        """),
    "distinct_categories": NamedQuery(
        "SELECT DISTINCT category_name FROM categories ORDER BY category_name",
        numbered=True,
    ),
    "price_range": NamedQuery(
        "SELECT book_id, title, price_gbp FROM books WHERE price_gbp BETWEEN 20 AND 40 ORDER BY price_gbp, book_id",
        numbered=True,
    ),
    "rating_in": NamedQuery(
        """
        SELECT book_id, title, rating, price_gbp FROM books WHERE rating IN (4, 5)
        ORDER BY rating DESC, price_gbp, book_id
        """,
        numbered=True,
    ),
    "top_n_per_category": NamedQuery("""
        WITH ranked AS (
            SELECT *, row_number() OVER best_first AS place
            FROM books
            WINDOW best_first AS (PARTITION BY category_id ORDER BY rating DESC, price_gbp, book_id)
        )
        SELECT category_id, category_name, bigint(place) AS place, book_id, title, rating, price_gbp
        FROM ranked JOIN categories USING (category_id)
        WHERE place <= 10
        """),
}


def parse_queries(text: str) -> dict[str, NamedQuery]:
    """Parse SQL text in which each query follows a ``-- name: <name>`` or ``-- name: <name> numbered`` line."""
    _, *parts = re.split(r"(?m)^-- name: *(\S+)( +numbered)? *$", text)
    queries = {
        name: NamedQuery(sql.strip(), bool(numbered))
        for name, numbered, sql in batched(parts, 3)
    }
    if 3 * len(queries) < len(parts):
        raise ValueError("two queries have the same name")
    return queries


def save_results(
    catalogue: Catalogue, outputs: Outputs, queries: Mapping[str, NamedQuery]
) -> dict[str, DataFrame]:
    """Run the queries concurrently, overwrite their saved results and read them back."""
    if not queries or not all(re.fullmatch(r"[^\W_][\w-]*", name) for name in queries):
        raise ValueError(
            f"give at least one query, and name each with letters, digits, _ or -: {list(queries)}"
        )

    def run_and_save(name: str) -> DataFrame:
        return outputs.save_result(name, queries[name].run(catalogue))

    return dict(
        zip(
            queries,
            run_concurrently(*(partial(run_and_save, name) for name in queries)),
            strict=True,
        )
    )


def save_manifest(
    results: Mapping[str, DataFrame],
    outputs: Outputs,
    queries: Mapping[str, NamedQuery],
) -> DataFrame:
    """Save one row per query, with its SQL text and the column names and row count of its saved result."""
    entries = (
        result.agg(
            F.lit(name).alias("query_name"),
            F.lit(dedent(queries[name].sql).strip()).alias("sql_text"),
            F.lit(",".join(result.columns)).alias("column_names"),
            F.count("*").alias("n_rows"),
        )
        for name, result in results.items()
    )
    return outputs.save_report("query_manifest", reduce(DataFrame.union, entries))


def run_query_set(
    catalogue: Catalogue,
    outputs: Outputs,
    queries: Mapping[str, NamedQuery] = STANDARD_QUERIES,
) -> DataFrame:
    """Save the result of every query and return the saved manifest."""
    return save_manifest(save_results(catalogue, outputs, queries), outputs, queries)
