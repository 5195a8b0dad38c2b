"""Cross-check the saved SQL ranking against the same ranking computed with the DataFrame API."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.operators.analytics import top_n_per_category
from shelfscan.operators.comparison import compare_results
from shelfscan.plans.outputs import Outputs
from shelfscan.plans.query_set import STANDARD_QUERIES, save_results
from shelfscan.sources.catalogue import Catalogue

log = logging.getLogger(__name__)

RANKING_QUERY = "top_n_per_category"

_READ_BACK_QUERIES = ("top_priced_in_stock", "price_range", RANKING_QUERY)
_DISPLAY_COLUMNS = ("title", "rating", "price_gbp")


@dataclass(frozen=True)
class CrossCheck:
    """Both saved rankings, and whether their types, values and order match."""

    sql_ranking: DataFrame
    frame_ranking: DataFrame
    identical: bool

    def side_by_side(self) -> DataFrame:
        """Return a full outer join of the two rankings, with one row per category and rank."""
        joined = self.sql_ranking.alias("sql").join(
            self.frame_ranking.alias("frame"), ["category_id", "place"], "full"
        )
        comparison = joined.selectExpr(
            "category_id",
            "place",
            "coalesce(sql.category_name, frame.category_name) AS category_name",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in ("sql", "frame")
                for name in _DISPLAY_COLUMNS
            ),
        )
        return comparison.withColumn("identical", F.lit(self.identical))


def cross_check(
    catalogue: Catalogue, sql_ranking: DataFrame, outputs: Outputs
) -> CrossCheck:
    """Recompute the ranking with the DataFrame API, then save it and the result of comparing it to ``sql_ranking``."""
    frame_ranking = outputs.save_report("frame_ranking", top_n_per_category(catalogue))
    comparison = outputs.save_report(
        "cross_check", compare_results(sql_ranking, frame_ranking)
    )
    only_sql, only_frame, identical = comparison.first()
    if not identical:
        log.error(
            "the rankings differ: %d rows come only from SQL, %d only from the DataFrame",
            only_sql,
            only_frame,
        )
    return CrossCheck(sql_ranking, frame_ranking, identical)


def readback_and_compare(catalogue: Catalogue, outputs: Outputs) -> CrossCheck:
    """Run the read-back SQL queries against the stored tables, save their results and cross-check the ranking."""
    results = save_results(
        catalogue,
        outputs,
        {name: STANDARD_QUERIES[name] for name in _READ_BACK_QUERIES},
    )
    return cross_check(catalogue, results[RANKING_QUERY], outputs)
