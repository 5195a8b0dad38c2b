"""Clean the raw rows, then save the clean stage and its summary."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfscan.operators.cleaning import (
    FillValues,
    clean_parsed,
    compute_median_fill_values,
    parse_fields,
)
from shelfscan.operators.quality import failure_counts
from shelfscan.plans.outputs import Outputs
from shelfscan.schemas import CLEAN_FIELDS
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.csv_stage import save_stage


@dataclass(frozen=True)
class CleanStage:
    """The clean ``rows`` derived from the raw data, their ``saved`` copy, and the input and output row counts."""

    rows: DataFrame
    saved: DataFrame
    n_raw: int
    n_clean: int


def save_clean_stage(
    raw_df: DataFrame,
    outputs: Outputs,
    rules: CleaningRules = DEFAULT_RULES,
    order_cols: Sequence[str] = ("row_id",),
    fills: FillValues | None = None,
) -> CleanStage:
    """Clean the raw rows and save them together with their ``order_cols``.

    The raw rows are scanned once to compute the medians, unless ``fills`` is provided, and once for the write,
    which also collects all counts as observed metrics.
    """
    parsed_df = parse_fields(raw_df, rules)
    observation = Observation()
    fills = fills or compute_median_fill_values(parsed_df, rules)

    def clean(df: DataFrame) -> DataFrame:
        return clean_parsed(df, fills, rules).select(*order_cols, *CLEAN_FIELDS)

    observed_df = parsed_df.observe(
        observation, F.count("*").alias("n_raw"), *failure_counts()
    )
    saved_df = save_stage(clean(observed_df), outputs.clean_stage)
    metrics = dict(observation.get)
    n_raw = metrics.pop("n_raw")
    outputs.save_counts(raw_df.sparkSession, "cleaning_summary", metrics)
    return CleanStage(
        clean(parsed_df), saved_df, n_raw, n_raw - metrics["dropped_rows"]
    )
