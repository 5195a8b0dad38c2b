"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last return the ``documents`` schema,
with ``n_chars`` recomputed and any extra columns dropped. Empty input produces empty output. Text is never
truncated, and null ``lang`` or ``source`` values are preserved.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.jaccard_join import drop_near_duplicates
from shelfscan.llm.ordered_packing import pack_in_order
from shelfscan.llm.pii import redact_pii
from shelfscan.llm.quality_rules import clean_lines
from shelfscan.llm.substring_dedup import remove_repeated_passages
from shelfscan.llm.tokenizing import ByteLevelTokenizer
from shelfscan.session import build_session
from shelfscan.sources.scratch import create_scratch_folder, scratch_scope
from shelfscan.sources.tables import save_table, repartition_if_few_splits, table_path


def _to_documents(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null or empty texts."""
    return _to_documents(clean_lines(docs).filter("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ``doc_id`` in each group.

    For rows that share a ``doc_id``, the one with the maximum ``text`` value is kept. Rows with a null ``doc_id``
    or ``text`` are preserved.
    """
    return _to_documents(drop_near_duplicates(docs, shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    Documents that have all their words removed are dropped. Documents that had no words to begin with are kept.
    """
    return _to_documents(
        remove_repeated_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped."""
    return _to_documents(redact_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences in ``doc_id`` order.

    The output has one row per document chunk, with its token IDs.
    """
    return pack_in_order(docs, ByteLevelTokenizer(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written to ``<stage_name>.parquet`` in ``out_dir``, which defaults to a scratch directory.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for stage_name, stage_fn in STAGES:
        with scratch_scope(spark):
            docs = save_table(
                stage_fn(spark, repartition_if_few_splits(docs), sf_dir),
                table_path(out_dir, stage_name),
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="the folder for the output of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
