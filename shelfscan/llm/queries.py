"""Queries that run each corpus operator on a full table in a data directory, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.bpe import BytePairCodec
from shelfscan.llm.embedding_dedup import find_embedding_components
from shelfscan.llm.jaccard_join import find_jaccard_components
from shelfscan.llm.language_id import identify_languages, fit_language_filters
from shelfscan.llm.ordered_packing import pack_in_order
from shelfscan.llm.pii import redact_pii
from shelfscan.llm.pii_candidates import STRICT_PII_KINDS
from shelfscan.llm.quality_rules import LINE_RULES, clean_lines
from shelfscan.llm.quotations import build_conversations
from shelfscan.llm.substring_dedup import remove_repeated_passages
from shelfscan.llm.token_matrices import pack_best_fit, write_matrices
from shelfscan.llm.tokenizing import ByteLevelTokenizer
from shelfscan.sources.scratch import create_scratch_folder
from shelfscan.sources.tables import repartition_if_few_splits, table_path


def _texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_if_few_splits(
        spark.read.parquet(table_path(data_dir, "documents")).select(
            "doc_id", "text", *more
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, along with all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return redact_pii(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*STRICT_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("redacted_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents and return word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(_texts(spark, data_dir), min_words=13)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    docs = _texts(spark, data_dir, "lang").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    return identify_languages(
        docs.drop("lang"), fit_language_filters(docs.filter("NOT held_out"))
    ).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return find_jaccard_components(
        _texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with a cosine similarity of at least 0.95."""
    return find_embedding_components(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.95
    )


def token_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write documents as packed token ID matrices and return each stored sequence's segments and checksums."""
    sequences = pack_best_fit(_texts(spark, data_dir), ByteLevelTokenizer(spark))
    return write_matrices(
        sequences, table_path(out_dir or create_scratch_folder(spark), "sequences")
    ).select(
        "sequence_id",
        "width",
        F.element_at("cu_seqlens", -1).cast("long").alias("n_tokens"),
        "doc_ids",
        "doc_starts",
        "cu_seqlens",
        F.crc32("input_ids").alias("ids_crc32"),
        F.crc32("position_ids").alias("positions_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents in order into 1024-token sequences and return the location of each segment."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_in_order(docs, ByteLevelTokenizer(spark), window=1024, end_id=0).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    round_trip_df = BytePairCodec(spark).round_trip(_texts(spark, data_dir))
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its position in reply order, stripped of quotes and formatted as a chat turn."""
    return build_conversations(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts by rule, and ``kept`` flag."""
    rule_count_cols = {
        f"n_{rule}_lines": F.col("removed_lines")[rule] for rule in LINE_RULES
    }
    return (
        clean_lines(_texts(spark, data_dir))
        .withColumns(rule_count_cols)
        .drop("text", "removed_lines")
    )
