"""Distributed record splitting for CSV files that are too large for one task.

A line break may be quoted, so a task that starts mid-file cannot tell where its first record begins. The file
is therefore split into chunks of lines, and each chunk is parsed speculatively from both starting states:
outside quotes and inside quotes. A window over the small per-chunk summaries then resolves the actual state
and the number of preceding records. Only records that span chunks need a shuffle to be reassembled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.csv_text import (
    ends_inside_quotes,
    has_header,
    split_into_chunks,
    split_records,
)
from shelfscan.operators.lookup import Lookup
from shelfscan.schemas import RAW_FIELDS, RECORD_KEY
from shelfscan.sources.scratch import materialize

_CHUNK_KEY = ["file_id", "chunk"]


@dataclass(frozen=True)
class CsvSizes:
    """Limits on how much of a file is held in memory at once.

    ``whole_file_bytes`` and ``chunk_lines`` only affect the query plan. A record larger than ``record_bytes``,
    such as one caused by an unclosed quote in a large file, is rejected. Rejected text is stored in pieces of
    ``piece_chars`` characters.
    """

    whole_file_bytes: int = 2**25
    chunk_lines: int = 10_000
    record_bytes: int = 2**25
    piece_chars: int = 2**20


DEFAULT_SIZES = CsvSizes()


def split_large_files(
    lines: DataFrame, sizes: CsvSizes = DEFAULT_SIZES
) -> tuple[DataFrame, DataFrame]:
    """Split an LF-delimited folder scan into numbered records, and pieces of rejected files and oversized records."""
    chunks = _restore_bom_and_line_ending(
        materialize(_build_chunks(lines, sizes.chunk_lines))
    )
    chunks_with_context = chunks.join(
        materialize(_compute_chunk_contexts(chunks)), _CHUNK_KEY
    )
    is_complete = ~F.col("is_partial") & (F.octet_length("text") <= sizes.record_bytes)
    single_chunk_records = (
        _split_record_fragments(chunks_with_context.filter("accepted"))
        .filter(is_complete)
        .select(*RECORD_KEY, "text")
    )

    candidate_chunks = chunks_with_context.filter(
        f"accepted AND (starts_inside OR ends_inside OR octet_length(text) > {sizes.record_bytes})"
    )
    fragments = _split_record_fragments(candidate_chunks).filter(~is_complete)
    rejected_chunks = chunks_with_context.filter("NOT accepted").selectExpr(
        *_CHUNK_KEY, "0L AS record_no", "text"
    )
    fragments_with_offsets = _with_offsets(
        fragments.drop("is_partial").union(rejected_chunks)
    )
    is_valid_record = (F.col("record_no") > 0) & (
        F.col("total_bytes") <= sizes.record_bytes
    )
    multi_chunk_records = (
        fragments_with_offsets.filter(is_valid_record)
        .groupBy(*RECORD_KEY)
        .agg(_concat_ordered_text("chunk").alias("record"))
    )
    pieces = F.inline(
        split_into_chunks(F.col("text"), F.col("offset"), sizes.piece_chars)
    )
    rejected_pieces = fragments_with_offsets.filter(~is_valid_record).select(
        *_CHUNK_KEY, F.nullifzero("record_no").alias("record_no"), pieces
    )
    return multi_chunk_records.union(single_chunk_records), rejected_pieces.groupBy(
        *RECORD_KEY, "piece_no"
    ).agg(_concat_ordered_text("chunk").alias("text"))


def _build_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    numbered_lines = lines.selectExpr(
        "*", "monotonically_increasing_id() AS line_no", "concat(value, '\\n') AS text"
    )
    chunk = F.expr(f"struct(block, line_no DIV {lines_per_chunk} AS part)").alias(
        "chunk"
    )
    n_bytes = F.sum(F.octet_length("text")).alias("n_bytes")
    return numbered_lines.groupBy("file_id", "file_size", chunk).agg(
        _concat_ordered_text("line_no").alias("text"), n_bytes
    )


def _restore_bom_and_line_ending(chunks: DataFrame) -> DataFrame:
    """Restore each file's byte order mark (BOM) and original final line ending.

    A line scan hides both the 3-byte BOM and a missing final line feed, so they are inferred from the file size.
    """
    file_bounds = chunks.groupBy("file_id").agg(
        F.min("chunk")["part"].alias("first_part"),
        F.max("chunk")["block"].alias("last_block"),
        F.max("chunk")["part"].alias("last_part"),
        (F.max("file_size") - F.sum("n_bytes")).alias("unseen"),
    )
    had_bom = "unseen > 0 AND chunk.block = 0 AND chunk.part = first_part"
    had_no_line_feed = (
        "unseen IN (-1, 2) AND chunk.block = last_block AND chunk.part = last_part"
    )
    restored_text = f"concat(if({had_bom}, '\\uFEFF', ''), if({had_no_line_feed}, left(text, length(text) - 1), text)) AS text"
    return (
        Lookup(file_bounds, ["file_id"])
        .join_to(chunks, ["chunk"])
        .selectExpr(*_CHUNK_KEY, restored_text)
    )


def _compute_chunk_contexts(chunks: DataFrame) -> DataFrame:
    """Compute whether each chunk starts and ends inside quotes, and how many records start before it."""
    text = F.col("text")
    text_with_quote = _prepend_opening_quote(F.col("text"))
    chunk_summaries = chunks.select(
        *_CHUNK_KEY,
        has_header(text, RAW_FIELDS).alias("has_header"),
        ends_inside_quotes(text).alias("open_from_outside"),
        ends_inside_quotes(text_with_quote).alias("open_from_inside"),
        F.size(split_records(text)).alias("begun_from_outside"),
        (F.size(split_records(text_with_quote)) - 1).alias("begun_from_inside"),
    )
    # A chunk preserves its starting quote state, flips it, or resets it to a fixed value. The state after
    # a chunk is therefore the value of the last reset, with all later flips applied.
    file_window = Window.partitionBy("file_id").orderBy("chunk")
    is_flipped = (
        F.count_if(F.expr("open_from_outside AND NOT open_from_inside")).over(
            file_window
        )
        % 2
        == 1
    )
    reset_state = F.expr(
        "if(open_from_outside = open_from_inside, open_from_outside != flipped, NULL)"
    )
    last_reset_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(file_window), F.lit(False)
    )
    n_records_started = F.expr(
        "if(starts_inside, begun_from_inside, begun_from_outside)"
    )
    return (
        chunk_summaries.withColumns(
            {"flipped": is_flipped, "accepted": F.first("has_header").over(file_window)}
        )
        .withColumn("ends_inside", last_reset_state != F.col("flipped"))
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .withColumn(
            "records_before",
            F.sum(n_records_started).over(file_window) - n_records_started,
        )
        .select(
            *_CHUNK_KEY, "accepted", "starts_inside", "ends_inside", "records_before"
        )
    )


def _with_offsets(fragments: DataFrame) -> DataFrame:
    """Add each fragment's offset in its record, and the record's size. The window runs on lengths, not text."""
    sized_fragments = materialize(
        fragments.withColumns(
            {"n_chars": F.length("text"), "n_bytes": F.octet_length("text")}
        )
    )
    record_window = Window.partitionBy(*RECORD_KEY)
    offset = (
        F.sum("n_chars").over(record_window.orderBy("chunk")) - F.col("n_chars")
    ).alias("offset")
    fragment_offsets = sized_fragments.select(
        *RECORD_KEY,
        "chunk",
        offset,
        F.sum("n_bytes").over(record_window).alias("total_bytes"),
    )
    return sized_fragments.join(fragment_offsets, [*RECORD_KEY, "chunk"])


def _split_record_fragments(chunks: DataFrame) -> DataFrame:
    """Split each chunk into one fragment per record, excluding the header."""
    text = F.when(
        chunks["starts_inside"], _prepend_opening_quote(chunks["text"])
    ).otherwise(chunks["text"])
    split_chunks = (
        chunks.withColumn("pieces", split_records(text))
        .drop("text")
        .withColumn("n", F.size("pieces"))
    )
    exploded = split_chunks.selectExpr(
        "* EXCEPT (pieces)", "posexplode_outer(pieces) AS (i, piece)"
    )
    return exploded.selectExpr(
        *_CHUNK_KEY,
        "records_before + i - int(starts_inside) AS record_no",
        "if(starts_inside AND i = 0, substr(piece, 2), piece) AS text",
        "(starts_inside AND i = 0) OR (ends_inside AND i = n - 1) AS is_partial",
    ).filter("record_no > 0")


def _prepend_opening_quote(text: Column) -> Column:
    """Prepend a quote so that a chunk starting inside quotes can be parsed on its own."""
    return F.concat(F.lit('"'), text)


def _concat_ordered_text(order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"], ""
    )
