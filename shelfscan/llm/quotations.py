"""Reconstruct conversations in reply order from messages that quote each other, and strip the quoted text.

Quoted passages are hashed and joined to their source messages. Each small conversation is shuffled to a single
task and joined in memory. Larger conversations use distributed Spark joins, which produce the same result.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_64_intdigest

from shelfscan.llm.batches import (
    CHUNK_BYTES,
    Columns,
    add_batch_columns,
    materialize_and_cleanup,
    map_batches,
    split_batches,
)
from shelfscan.llm.reply_order import STEPS_PER_TASK, compute_depth_first_order
from shelfscan.operators.lookup import Lookup, split_by_group_size
from shelfscan.operators.numbering import add_row_numbers
from shelfscan.sources.scratch import materialize

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"
TASK_BYTES = 2**24

# Per-message memory overhead in a task, excluding the text.
_MESSAGE_BYTES = 512
_QUOTE_PREFIX = re.compile(r"(?:[ \t]*+>)*+")
_SENTENCE_BREAK = re.compile(r"[.!?]\s|\n\n")
_NON_WORD_CHARS = re.compile(r"\W+")

# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*$")


def build_conversations(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    steps_per_task: int = STEPS_PER_TASK,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return one row per message (``conv_id``, ``turn``, ``role``, ``text``) with its position in the reply tree.

    Lines starting with ``>`` are quotes, with one nesting level per marker. Each quoted sentence is matched to the
    earlier message in the conversation where it originated, ignoring case, punctuation and line breaks. A message's
    parent is the message it quotes at the shallowest level, with ties broken by most quoted text, then recency.
    If no quote matches (``by_quote`` is false), the parent is the previous message. ``parent_turn`` identifies it.

    ``position`` is the zero-based depth-first preorder index within the conversation, and ``depth`` is the number
    of ancestors. Quotes and attribution lines are stripped from ``text``. ``chat`` is the template filled with the
    role and text; concatenating ``chat`` by position gives the full conversation. Conversations larger than
    ``task_bytes`` are distributed across tasks, which does not change the result.

    Identical rows are deduplicated. Messages are sorted by turn (nulls last), with ties broken by role and a hash
    of the text. Rows with a null ``conv_id`` form one conversation. Null text is treated as empty, and a null role
    is rendered as ``unknown``. Texts and conversations are never truncated. Other columns are ignored. Empty input
    produces empty output.
    """
    input_df = messages.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    # Key on a hash of the ID so that the conversation with a null ID is also measured.
    keyed_df = input_df.withColumn("conv_key", F.xxhash64("conv_id"))
    small_df, large_df = split_by_group_size(
        keyed_df,
        ["conv_key"],
        task_bytes,
        F.sum(F.octet_length("text") + _MESSAGE_BYTES),
    )
    threaded_df = _thread_in_partitions(small_df.select(input_df.columns))
    if large_df is not None:
        threaded_df = threaded_df.unionByName(
            _thread_with_joins(large_df.select(input_df.columns), steps_per_task)
        )
    chat = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("chat")
    return threaded_df.select(
        "conv_id",
        "position",
        "turn",
        "role",
        "parent_turn",
        "depth",
        "by_quote",
        "quote_levels",
        "text",
        chat,
    )


def split_quote_blocks(text: str) -> list[tuple[int, str]]:
    """Group consecutive lines by quote level, removing markers and attribution lines. Level 0 is unquoted text."""
    lines = []
    for line in text.split("\n"):
        prefix = _QUOTE_PREFIX.match(line)[0]
        lines.append(
            (prefix.count(">"), line[len(prefix) :].strip() if prefix else line)
        )
    nonblank_indices = [index for index, (_, line) in enumerate(lines) if line.strip()]
    attribution_indices = {
        a
        for a, b in pairwise(nonblank_indices)
        if lines[b][0] > lines[a][0] and _ATTRIBUTION.search(lines[a][1])
    }
    content_lines = (
        line for index, line in enumerate(lines) if index not in attribution_indices
    )
    return [
        (level, "\n".join(line for _, line in group))
        for level, group in groupby(content_lines, key=lambda line: line[0])
    ]


def _fingerprint_sentences(blocks: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    """Return the quote level, hash and length of each distinct normalized sentence."""
    fingerprints = set()
    for level, block in blocks:
        for sentence in _SENTENCE_BREAK.split(
            unicodedata.normalize("NFKC", block.replace("\r", "")).casefold()
        ):
            if normalized := _NON_WORD_CHARS.sub("", sentence):
                fingerprints.add(
                    (
                        level,
                        xxh3_64_intdigest(normalized.encode()) - 2**63,
                        len(normalized),
                    )
                )
    return list(fingerprints)


def _strip_quotes(blocks: list[tuple[int, str]]) -> tuple[str, int]:
    """Return the unquoted text and the maximum quote level."""
    unquoted_blocks = (
        block.strip("\r\n") for level, block in blocks if not level and block.strip()
    )
    return "\n".join(unquoted_blocks), max(level for level, _ in blocks)


def _with_message_ids(messages: DataFrame) -> DataFrame:
    message_key = F.to_json(F.struct("conv_id", "turn", "role", F.md5("text")))
    return messages.withColumn("message_id", F.unhex(F.md5(message_key)))


def _message_order() -> list[Column | str]:
    return ["conv_id", F.asc_nulls_last("turn"), "role", "message_id"]


def _thread_in_partitions(messages: DataFrame) -> DataFrame:
    """Thread messages with a single shuffle, after which each task processes one conversation at a time in memory."""

    def thread_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        buffer, buffer_size = [], 0
        for _, conversation in groupby(rows, key=itemgetter("conv_id")):
            unique_messages = list(
                {message["message_id"]: message for message in conversation}.values()
            )
            buffer += _thread_conversation(unique_messages)
            buffer_size += sum(
                len(message["text"]) + _MESSAGE_BYTES for message in unique_messages
            )
            if buffer_size >= CHUNK_BYTES:
                yield list(zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield list(zip(*buffer))

    added_schema = StructType.fromDDL(
        "quote_levels int, position long, depth long, by_quote boolean"
    )
    schema = StructType(
        [
            *messages.schema,
            *added_schema,
            StructField("parent_turn", messages.schema["turn"].dataType),
        ]
    )
    sorted_df = _with_message_ids(messages.repartition("conv_id")).sortWithinPartitions(
        *_message_order()
    )
    return map_batches(sorted_df, thread_partition, schema)


def _thread_conversation(messages: list[dict]) -> Iterator[tuple]:
    """Yield one conversation's rows in depth-first reply order. ``messages`` must be sorted by turn."""
    sources, replies = {}, defaultdict(list)
    for node, message in enumerate(messages):
        fingerprints, quoted_chars = (
            _fingerprint_sentences(blocks := split_quote_blocks(message["text"])),
            Counter(),
        )
        for level, passage_hash, size in fingerprints:
            if level and passage_hash in sources:
                quoted_chars[level, sources[passage_hash]] += size
        sources |= {
            passage_hash: node
            for level, passage_hash, _ in fingerprints
            if not level and passage_hash not in sources
        }
        *_, parent = max(
            ((-level, size, source) for (level, source), size in quoted_chars.items()),
            default=[node - 1],
        )
        replies[parent].append((node, bool(quoted_chars), _strip_quotes(blocks)))

    stack = [(replies[-1][0], 0, None)]
    for position in range(len(messages)):
        (node, by_quote, text_and_level), depth, parent_turn = stack.pop()
        conv_id, turn, role = itemgetter("conv_id", "turn", "role")(messages[node])
        yield conv_id, turn, role, *text_and_level, position, depth, by_quote, parent_turn
        stack += [(reply, depth + 1, turn) for reply in reversed(replies[node])]


def _thread_with_joins(messages: DataFrame, steps_per_task: int) -> DataFrame:
    """Thread messages with distributed joins. Nothing is grouped by conversation, so any size skew is tolerated."""
    with_ids_df = _with_message_ids(messages)

    def compute_positions() -> DataFrame:
        added_schema = "passages array<struct<level: int, hash: long, size: int>>"
        hashed_df = materialize(
            add_batch_columns(
                with_ids_df, lambda: _fingerprint_sentences_batch, added_schema
            )
            .drop("text")
            .dropDuplicates(["message_id"])
        )
        numbered_df = add_row_numbers(hashed_df, _message_order(), "node", 0)
        tree_df = materialize(_resolve_parents(numbered_df))
        turns_df = numbered_df.selectExpr("node AS parent", "turn AS parent_turn")
        threaded_df = tree_df.join(
            compute_depth_first_order(tree_df, steps_per_task), "node"
        )
        parent_turns_df = (
            Lookup(turns_df, ["parent"])
            .join_to(tree_df.select("node", "parent").dropna(), ["node"])
            .drop("parent")
        )
        return threaded_df.join(parent_turns_df, "node", "left").select(
            "message_id", "position", "depth", "parent_turn", "by_quote"
        )

    positions_df = materialize_and_cleanup(messages.sparkSession, compute_positions)
    unquoted_df = add_batch_columns(
        with_ids_df, lambda: _strip_quotes_batch, "text string, quote_levels int"
    ).dropDuplicates(["message_id"])
    return unquoted_df.join(positions_df, "message_id").drop("message_id")


def _fingerprint_sentences_batch(piece: pa.RecordBatch) -> Columns:
    return [
        [
            _fingerprint_sentences(split_quote_blocks(text))
            for text in piece["text"].to_pylist()
        ]
    ]


def _strip_quotes_batch(piece: pa.RecordBatch) -> Columns:
    return list(
        zip(
            *(
                _strip_quotes(split_quote_blocks(text))
                for text in piece["text"].to_pylist()
            )
        )
    )


def _resolve_parents(numbered_df: DataFrame) -> DataFrame:
    """Resolve each message's parent from its quotes, falling back to the previous message in the conversation.

    Each passage has a single source, so the join does not fan out however many messages contain the passage.
    """
    passages_df = numbered_df.select("node", "conv_id", F.inline("passages"))
    passages_df = passages_df.select(
        "node", "level", "size", F.xxhash64("conv_id", "hash").alias("passage")
    )
    sources_df = (
        passages_df.filter("level = 0")
        .groupBy("passage")
        .agg(F.min("node").alias("source"))
    )
    matched_df = (
        Lookup(sources_df, ["passage"])
        .join_to(passages_df.filter("level > 0"), ["node"])
        .filter("source < node")
    )
    quoted_chars_df = matched_df.groupBy("node", "level", "source").agg(
        F.sum("size").alias("size")
    )
    best_source_df = quoted_chars_df.groupBy("node").agg(
        F.max(F.struct(-F.col("level"), "size", "source"))["source"].alias("source")
    )

    previous_df = numbered_df.selectExpr(
        "node + 1 AS node", "node AS previous", "conv_id AS previous_conv"
    )
    candidates_df = (
        numbered_df.select("node", "conv_id", "message_id")
        .join(previous_df, "node", "left")
        .join(best_source_df, "node", "left")
    )
    parent = F.coalesce(
        "source", F.when(F.expr("conv_id <=> previous_conv"), F.col("previous"))
    )
    return candidates_df.select(
        "node",
        "message_id",
        parent.alias("parent"),
        F.col("source").isNotNull().alias("by_quote"),
    )
