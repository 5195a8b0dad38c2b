"""Language identification with bit-sliced Bloom filters over byte 4-grams.

Each language has a Bloom filter, and all filters use the same hash functions. Each slot stores one bit per
language, so the bitwise AND of an n-gram's slots is a bitmask of all languages that contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm import arrays
from shelfscan.llm.batches import (
    Columns,
    add_batch_columns,
    map_batches,
    map_groups,
    split_batches,
)
from shelfscan.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Odd multipliers with well-mixed bits, one for each hash function.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_NGRAM_BYTES = 4

# Applied to lowercased text: keep a-z and non-ASCII bytes, and map every other byte to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)],
    np.uint8,
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters ordered by descending training text size. Language i is bit ``i % 8`` of ``slots[i // 8]``."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    slot_bits: int = 22,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.2,
) -> LanguageBloomFilters:
    """Build the filters from the n-grams of all rows with a non-null ``lang`` and at least one letter in ``text``.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate`` and at least
    ``min_relative_rate`` times that in any other language. This caps each filter at ``1 / min_rate`` n-grams
    regardless of corpus size and excludes foreign-language quotations. Each filter uses ``2 ** slot_bits`` bits.
    """
    with scratch_scope(docs.sparkSession):
        labelled = docs.select("lang", "text").filter("lang IS NOT NULL")
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, gram long, n long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        sorted_totals = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("total"))
            .orderBy(F.desc("total"), "lang")
        )
        totals = dict(sorted_totals.limit(MAX_LANGUAGES + 1).collect())
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
        filters = (
            _build_bloom_filters(counts, totals, slot_bits, min_rate, min_relative_rate)
            if totals
            else {}
        )

    slots = np.zeros((-(-len(totals) // 8), 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for i, language in enumerate(totals):
        if language in filters:
            bits = np.unpackbits(np.frombuffer(filters[language], np.uint8))
            slots[i // 8] |= bits << (i % 8)
            fill_ratios[i] = bits.mean()
    return LanguageBloomFilters(
        list(totals), slots, fill_ratios ** len(_HASH_MULTIPLIERS)
    )


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams of ``text``, and its hit rate as ``score``.

    Hit rates are corrected for each filter's false positive rate; ties go to the language with more training text.
    The result is ``und`` with score 0 if the text is null or has no letters, or if no languages were fitted.
    Each row is scored independently on its full text alone. Input columns are preserved unless an output column
    has the same name. Empty input returns an empty DataFrame.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))
    return add_batch_columns(
        docs,
        lambda: partial(_predict_languages, **broadcast_filters.value),
        "lang_pred string, score double",
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized byte 4-grams as integers, with per-text offsets. Padding gives even one letter an n-gram."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "  ", ""
    )
    data, offsets = arrays.from_binary_array(padded)
    ngrams = np.ndarray(
        len(data) - _NGRAM_BYTES + 1,
        "<u4",
        _BYTE_NORMALIZATION_TABLE.take(data),
        strides=1,
    )
    within_text = np.ones(len(ngrams), bool)
    within_text[offsets[1:-1, None] - np.arange(1, _NGRAM_BYTES)] = False
    return ngrams[within_text], offsets - (_NGRAM_BYTES - 1) * np.arange(len(offsets))


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    for multiplier in _HASH_MULTIPLIERS:
        yield (ngrams * np.uint32(multiplier)) >> np.uint32(33 - n_slots.bit_length())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        has_letter = _has_letter(batch["text"])
        for language in batch["lang"].filter(has_letter).unique():
            partial_counts = []
            for sub_batch in split_batches(
                [batch.filter(pc.and_(pc.equal(batch["lang"], language), has_letter))]
            ):
                ngrams = np.sort(_extract_ngrams(sub_batch["text"])[0])
                run_offsets = arrays.find_run_offsets(ngrams)
                partial_counts.append(
                    pa.table(
                        {"gram": ngrams[run_offsets[:-1]], "n": np.diff(run_offsets)}
                    )
                )
            counts = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield pa.repeat(language, len(counts)), counts["gram"].to_numpy(), counts[
                "n_sum"
            ].to_numpy()


def _build_bloom_filters(
    counts: DataFrame,
    totals: dict[str, int],
    slot_bits: int,
    min_rate: float,
    min_relative_rate: float,
) -> dict[str, bytes]:
    total_by_lang = F.map_from_arrays(
        F.lit(list(totals)), F.lit([float(total) for total in totals.values()])
    )
    frequent = counts.withColumn(
        "rate", F.col("n") / total_by_lang[F.col("lang")]
    ).filter(F.col("rate") >= min_rate)
    with_top_rate = frequent.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    selected = with_top_rate.filter(
        F.col("rate") >= min_relative_rate * F.col("top_rate")
    ).select("lang", "gram")

    def build_filter(group: pa.Table) -> Columns:
        bits = np.zeros(2**slot_bits, bool)
        for slots in _hash_to_slots(
            group["gram"].to_numpy().astype(np.uint32), len(bits)
        ):
            bits[slots] = True
        return [group["lang"][0].as_py()], [np.packbits(bits).tobytes()]

    return dict(
        map_groups(selected, "lang", build_filter, "lang string, bits binary").collect()
    )


def _predict_languages(
    piece: pa.RecordBatch,
    languages: list[str],
    slots: np.ndarray,
    false_positive_rates: np.ndarray,
) -> Columns:
    if not languages:
        return [UNDETERMINED] * len(piece), np.zeros(len(piece))
    ngrams, offsets = _extract_ngrams(piece["text"])
    bin_offsets = arrays.offsets_to_row_indices(offsets) * 256
    hits = []
    for packed_filters in slots:
        masks = np.bitwise_and.reduce(
            [packed_filters.take(idx) for idx in _hash_to_slots(ngrams, slots.shape[1])]
        )
        hits.append(
            np.bincount(bin_offsets + masks, minlength=256 * len(piece)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
        )
    hit_rates = (
        np.hstack(hits)[:, : len(languages)] / np.maximum(np.diff(offsets), 1)[:, None]
    )
    scores = np.clip(
        (hit_rates - false_positive_rates) / np.maximum(1 - false_positive_rates, 1e-9),
        0,
        1,
    )
    has_letter = _has_letter(piece["text"])
    predicted_idx = np.where(has_letter, scores.argmax(axis=1), len(languages))
    return pa.array([*languages, UNDETERMINED]).take(predicted_idx), np.where(
        has_letter, scores.max(axis=1), 0.0
    )
