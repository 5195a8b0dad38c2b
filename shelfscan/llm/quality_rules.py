"""Heuristic quality filtering: remove non-prose lines, then reject documents that lose too much of their text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfscan.llm import arrays
from shelfscan.llm.batches import Columns, add_batch_columns
from shelfscan.llm.words import Words

LINE_RULES = (
    "repeated",
    "navigation",
    "symbols",
    "shouting",
    "boilerplate",
    "punctuation",
)

_SYMBOLS = b"#*$%&|<>"
_MENU_SEPARATORS = ("|", ">", ">>", "/", "::", "»", "›", "·", "•")
_SENTENCE_END = r"""[.!?…:;]["'’”»)\]]*(\s|$)|[。！？؟।]"""
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_separator_share: float = 0.2
    max_symbol_share: float = 0.1
    max_capital_share: float = 0.8
    max_boilerplate_words: int = 30
    # Phrases from notices that websites repeat on every page.
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        "privacy policy",
        "terms of use",
        "terms of service",
        "cookie policy",
        "uses cookies",
        "use cookies",
        "enable javascript",
        "subscribe to our newsletter",
        "skip to content",
        "click here",
        "lorem ipsum",
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from ``text`` and add a ``kept`` flag with the underlying quality metrics.

    A line is removed by the first rule it fails: duplicate of an earlier line, navigation menu, high symbol ratio,
    mostly uppercase, short boilerplate, or no sentence-ending punctuation anywhere. ``removed_lines`` counts these
    lines by rule, and ``lost_share`` is the fraction of word characters removed. Lines without words are preserved.

    These metrics describe the original text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``;
    ``n_repeat_words``, the number of words covered by repeated trigrams; and ``base_failed``, which is true if
    there are too few words or too many repeated words. ``kept`` is true unless ``base_failed`` is true or
    ``lost_share`` exceeds its threshold.

    Null, empty or blank text has no words, so ``kept`` is false; null text stays null. Each row is evaluated
    independently and in full, regardless of its ID or length. Other columns are preserved unless an output column
    has the same name. Empty input produces empty output.
    """
    added_schema = (
        "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, lost_share double, "
        f"removed_lines struct<{', '.join(f'{rule}: long' for rule in LINE_RULES)}>"
    )
    return add_batch_columns(
        docs, lambda: partial(_clean_batch, rules=rules), added_schema
    )


class _LineStats:
    """The lines of a batch of texts, with the per-line counts used by the quality rules."""

    def __init__(self, texts: pa.Array):
        lines_by_doc = pc.split_pattern(texts.fill_null(""), "\n")
        self.texts = lines_by_doc.flatten()
        self.bounds = arrays.lengths_to_offsets(lines_by_doc.value_lengths().to_numpy())
        self.words = Words(self.texts)
        data = self.words.data
        self.word_chars = np.diff(self.words.byte_bounds) - self.count(
            ~self.words.inside | (data & 0xC0 == 0x80)
        )
        self.n_symbols = self.count(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        )

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        return arrays.count_by_row(byte_mask, self.words.byte_bounds)

    def match(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.texts, pattern).to_numpy(
            zero_copy_only=False
        )


def _clean_batch(piece: pa.RecordBatch, rules: QualityRules) -> Columns:
    lines = _LineStats(piece["text"])
    sum_by_doc = partial(arrays.sum_by_row, bounds=lines.bounds)
    keep_mask = np.ones(len(lines.texts), bool)
    removed_counts = {}
    for rule, fail_mask in _evaluate_line_rules(lines, rules).items():
        fail_mask = fail_mask & keep_mask & (lines.words.counts > 0)
        removed_counts[rule] = sum_by_doc(fail_mask)
        keep_mask &= ~fail_mask

    n_words = sum_by_doc(lines.words.counts)
    word_chars = sum_by_doc(lines.word_chars)
    n_repeat_words = _count_repeat_words(lines.words.spellings, n_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = sum_by_doc(lines.word_chars * ~keep_mask) / np.maximum(word_chars, 1)
    retained_lines = arrays.to_list_array(
        lines.texts.filter(keep_mask).cast(pa.string()),
        arrays.lengths_to_offsets(sum_by_doc(keep_mask)),
    )
    return (
        pc.if_else(
            piece["text"].is_valid(), pc.binary_join(retained_lines, "\n"), None
        ),
        n_words,
        word_chars,
        sum_by_doc(lines.n_symbols),
        removed_counts["repeated"],
        n_repeat_words,
        base_failed,
        ~base_failed & (lost_share <= rules.max_lost_share),
        lost_share,
        pa.StructArray.from_arrays(
            [removed_counts[rule] for rule in LINE_RULES], LINE_RULES
        ),
    )


def _evaluate_line_rules(
    lines: _LineStats, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Return a boolean mask of failing lines for each rule."""
    words, data = lines.words, lines.words.data
    line_codes = arrays.factorize(
        arrays.factorize(lines.texts) * len(lines.bounds)
        + arrays.offsets_to_row_indices(lines.bounds)
    )
    is_separator = pc.is_in(
        words.spellings,
        pa.array([separator.encode() for separator in _MENU_SEPARATORS]),
    )
    n_separators = arrays.count_by_row(
        is_separator.to_numpy(zero_copy_only=False), words.bounds
    )
    n_upper = lines.count((data >= ord("A")) & (data <= ord("Z")))
    n_lower = lines.count((data >= ord("a")) & (data <= ord("z")))
    is_latin = 3 * (n_upper + n_lower) > lines.word_chars
    boilerplate_pattern = "(?i)" + "|".join(
        rf"\Q{phrase}\E" for phrase in rules.boilerplate
    )
    return {
        "repeated": arrays.find_first_indices(line_codes) < np.arange(len(line_codes)),
        "navigation": (n_separators >= 2)
        & (n_separators > rules.max_separator_share * words.counts),
        "symbols": (lines.n_symbols >= 3)
        & (lines.n_symbols > rules.max_symbol_share * lines.word_chars),
        "shouting": is_latin
        & (words.counts >= 3)
        & (n_upper > rules.max_capital_share * (n_upper + n_lower)),
        "boilerplate": bool(rules.boilerplate)
        & (words.counts <= rules.max_boilerplate_words)
        & lines.match(boilerplate_pattern),
        "punctuation": ~lines.match(_SENTENCE_END),
    }


def _count_repeat_words(words: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each document.

    N-grams are factorized word by word, starting from the document index, so equal codes identify the same n-gram
    within the same document.
    """
    bounds = arrays.lengths_to_offsets(n_words)
    word_codes = arrays.factorize(words)
    starts = arrays.concat_ranges(
        bounds[:-1], np.maximum(n_words - _REPEAT_NGRAM_SIZE + 1, 0)
    )
    ngram_codes = arrays.offsets_to_row_indices(bounds)[starts]
    for offset in range(_REPEAT_NGRAM_SIZE):
        ngram_codes = arrays.factorize(
            ngram_codes * len(word_codes) + word_codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    covered = np.zeros(len(word_codes), bool)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return arrays.count_by_row(covered, bounds)
