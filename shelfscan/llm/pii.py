"""Detect and redact PII using permissive regexes to generate candidate spans and boosted trees to classify them."""

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.batches import Columns, add_batch_columns
from shelfscan.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from shelfscan.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidates,
    find_strict_spans,
)
from shelfscan.llm.pii_examples import generate_synthetic_examples

_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier with probability calibration and a decision threshold for each PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(features) + intercept)


def fit_detector(
    examples: Iterable[tuple[str, Iterable[Span]]], min_precision: float = 0.95
) -> PiiDetector:
    """Train a detector, holding out every third example for calibration and threshold selection.

    Each example is a text and its ground-truth spans. A candidate is positive if its kind, start and end all
    match one of those spans.
    """
    rows = []
    for index, (text, spans) in enumerate(examples):
        true_spans = {Span(span.kind, span.start, span.end) for span in spans}
        rows += [
            (features, span in true_spans, span.kind, index % 3 == 2)
            for span, features in find_candidates(text)
        ]
    if len({(is_positive, is_holdout) for _, is_positive, _, is_holdout in rows}) < 4:
        raise ValueError(
            "too few examples: both fitting and calibration need right and wrong candidates"
        )
    features, labels, kinds, holdout_mask = map(np.array, zip(*rows))
    trees = fit_trees(features[~holdout_mask], labels[~holdout_mask])
    features, labels, kinds = (
        features[holdout_mask],
        labels[holdout_mask],
        kinds[holdout_mask],
    )
    calibration = fit_calibration(trees.margins(features), labels)
    probs = PiiDetector(trees, calibration, {}).probabilities(features)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def fit_detector_on_table(
    labelled_df: DataFrame, max_rows: int = 10_000, min_precision: float = 0.95
) -> PiiDetector:
    """Train on a hash-based sample of at most ``max_rows`` rows with ``text`` and ``spans`` (kind, start, end)."""
    sample_df = (
        labelled_df.select("text", "spans")
        .filter("text IS NOT NULL")
        .orderBy(F.xxhash64("text"))
        .limit(max_rows)
    )
    return fit_detector(
        ((text, spans or []) for text, spans in sample_df.collect()), min_precision
    )


@cache
def default_detector() -> PiiDetector:
    """Return a detector trained on synthetic examples, for use on unlabelled corpora."""
    return fit_detector(generate_synthetic_examples())


def redact_pii(docs: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]`` and record its locations in a ``spans`` column.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets into the original text, and a ``probability``.
    Spans are sorted by kind, then start. Well-formed email, ip, card and phone values are always redacted.
    The detector adds mailbox, host, account, telephone, identity and secret spans, resolving overlaps among them
    by greatest length, then highest probability, then earliest start. Spans that still overlap share one tag.

    Null text stays null, and null or empty text has no spans. Each row is scanned independently and in full,
    regardless of its ID or length. Other columns are preserved unless an output column has the same name.
    Empty input produces empty output.
    """
    redact = partial(_redact_batch, detector=detector or default_detector())
    spans_type = (
        "array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return add_batch_columns(docs, lambda: redact, f"text string, spans {spans_type}")


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``min_precision`` on the holdout set, or infinity."""
    for threshold in [0.5, *np.unique(probs[probs > 0.5])]:
        if (
            labels[probs >= threshold].sum()
            >= min_precision * (probs >= threshold).sum()
        ):
            return float(threshold)
    return np.inf


def _redact_batch(piece: pa.RecordBatch, detector: PiiDetector) -> Columns:
    prefilter_mask = pc.match_substring_regex(
        piece["text"], PREFILTER_PATTERN
    ).fill_null(False)
    texts = dict(
        zip(
            pc.indices_nonzero(prefilter_mask).to_pylist(),
            piece["text"].filter(prefilter_mask).to_pylist(),
        )
    )
    predictions: dict[int, dict[Span, float]] = {row: {} for row in texts}
    candidates = (
        (row, span, features)
        for row, text in texts.items()
        for span, features in find_candidates(text)
    )
    for candidate_batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        rows, spans, features = zip(*candidate_batch)
        for row, span, prob in zip(
            rows, spans, detector.probabilities(np.array(features)).tolist()
        ):
            if prob >= detector.thresholds[span.kind]:
                predictions[row][span] = prob

    spans_by_row = [[] for _ in range(len(piece))]
    redacted_texts = []
    for row, text in texts.items():
        selected = _resolve_overlapping_spans(
            list(find_strict_spans(text)), predictions[row], len(text)
        )
        spans_by_row[row] = [
            (*span, selected[span])
            for span in sorted(
                selected, key=lambda s: (PII_KINDS.index(s.kind), s.start)
            )
        ]
        redacted_texts.append(_mask_spans(text, selected))
    return (
        pc.replace_with_mask(
            piece["text"], prefilter_mask, pa.array(redacted_texts, piece["text"].type)
        ),
        spans_by_row,
    )


def _resolve_overlapping_spans(
    strict_spans: list[Span], predictions: dict[Span, float], text_length: int
) -> dict[Span, float]:
    """Select all strict spans, plus predictions not contained in one or overlapping a higher-ranked selection."""
    strict_spans.sort(key=lambda span: span.start)
    starts = [span.start for span in strict_spans]
    max_ends = list(accumulate((span.end for span in strict_spans), max, initial=0))
    selected = dict.fromkeys(strict_spans, 1.0)
    covered = np.zeros(text_length, bool)
    for span in sorted(
        predictions, key=lambda s: (s.start - s.end, -predictions[s], s.start)
    ):
        if (
            max_ends[bisect_right(starts, span.start)] < span.end
            and not covered[span.start : span.end].any()
        ):
            selected[span], covered[span.start : span.end] = predictions[span], True
    return selected


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
