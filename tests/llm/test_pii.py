"""All addresses, numbers and keys here are made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.llm import queries
from shelfscan.llm.boosting import fit_calibration, fit_trees, sigmoid
from shelfscan.llm.pii import (
    default_detector,
    fit_detector,
    fit_detector_on_table,
    redact_pii,
)
from shelfscan.llm.pii_candidates import find_candidates, find_strict_spans
from shelfscan.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_texts,
)


def luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}

REDACTIONS = {
    "😀 Write to ann@example.com or +44 20 7946 0958.": "😀 Write to [EMAIL] or [PHONE].",
    "From 192.0.2.17 paid with 4111 1111 1111 1111": "From [IP] paid with [CARD]",
    "Ask renée.7@example.org or bob [at] example [dot] com": "Ask [MAILBOX] or [MAILBOX]",
    "Ring (202) 555-0143 today": "Ring [TELEPHONE] today",
    "Ann +1 (202) 555-0143 4111111111111111 paid": "Ann [TELEPHONE] [ACCOUNT] paid",
    "Bob +1 (202) 555-0143 192.168.10.17 called": "Bob [TELEPHONE] [IP] called",
    "phone: 2025550143": "phone: [TELEPHONE]",
    "Their ssn 078-05-1120 leaked": "Their ssn [IDENTITY] leaked",
    "Seen at 2001:db8::8a2e:7334 twice": "Seen at [HOST] twice",
    "card 4111111111111112 was mistyped": "card [ACCOUNT] was mistyped",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': 'token = "[SECRET]"',
}

NON_PII_TEXTS = [
    "order: 2025550143",
    "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962",
    "On 2021-03-14 at 12:45:20 it cost $1250000.",
    "See ISBN 978-0-306-40615-7, pages 1914-2018.",
    generate_prose(3),
]


def reference_spans(text):
    rules = REFERENCE_RULES.items()
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_sample_matches_reference_regexes(spark, sample_dir):
    count_columns = [f"n_{kind}" for kind in REFERENCE_RULES]
    actual = collect_by_id(
        queries.personal_data(spark, sample_dir), *count_columns, "base_sha256", "spans"
    )
    for doc_id, text in read_sample_texts(sample_dir).items():
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert actual[doc_id][:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert actual[doc_id][4] == sha256(
            serialized_spans.encode()
        ).hexdigest() and actual[doc_id][5].startswith(serialized_spans)


def test_strict_spans_match_reference_regexes_on_random_text():
    rng = random.Random(0)
    fragments = [*"a@.10+ -_(\né", "b.c", "@d.e", "25.", "256", ".7", "+4", "4242"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=30))
        assert sorted(find_strict_spans(text)) == sorted(reference_spans(text))


def test_redacts_based_on_format_and_context(spark):
    expected = REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))
    actual = redact_pii(make_documents_df(spark, enumerate(expected))).collect()
    assert [row.text for row in actual] == list(expected.values())


def test_precision_and_recall_on_unseen_examples():
    detector, rows = default_detector(), []
    for text, spans in generate_synthetic_examples(3000, seed=1):
        rows += [
            (features, span.kind, span in spans)
            for span, features in find_candidates(text)
        ]
    features, kinds, labels = map(np.array, zip(*rows))
    predictions = detector.probabilities(features) >= [
        detector.thresholds[kind] for kind in kinds
    ]
    assert labels[predictions].mean() > 0.95 and predictions[labels].mean() > 0.95


def test_trees_learn_feature_interaction_and_calibration_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        (fit_trees(features[:3000], labels[:3000]).margins(features[3000:]) > 0)
        == labels[3000:]
    ).mean() > 0.95
    margins = rng.normal(size=50_000)
    outcomes = rng.uniform(size=50_000) < sigmoid(2 * margins - 1)
    assert fit_calibration(margins, outcomes) == pytest.approx([2, -1], abs=0.1)


def test_custom_training_labels_change_redactions(spark):
    rows = [
        (f"order {n}", [("telephone", 6, 16)]) for n in range(2025550000, 2025550060)
    ]
    rows += [(f"phone {n}", None) for n in range(2025550000, 2025550060)]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    docs_df = make_documents_df(
        spark, enumerate(["order 2025550143", "phone 2025550143"])
    )
    actual = redact_pii(
        docs_df, fit_detector_on_table(labelled_df, max_rows=100)
    ).collect()
    assert [row.text for row in actual] == ["order [TELEPHONE]", "phone 2025550143"]
    with pytest.raises(ValueError, match="too few"):
        fit_detector([])


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    long_text = f"{'x' * 300_000} @ {'7' * 300_000}.1.2.3\n{generate_prose(0, 5000)} "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a@b.co"),
        (None, "a@b.co"),
        (99, long_text + "a@b.co"),
    ]
    actual = redact_pii(
        make_documents_df(spark, rows).withColumn("spans", F.lit(1))
    ).collect()
    assert [(row.text, row.spans) for row in actual[:-3]] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert [row.text for row in actual[-3:-1]] == ["[EMAIL]"] * 2
    assert actual[-1].spans[0] == ("email", len(long_text), len(long_text) + 6, 1.0)
    assert redact_pii(make_documents_df(spark, [])).collect() == []
