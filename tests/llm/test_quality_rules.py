import re
from collections import Counter

from pyspark.sql import functions as F

from shelfscan.llm import queries
from shelfscan.llm.quality_rules import QualityRules, clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    read_sample_texts,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic low-quality lines, keyed by the rule that removes them.
LOW_QUALITY_TEXTS = {
    "navigation": "Home | Shop | About us | Contact.",
    "symbols": "buy### now$$$ cheap%%% pills&&&.",
    "shouting": "YOU HAVE WON A PRIZE!!",
    "boilerplate": "This site uses cookies to improve your visit.",
    "punctuation": "Posted in News and Events",
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_matches_reference_metrics_and_quality_labels(spark, sample_dir):
    actual = collect_by_id(
        queries.quality_verdicts(spark, sample_dir), *METRIC_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: reference_metrics(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert not any(failed and is_kept for *_, failed, is_kept in actual.values())
    for quality in (0, 1):
        rows = [
            actual[label["doc_id"]]
            for label in read_sample_rows(sample_dir, "labels")
            if label["quality"] == quality
        ]
        predictions = [is_kept for *_, failed, is_kept in rows if not failed]
        assert predictions.count(bool(quality)) >= 0.95 * len(predictions)


def test_edge_case_and_long_texts_match_reference_metrics(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\nc a\n\n \n \nb c\na b\na b\r",
        generate_prose(0, 30_000),
        "a b c",
        "a b c",
    ]
    actual = collect_by_id(
        clean_lines(make_documents_df(spark, enumerate(texts))), *METRIC_COLUMNS
    )
    assert actual == {
        doc_id: reference_metrics(text) for doc_id, text in enumerate(texts)
    }


def test_each_rule_removes_matching_line_and_preserves_prose(spark):
    text = "\n".join(
        [
            generate_prose(1),
            "Thanks.",
            *LOW_QUALITY_TEXTS.values(),
            "",
            "Thanks.",
            generate_prose(2),
        ]
    )
    row = clean_lines(make_documents_df(spark, [(1, text)])).first()
    assert row.text == "\n".join([generate_prose(1), "Thanks.", "", generate_prose(2)])
    assert row.removed_lines.asDict() == dict.fromkeys(
        [*LOW_QUALITY_TEXTS, "repeated"], 1
    )
    assert row.kept


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_prose(1) + "\n" + generate_prose(2, 24).upper())]
    )
    assert collect_by_id(clean_lines(docs_df), "base_failed", "kept") == {
        1: (False, False)
    }
    assert (
        clean_lines(docs_df, QualityRules(max_lost_share=0.9, boilerplate=()))
        .first()
        .kept
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(None, generate_prose(1)), (1, None), (1, None)]
    ).withColumns({"KEPT": F.lit("x"), "a.b": F.lit(7)})
    rows = clean_lines(docs_df).select("doc_id", "text", "kept", "`a.b`").collect()
    assert rows == [
        (None, generate_prose(1), True, 7),
        (1, None, False, 7),
        (1, None, False, 7),
    ]
    assert clean_lines(make_documents_df(spark, [])).collect() == []
