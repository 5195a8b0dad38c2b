from zlib import crc32

import pytest
from pyspark.sql import functions as F

from shelfscan.llm import queries
from shelfscan.llm.language_id import identify_languages, fit_language_filters
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
)


def shift_to_script(text, script_index):
    """Simulate a language by mapping ASCII letters to the CJK ideograph range selected by ``script_index``."""
    return text.lower().translate(
        {
            code_point: 0x4E00 + 64 * script_index + code_point % 32
            for code_point in range(ord("a"), ord("z") + 1)
        }
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = collect_by_id(
        queries.languages(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    assert {doc_id: row[0] for doc_id, row in predictions.items()} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert all(0 <= score <= 1 for *_, score in predictions.values())
    is_correct = [
        language == labels[doc_id]
        for doc_id, (held_out, language, _) in predictions.items()
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_supports_more_than_eight_languages_and_scores_full_text(spark):
    filters = fit_language_filters(
        make_labelled_df(
            spark,
            [(f"l{n}", shift_to_script(generate_prose(0, 100), n)) for n in range(11)],
        )
    )
    texts = [
        shift_to_script(generate_prose(1), 0)
        + shift_to_script(generate_prose(2, 30 if n else 20_000), n)
        for n in range(11)
    ]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), filters),
        "lang_pred",
    )
    assert predictions == {n: (f"l{n}",) for n in range(11)}


def test_score_corrects_for_false_positives_in_saturated_filter(spark):
    filters = fit_language_filters(
        make_labelled_df(spark, [("big", generate_prose(0, 300))]), slot_bits=13
    )
    assert filters.false_positive_rates[0] > 0.5
    unseen_language_text = " ".join(
        shift_to_script(generate_prose(n, 100), n) for n in range(20)
    )
    assert identify_languages(
        make_documents_df(spark, [(1, unseen_language_text)]), filters
    ).first().score == pytest.approx(0, abs=0.15)


def test_handles_edge_case_rows_ties_and_column_collisions(spark):
    filters = fit_language_filters(
        make_labelled_df(
            spark,
            [("a", "aaa"), ("b", "bbb bbb"), (None, "ccc"), ("d", None), ("e", "12")],
        )
    )
    assert filters.languages == ["b", "a"]
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, "12 + 3 😀"), (None, "AAA"), (5, "z"), (5, "z")]
    )
    rows = (
        identify_languages(docs_df.withColumn("score", F.lit("high")), filters)
        .drop("text")
        .collect()
    )
    assert rows == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "a", 1),
        (5, "b", 0),
        (5, "b", 0),
    ]
    assert identify_languages(make_documents_df(spark, []), filters).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    filters = fit_language_filters(make_labelled_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, [(1, "abc")]), filters)
        .first()
        .lang_pred
        == "und"
    )
