import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfscan.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import generate_prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, None, "web", None) for doc_id, text in rows], COLUMNS
    ).coalesce(2)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic documents: clean text, low-quality text, a near-duplicate, a duplicated passage and an email address.
    passage = generate_prose(9, 8)
    rows = [
        (1, f"{generate_prose(1, 40)}\nHome | Shop | Help\n{passage}"),
        (2, generate_prose(2).upper()),
        (3, f"{generate_prose(1, 40)} Also this.\n{passage}"),
        (4, f"{generate_prose(4)} {passage} {generate_prose(5)}"),
        (5, f"{generate_prose(6)} Write to ann@example.com today."),
        (6, None),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    ids = np.frombuffer(b"".join(segment.ids for segment in segments), "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    assert tokenizer.decode(ids).split(tokenizer.decode([0]))[:-1] == [
        f"{generate_prose(1, 40)}\n{passage}",
        f"{generate_prose(4)} {generate_prose(5)}",
        f"{generate_prose(6)} Write to [EMAIL] today.",
    ]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [stage_df.count() for stage_df in stage_dfs] == [4, 3, 3, 3]
    assert all(stage_df.dtypes == table(spark, []).dtypes for stage_df in stage_dfs)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", {None, 3, 4, 5}),
        ("jaccard_join", {None, 1, 2, 3, 5}),
        ("substring_dedup", {None, 1, 2, 3, 5}),
        ("pii", {None, 1, 2, 3, 4, 5}),
        ("packing", {None, 1, 2, 3, 4, 5}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_collisions(spark, name, ids):
    rows = [
        (None, generate_prose(0)),
        (1, None),
        (2, ""),
        (3, generate_prose(0)),
        (3, generate_prose(0)),
        (4, generate_prose(0)),
        (5, generate_prose(1, 10_000)),
    ]
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(["kept", "spans", "n_removed", "ids"], F.lit("mine"))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert {row.doc_id for row in result_df.collect()} == ids


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
