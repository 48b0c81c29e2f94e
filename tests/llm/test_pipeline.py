"""Tests for the corpus pipeline stages, individually and end to end."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpiloom.llm.workspace import Workspace
from kpiloom.storage.folders import get_shared_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def table(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(13)
    clean_rows = [
        (n, generate_text(rng, 120), "xx", "small" if n < 2 else "large")
        for n in range(30)
    ]
    words_to_rewrap = clean_rows[3][1].split(" ")
    unique_line = generate_text(rng, 150)
    dirty_rows = [
        (100, "12345 67890", "xx", "large"),
        (101, f"{clean_rows[2][1]}\n{unique_line}", None, "large"),
        (
            102,
            " ".join(words_to_rewrap[:60]) + "\n" + " ".join(words_to_rewrap[60:]),
            "xx",
            "large",
        ),
        (103, clean_rows[4][1], "xx", "large"),
        (104, f"{clean_rows[5][1]}\nabc bad cafe", "xx", "large"),
    ]
    workspace = Workspace(spark, "test")
    docs_df = table(spark, clean_rows + dirty_rows)
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = workspace.save(stage(spark, docs_df, "unused"), name)
        outputs[name] = docs_df.collect()

    assert {row[:4] for row in outputs["language_id"]} == {*clean_rows, *dirty_rows[1:]}
    deduped_row = (101, unique_line, None, "large")
    assert {row[:4] for row in outputs["line_dedup"]} == {
        *clean_rows,
        deduped_row,
        dirty_rows[2],
    }
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert {row[:4] for row in outputs["jaccard_join"]} == {*clean_rows, deduped_row}
    sample_counts = Counter(row.doc_id for row in outputs["source_mix"])
    assert (sample_counts[0], sample_counts[1]) == (3, 3)
    assert 24 <= sample_counts.total() - 6 <= 25
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == sample_counts
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows(spark, name):
    rows = [(None, "no id", None, None)] * 2
    rows += [(doc_id, text, "xx", "s") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    result_df = dict(corpus_pipeline.STAGES)[name](spark, table(spark, rows), "unused")
    assert {5, 6} & {row.doc_id for row in result_df.collect()}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_long_text_and_schema(spark, name):
    rng = random.Random(14)
    long_text = "\n".join(
        generate_text(rng, num_words) for num_words in (100_000, *[50] * 2000)
    )
    docs_df = documents(spark, [(99, long_text, "xx", "s")])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    result_rows = result_df.collect()
    if name == "packing":
        assert sum(row.length for row in result_rows) > 200_000
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {row.text for row in result_rows} == {long_text}


def test_language_id_without_labels_drops_only_texts_without_letters(spark, caplog):
    docs_df = table(spark, list(enumerate(EDGE_CASE_TEXTS)))
    result_df = corpus_pipeline.identify_languages(spark, docs_df, "unused")
    assert sorted(row.doc_id for row in result_df.collect()) == [5, 6, 7]
    assert "no language is rejected" in caplog.text


@pytest.mark.parametrize("texts", [[], ["one two three", "four five"]])
def test_run_writes_output_to_shared_dir(spark, tmp_path, texts):
    rows = [(doc_id, text, "xx", "s") for doc_id, text in enumerate(texts)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sum(row.length for row in sequences_df.collect()) == sum(
        len(t.split()) + 1 for t in texts
    )
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in sequences_df.inputFiles())
