"""Tests for language identification: code lengths, held-out accuracy and edge cases."""

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from kpiloom.llm import jobs, language
from kpiloom.llm.language import (
    filter_by_language_confidence,
    predict_language,
    train_language_model,
)
from tests.llm.corpus import documents, generate_text, stored, with_conflicting_columns
from tests.support import assert_rows

RNG = random.Random(1)
ALPHABETS = {"aa": "abcdé", "zz": "dexyz"}
TRAINING_ROWS = [
    (n, generate_text(RNG, 60, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 4)
]


def build_reference_coder(
    training_texts: list[str], order: int
) -> Callable[[str], float]:
    """Return a function that computes a text's code length in bits, using byte-level PPM with exclusion."""

    def get_context_byte_pairs(text: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + text.encode()
        return [(padded[i : i + order], byte) for i, byte in enumerate(padded[order:])]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for text in training_texts for pair in get_context_byte_pairs(text)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    @cache
    def compute_byte_bits(context: bytes, byte: int) -> float:
        bits, excluded = 0.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                return bits
            excluded |= set(counts)
        return bits + math.log2(256 - len(excluded))

    return lambda text: sum(
        compute_byte_bits(*pair) for pair in get_context_byte_pairs(text)
    )


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    return build_reference_coder(training_texts, order)(text)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [*TRAINING_ROWS, (8, None, "aa"), (9, "qq", None)])
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(spark, monkeypatch, order):
    trained_model = train_language_model(documents(spark, TRAINING_ROWS), order)
    texts = ["", "q", TRAINING_ROWS[0][1], generate_text(RNG, 80, "abxyzé漢"), "\x00"]
    expected = [
        [
            compute_reference_bits(
                [t for _, t, label in TRAINING_ROWS if label == lang], text, order
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 50)
    np.testing.assert_allclose(
        trained_model.code_lengths(pa.array(texts)), expected, rtol=1e-7
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(stored(sample_dir, "doc_id", "lang"))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_report_matches_reference_coder_trained_without_held_out_documents(
    spark, sample_dir
):
    rows = stored(sample_dir, "doc_id", "text", "lang")
    training_texts = defaultdict(list)
    for doc_id, text, lang in rows:
        if zlib.crc32(b"%d" % doc_id) % 4 != 2:
            training_texts[lang].append(text)
    coders = {
        lang: build_reference_coder(texts, 3) for lang, texts in training_texts.items()
    }
    predictions = {
        row.doc_id: row for row in jobs.document_languages(spark, sample_dir).collect()
    }
    for doc_id, text, _ in rows:
        bits, lang = min((coder(text), lang) for lang, coder in coders.items())
        assert predictions[doc_id].lang_pred == lang
        assert predictions[doc_id].bits_per_byte == pytest.approx(
            bits / len(text.encode())
        )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = (
        generate_text(RNG, 5_000, ALPHABETS["aa"])
        + generate_text(RNG, 1000, ALPHABETS["zz"]) * 500
    )
    rows = [(None, None), (1, ""), (1, ""), (2, "12 + 34 🙂"), (3, long_text)]
    result_df = documents(spark, rows).withColumn("found", predict_language(model))
    expected = [(doc_id, "und", 0.0) for doc_id, _ in rows[:-1]] + [(3, "zz", 1.0)]
    assert_rows(result_df.select("doc_id", "found.lang", "found.score"), expected)


def test_ties_are_broken_alphabetically_and_filtered_out(spark):
    docs_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    tied_model = train_language_model(docs_df)
    result_df = docs_df.select(predict_language(tied_model).alias("found"))
    assert_rows(result_df.select("found.lang", "found.score"), [("a", 0.5)] * 2)
    assert filter_by_language_confidence(docs_df, tied_model).isEmpty()


def test_filter_keeps_only_known_language_rows_unchanged(spark, model):
    valid_rows = [TRAINING_ROWS[0], TRAINING_ROWS[0], (None, TRAINING_ROWS[1][1])]
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, (5, "漢字" * 30), (6, None), (7, "?!")])
    )
    assert_rows(
        filter_by_language_confidence(docs_df, model),
        with_conflicting_columns(documents(spark, valid_rows)).collect(),
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_df = documents(spark, [])
    docs_df = documents(spark, TRAINING_ROWS[:1])
    result_df = docs_df.select(
        predict_language(train_language_model(empty_df)).alias("found")
    )
    assert_rows(result_df.select("found.*"), [("und", 0.0, None)])
    assert filter_by_language_confidence(empty_df, model).isEmpty()


def test_code_lengths_match_reference_coder_with_many_ngrams(spark):
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    training_text = generate_text(random.Random(2), 20_000, letters)
    text = generate_text(RNG, 300, letters + "漢")
    large_model = train_language_model(documents(spark, [(1, training_text, "xx")]))
    assert len(large_model.trees["xx"][-1].grams) > 60_000
    expected = [[compute_reference_bits([training_text], text, 3)]]
    np.testing.assert_allclose(
        large_model.code_lengths(pa.array([text])), expected, rtol=1e-7
    )


def test_model_supports_many_languages(spark):
    docs_df = documents(spark, [(n, chr(0x4E00 + n) * 30, f"l{n}") for n in range(201)])
    result_df = docs_df.select(
        "doc_id", predict_language(train_language_model(docs_df))["lang"]
    )
    assert_rows(result_df, [(n, f"l{n}") for n in range(201)])
