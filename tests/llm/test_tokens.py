"""Test token counts and packed sequences against encoding each text in a single call."""

import json
import random
import subprocess
import sys
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiloom.llm import jobs, tokenizing
from kpiloom.llm.packing import pack_sequences, write_buckets
from kpiloom.llm.splicing import TokenSplicer
from kpiloom.llm.token_counts import count_tokens, count_tokens_spliced
from kpiloom.llm.tokenizing import (
    BatchEncoder,
    tokenizes_per_word,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    documents,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, grouped

COUNTING, PACKING = VOCABULARIES = [jobs.COUNTING_VOCABULARY, jobs.PACKING_VOCABULARY]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60
).map("".join)
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "It's long. " * 30_000]),
    *[(None, "twice")] * 2,
]


@cache
def encoder(name: str, wordwise: bool = True) -> BatchEncoder:
    return BatchEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"), wordwise)


def encode_token_ids(name: str, text: str | None) -> list[int]:
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("wordwise", [True, False])
@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY))
def test_batch_encoding_matches_full_text_encoding(name, wordwise, texts):
    ids, offsets = encoder(name, wordwise).encode(pa.array(texts, pa.utf8()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]]
    assert actual == [encode_token_ids(name, text) for text in texts]


def test_encoding_is_correct_after_word_cache_reset(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 10)
    for text in ("one two three", "three two four"):
        assert encoder(COUNTING).encode(pa.array([text]))[
            0
        ].tolist() == encode_token_ids(COUNTING, text)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_per_word_encoding_is_limited_to_known_safe_tokenizers(name):
    definition = json.loads(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    multiword_token = {**definition["added_tokens"][0], "content": "<two words>"}
    assert tokenizes_per_word(definition)
    assert not tokenizes_per_word(definition | {"pre_tokenizer": None})
    assert not tokenizes_per_word(definition | {"normalizer": {"type": "NFKC"}})
    assert not tokenizes_per_word(definition | {"added_tokens": [multiword_token]})


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 9), st.integers(1, 50))
def test_spliced_chunks_match_full_text_encoding(name, text, repeats, overlap):
    count, _, _ = count_tokens_spliced(
        encoder(name).tokenizer, text * repeats, 50, overlap
    )
    assert count == len(encode_token_ids(name, text * repeats))
    token_chunks = TokenSplicer(encoder(name).tokenizer, text * repeats, 50, overlap)
    assert [id_ for ids in token_chunks for id_ in ids] == encode_token_ids(
        name, text * repeats
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splicing_within_long_pre_tokens_preserves_ids(name):
    tokenizer = encoder(name).tokenizer
    rng = random.Random(1)
    alphabets = [
        "a",
        "etaoinshr",
        "0123",
        "=-",
        " \n",
        "漢字の",
        "'sl",
        "🙂=",
        "e\u0301\u0323\u0f73",
    ]
    for _ in range(300):
        runs = (
            rng.choices(rng.choice(alphabets), k=rng.choice([3, 300])) for _ in range(5)
        )
        text = "".join(map("".join, runs))
        token_chunks = TokenSplicer(tokenizer, text, 50, rng.randint(1, 50))
        assert [id_ for ids in token_chunks for id_ in ids] == encode_token_ids(
            name, text
        )
    for word in ("a" * 200_001, "".join(rng.choices(alphabets[1], k=200_000))):
        splicer = TokenSplicer(tokenizer, word)
        assert [id_ for ids in splicer for id_ in ids] == encode_token_ids(name, word)
        assert splicer.splices > 10 and splicer.widenings < 3


def generate_unspaced_text(length: int) -> str:
    """Generate synthetic CJK text that contains no spaces."""
    alphabet = [*map(chr, range(0x4E00, 0x5600)), *"。" * 100]
    return "".join(random.Random(0).choices(alphabet, k=length))


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_unspaced_line_matches_full_text_encoding(name):
    text = f"An opening {generate_unspaced_text(60_000)} and an end."
    assert encoder(name).encode(pa.array([text]))[0].tolist() == encode_token_ids(
        name, text
    )


def test_encoding_10_mb_line_stays_within_memory_limit():
    script = """if True:
        import re, sys, pyarrow
        from kpiloom.llm.tokenizing import BatchEncoder
        def kilobytes(name):
            return int(re.search(name + r":\\s*(\\d+)", open("/proc/self/status").read())[1])
        encoder, before = BatchEncoder(open(sys.argv[1]).read(), True), kilobytes("VmRSS")
        ids, _ = encoder.encode(pyarrow.array([sys.stdin.buffer.read()]))
        print(len(ids), kilobytes("VmHWM") - before)
    """
    command = [sys.executable, "-c", script, resolve_tokenizer_path(PACKING)]
    line = generate_unspaced_text(3_400_000)
    stdout = subprocess.check_output(
        command, input=line.encode(), cwd=Path(__file__).parents[2]
    )
    token_count, rss_increase_kb = map(int, stdout.split())
    assert token_count > len(line) and rss_increase_kb < 250_000


@pytest.mark.parametrize("unbroken", ["abc" * 700, " " * 2001, "7" * 2001])
def test_overlap_within_long_pre_token_is_widened(unbroken):
    text = "some words " * 50 + unbroken + " more words" * 300
    count, splices, widenings = count_tokens_spliced(
        encoder(COUNTING).tokenizer, text, 500, 64
    )
    assert count == len(encode_token_ids(COUNTING, text))
    assert splices > 0 and widenings > 0


def test_token_counts_for_sample_and_edge_case_documents(spark, sample_dir):
    def expected_counts(rows):
        return [
            (n, len((text or "").encode()), len(encode_token_ids(COUNTING, text)))
            for n, text in rows
        ]

    report_df = jobs.document_token_counts(spark, sample_dir).drop(
        "n_splices", "n_widenings"
    )
    expected = expected_counts(stored(sample_dir, "doc_id", "text"))
    assert_rows(report_df, [(*row, row[2] > 1024) for row in expected])
    for rows in (EDGE_CASE_ROWS, []):
        counts_df = count_tokens(
            with_conflicting_columns(documents(spark, rows)),
            resolve_tokenizer_path(COUNTING),
        )
        assert_rows(
            counts_df.select("doc_id", "n_bytes", "n_tokens"), expected_counts(rows)
        )


def test_documents_are_split_into_power_of_two_pieces(spark, sample_dir):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    pieces_by_doc = grouped(sorted(pieces), "doc_id")
    for doc_id, text in stored(sample_dir, "doc_id", "text"):
        ids = np.array([*encode_token_ids(PACKING, text), 1], "<u4")
        position = 0
        for piece in pieces_by_doc[doc_id,]:
            assert piece.length == min(
                2048, 2 ** ((len(ids) - position).bit_length() - 1)
            )
            assert (piece.start, piece.doc_tokens, piece.offset) == (
                position,
                len(ids),
                0,
            )
            assert piece.ids_crc32 == zlib.crc32(
                ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(ids)


def test_bucket_round_trip_preserves_all_tokens_of_edge_case_documents(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    tokenizer_path = resolve_tokenizer_path(PACKING)
    write_buckets(
        pack_sequences(docs_df, tokenizer_path, 9, max_length=64), f"{tmp_path}/buckets"
    )
    sequences = (
        spark.read.parquet(f"{tmp_path}/buckets").orderBy("sequence_id").collect()
    )
    assert all(
        len(row.ids) == 4 * row.length == 4 * 2**row.bucket <= 256 for row in sequences
    )
    actual = [
        (row.doc_id, id_) for row in sequences for id_ in np.frombuffer(row.ids, "<u4")
    ]
    assert actual == [
        (n, id_)
        for n, text in EDGE_CASE_ROWS
        for id_ in [*encode_token_ids(PACKING, text), 9]
    ]
    assert pack_sequences(docs_df.limit(0), tokenizer_path, 9).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(docs_df, tokenizer_path, 9, max_length=100)
