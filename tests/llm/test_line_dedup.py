"""Tests for line deduplication, checked against brute-force pairwise comparison."""

import random
import re
from array import array
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from kpiloom.llm import jobs, line_dedup
from kpiloom.llm.line_dedup import drop_similar_lines, find_similar_lines
from kpiloom.llm.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    is_similar,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, create_df


def brute_force_line_dedup(rows, threshold):
    seen_word_sets = []
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, line in enumerate(lines):
            words = set(split_words(line))
            if any(is_similar(words, other, threshold) for other in seen_word_sets):
                removed.append(line_number)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, text and deduped_text, len(lines), removed


def find_duplicates_by_overlap(rows):
    """Yield each document's duplicate line numbers at Jaccard similarity >= 0.8, using an inverted index."""
    sizes = array("i")
    postings = defaultdict(lambda: array("i"))
    for doc_id, text in sorted(rows):
        removed = []
        for line_number, words in enumerate(
            set(split_words(line)) for line in (text or "").split("\n")
        ):
            candidate_ids = np.frombuffer(
                b"".join(postings[word] for word in words), np.int32
            )
            overlaps = np.bincount(candidate_ids, minlength=len(sizes))
            if words and (9 * overlaps >= 4 * (len(words) + np.array(sizes))).any():
                removed.append(line_number)
            for word in words:
                postings[word].append(len(sizes))
            sizes.append(len(words))
        yield doc_id, removed


def generate_templated_lines(num_lines: int) -> list[tuple]:
    rng = random.Random(4)
    fields = {"desk": 12, "day": 28, "hour": 24, "minute": 60, "topic": 40}
    prefix = " ".join(f"fixed{i}" for i in range(16))
    suffixes = (
        " ".join(f"{f}{rng.randrange(n)}" for f, n in fields.items())
        for _ in range(num_lines)
    )
    return [(doc_id, f"{prefix} {suffix}") for doc_id, suffix in enumerate(suffixes)]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_removed_lines_match_brute_force(spark, as_if_large, threshold):
    rng = random.Random(2)
    base_lines = [
        generate_text(rng, size)
        for size in (1, 2, 4, 5, 9, 10, 20, 63, 70, 140, 300) * 2
    ]
    lines = [
        apply_random_edits(rng, b, rng.randint(0, len(b) // 15 + 1))
        for b in base_lines
        for _ in range(12)
    ]
    lines += [
        apply_random_edits(rng, base_lines[6], rng.randint(1, 6)) for _ in range(400)
    ]
    lines += [
        generate_text(rng, rng.randint(1, 6), "ab").replace(" ", "\t ")
        for _ in range(400)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    rows = list(zip(rng.sample(range(-99, 999), 200), texts + EDGE_CASE_TEXTS * 2))
    assert_rows(
        find_similar_lines(documents(spark, rows), threshold),
        brute_force_line_dedup(rows, threshold),
    )


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    long_line = " ".join(map(str, range(30_000)))
    rows = [
        (None, "a b c d\nnew", "x"),
        (1, "a b c d\n\nd c b a e\r\na b c d e f\nA b c\n", "x"),
        *[(2, f"{long_line}\na b c", None)] * 2,
        (3, f"x {long_line}\n ", "x"),
        (4, None, "x"),
        (5, "", "x"),
    ]
    expected = [
        (None, "new", "x"),
        (1, "a b c d\n\nA b c\n", "x"),
        *rows[2:4],
        *rows[5:],
    ]
    result_df = drop_similar_lines(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        result_df, with_conflicting_columns(documents(spark, expected)).collect()
    )


def test_large_duplicate_cluster_avoids_pair_explosion_and_python_udfs(
    spark, monkeypatch
):
    original_save = Workspace.save
    plans = {}
    row_counts = {}

    def spy_save(workspace, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        saved_df = original_save(workspace, df, name)
        row_counts[name] = saved_df.count()
        return saved_df

    monkeypatch.setattr(Workspace, "save", spy_save)
    prefix = generate_text(random.Random(3), 40)
    result_df = find_similar_lines(
        documents(spark, [(n, f"{prefix} {n}") for n in range(3000)])
    )
    assert_rows(result_df.where("text != ''").select("doc_id"), [(0,)])
    assert max(row_counts.values()) < 3 * 3000
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", "".join(plans.values())
    )
    assert (
        "classes" not in plans["profiles"]
    ), "the table of counts must not be copied into rows"


def test_line_tables_are_not_broadcast_even_when_small(spark, monkeypatch):
    original_save, plans = Workspace.save, []

    def spy_save(workspace, df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(workspace, df, name)

    monkeypatch.setattr(Workspace, "save", spy_save)
    rows = [(1, "a b c d\ne"), (2, "a b c d e\nf")]
    assert_rows(
        find_similar_lines(documents(spark, rows)), brute_force_line_dedup(rows, 0.8)
    )
    assert "BroadcastExchange" not in "".join(plans)


def test_prefix_filter_uses_one_shuffle_and_writes_without_dictionary_encoding(
    spark, monkeypatch, configure
):
    original_save = Workspace.save
    plans = []
    encodings = set()

    def spy_save(workspace, df, name):
        if name.startswith("screened"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        saved_df = original_save(workspace, df, name)
        for path in saved_df.inputFiles():
            for row_group in pq.read_metadata(path).to_dict()["row_groups"]:
                encodings.update(
                    *(column["encodings"] for column in row_group["columns"])
                )
        return saved_df

    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(Workspace, "save", spy_save)
    rows = [(1, "a b c d\ne"), (2, "a b c d e\nf")]
    assert_rows(
        find_similar_lines(documents(spark, rows)), brute_force_line_dedup(rows, 0.8)
    )
    assert "".join(plans).count("posexplode(prefix") == 1
    assert "PLAIN" in encodings
    assert not [encoding for encoding in encodings if "DICTIONARY" in encoding]


@pytest.mark.parametrize("percent", [80, 10, 100])
def test_finds_shortest_match_across_size_bands(spark, percent):
    rows = []
    for size in [
        *range(1, 42),
        63,
        64,
        65,
        78,
        79,
        80,
        127,
        128,
        129,
        158,
        159,
        160,
        256,
        640,
    ]:
        for extra_dropped, step in [(0, 1), (0, -1), (1, 1), (1, -1)]:
            words = [f"{len(rows)}-{i}" for i in range(size)]
            subset = words[size * (100 - percent) // 100 + extra_dropped :]
            rows.append(
                (len(rows), "\n".join([" ".join(words), "\t".join(subset)][::step]))
            )
    expected = [
        result
        for row in rows
        for result in brute_force_line_dedup([row], percent / 100)
    ]
    assert 2 * sum(len(removed) for *_, removed in expected) == len(rows)
    assert_rows(find_similar_lines(documents(spark, rows), percent / 100), expected)


def test_line_numbers_are_correct_in_long_documents(spark):
    lines = [f"a{i} b{i}" for i in range(330)]
    for i in (1, 62, 64, 127, *range(192, 256), 329):
        lines[i] = "b0" + " \t\x0b\f\r"[i % 5] * i + "a0"
    rows = [(1, "\n".join(lines)), (2, "\n" * 63 + "alone")]
    assert_rows(
        find_similar_lines(documents(spark, rows)), brute_force_line_dedup(rows, 0.8)
    )


def test_word_counts_are_encoded_as_one_byte_rarity_classes(spark):
    lines_df = create_df(spark, "words array<long>", [([-1, 1],)] * 3 + [([-1],)] * 12)
    classes_df = line_dedup._rarity_classes(lines_df, bits=12)
    (masks,) = classes_df.first()
    assert classes_df.dtypes[0][1] == "array<tinyint>"
    assert (len(masks), masks[0], masks[1], masks[-1] ^ -1) == (4096, 4, 0, 8)


def test_pair_count_grows_subquadratically_on_templated_lines(spark, stored_rows):
    row_counts, pair_counts = stored_rows("pairs"), []
    for num_lines in (4000, 16_000):
        find_similar_lines(documents(spark, generate_templated_lines(num_lines)))
        pair_counts.append(sum(row_counts.pop("pairs")))
    assert pair_counts[1] <= 6 * pair_counts[0]


def test_skewed_posting_lists_are_joined_in_tiles_without_losing_matches(
    spark, monkeypatch, stored_rows
):
    monkeypatch.setattr(line_dedup, "TILE", 20)
    monkeypatch.setattr(line_dedup, "LONG_LIST", 60)
    rows = generate_templated_lines(1500)
    row_counts = stored_rows("tiles")
    assert_rows(
        find_similar_lines(documents(spark, rows))["doc_id", "removed"],
        find_duplicates_by_overlap(rows),
    )
    assert row_counts["tiles"][0] > 0


def test_report_matches_reference_on_sample_documents(spark, sample_dir):
    result_df = jobs.deduplicated_lines(spark, sample_dir).select("doc_id", "removed")
    assert_rows(
        result_df, find_duplicates_by_overlap(stored(sample_dir, "doc_id", "text"))
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_similar_lines(documents(spark, [])).isEmpty()
