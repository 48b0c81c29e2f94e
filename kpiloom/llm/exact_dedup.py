"""Skew-aware exact deduplication that avoids shuffling the copies of very frequent texts.

Misra-Gries summaries find candidate heavy-hitter digests. The candidates are counted exactly and
the survivor of each heavy hitter is broadcast, so its duplicates are flagged map-side. Only rows
with the remaining, infrequent digests are shuffled.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.documents import WHITESPACE, row_as_struct, text_or_empty
from kpiloom.llm.workspace import Workspace


def find_exact_duplicates(docs: DataFrame, heavy_share: float = 0.0005) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` per row.

    Texts are compared with whitespace removed, so null, empty and blank texts form one group. The
    row with the most characters is kept, with ties broken by smallest id (nulls last). Exactly one
    row per group is kept, even among identical rows. Other columns are ignored.

    A duplicated text is a heavy hitter if it accounts for at least ``heavy_share`` of all rows, so
    at most ``1 / heavy_share`` survivors are broadcast. This setting affects only how the work is
    distributed, not the result.
    """
    return _flag_duplicates(docs, heavy_share).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, heavy_share: float = 0.0005) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their original columns."""
    return (
        _flag_duplicates(docs, heavy_share, row_as_struct(docs).alias("row"))
        .filter("kept")
        .select("row.*")
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Compute a Misra-Gries frequency summary of at most ``counters`` digests.

    Each digest is undercounted by at most ``rows / (counters + 1)``.
    """
    summary = []
    for batch in batches:
        batch_counts = pa.table(
            {"digest": batch["digest"], "n": np.ones(len(batch), np.int64)}
        )
        grouped = pa.concat_tables([*summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("n", "sum")])
        counts = totals["n_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = [
            pa.table({"digest": totals["digest"], "n": counts}).filter(
                pc.field("n") > 0
            )
        ]
    for table in summary:
        yield from table.to_batches()


def _flag_duplicates(
    docs: DataFrame, heavy_share: float, *passthrough_cols: Column
) -> DataFrame:
    if not 0 < heavy_share <= 1:
        raise ValueError("heavy_share must be above 0 and at most 1")
    # The row with the smallest sort key is kept. The last field breaks ties between identical rows;
    # it is nondeterministic, so the rows are materialized to keep it stable.
    sort_key = F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("number"),
    )
    workspace = Workspace(docs.sparkSession, "exact-dedup")
    digests_df = workspace.save(
        docs.select(
            _normalized_text_digest(), sort_key.alias("claim"), *passthrough_cols
        ),
        "digests",
    )
    survivors_df = workspace.save(
        _find_heavy_hitter_survivors(digests_df, heavy_share), "winners"
    )
    joined_df = digests_df.join(F.broadcast(survivors_df), "digest", "left")
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter("winner IS NULL").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    result_cols = {
        "doc_id": F.col("claim.doc_id"),
        "keep_id": F.col("winner.doc_id"),
        "kept": F.col("claim.number") == F.col("winner.number"),
    }
    return (
        joined_df.filter("winner IS NOT NULL")
        .unionByName(infrequent_df)
        .withColumns(result_cols)
    )


def _find_heavy_hitter_survivors(
    digests_df: DataFrame, heavy_share: float
) -> DataFrame:
    """Return the survivor and exact group size of each heavy-hitter digest.

    With ``2 / heavy_share`` counters, a heavy hitter's estimated count in the merged summaries
    exceeds half the heavy-hitter threshold, which guarantees it ranks in the top ``counters``.
    """
    counters = math.ceil(2 / heavy_share)
    candidates_df = (
        digests_df.select("digest")
        .mapInArrow(
            lambda batches: misra_gries(batches, counters), "digest binary, n long"
        )
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "digest")
        .limit(counters)
    )
    return (
        digests_df.join(F.broadcast(candidates_df), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") >= max(2, heavy_share * digests_df.count()))
    )


def _normalized_text_digest() -> Column:
    """Return the SHA-256 digest of the text with whitespace removed.

    Replacing one character at a time is several times faster than using a regex.
    """
    normalized = text_or_empty()
    for character in WHITESPACE.decode():
        normalized = F.replace(normalized, F.lit(character))
    return F.unhex(F.sha2(normalized, 256)).alias("digest")
