"""Build training sequences from raw documents: filter by language, clean, deduplicate, mix, pack.

Every stage is checkpointed to Parquet before the next one reads it, so losing an executor recomputes
at most part of one stage. All stages except the last preserve their input columns. See the operators
in ``kpiloom.llm`` for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.jaccard_join import drop_near_duplicates
from kpiloom.llm.jobs import (
    END_OF_DOCUMENT_ID,
    PACKING_VOCABULARY,
    SOURCE_WEIGHTS,
    read_corpus,
)
from kpiloom.llm.language import filter_by_language_confidence, train_language_model
from kpiloom.llm.line_dedup import drop_similar_lines
from kpiloom.llm.mixing import build_cyclic_weights, mix_sources
from kpiloom.llm.packing import pack_sequences
from kpiloom.llm.tokenizing import resolve_tokenizer_path
from kpiloom.llm.workspace import Workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified by a language model trained on the labelled ones.

    If there are no labels, only texts that contain no letters are dropped.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents made up mostly of such lines.

    Otherwise a near-duplicate document would be reduced to its edited lines, which no later stage
    could match to the original. ``n_chars`` is recomputed if present, but never added.
    """
    deduped_df = drop_similar_lines(docs, min_share=0.5)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 0.8 Jaccard similarity of 5-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most three times, to match the target source weights."""
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)).rows()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents and pack them into sequences that need no padding."""
    return pack_sequences(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir)
    previous_checkpoints = []
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name)
        workspace.discard(*previous_checkpoints)
        previous_checkpoints = [name]
    return docs
