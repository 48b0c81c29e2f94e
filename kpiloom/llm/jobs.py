"""Jobs that apply each operator to a full stored table and report one row per decision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.conversations import ConversationRepair
from kpiloom.llm.exact_dedup import find_exact_duplicates
from kpiloom.llm.infilling import fill_in_middle, restore_original_text
from kpiloom.llm.jaccard_join import find_near_duplicate_groups
from kpiloom.llm.language import predict_language, train_language_model
from kpiloom.llm.line_dedup import find_similar_lines
from kpiloom.llm.mixing import build_cyclic_weights, mix_sources
from kpiloom.llm.neighbours import build_index, find_nearest_neighbours
from kpiloom.llm.packing import pack_sequences
from kpiloom.llm.sharding import SlotMapStore, measure_records, build_shard_manifest
from kpiloom.llm.suffix_dedup import remove_repeated_substrings
from kpiloom.llm.token_counts import count_tokens
from kpiloom.llm.tokenizing import resolve_tokenizer_path
from kpiloom.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, looks_like_junk
from kpiloom.sources.tables import table_path
from kpiloom.storage.folders import create_unique_job_dir

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_VOCABULARY = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the corpus from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out))
    return (
        docs.select(
            "doc_id",
            is_held_out.alias("held_out"),
            predict_language(model).alias("found"),
        )
        .select("doc_id", "held_out", "found.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    dedup_results = find_exact_duplicates(read_corpus(spark, data_dir))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its template's junk rate."""
    return filter_urls(
        read_corpus(spark, data_dir, "pages"), URL_RULES, looks_like_junk("html")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that share at least 80% of their words with an earlier line."""
    return find_similar_lines(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str, **options: int) -> DataFrame:
    """Report the words sampled from each document and their placement in a corpus-sized mix."""
    docs = read_corpus(spark, data_dir)
    weights = build_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, whole_documents=False, carried=["doc_id"], **options
    ).ledger()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated 200-byte substrings and a digest of the rest."""
    return remove_repeated_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report where each document's tokens are packed in the training sequences, with checksums."""
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    return pack_sequences(
        read_corpus(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is a multiple of ``query_stride``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_stride == 0)
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_path)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_splices", "n_widenings"
    )


def shard_placements(
    spark: SparkSession, data_dir: str, shards: int = 40, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it, balancing shards by byte size.

    Given the ``map_dir`` of an earlier run, that layout is updated instead of rebuilt. Placement
    with an additional shard is not determined until such a rebalance, so ``grown_shard`` is null.
    """
    records = measure_records(read_corpus(spark, data_dir))
    layout = SlotMapStore(
        spark, map_dir or create_unique_job_dir(spark, "slot_maps")
    ).rebalance(records, shards)
    return build_shard_manifest(records, layout).selectExpr(
        "doc_id",
        "size",
        "checksum AS text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{layout.version} AS map_version",
    )


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Report each conversation's violations, minimum-cost repair and post-repair digest."""
    reports = ConversationRepair(turns).reports()
    return reports.withColumn("repaired_sha256", F.lower(F.hex("sha256"))).drop(
        "sha256"
    )


def infilling_examples(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Report line-level fill-in-the-middle splits, with digests of the output and restored text."""
    return fill_in_middle(read_corpus(spark, data_dir), seed=seed).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text(), 256).alias("restored_sha256"),
    )
