"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as the set of its 64-bit word hashes, sorted by ascending frequency. Two
similar lines must share one of their first few tokens, so only these prefixes are joined. Length,
position and bitmap filters prune the candidate pairs, and the rest are verified on their full word
sets. This is PPJoin, from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (WWW 2008), implemented with built-in Spark expressions only.

Exact duplicates are removed first. The join then acts as a screening pass: a line is a *candidate*
if it appears in any candidate pair, or has a hot token whose posting list is too long to join. Word
sets are recomputed from the documents for candidates only, which is cheaper than storing them for
every line.

One earlier match is enough to remove a line, so candidates are verified in rounds and stop probing
at their first match. They are joined with a small sample of the candidates, then larger samples,
then the full set. Each line's top-ranked pair is verified first, then the next few, until it
matches or runs out of pairs.

Tables of line numbers always use shuffle joins. Without hints, Spark would estimate their size from
their files and broadcast them, even though they take many times more space in driver memory.
"""

from fractions import Fraction
from functools import reduce
from itertools import count
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.documents import (
    DOCUMENT_KEY_TYPE,
    WHITESPACE,
    document_key,
    parse_similarity_threshold,
    row_as_struct,
)
from kpiloom.llm.slots import (
    VALUE_BITS,
    low_bits,
    bloom_might_contain,
    build_slot_array,
    slot_bits,
    hash_to_slot,
)
from kpiloom.llm.workspace import HASH_WRITE_OPTIONS, Workspace
from kpiloom.operators.joins import JoinPlan, SaltingSpec, lookup_join

ORIGIN_TYPE = f"struct<key: {DOCUMENT_KEY_TYPE}, number: int>"
# A token is a word hash with its top byte replaced by the word's rarity class, 2 * log2(count).
CLASS_SHIFT = 56
# Each task shuffles one row per word counter it updates, so coalesce partitions before counting.
PARTITIONS_PER_COUNT = 4
# Approximate posting list length at which a token is hot, and the 1-in-N sample that estimates it.
LONG_LIST, LIST_SAMPLE = 256, 16
# Hot posting lists are joined in tiles of about this many lines per side.
TILE = 4096
# Per-round growth factors: first for the sample size, then for the pairs verified per line.
SAMPLE_GROWTH, QUOTA_GROWTH = 64, 8
# Pair budget per candidate line. When few lines remain pending, each can verify more per round.
PAIRS_PER_SUSPECT = 2
# Lines with at least this many words get a second bitmap that covers half of their words.
LONG_LINE = 80
# The prefix length and the required prefix overlap both grow by one token per this many words.
WORDS_PER_EXTRA = 64
FILTERED_ON = ("line", "size", "place", "bitmap", "half_bitmap")


def find_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``n_lines`` and ``removed`` line numbers for each row.

    A line is removed if its distinct words have a Jaccard similarity of at least ``threshold`` with
    those of any earlier line, whether or not that line is kept. Lines are split on line feeds and
    numbered from 0, and words are compared exactly. Lines are ordered by ``doc_id`` (nulls last),
    then by line number.

    Blank lines are kept, and a null text stays null and has no lines. Duplicate rows count as one
    document and get the same result; rows that share only an id are ordered by a hash of their
    text. Other columns are ignored. The input is scanned three times, so persist it if the text is
    expensive to compute.
    """
    return _deduplicate_lines(docs, threshold).select(
        "row.doc_id", "text", "n_lines", "removed"
    )


def drop_similar_lines(
    docs: DataFrame, threshold: float = 0.8, min_share: float = 0
) -> DataFrame:
    """Return all input columns, with ``text`` cleaned as in ``find_similar_lines``.

    A row is dropped if it loses all its words, or if less than ``min_share`` of its bytes remain.
    """
    had_no_words = F.coalesce(_is_blank(F.col("row.text")), F.lit(True))
    cleaned = _deduplicate_lines(docs, threshold).filter(
        F.isnotnull("kept") | had_no_words
    )
    min_bytes = min_share * F.zeroifnull(F.octet_length("row.text"))
    # A plain filter would be pushed below the projection and compute the cleaned text twice.
    valid_text = F.filter(
        F.array("text"), lambda text: F.zeroifnull(F.octet_length(text)) >= min_bytes
    )
    return (
        cleaned.select("row", F.explode(valid_text).alias("text"))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _deduplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    workspace = Workspace(docs.sparkSession, "line-dedup", HASH_WRITE_OPTIONS)
    ratio = parse_similarity_threshold(threshold)
    profiles = workspace.save(_build_line_profiles(docs, ratio), "profiles")
    retained = _retained_line_numbers(
        profiles, _find_duplicate_lines(workspace, docs, profiles, ratio)
    )
    parts = F.col("parts")
    line_numbers = F.transform(parts, lambda _, number: number)
    blank_numbers = F.filter(line_numbers, lambda number: _is_blank(parts[number]))
    output_numbers = F.sort_array(
        F.concat(F.coalesce("kept", F.array()), blank_numbers)
    )
    return (
        docs.select(document_key().alias("key"), row_as_struct(docs).alias("row"))
        .join(workspace.finish(retained).hint("shuffle_hash"), "key", "left")
        .withColumn("parts", F.split("row.text", "\n"))
        .withColumn("staying", output_numbers)
        .select(
            "row",
            "kept",
            F.array_join(
                F.transform("staying", lambda number: parts[number]), "\n"
            ).alias("text"),
            F.zeroifnull(F.array_size(parts)).alias("n_lines"),
            F.coalesce(F.array_except(line_numbers, "staying"), F.array()).alias(
                "removed"
            ),
        )
    )


def _retained_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the non-duplicate line numbers as ``kept``, for each document that has any.

    ``collect_list`` sorts every row, so the lines are first packed into one bitmap per 64 lines.
    Grouping uses the individual key fields, which Spark sorts much faster than a struct.
    """
    key_cols = ["id", "version", "unnamed"]
    origin_cols = ["origin.key.*", "origin.number"]
    line_bit = "shiftleft(1L, number % 64)"
    number_range = F.expr("sequence(start, start + length(bin(bitmap)) - 1)")
    line_numbers = F.filter(
        number_range, lambda number: F.getbit("bitmap", number % 64) == 1
    )
    return (
        lines.selectExpr(*origin_cols, "false AS goes")
        .union(duplicates.selectExpr(*origin_cols, "true"))
        .repartition(*key_cols)
        .groupBy(*key_cols, F.expr("number - number % 64").alias("start"))
        .agg(
            F.expr(f"bit_or({line_bit}) & ~bit_or(if(goes, {line_bit}, 0))").alias(
                "bitmap"
            )
        )
        .filter("bitmap != 0")
        .groupBy(*key_cols)
        .agg(F.flatten(F.collect_list(line_numbers)).alias("kept"))
        .select(
            F.struct("unnamed", "id", "version").cast(DOCUMENT_KEY_TYPE).alias("key"),
            "kept",
        )
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return the ``origin`` and ``raw`` text of every non-blank line."""
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("number", "raw"))
        .filter(~_is_blank(F.col("raw")))
        .select(F.struct("key", "number").cast(ORIGIN_TYPE).alias("origin"), "raw")
    )


def _words(raw: Column) -> Column:
    """Return the hashes of a line's distinct words."""

    def hash_words(separator: str) -> Column:
        return F.transform(F.split(raw, separator), lambda word: F.xxhash64(word))

    # Splitting on a single space is several times faster than on a regex, and binary is faster to
    # search than a string. The check stays outside the transforms, which do not support codegen.
    whitespace_checks = (
        raw.cast("binary").contains(F.lit(bytes([byte]))) for byte in b"\t\x0b\f\r"
    )
    hashes = F.when(reduce(or_, whitespace_checks), hash_words(r"\s")).otherwise(
        hash_words(" ")
    )
    return F.array_except(hashes, F.array(F.xxhash64(F.lit("")))).alias("words")


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return the ``words`` and earliest ``origin`` of each distinct line.

    Both come from a single aggregate, so all consumers of this plan reuse one shuffle regardless of
    which columns they select.
    """
    raw = F.col("raw")
    return (
        _lines(docs)
        .select(
            F.xxhash64(raw).alias("high"),
            F.xxhash64(F.lit(1), raw).alias("low"),
            F.struct("origin", _words(raw)).alias("occurrence"),
        )
        .groupBy("high", "low")
        .agg(F.min("occurrence").alias("earliest"))
        .select("earliest.*")
    )


def _build_line_profiles(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the ``size``, rarest-token ``prefix`` and parity bitmaps of each distinct line."""
    lines = _first_occurrences(docs)
    bits = slot_bits(docs.count())

    def to_token(word: Column) -> Column:
        mask = F.col("classes")[hash_to_slot(word, bits)].cast("long")
        return F.coalesce(F.shiftleft(mask, CLASS_SHIFT), F.lit(0)).bitwiseXOR(word)

    # Subqueries are not allowed in lambdas. This column is used once, so it is inlined, not copied.
    lines = lines.withColumn("classes", _rarity_classes(lines, bits).scalar())
    size = F.size("words").cast("long")
    tokens = F.sort_array(F.transform("words", to_token))
    return lines.select(
        F.monotonically_increasing_id().alias("line"),
        "origin",
        size.alias("size"),
        F.slice(tokens, 1, _prefix_length(size, threshold).cast("int")).alias("prefix"),
        _parity_bitmap(halvings=0).alias("bitmap"),
        F.when(size >= LONG_LINE, _parity_bitmap(halvings=1)).alias("half_bitmap"),
    )


def _rarity_classes(lines: DataFrame, bits: int) -> DataFrame:
    """Return an XOR mask per counter slot that turns a word hash's top byte into its rarity class."""

    def to_xor_mask(entry: Column) -> Column:
        top_byte = F.shiftright(entry, VALUE_BITS + bits - 8)
        return low_bits(entry.bitwiseXOR(top_byte), 8)

    spark = lines.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        ceil(num_partitions / PARTITIONS_PER_COUNT),
        spark.sparkContext.defaultParallelism,
    )
    words = lines.coalesce(num_tasks).select(F.explode("words").alias("hash"))
    classes = build_slot_array(words, bits, F.expr("bigint(2 * log2(count(*)))"))
    return classes.select(F.transform("entries", to_xor_mask))


def _parity_bitmap(halvings: int) -> Column:
    """Build a 64-bit bitmap where each word in a 1-in-``2**halvings`` hash sample flips one bit."""
    mask_literals = (
        "0L, " * (2**halvings - 1) + f"shiftleft(1L, {bit})" for bit in range(64)
    )
    masks = F.expr(f"array({', '.join(mask_literals)})")
    return F.aggregate(
        "words",
        F.lit(0).cast("long"),
        lambda bitmap, word: bitmap.bitwiseXOR(masks[hash_to_slot(word, 6 + halvings)]),
    )


def _find_duplicate_lines(
    workspace: Workspace, docs: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct lines that are similar to an earlier line, with their origins."""
    hot_tokens = workspace.save(_find_hot_tokens(profiles, threshold), "long-lists")
    max_list_size = hot_tokens.agg(F.max("lines")).first()[0] or 0
    candidates = _find_candidate_lines(
        workspace, profiles, hot_tokens.select("token"), threshold
    )
    words = workspace.save(
        _fetch_words(docs, candidates.select("line", "origin")), "words"
    )

    probes = candidates
    matches = []
    pair_budget = PAIRS_PER_SUSPECT * candidates.count()
    sample_interval, checked_rank, max_rank = 1, 0, 1
    while max_list_size > LONG_LIST * sample_interval:
        sample_interval *= SAMPLE_GROWTH
    for step in count():
        is_eligible = F.col("crowded") | F.lit(sample_interval == 1)
        sampled = candidates.filter(is_eligible & _is_sampled(sample_interval))
        x, y = _build_posting_lists(probes.filter(is_eligible), sampled, threshold)
        if checked_rank:
            y = y.filter(bloom_might_contain("list", x.select("list")))
        if max_list_size > TILE:
            x, y = _tile_hot_lists(workspace, x, y, f"tiles-{step}")
        # Keep one pair beyond max_rank to detect lines that still have pairs to verify.
        ranked = _rank_candidate_pairs(x, y, threshold).filter(
            F.col("rank").between(checked_rank + 1, max_rank + 1)
        )
        pairs = workspace.save(ranked, f"pairs-{step}")
        verified = _verify_pairs(
            pairs.filter(F.col("rank") <= max_rank),
            words,
            threshold,
            max_list_size > TILE,
        )
        matches.append(workspace.save(verified, f"matches-{step}"))
        if sample_interval == 1:
            unchecked = pairs.filter(F.col("rank") > max_rank)
            probes = probes.join(unchecked.hint("shuffle_hash"), "line", "semi")
        unmatched = probes.join(matches[-1].hint("shuffle_hash"), "line", "anti")
        probes = workspace.save(unmatched, f"open-{step}")
        workspace.discard(f"pairs-{step}", f"open-{step - 1}")
        if not (num_pending := probes.count()):
            return reduce(DataFrame.union, matches)
        if sample_interval > 1:
            sample_interval //= SAMPLE_GROWTH
        else:
            checked_rank = max_rank
            max_rank = max(QUOTA_GROWTH * max_rank, pair_budget // num_pending)


def _explode_prefix_tokens(profiles: DataFrame) -> DataFrame:
    return profiles.select("*", F.posexplode("prefix").alias("place", "token"))


def _is_sampled(sample_interval: int) -> Column:
    return F.xxhash64("origin") % sample_interval == 0


def _find_hot_tokens(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Find tokens that would produce too many pairs per line, or whose posting list exceeds a tile."""
    indexed_count, probe_count = (
        LIST_SAMPLE * n for n in (F.count_if(_is_indexed(threshold)), F.count("*"))
    )
    return (
        _explode_prefix_tokens(profiles.filter(_is_sampled(LIST_SAMPLE)))
        .groupBy("token")
        .agg(indexed_count.alias("listed"), probe_count.alias("lines"))
        .filter((F.col("listed") >= LONG_LIST) | (F.col("lines") > TILE))
    )


def _find_candidate_lines(
    workspace: Workspace,
    profiles: DataFrame,
    hot_tokens: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Find lines with a hot token (flagged ``crowded``) or a candidate pair on any other token.

    The result is renumbered so that earlier lines have smaller ``line`` ids.
    """
    is_hot = bloom_might_contain(
        "token", hot_tokens, keys_per_slot=0.25, bits_per_key=3
    )
    hot_lines = workspace.save(
        _explode_prefix_tokens(profiles).filter(is_hot).select("line").distinct(),
        "crowded",
    )
    entries = _banded_entries(profiles, threshold).filter(~is_hot)
    screened = workspace.save(_screen_candidate_pairs(entries, threshold), "screened")
    lines = screened.selectExpr("line", "false AS crowded").union(
        hot_lines.selectExpr("line", "true")
    )
    flagged = lines.groupBy("line").agg(F.bool_or("crowded").alias("crowded"))
    candidates = (
        profiles.filter(bloom_might_contain("line", lines))
        .join(flagged.hint("shuffle_hash"), "line")
        .orderBy("origin.key.unnamed", "origin.key.id", "origin")
        .withColumn("line", F.monotonically_increasing_id())
    )
    return workspace.save(candidates, "suspects")


def _banded_entries(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each prefix token once per size band where it could match a line of at most its size.

    Band ``b`` covers sizes in ``[2**b, 2**(b + 1))``. The ``list`` join key is the token with its
    low five bits replaced by the band.
    """
    num, den = threshold.as_integer_ratio()
    size = F.col("size")
    min_size = F.call_function("div", size * num + den - 1, F.lit(den))
    bands = F.sequence(*(F.length(F.bin(bound)) - 1 for bound in (min_size, size)))
    max_overlap = size - F.col("place") + _extra_prefix_tokens(size)
    return (
        _explode_prefix_tokens(profiles.withColumn("band", F.explode(bands)))
        .filter(max_overlap * (den + num) >= F.expr("size + shiftleft(1L, band)") * num)
        .withColumn("list", F.expr("token & ~31 | band"))
    )


def _screen_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct lines of all pairs that pass the filters and share enough prefix tokens.

    The probe side ``x`` has all entries, and the index side ``y`` has only indexed entries in their
    own size band. In each pair, ``y`` is no longer than ``x``. Both sides reuse one shuffle.
    """
    is_shorter = F.expr("y.size < x.size OR y.size = x.size AND y.line < x.line")
    is_indexed_in_band = _is_indexed(threshold) & F.expr(
        "shiftright(size, int(list & 31)) = 1"
    )
    x = entries.select("list", *FILTERED_ON).repartition("list")
    # A plain filter would be pushed below the shuffle, which would then be written twice.
    y = x.select("*", F.explode(F.when(is_indexed_in_band, F.array(F.lit(True)))))
    return (
        x.alias("x")
        .join(y.alias("y").hint("merge"), "list")
        .filter(is_shorter & _may_match(threshold))
        .groupBy(
            F.col("x.line").alias("one"),
            F.col("y.line").alias("other"),
            _pair_extra_prefix_tokens(),
        )
        .count()
        .filter("count > extra")
        .select(F.explode(F.array("one", "other")).alias("line"))
        .distinct()
    )


def _build_posting_lists(
    probes: DataFrame, candidates: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Key both sides' entries by ``list`` so that two join only if at least one is indexed.

    Each token has two posting lists: all entries under ``token``, and only the indexed entries
    under ``-token``.
    """
    token = F.col("token")
    is_indexed = _is_indexed(threshold)
    probe_key = F.when(is_indexed, token).otherwise(-token)
    index_key = F.explode(
        F.when(is_indexed, F.array(token, -token)).otherwise(F.array(token))
    )
    x = _explode_prefix_tokens(probes).select(probe_key.alias("list"), *FILTERED_ON)
    return x, _explode_prefix_tokens(candidates).select(
        index_key.alias("list"), *FILTERED_ON
    )


def _tile_hot_lists(
    workspace: Workspace, x: DataFrame, y: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each hot posting list, giving every pair of buckets its own join key."""
    sides = x.selectExpr("list", "true AS probes").union(y.selectExpr("list", "false"))
    bucket_counts = (
        F.expr(f"greatest(ceil(count_if({cond}) / {TILE}), 1)")
        for cond in ("probes", "!probes")
    )
    grids = sides.groupBy("list").agg(*bucket_counts).toDF("list", "rows", "columns")
    grids = workspace.save(grids.filter("rows * columns > 1"), name)
    if grids.isEmpty():
        return x, y

    def salt_and_replicate(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            lookup_join(side, grids, ["list"], "left", spread="line")
            .withColumn(salt_col, F.pmod(F.xxhash64("line"), F.col(salt_col)))
            .withColumn(
                replica_col,
                F.explode_outer(F.sequence(F.lit(0), F.col(replica_col) - 1)),
            )
            .withColumn("list", F.xxhash64("list", "rows", "columns"))
            .select(side.columns)
        )

    return salt_and_replicate(x, "rows", "columns"), salt_and_replicate(
        y, "columns", "rows"
    )


def _rank_candidate_pairs(x: DataFrame, y: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each probe ``line`` with its earlier candidates, ranked by likelihood of matching."""
    pair_cols = F.col("x.line").alias("line"), F.col("y.line").alias("other")
    rank_window = Window.partitionBy("line").orderBy(
        F.desc("count"), "differing", "other"
    )
    return (
        x.alias("x")
        .join(y.alias("y").hint("merge"), "list")
        .filter(F.expr("y.line < x.line") & _may_match(threshold))
        .repartition("x.line")
        .groupBy(
            *pair_cols,
            _bitmap_hamming_distance().alias("differing"),
            _pair_extra_prefix_tokens(),
        )
        .count()
        .filter("count > extra")
        .select("line", "other", F.row_number().over(rank_window).alias("rank"))
    )


def _may_match(threshold: Fraction) -> Column:
    """Apply the length, bitmap and position filters to entries ``x`` and ``y`` of the same token."""
    num, den = threshold.as_integer_ratio()
    total_size = F.expr("x.size + y.size")
    length_filter = F.expr("abs(x.size - y.size)") * (den + num) <= total_size * (
        den - num
    )
    bitmap_filter = _bitmap_hamming_distance() * (den + num) <= total_size * (den - num)
    max_overlap = (
        F.expr("least(x.size - x.place, y.size - y.place)")
        + _pair_extra_prefix_tokens()
    )
    return (
        length_filter & bitmap_filter & (max_overlap * (den + num) >= total_size * num)
    )


def _bitmap_hamming_distance() -> Column:
    """Count differing bitmap bits, a lower bound on the words found in only one of the two lines."""
    full_xor, half_xor = (
        F.expr(f"x.{name} ^ y.{name}") for name in ("bitmap", "half_bitmap")
    )
    return F.nvl(
        F.bit_count(half_xor) + F.bit_count(half_xor.bitwiseXOR(full_xor)),
        F.bit_count(full_xor),
    )


def _pair_extra_prefix_tokens() -> Column:
    return _extra_prefix_tokens(F.least("x.size", "y.size")).alias("extra")


def _fetch_words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``words`` at each candidate's origin, once even if its document is duplicated."""
    candidate_docs = docs.filter(
        bloom_might_contain(document_key(), candidates.select("origin.key"))
    )
    return (
        _lines(candidate_docs)
        .filter(bloom_might_contain("origin", candidates.select("origin")))
        .dropDuplicates(["origin"])
        .join(candidates.hint("merge"), "origin")
        .select("line", "origin", _words(F.col("raw")))
    )


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, threshold: Fraction, salted: bool
) -> DataFrame:
    """Return the later ``line`` of each pair whose exact Jaccard similarity meets the threshold.

    All lines in a hot posting list may pair with the same earlier line, so that join can be
    ``salted`` to handle the skew.
    """
    num, den = threshold.as_integer_ratio()
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        SaltingSpec.fit(pairs, "other", num_partitions).hot_keys if salted else ()
    )
    words = words.filter(
        bloom_might_contain("line", pairs.select(F.explode(F.array("line", "other"))))
    )
    pairs = pairs.hint("merge")
    other_words = words.selectExpr("line AS other", "words AS theirs")
    overlap = F.size(F.array_intersect("words", "theirs")).cast("long")
    return (
        lookup_join(
            pairs,
            other_words,
            ["other"],
            spread="line",
            plan=JoinPlan(False, tuple(hot_keys)),
        )
        .join(words.hint("merge"), "line")
        .filter(
            overlap * (num + den)
            >= (F.size("words").cast("long") + F.size("theirs")) * num
        )
        .select("line", "origin")
        .distinct()
    )


def _prefix_length(size: Column, min_overlap: Fraction) -> Column:
    """Return the prefix length that guarantees one shared token, plus the extra prefix tokens.

    The guarantee holds when at least a ``min_overlap`` fraction of the line's tokens is shared.
    """
    num, den = min_overlap.as_integer_ratio()
    return (
        F.call_function("div", size * (den - num), F.lit(den))
        + 1
        + _extra_prefix_tokens(size)
    )


def _is_indexed(threshold: Fraction) -> Column:
    """Check whether an entry is in its line's indexing prefix.

    The shorter line of a pair shares a larger fraction of its words, so the indexing prefix can be
    shorter than the probing prefix.
    """
    return F.col("place") < _prefix_length(
        F.col("size"), 2 * threshold / (1 + threshold)
    )


def _extra_prefix_tokens(size: Column) -> Column:
    return F.call_function("div", size, F.lit(WORDS_PER_EXTRA))


def _is_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(WHITESPACE.decode())) == ""
