"""Allow or block URLs using explicit rules, falling back to learned path templates.

Each host's paths form a tree that is built one level at a time. Numbers and identifiers in path
segments are replaced with a placeholder up front. Sibling branches are then clustered bottom-up by
repeatedly merging the two groups whose bad-page rates differ least significantly, until all
remaining differences are significant. Merged branches pool their statistics for deeper levels.
Every path therefore maps to a template such as ``/tag/*``, or ``/{ads,+2}/*`` where three branches
were merged into a group separate from the wildcard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant
from kpiloom.llm.workspace import Workspace
from kpiloom.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
RULES_TYPE = "array<struct<name string, suffix string, path string, verdict string>>"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches long hexadecimal identifiers and numbers.
VARIABLE_SEGMENT_REGEX = r"[0-9a-fA-F-]{16,}|[0-9]+"
# Matches scripts, styles, comments, tags and character references.
MARKUP_REGEX = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|(?<=&)#?\w++;"
)
# Words that are rare outside gambling, adult and pharmacy spam.
SPAM_WORDS = "adult bets betting casino jackpot lottery payday pills poker porn viagra xxx".split()
# Siblings are first bucketed into this many bands by bad-page rate, which bounds the work per
# parent regardless of its number of children. Those with too few labels go in a separate band.
BANDS, UNSUPPORTED = 32, -1
NAMED_BANDS_TYPE = "array<struct<band: int, name: string>>"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column,
    min_purity: float = 0.5,
    min_support: int = 5,
    min_z_score: float = 3.0,
    prior_weight: float = 4.0,
    depth: int = 6,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` for each row.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a page is blocked when its template's purity is below ``min_purity``. Purity is the
    fraction of good pages among those labelled by ``is_bad`` (null means unlabelled), smoothed with
    ``prior_weight`` extra good pages so that blocking requires evidence. Siblings with fewer than
    ``min_support`` labels are pooled, and groups stay separate if their z-score is at least
    ``min_z_score``. The rest of a path from level ``depth`` onwards is treated as one segment.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are each counted
    and each get a verdict. Ids are passed through, and other columns are only used by ``is_bad``.
    """
    workspace = Workspace(pages.sparkSession, "url-filter")
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_REGEX, 1), UPPER_CASE, UPPER_CASE.lower()
    )
    path = F.regexp_extract(url, HOST_AND_PATH_REGEX, 2)
    urls = workspace.save(
        pages.select(
            "page_id",
            F.monotonically_increasing_id().alias("number"),
            host.alias("host"),
            path.alias("path"),
            F.regexp_replace(path, VARIABLE_SEGMENT_REGEX, "#").alias("shape"),
            is_bad.alias("is_bad"),
        ),
        "urls",
    )
    shapes = urls.groupBy("host", "shape").agg(
        F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad")
    )
    shapes = _build_path_templates(workspace, shapes, min_support, min_z_score, depth)
    purity = 1 - F.coalesce(
        F.try_divide(F.sum("bad"), F.sum("labelled") + prior_weight), F.lit(0)
    )
    templates = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    scored_shapes = lookup_join(shapes, templates, ["host", "template"], spread="shape")
    scored_shapes = workspace.save(
        scored_shapes.select("host", "shape", "template", "purity"), "rated"
    )

    learned_verdict = F.when(F.col("purity") < min_purity, BLOCK).otherwise(ALLOW)
    return (
        lookup_join(urls, scored_shapes, ["host", "shape"], spread="number")
        .withColumn("fitting", _longest_matching_rule(rules))
        .withColumns(
            {
                "rule": F.col("fitting.name"),
                "verdict": F.nvl("fitting.verdict", learned_verdict),
            }
        )
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def looks_like_junk(
    html: Column | str, min_chars: int = 100, max_symbols: float = 0.1
) -> Column:
    """Return a weak label that is true if the visible text is short, symbol-heavy or spam.

    The label is null if ``html`` is null.
    """
    visible_text = F.regexp_replace(html, MARKUP_REGEX, "")

    def is_junk(text: Column) -> Column:
        symbol_count = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]"))
        is_spam = text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
        return (
            (F.length(text) < min_chars)
            | (symbol_count > max_symbols * F.length(text))
            | is_spam
        )

    return F.exists(F.array(visible_text), is_junk)


def _build_path_templates(
    workspace: Workspace,
    shapes: DataFrame,
    min_support: int,
    min_z_score: float,
    depth: int,
) -> DataFrame:
    """Add a ``template`` column to the distinct path shapes, appending one segment per level."""
    segments = F.split("shape", "/", depth + 1)
    shapes = workspace.save(shapes.withColumn("template", F.lit("")), "level-0")
    for level in range(1, shapes.agg(F.max(F.size(segments))).first()[0] or 0):
        level_df = shapes.withColumn("segment", F.get(segments, level))
        named_branches = _find_named_branches(level_df, min_support, min_z_score)
        template_suffix = F.expr("if(segment IS NULL, '', '/' || nvl(name, '*'))")
        extended_shapes = (
            lookup_join(
                level_df,
                named_branches,
                ["host", "template", "segment"],
                "left",
                spread="shape",
            )
            .withColumn("template", F.concat("template", template_suffix))
            .select(shapes.columns)
        )
        shapes = workspace.save(extended_shapes, f"level-{level}")
        workspace.discard(f"level-{level - 1}")
    return shapes


def _find_named_branches(
    level_df: DataFrame, min_support: int, min_z_score: float
) -> DataFrame:
    """Return the ``name`` of each branch that is not merged into its parent's wildcard."""

    def name_bands(sibling_bands: pa.Array) -> pa.Array:
        named_bands = [
            _merge_bands(bands, min_z_score) for bands in sibling_bands.to_pylist()
        ]
        return pa.array(
            named_bands, pa.list_(pa.struct({"band": pa.int32(), "name": pa.utf8()}))
        )

    workspace = Workspace(level_df.sparkSession, "url-branches")
    parent_keys = ["host", "template"]
    band = F.when(
        F.col("n") >= max(min_support, 1), F.expr(f"int(bad * {BANDS} DIV n)")
    )
    count_aggs = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    branches = workspace.save(
        level_df.filter("segment IS NOT NULL")
        .withColumnRenamed("labelled", "n")
        .groupBy(*parent_keys, "segment")
        .agg(*count_aggs)
        .withColumn("band", band.otherwise(UNSUPPORTED)),
        "branches",
    )
    band_names = workspace.save(
        branches.groupBy(*parent_keys, "band")
        .agg(
            *count_aggs, F.count("*").alias("branches"), F.min("segment").alias("first")
        )
        .groupBy(*parent_keys)
        .agg(
            F.collect_list(F.struct("band", "n", "bad", "branches", "first")).alias(
                "bands"
            )
        )
        .filter("size(bands) > 1")
        .select(
            *parent_keys, F.inline(F.arrow_udf(name_bands, NAMED_BANDS_TYPE)("bands"))
        ),
        "names",
    )
    named_branches = lookup_join(
        branches, band_names, [*parent_keys, "band"], spread="segment"
    )
    return workspace.finish(named_branches.select(*parent_keys, "segment", "name"))


def _merge_bands(bands: list[dict], min_z_score: float) -> list[tuple[int, str]]:
    """Merge one parent's bands into groups and return ``(band, name)`` for non-wildcard bands.

    The wildcard is the group containing the branches with too few labels or, if there are no such
    branches, the largest group with more than one branch.
    """

    def sum_field(group: list[dict], field: str) -> int:
        return sum(band[field] for band in group)

    def z_score(left: list[dict], right: list[dict]) -> float:
        bad_rates = [
            sum_field(group, "bad") / sum_field(group, "n")
            for group in (left, right, left + right)
        ]
        variance = (
            bad_rates[2]
            * (1 - bad_rates[2])
            * (1 / sum_field(left, "n") + 1 / sum_field(right, "n"))
        )
        return (
            abs(bad_rates[0] - bad_rates[1]) / math.sqrt(variance) if variance else 0.0
        )

    labelled_bands = [band for band in bands if band["n"]]
    groups = [
        [band]
        for band in sorted(labelled_bands, key=lambda b: (b["bad"] / b["n"], b["band"]))
    ]
    while (scores := [z_score(*pair) for pair in pairwise(groups)]) and min(
        scores
    ) < min_z_score:
        i = scores.index(min(scores))
        groups[i : i + 2] = [groups[i] + groups[i + 1]]

    if any(band["band"] == UNSUPPORTED for band in bands):
        groups = [
            group
            for group in groups
            if all(band["band"] != UNSUPPORTED for band in group)
        ]
    elif (
        sum_field(
            largest := max(groups, key=lambda group: sum_field(group, "branches")),
            "branches",
        )
        > 1
    ):
        groups.remove(largest)
    named_bands = []
    for group in groups:
        first_segment, num_others = (
            min(band["first"] for band in group),
            sum_field(group, "branches") - 1,
        )
        named_bands += [
            (
                band["band"],
                f"{{{first_segment},+{num_others}}}" if num_others else first_segment,
            )
            for band in group
        ]
    return named_bands


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = [
        {
            "name": r.host + r.path,
            "suffix": f".{r.host}",
            "path": r.path,
            "verdict": r.verdict,
        }
        for r in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rules_array = constant(sorted_rules, RULES_TYPE)
    dotted_host = F.concat(F.lit("."), "host")

    def matches_url(rule: Column) -> Column:
        return dotted_host.endswith(rule["suffix"]) & F.col("path").startswith(
            rule["path"]
        )

    return F.get(F.filter(rules_array, matches_url), 0)
