"""Test URL rule matching and template-based classification of URLs that match no rule."""

import math
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kpiloom.llm import jobs
from kpiloom.llm.url_filter import Rule, filter_urls, looks_like_junk
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support import assert_rows, create_df, grouped


def run_url_filter(spark, labelled_urls, rules=(), **options):
    rows = [(page_id or None, *row) for page_id, row in enumerate(labelled_urls)]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, spam boolean", rows)
    )
    return filter_urls(pages_df, rules, F.col("spam"), **options)


def build_reference_tree(pages: list[dict], level: int = 1) -> list[list[dict]]:
    """Group a node's pages by template, repeatedly merging the most similar pair of siblings."""

    def label_stats(group):
        labels = [page["bad"] for page in group if page["bad"] is not None]
        return len(labels), sum(labels) / max(len(labels), 1)

    def z_score(pair):
        (n1, p1), (n2, p2), (_, pooled) = (
            label_stats(pair[0]),
            label_stats(pair[1]),
            label_stats(pair[0] + pair[1]),
        )
        non_adjacent = any(
            min(p1, p2) < label_stats(group)[1] < max(p1, p2) for group in groups
        )
        std_error = math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
        return math.inf if non_adjacent else std_error and abs(p1 - p2) / std_error

    leaf_pages = [page for page in pages if len(page["parts"]) <= level]
    child_pages = [
        page | {"step": page["parts"][level]}
        for page in pages
        if len(page["parts"]) > level
    ]
    bins: dict[int, list] = {}
    for branch in grouped(child_pages, "step").values():
        label_count, spam_rate = label_stats(branch)
        bins.setdefault(int(32 * spam_rate) if label_count >= 5 else -1, []).extend(
            branch
        )
    groups = sorted(
        (bin_ for bin_ in bins.values() if label_stats(bin_)[0]),
        key=lambda b: label_stats(b)[1],
    )
    while (
        len(groups) > 1
        and z_score(pair := min(combinations(groups, 2), key=z_score)) < 3
    ):
        groups = [
            pair[0] + pair[1] if g is pair[0] else g for g in groups if g is not pair[1]
        ]
    groups += [bin_ for bin_ in bins.values() if not label_stats(bin_)[0]]
    return [
        leaf_pages,
        *(leaf for group in groups for leaf in build_reference_tree(group, level + 1)),
    ]


def compute_reference_purities(labelled_rows: list[tuple]) -> list[tuple]:
    pages = []
    for page_id, url, is_spam in labelled_rows:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        segments = re.sub("[0-9]+", "#", path).split("/")
        pages.append(
            {"id": page_id, "host": host.lower(), "parts": segments, "bad": is_spam}
        )
    purities = []
    for leaf in (
        leaf
        for host_pages in grouped(pages, "host").values()
        for leaf in build_reference_tree(host_pages)
    ):
        labels = [page["bad"] for page in leaf if page["bad"] is not None]
        purities += [(page["id"], 1 - sum(labels) / (len(labels) + 4)) for page in leaf]
    return purities


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/x" * 50_000
    cases = {
        "http://My.EXAMPLE.com/en/a?b/c": (
            "my.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/#": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/\n://x": ("net", "/fr/\n://x", "net/fr/", "block"),
        f"http://É.net{deep_path}": ("É.net", deep_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(
        spark, [(url, None) for url in cases] * 2, jobs.URL_RULES, depth=2
    )
    assert_rows(
        result_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_merges_similar_branches_and_blocks_low_purity_templates(spark, as_if_large):
    urls = [
        (f"http://a.test/{section}/{n}", n == 0)
        for section in ("news", "blog")
        for n in range(20)
    ]
    # No single user has enough pages to be significant, but once merged their ads register as spam.
    urls += [(f"http://a.test/{user}/ads", user != "p" or None) for user in "pqrstuvwx"]
    urls += [(f"http://b.test/tag/{n}", True) for n in range(12)]
    urls += [(f"http://b.test/doc/{n}", False) for n in range(12)]
    urls += [("http://c.test/tag/1", True)]
    result_df = run_url_filter(spark, urls, [Rule("allow", "b.test", "/tag/11")])
    assert_rows(
        result_df.groupBy("host", "template", "verdict", "purity").count(),
        [
            ("a.test", "/{blog,+1}/*", "allow", 1 - 2 / 44, 40),
            ("a.test", "/*/*", "block", 1 - 8 / 12, 9),
            ("b.test", "/tag/*", "block", 1 - 12 / 16, 11),
            ("b.test", "/tag/*", "allow", 1 - 12 / 16, 1),
            ("b.test", "/doc/*", "allow", 1.0, 12),
            ("c.test", "/*/*", "allow", 1 - 1 / 5, 1),
        ],
    )


def test_merges_equal_purity_siblings_and_keeps_spam_branch_separate(spark):
    sections = "news", "blog", "docs", "spam"
    urls = [
        (f"http://a.test/{section}/{n}", section == "spam")
        for section in sections
        for n in range(30)
    ]
    counts_df = run_url_filter(spark, urls).groupBy("template", "verdict").count()
    assert_rows(counts_df, [("/*/*", "allow", 90), ("/spam/*", "block", 30)])


def test_purities_match_reference_tree(spark):
    rng, urls = random.Random(0), []
    for host in "abc":
        spam_rates = {name: rng.choice([0, 0, 0.1, 0.4, 0.6]) for name in "ghijklmnop"}
        for _ in range(900):
            path = rng.choices(
                list(spam_rates), [2**n for n in range(10)], k=rng.randint(0, 3)
            )
            is_spam = rng.random() < sum(map(spam_rates.get, path))
            urls.append(
                (
                    f"http://{host}.test/{'/'.join(path)}",
                    rng.choice([is_spam, is_spam, None]),
                )
            )
    result_df = run_url_filter(spark, urls)
    labelled_rows = [(n or None, *url) for n, url in enumerate(urls)]
    assert_rows(
        result_df.select("page_id", "purity"), compute_reference_purities(labelled_rows)
    )
    assert result_df.select("template").distinct().count() > 10


def test_report_blocks_injected_spam_template_and_matches_reference_tree(
    spark, sample_dir, tmp_path
):
    # Synthetic pages created for this test.
    article = "<p>" + "Plain words in a row. " * 9
    bodies = {"news": article, "blog": article, "promo": f"{article} Casino bonus"}
    sections = enumerate([*bodies] * 9, start=1)
    injected_rows = [
        (-n, f"http://new.test/{section}/{n}", bodies[section])
        for n, section in sections
    ]
    pages_df = jobs.read_corpus(spark, sample_dir, "pages")
    pages_df = pages_df.union(
        create_df(spark, "page_id long, url string, html string", injected_rows)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    result_df = jobs.url_verdicts(spark, str(tmp_path))
    labelled_rows = pages_df.select("page_id", "url", looks_like_junk("html")).collect()
    assert_rows(
        result_df.select("page_id", "purity"), compute_reference_purities(labelled_rows)
    )
    assert result_df.filter(
        "rule IS NULL AND (verdict = 'block') != (purity < 0.5)"
    ).isEmpty()
    injected_counts_df = (
        result_df.filter("page_id < 0").groupBy("template", "verdict").count()
    )
    assert_rows(injected_counts_df, [("/*/*", "allow", 18), ("/promo/*", "block", 9)])


def test_junk_detection_uses_visible_text(spark):
    article = "Plain words, and &quot;more&quot; of them in a row. " * 9
    cases = {
        f"<p class='a'>{article}</p><script>{'$(#);' * 99}</script>": False,
        f"<p>{'buy$$$ now!!! ' * 20}": True,
        f"<p>Short.</p><!-- {article} -->": True,
        f"<style>{article}": True,
        f"<p>{article}</p><footer>cheap-PILLS.test</footer>": True,
        f"<p class='casino'>{article} Alphabets.</p>": False,
        None: None,
    }
    pages_df = create_df(spark, "html string", ([html] for html in cases))
    assert_rows(pages_df.withColumn("junk", looks_like_junk("html")), cases.items())


def test_every_sample_page_gets_exactly_one_verdict(spark, sample_dir):
    result_df = jobs.url_verdicts(spark, sample_dir).filter(
        "verdict IN ('allow', 'block')"
    )
    assert_rows(
        result_df.select("page_id"), stored(sample_dir, "page_id", table="pages")
    )


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    with pytest.raises(ValueError, match="deny"):
        Rule("deny", "a.test", "/")
