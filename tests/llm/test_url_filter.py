"""URL verdicts match a brute-force rule and blocklist lookup for any Bloom filter size."""

from __future__ import annotations

import posixpath
import random
import re
from itertools import product

import pytest

from shiftlens.llm.queries import (
    URL_RULE_MATCHES_SQL,
    SPAM_HOST_PATTERN,
    read_corpus_table,
    run_url_verdicts,
)
from shiftlens.llm.url_filter import canonical_url, classify_urls
from tests.llm.corpus import pages, run_duckdb_query
from tests.support.compare import assert_same_rows, collect_sorted_tuples

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es"),
    ("allow", "net", "/es"),
    ("block", "b.example.org", ""),
]


def make_rules_df(spark, rows=RULES):
    return spark.createDataFrame(rows, "verdict string, host string, path string")


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_equivalent_urls_share_a_canonical_form(spark):
    expected = {
        " HTTPS://me@WWW.Example.org.:443/a//./x/../%62/?z=1&utm_source=x&k=2#top": (
            "example.org/a/b?k=2&z=1"
        ),
        "example.org/a/b?k=2&z=1": "example.org/a/b?k=2&z=1",
        "http://example.org:8080/A%2fB/": "example.org:8080/A%2FB",
        "http://example.org/é/%c3%a9/%E9/100%/a+b?": "example.org/%C3%A9/%C3%A9/%E9/100%/a%2Bb",
        "http://example.org/../..": "example.org",
        None: "",
    }
    assert (
        dict(
            make_urls_df(spark, expected).select("url", canonical_url("url")).collect()
        )
        == expected
    )


def test_dot_segment_resolution_matches_normpath_at_any_depth(spark):
    rng = random.Random(1)
    sizes = [*range(12)] * 20 + [100_000]
    paths = [
        "/".join(rng.choices(["a", "b", "c", "..", "..", ".", ""], k=size))
        for size in sizes
    ]
    expected = {
        f"http://example.org/{path}": f"example.org{posixpath.normpath(f'/./{path}')}".rstrip(
            "/"
        )
        for path in [*paths, "a/" * 100_000]
    }
    assert (
        dict(
            make_urls_df(spark, expected).select("url", canonical_url("url")).collect()
        )
        == expected
    )


def test_sample_verdicts_use_rules_then_fall_back_to_blocklist(spark, sample_dir):
    urls = dict(
        read_corpus_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    )

    def build_expected_row(row: dict) -> dict:
        is_listed = bool(re.search(SPAM_HOST_PATTERN, urls[row["page_id"]]))
        return {
            **row,
            "verdict": row["verdict"] or ("allow", "block")[is_listed],
            "listed": is_listed,
        }

    rule_matches = run_duckdb_query(URL_RULE_MATCHES_SQL, sample_dir).to_pylist()
    assert_same_rows(
        run_url_verdicts(spark, sample_dir), map(build_expected_row, rule_matches)
    )


def test_uses_blocklist_from_data_dir_without_page_content(spark, tmp_path):
    pages_df = pages(spark, [(1, "http://a.org/x", ""), (2, "http://casino.org/", "")])
    pages_df.select("page_id", "url").write.parquet(str(tmp_path / "pages.parquet"))
    make_urls_df(spark, ["www.a.org/x#top"]).write.parquet(
        str(tmp_path / "blocked_urls.parquet")
    )
    verdicts_df = run_url_verdicts(spark, str(tmp_path))
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_verdicts_match_brute_force_lookup(spark, no_broadcast, filter_bytes):
    hosts = "com example.com WWW.example.com a.www.example.com badexample.com example.net".split()
    hosts += ["a.b.example.org", "ab.example.org", "example.com.example.org"]
    paths = [
        "",
        "/",
        "/en",
        "/en/1",
        "/EN/1",
        "/es",
        "/essay",
        *(f"/{n}" for n in range(100)),
    ]
    host_paths = list(product(hosts, paths))
    blocked_paths = {path for path in paths[2:] if path.endswith(("1", "2", "3", "y"))}
    blocklist_df = make_urls_df(
        spark, [f"{host}{path}/" for host, path in host_paths if path in blocked_paths]
    )

    def build_expected_row(page_id: int, host: str, path: str) -> dict:
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for verdict, host_suffix, path_prefix in RULES
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(
            matching_rules,
            default=(0, "block" if path in blocked_paths else "allow", None),
        )
        columns = ("page_id", "host", "path", "rule", "verdict", "listed")
        return dict(
            zip(columns, (page_id, host, path, rule, verdict, path in blocked_paths))
        )

    rows = (
        (n, f"https://{host}{path}?ref=/en/#x", "")
        for n, (host, path) in enumerate(host_paths)
    )
    pages_df = pages(spark, rows)
    verdicts_df = classify_urls(
        pages_df, blocklist_df, make_rules_df(spark), max_filter_bytes=filter_bytes
    )
    assert_same_rows(
        verdicts_df,
        (build_expected_row(n, h.lower(), p) for n, (h, p) in enumerate(host_paths)),
    )


def test_edge_case_urls_blocklists_and_rules(spark):
    long_url = "http://example.com/en/" + "x" * 500_000 + "/y" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "example.com/en/"),
        (None, long_url),
        (4, long_url),
        (4, long_url),
    ]
    pages_df = pages(spark, ((*row, None) for row in rows))
    rules_df = make_rules_df(
        spark, [*RULES, *RULES, ("block", None, None), ("block", "", "")]
    )
    verdicts_df = classify_urls(pages_df, make_urls_df(spark, [None, "", ""]), rules_df)
    blocked = ("example.com", "example.com/en/", "block")
    assert collect_sorted_tuples(verdicts_df, "page_id", "host", "rule", "verdict") == [
        (None, *blocked),
        *((page_id, "", None, "allow") for page_id in (1, 2, 3)),
        (4, *blocked),
        (4, *blocked),
    ]
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(
            pages_df,
            make_urls_df(spark, []),
            make_rules_df(spark, [("maybe", "com", "/")]),
        )


def test_empty_tables(spark):
    empty_dfs = make_urls_df(spark, []), make_rules_df(spark, [])
    single_page_df = pages(spark, [(1, "http://example.com/", "")])
    assert classify_urls(single_page_df, *empty_dfs).first().verdict == "allow"
    assert classify_urls(pages(spark, []), *empty_dfs).isEmpty()
