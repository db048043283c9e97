"""Tests that the secret scanner reports exact spans and distinguishes random tokens from words.

Every key and password in this file is synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from statistics import NormalDist
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyspark
import pytest
from pyspark.sql.functions import col

from shiftlens.llm.queries import run_secret_spans
from shiftlens.llm.randomness import measure_randomness
from shiftlens.llm.secret_scan import (
    compute_fdr_thresholds,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import assert_columns_untouched, documents, make_prose, word

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)
CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase)
ALPHABETS = (
    digits,
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_letters,
    digits + ascii_letters + "-_",
)


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def run_randomness_tests(spark, tokens: list[str]) -> list:
    df = spark.createDataFrame([(token,) for token in tokens], "token string")
    return [row[0] for row in df.select(measure_randomness(col("token"))).collect()]


def test_known_format_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = "token= PassWord\":' api_key apikey : = AKIA ABCDEFG 0123abcd ſecret= 😀 é".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=rng.randint(0, 80)))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        'token=password="0123456789abcdef"',
        "é 0123456789abcdef" * 3000,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = run_secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(spans)
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized.count(kind) for kind in ("assign", "access", "hex")
        )


def test_assignment_span_includes_name_and_requires_min_value_length(spark, tmp_path):
    docs = documents(
        spark, enumerate(['é token = "0123456789abcdef"', "password = tooShort123"])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    long_row, short_row = sorted(run_secret_spans(spark, str(tmp_path)).collect())
    assert (long_row.spans, short_row.spans) == ("assign:2:27,hex:11:27", "")
    assert long_row.base_sha256 == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()
    assert find_secrets(docs).first().spans == [("assign", 11, 27), ("hex", 11, 27)]


def test_p_values_are_calibrated_for_short_and_long_random_tokens(spark):
    rng = random.Random(2)
    for length in (20, 100):
        tokens = [
            "".join(rng.choices(alphabet, k=length)) for alphabet in ALPHABETS * 500
        ]
        p_values = np.array(
            [result.p_value for result in run_randomness_tests(spark, tokens)]
        )
        assert (p_values < 0.01).mean() < 0.02
        assert 0.04 < (p_values < 0.1).mean() < 0.13


def test_randomness_statistics_match_reference_formulas(spark):
    def two_sided_p_value(z: float) -> float:
        return 2 * NormalDist().cdf(-abs(z))

    def autocorrelation_p_value(scores: list[float]) -> float:
        return two_sided_p_value(
            sum(a * b for a, b in pairwise(scores)) / math.sqrt(len(scores) - 1)
        )

    rng = random.Random(6)
    alphabet = digits + ascii_uppercase + ascii_lowercase
    tokens = ["".join(rng.choices(alphabet, k=3000)) for _ in range(20)]
    draws = np.random.default_rng(0).multinomial(3000, [1 / 62] * 62, 50_000)
    for token, result in zip(tokens, run_randomness_tests(spark, tokens)):
        centered = [alphabet.index(symbol) - 30.5 for symbol in token]
        class_counts = [
            (sum(map(chars.count, token)), 3000 * len(chars) / 62)
            for chars in CHARACTER_CLASSES
        ]
        sum_squares = sum(count**2 for count in Counter(token).values())
        assert result.tests.symbols == pytest.approx(
            ((draws**2).sum(1) > sum_squares).mean(), abs=0.01
        )
        assert result.tests[1:] == pytest.approx(
            (
                math.exp(
                    -sum(
                        (observed - expected) ** 2 / expected
                        for observed, expected in class_counts
                    )
                    / 2
                ),
                autocorrelation_p_value(
                    [math.copysign(1, value) for value in centered]
                ),
                autocorrelation_p_value(
                    [value / np.arange(62).std() for value in centered]
                ),
            ),
            abs=1e-6,
        )


def test_each_randomness_test_detects_its_target_pattern(spark):
    skewed, alternating, ascending, words = run_randomness_tests(
        spark,
        [
            "a00aa0a000aa0aaa0a00a0aa00a0aaa0",
            "0f1e2d3c4b5a6978f0e1d2c3b4a59687",
            "0123456789abcdef0123456789abcdef",
            "TheQuickBrownFoxJumpsOverLazyDogs",
        ],
    )
    assert (skewed.encoding, words.encoding) == ("hex", "base62")
    assert skewed.tests.symbols < 1e-6 < skewed.tests.runs
    assert alternating.tests.runs < 1e-6 and alternating.tests.symbols > 0.9
    assert ascending.tests.serial < 1e-3 and ascending.tests.symbols > 0.9
    assert words.tests.cases < 1e-3 < words.tests.symbols


def test_detects_unknown_format_keys_but_not_long_words(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(28, 70)))
        for alphabet in ALPHABETS * 50
    ]
    styles = (str.lower, str.upper, str.capitalize, lambda part: part + "_")
    words = ["".join(style(word(rng)) for _ in range(5)) for style in styles * 200]
    docs = documents(spark, enumerate(f"É {token}, then." for token in keys + words))
    spans_by_doc = {row.doc_id: row.spans for row in find_secrets(docs).collect()}
    hits = [
        ("random", 2, 2 + len(key)) in spans_by_doc[n] for n, key in enumerate(keys)
    ]
    assert np.mean(hits) >= 0.97
    assert not any(spans for n, spans in spans_by_doc.items() if n >= len(keys))


def test_detects_keys_after_prefix_or_path_but_not_code_identifiers(spark):
    rng = random.Random(7)
    prefixes = {
        "sk_test_": ALPHABETS[3],
        "otp_": ALPHABETS[2],
        "key-": ALPHABETS[1],
        "https://example.org/hooks/incoming/services/": ALPHABETS[4],
        "https://example.org/download/private/files/": ALPHABETS[5],
    }
    prefixed_keys = [
        (prefix, "".join(rng.choices(alphabet, k=rng.randint(24, 40))))
        for prefix, alphabet in [*prefixes.items()] * 60
    ]
    code = " ".join(map(Path.read_text, Path(pyspark.__file__).parent.rglob("*.py")))
    # Exclude the digests and ciphertexts in PySpark's examples, which are not identifiers.
    identifiers = set(
        re.findall(r"[A-Za-z0-9_+/-]{20,}", re.sub("[0-9A-Fa-f]{32,}", " ", code))
    )
    texts = [
        *(f"é {prefix}{key} ok" for prefix, key in prefixed_keys),
        *sorted(identifiers),
    ]
    spans_by_doc = [
        [span for span in row.spans if span.kind == "random"]
        for row in find_secrets(documents(spark, enumerate(texts))).collect()
    ]

    hits = Counter(
        prefix
        for (prefix, key), spans in zip(prefixed_keys, spans_by_doc)
        if [span.end for span in spans] == [2 + len(prefix + key)]
        and spans[0].start <= 2 + len(prefix)
    )
    false_positives = sum(map(len, spans_by_doc[len(prefixed_keys) :]))
    assert all(hits[prefix] >= 0.9 * 60 for prefix in prefixes)
    assert len(identifiers) > 2000 and false_positives <= 0.01 * (
        hits.total() + false_positives
    )


def test_fdr_thresholds_match_benjamini_hochberg_reference(spark):
    rng = random.Random(4)
    strata = {
        "mixed": [int(rng.expovariate(1 / 12)) for _ in range(500)],
        "words": [rng.randint(14, 90) for _ in range(50)],
        "keys": [0, 1, 3, 14],
    }
    expected = {}
    for name, levels in strata.items():
        for rank, level in enumerate(sorted(levels, reverse=True), 1):
            if 10 ** (-level / 10) <= 0.05 * rank / len(levels):
                expected[name] = level
    rows = [(name, level) for name, levels in strata.items() for level in levels]
    assert (
        compute_fdr_thresholds(spark.createDataFrame(rows, ["stratum", "level"]), 0.05)
        == expected
    )
    assert expected.keys() == {"mixed", "words"}


def test_redact_secrets_handles_edge_cases(spark):
    long_text = make_prose(random.Random(5), 100_000)
    key = "9f14a7029c8514dfe98aba92898d3231"
    expected = {
        None: None,
        "": "",
        key: "[SECRET]",
        f'😀 token = "x.{key}.y" and {key}.': '😀 token = "[SECRET]" and [SECRET].',
        f"{long_text} {key}": f"{long_text} [SECRET]",
        "é 0123456789abcdef" * 100_000: "é [SECRET]" * 100_000,
    }
    docs = documents(spark, [(None, text) for text in expected] * 2)
    rows = assert_columns_untouched(redact_secrets(docs), docs)
    assert [row.text for row in rows] == list(expected.values()) * 2


def test_find_secrets_avoids_python_udfs_and_handles_empty_input(spark, capsys):
    actual = find_secrets(documents(spark, []))
    actual.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert actual.collect() == []
