"""Detect and redact credentials using only built-in Spark functions.

Regex patterns match well-known formats. In addition, randomness tests run on every long token and
on each long subtoken delimited by slashes, hyphens or underscores, since keys often follow a prefix
or a path. A token is reported as `random` if the tests reject the identifier hypothesis but not the
randomness hypothesis. Significance thresholds are calibrated over the whole corpus with the
Benjamini-Hochberg procedure, which bounds the fraction of identifiers among reported tokens and of
keys among tokens rejected as non-random. Calibration is stratified by encoding and length bucket,
because words dominate the short buckets, where the tests have the least power. The corpus is read
twice and document text is never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shiftlens.llm.expressions import let, array_cumsum
from shiftlens.llm.randomness import TOKEN_SYMBOLS, measure_randomness
from shiftlens.llm.texts import sanitize_text

# P-values are rounded up to ten levels per decade to bound the size of their histogram.
_LEVELS_PER_DECADE = 10
_SMALLEST_P_VALUE = 1e-15

# Character sets for subtokens, which are also tested: split on slashes, and on all punctuation.
_SUBTOKEN_SYMBOLS = ("A-Za-z0-9+_-", "A-Za-z0-9")

# A string length function, in either code points or bytes.
Measure = Callable[[Column], Column]


class SecretPattern(NamedTuple):
    """A `regex` whose capture `group` is a secret if it has at least `min_length` characters.

    The group must extend to the end of the match.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)


@dataclass(frozen=True)
class SecretRules:
    """Patterns and thresholds for secret detection."""

    patterns: tuple[SecretPattern, ...] = KNOWN_SECRET_PATTERNS
    # Minimum length and entropy (assuming a random token) required for randomness testing.
    min_token_length: int = 20
    min_token_bits: float = 90
    # Maximum expected fraction of false rejections of the identifier or randomness hypothesis.
    false_discovery_rate: float = 0.01


def find_secrets(
    docs: DataFrame,
    rules: SecretRules = SecretRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's id and secret `spans`: structs of `kind`, `start` and exclusive `end`.

    Offsets are 0-based, in code points. Spans are sorted by start, then by pattern order, with
    `random` last. Spans of the same kind are leftmost, non-overlapping matches; spans of different
    kinds may overlap. A span covers only the secret unless `whole_matches` is set, in which case it
    covers the full match, such as an assignment including its key name.

    Null or empty texts have no spans, and long texts are not truncated. The output has one row per
    input row, including duplicates and null ids. Other columns are ignored.
    """
    spans = _build_spans_column(docs, text_column, rules, length, whole_matches)
    return docs.select(id_column, spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: SecretRules = SecretRules(),
    *,
    text_column: str = "text",
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each span detected by `find_secrets` with `marker`, merging overlapping spans first.

    All rows and other columns are preserved, and texts without secrets, including nulls, are
    unchanged. Cost scales with text length rather than with length times the number of secrets.
    """

    def redact(spans: Column) -> Column:
        def replace_spans(text_bytes: Column) -> Column:
            def extract_gap(prev_end: Column, next_start: Column) -> Column:
                return substring(text_bytes, prev_end + 1, next_start - prev_end).cast(
                    "string"
                )

            starts = array_append(spans["start"], length(text_bytes))
            return array_join(
                zip_with(array_prepend(spans["end"], 0), starts, extract_gap), marker
            )

        redacted = let(sanitize_text(text_column).cast("binary"), replace_spans)
        return when(size(spans) > 0, redacted).otherwise(col(text_column))

    # Use byte offsets for O(1) indexing; code point offsets need a scan from the start of the text.
    spans = _merged(_build_spans_column(docs, text_column, rules, octet_length))
    return docs.withColumn(text_column, let(spans, redact))


def compute_fdr_thresholds(token_scores: DataFrame, fdr: float) -> dict[str, int]:
    """Return the minimum significant `level` per `stratum`, using the Benjamini-Hochberg procedure.

    Strata with no discoveries are omitted. At most a few hundred strata are collected.
    """
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("level")))
    p_value = F.pow(10, -col("level") / _LEVELS_PER_DECADE)
    thresholds = (
        token_scores.groupBy("stratum", "level")
        .count()
        .withColumn(
            "is_clear", p_value <= fdr * rank / F.sum("count").over(stratum_window)
        )
        .filter("is_clear")
        .groupBy("stratum")
        .agg(F.min("level"))
    )
    return dict(thresholds.collect())


def _build_spans_column(
    docs: DataFrame,
    text_column: str,
    rules: SecretRules,
    length_fn: Measure,
    whole_matches: bool = False,
) -> Column:
    """Calibrate thresholds on the distinct tokens in `docs` and return a column of secret spans."""
    token_pattern, *subtoken_patterns = (
        SecretPattern("random", f"[{symbols}]{{{rules.min_token_length},}}")
        for symbols in (TOKEN_SYMBOLS, *_SUBTOKEN_SYMBOLS)
    )
    token = col("token")
    token_and_subtokens = concat(
        array(token),
        *(_extract_values(token, pattern) for pattern in subtoken_patterns),
    )
    token_scores = (
        docs.select(
            explode(_extract_values(sanitize_text(text_column), token_pattern)).alias(
                "token"
            )
        )
        .select(explode(token_and_subtokens).alias("token"))
        .distinct()
        .select(inline(_score_token(token, rules)))
    )
    thresholds_json = json.dumps(
        compute_fdr_thresholds(token_scores, rules.false_discovery_rate)
    )
    thresholds = from_json(lit(thresholds_json), "map<string, long>")

    def is_significant(score: Column) -> Column:
        threshold = try_element_at(thresholds, score["stratum"])
        return coalesce(score["level"] >= threshold, lit(False))

    def is_random_key(candidate: Column) -> Column:
        return transform(
            _score_token(candidate["value"], rules), is_significant
        ) == lit([True, False])

    def with_subtokens(token: Column) -> Column:
        subtokens = (
            _extract_match_spans(token["value"], pattern, length, token["start"])
            for pattern in subtoken_patterns
        )
        return array_distinct(concat(array(token), *subtokens))

    def label_matches(matches: Column, kind: str, pattern_index: int) -> Column:
        def to_span(match: Column) -> Column:
            start, end = (match[name].alias(name) for name in ("start", "end"))
            return struct(
                start, lit(pattern_index).alias("place"), end, lit(kind).alias("kind")
            )

        return transform(matches, to_span)

    def find_spans(text: Column) -> Column:
        candidates = flatten(
            transform(
                _extract_match_spans(text, token_pattern, length_fn), with_subtokens
            )
        )
        pattern_matches = [
            (
                _extract_match_spans(text, pattern, length_fn, whole=whole_matches),
                pattern.kind,
            )
            for pattern in rules.patterns
        ]
        pattern_matches.append(
            (_merged(F.filter(candidates, is_random_key)), token_pattern.kind)
        )
        spans = concat(
            *(
                label_matches(*entry, index)
                for index, entry in enumerate(pattern_matches)
            )
        )
        fields = ("kind", "start", "end")
        return transform(
            sort_array(spans),
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        )

    return let(sanitize_text(text_column), find_spans)


def _score_token(token: Column, rules: SecretRules) -> Column:
    """Return (`stratum`, `level`) scores against the identifier and randomness hypotheses, in order.

    Returns an empty array if the token's maximum entropy is too low for a key.
    """

    def build_scores(result: Column) -> Column:
        def score_hypothesis(null_hypothesis: str, p_value: Column) -> Column:
            length_bucket = floor(log2(length(token) + 0.5))
            neg_log_p = -log10(greatest(p_value, lit(_SMALLEST_P_VALUE)))
            return struct(
                concat_ws(
                    "/", lit(null_hypothesis), result["encoding"], length_bucket
                ).alias("stratum"),
                floor(_LEVELS_PER_DECADE * neg_log_p).alias("level"),
            )

        scores = score_hypothesis("name", result["name_p_value"]), score_hypothesis(
            "chance", result["p_value"]
        )
        return when(result["bits"] >= rules.min_token_bits, array(*scores)).otherwise(
            array()
        )

    return let(measure_randomness(token), build_scores)


def _extract_values(text: Column, pattern: SecretPattern) -> Column:
    return regexp_extract_all(text, lit(pattern.regex), pattern.group)


def _extract_match_spans(
    text: Column,
    pattern: SecretPattern,
    length_fn: Measure,
    offset: Column | int = 0,
    whole: bool = False,
) -> Column:
    """Return the `value`, `start` and `end` of each secret, or of its full match if `whole` is set.

    Spark does not expose match positions, so each end is computed as `offset` plus the cumulative
    length of the matches and gaps up to that point.
    """

    def to_span(value: Column, end: Column) -> Column:
        start = offset + end - length_fn(value)
        return struct(
            value.alias("value"), start.alias("start"), (offset + end).alias("end")
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(values))
        matches = (
            _extract_values(text, pattern._replace(group=0))
            if pattern.group
            else values
        )
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = zip_with(
            matches if whole else values, array_cumsum(segment_lengths), to_span
        )
        valid_spans = F.filter(
            spans, lambda _, i: length(values[i]) >= pattern.min_length
        )
        return when(size(values) > 0, valid_spans).otherwise(array())

    return let(_extract_values(text, pattern), locate_matches)


def _merged(spans: Column) -> Column:
    """Merge overlapping spans into sorted (`start`, `end`) intervals.

    Starts and ends are sorted independently; an interval closes at any end <= the next start.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1) <= start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: end <= coalesce(get(starts, i + 1), end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    def sort_bounds(spans: Column) -> Column:
        return array(sort_array(spans["start"]), sort_array(spans["end"]))

    return let(let(spans, sort_bounds), merge)
