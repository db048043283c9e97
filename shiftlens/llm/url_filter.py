"""URL filtering with a blocklist and allow/block rules for hosts and path prefixes.

Each URL produces a few lookup keys: its canonical form, and every combination of host suffix and
path prefix that could match a rule. A blocked Bloom filter of the blocklist and rule keys drops
nearly all non-matching keys before the shuffle. The remaining keys go through an exact join, so
false positives never affect a verdict, and neither the blocklist nor the rules must fit in memory.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    array_sort,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from shiftlens.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter, might_contain
from shiftlens.llm.expressions import let, array_cumsum
from shiftlens.llm.texts import sanitize_text
from shiftlens.operators.joins import lookup
from shiftlens.workspace import materialize_as_table

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_PARTS_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_HOST_NORMALIZATION_PATTERN = r"^www\.|\.?(:80|:443|:)?\z"
_TRACKING_PARAMETER_PATTERN = (
    r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)(=|\z)"
)

# Rule size limits: the DNS maximum number of labels, and the longest practical path prefix.
_MAX_LABELS = 127
_MAX_RULE_PATH = 2048


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or an empty string if it is null.

    Removes the scheme, user info, `www.`, default port, fragment, tracking parameters, and empty or
    dot segments. Lowercases the host, normalizes percent-encoding, and sorts query parameters.
    """
    text = trim(sanitize_text(url))
    host, path, query = (
        regexp_extract(text, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = transform(split(path, "/"), _normalize_percent_encoding)
    segments = let(
        F.filter(segments, lambda segment: ~segment.isin("", ".")),
        _resolve_parent_segments,
    )
    parameters = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    base_url = concat_ws(
        "/",
        regexp_replace(_ascii_lower(host), _HOST_NORMALIZATION_PATTERN, ""),
        segments,
    )
    return concat_ws(
        "?", base_url, nullif(array_join(array_sort(parameters), "&"), lit(""))
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each page's id, `host`, `path`, applied `rule`, `verdict` and blocklist flag `listed`.

    `blocklist` has a `url` column, which need not be canonical. `rules` has `verdict` (`allow` or
    `block`), `host` and `path`. A rule matches pages on its host or any subdomain whose path starts
    with the rule's path. The longest matching rule takes precedence, and `block` wins ties. If no
    rule matches, a page is blocked if it is on the blocklist.

    A URL that is null or lacks `://` has an empty host and path and matches no rule. Null or empty
    blocklist entries and rules without a host are ignored; a null rule path is treated as empty.
    Long URLs are not truncated and take roughly linear time. Duplicate rows and rows with null ids
    are preserved. If the blocklist and rules are both empty, all pages are allowed. Empty input
    produces no rows, and other columns are ignored.
    """
    rules = rules.select(
        "verdict",
        _ascii_lower("host").alias("host"),
        sanitize_text("path").alias("path"),
    ).filter(col("host") != "")
    shapes = _rule_shapes(rules)
    entries = materialize_as_table(_filter_entries(blocklist, rules))
    bloom = build_bloom_filter(entries, xxhash64("key"), max_bytes=max_filter_bytes)

    url = sanitize_text(url_column)
    parsed_pages = pages.select(
        struct(id_column).alias("row"),
        url.alias("url"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    lookup_keys = array_append(_candidate_rule_keys(shapes), _blocklist_key("url"))
    candidates = materialize_as_table(
        parsed_pages.select("url", explode(lookup_keys).alias("key"))
        .filter(might_contain(bloom, xxhash64("key")))
        .distinct()
    )
    is_blocklisted = col("rule").isNull()
    precedence = struct(length("rule").alias("length"), "verdict", "rule")
    decisions = materialize_as_table(
        lookup(
            candidates,
            entries,
            ["key"],
            "inner",
            spread_by=["url"],
            strategy="shuffle_hash",
        )
        .groupBy("url")
        .agg(F.max(precedence).alias("best"), bool_or(is_blocklisted).alias("listed"))
    )
    return lookup(parsed_pages, decisions, ["url"], spread_by=["row"]).select(
        "row.*",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit("allow")).alias("verdict"),
        coalesce("listed", lit(False)).alias("listed"),
    )


def _filter_entries(blocklist: DataFrame, rules: DataFrame) -> DataFrame:
    """Combine the blocklist and rules into `key`, `verdict` and `rule` (null for the blocklist)."""
    blocklist_entries = blocklist.select(
        _blocklist_key("url").alias("key"), lit("block").alias("verdict")
    )
    rule_entries = rules.select(
        _build_rule_key(col("host"), col("path")).alias("key"),
        "verdict",
        concat("host", "path").alias("rule"),
    )
    entries = rule_entries.unionByName(
        blocklist_entries.filter(col("key") != "#"), allowMissingColumns=True
    )
    return entries.distinct()


def _rule_shapes(rules: DataFrame) -> list[list[int]]:
    """Validate the rules and return their distinct [host label count, path length] pairs."""
    num_labels = size(split("host", r"\."))
    path_length = length("path")
    has_valid_verdict = coalesce(col("verdict").isin("allow", "block"), lit(False))
    is_valid = (
        has_valid_verdict
        & (num_labels <= _MAX_LABELS)
        & (path_length <= _MAX_RULE_PATH)
    )
    shapes = (
        rules.select(when(is_valid, array(num_labels, path_length)))
        .distinct()
        .collect()
    )
    if any(shape is None for (shape,) in shapes):
        raise ValueError(
            f"Unknown verdict or overlong rule: {rules.filter(~is_valid).first()}"
        )
    return [shape for (shape,) in shapes]


def _candidate_rule_keys(shapes: list[list[int]]) -> Column:
    """Build a rule lookup key for each shape that the `host` and `path` are long enough to match."""

    def build_keys(labels: Column) -> Column:
        def build_key(shape: Column) -> Column:
            host_suffix = array_join(F.slice(labels, -shape[0], shape[0]), ".")
            return _build_rule_key(host_suffix, left("path", shape[1]))

        applicable_shapes = F.filter(
            from_json(lit(str(shapes)), "array<array<int>>"),
            lambda shape: (shape[0] <= size(labels)) & (shape[1] <= length("path")),
        )
        return transform(applicable_shapes, build_key)

    return let(split("host", r"\."), build_keys)


def _build_rule_key(host: Column, path: Column) -> Column:
    """Join `host` and `path` with `?` to form a rule key.

    A page's host and path never contain `?` or `#`, so these delimiters prevent key collisions.
    """
    return concat(host, lit("?"), path)


def _blocklist_key(url: str) -> Column:
    return concat(lit("#"), canonical_url(url))


def _resolve_parent_segments(segments: Column) -> Column:
    """Remove each `..` along with the nearest remaining segment before it.

    A regular segment enters a depth level and `..` exits it, so a segment is retained only if it is
    the last entry at its level.
    """

    def resolve(depths: Column) -> Column:
        def build_entry(segment: Column, index: Column) -> Column:
            level = depths[index] + (segment == "..").cast("int")
            return struct(
                level.alias("level"), index.alias("at"), segment.alias("segment")
            )

        def keep_last_per_level(entries: Column) -> Column:
            def is_last(entry: Column, index: Column) -> Column:
                return ~get(entries, index + 1)["level"].eqNullSafe(entry["level"])

            return array_remove(F.filter(entries, is_last)["segment"], "..")

        return let(sort_array(transform(segments, build_entry)), keep_last_per_level)

    depths = array_cumsum(
        transform(segments, lambda segment: when(segment == "..", -1).otherwise(1))
    )
    return when(array_contains(segments, ".."), let(depths, resolve)).otherwise(
        segments
    )


def _normalize_percent_encoding(segment: Column) -> Column:
    """Decode and re-encode a segment, leaving it unchanged if its escapes are not valid UTF-8."""
    decoded = try_url_decode(replace(segment, lit("+"), lit("%2B")))
    return when(~decoded.contains("�"), url_encode(decoded)).otherwise(segment)


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
