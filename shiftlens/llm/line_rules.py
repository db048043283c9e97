"""Line-level quality filtering: drop non-prose lines, then documents with too little text left.

The first pass finds lines that are common across the corpus, shuffling only their hashes (see
`common_lines`). The second pass evaluates each document in the task that reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shiftlens.llm.common_lines import LineCountConfig, hash_lines, with_common_lines
from shiftlens.llm.texts import map_batches, iter_chunk_slices, sanitize_text
from shiftlens.llm.words import counts_to_offsets, split_words

# Lowercase regex patterns typical of navigation menus and legal or technical notices.
NAVIGATION_PHRASES = (
    "skip to (main )?content",
    "back to top",
    "(next|previous) (page|post|article)",
    "read more",
    "click here",
    "(log|sign) (in|out|up)",
    "share (this|on)",
    "follow us",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "©",
    "copyright (\\(c\\) )?[0-9]{4}",
    "(licensed|released) under( the)?( .{1,40} license)?",
    "(privacy|cookie) policy",
    "terms of (use|service)",
    "(we |this (web)?site )?uses? (of )?cookies",
    "(please )?enable javascript",
    "subscribe to our( newsletter)?",
    "lorem ipsum",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISY_PUNCTUATION_PATTERN = r"[!?#*$%&<>^~=@{}\\]"
_SEPARATOR_PATTERN = r"[|•·]| [>»›/] "
_THROUGH_LAST_SENTENCE_PATTERN = (
    r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]|[:;]$)"""
)

_VERDICT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "punctuation_lines": pa.int64(),
        "navigation_lines": pa.int64(),
        "boilerplate_lines": pa.int64(),
        "lost_share": pa.float64(),
        "cleaned_text": pa.string(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents. Lengths are in code points."""

    # Punctuation: a line fails if more than this fraction of it follows its last complete sentence,
    max_unfinished_share: float = 0.5
    # or if it has at least this many marks such as `!`, `$` or `#` and they exceed this fraction.
    min_loud_marks: int = 4
    max_loud_share: float = 0.1
    # Navigation: maximum average item length in a list, or length of a line starting with a phrase.
    menu_item_length: int = 30
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    # Boilerplate: a duplicate of an earlier line, a line common to many unrelated texts, or a line
    # up to this length that starts with a phrase or has at least this fraction covered by phrases.
    common_lines: LineCountConfig = LineCountConfig()
    notice_length: int = 200
    min_phrase_share: float = 0.5
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A document is rejected if failed lines make up more than this fraction of its text.
    max_lost_share: float = 0.5
    # It is also rejected if it has too few words, or if too many words are in repeated n-grams.
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, quality metrics, `kept` flag and `cleaned_text`.

    Metrics on the original text are `n_words`, `word_chars` (code points in words), `n_symbols`
    (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in an n-gram that occurs more than once). `base_failed` flags texts that
    are too short or too repetitive. `punctuation_lines`, `navigation_lines` and `boilerplate_lines`
    count the lines that fail each rule, and `lost_share` is the fraction of the text in lines that
    fail any rule. Blank lines never fail and are preserved.

    Null and empty texts have all counts 0 and are rejected. Long texts are not truncated. Duplicate
    rows and rows with null ids each produce an output row. Empty input produces empty output, and
    other columns are ignored.
    """
    return _with_verdict(docs, id_column, text_column, rules).select(
        "row.*", "verdict.*"
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Return rows that pass `evaluate_quality`, with cleaned text and other columns unchanged."""
    evaluated = _with_verdict(docs, "*", text_column, rules)
    cleaned_row = col("row").withField(text_column, col("verdict.cleaned_text"))
    return (
        evaluated.filter("verdict.kept")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _with_verdict(
    docs: DataFrame, passthrough_columns: str, text_column: str, rules: QualityRules
) -> DataFrame:
    """Return `passthrough_columns` as a `row` struct and the quality results as `verdict`."""
    rows = docs.select(
        struct(passthrough_columns).alias("row"),
        sanitize_text(text_column).alias("text"),
    )
    rows, broadcast_hashes = with_common_lines(rows, rules.common_lines)

    def evaluate_batches(batches):
        for batch in batches:
            for chunk in map(batch.__getitem__, iter_chunk_slices(batch.field("text"))):
                chunk_hashes = np.sort(chunk.field("common_lines").flatten().to_numpy())
                common_hashes = (
                    chunk_hashes if len(chunk_hashes) else broadcast_hashes.value
                )
                columns = _evaluate_texts(
                    chunk.field("text").cast(pa.string()), common_hashes, rules
                )
                yield pa.record_batch(columns, schema=_VERDICT_SCHEMA).to_struct_array()

    verdict = map_batches(
        evaluate_batches, struct("text", "common_lines"), pa.struct(_VERDICT_SCHEMA)
    )
    return rows.select("row", verdict.alias("verdict"))


def _evaluate_texts(
    texts: pa.Array, common_hashes: np.ndarray, rules: QualityRules
) -> dict:
    def sum_by_doc(doc_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)).astype(np.int64)

    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    lengths = pc.utf8_length(trimmed).to_numpy()
    is_duplicate = _is_duplicate_line(lines, doc_indices) & (lengths > 0)
    is_duplicate_or_common = is_duplicate | _is_common(trimmed, common_hashes, rules)
    failures = {
        "punctuation_lines": _fails_punctuation(trimmed, lengths, rules),
        "navigation_lines": _is_navigation(trimmed, lengths, rules),
        "boilerplate_lines": _is_boilerplate(trimmed, lengths, rules)
        | is_duplicate_or_common,
    }
    keep_mask = ~np.any(list(failures.values()), axis=0)
    cleaned_lines = pa.ListArray.from_arrays(
        counts_to_offsets(sum_by_doc(doc_indices, keep_mask)), lines.filter(keep_mask)
    )
    removed_ratio = sum_by_doc(doc_indices, lengths * ~keep_mask) / np.maximum(
        sum_by_doc(doc_indices, lengths), 1
    )

    words = split_words(texts)
    n_words = np.diff(words.offsets)
    n_repeat_words = sum_by_doc(
        words.owners, words.repeated_ngrams(rules.repeat_window)
    )
    n_spaces = pc.binary_length(texts).to_numpy() - sum_by_doc(
        words.owners, words.sizes
    )
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    return {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": _count_matches(texts, _SYMBOL_PATTERN).astype(np.int64),
        "n_dup_lines": sum_by_doc(doc_indices, is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_ratio <= rules.max_lost_share),
        **{name: sum_by_doc(doc_indices, failed) for name, failed in failures.items()},
        "lost_share": removed_ratio,
        "cleaned_text": pc.binary_join(cleaned_lines, "\n"),
    }


def _fails_punctuation(
    lines: pa.Array, lengths: np.ndarray, rules: QualityRules
) -> np.ndarray:
    trailing_fragments = pc.replace_substring_regex(
        lines, _THROUGH_LAST_SENTENCE_PATTERN, ""
    )
    is_unterminated = (
        pc.utf8_length(trailing_fragments).to_numpy()
        > rules.max_unfinished_share * lengths
    )
    n_marks = _count_matches(lines, _NOISY_PUNCTUATION_PATTERN)
    return is_unterminated | (
        (n_marks >= rules.min_loud_marks) & (n_marks > rules.max_loud_share * lengths)
    )


def _is_navigation(
    lines: pa.Array, lengths: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_items = _count_matches(lines, _SEPARATOR_PATTERN) + 1
    is_list = (n_items >= 3) & (lengths <= n_items * rules.menu_item_length)
    prefix_patterns = [rf"^{phrase}\b" for phrase in rules.navigation_phrases]
    return is_list | _contains_phrase(
        lines, lengths <= rules.menu_item_length, prefix_patterns
    )


def _is_boilerplate(
    lines: pa.Array, lengths: np.ndarray, rules: QualityRules
) -> np.ndarray:
    mask = _contains_phrase(
        lines, lengths <= rules.notice_length, list(rules.boilerplate_phrases)
    )
    candidates = lines.filter(mask)
    pattern = "|".join(rules.boilerplate_phrases)
    starts_with_phrase = pc.match_substring_regex(
        candidates, f"(?i)^(?:{pattern})"
    ).to_numpy(False)
    unmatched_lengths = pc.utf8_length(
        pc.replace_substring_regex(candidates, f"(?i){pattern}", "")
    ).to_numpy()
    mask[mask] = starts_with_phrase | (
        unmatched_lengths <= (1 - rules.min_phrase_share) * lengths[mask]
    )
    return mask


def _is_common(
    lines: pa.Array, common_hashes: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Return a mask of lines whose hash is in `common_hashes`, which must be sorted ascending."""
    mask = np.zeros(len(lines), bool)
    if len(common_hashes):
        eligible, hashes = hash_lines(lines, rules.common_lines)
        mask[eligible] = (
            common_hashes[common_hashes.searchsorted(hashes) % len(common_hashes)]
            == hashes
        )
    return mask


def _contains_phrase(
    lines: pa.Array, eligible: np.ndarray, phrases: list[str]
) -> np.ndarray:
    """Return a mask of the `eligible` lines that match any of the patterns, ignoring case."""
    mask = np.zeros(len(lines), bool)
    if phrases:
        matches = pc.match_substring_regex(
            lines.filter(eligible), "(?i)" + "|".join(phrases)
        )
        mask[eligible] = matches.to_numpy(zero_copy_only=False)
    return mask


def _is_duplicate_line(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    line_codes = lines.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        doc_indices * len(lines) + line_codes, return_index=True
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(strings, pattern).to_numpy()
