"""Byte-level BPE tokenizer. Each task encodes and decodes its partition in a local DuckDB instance.

Texts are pre-tokenized into words, and merges run only for words missing from the task's cache.
Token ids match tiktoken for the same ranks and pattern, without special tokens.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from shiftlens.llm.texts import (
    iter_text_chunks,
    map_batches,
    iter_chunk_slices,
    sanitize_text,
)
from shiftlens.llm.words import counts_to_offsets, positions_in_runs

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The `regex` module recognizes them, but tiktoken 0.14
# treats them as unassigned. U+FFFF is unassigned in both, so it serves as a placeholder.
_NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

# One row per token of a word, with its byte range (`start` to `stop`) and the preceding token.
# Each iteration finds every word's leftmost lowest-rank pair, extends the left token over the
# right one, and drops the right one. A token's rank is its id. A word with no mergeable pairs
# left is marked `done` and excluded from later iterations.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, previous, token, done) AS (
    SELECT word, start, start + 1, previous, token, false FROM word_bytes
    UNION ALL
    SELECT
        t.word,
        t.start,
        CASE WHEN t.stop = pair.middle THEN pair.stop ELSE t.stop END,
        CASE WHEN t.start = pair.stop THEN pair.merged ELSE t.previous END,
        CASE WHEN t.stop = pair.middle THEN pair.merged ELSE t.token END,
        pair.word IS NULL
    FROM tokens AS t
    LEFT JOIN (
        SELECT
            word,
            min(merged) AS merged,
            arg_min(start, (merged::BIGINT << 32) + start) AS middle,
            arg_min(stop, (merged::BIGINT << 32) + start) AS stop
        FROM tokens JOIN merges USING (previous, token)
        GROUP BY word
    ) AS pair ON pair.word = t.word
    WHERE NOT t.done AND t.start IS DISTINCT FROM pair.middle
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT text, list(bytes ORDER BY position) AS pieces
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""

_WHOLE_WORDS_SQL = "SELECT word, token FROM new_words JOIN vocabulary USING (bytes)"

# The query runs one iteration per merge of its longest word, so its cost is quadratic in that
# length. Words are split at boundaries no token can span, and only pieces that still exceed this
# limit fall back to a heap-based merge.
MAX_SQL_WORD_LENGTH = 256

_CHUNK_BYTES = 2 * 2**20
_REMEMBERED_WORDS = 1_000_000
_WORD_BATCH_BYTES = 2**18
_TOKENS_AT_ONCE = 2**17

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Tokenizer:
    """Column functions that encode and decode text using a broadcast vocabulary.

    A null text is treated as empty and yields no tokens; a null id list decodes to empty bytes.
    Long texts and words are never truncated, and a span that cannot be split needs about 60 bytes
    of memory per input byte. Rows are processed independently, so duplicate rows, extra columns
    and empty input need no special handling.
    """

    tables: Broadcast
    pattern: str

    def encode(self, text: Column | str) -> Column:
        """Encode `text` as an array of token ids."""

        def encode_batches(batches):
            with Codec(*self.tables.value, self.pattern) as codec:
                yield from map(codec.encode, iter_text_chunks(batches, _CHUNK_BYTES))

        return map_batches(encode_batches, sanitize_text(text), _TOKEN_IDS_TYPE)

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to bytes. A null or unknown id fails the job."""

        def decode_batches(batches):
            with Codec(*self.tables.value, self.pattern) as codec:
                yield from map(codec.decode, batches)

        return map_batches(decode_batches, ids, pa.binary())

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `token_ids` and `decoded` bytes."""
        schema = pa.schema({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()})

        def round_trip_batches(batches):
            with Codec(*self.tables.value, self.pattern) as codec:
                for ids in map(codec.encode, iter_text_chunks(batches, _CHUNK_BYTES)):
                    yield pa.record_batch(
                        [ids, codec.decode(ids)], schema=schema
                    ).to_struct_array()

        return map_batches(round_trip_batches, sanitize_text(text), pa.struct(schema))


def load_tokenizer(
    spark: SparkSession, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a `.tiktoken` file on the driver and broadcast its vocabulary and merge tables."""
    return Tokenizer(
        spark.sparkContext.broadcast(build_rank_tables(read_ranks(ranks_file))), pattern
    )


def read_ranks(ranks_file: str | Path) -> dict[bytes, int]:
    """Parse a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_rank_tables(ranks: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary table and a merge table of all token pairs that form another token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for each single byte")
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
    vocabulary = pa.table(
        {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    return vocabulary, pa.table(columns, names=["previous", "token", "merged"])


class Codec:
    """Per-task BPE codec with an in-memory DuckDB database and a word-to-tokens cache."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table, pattern: str):
        self._pattern = regex.compile(pattern)
        self._merges = merges
        self._merged: dict[tuple[int, int], int] = {}
        byte_indices = pc.index_in(
            [bytes([byte]) for byte in range(256)], vocabulary["bytes"]
        )
        self._byte_tokens = vocabulary["token"].take(byte_indices).to_numpy()
        self._joinable = np.zeros((256, 256), bool)
        data, positions = _flatten_word_bytes(vocabulary["bytes"])
        self._joinable[data[:-1][positions[1:] > 0], data[positions > 0]] = True
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._forget_words()

    def __enter__(self) -> Codec:
        return self

    def __exit__(self, *_) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pa.default_memory_pool().release_unused()
        has_newer_unicode = pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN)
        words = list(map(self._split, texts.to_pylist(), has_newer_unicode.to_pylist()))
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        word_tokens = self._tokens_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        text_offsets = word_tokens.offsets.take(
            counts_to_offsets(list(map(len, words)))
        )
        return pa.ListArray.from_arrays(text_offsets, word_tokens.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = pa.table({"text": pc.list_parent_indices(ids), "token": ids.flatten()})
        texts = [bytearray() for _ in range(len(ids))]
        for batch in tokens.to_batches(_TOKENS_AT_ONCE):
            indexed = batch.append_column(
                "position", pa.array(np.arange(len(batch), dtype=np.int32))
            )
            decoded = self._query(DECODE_TOKENS_SQL, "text_tokens", pa.table(indexed))
            if len(pc.list_flatten(decoded["pieces"])) != len(batch):
                raise ValueError(
                    "Cannot decode a token id that is null or not in the vocabulary"
                )
            fragments = pc.binary_join(decoded["pieces"], b"")
            for text_idx, fragment in zip(
                decoded["text"].to_pylist(), fragments.to_pylist()
            ):
                texts[text_idx] += fragment
        return pa.array(texts, pa.binary())

    def _split(self, text: str, has_newer_unicode: bool) -> pa.Array:
        if not has_newer_unicode:
            return pa.array(self._pattern.findall(text, concurrent=False), pa.string())
        matches = self._pattern.finditer(
            regex.sub(_NEWER_UNICODE_PATTERN, "\uffff", text)
        )
        return pa.array(
            [text[match.start() : match.end()] for match in matches], pa.string()
        )

    def _forget_words(self) -> None:
        self._words, self._tokens = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        """Look up the tokens for distinct `words`, encoding and storing any cache misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget_words()
        input_indices = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        encoded = map(
            self._encode_words, iter_text_chunks([new_words], _WORD_BATCH_BYTES)
        )
        self._tokens = pa.concat_arrays([self._tokens, *encoded])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._tokens.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words by direct vocabulary lookup, falling back to byte-pair merging."""
        words = words.cast(pa.binary())
        indexed = pa.table(
            {"word": np.arange(len(words), dtype=np.int32), "bytes": words}
        )
        matched = self._query(_WHOLE_WORDS_SQL, "new_words", indexed)
        unmatched = indexed.filter(
            pc.invert(pc.is_in(indexed["word"], matched["word"]))
        )
        word_ids, pieces = self._cut(unmatched)
        parts = [matched]
        for chunk in iter_chunk_slices(pieces, _WORD_BATCH_BYTES):
            merged = self._merge(pieces[chunk])
            parts.append(
                merged.set_column(
                    0, "word", [word_ids[chunk][merged["word"].to_numpy()]]
                )
            )
        tokens = pa.concat_tables(parts).sort_by("word")
        offsets = tokens["word"].to_numpy().searchsorted(np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, tokens["token"].combine_chunks())

    def _cut(self, words: pa.Table) -> tuple[np.ndarray, pa.Array]:
        """Split words between bytes that are never adjacent in a token and so cannot be merged.

        Returns the source word id of each piece, and the pieces.
        """
        data, positions = _flatten_word_bytes(words["bytes"])
        starts = np.flatnonzero(
            (positions == 0) | ~self._joinable[np.roll(data, 1), data]
        )
        word_ids = words["word"].to_numpy()[np.cumsum(positions[starts] == 0) - 1]
        buffers = pa.py_buffer(
            np.append(starts, len(data)).astype(np.int32)
        ), pa.py_buffer(data)
        return word_ids, pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *buffers]
        )

    def _merge(self, pieces: pa.Array) -> pa.Table:
        """Apply BPE merges and return each `token` in order, with its piece index as `word`."""
        indexed = pa.table(
            {"word": np.arange(len(pieces), dtype=np.int32), "bytes": pieces}
        )
        is_long = pc.greater(pc.binary_length(pieces), MAX_SQL_WORD_LENGTH)
        short_piece_bytes = self._byte_rows(indexed.filter(pc.invert(is_long)))
        parts = [self._query(MERGE_WORDS_SQL, "word_bytes", short_piece_bytes)]
        for long_piece in indexed.filter(is_long).to_pylist():
            merged = self._merge_long_word(long_piece["bytes"])
            piece_ids = np.full(len(merged), long_piece["word"], np.int32)
            parts.append(pa.table([piece_ids, merged], schema=parts[0].schema))
        return pa.concat_tables(parts).sort_by("word")

    def _byte_rows(self, words: pa.Table) -> pa.Table:
        data, starts = _flatten_word_bytes(words["bytes"])
        tokens = self._byte_tokens[data]
        columns = {
            "word": words["word"].to_numpy()[np.cumsum(starts == 0) - 1],
            "start": starts,
            "previous": np.where(starts > 0, np.roll(tokens, 1), -1),
            "token": tokens,
        }
        return pa.table(columns)

    def _merge_long_word(self, word: bytes) -> np.ndarray:
        """Apply the same merges as the query, using a heap instead of one iteration per merge."""
        if not self._merged:
            previous, token, merged = (
                column.to_pylist() for column in self._merges.columns
            )
            self._merged = dict(zip(zip(previous, token), merged))
        padded = np.pad(
            self._byte_tokens[np.frombuffer(word, np.uint8)], 1, constant_values=-1
        )
        tokens = array("i", padded.tobytes())
        prev_idx = array("i", range(-1, len(tokens)))
        next_idx = array("i", range(1, len(tokens) + 1))

        def get_rank(left: int) -> int | None:
            return self._merged.get((tokens[left], tokens[next_idx[left]]))

        heap = [
            rank << 32 | i
            for i in range(len(word))
            if (rank := get_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 2**32)
            if get_rank(left) == rank:
                right = next_idx[left]
                tokens[left], tokens[right] = rank, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for pair_start in (prev_idx[left], left):
                    if (rank := get_rank(pair_start)) is not None:
                        heapq.heappush(heap, rank << 32 | pair_start)
        remaining = np.frombuffer(tokens, np.int32)
        return remaining[remaining >= 0]

    def _query(self, sql: str, name: str, table: pa.Table) -> pa.Table:
        return self._database.register(name, table).sql(sql).to_arrow_table()


def _flatten_word_bytes(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `words` and each byte's position within its word."""
    positions = positions_in_runs(pc.binary_length(words).to_numpy()).astype(np.int32)
    return np.frombuffer(b"".join(words.to_pylist()), np.uint8), positions
