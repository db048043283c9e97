"""Helpers for text columns and for processing them with Arrow UDFs in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

# At this chunk size, intermediate arrays stay within tens of megabytes.
CHUNK_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * CHUNK_BYTES

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators do."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_key(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a join key.

    Operators join on this key instead of ids so that null or duplicate ids cannot mismatch rows.
    """
    return unhex(substring(sha2(sanitize_text(text), 256), 1, 32))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` covering about `chunk_bytes` each. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts from `batches` in chunks of about `chunk_bytes`."""
    for texts in batches:
        for chunk_slice in iter_chunk_slices(texts, chunk_bytes):
            yield texts[chunk_slice].cast(pa.string())


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, some until a later garbage collection. At
    Spark's default batch size, these add up to hundreds of megabytes per executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def map_batches(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    column: Column,
    return_type: pa.DataType,
) -> Column:
    """Apply `func` to `column` as an iterator Arrow UDF. Other columns stay in the JVM.

    The UDF is marked nondeterministic only to prevent Spark from evaluating it a second time for a
    filter on its result.
    """

    @arrow_udf(from_arrow_type(return_type))
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        # Python workers are reused across tasks, so release executor memory before going idle.
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(SparkSession.active())
    return batch_udf.asNondeterministic()(column)


def map_texts(
    func: Callable[[pa.Array], Mapping], text: Column | str, schema: pa.Schema
) -> Column:
    """Map each text to a struct matching `schema`. `func` returns the columns for one chunk."""

    def process_batches(batches):
        for texts in iter_text_chunks(batches):
            yield pa.record_batch(func(texts), schema=schema).to_struct_array()

    return map_batches(process_batches, sanitize_text(text), pa.struct(schema))
