"""Text batches stored as a single UTF-8 buffer, and helpers for vectorized Spark UDFs over them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tileloom.llm.arrays import (
    GOLDEN_GAMMA,
    batch_by_size,
    mix,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    find_true_runs,
)
from tileloom.operators.rows import iter_python_values
from tileloom.session import limit_arrow_batch_size, ship_package

# Byte classes that make up words. Both match every byte of a non-ASCII character.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"

# Small enough for a batch's arrays to stay in the CPU cache.
BATCH_BYTES = 256 << 10
# Added to the size of each text to bound the number of texts in a batch.
_TEXT_OVERHEAD_BYTES = 128
_ARROW_BATCH_BYTES = 4 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

TextBatchFunction = Callable[["Texts"], Sequence["np.ndarray | pa.Array | list"]]


class Texts:
    """Concatenated texts, each followed by a newline so that no word or line crosses a text boundary."""

    def __init__(self, items: Sequence[bytes]) -> None:
        self.items = items
        self.raw = b"\n".join([*items, b""])
        self.offsets = lengths_to_offsets([len(item) + 1 for item in items])

    @classmethod
    def batches(
        cls, items: Iterable[bytes | None], limit: int = BATCH_BYTES
    ) -> Iterator[Texts]:
        """Group texts into batches of bounded size without splitting them. Nulls are treated as empty."""
        filled = (item or b"" for item in items)
        return map(
            cls,
            batch_by_size(filled, lambda item: len(item) + _TEXT_OVERHEAD_BYTES, limit),
        )

    def __len__(self) -> int:
        return len(self.items)

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return Texts([item.lower() for item in self.items])

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight-byte window starting at each position, as a little-endian integer."""
        return np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)

    def matches(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a regex character class."""
        return np.frombuffer(
            self.raw.translate(_build_byte_lookup_table(byte_class)), bool
        )

    def count(self, byte_class: bytes) -> np.ndarray:
        return row_sums(self.matches(byte_class), self.offsets, np.int64)

    def runs(self, byte_class: bytes) -> Spans:
        """Return the maximal runs of bytes that match a class, such as words or lines."""
        starts, ends = find_true_runs(self.matches(byte_class))
        return Spans(self, starts, ends - starts)


@dataclass(frozen=True)
class Spans:
    """Non-empty byte ranges within a batch of texts, in ascending order."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """Span offsets per text: text i contains spans `offsets[i]:offsets[i + 1]`."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full content."""
        chunk_counts = (self.lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        remaining = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        chunks = (
            self.texts.octets[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(mix(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA))
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))


def make_text_udf(
    batch_func: TextBatchFunction, schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct with schema `schema_ddl`.

    `batch_func` takes a batch of texts and returns one array per field. Only the text column is sent to Python.
    The UDF is marked non-deterministic so that Spark does not re-evaluate it for every filter and column that
    uses its result.

    Also limits the session's Arrow batch size unless a limit is already set. Spark's default lets a task hold
    several copies of tens of megabytes of text off-heap.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_texts(column: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for texts in Texts.batches(iter_python_values(column)):
            values = [
                pa.array(array, field.type)
                for array, field in zip(batch_func(texts), arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(values, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    spark = SparkSession.active()
    ship_package(spark)
    limit_arrow_batch_size(spark, _ARROW_BATCH_BYTES)
    text_udf = arrow_udf(process_texts, schema).asNondeterministic()
    return lambda text: text_udf(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df)
    nested = df.withColumn(temp_col, struct)
    return nested.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


@cache
def _build_byte_lookup_table(byte_class: bytes) -> bytes:
    return bytes(
        re.fullmatch(byte_class, bytes([value])) is not None for value in range(256)
    )
