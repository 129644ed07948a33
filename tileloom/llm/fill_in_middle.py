"""Fill-in-the-middle (Bavarian et al. 2022): move a span of each text to the end so a model learns infilling.

Each text is indexed using cached summaries (see `chunks`), whose counts give its length and the byte offsets of
its split points. Only those few values are returned from Python; Spark samples the formats and rearranges the
texts. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    length,
    lit,
    nvl,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tileloom.llm.chunks import MIN_CHUNK, worker_memo
from tileloom.llm.texts import Texts, unique_column_name, with_struct_fields
from tileloom.session import ship_package

_SPLIT_POINTS_TYPE = pa.struct(
    [
        ("marked", pa.bool_()),
        *(
            (name, pa.int64())
            for name in ("n", "first", "second", "first_byte", "second_byte")
        ),
    ]
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` % of texts are transformed, and `spm_percent` % of those use suffix-first order."""

    percent: int = 90
    spm_percent: int = 20
    seed: int = 0
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError(f"out of range: {self}")
        if not all(0 < len(marker.encode()) <= MIN_CHUNK for marker in self.markers):
            raise ValueError(f"a marker must have 1 to {MIN_CHUNK} bytes")
        prefix_matches = sum(
            other.startswith(marker)
            for marker in self.markers
            for other in self.markers
        )
        if prefix_matches > 3 or any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError(
                "markers that can overlap would make texts impossible to restore"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def fill_in_middle(
    documents: DataFrame, options: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add the columns `n` (code point count), `form`, `prefix_chars`, `middle_chars` and the transformed `output`.

    The SHA-256 of "<seed>:<doc_id>" determines the format and two split points in [0, n], which may be equal. "psm"
    is prefix, suffix and middle, each preceded by its marker; "spm" swaps the first two. "plain" texts are unchanged
    and have null prefix and middle lengths. Texts that are empty, contain a marker or have a null id are always plain.

    Null texts are treated as empty. Texts are never truncated, and splitting one uses a few times its size in memory.
    Duplicate rows are split identically, empty input gives no rows, and existing columns with these names are replaced.
    """
    ship_package(documents.sparkSession)
    digest = sha2(concat(lit(f"{options.seed}:"), "doc_id"), 256)
    hashes = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    text = nvl("text", lit(""))
    temp_col_name = unique_column_name(documents)
    content = text.cast("binary")
    splits = col(temp_col_name)

    is_fim = (splits["n"] > 0) & ~splits["marked"] & (hashes[2] % 100 < options.percent)
    is_spm = is_fim & (hashes[3] % 100 < options.spm_percent)
    middle_start = splits["first_byte"].cast("int")
    middle_end = splits["second_byte"].cast("int")
    prefix, suffix, middle = (
        concat(lit(marker), substring(content, start + 1, end - start).cast("string"))
        for marker, start, end in zip(
            options.markers,
            (lit(0), middle_end, middle_start),
            (middle_start, length(content), middle_end),
        )
    )
    output = when(is_spm, concat(suffix, prefix, middle)).when(
        is_fim, concat(prefix, suffix, middle)
    )
    new_fields = struct(
        splits["n"].alias("n"),
        when(is_spm, "spm").when(is_fim, "psm").otherwise("plain").alias("form"),
        when(is_fim, splits["first"]).alias("prefix_chars"),
        when(is_fim, splits["second"] - splits["first"]).alias("middle_chars"),
        output.otherwise(text).alias("output"),
    )
    return with_struct_fields(
        documents.withColumn(
            temp_col_name, _compute_split_points(content, *hashes[:2], options.markers)
        ),
        new_fields,
    ).drop(temp_col_name)


def restore_original_text(
    output_col: str = "output",
    form_col: str = "form",
    options: InfillingConfig = InfillingConfig(),
) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""
    prefix_marker, suffix_marker, middle_marker = options.markers
    context, middle = (
        substring_index(output_col, middle_marker, side) for side in (1, -1)
    )
    prefix = substring_index(
        substring_index(context, prefix_marker, -1), suffix_marker, 1
    )
    suffix = substring_index(
        substring_index(context, suffix_marker, -1), prefix_marker, 1
    )
    return when(col(form_col) == "plain", col(output_col)).otherwise(
        concat(prefix, middle, suffix)
    )


def _compute_split_points(
    content: Column, first_hash: Column, second_hash: Column, markers: tuple[str, ...]
) -> Column:
    """Return each text's split points as a `_SPLIT_POINTS_TYPE` struct.

    The UDF is marked non-deterministic so Spark evaluates it once, however often the result is referenced.
    """

    def locate_splits(
        contents: pa.Array, first_hashes: pa.Array, second_hashes: pa.Array
    ) -> pa.Array:
        cache, results = worker_memo(markers), []
        chunk_indexes = (
            index
            for texts in Texts.batches(contents.to_pylist())
            for index in cache.outlines(texts)
        )
        for index, *hashes in zip(
            chunk_indexes,
            first_hashes.fill_null(0).to_pylist(),
            second_hashes.fill_null(0).to_pylist(),
        ):
            split_points = sorted(
                hash_value % (index.code_points + 1) for hash_value in hashes
            )
            results.append(
                (
                    index.marked,
                    index.code_points,
                    *split_points,
                    *map(index.byte_offset, split_points),
                )
            )
        return pa.array(results, _SPLIT_POINTS_TYPE)

    return arrow_udf(
        locate_splits, from_arrow_type(_SPLIT_POINTS_TYPE)
    ).asNondeterministic()(content, first_hash, second_hash)
