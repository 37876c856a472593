"""Flat byte and word arrays for text, and Arrow UDF helpers that apply vectorized functions to Spark columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglens.functions.columns import with_pushdown_barrier
from loglens.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    offsets_to_segment_ids,
    sum_segments,
    run_offsets,
)

# Text is processed in blocks of about this size to bound task memory and improve CPU cache locality.
BLOCK_BYTES = 2**19
SHINGLE_WORDS = 5

_PASSTHROUGH_PREFIX = "caller:"

Fields = Mapping[str, np.ndarray | pa.Array | Sequence]


class TextBlock:
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = self.texts.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.texts.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def words(self) -> "Words":
        """The words delimited by spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
        return Words(
            self, (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return sum_segments(mask, self.offsets)


class Words:
    """Maximal runs of ``word_mask`` bytes in a block. The words of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, block: TextBlock, word_mask: np.ndarray) -> None:
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[block.offsets] = False
        self._data = block.data
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, block.offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self._data, self.starts, self.ends)

    def shingles(
        self, size: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every shingle of ``size`` words within a text.

        With ``whole_if_short``, a text with at least one but fewer than ``size`` words forms a single shingle.
        """
        n_words = len(self.starts)
        padded = np.concatenate((self.hashes, np.zeros(size, np.uint64)))
        words_remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(n_words)
        hashes = np.zeros(n_words, np.uint64)
        for step in range(size):
            hashes *= GOLDEN_GAMMA
            np.add(
                hashes,
                padded[step : step + n_words],
                out=hashes,
                where=words_remaining > step,
            )
        is_shingle_start = words_remaining >= size
        if whole_if_short:
            is_shingle_start[self.offsets[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_shingle_start), mix64(hashes[is_shingle_start])


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield (row slice, block) pairs split at text boundaries. A block exceeds its size by less than one text."""
    if len(texts):
        for start, end in pairwise(
            run_offsets(TextBlock(texts).offsets[:-1] // block_bytes).tolist()
        ):
            yield slice(start, end), TextBlock(texts[start:end])


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_blocks(
    func: Callable[..., Fields], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Build a struct column from ``func(block, *extra_cols)``, which returns the field values for a ``TextBlock``."""
    output_schema = arrow_schema(schema)

    @F.arrow_udf(schema)
    def map_blocks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(
                func(block, *(column[row_slice] for column in columns[1:])),
                output_schema,
            )
            for row_slice, block in iter_text_blocks(columns[0])
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return map_blocks(text, *extra_cols)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive ``struct`` expression into columns, replacing existing columns with the same names."""
    temp_name = "_" * max(map(len, df.columns)) + "fields"
    struct_df = df.withColumn(temp_name, with_pushdown_barrier(struct))
    return struct_df.withColumns(
        {
            name: F.col(temp_name)[name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def passthrough_columns(df: DataFrame) -> list[Column]:
    """Prefix the input columns to avoid collisions with internal ones. Unused ones are still pruned from the plan."""
    return [_quoted_col(name).alias(_PASSTHROUGH_PREFIX + name) for name in df.columns]


def passthrough_text() -> Column:
    """Return the input ``text`` column, as aliased by ``passthrough_columns``, cast to string."""
    return _quoted_col(f"{_PASSTHROUGH_PREFIX}text").cast("string")


def restore_passthrough_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the passthrough columns by original name, plus ``added_cols``, which replace any with the same name."""
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    return df.select(
        *(
            _quoted_col(_PASSTHROUGH_PREFIX + name).alias(name)
            for name in names
            if name.lower() not in added_cols
        ),
        *added_cols,
    )


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
