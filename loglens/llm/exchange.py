"""Helpers for shuffling many small records as packed payloads: one compressed row per sender and destination.

One row per shingle or suffix would cost many times its content in framing, sorting and conversion overhead. Payloads
shrink as the number of destinations grows. Those too small to compress are packed and unpacked in bulk, so
even with millions of destinations a record costs about as much as a standalone row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import run_offsets
from loglens.llm.texts import Fields

MIN_RECORDS_TO_COMPRESS = 16
# The first byte of a payload marks its records as uncompressed (_PLAIN) or compressed (_SEALED).
_PLAIN, _SEALED = b"p", b"s"


def sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces exactly the same payloads."""
    return df.sortWithinPartitions(*df.columns)


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_bucket_count(df: DataFrame, total_size: float, bucket_size: int) -> int:
    """Return a bucket count large enough for ``total_size``, and at least the number of shuffle partitions."""
    return max(get_shuffle_partitions(df), int(total_size // bucket_size) + 1)


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a record array from one array per field."""
    return np.rec.fromarrays([fields[name] for name in dtype.names], dtype=dtype)


def pack_records(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations and a payload for each. Record order is preserved within a payload."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    offsets = run_offsets(destinations[order])
    starts, ends, records = offsets[:-1], offsets[1:], records.take(order)

    tagged_bytes = np.insert(
        np.frombuffer(records, np.uint8), starts * records.itemsize, ord(_PLAIN)
    )
    byte_offsets = offsets * records.itemsize + np.arange(len(offsets))
    uncompressed = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tagged_bytes)],
    )
    should_compress = ends - starts >= MIN_RECORDS_TO_COMPRESS
    compressed = pa.array(
        [
            _SEALED + body
            for body in compress_records(
                records, starts[should_compress], ends[should_compress]
            )
        ],
        pa.large_binary(),
    )
    return destinations[order[starts]], pc.replace_with_mask(
        uncompressed, should_compress, compressed
    ).cast(pa.binary())


def compress_records(
    records: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Compress each slice of ``records``, transposing it into byte planes first for a better compression ratio."""
    record_bytes = np.frombuffer(records, np.uint8).reshape(-1, records.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(record_bytes[start:end].T.copy())
        for start, end in zip(starts, ends, strict=True)
    ]


def decompress_records(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress one slice of records produced by ``compress_records``."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return planes.T.copy().view(dtype)[:, 0]


def unpack_records(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all payloads and the record count of each. Null payloads count as empty."""
    buffer = bytearray()
    counts = [np.empty(0, np.int64)]
    for chunk in payloads.cast(pa.large_binary()).fill_null(_PLAIN).chunks:
        is_compressed, bodies = pc.starts_with(chunk, _SEALED), pc.binary_replace_slice(
            chunk, 0, 1, b""
        )
        decompressed = [
            decompress_records(body, dtype).tobytes()
            for body in bodies.filter(is_compressed).to_pylist()
        ]
        raw_bodies = pc.replace_with_mask(
            bodies, is_compressed, pa.array(decompressed, pa.large_binary())
        )
        sizes = pc.binary_length(raw_bodies).to_numpy()
        buffer += memoryview(raw_bodies.buffers()[2] or b"")[: sizes.sum()]
        counts.append(sizes // dtype.itemsize)
    return np.frombuffer(buffer, dtype), np.concatenate(counts)


def batch_of(schema: pa.Schema, fields: Fields) -> pa.RecordBatch:
    """Build a record batch from ``fields``, filling the remaining fields of ``schema`` with nulls."""
    n_rows = len(next(iter(fields.values())))
    columns = {
        field.name: fields.get(field.name, pa.nulls(n_rows, field.type))
        for field in schema
    }
    return pa.RecordBatch.from_pydict(columns, schema)
