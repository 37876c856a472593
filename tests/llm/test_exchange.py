"""Tests that packing groups records by destination and preserves their contents and order at any payload size."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm.exchange import (
    MIN_RECORDS_TO_COMPRESS,
    pack_records,
    build_records,
    unpack_records,
)

RECORD_DTYPE = np.dtype([("address", "<u8"), ("number", "<i4")])


def make_addressed_records(addresses):
    return build_records(
        RECORD_DTYPE, address=addresses, number=np.arange(len(addresses))
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2 * MIN_RECORDS_TO_COMPRESS), max_size=12),
    st.integers(0, 12),
)
def test_unpacks_mixed_uncompressed_compressed_and_null_payloads(sizes, split_index):
    addresses = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(sizes)), np.array(sizes, int))
    )
    records = make_addressed_records(addresses)
    distinct_addresses, payloads = pack_records(addresses, records)
    unpacked, counts = unpack_records(
        pa.chunked_array(
            [payloads[:split_index], payloads[split_index:], pa.nulls(1, pa.binary())]
        ),
        RECORD_DTYPE,
    )
    assert distinct_addresses.tolist() == [
        address for address, size in enumerate(sizes) if size
    ]
    assert counts.tolist() == [*filter(None, sizes), 0]
    assert unpacked.tolist() == sorted(records.tolist())


def test_single_record_has_one_byte_overhead_and_large_payloads_are_compressed():
    unique_addresses = np.arange(1000)
    repeated_addresses = np.zeros(1000, int)
    assert {
        len(payload)
        for payload in pack_records(
            unique_addresses, make_addressed_records(unique_addresses)
        )[1].to_pylist()
    } == {RECORD_DTYPE.itemsize + 1}
    assert (
        pack_records(repeated_addresses, make_addressed_records(repeated_addresses))[
            1
        ].nbytes
        < 1000
    )
