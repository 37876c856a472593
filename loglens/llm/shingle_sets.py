"""Build compressed shingle sets for a corpus, globally ordered by ascending document frequency.

Shingles that occur in exactly the same documents are interchangeable in any comparison. They are adjacent in the
global order and are stored as a single *run* with a length. Shingles unique to one document are only counted. Two
long near-duplicates therefore compress to a few runs, from which their exact overlap can still be computed.

The corpus is split into blocks. Each block emits one posting per distinct shingle, however many of its documents
contain it, to the bucket that aggregates that shingle. The buckets return partial runs, which each block merges
and lists per document. A ``circle`` identifies a document group: the documents in one block that contain a given
shingle. The lowest group IDs are the single-document groups. A ``parcel`` is a binary payload of packed records.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    find_duplicate_indices,
    ranges,
    run_offsets,
)
from loglens.llm.exchange import (
    batch_of,
    choose_bucket_count,
    sort_deterministically,
    pack_records,
    build_records,
    total_text_bytes,
    unpack_records,
)
from loglens.llm.texts import Fields, TextBlock, arrow_schema, iter_text_blocks

SHUFFLE_BLOCK_BYTES = 4 * 2**20
TEXT_BYTES_PER_BUCKET = 8 * 2**20

_IDENTITY_FIELDS = "doc_id long, text_hash long, n_shingles long"
_DOCUMENTS_FIELD = f"documents array<struct<{_IDENTITY_FIELDS}, circles array<int>>>"
_POSTINGS_SCHEMA = f"bucket int, block long, parcel binary, {_DOCUMENTS_FIELD}"
_PARTIAL_RUNS_SCHEMA = f"block long, parcel binary, {_DOCUMENTS_FIELD}"
_SETS_SCHEMA = f"{_IDENTITY_FIELDS}, runs array<struct<frequency long, anchor long, holders long, length long, rest long>>"
_POSTING_DTYPE = np.dtype(
    [("shingle", "<u8"), ("circle", "<i4"), ("first", "<i4"), ("n_holders", "<i4")]
)
_PARTIAL_RUN_DTYPE = np.dtype(
    [
        ("holders", "<u8"),
        ("circle", "<i4"),
        ("frequency", "<i8"),
        ("anchor", "<i8"),
        ("length", "<i4"),
    ]
)


def build_ordered_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and the ``runs`` it shares with other rows.

    Runs are globally ordered by ``frequency`` (the document frequency of their shingles), ``anchor`` (the ID of
    the first row containing them) and ``holders`` (a hash of all rows containing them). ``rest`` is the run's
    ``length`` plus the lengths of the row's later runs.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_buckets = choose_bucket_count(
        texts, total_text_bytes(texts), TEXT_BYTES_PER_BUCKET
    )
    postings_schema, partial_runs_schema, sets_schema = map(
        arrow_schema, (_POSTINGS_SCHEMA, _PARTIAL_RUNS_SCHEMA, _SETS_SCHEMA)
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, _ in iter_text_blocks(batch["text"], SHUFFLE_BLOCK_BYTES):
                for fields in _emit_postings(
                    batch[row_slice], shingle_words, n_buckets
                ):
                    yield batch_of(postings_schema, fields)

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(batches):
            bucket = pa.Table.from_batches(bucket_batches)
            yield batch_of(partial_runs_schema, _find_runs(bucket))
            for doc_batch in (
                bucket.select(["block", "documents"]).drop_null().to_batches()
            ):
                yield batch_of(
                    partial_runs_schema,
                    {"block": doc_batch["block"], "documents": doc_batch["documents"]},
                )

    def build_block_sets(block: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(_merge_partial_runs(block), sets_schema)

    indexed_df = sort_deterministically(texts).withColumns(
        {"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
    )
    shuffled_df = indexed_df.mapInArrow(
        build_postings, _POSTINGS_SCHEMA
    ).repartitionById(n_buckets, "bucket")
    return (
        shuffled_df.mapInArrow(aggregate_bucket, _PARTIAL_RUNS_SCHEMA)
        .groupBy("block")
        .applyInArrow(build_block_sets, _SETS_SCHEMA)
    )


def _emit_postings(
    rows: pa.RecordBatch, shingle_words: int, n_buckets: int
) -> Iterator[Fields]:
    """Yield the packed postings of a block's distinct shingles, then its documents with their group IDs."""
    words = TextBlock(pc.ascii_lower(rows["text"])).words
    first_words, shingles = words.shingles(shingle_words, whole_if_short=True)
    doc_indices = words.text[first_words].astype(np.int32)

    # Few shingles repeat within a block, so sort only those to find the documents that contain them.
    dup_indices = find_duplicate_indices(shingles)
    singleton_shingles = np.delete(shingles, dup_indices)
    singleton_docs = np.delete(doc_indices, dup_indices)
    dup_indices = dup_indices[np.argsort(shingles[dup_indices], kind="stable")]
    dup_indices = dup_indices[
        run_start_mask(shingles[dup_indices], doc_indices[dup_indices])
    ]
    posting_docs = doc_indices[dup_indices]
    offsets = run_offsets(shingles[dup_indices])
    starts = offsets[:-1]
    doc_counts = np.diff(offsets)
    signatures = sum_segments(mix64(posting_docs), offsets, np.uint64)
    _, first_indices, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )

    distinct_shingles = np.concatenate(
        (singleton_shingles, shingles[dup_indices[starts]])
    )
    postings = build_records(
        _POSTING_DTYPE,
        shingle=distinct_shingles,
        circle=np.concatenate((singleton_docs, len(rows) + group_ids)),
        first=np.concatenate((singleton_docs, posting_docs[starts])),
        n_holders=np.concatenate((np.ones_like(singleton_docs), doc_counts)),
    )
    bucket_ids, payloads = pack_records(
        distinct_shingles.astype(np.uint32) % n_buckets, postings
    )
    block_id = rows["row"].to_numpy()[:1]
    yield {
        "bucket": bucket_ids,
        "block": block_id.repeat(len(bucket_ids)),
        "parcel": payloads,
    }

    member_docs = np.concatenate(
        (
            np.arange(len(rows)),
            posting_docs[ranges(starts[first_indices], doc_counts[first_indices])],
        )
    )
    member_groups = np.concatenate(
        (
            np.arange(len(rows)),
            len(rows)
            + offsets_to_segment_ids(lengths_to_offsets(doc_counts[first_indices])),
        )
    )
    documents = {
        "doc_id": rows["doc_id"],
        "text_hash": rows["text_hash"],
        "n_shingles": np.bincount(
            np.concatenate((singleton_docs, posting_docs)), minlength=len(rows)
        ),
        "circles": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(member_docs)),
            member_groups[np.argsort(member_docs)],
        ),
    }
    documents_array = pa.ListArray.from_arrays(
        [0, len(rows)], pa.record_batch(documents).to_struct_array()
    )
    yield {
        "bucket": mix64(block_id) % n_buckets,
        "block": block_id,
        "documents": documents_array,
    }


def _find_runs(bucket: pa.Table) -> Fields:
    """Return partial runs for each block, counting this bucket's shingles in every run that occurs in the block."""
    postings, n_postings = unpack_records(bucket["parcel"], _POSTING_DTYPE)
    shingles = postings["shingle"]
    doc_counts = postings["n_holders"]
    is_shared = doc_counts > 1
    is_shared[find_duplicate_indices(shingles)] = True
    shared_indices = np.flatnonzero(is_shared)
    shared_indices = shared_indices[np.argsort(shingles[shared_indices])]

    block_ids = bucket["block"].to_numpy().repeat(n_postings)[shared_indices]
    group_ids = postings["circle"][shared_indices]
    first_rows = block_ids + postings["first"][shared_indices]
    offsets = run_offsets(shingles[shared_indices])
    shingle_ids = offsets_to_segment_ids(offsets)
    doc_set_hashes = sum_segments(
        mix64(mix64(block_ids) + group_ids.astype(np.uint64)), offsets, np.uint64
    )

    _, first_indices, lengths = np.unique(
        doc_set_hashes[shingle_ids] + mix64(block_ids),
        return_index=True,
        return_counts=True,
    )
    partial_runs = build_records(
        _PARTIAL_RUN_DTYPE,
        holders=doc_set_hashes[shingle_ids[first_indices]],
        circle=group_ids[first_indices],
        frequency=sum_segments(doc_counts[shared_indices], offsets)[
            shingle_ids[first_indices]
        ],
        anchor=np.minimum.reduceat(first_rows, offsets[:-1])[
            shingle_ids[first_indices]
        ],
        length=lengths,
    )
    anchor_order = np.argsort(partial_runs["anchor"])
    target_blocks, payloads = pack_records(
        block_ids[first_indices[anchor_order]], partial_runs[anchor_order]
    )
    return {"block": target_blocks, "parcel": payloads}


def _merge_partial_runs(block: pa.Table) -> Fields:
    """Merge a block's partial runs from all buckets and assign each document its groups' runs in global order."""
    partial_runs, _ = unpack_records(block["parcel"], _PARTIAL_RUN_DTYPE)
    doc_set_hashes, first_indices, run_ids = np.unique(
        partial_runs["holders"].view(np.int64), return_index=True, return_inverse=True
    )
    runs = {
        "frequency": partial_runs["frequency"][first_indices],
        "anchor": partial_runs["anchor"][first_indices],
        "holders": doc_set_hashes,
        "length": np.bincount(run_ids, partial_runs["length"]).astype(np.int64),
    }
    rank = np.argsort(np.lexsort((runs["anchor"], runs["frequency"])))
    group_ids = partial_runs["circle"][first_indices]
    group_order = np.argsort(group_ids)

    documents = pa.RecordBatch.from_struct_array(
        block["documents"].combine_chunks().flatten()
    )
    member_groups = documents["circles"].flatten().to_numpy()
    starts, ends = (
        np.searchsorted(group_ids[group_order], member_groups, side)
        for side in ("left", "right")
    )
    doc_indices = np.repeat(
        documents["circles"].value_parent_indices().to_numpy(), ends - starts
    )
    doc_run_ids = group_order[ranges(starts, ends - starts)]
    doc_run_ids = doc_run_ids[np.argsort(doc_indices * len(rank) + rank[doc_run_ids])]

    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(documents)))
    cumulative_lengths = lengths_to_offsets(runs["length"][doc_run_ids])
    run_fields = {name: column[doc_run_ids] for name, column in runs.items()}
    run_fields["rest"] = (
        cumulative_lengths[offsets[doc_indices + 1]] - cumulative_lengths[:-1]
    )
    identity_fields = {
        name: documents[name] for name in ("doc_id", "text_hash", "n_shingles")
    }
    return identity_fields | {
        "runs": pa.ListArray.from_arrays(
            offsets, pa.record_batch(run_fields).to_struct_array()
        )
    }
