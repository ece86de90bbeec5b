"""Exact substring deduplication across documents, using suffix arrays.

A corpus is too large to suffix-sort in one task, and one row per suffix would be many times its size. The suffix array
is therefore partitioned so that identical windows are colocated; see the ``stretches`` module for terminology.

1. Count anchors to find those that occur in at least two documents. Only their segments can contain duplicates.
2. Shuffle those segments into partitions by anchor.
3. Sort each partition's suffixes by bucket-pointer refinement, which makes identical windows adjacent, and emit
   the windows that also occur in a document with a smaller ``doc_id``.
4. Merge and remove the resulting spans within each block of documents.

Hashes only determine where bytes are compared, so the result is exact. Skew stays low even for a passage in a third of
all documents, because each block deduplicates its segments and the windows of a hot anchor are shuffled individually.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.functions.columns import quoted
from tabwright.llm import arrays
from tabwright.llm.corpus import build_corpus, sanitise_text
from tabwright.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleChannel,
    DistributedKeyCounter,
    group_into_blocks,
)
from tabwright.llm.stretches import TextSegments
from tabwright.llm.suffix_sort import Q, prefix_classes

BLOCK_BYTES = 8 << 20

# Batch sizes, in bytes, for copying and for sorting segments within a task.
COPY_BYTES = 12 << 20
SORT_BYTES = 1 << 18

# An anchor is a hot key if it has more than one segment per this many bytes of an average block.
BYTES_PER_HOT_SEGMENT = 512

# ``starts`` holds the text's byte offsets in ``block``. A record is ``settled`` if its own block already shows that all
# its occurrences duplicate ``doc_id``. Identical windows share a ``lane``, a sub-partition that can be sorted alone.
SEGMENT_FIELDS = {
    "text": pa.binary(),
    "doc_id": pa.int64(),
    "block": pa.int32(),
    "starts": pa.list_(pa.uint32()),
    "settled": pa.bool_(),
    "lane": pa.uint8(),
}
SPAN_FIELDS = {"start": pa.uint32(), "size": pa.uint32()}

RESULT_COLUMNS = {
    "n_bytes": "long",
    "spans": "array<struct<start: long, end: long>>",
    "kept": "binary",
}


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 50,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``(start, end)`` UTF-8
    byte offsets, and the remaining bytes in ``kept``. Substrings are matched against the original input and never cross
    document boundaries; repeats within a single document are retained. With ``whole_characters``, spans are expanded to
    character boundaries so that ``kept`` is valid UTF-8. Columns in ``carry`` pass through in the ``carried`` struct.

    Nothing is removed from null or empty texts, or from those shorter than ``length`` bytes. See ``build_corpus`` for
    how null and duplicate ids are handled.
    """
    if length < Q:
        raise InvalidInput(f"Repeats must be at least {Q} bytes long.")
    corpus = build_corpus(
        docs.select(*map(quoted, dict.fromkeys(["doc_id", "text", *carry])))
    )
    carried = [F.struct(*map(quoted, carry)).alias("carried")] if carry else []
    input_df = corpus.rows.select(
        F.col("doc_id").cast("long"),
        sanitise_text().cast("binary").alias("text"),
        *carried,
    )
    n_blocks = corpus.n_blocks(block_bytes)
    hot_threshold = max(16, corpus.n_bytes // n_blocks // BYTES_PER_HOT_SEGMENT)
    anchor_counter = DistributedKeyCounter(n_blocks)
    segment_channel = ShuffleChannel(SEGMENT_FIELDS, n_blocks)
    span_channel = ShuffleChannel(SPAN_FIELDS, n_blocks)

    def extract_anchors(block):
        segments = TextSegments.find(*arrays.flatten_bytes(block["text"]), length)
        return segments.anchors_once_per_text(), segments.anchor

    def partition_segments(group_key, block, replies):
        # Sort so that byte offsets in a block are consistent across stages and retries, regardless of input row order.
        block = block.sort_by("doc_id")
        block_id = group_key[0].as_py()
        segments = TextSegments.find(*arrays.flatten_bytes(block["text"]), length)
        n_documents, n_segments = anchor_counter.totals(replies, segments.anchor)
        candidates = segments.select(n_documents > 1)
        is_hot = n_segments[n_documents > 1] > hot_threshold
        batches = _build_segment_records(block, block_id, candidates, is_hot, length)
        return pa.concat_tables(
            [
                segment_channel.pack(records, keys % n_blocks, block_id)
                for records, keys in batches
            ]
        )

    def find_repeats(group_key, messages):
        return span_channel.pack(
            *_find_repeated_spans(segment_channel.unpack(messages), length),
            sender=group_key[0].as_py(),
        )

    def remove_block_spans(block, messages):
        return _remove_spans(
            block.sort_by("doc_id"), span_channel.unpack(messages), whole_characters
        )

    blocks = group_into_blocks(input_df, n_blocks)
    anchor_counts = anchor_counter.take(
        blocks, extract_anchors, lambda n_documents, _: n_documents > 1
    )
    partitions = segment_channel.deliver(
        blocks.cogroup(anchor_counts).applyInArrow(partition_segments, MESSAGE_SCHEMA)
    )
    repeated_spans = span_channel.deliver(
        partitions.applyInArrow(find_repeats, MESSAGE_SCHEMA)
    )
    schema_df = input_df.drop("text").withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in RESULT_COLUMNS.items()}
    )
    return blocks.cogroup(repeated_spans).applyInArrow(
        remove_block_spans, schema_df.schema
    )


def strip_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove repeated spans from ``text`` at character boundaries, dropping documents that become empty as a result."""
    other_columns = [name for name in docs.columns if name != "text"]
    deduplicated_df = remove_repeated_spans(
        docs, length, whole_characters=True, carry=other_columns
    )
    retained_df = deduplicated_df.filter(
        (F.length("kept") > 0) | (F.col("n_bytes") == 0)
    )
    return retained_df.select(
        "carried.*", F.col("kept").cast("string").alias("text")
    ).select(*map(quoted, docs.columns))


def _build_segment_records(
    block: pa.Table,
    block_id: int,
    candidates: TextSegments,
    is_hot: np.ndarray,
    length: int,
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield batches of segment records with their partition keys.

    Each distinct text in a batch produces one record for its first document and one ``settled`` record for any others.
    """
    data, _ = arrays.flatten_bytes(block["text"])
    n_bytes = 2 * length * np.where(is_hot, candidates.n_windows, 1)
    for chunk in list(arrays.bounded_slices(n_bytes, COPY_BYTES)) or [slice(0)]:
        segments = candidates.select(chunk).dissolved(is_hot[chunk], data, length)
        texts = segments.texts(data, length)
        doc_ids = block["doc_id"].to_numpy()[segments.row]
        _, text_idx, min_doc_ids = _deduplicate_texts(texts, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[text_idx]

        record_ids = 2 * text_idx + is_duplicate
        order = np.argsort(record_ids)
        run_starts, counts = arrays.find_runs(record_ids[order])
        first_idx = order[run_starts]
        # Known duplicates need no comparison, so salt their keys by block to avoid skew from copies in other blocks.
        keys = np.where(
            is_duplicate[first_idx],
            arrays.mix64(segments.anchor[first_idx], seed=block_id + 1),
            arrays.mix64(segments.anchor[first_idx]),
        )
        records = {
            "text": texts.take(first_idx),
            "doc_id": min_doc_ids[text_idx[first_idx]],
            "block": np.full(len(first_idx), block_id),
            "starts": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(counts),
                pa.array(segments.start[order], pa.uint32()),
            ),
            "settled": is_duplicate[first_idx],
            "lane": keys.astype(np.uint8),
        }
        yield records, keys >> 8


def _deduplicate_texts(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each row's index into them, and the minimum document id per distinct text."""
    encoded = texts.dictionary_encode()
    text_idx = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        text_idx,
        arrays.group_minimum(text_idx, doc_ids, len(encoded.dictionary)),
    )


def _find_repeated_spans(
    records: pa.RecordBatch, length: int
) -> tuple[dict, np.ndarray]:
    """Return the spans in a partition's segments that also occur in an earlier document, and their block ids."""
    records = records.sort_by("lane")
    lane_offsets = np.append(
        arrays.find_runs(records["lane"].to_numpy())[0], len(records)
    )
    _, offsets = arrays.flatten_bytes(records["text"])
    # A segment is a full duplicate except in the first document containing it, which needs a suffix comparison.
    span_starts = np.zeros(len(records), np.int64)
    span_ends = np.diff(offsets)
    for lane_slice in arrays.bounded_slices(np.diff(offsets[lane_offsets]), SORT_BYTES):
        rows = slice(lane_offsets[lane_slice.start], lane_offsets[lane_slice.stop])
        doc_ids = records["doc_id"][rows].to_numpy()
        texts, text_idx, min_doc_ids = _deduplicate_texts(
            records["text"][rows], doc_ids
        )
        match_starts, match_ends = _compare_suffixes(texts, min_doc_ids, length)
        is_first = (doc_ids == min_doc_ids[text_idx]) & ~records["settled"][
            rows
        ].to_numpy(zero_copy_only=False)
        span_starts[rows][is_first], span_ends[rows][is_first] = (
            match_starts[text_idx[is_first]],
            match_ends[text_idx[is_first]],
        )

    record_idx = records["starts"].value_parent_indices().to_numpy()
    is_repeat = (span_starts < span_ends)[record_idx]
    record_idx = record_idx[is_repeat]
    segment_starts = records["starts"].flatten().to_numpy()[is_repeat]
    return {
        "start": segment_starts + span_starts[record_idx],
        "size": (span_ends - span_starts)[record_idx],
    }, records["block"].to_numpy()[record_idx]


def _compare_suffixes(
    texts: pa.Array, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range covered by each text's repeated windows. They all overlap, so the range is contiguous."""
    data, offsets = arrays.flatten_bytes(texts)
    n_windows = np.diff(offsets) - length + 1
    text_idx = arrays.parent_indices(n_windows)
    positions = arrays.concat_ranges(0, n_windows)
    class_ids = prefix_classes(data, offsets[text_idx] + positions, length)
    is_repeat = (
        doc_ids[text_idx]
        > arrays.group_minimum(class_ids, doc_ids[text_idx], len(class_ids))[class_ids]
    )
    text_idx = text_idx[is_repeat]
    positions = positions[is_repeat]
    run_starts, counts = arrays.find_runs(text_idx)
    starts, ends = np.zeros((2, len(texts)), np.int64)
    starts[text_idx[run_starts]], ends[text_idx[run_starts]] = (
        positions[run_starts],
        positions[run_starts + counts - 1] + length,
    )
    return starts, ends


def _remove_spans(
    block: pa.Table, spans: pa.RecordBatch, whole_characters: bool
) -> pa.Table:
    """Remove ``spans`` from a block and return its rows with ``RESULT_COLUMNS`` in place of ``text``."""
    data, offsets = arrays.flatten_bytes(block["text"])
    spans = spans.sort_by("start")
    starts = spans["start"].to_numpy().astype(np.int64)
    ends = starts + spans["size"].to_numpy()
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        while is_continuation[starts].any() or is_continuation[ends].any():
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    rows, starts, ends = _merge_spans(starts, ends, offsets)

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(block)))
    output_lengths = np.diff(offsets) - arrays.slice_sums(ends - starts, span_offsets)
    span_structs = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    result = block.drop_columns(["text", "block"]).append_column(
        "n_bytes", pa.array(np.diff(offsets))
    )
    result = result.append_column(
        "spans", pa.ListArray.from_arrays(span_offsets, span_structs)
    )
    return result.append_column(
        "kept",
        arrays.to_binary_array(
            data[keep_mask], arrays.lengths_to_offsets(output_lengths)
        ),
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted spans that are adjacent or overlap within a document. Returns their row indices, starts and ends."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_new_span], starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
