"""Batched shuffling of billions of small records between blocks of documents.

A Spark row is several times larger than a fingerprint, so all records sent from one block to another are batched
into one compressed message row. ``DistributedKeyCounter`` uses this to find which of a block's keys occur elsewhere.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tabwright.functions.hashing import bucket
from tabwright.llm.arrays import mix64, find_runs

MESSAGE_SCHEMA = "address int, parcel binary"

# Above this many blocks, direct messages would hold few records each, so they are combined in a two-stage shuffle.
MAX_DIRECT_BLOCKS = 2048


def group_into_blocks(docs: DataFrame, n_blocks: int) -> GroupedData:
    """Group documents by a hash of their id. Reusing the result within a query does not repeat the shuffle."""
    return docs.withColumn("block", bucket(["doc_id"], n_blocks)).groupBy("block")


@dataclass(frozen=True)
class ShuffleChannel:
    """Routes records with the given fields to destination blocks numbered from 0."""

    fields: dict[str, pa.DataType]
    n_blocks: int

    def pack(self, records: dict, to: np.ndarray, sender: int) -> pa.Table:
        """Serialise records into ``MESSAGE_SCHEMA`` rows for delivery to the blocks in ``to``."""
        batch = pa.record_batch({**records, "to": to}, schema=self._schema)
        if self.n_blocks <= MAX_DIRECT_BLOCKS:
            return _serialize_messages(batch, to)
        grid_width = math.isqrt(self.n_blocks)
        return _serialize_messages(
            batch, to // grid_width * grid_width + sender % grid_width
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Group messages by destination block."""

        def forward(relay_messages):
            records = self.unpack(relay_messages)
            return _serialize_messages(records, records["to"].to_numpy())

        if self.n_blocks > MAX_DIRECT_BLOCKS:
            messages = messages.groupBy("address").applyInArrow(forward, MESSAGE_SCHEMA)
        return messages.groupBy("address")

    def unpack(self, messages: pa.Table) -> pa.RecordBatch:
        """Deserialise a group of delivered messages. Record order is not guaranteed."""
        schema = self._schema
        decompress = zstandard.ZstdDecompressor().decompress
        batches = [
            pa.ipc.read_record_batch(decompress(payload.as_buffer()), schema)
            for payload in messages["parcel"]
        ]
        return (
            pa.concat_batches(batches)
            if batches
            else pa.RecordBatch.from_pylist([], schema)
        )

    @property
    def _schema(self) -> pa.Schema:
        return pa.schema({**self.fields, "to": pa.int32()})


def _serialize_messages(records: pa.RecordBatch, addresses: np.ndarray) -> pa.Table:
    order = np.argsort(addresses, kind="stable")
    records, addresses = records.take(order), addresses[order]
    starts, sizes = find_runs(addresses)
    compress = zstandard.ZstdCompressor().compress
    payloads = [
        compress(records.slice(start, size).serialize())
        for start, size in zip(starts, sizes)
    ]
    return pa.table(
        {
            "address": pa.array(addresses[starts], pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


class DistributedKeyCounter:
    """Computes two global counts per 64-bit key and sends each block the totals for its own keys.

    Blocks pre-aggregate before the shuffle, so even a hot key produces only one record per block. Keys are hashed to
    a reducer block and a 32-bit fingerprint, so collisions can cause overcounting but never undercounting.
    """

    def __init__(self, n_blocks: int):
        self.n_blocks = n_blocks
        fields = {
            "sender": pa.int32(),
            "fingerprint": pa.uint32(),
            "first": pa.uint32(),
            "second": pa.uint32(),
        }
        self._channel = ShuffleChannel(fields, n_blocks)

    def take(
        self,
        blocks: GroupedData,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> GroupedData:
        """Count keys and return replies to cogroup with ``blocks``, for keys whose two totals satisfy ``predicate``."""

        def count_local_keys(group_key, block):
            first, second = extract_keys(block)
            tagged_keys = np.sort(
                np.concatenate(
                    [self._shorten(first) << 1, self._shorten(second) << 1 | 1]
                )
            )
            starts, sizes = find_runs(tagged_keys >> 1)
            keys = tagged_keys[starts] >> 1
            n_second = np.add.reduceat(tagged_keys & 1, starts)
            return self._pack(
                group_key,
                keys.astype(np.uint32),
                sizes - n_second,
                n_second,
                to=keys >> 32,
            )

        def merge_counts(group_key, messages):
            sender, fingerprints, first, second, _ = (
                field.to_numpy() for field in self._channel.unpack(messages)
            )
            _, key_indices = np.unique(fingerprints, return_inverse=True)
            first, second = (
                np.bincount(key_indices, counts)[key_indices]
                for counts in (first, second)
            )
            mask = predicate(first, second)
            return self._pack(
                group_key,
                fingerprints[mask],
                first[mask],
                second[mask],
                to=sender[mask],
            )

        partial_counts = self._channel.deliver(
            blocks.applyInArrow(count_local_keys, MESSAGE_SCHEMA)
        )
        return self._channel.deliver(
            partial_counts.applyInArrow(merge_counts, MESSAGE_SCHEMA)
        )

    def totals(
        self, replies: pa.Table, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up both totals for each of a block's keys, defaulting to 0 for keys without a reply."""
        sender, fingerprints, first, second, _ = (
            field.to_numpy() for field in self._channel.unpack(replies)
        )
        reply_keys = sender.astype(np.int64) << 32 | fingerprints
        indices = (
            pc.index_in(self._shorten(keys), pa.array(reply_keys))
            .fill_null(len(reply_keys))
            .to_numpy()
        )
        return np.append(first, 0)[indices], np.append(second, 0)[indices]

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(keys)
        return ((hashes >> 32) % self.n_blocks << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _pack(
        self,
        group_key: tuple,
        fingerprints: np.ndarray,
        *count_arrays: np.ndarray,
        to: np.ndarray
    ) -> pa.Table:
        sender = group_key[0].as_py()
        first, second = (
            np.minimum(counts, 2**32 - 1).astype(np.uint32) for counts in count_arrays
        )
        records = {
            "sender": np.full(len(to), sender),
            "fingerprint": fingerprints,
            "first": first,
            "second": second,
        }
        return self._channel.pack(records, to, sender)
