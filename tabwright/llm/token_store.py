"""Sharded binary storage for token ids, with an index for constant-time document lookup.

A store is a folder of little-endian files:

- ``shard-N.ids``: raw token ids, in ascending ``doc_id`` order across shards; 16 bits each if they fit, otherwise 32.
- ``shard-N.keys``: the shard's 64-bit ``doc_id`` values, used to list the store's documents.
- ``index-N.mph``: for the keys that hash to partition N, an 8-byte length prefix, a minimal perfect hash function, and
  an ``INDEX_ENTRY_DTYPE`` record in each key's slot. The fingerprint is used to reject keys that are not in the store.
- ``manifest.json``: the token id width, shard sizes and index partitions. It is written last.
"""

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.errors import MissingArtifactError
from tabwright.functions.hashing import bucket
from tabwright.llm import arrays, task_files
from tabwright.llm.corpus import build_corpus, get_shuffle_partitions
from tabwright.llm.perfect_hash import PerfectHash
from tabwright.llm.tokens import ID_TYPE, DocumentEncoder
from tabwright.runtime import create_small_df, staged

SHARD_TEXT_BYTES = 64 << 20
KEYS_PER_PARTITION = 250_000
BATCH_IDS = 1 << 21

# The seed of Spark's ``xxhash64``, which assigns keys to index partitions.
SPARK_HASH_SEED = 42

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<i4")]
)
LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> "TokenStore":
    """Encode every document, append ``end_id``, and write a store to the new folder ``path``.

    Null or empty text is stored as just ``end_id``. See ``build_corpus`` for how null and duplicate ids are handled.
    """
    spark = docs.sparkSession
    folder = task_files.prepare_output_folder(spark, path)
    corpus = build_corpus(docs.select("doc_id", "text"))
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    id_bytes = 2 if encoder.highest_id < 2**16 else 4
    n_shards = max(
        math.ceil(corpus.n_bytes / shard_text_bytes),
        spark.sparkContext.defaultParallelism,
    )
    n_partitions = max(
        math.ceil(corpus.n_rows / KEYS_PER_PARTITION), get_shuffle_partitions(spark)
    )

    def write_shard(batches):
        shard = TaskContext.get().partitionId()
        n_written = 0
        with (
            task_files.create_file(_shard_file(folder, shard, "ids")) as id_file,
            task_files.create_file(_shard_file(folder, shard, "keys")) as key_file,
        ):
            for doc_ids, token_ids, offsets in encoder.encode(batches):
                id_file.write(token_ids.astype(f"<u{id_bytes}"))
                key_file.write(doc_ids.to_numpy().astype("<i8"))
                yield _build_locations_batch(
                    doc_ids,
                    np.full(len(doc_ids), shard),
                    n_written + offsets[:-1],
                    np.diff(offsets),
                )
                n_written += len(token_ids)

    def write_index(group_key, locations):
        keys = locations["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        slots = perfect_hash(keys)
        header = perfect_hash.to_bytes()
        entries["fingerprint"][slots] = arrays.mix64(keys)
        for name in ("offset", "n_tokens", "shard"):
            entries[name][slots] = locations[name].to_numpy()
        with task_files.create_file(_index_file(folder, group_key[0].as_py())) as file:
            file.writelines(
                [len(header).to_bytes(8, "little"), header, entries.tobytes()]
            )
        return pa.table({"part": [group_key[0]]})

    sorted_df = corpus.texts.repartitionByRange(
        n_shards, "doc_id"
    ).sortWithinPartitions("doc_id")
    locations_df = staged(sorted_df.mapInArrow(write_shard, LOCATIONS_SCHEMA))
    partitions = locations_df.withColumn(
        "part", bucket(["doc_id"], n_partitions)
    ).groupBy("part")
    # Both lists have only one entry per file, so they are safe to collect.
    manifest = {
        "id_bytes": id_bytes,
        "shard_tokens": sorted(
            map(list, locations_df.groupBy("shard").sum("n_tokens").collect())
        ),
        "n_parts": n_partitions,
        "filled_parts": sorted(
            row.part
            for row in partitions.applyInArrow(write_index, "part int").collect()
        ),
    }
    filesystem.write_text(spark, f"{folder}/manifest.json", json.dumps(manifest))
    return TokenStore.open(spark, folder)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``shard_starts`` maps each non-empty shard to its global token offset."""

    folder: str
    id_bytes: int
    shard_starts: dict[int, int]
    n_parts: int
    filled_parts: frozenset[int]
    _loaded: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        if not filesystem.exists(spark, f"{path}/manifest.json"):
            raise MissingArtifactError(f"There is no complete token store at {path}.")
        manifest = json.loads(filesystem.read_text(spark, f"{path}/manifest.json"))
        sizes = dict(manifest["shard_tokens"])
        starts = dict(
            zip(
                sizes,
                arrays.lengths_to_offsets(
                    np.array(list(sizes.values()), np.int64)
                ).tolist(),
            )
        )
        folder = filesystem.qualify_path(spark, path)
        return cls(
            folder,
            manifest["id_bytes"],
            starts,
            manifest["n_parts"],
            frozenset(manifest["filled_parts"]),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        Runs without Spark, for use in data loaders. Index partitions are cached in memory on first access.
        """
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), SPARK_HASH_SEED
        )
        partition = int.from_bytes(digest, signed=True) % self.n_parts
        if partition not in self._loaded:
            self._loaded[partition] = self._read_index(partition)
        for location in _lookup_locations(
            *self._loaded[partition], np.array([doc_id])
        ).to_pylist():
            return self._read_ids(
                location["shard"],
                np.array([location["offset"]]),
                np.array([location["n_tokens"]]),
            )
        return None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""

        def read_keys(batches):
            for shard in (
                shard for batch in batches for shard in batch["shard"].to_pylist()
            ):
                with task_files.open_file(
                    _shard_file(self.folder, shard, "keys")
                ) as file:
                    yield pa.record_batch({"doc_id": np.frombuffer(file.read(), "<i8")})

        return create_small_df(spark, zip(self.shard_starts), "shard int").mapInArrow(
            read_keys, "doc_id long"
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for the requested documents.

        Null and unknown keys are skipped, and duplicate keys produce a single row.
        """

        def locate_documents(group_key, requested):
            return pa.table(
                _lookup_locations(
                    *self._read_index(group_key[0].as_py()),
                    requested["doc_id"].to_numpy(),
                )
            )

        def read_documents(batches):
            for batch in batches:
                shards, offsets, counts = (
                    batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
                )
                for run_start, n_rows in zip(*arrays.find_runs(shards)):
                    for chunk in arrays.bounded_slices(
                        counts[run_start : run_start + n_rows], BATCH_IDS
                    ):
                        rows = slice(run_start + chunk.start, run_start + chunk.stop)
                        shard = int(shards[run_start])
                        token_ids = self._read_ids(shard, offsets[rows], counts[rows])
                        columns = {
                            "doc_id": batch["doc_id"][rows],
                            "start": self.shard_starts[shard] + offsets[rows],
                        }
                        payload = arrays.to_binary_array(
                            token_ids, arrays.lengths_to_offsets(counts[rows])
                        )
                        yield pa.record_batch(
                            {**columns, "n_tokens": counts[rows], "ids": payload}
                        )

        distinct_keys_df = (
            keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        )
        partitions = distinct_keys_df.withColumn(
            "part", bucket(["doc_id"], self.n_parts)
        ).groupBy("part")
        locations_df = partitions.applyInArrow(locate_documents, LOCATIONS_SCHEMA)
        n_tasks = max(
            len(self.shard_starts), get_shuffle_partitions(keys_df.sparkSession)
        )
        clustered_df = locations_df.repartition(
            n_tasks, "shard", F.shiftright("offset", 18)
        )
        return clustered_df.sortWithinPartitions("shard", "offset").mapInArrow(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _read_index(self, partition: int) -> tuple[PerfectHash, np.ndarray]:
        if partition not in self.filled_parts:
            return PerfectHash.build(np.zeros(0, np.int64)), np.zeros(
                0, INDEX_ENTRY_DTYPE
            )
        with task_files.open_file(_index_file(self.folder, partition)) as file:
            perfect_hash = PerfectHash.from_bytes(
                file.read(int.from_bytes(file.read(8), "little"))
            )
            return perfect_hash, np.frombuffer(file.read(), INDEX_ENTRY_DTYPE)

    def _read_ids(
        self, shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Read the token ids of documents given in file order, coalescing contiguous ranges into a single read."""
        gaps = offsets - arrays.lengths_to_offsets(counts)[:-1]
        run_starts, _ = arrays.find_runs(gaps)
        with task_files.open_file(_shard_file(self.folder, shard, "ids")) as file:
            byte_ranges = zip(
                np.add.reduceat(counts, run_starts) * self.id_bytes,
                offsets[run_starts] * self.id_bytes,
            )
            data = b"".join(
                file.read_at(size, position) for size, position in byte_ranges
            )
        return np.frombuffer(data, f"<u{self.id_bytes}", counts.sum()).astype(ID_TYPE)


def _lookup_locations(
    perfect_hash: PerfectHash, entries: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    slots = perfect_hash(keys)
    keys = keys[slots >= 0]
    matches = entries[slots[slots >= 0]]
    is_stored = matches["fingerprint"] == arrays.mix64(keys)
    matches = matches[is_stored]
    return _build_locations_batch(
        keys[is_stored], matches["shard"], matches["offset"], matches["n_tokens"]
    )


def _build_locations_batch(
    doc_ids, shards: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        shards.astype(np.int32),
        offsets.astype(np.int64),
        counts.astype(np.int64),
    ]
    return pa.record_batch(columns, ["doc_id", "shard", "offset", "n_tokens"])


def _shard_file(folder: str, shard: int, extension: str) -> str:
    return f"{folder}/shard-{shard:06d}.{extension}"


def _index_file(folder: str, partition: int) -> str:
    return f"{folder}/index-{partition:06d}.mph"
