"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and decoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.llm import arrays
from tabwright.llm.corpus import sanitise_text
from tabwright.llm.double_array import DoubleArrayTrie

# SentencePiece's space marker, and its penalty for out-of-vocabulary characters relative to the lowest piece score.
SPACE_MARKER = "\u2581"
FALLBACK_PENALTY = 10.0

SLICE_BYTES = 4 << 20
LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer that selects the sequence of pieces with the highest total log probability.

    The trie stores literal spaces instead of the marker, so a marker in the input round-trips through byte fallback.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: list[bytes]
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load a ``.model`` file, which must use byte fallback and must not normalise text.

        A BPE model's scores are ranks, which are converted to log probabilities using Zipf's law. This makes its
        vocabulary usable, although words may be segmented differently than by its merge rules.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(sp.get_piece_size())
        probe = "\uff21\ufb01  A\te\u0301 "
        byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if sp.unk_id() in byte_ids or not sp.normalize(probe).endswith(
            probe.replace(" ", SPACE_MARKER)
        ):
            raise InvalidInput(
                f"{path} must have byte fallback and leave texts as they are."
            )

        surfaces = [
            (
                b""
                if sp.is_control(i)
                else sp.id_to_piece(i).replace(SPACE_MARKER, " ").encode()
            )
            for i in ids
        ]
        surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        if any(b" " in surfaces[i].lstrip(b" ") for i in normal_ids):
            raise InvalidInput(f"{path} has pieces that span several words.")
        scores = np.zeros(len(ids))
        scores[normal_ids] = log_probabilities(
            np.array([sp.get_score(i) for i in normal_ids])
        )
        trie = DoubleArrayTrie.build({surfaces[i]: i for i in normal_ids})
        return cls(
            trie, scores, byte_ids, surfaces, adds_space=sp.normalize("a") != "a"
        )

    def encode(
        self, docs: DataFrame, source: str = "text", target: str = "ids"
    ) -> DataFrame:
        """Encode the ``source`` column into token ids in ``target``. Null or empty text produces an empty array."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._encode, _slice_batches(batches))

        return docs.withColumn(target, encode(self._spaced(source)))

    def decode(
        self, docs: DataFrame, source: str = "ids", target: str = "text"
    ) -> DataFrame:
        """Decode the token ids in ``source`` into text in ``target``. Decoding the output of ``encode`` is lossless.

        Null arrays, null ids and control ids decode to an empty string, invalid UTF-8 is replaced with U+FFFD, and an
        id outside the vocabulary raises an error.
        """

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in arrays.bounded_slices(
                    id_lists.value_lengths().to_numpy(), SLICE_BYTES
                ):
                    yield self._decode(id_lists[rows])

        return docs.withColumn(
            target, decode(F.coalesce(F.col(source).cast("array<int>"), F.array()))
        )

    def round_trip(self, source: str = "text") -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, transferring the ids to the JVM only once."""

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(self._encode, _slice_batches(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

        return round_trip(self._spaced(source))

    def _spaced(self, source: str) -> Column:
        """Prepend a space to non-empty text if the model uses a dummy prefix."""
        text = sanitise_text(source)
        return (
            F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))
            if self.adds_space
            else text
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts, tokenizing each distinct word (with its leading spaces) once, as pieces never span words."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = (
            np.diff(
                (data == ord(" ")).view(np.int8), prepend=np.int8(0), append=np.int8(0)
            )
            > 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        chunks = list(arrays.text_slices(words.dictionary, LATTICE_BYTES)) or [slice(0)]
        ids, counts = map(
            np.concatenate,
            zip(*(self._best_paths(words.dictionary[chunk]) for chunk in chunks)),
        )
        codes = words.indices.to_numpy()
        values = ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(counts)[codes], counts[codes]
            )
        ]
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(counts[codes])[
                np.searchsorted(boundaries, offsets)
            ],
            values,
        )

    def _best_paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised Viterbi search over all words. Returns the concatenated ids and the token count per word."""
        data, offsets = arrays.flatten_bytes(words)
        word_idx = arrays.parent_indices(np.diff(offsets))
        starts, lengths, ids, scores = self._lattice(data, offsets[1:][word_idx])
        # A word has a node before each byte and one after the last. Edges from the same depth never share a target.
        depth = (starts - offsets[word_idx[starts]]).astype(
            np.min_scalar_type(np.diff(offsets).max(initial=0))
        )
        order = np.argsort(depth, kind="stable")
        sources = (starts + word_idx[starts])[order]
        ids = ids[order]
        scores = scores[order]
        targets = sources + lengths[order]
        first_nodes = offsets + np.arange(len(offsets))

        best_scores = np.full(first_nodes[-1], -np.inf)
        backpointers = np.full(first_nodes[-1], -1)
        best_scores[first_nodes[:-1]] = 0
        for first_edge, n_edges in zip(*arrays.find_runs(depth[order])):
            edges = slice(first_edge, first_edge + n_edges)
            path_scores = best_scores[sources[edges]] + scores[edges]
            improved = np.flatnonzero(path_scores > best_scores[targets[edges]])
            updated_nodes = targets[edges][improved]
            best_scores[updated_nodes], backpointers[updated_nodes] = (
                path_scores[improved],
                first_edge + improved,
            )

        on_path = np.zeros(len(best_scores), bool)
        nodes = first_nodes[1:] - 1
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = sources[backpointers[nodes]]
        return ids[backpointers[on_path]], arrays.slice_sums(on_path, first_nodes)

    def _lattice(self, data: np.ndarray, word_ends: np.ndarray) -> list[np.ndarray]:
        """Return the start, length, id and score of every lattice edge: matching pieces and byte fallbacks."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unmatched_bytes = np.zeros(len(data), np.int64)
        unmatched_bytes[char_starts] = np.diff(char_starts, append=len(data))
        edges = []
        for starts, length, ids in self.trie.matches(
            data, char_starts, word_ends[char_starts]
        ):
            edges.append((starts, np.full(len(starts), length), ids, self.scores[ids]))
            unmatched_bytes[starts[unmatched_bytes[starts] == length]] = 0
        unmatched = np.flatnonzero(unmatched_bytes)
        starts = arrays.concat_ranges(unmatched, unmatched_bytes[unmatched])
        scores = np.where(
            unmatched_bytes[starts] > 0, self.scores.min() - FALLBACK_PENALTY, 0
        )
        edges.append(
            (
                starts,
                np.ones(len(starts), np.int64),
                self.byte_ids[data[starts]],
                scores,
            )
        )
        return [np.concatenate(field) for field in zip(*edges)]

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten()
        ids = values.fill_null(0).to_numpy()
        is_valid = values.is_valid().to_numpy(zero_copy_only=False)
        if np.any((ids < 0) | (ids >= len(self.surfaces))):
            raise InvalidInput(f"Ids must lie from 0 to {len(self.surfaces) - 1}.")
        surfaces = pa.array([*self.surfaces, b""], pa.large_binary())
        data, offsets = arrays.flatten_bytes(
            surfaces.take(np.where(is_valid, ids, len(self.surfaces)))
        )
        joined = arrays.to_binary_array(
            data,
            offsets[arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())],
        )
        texts = (text.decode(errors="replace") for text in joined.to_pylist())
        return pa.array(
            [text.removeprefix(" " * self.adds_space) for text in texts], pa.string()
        )


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[rows]
        for texts in batches
        for rows in arrays.text_slices(texts, SLICE_BYTES)
    )


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert model scores to log probabilities. All-integer scores are treated as ranks, with rank r weighted 1 / r."""
    if np.any(scores % 1):
        return scores
    weights = 1 / np.minimum(1 + scores.max() - scores, len(scores))
    return np.log(weights / weights.sum())
