"""Encode documents as token ids using the ``tokenizers`` library."""

import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tabwright.llm import arrays

# In a column, a document's token ids are packed into one binary value as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Bytes of text per word deduplication batch, and per tokenizer call.
BATCH_BYTES = 18 << 20
SLICE_BYTES = 1 << 17

# ASCII whitespace, and the leading UTF-8 bytes of all other whitespace characters.
ASCII_SPACES = b"\t\n\v\f\r "
OTHER_SPACE_STARTS = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Tokenizes documents without adding special tokens, then appends ``end_id`` to each.

    Byte-level BPE tokens never cross the whitespace boundary before a word, so for these tokenizers each distinct
    word in a batch is encoded only once. This produces identical ids and is several times faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.highest_id = max(end_id, *tokenizer.get_vocab().values())
        self._token_bytes = _bytes_per_token(tokenizer)
        self._end_id = end_id
        # Broadcast so that workers reuse the tokenizer across tasks. One per task would leak a word cache each time.
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode ``doc_id`` and ``text`` rows in order, yielding chunks of document ids, token ids and offsets."""
        encode_texts = self._by_text if self._token_bytes is None else self._by_word
        for batch in batches:
            for rows in arrays.text_slices(batch["text"], BATCH_BYTES):
                for text_slice, ids, offsets in encode_texts(batch["text"][rows]):
                    terminated_ids = np.insert(ids, offsets[1:], self._end_id)
                    yield batch["doc_id"][rows][
                        text_slice
                    ], terminated_ids, offsets + np.arange(len(offsets))

    def _by_text(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for text_slice in arrays.text_slices(texts, SLICE_BYTES):
            encodings = self._tokenizer.value.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            offsets = arrays.lengths_to_offsets(
                np.array([len(enc) for enc in encodings])
            )
            yield text_slice, np.fromiter(
                itertools.chain.from_iterable(enc.ids for enc in encodings), ID_TYPE
            ), offsets

    def _by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        text_slices = list(arrays.text_slices(texts, SLICE_BYTES))
        words, word_offsets = zip(
            *(_split_before_words(texts[text_slice]) for text_slice in text_slices)
        )
        words = pa.chunked_array(words).dictionary_encode()
        vocabulary = (
            words.chunks[-1].dictionary
            if words.num_chunks
            else pa.array([], pa.binary())
        )
        # ``tokenizers`` has its own allocator and cannot reuse freed memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()
        ids, starts, counts = self._encode_distinct(vocabulary)
        remaining_codes = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )
        for text_slice, offsets in zip(text_slices, word_offsets):
            codes = remaining_codes[: offsets[-1]].to_numpy()
            remaining_codes = remaining_codes[offsets[-1] :]
            yield text_slice, ids[
                arrays.concat_ranges(starts[codes], counts[codes])
            ], arrays.lengths_to_offsets(counts[codes])[offsets]

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with each word's start offset and token count.

        Words are joined into long strings for tokenization, and the resulting ids are split by byte offset.
        """
        data, offsets = arrays.flatten_bytes(words)
        can_concatenate = _is_word_start(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        string_starts = offsets[:-1][
            ~can_concatenate | (np.arange(len(words)) % 256 == 0)
        ]
        strings = arrays.to_binary_array(
            data, np.append(string_starts, len(data))
        ).cast(pa.string())
        ids = np.concatenate(
            [np.zeros(0, ID_TYPE), *(ids for _, ids, _ in self._by_text(strings))]
        )
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return ids, token_offsets[:-1], np.diff(token_offsets)


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and (pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space)
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(char in vocabulary for char in pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that are guaranteed to be followed by non-whitespace."""
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(OTHER_SPACE_STARTS)], class_lookup[list(ASCII_SPACES)] = 1, 2
    byte_classes = np.append(class_lookup[data], np.uint8(1))
    return (byte_classes[:-1] == 2) & (byte_classes[1:] == 0)


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Returns the words and each text's offset into them."""
    data, offsets = arrays.flatten_bytes(texts)
    is_boundary = np.append(_is_word_start(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )
