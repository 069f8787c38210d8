"""Encode texts as token ids using an existing ``tokenizers`` vocabulary."""

import itertools
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from exposurelink.llm.batches import (
    AS_WRITTEN,
    TokenizedBatch,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    iter_text_slices,
)

# Memory limit for the cache of word parts and their token ids. Once it is full, new parts are encoded without caching.
MEMORY_BYTES = 48 << 20

# Bytes of text encoded per chunk. Intermediate arrays are many times larger and are held alongside the vocabulary.
STEP_BYTES = 1 << 20

# A simple word is Latin-1 letters followed by punctuation that cannot start a contraction or a special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = string.punctuation.replace("'", "").replace("<", "")

# Maps each letter to its representation in a byte-level vocabulary.
_BYTE_SPELLINGS = {
    ord(letter): ByteLevel(add_prefix_space=False).pre_tokenize_str(letter)[0][0]
    for letter in _LETTERS
}


class Encoder:
    """Batch encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    If a probe string shows that the tokenizer ignores whitespace and case and splits punctuation from letters,
    each distinct word is encoded only once. Otherwise, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The preallocated buffers use memory only as they fill, and cached entries are never copied.
        self._parts = pa.chunked_array([], pa.large_string())
        self._remembered_bytes = 0
        self._part_ids = np.empty(MEMORY_BYTES // 4, np.uint32)
        self._part_bounds = np.zeros(MEMORY_BYTES // 4 + 1, np.int32)
        samples = zip(
            _LETTERS, itertools.cycle(_MARKS), itertools.cycle(string.whitespace)
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                *added_tokens,
                *(
                    f"{letter}a{letter}{mark}.{space}{letter}"
                    for letter, mark, space in samples
                ),
            ]
        )
        self._is_by_word = self._encode_by_word(pa.array([probe]))[
            0
        ].tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit the texts."""
        if not len(texts):
            return np.empty(0, np.uint32), lengths_to_offsets([])
        if self._is_by_word:
            ids, offsets = zip(
                *(
                    self._encode_by_word(texts[chunk])
                    for chunk in iter_text_slices(texts, STEP_BYTES)
                )
            )
            # Arrow's pool would otherwise retain the memory freed by these chunks and the worker's earlier tasks.
            pa.default_memory_pool().release_unused()
            return np.concatenate(ids), lengths_to_offsets(
                np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
            )
        ids = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_offsets, distinct_words, word_indices = _dictionary_encode_words(texts)
        parts = pa.concat_arrays(
            _split_letters_and_punctuation(distinct_words.cast(pa.large_string()))
        ).dictionary_encode()
        indices, ids, lengths = self._look_up(parts.dictionary)
        ids, lengths = _gather(
            ids, lengths, indices[parts.indices.to_numpy().reshape(2, -1).T.ravel()]
        )
        ids, lengths = _gather(ids, lengths[::2] + lengths[1::2], word_indices)
        return ids, lengths_to_offsets(lengths)[text_offsets]

    def _look_up(
        self, distinct_parts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up word parts in the cache, encoding any misses.

        Return each part's index into a table of only these parts, plus that table's token ids and lengths.
        """
        indices = lookup_indices(self._parts, distinct_parts)
        is_miss = indices < 0
        cached_indices = indices[~is_miss]
        new_parts = distinct_parts.filter(is_miss)
        starts = self._part_bounds[cached_indices]
        lengths = self._part_bounds[cached_indices + 1] - starts
        new_ids, new_lengths = self._encode_parts(new_parts)
        self._remember(new_parts, new_ids, new_lengths)
        indices[is_miss.argsort(kind="stable")] = np.arange(len(indices))
        return (
            indices,
            np.append(self._part_ids[concat_ranges(starts, lengths)], new_ids),
            np.append(lengths, new_lengths),
        )

    def _remember(self, parts: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        total_bytes = (
            self._remembered_bytes + parts.nbytes + ids.nbytes + lengths.nbytes
        )
        if len(parts) and total_bytes <= MEMORY_BYTES:
            num_cached = len(self._parts)
            end = self._part_bounds[len(self._parts)]
            self._part_ids[end : end + len(ids)] = ids
            self._part_bounds[num_cached : num_cached + len(parts) + 1] = (
                end + lengths_to_offsets(lengths)
            )
            self._parts, self._remembered_bytes = (
                pa.chunked_array([*self._parts.chunks, parts]),
                total_bytes,
            )

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word parts. Letter-only parts need no normalisation or pre-tokenization and use the model directly."""
        is_alphabetic = pc.and_(
            pc.equal(pc.utf8_ltrim(parts, _LETTERS), ""), pc.not_equal(parts, "")
        )
        byte_level_text = " ".join(np.asarray(parts.filter(is_alphabetic))).translate(
            _BYTE_SPELLINGS
        )
        tokenized = map(self._tokenizer.model.tokenize, byte_level_text.split(" "))
        ids, offsets = [], [0]
        for part, use_fast_path in zip(
            np.asarray(parts), np.asarray(is_alphabetic).tolist()
        ):
            ids += (
                [token.id for token in next(tokenized)]
                if use_fast_path
                else self._ids(part)
            )
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(offsets).astype(np.int32)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each text's word offset, the distinct words and each word's dictionary index.

    The rest of the tokenized batch is freed on return.
    """
    words = TokenizedBatch(texts, AS_WRITTEN)
    return words.first, *words.vocabulary()


def _split_letters_and_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split simple words into lowercased letters and trailing punctuation; pair other words with an empty string."""
    letters = pc.ascii_rtrim(words, _MARKS)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    is_simple = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
        pc.binary_length(words),
    )
    return [
        pc.if_else(is_simple, pc.utf8_lower(letters), words),
        pc.if_else(is_simple, punctuation, ""),
    ]


def _gather(
    ids: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the lengths of the table entries at ``indices``."""
    return (
        ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
        lengths[indices],
    )
