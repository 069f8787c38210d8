"""Bit-parallel n-gram overlap counting between query names and a block of indexed names, 64 per machine word.

Counts are stored as bit planes: plane ``k`` holds bit ``k`` of every pair's count.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum overlap among the probed n-grams for a pair to be shortlisted. Equals two carries of a one-bit sum.
SHORTLIST_GRAMS = 4

# Counting one pair individually costs about as much as counting this many machine words of pairs.
WORDS_PER_PAIR = 4


class GramBitmapBlock:
    """Bitmap index from n-grams to a block's names. ``gram_ids`` is flattened, with ``sizes`` entries per name.

    N-gram ids are less than ``gram_count``. Id ``gram_count`` is padding, and ``gram_count + 1`` is a sentinel present
    in every name. ``min_overlaps`` is each name's contribution to the number of n-grams that a pair must share.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        gram_ids: np.ndarray,
        gram_count: int,
        min_overlaps: np.ndarray,
    ):
        word_count = -(-len(min_overlaps) // 64)
        is_present = np.zeros(gram_count + 2, bool)
        is_present[gram_ids] = is_present[-1] = True
        self._line_of = np.cumsum(is_present) * is_present
        self._lines = np.zeros((self._line_of[-1] + 1, word_count), np.uint64)
        columns = np.arange(len(sizes))
        np.add.at(self._lines.ravel(), *self._cells(columns, sizes, gram_ids))
        self._lines[-1] = np.packbits(
            np.arange(64 * word_count) < len(sizes), bitorder="little"
        ).view("<u8")
        self.smallest = sizes.min()
        self._most = int(min_overlaps.max())
        self._credits = np.pad(
            self._most - min_overlaps, (0, 64 * word_count - len(min_overlaps))
        )
        levels = range(int(self._credits.max()).bit_length())
        self._credit_planes = [
            np.packbits(self._credits >> k & 1, bitorder="little").view("<u8")
            for k in levels
        ]

    def shortlist(
        self, gram_ids: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query and column indices of pairs sharing at least ``SHORTLIST_GRAMS`` n-grams, and dense queries.

        ``gram_ids[j, i]`` is n-gram ``j`` of query ``i``, which only needs columns below ``ends[i]``. Dense queries
        have so many candidate pairs that ``matches`` counts them more cheaply, so their pairs are omitted.
        """
        bitmap_rows = self._line_of.take(gram_ids)
        parity, at_least_two, at_least_four, a, b = np.zeros(
            (5, len(ends), self._lines.shape[1]), np.uint64
        )
        if len(bitmap_rows) % 2:
            self._lines.take(bitmap_rows[-1], axis=0, out=parity, mode="clip")
        for first, second in zip(bitmap_rows[::2], bitmap_rows[1::2]):
            self._lines.take(first, axis=0, out=a, mode="clip")
            self._lines.take(second, axis=0, out=b, mode="clip")
            _carry_save_add(a, b, parity)
            at_least_four |= np.bitwise_and(at_least_two, a, out=b)
            at_least_two |= a
        nonzero = np.flatnonzero(at_least_four != 0)
        queries, word_offsets = np.divmod(nonzero, at_least_four.shape[1])
        nonzero, queries = (
            values[64 * word_offsets < ends[queries]] for values in (nonzero, queries)
        )
        is_dense = (
            np.bincount(queries, np.bitwise_count(at_least_four.take(nonzero)))
            * WORDS_PER_PAIR
            > at_least_four.shape[1]
        )
        words, bits = _find_set_bits(at_least_four, nonzero[~is_dense[queries]])
        queries, word_offsets = np.divmod(words, at_least_four.shape[1])
        return queries, 64 * word_offsets + bits, np.flatnonzero(is_dense)

    def shared(
        self, columns: np.ndarray, sizes: np.ndarray, gram_ids: np.ndarray
    ) -> np.ndarray:
        """Count the n-grams each name in ``columns`` shares with its paired query, given flattened in ``gram_ids``."""
        words, masks = self._cells(columns, sizes, gram_ids)
        return np.add.reduceat(
            self._lines.take(words) & masks != 0,
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )

    def matches(
        self, gram_ids: np.ndarray, min_overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, column and overlap of each pair that reaches the sum of its names' ``min_overlaps``.

        ``gram_ids[j, i]`` is n-gram ``j`` of query ``i``, and ``min_overlaps[i]`` must be positive. Counters start
        from a bias chosen so that only qualifying pairs carry into plane ``overflow_level`` or higher.
        """
        overflow_level = (self._most + int(min_overlaps.max()) - 1).bit_length()
        biases = (1 << overflow_level) - self._most - min_overlaps
        matched, planes = np.zeros((len(min_overlaps), self._lines.shape[1]), "<u8"), []
        pending = [
            [np.full(matched.shape, -(biases[:, None] >> level & 1).astype(np.uint64))]
            for level in range(overflow_level)
        ]
        for level, plane in enumerate(self._credit_planes):
            _add_bit_plane(pending, level, np.full(matched.shape, plane))
        for bitmap_rows in self._line_of[gram_ids]:
            _add_bit_plane(pending, 0, self._lines.take(bitmap_rows, axis=0))
        for level, level_planes in enumerate(pending):
            if len(level_planes) == 2:
                carry = level_planes[0] & level_planes[1]
                level_planes[0] ^= level_planes.pop()
                _add_bit_plane(pending, level + 1, carry)
            planes.append(level_planes[0])
            if level >= overflow_level:
                matched |= level_planes[0]

        words, bits = _find_set_bits(matched, np.flatnonzero(matched != 0))
        totals = sum(
            (plane.take(words).view(np.int64) >> bits & 1) << level
            for level, plane in enumerate(planes)
        )
        queries, word_offsets = np.divmod(words, matched.shape[1])
        columns = 64 * word_offsets + bits
        return queries, columns, totals - biases[queries] - self._credits[columns]

    def _cells(
        self, columns: np.ndarray, sizes: np.ndarray, gram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat word index and bit mask of each (n-gram, column) entry in the bitmap."""
        words = self._line_of.take(gram_ids)
        words *= self._lines.shape[1]
        words += np.repeat(columns >> 6, sizes)
        return words, np.repeat(np.uint64(1) << (columns & 63).astype(np.uint64), sizes)


def _find_set_bits(
    plane: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit offset of each set bit in the given words of ``plane``."""
    positions = np.flatnonzero(
        np.unpackbits(plane.take(word_indices).view(np.uint8), bitorder="little").view(
            bool
        )
    )
    return word_indices[positions >> 6], positions & 63


def _carry_save_add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> None:
    """Add three bit planes in place, writing the sum to ``c`` and the carry to ``a``. ``b`` is clobbered."""
    b ^= a
    a ^= c
    c ^= b
    a |= b
    a ^= c


def _add_bit_plane(
    pending: list[list[np.ndarray]], level: int, plane: np.ndarray
) -> None:
    """Add a bit plane at ``level``. Three planes at one level reduce in place to a sum and a carry to the next."""
    if level == len(pending):
        pending.append([])
    pending[level].append(plane)
    if len(pending[level]) == 3:
        a, b, c = pending[level]
        _carry_save_add(a, b, c)
        pending[level][:] = [c]
        _add_bit_plane(pending, level + 1, a)
