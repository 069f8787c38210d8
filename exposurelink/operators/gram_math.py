"""The array arithmetic with which a task compares its own share of the names."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from exposurelink.operators.components import merge_roots
from exposurelink.operators.gram_counts import SHORTLIST_GRAMS, GramBitmapBlock

# Tasks carry these classes with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps floating-point error from tightening a bound.
SLACK = 1e-9

BITMAP_WORDS = 4

# Grams are cut from about this many characters at a time. Each then takes four bytes.
CHARACTERS_PER_STEP = 50_000

# Values below this are numbered through a lookup table rather than by sorting them.
MAX_LOOKUP_SIZE = 1 << 21

# A task holds about this many pairs at a time.
PAIRS_PER_STEP = 100_000

# Under each signature, so many of the most promising partners are tried first.
LEADING_PARTNERS = 16

# Longer lists are counted in blocks of stored names, for so many asked ones at a time that the counts stay in cache.
STORED_PER_BLOCK = 2048
ASKED_PER_BLOCK = 384

# Stored names are counted in bands of similar size: one band for about this many, up to the second number of bands.
STORED_PER_BAND = 8192
MAX_BANDS = 12


class Postings(NamedTuple):
    """One element per name and signature.

    ``rows`` is the name's place in its batch. It does not share at least ``skipped`` of its grams with a partner
    that it meets under none of its earlier signatures.
    """

    rows: np.ndarray
    signatures: np.ndarray
    skipped: np.ndarray

    def take(self, selection: np.ndarray) -> "Postings":
        """The elements that a mask or a list of places selects."""
        return Postings(*(column[selection] for column in self))


def places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs of these lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class GramSets:
    """The distinct grams of some normal forms end to end: their ``rows``, and ``hashes`` that never collide.

    Equal forms, such as a name on both sides of a join with itself, are cut and held once.
    """

    def __init__(self, forms: pa.Array | pa.ChunkedArray):
        encoded = (
            forms.combine_chunks() if isinstance(forms, pa.ChunkedArray) else forms
        ).dictionary_encode()
        forms = encoded.dictionary
        form_of = encoded.indices.to_numpy()
        lengths = pc.utf8_length(forms).to_numpy().astype(np.int64)
        numbers = np.empty(lengths.sum(), np.int32)
        vocabularies = []
        ends = [0]
        sizes = np.empty_like(lengths)
        for part in _steps(lengths):
            own, sizes[part], vocabulary = _encode_grams(forms[part], lengths[part])
            numbers[ends[-1] : ends[-1] + len(own)] = own
            vocabularies.append(vocabulary)
            ends.append(ends[-1] + len(own))
        grams = _deduplicate_sorted(np.concatenate([lengths[:0], *vocabularies]))
        for (start, end), vocabulary in zip(pairwise(ends), vocabularies):
            numbers[start:end] = grams.searchsorted(vocabulary).take(numbers[start:end])
        self._numbers = numbers[: ends[-1]]
        self._starts = (np.cumsum(sizes) - sizes)[form_of]
        self.sizes = sizes[form_of]
        self._mixed = grams.astype(np.uint64)
        self._gram_count = len(grams)
        for _ in range(2):
            self._mixed *= np.uint64(0x9E3779B97F4A7C15)
            self._mixed ^= self._mixed >> 32

    @property
    def rows(self) -> np.ndarray:
        """Each gram's row."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def hashes(self) -> np.ndarray:
        """Each gram's hash."""
        return self.values(np.asarray)

    def values(self, value_of: Callable) -> np.ndarray:
        """What ``value_of`` gives to each gram's hash."""
        return value_of(self._mixed.view(np.int64)).take(
            self._numbers_of(np.arange(len(self.sizes)))
        )

    def block(self, rows: np.ndarray, demands: np.ndarray) -> GramBitmapBlock:
        """These rows, prepared for counting the grams that they share with many others."""
        return GramBitmapBlock(
            self.sizes[rows], self._numbers_of(rows), self._gram_count, demands
        )

    def shared_with(
        self, block: GramBitmapBlock, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """For pairs of a row and a column of a block, the number of grams in both."""
        shared = np.empty(len(rows), np.int64)
        sizes = self.sizes[rows]
        for part in _steps(sizes):
            shared[part] = block.shared(
                columns[part], sizes[part], self._numbers_of(rows[part])
            )
        return shared

    def rarest(
        self, least: np.ndarray, value_of: Callable
    ) -> tuple[np.ndarray, Callable]:
        """Of the first rows, take the grams to whose hash ``value_of`` gives the row's ``least`` value or more.

        Returns how many those are, and a function like ``padded`` that gives only so many of them, the rarest here.
        A row that has fewer is made up with the gram that all names of a block have.
        """
        uses = np.zeros(self._gram_count, np.int64)
        for start in range(0, len(self._numbers), CHARACTERS_PER_STEP):
            np.add.at(
                uses,
                self._numbers[start : start + CHARACTERS_PER_STEP].astype(np.int64),
                1,
            )
        by_rarity = uses.argsort()
        values = value_of(self._mixed.view(np.int64))
        rank = by_rarity.argsort()
        width = self._gram_count.bit_length()
        whole = self.sizes[: len(least)]
        ordered = np.empty(whole.sum(), np.int32)
        sizes = np.empty_like(whole)
        end = 0
        for part in _steps(whole):
            numbers = self._numbers_of(np.arange(part.start, part.stop))
            taken = np.flatnonzero(
                values.take(numbers) >= np.repeat(least[part], whole[part])
            )
            lengths = np.diff(taken.searchsorted(np.cumsum(whole[part])), prepend=0)
            ranks, sizes[part] = _distinct_per_row(
                rank.take(numbers.take(taken)), lengths, width
            )
            ordered[end : end + len(ranks)] = by_rarity.take(ranks)
            end += len(ranks)
        starts = np.cumsum(sizes) - sizes

        def first_grams(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
            steps = np.arange(counts.max())[:, None]
            numbers = ordered.take(starts[rows] + steps, mode="clip")
            numbers[steps >= sizes[rows]] = self._gram_count + 1
            numbers[steps >= counts] = self._gram_count
            return numbers

        return sizes, first_grams

    def padded(self, rows: np.ndarray) -> np.ndarray:
        """The grams of these rows as a ``GramBlock`` takes them: one column each, padded to the same length."""
        steps = np.arange(self.sizes[rows].max())[:, None]
        numbers = self._numbers.take(self._starts[rows] + steps, mode="clip")
        return np.where(steps < self.sizes[rows], numbers, self._gram_count)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of rows, the grams in both divided by the grams in either."""
        summed = self.sizes[left] + self.sizes[right]
        shared = np.empty(len(right), np.int64)
        for part in _steps(summed):
            shared[part] = np.bincount(
                self._in_both(left[part], right[part])[0],
                minlength=part.stop - part.start,
            )
        return shared / (summed - shared)

    def least_shared(
        self, left: np.ndarray, right: np.ndarray, value_of: Callable
    ) -> np.ndarray:
        """For pairs of rows, the least value that ``value_of`` gives to the hash of a gram in both."""
        values = value_of(self._mixed.view(np.int64))
        least = np.full(len(left), np.iinfo(np.int64).max)
        for part in _steps(self.sizes[left] + self.sizes[right]):
            pairs, numbers = self._in_both(left[part], right[part])
            np.minimum.at(least[part], pairs, values.take(numbers))
        return least

    def bitmaps(self, rows: np.ndarray) -> np.ndarray:
        """For each word of a bitmap, these rows' bits, one set for each gram."""
        bitmaps = np.empty((BITMAP_WORDS, len(rows)), np.uint64)
        bit_of = (self._mixed.view(np.int64) >> 16) % (64 * BITMAP_WORDS)
        for part in _steps(self.sizes[rows]):
            own = rows[part]
            bits = np.zeros((len(own), 64 * BITMAP_WORDS), bool)
            firsts = np.repeat(np.arange(len(own)) * bits.shape[1], self.sizes[own])
            bits.ravel()[firsts + bit_of.take(self._numbers_of(own))] = True
            bitmaps[:, part] = (
                np.packbits(bits).view(np.uint64).reshape(-1, BITMAP_WORDS).T
            )
        return bitmaps

    def _in_both(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each gram that a pair of rows shares, the pair's place and the gram's number."""
        pairs = np.arange(len(left)) << 32
        sides = [
            np.repeat(pairs, self.sizes[rows]) | self._numbers_of(rows)
            for rows in (left, right)
        ]
        # Both sides are in order already, so a stable sort only merges them.
        keys = np.sort(np.concatenate(sides), kind="stable")
        keys = keys[1:][keys[1:] == keys[:-1]]
        return keys >> 32, keys & 0xFFFFFFFF

    def _numbers_of(self, rows: np.ndarray) -> np.ndarray:
        return self._numbers.take(
            _concat_ranges(self._starts[rows], self.sizes[rows])
        ).astype(np.int64)


class Tile:
    """Asked and stored names, each with a ``norm_name``, some of its ``signatures`` and their ``skipped`` grams.

    A signature's stored names are sorted by what they skipped, which bounds their similarity to any asked name. So
    the partners that can reach a given similarity are the start of that list, and the rest is never touched.
    Results name the two sides by their row numbers.

    ``signature_of`` turns the hashes of grams into their signatures. With it, a pair may be left to the tile that
    holds its first shared gram, so the grams that a name skipped to get here need not be looked for.
    """

    def __init__(
        self, asked: pa.Table, stored: pa.Table, signature_of: Callable | None = None
    ):
        self._grams = GramSets(
            pa.chunked_array(asked["norm_name"].chunks + stored["norm_name"].chunks)
        )
        self._has_bitmap = np.zeros(len(self._grams.sizes), bool)
        self._first_stored = asked.num_rows
        self._bitmaps = np.zeros((BITMAP_WORDS, len(self._has_bitmap)), np.uint64)
        self._rarest: tuple[np.ndarray, Callable] | None = None
        left = _flatten_postings(asked, 0)
        right = _flatten_postings(stored, asked.num_rows)
        self._signature_of = signature_of or np.zeros_like
        self._first_signatures = np.zeros(asked.num_rows, np.int64)
        if signature_of:
            self._first_signatures[left.rows] = left.signatures
            np.minimum.at(self._first_signatures, left.rows, left.signatures)
        known, numbers = np.unique(right.signatures, return_inverse=True)
        self._stored = right._replace(signatures=numbers).take(
            np.argsort(numbers << 32 | right.skipped, kind="stable")
        )
        numbers = known.searchsorted(left.signatures)
        self._asked = left._replace(signatures=numbers).take(
            known.take(numbers, mode="clip") == left.signatures
        )

    def best_partners(
        self, floors: np.ndarray, count: int, scouting: bool = False
    ) -> list[np.ndarray]:
        """Each asked name's ``count`` most similar partners from its floor on, with ties to the earlier row.

        ``scouting`` looks at the leading partners only, which tells how good the best ones are at least.
        """
        asked, floors = self._asked, floors.copy()
        starts, lengths = self._reach(asked, self._stored, floors[asked.rows])
        if scouting:
            lengths = np.minimum(lengths, LEADING_PARTNERS)
        partners = np.zeros((len(floors), count), np.int64)
        best = np.zeros((len(floors), count))
        for left, right, scores in self._hits(
            asked, self._stored, starts, lengths, floors, count
        ):
            rows = _deduplicate_sorted(left)
            held, rank = np.nonzero(best[rows])
            earlier = rows[held], partners[rows[held], rank], best[rows[held], rank]
            left, right, scores = _concat_columns([earlier, (left, right, scores)])
            order = np.unique(left << 32 | right, return_index=True)[1]
            order = order[np.lexsort((-scores[order], left[order]))]
            rank = _rank_within_runs(left[order])
            order = order[rank < count]
            rank = rank[rank < count]
            partners[left[order], rank], best[left[order], rank] = (
                right[order],
                scores[order],
            )
            floors[rows] = np.maximum(floors[rows], best[rows, -1])
        left, rank = np.nonzero(best)
        return [left, partners[left, rank] - self._first_stored, best[left, rank]]

    def least_shared(
        self, left: np.ndarray, right: np.ndarray, value_of: Callable
    ) -> np.ndarray:
        """For pairs of an asked and a stored name, the least value that ``value_of`` gives to a shared gram's hash."""
        return self._grams.least_shared(left, right + self._first_stored, value_of)

    def similar_pairs(self, ids: np.ndarray, threshold: float) -> list[np.ndarray]:
        """In a join of names with themselves, the pairs that reach the threshold. ``ids`` covers both sides."""
        left, right, scores = _concat_columns(
            list(self._ordered_hits(self._asked, self._stored, ids, threshold))
        )
        first = np.unique(left << 32 | right, return_index=True)[1]
        return [left[first], right[first] - self._first_stored, scores[first]]

    def spanning_links(
        self, ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """At most one pair of ids per name, which connect the same names as all ``similar_pairs`` do.

        The leading partners join up a family of similar names. After that, those in the group of a signature's
        first name need only be compared with the others.
        """
        nodes, node_of = np.unique(ids, return_inverse=True)
        root = np.arange(len(nodes))
        asked = self._asked
        stored = self._stored

        def link(pairs: Iterator[tuple]) -> None:
            for left, right, _ in pairs:
                root[:] = merge_roots(root, node_of[left], node_of[right])

        starts, lengths = self._reach(asked, stored, threshold)
        link(
            self._hits(
                asked,
                stored,
                starts,
                np.minimum(lengths, LEADING_PARTNERS),
                np.full(len(ids), threshold),
            )
        )
        leader = root[node_of[stored.rows[_rank_within_runs(stored.signatures) == 0]]]
        asked_in, stored_in = (
            root[node_of[side.rows]] == leader[side.signatures]
            for side in (asked, stored)
        )
        link(self._ordered_hits(asked.take(~asked_in), stored, ids, threshold))
        link(
            self._ordered_hits(
                asked.take(asked_in), stored.take(~stored_in), ids, threshold
            )
        )
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return nodes[linked], nodes[root[linked]]

    def _ordered_hits(
        self, asked: Postings, stored: Postings, ids: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Pairs whose asked name is the shorter, and so needs only the signatures under which it meets longer ones."""
        sizes = self._grams.sizes
        asked = asked.take(
            asked.skipped
            <= sizes[asked.rows] * ((1 - threshold) / (1 + threshold) + SLACK)
        )
        reach = self._reach(asked, stored, threshold)
        for left, right, scores in self._hits(
            asked, stored, *reach, np.full(len(ids), threshold)
        ):
            is_ordered = np.where(
                sizes[left] == sizes[right],
                ids[left] < ids[right],
                sizes[left] < sizes[right],
            )
            yield left[is_ordered], right[is_ordered], scores[is_ordered]

    def _reach(
        self, asked: Postings, stored: Postings, least: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each asked posting's partners start, and how many of them may be at least so similar."""
        keys = stored.signatures << 32 | stored.skipped
        lists = asked.signatures << 32
        sizes = self._grams.sizes[asked.rows]
        most_skipped = (
            np.floor((sizes - asked.skipped) / (least - SLACK) - sizes)
            .clip(-1, 2**31)
            .astype(np.int64)
        )
        starts = keys.searchsorted(lists)
        return starts, keys.searchsorted(lists + most_skipped, "right") - starts

    def _hits(
        self,
        asked: Postings,
        stored: Postings,
        starts: np.ndarray,
        lengths: np.ndarray,
        floors: np.ndarray,
        first_count: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pairs in these ranges that reach their floor, some of them repeatedly, with their similarity.

        The caller may raise ``floors`` between steps. To that end, a name's ``first_count`` most promising partners
        in short ranges come first.
        """
        is_long = lengths > LEADING_PARTNERS
        for left, right, bounds in self._pairs(
            asked, stored, starts, np.where(is_long, 0, lengths), floors
        ):
            by_promise = np.argsort(2 * left - bounds)
            is_first = _rank_within_runs(left[by_promise]) < first_count
            for part in (by_promise[is_first], by_promise[~is_first]):
                part = part[bounds[part] + SLACK >= floors[left[part]]]
                scores = self._grams.similarities(left[part], right[part])
                stays = scores >= floors[left[part]]
                yield left[part[stays]], right[part[stays]], scores[stays]
        # Names of very different lengths are counted apart, as all in one step are padded to the longest.
        sizes = self._grams.sizes[asked.rows]
        stored_sizes = self._grams.sizes[stored.rows]
        size_class = np.frexp(sizes >> 6)[1]
        for own in (
            is_long & (size_class == value) for value in np.unique(size_class[is_long])
        ):
            least = floors[asked.rows[own]] - SLACK
            fitting = (stored_sizes >= (sizes[own] * least).min()) & (
                stored_sizes <= (sizes[own] / least).max()
            )
            for band in _bucket_by_size(stored_sizes, np.flatnonzero(fitting)):
                ranges = band.searchsorted(starts[own]), band.searchsorted(
                    starts[own] + lengths[own]
                )
                yield from self._counted_in_band(
                    asked.take(own), stored.take(band), *ranges, floors
                )

    def _counted_in_band(
        self,
        asked: Postings,
        stored: Postings,
        starts: np.ndarray,
        ends: np.ndarray,
        floors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Shorten the ranges first: the grams that a pair must share have to fit behind what either name skipped."""
        sizes = self._grams.sizes[asked.rows]
        stored_sizes = self._grams.sizes[stored.rows]
        share = floors[asked.rows] / (1 + floors[asked.rows]) - SLACK
        most_skipped = (
            np.floor(stored_sizes.max() - share * (sizes + stored_sizes.max()))
            .clip(-1)
            .astype(np.int64)
        )
        most_skipped[sizes - asked.skipped < share * (sizes + stored_sizes.min())] = -1
        keys = stored.signatures << 32 | stored.skipped
        ends = np.minimum(
            ends, keys.searchsorted((asked.signatures << 32) + most_skipped, "right")
        )
        return self._counted(asked.rows, stored.rows, starts, ends, floors)

    def _counted(
        self,
        asked: np.ndarray,
        stored: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        floors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The hits of asked rows in long ranges of the stored rows, without listing the pairs that fail.

        A pair reaches the floor ``f`` if it shares ``f / (1 + f)`` of its summed sizes, and the stored name then has
        at least ``f`` times the grams of the asked one. Each side's demand is its part of that.
        """
        sizes = self._grams.sizes
        for first, end, meeting in _iter_covering_blocks(starts, ends):
            listed = stored[first:end]
            least = floors[asked[meeting]].min()
            share = least / (1 + least)
            block = self._grams.block(
                listed, np.floor(share * sizes[listed]).astype(np.int64)
            )
            meeting = meeting[sizes[asked[meeting]].argsort()]
            found = []
            for own, column, shared in self._matches(
                block, asked[meeting], ends[meeting] - first, floors, share
            ):
                own = meeting[own]
                left, right = asked[own], listed[column]
                scores = shared / (sizes[left] + sizes[right] - shared)
                stays = (
                    (scores >= floors[left])
                    & (starts[own] <= first + column)
                    & (first + column < ends[own])
                )
                if stays.any():
                    found.append((left[stays], right[stays], scores[stays]))
                if sum(len(hits[0]) for hits in found) >= PAIRS_PER_STEP:
                    yield _concat_columns(found)
                    found = []
            if found:
                yield _concat_columns(found)

    def _matches(
        self,
        block: GramBitmapBlock,
        rows: np.ndarray,
        ends: np.ndarray,
        floors: np.ndarray,
        share: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """As ``GramBlock.matches`` in steps, for at least the pairs before these ends that reach their floor.

        A partner that may lack ``spare`` of a name's grams has ``k`` of any ``spare + k``. Of the rarest ones hardly
        any other name has as many, so few pairs are left to be counted in full. Skipped grams count as lacking.
        """
        self._rarest = self._rarest or self._grams.rarest(
            self._first_signatures, self._signature_of
        )
        unskipped, rarest = self._rarest
        sizes = self._grams.sizes[rows]
        least = floors[rows] - SLACK
        is_crowded = np.zeros(len(rows), bool)
        needed = np.ceil(
            np.maximum(least * sizes, least / (1 + least) * (sizes + block.smallest))
        ).astype(np.int64)
        spare = unskipped[rows] - needed
        for part in _parts(spare.argsort()[np.count_nonzero(spare < 0) :]):
            own, columns, crowded = block.shortlist(
                rarest(rows[part], spare[part] + SHORTLIST_GRAMS), ends[part]
            )
            is_crowded[part[crowded]] = True
            yield part[own], columns, self._grams.shared_with(
                block, rows[part[own]], columns
            )
        for part in _parts(np.flatnonzero(is_crowded)):
            demands = (
                np.ceil((1 - share) * (floors[rows[part]] - SLACK) * sizes[part])
                .clip(1)
                .astype(np.int64)
            )
            own, columns, shared = block.matches(
                self._grams.padded(rows[part]), demands
            )
            yield part[own], columns, shared

    def _pairs(
        self,
        asked: Postings,
        stored: Postings,
        starts: np.ndarray,
        lengths: np.ndarray,
        floors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The distinct pairs in these ranges that their bitmaps do not rule out, some whole asked names at a time."""
        step = ((np.cumsum(lengths) - lengths) // PAIRS_PER_STEP)[
            asked.rows.searchsorted(asked.rows)
        ]
        borders = [*np.flatnonzero(_rank_within_runs(step) == 0), len(step)]
        for part in map(slice, borders, borders[1:]):
            left = np.repeat(asked.rows[part], lengths[part])
            right = stored.rows[_concat_ranges(starts[part], lengths[part])]
            stays = self._bounds(left, right) + SLACK >= floors[left]
            pairs = _deduplicate_sorted(left[stays] << 32 | right[stays])
            left, right = pairs >> 32, pairs & 0xFFFFFFFF
            yield left, right, self._bounds(left, right)

    def _bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The most that pairs can be similar: each bit that only one side has set is a gram that the other lacks."""
        is_needed = np.zeros_like(self._has_bitmap)
        is_needed[left] = is_needed[right] = True
        missing = np.flatnonzero(is_needed & ~self._has_bitmap)
        self._bitmaps[:, missing], self._has_bitmap[missing] = (
            self._grams.bitmaps(missing),
            True,
        )
        unshared = np.zeros(len(left), np.int16)
        for word in self._bitmaps:
            unshared += np.bitwise_count(word[left] ^ word[right])
        summed = self._grams.sizes[left] + self._grams.sizes[right]
        return (summed - unshared) / (summed + unshared)


def filter_leading_postings(posted: Postings, share: float) -> Postings:
    """The postings under single grams that are likely to be leading partners, given this share of all stored names."""
    single = posted.take(posted.signatures >= 0)
    order = np.argsort(
        single.signatures << 15 | np.minimum(single.skipped, (1 << 15) - 1)
    )
    return single.take(
        order[
            _rank_within_runs(single.signatures[order])
            < LEADING_PARTNERS * min(2 * share, 1)
        ]
    )


def prune_stored_names(asked: pa.Table, stored: pa.Table, scouting: bool) -> pa.Table:
    """The stored names, in their order, that some asked name may have to look at from its ``floor`` on."""
    left = _flatten_postings(asked, 0)
    right = _flatten_postings(stored, 0)
    known, numbers = np.unique(
        np.append(left.signatures, right.signatures), return_inverse=True
    )
    asked_numbers, numbers = np.split(numbers, [len(left.rows)])
    # A name has no more grams than characters.
    sizes = pc.utf8_length(asked["norm_name"]).to_numpy()[left.rows]
    least = asked["floor"].to_numpy()[left.rows]
    most_skipped = np.full(len(known), -1.0)
    np.maximum.at(
        most_skipped, asked_numbers, (sizes - left.skipped) / (least - SLACK) - sizes
    )
    needed = np.flatnonzero(right.skipped <= most_skipped[numbers])
    if scouting:
        needed = needed[
            np.argsort(numbers[needed] << 32 | right.skipped[needed], kind="stable")
        ]
        needed = needed[_rank_within_runs(numbers[needed]) < LEADING_PARTNERS]
    return stored.take(_deduplicate_sorted(right.rows[needed]))


def _encode_grams(
    forms: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ascending numbers of each form's distinct grams, how many it has, and the grams in the order of those."""
    joined = " ".join(["", *forms.to_numpy(zero_copy_only=False).tolist(), ""])
    letters, text = _factorize(
        np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
    )
    if len(letters) ** 3 <= MAX_LOOKUP_SIZE:
        heads = np.arange(len(letters) ** 2)
        head_at = text[:-2] * len(letters) + text[1:-1]
    else:
        heads, head_at = _factorize(
            text[:-2].astype(np.int64) * len(letters) + text[1:-1]
        )
        head_at = head_at.astype(np.int64)
    windows = np.append(head_at * len(letters) + text[2:], text[:1])
    # The window that spans two forms is no gram. It repeats the one before it, and so goes with the other repeats.
    between_forms = np.cumsum(lengths + 1) - 1
    windows[between_forms] = windows[between_forms - 1]
    if not lengths.all():
        windows = np.delete(windows, between_forms[lengths == 0])
    windows, sizes = _distinct_per_row(
        windows, lengths + (lengths > 0), int(windows.max(initial=0)).bit_length()
    )
    grams, numbers = _factorize(windows.astype(np.int64))
    head, third = np.divmod(grams, len(letters))
    first, second = np.divmod(heads[head], len(letters))
    return numbers, sizes, letters[first] << 42 | letters[second] << 21 | letters[third]


def _distinct_per_row(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ascending distinct values, of ``width`` bits, of each run of these lengths, and how many each run has."""
    firsts = (np.arange(len(lengths) + 1) << width).astype(
        np.int32 if len(lengths) << width < 2**31 else np.int64
    )
    keys = _deduplicate_sorted(
        np.repeat(firsts[:-1], lengths) | values.astype(firsts.dtype, copy=False)
    )
    return keys & (1 << width) - 1, np.diff(keys.searchsorted(firsts))


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, none of them negative, in ascending order, and each value's place among them."""
    size = values.max(initial=0) + 1
    if size > MAX_LOOKUP_SIZE:
        return np.unique(values, return_inverse=True)
    occurs = np.zeros(size, bool)
    place_of = np.empty(size, np.int32)
    occurs[values] = True
    distinct = np.flatnonzero(occurs)
    place_of[distinct] = np.arange(len(distinct))
    return distinct, place_of.take(values)


def _steps(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``CHARACTERS_PER_STEP``."""
    borders = [
        *np.flatnonzero(np.diff(np.cumsum(sizes) // CHARACTERS_PER_STEP, prepend=-1)),
        len(sizes),
    ]
    return map(slice, borders, borders[1:])


def _flatten_postings(names: pa.Table, first_row: int) -> Postings:
    signatures, skipped = (
        names[name].combine_chunks() for name in ("signatures", "skipped")
    )
    rows = np.repeat(first_row + np.arange(names.num_rows), signatures.value_lengths())
    return Postings(rows, signatures.flatten().to_numpy(), skipped.flatten().to_numpy())


def _bucket_by_size(sizes: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """These rows in about equal groups of similar size, each in the given order."""
    count = min(len(rows) // STORED_PER_BAND + 1, MAX_BANDS)
    borders = np.sort(sizes[rows])[np.arange(1, count) * len(rows) // count]
    band = borders.searchsorted(sizes[rows], "right")
    return (rows[band == value] for value in _deduplicate_sorted(band))


def _iter_covering_blocks(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks that cover these ranges: where each starts and ends, and which ranges reach into it."""
    order = starts.argsort()
    order = order[starts[order] < ends[order]]
    ascending = starts[order]
    taken = 0
    end = 0
    meeting = order[:0]
    while taken < len(order) or len(meeting):
        first = end if len(meeting) else ascending[taken]
        # A list that starts late in the block is left to the next one.
        reached = ascending.searchsorted(first + STORED_PER_BLOCK // 4, "right")
        meeting = np.append(meeting, order[taken:reached])
        end = min(
            first + STORED_PER_BLOCK,
            ends[meeting].max(),
            *ascending[reached : reached + 1],
        )
        taken = reached
        yield first, end, meeting
        meeting = meeting[ends[meeting] > end]


def _parts(asked: np.ndarray) -> list[np.ndarray]:
    """About equal parts of up to ``ASKED_PER_BLOCK``."""
    return (
        np.array_split(asked, -(-len(asked) // ASKED_PER_BLOCK)) if len(asked) else []
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _rank_within_runs(ascending: np.ndarray) -> np.ndarray:
    """How many equal values stand before each one."""
    return places(np.diff(np.flatnonzero(np.diff(ascending, prepend=-1, append=-1))))


def _concat_columns(found: list[tuple]) -> list[np.ndarray]:
    return [
        np.concatenate(column)
        for column in zip((np.empty(0, int), np.empty(0, int), np.empty(0)), *found)
    ]
