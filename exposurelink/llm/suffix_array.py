"""Suffix array construction for a single task's text (Baier, "Linear-time Suffix Sorting", CPM 2016).

The first phase groups the suffixes by their longest Lyndon prefix, and the second sorts the suffixes within each
group. The algorithm needs no alphabet renaming or recursion. Both phases process groups strictly in order, but
batch adjacent, independent groups into a single vectorised NumPy step.
"""

import numpy as np

from exposurelink.llm.batches import lengths_to_offsets

# Number of suffixes compared with their predecessors per chunk.
SUFFIXES_PER_STEP = 1 << 15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    groups = _SuffixGroups(text)
    stop, window_size = len(text), 1
    while stop:
        stop = groups.finish_chain(stop)
        start = groups.independent_stretch(stop, window_size)
        groups.finish(start, stop)
        stop, window_size = start, 2 * (stop - start) + 256
    return groups.emit()


def shares_prefix_with_previous(
    text: np.ndarray, suffix_array: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each suffix array entry shares its first ``length`` bytes with the previous entry."""
    size = len(text)
    shares_prefix = np.empty(len(text), bool)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array[:1]], predecessors[suffix_array[1:]] = (
        size,
        suffix_array[:-1],
    )
    padded = np.concatenate((text, np.zeros(length + 8, np.uint8)))
    for offset in range(0, size, SUFFIXES_PER_STEP):
        chunk = slice(offset, min(offset + SUFFIXES_PER_STEP, size))
        position = np.arange(chunk.start, chunk.stop)
        predecessor = predecessors[chunk]
        # Skip the comparison where a match continues into the next position's match, as both end at the same byte.
        to_compare = np.flatnonzero(
            (np.diff(predecessor, append=-1) != 1)
            | (padded[predecessor] != text[chunk])
        )
        match_ends = position[to_compare] + _common_prefix_lengths(
            padded, position[to_compare], predecessor[to_compare], length
        )
        match_ends = np.repeat(match_ends, np.diff(to_compare, prepend=-1))
        shares_prefix[chunk] = (match_ends - position >= length) & (
            np.maximum(position, predecessor) + length <= size
        )
    return shares_prefix[suffix_array]


def _common_prefix_lengths(
    padded: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix pair's common prefix length, comparing eight bytes at a time until ``limit`` is reached."""
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    prefix_lengths = np.zeros(len(left_starts), np.int64)
    active_pairs = np.arange(len(left_starts))
    for offset in range(0, limit, 8):
        difference = (
            words[left_starts[active_pairs] + offset]
            ^ words[right_starts[active_pairs] + offset]
        )
        prefix_lengths[active_pairs] += (
            np.bitwise_count(~difference & (difference - 1)) // 8
        )
        active_pairs = active_pairs[difference == 0]
    return prefix_lengths


class _SuffixGroups:
    """Suffixes sorted in ``order`` by group context, a prefix that grows from one byte to the longest Lyndon prefix.

    A group is a range of ``order``, identified by its start index. Unprocessed suffixes form a doubly linked list
    in text order, with the empty suffix as the sentinel at both ends. Following ``left`` out of the highest group
    therefore gives the previous smaller suffix.
    """

    def __init__(self, text: np.ndarray):
        size = self.size = len(text)
        bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
        self.order = np.argsort(text, kind="stable")
        self.slot = np.empty(size, np.int64)
        self.slot[self.order] = np.arange(size)
        self.group = np.append(bucket_offsets[text], -1)
        self.end = np.zeros(size + 2, np.int64)
        np.maximum.at(self.end, bucket_offsets[:-1], bucket_offsets[1:])
        self.left = np.roll(np.arange(size + 1), 1)
        self.right = np.roll(np.arange(size + 1), -1)
        self.repeats = np.zeros(size, np.int32)

    def finish_chain(self, stop: int) -> int:
        """Process a chain of singleton groups and return the new end of the unprocessed range.

        The chain continues while each suffix's previous smaller suffix becomes the next highest. A word repeated
        many times produces such a chain, and its steps are too small to benefit from vectorisation.
        """
        order = self.order.data
        slot = self.slot.data
        group = self.group.data
        end = self.end.data
        left = self.left.data
        right = self.right.data
        suffix = order[stop - 1]
        while stop > 1 and group[suffix] == end[group[left[suffix]]] == stop - 1:
            stop = stop - 1
            prev_smaller = left[suffix]
            successor = right[suffix]
            right[prev_smaller], left[successor] = successor, prev_smaller
            displaced = order[stop - 1]
            free_slot = slot[prev_smaller]
            order[free_slot], slot[displaced] = displaced, free_slot
            order[stop - 1], slot[prev_smaller] = prev_smaller, stop - 1
            end[group[prev_smaller]] = stop - 1
            group[prev_smaller], end[stop - 1], suffix = stop - 1, stop, prev_smaller
        return stop

    def independent_stretch(self, stop: int, window_size: int) -> int:
        """Return the start of a range of groups ending at ``stop`` in which no two groups are adjacent in the text."""
        highest_group = self.group.item(self.order.item(stop - 1))
        start = (
            self.end.item(self.group.item(self.order.item(stop - window_size)))
            if window_size <= stop
            else 0
        )
        if start >= highest_group:
            return highest_group
        members = self.order[start:stop]
        member_groups = self.group[members]
        left_groups = self.group[self.left[members]]
        dependent_groups = np.minimum(member_groups, left_groups)
        dependent_groups[member_groups == left_groups] = -1
        return max(
            start, self.end.item(dependent_groups.item(dependent_groups.argmax()))
        )

    def finish(self, start: int, stop: int) -> None:
        """Unlink ``order[start:stop]`` and append each run's context to that of its previous smaller suffix."""
        members = self.order[start:stop]
        prev_smaller = self.left[members]
        successors = self.right[members]
        extension_keys = self.group[members]
        if np.count_nonzero(self.group[prev_smaller] == extension_keys):
            prev_smaller, successors, extension_keys = self._join_runs(np.sort(members))
        self.right[prev_smaller], self.left[successors] = successors, prev_smaller
        has_prev = prev_smaller != self.size
        self._promote(prev_smaller[has_prev], extension_keys[has_prev])

    def _join_runs(
        self, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge runs of equal contexts and return each run's predecessor, successor and context extension key."""
        boundaries = np.concatenate(
            ([True], self.left[members[1:]] != members[:-1], [True])
        ).nonzero()[0]
        heads = members[boundaries[:-1]]
        tail_indices = boundaries[1:] - 1
        lengths = boundaries[1:] - boundaries[:-1]
        successors = self.right[members[tail_indices]]
        self.right[members] = successors.repeat(lengths)
        self.repeats[members] = tail_indices.repeat(lengths) - np.arange(len(members))
        # A run is never longer than its group, so this key sorts by group and then by run length.
        return self.left[heads], successors, self.group[heads] + lengths - 1

    def _promote(self, suffixes: np.ndarray, extension_keys: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current groups, ordered by ``extension_keys``."""
        old_groups = self.group[suffixes]
        context_keys = old_groups * self.size + extension_keys
        sort_order = context_keys.argsort()
        suffixes = suffixes[sort_order]
        old_groups = old_groups[sort_order]
        context_keys = context_keys[sort_order]
        run_starts, counts = _find_runs(old_groups)
        self.end[old_groups[run_starts]] -= counts
        split_points = self.end[old_groups]
        shift = split_points - run_starts.repeat(counts)
        sources = self.slot[suffixes]
        targets = shift + np.arange(len(old_groups))

        frees_slot = sources < split_points
        displaced = self.order[targets]
        displaced[(sources - shift)[~frees_slot]] = -1
        displaced = displaced[displaced >= 0]
        free_slots = sources[frees_slot]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[suffixes] = suffixes, targets

        run_starts, counts = _find_runs(context_keys)
        new_groups = targets[run_starts]
        self.group[suffixes], self.end[new_groups] = (
            new_groups.repeat(counts),
            new_groups + counts,
        )

    def emit(self) -> np.ndarray:
        """Sort within each group, lowest group first, and return the suffix array.

        Suffixes are ordered by prefix repeat count, then by the rank of the following suffix. The grouping arrays
        are freed, so no further grouping is possible after this call.
        """
        del self.slot, self.end, self.left
        order = self.order
        successors = self.right[self.order]
        del self.right
        max_dependency = np.maximum.accumulate(self.group[successors])
        group = self.group[order]
        del self.group
        rank = np.zeros(self.size + 1, np.int64)
        start = 0
        while start < self.size:
            first_blocked = max_dependency.searchsorted(start)
            stop = group[first_blocked] if first_blocked < self.size else self.size
            ready = slice(start, stop)
            primary_sort_key = (group[ready] + self.repeats[order[ready]]) * (
                self.size + 1
            )
            order[ready] = order[ready][
                (primary_sort_key + rank[successors[ready]]).argsort()
            ]
            rank[order[ready]] = np.arange(start + 1, stop + 1)
            start = stop
        return order


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
