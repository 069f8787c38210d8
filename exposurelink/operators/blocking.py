"""Generate blocking keys (signatures) for names. Two names are compared only if they share a signature."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from exposurelink.operators.gram_math import SLACK, GramSets, Postings, places

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of hash buckets for n-gram frequencies, which fixes the size of the table sent to tasks.
FREQUENCY_SLOTS = 1 << 16

# Only n-grams in the same class are paired. More classes give fewer pairs but extend the prefix into common n-grams.
GRAM_CLASSES = 3

# Names with more n-grams than this would generate too many pairs, so they use single n-gram signatures.
MAX_PAIRED_GRAMS = 128


class PrefixFilterBlocker:
    """Exact blocking by prefix filtering, for batches of up to 32,768 names. No pair meeting its threshold is missed.

    N-grams are ordered globally by frequency in the indexed names, rarest first. A name that shares a fraction ``t``
    of its n-grams with another must share one in its first ``1 - t``, so common n-grams rarely become blocking keys.

    There are only a few thousand distinct n-grams, so in a large join even rare ones produce large blocks. N-gram
    pairs are used in that case: among any ``GRAM_CLASSES + 1`` shared n-grams, two belong to the same class.
    """

    def __init__(self, names: DataFrame):
        def count_grams(batches):
            # The extra bucket at the end holds the name count.
            counts = np.zeros(FREQUENCY_SLOTS + 1, np.int64)
            for batch in batches:
                np.add.at(
                    counts, GramSets(batch["norm_name"]).hashes % FREQUENCY_SLOTS, 1
                )
                counts[-1] += len(batch)
            yield pa.record_batch(
                {"slot": np.flatnonzero(counts), "uses": counts[counts > 0]}
            )

        partial_counts = names.select("norm_name").mapInArrow(
            count_grams, "slot bigint, uses bigint"
        )
        slots, frequencies = (
            partial_counts.groupBy("slot").sum("uses").toArrow().columns
        )
        totals = np.bincount(
            slots.to_numpy(), frequencies.to_numpy(), FREQUENCY_SLOTS + 1
        )
        self._frequency = totals[:-1].astype(np.float32)
        self._rarity = (
            self._frequency.argsort(kind="stable").argsort().astype(np.uint16)
        )
        self.gram_count = int(totals[:-1].sum())
        self.name_count = int(totals[-1])

    def crowds(self, names: GramSets, thresholds: np.ndarray) -> np.ndarray:
        """Estimate the number of candidates for each name when blocking on single n-grams."""
        postings = self.sign(names, thresholds, np.zeros(len(thresholds), bool))
        return np.bincount(
            postings.rows,
            np.sort(self._frequency)[postings.signatures >> 32],
            len(thresholds),
        )

    def signatures(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 48-bit signature for each n-gram hash. Rarer n-grams sort first."""
        return self._rarity[hashes % FREQUENCY_SLOTS].astype(np.int64) << 32 | (
            hashes >> 32
        ) % (1 << 32)

    def sign(
        self,
        names: GramSets,
        thresholds: np.ndarray,
        by_pairs: np.ndarray,
        keep_single: bool = False,
    ) -> Postings:
        """Build postings from each name's rarest n-grams, paired where ``by_pairs``; ``keep_single`` emits both kinds."""
        sizes = names.sizes
        min_overlap = names.sizes * (thresholds - SLACK)
        # Pack the row index and signature into one integer so that a single sort orders every name's n-grams.
        packed = np.sort(names.rows << 48 | names.values(self.signatures))
        starts = np.cumsum(sizes) - sizes

        def take_prefix(lengths: np.ndarray) -> Postings:
            lengths = np.minimum(lengths, sizes)
            rows = np.repeat(np.arange(len(sizes)), lengths)
            offsets = places(lengths)
            return Postings(
                rows, packed.take(starts.take(rows) + offsets) & (1 << 48) - 1, offsets
            )

        prefix_lengths = np.floor(sizes - min_overlap).astype(np.int64) + 1
        # Keep single n-grams where a matching name may share too few n-grams to form a pair, or be too long for pairs.
        needs_single = (min_overlap <= GRAM_CLASSES) | (
            sizes >= MAX_PAIRED_GRAMS * (thresholds - SLACK)
        )
        singles = take_prefix(prefix_lengths * (keep_single | ~by_pairs | needs_single))
        pairs = _build_gram_pairs(
            take_prefix(
                (prefix_lengths + GRAM_CLASSES)
                * (by_pairs & (sizes <= MAX_PAIRED_GRAMS))
            )
        )
        return Postings(*map(np.concatenate, zip(singles, pairs)))


def _build_gram_pairs(grams: Postings) -> Postings:
    """Pair each of a name's ordered n-grams with every earlier n-gram in the same class."""
    groups = grams.rows * GRAM_CLASSES + grams.signatures % GRAM_CLASSES
    order = groups.argsort(kind="stable")
    earlier_counts = places(np.bincount(groups))
    later_indices = np.repeat(np.arange(len(order)), earlier_counts)
    first = grams.take(order[later_indices - 1 - places(earlier_counts)])
    second = grams.take(order[later_indices])
    signatures = (first.signatures << 15 ^ second.signatures) | -(1 << 63)
    return Postings(
        second.rows, signatures, np.maximum(second.skipped - GRAM_CLASSES, 0)
    )
