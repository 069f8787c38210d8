"""Assign rows to shards using Maglev consistent hashing, in pure Spark SQL.

Shards fill a prime-sized lookup table round-robin, each following its own permutation of the slots (Eisenbud et al.,
"Maglev", NSDI 2016). Slot counts differ by at most one between shards, and adding or removing a shard moves few
rows between the others. The table is independent of the data, and each row needs one hash and one lookup.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537

# Caps the size of the broadcast table. 100 slots per shard keep the shards balanced to within 1%.
MAX_SLOTS = 1 << 21


def build_slot_table(shards: Sequence[int], n_slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= n_slots:
        raise ValueError(
            "shards must be distinct, at least one and no more than the slots"
        )
    round_robin = itertools.cycle(
        [(shard, _preferences(shard, n_slots)) for shard in sorted(shards)]
    )
    slot_to_shard: dict[int, int] = {}
    for shard, preferences in itertools.islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(
    rows: DataFrame,
    key: Column | str,
    shards: Sequence[int],
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based on the hash of ``key``, without a shuffle.

    Equal keys map to the same shard, which also holds for duplicate rows and null keys. Existing ``slot`` and
    ``shard`` columns are overwritten; other columns of any type are unchanged. Empty input gives empty output.
    """
    slot_to_shard = F.split(
        F.lit(",".join(map(str, build_slot_table(shards, n_slots)))), ","
    ).cast("array<int>")
    lookup_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    hashed_df = rows.withColumn(
        "slot", F.pmod(F.xxhash64(key), n_slots).cast("int")
    ).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, with one ``shard=N`` directory per shard. Large shards are split across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _preferences(shard: int, n_slots: int) -> Iterator[int]:
    """Return the shard's permutation of the slots. ``n_slots`` is prime, so any stride visits each slot once."""
    stride, offset = divmod(
        int.from_bytes(sha256(str(shard).encode()).digest()), n_slots
    )
    stride = stride % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))
