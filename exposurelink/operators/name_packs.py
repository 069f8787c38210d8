"""Pack names and their postings into per-shard rows for the shuffle."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from exposurelink.operators.gram_math import Postings, places

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES_PER_PACK = 64


def group_by_shard(
    names: pa.RecordBatch, postings: Postings, shard_count: int
) -> pa.RecordBatch:
    """Return one row per name and ``shard``, sorted by shard, with its ``signatures`` and their ``skipped`` grams."""
    keys = postings.signatures % shard_count << 32 | postings.rows
    order = keys.argsort()
    keys = keys.take(order)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys.take(starts)
    offsets = np.append(starts, len(order))
    lists = (
        pa.ListArray.from_arrays(offsets, values.take(order))
        for values in (postings.signatures, postings.skipped)
    )
    columns = [*names.take(keys & 0xFFFFFFFF).columns, keys >> 32, *lists]
    return pa.record_batch(
        columns, [*names.schema.names, "shard", "signatures", "skipped"]
    )


def pack_names(
    names: pa.RecordBatch, postings: Postings, shard_count: int, for_scouts: bool
) -> pa.RecordBatch:
    """Pack the rows of ``group_by_shard`` into arrays of up to ``NAMES_PER_PACK`` names from the same shard.

    ``counts`` holds the number of ``signatures`` and ``skipped`` entries for each name in a pack.
    """
    rows = group_by_shard(names, postings, shard_count)
    shards = rows["shard"].to_numpy()
    signature_offsets = rows["signatures"].offsets.to_numpy()
    starts = np.flatnonzero(
        places(np.unique(shards, return_counts=True)[1]) % NAMES_PER_PACK == 0
    )
    pack_offsets = np.append(starts, len(shards))
    packs = {
        column: pa.ListArray.from_arrays(pack_offsets, rows[column])
        for column in names.schema.names
    }
    packs |= {
        "shard": shards[starts],
        "counts": pa.ListArray.from_arrays(pack_offsets, np.diff(signature_offsets)),
    }
    for column, dtype in [("signatures", pa.int64()), ("skipped", pa.int32())]:
        packs[column] = pa.ListArray.from_arrays(
            signature_offsets[pack_offsets], rows[column].flatten().cast(dtype)
        )
    return pa.record_batch(packs | {"for_scouts": np.full(len(starts), for_scouts)})


def unpack_names(packs: pa.Table, *columns: str) -> pa.Table:
    """Return one row per packed name, with the given ``columns``, its ``signatures`` and their ``skipped`` grams."""
    arrays = {
        column: packs[column].combine_chunks().flatten()
        for column in (*columns, "counts", "signatures", "skipped")
    }
    offsets = np.append(0, np.cumsum(arrays.pop("counts").to_numpy()))
    for column in ("signatures", "skipped"):
        arrays[column] = pa.ListArray.from_arrays(
            offsets, arrays[column].cast(pa.int64())
        )
    return pa.table(arrays)
