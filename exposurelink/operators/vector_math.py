"""NumPy and Arrow routines that vector indexing and search tasks run on their own partition."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of scores in memory per batch, with a minimum row count to keep matrix multiplication fast.
SCORES_PER_STEP = 250_000
MIN_ROWS_PER_STEP = 32

# Target number of distances per batch when selecting cells, and number of queries per search batch.
DISTANCES_PER_STEP = 2_000_000
QUERIES_PER_STEP = 32_768

# Matrix multiplication may round identical rows differently, but the error is far below this precision.
SAFE_DECIMALS = 9


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null vectors of equal length to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the row indices of the ``count`` nearest centroids for each point, in arbitrary order."""
    nearest = np.empty((len(points), count), np.int32)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    for batch in _steps(len(points), len(centroids)):
        distances = (half_sq_norms - points[batch] @ centroids.T).round(SAFE_DECIMALS)
        if count == 1:
            nearest[batch, 0] = distances.argmin(axis=1)
        else:
            nearest[batch] = distances.argpartition(count - 1, axis=1)[:, :count]
    return nearest


def cell_sums(vectors: pa.Table, cells: pa.Table) -> pa.Table:
    """Run one k-means step: assign vectors to the nearest ``mean`` and return each cell's ``total`` and ``size``.

    ``mean`` becomes the new ``centre``. ``moved`` counts the vectors previously assigned to a different cell.
    """
    points = l2_normalize(to_matrix(vectors["embedding"]))
    labels, old_labels = (
        find_nearest_cells(points, to_matrix(cells[name]))[:, 0]
        for name in ("mean", "centre")
    )
    nonempty_cells, inverse, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    totals = np.column_stack(
        [np.bincount(inverse, component) for component in points.T]
    )
    cell_columns = (
        cells.select(["cell_id", "region", "mean"]).take(nonempty_cells).columns
    )
    aggregates = [
        list(totals),
        sizes,
        np.bincount(inverse[labels != old_labels], minlength=len(nonempty_cells)),
    ]
    return pa.table(
        [*cell_columns, *aggregates],
        ["cell_id", "region", "centre", "total", "size", "moved"],
    )


def nearest_probes(
    queries: pa.Table, cells: pa.Table, regions: pa.Table, region_count: int, count: int
) -> pa.Table:
    """Merge each query's ``cell_ids`` with the ``cells`` in its nearest regions and keep the ``count`` nearest.

    ``remoteness`` is a distance proxy that ranks a query's cells in the same order as the true distance.
    """
    points = l2_normalize(to_matrix(queries["embedding"]))
    probed_regions = find_nearest_cells(
        points, to_matrix(regions["centre"]), region_count
    )
    cell_regions = regions["region"].to_numpy().searchsorted(cells["region"].to_numpy())
    rows, cell_idx, distances = _nearest_in_regions(
        points, probed_regions, to_matrix(cells["centre"]), cell_regions, count
    )
    previous_rows, previous_ids = _flatten_lists(queries["cell_ids"])
    rows, ids = np.append(previous_rows, rows), np.append(
        previous_ids, cells["cell_id"].to_numpy()[cell_idx]
    )
    distances = np.append(_flatten_lists(queries["remoteness"])[1], distances)
    if len(previous_rows) or np.bincount(rows).max(initial=0) > count:
        top_k = _top_k_indices_per_group(count, rows, distances, ids)
        rows, ids, distances = rows[top_k], ids[top_k], distances[top_k]
    offsets = rows.searchsorted(np.arange(len(points) + 1))
    lists = (pa.ListArray.from_arrays(offsets, values) for values in (ids, distances))
    return pa.table(
        [queries["query"], queries["embedding"], *lists],
        ["query", "embedding", "cell_ids", "remoteness"],
    )


def split_by_shard(queries: pa.Table, cells_per_shard: int) -> pa.Table:
    """Return one row per query and probed ``shard``, with ``cell_ids`` restricted to that shard."""
    rows, ids = _flatten_lists(queries["cell_ids"])
    ids = (np.sort(rows << 32 | ids) & 0xFFFFFFFF).astype(np.int32)
    starts = np.flatnonzero(np.diff(rows << 32 | ids // cells_per_shard, prepend=-1))
    routed = queries.drop_columns("cell_ids").take(rows[starts])
    routed = routed.append_column(
        "cell_ids", pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)
    )
    return routed.append_column(
        "shard", pa.array(ids[starts] // cells_per_shard, pa.int64())
    )


def find_top_k_matches(queries: pa.Table, companies: pa.Table, count: int) -> pa.Table:
    """Return each query's ``count`` nearest companies whose ``cell_id`` is in its ``cell_ids``.

    Matches are ranked by descending cosine similarity, with ties broken by the smaller id. If the queries have a
    ``floor`` column, matches below that similarity threshold are excluded.
    """
    companies = companies.sort_by("id")
    right = to_matrix(companies["embedding"])
    cell_groups = _group_indices_by_value(companies["cell_id"].to_numpy())
    cells = {
        cell: (indices, l2_normalize(right[indices]).astype(np.float32))
        for cell, indices in cell_groups
    }

    def search_batch(batch: pa.Table) -> pa.Table:
        left, (query_rows, cell_ids) = to_matrix(batch["embedding"]), _flatten_lists(
            batch["cell_ids"]
        )
        thresholds = (
            batch["floor"].to_numpy()
            if "floor" in batch.column_names
            else np.full(len(left), -np.inf)
        )
        probes = (
            (query_rows[idx], *cells[cell])
            for cell, idx in _group_indices_by_value(cell_ids)
            if cell in cells
        )
        query_idx, company_idx = _find_candidate_pairs(
            l2_normalize(left).astype(np.float32), thresholds, probes, count
        )
        cosine = _cosine_similarities(left, query_idx, right, company_idx)
        top_k = _top_k_indices_per_group(count, query_idx, -cosine, company_idx)
        top_k = top_k[cosine[top_k] >= thresholds[query_idx[top_k]]]
        return pa.table(
            {
                "query": batch["query"].take(query_idx[top_k]),
                "company_id": companies["id"].take(company_idx[top_k]),
                "candidate": companies["name"].take(company_idx[top_k]),
                "similarity": cosine[top_k],
            }
        )

    starts = range(0, queries.num_rows, QUERIES_PER_STEP)
    return pa.concat_tables(
        search_batch(queries.slice(start, QUERIES_PER_STEP)) for start in starts
    )


def _nearest_in_regions(
    points: np.ndarray,
    probed_regions: np.ndarray,
    centroids: np.ndarray,
    cell_regions: np.ndarray,
    count: int,
) -> list[np.ndarray]:
    """Find each point's ``count`` nearest centroids within its ``probed_regions``, including ties.

    Return parallel arrays of point indices, centroid indices and distance proxies.
    """
    region_cells = dict(_group_indices_by_value(cell_regions))
    blocks = {
        region: (centroids[idx].T.copy(), (centroids[idx] ** 2).sum(axis=1) / 2)
        for region, idx in region_cells.items()
    }
    sorted_cells = np.concatenate(list(region_cells.values()))
    max_cells = max(map(len, region_cells.values()))
    region_offsets = cell_regions[sorted_cells].searchsorted(
        np.arange(probed_regions.max() + 1)
    )
    max_candidates = probed_regions.shape[1] * max_cells
    batch_size = max(1, DISTANCES_PER_STEP // max_candidates)
    kth = min(count, max_candidates) - 1
    results = []
    for start in range(0, len(points), batch_size):
        batch = probed_regions[start : start + batch_size]
        distances = np.full((batch.size, max_cells), np.inf)
        for region, idx in _group_indices_by_value(batch.ravel()):
            if region in blocks:
                block, half_sq_norms = blocks[region]
                distances[idx, : len(half_sq_norms)] = (
                    half_sq_norms - points[start + idx // batch.shape[1]] @ block
                )
        distances = distances.reshape(len(batch), max_candidates)
        cutoffs = np.nan_to_num([np.partition(row, kth)[kth] for row in distances])
        nearest = np.flatnonzero(distances <= cutoffs[:, None])
        cell_idx = sorted_cells[
            region_offsets[batch.ravel()[nearest // max_cells]] + nearest % max_cells
        ]
        results.append(
            (start + nearest // max_candidates, cell_idx, distances.ravel()[nearest])
        )
    return [np.concatenate(column) for column in zip(*results)]


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and element values."""
    lists = lists.combine_chunks()
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths()),
        lists.flatten().to_numpy(),
    )


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(value, indices)`` for each distinct value in ascending order. Values must be non-negative."""
    order = values.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def _top_k_indices_per_group(
    count: int, groups: np.ndarray, key: np.ndarray, tie_breaker: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``count`` smallest keys in each group."""
    order = np.lexsort((tie_breaker, key, groups))
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < count
    ]


def _find_candidate_pairs(
    left: np.ndarray,
    thresholds: np.ndarray,
    probes: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs that may rank in a left row's top ``count``, using a fast matrix product of unit vectors.

    Each item in ``probes`` describes one cell: the left row indices that probe it, the right row indices it
    contains, and the vectors of those right rows.
    """
    # Twice the worst-case rounding error of a single-precision dot product of unit vectors.
    tolerance = 2 * left.shape[1] * np.finfo(np.float32).eps
    thresholds = (thresholds - tolerance).astype(np.float32)
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for query_rows, company_rows, cell_vectors in probes:
        for batch in _steps(len(query_rows), len(company_rows)):
            rows = query_rows[batch]
            approx_scores = cell_vectors @ left[rows].T
            is_candidate = approx_scores >= thresholds[rows]
            if len(company_rows) >= count and np.count_nonzero(is_candidate) > len(
                rows
            ):
                thresholds[rows] = np.maximum(
                    thresholds[rows],
                    _top_k_lower_bound(count, approx_scores) - tolerance,
                )
                is_candidate = approx_scores >= thresholds[rows]
            company_idx, query_idx = np.divmod(np.flatnonzero(is_candidate), len(rows))
            candidates.append(
                (
                    rows[query_idx],
                    company_rows[company_idx],
                    approx_scores[company_idx, query_idx],
                )
            )
    left_rows, right_rows, approx_scores = map(np.concatenate, zip(*candidates))
    meets_threshold = approx_scores >= thresholds[left_rows]
    return left_rows[meets_threshold], right_rows[meets_threshold]


def _top_k_lower_bound(count: int, scores: np.ndarray) -> np.ndarray:
    """Return a lower bound on each column's ``count``-th highest score, sorting only a few group maxima."""
    group_count = min(8 * count, len(scores))
    maxima = (
        scores[: len(scores) // group_count * group_count]
        .reshape(-1, group_count, scores.shape[1])
        .max(axis=0)
    )
    return np.sort(maxima, axis=0)[-count]


def _cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity per row pair. A fixed summation order makes equal vectors tie exactly across tasks."""
    dot, left_sq_norm, right_sq_norm = np.zeros((3, len(left_rows)))
    for left_column, right_column in zip(left.T, right.T):
        x = left_column[left_rows]
        y = right_column[right_rows]
        dot += x * y
        left_sq_norm += x * x
        right_sq_norm += y * y
    return dot / np.sqrt(left_sq_norm * right_sq_norm)


def _steps(rows: int, columns: int) -> Iterator[slice]:
    batch_size = max(MIN_ROWS_PER_STEP, SCORES_PER_STEP // columns)
    return (slice(start, start + batch_size) for start in range(0, rows, batch_size))
