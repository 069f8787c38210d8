"""Streaming jobs that sync indexes with the register's change feed and resolve incoming entity requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.vectors import is_valid_vector
from exposurelink.jobs.indexes import (
    name_index_table,
    read_name_index,
    get_or_build_vector_index,
    vector_index_table,
)
from exposurelink.operators.adjudication import Adjudicator, by_rules
from exposurelink.operators.name_search import NameSearch, index_names
from exposurelink.operators.register import CHANGE_ORDER, filter_valid_changes
from exposurelink.operators.rows import latest
from exposurelink.sources.batches import AppendTable
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize
from exposurelink.streaming.runs import deduplicate_stream, process_available_batches
from exposurelink.vocabulary import DEFAULT_CANDIDATES


def sync_name_index(
    store: Store, changes_df: DataFrame, register_table: str = "company_names"
) -> DataFrame:
    """Apply the available changes to the name index and return it. Only changed ids are reindexed."""
    read_name_index(store, register_table)
    changes_table = name_index_table(store, register_table).changes()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_table.upsert(
            index_names(latest(batch_df, ["id"], CHANGE_ORDER)), batch_id
        )

    process_available_batches(
        store, changes_table.name, filter_valid_changes(changes_df), process_batch
    )
    return read_name_index(store, register_table)


def sync_cell_vectors(
    store: Store,
    changes_df: DataFrame,
    vectors_table: str = "company_change_vectors",
    register_table: str = "company_names",
) -> DataFrame:
    """Apply the available changes to the vector index and return its entries. Only changed ids are assigned to cells.

    ``vectors_table`` holds each change's new vector. A change without a valid vector removes its id from the
    index, because the old vector represents the old name.
    """
    index = get_or_build_vector_index(store, register_table)
    index_table = vector_index_table(store, register_table)
    changes_table = index_table.changes()
    vectors_df = store.read(vectors_table, SCHEMAS["company_change_vectors"])
    should_delete = F.col("is_deleted") | ~is_valid_vector(
        "embedding", index.vector_size
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_changes_df = latest(batch_df, ["id"], CHANGE_ORDER).join(
            vectors_df, "change_id", "left"
        )
        entries_df = materialize(
            latest_changes_df.withColumn("is_deleted", should_delete)
        )
        assigned_df = index.place(entries_df.filter(~F.col("is_deleted")))
        changes_table.upsert(
            assigned_df.unionByName(
                entries_df.filter("is_deleted"), allowMissingColumns=True
            ),
            batch_id,
        )

    process_available_batches(
        store, changes_table.name, filter_valid_changes(changes_df), process_batch
    )
    return store.read(index_table.name)


def append_resolutions(
    store: Store,
    requests_df: DataFrame,
    register_table: str = "company_names",
    output_table: str = "live_resolutions",
    max_candidates: int = DEFAULT_CANDIDATES,
    adjudicator: Adjudicator = by_rules,
) -> DataFrame:
    """Resolve new requests against the index as of the start of the run and append the results to ``output_table``."""
    search = NameSearch(read_name_index(store, register_table), max_candidates)
    sink = AppendTable(
        store,
        output_table,
        "request_id bigint, master_entity string, requested_at timestamp_ntz, status string, "
        "best_match string, company_id bigint, score int, justification string",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(adjudicator(search.with_candidates(batch_df)), batch_id)

    new_requests_df = deduplicate_stream(
        requests_df.select("request_id", "master_entity", "requested_at"), "request_id"
    )
    process_available_batches(store, output_table, new_requests_df, process_batch)
    return sink.read()
