"""Build, store and read a register's name index and vector index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from exposurelink.operators.model_calls import EmbeddingModel
from exposurelink.operators.name_search import index_names
from exposurelink.operators.register import apply_log, compact_log
from exposurelink.operators.rows import fingerprint
from exposurelink.operators.vector_index import VectorIndex, build_index, update_index
from exposurelink.sources.batches import SyncedTable
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import (
    SchemaMismatchError,
    Store,
    quoted,
    generate_run_name,
)
from exposurelink.sources.workspace import (
    materialize,
    releasing_intermediates,
    run_concurrently,
)
from exposurelink.vocabulary import VECTOR_SIZE


class InvalidKeyError(ValueError):
    """Raised when a register's key column contains nulls or duplicates and cannot be used as an index key."""


def read_keyed_names(
    store: Store, register: str, key: str = "id", text: str = "name"
) -> DataFrame:
    """Validate a table's integer or string key, and return its key and text columns as ``id`` and ``name``."""
    names_df = store.read(register).select(quoted(key), quoted(text)).toDF("id", "name")
    key_type, text_type = (field.dataType for field in names_df.schema)
    if not (
        isinstance(key_type, IntegralType | StringType)
        and isinstance(text_type, StringType)
    ):
        raise SchemaMismatchError(
            f"{store.name(register)}: {key} should be an integer or a string, and {text} a string"
        )
    invalid_keys_df = (
        names_df.groupBy("id")
        .count()
        .filter(F.col("id").isNull() | (F.col("count") > 1))
    )
    if examples := invalid_keys_df.take(5):
        raise InvalidKeyError(
            f"{store.name(register)}: {key} must be filled and unique, unlike {[row.id for row in examples]}"
        )
    return (
        names_df.withColumn("id", F.col("id").cast("bigint"))
        if isinstance(key_type, IntegralType)
        else names_df
    )


def name_index_table(store: Store, register: str) -> SyncedTable:
    """Return the ``<register>_idx`` table: the latest build plus all changes synced since."""
    return SyncedTable(store, f"{register}_idx")


def vector_index_table(store: Store, register: str) -> SyncedTable:
    """Return the ``<register>_cell_vectors`` table: the latest build plus all changes synced since."""
    return SyncedTable(store, f"{register}_cell_vectors")


def build_name_index(
    store: Store,
    register: str = "company_names",
    key: str = "id",
    text: str = "name",
    version: int | None = None,
) -> DataFrame:
    """Overwrite ``<register>_idx`` with the normalized text and n-grams of each row.

    ``version`` is the latest commit included in the register and defaults to the last synced commit. Only later
    changes are applied to the new index.
    """
    return name_index_table(store, register).replace(
        index_names(read_keyed_names(store, register, key, text)), version
    )


def read_name_index(store: Store, register: str = "company_names") -> DataFrame:
    """Return the current name index, building it first if it does not exist."""
    table = name_index_table(store, register).name
    return (
        store.read(table) if store.exists(table) else build_name_index(store, register)
    )


@releasing_intermediates()
def build_vector_index(
    store: Store,
    register: str = "company_names",
    cell_count: int | None = None,
    vector_size: int = VECTOR_SIZE,
) -> VectorIndex:
    """Train the vector index from scratch and publish it as ``<register>_cells`` and ``<register>_cell_vectors``.

    Vectors are sorted by cell, so a filter on ``cell_id`` skips the row groups of other cells,
    while a large cell can still span many files.
    """
    companies_df, metadata = _read_vectors_with_metadata(store, register, vector_size)
    return _publish_vector_index(
        store,
        register,
        build_index(companies_df, cell_count, vector_size),
        metadata,
        generate_run_name(),
    )


def read_vector_index(
    store: Store, register: str = "company_names"
) -> VectorIndex | None:
    """Return the stored vector index, or None if it is missing or a build wrote only one of its two tables."""
    tables = f"{register}_cells", vector_index_table(store, register).name
    cells_metadata, vectors_metadata = map(store.notes, tables)
    if not cells_metadata or cells_metadata["learned"] != vectors_metadata.get(
        "learned"
    ):
        return None
    return VectorIndex(*map(store.read, tables), vectors_metadata["vector_size"])


def get_or_build_vector_index(
    store: Store, register: str = "company_names"
) -> VectorIndex:
    """Return the stored vector index, ready for inserts, building it first if it does not exist.

    A register with no valid vectors yields no cells, so a single cell centered on the origin is created.
    """
    index = read_vector_index(store, register) or build_vector_index(store, register)
    if index.regions.num_rows:
        return index
    origin = F.array_repeat(F.lit(0.0), index.vector_size)
    table = f"{register}_cells"
    cell_df = (
        store.spark.range(1)
        .select(F.lit(0), F.lit(0), origin, origin, "id", origin)
        .toDF(*index.cells.columns)
    )
    return VectorIndex(
        store.publish(table, cell_df, notes=store.notes(table)),
        index.vectors,
        index.vector_size,
    )


@releasing_intermediates()
def sync_vector_index(
    store: Store, register: str = "company_names", vector_size: int = VECTOR_SIZE
) -> VectorIndex:
    """Upsert the register's new and changed vectors into the stored index, and remove deleted ones.

    Nothing is written if the register is unchanged. The index is rebuilt if it is missing or uses a different model.
    Otherwise the cells are not retrained, so rebuild the index once the register has grown significantly.
    """
    companies_df, metadata = _read_vectors_with_metadata(store, register, vector_size)
    index = read_vector_index(store, register)
    stored_metadata = store.notes(vector_index_table(store, register).name)
    if index and metadata.items() <= stored_metadata.items():
        return index
    if (
        index
        and all(
            metadata[key] == stored_metadata[key] for key in ("model", "vector_size")
        )
        and index.regions.num_rows
    ):
        return _publish_vector_index(
            store,
            register,
            update_index(index, companies_df),
            metadata,
            stored_metadata["learned"],
        )
    return _publish_vector_index(
        store,
        register,
        build_index(companies_df, None, vector_size),
        metadata,
        generate_run_name(),
    )


@releasing_intermediates()
def refresh_embeddings(
    store: Store,
    embedder: EmbeddingModel,
    register: str = "company_names",
    changes: str | None = None,
    key: str = "id",
    text: str = "name",
) -> DataFrame:
    """Apply the ``changes`` log to the register, embed it with a hosted model and publish ``<register>_embedded``.

    Stored embeddings are reused if the name and model are unchanged. Embeddings in the register itself are
    ignored because their model is unknown. Names whose model call fails are retried on the next run.
    """
    target = f"{register}_embedded"
    companies_df = read_keyed_names(store, register, key, text)
    if changes is not None:
        compacted_df = materialize(
            compact_log(store.read(changes, SCHEMAS["company_changes"]), companies_df)
        )
        companies_df = apply_log(companies_df, compacted_df)
    stored_metadata = store.notes(target)
    if stored_metadata.get("model") == embedder.name:
        companies_df = companies_df.join(
            store.read(target).select("id", "name", "embedding"), ["id", "name"], "left"
        )
    embedded_df = materialize(
        embedder.fill(companies_df, "name").select(
            "id", "name", "embedding", "error_text"
        )
    )
    metadata = {"model": embedder.name, "rows": fingerprint(embedded_df)}
    return (
        store.read(target)
        if metadata == stored_metadata
        else store.publish(target, embedded_df, notes=metadata)
    )


def embed_and_index(
    store: Store,
    embedder: EmbeddingModel,
    register: str = "company_names",
    changes: str | None = None,
    key: str = "id",
    text: str = "name",
) -> VectorIndex:
    """Run ``refresh_embeddings``, then upsert the vectors into the index of ``<register>_embedded``."""
    refresh_embeddings(store, embedder, register, changes, key, text)
    return sync_vector_index(store, f"{register}_embedded", embedder.vector_size)


def _read_vectors_with_metadata(
    store: Store, register: str, vector_size: int
) -> tuple[DataFrame, dict]:
    """Return the register's vectors and the metadata used to check whether an index was built from them."""
    key_type = (
        "string"
        if dict(store.read(register).dtypes).get("id") == "string"
        else "bigint"
    )
    companies_df = store.read(
        register, f"id {key_type}, name string, embedding array<float>"
    )
    model_name = store.notes(register).get("model")
    return companies_df, {
        "source": fingerprint(companies_df),
        "model": model_name,
        "vector_size": vector_size,
    }


def _publish_vector_index(
    store: Store, register: str, index: VectorIndex, metadata: dict, training_run: str
) -> VectorIndex:
    """Publish both index tables tagged with ``training_run``, since an interrupted run may overwrite only one."""
    # Materialize first: sorting reads its input twice, and assigning vectors to cells is expensive.
    sorted_df = materialize(index.vectors).orderBy("cell_id", "id")
    cells_df, vectors_df = run_concurrently(
        store.spark,
        lambda: store.publish(
            f"{register}_cells", index.cells, notes={"learned": training_run}
        ),
        lambda: vector_index_table(store, register).replace(
            sorted_df, notes={**metadata, "learned": training_run}
        ),
    )
    return VectorIndex(cells_df, vectors_df, index.vector_size)
