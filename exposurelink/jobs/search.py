"""Search a register by free text, returning ranked hits without selecting a match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.vectors import is_valid_vector
from exposurelink.jobs.indexes import embed_and_index
from exposurelink.operators.model_calls import EmbeddingModel
from exposurelink.operators.vector_search import NO_VECTOR, with_vector_hits
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import DEFAULT_CANDIDATES


def search_by_text(
    store: Store,
    embedder: EmbeddingModel,
    requests: str = "master_entities",
    register: str = "company_names",
    key: str = "id",
    text: str = "name",
    count: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Publish each requested name's ``count`` nearest neighbors and their similarity scores as ``<requests>_hits``.

    The requests and register are embedded with the hosted model, and the stored index is reused if it is up to date.
    Requests without a valid embedding are written to ``<requests>_hits_quarantine`` with the reason.
    """
    index = embed_and_index(store, embedder, register, key=key, text=text)
    requests_df = store.read(
        requests, "request_id bigint, master_entity string"
    ).distinct()
    embedded_df = materialize(embedder.fill(requests_df, "master_entity"))
    hits_df = with_vector_hits(embedded_df, index, count).select(
        *requests_df.columns, F.inline("hits")
    )
    reason = F.when(F.col("master_entity").isNull(), "no name").otherwise(
        F.coalesce("error_text", F.lit(NO_VECTOR))
    )
    invalid_df = embedded_df.filter(~is_valid_vector("embedding", embedder.vector_size))
    published_df, _ = store.publish_all(
        {
            f"{requests}_hits": hits_df.select(
                *requests_df.columns, "company_id", "candidate", "similarity", "rank"
            ),
            f"{requests}_hits_quarantine": invalid_df.select(
                *requests_df.columns, reason.alias("reason")
            ),
        }
    )
    return published_df
