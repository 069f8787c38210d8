"""Entity resolution jobs that match a table of requested names against the register.

Each job overwrites ``<requests>_resolution``, whose ``resolution_result`` struct holds the best match, a score
and a justification, and returns the rows with that struct flattened.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.jobs.indexes import (
    embed_and_index,
    read_name_index,
    sync_vector_index,
)
from exposurelink.operators.adjudication import (
    Adjudicator,
    adjudicate_by_replies,
    by_rules,
    final_attempts,
    nested,
)
from exposurelink.operators.aliases import get_current_names, apply_alias_matches
from exposurelink.operators.joins import salted_join
from exposurelink.operators.model_calls import EmbeddingModel, LanguageModel
from exposurelink.operators.name_search import NameSearch, index_names
from exposurelink.operators.register import apply_log, compact_log, build_name_history
from exposurelink.operators.vector_search import with_vector_candidates
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import DEFAULT_CANDIDATES, MATCHED

_REQUESTS_SCHEMA = "request_id bigint, master_entity string"


def resolve_by_spelling(
    store: Store,
    requests: str = "master_entities",
    register: str = "company_names",
    candidates: int = DEFAULT_CANDIDATES,
    adjudicator: Adjudicator = by_rules,
) -> DataFrame:
    """Retrieve candidates for each name from the name index, then select the matching entity, if any."""
    search = NameSearch(read_name_index(store, register), candidates)
    requests_df = store.read(requests, _REQUESTS_SCHEMA).distinct()
    return _publish_resolutions(
        store, requests, adjudicator(search.with_candidates(requests_df))
    )


def resolve_with_aliases(
    store: Store,
    requests: str = "master_entities",
    register: str = "company_names",
    changes: str = "company_changes",
    candidates: int = DEFAULT_CANDIDATES,
    aliases: str = "company_aliases",
) -> DataFrame:
    """Apply the change log to the register, then resolve by spelling, initials, former names and trading names."""
    trading_names_df = store.read(aliases, "company_id bigint, alias_name string")
    companies_df = store.read(register, "id bigint, name string")
    history_df = materialize(
        build_name_history(
            companies_df, store.read(changes, SCHEMAS["company_changes"])
        )
    )
    search = NameSearch(index_names(get_current_names(history_df)), candidates)
    spelling_results_df = materialize(
        by_rules(
            search.with_candidates(store.read(requests, _REQUESTS_SCHEMA).distinct())
        )
    )
    return _publish_resolutions(
        store,
        requests,
        apply_alias_matches(spelling_results_df, history_df, trading_names_df),
    )


def resolve_by_vector(
    store: Store,
    requests: str = "master_entities",
    register: str = "company_names",
    candidates: int = DEFAULT_CANDIDATES,
    adjudicator: Adjudicator = by_rules,
) -> DataFrame:
    """Sync the vector index and resolve by vector search, which also finds names with very different spellings."""
    index = sync_vector_index(store, register)
    requests_df = store.read(
        requests, f"{_REQUESTS_SCHEMA}, embedding array<float>"
    ).distinct()
    return _publish_resolutions(
        store,
        requests,
        adjudicator(with_vector_candidates(requests_df, index, candidates)),
    )


def resolve_with_models(
    store: Store,
    embedder: EmbeddingModel,
    model: LanguageModel,
    requests: str = "master_entities",
    register: str = "company_names",
    changes: str | None = None,
    candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Resolve raw names with hosted models: embed the requests and register, run a vector search, then adjudicate."""
    index = embed_and_index(store, embedder, register, changes)
    requests_df = store.read(requests, _REQUESTS_SCHEMA).distinct()
    embedded_df = embedder.fill(requests_df, "master_entity").withColumnRenamed(
        "error_text", "cause"
    )
    candidates_df = with_vector_candidates(embedded_df, index, candidates).drop(
        "embedding"
    )
    candidates_df = candidates_df.withColumn(
        "error_text", F.coalesce("cause", "error_text")
    )
    return _publish_resolutions(store, requests, model.adjudicate(candidates_df))


def resolve_from_replies(
    store: Store, requests: str = "master_entities", replies: str = "match_replies"
) -> DataFrame:
    """Resolve each request from the hosted adjudicator's latest logged attempt."""
    attempts_df = final_attempts(
        store.read(requests, _REQUESTS_SCHEMA),
        store.read(replies, SCHEMAS["match_replies"]),
    )
    return _publish_resolutions(store, requests, adjudicate_by_replies(attempts_df))


def refresh_stale_resolutions(
    store: Store,
    resolutions: str = "master_entities_resolution",
    register: str = "company_names",
    changes: str = "company_changes",
    candidates: int = DEFAULT_CANDIDATES,
    adjudicator: Adjudicator = by_rules,
) -> DataFrame:
    """Re-resolve stored matches whose company has since been deleted or renamed.

    Stale matches are written to ``<resolutions>_stale`` with the reason and new resolution, then updated in
    ``resolutions``. Other rows are unchanged, and a rerun finds no stale matches.
    """
    companies_df = store.read(register, "id bigint, name string")
    existing_df = store.read(resolutions)
    compacted_df = materialize(
        compact_log(store.read(changes, SCHEMAS["company_changes"]), companies_df)
    )
    current_df = compacted_df.select(
        F.col("id").alias("company_id"), "is_deleted", "name", "commit_version"
    )
    matches_df = existing_df.filter(F.col("status") == MATCHED).select(
        "request_id",
        "master_entity",
        "company_id",
        "resolution_result.best_match",
        "resolution_result.score",
    )
    reason = F.when(F.col("is_deleted"), "deleted").when(
        ~F.col("name").eqNullSafe(F.col("best_match")), "renamed"
    )
    stale_df = materialize(
        salted_join(matches_df, current_df, "company_id", ["request_id"])
        .select(
            *matches_df.columns,
            reason.alias("reason"),
            F.col("name").alias("current_name"),
            "commit_version",
        )
        .filter(F.col("reason").isNotNull())
    )
    is_up_to_date = stale_df.isEmpty()
    search = NameSearch(
        index_names(
            companies_df.limit(0)
            if is_up_to_date
            else apply_log(companies_df, compacted_df)
        ),
        candidates,
    )
    refreshed_df = materialize(
        adjudicator(
            search.with_candidates(stale_df.select("request_id", "master_entity"))
        )
    )
    new_columns = (
        F.col(name).alias(f"new_{name}")
        for name in ("status", "best_match", "company_id", "score")
    )
    report_df = store.publish(
        f"{resolutions}_stale",
        stale_df.join(refreshed_df.select("request_id", *new_columns), "request_id"),
    )
    if not is_up_to_date:
        store.publish(
            resolutions,
            existing_df.join(stale_df, "request_id", "left_anti").unionByName(
                nested(refreshed_df)
            ),
        )
    return report_df


def _publish_resolutions(
    store: Store, requests: str, resolutions: DataFrame
) -> DataFrame:
    published_df = store.publish(f"{requests}_resolution", nested(resolutions))
    return published_df.select("*", "resolution_result.*").drop("resolution_result")
