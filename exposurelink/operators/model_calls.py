"""Model calls from Spark executors.

Calls are slow, costly and nondeterministic, so each distinct input is sent once and results are
materialized before use. A failed call is recorded in its row's ``error_text``.
"""

import json
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.prompts import ASSET, MATCH, RELEVANCE, PromptSpec
from exposurelink.functions.vectors import is_valid_vector
from exposurelink.operators.adjudication import adjudicate_by_replies
from exposurelink.operators.joins import salted_join
from exposurelink.operators.replies import (
    LookupClassifier,
    validate_asset,
    validate_relevance,
)
from exposurelink.operators.rows import repartition_for_parallelism
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import ERROR_PREFIX, SMALL_MODEL, VECTOR_SIZE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BATCH_SIZE = 256

# Supported result types, mapped from Spark DDL to Arrow.
ANSWER_TYPES = {"string": pa.string(), "array<float>": pa.list_(pa.float32())}

# Takes the body of a chat request and returns the text of the reply, as ``Endpoint.chat`` does.
Chat = Callable[[dict], str]

# HTTP status codes that indicate an invalid request payload.
BAD_INPUT_STATUSES = (400, 413, 422)


class ModelOutageError(RuntimeError):
    """Raised when every model call fails, so that this run does not replace previously published results."""


def is_input_error(error: Exception) -> bool:
    """Return whether the error was caused by invalid input rather than a service failure."""
    if isinstance(error, HTTPError):
        return error.code in BAD_INPUT_STATUSES
    return isinstance(error, ValueError | TypeError) and not isinstance(
        error, OSError | json.JSONDecodeError
    )


def check_model_availability(results: DataFrame) -> None:
    """Raise ``ModelOutageError`` if every ``call_in_batches`` result is an error, unless all are input errors."""
    cause = F.max(F.when(F.col("is_outage"), F.col("error_text")))
    success_count, cause = results.agg(
        F.count_if(F.col("error_text").isNull()), cause
    ).first()
    if cause and not success_count:
        raise ModelOutageError(f"no call succeeded: {cause}")


def make_batch_call(
    fn: Callable[[Any], Any], threads: int = 1
) -> Callable[[list], list]:
    """Wrap a single-input function as a batch function, with up to ``threads`` concurrent calls per task."""

    def try_call(value):
        try:
            return fn(value)
        except Exception as error:
            return error

    def call_batch(values: list) -> list:
        if threads == 1:
            return [try_call(value) for value in values]
        with ThreadPoolExecutor(threads) as pool:
            return list(pool.map(try_call, values))

    return call_batch


def call_in_batches(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[list], list],
    result_col: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    result_type: str = "string",
) -> DataFrame:
    """Apply ``batch_fn`` to ``input_col`` in batches, adding ``result_col``, ``error_text`` and ``is_outage``.

    ``batch_fn`` returns a result or an exception for each input. If it raises an input error instead, the batch is
    bisected and retried to isolate the invalid inputs, so the rest can succeed. Any other error fails
    the whole batch immediately and sets ``is_outage``.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    record_type = pa.struct(
        [
            (result_col, ANSWER_TYPES[result_type]),
            ("error_text", pa.string()),
            ("is_outage", pa.bool_()),
        ]
    )

    def to_record(result) -> tuple:
        if isinstance(result, Exception):
            return (
                None,
                str(result) or type(result).__name__,
                not is_input_error(result),
            )
        return result, None, False

    def process_batch(values: list) -> pa.Array:
        try:
            results = batch_fn(values)
            if len(results) != len(values):
                raise ValueError(f"{len(results)} answers to {len(values)} inputs")
            return pa.array([to_record(result) for result in results], record_type)
        except Exception as error:
            if len(values) == 1 or not is_input_error(error):
                return pa.array([to_record(error)] * len(values), record_type)
            midpoint = len(values) // 2
            return pa.concat_arrays(
                [process_batch(values[:midpoint]), process_batch(values[midpoint:])]
            )

    @F.arrow_udf(f"{result_col} {result_type}, error_text string, is_outage boolean")
    def call_model(inputs: pa.Array) -> pa.Array:
        offsets = range(0, len(inputs), batch_size)
        return pa.concat_arrays(
            [
                process_batch(inputs.slice(offset, batch_size).to_pylist())
                for offset in offsets
            ]
        )

    responses = repartition_for_parallelism(df).withColumn(
        "_outcome", call_model.asNondeterministic()(input_col)
    )
    return materialize(responses.select(*df.columns, "_outcome.*"))


def score_relevance(
    news: DataFrame,
    scorer: Callable[[str | None], str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    threads: int = 1,
) -> DataFrame:
    """Add ``relevance_pred_raw``, ``is_relevant`` and ``error_text`` using a caller-supplied scorer."""
    # Wrap the headline in a struct to make the join key null-safe, so null headlines are scored too.
    keyed = materialize(news).withColumn("_text", F.struct("headline"))
    replies = call_in_batches(
        keyed.select("_text").distinct(),
        F.col("_text.headline"),
        make_batch_call(scorer, threads),
        "relevance_pred_raw",
        batch_size,
    )
    return salted_join(
        keyed, validate_relevance(replies), "_text", news.columns
    ).select(
        *news.columns,
        "relevance_pred_raw",
        "is_relevant",
        F.concat(F.lit(ERROR_PREFIX), "error_text").alias("error_text"),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Chat model with up to ``threads`` concurrent requests per task. ``name`` identifies it in reply logs."""

    chat: Chat
    threads: int = 8
    name: str = SMALL_MODEL

    def ask_relevance(self, texts: DataFrame) -> DataFrame:
        """Add the raw relevance reply and its validation result for each distinct ``headline``."""
        return validate_relevance(
            self._ask(texts, RELEVANCE, "headline", "relevance_pred_raw")
        )

    def ask_asset(self, texts: DataFrame) -> DataFrame:
        """Add the raw asset reply for each distinct ``headline``."""
        return self._ask(texts, ASSET, "headline", "asset_pred_raw")

    def attempts(self, news: DataFrame) -> DataFrame:
        """Return raw and validated replies per distinct text. Only relevant texts get the asset call."""
        relevance_replies = self.ask_relevance(
            news.select("headline").dropna().distinct()
        )
        is_relevant = F.col("is_relevant").eqNullSafe(1)
        asset_replies = self.ask_asset(
            relevance_replies.filter(is_relevant).drop("error_text", "is_outage")
        )
        return validate_asset(
            asset_replies.unionByName(
                relevance_replies.filter(~is_relevant), allowMissingColumns=True
            )
        )

    def classify(self, news: DataFrame) -> DataFrame:
        """Classify headlines with the model."""
        return LookupClassifier(self.attempts(news))(news)

    def adjudicate(self, requests: DataFrame) -> DataFrame:
        """Resolve requests with the model, skipping the call when the search failed or found no candidates."""
        needs_call = F.col("error_text").isNull() & (F.size("candidates") > 0)
        payload = F.when(needs_call, F.to_json(F.struct("master_entity", "candidates")))
        keyed = materialize(requests.withColumn("_case", payload))
        replies = self._ask(
            keyed.select("_case").dropna().distinct(), MATCH, "_case", "reply"
        )
        replies = replies.withColumnRenamed("error_text", "_call_error")
        joined = salted_join(keyed, replies, "_case", requests.columns, "left")
        joined = joined.withColumn(
            "error_text", F.coalesce("error_text", "_call_error")
        )
        return adjudicate_by_replies(joined.select(*requests.columns, "reply"))

    def _ask(
        self, df: DataFrame, prompt_spec: PromptSpec, input_col: str, reply_col: str
    ) -> DataFrame:
        chat = self.chat
        request = prompt_spec.request(prompt_spec.prompt(input_col))
        batch_fn = make_batch_call(lambda body: chat(json.loads(body)), self.threads)
        return call_in_batches(df, request, batch_fn, reply_col)


@dataclass(frozen=True)
class EmbeddingModel:
    """Model that embeds up to ``batch_size`` texts per call, using a function such as ``Endpoint.embed``.

    Embeddings from different models are not comparable, so stored ones are reused only if ``name`` matches.
    """

    embed: Callable[[list[str]], list]
    vector_size: int = VECTOR_SIZE
    batch_size: int = DEFAULT_BATCH_SIZE
    name: str = "embedding_model"

    def fill(self, df: DataFrame, text_col: str) -> DataFrame:
        """Embed ``text_col`` for rows without a valid ``embedding``, recording per-row failures in ``error_text``."""
        if "embedding" not in df.columns:
            df = df.withColumn("embedding", F.lit(None).cast("array<float>"))
        is_pending = F.col(text_col).isNotNull() & ~is_valid_vector(
            "embedding", self.vector_size
        )
        pending = materialize(df.filter(is_pending).drop("embedding"))
        texts = pending.select(text_col).distinct()
        vectors = call_in_batches(
            texts,
            F.col(text_col),
            self.embed,
            "embedding",
            self.batch_size,
            "array<float>",
        )
        check_model_availability(vectors)
        embedded = salted_join(
            pending, vectors.drop("is_outage"), text_col, pending.columns
        )
        return df.filter(~is_pending).unionByName(embedded, allowMissingColumns=True)
