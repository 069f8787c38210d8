"""Synthetic test documents, including edge-case rows."""

import random
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from exposurelink.sources.datasets import dataset_path
from tests.helpers import make_df

SYLLABLES = "an ber ci do el fu ga hé in jo ka lü mo ne or pa qui ra st ta".split()

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted kept spans key row document fingerprint statistics features label fold hits item_ids n_words "
    "slot shard stratum level piece length covered rank word probability"
).split() + ["with.dot"]


def prose(seed, num_words):
    """Generate sentences of synthetic words with no repeated passages."""
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ", ", ".\n"]))
        num_words -= sentence_length
    return "".join(sentences).strip()


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "One"),
    (
        9005,
        "ÉCOLE école İstanbul ΟΔΟΣ 日本語 🙂 a\u00a0b c\x85d e\x1cf g\x00h e\u0301 \u0301x it's 12",
    ),
    (None, prose("no id", 90)),
    (None, None),
    (9006, prose("repeated", 90)),
    (9006, prose("repeated", 90)),
    (9007, prose("reused id", 90)),
    (9007, prose("reused id again", 90)),
    (9008, prose("long", 30_000)),
    (9009, "x" * 20_000),
]


def documents(spark, rows, num_partitions=3):
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def add_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{dataset_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(sql))
