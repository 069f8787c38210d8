"""Test that sequence packing preserves the tokenizer's IDs and leaves little unused capacity."""

import math
import random
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from exposurelink.llm import batches, packing, queries, token_ids
from exposurelink.llm.corpus import read_table, get_tokenizer_path
from exposurelink.llm.packing import PackingConfig, assemble_sequences, pack_documents
from exposurelink.llm.token_ids import Encoder
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns

TOKENIZER = get_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def get_contiguous_sequence_sizes(pieces):
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def test_best_fit_assigns_item_to_tightest_bin():
    bins, offsets, is_open = PackingConfig(capacity=10, slack=0).best_fit(
        np.array([4, 7, 1, 4])
    )
    assert (bins.tolist(), offsets.tolist(), is_open.all()) == (
        [0, 1, 0, 0],
        [0, 0, 8, 4],
        True,
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_encoder_matches_tokenizer_regardless_of_cache_size(name, memory, monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", memory)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    for texts in (
        [""],
        ["a<|endoftext|>b 'S we'll"]
        + [(text or "")[:3000] for _, text in EDGE_CASE_ROWS],
        [prose(1, 99)],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_encoder_matches_tokenizer_on_random_characters():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    alphabet = [
        *map(chr, range(0x180)),
        *"aeJSÉ" * 40,
        *"'.,! " * 25,
        "\u030c",
        "Σ",
        "<|endoftext|>",
    ]
    text = "".join(rng.choices(alphabet, k=60_000))
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_preserves_edge_case_rows_across_batches_and_rounds(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    monkeypatch.setattr(packing, "TOKENS_PER_LOAD", 600)
    rows = EDGE_CASE_ROWS + [
        (doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(200)
    ]
    config = PackingConfig(capacity=256, slack=1, fan_in=2, carry=3)
    pieces_df = pack_documents(
        add_conflicting_columns(documents(spark, rows, 7)), TOKENIZER, 1, config
    )
    assert_rows_equal(
        collect_sorted_rows(pieces_df, "doc_id", "piece", "start", "length", "ids"),
        list(expected_pieces(rows, 256)),
    )
    assert max(get_contiguous_sequence_sizes(pieces_df)) == 256
    sequences = dict(
        collect_sorted_rows(assemble_sequences(pieces_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_merges_underfilled_bins_across_partitions(spark):
    corpus_df = documents(spark, [(doc_id, "a few words") for doc_id in range(40)], 8)
    assert (
        len(
            get_contiguous_sequence_sizes(
                pack_documents(corpus_df, TOKENIZER, 1, PackingConfig(fan_in=3))
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), TOKENIZER, 1).collect() == []


def test_query_uses_near_minimal_sequence_count(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    pieces = queries.packed_pieces(spark, data_dir).toArrow()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 4096)
    ]
    assert (
        collect_sorted_rows(pieces, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sizes = get_contiguous_sequence_sizes(pieces)
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


def test_encoding_full_slice_has_bounded_peak_memory():
    text = "the quick brown fox jumps over the lazy dog. " * 100
    texts = pa.array([text] * (batches.SLICE_BYTES // len(text)))
    encoder = Encoder(Path(TOKENIZER).read_text("utf-8"))
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert ids.tolist() == expected * len(texts) and np.diff(offsets).tolist() == [
        len(expected)
    ] * len(texts)
    assert peak_bytes < 10 * texts.nbytes
