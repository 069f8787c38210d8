"""Tests that word tokenization is independent of how texts are sliced into batches."""

import pyarrow as pa

from exposurelink.llm import batches
from exposurelink.llm.batches import LOWER_CASED, TokenizedBatch, iter_text_slices
from tests.llm.texts import EDGE_CASE_ROWS


def test_tokenization_matches_whitespace_split_in_every_slice(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    texts = pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    chunks = [texts[text_slice] for text_slice in iter_text_slices(texts)]
    assert len(chunks) > 3 and pa.concat_arrays(chunks) == texts
    for chunk in chunks:
        tokenized, lowercased = TokenizedBatch(chunk, LOWER_CASED), [
            text.encode().lower() for text in chunk.to_pylist()
        ]
        vocabulary, word_indices = tokenized.vocabulary()
        expected = [word for text in lowercased for word in text.split()]
        assert vocabulary.take(word_indices).to_pylist() == expected
        assert tokenized.counts.tolist() == [len(text.split()) for text in lowercased]
        spans = zip(tokenized.owner, tokenized.source, tokenized.lengths)
        assert [
            lowercased[text_index][start : start + length]
            for text_index, start, length in spans
        ] == expected
