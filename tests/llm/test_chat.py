"""Tests for chat template formatting, loss masks and round-trip parsing. All turns are synthetic."""

from pyspark.sql import functions as F

from exposurelink.llm.chat import (
    PART_FIELDS,
    content_part,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, add_conflicting_columns

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_text_turns(spark, rows):
    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)
    return add_conflicting_columns(
        turns_df.withColumn("parts", F.array(content_part("text", text=F.col("text"))))
    )


def collect_conversations(formatted_df):
    columns = parse_turns(F.col("text")), extract_loss_text(
        F.col("text"), F.col("loss_spans")
    )
    rows = (
        formatted_df.orderBy("conv_id", "segment").select("conv_id", *columns).collect()
    )
    return [
        (conv_id, [tuple(turn) for turn in turns], loss_text)
        for conv_id, turns, loss_text in rows
    ]


def test_typed_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        {"type": "text", "text": "Compare é "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "image", "width": -1},
    ]
    answer = [
        {"type": "text", "text": "See <"},
        {"text": "|image|>"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    formatted_df = format_conversations(
        make_df(
            spark,
            TYPED_TURNS_SCHEMA,
            [(1, 1, "assistant", answer), (1, 0, "user", question)],
        )
    )
    [row] = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\nCompare é <|image|><|audio|><|image|><|im_end|>\n"
        "<|im_start|>assistant\nSee &lt;|image|><|document|><|im_end|>\n"
    )
    attachments = [(part.type, part.uri, part.tokens) for part in row.attachments]
    assert attachments == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 38),
        ("image", None, 1),
        ("document", "c.pdf", 512),
    ]
    assert row.n_tokens == 2 * 5 + 5 + 6 + 38 + 1 + 512
    assert [row.text.encode()[start:end] for start, end in row.loss_spans] == [
        b"See &lt;|image|><|document|>"
    ]
    assert "Python" not in get_physical_plan(formatted_df)


def test_arbitrary_text_and_roles_round_trip(spark):
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "&lt;| &amp; &#10; &",
        "<<|<",
        "<\n",
        "\\E$1\n\n",
    ]
    texts += [text for _, text in EDGE_CASE_ROWS]
    turns = [(role, text) for text in texts for role in ("user", "assistant")] + [
        (text, "hi") for text in texts[:6]
    ]
    formatted_df = format_conversations(
        make_text_turns(spark, [(7, turn, *row) for turn, row in enumerate(turns)])
    )
    expected = [(role or "", text or "") for role, text in turns]
    assert collect_conversations(formatted_df) == [
        (7, expected, "".join(filter(None, texts)))
    ]


def test_ties_duplicates_and_null_keys_are_ordered_deterministically(spark):
    rows = [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "assistant", "c"),
        (None, 0, "assistant", "c"),
    ]
    rows += [(1, None, "user", "last"), (1, 5, "user", "first")]
    assert collect_conversations(
        format_conversations(make_text_turns(spark, rows))
    ) == [
        (
            None,
            [("assistant", "c"), ("assistant", "c"), ("user", "a"), ("user", "b")],
            "cc",
        ),
        (1, [("user", "first")], ""),
        (1, [("user", "last")], ""),
    ]


def test_long_conversation_is_split_into_segments_losslessly(spark):
    turns_df = make_text_turns(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(25)]
    )
    segments = collect_sorted_rows(
        format_conversations(turns_df, segment_turns=10),
        "segment",
        "n_segments",
        "n_turns",
        "text",
    )
    assert [segment[:3] for segment in segments] == [(0, 3, 10), (1, 3, 10), (2, 3, 5)]
    assert [("".join(segment[3] for segment in segments),)] == collect_sorted_rows(
        format_conversations(turns_df), "text"
    )


def test_many_tied_or_null_turn_numbers_produce_bounded_ordered_segments(spark):
    tied_rows = [(None, i % 2, "user", f"text {i % 7}") for i in range(45)]
    unnumbered_rows = [(1, 3, "user", "first")] + [(1, None, "assistant", "again")] * 21
    formatted_df = format_conversations(
        make_text_turns(spark, [*tied_rows, *unnumbered_rows, (2, 0, "user", "hi")]),
        segment_turns=10,
    )
    segment_sizes = {None: [10, 10, 10, 10, 5], 1: [1, 10, 10, 1], 2: [1]}
    expected = [
        (conv_id, segment, len(sizes), size)
        for conv_id, sizes in segment_sizes.items()
        for segment, size in enumerate(sizes)
    ]
    assert (
        collect_sorted_rows(formatted_df, "conv_id", "segment", "n_segments", "n_turns")
        == expected
    )
    parsed_turns = [
        turn for _, turns, _ in collect_conversations(formatted_df) for turn in turns
    ]
    assert parsed_turns == [row[2:] for row in sorted(tied_rows) + unnumbered_rows] + [
        ("user", "hi")
    ]


def test_handles_null_parts_and_empty_input(spark):
    formatted_df = format_conversations(
        make_df(spark, TYPED_TURNS_SCHEMA, [(1, 0, "user", None)])
    )
    assert collect_sorted_rows(formatted_df, "text") == [
        ("<|im_start|>user\n<|im_end|>\n",)
    ]
    assert format_conversations(make_df(spark, TYPED_TURNS_SCHEMA, [])).collect() == []
