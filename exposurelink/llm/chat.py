"""Format multimodal conversations for training using only Spark SQL expressions.

Each turn is rendered as ``<|im_start|>role``, a newline, its content parts, ``<|im_end|>`` and a newline. A visitor
renders the parts in order: text is inlined, while images, audio and documents become placeholders whose URI and
expanded token count are recorded. All special tokens start with ``<|``, which is escaped in content.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.operators.rows import with_global_row_number
from exposurelink.sources.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Template overhead: the start and end markers, the role and two newlines.
TOKENS_PER_TURN = 5

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# A bucket (the "stretch" column) is a range of turn numbers in a conversation. Its turns are sorted by _TURN_ORDER.
_TURN_BUCKET_KEYS = ["conversation", "stretch"]
_TURN_ORDER = ["turn", "role", "content", "attachments"]


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a ``text``, ``image``, ``audio`` or ``document`` part struct. Omitted ``PART_FIELDS`` are null."""
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(type_).alias(name)
            for name, type_ in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape ``&`` and any ``<`` that could start a special token, even across parts. Null becomes an empty string."""
    return F.regexp_replace(
        F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")),
        r"<(?=\||\z)",
        "&lt;",
    )


def unescape(text: Column) -> Column:
    """Restore an escaped text or role."""
    for entity, character in (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and estimates its expanded token count.

    A missing or invalid size defaults to one patch, one second or one page. Text counts as one token per
    word. Override the ``visit_`` methods to support other models.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's ``text`` and ``tokens``, with ``type`` and ``uri`` set for attachments.

        Null parts and unknown types are treated as text.
        """

        def to_struct(text: Column, tokens: Column, is_attachment: bool) -> Column:
            attachment_fields = (
                F.when(F.lit(is_attachment), part[name]).alias(name)
                for name in ("type", "uri")
            )
            return F.struct(
                text.alias("text"),
                tokens.cast("bigint").alias("tokens"),
                *attachment_fields,
            )

        return (
            F.when(part["type"] == "image", to_struct(*self.visit_image(part), True))
            .when(part["type"] == "audio", to_struct(*self.visit_audio(part), True))
            .when(
                part["type"] == "document", to_struct(*self.visit_document(part), True)
            )
            .otherwise(to_struct(*self.visit_text(part), False))
        )

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        """Return the escaped text and its token count, at one token per word."""
        return escape(part["text"]), F.regexp_count(
            F.coalesce(part["text"], F.lit("")), F.lit(r"\S+")
        )

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        """Return the image placeholder and its token count, at one token per full or partial patch."""
        x_patches, y_patches = (
            F.ceil(_size_or_default(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return F.lit("<|image|>"), x_patches * y_patches

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        """Return the audio placeholder and its token count, based on duration."""
        return F.lit("<|audio|>"), F.ceil(
            _size_or_default(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        """Return the document placeholder and its token count, based on the number of pages."""
        return (
            F.lit("<|document|>"),
            _size_or_default(part["pages"]) * self.tokens_per_page,
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows into one row per conversation and ``segment``.

    A segment covers at most ``segment_turns`` turn numbers and rows, so very long conversations are distributed
    across tasks even if turn numbers are duplicated or null. Concatenating the ``text`` of all ``n_segments``
    (zero-indexed) gives the full conversation. ``loss_spans`` holds the UTF-8 byte ranges of ``loss_role`` content.
    ``attachments`` lists the type, URI and token count of each placeholder in order, and ``n_tokens`` is the
    segment's token count with placeholders expanded.

    Null roles, parts and texts are treated as empty. Texts are not truncated and rows are not deduplicated.
    Null turn numbers go in the last segments, and ties are broken by role and content. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    segment_keys = ["conversation", "position"]
    position = F.struct("stretch", "cut")
    bucketed = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(2**63 - 1)).alias(
            "stretch"
        ),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(
            F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
        ).alias("parts"),
    )
    attachments = F.filter("parts", lambda part: part["type"].isNotNull())
    rendered = bucketed.select(
        *_TURN_BUCKET_KEYS,
        "turn",
        "role",
        F.array_join("parts.text", "").alias("content"),
        F.transform(attachments, lambda part: part.dropFields("text")).alias(
            "attachments"
        ),
        F.aggregate(
            "parts.tokens",
            F.lit(TOKENS_PER_TURN).cast("bigint"),
            lambda acc, x: acc + x,
        ).alias("tokens"),
    )
    buckets = bucketed.groupBy(*_TURN_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / segment_turns).alias("cuts")
    )
    rendered = _with_chunk_index(
        rendered, buckets.filter(F.col("cuts") > 1), segment_turns
    ).withColumn("position", position)

    header = F.concat(
        F.lit(TURN_START),
        F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;")),
        F.lit("\n"),
    )
    text = F.concat(header, "content", F.lit(TURN_END))
    segment_window = Window.partitionBy(*segment_keys).orderBy(*_TURN_ORDER)
    end = F.sum(F.octet_length(text)).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(TURN_END)
    span = F.struct((F.col("end") - F.octet_length("content")).alias("start"), "end")
    turn_struct = F.struct(
        "end",
        text.alias("text"),
        F.when(F.col("role") == loss_role, span).alias("loss"),
        "attachments",
    )
    segments = (
        rendered.withColumn("end", end.cast("int"))
        .groupBy(*segment_keys)
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.sum("tokens").alias("n_tokens"),
        )
    )
    conversation_window = Window.partitionBy("conversation")
    segment_indices = buckets.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    ).select(
        "conversation",
        position.alias("position"),
        (F.row_number().over(conversation_window.orderBy("stretch", "cut")) - 1)
        .cast("bigint")
        .alias("segment"),
        F.count("*").over(conversation_window).alias("n_segments"),
    )
    return segments.join(segment_indices, segment_keys).select(
        "conversation.conv_id",
        "segment",
        "n_segments",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        F.array_compact("turns.loss").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn. Placeholders are left unchanged."""

    def parse_turn(turn: Column) -> Column:
        lines = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return bind_once(
            lines,
            lambda pair: F.struct(
                unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans, with no separator."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.substr(data, span["start"] + 1, span["end"] - span["start"]),
        )

    return unescape(
        F.array_join(
            bind_once(text.cast("binary"), slice_spans).cast("array<string>"), ""
        )
    )


def _with_chunk_index(
    turns: DataFrame, skewed_buckets: DataFrame, chunk_size: int
) -> DataFrame:
    """Split ``skewed_buckets`` into chunks of ``chunk_size`` turns, indexed by ``cut``. Other buckets get index 0.

    Skewed buckets use a distributed sort, with a unique ID as tiebreaker for duplicate turns. AQE handles join skew.
    """
    skewed_buckets = materialize(skewed_buckets)
    default_index = F.lit(0).cast("bigint")
    if skewed_buckets.isEmpty():
        return turns.withColumn("cut", default_index)
    skewed_turns = materialize(
        turns.join(skewed_buckets, _TURN_BUCKET_KEYS, "left_semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    skewed_turns = with_global_row_number(
        skewed_turns, [*_TURN_BUCKET_KEYS, *_TURN_ORDER, "copy"], "place"
    )
    bucket_starts = materialize(
        skewed_turns.groupBy(*_TURN_BUCKET_KEYS).agg(F.min("place").alias("first"))
    )
    chunked = skewed_turns.join(bucket_starts, _TURN_BUCKET_KEYS).withColumn(
        "cut", F.floor((F.col("place") - F.col("first")) / chunk_size)
    )
    non_skewed = turns.join(skewed_buckets, _TURN_BUCKET_KEYS, "left_anti").withColumn(
        "cut", default_index
    )
    return non_skewed.union(chunked.select(*non_skewed.columns))


def _size_or_default(value: Column) -> Column:
    return F.when((value > 0) & (value < 2**31), value.cast("double")).otherwise(1.0)
