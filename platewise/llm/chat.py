r"""Format conversations of typed content parts as training text, using only built-in Spark functions.

Each turn is rendered as `<s>role<|sep|>content</s>`. Its parts are joined with newlines: text is included inline, and
the n-th attachment of the conversation becomes `<|image_n|>`, `<|audio_n|>` or `<|document_n|>`. Control strings in a
text or role are escaped by inserting a backslash after their first character, even if backslashes are already there.
For example, `</s>` becomes `<\/s>`. This prevents text from injecting a turn or an attachment, and is reversible.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_sum,
    when,
)

from platewise.operators.ordering import with_position
from platewise.placement import broadcast_if_small, store

TURN_START = "<s>"
ROLE_END = "<|sep|>"
TURN_END = "</s>"
# The template's own markers, and those that common chat tokenizers would turn into control tokens.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|", "[INST]", "[/INST]")
ATTACHMENT_TYPES = ("image", "audio", "document")
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
SEGMENT_BYTES = 2 << 20
# Per-part overhead added to the text size when estimating the size of a segment.
PART_BYTES = 200

_CONTROL_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


class PartVisitor(ABC):
    """Builds a column expression that dispatches on content part type. Unknown and null types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the encoder tokens that an attachment placeholder expands to: at least 1, even if its size is unknown.

    Set `most` to cap the count for models that downscale larger attachments. By default there is no cap.
    """

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 256
    most: int | None = None

    def text(self, part: Column) -> Column:
        return lit(0)

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            ceil(greatest(part[dim], lit(1)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._bounded(n_cols * n_rows)

    def audio(self, part: Column) -> Column:
        return self._bounded(ceil(part["seconds"] * self.per_second))

    def document(self, part: Column) -> Column:
        return self._bounded(part["pages"].cast("long") * self.per_page)

    def _bounded(self, n_tokens: Column) -> Column:
        return least(greatest(n_tokens, lit(1)), lit(self.most))


@dataclass(frozen=True)
class _FlatteningVisitor(PartVisitor):
    """Renders a part as escaped text or a numbered attachment placeholder."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(part["text"])

    def image(self, part: Column) -> Column:
        return format_string("<|image_%s|>", self.number)

    def audio(self, part: Column) -> Column:
        return format_string("<|audio_%s|>", self.number)

    def document(self, part: Column) -> Column:
        return format_string("<|document_%s|>", self.number)


def escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), _CONTROL_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_CONTROL_PATTERN})\\", "$1")


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` in a single text part."""
    part = struct(lit("text"), col("text"), *[lit(None)] * 5)
    return turns.withColumn("parts", array(part).cast(PARTS_SCHEMA))


def split_by_size(
    turns: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of conversations that fit in one segment, and those of oversized ones (None if there are none).

    Turns of oversized conversations are renumbered from 0 across multiple tasks, in the order `format_conversations`
    uses, and get a `turns_per_segment` column computed per conversation.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.select(
        "conv_id",
        "turn",
        col("role").cast("string"),
        "parts",
        struct("conv_id").alias("key"),
    )
    sizes = transform(
        "parts.text",
        lambda text: coalesce(octet_length(text), lit(0)).cast("long") + PART_BYTES,
    )
    turn_size = greatest(
        aggregate(sizes, lit(0).cast("long"), lambda acc, x: acc + x), lit(PART_BYTES)
    )
    totals = keyed.groupBy("key").agg(
        count("*").alias("n_turns"), F.sum(turn_size).alias("size")
    )
    turns_per_segment = ceil(col("n_turns") / col("size") * segment_bytes).alias(
        "turns_per_segment"
    )
    oversized = store(
        totals.where(col("size") > segment_bytes).select("key", turns_per_segment)
    )
    if oversized.isEmpty():
        return turns, None
    oversized = broadcast_if_small(oversized)
    numbered = with_position(
        keyed.join(oversized, "key"), ["key"], _turn_order(), "position"
    )
    renumbered = numbered.withColumn("turn", col("position") - 1).drop(
        "key", "position"
    )
    return keyed.join(oversized, "key", "left_anti").drop("key"), renumbered


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("parts")]


def format_conversations(
    turns: DataFrame,
    token_counter: PartVisitor = AttachmentTokenCounter(),
    trained_role: str = "assistant",
    turns_per_segment: int | Column | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (see `PARTS_SCHEMA`) as one row per conversation.

    Requires a single shuffle. Each output row has `conv_id`, `segment`, the `formatted` text, its `turn_starts`
    offsets, the `loss_spans` covering each text part of the trained role, the `attachments` with their references,
    offsets and expanded token counts, and their sum `attachment_tokens`, which is null on 64-bit overflow. Offsets are
    zero-based code point positions with exclusive ends. A conversation is a single segment unless `turns_per_segment`
    splits it by turn number, which distributes a conversation too large for one row across tasks. Use `split_by_size`
    to find such conversations.

    Turns are ordered by `turn`, nulls last, with ties broken by role and content. Duplicate rows are kept as separate
    turns. A null role, text, part or list of parts is treated as empty. Rows with a null `conv_id` form one
    conversation. Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    group_keys = ["conv_id", "segment"]
    segment = (
        floor(col("turn") / turns_per_segment)
        if turns_per_segment is not None
        else lit(0).cast("long")
    )
    segmented = turns.select(
        "conv_id", segment.alias("segment"), "turn", col("role").cast("string"), "parts"
    )
    turn_window = Window.partitionBy(*group_keys).orderBy(*_turn_order())
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("index", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    part = col("part")
    part_index = coalesce("place", lit(0))
    is_attachment = coalesce(part["type"].isin(*ATTACHMENT_TYPES), lit(False))
    turn_header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    attachment_ref = struct(
        "number", "part.type", "part.uri", token_counter.visit(part).alias("tokens")
    )
    rendered_parts = (
        segmented.withColumns(
            {"index": row_number().over(turn_window) - 1, "n_parts": size("parts")}
        )
        .select(
            *group_keys,
            "index",
            "role",
            "n_parts",
            posexplode_outer("parts").alias("place", "part"),
        )
        .withColumn("number", count_if(is_attachment).over(running_window))
        .select(
            *group_keys,
            "index",
            "place",
            when(part_index == 0, turn_header).otherwise("\n").alias("before"),
            _FlatteningVisitor(col("number")).visit(part).alias("body"),
            when(part_index < col("n_parts") - 1, "")
            .otherwise(TURN_END)
            .alias("after"),
            (~is_attachment & (col("role") == trained_role)).alias("is_trained"),
            when(is_attachment, attachment_ref).alias("attachment"),
        )
        .withColumn("size", length("before") + length("body") + length("after"))
        .withColumn(
            "start", F.sum("size").over(running_window) - col("size") + length("before")
        )
        .withColumn("end", col("start") + length("body"))
    )

    def collect_ordered(value: Column, condition: Column = lit(True)) -> Column:
        return sort_array(
            collect_list(when(condition, struct("start", value.alias("value"))))
        )["value"]

    attachment = col("attachment")
    return rendered_parts.groupBy(*group_keys).agg(
        array_join(collect_ordered(concat("before", "body", "after")), "").alias(
            "formatted"
        ),
        collect_ordered(col("start") - length("before"), part_index == 0).alias(
            "turn_starts"
        ),
        collect_ordered(
            expr("struct(index AS turn, start, end)"),
            expr("is_trained AND start < end"),
        ).alias("loss_spans"),
        collect_ordered(
            attachment.withField("start", col("start")), attachment.isNotNull()
        ).alias("attachments"),
        try_sum(coalesce(attachment["tokens"], lit(0))).alias("attachment_tokens"),
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations, adding `turns` (role and text) and `loss_text` (the text in the loss spans).

    Both columns are unescaped. Attachment placeholders remain in the turn text.
    """

    def parse_turn(raw_turn: Column) -> Column:
        fields = split(
            substr(raw_turn, lit(len(TURN_START) + 1)), re.escape(ROLE_END), 2
        )
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    def extract_span(span: Column) -> Column:
        # Seeking to an offset takes linear time, so slice each span from its turn rather than from the full text.
        start = span["start"] - col("turn_starts")[span["turn"]]
        return unescape(
            substr(col("pieces")[span["turn"]], start + 1, span["end"] - span["start"])
        )

    raw_turns = F.filter(
        split("formatted", re.escape(TURN_END)), lambda raw_turn: raw_turn != ""
    )
    parsed_cols = {
        "turns": transform("pieces", parse_turn),
        "loss_text": array_join(transform("loss_spans", extract_span), ""),
    }
    return (
        formatted.withColumn("pieces", raw_turns)
        .withColumns(parsed_cols)
        .drop("pieces")
    )
