"""Format chat turns as training text with a loss mask, and parse it back, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from yieldmap.functions.evaluation import evaluate_struct_once, let
from yieldmap.llm.arrays import in_blocks, prefix_scan
from yieldmap.llm.corpus import text_or_empty
from yieldmap.operators.joins import attach, broadcast_if_small

# Long conversations are sorted, escaped and merged in segments that each span this many turn numbers.
_TURNS_PER_SEGMENT = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for the message format ``start role body text [more text ...] end``, with one text per merged turn.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens. Every control
    string must have at least two characters, contain no backslash, and not repeat its first character.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        for token in self.control_strings:
            if len(token) < 2 or "\\" in token or token[0] in token[1:]:
                raise ValueError(f"{token!r} cannot be escaped reversibly.")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.start, self.body, self.more, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control string."""
        control_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one training example per conversation, with columns ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Consecutive turns
    with the same role are merged into one message. ``loss_spans`` holds the ``start`` (inclusive) and ``end``
    (exclusive) of each escaped text from ``trained_roles``, as zero-based code point offsets. Turn numbers are
    used only for ordering.

    Very long conversations are split into segments that are processed in parallel and then concatenated by a single
    task; the formatted text must fit in one row. A null role or text is treated as empty. Turns with the same number,
    including duplicate rows, are all kept and ordered by role and text; turns with a null number sort last. Rows
    with a null ``conv_id`` form one conversation. Empty input produces no rows.
    """
    turn = struct(
        "turn", coalesce("role", lit("")).alias("role"), text_or_empty().alias("text")
    )
    segmented_df = turns_df.select(
        "conv_id",
        floor(col("turn") / _TURNS_PER_SEGMENT).alias("segment"),
        turn.alias("turn"),
    )
    # Only conversations with turns outside segment 0 need a second shuffle.
    long_ids_df = broadcast_if_small(
        segmented_df.filter(~col("segment").eqNullSafe(0)).select("conv_id").distinct()
    )
    short_df, long_df = (
        _build_segments(attach(segmented_df, long_ids_df, ["conv_id"], how), template)
        for how in ("anti", "semi")
    )
    sorted_segments = sort_array(
        collect_list(struct(isnull("segment"), "segment", "messages"))
    )
    merged_df = long_df.groupBy("conv_id").agg(
        flatten(sorted_segments["messages"]).alias("messages")
    )

    fragments = _render_fragments(col("messages"), template, trained_roles)
    return merged_df.unionByName(short_df.drop("segment")).select(
        "conv_id", evaluate_struct_once(let(fragments, _concat_fragments))
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into the original ``(role, text)`` turns, reversing merging and escaping."""

    def build_turns(parts: Column) -> Column:
        texts = split(parts[1], re.escape(template.more))
        role = template.unescape(parts[0]).alias("role")
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    def parse_message(message: Column) -> Column:
        return let(
            split(message, f"{re.escape(template.body)}|{re.escape(template.end)}"),
            build_turns,
        )

    messages = F.filter(
        split(formatted, re.escape(template.start)), lambda message: message != ""
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the training target: the unescaped text of all loss spans, concatenated without a separator."""

    def extract_block_text(spans: Column) -> Column:
        # ``substr`` scans from the start of the string on every call, so take one substring per block of spans first.
        start = get(spans, 0)["start"]
        end = try_element_at(spans, lit(-1))["end"]

        def slice_spans(block_text: Column) -> Column:
            return transform(
                spans,
                lambda span: block_text.substr(
                    span["start"] - start + 1, span["end"] - span["start"]
                ),
            )

        return array_join(
            transform(
                let(formatted.substr(start + 1, end - start), slice_spans),
                template.unescape,
            ),
            "",
        )

    return array_join(transform(in_blocks(loss_spans), extract_block_text), "")


def _build_segments(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate each segment's turns into ``messages``. Adjacent messages may share a role at segment or block boundaries."""
    grouped_df = turns_df.groupBy("conv_id", "segment").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    messages = flatten(
        transform(
            in_blocks(col("turns")),
            lambda block: _merge_consecutive_turns(block, template),
        )
    )
    return grouped_df.select("conv_id", "segment", messages.alias("messages"))


def _merge_consecutive_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge each run of sorted turns with the same role into one ``(role, texts)`` message, escaping the texts."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        text = template.escape(turn["text"])
        is_same_role = last_message["role"] == turn["role"]
        texts = when(is_same_role, array_append(last_message["texts"], text)).otherwise(
            array(text)
        )
        previous_messages = when(
            is_same_role, F.slice(messages, 1, size(messages) - 1)
        ).otherwise(messages)
        return array_append(
            previous_messages, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_fragments(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render messages as an ordered array of delimiters and texts, each flagged with whether it counts towards the loss.

    Messages with the same role that were split at a segment or block boundary are merged here.
    """

    def build_fragment(text: Column, is_trained: Column = lit(False)) -> Column:
        return struct(text.alias("text"), is_trained.alias("trained"))

    def render_message(message: Column, message_index: Column) -> Column:
        role = message["role"]
        end_delimiter = when(message_index > 0, template.end)
        header = concat_ws(
            "",
            end_delimiter,
            lit(template.start),
            template.escape(role),
            lit(template.body),
        )
        is_new_role = ~get(messages, message_index - 1)["role"].eqNullSafe(role)

        def prepend_delimiter(text: Column, text_index: Column) -> Column:
            delimiter = when(is_new_role & (text_index == 0), header).otherwise(
                template.more
            )
            return array(
                build_fragment(delimiter),
                build_fragment(text, role.isin(*trained_roles)),
            )

        return flatten(transform(message["texts"], prepend_delimiter))

    return concat(
        flatten(transform(messages, render_message)),
        array(build_fragment(lit(template.end))),
    )


def _concat_fragments(pieces: Column) -> Column:
    def build_loss_span(piece: Column, end: Column) -> Column:
        return when(
            piece["trained"],
            struct((end - length(piece["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(transform(pieces, lambda piece: length(piece["text"])))
    spans = array_compact(zip_with(pieces, end_offsets, build_loss_span))
    return struct(
        array_join(pieces["text"], "").alias("formatted"), spans.alias("loss_spans")
    )
