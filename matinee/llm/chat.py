"""Format conversations as training text with a loss mask, using only built-in Spark expressions.

Consecutive turns with the same role are merged into one block, where each keeps its own marker::

    <turn>user<text>Hello.<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Markers inside a role or text are escaped with a backslash after the ``<``, as are sequences that
already look like escaped markers. Nothing else is modified, so content cannot inject a turn and
the format round-trips losslessly.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import clean_text
from matinee.operators.running import with_running_aggregates

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

_BEFORE_MARKER_NAME = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Escape all markers in the text."""
    return F.regexp_replace(text, f"<{_BEFORE_MARKER_NAME}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, rf"<\\{_BEFORE_MARKER_NAME}", "<")


def format_conversations(
    turns: DataFrame,
    *,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Aggregate conversation turns into formatted ``text`` and ``loss_spans``.

    ``turns`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Each span has a zero-based
    ``start`` and a ``length`` in code points, and covers one text from ``loss_roles``, excluding
    markers. Returns one row per ``conv_id`` with ``segment`` 0. Conversations longer than
    ``max_turns`` are split into multiple segments, so no task or row has to hold one in full.
    Concatenating the segments in order reproduces the unsplit text exactly. A segment that starts
    inside a block has that block's role as its ``open_role``.

    Null roles and texts become empty strings, null turns sort last, and null ids form a single
    conversation. Rows with the same turn are all kept, ordered by role and text. Empty input
    produces empty output.
    """
    sort_cols = ["unplaced", "turn", "role", "text"]
    cleaned = turns.select(
        "conv_id",
        F.isnull("turn").alias("unplaced"),
        "turn",
        *(clean_text(name).alias(name) for name in ("role", "text")),
    )
    indexed = with_running_aggregates(
        cleaned,
        "conv_id",
        sort_cols,
        sums={"place": F.lit(1)},
        lasts={"last_role": F.col("role")},
    )
    # A turn that continues a block in a new segment also marks the previous segment as unclosed.
    continues_block = F.expr(f"place % {max_turns:d} = 0 AND role <=> last_role")
    in_segment = F.col("back") == 0
    segments = (
        indexed.withColumn(
            "back", F.explode(F.sequence(F.lit(0), continues_block.cast("int")))
        )
        .groupBy("conv_id", F.expr(f"place div {max_turns:d} - back").alias("segment"))
        .agg(
            F.sort_array(
                F.collect_list(F.when(in_segment, F.struct(*sort_cols)))
            ).alias("turns"),
            F.max(F.when(in_segment & continues_block, F.col("role"))).alias(
                "open_role"
            ),
            F.max("back").alias("unclosed"),
        )
    )
    all_fragments = F.flatten(
        F.transform(
            _merge_adjacent(F.col("turns")),
            lambda block: _build_fragments(block, loss_roles),
        )
    )
    offset = F.when(F.isnull("open_role"), 0).otherwise(2)
    fragments = F.slice(
        "whole", offset + 1, F.size("whole") - offset - F.col("unclosed")
    )
    return (
        segments.withColumn("whole", all_fragments)
        .withColumn("fragments", fragments)
        .select(
            "conv_id",
            "segment",
            F.array_join("fragments.text", "").alias("text"),
            _loss_spans(F.col("fragments")).alias("loss_spans"),
            "open_role",
        )
    )


def _merge_adjacent(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        merged = last.withField("texts", F.array_append(last.texts, turn.text))
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        return F.when(
            last.role == turn.role,
            F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), merged),
        ).otherwise(F.array_append(blocks, new_block))

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_blocks, append_turn)


def _build_fragments(block: Column, loss_roles: Collection[str]) -> Column:
    def fragment(text: Column | str, loss: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))

    is_loss_role = block.role.isin(*loss_roles)
    escaped = F.transform(block.texts, escape)
    texts = F.transform(
        escaped, lambda text: F.array(fragment(TEXT), fragment(text, is_loss_role))
    )
    header = F.array(fragment(OPEN), fragment(escape(block.role)))
    return F.concat(header, F.flatten(texts), F.array(fragment(CLOSE)))


def _loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        span = F.struct(acc.end.alias("start"), F.length(fragment.text).alias("length"))
        spans = F.when(fragment.loss, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((span.start + span.length).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(fragments, initial, accumulate_spans).spans


def parse_turns(text: Column | str, open_role: Column | str | None = None) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn.

    Pass the segment's ``open_role`` when parsing a continuation segment.
    """
    if open_role is not None:
        text = F.concat_ws("", F.concat(F.lit(OPEN), escape(open_role)), text)

    def parse_block(parts: Column) -> Column:
        role = unescape(F.substr(parts[0], F.lit(len(OPEN) + 1))).alias("role")
        messages = F.slice(parts, 2, F.size(parts))
        return F.transform(
            messages, lambda part: F.struct(role, unescape(part).alias("text"))
        )

    blocks = F.transform(F.split(text, CLOSE), lambda block: F.split(block, TEXT))
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_text(text: Column | str, loss_spans: Column | str) -> Column:
    """Return the text covered by the loss spans, unescaped and joined without a separator."""
    span_texts = F.transform(
        loss_spans, lambda s: unescape(F.substr(text, s.start + 1, s.length))
    )
    return F.array_join(span_texts, "")
