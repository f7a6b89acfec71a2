"""Format conversations for training using any chat template, with turn spans and a loss mask."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelkeeper.llm.chat_templates import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    TurnSpan,
    Turn,
    render_incrementally,
)
from panelkeeper.llm.tables import cast_to_long, lookup, null_to_empty, stored

# Each part is rendered with the conversation's opening turns and a context window on either side.
# Both counts are even so that alternating roles keep their parity.
_OPENING_TURNS, _CONTEXT_TURNS = 2, 8
_BLOCK_BITS = 12
_RENDER_BATCH_SIZE = 64
_TURN_TYPE = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(TurnSpan._fields, pa.int64()),
        "rewrites_history": pa.bool_(),
    }
)
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "turns": pa.list_(_TURN_TYPE),
    }
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    learn_closing: bool = False,
    part_turns: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping control strings.

    Returns ``conv_id``, ``part``, ``is_whole``, the formatted ``text`` and its ``turns``. Each turn
    has a role and :class:`TurnSpan` offsets, which are null if the template omits the turn.
    ``loss_spans`` covers the text of ``loss_roles`` turns, plus their end tokens if
    ``learn_closing`` is set. ``rewrites_history`` flags changes to earlier output, per turn and
    per row.

    Rendering every prefix is quadratic, and conversation lengths can be heavily skewed.
    Conversations longer than ``part_turns`` are therefore split into parts that are rendered in
    separate tasks and concatenate to the full text. Each part gets the first two turns and eight
    turns on either side as context. Rendering fails if the template is found to need more context,
    e.g. because it numbers or reorders turns.

    Null texts and roles are treated as empty strings. Rows are ordered by turn, nulls last, with
    ties broken by role and text. Duplicate rows are kept, and rows with a null ID form a single
    conversation. Text is never truncated. Empty input returns no rows. Extra columns are ignored.
    """
    if part_turns < 2 or part_turns % 2:
        raise ValueError("part_turns must be even and at least 2")
    df = turns.select(
        cast_to_long("conv_id"),
        cast_to_long("turn"),
        null_to_empty("role"),
        null_to_empty("text"),
    )
    df = df.withColumn("chat", coalesce(col("conv_id").cast("string"), lit("")))
    turn_counts = df.groupBy("chat").agg(
        count("*").alias("n_turns"), count("*").alias("uses")
    )
    df = lookup(
        df,
        stored(turn_counts.where(col("n_turns") > part_turns)),
        "chat",
        "turn",
        "left",
    )

    def render_chats(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        input_df = parts_df.select(
            "conv_id", "part", "n_turns", "before", "turns.role", "turns.text"
        )
        render = partial(_render_parts, template, part_turns)
        rendered_df = input_df.mapInArrow(render, from_arrow_schema(_RENDERED_SCHEMA))
        # Use a literal so that filtering on is_whole prunes the other branch without rendering it.
        return rendered_df.withColumn("is_whole", lit(is_whole))

    def is_loss_turn(turn: Column) -> Column:
        return turn.role.isin(*loss_roles) & turn.start.isNotNull()

    def to_loss_span(turn: Column) -> Column:
        end = turn.end if learn_closing else turn.text_end
        return struct(turn.text_start.alias("start"), end.alias("end"))

    whole_df = render_chats(_group_short_chats(df.where("n_turns IS NULL")), True)
    split_df = render_chats(
        _split_long_chats(df.where("n_turns IS NOT NULL"), part_turns), False
    )
    return whole_df.union(split_df).select(
        "conv_id",
        "part",
        "is_whole",
        "text",
        "turns",
        transform(F.filter("turns", is_loss_turn), to_loss_span).alias("loss_spans"),
        array_contains("turns.rewrites_history", True).alias("rewrites_history"),
    )


def _turn_sort_key() -> Column:
    return struct(isnull("turn"), "turn", "role", "text")


def _group_short_chats(df: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part. The input must hold only short ones."""
    return df.groupBy("conv_id").agg(
        lit(0).alias("part"),
        count("*").alias("n_turns"),
        lit(0).alias("before"),
        sort_array(collect_list(_turn_sort_key())).alias("turns"),
    )


def _split_long_chats(df: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts with context. ``before`` counts the leading context turns."""
    position = col("place")
    last_position = col("n_turns") - 1
    lower_bound = greatest(position - _CONTEXT_TURNS, lit(0))
    context_end = least(position + _CONTEXT_TURNS, last_position)
    upper_bound = when(position < _OPENING_TURNS, last_position).otherwise(context_end)
    part_ids = sequence(
        floor(lower_bound / part_turns), floor(upper_bound / part_turns)
    )
    return (
        _add_turn_positions(df)
        .withColumn("part", explode(part_ids))
        .groupBy("conv_id", "part", "n_turns")
        .agg(
            count_if(position < col("part") * part_turns).alias("before"),
            sort_array(collect_list(struct("place", "role", "text"))).alias("turns"),
        )
    )


def _add_turn_positions(df: DataFrame) -> DataFrame:
    """Add each turn's zero-based position as ``place``, sorting per block to limit skew."""
    blocked_df = df.withColumn(
        "block", coalesce(shiftright("turn", _BLOCK_BITS), lit(2**62))
    )
    running_total = F.sum("count").over(Window.partitionBy("chat").orderBy("block"))
    block_sizes = blocked_df.groupBy("chat", "block").count()
    offsets = block_sizes.select(
        "chat", "block", (running_total - col("count")).alias("offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("chat", "block").orderBy(_turn_sort_key())
    )
    joined_df = blocked_df.join(offsets.hint("merge"), ["chat", "block"])
    return joined_df.withColumn("place", col("offset") + row_number - 1)


def _render_parts(
    template: ChatTemplate, part_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RENDER_BATCH_SIZE):
            rows = batch.slice(start, _RENDER_BATCH_SIZE).to_pylist()
            parts = [row | _render_part(template, part_turns, row) for row in rows]
            yield pa.RecordBatch.from_pylist(parts, _RENDERED_SCHEMA)


def _render_part(template: ChatTemplate, part_turns: int, row: dict) -> dict:
    """Render one part and return its ``text`` and ``turns``, excluding the context turns."""
    turns = list(
        map(Turn, map(template.escape, row["role"]), map(template.escape, row["text"]))
    )
    output, spans, rewrites = render_incrementally(template.render, turns)
    turn_indices = range(len(turns))[row["before"] : row["before"] + part_turns]
    start = 0
    if len(turn_indices) < row["n_turns"]:
        part_spans = sorted(spans[i] for i in turn_indices if spans[i])
        start, end = (part_spans[0].start, part_spans[-1].end) if part_spans else (0, 0)
        output = output[start:end]
        is_contiguous = sum(span.end - span.start for span in part_spans) == len(output)
        num_skipped = row["part"] * part_turns - row["before"]
        trimmed_turns = _trim_context(
            turns, num_skipped > 0, num_skipped + len(turns) < row["n_turns"]
        )
        if not is_contiguous or output not in template.render(trimmed_turns):
            raise ValueError(
                f"this template needs part_turns of at least {row['n_turns']}"
            )

    def build_turn_record(index: int) -> dict:
        offsets = {
            name: offset - start
            for name, offset in zip(TurnSpan._fields, spans[index] or ())
        }
        return {
            "role": row["role"][index],
            **offsets,
            "rewrites_history": rewrites[index],
        }

    return {"text": output, "turns": list(map(build_turn_record, turn_indices))}


def _trim_context(turns: list[Turn], trim_start: bool, trim_end: bool) -> list[Turn]:
    """Drop two more context turns on each truncated side. This must not change the part's text."""
    remaining = turns[_OPENING_TURNS + 2 * trim_start : len(turns) - 2 * trim_end]
    return turns[:_OPENING_TURNS] + remaining
