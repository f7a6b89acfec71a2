"""Summarize large outputs with checksums, so job runs can be compared without their full text."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelkeeper.llm.arrays import split_batches
from panelkeeper.llm.chat_templates import INSTRUCT_TEMPLATE, parse_instruct_output

_BATCH_BYTES = 2**20
_CHAT_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each :func:`find_runs` row: its longest run, and hashes of runs and collapsed text.

    Ties go to the first run. The four longest-run columns are null for rows without runs.
    """

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    longest_position = array_position("runs.length", array_max("runs.length"))
    return runs_df.withColumn(
        "longest", get("runs", (longest_position - 1).cast("int"))
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period AS exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def summarize_chats(formatted_chats: DataFrame) -> DataFrame:
    """Summarize each conversation rendered by :func:`format_chats` with the default template.

    All values are derived from the rendered output. Turns are parsed by their markers and hashed
    as role, newline, text, newline; the text under the loss mask is unescaped and hashed separately.
    A digest must be computed sequentially, so the parts of a long conversation are streamed through
    a single task, one part at a time.
    """
    columns = "conv_id", "text", "loss_spans", "rewrites_history"
    parts = formatted_chats.where("NOT is_whole").repartition("conv_id")
    single_part_summaries, multipart_summaries = (
        df.select(*columns).mapInArrow(
            _summarize_chat_batches, from_arrow_schema(_CHAT_SUMMARY_SCHEMA)
        )
        for df in (
            formatted_chats.where("is_whole"),
            parts.sortWithinPartitions("conv_id", "part"),
        )
    )
    return single_part_summaries.union(multipart_summaries)


def _summarize_chat_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        row
        for batch in split_batches(batches, _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    summaries = (
        _summarize_chat(*chat) for chat in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(summaries, 1024)):
        yield pa.record_batch(list(map(list, zip(*rows))), _CHAT_SUMMARY_SCHEMA)


def _summarize_chat(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for role, text in parse_instruct_output(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = INSTRUCT_TEMPLATE.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(part["text"])
        rewrites_history |= part["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
