"""Helpers for materialising intermediate tables and joining large or skewed inputs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from panelkeeper.operators.frames import salted_join
from panelkeeper.sources.files import resolve_hadoop_path
from panelkeeper.sources.scratch import new_scratch_path

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 2_000_000
# Join keys with more rows than this are salted.
ROWS_PER_SALT = 50_000
# Size of the id Bloom filter in 64-bit words. It is broadcast with one row per word.
FILTER_WORDS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables materialised in the innermost ``working_tables`` block, keyed by path.
_working_tables: ContextVar[dict[str, SparkSession]] = ContextVar("working_tables")

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_min_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores; otherwise skip the shuffle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, key)
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared scratch directory, so it survives executor loss.

    Downstream results read the table lazily, so it is kept until a :func:`working_tables` block
    deletes it.
    """
    path = new_scratch_path(rows.sparkSession, "corpus")
    _working_tables.get({})[path] = rows.sparkSession
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[Callable[[Result], Result]]:
    """Yield a function that deletes this block's materialised tables, except those a result reads.

    On an exception, all of them are deleted. Tables that remain on exit are transferred to the
    enclosing block.
    """
    parent_tables = _working_tables.get({})
    created_tables = {}

    def drop_unreferenced(result: Result) -> Result:
        input_files = result.inputFiles() if isinstance(result, DataFrame) else ()
        referenced_dirs = {file.rsplit("/", 2)[1] for file in input_files}
        for path in [
            path
            for path in created_tables
            if path.rpartition("/")[2] not in referenced_dirs
        ]:
            fs, hadoop_path = resolve_hadoop_path(created_tables.pop(path), path)
            fs.delete(hadoop_path, True)
        return result

    token = _working_tables.set(created_tables)
    try:
        yield drop_unreferenced
    except Exception:
        drop_unreferenced(None)
        raise
    finally:
        _working_tables.reset(token)
        parent_tables.update(created_tables)


def releases_tables(
    operator: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate an operator to delete any tables it materialises that its result does not read."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with working_tables() as drop_unreferenced:
            return drop_unreferenced(operator(*args, **kwargs))

    return wrapper


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, preserving its name."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def tokenize_words(column: str) -> Column:
    """Split text into an array of words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(column), lit(r"[^\x20\x09-\x0D]+"), 0)


def cast_to_long(column: str) -> Column:
    """Cast a column to long, preserving its name."""
    return col(column).cast("long").alias(column)


def join_ids(rows: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow table on ``doc_id``, broadcasting it if its row count is small enough."""
    return rows.join(
        ids.hint("broadcast" if _is_broadcastable(ids) else "merge"), "doc_id", how
    )


def join_texts(texts: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Like :func:`join_ids`, but for wide rows. Supports ``inner``, ``left_semi`` and ``left_anti``.

    If ``ids`` is too large to broadcast, ``texts`` is prefiltered with a Bloom filter so that only
    likely matches are shuffled into the exact join. The false positive rate is 1 in 75 for ten
    million ids and 1 in 7 for thirty million. The filter has a fixed size and does not affect the
    result.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"texts cannot be filtered for a join of kind {how!r}")
    if _is_broadcastable(ids):
        return texts.join(broadcast(ids), "doc_id", how)
    bloom_df, might_contain = build_bloom_filter(ids)
    joined_df = texts.join(bloom_df, might_contain, "left_semi").join(
        ids.hint("merge"), "doc_id", how
    )
    return (
        joined_df.unionByName(texts.join(bloom_df, might_contain, how))
        if how == "left_anti"
        else joined_df
    )


def build_bloom_filter(ids: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter table and a join condition that matches every ``doc_id`` in ``ids``.

    Each id sets three bits in a single word, so a membership test is one hash lookup.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(id_hash, lit(FILTER_WORDS))
    one = lit(1).cast("long")
    shifts = (shiftrightunsigned(id_hash, offset) % 64 for offset in (46, 52, 58))
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, shift.cast("int")) for shift in shifts
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = stored(
        ids.groupBy(word_index.alias("place")).agg(bit_or(bitmask).alias("bits"))
    )
    might_contain = (bloom_df["place"] == word_index) & (
        bloom_df["bits"].bitwiseAND(bitmask) == bitmask
    )
    return broadcast(bloom_df), might_contain


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    entries_per_row: Column | None = None,
) -> DataFrame:
    """Join a materialised lookup ``table`` that is unique on ``key``, handling key skew in ``rows``.

    The table's ``uses`` column estimates each key's frequency in ``rows`` and is dropped from the
    result. Small tables are broadcast; ``entries_per_row`` gives the size of rows that hold arrays.
    Otherwise, hot keys are salted in proportion to their frequency, using a hash of the ``salt_by``
    column.
    """
    if _is_broadcastable(table, entries_per_row):
        return rows.join(broadcast(table.drop("uses")), key, how)
    return spread_join(
        rows, table.drop("uses"), table.select(key, "uses"), salt_by, how
    )


def spread_join(
    rows: DataFrame, table: DataFrame, uses: DataFrame, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted join. ``uses`` holds the join key and its frequency, which sets the salt count."""
    return salted_join(rows, table, uses, salt_by, how, ROWS_PER_SALT)


def _is_broadcastable(table: DataFrame, entries_per_row: Column | None = None) -> bool:
    size = (
        table.count()
        if entries_per_row is None
        else table.agg(F.sum(entries_per_row)).first()[0]
    )
    return (size or 0) <= BROADCAST_ROWS
