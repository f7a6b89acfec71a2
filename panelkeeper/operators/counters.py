"""Compute a running count of failed fetches that resets after reaching its limit."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    coalesce,
    collect_list,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from panelkeeper.schemas import KEY_COLUMNS

RUNS_PER_BLOCK = 256


def compute_running_attempts(runs: DataFrame, limit: int) -> DataFrame:
    """Replace each run's ``attempts`` with the key's running count after that run.

    ``runs`` has one row per key and ``run_no``, with a ``reason`` and the key's initial count, if
    any, in ``carried``. A count of ``limit`` or more resets to zero before the next run.

    Window functions cannot reset a running sum, so this folds over arrays. A prefix scan copies all
    its intermediate results at every step, so it is split into two levels: one scan computes the
    count before each block of runs, and another computes the counts within each block. For up to
    16 million runs per key, this copies at most ``RUNS_PER_BLOCK`` values per run.
    """

    def accumulate_run(acc: Column, run: Column) -> Column:
        return when(acc < limit, acc).otherwise(0) + run["attempts"]

    def accumulate_block(acc: Column, block: Column) -> Column:
        return aggregate(block, acc, accumulate_run)

    row_number = F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("run_no"))
    initial_count = coalesce("carried", lit(0)).cast("long").alias("carried")
    block_start_counts = _scan_array("blocks", "carried", accumulate_block)
    return (
        runs.withColumn("block", ceil(row_number / RUNS_PER_BLOCK))
        .groupBy(*KEY_COLUMNS, initial_count, "block")
        .agg(
            sort_array(collect_list(struct("run_no", "attempts", "reason"))).alias(
                "runs"
            )
        )
        .groupBy(*KEY_COLUMNS, "carried")
        .agg(sort_array(collect_list("runs")).alias("blocks"))
        .withColumn("before", F.slice(block_start_counts, 1, size("blocks")))
        .select(
            *KEY_COLUMNS, inline(arrays_zip("blocks", "before")).alias("runs", "before")
        )
        .withColumn(
            "after",
            F.slice(_scan_array("runs", "before", accumulate_run), 2, size("runs")),
        )
        .select(
            *KEY_COLUMNS, inline(arrays_zip("runs", "after")).alias("run", "attempts")
        )
        .select(*KEY_COLUMNS, "run.run_no", "attempts", "run.reason")
    )


def _scan_array(
    array_column: str, start: str, step: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan of ``array_column``: ``start``, then the result after each element."""

    def append_next(acc: Column, element: Column) -> Column:
        return array_append(acc, step(element_at(acc, -1), element))

    return aggregate(array_column, array(start).cast("array<bigint>"), append_next)
