"""Change detection: drop consecutive duplicate deliveries per key and number the versions.

Input rows have the key columns, ``seq``, a ``values`` struct and a ``weight``. The weight is the
number of versions the row represents if it is a change: 1 for a new delivery, or the version
number of a row carried over from earlier output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, max_by, min_by

from panelkeeper.operators.frames import sort_merge_join
from panelkeeper.schemas import KEY_COLUMNS


def assign_version_numbers(df: DataFrame, slice_width: int) -> DataFrame:
    """Keep each key's first row and every row that differs from the previous; add ``version_no``.

    To avoid sorting all rows of a hot key in one task, each range of ``slice_width`` values of
    ``seq`` is numbered independently. One summary row per key and slice then determines whether
    the slice's first row duplicates the previous slice's last row, and the slice's version offset.
    """
    slice_keys = (*KEY_COLUMNS, "slice")
    seq_window = Window.partitionBy(*slice_keys).orderBy("seq")
    slice_changes = (
        df.withColumn("slice", expr(f"seq div {slice_width:d}"))
        .repartition(*slice_keys)
        .withColumn(
            "is_change", ~col("values").eqNullSafe(lag("values").over(seq_window))
        )
        .filter("is_change")
        .withColumn("version_no", F.sum("weight").over(seq_window))
    )

    key_window = Window.partitionBy(*KEY_COLUMNS).orderBy("slice")
    repeats_previous = col("opening").eqNullSafe(lag("closing").over(key_window))
    running_total = F.sum(col("versions") - col("repeats").cast("int")).over(key_window)
    summaries = (
        slice_changes.groupBy(*slice_keys)
        .agg(
            F.min("seq").alias("opening_seq"),
            min_by("values", "seq").alias("opening"),
            max_by("values", "seq").alias("closing"),
            F.max("version_no").alias("versions"),
        )
        .withColumn("repeats", repeats_previous)
        .select(
            *slice_keys,
            "opening_seq",
            "repeats",
            (running_total - col("versions")).alias("offset"),
        )
    )
    return (
        sort_merge_join(slice_changes, summaries, "inner", slice_keys)
        .filter("NOT (repeats AND seq = opening_seq)")
        .withColumn("version_no", col("version_no") + col("offset"))
        .select(*df.columns, "version_no")
    )
