"""Dense 1..n ranking of a whole DataFrame without moving it onto one task.

A window with no partition would pull every row into a single task. Instead
the rows are range-sorted across partitions, numbered within each partition,
and shifted by the row counts of the partitions before them; only one count
per partition (a table bounded by the partition count) is combined centrally.
The sorted rows are checkpointed so the numbering and the counts see the same
partitions even if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.sources.tables import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` numbering rows 1..n in ``order``, which must be a total order."""
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33) + F.lit(1),
        )
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = sorted_rows.join(F.broadcast(offsets), "_part", "inner")
    return ranked.withColumn(
        rank_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")).cast("int")
    ).drop("_part", "_pos", "_before")
