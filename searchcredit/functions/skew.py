"""Joins of a many-rows-per-key side to a one-row-per-key side that split hot keys.

Adaptive execution splits a skewed join partition only when both inputs are
plain shuffles; a table aggregated from the big side and joined back to it
never is, so a key holding a third of all rows would land on one task. Here
the per-key table already counts the big side's rows per key. Keys above
``rows_per_split`` rows are hot; there are at most (rows / rows_per_split) of
them, and their number is checked before that list is broadcast. A hot key's
big-side rows get a salt from a hash of ``salt_by`` and its one per-key row is
copied once per salt value, so its rows spread over that many tasks. The
result is exactly the plain join's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.sources.tables import ensure_checkpoint_dir

# The most hot keys whose split factors are broadcast; if more are hot, only the hottest are split.
MAX_HOT_KEYS = 100_000


def join_splitting_hot_keys(
    big: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: Sequence[str],
    rows_per_split: int,
    how: str = "inner",
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """``big.join(per_key, keys, how)``, with keys whose ``count_col`` exceeds ``rows_per_split`` split."""
    if how not in ("inner", "left"):
        raise ValueError("hot keys can be split for inner and left joins of the big side")
    keys = list(keys)
    ensure_checkpoint_dir(big.sparkSession)
    # One row per key, read by the hot-key check and by both join sides: computed once.
    per_key = per_key.checkpoint(eager=True)
    while True:
        hot = per_key.where(F.col(count_col) > F.lit(rows_per_split)).select(
            *keys, F.ceil(F.col(count_col) / F.lit(rows_per_split)).cast("int").alias("_splits")
        )
        n_hot = hot.limit(max_hot_keys + 1).count()
        if n_hot <= max_hot_keys:
            break
        rows_per_split *= 2  # a shorter list of the hottest keys
    if n_hot == 0:
        return big.join(per_key, keys, how)
    hot = F.broadcast(hot)
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*salt_by), F.col("_splits").cast("bigint")).cast("int")
        ),
    ).drop("_splits")
    copied = per_key.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1))
    ).drop("_splits")
    return salted_big.join(copied, [*keys, "_salt"], how).drop("_salt")
