"""Equi-joins that stay balanced when one key holds a large share of rows.

A plain shuffle join sends every row of a key to one task, so a key holding
a third of the data gives one task a third of the work, and a self-join on it
squares that.  :func:`grid_join` splits each *hot* key into a grid of cells:
left rows of the key are spread over ``s_left`` buckets by a hash of their own
columns and copied to each of the ``s_right`` right buckets, and vice versa.
Every (left row, right row) pair of the key meets in exactly one cell, so the
result is exactly the plain join; a cell holds at most about
``rows_per_cell`` rows from each side.  Cold keys (most of them) get a single
cell and no copies.

The table of hot keys has at most ``total_rows / rows_per_cell`` rows, so it may
itself need a shuffle.  The ``LOOKUP_KEYS`` hottest keys are therefore looked up
first, from a broadcast table of bounded size, and their rows are spread before
the rest of the table is consulted: no shuffle ever gathers the rows of one of
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CELL = 2048
# Hottest keys sent to every task; any other key has at most one row in so many.
LOOKUP_KEYS = 10_000


def hot_key_grid(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_cell: int = DEFAULT_ROWS_PER_CELL
) -> DataFrame:
    """Keys needing more than one cell, with their bucket counts per side."""
    keys = list(keys)
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
    return (
        lc.join(rc, keys)
        .select(
            *keys,
            F.ceil(F.col("_nl") / F.lit(rows_per_cell)).cast("int").alias("_sl"),
            F.ceil(F.col("_nr") / F.lit(rows_per_cell)).cast("int").alias("_sr"),
        )
        .where((F.col("_sl") > 1) | (F.col("_sr") > 1))
    )


def _with_cells(side: DataFrame, grid: DataFrame, keys: Sequence[str], spread: Sequence[str]) -> DataFrame:
    """``side`` with the bucket counts ``_sl`` and ``_sr`` of its key, 1 for cold keys."""
    hottest = grid.orderBy(F.greatest("_sl", "_sr").desc(), *keys).limit(LOOKUP_KEYS)
    hottest = F.broadcast(hottest.select(*keys, F.col("_sl").alias("_hl"), F.col("_sr").alias("_hr")))
    # Rows with their counts need no match below; the hash only spreads them.
    apart = F.when(F.col("_hl").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(*spread))
    rest = grid.withColumn("_apart", F.lit(0).cast("long"))
    found = side.join(hottest, keys, "left").withColumn("_apart", apart).join(rest, [*keys, "_apart"], "left")
    one = F.lit(1)
    return found.select(*side.columns, F.coalesce("_hl", "_sl", one).alias("_sl"), F.coalesce("_hr", "_sr", one).alias("_sr"))


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_spread: Sequence[str],
    right_spread: Sequence[str],
    rows_per_cell: int = DEFAULT_ROWS_PER_CELL,
    condition=None,
) -> DataFrame:
    """Inner equi-join on ``keys`` that splits hot keys into balanced cells.

    ``left_spread`` / ``right_spread`` name columns that vary within a key
    (for example the movie id); their hash picks a row's bucket.  An optional
    ``condition(l, r)`` residual is applied inside the join.  Column names of
    the two sides other than ``keys`` must not collide.
    """
    keys = list(keys)
    grid = hot_key_grid(left, right, keys, rows_per_cell)
    lg = _with_cells(left, grid, keys, left_spread).select(
        *left.columns,
        F.pmod(F.xxhash64(*left_spread), F.col("_sl")).alias("_cl"),
        F.explode(F.sequence(F.lit(0), F.col("_sr") - 1)).alias("_cr"),
    )
    rg = _with_cells(right, grid, keys, right_spread).select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns],
        F.explode(F.sequence(F.lit(0), F.col("_sl") - 1)).alias("_rcl"),
        F.pmod(F.xxhash64(*right_spread), F.col("_sr")).alias("_rcr"),
    )
    cond = [lg[k] == rg[f"_r_{k}"] for k in keys] + [lg["_cl"] == rg["_rcl"], lg["_cr"] == rg["_rcr"]]
    if condition is not None:
        cond.append(condition(lg, rg))
    joined = lg.join(rg, cond, "inner")
    return joined.drop("_cl", "_cr", "_rcl", "_rcr", *[f"_r_{k}" for k in keys])
