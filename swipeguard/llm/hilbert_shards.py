"""Shards of equal row counts cut from a Hilbert curve through several metadata dimensions.

Neighbours on the curve are close in every dimension, so each shard's files span
narrow ranges of all of them, and readers can skip files whichever they filter on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import add_running_start

BITS = 4


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each cell (a row of coordinates below 2**bits)."""
    axes = [column.astype(np.int64) for column in cells.T]
    # Walk down the levels: each level's quadrant mirrors or swaps the axes of the finer ones.
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = axis >> level & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in range(1, bits):
        turn ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis ^ turn) >> level & 1
    return index


def _add_text_cell(docs: DataFrame, name: str, cell: str, bits: int) -> DataFrame:
    """Add the range, of 2**bits about equal ones, that a text column's value lies in. Whole values are ordered, null first."""
    values, total = add_running_start(docs.groupBy(F.col(name).alias("__value")).agg(F.count("*").alias("__rows")), ["__value"], "__rows", "__first")
    cells = values.select("__value", F.floor(F.col("__first") * (1 << bits) / max(total, 1)).cast("int").alias(cell))
    return docs.join(cells, F.col(name).eqNullSafe(F.col("__value"))).drop("__value")


def assign_shards(docs: DataFrame, dimensions: list[str], tie: str = "doc_id", shards: int = 8, bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot`` (the place in the shard, from 0); shard sizes differ by one row at most.

    Each dimension is cut into 2**bits ranges of about equal counts; nulls come
    first. An empty table gives an empty result.
    """
    texts = [name for name in dimensions if dict(docs.dtypes)[name] == "string"]
    numbers = {name: F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))) for name in dimensions if name not in texts}
    cells = {}
    if numbers:
        cuts = docs.agg(*(F.percentile_approx(x, [k / (1 << bits) for k in range(1, 1 << bits)], 1000).alias(f"c{i}")
                          for i, x in enumerate(numbers.values()))).first()
        cells = {name: sum(((x > cut).cast("int") for cut in sorted(set(found or []))), F.lit(0)) for (name, x), found in zip(numbers.items(), cuts, strict=True)}
    kept = docs.drop("shard", "slot")
    for i, name in enumerate(texts):
        kept = _add_text_cell(kept, name, f"__cell{i}", bits)
        cells[name] = F.col(f"__cell{i}")

    @F.pandas_udf("long")
    def place(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(curve_index(cells.to_numpy(), bits))

    kept = kept.withColumn("__curve", place(F.struct(*(cells[name].alias(f"d{i}") for i, name in enumerate(dimensions))))).select(
        "__curve", *(name for name in docs.columns if name not in ("shard", "slot")))
    ranked, total = add_running_start(kept, ["__curve", tie], name="__rank")
    return (ranked.withColumn("shard", F.expr(f"int(__rank * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"__rank - (shard * {total}L + {shards - 1}) div {shards}")).drop("__curve", "__rank"))
