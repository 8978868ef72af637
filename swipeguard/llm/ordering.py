"""Running totals over a table too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def add_running_start(frame: DataFrame, order: list[str], size: str | None = None, name: str = "start") -> tuple[DataFrame, int]:
    """Add the total ``size`` of all rows before each row in the given order; without ``size``, rows are counted.

    Rows are dealt by ranges of the order. Only each partition's total reaches the
    driver. Rows that tie in the whole order keep some fixed order among themselves.
    Returns the frame, checkpointed so that later reads see the same places, and the total.
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    # In a sorted partition the id's low bits count its rows and the high bits name it.
    dealt = (frame.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("__id", F.monotonically_increasing_id()).checkpoint()
             .withColumn("__part", F.shiftright("__id", 33)))
    if size is None:
        dealt, amount = dealt.withColumn("__before", F.col("__id").bitwiseAND((1 << 33) - 1)), F.count("*")
    else:
        dealt, amount = _within_partitions(dealt, size), F.sum(size)
    totals = [tuple(r) for r in dealt.groupBy("__part").agg(amount).orderBy("__part").collect()]
    starts, total = [], 0
    for part, own in totals:
        starts.append((part, total))
        total += own
    starts = F.broadcast(spark.createDataFrame(starts, "__part long, __start long"))
    return dealt.join(starts, "__part").withColumn(name, F.col("__start") + F.col("__before")).drop("__id", "__part", "__start", "__before"), total


def _within_partitions(dealt: DataFrame, size: str) -> DataFrame:
    """Add the running total in blocks of rows, so no window spans more than a thousand rows of data or of blocks' totals."""
    block = dealt.withColumn("__block", F.shiftright("__id", 10))
    inside = F.sum(size).over(Window.partitionBy("__block").orderBy("__id")) - F.col(size)
    totals = block.groupBy("__part", "__block").agg(F.sum(size).alias("__own"))
    before = totals.withColumn("__earlier", F.sum("__own").over(Window.partitionBy("__part").orderBy("__block")) - F.col("__own"))
    return (block.withColumn("__inside", inside).join(before.select("__block", "__earlier"), "__block")
            .withColumn("__before", F.col("__inside") + F.col("__earlier")).drop("__block", "__inside", "__earlier"))
