"""Reading folders of raw text files with each line's file and number."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line below a folder: source_file (path within the folder), line_number (from 1) and value.

    Only a line feed ends a line, and blank lines count. Large files are read in
    blocks by many tasks: a first pass counts the lines of each block, and a line's
    number is its place in its block after all lines of the blocks before it.
    ``line_id`` is null, as raw files have none.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = text.select("value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_row"))
    blocks = lines.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    # Spark names files by their encoded address, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    root = (urlsplit(folder).path if "://" in folder or folder.startswith("file:") else folder).rstrip("/") + "/"
    return lines.join(blocks, ["_path", "_block"]).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.substring(path, F.locate(root, path) + F.lit(len(root)), F.length(path)).alias("source_file"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_number"), "value")
