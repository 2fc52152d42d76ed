"""Real tracking files, ``.../tracking/<season>/<match_id>/home.csv`` and ``away.csv``, as numbered lines.

Spark cuts a large file into blocks that are read by different tasks, so a task doesn't know which
line of the file its first one is. The lines are therefore numbered within their block, and the
blocks of each file are then put one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchflow.session import written


def read_tracking_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path``, ``line_no`` (from 1) and ``line`` of all tracking files below ``path``.

    ``file_path`` has the last four parts of the file's path. Other files are left out. The lines are
    written once before they are numbered: a second read could cut the files at other places.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "{home,away}.csv").option("lineSep", "\n").text(path)
    lines = written(
        files.select(
            F.substring_index("_metadata.file_path", "/", -4).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        ),
        "tracking-lines",
    )
    # A task reads the lines of a block one after another, so their positions have no gaps.
    blocks = lines.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")
    starts = blocks.select("file_path", "block", shift.alias("shift"))
    return lines.join(starts, ["file_path", "block"]).select("file_path", (F.col("at") + F.col("shift")).alias("line_no"), "line")
