"""Folders of delivered CSV files, read in splits.

Files are read as text, so a large one is shared out among many tasks and nothing is inferred
from its content.  Spark tells for each line which file it is from and where the split that
holds it begins.  The first line of the split at position 0 is the file's header, whichever
task reads it; :func:`claimlake.sources.csv_lines.bind_by_header` then gives every line the
header of its own file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files under ``folder``: ``FILE_NAME`` (the full path), ``LINE_NO`` and
    ``LINE``.

    ``LINE_NO`` orders the lines within what one task reads of a file and puts the first line
    of the file before all others; it is not a line number.  Lines end with a line feed; a
    carriage return before it stays.  Files whose names begin with ``_`` or ``.`` are left out.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    return text.select(
        F.col("_metadata.file_path").alias("FILE_NAME"),
        F.struct(F.col("_metadata.file_block_start").alias("SPLIT"), F.monotonically_increasing_id().alias("PLACE")).alias("LINE_NO"),
        F.col("value").alias("LINE"),
    )
