"""Delivered text files as physical lines: (file_name, line_no, line).

Files are read with Spark's line reader, which cuts a large file into byte-range splits
that are read by different tasks, so no task ever holds a whole file. The line number is
still exact: within a split, lines keep the order in which the scan produced them, and
a split's first line number is one plus the number of lines in the earlier splits of the
same file. Only the per-split line counts, a few rows per file, are combined across
splits.

Lines end at "\\n" only, so a carriage return before it stays part of the line, empty
lines are kept, and a final "\\n" ends the last line without starting a new one.
The line reader drops a UTF-8 byte order mark at the start of a file; it is put back
on the first line, detected from the file's size: the bytes of its lines and
separators fall three short of it exactly when a mark was dropped. A file that holds
nothing but a mark has no lines, like an empty file.

The file name comes from a ``file_name`` partition folder when the landing folder is
laid out that way (``file_name=<name>/part-...``, as Spark's partitioned writer lays it
out), and is otherwise the file's full path as Spark reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.operators.ordered import join_small

LINE_SEPARATOR = "\n"
BYTE_ORDER_MARK = "\ufeff"
MARK_BYTES = 3


def _reader(reader, glob: str | None):
    reader = reader.format("text").option("lineSep", LINE_SEPARATOR)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def _load(make_reader, folder: str) -> DataFrame:
    """Partition folders name the files when present; otherwise every file below
    ``folder``, at any depth, is read."""
    if "file_name" in make_reader().load(folder).columns:
        # A declared schema keeps names that look like numbers as they are.
        return make_reader().schema("value string, file_name string").load(folder)
    return make_reader().schema("value string").option("recursiveFileLookup", "true").load(folder)


def _split_columns(raw: DataFrame) -> list:
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_path")
    return [
        name.cast("string").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    ]


def split_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every line under ``folder`` with its file, the start of its split and its scan
    position (``_seq``, increasing within each split)."""
    raw = _load(lambda: _reader(spark.read, glob), folder)
    # The position is taken directly over the scan, before any exchange can reorder rows.
    return raw.select(*_split_columns(raw), F.monotonically_increasing_id().alias("_seq"))


def split_lines_stream(
    spark: SparkSession, folder: str, max_bytes: int | None = None, glob: str | None = None
) -> DataFrame:
    """The lines of files landing in ``folder`` as a stream, new files of ``max_bytes`` per
    micro-batch (None: all that have landed); every split of a file arrives in the same micro-batch. Number them per
    micro-batch with ``number_lines(with_scan_position(batch))``."""
    limit = {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}
    raw = _load(lambda: _reader(spark.readStream, glob).options(**limit), folder)
    return raw.select(*_split_columns(raw))


def with_scan_position(lines: DataFrame) -> DataFrame:
    """Add ``_seq`` to a micro-batch of ``split_lines_stream``, directly over its scan."""
    return lines.withColumn("_seq", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, _path, _size, _split, line, _seq) to (file_name, line_no, line),
    line_no from 1 within each physical file.

    Each window of the numbering holds one split, which the reader bounds by
    ``spark.sql.files.maxPartitionBytes``; the offsets windows hold one row per split.
    """
    file_keys = ["file_name", "_path"]
    within = Window.partitionBy(*file_keys, "_split").orderBy("_seq")
    numbered = lines.withColumn("_i", F.row_number().over(within))
    sizes = lines.groupBy(*file_keys, "_split").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("line")).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    earlier = Window.partitionBy(*file_keys).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*file_keys)
    # size - line bytes - line count: 0 (ends with a separator) or -1 (does not) for a
    # plain file, plus MARK_BYTES when the reader dropped a mark.
    gap = F.max("_size").over(whole) - F.sum("_bytes").over(whole) - F.sum("_n").over(whole)
    offsets = sizes.select(
        *file_keys,
        "_split",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        gap.isin(MARK_BYTES - 1, MARK_BYTES).alias("_mark"),
    )
    line_no = F.col("_offset") + F.col("_i")
    line = F.when(F.col("_mark") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), F.col("line"))).otherwise(
        F.col("line")
    )
    return join_small(numbered, offsets, [*file_keys, "_split"]).select(
        "file_name", line_no.cast("bigint").alias("line_no"), line.alias("line")
    )


def read_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every physical line of every file under ``folder``."""
    return number_lines(split_lines(spark, folder, glob))
