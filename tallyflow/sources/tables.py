"""Table readers.

Jobs take DataFrames, so any Spark source works; these helpers cover the layouts
the jobs meet: one Parquet table per name in a data folder, a folder of files read
as one table, CSV with a fixed schema (quoted multi-line fields allowed) and text
lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_folder(spark: SparkSession, folder: str, fmt: str = "parquet",
                schema: StructType | None = None, glob: str | None = None,
                **options) -> DataFrame:
    """Read every file of a folder as one table (Parquet, or CSV with a header).

    Pass ``multiLine=True`` for CSV whose quoted fields hold line breaks; such files
    are not split.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False, infer: bool = False, drop_malformed: bool = False) -> DataFrame:
    """CSV with a header row.

    An explicit ``schema`` is the default way: inference costs a pass over the data
    and turns codes such as ``007`` into numbers. ``multiline`` allows quoted fields
    holding newlines (such files cannot be split). ``drop_malformed`` drops rows with
    the wrong field count; this reader then parses every field, not only the selected
    ones.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    if multiline:
        reader = reader.option("multiLine", True)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED").option("columnPruning", False)
    return reader.csv(path)


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record of CSV files with a header, damaged ones included.

    Columns: ``file``, ``record`` (the text as in the file, line breaks in quotes included),
    ``fields`` (their number) and the columns of ``schema``, NULL where a record has too few
    fields. Nothing is dropped, except blank lines. A file is read by one task, as only its
    beginning tells which line breaks are quoted.
    """
    # Read with a single column, every other record counts as damaged, and Spark keeps its text.
    found = (spark.read.schema("first string, damaged string")
             .options(header=True, multiLine=True, escape='"', columnNameOfCorruptRecord="damaged", columnPruning=False).csv(path))
    records = found.select(F.col("_metadata.file_path").alias("file"), F.coalesce("damaged", "first").alias("record"))
    unquoted = F.regexp_replace("record", '"[^"]*"', "")
    parsed = F.from_csv("record", schema.toDDL(), {"escape": '"'})
    return records.select("file", "record", F.size(F.split(unquoted, ",")).alias("fields"), parsed.alias("parsed")).select(
        "file", "record", "fields", "parsed.*")


def columns_by_header(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The columns ``names``, found by header whatever its case, spaces and underscores."""
    found = {re.sub("[^a-z0-9]", "", column.lower()): column for column in df.columns}
    return df.select(*(df[f"`{found[name.replace('_', '')]}`"].alias(name) for name in names))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, with the file it came from.

    Lines are read split-wise, so a large file is spread over many tasks.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their 1-based number within their file: (file, line_no, line).

    A large file is read as several splits in parallel. Each row carries the byte
    offset of its split and an id that grows in reading order within the task, so
    a line's number is the count of lines in earlier splits of its file plus its
    place in its own split. Only one row per split goes through the ordered window.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    blocks = rows.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(offsets, ["file", "_block"])
    return numbered.select("file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")
