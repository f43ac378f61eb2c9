"""Writers: CSV reports, headerless lines, single-file merges, tables, quarantine.

Every writer refuses an output path that already exists (``mode="errorifexists"``);
replacing earlier output is the caller's explicit choice (``mode="overwrite"``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _csv_writer(df: DataFrame, header: bool, mode: str):
    # Spark's CSV writer trims values by default; values are written as they are.
    return (df.write.mode(mode).option("header", header).option("escape", '"')
            .option("quote", '"').option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_csv_report(df: DataFrame, path: str, header: Sequence[str] | None = None,
                     order_by: Sequence[str | Column] | None = None, single_file: bool = True,
                     mode: str = "errorifexists", quote_all: bool = False) -> None:
    """Write a report as CSV: values holding a comma or quote are quoted.

    ``header`` renames the columns for the header line. With ``single_file`` all
    rows go to one task, which sorts them (spilling to disk if needed) and writes one
    part file in order; use it for report-sized results. Without it each partition
    is sorted and written on its own.
    """
    out = df
    if header is not None:
        out = out.toDF(*header)
    out = _ordered(out, order_by, single_file)
    writer = _csv_writer(out, True, mode)
    if quote_all:
        writer = writer.option("quoteAll", True)
    writer.csv(path)


def _ordered(df: DataFrame, order_by: Sequence[str | Column] | None, single_file: bool) -> DataFrame:
    """One partition sorted by ``order_by`` (single file), or a total sort over partitions.

    A coalesce after a sort may merge partitions out of order; one partition sorted
    in place keeps the order whatever the partition layout.
    """
    if single_file:
        out = df.repartition(1)
        return out.sortWithinPartitions(*order_by) if order_by else out
    return df.orderBy(*order_by) if order_by else df


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str | Column],
                     header: bool = False, mode: str = "errorifexists") -> None:
    """Merge a result into one ordered CSV file (no header by default)."""
    _csv_writer(_ordered(df, order_by, True), header, mode).csv(path)


def write_lines(df: DataFrame, path: str, header: str | None = None,
                order_by: Sequence[str | Column] | None = None, mode: str = "errorifexists") -> None:
    """Write comma-joined lines through the CSV writer, optionally under one header line."""
    out = _ordered(df, order_by, bool(order_by))
    if header is not None:
        out = out.toDF(*header.split(","))
    _csv_writer(out, header is not None, mode).csv(path)


def counted(df: DataFrame, **totals: Column) -> tuple[DataFrame, Observation]:
    """``df``, and the totals that Spark takes while its rows are written.

    ``observation.get`` has them after the write, so nobody has to read the output again
    to report them. ``rows`` is always among them.
    """
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *[column.alias(name) for name, column in totals.items()]), seen


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None, **totals: Column) -> dict[str, object]:
    """Write a Parquet table; return its number of ``rows`` and any further ``totals``."""
    rows, seen = counted(df, **totals)
    writer = rows.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return seen.get


def write_quarantined(tagged: DataFrame, path: str, kept_cols: Sequence[str], rejected_cols: Sequence[str],
                      reason_col: str = "reason", mode: str = "errorifexists") -> dict[str, int]:
    """Write kept and rejected rows to two tables below ``path`` in one pass; return both counts.

    ``tagged`` carries ``reason_col``, NULL for kept rows. The tables lie in
    ``outcome=kept`` and ``outcome=rejected``; ``read_quarantined`` reads them. The input is
    read once, and the counts are taken while it is written.
    """
    kept = F.col(reason_col).isNull()
    columns = list(dict.fromkeys([*kept_cols, *rejected_cols, reason_col]))
    values = [F.when(kept if c in kept_cols else ~kept, F.col(c)).alias(c) if (c in kept_cols) != (c in rejected_cols) else F.col(c)
              for c in columns]
    outcome = F.when(kept, "kept").otherwise("rejected").alias("outcome")
    totals = write_table(tagged.select(*values, outcome), path, mode, ["outcome"], kept=F.count_if(F.col("outcome") == "kept"))
    return {"kept": totals["kept"], "rejected": totals["rows"] - totals["kept"]}


def read_quarantined(spark: SparkSession, path: str, kept_cols: Sequence[str], rejected_cols: Sequence[str],
                     reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """The kept and the rejected rows that ``write_quarantined`` wrote with the same columns."""
    rows = spark.read.parquet(path)
    rejected = list(dict.fromkeys([*rejected_cols, reason_col]))
    return rows.where("outcome = 'kept'").select(*kept_cols), rows.where("outcome = 'rejected'").select(*rejected)
