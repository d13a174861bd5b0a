"""Readers and writers for GTFS timetable tables.

Timetable tables are kept as strings exactly as they came from the feed, so
that cleaning and typing are explicit, auditable steps.  Columns are always
matched by name: a missing declared column reads as NULL and an extra column
is dropped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.cleaning import clean_frame
from railyard.schemas import TABLES, TableSpec
from railyard.session import checkpoint_root

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def conform_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name; absent ones become NULL strings."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name in spec.columns:
        if name in present:
            cols.append(F.col(f"`{present[name]}`").cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw timetable table stored as ``<root>/<name>.parquet``.

    A missing table reads as an empty table with the declared string schema.
    """
    spec = TABLES[name]
    path = os.path.join(root, f"{name}.parquet")
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.string_schema)
    return conform_columns(spark.read.parquet(path), spec)


def cleaned(spark: SparkSession, root: str, name: str, distinct: bool = True,
            columns: tuple[str, ...] | None = None) -> DataFrame:
    """A timetable table with every cell cleaned and, by default, exact repeats removed.

    Repeats are removed by a hash aggregate whose map-side step collapses
    copies before the shuffle, so even a group of identical rows holding a
    large share of the table costs one row per task in the exchange.  ``columns``
    names those that are needed: there is still one row for each distinct row of the
    table, but a task holds only these columns and a 64-bit hash of the others, which
    tells apart rows that agree in ``columns``.
    """
    df = clean_frame(read_table(spark, root, name))
    if columns is None:
        return df.distinct() if distinct else df
    if not distinct:
        return df.select(*columns)
    # A hash skips NULL, so that cells could change places; cleaned cells are never empty.
    others = F.xxhash64(*[F.coalesce(c, F.lit("")) for c in df.columns if c not in columns])
    return df.select(*columns, others.alias("_others")).distinct().select(*columns)


def read_csv_table(
    spark: SparkSession, path: str, name: str, keep: tuple[str, ...] = (),
) -> tuple[DataFrame, list[str]]:
    """Read one GTFS CSV file by header name.

    Returns the conformed string table and the declared columns the file does
    not have.  The file is read with standard CSV quoting (a quote inside a
    quoted value is doubled) and an optional byte-order mark, in parallel also
    where cells span lines.  ``keep`` names extra columns to carry along (for
    example a line number added upstream).  A missing file gives an empty table
    and all columns absent.
    """
    spec = TABLES[name]
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.string_schema), list(spec.columns)
    spanning = cells_span_lines(spark, path)
    raw = spark.read.options(header=True, multiLine=spanning, encoding="UTF-8", **CSV_OPTIONS).csv(path)
    if spanning:
        # Only the header is read that way; as a whole, a file would be one task's work.
        fields = ", ".join(f"c{i} string" for i in range(len(raw.columns)))
        cells = F.from_csv("record", fields, {"multiLine": "true", **CSV_OPTIONS})
        raw = csv_records(spark, path).select(cells.alias("cells")).select("cells.*").toDF(*raw.columns)
    renamed = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
    absent = [c for c in spec.columns if c not in set(renamed.columns)]
    conformed = conform_columns(renamed, spec)
    if keep:
        extras = [F.col(f"`{c}`") for c in keep if c in renamed.columns]
        conformed = renamed.select(
            *[c for c in conformed.columns if c in renamed.columns], *extras
        ).transform(lambda df: _with_absent(df, spec, absent))
    return conformed, absent


def _with_absent(df: DataFrame, spec: TableSpec, absent: list[str]) -> DataFrame:
    for c in absent:
        df = df.withColumn(c, F.lit(None).cast("string"))
    extras = [c for c in df.columns if c not in spec.columns]
    return df.select(*spec.columns, *extras)


def cells_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted cell of a CSV file holds a line break.

    Quotes inside a cell are doubled, so a line has an odd number of them exactly
    where a cell is left open at its end or was open at its start.  The lines are
    counted in parallel.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's number in its split, the odd lines before it there, and whether it starts a file's header."""
    at, turned, line, filled = None, 0, 0, 0
    for batch in batches:
        files, splits, odd = (batch.column(i).to_numpy() for i in range(3))
        full = batch.column(3).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(splits) != 0) | (np.diff(files) != 0)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            if start == stop:
                continue
            if at != (files[start], splits[start]):
                at, turned, line, filled = (files[start], splits[start]), 0, 0, 0
            part = slice(start, stop)
            turned_by, filled_by = turned + np.cumsum(odd[part]), filled + np.cumsum(full[part])
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(start, stop - start).columns, pa.array(turned_by - odd[part]),
                 pa.array(np.arange(line, line + stop - start)),
                 pa.array(full[part] & (filled_by == 1) & (splits[start] == 0))],
                names=[*batch.schema.names, "before", "line", "heads"])
            turned, line, filled = int(turned_by[-1]), line + stop - start, int(filled_by[-1])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record) of CSV files whose cells may hold line breaks, without headers and blank lines.

    Rows end with LF or CR LF, as the GTFS standard asks.  The lines with an odd number of
    quotes open and close such cells by turns.  They are counted within each split of the
    files; the counts of the splits before it then tell which lines belong together.  Only
    the lines of records with line breaks are shuffled.  The counted lines are stored in the
    shared checkpoint folder, as another scan may split the files elsewhere.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        (quotes % 2).cast("bigint").alias("odd"), (~F.col("value").isin("", "\r")).alias("filled"), "value")
    kept = os.path.join(checkpoint_root(spark), f"csv-lines-{uuid.uuid4().hex}")
    columns = ("file bigint, split bigint, odd bigint, filled boolean, value string, "
               "before bigint, line bigint, heads boolean")
    lines.mapInArrow(_numbered_lines, columns).write.parquet(kept)
    lines = spark.read.schema(columns).parquet(kept)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy("file", "split").agg(F.sum("odd").alias("n")).select(
        "file", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    lines = lines.join(F.broadcast(offsets), ["file", "split"]).withColumn("before", F.col("before") + F.col("offset"))
    spans = (F.col("before") % 2 == 1) | (F.col("odd") == 1)
    pieces = F.array_sort(F.collect_list(F.struct("split", "line", "value")))
    joined = lines.where(spans).groupBy("file", F.expr("before div 2")).agg(
        F.array_join(pieces["value"], "\n").alias("value"), F.max("heads").alias("heads"))
    whole = lines.where(~spans & F.col("filled")).select("value", "heads")
    rows = whole.unionByName(joined.select("value", "heads")).where(~F.col("heads"))
    # Where rows end with CR LF, so do the lines within cells; they become plain line feeds.
    plain = F.regexp_replace(F.replace("value", F.lit("\r\n"), F.lit("\n")), r"\r\z", "")
    return rows.select(F.when(F.col("value").endswith("\r"), plain).otherwise(F.col("value")).alias("record"))


def read_csv_feed(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Read every declared table of a GTFS feed folder (``<table>.txt`` files)."""
    return {name: read_csv_table(spark, os.path.join(folder, f"{name}.txt"), name) for name in TABLES}


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return bool(files.exists(at))


def publish_folder(spark: SparkSession, written: str, final: str) -> None:
    """Give a folder that this run has written its final name, in one step."""
    files, source = _file_system(spark, written)
    if not files.rename(source, _file_system(spark, final)[1]):
        raise OSError(f"cannot publish {final}")
