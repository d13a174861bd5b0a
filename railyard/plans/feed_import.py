"""Static feed import: clean, type, check and write the timetable tables.

For every table of the feed the import

1. cleans every cell (surrounding white space, empty as NULL), types the declared
   numeric columns (unreadable values become NULL) and keeps one copy of repeated
   rows;
2. writes these rows once, and counts them on the way: rows read, distinct rows and
   rows missing a required column come with the write and need no scan;
3. counts key values held by several distinct rows, and audits the eleven foreign
   keys: distinct rows with an orphan value, per child table;
4. publishes the table under its name only if no row misses a required column or
   repeats a key.  A refused table stays in the folder of held tables, where it can
   be looked into.  The audit reports and never blocks a table.

An import never overwrites an earlier one.  Only the report, one row per table, comes
to the Spark driver.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railyard.functions.cleaning import clean_frame, to_typed
from railyard.operators.quality import column_profile
from railyard.schemas import FEED_TABLES, FOREIGN_KEYS, TABLES
from railyard.session import checkpoint_root
from railyard.sources.gtfs import path_exists, publish_folder, read_csv_feed, read_table

REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_distinct bigint, null_violations bigint, "
    "key_violations bigint, bad_values bigint, written boolean, orphans bigint"
)
HELD = "_held"


def _bad_cells(name: str) -> Column:
    """Number of filled cells of a cleaned row that do not take their declared type."""
    flags = [F.when(F.col(c).isNotNull() & to_typed(c, k).isNull(), 1).otherwise(0)
             for c, k in TABLES[name].declared.items()]
    return reduce(lambda a, b: a + b, flags, F.lit(0))


def typed_rows(raw: DataFrame, name: str) -> DataFrame:
    """Distinct cleaned and typed rows of a raw table, with ``_copies`` read and ``_bad`` cells among them."""
    spec = TABLES[name]
    cells = clean_frame(raw).select(
        *[to_typed(c, spec.declared[c]).alias(c) if c in spec.declared else F.col(c) for c in spec.columns],
        _bad_cells(name).alias("_bad"))
    return cells.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"), F.sum("_bad").alias("_bad"))


def lacks_required(name: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in TABLES[name].required], F.lit(False))


def repeated_keys(rows: DataFrame, name: str) -> DataFrame:
    """Key values, complete ones only, that several of the distinct ``rows`` hold."""
    key = TABLES[name].key
    return rows.dropna(subset=list(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def _write_counted(raw: DataFrame, name: str, path: str) -> dict[str, int]:
    """Write a table's typed rows to ``path``; the counts are taken while the rows are written."""
    seen = Observation()
    rows = typed_rows(raw, name).observe(
        seen, F.sum("_copies").alias("rows_read"), F.count(F.lit(1)).alias("rows_distinct"),
        F.count_if(lacks_required(name)).alias("null_violations"), F.sum("_bad").alias("bad_values"))
    rows.select(*TABLES[name].columns).write.parquet(path)
    counts = {k: v or 0 for k, v in seen.get.items()}
    if counts["bad_values"]:
        # Equal rows count once, as they are before typing; only rows with such cells are read again.
        bad = clean_frame(raw).withColumn("_bad", _bad_cells(name)).where("_bad > 0").distinct()
        counts["bad_values"] = bad.agg(F.sum("_bad")).first()[0]
    return counts


def orphan_rows(typed_tables: Mapping[str, DataFrame], child: str) -> DataFrame:
    """Distinct rows of ``child`` with at least one non-NULL foreign key lacking a parent."""
    rows = typed_tables[child]
    flags = []
    for i, (c_table, c_col, p_table, p_col) in enumerate(FOREIGN_KEYS):
        if c_table != child or p_table not in typed_tables:
            continue
        parents = typed_tables[p_table].select(F.col(p_col).alias(f"_k{i}")).distinct()
        rows = rows.join(
            parents.withColumn(f"_p{i}", F.lit(True)), rows[c_col] == parents[f"_k{i}"], "left"
        ).drop(f"_k{i}")
        flags.append(F.col(c_col).isNotNull() & F.col(f"_p{i}").isNull())
    if not flags:
        return rows.limit(0)
    return rows.where(reduce(lambda a, b: a | b, flags))


def import_feed(raw_tables: Mapping[str, DataFrame], out_root: str,
                names: Sequence[str] = FEED_TABLES) -> DataFrame:
    """Import a feed's raw string tables into typed Parquet tables under ``out_root``.

    ``raw_tables`` maps table names to raw DataFrames; a table of ``names`` that
    is absent from the mapping is written as an empty typed table.  Returns the
    per-table report.
    """
    spark = next(iter(raw_tables.values())).sparkSession
    for name in names:
        if path_exists(spark, os.path.join(out_root, name)):
            raise FileExistsError(f"{out_root} already holds an imported table {name}")
    counts, tables = {}, {}
    for name in names:
        raw = raw_tables.get(name)
        if raw is None:
            raw = spark.createDataFrame([], TABLES[name].string_schema)
        held = os.path.join(out_root, HELD, name)
        counts[name] = _write_counted(raw, name, held)
        tables[name] = spark.read.schema(TABLES[name].typed_schema).parquet(held)
    count_all = F.count(F.lit(1))
    checks = []
    for name in names:
        repeated = repeated_keys(tables[name], name).agg(count_all) if TABLES[name].key else spark.range(0).agg(count_all)
        orphans = orphan_rows(tables, name).agg(count_all)
        checks.append(spark.range(1).select(F.lit(name), repeated.scalar(), orphans.scalar()))
    out = []
    for name, repeated, orphans in reduce(DataFrame.union, checks).collect():
        found = counts[name]
        accepted = found["null_violations"] == 0 and repeated == 0
        if accepted:
            publish_folder(spark, os.path.join(out_root, HELD, name), os.path.join(out_root, name))
        out.append((name, found["rows_read"], found["rows_distinct"], found["null_violations"], repeated,
                    found["bad_values"], accepted, orphans))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def import_csv_feed(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Import a GTFS folder of ``<table>.txt`` files; see ``import_feed``."""
    feed = read_csv_feed(spark, folder)
    return import_feed({name: feed[name][0] for name in FEED_TABLES}, out_root)


def csv_feed_columns(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Import a folder of CSV files and report what each declared column of the feed then holds.

    One row per column: whether the table's file was found and the table stored,
    its distinct rows, and the column's filled cells and distinct values.  Refused
    tables are counted as well.
    """
    stored = import_csv_feed(spark, folder, out_root).select("table_name", F.col("written").alias("stored"))
    found = spark.createDataFrame(
        [(n, path_exists(spark, os.path.join(folder, f"{n}.txt"))) for n in FEED_TABLES],
        "table_name string, file_found boolean")
    profile = column_profile({n: read_checked(spark, out_root, n) for n in FEED_TABLES})
    return profile.join(found, "table_name").join(stored, "table_name").select(
        "table_name", "column_name", "file_found", "stored", F.col("total_rows").alias("n_rows"), "filled",
        "distinct_values")


def read_imported(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """A typed table written by ``import_feed``."""
    return spark.read.schema(TABLES[name].typed_schema).parquet(os.path.join(out_root, name))


def read_checked(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The typed rows of a table that ``import_feed`` stored or refused."""
    refused = os.path.join(out_root, HELD, name)
    if path_exists(spark, refused):
        return spark.read.schema(TABLES[name].typed_schema).parquet(refused)
    return read_imported(spark, out_root, name)


def static_feed_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the timetable tables stored under ``root`` into a fresh folder of typed tables.

    The typed tables go to a new folder under the session's shared
    checkpoint folder; the per-table report is returned.
    """
    out_root = os.path.join(checkpoint_root(spark), f"feed-{uuid.uuid4().hex}")
    names = [n for n in FEED_TABLES if n != "feed_info"]
    return import_feed({n: read_table(spark, root, n) for n in names}, out_root)
