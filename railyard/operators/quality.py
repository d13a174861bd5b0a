"""Data-quality operators for timetable tables.

Every operator takes cleaned tables (cells stripped, empty as NULL) keyed by
table name and returns a lazy report.  Profiles unpivot cells to
(column, value) pairs and aggregate them with map-side partial aggregation,
so one scan per table serves every column and a column holding a single
value over billions of rows costs one small group per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.cleaning import clean_frame, parse_date, to_int, to_typed
from railyard.functions.sqltext import clean_sql, cleaned_select, date_sql, int_sql
from railyard.schemas import FOREIGN_KEYS, HISTORY_KEYS, TABLES, WEEKDAYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def clean_cells(raw: DataFrame) -> DataFrame:
    """Every cell stripped of surrounding white space, empty as NULL; rows kept as they are."""
    return clean_frame(raw)


def conform_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Filled cells and cells not readable as the declared integer or double type.

    One aggregate per table covers all of its declared columns.
    """
    frames = []
    for name, df in tables.items():
        declared = TABLES[name].declared
        if not declared:
            continue
        aggs = []
        for col, kind in declared.items():
            filled = F.col(col).isNotNull()
            aggs.append(F.count_if(filled).alias(f"f_{col}"))
            aggs.append(F.count_if(filled & to_typed(col, kind).isNull()).alias(f"b_{col}"))
        counts = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(kind).alias("declared_type"),
                F.col(f"f_{col}").alias("filled"),
                F.col(f"b_{col}").alias("bad_values"),
            )
            for col, kind in declared.items()
        ])
        frames.append(counts.select(F.inline(rows)))
    return _union(frames)


def required_field_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with a NULL in each required column, zero included."""
    frames = []
    for name, df in tables.items():
        required = TABLES[name].required
        if not required:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        rows = F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_rows"))
            for c in required
        ])
        frames.append(counts.select(F.inline(rows)))
    return _union(frames)


def _key_column(table: str, col: str) -> Column:
    kind = TABLES[table].declared.get(col)
    if kind == "int":
        as_int = to_int(col)
        return F.when(as_int.isNotNull(), as_int.cast("string")).otherwise(F.col(col))
    return F.col(col)


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key values held by two or more rows, with how many of those rows differ.

    A declared integer key column compares as an integer when readable.
    Rows are first reduced to (key, full row) groups, so exact repeats are
    combined map-side before the key groups are counted.
    """
    frames = []
    for name, df in tables.items():
        key = TABLES[name].key
        if not key:
            continue
        keyed = df.where(
            reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        ).withColumn("_key", F.struct(*[_key_column(name, c).alias(c) for c in key]))
        per_row = keyed.groupBy("_key", *df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy("_key").agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
        ).withColumn("_key", F.concat_ws("|", *[F.col(f"_key.{c}") for c in key]))
        frames.append(
            per_key.where(F.col("n_rows") > 1).select(
                F.lit(name).alias("table_name"),
                F.col("_key").alias("key_value"),
                F.col("n_rows").cast("bigint"),
                F.col("n_distinct_rows").cast("bigint"),
            )
        )
    return _union(frames)


def foreign_key_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child values of each static foreign key without a parent row, with their row counts.

    Child values are aggregated before the anti-join, so a value repeated on
    millions of rows (a hub stop) meets the parent keys once.
    """
    frames = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        values = (
            tables[child]
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("orphan_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parents = tables[parent].select(F.col(parent_col).alias("orphan_value")).distinct()
        frames.append(
            values.join(parents, "orphan_value", "left_anti").select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                "orphan_value",
                F.col("n_rows").cast("bigint"),
            )
        )
    return _union(frames)


def history_key_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values of the realtime history without a parent row, with their row counts.

    ``tables`` holds history and timetable tables by name; keys of absent
    tables are skipped.  A key with a NULL column refers to nothing and is not
    reported.  Values of composite keys are joined with a bar.  Nothing is
    dropped from the history: trips added on the day are rightly unknown to the
    timetable.
    """
    frames = []
    for child, cols, parent, parent_cols in HISTORY_KEYS:
        if child not in tables or parent not in tables:
            continue
        values = tables[child].dropna(subset=list(cols)).groupBy(*cols).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        parents = tables[parent].select(
            *[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]
        ).distinct()
        frames.append(
            values.join(parents, list(cols), "left_anti").select(
                F.lit(child).alias("child_table"),
                F.lit("|".join(cols)).alias("child_columns"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("orphan_value"),
                "n_rows",
            )
        )
    return _union(frames)


# Names of the history tables and their parents in the reference audit.
AUDIT_NAMES = {
    "trip_headers": "realtime_snapshots", "stop_updates": "realtime_stop_updates",
    "alert_headers": "realtime_alert_snapshots", "alerts": "realtime_alerts",
    "alert_texts": "realtime_alert_texts", "alert_entities": "realtime_alert_entities",
    "alert_periods": "realtime_alert_periods", "trips": "trips", "stops": "stops",
}


def realtime_reference_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per declared key of the realtime history: rows, rows without a parent, and their distinct keys.

    ``tables`` is as for ``history_key_orphans``, which lists the values; an
    absent table counts as empty.
    """
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for child, cols, parent, parent_cols in HISTORY_KEYS:
        values = spark.range(0).select(F.col("id").alias("n"), F.lit(True).alias("found"))
        if child in tables:
            values = tables[child].dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            if parent in tables:
                known = tables[parent].select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
                values = values.join(known.withColumn("found", F.lit(True)), list(cols), "left")
            else:
                values = values.withColumn("found", F.lit(None).cast("boolean"))
        orphan = F.col("found").isNull()
        frames.append(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
        ).select(F.lit(AUDIT_NAMES[child]).alias("child_table"), F.lit(",".join(cols)).alias("child_key"),
                 F.lit(AUDIT_NAMES[parent]).alias("parent_table"), "n_rows", "orphan_rows", "orphan_values"))
    return _union(frames)


def _cells(name: str, df: DataFrame) -> DataFrame:
    """Unpivot a table to (table_name, column_name, value) cells."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ])
    return df.select(F.lit(name).alias("table_name"), F.inline(pairs))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: total rows, filled cells, distinct values, smallest value.

    All tables are unpivoted into one stream of (table, column, value) cells
    and aggregated once: first per distinct value (map-side partial counts
    collapse repeated values), then per column.
    """
    cells = _union([_cells(name, df) for name, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    profile = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("total_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
    )
    # A table with no rows still lists its columns, with zero counts.
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns],
        "table_name string, column_name string",
    )
    return declared.join(profile, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
    )


def column_fill_rate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many rows fill each column and how many distinct values it holds."""
    p = column_profile(tables)
    return p.select(
        "table_name",
        "column_name",
        "total_rows",
        "filled",
        "distinct_values",
        F.when(F.col("total_rows") > 0, F.col("filled") / F.col("total_rows"))
        .otherwise(F.lit(0.0))
        .alias("fill_ratio"),
    )


def constant_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns that are always empty or hold a single distinct value."""
    p = column_profile(tables)
    return p.where(F.col("distinct_values") <= 1).select(
        "table_name", "column_name", F.col("min_value").alias("only_value"), "filled"
    )


STOP_PROBLEMS = ("station_with_parent", "unknown_parent", "parent_not_station", "no_parent")


def stop_hierarchy_audit(stops: DataFrame) -> DataFrame:
    """Stops that break the station/platform hierarchy, with the first problem found."""
    lt = F.coalesce(to_int("location_type"), F.lit(0))
    base = stops.select("stop_id", lt.alias("location_type"), "parent_station")
    parents = stops.select(
        F.col("stop_id").alias("parent_station"),
        F.coalesce(to_int("location_type"), F.lit(0)).alias("_parent_type"),
        F.lit(True).alias("_parent_exists"),
    ).dropDuplicates(["parent_station"])
    joined = base.join(parents, "parent_station", "left")
    has_parent = F.col("parent_station").isNotNull()
    problem = (
        F.when((F.col("location_type") == 1) & has_parent, F.lit("station_with_parent"))
        .when(has_parent & F.col("_parent_exists").isNull(), F.lit("unknown_parent"))
        .when(has_parent & (F.col("_parent_type") != 1), F.lit("parent_not_station"))
        .when((F.col("location_type") == 0) & ~has_parent, F.lit("no_parent"))
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("stop_id", F.col("location_type").cast("int"), "parent_station", "problem")
    )


def service_calendar_audit(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Reconcile each service's weekday pattern with its date exceptions."""
    cal = calendar.select(
        "service_id",
        parse_date("start_date").alias("_start"),
        parse_date("end_date").alias("_end"),
        reduce(lambda a, b: a + b,
               [F.when(to_int(d) == 1, 1).otherwise(0) for d in WEEKDAYS]).alias("active_weekdays"),
        F.lit(True).alias("in_calendar"),
    )
    ex = calendar_dates.select(
        "service_id", "date", to_int("exception_type").alias("_type"), parse_date("date").alias("_d")
    ).where(F.col("date").isNotNull())
    per_date = ex.groupBy("service_id", "date").agg(
        F.max(F.when(F.col("_type") == 1, True)).alias("_added"),
        F.max(F.when(F.col("_type") == 2, True)).alias("_removed"),
        F.min("_d").alias("_d"),
    )
    joined = per_date.join(cal.select("service_id", "_start", "_end"), "service_id", "left")
    outside = (F.col("_d") < F.col("_start")) | (F.col("_d") > F.col("_end"))
    per_service = joined.groupBy("service_id").agg(
        F.count_if(F.coalesce(F.col("_added"), F.lit(False))).alias("added_dates"),
        F.count_if(F.coalesce(F.col("_removed"), F.lit(False))).alias("removed_dates"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("_outside"),
        F.count_if(F.coalesce(F.col("_added") & F.col("_removed"), F.lit(False))).alias(
            "conflicting_dates"
        ),
    )
    services = (
        cal.select("service_id")
        .unionByName(calendar_dates.select("service_id"))
        .where(F.col("service_id").isNotNull())
        .distinct()
    )
    return (
        services.join(cal, "service_id", "left")
        .join(per_service, "service_id", "left")
        .select(
            "service_id",
            F.coalesce("in_calendar", F.lit(False)).alias("in_calendar"),
            F.coalesce("added_dates", F.lit(0)).cast("bigint").alias("added_dates"),
            F.coalesce("removed_dates", F.lit(0)).cast("bigint").alias("removed_dates"),
            F.when(F.col("in_calendar"), F.coalesce("_outside", F.lit(0)))
            .cast("bigint")
            .alias("outside_range"),
            F.coalesce("conflicting_dates", F.lit(0)).cast("bigint").alias("conflicting_dates"),
            F.when(F.col("in_calendar"), F.col("active_weekdays")).cast("int").alias(
                "active_weekdays"
            ),
        )
    )



# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables for the reports above, generated from the
# same table registry so the SQL and the operators name the same columns.

_DOUBLE_RE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _typed_sql(expr: str, kind: str) -> str:
    if kind == "int":
        return int_sql(expr)
    return f"CASE WHEN regexp_full_match({expr}, '{_DOUBLE_RE}') THEN TRY_CAST({expr} AS DOUBLE) END"


def _clean_all(table: str) -> str:
    return cleaned_select(table, distinct=False)


CLEAN_CELLS_SQL = _clean_all("stop_times")

CONFORM_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS declared_type, "
    f"CAST(count(v) AS BIGINT) AS filled, "
    f"CAST(count(v) - count({_typed_sql('v', k)}) AS BIGINT) AS bad_values "
    f"FROM (SELECT {clean_sql(c)} AS v FROM {t})"
    for t in ("stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "transfers")
    for c, k in TABLES[t].declared.items()
)

REQUIRED_FIELD_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) - count({clean_sql(c)}) AS BIGINT) AS null_rows FROM {t}"
    for t in ("agency", "calendar", "calendar_dates", "routes", "trips", "stop_times",
              "translations")
    for c in TABLES[t].required
)


def _key_sql(table: str) -> str:
    spec = TABLES[table]
    parts = []
    for c in spec.key:
        if spec.declared.get(c) == "int":
            parts.append(f"coalesce(CAST({int_sql(c)} AS VARCHAR), {c})")
        else:
            parts.append(c)
    key = " || '|' || ".join(parts)
    apart = ", ".join(parts)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
    cols = ", ".join(spec.columns)
    return (
        f"SELECT '{table}' AS table_name, k AS key_value, CAST(sum(n) AS BIGINT) AS n_rows, "
        f"CAST(count(*) AS BIGINT) AS n_distinct_rows FROM ("
        f"SELECT {key} AS k, row({apart}) AS apart, {cols}, count(*) AS n FROM ({_clean_all(table)}) c "
        f"WHERE {not_null} GROUP BY ALL) GROUP BY k, apart HAVING sum(n) > 1"
    )


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _key_sql(t) for t in ("agency", "calendar", "calendar_dates", "routes", "stops", "trips",
                          "stop_times")
)

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, v AS orphan_value, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT {clean_sql(col)} AS v FROM {child}) "
    f"WHERE v IS NOT NULL AND v NOT IN (SELECT {clean_sql(pcol)} FROM {parent} "
    f"WHERE {clean_sql(pcol)} IS NOT NULL) GROUP BY v"
    for child, col, parent, pcol in FOREIGN_KEYS
)

_PROFILED = ("agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates",
             "transfers", "translations")

COLUMN_FILL_RATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(v) AS BIGINT) AS filled, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values, "
    f"CASE WHEN count(*) > 0 THEN count(v) / count(*) ELSE 0.0 END AS fill_ratio "
    f"FROM (SELECT {clean_sql(c)} AS v FROM {t})"
    for t in _PROFILED
    for c in TABLES[t].columns
)

CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min(v) AS only_value, "
    f"CAST(count(v) AS BIGINT) AS filled "
    f"FROM (SELECT {clean_sql(c)} AS v FROM {t}) HAVING count(DISTINCT v) <= 1"
    for t in _PROFILED
    for c in TABLES[t].columns
)

STOP_HIERARCHY_AUDIT_SQL = f"""
WITH s AS ({cleaned_select('stops')}),
b AS (SELECT stop_id, coalesce({int_sql('location_type')}, 0) AS lt, parent_station FROM s),
p AS (SELECT stop_id AS pid, max(lt) AS plt, bool_or(lt = 1) AS is_station FROM b GROUP BY stop_id)
SELECT stop_id, CAST(lt AS INTEGER) AS location_type, parent_station,
  CASE WHEN lt = 1 AND parent_station IS NOT NULL THEN 'station_with_parent'
       WHEN parent_station IS NOT NULL AND pid IS NULL THEN 'unknown_parent'
       WHEN parent_station IS NOT NULL AND NOT is_station THEN 'parent_not_station'
       WHEN lt = 0 AND parent_station IS NULL THEN 'no_parent' END AS problem
FROM b LEFT JOIN p ON b.parent_station = p.pid
WHERE problem IS NOT NULL
"""

_WEEKDAY_SUM = " + ".join(f"CASE WHEN {int_sql(d)} = 1 THEN 1 ELSE 0 END" for d in WEEKDAYS)

SERVICE_CALENDAR_AUDIT_SQL = f"""
WITH cal AS (SELECT service_id, {date_sql('start_date')} AS s, {date_sql('end_date')} AS e,
                    {_WEEKDAY_SUM} AS wd
             FROM ({cleaned_select('calendar')})),
cd AS (SELECT service_id, date, {int_sql('exception_type')} AS t, {date_sql('date')} AS d
       FROM ({cleaned_select('calendar_dates')}) WHERE date IS NOT NULL),
per_date AS (SELECT service_id, date, bool_or(t = 1) AS added, bool_or(t = 2) AS removed,
                    min(d) AS d FROM cd GROUP BY service_id, date),
per AS (SELECT pd.service_id,
               count(*) FILTER (WHERE added) AS added_dates,
               count(*) FILTER (WHERE removed) AS removed_dates,
               count(*) FILTER (WHERE pd.d < cal.s OR pd.d > cal.e) AS outside,
               count(*) FILTER (WHERE added AND removed) AS conflicting
        FROM per_date pd LEFT JOIN cal ON pd.service_id = cal.service_id
        GROUP BY pd.service_id),
ids AS (SELECT service_id FROM cal
        UNION SELECT service_id FROM ({cleaned_select('calendar_dates')}))
SELECT ids.service_id, cal.service_id IS NOT NULL AS in_calendar,
       CAST(coalesce(added_dates, 0) AS BIGINT) AS added_dates,
       CAST(coalesce(removed_dates, 0) AS BIGINT) AS removed_dates,
       CAST(CASE WHEN cal.service_id IS NOT NULL THEN coalesce(outside, 0) END AS BIGINT)
         AS outside_range,
       CAST(coalesce(conflicting, 0) AS BIGINT) AS conflicting_dates,
       CAST(cal.wd AS INTEGER) AS active_weekdays
FROM ids LEFT JOIN cal ON ids.service_id = cal.service_id
LEFT JOIN per ON ids.service_id = per.service_id
WHERE ids.service_id IS NOT NULL
"""
