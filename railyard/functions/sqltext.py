"""Builders for the DuckDB reference SQL that tests compare operators with.

Each operator module keeps its reference SQL as a top-level constant beside
the operator.  Those constants are assembled from the fragments here, so the
cleaning rule (strip surrounding white space, empty as NULL) is written once.
The SQL reads the raw tables as views named after the tables.
"""

from __future__ import annotations

from railyard.schemas import TABLES

# RE2 character class of the same white space set as functions.cleaning.WHITESPACE.
_WS_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def clean_sql(expr: str) -> str:
    """DuckDB expression: ``expr`` without surrounding white space, empty as NULL."""
    return f"nullif(regexp_replace({expr}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g'), '')"


def cleaned_select(table: str, distinct: bool = True, alias: str | None = None) -> str:
    """``SELECT [DISTINCT] <cleaned columns> FROM table`` for a timetable table."""
    cols = ", ".join(f"{clean_sql(c)} AS {c}" for c in TABLES[table].columns)
    head = "SELECT DISTINCT" if distinct else "SELECT"
    return f"{head} {cols} FROM {alias or table}"


def int_sql(expr: str) -> str:
    """DuckDB strict integer reading, matching functions.cleaning.to_int."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({expr} AS INTEGER) END"
    )


def hour_sql(expr: str) -> str:
    """DuckDB hour of day, matching functions.cleaning.leading_hour."""
    digits = f"regexp_extract(substr({expr}, 1, 2), '^[0-9]+', 0)"
    return f"(coalesce(TRY_CAST({digits} AS INTEGER), 0) % 24)"


def seconds_sql(expr: str) -> str:
    """DuckDB ``H:MM:SS`` to seconds, matching functions.cleaning.service_seconds."""
    pat = "([0-9]+):([0-9]{2}):([0-9]{2})"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pat}') THEN "
        f"CAST(regexp_extract({expr}, '^{pat}$', 1) AS INTEGER) * 3600 + "
        f"CAST(regexp_extract({expr}, '^{pat}$', 2) AS INTEGER) * 60 + "
        f"CAST(regexp_extract({expr}, '^{pat}$', 3) AS INTEGER) END"
    )


def date_sql(expr: str) -> str:
    """DuckDB ``yyyyMMdd`` to DATE, NULL when unreadable."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') "
        f"THEN TRY_CAST(TRY_STRPTIME({expr}, '%Y%m%d') AS DATE) END"
    )


def pct_sql(num: str, den: str) -> str:
    """DuckDB ``100 * num / den`` rounded half up to two decimals, exact on integers."""
    return f"(CAST((CAST({num} AS BIGINT) * 20000 + {den}) // (2 * {den}) AS DOUBLE) / 100.0)"
