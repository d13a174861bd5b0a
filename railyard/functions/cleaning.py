"""Column expressions for cleaning and typing timetable cells.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, which is what "strip
# surrounding white space" means for a feed cell: tab, line feed, vertical
# tab, form feed, carriage return, the four information separators, space,
# next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME_PATTERN = r"^([0-9]+):([0-9]{2}):([0-9]{2})$"


def clean(c: Column | str) -> Column:
    """Strip surrounding white space; an empty result becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.btrim(col, F.lit(WHITESPACE)), F.lit(""))


def clean_frame(df: DataFrame) -> DataFrame:
    """Clean every string column of ``df`` in one projection."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            out.append(clean(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def to_int(c: Column | str) -> Column:
    """Strict integer: optional sign and ASCII digits within 32-bit range, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def to_long(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(INT_PATTERN), col.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Decimal notation with optional fraction and exponent, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(DOUBLE_PATTERN), col.try_cast("double"))


def to_typed(c: Column | str, kind: str) -> Column:
    if kind == "int":
        return to_int(c)
    if kind == "double":
        return to_double(c)
    raise ValueError(f"unknown declared type {kind!r}")


def service_seconds(c: Column | str) -> Column:
    """``H:MM:SS`` service time to seconds after midnight; hours may exceed 23.

    A time whose seconds do not fit an integer is unreadable and gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    hours = F.regexp_extract(col, TIME_PATTERN, 1).try_cast("int").cast("bigint")
    minutes = F.regexp_extract(col, TIME_PATTERN, 2).try_cast("int")
    seconds = F.regexp_extract(col, TIME_PATTERN, 3).try_cast("int")
    total = hours * 3600 + minutes * 60 + seconds
    return F.when(col.rlike(TIME_PATTERN), total.try_cast("int"))


def list_size(c: Column) -> Column:
    """Number of elements; 0 for NULL, whatever the session's ANSI mode."""
    return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0))


def leading_hour(c: Column | str) -> Column:
    """Hour of day of a service time: leading digits of the first two characters, modulo 24.

    ``8:05:00`` gives 8, ``24:10:00`` gives 0 and text without leading digits
    gives 0.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(F.substring(col, 1, 2), r"^[0-9]+", 0)
    return (F.coalesce(digits.try_cast("int"), F.lit(0)) % 24).cast("int")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; accented letters are left as they are."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date, NULL when unreadable."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def epoch_value(c: Column | str) -> Column:
    """An epoch given as a number, a numeric string or an object with a ``low`` field."""
    col = F.col(c) if isinstance(c, str) else c
    direct = F.when(col.rlike(INT_PATTERN), col.try_cast("bigint"))
    low = F.get_json_object(col, "$.low")
    return F.coalesce(direct, F.when(low.rlike(INT_PATTERN), low.try_cast("bigint")))


def round_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``100 * n / d`` rounded half up to ``scale`` decimals, computed exactly on integers."""
    factor = 10 ** scale
    top = numerator.cast("bigint") * (200 * factor) + denominator.cast("bigint")
    bottom = denominator.cast("bigint") * 2
    scaled = ((top - F.pmod(top, bottom)) / bottom).cast("bigint")
    return scaled.cast("double") / F.lit(float(factor))
