"""Test tables: small timetable tables built from dictionaries, and the folders of the large ones."""

from __future__ import annotations

import os

from railyard.functions.cleaning import clean_frame
from railyard.schemas import TABLES


def frame(spark, table, rows, distinct=True):
    cols = TABLES[table].columns
    full = [tuple(r.get(c) for c in cols) for r in rows]
    df = clean_frame(spark.createDataFrame(full, TABLES[table].string_schema))
    return df.distinct() if distinct else df


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
