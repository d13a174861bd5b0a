"""Small corpus tables for the tests in this folder."""

from __future__ import annotations

import pytest


@pytest.fixture()
def docs_of(spark):
    """Build a documents table; extra columns clash with names that operators use inside."""

    def build(rows):
        full = [(i, t, "en", s, "x", 7) for i, t, s in rows]
        return spark.createDataFrame(
            full, "doc_id bigint, text string, lang string, source string, fingerprint string, size int")

    return build
