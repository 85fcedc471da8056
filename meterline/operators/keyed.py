"""Keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert_by_key(existing: DataFrame, new_rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``existing`` whose key is not in ``new_rows``, plus all of ``new_rows``.

    A null key in ``existing`` never matches, so such rows are kept.
    """
    keys = new_rows.select(*key).distinct()
    kept = existing.join(keys, key, "left_anti")
    return kept.unionByName(new_rows, allowMissingColumns=True)
