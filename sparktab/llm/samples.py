"""Bounded training samples and the hash folds that keep evaluation rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, n_folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``n_folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds


def bounded_sample(rows: DataFrame, id_col: str, limit: int, seed: int = 11) -> DataFrame:
    """At most ``limit`` rows, picked by a seeded hash of the id.

    Apply it to ids and labels only: the result is small enough to broadcast.
    """
    return rows.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), *rows.columns).limit(limit)
