"""Keyed uniform hash: the source of every random choice in the library.

``u(salt, key)`` is the first 8 hex digits of ``md5(salt || ':' || key)``
read as an unsigned 32-bit integer and divided by 2^32, giving a value in
[0, 1). It depends only on the key and the salt, so a row lands in the same
split, fold or sample at any partitioning, row order or retry.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(salt, *keys) -> Column:
    """u(salt, key) in [0, 1); several key columns are joined with ':'."""
    parts = [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    key = parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def keyed_uniform_sql(salt, key_sql: str) -> str:
    """The same hash as a Spark SQL expression over one key expression."""
    return (f"CAST(conv(substr(md5(concat('{salt}:', CAST({key_sql} AS STRING))), 1, 8), 16, 10) "
            f"AS BIGINT) / 4294967296D")


def row_fingerprint(*cols) -> Column:
    """A 128-bit fingerprint of whole rows: two independent 64-bit hashes.

    Used where equal rows must be recognised without keeping them, such as
    streaming de-duplication state.
    """
    c = [F.col(x) if isinstance(x, str) else x for x in cols]
    # Hashes skip nulls, so which columns are null is hashed as well.
    c += [x.isNull() for x in c]
    return F.struct(F.xxhash64(*c).alias("h1"), F.xxhash64(F.lit("fp2"), *c).alias("h2"))
