"""Repeatable splits: weighted parts, stratified train/test, cross-validation folds.

Membership is a range predicate on the keyed hash of the row key, so a row's
part depends only on its key and the seed, at any partitioning. Splitting moves
no rows; only equal folds are cut by rank, which orders the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from sparktab import schemas
from sparktab.functions.hashing import keyed_uniform
from sparktab.operators.ranking import hash_cuts, hash_rank


def part_expr(u: Column, weights: list[float], names: list[str]) -> Column:
    """Map u in [0, 1) to the part whose cumulative weight range contains it."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(b), F.lit(name)).otherwise(expr)
    return expr


def random_split(df: DataFrame, key_cols, weights=(0.8, 0.2), seed=42, names=("a", "b"),
                 part_col: str = "part") -> DataFrame:
    """Add ``part_col``: each row's part by the seeded hash of its key."""
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    return df.withColumn(part_col, part_expr(keyed_uniform(seed, *keys), list(weights), list(names)))


def missing_pattern(df: DataFrame, columns: list[str], marker: str = schemas.MISSING_MARKER) -> Column:
    """Which of ``columns`` are missing in a row, as one bit each: null, or text that equals ``marker``."""
    text = {c for c, t in df.dtypes if t == "string"}
    missing = [F.col(c).isNull() | (F.col(c) == marker if c in text else F.lit(False)) for c in columns]
    return sum((m.cast("int") * (1 << i) for i, m in enumerate(missing)), F.lit(0))


def stratified_split(df: DataFrame, key_cols=None, target: str = schemas.TARGET, classes=None,
                     ratios=(0.8, 0.2), seed=42, split_col: str = "split",
                     names=("train", "test"), within: Column | None = None) -> DataFrame:
    """Cut each class by ``ratios`` and recombine the parts, with no shuffle of rows.

    A row goes to the first part if the seeded hash of its key (all columns when
    ``key_cols`` is None) is at most its class's cut-off, so rows with equal keys stay together.
    The cut-offs come from small histograms of the hashes (see ``ranking.hash_cuts``); a class
    is off its ratio by at most one key's rows or 1 in 50,000. With ``within``, an integer
    column of few values, every group of a class that shares a value is cut in
    proportion as well, such as rows that miss the same fields. Rows whose target is
    not one of ``classes`` (or null, when ``classes`` is None) are in neither part.
    """
    kept = df.where(F.col(target).isin(*classes)) if classes is not None else df.where(F.col(target).isNotNull())
    cols = list(df.columns) if key_cols is None else ([key_cols] if isinstance(key_cols, str) else list(key_cols))
    keyed = {"stratum": F.col(target), "part": F.lit(0) if within is None else within.cast("int"),
             "hash": F.shiftrightunsigned(F.xxhash64(F.lit(f"split-{seed}"), *cols), 1)}
    hashes = kept.select(*(e.alias(c) for c, e in keyed.items()))
    cuts = df.sparkSession.createDataFrame(hash_cuts(hashes, ratios[0] / sum(ratios)),
                                           f"__stratum {dict(df.dtypes)[target]}, __part int, __cut long")
    tagged = kept.withColumns({f"__{c}": e for c, e in keyed.items()})
    first = F.coalesce(F.col("__hash") <= F.col("__cut"), F.lit(False))
    return (tagged.join(F.broadcast(cuts), ["__stratum", "__part"], "left")
            .select(*df.columns, F.when(first, names[0]).otherwise(names[1]).alias(split_col)))


def fold_assignment(df: DataFrame, key_cols, n_folds: int = 5, seed=42,
                    fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in 0..n_folds-1: equal folds in the order of a keyed hash.

    Rows are ranked by ``u(fold-<seed>, key)`` (ties by key) and cut into
    ``n_folds`` equal runs, so fold sizes differ by at most one row and the
    assignment depends only on the keys and the seed. The fold salt differs
    from the split's: reusing it would tie folds to the train/test cut.
    """
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    tb = F.xxhash64(*[F.col(k) for k in keys])
    keyed = df.withColumn("__u", keyed_uniform(f"fold-{seed}", *keys)).withColumn("__tb", tb)
    ranked = hash_rank(keyed, [], "__u", ["__tb"], "__r", "__n")
    fold = F.floor((F.col("__r") - 1) * F.lit(n_folds) / F.col("__n")).cast("int")
    return ranked.withColumn(fold_col, fold).select(*df.columns, fold_col)


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Concatenate parts by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), parts)
