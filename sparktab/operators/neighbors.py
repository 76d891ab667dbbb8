"""Nearest same-class neighbours in feature space, exact and approximate.

Exact search goes by cells. Pivots are a bounded sample of each class, every row
belongs to the cell of its nearest pivot, and cells are dealt into blocks of bounded
size. A row first meets its own block, which tells how near its k-th neighbour is
at most. By the triangle inequality it then visits only the cells that can hold a nearer row,
so far blocks never meet, and a window over the bounded candidates per row keeps the final k.
Memory per task is bounded by two blocks, whatever the class size.

Approximate search sorts each class along a few seeded random projections,
cuts the order into consecutive blocks (plus half-shifted blocks), and runs
the same kernel within each block only, so work is linear in the class
size times the block size.

Ordering is by distance rounded to 9 decimals, then by neighbour id; the
reported distance is unrounded.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from sparktab.config import written
from sparktab.functions.hashing import keyed_uniform
from sparktab.operators.ranking import hash_rank

#: Most pivots of a class, which bounds what every task receives; cells of larger classes take several blocks.
PIVOTS = 4096
#: About as many rows of a search go to one task, however large the class.
TASK_ROWS = 32768
NEIGHBOR_SCHEMA = "cls long, id long, neighbor_id long, distance double"

# The kernels run in Python workers: ship this module's code with the task
# rather than requiring the package to be installed on every executor.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def _matrix(series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def knn_kernel(q_ids, q_mat, c_ids, c_mat, k: int, chunk: int = 64):
    """For each query row, its k nearest candidates (self excluded) as arrays."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    q_ids, c_ids = np.asarray(q_ids, dtype=np.int64), np.asarray(c_ids, dtype=np.int64)
    k = min(k, len(c_ids))
    sizes = (c_mat ** 2).sum(axis=1)
    for s in range(0, len(q_ids) if k else 0, chunk):
        ids, rows = q_ids[s:s + chunk], q_mat[s:s + chunk]
        own = (rows ** 2).sum(axis=1)[:, None]
        squares = own + sizes - 2 * rows @ c_mat.T
        squares[ids[:, None] == c_ids] = np.inf
        # Products round differently from differences, so all that may be among the first k are measured exactly.
        error = 1e-12 * (1 + own + sizes.max())
        last = np.sqrt(np.maximum(np.partition(squares, k - 1, axis=1)[:, k - 1:k], 0) + error) + 1e-8
        q, c = np.nonzero((squares - error <= last ** 2) & np.isfinite(squares))
        distance = np.sqrt(((rows[q] - c_mat[c]) ** 2).sum(axis=1))
        order = np.lexsort((c_ids[c], np.round(distance, 9), q))
        q, c, distance = q[order], c[order], distance[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((ids[q[first]], c_ids[c[first]], distance[first]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _pair_kernel(k: int):
    def run(key: tuple, queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        q, n, d = knn_kernel(queries["id"].to_numpy(), _matrix(queries["vec"]),
                             cands["id"].to_numpy(), _matrix(cands["vec"]), k)
        cls = key[0] if len(key) else None
        # What lies farther than the k neighbours of a row's own block cannot be among its first k.
        reach = queries.groupby("id")["reach"].max()
        near = d <= reach.loc[q].to_numpy() + 1e-8
        return pd.DataFrame({"cls": cls, "id": q[near], "neighbor_id": n[near], "distance": d[near]})
    return run


def _self_kernel(k: int):
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        m = _matrix(block["vec"])
        q, n, d = knn_kernel(ids, m, ids, m, k)
        return pd.DataFrame({"cls": [key[0]] * len(q), "id": q, "neighbor_id": n, "distance": d})
    return run


def class_sizes(df: DataFrame, class_col: str) -> dict:
    """Row count per class; the table has one row per class."""
    return {r[0]: r[1] for r in df.groupBy(class_col).count().collect()}


def _k_for(sizes: dict, k: int) -> dict:
    for c, n in sizes.items():
        if n < 2:
            raise ValueError(f"class {c!r} has {n} row(s); neighbours need at least two")
    return {c: min(k, n - 1) for c, n in sizes.items()}


def _top_k(pairs: DataFrame, k_by_class: dict) -> DataFrame:
    kmap = F.create_map(*[x for c, kk in k_by_class.items() for x in (F.lit(c), F.lit(kk))])
    w = Window.partitionBy("cls", "id").orderBy(F.round("distance", 9), "neighbor_id")
    ranked = pairs.dropDuplicates(["cls", "id", "neighbor_id"]).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.element_at(kmap, F.col("cls")))


def _cell_kernel(pivots: dict[int, np.ndarray]):
    """Add every row's cell, that of the nearest pivot of its class, and its distance from the pivot."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cell, away = np.zeros(len(frame), np.int32), np.zeros(len(frame))
            for cls, at in frame.groupby("cls").indices.items():
                q, c, d = knn_kernel(at, _matrix(frame["vec"].iloc[at]), -1 - np.arange(len(pivots[cls])), pivots[cls], 1)
                cell[q], away[q] = -1 - c, d
            yield frame.assign(cell=cell, away=away)
    return run


def _home_kernel(k: int, pivots: dict[int, np.ndarray], radius: dict[int, np.ndarray]):
    """Per row: its nearest rows in its own block, and the cells that may hold nearer ones."""
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        cls, ids, rows = key[0], block["id"].to_numpy(), _matrix(block["vec"])
        q, n, d = knn_kernel(ids, rows, ids, rows, k)
        order = np.argsort(ids, kind="stable")
        at = order[np.searchsorted(ids[order], q)]
        reach = np.where(np.bincount(at, minlength=len(ids)) < k, np.inf, np.zeros(len(ids)))
        np.maximum.at(reach, at, d)
        visits = []
        for s in range(0, len(ids), 64):
            gap = rows[s:s + 64, None, :] - pivots[cls][None, :, :]
            away = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
            # A cell's rows lie within its radius, and nearer to its pivot than to this row's own.
            least = np.maximum(away - radius[cls], (away - away.min(axis=1, keepdims=True)) / 2)
            visits += [np.flatnonzero(row).astype(np.int32) for row in least <= reach[s:s + 64, None] + 1e-8]
        near = pd.DataFrame({"at": at, "n": n, "d": d}).groupby("at").agg(list).reindex(range(len(ids)))
        return pd.DataFrame({"cls": cls, "cell": key[1], "part": key[2], "id": ids, "vec": block["vec"], "reach": reach, "visits": visits,
                             "neighbors": [x if isinstance(x, list) else [] for x in near["n"]],
                             "distances": [x if isinstance(x, list) else [] for x in near["d"]]})
    return run


def _dealt(df: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """Deal rows out by ``keys`` over more tasks than usual if each would get too many."""
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def exact_neighbors(df: DataFrame, id_col: str, vec_col: str, class_col: str, k: int = 5,
                    block_rows: int = 2048, seed=42) -> DataFrame:
    """(class, id, rank, neighbor_id, distance): each row's k nearest same-class rows."""
    base = df.select(F.col(class_col).cast("long").alias("cls"), F.col(id_col).cast("long").alias("id"),
                     F.col(vec_col).cast("array<double>").alias("vec"))
    sizes = class_sizes(base, "cls")
    k_by = _k_for(sizes, k)
    kmax = max(k_by.values())
    pivots = {}
    for cls, n in sizes.items():
        picked = base.where(F.col("cls") == cls).orderBy(keyed_uniform(f"knn-{seed}", "id"), "id").limit(min(PIVOTS, -(-n // block_rows)))
        pivots[cls] = np.array([r["vec"] for r in picked.select("vec").collect()])
    cells = written(base.mapInPandas(_cell_kernel(pivots), "cls long, id long, vec array<double>, cell int, away double"), "cells")
    # One row per pivot: how far the cell reaches, and how many blocks it takes.
    facts = cells.groupBy("cls", "cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()
    radius = {cls: np.full(len(p), -np.inf) for cls, p in pivots.items()}
    for r in facts:
        radius[r["cls"]][r["cell"]] = r["radius"]
    spark, keys = df.sparkSession, ["cls", "cell", "part"]
    parts = F.broadcast(spark.createDataFrame([(r["cls"], r["cell"], -(-r["n"] // block_rows)) for r in facts], "cls long, cell int, parts long"))
    blocks = cells.join(parts, ["cls", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).select(*keys, "id", "vec")
    home = written(_dealt(blocks, sum(sizes.values()), keys).groupBy(*keys).applyInPandas(
        _home_kernel(kmax, pivots, radius),
        "cls long, cell int, part long, id long, vec array<double>, reach double, visits array<int>, neighbors array<long>, distances array<double>"), "home-blocks")
    pairs = home.select("cls", "id", F.inline(F.arrays_zip(F.col("neighbors").alias("neighbor_id"), F.col("distances").alias("distance"))))

    visits = home.select("cls", F.col("cell").alias("own"), F.col("part").alias("own_part"), "id", "vec", "reach",
                         F.explode("visits").alias("cell"))
    visits = (visits.join(parts, ["cls", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .where((F.col("own") != F.col("cell")) | (F.col("own_part") != F.col("part"))))
    # A block that many rows visit receives them in several turns, each with a copy of the block.
    turns = visits.groupBy("cls", "cell").agg(F.ceil(F.count("*") / F.first("parts") / block_rows).alias("turns"), F.count("*").alias("n")).collect()
    if turns:
        n, keyed = sum(r["n"] for r in turns), [*keys, "turn"]
        turns = F.broadcast(spark.createDataFrame([(r["cls"], r["cell"], r["turns"]) for r in turns], "cls long, cell int, turns long"))
        guests = visits.join(turns, ["cls", "cell"]).withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), "turns")).select(*keyed, "id", "vec", "reach")
        hosts = blocks.join(turns, ["cls", "cell"]).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
        guests, hosts = _dealt(guests, n, keyed), _dealt(hosts.select(*keyed, "id", "vec"), n, keyed)
        pairs = pairs.unionByName(guests.groupBy(*keyed).cogroup(hosts.groupBy(*keyed)).applyInPandas(_pair_kernel(kmax), NEIGHBOR_SCHEMA))
    return _top_k(pairs, k_by).select("cls", "id", "rank", "neighbor_id", "distance")


def approx_neighbors(df: DataFrame, id_col: str, vec_col: str, class_col: str, k: int = 5,
                     block_rows: int = 1024, projections: int = 6, seed=42) -> DataFrame:
    """Approximate k nearest same-class rows from random-projection blocks.

    Each row meets only the rows near it along some projection, so the
    result may miss true neighbours; distances reported are exact.
    """
    base = df.select(F.col(class_col).cast("long").alias("cls"), F.col(id_col).cast("long").alias("id"),
                     F.col(vec_col).cast("array<double>").alias("vec"))
    sizes = class_sizes(base, "cls")
    k_by = _k_for(sizes, k)
    dim = len(base.select("vec").first()["vec"])
    rng = np.random.default_rng(int(seed) if str(seed).isdigit() else 42)
    pieces = []
    for p in range(projections):
        r = rng.normal(size=dim)
        direction = F.array(*[F.lit(float(x)) for x in r])
        proj = F.aggregate(F.zip_with("vec", direction, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        # atan maps the projection monotonically into (0, 1) for the hash-rank histogram.
        u = F.lit(0.5) + F.atan(proj) / F.lit(math.pi)
        ranked = hash_rank(base.withColumn("__u", u), ["cls"], "__u", ["id"], "__r")
        for shift in (0, block_rows // 2):
            pieces.append(ranked.select("cls", "id", "vec", F.lit(p * 2 + (1 if shift else 0)).alias("proj"),
                                        F.floor((F.col("__r") - 1 + shift) / block_rows).alias("blk")))
    blocks = pieces[0]
    for piece in pieces[1:]:
        blocks = blocks.unionByName(piece)
    kmax = max(k_by.values())
    pairs = blocks.groupBy("cls", "proj", "blk").applyInPandas(_self_kernel(kmax), NEIGHBOR_SCHEMA)
    return _top_k(pairs, k_by).select("cls", "id", "rank", "neighbor_id", "distance")
