"""Near-duplicate embeddings: cosine similarity by tiles of int8 products with error bounds.

Vectors of one label meet in buckets of random-hyperplane signs, in as many
tables of buckets as the wanted recall takes at the threshold. Rows sorted by
bucket are compared tile by tile: products of vectors rounded to int8 tell how
similar a pair is up to a bound that follows from each vector's own rounding
error, and only pairs that may reach the threshold are computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.components import connected_components
from sparktab.llm.storage import materialise

TILE = 512
#: Larger buckets are dealt out in parts, and every two parts meet in a task of their own.
BUCKET_ROWS = 4096
MISSED = 1e-6


def plan_tables(rows: int, threshold: float) -> tuple[int, int]:
    """Signs per bucket, more for more rows, and tables to miss a pair at the threshold with ``MISSED`` chance."""
    bits = min(20, max(6, round(math.log2(max(rows, 1) / 500))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def hashed(bits: int, tables: int, seed: int = 3):
    """Add the vector's bucket in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes, out = np.array([len(x) for x in column], np.int64), np.zeros((len(batch), tables), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = np.array(column.take(pa.array(rows)).to_pylist(), np.float64)
                planes = np.random.default_rng([seed, size]).normal(size=(size, tables * bits))
                out[rows] = ((x @ planes > 0).reshape(-1, tables, bits) << np.arange(bits)).sum(axis=2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(out), pa.list_(pa.int32()))],
                                             [*batch.schema.names, "buckets"])

    return run


def linked(first: tuple, second: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two tiles (unit vectors, int8 vectors, scales, errors) with similarity from the threshold."""
    (x, qx, sx, ex), (y, qy, sy, ey) = first, second
    # Sums of products of int8 stay exact in float32 up to a thousand dimensions.
    about = (qx @ qy.T) * sx[:, None] * sy
    bound = ex[:, None] + ey + 3 * ex[:, None] * ey + 1e-6 * max(1, x.shape[1] / 500)
    i, j = np.nonzero(about + bound >= threshold)
    exact = np.einsum("ij,ij->i", x[i], y[j]) >= threshold
    return i[exact], j[exact]


def compare(threshold: float):
    """Rows sorted by key to (id, links, other): links counted by the other's copies, and enough pairs to connect them.

    A pair counts in the first table in which it shares a bucket.
    """
    def tile(x: np.ndarray) -> tuple:
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        scale = np.abs(x).max(axis=1) / 127
        q = np.rint(x / scale[:, None])
        return x, q.astype(np.float32), scale, np.linalg.norm(x - q * scale[:, None], axis=1)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        n = len(table)
        key, part, ids, copies, turn = (table[c].to_numpy() for c in ("key", "part", "id", "copies", "turn"))
        buckets, links = np.array(table["buckets"].to_pylist()), np.zeros(n, np.int64)
        sizes = np.array([len(x) for x in table["vector"]])
        whole = np.zeros((n, sizes.max()))
        whole[np.arange(whole.shape[1]) < sizes[:, None]] = table["vector"].combine_chunks().values.to_numpy()
        root, tiles = np.arange(n), [tile(whole[a:a + TILE]) for a in range(0, n, TILE)]
        pairs = []
        for a in range(0, n, TILE):
            for b in range(a, n, TILE):
                if key[b] != key[min(a + TILE, n) - 1] and b > a:
                    break
                i, j = linked(tiles[a // TILE], tiles[b // TILE], threshold)
                i, j = i + a, j + b
                keep = (i < j) & (key[i] == key[j]) & ((part[i] != part[j]) | (part[i] < 0))
                i, j = i[keep], j[keep]
                earlier = (buckets[i] == buckets[j]) & (np.arange(buckets.shape[1]) < turn[i][:, None])
                i, j = i[~earlier.any(axis=1)], j[~earlier.any(axis=1)]
                links += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
                pairs.append((i, j))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        while len(i):  # each row's smallest connected row
            np.minimum.at(root, j, root[i])
            np.minimum.at(root, i, root[j])
            if (root[i] == root[j]).all():
                break
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[root[some]])],
                                         ["id", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if parts:
                table = pa.Table.from_batches(parts).combine_chunks()
                key = table["key"].to_numpy()
                end = len(key) if batch is None else int(np.argmax(key == key[-1]))
                rest = table.slice(end).combine_chunks().to_batches()[0] if end < len(key) else None
                if end:
                    yield from compared(table.slice(0, end).combine_chunks())

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """Per row: id, number of other vectors linked to it, and the smallest id reachable over links.

    Vectors are linked if their labels are equal and not null and their cosine
    similarity reaches the threshold. Null, empty and zero vectors and those
    with null or non-finite components are linked with nothing, as are vectors
    of different lengths. Ids are unique integers; other columns are ignored.
    """
    vector = F.col("vector")
    fine = F.coalesce(F.col("label").isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    classes = materialise(rows.where(fine).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                          "vectors")
    bits, tables = plan_tables(classes.count(), threshold)
    kinds = f"label {classes.schema['label'].dataType.simpleString()}, vector array<double>, id long, copies long, buckets array<int>"
    placed = materialise(classes.mapInArrow(hashed(bits, tables), kinds), "hashed-vectors")
    places = placed.select("id", "copies", "vector", "buckets", F.posexplode("buckets").alias("turn", "bucket"),
                           "label").withColumn("place", F.xxhash64("label", F.size("vector"), "turn", "bucket"))
    large = materialise(places.groupBy("place").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"))
                        .where("parts > 1"), "large-buckets")
    dealt = places.join(large, "place", "left")
    part = F.when(F.col("parts").isNull(), -1).otherwise(F.pmod(F.xxhash64("id", "place"), F.col("parts")).cast("int"))
    # Part r meets part s in the task of (r, s), where only pairs across count; part -1 marks rows that all meet.
    meets = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    keyed = (dealt.withColumn("own", part).withColumn("with", meets)
             .withColumn("key", F.xxhash64("place", F.least("own", "with"), F.greatest("own", "with")))
             .withColumn("part", F.when(F.col("own") == F.col("with"), -1).otherwise(F.col("own"))))
    found = materialise(keyed.select("key", "part", "id", "copies", "vector", "buckets", "turn").repartition("key")
                        .sortWithinPartitions("key", "id").mapInArrow(compare(threshold), "id long, links long, other long"), "vector-links")
    component = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(component, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return (rows.join(materialise(counted, "vector-components"), ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
