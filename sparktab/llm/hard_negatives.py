"""Hard negatives of embeddings: rows of another label that an anchor resembles almost as much as its own kind.

Rows are dealt into blocks, and each block is scanned for every anchor. A block
keeps its vectors by dimension. An anchor reads the dimensions in which it is
largest first; after every few of them, the least and greatest values of the
dimensions still to come bound each row's score, and rows that cannot be in the
result are left out of the rest of the scan. What remains in the end has exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise

#: Vectors that one task holds at a time, and the fewest worth a task of their own.
BLOCK_ROWS, LEAST_ROWS = 1 << 17, 1 << 12
#: Dimensions read between two looks at the bounds.
STEP = 8


def integer_vectors(column: pa.Array, scale: int, size: int = 0) -> np.ndarray:
    """Components times ``scale``, rounded down, one row per vector and at least ``size`` columns; short vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths, flat = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(size, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * flat.astype(np.float64))
    return out


class Block:
    """The rows of one block: ids, labels, and vectors by dimension with the range of each."""

    def __init__(self, batches: list[pa.RecordBatch], scale: int):
        rows = pa.Table.from_batches(batches)
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(integer_vectors(rows["vector"], scale).T)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """Indexes and exact scores of the rows of ``alive`` that ``needed(lowest, highest score)`` never rules out."""
        anchor = anchor[:len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor[order] * self.least[order], anchor[order] * self.greatest[order]
        # What the dimensions from each place of the order onwards add at least and at most.
        low, high = (np.append(np.cumsum(pick(*ends)[::-1])[::-1], 0) for pick in (np.minimum, np.maximum))
        scores = np.zeros(len(alive))
        for at in range(0, len(order), STEP):
            some = order[at:at + STEP]
            scores += anchor[some] @ self.columns[some[:, None], alive]
            done = min(at + STEP, len(order))
            keep = needed(scores + low[done], scores + high[done])
            alive, scores = alive[keep], scores[keep]
        return alive, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``count``: higher scores first, then smaller ids."""
        first = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[first]], scores[first].astype(np.int64)


def greatest(values: np.ndarray, count: int) -> float:
    """The ``count``-th greatest value, or minus infinity if there are fewer."""
    return np.partition(values, -count)[-count] if len(values) >= count else -np.inf


def find_positives(count: int):
    """Per anchor, the ``count`` rows of its label in the block that score highest."""
    def search(block: Block, anchor_id: int, label: int, anchor: np.ndarray, _):
        alive = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
        found = block.scan(anchor, alive, lambda low, high: high >= greatest(low, count))
        for row, score in zip(*block.best(*found, count)):
            yield anchor_id, row, score, None, None

    return search


def find_negatives(count: int, percent: int):
    """Per anchor and positive, the ``count`` rows of other labels that score highest within the positive's window."""
    def search(block: Block, anchor_id: int, label: int, anchor: np.ndarray, positives: list[dict]):
        tops = sorted({p["score"] for p in positives})

        def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(low), bool)
            for top in tops:
                inside = (100 * low >= percent * top) & (high <= top)
                keep |= (100 * high >= percent * top) & (low <= top) & (high >= greatest(low[inside], count))
            return keep

        rows, scores = block.scan(anchor, np.flatnonzero(block.labels != label), needed)
        for positive in positives:
            fits = (100 * scores >= percent * positive["score"]) & (scores <= positive["score"])
            for row, score in zip(*block.best(rows[fits], scores[fits], count)):
                yield anchor_id, positive["id"], positive["score"], row, score

    return search


def scan_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, scale: int, search: Callable) -> DataFrame:
    """Run ``search`` for every anchor in every block of rows; anchors stream past a block and are never held together."""
    columns = ["block", "asks", "id", "label", "vector", "positives"]
    held = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "asks": F.lit(False),
                             "positives": F.lit(None).cast(anchors.schema["positives"].dataType)})
    asking = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(True)})
    schema = pa.schema([("anchor", pa.int64()), ("positive", pa.int64()), ("positive_score", pa.int64()),
                        ("negative", pa.int64()), ("negative_score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, block = None, [], None
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch["block"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False))) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(lo, hi - lo)
                if part["block"][0].as_py() != number:
                    number, waiting, block = part["block"][0].as_py(), [], None
                if not part["asks"][0].as_py():
                    waiting.append(part)
                elif block or waiting:
                    block = block or Block(waiting, scale)
                    waiting = []
                    vectors = integer_vectors(part["vector"], scale, len(block.columns))
                    asked = zip(part["id"].to_pylist(), part["label"].to_pylist(), vectors, part["positives"].to_pylist())
                    found = [hit for one in asked for hit in search(block, *one)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, schema.types)], schema=schema)

    return (held.select(columns).unionByName(asking.select(columns)).repartitionByRange(blocks, "block")
            .sortWithinPartitions("block", "asks").mapInArrow(run, "anchor long, positive long, positive_score long, negative long, negative_score long"))


def mine_hard_negatives(table: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product of two such
    vectors, exact while it stays below 2**53. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. For each, the ``negatives`` highest rows of other labels are returned whose
    score lies between ``percent`` percent of the positive's score and that score. Smaller ids win ties.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Shorter vectors
    count as ending in zeros. A repeated row counts as often as it stands, but of rows that repeat an anchor's id only
    the smallest, by label and vector, asks. An empty table gives no rows. Every anchor meets every row, so the work
    grows with the product of both.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    names = [F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")]
    rows = valid.select(names)
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    asking = materialise(valid.where(anchors).select(names).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                         .select("id", "row.*", none.alias("positives")), "anchors")
    n_rows = rows.count()
    blocks = max(1, -(-n_rows // BLOCK_ROWS), min(table.sparkSession.sparkContext.defaultParallelism, n_rows // LEAST_ROWS))

    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive"))
    own = scan_blocks(rows, asking, blocks, scale, find_positives(positives)).withColumn("place", place).where(F.col("place") <= positives)
    own = own.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asking = materialise(asking.drop("positives").join(own, "id"), "positives")

    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative"))
    return (scan_blocks(rows, asking, blocks, scale, find_negatives(negatives, percent)).withColumn("rank", rank)
            .where(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("negative").alias("negative_id"), "positive_score", "negative_score"))
