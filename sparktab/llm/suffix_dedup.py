"""Removal of long byte strings that repeat anywhere in a corpus, by a suffix sort in buckets.

Every window of ``length`` bytes contains its least gram (24 bytes, by hash), and
equal windows the same one. So the suffixes to compare are bucketed by that gram,
and grams that occur once settle their windows at once. So do occurrences whose
whole surroundings repeat. What is left are the ends of repeated passages: their
surroundings are sorted bucket by bucket. Suffixes of a bucket are lined up on
the gram, so every eighth place is a cover: the ranks of the long strings that
start there are worked out first, and any suffix is then placed by its few bytes
beside such a string and the string's rank. Memory holds one group of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise
from sparktab.llm.textbytes import GROUP_BYTES, INVERSE, MULTIPLIER, mix, powers, text_groups

GRAM = 24
COVER = 8
CODES = mix(np.arange(1, 257, dtype=np.uint64))
PLACE_BITS = 22
#: Surroundings sorted at a time. Buckets with more are dealt out by the bytes in the middle of their windows.
GROUP_ROWS = 2000
#: Window starts that a part of such a bucket compares, and windows that are compared at a time.
PART_STARTS = 24
GROUP_WINDOWS = 400_000


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, place in it, gram hash, context hash) of the least gram of every window of ``length`` bytes."""
    grams, step = length - GRAM + 1, GROUP_BYTES - 3 * length
    last = -1
    for a in range(0, len(data), step):
        lo, hi = max(0, a - length), min(len(data), a + step + 2 * length)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(CODES[data[lo:hi]] * powers(MULTIPLIER)[:hi - lo], out=sums[1:])

        def hashed(b, e):
            return mix((sums[e] - sums[b]) * powers(INVERSE)[b])

        n = hi - lo - GRAM + 1
        if n < grams:
            continue
        keys = hashed(slice(0, n), slice(GRAM, n + GRAM)) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(n, dtype=np.uint64)
        padded = np.append(keys, np.full(-n % grams, np.iinfo(np.uint64).max)).reshape(-1, grams)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        at = np.arange(a - lo, min(a + step - lo, n - grams + 1))
        text = np.searchsorted(starts, at + lo, "right") - 1
        inside = at + lo + length <= ends[text]
        at, text = at[inside], text[inside]
        least = (np.minimum(behind[at], ahead[at + grams - 1]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        new = np.flatnonzero(np.diff(least, prepend=last - lo) > 0)
        if not len(new):
            continue
        place, text = least[new], text[new]
        last = place[-1] + lo
        left = np.maximum(starts[text] - lo, place + GRAM - length)
        right = np.minimum(ends[text] - lo, place + length)
        yield text, place + lo - starts[text], hashed(place, place + GRAM), mix(hashed(left, right) + (place - left).astype(np.uint64))


def find_anchors(length: int):
    """Rows (id, text) to the least grams of their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, starts, ends in text_groups(batch.column("text")):
                for text, place, gram, context in anchors(data, starts, ends, length):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(text + lo)), pa.array(place), pa.array(gram.view(np.int64)),
                         pa.array(context.view(np.int64))], ["id", "place", "gram", "context"])

    return run


def deal(gram: int, before: int, around: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, first start, end) of every part of a large bucket that these surroundings belong to.

    Windows are told apart by where they start. Those of a range of starts all hold the
    bytes from the last start to the first end, so equal windows meet in the part of these bytes.
    """
    reach = length - GRAM
    left = reach - before
    for lo in range(0, reach + 1, PART_STARTS):
        hi = min(lo + PART_STARTS, reach + 1)
        if left < hi and lo + length <= left + len(around):
            shared = around[max(hi - 1 - left, 0):lo + length - left]
            yield int.from_bytes(blake2b(shared, digest_size=8, key=gram.to_bytes(8, "little", signed=True),
                                         salt=lo.to_bytes(4, "little")).digest(), "little", signed=True), lo, hi


def cut_contexts(length: int):
    """Texts with the grams wanted of them to the bytes within reach of the gram's windows, by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch.column("text")[row].as_py()
                wanted = batch.column("wanted")[row].values.flatten()
                place = wanted[0].to_numpy()
                first = np.maximum(place + GRAM - length, 0)
                around = [text[a:b] for a, b in zip(first.tolist(), np.minimum(place + length, len(text)).tolist())]
                before = place - first
                gram, many = wanted[1].to_pylist(), wanted[3].to_pylist()
                parts = [(k, *part) for k in range(len(place)) for part in
                         (deal(gram[k], int(before[k]), around[k], length) if many[k] else [(gram[k], 0, length - GRAM + 1)])]
                for a in range(0, len(parts), GROUP_ROWS):
                    row, bucket, lo, hi = zip(*parts[a:a + GROUP_ROWS])
                    at = pa.array(row, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket, pa.int64()), pa.array(lo, pa.int64()), pa.array(hi, pa.int64()), wanted[1].take(at), wanted[2].take(at),
                         pa.array(before[list(row)]), pa.array([around[k] for k in row], pa.binary())],
                        ["bucket", "lo", "hi", "gram", "context", "before", "around"])

    return run


def names(keys: np.ndarray) -> np.ndarray:
    """Rank of each 64-bit key among the distinct ones."""
    return np.unique(keys, return_inverse=True)[1].reshape(keys.shape).astype(np.uint64)


def repeated_windows(gram: np.ndarray, before: np.ndarray, around: list[bytes], length: int,
                     lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Rows by window start, from ``lo`` to ``hi`` of the row: does the window stand in another row with the same gram?"""
    reach = length - GRAM
    width = -(-(reach + length) // COVER) * COVER + COVER
    sizes = np.array([len(x) for x in around])
    place = np.repeat(np.arange(len(around)) * width + reach - before - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    rows = np.zeros((len(around), width), np.uint8)
    rows.ravel()[place] = np.frombuffer(b"".join(around), np.uint8)
    # Ranks of the strings of span bytes at the cover places, doubling up to as much as fits in every window.
    rank, span, inner = names(rows.view(np.uint64)), COVER, length // COVER * COVER - COVER
    while span < inner:
        step = min(span, inner - span) // COVER
        rank = names(rank[:, :-step] << np.uint64(32) | rank[:, step:])
        span += step * COVER
    found = np.zeros((len(around), reach + 1), bool)
    step, grams = max(1, GROUP_WINDOWS // max(len(around), 1)), names(gram)[:, None]
    for a in range(int(lo.min()), int(hi.max()), step):  # equal windows start at the same place beside their gram
        start = np.arange(a, min(a + step, int(hi.max())))
        cover = -(-start // COVER)
        lead = cover * COVER - start
        edge = np.zeros((len(around), len(start), length - inner), np.uint8)
        for k in range(length - inner):  # the window's bytes before its cover place, then those behind the ranked string
            edge[:, :, k] = rows[:, np.where(k < lead, start + k, start + inner + k)]
        key = names(edge[..., :8].copy().view(np.uint64)[..., 0])
        for k in range(8, length - inner):
            key = names(key << np.uint64(8) | edge[..., k])
        key = names(key << np.uint64(32) | rank[:, cover])
        key = key << np.uint64(32) | grams * np.uint64(reach + 1) + start.astype(np.uint64)
        fits = ((start >= np.maximum(reach - before, lo)[:, None]) & (start < hi[:, None])
                & (start + length <= (reach - before + sizes)[:, None]))
        _, where, count = np.unique(np.where(fits, key, np.iinfo(np.uint64).max), return_inverse=True, return_counts=True)
        found[:, start] = (count[where].reshape(key.shape) > 1) & fits
    return found


def sort_buckets(length: int):
    """Surroundings sorted by bucket to (gram, context, spans): bytes from the gram on that repeated windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in chain(batches, [None]):
            rest += [batch.slice(k, GROUP_ROWS) for k in range(0, len(batch), GROUP_ROWS)] if batch is not None else []
            while rest and (batch is None or sum(map(len, rest)) >= 2 * GROUP_ROWS):
                table = pa.Table.from_batches(rest).combine_chunks()
                bucket = table["bucket"].to_numpy()
                last = bucket[min(GROUP_ROWS, len(bucket)) - 1]
                end = int(np.searchsorted(bucket, last, "right"))
                if end == len(bucket) and batch is not None:
                    break  # the bucket may go on
                rest = table.slice(end).to_batches()
                part = table.slice(0, end)
                found = repeated_windows(part["gram"].to_numpy(), part["before"].to_numpy(), part["around"].to_pylist(), length,
                                         part["lo"].to_numpy(), part["hi"].to_numpy())
                row, start = np.nonzero(found)
                new = np.flatnonzero((np.diff(row, prepend=-1) > 0) | (np.diff(start, prepend=-length) > length))
                to = np.append(new[1:], len(row)) - 1 if len(row) else new
                reach = length - GRAM
                yield pa.RecordBatch.from_arrays(
                    [part["gram"].combine_chunks().take(pa.array(row[new])), part["context"].combine_chunks().take(pa.array(row[new])),
                     pa.array(start[new] - reach), pa.array(start[to] - reach + length)], ["gram", "context", "first", "end"])

    return run


def remove_spans(length: int):
    """Texts with their repeated surroundings to what is left and the removed runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = text.as_py() or b""
                if not found.is_valid:
                    kept.append(data)
                    spans.append([])
                    continue
                place, first, end = (x.to_numpy(zero_copy_only=False) for x in found.values.flatten())
                first = np.where(np.isnan(first), np.maximum(place + GRAM - length, 0), place + first).astype(np.int64)
                end = np.where(np.isnan(end), np.minimum(place + length, len(data)), place + end).astype(np.int64)
                order = np.argsort(first)
                first, reached = first[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, first[1:] > reached[:-1]))
                runs = list(zip(first[new].tolist(), reached[np.append(new[1:], len(first)) - 1].tolist()))
                cuts = [0, *chain.from_iterable(runs), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                spans.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(
                spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "kept", "removed"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per row: id, the bytes left of the text (``kept``) and the runs of bytes ``removed``.

    A byte goes if a string of ``length`` bytes that covers it also starts at any
    other place, in any text; overlaps count, and first copies go too. Null texts
    are empty. Ids are unique integers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = materialise(texts.mapInArrow(find_anchors(length), "id long, place long, gram long, context long"), "grams")
    grams = materialise(found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed"))
                        .where("n > 1").drop("n"), "repeated-grams")
    found = materialise(found.join(grams, "gram"), "repeated-places")
    contexts = materialise(found.where("mixed").groupBy("gram", "context")
                           .agg(F.count("*").alias("n"), F.min(F.struct("id", "place")).alias("at")), "contexts")
    large = contexts.groupBy("gram").agg(F.count("*").alias("rows")).where(F.col("rows") > GROUP_ROWS).select("gram", F.lit(True).alias("many"))
    wanted = (contexts.join(large, "gram", "left").groupBy("at.id")
              .agg(F.collect_list(F.struct("at.place", "gram", "context", F.coalesce("many", F.lit(False)).alias("many"))).alias("wanted")))
    around = (texts.join(wanted, "id").select("text", "wanted")
              .mapInArrow(cut_contexts(length), "bucket long, lo long, hi long, gram long, context long, before long, around binary"))
    partly = materialise(around.repartition("bucket").sortWithinPartitions("bucket")
                         .mapInArrow(sort_buckets(length), "gram long, context long, first long, end long"), "repeated-parts")
    whole = contexts.where("n > 1").select("gram", "context", F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("end"))
    ends = partly.join(whole, ["gram", "context"], "left_anti").unionByName(whole)
    spans = (found.where("mixed").join(materialise(ends, "repeated-ends"), ["gram", "context"]).select("id", "place", "first", "end")
             .unionByName(found.where("not mixed").select("id", "place", F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("end"))))
    by_text = materialise(spans.groupBy("id").agg(F.collect_list(F.struct("place", "first", "end")).alias("found")), "repeated-spans")
    return (texts.join(by_text, "id", "left").select("id", "text", "found")
            .mapInArrow(remove_spans(length), "id long, kept binary, removed array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_col))
