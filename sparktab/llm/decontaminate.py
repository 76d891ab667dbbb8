"""Benchmark items found in documents, by DataFrame functions only.

Every run of as many words as an item has is a window to compare with it. A
similar window holds most of the item's shingles of five words, wherever they
stand in it, so only windows that hold enough get a SimHash. Fingerprints are cut
into one block more than the radius has bits: two within the radius agree in a
block, so a join on blocks finds them all, and their Hamming distance is tested.
Weighted Jaccard similarity of the shingles, counting repeats, decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise

SHINGLE = 5
#: At a similarity of 0.8 about 10 of 64 bits differ; more than 20 do in fewer than one of 2,000 cases.
RADIUS = 20


def words(text: Column) -> Column:
    """Runs of other characters than ASCII white space, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def shingles(tokens: Column) -> Column:
    """Hashes of all runs of five words; none for fewer words."""
    runs = F.sequence(F.lit(1), F.greatest(F.size(tokens) - SHINGLE + 1, F.lit(1)))
    return F.when(F.size(tokens) >= SHINGLE, F.transform(runs, lambda i: F.xxhash64(
        *(F.element_at(tokens, (i + k).cast("int")) for k in range(SHINGLE))))).otherwise(F.array().cast("array<bigint>"))


def numbered(ordered: Column) -> Column:
    """Sorted hashes with their repeats told apart, so that sets of them compare like the counted hashes."""
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority over the hashes."""
    def bit(acc: Column, b: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.call_function("shiftleft", acc, F.lit(1)).bitwiseOR((2 * votes > F.size(hashes)).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def blocks(fingerprint: Column) -> Column:
    """The fingerprint in ``RADIUS`` + 1 blocks of bits, as (place, bits)."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(k).alias("place"), F.shiftrightunsigned(fingerprint, lo)
                              .bitwiseAND(F.lit((1 << hi - lo) - 1)).alias("bits"))
                     for k, (lo, hi) in enumerate(zip(cuts, cuts[1:]))))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def window_starts(hits: Column, n_text: Column, n_item: Column, threshold: float) -> Column:
    """First words of all windows that may be similar, from the sorted places of the item's shingles in a text.

    A window that begins elsewhere is no more similar than the one from the next of
    these places on, or than the last window of the text.
    """
    in_item, last = n_item - SHINGLE + 1, F.greatest(n_text - n_item, F.lit(0))
    needed = F.ceil(threshold / (1 + threshold) * (in_item + F.least(n_text, n_item) - SHINGLE + 1) - 1e-6).cast("int")
    inside = F.filter(hits, lambda at, i: (at <= last) & (F.get(hits, i + needed - 1) < at + in_item))
    at_end = F.when(F.get(hits, F.size(hits) - needed) >= last, F.array(last)).otherwise(F.array().cast("array<int>"))
    return F.array_union(inside, at_end)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document and item it contains: ids, best similarity, its first word, number of similar windows.

    Null or empty texts contain nothing, and items of fewer than five words are
    in no document, as chance alone would place them. Equal items are each
    reported, and an id with several texts is found by any of them. Texts may have
    any length. Ids are unique among documents; other columns are ignored.
    """
    named = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("w")).where(F.size("w") >= SHINGLE)
    named = named.withColumn("key", F.xxhash64("w")).distinct()
    items = materialise(named.dropDuplicates(["key"])
                        .select("key", F.size("w").alias("n_item"), F.array_sort(shingles(F.col("w"))).alias("hashes"))
                        .withColumn("of_item", numbered(F.col("hashes")))
                        .withColumn("item_hash", simhash(F.col("of_item"))), "benchmark-items")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w"))
    # Zipping the words with themselves, moved on, makes the shingles without a function call per word.
    moved = F.arrays_zip(*(F.slice("w", k + 1, F.greatest(F.size("w") - SHINGLE + 1, F.lit(0))).alias(f"w{k}")
                           for k in range(SHINGLE)))
    places = (texts.select("id", F.size("w").alias("n_text"), F.posexplode(moved).alias("at", "s"))
              .select("id", "n_text", "at", F.xxhash64(*(F.col(f"s.w{k}") for k in range(SHINGLE))).alias("shingle")))
    of_items = items.select("key", "n_item", F.explode(F.array_distinct("hashes")).alias("shingle"))
    found = materialise(
        places.join(of_items, "shingle").groupBy("id", "key", "n_text", "n_item").agg(F.array_sort(F.collect_list("at")).alias("hits"))
        .select("id", "key", "n_item", window_starts(F.col("hits"), F.col("n_text"), F.col("n_item"), threshold).alias("starts"))
        .where(F.size("starts") > 0), "benchmark-hits")
    # Written, as the optimiser would otherwise repeat the fingerprint's steps in every filter that it derives from the join.
    windows = materialise(
        found.join(texts, "id").select("id", "key", "n_item", "w", F.explode("starts").alias("start"))
        .select("id", "key", "start", F.slice("w", F.col("start") + 1, F.col("n_item")).alias("window"))
        .select("id", "key", "start", F.array_sort(shingles(F.col("window"))).alias("hashes"))
        .select("id", "key", "start", numbered(F.col("hashes")).alias("of_window"))
        .withColumn("window_hash", simhash(F.col("of_window"))), "benchmark-windows")
    near = (windows.withColumn("b", F.explode(blocks(F.col("window_hash"))))
            .join(items.select("key", "of_item", "item_hash", F.explode(blocks(F.col("item_hash"))).alias("b")), ["key", "b"])
            .where(F.bit_count(F.col("window_hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
            .dropDuplicates(["id", "key", "start"]))
    return (near.select("id", "key", "start", similarity(F.col("of_window"), F.col("of_item")).alias("similarity"))
            .where(F.col("similarity") >= threshold).join(named.select("key", "item"), "key").groupBy("id", "item")
            .agg(F.max("similarity").alias("similarity"),
                 F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"),
                 F.count_distinct("start").alias("n_windows"))
            .withColumnsRenamed({"id": id_col, "item": item_col}))
