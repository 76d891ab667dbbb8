"""Near-duplicate texts by a chosen-path similarity join on word shingles.

Texts with equal shingle sets are joined first. The others go down several
independent trees. A node holds texts that agreed in all minwise tokens chosen
on the path to it, and branches on further tokens, 1 / similarity of them on
average, so that a similar pair is expected to stay together in some branch
however deep it goes. As that expectation gathers in ever fewer pairs, nodes that
go deeper start several independent subtrees, as many as a pair at the threshold
needs to stay together somewhere with the stated recall. On each path the first node of few texts is compared pair
by pair, and a node that stays large in small random blocks.

Comparing sketches pair by pair would return every pair of a group of near copies. So each text first offers
only its closest partner in every block. Two offers of each text are confirmed on the full shingle sets, and texts linked that
way need no further comparison with each other. All blocks are then compared again, for texts
that are still apart. Those whose sketches come close meet once more as a group with their full sets, and
the group returns one link for each text that it joins, so no step returns more rows than it has texts. What a
large node has besides its main group is compared with the whole node, in tiles of bounded size, once it is at most a
thousand texts; other large nodes go on branching, and after the last turn they are compared in tiles too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.components import connected_components
from sparktab.llm.storage import materialise
from sparktab.llm.textbytes import WHITE_SPACE, byte_codes, mix, text_groups, word_hashes

CODES = byte_codes(WHITE_SPACE)
HASH_BITS = 46
HASH_BYTES = 6
TOKENS = 64
#: Share of the pairs just at the threshold that stay together in some branch, down to the deepest level.
RECALL = 0.99
#: Largest node compared as a whole, and most texts outside a large node's main group that all its texts are compared with.
NODE_TEXTS = 64
REST_TEXTS = 1024
#: Texts on each side of a tile.
TILE_TEXTS = 256
#: Shingles whose occurrences in a group's texts are counted at once.
COUNTED = 4096
#: Levels that all paths go down at once, and how often large nodes go down so many more.
LEVELS = 3
TURNS = 8
#: Standard deviations of equal tokens below the share expected of a candidate.
BELOW = 4
MULTIPLIERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ascending distinct hashes, offsets) for runs of texts.

    Shingles are ``width`` words long; fewer words are one shingle. With hashes of
    46 bits two shingles of one text of 1,000 words agree once in 10**8 texts.
    """
    for lo, hi, data, starts, _ in text_groups(column):
        words, at = word_hashes(data, starts, CODES)
        counts = np.diff(at)
        shingle, size = np.zeros(len(words), np.uint64), np.repeat(np.minimum(counts, width), counts)
        for k in range(width):
            here = np.flatnonzero(size[:len(words) - k] > k)
            shingle[here] = shingle[here] * np.uint64(0x9E3779B97F4A7C15) + words[np.minimum(here + k, len(words) - 1)]
        text = np.repeat(np.arange(hi - lo), counts)
        whole = np.arange(len(words)) + size <= at[1:][text] if len(words) else np.zeros(0, bool)
        keys = np.unique(text[whole].astype(np.uint64) << np.uint64(HASH_BITS) | mix(shingle[whole]) >> np.uint64(64 - HASH_BITS))
        yield (lo, hi, keys & np.uint64((1 << HASH_BITS) - 1),
               np.searchsorted(keys, np.arange(hi - lo + 1, dtype=np.uint64) << np.uint64(HASH_BITS)))


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """Per row of (id, text): size and 128-bit digest of its shingle set, and its minwise tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, hashes, at in shingle_sets(batch.column("text"), width):
                sizes, some = np.diff(at), np.flatnonzero(np.diff(at))
                tokens, digest = np.zeros((hi - lo, TOKENS), np.uint16), np.zeros((2, hi - lo), np.int64)
                if len(some):
                    short = (hashes >> np.uint64(HASH_BITS - 32)).astype(np.uint32)
                    for k, m in enumerate(MULTIPLIERS):
                        least = np.minimum.reduceat((short ^ m) * m, at[some])
                        tokens[some, k] = least * np.uint32(0x85EBCA6B) >> np.uint32(16)
                    for k in (0, 1):
                        digest[k, some] = np.add.reduceat(mix(hashes + np.uint64(k << 60)), at[some]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(sizes.astype(np.int64)), pa.array(digest[0]),
                     pa.array(digest[1]), pa.array([x.tobytes() for x in tokens], pa.binary())],
                    ["id", "n_shingles", "low", "high", "tokens"])

    return docs.mapInArrow(run, "id long, n_shingles long, low long, high long, tokens binary")


def token_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def tree_counts(share: float) -> list[int]:
    """How many trees start at the root, and how many subtrees at each node that goes on, turn by turn.

    They are the fewest with which the part of lost pairs allowed grows evenly with the turns. Of two texts
    with similarity ``share`` the number of equal tokens is binomial, and each count has its own chance of loss.
    """
    equal = np.arange(TOKENS + 1)
    weight = np.array([comb(TOKENS, k) * share**k * (1 - share) ** (TOKENS - k) for k in range(TOKENS + 1)])
    counts: list[int] = []

    def lost() -> float:
        chance = np.zeros(TOKENS + 1)
        for turn in reversed(range(len(counts))):
            for depth in range(LEVELS, 0, -1):
                second = 0 if turn == 0 and depth == 1 else min(1, 1 / share - 1)
                chance = 1 - equal / TOKENS * (1 - chance)
                chance = (1 - second) * chance + second * chance**2
            chance = chance ** counts[turn]
        return float(weight @ chance)

    for turn in range(1, TURNS + 1):
        counts.append(1)
        while lost() > (1 - RECALL) * turn / TURNS:
            counts[-1] += 1
    return counts


def branches(share: float, trees: int):
    """Rows (node, id, tokens, label) to the nodes of the next levels of ``trees`` trees below each node, with their parents.

    A null node is the root.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, at, root = token_matrix(batch.column("tokens")).astype(np.uint64), np.arange(len(batch)), batch.column("node").null_count
            tree, at = np.repeat(np.arange(trees, dtype=np.uint64), len(batch)), np.tile(at, trees)
            node = mix(tree) if root else mix(np.tile(batch.column("node").to_numpy().view(np.uint64), trees) + (tree << np.uint64(40)))
            for depth in range(1, LEVELS + 1):
                if root and depth == 1:
                    branch, token = np.zeros(len(at), np.uint64), tree % np.uint64(TOKENS)
                else:
                    second = np.flatnonzero(mix(node + np.uint64(1)) % np.uint64(1000) < 1000 * (1 / share - 1))
                    branch = np.repeat(np.arange(2, dtype=np.uint64), [len(at), len(second)])
                    at, node = np.append(at, at[second]), np.append(node, node[second])
                    token = mix(node + np.uint64(2) + branch) % np.uint64(TOKENS)
                child = mix(mix(node + np.uint64(7) * token + (branch << np.uint64(32))) + tokens[at, token.astype(np.int64)])
                rows = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), pa.array(child.view(np.int64)), pa.array(np.full(len(at), depth, np.int32)),
                     batch.column("id").take(rows), batch.column("label").take(rows)], ["parent", "node", "depth", "id", "label"])
                node = child

    return run


def whole_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows sorted by ``column``, cut so that rows with the same value stay together."""
    rest = None
    for batch in chain(batches, [None]):
        parts = [x for x in (rest, batch) if x is not None and len(x)]
        if not parts:
            continue
        table = pa.Table.from_batches(parts).combine_chunks()
        block = table[column].to_numpy()
        end = len(block) if batch is None else int(np.flatnonzero(block == block[-1])[0])
        rest = table.slice(end).combine_chunks().to_batches()[0] if end < len(block) else None
        if end:
            yield table.slice(0, end)


def join_rows(first: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For every row the first one that it is joined with, by ``first`` so far and by the pairs (one, other)."""
    while True:
        least, lower = np.minimum(first[one], first[other]), first.copy()
        for end in (one, other):
            np.minimum.at(lower, first[end], least)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def compare(least: int, best: bool):
    """Compare the texts of rows (block, side, id, tokens, label), sorted by block and side, by their sketches.

    Two texts are close with at least ``least`` equal tokens. Texts with one label are linked already. Where sides are
    given, only texts of different sides meet. With ``best`` each text offers one partner, that with most equal tokens,
    as (a, b, equal). Otherwise the texts with close ones come as (group, id, label); a group holds all that are close
    directly or over others, and has the same number in every block that holds the same texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, "block"):
            block, side, ids, label = (table[c].to_numpy() for c in ("block", "side", "id", "label"))
            tokens, group = token_matrix(table["tokens"]), np.arange(len(block))
            most, partner = np.full(len(block), least - 1), np.full(len(block), -1)
            for step in range(1, len(block)):
                first = np.flatnonzero(block[step:] == block[:-step])
                if not len(first):
                    break
                other = first + step
                meet = (label[first] != label[other]) & ((side[first] == 0) | (side[first] != side[other]))
                first, other = first[meet], other[meet]
                equal = (tokens[first] == tokens[other]).sum(axis=1)
                if best:
                    for one, two in ((first, other), (other, first)):
                        more = equal > most[one]
                        most[one[more]], partner[one[more]] = equal[more], two[more]
                else:
                    group = join_rows(group, first[equal >= least], other[equal >= least])
            if best:
                offers = np.flatnonzero(partner >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(ids[offers]), pa.array(ids[partner[offers]]), pa.array(most[offers].astype(np.int64))],
                                                 ["a", "b", "equal"])
            else:
                number = np.zeros(len(block), np.uint64)
                np.add.at(number, group, mix(ids.astype(np.uint64)))
                close = np.flatnonzero(np.bincount(group)[group] > 1)
                yield pa.RecordBatch.from_arrays([pa.array(number[group[close]].view(np.int64)), pa.array(ids[close]), pa.array(label[close])],
                                                 ["group", "id", "label"])

    return run


def shared_shingles(sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The size of each set, and how many hashes each two have in common."""
    sizes = np.array([len(x) // HASH_BYTES for x in sets])
    hashes = np.zeros((sizes.sum(), 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(sets), np.uint8).reshape(-1, HASH_BYTES)
    hashes = hashes.view(np.uint64).ravel()
    order = np.argsort(hashes, kind="stable")
    text, hashes = np.repeat(np.arange(len(sets)), sizes)[order], hashes[order]
    again = hashes[1:] == hashes[:-1]
    # Most shingles stand in one text only and are shared by none.
    several = np.append(again, False) | np.append(False, again)
    text, hashes = text[several], hashes[several]
    place = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for lo in range(0, int(place[-1]) + 1 if len(place) else 0, COUNTED):
        i, j = np.searchsorted(place, [lo, lo + COUNTED])
        holds = np.zeros((len(sets), COUNTED), np.float32)
        holds[text[i:j], place[i:j] - lo] = 1
        shared += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(shared, sizes)
    return sizes, shared


def link_groups(percent: int):
    """Rows (group, id, label, shingles) sorted by group to links (a, b) that join what is similar in a group.

    Texts are linked if their full sets share at least ``percent`` of their union. Each label is
    joined once, with the first text that it reaches over such links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, "group"):
            ids, label, group = (table[c].to_numpy() for c in ("id", "label", "group"))
            starts, found = np.flatnonzero(np.diff(group, prepend=group[0] - 1)), []
            for lo, hi in zip(starts, np.append(starts[1:], len(group))):
                sizes, shared = shared_shingles(table["shingles"].slice(lo, hi - lo).to_pylist())
                similar = np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1)
                _, first, same = np.unique(label[lo:hi], return_index=True, return_inverse=True)
                joined = join_rows(first[same], *np.nonzero(similar))[first]
                found.append(lo + np.stack([joined, first])[:, joined != first])
            a, b = ids[np.concatenate(found, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def tiles(texts: DataFrame) -> DataFrame:
    """Blocks in which each text outside the main group of its node meets every text of the node.

    ``texts`` has the node's size ``n``, its texts outside the main group, ``few``, and that group's label ``main``.
    """
    lines, columns = (F.ceil(F.col(c) / TILE_TEXTS) for c in ("few", "n"))
    line, column = F.pmod(F.xxhash64("id", F.lit(1)), lines), F.pmod(F.xxhash64("id", F.lit(2)), columns)
    few = texts.where("label != main").select("*", line.alias("line"), F.explode(F.sequence(F.lit(0).cast("long"), columns - 1)).alias("column"), F.lit(1).alias("side"))
    whole = texts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), lines - 1)).alias("line"), column.alias("column"), F.lit(2).alias("side"))
    return few.unionByName(whole).select(F.xxhash64("node", "line", "column").alias("block"), "side", "id", "tokens", "label")


def sets_of(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the texts in ``ids``, which may repeat."""
    ids = materialise(ids.distinct(), "candidate-ids")
    return materialise(full_sets(docs.join(ids, "id", "left_semi"), width), "shingle-sets")


def similar_texts(sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b), confirmed on full sets, that join all similar texts which came together in a node."""
    share = percent / 100
    least = int(TOKENS * share - BELOW * (TOKENS * share * (1 - share)) ** 0.5)

    def compared(blocks: DataFrame, best: bool, schema: str) -> DataFrame:
        return (blocks.select("block", "side", "id", "tokens", "label").repartition("block").sortWithinPartitions("block", "side", "id")
                .mapInArrow(compare(least, best), schema))

    texts, links = sketches.select("id", "tokens"), []
    rows = texts.select(F.lit(None).cast("long").alias("node"), "id", "tokens", F.col("id").alias("label"))
    for turn, trees in enumerate(tree_counts(share), 1):
        paths = rows.mapInArrow(branches(share, trees), "parent long, node long, depth int, id long, label long")
        # Nodes within one linked group have nothing left to find.
        nodes = materialise(paths.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.count("*").alias("n"),
                                                      F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").drop("x", "y"), "nodes")
        large = F.col("n") > NODE_TEXTS
        split = nodes.where(large).select(F.col("node").alias("parent"), F.lit(True).alias("split"))
        ends = (nodes.join(split, "parent", "left").where((~large | (F.col("depth") == LEVELS)) & ((F.col("depth") == 1) | F.col("split")))
                .select("node", "n"))
        part = F.when(large, F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("n") / NODE_TEXTS)))
        members = materialise(paths.select("node", "id", "label").join(ends, "node").join(texts, "id")
                              .withColumn("block", F.xxhash64("node", part)).withColumn("side", F.lit(0)), "members")
        # A text's offers in several nodes are random partners among its near copies. The closest and any other
        # one, confirmed on full sets, link almost all of a group, and linked texts need not meet again.
        offers = (compared(members, True, "a long, b long, equal long").groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("x"), F.min_by("b", F.xxhash64("a", "b")).alias("y"))
                  .select(F.col("a").alias("id"), F.explode(F.array_distinct(F.array("x", "y"))).alias("with")))
        offers = materialise(offers.select(F.least("id", "with").alias("a"), F.greatest("id", "with").alias("b")).distinct(), "offers")
        links.append(materialise(confirm(offers, sets_of(offers.select(F.explode(F.array("a", "b")).alias("id")), docs, width), percent), "links"))
        near = connected_components(reduce(DataFrame.unionByName, links))
        members = materialise(members.drop("label").join(near, "id", "left").withColumn("label", F.coalesce("component_id", "id"))
                              .drop("component_id"), "members")
        kept = members.where(large).select("node", "id", "tokens", "label")
        groups = kept.groupBy("node", "label").agg(F.count("*").alias("size"))
        mixed = materialise(groups.groupBy("node").agg(F.sum("size").alias("n"), F.max(F.struct("size", "label")).alias("top"))
                            .select("node", "n", (F.col("n") - F.col("top.size")).alias("few"), F.col("top.label").alias("main"))
                            .where("few > 0"), "mixed-nodes")
        settled = F.lit(turn == TURNS) | (F.col("few") <= REST_TEXTS)
        blocks = members.where(~large).select("block", "side", "id", "tokens", "label").unionByName(tiles(kept.join(mixed.where(settled), "node")))
        # Similar texts come together in several trees, mostly as the same group, which is looked at once.
        close = materialise(compared(blocks, False, "group long, id long, label long").distinct(), "close-texts")
        links.append(materialise(close.join(sets_of(close.select("id"), docs, width), "id").select("group", "id", "label", "shingles")
                                 .repartition("group").sortWithinPartitions("group", "id")
                                 .mapInArrow(link_groups(percent), "a long, b long"), "links"))
        if mixed.where(~settled).isEmpty():
            break
        rows = kept.join(mixed.where(~settled).select("node"), "node")
    return reduce(DataFrame.unionByName, links).distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                raw = [x for c in ("of_a", "of_b") for x in part.column(c).to_pylist()]
                sizes = np.array([len(x) // HASH_BYTES for x in raw])
                hashes = np.zeros((sizes.sum(), 8), np.uint8)
                hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, HASH_BYTES)
                pair = np.repeat(np.tile(np.arange(len(part), dtype=np.uint64), 2), sizes)
                keys = np.sort(pair << np.uint64(HASH_BITS) | hashes.view(np.uint64).ravel())
                twice = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(HASH_BITS)).astype(np.int64)
                shared = np.bincount(twice, minlength=len(part))
                union = sizes[:len(part)] + sizes[len(part):] - shared
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(
                    pa.array(100 * shared >= percent * union))

    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a"))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles): the distinct hashes of each text, six bytes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, hashes, at in shingle_sets(batch.column("text"), width):
                raw = hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo),
                                                  pa.array([raw[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                                                 ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row: id, size of its shingle set, and the smallest id reachable over links between near copies.

    Words are runs of other characters than ASCII white space, A-Z in lower case.
    Texts are linked if their sets share at least ``percent`` of their union.
    Null texts and texts without words have an empty set and are linked with
    nothing. Ids are unique integers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    all_sketches = materialise(sketch_texts(texts, width), "sketches")
    equal = ["n_shingles", "low", "high"]
    classes = materialise(all_sketches.where("n_shingles > 0").groupBy(*equal).agg(F.min("id").alias("first")), "equal-sets")
    sketches = materialise(all_sketches.select("id", "tokens").join(classes.select(F.col("first").alias("id")), "id"), "distinct-sets")
    found = connected_components(similar_texts(sketches, texts, width, percent)).withColumnRenamed("id", "first")
    component = materialise(classes.join(found, "first", "left")
                            .select(*equal, F.coalesce("component_id", "first").alias("component_id")), "components")
    return (all_sketches.select("id", *equal).join(component, equal, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
