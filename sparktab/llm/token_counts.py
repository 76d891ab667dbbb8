"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens by the vocabulary's split pattern. The distinct
pre-tokens of many texts are merged together as one ragged NumPy array: in each
step every sequence joins all occurrences of its own lowest-rank pair. The
symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A lone space between two words: no pre-token spans the place before it.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
PIECE_CHARS = 1 << 18
#: Token counts that a Python worker keeps for later texts, by word with the space before it.
KEPT_COUNTS = 600_000
known_words: dict[str, int] = {}
TEXTS_AT_ONCE = 256


@dataclass
class Merges:
    """Pairs of symbol ids (left * size + right) in ascending order with their ranks, and results by rank."""

    byte_symbols: np.ndarray
    size: int
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    special: list[str]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of ranks if it never merges."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], len(self.pairs))


def load_merges(vocabulary_file: str) -> Merges:
    """Read a tokenizers ``.json`` file of a byte-level BPE without normaliser or prefix space."""
    with open(vocabulary_file, encoding="utf-8") as f:
        spec = json.load(f)
    pre, model, added = spec["pre_tokenizer"], spec["model"], spec["added_tokens"]
    if (spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or model["type"] != "BPE"
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        raise ValueError(f"{vocabulary_file} is not a plain byte-level BPE vocabulary")
    ids = model["vocab"]
    # Printable bytes are written as themselves, the others as the characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    symbols = np.array([ids[chr(b if b in printable else next(other))] for b in range(256)])
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    size = max(ids.values()) + 1
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges])
    order = np.argsort(pairs)
    return Merges(symbols, size, pairs[order], order, np.array([ids[a + b] for a, b in merges]),
                  [t["content"] for t in added])


def merged_lengths(words: list[bytes], merges: Merges) -> np.ndarray:
    """Number of symbols left of each byte string after all merges."""
    lengths = np.array([len(w) for w in words], np.int64)
    symbols = merges.byte_symbols[np.frombuffer(b"".join(words), np.uint8)].astype(np.int32)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    never = len(merges.pairs)
    #: Rank of the pair that starts at each symbol; a sequence's last symbol starts none.
    rank = np.full(len(symbols), never, np.int32)
    changed = np.flatnonzero(owner[:-1] == owner[1:])
    while len(symbols):
        rank[changed] = merges.rank(symbols[changed], symbols[changed + 1])
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(rank)))
        where = np.flatnonzero((rank == lowest) & (rank < never))
        # In a run such as aaaa the pairs overlap: take every second one, from the left.
        run = np.flatnonzero(np.diff(where, prepend=-2) != 1)
        step = np.arange(len(where)) - np.repeat(run, np.diff(run, append=len(where)))
        where = where[step % 2 == 0]
        symbols[where] = merges.results[rank[where]]
        lengths -= np.bincount(owner[where], minlength=len(words))
        # Sequences without a merge in this step are finished; only pairs beside a merge have a new rank.
        keep = lowest < never
        keep[where + 1] = False
        symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
        merged = (np.cumsum(keep) - 1)[where]
        last = np.diff(owner, append=-1) != 0
        rank[last] = never
        beside = np.zeros(len(symbols), bool)
        beside[merged] = True
        beside[merged[merged > 0] - 1] = True
        changed = np.flatnonzero(beside & ~last)
    return lengths


def pieces(text: str) -> Iterator[str]:
    """The text in parts of bounded length; a run without a safe cut stays whole."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = SAFE_CUT.search(text, start + PIECE_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, UTF-8 bytes and number of tokens of its whole text.

    Special tokens written out in a text count as one token each, as the
    tokenizers library has it by default. Null and empty texts have none.
    Repeated rows are counted each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_merges(vocabulary_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, split = shared.value, regex.compile(PRE_TOKEN)
        special = regex.compile("|".join(map(regex.escape, merges.special)) or r"(?!)")
        for batch in batches:
            totals = np.zeros(len(batch), np.int64)

            def parts() -> Iterator[tuple[int, list[str]]]:
                for row, text in enumerate(batch.column("text")):
                    text = text.as_py() or ""
                    totals[row] = sum(1 for _ in special.finditer(text))
                    for plain in special.split(text) if totals[row] else [text]:
                        for piece in pieces(plain):
                            yield row, SAFE_CUT.split(piece)

            rest = parts()
            while some := list(islice(rest, TEXTS_AT_ONCE)):
                words = {w for _, part in some for w in part}
                found = {w: [w] if w.lstrip(" ").isalpha() else split.findall(w) for w in words.difference(known_words)}
                distinct = list({t for tokens in found.values() for t in tokens})
                length = dict(zip(distinct, merged_lengths([t.encode() for t in distinct], merges).tolist()))
                new = {w: sum(map(length.__getitem__, tokens)) for w, tokens in found.items()}
                if len(known_words) < KEPT_COUNTS:
                    known_words.update(new)
                    new = known_words
                else:
                    new |= {w: known_words[w] for w in words.difference(new)}
                for row, part in some:
                    totals[row] += sum(map(new.__getitem__, part))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(totals)],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
