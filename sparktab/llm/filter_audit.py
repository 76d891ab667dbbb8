"""How text filters interact: what each removes at every place of every order they could run in.

Documents are reduced to one count per part and combination of failed filters.
A part's counts form a tensor with one axis of length two (pass, fail) per
filter, and every figure of the report is a contraction of it: an axis is cut
down to those that pass, to those that fail, or summed over both.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
SPACE = "[ \t-\r]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter: A few words, B repetitive, C many capitals, D markup characters."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, A, B, C, D, E) for every row; E fails a text that a smaller id has as well.

    A missing text is an empty one, and a missing part is the empty string. Rows that
    repeat the smallest id of a text all pass E, as does a row without an id. Texts are
    recognised by their SHA-256 digests, so only digests are shuffled, whatever the
    length of the texts and the number of their copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialise(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), *(fails.alias(name) for name, fails in text_failures(text).items())),
        "filter-failures")
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    # Ids hardly repeat, so this join stays even where one text stands in a third of all rows.
    return (rows.join(firsts, ["id", "digest"], "left")
            .withColumn("E", F.col("first").isNull() & F.col("id").isNotNull()).drop("digest", "first"))


def contract(tensor: np.ndarray, orders: Sequence[Sequence[int]], before: tuple, at: tuple, after: tuple) -> np.ndarray:
    """Totals per measure, order and step, each axis cut by whether its filter runs before, at or after the step."""
    measures, *axes = tensor.shape
    steps = np.arange(len(axes))
    # place[o, f]: where filter f runs in order o; cuts[o, s, f]: what step s of order o lets through on the axis of f.
    place = np.argsort(np.array(orders), axis=1)[:, None, :]
    cuts = np.select([place[..., None] < steps[:, None, None], place[..., None] == steps[:, None, None]],
                     [np.array(before), np.array(at)], np.array(after))
    operands = [tensor, [0, *(steps + 1)]]
    for f in steps:
        operands += [cuts[:, :, f].reshape(-1, 2), [len(axes) + 1, f + 1]]
    return np.einsum(*operands, [0, len(axes) + 1], optimize="greedy").reshape(measures, len(orders), -1)


def audit_filters(failures: DataFrame, filters: Sequence[str], part_col: str = "part", marks: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step, for filters given as boolean columns (true: the row fails).

    ``kept`` rows are left after the step, ``removed`` ones go at it, ``redundant`` ones fail its filter but were
    removed earlier, and ``unique_fails`` fail no other filter. ``<mark>_lost`` counts the removed rows whose boolean
    column ``<mark>`` is true. ``shapley`` sums what the step's filter removes over all orders. Null counts as false.
    There are as many orders as permutations, so this is for a handful of filters. An empty table gives no rows.
    """
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[f] for f in order) for order in orders]
    code = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(reversed(filters))), F.lit(0))
    counts = (failures.select(F.col(part_col).alias("part"), code.alias("failed"), *marks)
              .groupBy("part", "failed").agg(F.count("*").alias("rows"), *(F.count_if(F.col(m)).alias(m) for m in marks)))
    columns = [*COUNTS, *(f"{m}_lost" for m in marks), "shapley"]

    def report(table: pa.Table) -> pa.Table:
        tensor = np.zeros((1 + len(marks), 1 << len(filters)), np.int64)
        tensor[:, table["failed"].to_numpy()] = [table[c].to_numpy() for c in ("rows", *marks)]
        tensor = tensor.reshape(-1, *[2] * len(filters))
        removed = contract(tensor, orders, PASS, FAIL, ALL)
        kept, failing, alone = (contract(tensor[:1], orders, *cut)[0] for cut in ((PASS, PASS, ALL), (ALL, FAIL, ALL), (PASS, FAIL, PASS)))
        total = np.zeros(len(filters), np.int64)
        np.add.at(total, np.array(orders), removed[0])
        figures = [kept, removed[0], failing - removed[0], alone, *removed[1:], total[np.array(orders)]]
        n = len(orders) * len(filters)
        return pa.table([pa.array([table["part"][0].as_py()] * n, pa.string()), pa.array(np.repeat(names, len(filters)), pa.string()),
                         pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))), *(f.ravel() for f in figures)],
                        ["part", "filter_order", "step", *columns])

    return counts.groupBy("part").applyInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))
