import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sparktab.operators import neighbors, smote


def test_hand_checked_smote(spark):
    rows = [(1, 1, [0.0, 0.0]), (2, 1, [1.0, 1.0])] + [(10 + i, 0, [5.0 + i, 0.0]) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, label int, v array<double>")
    out = smote.smote(df, "id", "label", "v", k=5, seed=42)
    syn = out.where(F.col("sample") > 0).collect()
    assert len(syn) == 3
    for r in syn:
        t = r.v[0]
        assert r.v[1] == t and 0.0 <= t <= 1.0 and r.label == 1
    assert out.where("sample = 0").count() == 7


def test_rows_are_never_broadcast_to_find_partners(spark, capsys):
    rows = [(i, int(i < 5), [float(i), 0.0]) for i in range(20)]
    smote.smote(spark.createDataFrame(rows, "id long, label int, v array<double>"), "id", "label", "v", k=2).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [__nid" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_visits_return_only_rows_near_enough():
    guests = pd.DataFrame({"id": [1], "vec": [[0.0]], "reach": [1.0]})
    hosts = pd.DataFrame({"id": [2, 3], "vec": [[0.5], [5.0]]})
    assert list(neighbors._pair_kernel(2)((0,), guests, hosts)["neighbor_id"]) == [2]


def test_far_blocks_never_meet(spark, monkeypatch):
    """Invented groups far apart, copies and classes of several sizes: exact neighbours although few blocks meet."""
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, (rng.normal(0, 1, 3) + 100 * (i % 10)).tolist()) for i in range(600)]
    rows += [(600 + i, 0, rows[0][2]) for i in range(40)] + [(700 + i, 5, [float(i), 0.0, 0.0]) for i in range(3)]
    met, kernel = spark.sparkContext.accumulator(0), neighbors.knn_kernel

    def counted(q_ids, q_mat, c_ids, c_mat, k, chunk=64):
        if k > 1:
            met.add(len(q_ids) * len(c_ids))
        return kernel(q_ids, q_mat, c_ids, c_mat, k, chunk)

    monkeypatch.setattr(neighbors, "knn_kernel", counted)
    df = spark.createDataFrame(rows, "id long, label int, v array<double>").repartition(4)
    got = {}
    for r in neighbors.exact_neighbors(df, "id", "v", "label", 4, block_rows=20).orderBy("rank").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    x, ids, label = np.array([r[2] for r in rows]), np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for i in range(len(rows)):
        same = np.flatnonzero((label == label[i]) & (ids != ids[i]))
        d = np.round(np.sqrt(((x[same] - x[i]) ** 2).sum(axis=1)), 9)
        assert got[ids[i]] == ids[same][np.lexsort((ids[same], d))][:4].tolist()
    assert 0 < met.value < len(rows) ** 2 / 4
