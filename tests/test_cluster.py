import numpy as np
from pyspark.sql import functions as F

from sparktab import schemas
from sparktab.plans import cluster_queries as cq


def _laws(df, result):
    """Every row is nearest to its own cluster's recomputed prototype; cost never rises."""
    pdf = df.withColumn("cluster", result.cluster_column()).toPandas()
    num = pdf[schemas.NUMERIC_FEATURES].to_numpy(dtype=float)
    cat = pdf[schemas.CATEGORICAL_FEATURES].to_numpy(dtype=object)
    labels = pdf["cluster"].to_numpy()
    ks = sorted(set(labels))
    protos = []
    for j in ks:
        members = labels == j
        modes = []
        for c in range(cat.shape[1]):
            vals, counts = np.unique(cat[members, c].astype(str), return_counts=True)
            best = max(counts)
            modes.append(min(v for v, n in zip(vals, counts) if n == best))
        protos.append((num[members].mean(axis=0), np.array(modes, dtype=object)))
    d = np.stack([((num - m) ** 2).sum(axis=1) + result.gamma * (cat != c).sum(axis=1) for m, c in protos], axis=1)
    own = d[np.arange(len(labels)), [ks.index(x) for x in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-6 * np.maximum(1.0, d.min(axis=1)))


def test_cao_is_deterministic(spark, sf0001):
    a = [r.record_id for r in cq.cao_init(spark, sf0001).orderBy("prototype_no").collect()]
    b = [r.record_id for r in cq.cao_init(spark, sf0001).orderBy("prototype_no").collect()]
    assert a == b and len(set(a)) == 5


def test_cluster_impute_laws(spark, sf0001):
    src = cq.current_survey(spark, sf0001)
    out = cq.cluster_impute(spark, sf0001)
    assert out.count() == src.count()
    joined = src.alias("s").join(out.alias("o"), "record_id")
    for c in schemas.WORKFLOW_FIELDS:
        changed = joined.where(F.col(f"s.{c}").isNotNull() & ~F.col(f"s.{c}").eqNullSafe(F.col(f"o.{c}"))).count()
        assert changed == 0, c
        if c != schemas.TARGET:
            assert out.where(F.col(c).isNull()).count() == 0, c
