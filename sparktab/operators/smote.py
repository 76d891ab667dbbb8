"""SMOTE oversampling as a Spark job.

Every class smaller than the largest grows to the largest's size. For a
class of n rows needing m more, every row seeds ``m div n`` synthetic rows
and the ``m mod n`` rows lowest in a seeded hash seed one more (found with
``ranking.flag_lowest``, not a sort). A synthetic row is ``x + u (y - x)``
for its parent x, one of x's k nearest same-class neighbours y, and one u in
[0, 1) for the whole vector; the neighbour and u come from separately salted
hashes of (id, sample number). Originals pass through with sample 0;
synthetic rows carry their parent's id and sample numbers from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparktab.functions.hashing import keyed_uniform
from sparktab.operators import neighbors as nb
from sparktab.operators.ranking import flag_lowest


def smote(df: DataFrame, id_col: str, label_col: str, vec_col: str, k: int = 5, seed=42,
          approximate: bool = False, sample_col: str = "sample") -> DataFrame:
    """Originals (sample 0) plus synthetic rows until every class has the largest's count."""
    rows = df.select(F.col(id_col), F.col(label_col), F.col(vec_col).cast("array<double>").alias(vec_col))
    sizes = nb.class_sizes(rows, label_col)
    target = max(sizes.values())
    need = {c: target - n for c, n in sizes.items() if target - n > 0}
    originals = rows.select(id_col, F.lit(0).alias(sample_col), label_col, vec_col)
    if not need:
        return originals
    growing = rows.where(F.col(label_col).isin(*need.keys()))
    find = nb.approx_neighbors if approximate else nb.exact_neighbors
    neigh = find(growing, id_col, vec_col, label_col, k)
    lists = neigh.groupBy(F.col("id").alias(id_col)).agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbor_id"))).alias("__nbrs"))
    spark = df.sparkSession
    quotas = F.broadcast(spark.createDataFrame([(c, need[c] % sizes[c], need[c] // sizes[c]) for c in need],
                                               f"{label_col} {dict(rows.dtypes)[label_col]}, quota long, base long"))
    keyed = growing.withColumn("__u", keyed_uniform(f"smote-extra-{seed}", id_col))
    flagged = flag_lowest(keyed, [label_col], "__u", [id_col], quotas.select(label_col, "quota"))
    flagged = flagged.join(quotas.select(label_col, "base"), [label_col], "left")
    counts = flagged.withColumn("__s", F.col("base") + F.col("in_quota").cast("long")).where(F.col("__s") > 0)
    # Encoded rows take far more memory than the files they come from, by which Spark would choose to broadcast them.
    samples = (counts.join(lists.hint("merge"), id_col, "inner")
               .select(id_col, label_col, vec_col, "__nbrs",
                       F.explode(F.sequence(F.lit(1), F.col("__s").cast("int"))).alias(sample_col)))
    pick = F.floor(keyed_uniform(f"smote-neighbor-{seed}", id_col, sample_col) * F.size("__nbrs")).cast("int")
    gap = keyed_uniform(f"smote-gap-{seed}", id_col, sample_col)
    samples = samples.select(id_col, label_col, vec_col, sample_col,
                             F.element_at("__nbrs", pick + 1).getField("neighbor_id").alias("__nid"),
                             gap.alias("__gap"))
    partner = growing.select(F.col(id_col).alias("__nid"), F.col(vec_col).alias("__nvec")).hint("merge")
    synthetic = (samples.join(partner, "__nid", "inner")
                 .select(id_col, sample_col.__str__(), label_col,
                         F.zip_with(vec_col, "__nvec", lambda a, b: a + F.col("__gap") * (b - a)).alias(vec_col)))
    return originals.unionByName(synthetic.select(id_col, sample_col, label_col, vec_col))
