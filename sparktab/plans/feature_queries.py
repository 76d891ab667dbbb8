"""Jobs over the cleaned, split extract: class balance, splits, folds and encoding."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparktab import schemas
from sparktab.config import scratch_path
from sparktab.functions.vectors import densify, sparse_entries
from sparktab.operators import clean, profile, split
from sparktab.operators.encoding import FeatureEncoder, FeatureEncoderModel, frequency_vocabulary
from sparktab.sources import csv_io, tables


def imputed(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.imputed_rows(spark, base_dir)


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (split, income) and the class's share of its split."""
    return profile.class_counts(imputed(spark, base_dir), ["split"])


def split_pair_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The train and test parts, addressed by name, as one table."""
    train, test = tables.split_pair(spark, base_dir)
    return train.unionByName(test)


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts 'a' (0.8) and 'b' (0.2) by the seed-42 hash of record_id."""
    return split.random_split(imputed(spark, base_dir), "record_id", (0.8, 0.2), 42).select("record_id", "part")


def fold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One of five folds per training row from record_id and seed 42."""
    train = imputed(spark, base_dir).where(F.col("split") == "train")
    return split.fold_assignment(train, "record_id", 5, 42).select("record_id", "fold")


def select_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role of every column from its declared type and name."""
    return clean.select_by_role(spark, imputed(spark, base_dir), "record_id", "split", schemas.TARGET)


def imputed_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each split as headered CSV in its own folder and read both back."""
    out_dir = out_dir or scratch_path(spark, "imputed-csv")
    train, test = tables.split_pair(spark, base_dir)
    parts = []
    for name, part in (("train", train), ("test", test)):
        path = csv_io.write_csv(part, f"{out_dir}/{name}")
        parts.append(csv_io.read_csv(spark, path, schemas.IMPUTED_ROWS))
    return parts[0].unionByName(parts[1])


def assemble_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six numerics, in order, as one array of doubles; a null is an error."""
    df = imputed(spark, base_dir)
    asm = VectorAssembler(inputCols=schemas.NUMERIC_FEATURES, outputCol="__v", handleInvalid="error")
    return asm.transform(df).select("record_id", densify("__v").alias("features"))


def fit_encoding(train: DataFrame, **kwargs) -> FeatureEncoderModel:
    return FeatureEncoder(**kwargs).fit(train)


def _encoding(spark, base_dir, **kwargs):
    df = imputed(spark, base_dir)
    model = fit_encoding(df.where(F.col("split") == "train"), **kwargs)
    return df, model


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numerics scaled by the training range, applied to every row."""
    df, model = _encoding(spark, base_dir)
    return df.select("record_id", "split", *model.scaled_columns())


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category index of every text column (target included) by descending train count."""
    df = imputed(spark, base_dir)
    cols = schemas.CATEGORICAL_FEATURES + [schemas.TARGET]
    vocab = frequency_vocabulary(df.where(F.col("split") == "train"), cols)
    rows = [(c, v, i, n) for c in cols for i, (v, n) in enumerate(vocab[c])]
    return spark.createDataFrame(rows, "column_name string, category string, category_index int, train_count bigint")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row and field: the block size and the hot slot (null for all zeros)."""
    df, model = _encoding(spark, base_dir)
    cats = model.getOrDefault("categoricalCols")
    vocab = model.getOrDefault("vocabularies")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(len(vocab[i]) - 1).alias("block_size"),
                               model.hot_slot_column(i).cast("int").alias("hot_slot"))
                      for i, c in enumerate(cats)])
    return df.select("record_id", F.inline(cells))


def encoded(spark: SparkSession, base_dir: str, **kwargs) -> tuple[DataFrame, FeatureEncoderModel]:
    """Every row of the extract encoded with the train-fitted encoding."""
    df, model = _encoding(spark, base_dir, **kwargs)
    return model.transform(df), model


def feature_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id, split, encoded features and label for every row."""
    enc, _ = encoded(spark, base_dir, vectorCol="")
    return enc.select("record_id", "split", "features", "label")


def sparse_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row's encoded features as their non-zero slots only, written as a table.

    A row takes as many entries as it has fields, however many categories the extract has.
    """
    enc, model = encoded(spark, base_dir)
    rows = enc.select("record_id", "split", F.lit(model.vector_size()).alias("size"), sparse_entries("features_vec").alias("entries"), "label")
    path = f"{out_dir or scratch_path(spark, 'sparse-features')}/features"
    rows.select("record_id", "split", "size", F.col("entries.slot").alias("indices"), F.col("entries.value").alias("values"),
                "label").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_slot_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which field and category every slot of the encoded vector stands for."""
    _, model = _encoding(spark, base_dir)
    return spark.createDataFrame(model.slot_map(), "slot int, column_name string, category string")


def select_features_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded features and the target indexed by train frequency, as int 'label'."""
    enc, _ = encoded(spark, base_dir, vectorCol="", positiveClass="")
    return enc.select("record_id", "split", "features", F.col("label").cast("int").alias("label"))


def vector_densify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded vectors in compressed form, as dense arrays of all slots, with the non-zero ones counted."""
    enc, model = encoded(spark, base_dir)
    dense = enc.select("record_id", densify("features_vec").alias("dense"))
    return dense.select("record_id", F.size("dense").alias("size"), "dense",
                        F.size(F.filter("dense", lambda x: x != 0.0)).alias("nonzero_count"))


# SQL statements of the same results, for checking against an independent engine.
_NUM = schemas.NUMERIC_FEATURES
_CAT = schemas.CATEGORICAL_FEATURES

CLASS_COUNTS_SQL = """
SELECT split, income, CAST(count(*) AS BIGINT) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM imputed_rows GROUP BY split, income
"""

SPLIT_PAIR_SCAN_SQL = "SELECT * FROM imputed_rows WHERE split IN ('train', 'test')"

IMPUTED_CSV_ROUNDTRIP_SQL = SPLIT_PAIR_SCAN_SQL

RANDOM_SPLIT_SQL = """
SELECT record_id,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8
            THEN 'a' ELSE 'b' END AS part
FROM imputed_rows
"""

ASSEMBLE_VECTOR_SQL = ("SELECT record_id, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _NUM)
                       + "] AS features FROM imputed_rows")

MINMAX_SCALE_SQL = (
    "WITH r AS (SELECT " + ", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in _NUM)
    + " FROM imputed_rows WHERE split = 'train') SELECT record_id, split, "
    + ", ".join(f"CASE WHEN mx_{c} = mn_{c} THEN 0.5 ELSE ({c} - mn_{c}) / CAST(mx_{c} - mn_{c} AS DOUBLE) END AS {c}"
                for c in _NUM) + " FROM imputed_rows CROSS JOIN r")

_VOCAB_SQL = (
    "v AS (SELECT column_name, category, row_number() OVER (PARTITION BY column_name "
    "ORDER BY n DESC, category) - 1 AS idx, count(*) OVER (PARTITION BY column_name) AS n_cat FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS category, count(*) AS n FROM imputed_rows "
                         f"WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c}" for c in _CAT) + "))")

FEATURE_SLOT_MAP_SQL = (
    "WITH " + _VOCAB_SQL + ", b AS (SELECT column_name, CASE column_name "
    + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_CAT)) + " END AS pos, category, idx, n_cat FROM v "
    "WHERE idx < n_cat - 1), o AS (SELECT *, row_number() OVER (ORDER BY pos, idx) - 1 AS k FROM b) "
    "SELECT CAST(k + " + str(len(_NUM)) + " AS INT) AS slot, column_name, category FROM o UNION ALL "
    + " UNION ALL ".join(f"SELECT {i}, '{c}', NULL" for i, c in enumerate(_NUM)))

ONE_HOT_SQL = (
    "WITH " + _VOCAB_SQL + ", n AS (SELECT DISTINCT column_name, n_cat FROM v), cells AS ("
    + " UNION ALL ".join(f"SELECT record_id, '{c}' AS column_name, {c} AS category FROM imputed_rows" for c in _CAT)
    + ") SELECT cells.record_id, cells.column_name, CAST(n.n_cat - 1 AS INT) AS block_size, "
    "CAST(CASE WHEN v.idx < v.n_cat - 1 THEN v.idx END AS INT) AS hot_slot FROM cells "
    "JOIN n ON cells.column_name = n.column_name "
    "LEFT JOIN v ON cells.column_name = v.column_name AND cells.category = v.category")

FEATURE_ENCODING_SQL = (
    "WITH " + _VOCAB_SQL + ", r AS (SELECT " + ", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in _NUM)
    + " FROM imputed_rows WHERE split = 'train'), e AS (SELECT i.*, "
    + ", ".join(f"v_{c}.idx AS i_{c}, (SELECT max(n_cat) FROM v WHERE column_name = '{c}') AS n_{c}" for c in _CAT)
    + " FROM imputed_rows i "
    + " ".join(f"LEFT JOIN v v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.category = i.{c}" for c in _CAT)
    + ") SELECT e.record_id, e.split, list_concat(["
    + ", ".join(f"CASE WHEN mx_{c} = mn_{c} THEN 0.5 ELSE (e.{c} - mn_{c}) / CAST(mx_{c} - mn_{c} AS DOUBLE) END"
                for c in _NUM) + "], "
    + ", ".join(f"list_transform(range(0, n_{c} - 1), lambda x: CASE WHEN x = i_{c} THEN 1.0 ELSE 0.0 END)" for c in _CAT)
    + ") AS features, CAST(CASE WHEN e.income = '>50K' THEN 1 ELSE 0 END AS INT) AS label "
    "FROM e CROSS JOIN r")

SPARSE_FEATURES_SQL = (
    "SELECT record_id, split, CAST(len(features) AS INT) AS size, "
    "list_filter(range(0, len(features)), lambda i: features[i + 1] != 0) AS indices, "
    "list_filter(features, lambda x: x != 0) AS values, label FROM (" + FEATURE_ENCODING_SQL + ")")
