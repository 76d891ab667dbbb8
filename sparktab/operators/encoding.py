"""Feature encoding fitted on training rows: min-max scaling and one-hot blocks.

Layout of the encoded vector: the numeric fields scaled by the training
range ((x - min) / (max - min), 0.5 for a constant field, never clipped),
then one block per categorical field. A block has one slot per training
category except the highest index; categories are indexed by descending
training count, ties by code point. The highest-index category, values
unseen in training and nulls encode as all zeros.

Fitting is two aggregates (one for the ranges, one long-format value count
for every categorical field at once); only the vocabularies and ranges reach
the driver, as Spark's own StringIndexer does. The transform looks
every field up once and gives the vector in sparse form as well. The fitted model is a ``pyspark.ml`` Model whose state is stored as params, so
it saves, reloads and joins a ``Pipeline`` like any Spark stage.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, functions as F

from sparktab import schemas


def frequency_vocabulary(df: DataFrame, columns: list[str]) -> dict[str, list[tuple[str, int]]]:
    """Per column, (category, count) over non-null values, by descending count then code point."""
    cells = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns])
    counts = (df.select(F.inline(cells)).where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")).collect())
    vocab = {c: [] for c in columns}
    for r in counts:
        vocab[r["k"]].append((r["v"], int(r["n"])))
    for c in columns:
        vocab[c].sort(key=lambda t: (-t[1], t[0]))
    return vocab


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric fields, in vector order",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical fields, in block order",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "array<double> output column",
                      typeConverter=TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "ML vector output column (empty for none)",
                      typeConverter=TypeConverters.toString)
    targetCol = Param(Params._dummy(), "targetCol", "target field (empty for none)",
                      typeConverter=TypeConverters.toString)
    positiveClass = Param(Params._dummy(), "positiveClass",
                          "target value labelled 1; empty to index the target by train frequency",
                          typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "integer label output column",
                     typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=schemas.NUMERIC_FEATURES, categoricalCols=schemas.CATEGORICAL_FEATURES,
                         outputCol="features", vectorCol="features_vec", targetCol=schemas.TARGET,
                         positiveClass=schemas.POSITIVE_CLASS, labelCol="label")


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the ranges and vocabularies on the rows given to ``fit``."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None, vectorCol=None,
                 targetCol=None, positiveClass=None, labelCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        num = self.getOrDefault("numericCols")
        cat = self.getOrDefault("categoricalCols")
        target = self.getOrDefault("targetCol")
        ranges = df.agg(*[F.min(F.col(c).cast("double")).alias(f"mn_{i}") for i, c in enumerate(num)],
                        *[F.max(F.col(c).cast("double")).alias(f"mx_{i}") for i, c in enumerate(num)]).first()
        vocab_cols = cat + ([target] if target else [])
        vocab = frequency_vocabulary(df, vocab_cols)
        for c in cat:
            if len(vocab[c]) < 2:
                raise ValueError(f"categorical field {c!r} has {len(vocab[c])} training categories; "
                                 "one-hot encoding with the last dropped needs at least two")
        model = FeatureEncoderModel()
        model._set(numericCols=num, categoricalCols=cat,
                   outputCol=self.getOrDefault("outputCol"), vectorCol=self.getOrDefault("vectorCol"),
                   targetCol=target, positiveClass=self.getOrDefault("positiveClass"),
                   labelCol=self.getOrDefault("labelCol"),
                   mins=[ranges[f"mn_{i}"] for i in range(len(num))],
                   maxs=[ranges[f"mx_{i}"] for i in range(len(num))],
                   vocabularies=[[v for v, _ in vocab[c]] for c in cat],
                   trainCounts=[[n for _, n in vocab[c]] for c in cat],
                   targetVocabulary=[v for v, _ in vocab[target]] if target else [])
        return model


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    mins = Param(Params._dummy(), "mins", "training minimum per numeric field")
    maxs = Param(Params._dummy(), "maxs", "training maximum per numeric field")
    vocabularies = Param(Params._dummy(), "vocabularies", "categories per field in index order")
    trainCounts = Param(Params._dummy(), "trainCounts", "training count per category")
    targetVocabulary = Param(Params._dummy(), "targetVocabulary", "target values in index order")

    def __init__(self):
        super().__init__()

    # Expressions -----------------------------------------------------------------
    def scaled_columns(self) -> list:
        out = []
        for c, mn, mx in zip(self.getOrDefault("numericCols"), self.getOrDefault("mins"),
                             self.getOrDefault("maxs")):
            x = F.col(c).cast("double")
            if mn is None or mx is None or mx == mn:
                out.append(F.when(x.isNotNull(), F.lit(0.5)).alias(c))
            else:
                out.append(((x - F.lit(float(mn))) / F.lit(float(mx) - float(mn))).alias(c))
        return out

    def index_column(self, position: int):
        """The category index of field ``position``: null when unseen in training or null."""
        c = self.getOrDefault("categoricalCols")[position]
        vocab = self.getOrDefault("vocabularies")[position]
        lookup = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))])
        return F.element_at(lookup, F.col(c).cast("string"))

    def hot_slot_column(self, position: int):
        """Slot within the block, or null for the highest index, unseen values and nulls."""
        n = len(self.getOrDefault("vocabularies")[position])
        idx = self.index_column(position)
        return F.when(idx < F.lit(n - 1), idx)

    def hot_slots(self, df: DataFrame) -> DataFrame:
        """Add ``__hot``, the one-hot blocks of all fields as one sparse vector.

        Each field of a row is looked up once, by hash, so the cost follows the number
        of fields and not that of their categories.
        """
        cats, vocabularies = self.getOrDefault("categoricalCols"), self.getOrDefault("vocabularies")
        slots = [f"{i}={v}" for i, vocabulary in enumerate(vocabularies) for v in vocabulary[:-1]]
        if not slots:
            return df.withColumn("__hot", array_to_vector(F.array().cast("array<double>")))
        cells = F.array(*[F.concat(F.lit(f"{i}="), F.col(c).cast("string")) for i, c in enumerate(cats)])
        lookup = CountVectorizerModel.from_vocabulary(slots, inputCol="__cells", outputCol="__hot")
        return lookup.transform(df.withColumn("__cells", F.array_compact(cells))).drop("__cells")

    def label_column(self):
        target = self.getOrDefault("targetCol")
        pos = self.getOrDefault("positiveClass")
        if pos:
            return F.when(F.col(target).isNotNull(), (F.col(target) == F.lit(pos)).cast("int"))
        vocab = self.getOrDefault("targetVocabulary")
        lookup = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))])
        return F.element_at(lookup, F.col(target))

    def vector_size(self) -> int:
        return len(self.getOrDefault("numericCols")) + sum(
            len(v) - 1 for v in self.getOrDefault("vocabularies"))

    def slot_map(self) -> list[tuple[int, str, str | None]]:
        rows = [(i, c, None) for i, c in enumerate(self.getOrDefault("numericCols"))]
        slot = len(rows)
        for c, vocab in zip(self.getOrDefault("categoricalCols"), self.getOrDefault("vocabularies")):
            for v in vocab[:-1]:
                rows.append((slot, c, v))
                slot += 1
        return rows

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled = [e.cast("double") for e in self.scaled_columns()]
        names = [f"__n{i}" for i in range(len(scaled))]
        # Ranges and slots are found before any output column can replace an input of the same name.
        out = self.hot_slots(df.withColumns(dict(zip(names, scaled))))
        target = self.getOrDefault("targetCol")
        if target and target in df.columns and self.getOrDefault("labelCol"):
            out = out.withColumn(self.getOrDefault("labelCol"), self.label_column())
        out = out.withColumn(self.getOrDefault("outputCol"), F.concat(F.array(*names).cast("array<double>"), vector_to_array("__hot")))
        vec = self.getOrDefault("vectorCol")
        if vec:
            out = VectorAssembler(inputCols=[*names, "__hot"], outputCol=vec, handleInvalid="keep").transform(out)
        return out.drop(*names, "__hot")
