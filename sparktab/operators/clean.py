"""Stateless cleaning steps: renaming, the missing-value marker, class filters, roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sparktab import schemas


def rename_by_position(df: DataFrame, names: list[str], start: int = 0) -> DataFrame:
    """Rename columns ``start .. start+len(names)-1`` by position; others keep their names."""
    cols = list(df.columns)
    if start + len(names) > len(cols):
        raise ValueError(f"{len(names)} names from position {start} exceed {len(cols)} columns")
    cols[start:start + len(names)] = names
    return df.toDF(*cols)


def to_workflow_names(df: DataFrame) -> DataFrame:
    """Stored census names to the workflow's names (fnlwgt, educational_num, gender)."""
    return df.select([F.col(c).alias(schemas.STORED_TO_WORKFLOW.get(c, c)) for c in df.columns])


def sentinel_to_null(df: DataFrame, marker: str = schemas.MISSING_MARKER, columns=None) -> DataFrame:
    """Null every string cell that equals ``marker`` exactly (no trimming, no partial match)."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = string_cols if columns is None else set(columns) & string_cols
    return df.select([
        F.when(F.col(c) == F.lit(marker), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in targets else F.col(c)
        for c in df.columns
    ])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Treat floating NaN as missing, as pandas' isnull does."""
    float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    return df.select([
        F.when(F.isnan(F.col(c)), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in float_cols else F.col(c)
        for c in df.columns
    ])


def class_filter(df: DataFrame, value: str, target: str = schemas.TARGET) -> DataFrame:
    """Rows whose target equals ``value`` exactly; a null target never matches."""
    return df.where(F.col(target) == F.lit(value))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.NumericType, T.BooleanType))


def column_roles(schema: T.StructType, id_col: str, split_col: str | None, target: str) -> list[tuple]:
    """(column_name, position, data_type, role) for every column of ``schema``.

    Named columns get 'id', 'split' or 'target'; other string columns are
    'categorical' and numeric or boolean columns 'numeric'. Any other type is
    an error naming the column.
    """
    rows = []
    for pos, f in enumerate(schema.fields, start=1):
        if f.name == id_col:
            role = "id"
        elif split_col is not None and f.name == split_col:
            role = "split"
        elif f.name == target:
            role = "target"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        elif is_numeric_type(f.dataType):
            role = "numeric"
        else:
            raise TypeError(f"column {f.name!r} has unsupported type {f.dataType.simpleString()}")
        rows.append((f.name, pos, f.dataType.simpleString(), role))
    return rows


def select_by_role(spark: SparkSession, df: DataFrame, id_col: str, split_col: str | None,
                   target: str) -> DataFrame:
    """The role table of ``df``'s schema; no values are read."""
    return spark.createDataFrame(
        column_roles(df.schema, id_col, split_col, target),
        "column_name string, position int, data_type string, role string")


def null_count_columns(df: DataFrame, columns=None) -> list:
    """One aggregate expression per column counting null (or NaN) cells."""
    cols = columns or df.columns
    exprs = []
    for c in cols:
        dt = df.schema[c].dataType
        missing = F.col(c).isNull()
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(F.col(c))
        exprs.append(F.count_if(missing).alias(c))
    return exprs


def long_format(wide: DataFrame, name_col: str, value_col: str, columns: list[str]) -> DataFrame:
    """One row per column of a one-row aggregate: (name, value), in column order."""
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in columns
    ])))


def complete_columns(df: DataFrame, exclude=(schemas.TARGET,)) -> DataFrame:
    """column_name, null_count, complete for every column except ``exclude``.

    One aggregate pass counts every column's nulls at once.
    """
    cols = [c for c in df.columns if c not in set(exclude)]
    counts = long_format(df.agg(*null_count_columns(df, cols)), "column_name", "null_count", cols)
    return counts.select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                         (F.col("null_count") == 0).alias("complete"))
