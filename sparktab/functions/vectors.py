"""Conversions between ML vectors and plain arrays, and probability extraction."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, functions as F


def densify(vector_col) -> Column:
    """Every slot of a (possibly sparse) vector as an array<double>."""
    c = F.col(vector_col) if isinstance(vector_col, str) else vector_col
    return vector_to_array(c, "float64")


def to_vector(array_col) -> Column:
    """An array<double> as a dense ML vector, for estimators."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return array_to_vector(c)


def sparse_entries(vector_col) -> Column:
    """The slots of a vector that are not zero: array<struct<slot int, value double>>, ascending, in either storage form."""
    stored = F.unwrap_udt(F.col(vector_col) if isinstance(vector_col, str) else vector_col)
    every = F.sequence(F.lit(0), F.size(stored["values"]) - 1)
    slots = F.coalesce(stored["indices"], F.when(F.size(stored["values"]) > 0, every).otherwise(F.array().cast("array<int>")))
    entry = lambda slot, value: F.struct(slot.alias("slot"), value.alias("value"))
    return F.filter(F.zip_with(slots, stored["values"], entry), lambda e: e["value"] != 0)


def class_probability(prob_col, cls: int = 1) -> Column:
    """P(class ``cls``) from an array or vector probability column.

    Null when the value is null or too short.
    """
    c = F.col(prob_col) if isinstance(prob_col, str) else prob_col
    return F.try_element_at(c, F.lit(cls + 1))


def vector_class_probability(prob_col, cls: int = 1) -> Column:
    c = F.col(prob_col) if isinstance(prob_col, str) else prob_col
    return F.try_element_at(vector_to_array(c), F.lit(cls + 1))


def bracketed_text(array_col) -> Column:
    """'[v0,v1,...]' with no spaces: the text form of a feature vector in CSV output."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: x.cast("string")), ","), F.lit("]"))


def parse_bracketed(text_col) -> Column:
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    inner = F.regexp_replace(c, r"^\[|\]$", "")
    return F.when(inner == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split(inner, ","), lambda x: x.cast("double")))
