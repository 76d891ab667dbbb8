import pytest
from pyspark.sql import functions as F

from sparktab import schemas
from sparktab.operators import clean, ranking, split
from sparktab.plans import census_queries as cq
from tests.oracle import assert_matches


@pytest.mark.parametrize("name,sql", [
    ("null_counts", cq.NULL_COUNTS_SQL),
    ("complete_columns", cq.COMPLETE_COLUMNS_SQL),
    ("class_filter", cq.CLASS_FILTER_SQL),
    ("group_mode", cq.GROUP_MODE_SQL),
    ("group_mode_fill", cq.GROUP_MODE_FILL_SQL),
    ("preview", cq.PREVIEW_SQL),
    ("batch_quality_report", cq.BATCH_QUALITY_REPORT_SQL),
    ("census_upsert", cq.CENSUS_UPSERT_SQL),
    ("census_ingest", cq.CENSUS_INGEST_SQL),
    ("rename_columns", cq.RENAME_COLUMNS_SQL),
])
def test_matches_sql(spark, odd, name, sql):
    assert_matches(getattr(cq, name)(spark, odd), odd, sql)


def test_sentinel_whole_cell_only(spark):
    df = spark.createDataFrame([("?",), (" ?",), ("a?",), ("??",), (None,)], "s string")
    out = [r.s for r in clean.sentinel_to_null(df).collect()]
    assert out == [None, " ?", "a?", "??", None]
    again = [r.s for r in clean.sentinel_to_null(clean.sentinel_to_null(df)).collect()]
    assert again == out


def test_stratified_split_exact_and_repeatable(spark, sf001):
    df = cq.census_scan(spark, sf001)
    a = split.stratified_split(df, None, classes=schemas.CLASSES)
    counts = {(r.income, r.split): r["count"] for r in a.groupBy("income", "split").count().collect()}
    for c in schemas.CLASSES:
        n = counts[(c, "train")] + counts[(c, "test")]
        assert abs(counts[(c, "train")] - round(0.8 * n)) <= 1
    assert counts.keys() == {(c, s) for c in schemas.CLASSES for s in ("train", "test")}
    b = split.stratified_split(df.repartition(7), None, classes=schemas.CLASSES)
    key = F.xxhash64(*df.columns)
    left = a.select(key.alias("h"), "split").groupBy("h", "split").count()
    right = b.select(key.alias("h"), "split").groupBy("h", "split").count()
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_split_keeps_equal_rows_together_and_moves_no_rows(spark, capsys):
    rows = [(i % 50 if i < 400 else i, "high" if i % 3 else "low", None if i % 7 else "x") for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, t string, v string")
    out = split.stratified_split(df, None, target="t")
    assert out.groupBy("id", "t", "v").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    for r in out.groupBy("t").agg(F.avg((F.col("split") == "train").cast("int")).alias("share")).collect():
        assert abs(r.share - 0.8) < 0.005
    out.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("tables", ["sf001", "odd", "sf0001"])
def test_missing_values_are_split_in_proportion(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = {(r.split, r.income): r for r in cq.split_class_null_summary(spark, base).collect()}
    assert len(rows) == 4
    for income in schemas.CLASSES:
        for column in ["row_count", *(f"{c}_nulls" for c in cq.FILL_COLUMNS)]:
            train, test = rows["train", income][column], rows["test", income][column]
            assert abs(train - 0.8 * (train + test)) <= 0.01 * 0.8 * (train + test) + 5, (income, column)


def test_hash_cut_is_found_among_close_hashes(spark):
    """Hashes so close together that the first histograms hold them all in one bucket."""
    hashes = spark.range(100_000).selectExpr("'a' as stratum", "id % 2 as part", "(1L << 40) + id * id as hash")
    for stratum, part, cut in ranking.hash_cuts(hashes, 0.3, tolerance=0):
        assert hashes.where(f"part = {part} and hash <= {cut}").count() == 15_000
    assert ranking.hash_cuts(hashes.limit(0), 0.3) == []


def test_rows_outside_classes_are_dropped(spark):
    df = spark.createDataFrame([(1, "high"), (2, "low"), (3, "other"), (4, None)], "id long, t string")
    out = split.stratified_split(df, "id", target="t", classes=["high", "low"])
    assert sorted(r.id for r in out.collect()) == [1, 2]
