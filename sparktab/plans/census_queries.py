"""Jobs over the raw survey table: scanning, cleaning, profiling, splitting, merging.

Each function takes a Spark session and the folder holding the tables and
returns the job's result as a DataFrame; jobs that persist output also take
or derive an output folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sparktab import schemas
from sparktab.config import scratch_path
from sparktab.operators import clean, modes, profile, split, versions
from sparktab.sources import tables, versioned

FILL_COLUMNS = ["workclass", "occupation", "native_country", "age", "hours_per_week"]
STRING_COLUMNS = [f.name for f in schemas.CENSUS_RECORDS.fields if isinstance(f.dataType, T.StringType)]


def census_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored survey row with its declared column types."""
    return tables.census_records(spark, base_dir)


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns 5-19 take the workflow's names by position; values untouched."""
    return clean.rename_by_position(census_scan(spark, base_dir), schemas.WORKFLOW_FIELDS, start=4)


def sentinel_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """String cells exactly equal to '?' become null."""
    return clean.sentinel_to_null(census_scan(spark, base_dir))


def class_filter(spark: SparkSession, base_dir: str, value: str = schemas.POSITIVE_CLASS) -> DataFrame:
    """Stored rows whose income equals ``value`` exactly."""
    return clean.class_filter(census_scan(spark, base_dir), value)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null cells per column after the '?' marker becomes null."""
    return profile.null_counts(sentinel_to_null(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-null count of every raw column, with the row count."""
    return profile.table_profile(census_scan(spark, base_dir))


def complete_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey fields (income aside) and whether they hold no missing value."""
    df = sentinel_to_null(spark, base_dir)
    fields = [c for c in df.columns[4:] if c != schemas.TARGET]
    return clean.complete_columns(df.select(*fields), exclude=())


def group_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mode of each fillable column within each delivery batch."""
    df = sentinel_to_null(spark, base_dir)
    return modes.group_modes(df, ["batch_id"], FILL_COLUMNS, suffix="_mode")


def group_mode_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls filled from the batch's mode, else the table-wide mode."""
    df = sentinel_to_null(spark, base_dir)
    return modes.fill_from_group_modes(df, ["batch_id"], FILL_COLUMNS)


def preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows by record_id, received_at, then every other column."""
    df = census_scan(spark, base_dir)
    order = ["record_id", "received_at"] + [c for c in df.columns if c not in ("record_id", "received_at")]
    return profile.preview(df, order, n)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the two income classes, cut 80/20 into train and test alike in each class and for each set of missing fields."""
    df = census_scan(spark, base_dir)
    return split.stratified_split(df, None, classes=schemas.CLASSES, within=split.missing_pattern(df, FILL_COLUMNS))


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parts of the two classes recombined, repeats kept; rows of neither class belong to no part."""
    df = census_scan(spark, base_dir)
    income = F.col(schemas.TARGET)
    parts = [df.where(income == c) for c in schemas.CLASSES]
    return split.union_all(parts)


def split_class_null_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and missing values per class in each split of the stratified cut."""
    df = clean.sentinel_to_null(stratified_split(spark, base_dir))
    return df.groupBy("split", schemas.TARGET).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in FILL_COLUMNS])


def batch_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each delivered batch."""
    return profile.batch_quality(census_scan(spark, base_dir))


def approx_category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values of each text column."""
    return profile.approx_distinct(census_scan(spark, base_dir), STRING_COLUMNS)


def merge_census(spark: SparkSession, delivery: DataFrame, table_dir: str) -> dict:
    """Merge one delivery into the written current table under ``table_dir``.

    The stored state is the latest rows per record_id: the current table
    (one version each) and the quarantine (record_ids whose latest arrival
    holds different rows). Merging recomputes the latest rows of the previous
    state plus the delivery, which gives the same table for the same input
    in any split into deliveries, and changes nothing on a re-run.
    """
    cur_path, q_path = f"{table_dir}/current", f"{table_dir}/quarantine"
    prev = versioned.latest_version(spark, cur_path)
    cols = delivery.columns
    state = delivery
    if prev is not None:
        old_cur = versioned.read_version(spark, cur_path, prev)
        old_q = versioned.read_version(spark, q_path, prev).select(*cols)
        state = old_cur.select(*cols).unionByName(old_q).unionByName(delivery)
    current, conflicts = versions.latest_versions(state, "record_id", "received_at")
    nxt = 0 if prev is None else prev + 1
    versioned.write_version(conflicts, q_path, nxt)
    versioned.write_version(current, cur_path, nxt)
    return {"version": nxt, "current": cur_path, "quarantine": q_path}


def census_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every survey row into a current table, one version per record_id."""
    table_dir = table_dir or scratch_path(spark, "census-current")
    merge_census(spark, census_scan(spark, base_dir), table_dir)
    return versioned.read_version(spark, f"{table_dir}/current")


def clean_current(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current versions into valid-target rows (workflow names) and bad targets."""
    ok = F.coalesce(F.col(schemas.TARGET).isin(*schemas.CLASSES), F.lit(False))
    good = clean.to_workflow_names(current.where(ok)).select(
        "record_id", "received_at", *schemas.WORKFLOW_FIELDS)
    bad = current.where(~ok).withColumn("reason", F.lit("bad_target"))
    return good, bad


def ingest_census(spark: SparkSession, rows: DataFrame, out_dir: str) -> dict:
    """Current version per record, bad targets and conflicts quarantined, clean table written.

    Output folders are overwritten as a whole, so a re-run gives the same rows.
    """
    current, conflicts = versions.latest_versions(rows, "record_id", "received_at", stored=True)
    good, bad = clean_current(current)
    quarantine = bad.unionByName(conflicts)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}


def census_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declared-schema load, current versions, quarantine, written clean table."""
    out_dir = out_dir or scratch_path(spark, "census-ingest")
    paths = ingest_census(spark, census_scan(spark, base_dir), out_dir)
    return spark.read.parquet(paths["clean"])


def current_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every non-conflicting record_id, all raw columns."""
    current, _ = versions.latest_versions(census_scan(spark, base_dir), "record_id", "received_at")
    return current


# SQL statements of the same results, for checking against an independent engine
# over the same tables (views named after the tables).
_CENSUS_COLS = [f.name for f in schemas.CENSUS_RECORDS.fields]
_STRING_SQL = set(STRING_COLUMNS)


def _nullif_marker(c: str) -> str:
    return f"CASE WHEN {c} = '?' THEN NULL ELSE {c} END AS {c}" if c in _STRING_SQL else c


CENSUS_SCAN_SQL = "SELECT * FROM census_records"

RENAME_COLUMNS_SQL = ("SELECT record_id, batch_id, interviewed_at, received_at, "
                      + ", ".join(f"{a} AS {b}" for a, b in zip(_CENSUS_COLS[4:], schemas.WORKFLOW_FIELDS))
                      + " FROM census_records")

SENTINEL_TO_NULL_SQL = "SELECT " + ", ".join(_nullif_marker(c) for c in _CENSUS_COLS) + " FROM census_records"

CLASS_FILTER_SQL = "SELECT * FROM census_records WHERE income = '>50K'"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {c} = '?'" if c in _STRING_SQL else "") + ") AS BIGINT) AS null_count FROM census_records"
    for c in _CENSUS_COLS)

COMPLETE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {c} = '?'" if c in _STRING_SQL else "") + ") AS BIGINT) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR {c} = '?'" if c in _STRING_SQL else "")
    + ") = 0 AS complete FROM census_records"
    for c in _CENSUS_COLS[4:-1])

GROUP_MODE_SQL = ("WITH c AS (SELECT " + ", ".join(_nullif_marker(c) for c in ["batch_id"] + FILL_COLUMNS)
                  + " FROM census_records), b AS (SELECT DISTINCT batch_id FROM c) SELECT b.batch_id, "
                  + ", ".join(f"(SELECT {c} FROM c WHERE c.batch_id = b.batch_id AND {c} IS NOT NULL "
                              f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}_mode" for c in FILL_COLUMNS)
                  + " FROM b")

GROUP_MODE_FILL_SQL = (
    "WITH c AS (SELECT " + ", ".join(_nullif_marker(c) for c in _CENSUS_COLS) + " FROM census_records), "
    "m AS (" + GROUP_MODE_SQL + "), "
    "g AS (SELECT " + ", ".join(f"(SELECT {c} FROM c WHERE {c} IS NOT NULL GROUP BY {c} "
                                f"ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}_g" for c in FILL_COLUMNS) + ") "
    "SELECT " + ", ".join(f"coalesce(c.{c}, m.{c}_mode, g.{c}_g) AS {c}" if c in FILL_COLUMNS else f"c.{c}"
                          for c in _CENSUS_COLS)
    + " FROM c LEFT JOIN m ON c.batch_id = m.batch_id CROSS JOIN g")

PREVIEW_SQL = ("SELECT * FROM census_records ORDER BY record_id NULLS FIRST, received_at NULLS FIRST, "
               + ", ".join(f"{c} NULLS FIRST" for c in _CENSUS_COLS if c not in ("record_id", "received_at"))
               + " LIMIT 20")

UNION_ALL_SQL = "SELECT * FROM census_records WHERE income IN ('>50K', '<=50K')"

BATCH_QUALITY_REPORT_SQL = (
    "WITH r AS (SELECT *, "
    + " + ".join(f"CASE WHEN {c} = '?' THEN 1 ELSE 0 END" for c in STRING_COLUMNS) + " AS q, "
    + " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in _CENSUS_COLS) + " AS n, "
    "CASE WHEN income IN ('>50K', '<=50K') THEN 0 ELSE 1 END AS b FROM census_records) "
    "SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count, "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM census_records d WHERE d.batch_id = r.batch_id)) AS BIGINT) AS distinct_rows, "
    "CAST(count(DISTINCT record_id) AS BIGINT) AS distinct_records, CAST(sum(q) AS BIGINT) AS question_cells, "
    "CAST(sum(n) AS BIGINT) AS null_cells, CAST(sum(b) AS BIGINT) AS bad_target_rows, "
    "min(received_at) AS first_received, max(received_at) AS last_received, "
    "CAST(max(floor((epoch_us(received_at) - epoch_us(interviewed_at)) / 1000000.0)) AS BIGINT) AS max_delay_seconds "
    "FROM r GROUP BY batch_id")

_LATEST_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM census_records), "
    "l AS (SELECT record_id, max(received_at) AS t FROM d GROUP BY record_id), "
    "c AS (SELECT d.* FROM d JOIN l ON d.record_id = l.record_id AND d.received_at = l.t), "
    "ok AS (SELECT record_id FROM c GROUP BY record_id HAVING count(*) = 1) "
)

CENSUS_UPSERT_SQL = _LATEST_SQL + "SELECT c.* FROM c JOIN ok USING (record_id)"

CENSUS_INGEST_SQL = (_LATEST_SQL + "SELECT record_id, received_at, "
                     + ", ".join(f"{a} AS {b}" for a, b in zip(_CENSUS_COLS[4:], schemas.WORKFLOW_FIELDS))
                     + " FROM c JOIN ok USING (record_id) WHERE income IN ('>50K', '<=50K')")
