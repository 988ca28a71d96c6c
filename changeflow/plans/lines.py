"""Analyses over a JSON-lines file of bare events.

* reading it with the fixed event schema, one row per non-blank line;
* quarantining the non-blank lines that are not one JSON object;
* the batch test mode of the live job: the file read with schema inference,
  then the per-server count and the windowed analyses;
* reporting the inferred schema with how many rows fill each field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json import is_json_object, strip_bom
from changeflow.operators.decode import decode_lines
from changeflow.plans import analyses
from changeflow.session import run_dir
from changeflow.sources.lines import is_blank, read_json_inferred, read_lines_table, write_lines


def json_lines_scan(lines: DataFrame) -> DataFrame:
    """Non-blank lines decoded with the fixed event schema (all NULL for a line that is not one object)."""
    ev = decode_lines(lines.where(~is_blank()), keep=["line_id"])
    return ev.select(
        "line_id",
        "id",
        "type",
        "namespace",
        "title",
        "timestamp",
        "user",
        "bot",
        "server_name",
        F.col("length.old").alias("length_old"),
        F.col("length.new").alias("length_new"),
        F.col("meta.id").alias("meta_id"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not hold exactly one JSON object, text unchanged."""
    ok = F.coalesce(is_json_object(strip_bom(F.col("line"))), F.lit(False))
    return lines.where(~is_blank() & ~ok).select("line_id", "line")


def json_lines_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines_scan(read_lines_table(spark, tables_dir))


def malformed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines written to a quarantine folder, as a reader of it sees them."""
    folder = f"{run_dir(spark, 'malformed_lines')}/quarantine"
    malformed_lines(read_lines_table(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def inferred_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines laid out as a JSON-lines file and read back with schema inference."""
    path = write_lines(read_lines_table(spark, tables_dir).select("line"), f"{run_dir(spark, 'lines')}/events.jsonl")
    return read_json_inferred(spark, path)


def lines_changes_by_server_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.changes_by_server(_as_text(inferred_events(spark, tables_dir), "server_name"))


def _as_text(df: DataFrame, column: str) -> DataFrame:
    if column not in df.columns:
        return df.withColumn(column, F.lit(None).cast("string"))
    return df.withColumn(column, F.col(column).cast("string"))


def _coerce(df: DataFrame, column: str, dtype: T.DataType) -> DataFrame:
    """Bring an inferred column to the type an analysis expects (NULL where it does not convert)."""
    if column not in df.columns:
        return df.withColumn(column, F.lit(None).cast(dtype))
    return df.withColumn(column, F.col(column).try_cast(dtype))


_ANALYSIS_COLUMNS = {
    "timestamp": T.LongType(),
    "bot": T.BooleanType(),
    "user": T.StringType(),
    "type": T.StringType(),
    "server_name": T.StringType(),
}


def analysis_columns(events: DataFrame) -> DataFrame:
    """Inferred events with the columns that the analyses use in the types they expect; what doesn't convert is NULL."""
    df = events
    for name, dtype in _ANALYSIS_COLUMNS.items():
        df = _coerce(df, name, dtype)
    if "length" in df.columns and isinstance(df.schema["length"].dataType, T.StructType):
        length_fields = set(df.schema["length"].dataType.fieldNames())
        old = F.col("length.old") if "old" in length_fields else F.lit(None)
        new = F.col("length.new") if "new" in length_fields else F.lit(None)
        df = df.withColumn(
            "length",
            F.when(
                F.col("length").isNotNull(),
                F.struct(old.try_cast("int").alias("old"), new.try_cast("int").alias("new")),
            ),
        )
    else:
        df = df.withColumn("length", F.lit(None).cast("struct<old:int,new:int>"))
    return df


def window_analyses(events: DataFrame) -> DataFrame:
    """The per-minute, per-type, per-user and sliding-window analyses as one long table.

    Columns: analysis, window_start, window_end, key, value. The per-type
    count has no window; the per-user count keys by user name.
    """
    df = analysis_columns(events)
    per_minute = analyses.changes_per_minute(df).select(
        F.lit("changes_per_minute").alias("analysis"),
        F.col("minute_start").alias("window_start"),
        F.col("minute_end").alias("window_end"),
        F.lit(None).cast("string").alias("key"),
        F.col("edits_per_minute").cast("double").alias("value"),
    )
    per_type = analyses.changes_by_type(df, sort=False).select(
        F.lit("changes_by_type").alias("analysis"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        F.col("type").alias("key"),
        F.col("count").cast("double").alias("value"),
    )
    per_user = analyses.user_activity(df, sort=False).select(
        F.lit("user_activity").alias("analysis"),
        "window_start",
        "window_end",
        F.col("user").alias("key"),
        F.col("activity_count").cast("double").alias("value"),
    )
    sliding = analyses.avg_size_change(df).select(
        F.lit("avg_size_change").alias("analysis"),
        "window_start",
        "window_end",
        F.lit(None).cast("string").alias("key"),
        F.col("avg_delta_length").alias("value"),
    )
    return per_minute.unionByName(per_type).unionByName(per_user).unionByName(sliding)


def lines_window_analyses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_analyses(inferred_events(spark, tables_dir))


def _leaves(dtype: T.DataType, prefix: str):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            yield from _leaves(f.dataType, path)
    else:
        yield prefix, dtype


def schema_report(events: DataFrame) -> DataFrame:
    """Inferred field paths with their types and the number of rows holding a value."""
    leaves = list(_leaves(events.schema, ""))

    def ref(path: str):
        return F.col(".".join(f"`{p}`" for p in path.split(".")))

    counts = events.agg(*[F.count(ref(p)).alias(f"c{i}") for i, (p, _) in enumerate(leaves)])
    rows = ", ".join(f"'{p}', '{t.simpleString()}', c{i}" for i, (p, t) in enumerate(leaves))
    return counts.select(F.expr(f"stack({len(leaves)}, {rows}) AS (path, data_type, non_null_rows)"))


def lines_schema_inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_report(inferred_events(spark, tables_dir))


# The same results stated in SQL (DuckDB dialect); the tests compare them.

# A line decodes when it is one JSON object once a leading byte-order mark
# and surrounding white space are removed.
JSON_LINES_SCAN_SQL = """
WITH l AS (
  SELECT line_id, regexp_replace(line, '^\\x{FEFF}', '') AS t FROM event_lines
  WHERE NOT regexp_full_match(line, '\\s*')
), d AS (SELECT line_id, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS d FROM l)
SELECT line_id,
       CASE WHEN json_type(d, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(d, '$.type') = 'VARCHAR' THEN json_extract_string(d, '$.type') END AS type,
       CASE WHEN json_type(d, '$.namespace') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.namespace') AS INTEGER) END AS namespace,
       CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END AS title,
       CASE WHEN json_type(d, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.timestamp') AS BIGINT) END AS "timestamp",
       CASE WHEN json_type(d, '$.user') = 'VARCHAR' THEN json_extract_string(d, '$.user') END AS "user",
       CASE WHEN json_type(d, '$.bot') = 'BOOLEAN' THEN json_extract(d, '$.bot')::BOOLEAN END AS bot,
       CASE WHEN json_type(d, '$.server_name') = 'VARCHAR' THEN json_extract_string(d, '$.server_name') END AS server_name,
       CASE WHEN json_type(d, '$.length.old') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.length.old') AS INTEGER) END AS length_old,
       CASE WHEN json_type(d, '$.length.new') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.length.new') AS INTEGER) END AS length_new,
       CASE WHEN json_type(d, '$.meta.id') = 'VARCHAR' THEN json_extract_string(d, '$.meta.id') END AS meta_id
FROM d
"""
