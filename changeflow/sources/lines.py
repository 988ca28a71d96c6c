"""JSON-lines files of bare events.

The table form keeps one row per line (``line_id``, ``line``). The file form
is what the batch test mode of the live job reads with schema inference;
``write_lines`` lays a table of lines out as such a file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from changeflow.functions.json import is_json_object, strip_bom
from changeflow.session import run_dir
from changeflow.sources.tables import read_table, spread

CORRUPT = "_corrupt_record"


def read_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "event_lines"))


def is_blank(line: str = "line") -> "F.Column":
    """Empty, or only white space."""
    return F.col(line).rlike("^\\s*$")


def write_lines(lines: DataFrame, path: str, text_col: str = "line") -> str:
    """Write each row's text as one line of a JSON-lines file set at ``path``."""
    lines.select(F.col(text_col).alias("value")).write.mode("overwrite").text(path)
    return path


def one_key_each(lines: DataFrame) -> DataFrame:
    """JSON objects as one object per key, so that none repeats a key."""
    entries = lines.select(F.explode(F.from_json(strip_bom("value"), "map<string, variant>")))
    return entries.select(F.to_json(F.create_map("key", "value")).alias("value"))


def without_case_variants(schema: StructType) -> StructType:
    """``schema`` with one of the fields whose names differ only in case, small letters first."""
    chosen = {f.name.lower(): f for f in sorted(schema.fields, key=lambda f: f.name)}
    return StructType(
        [
            StructField(f.name, without_case_variants(f.dataType) if isinstance(f.dataType, StructType) else f.dataType)
            for f in schema.fields
            if chosen[f.name.lower()] is f
        ]
    )


def inferred_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> StructType:
    """The schema of a JSON-lines file set, also where objects have repeated keys or keys that differ in case."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    reader = exact.read.option("samplingRatio", sampling_ratio)
    try:
        schema = reader.json(path).schema
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        folder = f"{run_dir(spark, 'keys')}/lines"
        one_key_each(exact.read.text(path)).write.text(folder)
        schema = reader.json(folder).schema
    schema = StructType([f for f in schema.fields if f.name != CORRUPT])
    return schema if spark.conf.get("spark.sql.caseSensitive") == "true" else without_case_variants(schema)


def read_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON lines, inferring the schema from the data.

    Lines that are not one complete JSON object become rows whose fields are
    all NULL, but for their text in ``_corrupt_record``; blank lines give no
    row. Of a key that an object repeats, the last value counts. Of keys that
    differ only in case, the one in small letters gives the column, unless the
    session tells cases apart. On very large inputs, ``sampling_ratio`` below 1
    bounds the inference pass.
    """
    schema = inferred_schema(spark, path, sampling_ratio)
    lines = spark.read.text(path).where(~is_blank("value"))
    text = strip_bom("value")
    event = F.when(is_json_object(text), F.from_json(text, schema))
    # A generator of its own keeps the parse from being copied into every column.
    parsed = lines.select("value", F.inline(F.array(F.struct(event.alias("event")))))
    fields = [F.col("event").getField(f.name).alias(f.name) for f in schema.fields]
    return parsed.select(*fields, F.when(F.col("event").isNull(), F.col("value")).alias(CORRUPT))
