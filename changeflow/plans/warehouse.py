"""A small warehouse of the change feed: events, the users, pages and servers they link to, and a quarantine.

The tables are Parquet folders under one root. Each load adds what is new and
touches nothing that is there, so a load that failed or is repeated can simply
run again. One load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.feed import DECODED_EVENTS_SQL, decode_or_quarantine, feed_records
from changeflow.schema import EVENT_SCHEMA
from changeflow.session import run_dir

#: Identifies a feed record.
POSITION = ["topic", "partition", "offset"]

#: Tables that events link to: the key's name, and the event columns whose distinct values are the rows.
MEMBERS = {
    "users": ("user_key", ["user"]),
    "servers": ("server_key", ["server_name"]),
    "pages": ("page_key", ["server_name", "title"]),
}

_RECORD = "topic string, partition int, offset bigint, record_time timestamp"
_SCHEMAS = {
    "quarantine": f"{_RECORD}, reason string, raw binary",
    **{name: ", ".join([f"{key} bigint", *(f"{c} string" for c in columns)]) for name, (key, columns) in MEMBERS.items()},
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the warehouse, created empty where it is missing."""
    path = f"{root}/{name}"
    if name == "events":
        empty = spark.createDataFrame([], f"{_RECORD}, {', '.join(f'{key} bigint' for key, _ in MEMBERS.values())}")
        empty = empty.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields))
    else:
        empty = spark.createDataFrame([], _SCHEMAS[name])
    empty.write.mode("ignore").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def present(columns: list[str]) -> Column:
    """True where no column is NULL."""
    return F.forall(F.array(*columns), lambda value: value.isNotNull())


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row for each ``meta.id``: its earliest record, then the smallest partition, offset and topic.

    Copies are reduced in each task before the shuffle.
    """
    order = F.struct("record_time", "partition", "offset", "topic")
    return events.groupBy("meta.id").agg(F.min_by(F.struct(*events.columns), order).alias("first")).select("first.*")


def add_members(values: DataFrame, known: DataFrame, key: str, path: str) -> None:
    """Append the distinct rows of ``values`` that ``known`` lacks, under keys above all known ones.

    Keys are unique but have gaps: each task of a load numbers its rows in a
    range of its own. There is room for a million loads of a thousand tasks.
    """
    last = known.agg(F.max(key)).first()[0]
    new = values.distinct().join(known, values.columns, "left_anti")
    numbers = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    new.select(numbers.alias(key), *values.columns).write.mode("append").parquet(path)


def load_warehouse(records: DataFrame, root: str) -> None:
    """Add feed records to the warehouse under ``root``, which may not exist yet.

    Records that hold no event, or one without a ``meta.id``, go to the
    quarantine with their value and the reason. Each other event is stored
    once; of a ``meta.id`` that an earlier load brought, that event stays.
    Members are written before the events that link to them, and the load
    fails before it adds events if one of their keys is missing.
    """
    spark = records.sparkSession
    known = {name: table(spark, root, name) for name in ("quarantine", "events", *MEMBERS)}
    staged = run_dir(spark, "warehouse_load")
    events, rejected = decode_or_quarantine(
        records.withColumnRenamed("timestamp", "record_time"), f"{staged}/records", [*POSITION, "record_time"], need_id=True
    )
    rejected.join(known["quarantine"], POSITION, "left_anti").write.mode("append").parquet(f"{root}/quarantine")

    stored = known["events"].select(F.col("meta.id").alias("stored_id"))
    new = first_deliveries(events).join(stored, F.col("meta.id") == F.col("stored_id"), "left_anti")
    new.write.parquet(f"{staged}/events")
    linked = new = spark.read.schema(new.schema).parquet(f"{staged}/events")
    for name, (key, columns) in MEMBERS.items():
        add_members(new.select(*columns).where(present(columns)), known[name], key, f"{root}/{name}")
        linked = linked.join(table(spark, root, name), columns, "left")
        lost = present(columns) & F.col(key).isNull()
        linked = linked.withColumn(key, F.when(lost, F.raise_error(F.lit(f"an event has no row in {name}"))).otherwise(F.col(key)))
    linked.select(*known["events"].columns).write.mode("append").parquet(f"{root}/events")


def warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, table_rows, linked_events) for each table; reading it fails unless each key of an event has exactly one row."""
    events = table(spark, root, "events")
    counts = [
        table(spark, root, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("table_rows"), F.lit(None).cast("long").alias("linked_events")
        )
        for name in ("quarantine", "events")
    ]
    for name, (key, _) in MEMBERS.items():
        links = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("links"))
        rows = table(spark, root, name).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        broken = F.count_if(F.col("links").isNotNull() & (F.coalesce("rows", F.lit(0)) != 1))
        total = links.join(rows, key, "full").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("table_rows"),
            F.coalesce(F.sum("links"), F.lit(0)).alias("linked_events"),
            broken.alias("broken"),
        )
        problem = F.raise_error(F.concat(F.col("broken").cast("string"), F.lit(f" keys of events do not have one row in {name}")))
        linked = F.when(F.col("broken") > 0, problem.cast("long")).otherwise(F.col("linked_events"))
        counts.append(total.select(F.lit(name).alias("table_name"), "table_rows", linked.alias("linked_events")))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def feed_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed export into a new warehouse and describe its tables."""
    root = f"{run_dir(spark, 'feed_warehouse')}/warehouse"
    load_warehouse(feed_records(spark, tables_dir), root)
    return warehouse_summary(spark, root)


# The same result stated in SQL (DuckDB dialect); the tests compare them.

FEED_WAREHOUSE_SQL = DECODED_EVENTS_SQL + """
, kept AS (
  SELECT * FROM events WHERE meta_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meta_id ORDER BY record_time, "partition", "offset") = 1
), page AS (
  SELECT server_name, title FROM kept WHERE server_name IS NOT NULL AND title IS NOT NULL
)
SELECT 'quarantine' AS table_name, count(*) AS table_rows, NULL::BIGINT AS linked_events FROM events WHERE meta_id IS NULL
UNION ALL SELECT 'events', count(*), NULL FROM kept
UNION ALL SELECT 'users', count(DISTINCT "user"), count("user") FROM kept
UNION ALL SELECT 'servers', count(DISTINCT server_name), count(server_name) FROM kept
UNION ALL SELECT 'pages', count(DISTINCT (server_name, title)), count(*) FROM page
"""
