"""IP ranges behind many anonymous changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.text import IPV4_PATTERN, is_ip_address
from changeflow.plans.common import events_table

#: Least share of all anonymous changes for a listed range, and the widest ranges of both kinds, in bits.
LEAST_SHARE, WIDEST = 0.01, {4: 16, 6: 19}

LISTED_SCHEMA = "ip_range string, own_changes long, all_changes long, addresses long"


def address_bits(address: Column) -> Column:
    """An IP address as its 32 or 128 binary digits, however it is written."""

    def digits(parts: Column, base: int, width: int) -> Column:
        return F.array_join(F.transform(parts, lambda x: F.lpad(F.conv(x, base, 2), width, "0")), "")

    halves = F.split(address, "::")

    def groups(half: int) -> Column:
        return F.filter(F.split(F.coalesce(F.get(halves, F.lit(half)), F.lit("")), ":"), lambda x: x != "")

    zeros = F.array_repeat(F.lit("0"), 8 - F.size(groups(0)) - F.size(groups(1)))
    long = digits(F.concat(groups(0), zeros, groups(1)), 16, 16)
    return F.when(address.rlike(IPV4_PATTERN), digits(F.split(address, "\\."), 10, 8)).otherwise(long)


def written(kind: int, prefix: str) -> str:
    """A range as its lowest address and number of bits."""
    bits = prefix.ljust(32 if kind == 4 else 128, "0")
    step = 8 if kind == 4 else 16
    parts = [int(bits[i : i + step], 2) for i in range(0, len(bits), step)]
    lowest = ".".join(map(str, parts)) if kind == 4 else ":".join(f"{p:X}" for p in parts)
    return f"{lowest}/{len(prefix)}"


def busy_address_ranges(events: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The smallest ranges that hold ``least_share`` of all anonymous changes beyond their listed parts.

    Every range with so many changes is counted on the cluster. For each number
    of bits at most 1 / ``least_share`` ranges can have them, so these few
    thousand are collected and settled from the longest prefix to the shortest.
    """
    addresses = events.where(is_ip_address("user")).groupBy(address_bits(F.col("user")).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    addresses = addresses.withColumn("kind", F.when(F.length("bits") == 32, 4).otherwise(6))
    least = (addresses.agg(F.sum("n")).first()[0] or 0) * least_share

    # Only what lies in a busy range of the widest kind can lie in a busy smaller one.
    widest = F.when(F.col("kind") == 4, WIDEST[4]).otherwise(WIDEST[6])
    addresses = addresses.withColumn("wide", F.substring("bits", F.lit(1), widest))
    wide = addresses.groupBy("kind", "wide").agg(F.sum("n").alias("total")).where(F.col("total") >= least).select("kind", "wide")
    length = F.explode(F.sequence(widest, F.length("bits"))).alias("length")
    prefixes = addresses.join(F.broadcast(wide), ["kind", "wide"]).select("kind", "bits", "n", length)
    ranges = prefixes.groupBy("kind", F.substring("bits", F.lit(1), F.col("length")).alias("prefix"))
    busy = ranges.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("addresses")).where(F.col("n") >= least)

    listed, explained = [], {}
    for r in sorted(busy.collect(), key=lambda r: -len(r.prefix)):
        own = r.n - explained.get((r.kind, r.prefix), 0)
        if own >= least:
            listed.append((written(r.kind, r.prefix), own, r.n, r.addresses))
            for size in range(WIDEST[r.kind], len(r.prefix)):
                wider = r.kind, r.prefix[:size]
                explained[wider] = explained.get(wider, 0) + own
    return events.sparkSession.createDataFrame(listed, LISTED_SCHEMA)


def busy_address_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busy_address_ranges(events_table(spark, tables_dir))
