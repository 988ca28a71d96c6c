"""Benchmark questions found in documents, also with other numbers, names and units.

Texts become templates: numbers, units and names are replaced by placeholders of
their type. At the start of a sentence a name can't be told from another word, so
every word there may be one. Windows of a few template words are matched by a hash
join, and the texts around them compared word by word. A question asked again with other values
mostly replaces each value by the same new one. Windows that go against a value's
commonest replacement don't count. A name stands for one person throughout: where
one turns into several, only windows without placeholders count.

Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.texts import saved, sized
from changeflow.sources.tables import read_table

#: Words in a window. Benchmark items with fewer words are too short to be told from chance.
WINDOW = 5

#: A window with fewer plain words than this, the rest being placeholders, is not searched for.
MIN_PLAIN = 3

#: Part of an item's windows that a document must hold.
MIN_COVERAGE = 0.5

#: Words of all items together that every executor can hold besides its work.
BROADCAST_WORDS = 1_000_000

#: A capitalised word behind a small letter, so not the start of a sentence nor text in capitals.
NAME = r"(?<=\p{Ll} )\p{Lu}\p{Ll}[\p{L}'-]*"
#: Any capitalised word, names at the start of a sentence included.
CAPITALISED = r"(?<!\p{L}['-]?)\p{Lu}\p{Ll}[\p{L}'-]*"

#: The same, and the first word of a sentence in small letters or capitals.
MAYBE_NAME = rf"{CAPITALISED}|(?<=(?:^|[.!?:][\"')]?\s{{1,3}})[\"'(]?)\p{{L}}[\p{{L}}'-]*"
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
UNIT = (
    r"(?<=<num> ?)(?:%|°C|°F|[kcm]?m|[km]?g|m?l|km/h|mph|miles?|meters?|metres?|feet|inch(?:es)?|pounds?|"
    r"seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?)(?![\p{L}\p{N}])"
)
PUNCTUATION = ".,;:!?\"'()[]{}*#_`|&$%-"


def tokens(text: Column) -> Column:
    """Words split at white space, without punctuation."""
    return F.split(F.translate(text, PUNCTUATION, ""), r"[\x20\x09-\x0D]+")


def template(text: Column, names: str) -> Column:
    """``text`` in small letters with placeholders, also for ``names``. The number of words stays the same."""
    numbered = F.regexp_replace(F.regexp_replace(text, names, "<name>"), NUMBER, "<num>")
    spaced = F.regexp_replace(numbered, UNIT, "<unit>")
    return F.lower(spaced)


def windows(texts: DataFrame) -> DataFrame:
    """(id, place, key): the hash of every window of template words in (id, words) rows."""
    last = F.size("words") - WINDOW
    keys = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    return texts.select("id", F.posexplode(F.when(last >= 0, keys)).alias("place", "key"))


def with_words(texts: DataFrame) -> DataFrame:
    """(id, words, open, capitalised, values): the words of three templates and, at the same places, the text's own.

    In ``words`` only sure names are replaced, in ``open`` all that may be one.
    """
    forms = {"words": NAME, "open": MAYBE_NAME, "capitalised": CAPITALISED}
    text = F.col("text")
    return texts.select("id", *(tokens(template(text, x)).alias(k) for k, x in forms.items()), tokens(text).alias("values"))


def plain_enough(texts: DataFrame) -> DataFrame:
    """(item_id, item_place, key): the windows in (id, words) rows that have at least MIN_PLAIN plain words."""
    plain = F.filter(F.slice("words", F.col("place") + 1, WINDOW), lambda w: ~F.startswith(w, F.lit("<")))
    found = windows(texts).join(texts, "id").where(F.size(plain) >= MIN_PLAIN)
    return found.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "key").distinct()


def consistent(compared: DataFrame) -> DataFrame:
    """``compared`` with only those ``places`` whose values are replaced as elsewhere in the match."""
    slot = "struct(p AS place, item_words[p] = '<name>' AS named, lower(item_values[p]) AS old, lower(values[p + shift]) AS new)"
    unsteady = "size(array_distinct({0}.old)) < size(array_distinct(transform({0}, s -> struct(s.old, s.new))))"
    # Of equally common replacements, the unchanged value comes first.
    counted = """transform(array_distinct(transform(slots, s -> struct(s.old, s.new))), c -> struct(
        size(filter(slots, s -> s.old = c.old AND s.new = c.new)) AS n, c.old = c.new AS kept, c.old AS old, c.new AS new))"""
    against = "filter(slots, s -> exists(counted, c -> c.old = s.old AND c.new = s.new AND exists(counted, d -> d.old = c.old AND d > c)))"
    return (
        compared.withColumn("covered", F.expr(f"array_distinct(flatten(transform(places, p -> sequence(p, p + {WINDOW - 1}))))"))
        .withColumn("slots", F.expr(f"transform(filter(covered, p -> contains(item_open[p], '<')), p -> {slot})"))
        .withColumn("names", F.expr("filter(slots, s -> s.named)"))
        .withColumn("counted", F.expr(f"CASE WHEN {unsteady.format('slots')} THEN {counted} END"))
        .withColumn(
            "wrong",
            F.expr(f"CASE WHEN {unsteady.format('names')} THEN filter(slots, s -> contains(item_words[s.place], '<')) WHEN counted IS NOT NULL THEN {against} END.place"),
        )
        .withColumn(
            "places",
            F.expr(f"if(wrong IS NULL, places, filter(places, p -> NOT exists(wrong, w -> w BETWEEN p AND p + {WINDOW - 1})))"),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, coverage) for each document that holds at least MIN_COVERAGE of an item's windows.

    Coverage counts the windows whose values are replaced consistently.
    NULL and empty texts on either side match nothing.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    items = saved(with_words(items.where("id IS NOT NULL").distinct()))

    item_windows = saved(plain_enough(items.select("id", "words")))
    sought = item_windows
    for form in ("open", "capitalised"):
        sought = sought.union(plain_enough(items.select("id", F.col(form).alias("words"))))

    # Windows of a text copied with its order kept have the same distance to those of the item.
    hits = windows(docs.select("id", tokens(template(F.col("text"), CAPITALISED)).alias("words")))
    hits = hits.join(sized(saved(sought.distinct())), "key")
    copies = saved(hits.select("id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())

    # Saved, so that the words are not split anew for each place compared below.
    held = docs.join(sized(copies.select("id").distinct()), "id", "left_semi")
    held = saved(with_words(held).drop("capitalised"))
    places = item_windows.groupBy("item_id").agg(F.collect_set("item_place").alias("places"))
    known = items.select(F.col("id").alias("item_id"), *(F.col(c).alias(f"item_{c}") for c in ("words", "open", "values")))
    same = "get(words, p + shift) = item_words[p] OR get(open, p + shift) = item_open[p]"
    all_same = " AND ".join(f"same[p + {i}]" for i in range(WINDOW))
    known = known.join(places, "item_id")
    if (items.agg(F.sum(F.size("words"))).first()[0] or 0) <= BROADCAST_WORDS:
        known = F.broadcast(known)  # else documents are shuffled by item
    compared = (
        copies.join(held, "id")
        .join(known, "item_id")
        .withColumn("same", F.expr(f"transform(sequence(0, size(item_words) - 1), p -> coalesce({same}, false))"))
        .withColumn("places", F.expr(f"filter(places, p -> {all_same})"))
    )
    compared = consistent(compared.where(F.size("places") > 0))
    sizes = item_windows.groupBy("item_id").agg(F.countDistinct("item_place").alias("n_windows"))
    return (
        compared.select("id", "item_id", F.explode("places").alias("place"))
        .groupBy("id", "item_id")
        .agg(F.countDistinct("place").alias("found"))
        .join(sizes, "item_id")
        .select(F.col("id").alias("doc_id"), "item_id", (F.col("found") / F.col("n_windows")).alias("coverage"))
        .where(F.col("coverage") >= MIN_COVERAGE)
    )


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
