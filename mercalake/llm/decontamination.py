"""Benchmark decontamination: document words that repeat a benchmark item, found by a set join.

An item is a set of windows of consecutive words. A text can hold a window only if it holds
the window's rarest word, so only that word is joined: the necessary prefix of the window's
words in order of rarity. The word's place in item and text fixes how the two must line up;
alignments that leave no room for a window go, and the rest are compared word by word.

Only Spark SQL functions are used, and no text is ever compared with every item.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.documents import read_documents, write_once

WINDOW = 13
#: A text counts as contaminated when a word in this many, or more, lies in a benchmark window.
ONE_WORD_IN = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words in order: ASCII letters in lower case, digits and all characters beyond ASCII."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _probes(words: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The rarest word of every item window and where it stands in the item."""
    # Written, so that Spark knows its size and broadcasts it if it can: the words of all texts stay where they are.
    listed = write_once(items.select(F.explode("item_words").alias("word")).distinct(), "benchmark-words")
    counts = words.join(listed, "word").groupBy("word").agg(F.count("*").alias("n"))
    length = F.size("item_words").alias("length")
    each = items.select(
        "item", length, "width", "item_words", F.explode(F.sequence(F.lit(0), length - F.col("width"))).alias("start")
    ).select(
        "item", "length", "width", "start",
        F.posexplode(F.slice("item_words", F.col("start") + 1, F.col("width"))).alias("offset", "word"),
    )
    order = F.struct(F.coalesce("n", F.lit(0)), "word", F.col("start") + F.col("offset"))
    rarest = each.join(counts, "word", "left").groupBy("item", "length", "width", "start").agg(F.min(order).alias("rarest"))
    return rarest.select("item", "length", "width", "rarest.word", F.col("rarest.col3").alias("place")).distinct()


def _hit_ranges(words: Column, item: Column, shift: Column, width: Column) -> Column:
    """Ranges of words, end exclusive, that whole windows of the item cover, the item lying ``shift`` words in."""
    low = F.greatest(F.lit(0), -shift)
    high = F.least(F.size(item), F.size(words) - shift) - width
    same = lambda at: F.slice(item, at + 1, width) == F.slice(words, at + shift + 1, width)
    found = F.when(high >= low, F.filter(F.sequence(low, high), same)).otherwise(F.array().cast("array<int>"))

    def ranges(starts: Column) -> Column:
        apart = lambda a, b: F.coalesce(b - a > width, F.lit(True))
        first = F.filter(starts, lambda at, i: apart(F.get(starts, i - 1), at))
        last = F.filter(starts, lambda at, i: apart(at, F.get(starts, i + 1)))
        return F.zip_with(first, last, lambda a, b: F.struct((a + shift).alias("start"), (b + shift + width).alias("end")))

    return named_once(found, ranges)


def named_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, though ``use`` names it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _length_of_union(ranges: Column) -> Column:
    """How many places some ranges cover together."""
    step = lambda seen, r: F.struct(
        F.greatest(seen["end"], r["end"]).alias("end"),
        (seen["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(seen["end"], r["start"]))).alias("n"),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(ranges), start, step, lambda seen: seen["n"])


def worked_out_once(value: Column) -> Column:
    """The same value from an exploded array of one, which keeps later filters from repeating its work.

    Spark moves a filter below a select by putting the selected expressions into it, here
    even into the comparison of every window.
    """
    return F.explode(F.array(value))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: its columns as ``doc``, ``n_words``, ``n_hit`` and the ``items`` found in it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns may have any name. An item shorter than a window is one window of its own
    length; an item or text without words matches nothing. Ids may be null or repeat: each
    row is judged by its own text. An empty benchmark hits nothing.
    """
    item_words = words_of(F.col("text"))
    items = benchmark.select("item_id", item_words.alias("item_words")).where(F.size("item_words") > 0).distinct().select(
        "*", F.xxhash64("item_id", "item_words").alias("item"),
        F.least(F.lit(window), F.size("item_words")).alias("width"),
    )
    rows = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # Written, so that Spark knows the size of the probes when it plans the join with all words.
    probes = write_once(_probes(rows.select(F.explode("words").alias("word")), items, window), "benchmark-probes")
    placed = rows.select("doc_id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    shift = F.col("at") - F.col("place")
    room = F.least(F.col("length"), F.col("n") - shift) - F.greatest(F.lit(0), -shift)
    lined_up = (
        placed.join(probes, "word").where(room >= F.col("width")).groupBy("doc_id", "item").agg(F.collect_set(shift).alias("shifts"))
        .join(items, "item").groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "item_words", "width", "shifts")).alias("candidates"))
        .withColumnRenamed("doc_id", "candidate_id")
    )

    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(lined_up, F.col("doc.doc_id").eqNullSafe(F.col("candidate_id")), "left").select(
        "doc", "candidates", worked_out_once(words_of(F.col("doc.text"))).alias("words")
    )
    hits = F.filter(
        F.transform("candidates", lambda c: F.struct(
            c["item_id"].alias("item_id"),
            F.flatten(F.transform(c["shifts"], lambda s: _hit_ranges(F.col("words"), c["item_words"], s, c["width"]))).alias("ranges"),
        )),
        lambda c: F.size(c["ranges"]) > 0,
    )
    covered = _length_of_union(F.flatten(F.transform("hits", lambda h: h["ranges"])))
    return joined.select("doc", F.size("words").cast("long").alias("n_words"), worked_out_once(hits).alias("hits")).select(
        "doc", "n_words", F.coalesce(F.when(F.col("hits").isNotNull(), covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_distinct(F.transform("hits", lambda h: h["item_id"])), F.array().cast(
            f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
        )).alias("items"),
    )


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which benchmark windows make up less than a twentieth, columns unchanged."""
    return find_benchmark_words(docs, benchmark).where(~is_contaminated()).select("doc.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_benchmark_words(read_documents(spark, data_dir).select("doc_id", "text"), benchmark)
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
