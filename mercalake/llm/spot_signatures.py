"""Document fingerprints from spot signatures: what follows the common words of a text.

Every common word is an anchor; with the next content words after it, it makes one
signature. Page furniture holds few common words, running prose many, so the set of
signatures stands for what a text says. Two sets are compared by Jaccard likeness, and only
if their sizes lie in the same or neighbouring length partitions: sets further apart can't
reach the least likeness of interest.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercalake.llm.documents import read_documents

#: Very common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are as at be but by for from had has have in is it not of on or that the this to was were what will with "
    "als auch auf aus das dem den der des die ein eine für im ist mit nicht sich sie sind und von war zu "
    "au aux avec ce ces dans de du elle en est et il la le les ne pas par pour qui que se sur un une "
    "al con del el es las lo los no para por sin su una y".split()
)
CHAIN = 2
#: Likeness below this is reported as 0.
LEAST_LIKENESS = 0.05
_WORDS = re.compile(r"[^\W_]+")


def signatures(text: str | None, chain: int = CHAIN) -> frozenset[int]:
    """Hashes of each anchor with the content words after it; a chain may end with the text.

    A text without any anchor takes each of its words as one, so that only texts without
    words have no signature.
    """
    content: list[str] = []
    spots: list[tuple[str, int]] = []
    words = _WORDS.findall((text or "").lower())
    for word in words:
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    if not spots:
        spots = [(word, at + 1) for at, word in enumerate(words)]
    return frozenset(zlib.crc32(" ".join([anchor, *content[at : at + chain]]).encode()) for anchor, at in spots)


def to_fingerprint(found: frozenset[int]) -> str:
    """The signatures in order, eight hexadecimal digits each."""
    return "".join([f"{s:08x}" for s in sorted(found)])


def length_partition(size: int, least: float = LEAST_LIKENESS) -> int:
    """Sets with a likeness of ``least`` or more lie in the same or in neighbouring partitions."""
    return -1 if size == 0 else int(math.log(size) / -math.log(least))


def likeness(a: frozenset[int], b: frozenset[int], least: float = LEAST_LIKENESS) -> float:
    """Jaccard likeness of two signature sets; two empty sets are alike, values under ``least`` are 0."""
    if not a and not b:
        return 1.0
    if not a or not b or abs(length_partition(len(a), least) - length_partition(len(b), least)) > 1:
        return 0.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(a & b)
    found = shared / (len(a) + len(b) - shared)
    return found if found >= least else 0.0


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the document with the next lower id, after the last that of the first.

    Ids are cut into ranges, as many as there are shuffle partitions. The first document of a
    range is also sent to the range before it, so every range finds its neighbours by itself
    and texts move once. Null ids come last; rows with one id follow each other by text.
    """
    spark = docs.sparkSession
    least = F.lit(-(2**63)).cast("long")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("key"), "doc_id", "text")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = sorted(set(keyed.agg(F.percentile_approx("key", shares).alias("cuts")).first()["cuts"] or []))
    block = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut < F.col("key"))).alias("block")
    firsts = keyed.select("key", block).groupBy("block").agg(F.max("key").alias("key")).collect()
    firsts = sorted(((r["block"], r["key"]) for r in firsts), reverse=True)
    before = [(key, firsts[at - 1][0]) for at, (_, key) in enumerate(firsts)]
    guests = spark.createDataFrame(before, "key long, visits int")
    placed = keyed.select("*", block).join(F.broadcast(guests), "key", "left").select(
        "doc_id", "key", "text",
        F.explode(F.array_compact(F.array(
            F.struct("block", F.lit(False).alias("guest")),
            F.when(F.col("visits").isNotNull(), F.struct(F.col("visits").alias("block"), F.lit(True).alias("guest"))),
        ))).alias("at"),
    )
    order = Window.partitionBy("at.block").orderBy("at.guest", F.desc("key"), "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).where(~F.col("at.guest")).select(
        "doc_id", "text", "next_text"
    )


COMPARED = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, its second half replaced by the start of ``next_text``.

    Returns ``doc_id`` and the columns of ``COMPARED``. Null texts count as empty.
    """

    @F.pandas_udf(COMPARED)
    def compared(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
        known = lru_cache(maxsize=4)(signatures)  # the next text is the text of the next row
        rows = []
        for text, after in zip(texts, following, strict=True):
            text, after = text or "", after or ""
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            own, changed = known(text), signatures(edited)
            rows.append((
                len(text), hashlib.sha256(edited.encode()).hexdigest(), to_fingerprint(own), to_fingerprint(changed),
                likeness(own, changed), likeness(own, known(after)),
            ))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COMPARED.split(", ")])

    return docs.select("doc_id", compared("text", "next_text").alias("found")).select("doc_id", "found.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    return compare_with_edit(with_next_text(read_documents(spark, data_dir)))
