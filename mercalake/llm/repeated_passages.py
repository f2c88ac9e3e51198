"""Byte-exact removal of passages that occur twice anywhere in a corpus.

A passage repeats if two suffixes of the corpus agree in their first 400 bytes. A sample
chooses the suffixes to look at: the places of every text whose remainder lies in a difference
cover. Two equal passages always hold sampled places at the same distance from their
starts, so a suffix without a tied sample behind it can't repeat and is never sorted. That
leaves the neighbourhood of real repeats.

Suffixes are sorted bucket by bucket, so memory holds one bucket at a time. Their order is that
of a 64-bit hash of all the bytes that have to agree, which puts equal ones side by side and
keeps keys at one size. Equal hashes count as equal bytes.

Exact copies of a text are found first and count as one text in all of this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mercalake.llm.documents import may_be_in, read_documents, text_key, write_once

LENGTH = 400
#: A difference cover: any two places differ by the difference of two of these, modulo 307.
PERIOD = 307
COVER = (0, 1, 3, 45, 58, 62, 73, 96, 110, 122, 142, 149, 178, 196, 267, 277, 286, 302)
SAMPLE_LENGTH = LENGTH - PERIOD + 1
#: Bytes of text worked on together (a task needs about a hundred times as much), and suffixes sorted together on average.
CHUNK_BYTES = 1_000_000
BUCKET_SUFFIXES = 1_000_000

_ROWS = "bucket int, chunk long, kind int, keys binary, places binary"
_TABLE, _SUFFIXES, _REPEATS = 0, 1, 2


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes, built from hashes of runs of 1, 2, 4, ... bytes."""
    runs, size, at = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9), 1, 0
    runs ^= runs >> np.uint64(31)
    count = len(data) - width + 1
    found = np.zeros(max(count, 0), np.uint64)
    while count > 0:
        if width & size:
            found *= np.uint64(0x94D049BB133111EB)
            found += runs[at : at + count]
            found ^= found >> np.uint64(29)
            at += size
        if at == width:
            break
        longer = runs[:-size] * np.uint64(0xD6E8FEB86659FD93)
        longer += runs[size:]
        runs = longer
        runs ^= runs >> np.uint64(32)
        size *= 2
    return found


def pack(places: np.ndarray) -> bytes:
    """Ascending places as differences, low bytes first and together, which compresses well."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Texts joined into buffers of bounded size: text ids, starts, bytes, and known places per text."""
    ids, parts, known, size = [], [], [], 0

    def joined():
        starts = np.cumsum([0, *map(len, parts)])
        return np.array(ids, np.int64), starts, np.frombuffer(b"".join(parts), np.uint8), known

    for batch in batches:
        ties = batch["places"] if "places" in batch else [None] * len(batch)
        for text_id, text, places in zip(batch["text_id"], batch["text"], ties, strict=True):
            data = text.encode()
            if size and size + len(data) > CHUNK_BYTES:
                yield joined()
                ids, parts, known, size = [], [], [], 0
            ids.append(text_id)
            parts.append(data)
            known.append(places)
            size += len(data)
    if ids:
        yield joined()


def _sampled(starts: np.ndarray, size: int, known: list) -> np.ndarray:
    """The places of each text that lie in the difference cover."""
    inside = np.zeros(PERIOD, bool)
    inside[list(COVER)] = True
    return np.flatnonzero(inside[(np.arange(size) - np.repeat(starts[:-1], np.diff(starts))) % PERIOD])


def _near_ties(starts: np.ndarray, size: int, known: list) -> np.ndarray:
    """The places from which a tied sample is less than a period away."""
    tied = np.concatenate([unpack(p) + start for p, start in zip(known, starts, strict=False)])
    own = starts[np.searchsorted(starts, tied, side="right") - 1]
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, np.maximum(tied - PERIOD + 1, own), 1)
    np.add.at(steps, tied + 1, -1)
    return np.flatnonzero(np.cumsum(steps[:-1]) > 0)


def find_repeats(texts: DataFrame, width: int, choose, buckets: int) -> DataFrame:
    """The chosen places of each text whose next ``width`` bytes also start at another chosen place.

    ``texts`` holds distinct ``text_id`` and ``text``, and optionally known ``places``. Of equal
    suffixes in a chunk only one travels: the chunk already knows that they repeat.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, starts, data, known in _chunks(batches):
            chunk = int(ids[0])
            places = choose(starts, len(data), known)
            places = places[places + width <= starts[np.searchsorted(starts, places, side="right")]]
            keys = hash_windows(data, width)[places] if len(places) else np.zeros(0, np.uint64)
            _, first, inverse, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            repeated = places[times[inverse] > 1]
            first.sort()
            keys, places = keys[first], places[first]
            own = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(own, kind="stable")
            edges = np.searchsorted(own[order], np.arange(buckets + 1))
            rows = [(chunk % buckets, chunk, _TABLE, ids.tobytes(), pack(starts[:-1]))]
            rows += [(chunk % buckets, chunk, _REPEATS, None, pack(repeated))] if len(repeated) else []
            rows += [
                (b, chunk, _SUFFIXES, keys[part].tobytes(), pack(places[part]))
                for b in range(buckets) if len(part := order[edges[b] : edges[b + 1]])
            ]
            yield pd.DataFrame(rows, columns=["bucket", "chunk", "kind", "keys", "places"])

    def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        suffixes = rows[rows["kind"] == _SUFFIXES]
        found = [rows[rows["kind"] != _SUFFIXES]]
        if len(suffixes):
            keys = np.concatenate([np.frombuffer(k, np.uint64) for k in suffixes["keys"]])
            order = np.argsort(keys, kind="stable")
            same = keys[order][1:] == keys[order][:-1]
            tied = np.zeros(len(keys), bool)
            tied[order[1:][same]] = tied[order[:-1][same]] = True
            ends = np.cumsum([len(k) // 8 for k in suffixes["keys"]])
            hits = [
                (chunk, pack(unpack(places)[part]))
                for chunk, places, part in zip(suffixes["chunk"], suffixes["places"], np.split(tied, ends[:-1]), strict=True) if part.any()
            ]
            found.append(pd.DataFrame(hits, columns=["chunk", "places"]).assign(bucket=0, kind=_REPEATS, keys=None))
        return pd.concat(found)[["bucket", "chunk", "kind", "keys", "places"]]

    def by_text(rows: pd.DataFrame) -> pd.DataFrame:
        tables, hits = rows[rows["kind"] == _TABLE], rows[rows["kind"] == _REPEATS]
        if tables.empty or hits.empty:
            return pd.DataFrame({"text_id": [], "places": []})
        ids, starts = np.frombuffer(tables["keys"].iloc[0], np.int64), unpack(tables["places"].iloc[0])
        places = np.unique(np.concatenate([unpack(p) for p in hits["places"]]))
        edges = np.append(np.searchsorted(places, starts), len(places))
        found = [(ids[i], pack(places[edges[i] : edges[i + 1]] - starts[i])) for i in np.flatnonzero(np.diff(edges))]
        return pd.DataFrame(found, columns=["text_id", "places"])

    sorted_buckets = texts.mapInPandas(spread, _ROWS).groupBy("bucket").applyInPandas(sort_bucket, _ROWS)
    return sorted_buckets.groupBy("chunk").applyInPandas(by_text, "text_id long, places binary")


def spans_of(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that windows at these ascending starts cover."""
    gap = np.flatnonzero(np.diff(starts) > LENGTH)
    return starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + LENGTH


_CUT = StructType([
    StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType())
])


@F.pandas_udf(_CUT)
def _cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, places, strict=True):
        data, at, kept = text.encode(), 0, hashlib.sha256()
        starts, ends = spans_of(unpack(found))
        for start, end in zip(starts, ends, strict=True):
            kept.update(data[at:start])
            at = end
        kept.update(data[at:])
        rows.append((int((ends - starts).sum()), len(starts), kept.hexdigest()))
    return pd.DataFrame(rows, columns=_CUT.names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per distinct text with repeats: ``text_id``, ``places`` where 400 bytes start that occur elsewhere too.

    Also gives the whole ``text``. Exact copies are not counted against each other here.
    """
    keyed = docs.select(text_key().alias("text_id"), F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") >= LENGTH)
    per_text = keyed.groupBy("text_id").agg(F.count("*").alias("n"), F.first(F.octet_length("text")).alias("size"))
    per_text = write_once(per_text, "texts")
    copied = may_be_in(per_text.where("n > 1"))
    total = per_text.agg(F.sum("size")).first()[0] or 0
    distinct = keyed.where(~copied).union(keyed.where(copied).dropDuplicates(["text_id"]))

    sampled = int(total * len(COVER) / PERIOD / BUCKET_SUFFIXES) + 1
    ties = write_once(find_repeats(distinct, SAMPLE_LENGTH, _sampled, sampled), "tied-samples")
    near = keyed.where(may_be_in(ties)).join(ties, "text_id").dropDuplicates(["text_id"])
    tied = ties.agg(F.sum(F.octet_length("places") / 4)).first()[0] or 0
    dense = int(tied * PERIOD / len(COVER) / BUCKET_SUFFIXES) + 1
    found = write_once(find_repeats(near, LENGTH, _near_ties, dense), "repeated-places")
    return keyed.where(may_be_in(found)).join(found, "text_id").dropDuplicates(["text_id"])


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes of passages that occur elsewhere.

    A document with an exact copy repeats as a whole if it has the length of a passage.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    listed = docs.select(
        "doc_id", text_key().alias("text_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text.cast("binary"), 256).alias("whole_sha256"),
    )
    copies = listed.groupBy("text_id").agg(F.count("*").alias("n")).where("n > 1")
    cut = repeated_passages(docs).select("text_id", _cut("text", "places").alias("cut")).select("text_id", "cut.*")
    gone = F.col("n").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return listed.join(copies, "text_id", "left").join(cut, "text_id", "left").select(
        "doc_id", "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"),
    )
