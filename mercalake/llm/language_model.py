"""Text likelihood from a log-frequency Bloom filter of word and word-pair counts.

The training texts' tokens and pairs are counted in hash buckets. A count is kept as a level
on a geometric scale, and the filter holds one entry per level reached, so asking level after
level until one is missing gives the count back. Each bucket has its own part of the filter and
answers for its words and pairs there. So every word and pair has its place, however rare it
is and however large the corpus, and no worker holds more than one part.

A token's probability mixes how often it followed the token before with how often it occurs
at all. How far to trust the pair depends on how common the token before is; the weights are
measured on the training texts, each pair judged as if it had occurred once less.

The plain word-frequency score uses the exact counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.documents import fold_of, read_documents, write_once

HELD_OUT_FOLD = 1
#: Characters of text, and tokens, that are worked on together.
CHUNK_CHARS, CHUNK_TOKENS = 4_000_000, 500_000
#: Tokens per counting bucket, on average.
BUCKET_TOKENS = 2_000_000
#: The steps between levels. The first level is one occurrence, the last stands for 30 billion of a word and more.
WORD_STEP, PAIR_STEP = 1.1, 1.5
LAST_LEVEL = 255
BITS_SET, BITS_PER_ENTRY = 6, 12
_END = np.uint64(0x5851F42D4C957F2D)
_DRAWS = np.random.default_rng(77)
_BYTES = _DRAWS.integers(1, 2**63, 256, dtype=np.uint64)
#: Which bits of a word an entry sets, chosen by the lower half of its place.
_MASKS = np.bitwise_or.reduce(np.uint64(1) << _DRAWS.permuted(np.tile(np.arange(64, dtype=np.uint64), (4096, 1)), axis=1)[:, :BITS_SET], axis=1)
_MASK_PART = np.uint64(4095)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: What a chunk asks a bucket, the texts it keeps for itself, and what it is told.
_ASKED = "bucket int, chunk long, words binary, pairs binary, counts binary, texts binary, content binary"
_TOLD = "bucket int, chunk long, types long, counts binary, word_levels binary, pair_levels binary, texts binary, content binary"
_JUDGED = (
    "text_id long, training boolean, n_tokens long, n_known long, score_sum double, types long, "
    "word_levels binary, pair_levels binary"
)


def mix(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    keys = (keys ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(32))


def tokenize(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts in a row, and how many each text has.

    Words are split at ASCII white space, with A to Z in lower case; each text ends with one
    more token.
    """
    parts = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts])
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stops = np.flatnonzero(~space[:-1] & space[1:]) + 1
    lengths = stops - starts
    words = np.zeros(0, np.uint64)
    if len(starts):
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        powers = np.cumprod(np.full(lengths.max(), 0xD6E8FEB86659FD93, np.uint64))
        words = mix(np.add.reduceat(_BYTES[data[~space]] * powers[inside], np.cumsum(lengths) - lengths))
    per_text = np.diff(np.searchsorted(starts, ends), prepend=0)
    return np.insert(words, np.cumsum(per_text), _END), per_text + 1


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A key for each token together with the one before; the first follows an end."""
    return mix(np.append(_END, words[:-1]) * np.uint64(3) + words, 1)


def in_chunks(batches: Iterator[pd.DataFrame], length, size: int) -> Iterator[pd.DataFrame]:
    """Cut batches where the ``length`` of their rows adds up to ``size``."""
    for batch in batches:
        for _, rows in batch.groupby(length(batch).cumsum() // size):
            yield rows


def planes(values: np.ndarray, width: int) -> bytes:
    """Whole numbers of ``width`` bytes, low bytes first and together, which compresses well."""
    return values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def pack_keys(keys: np.ndarray, buckets: int) -> bytes:
    """Ascending keys of one of ``buckets`` as differences."""
    return planes(np.diff(keys // np.uint64(buckets), prepend=np.uint64(0)), 8)


def unpack_keys(data: bytes, bucket: int, buckets: int) -> np.ndarray:
    return np.cumsum(from_planes(data, 8), dtype=np.uint64) * np.uint64(buckets) + np.uint64(bucket)


def levels_of(counts: np.ndarray, least: float, step: float) -> np.ndarray:
    """The level of each count: 1 from ``least`` on, one more for each further ``step``; 0 below."""
    return np.where(counts < least, 0, 1 + np.log(np.maximum(counts / least, 1) * (1 + 1e-9)) // np.log(step)).astype(np.int64)


def _slots(places: np.ndarray, sizes: np.ndarray | np.uint64) -> np.ndarray:
    """Spread 64-bit values over ``sizes`` slots by their upper half."""
    return ((places >> np.uint64(32)) * sizes) >> np.uint64(32)


@dataclass(frozen=True)
class BloomCounts:
    """Levels of 64-bit keys. The bucket of a key has its own run of 64-bit words.

    An entry sets a few bits of one word, so a probe reads memory once. The probes of a key
    follow one another at a distance of its own, level after level.
    """

    words: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def segment(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """The words of one bucket, with an entry per key and level up to its own."""
        words = np.zeros(int(levels.sum() * BITS_PER_ENTRY) // 64 + 1, np.uint64)
        place, step = mix(keys, 2), mix(keys, 3) | np.uint64(1)
        for level in range(1, int(levels.max(initial=0)) + 1):
            left = levels >= level
            levels, step = levels[left], step[left]
            place = place[left] + step
            np.bitwise_or.at(words, _slots(place, np.uint64(len(words))), _MASKS[place & _MASK_PART])
        return words

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Ask for level 1, 2, ... of each key until one is missing."""
        found = np.zeros(len(keys), np.int64)
        own = (keys % np.uint64(len(self.sizes))).astype(np.int64)
        left = np.flatnonzero(self.sizes[own] > 0)
        first, size = self.firsts[own[left]].astype(np.uint64), self.sizes[own[left]].astype(np.uint64)
        place, step, level = mix(keys[left], 2), mix(keys[left], 3) | np.uint64(1), 1
        while len(left):
            place = place + step
            mask = _MASKS[place & _MASK_PART]
            there = (self.words[first + _slots(place, size)] & mask) == mask
            left, first, size, place, step = left[there], first[there], size[there], place[there], step[there]
            found[left] = level
            level += 1
        return found


def counts_of(levels: np.ndarray, step: float) -> np.ndarray:
    """A count for each level: the middle of the whole numbers it stands for; 0 for level 0."""
    low = np.ceil(step ** (levels - 1.0) - 1e-6)
    high = np.maximum(np.ceil(step**levels - 1e-6) - 1, low)
    return np.where(levels > 0, (low + high) / 2, 0)


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts ascending keys bucket by bucket, and where each bucket starts and ends in it."""
    own = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(buckets + 1))


def _distinct(texts: list[str]) -> tuple[np.ndarray, tuple, tuple]:
    """Tokens per text, and the distinct words and pairs of all texts with each token's place among them."""
    tokens, sizes = tokenize(texts)
    return sizes, np.unique(tokens, return_inverse=True), np.unique(pair_keys(tokens), return_inverse=True)


def _ask(buckets: int):
    """Per chunk: its distinct words and pairs with their training counts for each bucket, and its texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for chunk, rows in enumerate(in_chunks(batches, lambda b: b["text"].str.len(), CHUNK_CHARS), first):
            sizes, (words, places), (pairs, pair_places) = _distinct(rows["text"].tolist())
            training = np.repeat(rows["training"].to_numpy(bool), sizes)
            n_words, n_pairs = np.bincount(places, training, len(words)), np.bincount(pair_places, training, len(pairs))
            (by_word, word_edges), (by_pair, pair_edges) = _by_bucket(words, buckets), _by_bucket(pairs, buckets)
            found = []
            for b in np.flatnonzero(np.diff(word_edges) + np.diff(pair_edges)):
                w, p = by_word[word_edges[b] : word_edges[b + 1]], by_pair[pair_edges[b] : pair_edges[b + 1]]
                counts = planes(np.concatenate([n_words[w], n_pairs[p]]), 4)
                found.append((b, chunk, pack_keys(words[w], buckets), pack_keys(pairs[p], buckets), counts, None, None))
            content = [t.encode() for t in rows["text"]]
            texts = np.array([rows["text_id"], rows["training"], [len(c) for c in content]], np.int64)
            found.append((chunk % buckets, chunk, None, None, None, texts.tobytes(), pa.compress(b"".join(content), "zstd", asbytes=True)))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in _ASKED.split(", ")])

    return run


def _answer(rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Add up one bucket, build its part of the filter, and ask that for the levels of each chunk's words and pairs."""
    asked, kept = rows[rows["texts"].isna()], rows[rows["texts"].notna()]
    words, pairs = ([unpack_keys(k, rows["bucket"].iloc[0], buckets) for k in asked[kind]] for kind in ("words", "pairs"))
    counts = [np.split(from_planes(c, 4), [len(w)]) for c, w in zip(asked["counts"], words, strict=True)]

    def total(keys: list, n: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distinct, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
        return distinct, np.bincount(place, np.concatenate([np.zeros(0), *n]), len(distinct)), place

    word_keys, n_words, word_at = total(words, [n for n, _ in counts])
    pair_keys_, n_pairs, pair_at = total(pairs, [n for _, n in counts])
    levels = np.minimum(np.concatenate([levels_of(n_words, 1, WORD_STEP), levels_of(n_pairs, 1, PAIR_STEP)]), LAST_LEVEL)
    bits = BloomCounts.segment(np.concatenate([word_keys, pair_keys_])[levels > 0], levels[levels > 0])
    part = BloomCounts(bits, np.array([0]), np.array([len(bits)]))
    word_levels, pair_levels = (np.minimum(part.levels(keys), LAST_LEVEL).astype(np.uint8) for keys in (word_keys, pair_keys_))
    per_chunk = lambda values, keys: np.split(values, np.cumsum([len(k) for k in keys], dtype=np.int64))[: len(keys)]
    told = asked[["bucket", "chunk"]].assign(
        types=np.where(np.arange(len(asked)) == 0, (n_words > 0).sum(), 0),
        counts=[zlib.compress(planes(n, 8), 1) for n in per_chunk(n_words[word_at], words)],
        word_levels=[zlib.compress(n.tobytes(), 1) for n in per_chunk(word_levels[word_at], words)],
        pair_levels=[zlib.compress(n.tobytes(), 1) for n in per_chunk(pair_levels[pair_at], pairs)],
    )
    return pd.concat([told, kept]).reindex(columns=[c.split()[0] for c in _TOLD.split(", ")])


def _judge(buckets: int):
    """Put a chunk's answers together: the exact sums of each text, and the levels of its tokens and pairs in order."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own, told = rows[rows["texts"].notna()].iloc[0], rows[rows["texts"].isna()].sort_values("bucket")
        ids, training, lengths = np.frombuffer(own["texts"], np.int64).reshape(3, -1)
        content = pa.decompress(own["content"], int(lengths.sum()), "zstd", asbytes=True)
        stops = np.cumsum(lengths)
        sizes, (words, places), (pairs, pair_places) = _distinct(
            [content[a:b].decode() for a, b in zip(stops - lengths, stops, strict=True)]
        )

        def in_order(keys: np.ndarray, column: str, width: int = 1) -> np.ndarray:
            values = np.concatenate([from_planes(zlib.decompress(n), width) for n in told[column]])
            found = np.empty_like(values)
            found[_by_bucket(keys, buckets)[0]] = values
            return found

        counts = in_order(words, "counts", 8)[places]
        word_levels = in_order(words, "word_levels")[places]
        pair_levels = in_order(pairs, "pair_levels")[pair_places]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        return pd.DataFrame({
            "text_id": ids, "training": training > 0, "n_tokens": sizes,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "score_sum": np.add.reduceat(np.log10(counts + 0.5), starts),
            "types": np.append(int(told["types"].sum()), np.zeros(len(ids) - 1, np.int64)),
            "word_levels": [word_levels[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
            "pair_levels": [pair_levels[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
        })

    return run


def _levels(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Levels of the token before, of each token and of the pair they form; and where each text starts.

    Every text ends with an end and starts after one, so its last token is also the one before its first.
    """
    words, pairs = (np.frombuffer(b"".join(rows[kind]), np.uint8) for kind in ("word_levels", "pair_levels"))
    ends = np.cumsum(rows["n_tokens"].to_numpy())
    starts = ends - rows["n_tokens"].to_numpy()
    before = np.roll(words, 1)
    before[starts] = words[ends - 1]
    return before, words, pairs, starts


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per level of the token before: how many pairs there are, and how many of them occur more than once."""
    for rows in in_chunks(batches, lambda b: b["n_tokens"], CHUNK_TOKENS):
        before, _, pairs, _ = _levels(rows)
        seen, total = np.bincount(before, pairs >= 2), np.bincount(before)
        yield pd.DataFrame({"level": np.arange(len(total)), "seen": seen.astype(np.int64), "total": total})


def _score(trust: np.ndarray, smoothing: float):
    """Add up the log10 probabilities of each text's tokens, each after the one before it."""
    word_counts, pair_counts = (counts_of(np.arange(LAST_LEVEL + 1), step) for step in (WORD_STEP, PAIR_STEP))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_chunks(batches, lambda b: b["n_tokens"], CHUNK_TOKENS):
            before, words, pairs, starts = _levels(rows)
            weight = trust[before]
            after = np.minimum(pair_counts[pairs] / np.maximum(word_counts[before], 1), 1)
            tokens = np.log10(weight * after + (1 - weight) * (word_counts[words] + 0.5) / smoothing)
            yield rows[["text_id", "n_tokens", "n_known", "score_sum"]].assign(score=np.add.reduceat(tokens, starts))

    return run


def score_texts(docs: DataFrame, training) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows for which the column ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (smoothed
    word frequencies alone) and ``score``. Null texts count as empty, and equal texts get equal scores;
    ids may be null or repeat. Without training rows every token is equally unknown.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"), F.coalesce(training, F.lit(False)).alias("training"))
    buckets = int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * BUCKET_TOKENS) + 8
    judged = write_once(
        rows.select("text_id", "text", "training").mapInPandas(_ask(buckets), _ASKED)
        .groupBy("bucket").applyInPandas(lambda asked: _answer(asked, buckets), _TOLD)
        .groupBy("chunk").applyInPandas(_judge(buckets), _JUDGED), "token-levels", "zstd",
    )
    tokens, types = (n or 0 for n in judged.agg(F.sum(F.when(F.col("training"), F.col("n_tokens"))), F.sum("types")).first())
    smoothing = tokens + 0.5 * (types + 1)
    trust = np.zeros(LAST_LEVEL + 1)
    measured = judged.where("training").select("n_tokens", "word_levels", "pair_levels").mapInPandas(_measure, "level long, seen long, total long")
    for r in measured.groupBy("level").agg(F.sum("seen").alias("seen"), F.sum("total").alias("total")).collect():
        trust[r.level] = (r.seen + 0.1) / (r.total + 1) if r.level else 0

    scored = judged.drop("training", "types").mapInPandas(
        _score(trust, smoothing), "text_id long, n_tokens long, n_known long, score_sum double, score double"
    )
    return rows.select("doc_id", "text_id", "training").join(scored.dropDuplicates(["text_id"]), "text_id").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("score_sum") - F.col("n_tokens") * float(np.log10(smoothing))).alias("base_score"), "score",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model of all folds but one."""
    held_out = fold_of(F.col("doc_id")) == HELD_OUT_FOLD
    return score_texts(read_documents(spark, data_dir), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
