"""Toxicity from a weighted lexicon of word beginnings, matched in one pass over each text.

Texts are folded first: lower case, look-alike letters of other scripts and digits standing
for letters become the letters they imitate, invisible characters go. The lexicon is learned
from labelled documents: beginnings of words that many toxic documents hold and clean ones
hardly ever do, weighted by log odds, so inflected and joined forms match too. An
Aho-Corasick automaton finds all entries at once; hits inside an exception phrase don't
count. The summed weight and the text's length give a calibrated probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.documents import fold_of, read_documents

THRESHOLD = 0.5
#: The lexicon is learned from this many labelled documents at most, taken by a hash of their id.
FIT_ROWS = 20_000
#: Most entries a lexicon has.
ENTRIES = 500
SHORTEST, LONGEST = 3, 14
LEAST_LOG_ODDS = 2.5
SHARED_LETTER = 0.9

#: Cyrillic, Greek and full-width letters that look like a Latin one, digits and signs used for letters.
#: "l" and "1" both read as "i", as a "1" can stand for either.
LOOK_ALIKES = str.maketrans(
    "авеіјкмнорѕстухԁɡαεικνορτυχ01l345789@$",
    "abeijkmhopsctyxdgaeiknoptuxoiieastbgas",
)
INVISIBLE = dict.fromkeys([0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
FOLDING = LOOK_ALIKES | INVISIBLE | {0xFF41 + i: chr(0x61 + i).replace("l", "i") for i in range(26)}
#: Harmless phrases, and with a dash harmless beginnings of words, that hold or begin like an insult.
EXCEPTIONS = (
    "trash can", "trash cans", "trash bin", "trash bins", "trash bag", "trash bags",
    "clown fish", "clownfish", "idiotyp-", "idiotop-", "scumble-",
)
_GAPS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Folded words, each behind one blank; empty for null and for texts without words."""
    return _GAPS.sub(" ", f" {text or ''}".lower().translate(FOLDING)).rstrip()


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights, and the logistic curve from weight and length to a probability."""

    weights: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 2.0, 0.0)
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            # A phrase ends with its last word, a beginning may go on.
            folded = fold(phrase) + " " * (not phrase.endswith("-"))
            found.add_word(folded, (len(folded), 0.0))
        found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    def measure(self, text: str | None) -> tuple[float, float]:
        """Summed weight of the entries in a text, and its number of words, both as logarithms.

        Of entries that begin at one place the heaviest counts. Entries within an exception
        don't count, wherever in it they begin.
        """
        folded = fold(text)
        hits: dict[int, tuple[int, float]] = {}
        excused: set[int] = set()
        if self.weights:
            for end, (length, weight) in self._automaton.iter(f"{folded} "):
                start = end - length + 1
                if weight == 0:
                    excused.update(range(start, end + 1))
                elif weight > hits.get(start, (0, 0.0))[1]:
                    hits[start] = end, weight
        counted = [weight for start, (end, weight) in hits.items() if not (start in excused and end in excused)]
        return float(np.log1p(sum(counted))), float(np.log1p(folded.count(" ")))

    def probabilities(self, measures: np.ndarray) -> np.ndarray:
        base, weight, length = self.curve
        return 1 / (1 + np.exp(-(base + weight * measures[:, 0] + length * measures[:, 1])))

    def score(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.array([self.measure(t) for t in texts]).reshape(-1, 2)))

        return scored(text)


def beginnings(text: str | None) -> set[str]:
    """All beginnings of the words of a text, by which lexicon entries are counted."""
    return {f" {w[:n]}" for w in set(fold(text).split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            counts = Counter(entry for text in texts for entry in beginnings(text))
            yield pd.DataFrame({"entry": list(counts), "label": int(label), "n": list(counts.values())})


def choose_entries(counted: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """The most telling beginnings with their log odds, from ``(entry, toxic_n, clean_n)``.

    A beginning is made longer while nearly all its toxic documents share the next letter, so
    that an insult is not taken for every word that starts alike. An entry whose own
    beginning is already chosen adds nothing and is left out.
    """
    odds = F.log((F.col("toxic_n") + 0.5) / (toxic + 1)) - F.log((F.col("clean_n") + 0.5) / (clean + 1))
    telling = (
        counted.withColumn("odds", odds)
        .where((F.col("toxic_n") >= max(3, toxic // 100)) & (F.col("odds") >= LEAST_LOG_ODDS))
        .orderBy((F.col("toxic_n") * F.col("odds")).desc(), F.length("entry").desc(), "entry").limit(20 * ENTRIES).collect()
    )
    documents = {row.entry: row.toxic_n for row in telling}
    longer = {entry[:-1]: entry for entry in sorted(documents, key=documents.get)}
    weights = {row.entry: row.odds for row in telling}
    chosen: dict[str, float] = {}
    for entry in documents:
        while (after := longer.get(entry)) and documents[after] >= SHARED_LETTER * documents[entry]:
            entry = after
        if len(chosen) < ENTRIES and not any(entry[:n] in chosen for n in range(2, len(entry) + 1)):
            chosen = {e: w for e, w in chosen.items() if not e.startswith(entry)} | {entry: weights[entry]}
    return chosen


def _curve(measures: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small ridge, by Newton steps."""
    rows = np.column_stack([np.ones(len(measures)), measures])
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + ridge @ weights
        weights = weights - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
    return tuple(weights.tolist())


def fit(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn a lexicon from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``; null labels don't count.

    At most ``FIT_ROWS`` labelled documents are used. If they hold one label only, every text
    scores 0, or 1 if all are toxic, up to smoothing.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, (float(np.log((toxic + 0.5) / (clean + 0.5))), 0.0, 0.0))
    counted = rows.mapInPandas(_count, "entry string, label int, n long").groupBy("entry").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic_n"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean_n"),
    )
    lexicon = Lexicon(choose_entries(counted, toxic, clean))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([lexicon.measure(t) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"weight": values[:, 0], "length": values[:, 1], "label": batch["label"].to_numpy()})

    seen = np.array(rows.mapInPandas(measured, "weight double, length double, label int").collect(), dtype=float)
    return Lexicon(lexicon.weights, _curve(seen[:, :2], seen[:, 2]))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document, learned outside fold 0.

    Null and empty texts hold no entry, and are scored by their length like any other.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(fold_of(F.col("doc_id")) != 0)
    scored = docs.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), fit(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
