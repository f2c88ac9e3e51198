"""Groups of near-duplicate texts: a Jaccard join of word shingles through a MinHash LSH forest.

Every text gets one signature per tree, a string of MinHash values. Sorted, the signatures
of a tree are its prefix trie in leaf order, so the texts that share the longest prefix with
a text are its neighbours. Neighbours become candidates if they share a prefix of the stop
depth: the longest at which the forest reaches the target recall for the least similarity.
Candidates are verified on their whole shingle sets, and verified links joined into classes.

Where more texts share such a prefix than the neighbours cover, they are a crowd. Most crowds
are one class by then and need no more work. In the others every text is compared with every
other one, as alike texts may stand far apart among thousands of half-alike ones.

A class of thousands of texts thus costs a few candidates per text, not one per pair. The
exact number of links of each text is then counted inside its class. Crowds and classes are
worked through in blocks of fixed size, so no task holds a whole one and no pair becomes a
row. Equal texts are one node.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mercalake.llm.components import connected_components
from mercalake.llm.documents import may_be_in, read_documents, text_key, write_once

WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 20, 8
RECALL = 0.9999
#: How many following signatures of a tree each one is compared with.
NEIGHBOURS = 2
#: Texts of a crowd or class that are compared together.
BLOCK = 1000

_FIND_WORDS = re.compile(r"\w+")
_DRAWS = np.random.default_rng(20_240)
_FACTORS = _DRAWS.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _DRAWS.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)
_PLACES = _DRAWS.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words, sorted and distinct; fewer words make one run, none make none."""
    hashes = np.array([zlib.crc32(w.encode()) for w in _FIND_WORDS.findall((text or "").lower())], np.uint64)
    count = max(len(hashes) - WORDS + 1, min(len(hashes), 1))
    mixed = np.full(count, len(hashes) if len(hashes) < WORDS else WORDS, np.uint64)
    for place in range(min(WORDS, len(hashes))):
        mixed = (mixed + hashes[place : place + count]) * _PLACES[place]
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(16)).astype(np.uint32))


def signature(found: np.ndarray) -> np.ndarray:
    """Per tree, eight MinHash values of 16 bits packed into two numbers in order."""
    least = np.full(TREES * DEPTH, 2**32 - 1, np.uint32)
    for start in range(0, len(found), 2048):
        part = found[start : start + 2048, None] * _FACTORS + _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    least ^= least >> np.uint32(15)
    values = ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint64).reshape(TREES, 2, DEPTH // 2)
    shifts = np.arange(DEPTH // 2)[::-1].astype(np.uint64) * np.uint64(16)
    return (values << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)


def stop_depth(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Shorten the prefix that must match until a pair of this similarity is found with the target recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [shingles(text) for text in batch["text"]]
        yield pd.DataFrame({
            "text_id": batch["text_id"], "doc_id": batch["doc_id"],
            "trees": [signature(s).ravel() if len(s) else None for s in found],
        })


def _neighbours(depth: int):
    """Pairs of following signatures that share a prefix of ``depth`` values, and the texts in crowds.

    A pair has no ``crowd``. A text in a crowd is ``a``, may come twice, and has no ``b``. Prefixes at
    either end of a partition count as crowds, as the next partition may hold more of their texts.
    """
    full = np.uint64(2**64 - 1)
    bits = 16 * depth
    high = full if bits >= 64 else full << np.uint64(64 - bits)
    low = np.uint64(0) if bits <= 64 else full << np.uint64(128 - bits)

    def crowded(rows: pd.DataFrame, chosen: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"crowd": rows["prefix"][chosen], "a": rows["text_id"][chosen], "b": None})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            if batch.empty:
                continue
            prefix = batch["tree"].to_numpy().astype(np.uint64)
            for column, kept in (("high", high), ("low", low)):
                prefix = pd.util.hash_array(prefix) ^ (batch[column].to_numpy().view(np.uint64) & kept)
            rows = pd.DataFrame({"prefix": prefix.view(np.int64), "text_id": batch["text_id"]})
            if before is None:
                yield crowded(rows, (rows["prefix"] == rows["prefix"].iloc[0]).to_numpy())
            else:
                rows = pd.concat([before, rows], ignore_index=True)
            prefix, text = rows["prefix"].to_numpy(), rows["text_id"].to_numpy()
            for step in range(1, NEIGHBOURS + 1):
                same = prefix[step:] == prefix[:-step]
                a, b = text[:-step][same], text[step:][same]
                yield pd.DataFrame({"crowd": None, "a": np.minimum(a, b), "b": np.maximum(a, b)})
            beyond = np.flatnonzero(prefix[NEIGHBOURS + 1 :] == prefix[: -NEIGHBOURS - 1])
            chosen = np.zeros(len(rows), bool)
            for step in range(NEIGHBOURS + 2):
                chosen[beyond + step] = True
            yield crowded(rows, chosen)
            before = rows.tail(NEIGHBOURS + 1).reset_index(drop=True)
        if before is not None:
            yield crowded(before, (before["prefix"] == before["prefix"].iloc[-1]).to_numpy())

    return find


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity of two sets of sorted hashes kept as bytes."""
    found = []
    for left, right in zip(a, b, strict=True):
        left, right = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
        both = len(np.intersect1d(left, right, assume_unique=True))
        found.append(both / (len(left) + len(right) - both))
    return pd.Series(found, dtype=float)


def _compare(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which texts of two blocks, or within one, are linked: rows, columns, and a matrix of them."""
    ids, sides = block["text_id"].to_numpy(), block["side"].to_numpy()
    sets = [np.frombuffer(s, np.uint32) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What only one text holds is shared with none.
    common = held[column] > 1
    owner, column = owner[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left, right = np.flatnonzero(sides != 2), np.flatnonzero(sides != 1)
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((held > 1).sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        width = min(4096, int(column[high - 1]) - start + 1)
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        shared += holds[left] @ holds[right].T
    linked = shared >= SIMILARITY * (sizes[left][:, None] + sizes[right][None, :] - shared) - 1e-3
    linked &= ids[left][:, None] != ids[right][None, :]
    return left, right, linked


def _count_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of two blocks of a class, or within one, summed per text."""
    left, right, linked = _compare(block)
    counts = np.zeros(len(block), np.int64)
    np.add.at(counts, left, linked.sum(axis=1))
    if (block["side"] != 0).any():
        np.add.at(counts, right, linked.sum(axis=0))
    return pd.DataFrame({"text_id": block["text_id"].to_numpy(), "n_links": counts})


def _join_classes(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the classes of two blocks of a crowd, or within one: as few as join all that are linked."""
    left, right, linked = _compare(block)
    names, own = np.unique(block["component"].to_numpy(), return_inverse=True)
    rows, columns = np.nonzero(linked & (own[left][:, None] != own[right][None, :]))
    near = np.zeros((len(names), len(names)), bool)
    near[own[left[rows]], own[right[columns]]] = True
    near |= near.T
    unseen, found = near.any(axis=1), []
    while unseen.any():
        waiting = [int(unseen.argmax())]
        unseen[waiting] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(near[at] & unseen)
            unseen[reached] = False
            waiting += reached.tolist()
            found += [(names[at], names[to]) for to in reached]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def pair_blocks(members: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """Cut each ``group`` of texts into blocks and put every pair of blocks together, as ``i`` and ``j``.

    ``sizes`` has the groups to take and their ``n_texts``. Side 0 marks a block paired with
    itself, 1 and 2 the two blocks of a pair.
    """
    blocks = F.ceil(F.col("n_texts") / BLOCK).cast("int")
    placed = members.join(sizes.select(group, blocks.alias("blocks")), group)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *members.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
    )


def count_links(members: DataFrame) -> DataFrame:
    """How many texts of its class each text is linked to, for ``(component, text_id, shingles)``."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n_texts"))
    pairs = pair_blocks(members, sizes, "component")
    counted = pairs.groupBy("component", "i", "j").applyInPandas(_count_links, "text_id long, n_links long")
    return counted.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))


def join_crowds(crowds: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between classes with alike texts in one crowd, for ``(crowd, text_id)``.

    Crowds within one class are passed over, and of those with the same texts all but one.
    """
    members = write_once(
        crowds.join(classes, "text_id", "left").select("crowd", "text_id", F.coalesce("component", "text_id").alias("component")),
        "crowds",
    )
    mixed = members.groupBy("crowd").agg(
        F.count("*").alias("n_texts"), F.bit_xor(F.xxhash64("text_id")).alias("texts"),
        F.min("component").alias("least"), F.max("component").alias("greatest"),
    ).where("least != greatest")
    sizes = mixed.groupBy("n_texts", "texts").agg(F.min("crowd").alias("crowd"))
    pairs = pair_blocks(members, sizes, "crowd").join(sets, "text_id")
    return pairs.groupBy("crowd", "i", "j").applyInPandas(_join_classes, "a long, b long").distinct()


def classify_texts(docs: DataFrame, with_links: bool = True) -> DataFrame:
    """Class and number of links of every distinct text: ``text_id``, ``component``, ``class_id``, ``n_links``, ``n_copies``.

    ``text_id`` is ``text_key`` of the text, ``component`` the least one in the class, ``class_id`` the least ``doc_id`` in the class, null only if
    all its ids are. Links join different texts with a similarity of 0.8 or more. Null texts
    and texts without words are left out: they are like nothing. Without ``with_links``, links
    are not counted, which spares most of the work in large classes, and ``n_links`` is null.
    """
    keyed = docs.select(text_key().alias("text_id"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = write_once(
        keyed.mapInPandas(_sketch, f"text_id long, doc_id {kind}, trees array<long>").where("trees is not null"), "sketches"
    )
    texts = sketches.groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("trees").alias("trees")
    )
    # Texts that agree in a whole signature are told apart by that of the next tree, so that even
    # among thousands of half-alike texts the most alike ones stand side by side.
    value = lambda at: F.get("trees", at % (2 * TREES))
    names = ("high", "low", "next_high", "next_low")
    spread = texts.select("text_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.struct(t.alias("tree"), *[value(2 * t + i).alias(name) for i, name in enumerate(names)]),
    )).alias("at")).select("at.*", "text_id")
    order = ["tree", *names, "text_id"]
    leaves = spread.repartitionByRange(*order).sortWithinPartitions(*order).select("tree", "high", "low", "text_id")
    near = write_once(leaves.mapInPandas(_neighbours(stop_depth()), "crowd long, a long, b long").distinct(), "candidates")
    candidates = near.where("crowd is null").select("a", "b")
    crowds = near.where("crowd is not null").select("crowd", F.col("a").alias("text_id"))

    named = write_once(
        near.select(F.explode(F.array("a", "b")).alias("text_id")).where("text_id is not null").distinct(), "candidate-texts"
    )
    as_set = F.pandas_udf(lambda texts: pd.Series([shingles(t).tobytes() for t in texts], dtype=object), "binary")
    once = keyed.where(may_be_in(named)).select("text_id", "text").dropDuplicates(["text_id"])
    sets = write_once(once.join(named, "text_id").select("text_id", as_set("text").alias("shingles")), "shingles")
    verified = (
        candidates.join(sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(jaccard("left", "right") >= SIMILARITY).select("a", "b")
    )
    classes = connected_components(verified).withColumnRenamed("node", "text_id")
    joined = write_once(join_crowds(crowds, classes, sets), "joined-classes")
    if not joined.isEmpty():
        wider = classes.select(F.col("text_id").alias("a"), F.col("component").alias("b")).union(joined)
        classes = connected_components(wider).withColumnRenamed("node", "text_id")
    links = count_links(sets.join(classes, "text_id")) if with_links else classes.select("text_id", F.lit(None).cast("long").alias("n_links"))
    found = texts.drop("trees").join(classes.join(links, "text_id"), "text_id", "left").select(
        "text_id", "first_id", "n_copies", F.coalesce("component", "text_id").alias("component"),
        F.coalesce("n_links", F.lit(0 if with_links else None)).alias("n_links"),
    )
    found = write_once(found, "classes")
    firsts = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return found.join(firsts, "component").select("text_id", "component", "class_id", "n_links", "n_copies")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates, and of each class the one with the least id.

    Columns stay unchanged. Texts without words all stay. Rows that repeat an id and text
    are copies, so one of them stays; if all ids of a class are null, one of its rows does.
    """
    whole = docs.select(F.struct("*").alias("doc"), text_key().alias("text_id"))
    joined = whole.join(classify_texts(docs, with_links=False), "text_id", "left")
    alone = joined.where("n_copies is null")
    first = joined.where(F.col("n_copies").isNotNull() & F.col("doc.doc_id").eqNullSafe(F.col("class_id")))
    return alone.select("doc.*").union(first.dropDuplicates(["component"]).select("doc.*"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many different texts it is linked to."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    keyed = docs.select("doc_id", text_key().alias("text_id"))
    return keyed.join(classify_texts(docs), "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )
