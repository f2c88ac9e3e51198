"""Compression of embeddings: each part of a vector becomes the number of a codebook entry.

Codebooks are learned by rounds of assigning every part to its nearest entry and moving each
entry to the mean of its parts. After the first round most parts keep their entry, and adaptive
bounds prove it without searching. Beside its own entry, every part has its next nearest
entries on record, with lower bounds of their distances in rising order, and one outer bound for
all entries that are not on record. When entries move, the bounds shrink by as much. A part whose own entry
is nearer than all bounds is done; else only the entries on record before the first farther
bound are compared, in whole numbers, and all entries only if the outer bound fails too. How
many entries are recorded follows from how deep the comparisons of the round before went.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.documents import write_once
from mercalake.llm.vectors import as_matrix, exact_sums, read_embeddings, whole_vectors

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Entries on record are enough if they settle this share of the parts; the others search all.
SETTLED = 0.98
#: Bounds give way by this share, more than square roots can be off by.
SLACK = 1e-12


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis, as Python integers where 64 bits could overflow."""
    reach = int(np.abs(x).max(initial=0)) + int(np.abs(entries).max(initial=0))
    if x.shape[-1] * reach**2 >= 2**63 or reach >= 2**62:
        x, entries = x.astype(object), entries.astype(object)
    return ((x - entries) ** 2).sum(axis=-1)


def _lower(squares: np.ndarray) -> np.ndarray:
    """Distances rounded down to sixteenths, so that few different numbers are stored."""
    return np.floor(np.sqrt(squares.astype(float)) * (1 - SLACK) * 16) / 16


@dataclass
class Nearest:
    """For each of some parts: its own entry, those on record with their bounds, and the outer bound."""

    own: np.ndarray
    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    def keep(self, size: int) -> Nearest:
        """The nearest ``size`` entries on record, in order of their bounds; the outer bound covers the rest."""
        order = np.argsort(self.lower, axis=1, kind="stable")
        near, lower = (np.take_along_axis(a, order, axis=1) for a in (self.near, self.lower))
        outer = np.minimum(self.outer, lower[:, size:].min(axis=1, initial=np.inf))
        return Nearest(self.own, near[:, :size], lower[:, :size], outer)


def search_all(x: np.ndarray, book: np.ndarray, size: int) -> Nearest:
    """Compare each part with every entry; equally near ones rank by their number."""
    squares = squared_distances(x[:, None, :], book[None, :, :])
    order = np.argsort(squares, axis=1, kind="stable")
    lower = _lower(np.take_along_axis(squares, order[:, 1:], axis=1))
    return Nearest(order[:, 0], order[:, 1 : size + 1], lower[:, :size], lower[:, size:].min(axis=1, initial=np.inf))


def search_near(x: np.ndarray, book: np.ndarray, before: Nearest, moved: np.ndarray) -> tuple[Nearest, np.ndarray]:
    """The nearest entries after each entry moved by up to ``moved``, and how deep each part had to look.

    Depth 0 means that the bounds settled it, a depth beyond the entries on record that all
    entries were compared.
    """
    size = before.near.shape[1]
    own, near = before.own.copy(), before.near.copy()
    lower = before.lower - moved[near]
    outer = before.outer - moved.max()
    mine = np.sqrt(squared_distances(x, book[own]).astype(float)) * (1 + SLACK)
    beyond = np.minimum.accumulate(np.column_stack([lower, outer])[:, ::-1], axis=1)[:, ::-1]
    depth = (mine[:, None] >= beyond).sum(axis=1)

    some = np.flatnonzero((depth > 0) & (depth <= size))
    listed = np.sort(np.column_stack([own[some], near[some]]), axis=1)
    squares = squared_distances(x[some, None, :], book[listed])
    order = np.argsort(squares, axis=1, kind="stable")
    listed = np.take_along_axis(listed, order, axis=1)
    own[some], near[some] = listed[:, 0], listed[:, 1:]
    lower[some] = _lower(np.take_along_axis(squares, order[:, 1:], axis=1))

    rest = np.flatnonzero(depth > size)
    found = search_all(x[rest], book, size)
    own[rest], near[rest], lower[rest], outer[rest] = found.own, found.near, found.lower, found.outer
    return Nearest(own, near, lower, outer), depth


def _parts_of(x: pd.Series, parts: int) -> np.ndarray:
    """Vectors cut into equal consecutive parts; a length that doesn't divide is filled up with zeros."""
    matrix = as_matrix(x)
    width = -(-matrix.shape[1] // parts)
    return np.pad(matrix, ((0, 0), (0, width * parts - matrix.shape[1]))).reshape(len(matrix), parts, width)


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, size: int) -> DataFrame:
    """Each row with its entries, bounds, depths and error; without ``moved``, all entries are compared."""
    parts = len(books)
    kept = [field for field in rows.schema if field.name in ("row", "x")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _parts_of(batch["x"], parts)
            errors = 0
            stored: dict[str, list[np.ndarray]] = {name: [] for name in ("own", "near", "lower", "outer", "depth")}
            if moved is not None:
                shapes = {"own": (parts,), "near": (parts, -1), "lower": (parts, -1), "outer": (parts,)}
                old = {name: as_matrix(batch[name]).reshape(len(batch), *shape) for name, shape in shapes.items()}
            for part, book in enumerate(books):
                here = x[:, part]
                if moved is None:
                    found, depth = search_all(here, book, size), np.zeros(len(here), int)
                else:
                    before = Nearest(*[old[name][:, part] for name in shapes])
                    found, depth = search_near(here, book, before, moved[part])
                found = found.keep(size)
                errors = errors + squared_distances(here, book[found.own]).astype(object)
                for name, column in stored.items():
                    column.append(depth if name == "depth" else getattr(found, name))
            flat = {name: np.stack(columns, axis=1).reshape(len(batch), -1) for name, columns in stored.items()}
            yield pd.DataFrame({
                **{field.name: batch[field.name] for field in kept},
                **{name: pd.Series(list(values), index=batch.index, dtype=object) for name, values in flat.items()},
                "error": pd.array([e if e < 2**63 else None for e in errors], dtype="Int64"),
            })

    return rows.mapInPandas(
        assigned, f"{schema}, own array<int>, near array<int>, lower array<double>, outer array<double>, depth array<int>, error long"
    )


def _next_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def pick(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        numbers = as_matrix(batch["own"]) + np.arange(parts) * entries
        return _parts_of(batch["x"], parts).reshape(-1, width), numbers.ravel()

    moved = books.copy().reshape(-1, width)
    for number, (count, *sums) in exact_sums(assigned.select("x", "own"), pick).items():
        if count:
            moved[number] = [s // count for s in sums]
    return moved.reshape(books.shape)


def _record_size(assigned: DataFrame, size: int) -> int:
    """How many entries on record settle nearly all parts, judged by the last round's depths."""
    depths = {r["depth"]: r["count"] for r in assigned.select(F.explode("depth").alias("depth")).groupBy("depth").count().collect()}
    total, settled = sum(depths.values()), 0
    for depth in range(size + 1):
        settled += depths.get(depth, 0)
        if settled >= SETTLED * total:
            return max(1, depth)
    return size


def compress(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``(row, x)`` rows, where ``row`` is a struct with a ``vec_id``, and the codebooks.

    Codebooks start as the vectors of the rows with the smallest ids (equal ids in order of
    their vectors, null ids last); fewer rows than ``entries`` make smaller codebooks. Returned
    are ``row``, ``own`` (one entry number per part) and ``error`` (the squared distance to those
    entries; null where a long can't hold it). Without rows, both are empty.
    """
    first = rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "x").limit(entries).select("x").toPandas()["x"]
    if first.empty:
        return rows.select("row", F.array().cast("array<int>").alias("own"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = _parts_of(first, parts).transpose(1, 0, 2)
    size = max(1, entries // 8)
    assigned = _assign(rows, books, None, size)
    for number in range(rounds):
        assigned = write_once(assigned, "vector-codes")
        if number:
            size = _record_size(assigned, size)
        last, books = books, _next_books(assigned, books)
        moved = np.sqrt(squared_distances(books, last).astype(float)) * (1 + SLACK)
        assigned = _assign(assigned, books, moved, size)
    return assigned.select("row", "own", "error"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of all that share its label, and a digest of the codebooks.

    Rows that can't be used (see ``whole_vectors``) are left out; those without a label count
    as one label.
    """
    vectors = whole_vectors(read_embeddings(spark, data_dir).select("vec_id", "label", "embedding"))
    codes, books = compress(vectors.select(F.struct("vec_id", "label").alias("row"), "x"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = write_once(
        codes.select("row.*", F.array_join(F.transform("own", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "").alias("code"), "error"),
        "vector-codes",
    )
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
