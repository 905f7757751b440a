"""Compress vectors to one short code for each of their parts.

Vectors are cut into equal parts, and each part is coded by the nearest entry of a
small codebook of its own, learnt by k-means. All arithmetic is on whole numbers, so
results don't depend on how rows are dealt out. Distances come from a trie: the
distinct parts stand in dictionary order, and its nodes are their common beginnings.
A node holds the distances of all entries to it so far, which everything below it
shares; each leaf picks its nearest entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import stored

#: Parts of a vector, entries of a codebook and rounds of learning.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components count as whole numbers of 1/1024.
SCALE = 1024
#: Scaled components beyond this count as this, so distances fit 64 bits.
LARGEST = 1 << 27
#: Leaves whose distances are summed together.
BLOCK = 4096


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry to each row of ``parts``.

    The rows are distinct and in dictionary order. Of equally near entries the first
    one counts.
    """
    width = parts.shape[1]
    index, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    columns = np.ascontiguousarray(codebook.T)

    def finish(rows: np.ndarray, depth: int, so_far: np.ndarray) -> None:
        """Leaves that share nothing more with others."""
        for k in range(depth, width):
            so_far = so_far + (columns[k] - parts[rows, k, None]) ** 2
        index[rows] = so_far.argmin(axis=1)
        error[rows] = so_far[np.arange(len(rows)), index[rows]]

    def descend(first: int, last: int, depth: int, so_far: np.ndarray) -> None:
        """The subtree of rows ``first`` to ``last``, which agree in ``depth`` components."""
        if depth == width:
            index[first], error[first] = so_far.argmin(), so_far.min()
            return
        values = parts[first:last, depth]
        starts = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1)) + first
        ends = np.append(starts[1:], last)
        for at in range(0, len(starts), BLOCK):
            lows, highs = starts[at:at + BLOCK], ends[at:at + BLOCK]
            below = so_far + (columns[depth] - parts[lows, depth, None]) ** 2
            alone = highs - lows == 1
            if alone.any():
                finish(lows[alone], depth + 1, below[alone])
            for k in np.flatnonzero(~alone).tolist():
                descend(int(lows[k]), int(highs[k]), depth + 1, below[k])

    if len(parts):
        descend(0, len(parts), 0, np.zeros(len(codebook), np.int64))
    return index, error


@dataclass
class Codebooks:
    """For each part its entries, one row each, of whole numbers."""

    entries: np.ndarray

    def text(self) -> str:
        """All components by part, entry and place within the part, with commas between."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vectors`` with ``_scaled``, their components in whole numbers of 1/1024, rounded down.

    Rows go whose vector is NULL or empty or holds NULL or a non-finite component, and
    those of another length than the one with the smallest id. Zeros fill up a length
    that the number of parts doesn't divide.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where((F.size(vector_col) > 0) & F.forall(vector_col, finite))
    first = usable.orderBy(F.col(id_col).asc_nulls_last()).select(F.size(vector_col)).first()
    length = first[0] if first else PARTS
    scaled = F.transform(vector_col, lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    zeros = F.array_repeat(F.lit(0).cast("long"), -length % PARTS)
    return usable.where(F.size(vector_col) == length).withColumn("_scaled", F.concat(scaled, zeros))


def learn_codebooks(whole: DataFrame, id_col: str) -> Codebooks | None:
    """Codebooks of the rows of :func:`whole_vectors`, or None without any.

    They begin as the parts of the vectors with the smallest ids. In each round every
    part counts for its nearest entry, which then moves to the mean of its parts,
    rounded down; one without parts stays. Equal parts are counted once, with their
    number as weight. Only the codebooks come to Spark's driver.
    """
    start = whole.orderBy(F.col(id_col).asc_nulls_last(), "_scaled").limit(ENTRIES).select("_scaled").collect()
    if not start:
        return None
    books = np.array([r[0] for r in start], np.int64).reshape(len(start), PARTS, -1).transpose(1, 0, 2).copy()
    width = books.shape[2]
    cut = F.array(*[F.struct(F.lit(k).alias("part"), F.slice("_scaled", k * width + 1, width).alias("x"))
                    for k in range(PARTS)])
    parts = stored(whole.select(F.inline(cut)).groupBy("part", "x").agg(F.count("*").alias("weight"))
                   .repartitionByRange("part", "x").sortWithinPartitions("part", "x"))
    for _ in range(ROUNDS):

        def sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            """For each entry the number of parts near it and their sum."""
            total = np.zeros((PARTS, books.shape[1], width + 1), np.int64)
            for batch in batches:
                part, weight = batch["part"].to_numpy(), batch["weight"].to_numpy()
                x = _rows(batch["x"], width)
                for k in np.unique(part).tolist():
                    own = part == k
                    index, _ = nearest_entries(x[own], books[k])
                    np.add.at(total[k], index, np.column_stack((x[own], np.ones(own.sum(), np.int64))) * weight[own, None])
            part, entry = np.nonzero(total[:, :, width])
            yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                              "total": pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))})

        near = (parts.mapInArrow(sums, "part int, entry int, total array<bigint>")
                .select("part", "entry", F.posexplode("total").alias("k", "v"))
                .groupBy("part", "entry", "k").agg(F.sum("v").alias("v"))
                .groupBy("part", "entry").agg(F.sort_array(F.collect_list(F.struct("k", "v")))["v"].alias("total")))
        books = books.copy()
        for part, entry, total in near.collect():
            books[part, entry] = [v // total[width] for v in total[:width]]
    return Codebooks(books)


def coder(books: Codebooks):
    """UDF from whole numbers to ``code``, the entries' indexes in two hex digits each, and ``error``, the squared distance."""
    width = books.entries.shape[2]

    def code(vectors: pa.Array) -> pa.Array:
        x = _rows(vectors, PARTS * width).reshape(-1, PARTS, width)
        indexes, error = np.zeros((len(x), PARTS), np.uint8), np.zeros(len(x), np.int64)
        for k in range(PARTS if len(x) else 0):
            distinct, back = np.unique(x[:, k], axis=0, return_inverse=True)
            index, away = nearest_entries(distinct, books.entries[k])
            indexes[:, k], error = index[back.ravel()], error + away[back.ravel()]
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in indexes], pa.string()),
                                           pa.array(error)], ["code", "error"])

    return F.arrow_udf(code, "struct<code: string, error: bigint>")


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks | None]:
    """The usable rows of ``vectors`` with ``compressed``, their code and its error, and the codebooks.

    See :func:`whole_vectors` for the rows that are left out. Repeated ids and vectors
    stay. A column of ``vectors`` named ``compressed`` or ``_scaled`` is replaced.
    """
    whole = stored(whole_vectors(vectors, id_col, vector_col))
    books = learn_codebooks(whole, id_col)
    code: Column = coder(books)("_scaled") if books else F.lit(None).cast("struct<code: string, error: bigint>")
    return whole.withColumn("compressed", code).drop("_scaled"), books
