"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns all vectors by its own pseudo-random rotation (random signs and
a fast Hadamard transform, three times) and files every vector under the signed
axis it then lies closest to. A query looks under the axes it lies closest to over
all tables, and the vectors found there are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.tables import stored

#: Vectors and queries that meet in one group at most, on average; fuller cells are split.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 5_000
#: Vectors rotated, or queries scored within a group, at a time.
CHUNK = 256


def rotations(width: int, tables: int, seed: int) -> np.ndarray:
    """Random signs of each table's three transforms."""
    return np.random.default_rng(seed).choice(np.array([-1.0, 1.0]), (tables, 3, width))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Each row's normalised Walsh-Hadamard transform; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def closeness(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """How close each row lies to every signed axis of every table: rows x tables x axes."""
    padded = np.zeros((len(x), signs.shape[2]))
    padded[:, :x.shape[1]] = x
    turned = np.stack([reduce(lambda y, flip: hadamard(y * flip), flips, padded) for flips in signs], axis=1)
    return np.concatenate([turned, -turned], axis=2)


def own_cells(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The number of each row's closest signed axis in every table."""
    return closeness(x, signs).argmax(axis=2) + np.arange(len(signs)) * 2 * signs.shape[2]


def probed_cells(x: np.ndarray, signs: np.ndarray, probes: int) -> np.ndarray:
    """The numbers of each row's ``probes`` closest signed axes over all tables together.

    A row that lies close to an axis in one table is better looked for there a
    second time than in a table where it lies between all of them.
    """
    near = closeness(x, signs).reshape(len(x), -1)
    return np.argsort(-near, axis=1, kind="stable")[:, :probes]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _cells(find: Callable[[np.ndarray], np.ndarray]):
    def cells(vectors: pa.Array) -> pa.Array:
        rows = [row for at in range(0, len(vectors), CHUNK) for row in find(matrix(vectors[at:at + CHUNK]))]
        return pa.array(rows, pa.list_(pa.int32()))

    return F.arrow_udf(cells, "array<int>")


def _ranker(k: int):
    """For a cogrouped apply: the ``k`` best vectors of a group for each of its queries."""

    def rank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if queries.num_rows and vectors.num_rows:
            asked, indexed = matrix(queries["vector"]), matrix(vectors["vector"])
            own, ids = queries["id"].to_pylist(), vectors["ids"].to_pylist()
            # One more than k, as a query may find itself.
            keep = min(k + 1, len(indexed))
            for at in range(0, len(asked), CHUNK):
                part = asked[at:at + CHUNK]
                best = np.argpartition(-(part @ indexed.T), keep - 1, axis=1)[:, :keep]
                # Summed pair by pair, a score doesn't depend on what else is in the group.
                scores = (part[:, None, :] * indexed[best]).sum(axis=2)
                for query, rows, row_scores in zip(own[at:at + CHUNK], best.tolist(), scores.tolist()):
                    pairs = sorted((-s, i) for r, s in zip(rows, row_scores) for i in ids[r] if i != query)[:k]
                    out[0] += [query] * len(pairs)
                    out[1] += [i for _, i in pairs]
                    out[2] += [-s for s, _ in pairs]
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    return rank


def best_in_cells(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query among those of its cells, each cell split into groups of bounded size.

    ``index`` has ``cell``, ``ids`` and ``vector``, ``queries`` has ``cell``, ``id`` and ``vector``.
    """
    # At most one row for each signed axis of each table.
    sizes = (index.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
             .join(queries.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("parts")), "cell"))
    sizes = F.broadcast(stored(sizes))
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    index = (index.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("vector"), "blocks").cast("int"))
             .select("cell", "block", copies("parts").alias("part"), "ids", "vector"))
    queries = (queries.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
               .select("cell", copies("blocks").alias("block"), "part", "id", "vector"))
    group = ["cell", "block", "part"]
    found = queries.groupBy(*group).cogroup(index.groupBy(*group)).applyInArrow(
        _ranker(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", tables: int = 12, probes: int = 96, seed: int = 42) -> DataFrame:
    """For each row that ``is_query`` picks, its ``k`` nearest other rows found.

    Gives ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores are ranked by id. Vectors should
    be of about unit length, as they are looked up by direction. Those that are
    NULL, empty, zero, hold a NULL or non-finite number, or have another length
    than most take no part. Equal vectors are indexed once with their ``k + 1``
    smallest ids, which is all that any answer can hold of them.

    A query looks into ``probes`` cells of all ``tables`` together. One that meets
    fewer than ``k`` rows there is compared with all rows instead, so an answer is
    only ever short if there are no more rows.
    """
    value = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                             is_query.alias("asks"))
              .where("id is not null and size(vector) > 0")
              .where(~F.exists("vector", value) & F.exists("vector", lambda x: x != 0)))
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 1
    usable = usable.where(F.size("vector") == length)
    signs = rotations(1 << (length - 1).bit_length(), tables, seed)

    order = Window.partitionBy("vector").orderBy("id")
    distinct = stored(usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
                      .groupBy("vector").agg(F.collect_list("id").alias("ids")))
    queries = stored(usable.where("asks").select("id", "vector"))
    own, probed = _cells(lambda x: own_cells(x, signs)), _cells(lambda x: probed_cells(x, signs, probes))
    found = stored(best_in_cells(
        stored(distinct.select("ids", "vector", F.explode(own("vector")).alias("cell"))),
        stored(queries.select("id", "vector", F.explode(probed("vector")).alias("cell"))), k))

    others = common["count"] - 1 if common else 0
    full = found.where(F.col("rank") == min(k, others)).select(F.col("query_id").alias("id"))
    short = stored(queries.join(full, "id", "left_anti"))
    if others < 1 or short.isEmpty():
        return found
    everywhere = F.lit(0).alias("cell")
    completed = best_in_cells(distinct.select(everywhere, "ids", "vector"), short.select(everywhere, "id", "vector"), k)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(completed)
