"""Shuffle a table uniformly into shards of exact sizes.

The number of rows that each partition sends to each shard is drawn first, from
the distribution that a uniform permutation of all rows would give. Each
partition then deals its rows out at random by those counts, and each shard puts
what it received into random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A shard is ordered in blocks of about this many rows, so no task sorts a whole shard.
ROWS_PER_BLOCK = 50_000
#: monotonically_increasing_id() holds the partition above these bits and the row's place below.
PLACE_BITS = 33


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without replacement from ``good + bad`` are good.

    Inverts the distribution over 12 standard deviations around the mean, built
    from the ratios of neighbouring probabilities; populations may be of any size.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    total = good + bad
    mean = n * good / total
    reach = 12 * np.sqrt(mean * (bad / total) * (total - n) / max(total - 1, 1)) + 12
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - x) * (n - x)) - np.log((x + 1) * (bad - n + x + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def communication_matrix(sizes: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Rows that partition ``p`` sends to shard ``s``; shard totals differ by one at most."""
    total = sum(sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(sizes), shards), dtype=np.int64)
    for p, need in enumerate(sizes):
        left = sum(room)
        for s in range(shards):
            left -= room[s]
            matrix[p, s] = sent = hypergeometric(rng, room[s], left, need)
            need -= sent
            room[s] -= sent
    return matrix


def _shard_of(parts: dict[int, np.ndarray], seed: int):
    """UDF from a row's id to its shard: each partition's counts in random order."""

    def shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = None
        for ids in batches:
            ids = ids.to_numpy(zero_copy_only=False)
            if labels is None and len(ids):
                part = int(ids[0]) >> PLACE_BITS
                labels = np.repeat(np.arange(len(parts[part]), dtype=np.int32), parts[part])
                labels = np.random.default_rng([seed, part]).permutation(labels)
            yield pa.array(labels[ids & ((1 << PLACE_BITS) - 1)] if len(ids) else [], pa.int32())

    return F.arrow_udf(shard, "int")


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """``df`` with its rows' ``shard`` (from 0) and ``slot``, the place in the shard from 0.

    Every assignment with shard sizes at most one apart is equally likely, as is
    every order within a shard. Rows count as they come: repeated rows and rows
    of NULLs are dealt like others, an empty table gives no rows, and columns
    named ``shard`` or ``slot`` are replaced.

    ``df`` is read twice, so it must give the same partitions both times, as a
    stored table does. The driver holds one number per partition and shard.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()}
    matrix = communication_matrix(list(sizes.values()), shards, np.random.default_rng(seed))
    rows = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"),
                     F.monotonically_increasing_id().alias("id"))
    blocks = -(-sum(sizes.values()) // (shards * ROWS_PER_BLOCK)) or 1
    rows = (rows.withColumn("shard", _shard_of(dict(zip(sizes, matrix)), seed)("id"))
            .withColumn("key", F.xxhash64(F.lit(seed), "id"))
            .withColumn("block", F.pmod("key", F.lit(blocks)).cast("int")))
    # One row per block: a few for each shard, so every task can hold them.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "block").orderBy("key", "id")
    placed = rows.withColumn("place", F.row_number().over(within) - 1)
    if blocks > 1:
        placed = placed.join(F.broadcast(starts), ["shard", "block"])
    else:
        placed = placed.withColumn("start", F.lit(0))
    return placed.select(*[F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")],
                         "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))
