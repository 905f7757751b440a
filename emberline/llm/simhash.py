"""Group documents whose 64-bit SimHash fingerprints are a few bits apart."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.components import connected_components
from emberline.llm.tables import stored

#: Shingles hashed at a time, so a very long text needs little memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of a text's ``width``-word shingles: a bit is set if over half the hashes set it.

    ASCII letters count as lower case and ASCII white space separates words. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    ones, total = np.zeros(64, dtype=np.int64), 0
    for chunk in batched(map(b" ".join, shingles), CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in chunk), "<u8", len(chunk))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(chunk)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(width: int):
    """UDF from a text to its fingerprint as a signed long."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), width) for t in texts], pa.int64())

    return F.arrow_udf(of, "long")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` at most two bits apart.

    Of a fingerprint's two halves, one differs by at most one bit from a close
    partner's, so each fingerprint is indexed under both halves with each of
    their bits masked in turn. Two fingerprints under one key are verified
    directly. Where more than two meet, as in a large group of near copies, each
    of them is indexed again under itself and its 64 one-bit neighbours:
    fingerprints at most two bits apart share such a neighbour, all that share it
    are that close, and there are at most 65 of them, so a chain through each
    key links everything without comparing all pairs.
    """
    half = F.when(F.col("bit") < 32, F.col("fp").bitwiseAND(0xFFFFFFFF)) \
        .otherwise(F.shiftrightunsigned("fp", 32))
    masked = half.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit % 32)")))
    signatures = (prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
                  .select("fp", (F.shiftleft(F.col("bit").cast("long"), 32)).bitwiseOR(masked).alias("key")))
    keys = stored(signatures.groupBy("key")
                  .agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
                  .where("n > 1"))
    pairs = keys.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).select("a", "b")
    crowded = (signatures.join(keys.where("n > 2").select("key"), "key").select("fp").distinct())
    near = F.expr("transform(sequence(0, 64), i -> if(i = 64, fp, fp ^ shiftleft(1L, i)))")
    chains = (crowded.select("fp", F.explode(near).alias("key"))
              .groupBy("key").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
              .select(F.col("fps")[0].alias("a"), F.explode("fps").alias("b")).where("a <> b"))
    return pairs.unionAll(chains)


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 3) -> DataFrame:
    """Each document's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in two bits or fewer are linked;
    ``component_id`` is the smallest id that links lead to, the document's own
    included. NULL, empty and blank texts share fingerprint 0. Every row of
    ``docs`` gives one row; other columns are not read.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprints(width)(F.col(text_col)).alias("fp")))
    prints = stored(marked.groupBy("fp").agg(F.min("id").alias("first")))
    roots = connected_components(close_pairs(prints))
    rooted = stored(prints.join(roots, prints["fp"] == roots["node"], "left")
                    .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(rooted.join(groups, "root").select("fp", "component_id"), "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))
