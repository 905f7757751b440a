"""Find passages of benchmark items in documents by an exact containment join.

An item's windows are its runs of 13 consecutive words, and a text holds a window
only if it holds all of the window's shingles one after another. So only passages
made of enough shingles that items have, too, are taken from the documents. Each
window is joined with them on its rarest shingle there, whose place in the window
fixes where the window would start, and the words from there on are compared.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import small_if, stored

#: Words are runs of digits, letters a to z and characters beyond ASCII; A to Z count as lower case.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bits that each task holds to tell shingles of items from others: 16 MB at most, however many items there are.
MOST_BITS = 1 << 27
#: Bits of one row of ``bitmap_construct_agg``.
BITMAP_ROW = 32_768
SPANS = "array<struct<item_id:string,start:int,end:int>>"
PASSAGES = "array<struct<start:int,words:array<string>,shingles:array<bigint>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of ``width`` words, given a number for each word; other widths give other numbers."""
    count = max(len(words) - width + 1, 0)
    out = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        out = (out ^ words[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of the items, each with its items' ids; an item of fewer words is one window."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select(F.col(id_col).cast("string").alias("item_id"),
                         F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0)).alias("words"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))),
                       lambda i: F.slice("words", i, window))
    return (words.where(F.size("words") > 0).select("item_id", F.explode(runs).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def _window_shingles(shingle: int):
    def shingles(windows: pa.Array) -> pa.Array:
        rows = [[word.encode() for word in window] for window in windows.to_pylist()]
        return pa.array([shingle_hashes(word_hashes(row), min(shingle, len(row))).view(np.int64) for row in rows],
                        pa.list_(pa.int64()))

    return F.arrow_udf(shingles, "array<bigint>")


def shingle_bits(windows: DataFrame) -> np.ndarray:
    """Which numbers the windows' shingles have, by their last bits; some others share those, the fewer the more bits."""
    shingles = windows.select(F.explode("shingles").alias("h")).distinct()
    size = 1 << min(max((1024 * shingles.count()).bit_length(), 20), MOST_BITS.bit_length() - 1)
    place = F.col("h").bitwiseAND(F.lit(size - 1))
    rows = (shingles.groupBy(F.floor(place / BITMAP_ROW).alias("row"))
            .agg(F.bitmap_construct_agg(place % BITMAP_ROW).alias("bits")))
    bits = np.zeros((size // BITMAP_ROW, BITMAP_ROW // 8), dtype=np.uint8)
    for row in rows.collect():
        bits[row["row"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def _passages(bits: np.ndarray, fewest: dict[int, int]):
    """UDF for a text's stretches of at least as many items' shingles as the shortest window of that width has."""
    last = np.uint64(8 * len(bits) - 1)

    def passages(text: str | None) -> list[dict]:
        words = words_of(text)
        numbers, found = word_hashes(words), []
        for width, least in fewest.items():
            shingles = shingle_hashes(numbers, width)
            place = shingles & last
            known = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
            edges = np.flatnonzero(np.diff(known.astype(np.int8), prepend=0, append=0)).tolist()
            found += [{"start": a, "words": [w.decode() for w in words[a:b + width - 1]],
                       "shingles": shingles[a:b].view(np.int64)}
                      for a, b in zip(edges[::2], edges[1::2]) if b - a >= least]
        return found

    kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))]))
    return F.arrow_udf(lambda texts: pa.array([passages(t.as_py()) for t in texts], kind), PASSAGES)


def merged(runs: list[list[int]]) -> list[list[int]]:
    """Runs ``[start, end)`` joined where they touch or overlap."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(words_of(t.as_py())) for t in texts], pa.int64())


def _join_spans(matches: pa.Array) -> pa.Array:
    """Each text's matches as one span for each stretch of an item, and the number of words in them."""
    rows = []
    for found in matches.to_pylist():
        runs: dict[str, list[list[int]]] = {}
        for m in found:
            runs.setdefault(m["item_id"], []).append([m["start"], m["end"]])
        spans = [{"item_id": item, "start": a, "end": b} for item in sorted(runs) for a, b in merged(runs[item])]
        rows.append({"spans": spans, "n_hit": sum(b - a for a, b in merged([[s["start"], s["end"]] for s in spans]))})
    return pa.array(rows, pa.struct([("spans", matches.type), ("n_hit", pa.int64())]))


def window_matches(passages: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """``text_key``, ``item_id``, ``start`` and ``end`` of each occurrence of a window in the passages."""
    # The words around a shingle that any window with it can take up.
    around = F.transform("shingles", lambda h, i: F.struct(
        h.alias("h"), i.alias("at"), F.least(i, F.lit(window)).alias("before"),
        F.slice("words", F.greatest(i - window, F.lit(0)) + 1, 2 * window).alias("near")))
    places = passages.select("text_key", "start", F.explode(around).alias("s")).select("text_key", "start", "s.*")
    counts = passages.select(F.explode("shingles").alias("h")).groupBy("h").agg(F.count("*").alias("n"))
    # A window with a shingle that no passage has is in none.
    rarest = (windows.select("window", "items", F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "h"))
              .join(counts, "h").groupBy("window", "items", "size")
              .agg(F.min(F.struct("n", "offset", "h")).alias("first"), F.count("*").alias("held"))
              .where(F.col("held") == F.col("size")).select("window", "items", "first.offset", "first.h"))
    rarest = stored(rarest)
    values = rarest.agg(F.sum(4 + F.octet_length(F.concat_ws(" ", "window", "items")) / 8 + 2 * F.size("items"))).first()[0]
    begin = F.col("before") - F.col("offset")
    found = (places.join(small_if(rarest, int(values or 0)), "h")
             .where((begin >= 0) & (F.slice("near", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window"))))
    start = F.col("start") + F.col("at") - F.col("offset")
    return found.select("text_key", F.explode("items").alias("item_id"), start.cast("int").alias("start"),
                        (start + F.size("window")).cast("int").alias("end"))


def benchmark_spans(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", window: int = 13, shingle: int = 5) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``spans``.

    ``spans`` has the word ranges ``[start, end)`` of each item, as text ids. NULL
    and empty texts have no words. Items without words match nothing, repeated
    items count once, and windows of items without an id are not looked for.
    Columns of ``docs`` with the names of the results are replaced. Texts meet
    their spans by content, so no ids are needed.
    """
    windows = item_windows(items.where(F.col(item_id_col).isNotNull()), item_id_col, item_text_col, window)
    windows = stored(windows.withColumn("shingles", _window_shingles(shingle)("window")))
    widths = windows.groupBy(F.least(F.size("window"), F.lit(shingle)).alias("width")).agg(F.min(F.size("shingles")))
    fewest = dict(map(tuple, widths.collect()))
    text, text_key = F.col(text_col), F.sha2(F.col(text_col).cast("binary"), 256)
    passages = docs.select(text_key.alias("text_key"), F.explode(_passages(shingle_bits(windows), fewest)(text)).alias("p"))
    passages = stored(passages.select("text_key", "p.*"))
    matches = window_matches(passages, windows, window).groupBy("text_key").agg(
        F.collect_set(F.struct("item_id", "start", "end")).alias("matches"))
    joined = F.arrow_udf(_join_spans, f"spans {SPANS}, n_hit long")
    found = stored(matches.select("text_key", joined("matches").alias("found")))
    ids = F.aggregate("found.spans", F.lit(0), lambda total, s: total + F.octet_length(s["item_id"]))
    values = found.agg(F.sum(8 + 2 * F.size("found.spans") + ids / 16)).first()[0]
    # Packed, no column can be taken for one of the join.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col(f"row.{text_col}")
    results = {"n_words": F.col("n_words"), "n_hit": F.coalesce("found.n_hit", F.lit(0).cast("long")),
               "spans": F.coalesce("found.spans", F.from_json(F.lit("[]"), SPANS))}
    return (rows.withColumn("n_words", F.arrow_udf(_count_words, "long")(text))
            .join(small_if(found, int(values or 0)), F.sha2(text.cast("binary"), 256) == F.col("text_key"), "left")
            .select(*[F.col("row")[name].alias(name) for name in docs.columns if name not in results],
                    *[column.alias(name) for name, column in results.items()]))


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether at least a twentieth of a document's words, and one at least, lie in windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
