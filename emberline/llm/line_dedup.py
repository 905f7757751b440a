"""Remove lines that nearly repeat an earlier line anywhere in the corpus.

An exact set-similarity join on the lines' sets of five-word shingles, the
tokens here. With every set's tokens in one order, rarest first, two sets of
Jaccard similarity 0.8 or more share a token among the first fifth of each, so
only lines that do are compared, and only if their sizes and that token's places
leave room for enough common tokens. A bitmap of each set's tokens rules out most of
the rest before any set is sent to another: sets differ in as many tokens at least as
their bitmaps do in bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.tables import numbered, small_if, stored

#: Words in a token; a line of fewer words is one token.
SHINGLE = 5
#: Tokens are counted in this many groups by hash, which tell frequent tokens from rare ones.
RARITY_GROUPS = 4096
#: Least Jaccard similarity of repeated lines, in tenths.
TENTHS = 8
#: A line's number is its row's place in the corpus, then so many bits for its place in the text.
LINE_BITS = 28
#: 64-bit words of a set's bitmap; a power of two.
BITMAP = 4


def corpus_places(docs: DataFrame, id_col: str, row_col: str) -> DataFrame:
    """``row`` and ``place``, its number in order of id (NULL first), then row, without gaps."""
    ordered = stored(docs.select(F.col(id_col).alias("doc"), F.col(row_col).alias("row")).repartitionByRange("doc", "row")
                     .sortWithinPartitions("doc", "row").select("row", F.monotonically_increasing_id().alias("id")))
    # The upper bits of these ids are the partition, the lower ones the place in it.
    part = F.shiftright("id", 33)
    before, starts = 0, []
    for number, rows in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((number, before))
        before += rows
    starts = F.broadcast(docs.sparkSession.createDataFrame(starts, "part long, start long"))
    return ordered.join(starts, part == F.col("part")).select(
        "row", (F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)).alias("place"))


def _lines(texts: DataFrame) -> DataFrame:
    """Number ``at`` and lower-cased ``line``, each line of ``place`` and ``text`` that isn't blank."""
    lines = texts.select("place", F.posexplode(F.split(F.lower("text"), "\n")).alias("no", "line"))
    return lines.where(F.trim("line") != "").select(_at("place", "no").alias("at"), "line")


def _at(place: str, no: str) -> Column:
    return F.shiftleft(F.col(place), LINE_BITS).bitwiseOR(F.col(no).cast("long"))


def _no(at: str) -> Column:
    return F.col(at).bitwiseAND((1 << LINE_BITS) - 1).cast("int")


def _bitmap(tokens: str) -> list[Column]:
    """Words in which each token sets one bit."""
    bit = lambda t: F.shiftrightunsigned(t, BITMAP.bit_length() - 1).bitwiseAND(63).cast("int")
    own = lambda k: F.filter(tokens, lambda t: t.bitwiseAND(BITMAP - 1) == k)
    return [F.aggregate(own(k), F.lit(0).cast("long"), lambda bits, t: bits.bitwiseOR(F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit(t)))).alias(f"bits_{k}") for k in range(BITMAP)]


def _word_hashes(line: Column) -> Column:
    return F.transform(F.split(line, " "), lambda word: F.xxhash64(word))


def _shingles(words: str) -> Column:
    """Hashes of each run of five words. ``words`` is a column, so runs don't hash the words again."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def _each_shingle(lines: DataFrame) -> DataFrame:
    """The hashes of :func:`_shingles` over all ``lines``, one a row.

    Without functions on array elements Spark compiles all of it, which takes far less time.
    """
    words = lines.select(F.split("line", " ").alias("words"))
    runs = words.select("words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)))).alias("i"))
    word = lambda k: F.get("words", F.col("i") + k)
    return runs.select(F.xxhash64(*[F.when(word(k).isNotNull(), F.xxhash64(word(k))) for k in range(SHINGLE)]).alias("token"))


def rarity_levels(lines: DataFrame) -> Column:
    """For each group of tokens the binary order of magnitude of its count over all lines, in a token's top bits."""
    counts = (_each_shingle(lines).groupBy(F.col("token").bitwiseAND(RARITY_GROUPS - 1).alias("g")).count().collect())
    levels = [0] * RARITY_GROUPS
    for group, count in counts:
        levels[group] = count.bit_length() << 57
    return F.split(F.lit(" ".join(map(str, levels))), " ").cast("array<bigint>")


def token_sets(lines: DataFrame, levels: Column) -> DataFrame:
    """``lines`` with their sorted ``tokens``: the rarity level in the top bits, then a hash."""

    def ranked(token: Column) -> Column:
        level = F.get(levels, token.bitwiseAND(RARITY_GROUPS - 1).cast("int"))
        return level.bitwiseOR(F.shiftrightunsigned(token, 7))

    words = lines.withColumn("words", _word_hashes(F.col("line"))).drop("line")
    tokens = F.sort_array(F.array_distinct(F.transform(_shingles("words"), ranked)))
    return words.withColumn("tokens", tokens).drop("words")


def _enough(common: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many common tokens are similar enough."""
    return common * (10 + TENTHS) >= (a + b) * TENTHS


def _may_match(a: str, b: str) -> Column:
    """Length and position filter on the first token that two sets have in common."""
    rest = F.least(F.col(f"{a}_n") - F.col(f"{a}_place"), F.col(f"{b}_n") - F.col(f"{b}_place"))
    return _enough(rest, F.col(f"{a}_n"), F.col(f"{b}_n"))


def _may_be_close(a: str, b: str) -> Column:
    """Whether two sets can be similar enough, going by the bits in which their bitmaps differ."""
    differ = sum(F.bit_count(F.col(f"{a}_bits_{k}").bitwiseXOR(F.col(f"{b}_bits_{k}"))) for k in range(BITMAP))
    total = F.col(f"{a}_n") + F.col(f"{b}_n")
    # Sets that differ in d tokens have (total - d) / 2 in common.
    return (total - differ) * (10 + TENTHS) >= 2 * total * TENTHS


def _matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The later lines, as ``at``, of those pairs whose sets are similar enough."""
    pairs = stored(pairs.distinct())
    count = pairs.count()
    ends = pairs.select(F.col("earlier").alias("at")).unionAll(pairs.select("later")).distinct()
    sets = sets.join(small_if(ends, 2 * count), "at", "left_semi")
    first = sets.select(F.col("at").alias("earlier"), F.col("tokens").alias("a"))
    second = sets.select(F.col("at").alias("later"), F.col("tokens").alias("b"))
    both = first.join(small_if(pairs, 2 * count), "earlier").join(second, "later")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(_enough(common, F.size("a"), F.size("b"))).select(F.col("later").alias("at")).distinct()


def kept_by_row(docs: DataFrame, row_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_col`` and ``kept``, the numbers (from 0) of the lines that stay, for rows with any; blank ones aren't listed.

    Lines count in order of document id, NULL first, then row, then place. A line
    goes if its tokens are those, or nearly those, of an earlier line; no two
    lines that stay are that similar. Case doesn't matter. ``row_col`` holds a
    stored number of its own for each row, as ids may be NULL or repeated.
    """
    places = stored(corpus_places(docs, id_col, row_col))
    placed = small_if(places, 2 * places.count())
    texts = docs.select(F.col(row_col).alias("row"), F.col(text_col).alias("text")).join(placed, "row").select("place", "text")
    lines = _lines(texts)
    levels = rarity_levels(lines)
    n = F.size("tokens")
    prefix = F.slice("tokens", 1, n - F.ceil(n * TENTHS / 10).cast("int") + 1)
    # Equal sets first: one line stands for all of them. Sets under four tokens have no other matches.
    firsts = stored(token_sets(lines, levels)
                    .groupBy(F.xxhash64("tokens").alias("h"), F.hash("tokens").alias("i"))
                    .agg(F.min(F.struct("at", n.alias("n"), F.when(n > 3, prefix).alias("prefix"))).alias("line"))
                    .select("line.*"))
    tokens = firsts.select(F.posexplode("prefix").alias("place", "token"), "at", "n").select("token", "at", "n", "place")
    # In large groups of near copies almost all lines match the first one with the
    # same rare token. Those go before the rest are compared with each other.
    by_token = Window.partitionBy("token").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    lead = {f"lead_{c}": F.first(c).over(by_token) for c in ("at", "n", "place")}
    meeting = stored(tokens.withColumns(lead).where("at <> lead_at").withColumnsRenamed(
        {"at": "line_at", "n": "line_n", "place": "line_place"}))
    needed = stored(meeting.select(F.col("line_at").alias("at")).unionAll(meeting.select("lead_at")).distinct()
                    .groupBy(F.shiftright("at", LINE_BITS).alias("place")).agg(F.collect_list(_no("at")).alias("wanted")))
    size = needed.agg(F.coalesce(F.sum(1 + F.size("wanted")), F.lit(0))).first()[0]
    wanted = (texts.join(small_if(needed, size), "place")
              .select("place", "wanted", F.split(F.lower("text"), "\n").alias("lines"))
              .select("place", F.explode(F.transform("wanted", lambda no: F.struct(
                  no.alias("no"), F.get("lines", no).alias("line")))).alias("line"))
              .select("place", "line.no", "line.line")
              .select(_at("place", "no").alias("at"), "line"))
    sets = stored(token_sets(wanted, levels))
    led = meeting.where(_may_match("lead", "line")).select(F.col("lead_at").alias("earlier"), F.col("line_at").alias("later"))
    gone = stored(_matches(led, sets))
    rest = (meeting.select("token", F.col("line_at").alias("at"), F.col("line_n").alias("n"), F.col("line_place").alias("place"))
            .join(small_if(gone, gone.count()), "at", "left_anti"))
    rest = stored(rest.join(sets.select("at", *_bitmap("tokens")), "at"))
    side = lambda name: rest.select("token", *[F.col(c).alias(f"{name}_{c}") for c in rest.columns if c != "token"])
    others = (side("a").join(side("b"), "token").where("a_at < b_at").where(_may_match("a", "b") & _may_be_close("a", "b"))
              .select(F.col("a_at").alias("earlier"), F.col("b_at").alias("later")))
    gone = stored(gone.unionAll(_matches(others, sets)))
    kept = firsts.select("at").join(small_if(gone, gone.count()), "at", "left_anti")
    return (kept.groupBy(F.shiftright("at", LINE_BITS).alias("place")).agg(F.sort_array(F.collect_list(_no("at"))).alias("kept"))
            .join(placed, "place").select(F.col("row").alias(row_col), "kept"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each text's repeated lines taken out.

    Lines without words stay, as do NULL texts and all rows, whatever is left of
    them. Ids may be NULL or repeated; they only order the lines.
    """
    rows = numbered(docs)
    kept = stored(kept_by_row(rows, "_row", id_col, text_col).withColumnRenamed("kept", "_kept"))
    kept = small_if(kept, kept.agg(F.coalesce(F.sum(1 + F.size("_kept")), F.lit(0))).first()[0])
    lines = F.filter(F.split(text_col, "\n"),
                     lambda line, i: F.array_contains(F.coalesce("_kept", F.array().cast("array<int>")), i)
                     | (F.trim(line) == ""))
    return (rows.join(kept, "_row", "left")
            .withColumn(text_col, F.array_join(lines, "\n")).select(*docs.columns))
