"""Score texts with a Katz backoff language model learnt from the corpus itself.

A word's probability after its context is its discounted share of what followed
that context in training. A word never seen there gets its probability after the
next shorter context instead, times the context's backoff weight, which makes all
words' probabilities add up to one. Single words have add-half probabilities, with
one more kind of word for all unknown ones.

Texts are packed into blocks of numbered words. A block asks for the counts of its
distinct word sequences, not of every occurrence: questions are dealt out by hash to
tables that hold each key once, and each answer goes back to the block that asked. So
what is shuffled is counted within a block first, no sequence or context is frequent
enough to weigh on one task, and nothing of the model passes through the driver but a
few totals.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import stored
from emberline.session import checkpoint_root

#: Words of the longest sequences counted.
ORDER = 2
#: Sequences seen more often than this keep their whole count.
DISCOUNTED = 5
#: Tokens of a block, but for texts that are longer, and of one table of counts.
BLOCK, TABLE = 1 << 21, 1 << 20

# The end of a text, which as white space can't be a word, and the context of its first word.
_END, _START = b"\n", np.uint64(xxhash.xxh64_intdigest(b" "))
_BLOCK = "block bigint, ids array<{id}>, learns array<boolean>, sizes array<bigint>, words binary, tokens binary"
_QUESTION = "step int, part int, block bigint, keys binary, values binary"
_ANSWER = "step int, part int, block bigint, answer binary, totals array<bigint>"


def _packed(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers with all their first bytes first, and so on, which compresses well."""
    return np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def _sequence(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of words after contexts."""
    x = (context * np.uint64(3) + word) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@dataclass
class Model:
    """What holds for the whole corpus: training tokens and kinds of them, and shares that counts keep, by length."""

    order: int
    tokens: int = 0
    kinds: int = 0
    kept: dict[int, np.ndarray] = field(default_factory=dict)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.kept[n][np.minimum(counts, DISCOUNTED + 1)]


def kept_shares(number: list[int]) -> np.ndarray:
    """By count, the share of it that stays after Good-Turing discounting.

    ``number[r]`` is how many sequences occur ``r`` times. Counts above
    :data:`DISCOUNTED` stay whole, as do those whose discount the numbers don't support.
    """
    share = np.ones(DISCOUNTED + 2)
    if number[1]:
        above = (DISCOUNTED + 1) * number[DISCOUNTED + 1] / number[1]
        for r in range(1, DISCOUNTED + 1):
            if number[r] and above < 1:
                value = ((r + 1) * number[r + 1] / (r * number[r]) - above) / (1 - above)
                share[r] = value if 0 < value < 1 else 1
    return share


class Block:
    """A block's tokens and the answers it has got so far."""

    def __init__(self, row: dict, model: Model, answers: dict[int, np.ndarray]):
        self.model, self.answers = model, answers
        self.sizes = np.array(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learns = np.repeat(np.array(row["learns"], bool), self.sizes)
        self.keys = {1: np.frombuffer(row["words"], np.uint64)[np.frombuffer(row["tokens"], np.uint32)]}
        self.contexts = {}
        for n in range(2, model.order + 1):
            self.contexts[n] = np.concatenate(([_START], self.keys[n - 1][:-1]))
            self.contexts[n][self.starts] = _START + np.uint64(n)
            self.keys[n] = _sequence(self.contexts[n], self.keys[1])

    def counts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each token's training count with the ``n - 1`` before it, and where this
        block is the one to report that sequence."""
        distinct, first, place = np.unique(self.keys[n], return_index=True, return_inverse=True)
        answer = self.answers[n]
        reports = np.zeros(len(place), bool)
        reports[first] = answer & 1
        return (answer >> 1)[place], reports

    def probability(self, n: int) -> np.ndarray:
        """Each token's probability after the ``n - 1`` before it."""
        counts, _ = self.counts(n)
        if n == 1:
            return (counts + 0.5) / (self.model.tokens + 0.5 * (self.model.kinds + 1))
        _, place = np.unique(self.contexts[n], return_inverse=True)
        seen, weight = self.answers[-n].view(np.float64).reshape(2, -1)[:, place]
        return np.where(counts > 0, self.model.discounted(n, counts) / np.maximum(seen, 1), weight * self.probability(n - 1))

    def count_questions(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the distinct sequences and their counts in training texts."""
        for n, keys in self.keys.items():
            distinct, place = np.unique(keys, return_inverse=True)
            yield n, distinct, np.bincount(place, self.learns, len(distinct))[None]

    def context_questions(self, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each context the words seen after it that this block reports: their count,
        what is left of it, and their probability without the context's first word."""
        distinct, place = np.unique(self.contexts[n], return_inverse=True)
        counts, reports = self.counts(n)
        own = reports & (counts > 0)
        columns = counts, self.model.discounted(n, counts), self.probability(n - 1)
        yield -n, distinct, np.stack([np.bincount(place[own], c[own], len(distinct)) for c in columns])


def _count_answers(values: np.ndarray, first: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Twice each key's total, plus one for the first who asked; totals: how many keys
    occur 0, 1, ... times, then all keys and their sum."""
    sums = np.bincount(place, values[0]).astype(np.int64)
    answer = 2 * sums[place]
    answer[first] += 1
    few = np.bincount(sums[sums <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
    return answer[None], [*few.tolist(), int((sums > 0).sum()), int(sums.sum())]


def _context_answers(values: np.ndarray, first: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Each context's count and backoff weight: the share that discounts leave over,
    spread over the probability of the words not seen there.

    Where nothing is discounted, the context counts as seen once more.
    """
    seen, left, lower = (np.bincount(place, v) for v in values)
    seen = np.where((seen > 0) & (seen - left < 1e-9 * seen), seen + 1, seen)
    weight = np.where(seen > 0, (1 - left / np.maximum(seen, 1)) / np.maximum(1 - lower, 1e-12), 1.0)
    return np.stack([seen, weight])[:, place], []


def _asked(questions: Iterator[tuple[int, np.ndarray, np.ndarray]], block: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Questions cut up by the leading bits of their keys, which are in order."""
    for step, keys, values in questions:
        part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=1 << bits))
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield pa.RecordBatch.from_pydict({
                "step": pa.array([step], pa.int32()), "part": pa.array([part[low]], pa.int32()), "block": [block],
                "keys": [_packed(keys[low:high])], "values": [_packed(np.ascontiguousarray(values[:, low:high], np.float64))]})


def _answered(questions: DataFrame, answer: Callable) -> DataFrame:
    """Add up each key's values over all blocks that ask for it, and answer each block."""

    def table(asked: pa.Table) -> pa.Table:
        keys = [_unpacked(k.as_py(), np.uint64) for k in asked["keys"]]
        values = [_unpacked(v.as_py(), np.float64).reshape(-1, len(k)) for v, k in zip(asked["values"], keys)]
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        answers, totals = answer(np.concatenate(values, axis=1), first, place)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"step": asked["step"], "part": asked["part"], "block": asked["block"],
                         "answer": [_packed(np.ascontiguousarray(a)) for a in np.split(answers, cuts, axis=1)],
                         "totals": pa.array([totals] + [None] * (len(keys) - 1), pa.list_(pa.int64()))})

    return stored(questions.groupBy("step", "part").applyInArrow(table, _ANSWER))


def _answers(rows: pa.Table) -> dict[int, np.ndarray]:
    """A block's answers by step, in the order of its keys."""
    by_step: dict[int, list[np.ndarray]] = {}
    for row in rows.select(["step", "part", "answer"]).sort_by([("step", "ascending"), ("part", "ascending")]).to_pylist():
        columns = 2 if row["step"] < 0 else 1
        by_step.setdefault(row["step"], []).append(_unpacked(row["answer"], np.int64).reshape(columns, -1))
    return {step: np.concatenate(found, axis=1).ravel() for step, found in by_step.items()}


def _blocks(docs: DataFrame) -> str:
    """Store ``docs`` of ``id``, ``learns`` and ``text`` as a table of blocks, bucketed so that joins leave them in place.

    Returns the name by which the catalog knows the table.
    """
    spark, id_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()

    def packed(rows: list[tuple], block: int, kind: pa.DataType) -> pa.RecordBatch:
        ids, learns, texts = zip(*rows)
        words = pa.array([w for text in texts for w in (*text, _END)], pa.binary()).dictionary_encode()
        keys = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
        return pa.RecordBatch.from_pydict({
            "block": [block], "ids": pa.array([list(ids)], pa.list_(kind)), "learns": [list(learns)], "sizes": [[len(text) + 1 for text in texts]],
            "words": [keys.tobytes()], "tokens": [words.indices.to_numpy(zero_copy_only=False).astype(np.uint32).tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, block = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for id_, learns, text in zip(*(batch[c] for c in ("id", "learns", "text"))):
                rows.append((id_.as_py(), learns.as_py(), (text.as_py() or "").encode().lower().split()))
                size += len(rows[-1][2]) + 1
                if size >= BLOCK:
                    yield packed(rows, block, batch.schema.field("id").type)
                    rows, size, block = [], 0, block + 1
        if rows:
            yield packed(rows, block, batch.schema.field("id").type)

    name = f"token_blocks_{uuid.uuid4().hex}"
    (docs.mapInArrow(pack, _BLOCK.format(id=id_type)).write.format("parquet").option("compression", "zstd")
     .option("path", posixpath.join(checkpoint_root(spark), name))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").sortBy("block").saveAsTable(name))
    return name


def katz_scores(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER) -> tuple[DataFrame, int]:
    """A score for each row of ``docs``, from a model of those where ``learns`` holds, and that model's number of tokens.

    Tokens are the words between ASCII white space, A-Z in lower case, and an end
    after each text; a NULL or empty text has only that. Columns: ``id_col``,
    ``learns``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``base_score``, the
    base-10 logarithm of the text's probability by single words alone, and ``score``,
    that with up to ``order - 1`` words of context. Ids may be NULL or repeated; other
    columns are not read. With no row to learn from, all words are equally unknown.
    """
    spark = docs.sparkSession
    name = _blocks(docs.select(F.col(id_col).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"),
                               F.col(text_col).alias("text")))
    blocks = spark.table(name)
    tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    bits = max(0, (tokens // TABLE).bit_length())
    model = Model(order)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _asked(Block(row, model, {}).count_questions(), row["block"], bits)

    answers = _answered(blocks.mapInArrow(ask_counts, _QUESTION), _count_answers)
    for n, place, total in (answers.where("totals IS NOT NULL").select("step", F.posexplode("totals").alias("k", "v"))
                            .groupBy("step", "k").agg(F.sum("v")).orderBy("step", "k").collect()):
        model.kept.setdefault(n, []).append(total)
    if 1 in model.kept:
        *_, model.kinds, model.tokens = model.kept[1]
    model.kept = {n: kept_shares(totals) for n, totals in model.kept.items()}

    def with_answers(ask: Callable, schema: str) -> DataFrame:
        """``ask`` of every block, with all answers so far."""

        def of(block: pa.Table, found: pa.Table) -> pa.Table:
            [row] = block.to_pylist()
            return ask(row | {"ids": pc.list_flatten(block["ids"])}, Block(row, model, _answers(found)))

        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(of, schema)

    for n in range(2, order + 1):
        questions = with_answers(lambda row, block, n=n: pa.Table.from_batches(
            _asked(block.context_questions(n), row["block"], bits)), _QUESTION)
        answers = answers.unionAll(_answered(questions, _context_answers))

    id_type = docs.schema[id_col].dataType.simpleString()

    def score(row: dict, block: Block) -> pa.Table:
        known = block.counts(1)[0] > 0
        of_text = lambda values: np.add.reduceat(values, block.starts)
        return pa.table({"id": row["ids"], "learns": row["learns"], "n_tokens": block.sizes,
                         "n_known": of_text(known.astype(np.int64)), "base_score": of_text(np.log10(block.probability(1))),
                         "score": of_text(np.log10(block.probability(order)))})

    scores = stored(with_answers(score, f"id {id_type}, learns boolean, n_tokens bigint, n_known bigint, "
                                        "base_score double, score double"))
    spark.sql(f"DROP TABLE {name}")
    return scores.withColumnRenamed("id", id_col), model.tokens
