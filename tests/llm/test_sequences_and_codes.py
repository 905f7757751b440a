"""Periodic stretches, vector codes and language scores against direct computations.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import backoff, periodic_runs, queries, vector_codes


def all_runs(words):
    """Every run, by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def repetitive(rng):
    """Words with repeated stretches of all periods, some within others."""
    words = []
    while len(words) < rng.choice([5, 60, 300, 700]):
        part = [str(rng.randrange(rng.choice([1, 2, 3, 100]))) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 31, 64, 70]))]
        words += (part * 9)[:rng.randint(1, len(part) * 9)]
    return words


def test_runs_equal_all_periods_tried(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", *[" ".join(repetitive(rng)) for _ in range(80)]]
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, words int")
    rows = periodic_runs.with_runs(docs.unionAll(docs)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        runs = [tuple(r) for r in row["periodic"]["runs"]]
        assert runs == all_runs(words) and row["runs"] == "kept"
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["periodic"]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0


def test_digests_of_runs(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "y y y y y y y y y y"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in queries.periodic_stretches(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 1, 10, 2, 5000, sha("1,10,2\n11,10,1\n"), sha("x a b y"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha(""))


def coded(vectors):
    """Codes, errors and codebooks by comparing every part with every entry."""
    parts = np.floor(np.array(vectors) * 1024).astype(int).reshape(len(vectors), 4, -1)
    codes, errors, books = [""] * len(vectors), np.zeros(len(vectors), int), []
    for k in range(4):
        own, book = parts[:, k], parts[:256, k].copy()
        for learning in (True, True, True, True, False):
            away = ((own[:, None] - book[None]) ** 2).sum(axis=2)
            near = away.argmin(axis=1)
            for entry in set(near.tolist()) if learning else ():
                book[entry] = own[near == entry].sum(axis=0) // (near == entry).sum()
        codes, errors = [c + f"{n:02x}" for c, n in zip(codes, near)], errors + away.min(axis=1)
        books += book.ravel().tolist()
    return codes, errors.tolist(), ",".join(map(str, books))


@pytest.mark.parametrize("number", [3, 700])
def test_codes_equal_direct_comparison(spark, number):
    rng = np.random.default_rng(number)
    # Few different values, so parts share beginnings, repeat and tie.
    vectors = (rng.integers(-3, 4, (number, 8)) / 7).tolist()
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 4]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)] + [(10_000 + i, v, 1, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    found, books = vector_codes.compressed(table)
    codes, errors, text = coded(vectors)
    got = {r["vec_id"]: (r["compressed"]["code"], r["compressed"]["error"], r["code"]) for r in found.collect()}
    assert got == {i: (c, e, "x") for i, (c, e) in enumerate(zip(codes, errors))}
    assert books.text() == text


def test_no_vectors_and_a_length_that_four_does_not_divide(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0, 1e300]), (1, [0.5, 2.0, 1e300])], "vec_id long, embedding array<double>")
    found, books = vector_codes.compressed(table)
    assert [tuple(r["compressed"]) for r in found.collect()] == [("00000000", 0)] * 2
    assert books.entries.shape == (4, 2, 1)
    found, books = vector_codes.compressed(table.limit(0))
    assert found.count() == 0 and books is None


class DirectModel:
    """Katz backoff by definition, on dictionaries."""

    def __init__(self, texts, order):
        self.counts = defaultdict(Counter)
        for words in texts:
            for i in range(len(words)):
                for n in range(1, order + 1):
                    self.counts[n, self.context(words, i, n)][words[i]] += 1
        self.words = self.counts[1, ()]
        by_length = defaultdict(Counter)
        for (n, _), after in self.counts.items():
            by_length[n].update(after.values())
        self.kept = {n: backoff.kept_shares([0] + [c[r] for r in range(1, 7)]) for n, c in by_length.items()}

    def context(self, words, i, n):
        if n == 1:
            return ()
        return (n,) if i == 0 else self.context(words, i - 1, n - 1) + (words[i - 1],)

    def p(self, words, i, n, word):
        if n == 1:
            return (self.words[word] + 0.5) / (self.words.total() + 0.5 * (len(self.words) + 1))
        after = self.counts.get((n, self.context(words, i, n)))
        if not after:
            return self.p(words, i, n - 1, word)
        left = {w: c * self.kept[n][min(c, 6)] for w, c in after.items()}
        total, kept = after.total(), sum(left.values())
        total += total - kept < 1e-9 * total
        if word in after:
            return left[word] / total
        others = 1 - sum(self.p(words, i, n - 1, w) for w in after)
        return (1 - kept / total) / others * self.p(words, i, n - 1, word)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_definition_and_add_up_to_one(spark, order, monkeypatch):
    monkeypatch.setattr(backoff, "TABLE", 100)
    rng = random.Random(order)
    common = "The of a harbour wall winter cost Agreed mill ion é north".split()
    texts = [None, "", " \n", *[" ".join(rng.choice(common) if rng.random() < 0.9 else f"w{rng.randrange(99)}"
                                         for _ in range(rng.choice([1, 5, 40, 90]))) for _ in range(80)]]
    docs = spark.createDataFrame([(i, t, i % 5 != 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, known boolean, score string").repartition(4)
    scores, tokens = backoff.katz_scores(docs, F.col("known"), order=order)
    words = [[*(t or "").replace("T", "t").replace("A", "a").split(), "\n"] for t in texts]
    model = DirectModel([w for i, w in enumerate(words) if i % 5 != 1], order)
    assert tokens == model.words.total()
    rows = {r["doc_id"]: r for r in scores.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(words):
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(text), sum(w in model.words for w in text))
        for column, n in (("base_score", 1), ("score", order)):
            assert math.isclose(rows[i][column], sum(math.log10(model.p(text, k, n, w)) for k, w in enumerate(text)), rel_tol=1e-9)
    for k in range(3):
        assert math.isclose(sum(model.p(words[-1], k, order, w) for w in [*model.words, "not in any text"]), 1)


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (1, "a b")], "doc_id long, text string")
    scores, tokens = backoff.katz_scores(docs, F.lit(None).cast("boolean"))
    assert tokens == 0 and sorted(r["n_tokens"] for r in scores.collect()) == [2, 3, 3]
    assert backoff.katz_scores(docs.limit(0), F.lit(True))[0].count() == 0


def test_context_tells_known_prose_from_shuffled_words(spark):
    rng = random.Random(6)
    phrases = [" ".join(f"w{rng.randrange(300)}" for _ in range(12)) for _ in range(40)]
    docs = [(i, " ".join(rng.choices(phrases, k=10)), i % 5 != 1) for i in range(200)]
    scores, _ = backoff.katz_scores(spark.createDataFrame(docs, "doc_id long, text string, known boolean"), F.col("known"))
    unseen = scores.where("NOT learns").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.5 * unseen[1]
