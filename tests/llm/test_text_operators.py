"""The text operators against brute force, on small rows made up for these tests.

The rows hold NULL, empty and long texts, repeats, and columns named like results.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from emberline.llm import (
    bpe,
    contamination,
    line_dedup,
    main_text,
    neighbours,
    quality,
    queries,
    simhash,
    surrogates,
    unigram_counts,
    uniform_shuffle,
)
from emberline.llm.components import connected_components

TEXTS = "doc_id long, text string, shard string, n_hit string, spans string"


def texts(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(rows)], TEXTS)


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "harbour", "wall", "winter", "cost", "agreed", "mill", "ion", "committee",
                                "été", "straße", "42", "rain,", "north."]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    return [None, "", "   ", "a", "A", prose(rng, 20_000), *[prose(rng, rng.randint(1, 60)) for _ in range(60)],
            *["same line\n" + prose(random.Random(1), 30)] * 4]


def test_shards_are_even_and_slots_gapless(spark, odd_texts):
    docs = texts(spark, odd_texts).repartition(5)
    path = os.path.join(spark.sparkContext.getCheckpointDir(), "shuffle-input")
    docs.write.mode("overwrite").parquet(path)
    rows = uniform_shuffle.shuffle_into_shards(spark.read.parquet(path), 7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(odd_texts)))
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert uniform_shuffle.shuffle_into_shards(spark.read.parquet(path).limit(0), 7).count() == 0


def test_matrix_follows_the_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    draws = [uniform_shuffle.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    want = np.random.default_rng(2).hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - np.var(want)) < 0.2
    assert abs(uniform_shuffle.hypergeometric(rng, 10**11, 10**11, 10**6) - 500_000) < 5_000
    matrix = uniform_shuffle.communication_matrix([5, 0, 12, 6], 4, rng)
    assert matrix.sum(axis=1).tolist() == [5, 0, 12, 6] and sorted(matrix.sum(axis=0)) == [5, 6, 6, 6]


def test_token_ids_equal_the_library(spark, odd_texts):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    library.no_truncation()
    odd = [*odd_texts, "x <|endoftext|>\n\n  y's", "ſ　😀\x1c a", "a" * 5000]
    ids = texts(spark, odd).select("doc_id", bpe.encoder()("text").alias("ids"))
    for row in ids.withColumn("back", bpe.decoder()("ids")).collect():
        text = odd[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["back"] == text
    for row in texts(spark, odd).select("doc_id", bpe.coder()("text").alias("coded")).collect():
        text = odd[row["doc_id"]] or ""
        assert np.frombuffer(row["coded"]["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["coded"]["text"] == text
    assert texts(spark, odd).limit(0).select(bpe.coder()("text")).count() == 0


def test_unigram_counts_equal_the_library(spark, odd_texts):
    pieces = unigram_counts.ranked_pieces()
    library = Tokenizer(models.Unigram(list(pieces), unk_id=0))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    odd = [*odd_texts, "中中 é\n\n▁x", "<unk> a  b"]
    for row in texts(spark, odd).select("doc_id", unigram_counts.token_counter()("text").alias("n")).collect():
        assert row["n"] == len(library.encode(odd[row["doc_id"]] or "").ids)


def groups_of(nodes, linked):
    """Smallest member of each node's component, by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 10), (7, 7), (None, 3), (5, 4), (20, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {5: 2, 4: 2, 3: 2, 2: 2, 20: 2, 9: 8, 8: 8, 10: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_are_linked(spark):
    rng = random.Random(5)
    # Small moves from a few centres give crowded neighbourhoods as well as pairs.
    prints = {c ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for c in (0, 2**40 + 77, 12345) for _ in range(50)}
    prints = sorted(prints | {rng.getrandbits(63) for _ in range(30)})
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert all((a ^ b).bit_count() <= 2 for a, b in links.collect())
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {p: found.get(p, p) for p in prints} == want


def test_simhash_groups(spark, odd_texts):
    rows = simhash.simhash_groups(texts(spark, odd_texts)).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    want = groups_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert prints[0] == prints[1] == prints[2] == 0 and prints[3] == prints[4]
    assert simhash.simhash_groups(texts(spark, [])).count() == 0


def test_one_row_stays_of_each_group_of_near_copies(spark):
    rng = random.Random(11)
    a, b, c, d = (prose(rng, 40) for _ in range(4))
    rows = [(None, a), (5, a), (5, a), (9, a), (None, b), (None, c), (None, c), (6, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == sorted([(5, a), (0, b), (0, c), (6, d)])


def test_repeated_lines_against_all_pairs(spark):
    rng = random.Random(7)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * 3 + str(rng.randrange(40)) for _ in range(30)] for _ in range(12)]
    lines = []
    for _ in range(150):
        line = list(rng.choice(base))
        if rng.random() < 0.6:
            line[rng.choice([0, 1, 28, 29])] = f"new{rng.randrange(1000)}"
        lines.append(" ".join(line[: rng.choice([3, 12, 30, 30])]))
    rows = ["\n".join(lines[i:i + 3]) for i in range(0, 150, 3)] + [None, "", "\n\n"]
    kept = {(r["doc_id"], no) for r in line_dedup.kept_by_row(texts(spark, rows), "doc_id").collect() for no in r["kept"]}

    def tokens(line):
        words = line.lower().split(" ")
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}

    every = [((d, n), tokens(line)) for d, t in enumerate(rows) for n, line in enumerate((t or "").split("\n")) if line]
    alike = lambda a, b: len(a & b) * 10 >= 8 * len(a | b)
    for i, (at, own) in enumerate(every):
        earlier = [other for other, t in every[:i] if alike(t, own)]
        assert earlier if at not in kept else not kept.intersection(earlier)
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(texts(spark, rows)).collect()}
    assert left[50] is None and left[51] == "" and left[52] == "\n\n" and len(left) == len(rows)
    assert line_dedup.without_repeated_lines(texts(spark, [])).count() == 0


def test_rows_without_an_id_of_their_own_keep_their_lines(spark, tmp_path):
    line = "the harbour wall was mended before the winter"
    rows = [(None, line), (None, "a second text"), (7, line + "\nsomething else"), (8, "once"), (8, "once"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = line_dedup.without_repeated_lines(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "-") for r in left) == [
        (0, "-"), (0, "a second text"), (0, line), (7, "something else"), (8, "-"), (8, "once")]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.repeated_lines(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["n_lines"], r["n_removed"]) for r in found) == [
        (0, 0, 0), (0, 1, 0), (0, 1, 0), (7, 2, 1), (8, 1, 0), (8, 1, 1)]


def test_surrogates_in_rows_without_an_id_of_their_own(spark):
    # Made-up addresses.
    rows = [(None, "from 10.20.30.40"), (None, "to 10.20.30.41"), (3, "from 10.20.30.40"), (3, "at 10.20.30.42"), (None, "x")]
    found = surrogates.replace_private(spark.createDataFrame(rows, "doc_id long, text string"), b"k").collect()
    assert sorted((r["doc_id"] or 0, r["text"].split()[0], r["n_entities"]) for r in found) == [
        (0, "from", 1), (0, "to", 1), (0, "x", 0), (3, "at", 1), (3, "from", 1)]
    assert not any("10.20.30.4" in r["text"] for r in found)


def test_benchmark_spans_against_all_windows(spark):
    rng = random.Random(9)
    items = [prose(rng, 40), prose(rng, 13), "Short ITEM, here", "one", "", None, prose(rng, 60)]
    rows = [None, "", "nothing at all", "x short item HERE y", prose(rng, 50) + " " + items[0] + " " + prose(rng, 9),
            items[6][60:260], "One and one", (items[1] + " ") * 3]
    table = spark.createDataFrame(list(enumerate(items)) + [(0, items[0]), (None, "nothing")], "item_id long, text string")
    found = contamination.benchmark_spans(texts(spark, rows), table).collect()
    windows = {}
    for i, item in enumerate(items):
        words = contamination.words_of(item)
        for k in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(i))
    for row in found:
        words, hit, ids = contamination.words_of(rows[row["doc_id"]]), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        assert (row["n_words"], row["n_hit"], {s["item_id"] for s in row["spans"]}) == (len(words), len(hit), ids)
    assert contamination.benchmark_spans(texts(spark, []), table).count() == 0
    clean = contamination.benchmark_spans(texts(spark, rows), table.limit(0)).collect()
    assert len(clean) == len(rows) and not any(r["n_hit"] or r["spans"] for r in clean)


def test_windows_of_a_passage_that_many_texts_share(spark):
    rng = random.Random(14)
    items = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3)]
    # Overlapping halves of one item, and twelve words of another, which is one too few.
    shared = items[0].split()
    rows = [f"{prose(rng, 9)} {' '.join(shared[k:k + 20])}! {' '.join(items[1].split()[:12])} x" for k in range(0, 40, 2)] * 3
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.benchmark_spans(texts(spark, rows), table).collect()
    assert len(found) == 60 and all(r["n_hit"] == 20 and {s["item_id"] for s in r["spans"]} == {"0"} for r in found)


def test_contaminated_documents_leave_and_columns_stay(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = texts(spark, ["clean", item, None, item + " and" * 500])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [
        (0, "clean", "x", "y", "z"), (2, None, "x", "y", "z"), (3, item + " and" * 500, "x", "y", "z")]


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16)).astype("float32")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16),
                                                         (904, [1.0, None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for i in range(0, 400, 20):
        scores = x.astype(float) @ x[i].astype(float)
        scores[i] = -9
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == i)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(400), -scores.round(12)))[:10].tolist()))
    assert hits >= 0.9 * 200
    assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == 0), key=lambda r: r["rank"])] == list(range(100, 110))
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    good = [prose(rng, rng.randint(20, 200)).capitalize() for _ in range(600)]
    bad = ["!! ".join(prose(rng, 40).upper().split()) for _ in range(60)] + [f"{w} " * 50 for w in "abcdefghij" * 6]
    docs = texts(spark, good + bad)
    model = quality.learn_quality(docs, docs.where("doc_id < 600 and doc_id % 2 = 0"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(model, F.col("text"))).collect()}
    assert np.mean([scores[i] >= 0.3 for i in range(1, 600, 2)]) > 0.97
    assert np.mean([scores[i] < 0.3 for i in range(600, 720)]) > 0.9
    assert quality.learn_quality(docs, docs.limit(0)) is None


def test_surrogates_keep_kind_format_and_identity(spark):
    # Personal data and secrets below are made up.
    rows = ["Mail ann.b@mail.example.com or call +1 (017) 555-7713.", "Call +1 017 555 7713 from 10.20.30.40 today.",
            'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" card 4111 1111 1111 1111', "Mrs. Berling met Mr. Harlow.",
            "Nothing private, 1234 words.", None, "", "card 4111111111111111 again"]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_private(texts(spark, rows), b"test key").collect()}
    digits = lambda text: "".join(filter(str.isdigit, text))
    assert len(out) == len(rows) and all(out[i] == rows[i] for i in (4, 5, 6))
    for secret in ("ann.b@", "555-7713", "10.20.30.40", "04dbebab", "4111", "Berling", "Harlow"):
        assert not any(secret in (text or "") for text in out.values())
    assert digits(out[0])[:11] == digits(out[1])[:11]
    card = digits(out[7])
    assert card in digits(out[2]) and surrogates._luhn(card) == 0
    assert out[3].split()[1].endswith(("ia", "ella", "ina", "ette"))


def test_surrogates_of_whole_names_and_all_phone_formats(spark):
    # Names and numbers below are made up.
    rows = ["Frau Müller kam. Müllers Hund sah Frau Schröder und Señora González.", "Mr. John Smith left. Smith's car, John.",
            "Herr Dr. Lüdenburg-Krause traf Mr O'Brannan.", "Пришёл господин Иванов. Иванов ушёл.", "Mr. 王伟, Κυρία Παπαδοπούλου",
            "06 12 34 56 78", "+33 6 12 34 56 78", "+49 30 1234567", "Opened 2024-01-15 at 12:30, Smith."]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_private(texts(spark, rows), b"test key").collect()}
    for name in ("Müller", "Schr", "röder", "Gonz", "ález", "John", "Smith", "Lüdenburg", "Krause", "Brannan", "Иванов", "王伟", "Παπα"):
        assert not any(name in out[i] for i in range(8)), name
    first = out[0].split()
    assert first[3] == first[1] + "s" and first[2] == "kam."
    given, surname = out[1].split()[1:3]
    assert out[1] == f"Mr. {given} {surname} left. {surname}'s car, {given}."
    assert all("\u0400" <= c <= "\u04ff" for c in out[3] if c.isalpha())
    for i in (5, 6, 7):
        assert out[i] != rows[i] and [c.isdigit() for c in out[i]] == [c.isdigit() for c in rows[i]]
    assert out[8] == rows[8]


@pytest.mark.parametrize("start", ["AKIA", "sk-", "ghp_", "gho_", "ghu_", "ghs_", "ghr_"])
def test_secrets_of_letters_only_are_found(start):
    # A made-up key.
    key = start + "QWERTZUIOPASDFGH" + "JKLY" * (start != "AKIA")
    assert surrogates.found_in(f"the key = {key} is old") == [("secret", key)]


def test_surrogates_never_collide(spark):
    # Addresses of this form have few surrogates, so first attempts may coincide.
    entities = spark.createDataFrame([("ip", f"{i}.1.1.1") for i in range(1, 10)], "kind string, entity string")
    found = surrogates.assign_surrogates(entities, b"k").collect()
    made = [r["surrogate"] for r in found]
    assert len(set(made)) == 9 and not set(made) & {r["entity"] for r in found}


PAGE = """<html><head><title>t</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li></ul>
</nav><div class="ad">Buy it now.</div><article><h1>Wall &amp; harbour</h1><p>{0}<p><b>{1}</b><br>more</p></article>
<footer>&copy; somebody</footer></body></html>"""


def test_main_text_of_pages(spark):
    rng = random.Random(8)
    parts = [(prose(rng, rng.randint(5, 90)), prose(rng, 40)) for _ in range(80)]
    rows = [(i, PAGE.format(*p)) for i, p in enumerate(parts)] + [(900, None), (901, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    trees = main_text.learn_article(pages)
    found = {r[0]: r[1] for r in pages.select("page_id", main_text.main_text(trees, F.col("html"))).collect()}
    assert found[900] == found[901] == ""
    assert all(found[i] == f"Wall & harbour {a} {b} more" for i, (a, b) in enumerate(parts))
    assert main_text.learn_article(pages.limit(0)) is None


#: Page layouts around a headline and two paragraphs; the last two have no element made for articles.
LAYOUTS = {
    "article": '<nav><a href="/">Home</a></nav><article><h1>{0}</h1><p>{1}</p><p>{2}</p></article><footer>(c) us</footer>',
    "own header": '<main class="no-sidebar"><header><h1>{0}</h1><p>By A. Writer</p></header><p>{1}</p><p>{2}</p></main>'
                  '<aside><p>Read on</p></aside>',
    "section": '<article><h1>{0}</h1><section><p>{1}</p></section><p>{2}</p><div class="post-comments"><p>So true!</p></div></article>',
    "setting": '<ul class="menu"><li><a href="/">Home</a></li></ul><div class="post share-enabled"><h1>{0}</h1><p>{1}</p><p>{2}</p></div>'
               '<div class="related-posts"><p>Read on</p></div>',
    "id": '<div id="top-nav"><a href="/">Home</a></div><div id="content"><h1>{0}</h1><p>{1}</p><p>{2}</p></div>'
          '<div id="siteFooter"><p>(c) us</p></div>',
}


@pytest.mark.parametrize("marked", [True, False])
def test_main_text_of_several_layouts(spark, marked):
    rng = random.Random(12)
    rows = [(i, name, [prose(rng, 6), prose(rng, rng.randint(30, 90)), prose(rng, 40)]) for i, name in enumerate([*LAYOUTS] * 20)]
    pages = spark.createDataFrame([(i, f"<html><body>{LAYOUTS[name].format(*parts)}</body></html>") for i, name, parts in rows],
                                  "page_id long, html string")
    # Where no page marks its article, a plain rule has to do.
    trees = main_text.learn_article(pages if marked else pages.where("html not like '%<article%' and html not like '%<main%'"))
    assert (trees is not None) == marked
    found = {r[0]: r[1] for r in pages.select("page_id", main_text.main_text(trees, F.col("html"))).collect()}
    wrong = [(name, found[i]) for i, name, parts in rows if found[i] != " ".join(parts)]
    assert not wrong, wrong[0]


def test_very_long_inputs_take_time_in_proportion():
    # Each takes hours if the time grows with the square of the length.
    for html in ("<div>" * 100_000 + "</p>" * 100_000, "<!-" * 300_000):
        assert len(main_text.parse(html)) <= 100_001
    assert surrogates.occurrences("a1" * 500_000) == []
    key = "sk-" + "a" * 1_000_000
    assert len(surrogates.surrogate("secret", key, b"k", 0)) == len(key)


def test_neighbours_answers_are_full_on_small_tables(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(22, 64))
    # An opposite vector shares no cell with the first one.
    x[21] = -x[0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=21, probes=12).collect()
    for i in (0, 20):
        mine = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == i), key=lambda r: r["rank"])]
        assert mine == [v for v in np.argsort(-(x @ x[i])).tolist() if v != i]
    assert neighbours.nearest(vectors.limit(1), F.lit(True)).count() == 0
