"""Each operator over the tables of a folder, with what callers usually ask of it."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (
    backoff,
    bpe,
    contamination,
    line_dedup,
    main_text,
    neighbours,
    periodic_runs,
    quality,
    simhash,
    surrogates,
    unigram_counts,
    uniform_shuffle,
    vector_codes,
)
from emberline.llm.tables import numbered, small_if, stored
from emberline.sources.tables import table_path

#: Documents are dealt out to this many shards.
SHARDS = 24
#: A text is kept as good from this score on.
GOOD_FROM = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over 24 shards of equal row counts."""
    placed = uniform_shuffle.shuffle_into_shards(table(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = table(spark, tables_dir, "documents").select("doc_id", bpe.coder()("text").alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, which no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel | None:
    labels = table(spark, tables_dir, "labels")
    return quality.learn_quality(docs, labels.where((F.col("quality") == 1) & ~held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = table(spark, tables_dir, "documents")
    score = quality.quality_score(quality_model(spark, docs, tables_dir), F.col("text"))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = contamination.benchmark_spans(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                          table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("spans.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return simhash.simhash_groups(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the number of its lines and of those that repeat earlier ones, and the lines that stay."""
    docs = numbered(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = line_dedup.kept_by_row(docs, "_row")
    spoken = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    counted = docs.select("_row", "doc_id", F.coalesce(F.size(spoken), F.lit(0)).alias("n_lines"))
    kept_lines = F.coalesce("kept", F.array().cast("array<int>"))
    return (counted.join(kept, "_row", "left")
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size(kept_lines)).alias("n_removed"),
                    kept_lines.alias("kept_lines")))


def surrogate_texts(spark: SparkSession, tables_dir: str, key: bytes = b"replace this key outside tests") -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return (surrogates.replace_private(table(spark, tables_dir, "documents"), key)
            .select("doc_id", "text", "n_entities"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of unigram tokens."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", unigram_counts.token_counter()("text").alias("n_tokens"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages")
    text = main_text.main_text(main_text.learn_article(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """Number, longest one and digests of the periodic stretches of ``docs``, and of the texts without repetitions."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.runs", "periodic.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    exponent = F.floor(1000 * F.col("length") / F.col("period")).cast("long")
    return found.select("doc_id", "n_runs", "start", "length", "period", exponent.alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code, how far it is off, and how far those of its label are off together."""
    coded, books = vector_codes.compressed(table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded.select("vec_id", "label", "compressed.code", "compressed.error"))
    by_label = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    text = books.text() if books else ""
    return (coded.join(small_if(by_label, 2 * by_label.count()), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256")))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is by a language model that hasn't seen a fifth of the documents."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores, tokens = backoff.katz_scores(table(spark, tables_dir, "documents"), ~held)
    return scores.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
