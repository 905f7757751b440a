"""From raw documents to training tokens, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import bpe, contamination, line_dedup, quality, queries, simhash
from emberline.llm.tables import numbered, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(spark, docs, sf_dir)
    return docs.where(quality.quality_score(model, F.col("text")) >= queries.GOOD_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts that repeat earlier lines."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one of the smallest id, rows without an id last."""
    rows = numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash.simhash_groups(rows.select(place.alias("place"), "text"), id_col="place")
    first = groups.where("place._row = component_id._row").select("place._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    found = contamination.benchmark_spans(rows, queries.table(spark, sf_dir, "benchmark"), text_col="row.text")
    return found.where(~contamination.is_contaminated()).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the text again."""
    row = F.struct(*docs.columns).alias("row")
    coded = docs.select(row, bpe.coder()("text").alias("coded"))
    return coded.select(
        "row.*", F.col("coded.ids").alias("token_ids"), (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        (F.col("coded.text") == F.coalesce("row.text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
