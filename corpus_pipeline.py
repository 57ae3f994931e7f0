"""From raw documents to a training set: the stages, each run on what the one before it kept.

``run(spark, folder)`` takes the table ``documents`` of a folder through all
stages. Every stage is written as Parquet to the shared folder and read again, so
a lost executor or a rerun of a later stage costs no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm import common, jaccard_join, jobs, mixing, prefix_bpe, secrets, toxicity
from txwatch.sources.sinks import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic, each row judged by its own text."""
    common.ship_package(spark)
    scored = toxicity.score_toxicity(docs.select(COLUMNS), spark.read.parquet(f"{folder}/labels.parquet"), with_row=True)
    return scored.where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows without an id, and rows that repeat one, are documents like all others; a row with an id stays before one without.
    """
    common.ship_package(spark)
    rows = common.with_row_keys(docs.select(COLUMNS))
    groups = jaccard_join.similar_documents(rows.select("row_key", "text"), "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    members = groups.join(rows.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = members.groupBy("component_id").agg(F.min(order)["row_key"].alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(first, "component_id").where("row_key != first").select("row_key")
    return rows.join(copies, "row_key", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets replaced by their kinds."""
    return secrets.redact(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the sources' target weights ask: not at all, or up to three times.

    Rows without an id, and rows that repeat one, are documents like all others.
    """
    common.ship_package(spark)
    rows = common.with_row_keys(docs.select(COLUMNS))
    copies = mixing.mix(rows, key_column="row_key").where("copies > 0").select(F.col("key").alias("row_key"), "copies")
    taken = rows.join(copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-level token ids of every document taken, as ``token_ids``."""
    common.ship_package(spark)
    return prefix_bpe.encode_and_decode(docs, common.tokenizer_file(None, jobs.BYTE_VOCABULARY), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("byte tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last stage's table."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
