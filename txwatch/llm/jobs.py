"""Every job on text and embedding tables as a function of a folder of Parquet tables.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``),
``labels`` (``doc_id, toxic``) and ``embeddings`` (``vec_id, embedding,
label``) as ``<name>.parquet``. Two jobs take a DataFrame instead, so that a caller
can prepare the rows first. Tokenizer files are read from ``tokenizers``,
by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm import common, jaccard_join, kd_search, license_index, mixing, packed_ids, pivot_neighbours, prefix_bpe, repeated_text, repeated_units, secrets, toxicity, turn_repair, word_runs
from txwatch.sources.sinks import run_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Ends each document in the packed ids.
END_ID = 1
#: Licences that are reported by themselves, with the phrase that names each.
NAMED_LICENCES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    common.ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, out: str | None = None) -> DataFrame:
    """Encode all documents, write their ids bit-packed, and index and check what the files hold."""
    path = out or run_dir(spark, "packed-ids")
    packed_ids.write_packed(_table(spark, folder, "documents"), path, common.tokenizer_file(tokenizers, WORD_VOCABULARY), END_ID)
    return packed_ids.read_packed(spark, path)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, disguised spelling included."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once text of earlier documents is removed."""
    return repeated_text.remove_repeated_text(_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of each document's byte-level ids and of the bytes that they decode to."""
    return prefix_bpe.encode_and_decode(_table(spark, folder, "documents"), common.tokenizer_file(tokenizers, BYTE_VOCABULARY))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with the sources' target weights takes each document."""
    return mixing.mix(_table(spark, folder, "documents"))


def without_repeated_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the sentences and lines that came before."""
    return repeated_units.remove_repeated_units(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return kd_search.nearest_by_product(_table(spark, folder, "embeddings"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal vectors that each vector belongs to."""
    return pivot_neighbours.near_duplicates(_table(spark, folder, "embeddings"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation, the cheapest repair, and a digest of the repaired turns."""
    common.ship_package(turns.sparkSession)
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return turn_repair.repair_conversations(turns).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(said, "\n"), 256).alias("repaired_sha256"),
    )


def repeating_runs(docs: DataFrame) -> DataFrame:
    """The longest stretch of each document that repeats itself, with digests of all such runs and of the collapsed text."""
    common.ship_package(docs.sparkSession)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = word_runs.collapse_runs(docs).withColumn("longest", longest)
    length = -F.col("longest.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = license_index.find_licences(_table(spark, folder, "documents"))
    named = F.filter("matches", lambda m: m["phrase"].isin(list(NAMED_LICENCES.values())))
    starts = F.transform("named", lambda m: m["start"])

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
