"""The operators over the tables of one data folder, with the settings used in production.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import decontamination, katz, language, mixing, records, secrets, simhash, topk, toxicity, urls, warc
from tickbars.llm.text import remainder

END_OF_TEXT = 2

#: Host, path prefix and verdict of the rules that pages are judged by.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    plan = mixing.schedule(table(spark, folder, "documents"))
    return plan.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of documents that hold an item of the benchmark."""
    return decontamination.contaminated_windows(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from their binary record files."""
    index = records.write_records(table(spark, folder, "documents"), tokenizer_file(), END_OF_TEXT)
    read = records.with_starts(records.record_summaries(index))
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document by a network that four fifths of the labelled rows train."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = remainder(F.col("doc_id"), 5)
    net = language.fit(docs, part != 0)
    found = language.identify(docs.select("doc_id", "text"), net, keep=("doc_id",))
    return found.select("doc_id", (part == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by exact integer inner product."""
    found = topk.top_k(table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5, scale=256)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, a digest of their places, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("id").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.span_text(basic), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through the capture index of its URL."""
    pages = table(spark, folder, "pages")
    index = warc.build_index(warc.write_archives(pages))
    found = warc.read_captures(warc.look_up(pages, index))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that four fifths of the labelled ones train."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"), lambda doc_id: remainder(doc_id, 5) != 0)
    found = toxicity.score(docs, model)
    return found.select(
        F.col("id").alias("doc_id"), (remainder(F.col("id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a Katz model that nine tenths of them train."""
    found = katz.score_corpus(table(spark, folder, "documents"), remainder(F.col("doc_id"), 10) != 0)
    return found.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page may be used, with the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = urls.judge(table(spark, folder, "pages"), rules)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")


def run_summary(found: DataFrame) -> DataFrame:
    """Number of runs per document, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
