"""From raw documents to token files: language, duplicates, benchmark leaks, source mix, token ids.

Each stage reads what the stage before it kept.  ``run`` writes every stage's
result to the session's shared storage, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import decontamination, language, mixing, records, simhash
from tickbars.llm.queries import END_OF_TEXT, table, tokenizer_file
from tickbars.llm.text import saved


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the labelled languages; without any labels, all that hold a letter."""
    net = language.fit(docs, F.lit(True))
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, net, reject=True).where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest doc_id, of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, by source weight; those of small sources come up to three times."""
    return mixing.mix(docs).select(*docs.columns)


def write_token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row in binary files, in the training order that the mix wrote; summed up as read back."""
    # Spark numbers the files of a sorted table in their order
    order = [F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int"), F.col("_metadata.row_index")]
    index = records.write_records(docs, tokenizer_file(), END_OF_TEXT, order=order)
    read = records.with_starts(records.record_summaries(index))
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file")


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
    ("token-ID output", write_token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
