"""Small helpers shared by the text operators: words, tables on shared storage, files."""

from __future__ import annotations

import posixpath

import pyarrow.fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.storage import new_folder

#: Words are runs of anything but space and the five ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words with A-Z lower-cased; bytes methods only touch ASCII, as WORD demands."""
    return (text or "").encode("utf-8", "replace").lower().split()


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text, modulo ``parts``; a null id counts as empty text (0)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet on the session's shared storage and read back.

    Cuts the lineage so that lost executors never repeat the work, and tells
    the planner the table's true size.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_rows(docs: DataFrame) -> DataFrame:
    """Adds _row (file, at): the place of each row in its files, which tells all rows apart.

    ``docs`` that do not come straight from Parquet files are written to
    shared storage first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = saved(docs, "rows")
    return docs.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")))


def open_output(path: str):
    """A binary output stream for a path or URI on shared storage."""
    fs, where = pafs.FileSystem.from_uri(path)
    fs.create_dir(posixpath.dirname(where), recursive=True)
    return fs.open_output_stream(where, compression=None)  # never by the file name


def open_input(path: str):
    """A seekable binary input for a path or URI on shared storage."""
    fs, where = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(where)


def partitions_for(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
