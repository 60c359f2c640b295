"""The whole pipeline on made-up documents with missing and repeated ids, and operators on rows like that."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tickbars.llm import  queries, simhash


def test_near_dedup_keeps_one_row_per_group(spark):
    copies = [(None, "a b c d e")] * 3 + [(5, "f g h i j"), (5, "f g h i j"), (None, "f g h i j"), (3, "f g h i j")]
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    assert sorted(map(tuple, simhash.without_near_duplicates(docs).collect()), key=str) == [(3, "f g h i j"), (None, "a b c d e")]
