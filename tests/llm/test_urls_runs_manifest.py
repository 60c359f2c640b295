"""URL rules, repeated word stretches and the dataset manifest against plain-Python statements of the same rules.

All URLs, texts and records here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickbars.llm import merkle, runs, urls
from tickbars.llm.queries import run_summary

RULES = "host string, path string, verdict string"


def fits(rule, host, path):
    return (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    found = [r for r in rules if None not in r and fits(r, host, path)]
    best = max(found, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules(spark):
    rng = random.Random(4)
    hosts = ["net", "a.net", "b.a.net", "xa.net", "org", "A.Org:80", "", "net.", "..net", "é.net"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/x/y/z?q=/no/", "/xy#/x/", "//", "/é/"]
    found = [None, "", "net/x/", "a://b://c", "http://", "https://a.net/" + "deep/" * 3000, "http://" + "s." * 2000 + "net/x/"]
    found += [f"http://{h}{p}" for h in hosts for p in paths]
    found += found[:9]
    pages = spark.createDataFrame([(None if i == 3 else i, u) for i, u in enumerate(found)], "page_id long, url string")
    pages = pages.withColumn("host", F.lit("mine")).withColumn("rule", F.lit(7))
    for _ in range(4):
        pool = [(h.lower(), p.split("?")[0].split("#")[0], v) for h in hosts for p in paths for v in ("block", "allow")]
        rules = [*rng.sample(pool, 12), (None, "/", "block"), ("org", None, "block"), ("net", "/x", "allow"), ("net", "/x", "block")]
        got = urls.judge(pages, spark.createDataFrame(rules, RULES))
        want = [(None if i == 3 else i, *judged(u, rules)) for i, u in enumerate(found)]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_url_rules_without_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in urls.judge(pages, none, default="block").collect()] == [(1, "a.net", "/", None, "block")]
    rules = spark.createDataFrame([("net", "/", "block")], RULES)
    assert urls.judge(pages.limit(0), rules).collect() == []


def all_runs(words, shortest):
    """Every (start, length, smallest period) found by trying all periods."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        low = 0
        while low + p < len(words):
            high = low
            while high + p < len(words) and words[high] == words[high + p]:
                high += 1
            if high - low >= p and high - low + p >= shortest:
                found.setdefault((low, high - low + p), p)
            low = high + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(rng, n, kinds):
    words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
    for _ in range(rng.randrange(3)):
        at, p = rng.randrange(n), rng.randint(1, 9)
        for i in range(at + p, min(n, at + p * rng.randint(2, 5))):
            words[i] = words[i - p]
    return words


def test_lyndon_array_is_the_next_smaller_suffix():
    rng = random.Random(6)
    for _ in range(300):
        letters = [rng.randrange(3) for _ in range(rng.randint(0, 25))]
        want = [next((j for j in range(i + 1, len(letters)) if letters[j:] < letters[i:]), len(letters)) - i for i in range(len(letters))]
        assert runs.lyndon_array(np.array(letters, np.int64)).tolist() == want


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [repetitive(rng, rng.randint(1, 120), rng.choice([2, 6, 200])) for _ in range(150)]
    texts += [["la"] * 5000, [f"u{i}" for i in range(3000)] * 2, ["x"] * 11, ["x"] * 12]
    rows = [(i, " \n".join(t)) for i, t in enumerate(texts)] + [(None, None), (-1, ""), (-2, " \t "), (3, "a b " * 6), (3, "a b " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("mine")).withColumn("id", F.lit(0))
    got = runs.text_runs(docs).collect()
    assert len(got) == len(rows)
    want = []
    for i, text in rows:
        words = (text or "").split()
        found = all_runs(words, 12)
        dropped = {k for s, n, p in found for k in range(s + p, s + n)}
        want.append((i, len(words), found, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert sorted(((r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)


def test_run_summary(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 12), (2, "plain"), (3, None)], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in run_summary(runs.text_runs(docs)).collect()}
    assert got == {
        1: (2, 0, 12, 2, 6000, sha("0,12,2\n12,12,1\n"), sha("a b c")),
        2: (0, None, None, None, None, sha(""), sha("plain")),
        3: (0, None, None, None, None, sha(""), sha("")),
    }


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + 3]) for k in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, i):
    for nodes in tree[:-1]:
        low = i // 3 * 3
        yield nodes[low:i], nodes[i + 1 : low + 3]
        i //= 3


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest(spark, height):
    sizes = {None: 1, "": 3, "a": 28, "b": 10, "é": 2}
    records = [(s, 100 * k + i, digest(f"{s}{i}")) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    now = [None if i % 11 == 5 else digest("other") if i % 7 == 3 else r[2] for i, r in enumerate(records)]
    rows = spark.createDataFrame([(*r, n) for r, n in zip(records, now)], "source string, doc_id long, leaf string, leaf_now string")
    got = {r.id: tuple(r)[1:] for r in merkle.verify(rows.withColumn("at", F.lit("mine")), height=height).collect()}
    trees = [levels([r[2] for r in records if r[0] == s]) for s in sizes]
    top = levels([t[-1][0] for t in trees])
    want = {}
    for (source, i, leaf), found in zip(records, now):
        k = i // 100
        way = [*siblings(trees[k], i % 100), *siblings(top, k)]
        for left, right in way:
            found = found and digest(*left, found, *right)
        proof = digest(*(x for left, right in way for x in (*left, *right)))
        want[i] = (leaf, trees[k][-1][0], top[-1][0], proof, found, found == top[-1][0])
    assert got == want


def test_manifest_of_odd_records(spark):
    schema = "source string, doc_id long, text string, n int"
    docs = spark.createDataFrame([("s", None, None, 1), ("s", 4, "", None), ("s", 4, "", None), ("s", 4, "é", -2), (None, None, "x", 0)], schema)
    fields = ("doc_id", "text", "n")
    rows = docs.withColumn("leaf", merkle.leaf(*fields)).withColumn("leaf_now", merkle.leaf(*fields))
    got = merkle.verify(rows).collect()
    assert sorted(r.leaf for r in got) == sorted(map(digest, ["--1:1", "1:40:-", "1:40:-", "1:42:é2:-2", "-1:x1:0"]))
    assert all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert merkle.verify(rows.limit(0)).collect() == []
