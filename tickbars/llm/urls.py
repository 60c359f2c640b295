"""URL filter: rules for hosts and path prefixes, looked up by short hash prefixes.

A rule names a host and the start of a path.  It fits that host and all its
subdomains where the path starts with the rule's; the longest fitting rule
decides.  Every URL is expanded into host suffixes and path prefixes, as
browser block lists do it: an equi-join on the first bytes of each expression's
SHA-256 finds candidates, the full digest and the path confirm them.

URLs that agree in the last labels of the host and in the start of the path,
as far as any rule looks, are expanded once for all of them.  A host with a
third of all URLs thus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import lower_ascii

#: Hex digits of the digest that candidates are joined on: four bytes.
PREFIX = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host (with any port) after the first ``://``, and the path up to a query or fragment.

    Both are empty for a null URL and for one without ``://``.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def _keyed(rules: DataFrame) -> DataFrame:
    rule = F.struct(
        # the longest rule wins, then the longer host, then a block
        (F.length("host") + F.length("path")).alias("size"),
        F.length("host").alias("host_size"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    digest = F.sha2(F.concat("host", _folder(F.col("path"))), 256)
    return rules.select(digest.alias("rule_digest"), F.left(digest, F.lit(PREFIX)).alias("short"), F.col("path").alias("start"), rule.alias("hit"))


def judge(
    urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per URL: id, host, path, rule (host and path of the deciding rule, else null) and verdict.

    ``rules`` holds host, path and verdict (``allow`` or ``block``).  URLs
    that no rule fits get ``default``.  Rules with a null are ignored; of two
    equal rules the blocking one holds.  Repeated rows and ids are judged row
    by row, and an empty table of either kind gives what follows from that.
    """
    rules = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").dropna()
    labels, length = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.length("path"))).first()
    host, path = host_and_path(F.col(url_col))
    pages = urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    if labels is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # no rule looks further than this, so nothing else can tell two URLs apart
    near = {"tail": F.substring_index("host", ".", -labels), "head": F.left("path", F.lit(length))}

    parts = F.split("tail", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    folders = F.split("head", "/")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(folders) - 1),
        lambda k: F.when(k > 0, F.concat(F.array_join(F.slice(folders, 1, k), "/"), F.lit("/"))).otherwise(""),
    )
    expressions = (
        pages.select(*(c.alias(n) for n, c in near.items()))
        .distinct()
        .select("tail", "head", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("tail", "head", "suffix", F.explode("prefixes").alias("prefix"))
        .select("tail", "head", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
    )
    keyed = _keyed(rules)
    found = expressions.join(keyed, F.left("digest", F.lit(PREFIX)) == keyed["short"])
    found = found.where((F.col("digest") == F.col("rule_digest")) & F.col("head").startswith(F.col("start")))
    best = found.groupBy("tail", "head").agg(F.max("hit").alias("hit"))
    return pages.withColumns(near).join(best, ["tail", "head"], "left").select(
        "id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict")
    )
