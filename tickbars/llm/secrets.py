"""Secret scanning with an inverted index of trigrams.

Every rule is a regular expression.  The trigrams that any match must hold are
derived from the expression as a Boolean query of ANDs and ORs.  An index maps
each trigram that some rule asks for to the documents holding it; a rule's
regular expression then runs only on documents whose postings satisfy its
query.  Rules without mandatory trigrams run on every document.

Index, queries and verification are DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import saved


@dataclass(frozen=True)
class Rule:
    """kind, expression, and the fewest characters a capture group must have for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


#: In the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[A-Za-z0-9_.-]{1,80}:[A-Za-z0-9_.!$&*+=%-]{3,200}@[A-Za-z0-9]"),
)

#: A trigram, ("and" | "or", parts), or None where nothing is mandatory.
Query = str | tuple | None


def _join(how: str, parts: list[Query]) -> Query:
    if how == "or" and None in parts:
        return None
    kinds = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not kinds else kinds[0] if len(kinds) == 1 else (how, tuple(kinds))


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that every match of the expression holds."""
    return _mandatory(list(re._parser.parse(pattern)))  # the standard library's own parse of the expression


def _mandatory(items: list) -> Query:
    """ANDs what each run of fixed characters and each nested part demands."""
    found: list[Query] = []
    run = {""}  # the strings that the present run of characters can spell

    def close() -> None:
        nonlocal run
        grams = [_join("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(run)]
        found.append(_join("or", grams))
        run = {""}

    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            run = {s + chr(value).lower() for s in run}
        elif name == "IN" and len(value) <= 6 and all(str(o) == "LITERAL" for o, _ in value) and len(run) <= 8:
            run = {s + chr(c).lower() for s, (_, c) in product(run, value)}
        else:
            close()
            if name == "SUBPATTERN":
                found.append(_mandatory(list(value[-1])))
            elif name == "BRANCH":
                found.append(_join("or", [_mandatory(list(b)) for b in value[1]]))
            elif name == "MAX_REPEAT" and value[0] > 0:
                found.append(_mandatory(list(value[2])))
    close()
    return _join("and", found)


def _grams(query: Query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_grams, query[1]))


def trigram_index(docs: DataFrame, grams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (gram, id) for the given lower-case trigrams."""
    low = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    return low.select("id", F.explode(held).alias("gram")).select("gram", "id")


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, rules): for each document the kinds whose trigram queries its postings satisfy."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    grams = sorted(set().union(*map(_grams, queries.values())))
    words = -(-len(grams) // 62)
    place = {g: i for i, g in enumerate(grams)}
    # intersecting postings: a bit per trigram, so a document's row is a few numbers however long it is
    numbers = F.create_map(*[F.lit(v) for g in grams for v in (g, place[g])])
    rows = postings.select("id", numbers[F.col("gram")].alias("n"))
    bits = [
        F.bit_or(F.when(F.floor(F.col("n") / 62) == w, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("n") % 62)).otherwise(F.lit(0).cast("long"))).alias(f"g{w}")
        for w in range(words)
    ]
    masks = rows.groupBy("id").agg(*bits)

    def holds(query: Query) -> Column:
        if isinstance(query, str):
            return F.getbit(f"g{place[query] // 62}", F.lit(place[query] % 62)) == 1
        return reduce(lambda a, b: a & b if query[0] == "and" else a | b, map(holds, query[1]))

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(k)) for k, q in queries.items() if q is not None]))
    return masks.select("id", kinds.alias("rules")).where("size(rules) > 0")


#: Matches per block.  Arrays are copied as they grow, so a text's matches are listed block by block.
_BLOCK = 128


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda k: F.slice(items, k, _BLOCK))


def _running(sizes: Column) -> Column:
    """Sum of all sizes before each one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    step = lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out"))
    return F.aggregate(sizes, start, step, lambda acc: acc["out"])


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, kind_order, kind, end) of the rule's matches, leftmost first, in code points."""
    pattern = F.lit(rule.pattern)
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, rule.pattern)
    kind = "struct<start:int,order:int,kind:string,end:int>"
    empty = F.array().cast(f"array<{kind}>")
    lengths = F.zip_with(between, matches, lambda b, m: F.struct(F.length(b).alias("gap"), m.alias("match")))
    lengths = F.filter(lengths, lambda x: x["match"].isNotNull())
    walk = lambda block, before: F.aggregate(
        block,
        F.struct(before.alias("at"), empty.alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.length(x["match"])).alias("at"),
            F.when(
                F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.at_least,
                F.array_append(
                    acc["out"],
                    F.struct(
                        (acc["at"] + x["gap"]).alias("start"),
                        F.lit(order).alias("order"),
                        F.lit(rule.kind).alias("kind"),
                        (acc["at"] + x["gap"] + F.length(x["match"])).alias("end"),
                    ).cast(kind),
                ),
            ).otherwise(acc["out"]).alias("out"),
        ),
        lambda acc: acc["out"],
    )
    size = lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x["gap"] + F.length(x["match"]))
    listed = lambda blocks: F.flatten(F.zip_with(blocks, _running(F.transform(blocks, size)), walk))
    return F.when(text.rlike(rule.pattern), _once(lengths, lambda all_: _once(_blocks(all_), listed))).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row of ``docs``; spans are (start, order, kind, end), sorted.

    Start and end count code points, end exclusive.  Matches of one rule never
    overlap; those of different rules may.  Null and empty texts have no
    spans.  Repeated rows come back once each.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    grams = sorted(set().union(*map(_grams, queries.values())))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if grams:
        postings = saved(trigram_index(docs, grams, id_col, text_col), "trigram-postings")
        likely = saved(candidates(postings, rules).select(F.col("id").alias("_id"), "rules"), "candidates")
        rows = rows.join(likely, rows.id.eqNullSafe(likely["_id"]), "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = []
    for i, rule in enumerate(rules):
        spans = spans_of(F.col("text"), rule, i)
        if queries[rule.kind] is not None:
            spans = F.when(F.array_contains("rules", rule.kind), spans).otherwise(none)
        found.append(spans)
    return rows.select("id", F.array_sort(F.concat(*found)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
