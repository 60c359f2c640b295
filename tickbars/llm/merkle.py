"""Merkle manifest of a dataset: one root digest for all records, and a proof for each.

Every record is a leaf.  The leaves of one series (a source, say) are ordered,
and every three neighbours are hashed into a parent, level by level, until one
node is left; the tops of all series are joined in the same way into the root.

A parent keeps a copy of its hash state from before each child.  Checking a
record resumes the state before its slot, adds the digest that the record has
now and the siblings to the right, and goes on with the parent's own slot, so
nothing to the left is ever hashed again.

Trees are built in blocks of neighbouring nodes, one group each.  The digests
of the blocks form the leaves of the next, far smaller tree, and the way from a
block up to the root comes back down as a few siblings per level.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import partitions_for, saved

#: Children of a node.
WIDTH = 3
_WAY = "array<struct<left: string, right: string>>"


def leaf(*fields: Column | str) -> Column:
    """SHA-256 (hex) of a record: each field as ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds at (place of a row in its series, from 0) and n (rows of the series) under the given order.

    No series has to fit one task: rows are sorted by range, and only counts per series and range meet.
    """
    keys = [F.col(k).asc_nulls_first() for k in ("series", *order)]
    # equal rows may stand in any order, so their number keeps a large group of them apart
    spread = rows.withColumn("row", F.monotonically_increasing_id())
    spread = spread.repartitionByRange(partitions_for(rows.sparkSession), *keys, "row").sortWithinPartitions(*keys, "row")
    placed = saved(spread.drop("row").withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "sorted-nodes")
    counts = placed.groupBy("series", "part").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("series")
    counts = saved(
        counts.select(
            F.col("series").alias("_series"),
            F.col("part").alias("_part"),
            (F.sum("held").over(whole.orderBy("part")) - F.col("held") - F.col("first")).alias("_shift"),
            F.sum("held").over(whole).alias("n"),
        ),
        "node-counts",
    )
    found = placed.join(counts, placed["series"].eqNullSafe(counts["_series"]) & (placed["part"] == counts["_part"]))
    return found.select(*rows.columns, (F.col("place") + F.col("_shift")).alias("at"), "n")


def _tree(table: pa.Table, height: int) -> tuple[bytes, list[list[tuple]]]:
    """Top digest of a block and, per level, each child's (state before its slot, left siblings, right siblings).

    A block that is only part of its series always climbs ``height`` levels.
    """
    nodes = table["digest"].cast(pa.binary()).to_pylist()
    whole = table["n"][0].as_py() <= WIDTH**height
    levels = []
    while len(nodes) > 1 if whole else len(levels) < height:
        slots, parents = [], []
        for low in range(0, len(nodes), WIDTH):
            children, state = nodes[low : low + WIDTH], sha256()
            for k, child in enumerate(children):
                slots.append((state.copy(), b"".join(children[:k]), b"".join(children[k + 1 :])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        levels.append(slots)
        nodes = parents
    return nodes[0], levels


def _way(levels: list[list[tuple]], i: int) -> Iterable[tuple]:
    """The slots from node i of a block up to the block's top."""
    for slots in levels:
        yield slots[i]
        i //= WIDTH


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """The next tree's leaves: the top digest of every block of nodes."""
    series = nodes.schema["series"].dataType.simpleString()

    def climb(table: pa.Table) -> pa.Table:
        top, _ = _tree(table.sort_by("at"), height)
        at, n = table["at"][0].as_py() // WIDTH**height, ceil(table["n"][0].as_py() / WIDTH**height)
        return pa.table([table["series"].slice(0, 1), pa.array([at]), pa.array([n]), pa.array([top.decode()])], names=["series", "at", "n", "digest"])

    grouped = nodes.select("series", "at", "n", "digest").groupBy("series", F.expr(f"at div {WIDTH**height}"))
    return grouped.applyInArrow(climb, f"series {series}, at bigint, n bigint, digest string")


def _with_blocks(nodes: DataFrame, blocks: DataFrame, height: int):
    """Nodes and the one row of their block, grouped together."""
    return nodes.groupBy("series", F.expr(f"at div {WIDTH**height}")).cogroup(blocks.groupBy("series", "at"))


def _ways(nodes: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """Nodes (series, at, n, digest) with the siblings on their way to the root, given their blocks' ways."""
    series = nodes.schema["series"].dataType.simpleString()

    def descend(table: pa.Table, block: pa.Table) -> pa.Table:
        table, above = table.sort_by("at"), block["way"][0].as_py()
        _, levels = _tree(table, height)
        ways = [[{"left": left.decode(), "right": right.decode()} for _, left, right in _way(levels, i)] + above for i in range(len(table))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        tops = [pa.array(block[c].to_pylist() * len(ways), pa.string()) for c in ("subroot", "root")]
        return pa.table([table["series"], table["at"], pa.array(ways, kind), *tops], names=["series", "at", "way", "subroot", "root"])

    return _with_blocks(nodes.select("series", "at", "n", "digest"), blocks, height).applyInArrow(
        descend, f"series {series}, at bigint, way {_WAY}, subroot string, root string"
    )


def _trees(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, their blocks, the blocks' blocks and so on, until one node is left of each series."""
    trees = [nodes]
    while len(trees) == 1 or not trees[-1].where("n > 1").isEmpty():
        trees.append(saved(_blocks(trees[-1], height), "tree-blocks"))
    return trees


def _series_ways(tops: DataFrame, height: int) -> DataFrame:
    """Each series with its top digest as subroot, the root, and the way from one to the other."""
    # the tops are the leaves of one more tree, which is a single series
    placed = _numbered(tops.select(F.lit("").alias("series"), F.col("series").alias("name"), "digest"), "name")
    trees = _trees(saved(placed, "subroots"), height)
    ways = trees[-1].select("series", "at", F.array().cast(_WAY).alias("way"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(trees[:-1]):
        ways = _ways(nodes, ways, height)
    named = trees[0].select("at", "name", F.col("digest").alias("top"))
    return ways.join(named, "at").select(F.col("name").alias("series"), F.lit(0).cast("long").alias("at"), "way", F.col("top").alias("subroot"), "root")


def verify(
    records: DataFrame,
    series_col: str = "source",
    id_col: str = "doc_id",
    leaf_col: str = "leaf",
    now_col: str = "leaf_now",
    height: int = 8,
) -> DataFrame:
    """Build the manifest from the recorded leaves and check the digest that every record has now.

    Columns: id, leaf, subroot (top of the record's series), root,
    proof_sha256 (SHA-256 of all siblings on the way to the root, bottom up),
    folded_root (the root that follows from the present digest) and verified
    (it equals the root).

    Leaves are ordered by id; null ids come first, and rows that repeat an id
    by their digests.  A null series is a series of its own.  A null recorded
    digest enters the tree as empty text; a null present digest has no
    folded_root and is not verified.  An empty table gives no rows.

    ``height`` is the number of levels that one block covers; 3 ** height nodes
    are hashed in one group.
    """
    rows = records.select(
        F.col(series_col).alias("series"),
        F.col(id_col).alias("id"),
        F.coalesce(leaf_col, F.lit("")).alias("digest"),
        F.col(now_col).alias("now"),
    )
    # sorting by range reads its input twice, so the records themselves are hashed before it
    leaves = saved(_numbered(saved(rows, "leaves"), "id", "digest", "now"), "numbered-leaves")
    trees = _trees(leaves, height)
    ways = _series_ways(trees[-1], height)
    for nodes in reversed(trees[1:-1]):
        ways = _ways(nodes, ways, height)
    kind = records.schema[id_col].dataType.simpleString()

    def fold(table: pa.Table, block: pa.Table) -> pa.Table:
        table, above = table.sort_by("at"), []
        for level in block["way"][0].as_py():
            left, right = level["left"].encode(), level["right"].encode()
            above.append((sha256(left), left, right))
        _, levels = _tree(table, height)
        proofs, folded = [], []
        for i, now in enumerate(table["now"].to_pylist()):
            proof, digest = sha256(), now and now.encode()
            for state, left, right in (*_way(levels, i), *above):
                proof.update(left + right)
                if digest:
                    state = state.copy()
                    state.update(digest + right)
                    digest = state.hexdigest().encode()
            proofs.append(proof.hexdigest())
            folded.append(digest and digest.decode())
        root = block["root"][0].as_py()
        tops = [pa.array(block[c].to_pylist() * len(folded), pa.string()) for c in ("subroot", "root")]
        return pa.table(
            [table["id"], table["digest"], *tops, pa.array(proofs), pa.array(folded, pa.string()), pa.array([f == root for f in folded])],
            names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
        )

    return _with_blocks(leaves, ways, height).applyInArrow(
        fold, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
