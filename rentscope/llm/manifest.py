"""Merkle manifest of a dataset: one root digest, and for every row a proof that it is part of it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree.
Every node carries the interval of leaf ranks that it covers. Levels are taken in bands of four:
the nodes of a band that share an ancestor at its top are brought together by their intervals.
There a node's ancestors are the nodes that contain its interval, and its siblings are what is
left of a parent's interval without the node's own part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.files import store

#: Nodes that share a parent, and levels of a band.
FAN, BAND = 3, 4
#: Nodes that meet at the top of a band, at most.
BLOCK = FAN**BAND
_PART_BITS = 33


def digest(*fields: Column) -> Column:
    """Lower-case SHA-256 of the fields: a dash for null, else UTF-8 length, colon and value."""
    written = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return F.sha2(F.concat(*(F.coalesce(w, F.lit("-")) for w in written)), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Stored leaves with `first` and `last`, both their rank within the tree (from 0).

    Leaves are split by ranges of their order, so that a tree of any size is ranked in many tasks.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Finding the ranges reads the leaves once more, so they are stored first: digests of long texts are costly.
    ranges = store(leaves, "leaves").repartitionByRange(parts, "tree", "place").sortWithinPartitions("tree", "place", "digest")
    placed = store(ranges.withColumn("id", F.monotonically_increasing_id()), "placed-leaves")
    placed = placed.withColumn("part", F.shiftright("id", _PART_BITS))
    runs = placed.groupBy("part", "tree").agg(F.min("id").alias("begin"), F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("tree").orderBy("part")) - F.col("size")
    runs = runs.select("part", "tree", (earlier - F.col("begin")).alias("shift"))
    rank = F.col("id") + F.col("shift")
    return placed.join(runs, ["part", "tree"]).select("tree", rank.alias("first"), rank.alias("last"), "digest", "row")


def _parents(nodes: Column) -> Column:
    """The nodes one level up: each covers the intervals of up to FAN neighbours."""

    def parent(at: Column) -> Column:
        run = F.slice(nodes, at, FAN)
        joined = F.sha2(F.array_join(run["digest"], ""), 256)
        return F.struct(run[0]["first"].alias("first"), F.element_at(run, -1)["last"].alias("last"), joined.alias("digest"))

    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FAN)), parent)


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees; return the blocks of every band, lowest first, and (tree, digest, last) of the roots.

    A block that is neither full nor followed by others holds all that is left of its tree, so it
    stops at the level with one node.
    """
    nodes, bands, covered = _ranked(leaves), [], BLOCK
    while True:
        block = (F.col("first") - F.col("first") % covered).alias("block")
        members = F.array_sort(F.collect_list(F.struct("first", "last", "digest", "row"))).alias("members")
        blocks = nodes.groupBy("tree", block).agg(members)
        size = F.size("members")
        alone = sum(F.when(size > FAN**level, 1).otherwise(0) for level in range(BAND))
        blocks = blocks.withColumn("height", F.when((F.col("block") == 0) & (size < BLOCK), alone).otherwise(BAND))
        blocks = blocks.withColumn("level0", F.transform("members", lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"), m["digest"].alias("digest"))))
        for level in range(BAND):
            below = F.col(f"level{level}")
            blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("height") > level, _parents(below)).otherwise(below))
        top = F.col(f"level{BAND}")[0]
        bands.append(store(blocks.withColumn("top", top).drop(f"level{BAND}"), "tree-band"))
        nodes = bands[-1].select("tree", "top.*", F.lit(None).cast("int").alias("row"))
        if not bands[-1].where("block > 0").take(1):
            return bands, nodes
        covered *= BLOCK


def _steps(member: Column, covered: int) -> Column:
    """The siblings left and right of a block's member at every level of the band, lowest first.

    `covered` is the number of leaves below a full member.
    """
    found = []
    for level in range(BAND):
        width = covered * FAN ** (level + 1)
        parent = member["first"] - member["first"] % width
        left = F.filter(f"level{level}", lambda n: (n["first"] >= parent) & (n["last"] < member["first"]))
        right = F.filter(f"level{level}", lambda n: (n["first"] > member["last"]) & (n["first"] < parent + width))
        step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
        found.append(F.when(F.col("height") > level, step))
    return F.filter(F.array(*found), lambda step: step.isNotNull())


def _descend(bands: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the steps above each tree (tree, steps, above) down to its leaves."""
    found = tops.withColumn("first", F.lit(0).cast("long"))
    for number, blocks in reversed(list(enumerate(bands))):
        parents = found.select("tree", F.col("first").alias("block"), F.col("steps").alias("upper"), "above")
        members = F.transform("members", lambda m: F.struct(m["first"].alias("first"), m["digest"].alias("digest"), m["row"].alias("row"), _steps(m, BLOCK**number).alias("steps")))
        met = blocks.join(parents, ["tree", "block"]).select("tree", "upper", "above", F.inline(members))
        found = met.select("tree", "first", "digest", "row", F.concat("steps", "upper").alias("steps"), "above")
    return found


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings on its way."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(steps: Column) -> Column:
    """All siblings on the way to the root as one text, level by level, left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def prove_rows(rows: DataFrame, leaf: Column, group: str, order: str) -> DataFrame:
    """leaf, steps, subroot and root of every row, with the row itself as the struct `row`.

    Each value of `group` has a tree of its own, with leaves in ascending `order` (null first, ties
    by their digests, so repeated rows are leaves of their own). The trees' roots, in order of their groups (null
    first), are the leaves of the tree that gives the root. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(f"`{group}`").cast("string")), F.lit(""))
    row = F.struct(*(F.col(f"`{name}`") for name in rows.columns))
    bands, subroots = _climb(rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("place"), leaf.alias("digest"), row.alias("row")))
    last, root = _climb(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("row")))
    none = F.array().cast("array<struct<left:string,right:string>>")
    trees = _descend(last, root.select("tree", none.alias("steps"), F.col("digest").alias("above")))
    tops = trees.select(F.col("row").alias("tree"), "steps", F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root")).alias("above"))
    return _descend(bands, tops).select("row", F.col("digest").alias("leaf"), "steps", "above.subroot", "above.root")
