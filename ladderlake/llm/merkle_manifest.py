"""A manifest that proves each document's place in the whole dataset.

Documents are leaves of a hash tree: one tree per source, and one above them
over the sources.  A node is the SHA-256 digest, in hexadecimal, of up to three
neighbours joined together.  Anyone who holds the root can check a single
document with its proof, the digests beside its path, and needs no other document.

The tree is built in blocks of 3**5 neighbouring nodes.  A block keeps each level
as one string of digests, so parents are the digests of its fixed-width pieces,
and a proof is what stands left and right of the path in each level's piece.  The
tops of the blocks are the nodes of the next, far smaller round.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.storage import saved

#: Children of a node, levels within a block, and characters of a digest.
FAN, LEVELS, WIDTH = 3, 5, 64

BLOCK = FAN**LEVELS

#: Columns of a document that its leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**instead: Column) -> Column:
    """Digest of a document's covered columns; ``instead`` gives other values for some of them.

    A value counts with its length in bytes, and a null as ``-``, so different documents never look alike.
    """
    values = [instead.get(name, F.col(name)).cast("string") for name in COVERED]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` in its tree, from 0, and the tree's ``size``.

    Nodes are sorted across tasks, so a tree may span any number of them; only the
    number of nodes of a tree in each task is added up.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "ordered-nodes").withColumn(
        "task", F.shiftrightunsigned("row", 33)
    )
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("tree", "task")
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .select(
            F.col("tree").alias("_tree"),
            F.col("task").alias("_task"),
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("size"),
        )
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("task") == F.col("_task"))
    return rows.join(parts, same).withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "_tree", "_task", "shift")


def _parents(level: Column) -> Column:
    """The level above ``level``, both as strings of digests."""
    run = FAN * WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda start: F.sha2(F.substring(level, start, F.lit(run)), 256)), "")


def _beside(levels: Column, at: Column) -> Column:
    """What stands left and right of the path from place ``at`` of a block, for each level but the top."""

    def sides(level: Column, height: Column) -> Column:
        place = F.floor(at / F.get(F.lit([FAN**k for k in range(LEVELS)]), height)).cast("int")
        child = place % FAN
        left = F.substring(level, (place - child) * WIDTH + 1, child * WIDTH)
        right = F.substring(level, (place + 1) * WIDTH + 1, (FAN - 1 - child) * WIDTH)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), sides)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Per block of neighbouring nodes ``tree, size, block, levels, members``, lowest level first."""
    member = F.struct("at", "digest", "content")
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    # A small tree ends within its block as soon as one node is left.
    height = sum(F.when(F.col("size") > FAN**k, 1).otherwise(0) for k in range(LEVELS))
    lowest = F.array(F.array_join(F.transform("members", lambda m: m["digest"]), ""))
    levels = F.aggregate(
        F.array_repeat(F.lit(0), height),
        lowest,
        lambda done, _: F.array_append(done, _parents(F.element_at(done, -1))),
    )
    members = F.transform("members", lambda m: m["content"]).alias("members")
    return saved(grouped.select("tree", "size", "block", levels.alias("levels"), members), "tree-blocks")


def _prove(nodes: DataFrame) -> DataFrame:
    """Per block ``tree, root, above`` and its ``levels`` and ``members``; ``above`` is the proof of the block's top."""
    blocks = _blocks(nodes)
    top = F.element_at("levels", -1)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    if blocks.filter(F.col("size") > BLOCK).isEmpty():
        return blocks.select("tree", "block", "levels", "members", top.alias("root"), nothing.alias("above"))
    tops = blocks.select(
        "tree",
        F.col("block").alias("at"),
        F.ceil(F.col("size") / BLOCK).alias("size"),
        top.alias("digest"),
        F.col("block").alias("content"),
    )
    proven = _members(_prove(tops)).select(
        F.col("tree").alias("_tree"), F.col("content").alias("_block"), "root", F.col("proof").alias("above")
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
    return blocks.join(proven, same).select("tree", "block", "levels", "members", "root", "above")


def _members(blocks: DataFrame, *others: str) -> DataFrame:
    """One row per node: ``tree, root, content, proof`` and ``others``."""
    proofs = F.transform(
        "members",
        lambda content, at: F.struct(content.alias("content"), F.concat(_beside(F.col("levels"), at), "above").alias("proof")),
    )
    return blocks.select("tree", "root", *others, F.explode(proofs).alias("m")).select("tree", "root", *others, "m.*")


def build_manifest(documents: DataFrame, *carried: str) -> DataFrame:
    """Per document ``doc_id, leaf, subroot, root, proof`` and the columns named in ``carried``.

    Leaves stand in the order of ``doc_id`` within their source, rows with equal ids in
    the order of their digests; subroots stand in the order of sources, the null source
    first.  ``proof`` lists the digests ``left`` and ``right`` of the path, from the leaf
    up.  Repeated rows are leaves of their own, and an empty table gives no rows.
    """
    rows = documents.select(
        F.col("source").cast("string").alias("tree"),
        "doc_id",
        leaf_digest().alias("digest"),
        F.struct(*[F.col(f"`{name}`") for name in carried]).alias("carried") if carried else F.lit(None).alias("carried"),
    )
    content = F.struct("doc_id", F.col("digest").alias("leaf"), *(["carried"] if carried else [])).alias("content")
    leaves = _numbered(rows, ["doc_id", "digest"]).select("tree", "at", "size", "digest", content)
    sources = _prove(leaves)
    subroots = sources.filter("block = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("content"), F.col("root").alias("digest")
    )
    whole = _members(_prove(_numbered(subroots, ["content"]))).select(
        F.col("content").alias("_tree"), F.col("root").alias("_root"), F.col("proof").alias("_above")
    )
    joined = sources.join(whole, F.col("tree").eqNullSafe(F.col("_tree"))).withColumn("above", F.concat("above", "_above"))
    extra = [F.col(f"content.carried.`{name}`").alias(name) for name in carried]
    return _members(joined, "_root").select(
        "content.doc_id", "content.leaf", F.col("root").alias("subroot"), F.col("_root").alias("root"), "proof", *extra
    )
