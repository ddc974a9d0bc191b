"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof that leads to it.

Each row becomes a leaf, the digest of its columns.  The leaves of one tree, such as all
rows of a language, stand in the order of their ids, and neighbours are hashed in pairs
until one node is left.  The nodes of all trees, in their order, are paired likewise up
to the root.  Someone who holds only the root can check any single row by its proof.

The binary digits of a leaf's rank are its path.  Ranks are cut into blocks of
2 ** ``DIGITS`` leaves.  Inside a block the digit columns are grouped away one after the
other, the lowest first, and each group nests the structs of its two children.  The rows
are dealt out by block before the first grouping, so the later ones move nothing.  The
finished struct holds the whole subtree; transforming it from the top down collects every
leaf's siblings, and exploding it gives one row per leaf.

The roots of the blocks are the leaves of the next layer, which is 2 ** ``DIGITS`` times
smaller, so no task ever holds more than one block.  Each block takes over the upper part
of its proofs from its own row in the layer above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchline.llm.common import RunTables, ranked

#: A block holds 2 ** DIGITS leaves.
DIGITS = 8


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the joined strings."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in front, so that no two rows have the same joined form; ``-`` stands for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column | str) -> Column:
    """The digest of a row of which these are the columns."""
    return digest(*(field(F.col(v) if isinstance(v, str) else v) for v in values))


def _nodes_left(size: Column, digits: int) -> Column:
    """How many of ``size`` nodes are left after pairing them ``digits`` times."""
    return F.ceil(size / F.lit(float(1 << digits))).cast("long")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, rank, size, node) of the nodes (tree, rank, size, node).

    ``node`` is a struct whose ``hash`` stands for all below it.  ``size`` is the number of
    a tree's nodes in this layer, from which follows whether a lone node is hashed again.
    """
    digits = [f"digit_{i}" for i in range(DIGITS)]
    rows = nodes.select(
        "tree", F.shiftright("rank", DIGITS).alias("block"), "size", "node",
        *(F.shiftright("rank", i).bitwiseAND(F.lit(1)).alias(d) for i, d in enumerate(digits)),
    ).repartition("tree", "block")
    for i, digit in enumerate(digits):
        rows = rows.groupBy("tree", "block", "size", *digits[i + 1 :]).agg(
            F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node"))).alias("pair")
        )
        hashes = F.array_join("pair.node.hash", "")
        joined = F.when(_nodes_left(F.col("size"), i) > 1, digest(hashes)).otherwise(hashes)
        rows = rows.select("tree", "block", "size", *digits[i + 1 :], F.struct(joined.alias("hash"), F.col("pair.node").alias("children")).alias("node"))
    return rows.withColumnRenamed("block", "rank")


def _children(path: Column, hashed: Column) -> Column:
    """The one or two nodes below a node, with their steps and ranks.

    A step has the siblings ``before`` and ``after`` a node, empty where there is none.
    """
    hashes = path["node"]["children"]["hash"]

    def child(node: Column, digit: Column) -> Column:
        before = F.when(digit == 1, F.get(hashes, F.lit(0))).otherwise("")
        after = F.when(digit == 0, F.coalesce(F.get(hashes, F.lit(1)), F.lit(""))).otherwise("")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        steps = F.when(hashed, F.concat(step, path["steps"])).otherwise(path["steps"])
        return F.struct(node.alias("node"), steps.alias("steps"), (path["rank"] * 2 + digit).alias("rank"))

    return F.transform(path["node"]["children"], child)


def _proofs(blocks: DataFrame) -> DataFrame:
    """(tree, rank, node, steps) of the nodes below; ``blocks`` has the ``steps`` from each block to the top."""
    paths = F.array(F.struct("node", "steps", "rank"))
    for i in reversed(range(DIGITS)):
        hashed = _nodes_left(F.col("size"), i) > 1
        blocks = blocks.select("tree", "size", F.flatten(F.transform(paths, lambda path: _children(path, hashed))).alias("paths"))
        paths = F.col("paths")
    return blocks.select("tree", F.explode("paths").alias("path")).select("tree", "path.rank", "path.node", "path.steps")


def _tree_proofs(tables: RunTables, nodes: DataFrame) -> DataFrame:
    """(tree, node, steps, top) for nodes (tree, rank, size, node): the way of each to the top of its tree."""
    layers, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        blocks = tables.save(_roll_up(nodes), f"layer-{len(layers)}")
        layers.append(blocks)
        largest = -(-largest // (1 << DIGITS))
        if largest <= 1:
            break
        nodes = blocks.select("tree", "rank", _nodes_left(F.col("size"), DIGITS).alias("size"), F.struct("node.hash").alias("node"))
    top = layers[-1].select("tree", F.col("node.hash").alias("top"))
    above = layers.pop().withColumn("steps", F.expr("CAST(array() AS array<struct<before: string, after: string>>)"))
    while layers:
        above = layers.pop().join(_proofs(above).select("tree", "rank", "steps"), ["tree", "rank"])
    return _proofs(above).join(top, "tree").select("tree", "node", "steps", "top")


def manifest(docs: DataFrame, leaf_hash: Column, tree_col: str = "lang", id_col: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, leaf, steps, subroot, root`` for every row, and the columns named in ``carry``.

    ``steps`` are the siblings on the way from the leaf to the root.  Rows whose ``tree_col`` is null
    form a tree of their own, the first one.  Null ids come first; rows that repeat an id stand in
    the order of their leaves.  An empty table has no rows and no root.
    """
    tables = RunTables(docs.sparkSession, "manifest")
    # The marks keep null apart from empty text and in front of it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    carried = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in carry))
    leaves = tables.save(docs.select(tree.alias("tree"), F.col(id_col).alias("doc_id"), leaf_hash.alias("hash"), carried.alias("carried")), "leaves")
    places = ranked(tables, leaves, ["doc_id", "hash"], ("tree",))
    rows = _tree_proofs(tables, places.select("tree", "rank", "size", F.struct("hash", "doc_id", "carried").alias("node")))
    rows = tables.save(rows.withColumnRenamed("top", "subroot"), "subroots")

    subroots = ranked(tables, rows.select("tree", "subroot").distinct(), ["tree"]).select(
        F.lit(0).alias("tree"), "rank", "size", F.struct(F.col("subroot").alias("hash"), F.col("tree").alias("name")).alias("node")
    )
    upper = _tree_proofs(tables, tables.save(subroots, "subroot-places"))
    upper = upper.select(F.col("node.name").alias("tree"), F.col("steps").alias("upper"), F.col("top").alias("root"))
    return tables.finish(
        rows.join(upper, "tree").select(
            "node.doc_id", F.col("node.hash").alias("leaf"), F.concat("steps", "upper").alias("steps"), "subroot", "root",
            *(F.col("node.carried")[c].alias(c) for c in carry),
        )
    )


def folded(leaf_hash: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(steps, leaf_hash, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""))
