"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs.

The rows of a group are the leaves of a tree. Every node is labelled with the interval of leaf
numbers that it covers, so a node's parent is the one node of the next level whose interval
contains its own, and its siblings are what remains of the parent's interval without it. Nodes
find their parent by a join on the level's interval start, at most ``fanout`` to one. The
groups' roots are the leaves of a last tree, whose root stands for the whole dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.sources.stage import checkpointed
from aislewise.llm.running import running_total

PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of a row. Each value is written as its length in UTF-8
    bytes, a colon and its text, NULL as ``-``, so different rows never read the same."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a row's digest and its stored path; it equals the manifest's
    root only if the row is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all siblings on a path, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _inner_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The inner nodes of every tree, a table per level, lowest first; each holds its children."""
    most, width, levels, nodes = leaves.agg(F.max("size")).first()[0] or 0, 1, [], leaves
    while width < most:
        width *= fanout
        children = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
        nodes = checkpointed(
            nodes.where("low > 0 OR high < size")
            .groupBy("tree", "size", (F.col("low") - F.col("low") % width).alias("start"))
            .agg(F.max("high").alias("high"), children.alias("children"))
            .select("tree", "size", F.col("start").alias("low"), "high", "children",
                    F.sha2(F.array_join("children.digest", ""), 256).alias("digest")))
        levels.append(nodes)
    return levels


def _roots(tables: list[DataFrame]) -> DataFrame:
    """The node of each tree that covers all its leaves."""
    found = [t.where("low = 0 AND high = size").select("tree", "digest") for t in tables]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with their path; ``tops`` holds the path and further columns of each tree's root."""
    extra, parents = [c for c in tops.columns if c not in ("tree", "path")], None
    for depth in range(len(levels), -1, -1):
        nodes = levels[depth - 1] if depth else leaves
        found = nodes.where("low = 0 AND high = size").join(tops, "tree")
        if parents is not None:
            width = fanout ** (depth + 1)
            over = parents.select("tree", F.col("low").alias("start"), F.col("high").alias("end"),
                                  F.col("children").alias("family"), F.col("path").alias("above"), *extra)
            inside = nodes.where("low > 0 OR high < size").withColumn("start", F.col("low") - F.col("low") % width)
            before = F.filter("family", lambda n: n["high"] <= F.col("low"))["digest"]
            after = F.filter("family", lambda n: n["low"] >= F.col("high"))["digest"]
            level = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            found = found.unionByName(
                inside.join(over, ["tree", "start"]).where("high <= end")
                .select(*nodes.columns, F.concat(F.array(level), "above").alias("path"), *extra))
        parents = found
    return parents


def merkle_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf",
                    fanout: int = 16) -> DataFrame:
    """One row per row of ``rows``: the id, ``leaf``, ``subroot`` (of its group), ``root`` (of the
    dataset) and ``path``, the digests beside it on every level from the leaf to the root.

    Leaves of a group follow in ascending id order, NULL first, and repeated ids in the order of
    their digests; each row is a leaf of its own. Groups follow in code point order, the NULL
    group first. A parent is the SHA-256 of its children's digests, written one after another.
    The last parent of a level may have fewer children than ``fanout``, even one; a group of one
    row has its leaf as subroot. ``id_col`` may be a struct that carries further values along.
    ``leaf_col`` holds digests, such as ``row_digest`` gives. An empty table gives no rows.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    leaves = rows.select(F.struct(F.col(group_col).alias("group")).alias("tree"), F.col(id_col).alias("id"),
                         F.col(leaf_col).alias("digest"))
    interval = (F.col("low") + 1).alias("high")
    # kept first, as cutting rows into ranges looks at them twice
    numbered = checkpointed(running_total(checkpointed(leaves), ["tree"], ["id", "digest"], F.lit(1), "low", "size")
                            .select("*", interval))
    levels = _inner_levels(numbered, fanout)
    groups = _roots([numbered, *levels]).withColumnRenamed("tree", "group")
    groups = checkpointed(running_total(groups, [], ["group"], F.lit(1), "low", "size").select(
        "*", interval, F.struct(F.lit(0)).alias("tree")))
    above = _inner_levels(groups, fanout)
    root = _roots([groups, *above]).first()
    top = _roots([groups, *above]).select("tree", F.array().cast(PATH).alias("path"))
    tops = _with_paths(groups, above, top, fanout).select(
        F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"))
    return _with_paths(numbered, levels, checkpointed(tops), fanout).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"), "path")
