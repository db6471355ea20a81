"""A Merkle tree over the rows of a dataset, with a proof for each row.

Whoever knows the root can tell from a row and its proof alone whether the row is
unchanged. Rows are the leaves of a tree for each group, such as a source, and the
roots of the groups are the leaves of the tree above them, so a group can also be
checked, or built again, on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import job_output_dir

# Children of a node.
FANOUT = 16
NO_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (hex) of a row's values, each with its length before it so that none runs into the next."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to when joined with the siblings of its proof, level by level."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(
        F.concat(level["before"], below, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof in one text, from the leaf's own siblings up."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = job_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, a row's position from 0 in its ``group``, and the group's ``size``.

    Rows are dealt by ranges of group and order, so a large group spreads over many
    tasks; their counts then tell where each task's part of a group begins.
    """
    by = ["group", *order]
    ranged = _stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                     .withColumn("at", F.monotonically_increasing_id()), "ranged-rows")
    # The upper bits of such an id name the task, the lower ones count its rows.
    ranged = ranged.withColumn("task", F.shiftright("at", 33))
    group = Window.partitionBy("group")
    parts = ranged.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "group", "task", F.sum("rows").over(group).alias("size"),
        (F.sum("rows").over(group.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"))
    return ranged.join(parts, ["group", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "task", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run``, the place of a node's parent, and the digests ``before`` and ``after`` it in its run."""
    nodes = nodes.withColumn("run", F.expr(f"place div {FANOUT}"))
    window = Window.partitionBy("group", "run").orderBy("place")
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("run") * FANOUT)
    before = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of the trees of all groups, from the leaves to the roots; a root stays as it is until all are reached."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        parent = F.when(F.col("size") > 1, F.sha2(F.concat("digest", "after"), 256)).otherwise(F.col("digest"))
        first = _with_siblings(levels[-1]).where(F.col("place") % FANOUT == 0)
        levels.append(_stored(first.select(
            "group", F.col("run").alias("place"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
            parent.alias("digest")), "tree-level"))
        largest = -(-largest // FANOUT)
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and what else ``above`` (``group``, ``place``, ``proof``) says of each root."""
    for nodes in reversed(levels[:-1]):
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(NO_PROOF))
        joined = _with_siblings(nodes).join(above.withColumnRenamed("place", "run"), ["group", "run"])
        above = joined.withColumn("proof", F.concat(own, "proof")).drop("run", "before", "after", "size")
        if nodes is not levels[0]:
            above = above.drop("digest")
    return above if len(levels) > 1 else levels[0].drop("size").join(above, ["group", "place"])


def manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``: ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` and the struct ``kept``.

    ``leaf`` is the digest of ``columns``, ``subroot`` that of the row's group,
    ``root`` that of the whole dataset. Runs of 16 digests become one digest until
    a single one is left; :func:`fold` repeats this for one row with its ``proof``.
    Leaves are in the order of their ids, groups in that of their names; a null
    comes first and is an id or a group like any other. Rows with equal ids are
    ordered by their digests. An empty table has an empty manifest. ``keep`` names
    further values to hand on from the rows.
    """
    name = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(
        name.alias("group"), F.col(id_col).alias("id"), row_digest(*columns).alias("digest"),
        F.struct(*[value.alias(key) for key, value in (keep or {"id": F.col(id_col)}).items()]).alias("kept")),
        "id", "digest")
    trees = _levels(leaves)
    roots = _numbered(trees[-1].select(F.lit("").alias("group"), F.col("group").alias("member"), "digest"), "member")
    top = _levels(roots)
    root = top[-1].select("group", "place", F.col("digest").alias("root"), F.array().cast(NO_PROOF).alias("proof"))
    groups = _stored(_proofs(top, root).select(
        F.col("member").alias("group"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"),
        "root", "proof"), "group-proofs")
    return _proofs(trees, groups).select("id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "kept")
