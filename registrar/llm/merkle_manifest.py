"""A Merkle manifest of a table: one root digest that stands for all rows, and proofs for each of them.

Every row is a leaf. The leaves of a group, in the order of their ids, are hashed in runs of eight, the
digests again, and so on up to one digest for the group; the groups' digests are hashed the same way up
to the root. Each level is written as node rows that name their parent and hold the digests of their
siblings. To check a copy of the rows, a recursive query climbs these links from the leaves to the root:
at each step it notes the siblings and hashes them with the digest it carries. A copy is intact if it
arrives at the root of the manifest.

Leaves of one run have the same path above it, so they climb in one row. The upper nodes, which lie on
very many paths, are repeated for each block of leaves below them: no join key meets more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.storage import save
from registrar.operators.common import broadcast_if_small, number_in_order

FANOUT = 8
#: Leaves that share a copy of the nodes above them.
BLOCK = FANOUT ** 5
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


class Manifest(NamedTuple):
    leaves: DataFrame      # id, leaf, place in its run, run, block, lone (whether it is all of its group), subroot
    links: DataFrame       # block, node, parent, before, after (the digests of the node's siblings)
    top: str | None        # the node at the root
    root: str | None       # its digest; None for an empty table


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values in turn: each is its length in bytes, a colon and its text, or ``-`` if null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links of all levels above ``nodes`` (tree, n, place, node, digest, low, high), and the top node of
    each tree. ``n`` is the size of the level, and ``low`` to ``high`` are the blocks below a node."""
    links, tops = [], []
    while True:
        nodes = save(nodes, "nodes")
        tops.append(nodes.where("n = 1"))
        if nodes.where("n > 1").isEmpty():
            return links, reduce(DataFrame.union, tops)
        runs = (nodes.where("n > 1").groupBy("tree", "n", F.expr(f"place div {FANOUT}").alias("run"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "node", "digest", "low", "high"))).alias("kids")))
        # a parent is named after its first child
        runs = save(runs.withColumn("parent", F.concat(F.lit("^"), F.col("kids")[0]["node"])), "runs")
        place, kid = F.col("i"), F.col("kid")
        links.append(runs.select("parent", "kids.digest", F.posexplode("kids").alias("i", "kid")).select(
            F.explode(F.sequence(kid["low"], kid["high"])).alias("block"), kid["node"].alias("node"), "parent",
            F.array_join(F.slice("digest", F.lit(1), place), "").alias("before"),
            F.array_join(F.slice("digest", place + 2, F.lit(FANOUT)), "").alias("after")))
        nodes = runs.select("tree", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"), F.col("run").alias("place"),
                            F.col("parent").alias("node"), F.sha2(F.array_join("kids.digest", ""), 256).alias("digest"),
                            F.array_min("kids.low").alias("low"), F.array_max("kids.high").alias("high"))


def build_manifest(rows: DataFrame, id_col: str, group_col: str, columns: Sequence[str]) -> Manifest:
    """The manifest of ``rows`` over their ``columns``, grouped by ``group_col``.

    Groups are ordered by their text, null first, and their rows by id, null first; rows of equal id by
    their digest. So the root depends on neither the order nor the partitions in which rows are read.
    """
    leaves = rows.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"),
                         row_digest(columns).alias("leaf"))
    leaves = save(leaves.orderBy("group", "id", "leaf").withColumn("pos", F.monotonically_increasing_id()), "leaves")
    ranked = save(number_in_order(leaves, "pos", 0, "rank"), "leaves")
    groups = ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups = save(groups.withColumnRenamed("group", "name"), "groups")
    placed = ranked.join(broadcast_if_small(groups), F.expr("group <=> name")).select(
        "id", "leaf", "tree", "size", (F.col("rank") - F.col("tree")).alias("at"), "rank")
    placed = placed.select("id", "leaf", "tree", "size", "rank", F.expr(f"at div {FANOUT}").alias("run_place"),
                           (F.col("at") % FANOUT).alias("place"))
    runs = placed.groupBy("tree", "size", "run_place").agg(
        F.array_sort(F.collect_list(F.struct("place", "leaf")))["leaf"].alias("kids"),
        F.expr(f"min(rank) div {BLOCK}").alias("block"))
    digest = F.when(F.col("size") == 1, F.col("kids")[0]).otherwise(F.sha2(F.array_join("kids", ""), 256))
    links, tops = _climbed(runs.select(
        "tree", F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("n"), F.col("run_place").alias("place"),
        F.concat_ws("/", "tree", "run_place").alias("node"), digest.alias("digest"),
        F.col("block").alias("low"), F.col("block").alias("high")))
    tops = save(tops, "subroots")
    above, top = _climbed(number_in_order(tops.drop("place", "n"), "tree", 0, "place").select(
        F.lit(-1).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("n"), "place", "node", "digest",
        "low", "high"))
    root = top.first()
    subroots = broadcast_if_small(tops.select(F.col("tree").alias("top_tree"), F.col("digest").alias("subroot")))
    leaves = placed.join(subroots, F.col("tree") == F.col("top_tree")).select(
        "id", "leaf", "place", F.concat_ws("/", "tree", "run_place").alias("run"),
        F.expr(f"(rank - place) div {BLOCK}").alias("block"), (F.col("size") == 1).alias("lone"), "subroot")
    none = rows.sparkSession.createDataFrame([], "block long, node string, parent string, before string, after string")
    return Manifest(save(leaves, "leaves"), save(reduce(DataFrame.union, links + above, none), "links"),
                    root and root["node"], root and root["digest"])


#: Each run of leaves climbs one level a step, with the siblings it has passed and the digests folded so far.
CLIMB_SQL = """
WITH RECURSIVE climb (run, block, node, above, folded) AS (
    SELECT run, block, run, '', folded FROM {runs}
    UNION ALL
    SELECT run, climb.block, parent, concat(above, before, after),
           transform(folded, digest -> sha2(concat(before, digest, after), 256))
    FROM climb JOIN {links} AS links ON climb.block = links.block AND climb.node = links.node)
SELECT run AS climbed, above, folded FROM climb WHERE node = {top}
"""


def _climb(runs: DataFrame, manifest: Manifest) -> DataFrame:
    """What each run arrives with at the root. The query's limit on rows is lifted while it runs."""
    spark = runs.sparkSession
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return save(spark.sql(CLIMB_SQL, runs=runs, links=manifest.links, top=manifest.top or ""), "climbed")
    finally:
        spark.conf.unset(ROW_LIMIT) if limit is None else spark.conf.set(ROW_LIMIT, limit)


def check_rows(manifest: Manifest, copy: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Each row of the manifest, and whether ``copy`` holds it unchanged.

    Returns ``id_col``, the row's leaf digest, its group's subroot, the root, proof_sha256 (a digest of
    the siblings on its way up, level by level and left to right), folded_root (the root that the copy's
    row leads to) and verified (whether it is the manifest's). Where the copy has no row of that id,
    folded_root is null; of several ones, the least digest counts. Rows that only the copy has are not
    listed. An empty manifest gives no rows.
    """
    held = copy.select(F.col(id_col).alias("held"), row_digest(columns).alias("digest")).groupBy("held").agg(
        F.min("digest").alias("digest"))
    leaves = manifest.leaves.join(held, F.expr("id <=> held"), "left").drop("held")
    runs = save(leaves.groupBy("run", "block", "lone", "subroot").agg(
        F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "digest"))).alias("rows")), "runs")
    place, kids = F.col("i"), F.col("leaves")
    sides = [F.array_join(F.slice(kids, F.lit(1), place), ""), F.array_join(F.slice(kids, place + 2, F.lit(FANOUT)), "")]
    rows = save(runs.select("run", "block", "lone", "subroot", F.col("rows.leaf").alias("leaves"),
                            F.posexplode("rows").alias("i", "row"))
                .select("run", "block", "subroot", "i", "row", F.concat(*sides).alias("beside"),
                        F.when(F.col("lone"), F.col("row.digest"))
                        .otherwise(F.sha2(F.concat(sides[0], "row.digest", sides[1]), 256)).alias("folded")), "rows")
    started = rows.groupBy("run", "block").agg(F.array_sort(F.collect_list(F.struct("i", "folded")))["folded"].alias("folded"))
    climbed = _climb(started, manifest)
    folded = F.get("folded_roots", place)
    return (rows.join(climbed.withColumnRenamed("folded", "folded_roots"), F.col("run") == F.col("climbed"))
            .select(F.col("row.id").alias(id_col), "row.leaf", "subroot", F.lit(manifest.root).alias("root"),
                    F.sha2(F.concat("beside", "above"), 256).alias("proof_sha256"), folded.alias("folded_root"),
                    folded.eqNullSafe(F.lit(manifest.root)).alias("verified")))
