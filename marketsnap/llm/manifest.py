"""Merkle manifest of a dataset: one root hash, and for each row a proof that it belongs to it.

Rows are dealt to trees (one for each language, say), and the trees' roots are the leaves of one
more tree.  A tree is cut into partitions of FANOUT^4 leaves that lie side by side.  Each
partition hashes its own subtree.  Then the partitions swap subtree roots round by round, as
in a butterfly network: in each round those that differ in one digit of their number (base
FANOUT) form a group, and each of them hashes the group's common parent for itself.  After the
last round every partition knows the root and all siblings on its way there, so no result has
to be sent down the tree again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketsnap.llm.frames import column, lists, read_table, stored

FANOUT = 8
PARTITION_LEVELS = 4
ROWS_OUT = 512  # rows with their proofs that a task hands on at a time

PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts in order; digests enter as their text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field_text(value: Column) -> Column:
    """A field as its number of UTF-8 bytes, a colon and the value; `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*fields: Column) -> Column:
    """The hash of a row with these fields."""
    return digest(*map(field_text, fields))


def folded(leaf_hash: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf_hash, lambda node, level: digest(level["left"], node, level["right"]))


def siblings_digest(proof: Column) -> Column:
    """The hash of all siblings in a proof, from the leaf's level to the root's, left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and their ancestors, `height` levels up."""
    levels = [nodes]
    for _ in range(height):
        nodes = [sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
    return levels


def _inner_height(leaves: int, most: int) -> int:
    """How many levels of a tree with so many leaves lie inside partitions of `most` levels."""
    height = 0
    while height < most and FANOUT ** height < leaves:
        height += 1
    return height


def _partitions(rows: DataFrame, tree: str, order: list[str], job: str, height: int) -> DataFrame:
    """rows in partitions of FANOUT^height: tree, leaves (of the whole tree), part, members.

    A row's place in its tree comes from its place in a sorted part of the table, and from the number
    of the tree's rows in the parts before.
    """
    placed = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                    .withColumn("at", F.monotonically_increasing_id()), f"{job}-sorted")
    sorted_part = F.shiftright("at", 33)
    counts = placed.groupBy(tree, sorted_part.alias("sorted_part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(tree)
    before = F.sum("n").over(everything.orderBy("sorted_part")) - F.col("n")
    starts = counts.select(tree, "sorted_part", (before - F.col("first")).alias("shift"), F.sum("n").over(everything).alias("leaves"))
    numbered = (placed.withColumn("sorted_part", sorted_part).join(starts, [tree, "sorted_part"])
                .withColumn("place", F.col("at") + F.col("shift")))
    member = F.struct("place", *[c for c in rows.columns if c != tree])
    return (numbered.groupBy(tree, "leaves", F.floor(F.col("place") / FANOUT ** height).alias("part"))
            .agg(F.array_sort(F.collect_list(member)).alias("members")))


def _subtree_roots(partitions: DataFrame, tree: str, height: int) -> DataFrame:
    """tree, part, parts (of the whole tree), and node, the root of the partition's own subtree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_levels(leaves, _inner_height(n, height))[-1][0]
                     for leaves, n in zip(batch.column("leaf").to_pylist(), batch.column("leaves").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(nodes, pa.string())], names=[tree, "part", "node"])

    found = partitions.select(tree, "part", "leaves", F.col("members.leaf").alias("leaf"))
    made = found.mapInArrow(run, f"{tree} string, part bigint, node string")
    parts = F.ceil(F.col("leaves") / FANOUT ** height).alias("parts")
    return made.join(partitions.select(tree, "part", parts), [tree, "part"])


def _swap(state: DataFrame, tree: str, stride: int) -> DataFrame:
    """One round: partitions whose numbers differ only in the digit worth `stride` learn each other's nodes.

    At the right edge of a tree a partition may lack a partner, because the subtree there is not
    full.  The tree's last partition, which knows the same node, answers in its place.
    """
    digit = F.floor(F.col("part") / stride) % FANOUT
    lane = F.col("part") % stride
    absent = F.when((F.col("part") == F.col("parts") - 1) & (lane < stride - 1), F.sequence(lane + 1, F.lit(stride - 1)))
    lanes = F.concat(F.array(lane), F.coalesce(absent, F.array().cast("array<bigint>")))
    sent = state.select("*", F.floor(F.col("part") / (stride * FANOUT)).alias("parent"), digit.alias("digit"),
                        F.posexplode(lanes).alias("stands_in", "lane"))
    group = F.array_sort(F.collect_list(F.struct("digit", "node")).over(Window.partitionBy(tree, "parent", "lane")))

    def nodes(which) -> Column:
        return F.array_join(F.transform(F.filter("group", which), lambda one: one["node"]), "")

    left, right = nodes(lambda one: one["digit"] < F.col("digit")), nodes(lambda one: one["digit"] > F.col("digit"))
    return (sent.withColumn("group", group).where("stands_in = 0")
            .withColumns({"node": digest(left, F.col("node"), right),
                          "proof": F.concat("proof", F.array(F.struct(left.alias("left"), right.alias("right"))))})
            .select(*state.columns))


def _exchanged(roots: DataFrame, tree: str, job: str) -> DataFrame:
    """tree, part, node (the tree's root) and proof (from the partition's subtree up to it)."""
    state = stored(roots.withColumn("proof", F.array().cast(PROOF)), f"{job}-roots")
    most = state.agg(F.max("parts")).first()[0] or 0
    stride = 1
    while stride < most:
        ready = F.col("parts") <= stride  # smaller trees have reached their root
        state = stored(state.where(ready).union(_swap(state.where(~ready), tree, stride)), f"{job}-round")
        stride *= FANOUT
    return state.drop("parts")


def _proven(partitions: DataFrame, schema: StructType, height: int) -> DataFrame:
    """The members of partitions (members, leaves, upper, proof columns) as rows with their whole proofs."""
    fields = [f.name for f in schema if f.name not in ("subroot", "root", "proof")]
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members = batch.column("members")[i].values
                levels = _levels(members.field("leaf").to_pylist(), _inner_height(batch.column("leaves")[i].as_py(), height))
                left, right, first = [], [], []
                for nodes in levels[:-1]:
                    first.append(len(left))
                    for at in range(len(nodes)):
                        begin = at - at % FANOUT
                        left.append("".join(nodes[begin:at]))
                        right.append("".join(nodes[at + 1:begin + FANOUT]))
                upper = len(left)
                for level in batch.column("upper")[i].as_py():
                    left.append(level["left"])
                    right.append(level["right"])
                siblings = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
                above = list(range(upper, len(left)))
                for begin in range(0, len(members), ROWS_OUT):
                    some = members.slice(begin, ROWS_OUT)
                    at = np.arange(begin, begin + len(some))
                    way = [start + at // FANOUT ** level for level, start in enumerate(first)] + [np.full(len(at), k) for k in above]
                    steps = np.array(way, np.int64).reshape(len(way), len(at)).T
                    made = {name: some.field(name) for name in fields}
                    made["proof"] = lists(np.full(len(at), len(way)), siblings.take(pa.array(steps.ravel())))
                    for name in ("subroot", "root"):
                        made[name] = pa.array([batch.column(name)[i].as_py()] * len(at), pa.string())
                    yield pa.RecordBatch.from_arrays([made[f.name].cast(f.type) for f in target], schema=target)

    return partitions.mapInArrow(run, schema)


def prove(leaves: DataFrame, order: str, tree: str, kept: tuple[str, ...] = (),
          height: int = PARTITION_LEVELS) -> DataFrame:
    """Each leaf with its proof: `order`, `leaf`, the columns of `kept`, subroot, root and proof.

    leaves has `leaf` (hexadecimal hash), `order`, by which leaves ascend (null first, equal ones by
    hash), `tree` and more columns.  Trees ascend by their text, null first.  A run of up to FANOUT
    nodes has one parent; a tree with a single leaf is that leaf.  `proof` lists for each level,
    from the leaf up through the subroot to the root, the siblings on the left and on the right.
    Columns to keep must be of types that can be ordered.  A task holds FANOUT^height leaves at a time.  An empty table has no rows and no root.
    """
    named = F.coalesce(F.concat(F.lit("="), column(tree).cast("string")), F.lit("")).alias("tree")
    own = {f"kept{i}": name for i, name in enumerate((order, *kept))}
    rows = leaves.select(named, column("leaf").alias("leaf"), *[column(name).alias(new) for new, name in own.items()])
    partitions = stored(_partitions(rows, "tree", ["kept0", "leaf"], "manifest", height), "manifest-partitions")
    inner = _exchanged(_subtree_roots(partitions, "tree", height), "tree", "manifest")

    subroots = inner.where("part = 0").select(F.lit("").alias("all"), F.col("node").alias("leaf"), "tree")
    groups = stored(_partitions(subroots, "all", ["tree"], "manifest-top", height), "manifest-top-partitions")
    top = _exchanged(_subtree_roots(groups, "all", height), "all", "manifest-top")
    text = StructType.fromDDL(f"tree string, subroot string, root string, proof {PROOF}")
    above = _proven(groups.join(top, ["all", "part"]).select("members", "leaves", F.col("proof").alias("upper"), F.lit("").alias("subroot"),
                                                             F.col("node").alias("root")), text, height)
    roots = stored(above.select("tree", "root", F.col("proof").alias("top")), "manifest-subroots")

    whole = (partitions.join(inner, ["tree", "part"]).join(roots, "tree")
             .select("members", "leaves", F.concat("proof", "top").alias("upper"), F.col("node").alias("subroot"), "root"))
    schema = StructType([*rows.drop("tree").schema.fields, *StructType.fromDDL(f"subroot string, root string, proof {PROOF}").fields])
    return _proven(whole, schema, height).select(column("leaf"), *[column(new).alias(name) for new, name in own.items()], "subroot", "root", "proof")


def changed_text(key: Column, text: Column) -> Column:
    """The text as a damaged copy holds it: A-Z in lower case where 3 divides the key's checksum."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.crc32(key.cast("string").cast("binary")) % 3 == 0, lower).otherwise(text)


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document and check a copy of the table, in which some texts were changed, against the proofs."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", leaf(*fields, F.col("text")).alias("leaf"),
                         leaf(*fields, changed_text(F.col("doc_id"), F.col("text"))).alias("found"))
    proven = prove(leaves, "doc_id", "lang", kept=("found",))
    return proven.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"),
                         folded(F.col("found"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
