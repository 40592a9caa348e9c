"""The Merkle manifest against a plain construction, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketsnap.llm import manifest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of hashes, and each one's siblings by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            begin = i - i % 8
            path.append(("".join(nodes[begin:i]), "".join(nodes[i + 1:begin + 8])))
        nodes = [hashed(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 4])
def test_proofs_equal_a_plain_construction(spark, height):  # low partitions take more rounds
    sizes = {None: 1, "": 9, "en": 700, "es": 64, "fr": 65, "zh": 8, "ü": 3, **{f"x{i}": 1 for i in range(5)}}
    rows = [(name, i, hashed(str(name), str(i))) for name, n in sizes.items() for i in range(n)]
    found = manifest.prove(spark.createDataFrame(rows, "root string, proof bigint, leaf string").repartition(5), "proof", "root", height=height).collect()
    assert len(found) == len(rows)
    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([hashed(str(name), str(i)) for i in range(sizes[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    expected = {hashed(str(name), str(i)): (trees[name][0], root, trees[name][1][i] + above[k])
                for k, name in enumerate(names) for i in range(sizes[name])}
    assert {r[0]: (r[2], r[3], [tuple(level) for level in r[4]]) for r in found} == expected


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = [(1, "Abc"), (2, None), (3, ""), (4, "é" * 3), (4, "é" * 3), (None, "x"), (5, "y" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    leaves = docs.select("doc_id", F.lit("a").alias("lang"), manifest.leaf(F.col("doc_id"), F.col("text")).alias("leaf"))
    found = manifest.prove(leaves, "doc_id", "lang")
    folded = found.select("leaf", "root", manifest.folded(F.col("leaf"), F.col("proof")).alias("same"),
                          manifest.folded(manifest.digest(F.col("leaf")), F.col("proof")).alias("other")).collect()
    assert len(folded) == len(rows) and all(r["same"] == r["root"] != r["other"] for r in folded)
    assert {r["leaf"] for r in folded} >= {hashed("1:1", "3:Abc"), hashed("1:2", "-"), hashed("1:3", "0:"), hashed("1:4", "6:ééé"), hashed("-", "1:x")}
    assert manifest.prove(leaves.limit(0), "doc_id", "lang").count() == 0
