"""Dataset manifests on small rows made for the tests, against trees built one node after another."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentscope.llm.manifest import digest, folded, prove_rows, siblings

SCHEMA = "doc_id long, source string, text string, row string, steps int, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes):
    """The root over the nodes, and each one's siblings on the way there."""
    below, seen = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [(nodes[i : i + 3], below[i : i + 3]) for i in range(0, len(nodes), 3)]
        for run, owners in runs:
            for place, leaves in enumerate(owners):
                for leaf in leaves:
                    seen[leaf] += run[:place] + run[place + 1 :]
        nodes, below = [sha("".join(run)) for run, _ in runs], [sum(owners, []) for _, owners in runs]
    return nodes[0], seen


@pytest.mark.parametrize("sizes", [{"one": 1}, {"a": 81, None: 5, "": 2, "é": 82}, {"big": 400, "b": 1, "c": 27, "d": 28}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows = [(i, source, None if i == 2 else f"text {i}é\n", "x", 1, "y") for source, size in sizes.items() for i in range(size)]
    rows += [(None, next(iter(sizes)), "", None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = prove_rows(docs, digest(F.col("doc_id"), F.col("text")), "source", "doc_id")
    got = got.select("row.source", "leaf", "subroot", "root", siblings(F.col("steps")), folded(F.col("leaf"), F.col("steps")))
    trees = defaultdict(list)
    for doc_id, source, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        trees[source].append(sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = {name: grow(trees[name]) for name in names}
    root, above = grow([grown[name][0] for name in names])
    want = [(name, leaf, grown[name][0], root, "".join(own + upper), root) for name, upper in zip(names, above, strict=True) for leaf, own in zip(trees[name], grown[name][1], strict=True)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert prove_rows(docs, digest(F.col("text")), "source", "doc_id").count() == 0
