"""Digest trees and claims, against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from wattcast.llm.merkle_manifest import build_manifest, hashed, row_digest, verify_claims


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def joined(digests: list[str]) -> str:
    return sha("".join(digests).encode())


def levels(digests: list[str]) -> list[list[str]]:
    found = [digests]
    while len(found[-1]) > 1:
        found.append([joined(found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def ascend(tree: list[list[str]], place: int, claim: str, proof: list[str]) -> str:
    for level in tree[:-1]:
        first = place // 8 * 8
        run = level[first:first + 8]
        others = run[:place - first] + run[place - first + 1:]
        proof += others
        claim = joined([*others[:place - first], claim, *others[place - first:]])
        place //= 8
    return claim


def digest(*values: object) -> str:
    return sha(b"".join(b"-" if v is None else b"%d:%s" % (len(str(v).encode()), str(v).encode()) for v in values))


def checked(spark, rows: list[tuple], wrong: set) -> dict:
    """What the manifest says of rows (id, tree, text), with false claims for the ids of ``wrong``."""
    leaves = spark.createDataFrame(rows, "id bigint, tree string, text string")
    claim = F.when(F.col("id").isin(*wrong), F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    leaves = leaves.select("id", "tree", row_digest([F.col("id"), F.col("text")]).alias("leaf"), row_digest([F.col("id"), claim]).alias("claimed"))
    found = verify_claims(build_manifest(leaves)).withColumn("proof", hashed(F.col("proof")))
    return {(r.id, r.tree): tuple(bytes(x).hex() for x in (r.leaf, r.subroot, r.root, r.proof, r.folded_root)) for r in found.collect()}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {"b": 70, None: 1, "é": 8, "a/1": 3}, {str(i): 1 + i % 3 for i in range(11)}])
def test_claims_climb_to_the_root(spark, sizes):
    rows = [(i, tree, None if i % 5 == 0 else f"text {i}") for t, (tree, n) in enumerate(sizes.items()) for i in range(100 * t, 100 * t + n)]
    wrong = {i for i, _, text in rows if i % 3 == 0 and text}
    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([digest(i, text) for i, tree, text in rows if tree == name]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    expected = {}
    for name in names:
        for place, (i, _, text) in enumerate(r for r in rows if r[1] == name):
            proof: list[str] = []
            claim = ascend(trees[name], place, digest(i, text + "!" if i in wrong else text), proof)
            claim = ascend(top, names.index(name), claim, proof)
            expected[i, name] = (digest(i, text), trees[name][-1][0], top[-1][0], joined(proof), claim)
    found = checked(spark, rows, wrong or {-1})
    assert found == expected
    assert {i for (i, _), r in found.items() if r[2] != r[4]} == wrong


def test_no_rows_and_repeated_rows(spark):
    assert checked(spark, [], {-1}) == {}
    leaves = spark.createDataFrame([(1, "a", bytearray(b"x"), bytearray(b"x"))] * 3, "id bigint, tree string, leaf binary, claimed binary")
    found = verify_claims(build_manifest(leaves)).collect()
    assert len(found) == 3 and all(r.root == r.folded_root and len(r.proof) == 2 for r in found)
