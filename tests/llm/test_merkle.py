"""The dataset manifest against a tree that is built level by level in one list."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from listenlake.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf its siblings with the side they stand on."""
    paths = [[] for _ in nodes]
    level = 0
    while len(nodes) > 1:
        for at, path in enumerate(paths):
            sibling = (at >> level) ^ 1
            path.append(nodes[sibling] if sibling < len(nodes) else "")
        nodes = [digest(*nodes[at : at + 2]) for at in range(0, len(nodes), 2)]
        level += 1
    return nodes[0], paths


def expected(rows):
    leaf = lambda row: digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))
    first = lambda value: (value is not None, value)
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [sorted((row for row in rows if row[2] == lang), key=lambda row: (first(row[0]), leaf(row))) for lang in langs]
    roots = [plain_tree([leaf(row) for row in tree]) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in roots])
    return sorted(
        (str(row[0]), leaf(row), subroot, root, digest(*path, *upper))
        for tree, (subroot, paths), upper in zip(trees, roots, above)
        for row, path in zip(tree, paths)
    )


def documents(spark, count):
    rows = [(n, "web", ["en", "en", "de", None, "", "Ω"][n * n % 6], n, f"text {n} é") for n in range(count)]
    rows += [(None, None, None, None, None), (None, None, None, None, ""), (1, "web", "en", 1, "again"), (1, "web", "en", 1, "again")]
    return rows, spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, source string, lang string, n_chars long, text string, root string")


@pytest.mark.parametrize("leaf_levels, round_levels, count", [(12, 4, 50), (0, 1, 77), (1, 2, 130), (2, 1, 64)])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, leaf_levels, round_levels, count):
    monkeypatch.setattr(merkle, "LEAF_LEVELS", leaf_levels)
    monkeypatch.setattr(merkle, "ROUND_LEVELS", round_levels)
    rows, docs = documents(spark, count)
    made = merkle.audit(merkle.manifest(docs.withColumn("received", merkle.document_digest()), ["received"]), "received").collect()
    assert all(row.verified for row in made)
    assert sorted((str(row.doc_id), row.leaf, row.subroot, row.root, row.proof_sha256) for row in made) == expected(rows)


def test_any_change_is_noticed(spark):
    _, docs = documents(spark, 40)
    changed = F.when(F.col("doc_id") == 7, F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    made = merkle.manifest(docs.withColumn("received", merkle.document_digest(text=changed)), ["received"])
    assert [row.doc_id for row in merkle.audit(made, "received").where("not verified").collect()] == [7]


def test_one_document_and_none(spark):
    _, docs = documents(spark, 1)
    (only,) = merkle.manifest(docs.where("doc_id = 0")).collect()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert merkle.manifest(docs.limit(0)).count() == 0
