"""A manifest of a dataset as a Merkle tree, with an audit path for every document.

Documents are the leaves, and every two neighbouring digests of a level are hashed
into one of the next.  Each language has a tree of its own, and the roots of these
trees are the leaves of a last one, whose root stands for the dataset.  With its
audit path, a document can be checked against that root alone.

No tree passes through one task, and there is no way back down for the audit paths.
Leaves are numbered in order and dealt into aligned blocks, each of which hashes its
own subtree.  Then the blocks exchange like a butterfly.  In every round the blocks
at one place of their groups, a lane, swap the roots of those groups, and every lane
hashes the ancestors for itself.  So after a few rounds of small messages each block
holds the root and the upper part of its audit paths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.operators.numbering import number_rows
from listenlake.session import checkpoint_root

LEAF_LEVELS = 12  # a block holds 2**12 leaves
ROUND_LEVELS = 4  # 2**4 groups of blocks are joined in each round
BROADCAST_TREES = 10_000  # of more languages, the roots are joined by a shuffle
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PATH = "array<struct<before: string, after: string>>"


def document_digest(**changed: Column) -> Column:
    """Leaf of a document: the digest of its fields, each as its length in bytes and its text, or ``-`` if NULL.

    ``changed`` gives other values for some of the fields doc_id, source, lang, n_chars and text.
    """
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, ("doc_id", "source", "lang", "n_chars", "text"))), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to along its audit path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column | str) -> Column:
    """One digest of all siblings on an audit path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _climb(nodes: list[str], levels: int, alone: bool) -> tuple[str, list[list[str]]]:
    """Hash pairs for a number of levels, or up to the root if no other nodes exist; also return the levels passed."""
    passed = []
    while len(nodes) > 1 if alone else len(passed) < levels:
        passed.append(nodes)
        nodes = [sha256("".join(nodes[at : at + 2]).encode()).hexdigest() for at in range(0, len(nodes), 2)]
    return nodes[0], passed


def _steps(at: int, passed: list[list[str]]) -> list[dict[str, str]]:
    """What stands before and after a node at each level on its way up."""
    steps = []
    for nodes in passed:
        other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
        steps.append({"before": other, "after": ""} if at & 1 else {"before": "", "after": other})
        at >>= 1
    return steps


def _climb_block(leaves: pa.Table) -> tuple[str, list[list[str]]]:
    # Only the last block of a tree is not full; if it is the first one too, the tree ends with it.
    alone = leaves.column("place")[0].as_py() == 0 and leaves.num_rows < 1 << LEAF_LEVELS
    return _climb(leaves.column("leaf").to_pylist(), LEAF_LEVELS, alone)


def _block_root(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    return leaves.slice(0, 1).select(["tree", "block"]).append_column("node", pa.array([_climb_block(leaves)[0]]))


def _leaf_paths(leaves: pa.Table, upper: pa.Table) -> pa.Table:
    """The leaves of one block with their whole audit paths."""
    leaves = leaves.sort_by("place")
    passed, (above,) = _climb_block(leaves)[1], upper.column("path").to_pylist()
    paths = pa.array([_steps(at, passed) + above for at in range(leaves.num_rows)], pa.list_(_STEP))
    roots = [pa.array(upper.column(name).to_pylist() * leaves.num_rows, pa.string()) for name in ("subroot", "root")]
    return pa.table([leaves.column("row"), leaves.column("leaf"), *roots, paths], ["row", "leaf", "subroot", "root", "path"])


def _swap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ancestors that the blocks of each lane have in common; every block's path grows by its own steps."""
    for batch in batches:
        rows = []
        for lane in batch.to_pylist():
            sent = sorted(lane["sent"], key=lambda message: message["member"])
            node, passed = _climb([message["node"] for message in sent], ROUND_LEVELS, lane["joint"] == 0 and len(sent) < 1 << ROUND_LEVELS)
            own = [message for message in sent if message["own"]]
            rows += [{"tree": lane["tree"], "block": m["block"], "node": node, "path": m["path"] + _steps(m["member"], passed)} for m in own]
        schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("node", pa.string()), ("path", pa.list_(_STEP))])
        yield pa.RecordBatch.from_pylist(rows, schema)


def _join_per_tree(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Join one row per tree, which is broadcast as long as there are few, since one tree may hold most rows."""
    return rows.join(F.broadcast(trees) if trees.count() <= BROADCAST_TREES else trees, "tree")


def _upper_paths(leaves: DataFrame) -> DataFrame:
    """For each block of leaves the root of its tree (node), and the path to it from the root of the block."""
    blocks = leaves.groupBy("tree", "block").applyInArrow(_block_root, "tree string, block long, node string").checkpoint()
    sizes = blocks.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks")).checkpoint()
    most = sizes.agg(F.max("blocks")).first()[0] or 0
    blocks, group = _join_per_tree(blocks, sizes).withColumn("path", F.array().cast(_PATH)), 1
    while group < most:
        place, number = F.col("block") % group, F.floor(F.col("block") / group)
        # The last group may have fewer blocks than there are lanes; then each of them serves several.
        served = F.sequence(place, F.lit(group - 1).cast("long"), F.least(F.lit(group), F.col("blocks") - number * group))
        message = F.struct((number % (1 << ROUND_LEVELS)).alias("member"), "node", (F.col("lane") == place).alias("own"), "block", F.when(F.col("lane") == place, F.col("path")).alias("path"))
        lanes = blocks.withColumn("lane", F.explode(served)).groupBy("tree", F.floor(number / (1 << ROUND_LEVELS)).alias("joint"), "lane").agg(F.collect_list(message).alias("sent"))
        swapped = lanes.mapInArrow(_swap, f"tree string, block long, node string, path {_PATH}").checkpoint()
        blocks, group = _join_per_tree(swapped, sizes), group << ROUND_LEVELS
    return blocks.select("tree", "block", "node", "path")


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Number the leaves of each tree in order, and deal them into blocks."""
    numbered = number_rows(leaves.orderBy("tree", *order), "position")
    first = numbered.groupBy("tree").agg(F.min("position").alias("first")).checkpoint()
    return _join_per_tree(numbered, first).withColumn("place", F.col("position") - F.col("first")).withColumn("block", F.shiftright("place", LEAF_LEVELS)).drop("position", "first")


def _audited(leaves: DataFrame, upper: DataFrame) -> DataFrame:
    row = leaves.schema["row"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(_leaf_paths, f"row {row}, leaf string, subroot string, root string, path {_PATH}")


def manifest(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per document: doc_id, the columns to carry, leaf, subroot (of its language), root, and its audit path.

    Leaves stand in the order of doc_id, NULL first, then of their digests; repeated rows
    are leaves of their own.  Languages stand in byte order, NULL first.  NULL and
    empty texts have different leaves.  An empty dataset has no rows and no root.
    """
    checkpoint_root(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    digests = docs.select(tree, F.struct("doc_id", *(carry or [])).alias("row"), document_digest().alias("leaf")).checkpoint()
    leaves = _numbered(digests, "row.doc_id", "leaf")
    upper = _upper_paths(leaves).checkpoint()
    subroots = upper.where("block = 0").select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("of")).alias("row"), F.col("node").alias("leaf"))
    tops = _numbered(subroots, "row.of")
    above_tops = _upper_paths(tops).select("tree", "block", "path", F.col("node").alias("subroot"), F.col("node").alias("root"))
    roots = _audited(tops, above_tops).select(F.col("row.of").alias("tree"), "root", F.col("path").alias("above")).checkpoint()
    whole = _join_per_tree(upper, roots).select("tree", "block", F.concat("path", "above").alias("path"), F.col("node").alias("subroot"), "root")
    return _audited(leaves, whole).select("row.*", "leaf", "subroot", "root", "path")


def audit(rows: DataFrame, received: str) -> DataFrame:
    """Check the digests of received documents (a column carried by the manifest) against the root.

    Adds proof_sha256, folded_root (what the received digest leads to) and verified, and drops the paths.
    """
    folded = rows.select("*", path_digest("path").alias("proof_sha256"), folded_root(received, "path").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root")).drop("path", received)
