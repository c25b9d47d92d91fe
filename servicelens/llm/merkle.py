"""A hash tree over the rows of a dataset, to prove single rows and to check changed ones.

Rows are leaves in the order of their key, one tree per group (a language, say).
Every run of ``FANOUT`` nodes hashes to a parent until one is left, and the root
hashes these last nodes of all groups. A parent keeps a copy of its hash state
from before each child. To see what the root becomes with another child, the
matching copy goes on with that child and those to its right; what lies to its
left isn't read again.

Trees are built and read in subtrees of ``SUBTREE`` leaves, one task input each.
Only the top of every subtree goes on to the next step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.files import stored

FANOUT = 8
LEVELS = 4  # of a subtree
SUBTREE = FANOUT ** LEVELS


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value's UTF-8 length and text, so that no two rows run together; null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest_of(children: Iterable[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


@dataclass
class Slot:
    """A child's place under its parent: the hash state before it, and its siblings."""

    before: object
    left: str
    right: str

    def with_child(self, digest: str) -> str:
        """The parent's digest with ``digest`` in this place."""
        state = self.before.copy()
        state.update((digest + self.right).encode())
        return state.hexdigest()


def slots(children: list[str]) -> tuple[list[Slot], str]:
    """Every child's slot, and the parent's digest."""
    state, text, out = hashlib.sha256(), "".join(children), []
    for child in children:
        at = len(child) * len(out)
        out.append(Slot(state.copy(), text[:at], text[at + len(child):]))
        state.update(child.encode())
    return out, state.hexdigest()


def climb(nodes: list[str], levels: int) -> tuple[list[list[Slot]], str]:
    """Slots of each level's nodes, and the top of the subtree."""
    found = []
    for _ in range(levels):
        runs = [slots(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        found.append([slot for run, _ in runs for slot in run])
        nodes = [parent for _, parent in runs]
    return found, nodes[0]


def _texts(column: pa.ChunkedArray) -> list[str]:
    return column.to_pylist()


def place_leaves(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Store the rows with ``position`` in their group by ascending key (null first) and ``levels`` of its tree.

    Rows with the same key are ordered by leaf.
    """
    ordered = rows.repartitionByRange(group, key, leaf).sortWithinPartitions(group, key, leaf)
    ordered = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "leaves")
    # Rows of one partition of the sorted table are numbered on from each other.
    runs = (ordered.groupBy(F.col(group).alias("_group"), F.shiftright("_at", 33).alias("_part"))
            .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    same = Window.partitionBy("_group")
    before = F.sum("_rows").over(same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_group", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(same).alias("_size"))
    levels = F.when(F.col("_size") > 1, F.length(F.conv((F.col("_size") - 1).cast("string"), 10, FANOUT))).otherwise(0)
    placed = ordered.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_at", 33) == F.col("_part")))
    return placed.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("position"), levels.alias("levels"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The next step's nodes: the top of every subtree."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        levels = table["levels"][0].as_py()
        digest = climb(_texts(table["digest"]), min(levels, LEVELS))[1]
        return pa.table({"part": table["part"][:1], "position": pa.array([table["position"][0].as_py() // SUBTREE]),
                         "digest": [digest], "levels": pa.array([max(0, levels - LEVELS)], pa.int32())})

    subtree = F.expr(f"position div {SUBTREE}").alias("subtree")
    return stored(nodes.groupBy("part", subtree).applyInArrow(top, "part string, position long, digest string, levels int"), "subtree-tops")


_PATHS = "part string, position long, left array<string>, right array<string>, subroot string, root string"


def _root_paths(subroots: DataFrame) -> DataFrame:
    """The root, and each subroot's way to it."""
    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        digests = _texts(table["digest"])
        found, top = slots(digests)
        return pa.table({"part": table["part"], "position": table["position"], "left": [[s.left] for s in found], "right": [[s.right] for s in found],
                         "subroot": digests, "root": [top] * len(found)})

    # Text order in Arrow is that of the UTF-8 bytes; null comes first.
    ordered = subroots.withColumn("order", F.coalesce(F.concat(F.lit("+"), "part"), F.lit("")))
    return ordered.groupBy().applyInArrow(root, _PATHS)


def _above(paths: pa.Table) -> list[Slot]:
    """Slots over a subtree's top, with the states that all nodes below it share."""
    return [Slot(hashlib.sha256(left.encode()), left, right) for left, right in zip(paths["left"][0].as_py(), paths["right"][0].as_py())]


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Each node's way to the root, by that of its subtree's top."""
    def extend(table: pa.Table, paths: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        levels, _ = climb(_texts(table["digest"]), min(table["levels"][0].as_py(), LEVELS))
        over = _above(paths)
        ways = [[level[i // FANOUT ** k] for k, level in enumerate(levels)] + over for i in range(len(table))]
        return pa.table({"part": table["part"], "position": table["position"], "left": [[s.left for s in way] for way in ways],
                         "right": [[s.right for s in way] for way in ways], "subroot": pa.repeat(paths["subroot"][0], len(table)),
                         "root": pa.repeat(paths["root"][0], len(table))})

    subtree = F.expr(f"position div {SUBTREE}").alias("subtree")
    return stored(nodes.groupBy("part", subtree).cogroup(above.groupBy("part", "position")).applyInArrow(extend, _PATHS), "tree-paths")


def verify(rows: DataFrame, key: str, group: str, leaf: Column, current: Column) -> DataFrame:
    """Check every row's present digest against the tree over the recorded ones.

    Per row: ``<key>, leaf, subroot, root``, ``proof_sha256`` (digest of all
    siblings on the way to the root), ``folded_root`` (what the root becomes with
    the row's ``current`` digest in place of ``leaf``) and ``verified`` (whether
    the two roots are equal). Rows with equal keys are leaves each. A proof names
    the tops of all other groups, so groups are meant to be few, as languages are.
    """
    kind = rows.schema[key].dataType.simpleString()
    leaves = rows.select(F.col(key).alias("id"), F.col(group).cast("string").alias("part"), leaf.alias("digest"), current.alias("current"))
    # Sorting samples its input first, which must not hash every text once more.
    leaves = place_leaves(stored(leaves, "digests"), "part", "id", "digest")
    steps = [leaves]
    while not steps[1:] or steps[-1].filter("levels > 0 or position > 0").limit(1).count():
        steps.append(_tops(steps[-1]))
    above = stored(_root_paths(steps.pop()), "root-paths")
    for nodes in reversed(steps[1:]):
        above = _paths(nodes, above)

    def check(table: pa.Table, paths: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        digests = _texts(table["digest"])
        levels, _ = climb(digests, min(table["levels"][0].as_py(), LEVELS))
        over = _above(paths)
        far = "".join(s.left + s.right for s in over)
        proofs, folded = [], []
        for i, digest in enumerate(_texts(table["current"])):
            way = [level[i // FANOUT ** k] for k, level in enumerate(levels)]
            proofs.append(digest_of([*(s.left + s.right for s in way), far]))
            for slot in (*way, *over):
                digest = slot.with_child(digest)
            folded.append(digest)
        root = paths["root"][0].as_py()
        return pa.table({key: table["id"], "leaf": digests, "subroot": pa.repeat(paths["subroot"][0], len(table)), "root": pa.repeat(paths["root"][0], len(table)),
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    subtree = F.expr(f"position div {SUBTREE}").alias("subtree")
    return leaves.groupBy("part", subtree).cogroup(above.groupBy("part", "position")).applyInArrow(
        check, f"{key} {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
