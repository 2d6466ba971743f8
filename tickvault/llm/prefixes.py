"""Which beginnings conversations share, and how many tokens that saves a cache.

Conversations form a trie: a node for each distinct sequence of first turns.  An Euler
tour enters and leaves every node once.  With the place of each arc on the tour known,
whatever is summed over a subtree is the difference of two running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.storage import staged
from tickvault.llm.tours import SHORT, list_places
from tickvault.operators.reports import with_positions
from tickvault.operators.running import running


def _beginnings(turns: DataFrame) -> DataFrame:
    """Per turn: its conversation's beginning up to it (``depth``, ``prefix``) and without it (``parent``), and its text's bytes.

    A beginning is named by 128 bits, the exclusive or of what its turns and their places hash to.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = [F.xxhash64(F.lit(seed), F.length(role), role, text).alias(f"said{seed}") for seed in (1, 2)]
    short = turns.where("conv_id is not null").select("conv_id", "turn", *said, F.octet_length(text).cast("long").alias("bytes"))
    placed = with_positions(short, ["conv_id", "turn", "said1", "said2"], "at")
    placed = running(placed, "at", {"depth": ("sum", F.lit(1).cast("long"))}, ("conv_id",))
    placed = placed.withColumns({f"own{seed}": F.xxhash64(F.lit(seed), "depth", f"said{seed}") for seed in (1, 2)})
    named = running(placed, "at", {f"all{seed}": ("xor", f"own{seed}") for seed in (1, 2)}, ("conv_id",))
    parent = F.struct(*(F.col(f"all{seed}").bitwiseXOR(F.col(f"own{seed}")).alias(f"h{seed}") for seed in (1, 2)))
    return named.select("conv_id", "depth", F.struct(F.col("all1").alias("h1"), F.col("all2").alias("h2")).alias("prefix"), parent.alias("parent"), "bytes")


#: Ids of conversations that are joined at once.
SPAN = 1 << 12
#: The name of the empty beginning.
ROOT = "named_struct('h1', 0L, 'h2', 0L)"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of all beginnings of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists each ``conv_id`` once and may
    name some without turns (default: those of ``turns``).

    Nodes have ``depth`` and ``prefix`` (their key), ``conv_id`` and ``n_convs`` (smallest and number of conversations that
    begin so), ``parent_conv_id``, ``n_children``, and over their subtree ``n_leaves`` and ``saved_tokens``: the UTF-8 bytes
    of last turns that a cache of beginnings needn't read again.  The root has depth 0 and no text.
    Ends have one row for each conversation: ``conv_id`` and the ``depth`` and ``prefix`` of the node at which it ends.

    Turns are taken in order of ``turn``, null first; equal ones in an order that depends on role and text alone.
    A null role or text is an empty one, a null ``conv_id`` belongs to no conversation, and a repeated row
    is a turn of its own.  Without conversations there are no nodes.  Extra columns are ignored.
    """
    begun = staged(_beginnings(turns), "beginnings")
    listed = begun.select("conv_id").distinct() if conversations is None else conversations.select("conv_id")
    root = listed.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("prefix"), F.lit(None).cast("struct<h1: bigint, h2: bigint>").alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))
    nodes = begun.groupBy("depth", "prefix", "parent").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    # Numbered so that the children of a node follow one another; the root is number 1.
    nodes = staged(with_positions(root.unionByName(nodes), ["depth", "parent", "conv_id"], "node"), "nodes")
    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("prefix"))
    families = families.agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children"))
    families = staged(families.join(nodes.select("depth", "prefix", "node", "conv_id"), ["depth", "prefix"]), "families")

    children = families.select("node", "n_children")
    saved = ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")
    gains = nodes.join(children, "node", "left").select("node", saved, F.col("n_children").isNull().cast("long").alias("leaf"))
    places = list_places(_tour(nodes, families), short).withColumn("node", F.shiftright("item", 1))
    entered = F.when(F.col("item") % 2 == 0, 1).otherwise(0)
    arcs = places.join(gains, "node").withColumns({c: F.col(c) * entered for c in ("saved", "leaf")})
    sums = running(arcs, "place", {f"{c}_so_far": ("sum", c) for c in ("saved", "leaf")})
    # Both totals only grow, so the greater one stands at the exit; the entered node counts itself.
    within = {c: F.max(f"{c}_so_far") - F.min(f"{c}_so_far") + F.max(c) for c in ("saved", "leaf")}
    subtrees = sums.groupBy("node").agg(within["leaf"].alias("n_leaves"), within["saved"].alias("saved_tokens"))

    # The first child knows its parent, and the others take it from there.
    parents = families.select(F.col("first").alias("node"), F.struct("first", F.col("conv_id").alias("parent_conv_id")).alias("told"))
    told = running(nodes.join(parents, "node", "left"), "node", {"family": ("max", "told")})
    found = told.join(subtrees, "node").join(children, "node", "left").select(
        "depth", "prefix", "conv_id", "family.parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens"
    )
    last = begun.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix")).alias("end"))
    ends = listed.join(last, "conv_id", "left").select("conv_id", F.coalesce("end.depth", F.lit(0)).alias("depth"), F.coalesce("end.prefix", F.expr(ROOT)).alias("prefix"))
    return found, ends


def _tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """(``item``, ``next``) for the arcs of an Euler tour: 2n enters node n, and 2n + 1 leaves it.

    Entering leads to leaving, and leaving to the next node, unless the node has children or is the last child.
    """
    def arcs(*pairs: tuple[Column, Column]) -> Column:
        return F.inline(F.array(*(F.struct(item.alias("item"), following.alias("next")) for item, following in pairs)))

    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    plain = nodes.select(arcs((enter, leave), (leave, F.when(F.col("depth") > 0, leave + 1))), F.lit(0).alias("rank"))
    turned = families.select(arcs((enter, 2 * F.col("first")), (2 * F.col("last") + 1, leave)), F.lit(1).alias("rank"))
    return plain.union(turned).groupBy("item").agg(F.max_by("next", "rank").alias("next"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the sorted, comma-joined ids of each node, which may fill many batches."""
    current, digest = None, hashlib.sha256()

    def out() -> pa.RecordBatch:
        depth, h1, h2 = current
        return pa.RecordBatch.from_pylist([{"depth": depth, "h1": h1, "h2": h2, "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        for node, spans in groupby(rows, key=lambda row: row[:3]):
            ids = ",".join(span[3] for span in spans)
            if node == current:
                digest.update(f",{ids}".encode())
                continue
            if current:
                yield out()
            current, digest = node, hashlib.sha256(ids.encode())
    if current:
        yield out()


def end_digests(ends: DataFrame) -> DataFrame:
    """(``depth``, ``prefix``, ``ends_sha256``): SHA-256 of the decimal ids, sorted and comma-joined, of the conversations that end at a node.

    A digest reads its input in order, so one task has to take all ids of a node.  They are sorted and
    joined in spans of ids before, by many tasks, and are never held together.
    """
    node = ["depth", "h1", "h2"]
    spans = ends.groupBy("depth", "prefix.h1", "prefix.h2", F.floor(F.col("conv_id") / SPAN).alias("span"))
    joined = spans.agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    rows = joined.repartition(*node).sortWithinPartitions(*node, "span").select(*node, "ids")
    found = rows.mapInArrow(_digests, "depth long, h1 long, h2 long, ends_sha256 string")
    return found.select("depth", F.struct("h1", "h2").alias("prefix"), "ends_sha256")
