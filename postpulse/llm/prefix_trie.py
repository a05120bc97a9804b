"""Shared openings of conversations, as a trie over their turns.

The trie is kept compacted: a node stands where conversations part or end, and its edge
holds all turns since the node above. A node is filed under one prefix of its edge, its
handle: the one whose length is divisible by the highest power of two. Conversations
are added in batches. Each finds the deepest node it passes by a binary search over its
own prefixes, which visits such lengths only, so a conversation of a thousand turns asks
ten times. Only the turns below that node are then compared with other conversations.
In the end every edge is expanded to one node per turn.

Prefixes are compared by 128-bit marks, so texts are read once and never travel.

Defined results: a null role or text counts as empty; repeated conversations are members
of the same nodes; a conversation without turns is a member of the root only; without
conversations there are no nodes. Turns with the same place count once each, in an order
that follows from role and text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import stored

#: Each batch takes twice as many conversations as the one before it.
BATCHES = 3
#: The mark of the empty prefix.
ROOT = "named_struct('a', 0L, 'b', 0L)"
EDGE = "up struct<a:bigint,b:bigint>, node struct<a:bigint,b:bigint>, low int, steps array<struct<depth:int,mark:struct<a:bigint,b:bigint>,upto:bigint,size:bigint>>"


class Trie(NamedTuple):
    """``nodes`` has one row per distinct prefix; ``ends`` (conv_id, node) says at which
    node each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame, batches: int = BATCHES) -> Trie:
    """The trie of ``turns`` (conv_id, place, role, text); ``conversations`` (conv_id) also
    names those without turns.

    A node has its ``node`` mark, ``depth``, the smallest member ``conv_id``, that of its
    parent, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``: the text bytes
    in its subtree that need not be stored or computed again for further members.
    """
    walks = stored(conversation_walks(turns, conversations), "trie_walks")
    # Equal conversations take the same way; one of them walks for all.
    paths = stored(
        walks.groupBy("node").agg(
            F.any_value("steps").alias("steps"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")
        ),
        "trie_paths",
    )
    longest = paths.agg(F.max(F.size("steps"))).first()[0] or 0
    drawn = paths.withColumn("batch", F.expr(f"int(log2(pmod(xxhash64(node), {2**batches - 1}) + 1))"))
    edges = paths.sparkSession.createDataFrame([], EDGE)
    for batch in range(batches):
        new = drawn.where(F.col("batch") == batch).select("steps")
        edges = stored(insert(edges, locate(edges, new, longest if batch else 0)), "trie_edges")
    return Trie(expand(summed(edges, paths)), walks.select("conv_id", "node"))


def conversation_walks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, node, steps): every prefix of each conversation with its mark, its text
    bytes ``upto`` there and those of its last turn; ``node`` is the last mark."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(
        "conv_id",
        "place",
        F.xxhash64(role, text).alias("h"),
        F.xxhash64(F.lit("second"), text, role).alias("k"),
        F.octet_length(text).cast("long").alias("size"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("place", "h", "k")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    steps = (
        hashed.withColumn("depth", F.row_number().over(in_order))
        .withColumn("a", F.bit_xor(F.xxhash64("depth", "h", "k")).over(so_far))
        .withColumn("b", F.bit_xor(F.xxhash64("k", "depth", "h")).over(so_far))
        .withColumn("upto", F.sum("size").over(so_far))
    )
    walks = steps.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.struct("a", "b").alias("mark"), "upto", "size"))).alias("steps")
    )
    ids = conversations.select("conv_id").distinct()
    return ids.join(walks, "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.expr("get(steps, size(steps) - 1).mark"), F.expr(ROOT)).alias("node"),
        F.coalesce("steps", F.array().cast(walks.schema["steps"].dataType)).alias("steps"),
    )


def fattest(low: str, high: str) -> str:
    """SQL for the number in (low, high] that is divisible by the highest power of two."""
    return f"({high} & shiftleft(-1, int(log2({low} ^ {high}))))"


def locate(edges: DataFrame, paths: DataFrame, longest: int) -> DataFrame:
    """``paths`` with ``low``, the depth of the deepest node of the trie that each passes."""
    handles = edges.selectExpr(
        f"get(steps, {fattest('low', '(low + size(steps))')} - low - 1).mark as handle",
        "node",
        "low as above",
        "low + size(steps) as below",
    )
    # The node sought lies in [low, high].
    state = paths.selectExpr("steps", "0 as low", "size(steps) as high")
    for _ in range(longest.bit_length()):
        asked = state.withColumn("at", F.expr(f"if(low < high, {fattest('low', 'high')}, null)"))
        found = asked.withColumn("handle", F.expr("get(steps, at - 1).mark")).join(handles, "handle", "left")
        passes = "get(steps, below - 1).mark <=> node"
        state = found.selectExpr(
            "steps",
            f"case when below is null then low when {passes} then below else above end as low",
            f"case when at is null then high when below is null then at - 1 when {passes} then high else above end as high",
        )
    return state.select("steps", "low")


def insert(edges: DataFrame, located: DataFrame) -> DataFrame:
    """The edges after adding the ``located`` paths below the nodes they pass."""
    new = located.where("low < size(steps)").selectExpr(
        f"if(low = 0, {ROOT}, get(steps, low - 1).mark) as up", "low", "slice(steps, low + 1, size(steps) - low) as steps"
    )
    new = stored(new, "trie_strands")
    first = "steps[0].mark"
    entered = new.select(F.expr(first).alias("entered")).distinct()
    touched = edges.join(entered, F.expr(first) == F.col("entered"), "left_semi")
    untouched = edges.join(entered, F.expr(first) == F.col("entered"), "left_anti")
    strands = new.unionByName(touched.select("up", "low", "steps"))
    # Prefixes of one edge are passed by the same strands. Their number and the first of
    # them (by its end) tell the edges apart.
    passed = strands.selectExpr("up", "steps", "steps[size(steps) - 1].mark as strand", "posexplode(steps) as (i, step)")
    prefixes = passed.groupBy("step").agg(
        F.min("strand").alias("strand"),
        F.count(F.lit(1)).alias("strands"),
        F.min(F.expr("if(i = 0, up, steps[i - 1].mark)")).alias("before"),
    )
    cut = prefixes.groupBy("strand", "strands").agg(
        F.array_sort(F.collect_list("step")).alias("steps"), F.min(F.struct("step.depth", "before")).alias("top")
    )
    grown = cut.selectExpr("top.before as up", "steps[size(steps) - 1].mark as node", "top.depth - 1 as low", "steps")
    return untouched.unionByName(grown)


def summed(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """The compacted nodes, the root among them, with totals over their subtrees.

    Each round adds to a node what is gathered at the nodes that far below it and doubles
    the distance, so the rounds are few however deep the trie is.
    """
    root = paths.limit(1).selectExpr(
        "cast(null as struct<a:bigint,b:bigint>) as up", f"{ROOT} as node", "-1 as low",
        f"array(named_struct('depth', 0, 'mark', {ROOT}, 'upto', 0L, 'size', 0L)) as steps",
    )
    own = paths.selectExpr("node", "conv_id", "n", "n * coalesce(get(steps, size(steps) - 1).upto, 0) as bytes")
    children = edges.groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(
        edges.unionByName(root).join(own, "node", "left").join(children, "node", "left").selectExpr(
            "*", "aggregate(steps, 0L, (sum, step) -> sum + step.size) as distinct_bytes", "n_children is null as leaf"
        ),
        "trie_nodes",
    )
    totals = nodes.selectExpr(
        "node", "up as above", "conv_id", "coalesce(n, 0) as n_convs", "coalesce(bytes, 0) as bytes", "distinct_bytes",
        "cast(leaf as bigint) as n_leaves",
    )
    sums = ["n_convs", "bytes", "distinct_bytes", "n_leaves"]
    while not totals.where("above is not null").isEmpty():
        gathered = totals.where("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.min("conv_id").alias("conv_id_"), *(F.sum(c).alias(f"{c}_") for c in sums)
        )
        # What hangs from the root has nothing further above it.
        further = totals.where("above is not null").selectExpr("node as above", "above as further")
        totals = stored(
            totals.join(gathered, "node", "left").join(further, "above", "left").select(
                "node",
                F.col("further").alias("above"),
                F.least("conv_id", "conv_id_").alias("conv_id"),
                *((F.col(c) + F.coalesce(f"{c}_", F.lit(0))).alias(c) for c in sums),
            ),
            "trie_totals",
        )
    shape = nodes.selectExpr("node", "up", "steps", "coalesce(n_children, 0) as n_children")
    parents = totals.selectExpr("node as up", "conv_id as parent_conv_id")
    return shape.join(totals.drop("above"), "node").join(parents, "up", "left")


def expand(nodes: DataFrame) -> DataFrame:
    """One row per prefix: inside an edge, members are those of the node at its end."""
    prefixes = nodes.selectExpr("*", "steps[0].upto - steps[0].size as start", "posexplode(steps) as (i, step)")
    last = "i = size(steps) - 1"
    return prefixes.selectExpr(
        "step.mark as node",
        "conv_id",
        "step.depth as depth",
        "if(i = 0, parent_conv_id, conv_id) as parent_conv_id",
        "n_convs",
        f"if({last}, n_children, 1L) as n_children",
        "n_leaves",
        # Bytes that members hold from here on, less those of the distinct turns.
        "(bytes - n_convs * (step.upto - step.size)) - (distinct_bytes - (step.upto - step.size - start)) as saved_bytes",
    )
