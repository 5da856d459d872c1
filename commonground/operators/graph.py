"""Graph measures of the overlap graph (communities joined by shared authors).

Edges are the unordered pairs of :func:`commonground.operators.overlap.overlap_pairs`
with their ``shared_authors`` weight. Iterative algorithms run as repeated
joins and aggregations; every round is checkpointed to the shared checkpoint
folder so lineage stays short and a lost executor only costs one round.
How per-node tables are joined to the edges is left to adaptive execution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonground.operators.pairs import PAIRS_PER_TASK, shuffle_partitions
from commonground.operators.ranking import global_rank
from commonground.session import checkpointed

SPAN_WORDS = 64
GROUPS = 8  # at least so many groups of nodes meet in pairs, each pair in one task
NODES_PER_GROUP = 4096  # at most, which bounds a task's memory
BLOCKS_PER_TASK = 4  # so that tasks get about equally many links


def both_directions(edges: DataFrame, weight: str = "shared_authors") -> DataFrame:
    """(src, dst, weight) for each unordered edge in both directions."""
    a, b, w = F.col("community_a"), F.col("community_b"), F.col(weight).alias("w")
    return edges.select(F.inline(F.array(*[F.struct(x.alias("src"), y.alias("dst"), w) for x, y in ((a, b), (b, a))])))


def similarity(counts: DataFrame) -> DataFrame:
    """Jaccard and cosine of active-author sets for each pair sharing an author.

    ``counts`` comes from :func:`commonground.operators.overlap.overlap_with_authors`.
    """
    s = F.col("shared_authors")
    return counts.withColumns(
        {
            "jaccard": s / (F.col("authors_a") + F.col("authors_b") - s),
            "cosine": s / F.sqrt(F.col("authors_a") * F.col("authors_b")),
        }
    )


def neighbors(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each community's top-``k`` partners by shared authors, ties by name."""
    edges = both_directions(counts)
    order = Window.partitionBy("src").orderBy(F.col("w").desc(), F.col("dst").asc())
    return (
        edges.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("src").alias("community"), F.col("dst").alias("neighbor"), F.col("w").alias("shared_authors"), "rank")
    )


def degree(counts: DataFrame, active: DataFrame) -> DataFrame:
    """Partners, total edge weight and active authors per community with an edge."""
    deg = both_directions(counts).groupBy(F.col("src").alias("community")).agg(
        F.count(F.lit(1)).alias("partners"), F.sum("w").cast("bigint").alias("shared_total")
    )
    authors = active.groupBy(F.col("subreddit").alias("community")).agg(F.count(F.lit(1)).alias("active_authors"))
    return deg.join(authors, "community")


def neighbor_bits(coded: DataFrame, nodes: int) -> DataFrame:
    """(node, span, bits): each node's neighbors as bitmaps of ``SPAN_WORDS`` * 64 ids, empty ones left out.

    ``coded`` comes from :func:`coded_parties`. A party sends the bitmap of its
    nodes to the blocks of its nodes, where all that a node gets are united. So
    work grows with a party's nodes times the words of its bitmap, not with its pairs.
    """
    words = coded.agg(F.sum(F.least("size", F.lit(nodes // 64 + 1)))).first()[0] or 0
    tasks = max(shuffle_partitions(coded), math.ceil(words / PAIRS_PER_TASK))
    word, bit = F.shiftright("node", 6), F.expr("shiftleft(1L, CAST(node & 63 AS INT))")
    found = coded.groupBy("party", word.alias("word")).agg(F.bit_or(bit).alias("bits")).groupBy("party").agg(F.collect_list(F.struct("word", "bits")).alias("found"))
    block = F.pmod(F.xxhash64("node"), F.lit(BLOCKS_PER_TASK * tasks)).alias("block")
    met = coded.groupBy("party", block).agg(F.collect_list("node").alias("nodes")).join(found, "party").select("block", "nodes", "found").repartition(tasks, "block")
    near = met.select("block", "found", F.explode("nodes").alias("node")).select("block", "node", F.inline("found"))
    others = F.when(F.col("word") == word, F.col("bits").bitwiseAND(F.bitwise_not(bit))).otherwise(F.col("bits"))
    near = near.groupBy("block", "node", "word").agg(F.bit_or(others).alias("bits"))
    by_place = F.map_from_entries(F.collect_list(F.struct(F.pmod("word", F.lit(SPAN_WORDS)).alias("place"), "bits")))
    spans = near.groupBy("block", "node", F.floor(F.col("word") / SPAN_WORDS).alias("span")).agg(by_place.alias("by_place"))
    places = F.sequence(F.lit(0), F.lit(SPAN_WORDS - 1))
    return spans.select("node", "span", F.transform(places, lambda i: F.coalesce(F.try_element_at("by_place", i), F.lit(0).cast("bigint"))).alias("bits"))


def triangles(counts: DataFrame) -> DataFrame:
    """Degree and triangle count per community of the undirected overlap graph, given by its edges."""
    return party_triangles(parties(counts.withColumn("shared_authors", F.lit(1))))


def party_triangles(links: DataFrame) -> DataFrame:
    """community, degree, triangles: how clustered each community's neighborhood is.

    Neighbors are kept as bitmaps. Those of two groups of communities meet in
    one task, which multiplies them as matrices to count the common neighbors of each
    linked pair. A triangle is a common neighbor on two edges of each of its
    corners, so half of the sum over a community's edges is its number of
    triangles. ``links`` is as for :func:`party_pagerank`; there is no list of pairs.
    """
    ids, coded = coded_parties(links)
    nodes = ids.count()
    bits = checkpointed(neighbor_bits(coded, nodes))
    group_size = max(1, min(NODES_PER_GROUP, math.ceil(nodes / GROUPS)))
    last = nodes // group_size
    width = SPAN_WORDS * 64

    def matrix(rows: pd.DataFrame, ids: np.ndarray) -> np.ndarray:
        found = np.zeros((len(ids), width), np.float32)
        found[np.searchsorted(ids, rows["node"])] = np.unpackbits(np.stack(rows["bits"]).astype("<i8").view(np.uint8), axis=1, bitorder="little")
        return found

    def count(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = np.unique(left["node"]), np.unique(right["node"])
        common, linked = np.zeros((len(a), len(b)), np.float32), np.zeros((len(a), len(b)), bool)
        others = dict(list(right.groupby("span")))
        for span, rows in left.groupby("span"):
            near = matrix(rows, a)
            here = b // width == span
            linked[:, here] = near[:, b[here] % width]
            if span in others:
                common += near @ matrix(others[span], b).T
        common *= linked
        sides = [(a, 1)] if key[0] == key[1] else [(a, 1), (b, 0)]
        return pd.concat([pd.DataFrame({"node": ids, "degree": linked.sum(axis), "common": common.sum(axis, dtype=np.float64).astype(np.int64)}) for ids, axis in sides])

    group = F.floor(F.col("node") / group_size)
    left = bits.select("*", group.alias("group_a"), F.explode(F.sequence(group, F.lit(last).cast("bigint"))).alias("group_b"))
    right = bits.select("*", group.alias("group_b"), F.explode(F.sequence(F.lit(0).cast("bigint"), group)).alias("group_a"))
    met = [side.repartition((last + 1) * (last + 2) // 2, "group_a", "group_b").groupBy("group_a", "group_b") for side in (left, right)]
    counted = met[0].cogroup(met[1]).applyInPandas(count, "node bigint, degree bigint, common bigint")
    per_node = counted.groupBy("node").agg(F.sum("degree").alias("degree"), F.expr("sum(common) div 2").alias("triangles"))
    return per_node.join(ids.withColumnRenamed("id", "node"), "node").select("community", "degree", "triangles")


def spanning_links(edges: DataFrame) -> DataFrame:
    """(community_a, community_b): ``edges`` without those whose ends are already linked through others of the same task."""

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(x):
            while (up := above.get(x, x)) != x:
                above[x] = x = above.get(up, up)
            return x

        for batch in batches:
            new = []
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = top(a), top(b)
                new.append(a != b)
                above[b] = a
            yield batch.filter(pa.array(new, pa.bool_()))

    ends = edges.select("community_a", "community_b")
    return ends.mapInArrow(needed, ends.schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components: every node labelled with the smallest name it reaches.

    Min-label propagation alternates with pointer jumping (a node adopts its
    label's label), which shortens long chains geometrically. Labels only
    decrease and stay inside the component, so the fixpoint is the minimum.
    Only :func:`spanning_links` are stored and read in each round.
    """
    und = both_directions(spanning_links(edges).withColumn("one", F.lit(1)), "one").select("src", "dst")
    und = checkpointed(und)
    labels = und.groupBy(F.col("src").alias("node")).agg(F.least(F.col("src"), F.min("dst")).alias("label"))
    labels = checkpointed(labels)
    while True:
        nb = (
            und.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "l"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("l").alias("l"))
        )
        step = labels.join(nb, "node").select("node", F.least("label", "l").alias("label"))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label").select("node", F.least("label", "hop").alias("label"))
        jumped = checkpointed(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            break
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "label").select(
        F.col("node").alias("community"), F.col("label").alias("component"), "component_size"
    )


def parties(counts: DataFrame) -> DataFrame:
    """(party, community, w): each edge as a party of its own."""
    ends = F.explode(F.array("community_a", "community_b")).alias("community")
    return counts.select(F.struct("community_a", "community_b").alias("party"), ends, F.col("shared_authors").alias("w"))


def author_parties(active: DataFrame) -> DataFrame:
    """(party, community, w): each author as a party of weight 1, which together make the overlap graph."""
    return active.select(F.col("author").alias("party"), F.col("subreddit").alias("community"), F.lit(1).alias("w"))


def coded_parties(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids, coded): communities of parties of two or more, numbered by name, and the links with those numbers and their party's size."""
    size = F.count(F.lit(1)).over(Window.partitionBy("party"))
    linked = checkpointed(links.withColumn("size", size).where(F.col("size") > 1))
    ids = checkpointed(global_rank(linked.select("community").distinct(), [F.col("community").asc()], "id"))
    return ids, checkpointed(linked.join(ids, "community").select("party", F.col("id").alias("node"), "w", "size"))


def link_tasks(coded: DataFrame) -> int:
    """Tasks for :func:`weight_by_mark`, so that each gets about ``PAIRS_PER_TASK`` links."""
    ends = coded.agg(F.sum(F.col("size") - 1)).first()[0] or 0
    return max(shuffle_partitions(coded), math.ceil(ends / PAIRS_PER_TASK))


def weight_by_mark(coded: DataFrame, marks: DataFrame, tasks: int, most: bool = False) -> DataFrame:
    """(block, node, own, mark, weight): the weight of each node's links to the nodes that have a mark.

    ``marks`` gives every node its mark; ``own`` is the node's. With ``most``,
    marks above ``own`` count as ``own``. A party sends its nodes and how often it has each mark to the
    blocks of its nodes. Links exist only there, one task at a time, and are
    neither stored nor shuffled. All rows of a node are in one block, so
    aggregations whose keys include ``block`` need no further shuffle.
    """
    marked = coded.join(marks, "node")
    found = marked.groupBy("party", "mark").agg(F.count(F.lit(1)).alias("n")).groupBy("party").agg(F.collect_list(F.struct("mark", "n")).alias("found"))
    block = F.pmod(F.xxhash64("node"), F.lit(BLOCKS_PER_TASK * tasks)).alias("block")
    nodes = marked.groupBy("party", "w", block).agg(F.collect_list(F.struct("node", F.col("mark").alias("own"))).alias("nodes"))
    met = nodes.join(found, "party").select("block", "w", "nodes", "found").repartition(tasks, "block")
    links = met.select("block", "w", "found", F.inline("nodes")).select("block", "w", "node", "own", F.inline("found"))
    others = F.col("w") * (F.col("n") - (F.col("mark") == F.col("own")).cast("int"))
    mark = F.least("mark", "own") if most else F.col("mark")
    return links.groupBy("block", "node", "own", mark.alias("mark")).agg(F.sum(others).alias("weight")).where(F.col("weight") > 0)


def pagerank(counts: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000, check_every: int = 10) -> DataFrame:
    """Weighted PageRank of the undirected overlap graph, given by its edges."""
    return party_pagerank(parties(counts), damping, tol, max_iter, check_every)


def party_pagerank(links: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000, check_every: int = 10) -> DataFrame:
    """Weighted PageRank of the graph in which every party links all of its communities with weight ``w``.

    ``links`` has party, community and w, one row for each community of a party.
    An author is a party of weight 1, so the overlap graph needs no list of pairs:
    what a community gets through a party is the party's sum without its own
    share, and a round costs as much as there are memberships. Communities are
    numbered once with dense integer ids; rounds end when the L1 change falls
    under ``tol``.
    """
    ids, coded = coded_parties(links)
    nodes = checkpointed(coded.groupBy("node").agg(F.sum(F.col("w") * (F.col("size") - 1)).alias("s")))
    n = nodes.count()
    if n == 0:
        return spark_empty_ranks(links)
    base = (1.0 - damping) / n
    ranks = checkpointed(nodes.select("node", "s", F.lit(1.0 / n).alias("r")))
    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(check_every):
            given = coded.join(ranks.select("node", "s", (F.col("r") / F.col("s")).alias("x")), "node")
            others = F.sum("x").over(Window.partitionBy("party")) - F.col("x")
            got = given.select("node", "s", (F.col("w") * others).alias("c")).groupBy("node").agg(F.first("s").alias("s"), F.sum("c").alias("c"))
            ranks = got.select("node", "s", (F.lit(base) + F.lit(damping) * F.col("c")).alias("r"))
        ranks = checkpointed(ranks)
        done += check_every
        delta = (
            ranks.join(prev.select("node", F.col("r").alias("p")), "node")
            .agg(F.sum(F.abs(F.col("r") - F.col("p"))).alias("d"))
            .first()["d"]
        )
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_iter} rounds")
    named = ids.select(F.col("id").alias("node"), "community")
    return ranks.join(named, "node").select("community", F.col("r").alias("pagerank"))


def spark_empty_ranks(counts: DataFrame) -> DataFrame:
    """An empty (community, pagerank) table in the session of ``counts``."""
    return counts.sparkSession.createDataFrame([], "community string, pagerank double")


def label_propagation(counts: DataFrame) -> DataFrame:
    """Weighted label propagation over the undirected overlap graph, given by its edges."""
    return party_label_propagation(parties(counts))


def party_label_propagation(links: DataFrame) -> DataFrame:
    """Weighted label propagation: a node takes the label with most edge weight among its neighbors.

    Labels start as the node names, ties go to the smallest label, and a node
    moves only if that gives it more weight inside its cluster. All nodes move
    at once while that raises the weight inside clusters as a whole. When
    neighbors start to swap labels instead, only nodes without a neighbor of
    greater gain move, which raises the weight every time. So the rounds end,
    at labels that no node can improve on. ``links`` is as for
    :func:`party_pagerank`; there is no list of pairs.
    """
    ids, coded = coded_parties(links)
    tasks = link_tasks(coded)
    labels = ids.select(F.col("id").alias("node"), F.col("id").alias("mark"))
    together, inside, before = True, -1, labels
    while True:
        own = F.coalesce(F.sum(F.when(F.col("mark") == F.col("own"), F.col("weight"))), F.lit(0))
        wishes = (
            weight_by_mark(coded, labels, tasks)
            .groupBy("block", "node", F.col("own").alias("label"))
            .agg(own.alias("own"), F.min(F.struct((-F.col("weight")).alias("less"), "mark")).alias("best"))
            .select("node", "label", "own", F.col("best.mark").alias("wish"), (-F.col("best.less") - F.col("own")).alias("gain"))
        )
        wishes = checkpointed(wishes)
        weight, moving = wishes.agg(F.coalesce(F.sum("own"), F.lit(0)), F.count_if(F.col("gain") > 0)).first()
        if together and weight <= inside:
            together, labels = False, before
            continue
        if not moving:
            break
        movers = wishes.where(F.col("gain") > 0).select("node", "gain")
        if not together:
            first = F.min(F.struct(-F.col("gain"), "node")).over(Window.partitionBy("party"))["node"]
            movers = coded.join(movers, "node").select("node", (first == F.col("node")).alias("first")).groupBy("node").agg(F.bool_and("first").alias("first")).where("first")
        inside, before = weight, labels
        moved = movers.select("node", F.lit(True).alias("moves"))
        labels = checkpointed(wishes.join(moved, "node", "left").select("node", F.when(F.col("moves"), F.col("wish")).otherwise(F.col("label")).alias("mark")))
    size = labels.groupBy("mark").agg(F.count(F.lit(1)).alias("cluster_size"))
    named = labels.join(size, "mark").join(ids.select(F.col("id").alias("node"), "community"), "node")
    return named.join(ids.select(F.col("id").alias("mark"), F.col("community").alias("label")), "mark").select("community", "label", "cluster_size")


def lift(counts: DataFrame, active: DataFrame) -> DataFrame:
    """Shared authors relative to independent membership: shared * N / (authors_a * authors_b).

    N is the number of active authors (a scalar subquery); a lift above 1
    means the two communities share more authors than their sizes explain.
    ``counts`` is as for :func:`similarity`.
    """
    n = active.select("author").distinct().agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("lift", (F.col("shared_authors") * n / (F.col("authors_a") * F.col("authors_b"))).cast("double"))


def cores(edges: DataFrame) -> DataFrame:
    """Weighted core numbers of the undirected overlap graph, given by its edges."""
    return party_cores(parties(edges))


def party_cores(links: DataFrame) -> DataFrame:
    """community, core, shared_total: weighted core numbers of the overlap graph.

    A community's core is the greatest s for which some set of communities
    gives each member links of total weight s to other members. All start from the
    weight of their links. In each round, a community keeps the greatest s that
    neighbors still at s or more support with that much weight. Numbers only fall,
    and when none does, they are the cores. ``links`` is as for
    :func:`party_pagerank`; there is no list of pairs.
    """
    ids, coded = coded_parties(links)
    tasks = link_tasks(coded)
    totals = checkpointed(coded.groupBy("node").agg(F.sum(F.col("w") * (F.col("size") - 1)).alias("shared_total")))
    state = totals.select("node", F.col("shared_total").alias("mark"))
    strongest = Window.partitionBy("block", "node", "own").orderBy(F.desc("mark")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = state.agg(F.sum("mark")).first()[0]
    while height:
        backed = weight_by_mark(coded, state, tasks, most=True).withColumn("s", F.least("mark", F.sum("weight").over(strongest)))
        state = checkpointed(backed.groupBy("block", "node", "own").agg(F.max("s").alias("mark")).select("node", "mark"))
        before, height = height, state.agg(F.sum("mark")).first()[0]
        if height == before:
            break
    return state.join(totals, "node").join(ids.withColumnRenamed("id", "node"), "node").select("community", F.col("mark").alias("core"), "shared_total")
