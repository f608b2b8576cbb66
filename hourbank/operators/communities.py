"""Communities inside every bank's exchange graph, found by raising modularity.

The modularity of a partition is the sum over its communities of
e/m - (d/(2m))^2, with m the edges of the bank, e those inside the community and
d the sum of its nodes' degrees.  Merging two communities with x edges between
them changes it by (2m*x - d1*d2) / (2m^2), so all decisions are made on whole
numbers.

Scale notes.  A bank with at most ``links_per_task`` edges is one group of a grouped
job, so most banks are done side by side in a single pass.  Larger banks are worked on
in common rounds, each a few joins and aggregations on (bank, community).  Many
communities merge in one round, and the table of links between communities shrinks
with them, until what is left of a bank fits a group as well.  So no task ever holds
more than that number of links, whatever the size of a bank or the degree of a hub.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

PAIR = ["bank_id", "node"]
# Links that one task takes at once, at roughly 100 bytes each.
LINKS_PER_TASK = 1 << 19


def _settled(start: list[int], ends: list[int], links: list[int], degree: list[int], m: int) -> list[int]:
    """A community for every node, each at first its own, after moving nodes for as long as a move raises modularity.

    The neighbours of node ``i`` are ``ends[start[i]:start[i + 1]]``.  A node is looked at
    again when a neighbour has left for another community.
    """
    own, size = list(range(len(degree))), list(degree)
    waiting, queue = bytearray(b"\1") * len(degree), deque(own)
    while queue:
        node = queue.popleft()
        waiting[node] = 0
        home, mine, near = own[node], degree[node], {}
        around = range(start[node], start[node + 1])
        for k in around:
            near[own[ends[k]]] = near.get(own[ends[k]], 0) + links[k]
        size[home] -= mine
        into, best = home, 2 * m * near.get(home, 0) - mine * size[home]
        for other, x in near.items():
            if (gain := 2 * m * x - mine * size[other]) > best:
                into, best = other, gain
        size[into] += mine
        if into != home:
            own[node] = into
            for k in around:
                if own[ends[k]] != into and not waiting[ends[k]]:
                    waiting[ends[k]] = 1
                    queue.append(ends[k])
    return own


def _communities_of_bank(part: pa.Table) -> pa.Table:
    """Communities ``into`` of the nodes of one bank's links (bank_id, m, a, b, links, degree_a, degree_b).

    Nodes settle in communities, these become the nodes, and so on until none moves:
    then no merge of two communities raises modularity.
    """
    a, b, links, degree_a, degree_b = (part[c].to_numpy() for c in ("a", "b", "links", "degree_a", "degree_b"))
    names, first, place = np.unique(np.concatenate([a, b]), return_index=True, return_inverse=True)
    degree, m = np.concatenate([degree_a, degree_b])[first], part["m"][0].as_py()
    a, b, links, found = place, np.roll(place, len(a)), np.concatenate([links, links]), np.arange(len(names))
    while True:
        pairs, same = np.unique(a * len(degree) + b, return_inverse=True)
        links = np.bincount(same, links).astype(np.int64)
        a, b = np.divmod(pairs, len(degree))
        start = np.searchsorted(a, np.arange(len(degree) + 1))
        kept, own = np.unique(_settled(start.tolist(), b.tolist(), links.tolist(), degree.tolist(), m), return_inverse=True)
        if len(kept) == len(degree):
            break
        found, degree = own[found], np.bincount(own, degree).astype(np.int64)
        apart = own[a] != own[b]
        a, b, links = own[a][apart], own[b][apart], links[apart]
    # a community is named after its smallest node
    into = names[np.unique(found, return_index=True)[1]][found]
    return pa.table({"bank_id": pa.repeat(part["bank_id"][0], len(names)), "node": names, "into": into})


def _whole_banks(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Where each node belongs, (bank_id, node, into), for banks whose links fit a task."""
    for end in "ab":
        links = links.join(degrees.select("bank_id", F.col("node").alias(end), F.col("degree").alias(f"degree_{end}")), ["bank_id", end])
    return (links.select("bank_id", "m", "a", "b", "links", "degree_a", "degree_b").groupBy("bank_id")
            .applyInArrow(_communities_of_bank, "bank_id long, node long, into long"))


def _moved(rows: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    """``rows`` with the communities of ``column`` replaced by those they were merged into."""
    into = merges.select("bank_id", F.col("node").alias(column), "into")
    return rows.join(into, ["bank_id", column], "left").withColumn(column, F.coalesce("into", column)).drop("into")


def _merges(links: DataFrame, degrees: DataFrame, folder: str, step: int) -> DataFrame:
    """Merges (bank_id, node, into) that together raise every bank's modularity; none if no merge does.

    Each community picks the neighbour with the largest gain.  It joins it if that one
    is larger and joins no other itself, so merges form stars around their centres.
    Several communities that join one centre also meet each other; so one counts only
    if it gains after all others have joined, or if it is the centre's best.  The pair
    with the largest gain of a bank picks each other, so every round merges something.
    """
    both = links.select("bank_id", "m", F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("into")),
                                                         F.struct(F.col("b").alias("node"), F.col("a").alias("into")))).alias("_ends"), "links")
    both = (both.select("bank_id", "m", "_ends.*", "links").join(degrees, PAIR)
            .join(degrees.select("bank_id", F.col("node").alias("into"), F.col("degree").alias("into_degree")), ["bank_id", "into"]))
    gain = 2 * F.col("m") * F.col("links") - F.col("degree") * F.col("into_degree")
    low, high = F.least("node", "into"), F.greatest("node", "into")
    # both ends of a pair see the same key, and ties are spread over the graph
    choice = F.struct(gain.alias("gain"), F.xxhash64(low, high).alias("tie"), low.alias("low"), high.alias("high"), "into", "into_degree", "degree", "links", "m")
    best = both.where(gain > 0).groupBy(*PAIR).agg(F.max(choice).alias("best")).select(*PAIR, "best.*")
    joining = materialize(best.where(F.struct("degree", "node") < F.struct("into_degree", "into")), folder, f"joining{step}")
    stars = joining.join(joining.select("bank_id", F.col("node").alias("into")), ["bank_id", "into"], "left_anti")
    centres = stars.groupBy("bank_id", "into").agg(F.sum("degree").alias("joined"), F.max(F.struct("gain", "tie", "low", "high")).alias("top"))
    with_others = 2 * F.col("m") * F.col("links") - F.col("degree") * (F.col("into_degree") + F.col("joined") - F.col("degree"))
    kept = stars.join(centres, ["bank_id", "into"]).where((with_others > 0) | (F.struct("gain", "tie", "low", "high") == F.col("top")))
    return materialize(kept.select(*PAIR, "into"), folder, f"merges{step}")


def _moves(edges: DataFrame, nodes: DataFrame, folder: str, step: int) -> DataFrame:
    """Nodes (bank_id, account_id, into) whose moves to other communities together raise every bank's modularity.

    In each round a hash makes some communities give nodes and the others take them,
    so no community does both.  A node picks the taking community with the largest
    gain.  Its move counts if it gains even after all other moves from and to the same
    communities; edges between nodes that move can only add to that.
    """
    takes = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2)) == 1
    sizes = nodes.groupBy(*PAIR).agg(F.sum("degree").alias("size"))
    other = nodes.select("bank_id", F.col("account_id").alias("b"), "node")
    both = edges.select("bank_id", "m", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    near = both.join(other, ["bank_id", "b"]).groupBy("bank_id", "m", F.col("a").alias("account_id"), "node").agg(F.count(F.lit(1)).alias("links")).join(sizes, PAIR)
    own = nodes.where(~takes).select("bank_id", "account_id", F.col("node").alias("home"), "degree")
    gain = 2 * F.col("m") * F.col("links") - F.col("degree") * F.col("size")
    choice = F.max(F.when(takes, F.struct(gain.alias("gain"), F.col("node").alias("into")))).alias("to")
    at_home = F.coalesce(F.max(F.when(F.col("node") == F.col("home"), F.col("links"))), F.lit(0))
    found = (near.join(own, ["bank_id", "account_id"]).groupBy("bank_id", "account_id", "home", "degree", "m").agg(choice, at_home.alias("at_home"))
             .select("*", "to.*").join(sizes.select("bank_id", F.col("node").alias("home"), "size"), ["bank_id", "home"])
             .withColumn("gain", F.col("gain") - 2 * F.col("m") * F.col("at_home") + F.col("degree") * F.col("size")))
    found = materialize(found.where(F.col("gain") > F.col("degree") * F.col("degree")), folder, f"leaving{step}")
    into, out = found.groupBy("bank_id", "into").agg(F.sum("degree").alias("joined")), found.groupBy("bank_id", "home").agg(F.sum("degree").alias("left"))
    kept = found.join(into, ["bank_id", "into"]).join(out, ["bank_id", "home"]).where(F.col("gain") > F.col("degree") * (F.col("joined") + F.col("left") - F.col("degree")))
    return materialize(kept.select("bank_id", "account_id", "into"), folder, f"moves{step}")


def detect_communities(undirected: DataFrame, refinements: int = 2, moves: int = 6, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """The community of every node of every bank graph: (bank_id, account_id, community).

    ``undirected`` has an edge (bank_id, node_a, node_b) once; every edge weighs 1
    and self-loops are ignored.  Nodes move to where they fit best and communities are
    merged until no merge of two raises the modularity of their bank.  In banks with
    more than ``links_per_task`` edges, communities are merged first; then single nodes
    move, in up to ``moves`` rounds, and merging goes on; this happens ``refinements``
    times.  Communities are numbered from 1 within the bank, the largest first.
    """
    folder = new_work_dir(undirected.sparkSession, "communities")
    edges = undirected.where("node_a != node_b").select("bank_id", F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    # one row per bank: small, whatever the size of the ledger
    sizes = materialize(edges.groupBy("bank_id").agg(F.count(F.lit(1)).alias("m")), folder, "sizes")
    edges = materialize(edges.join(F.broadcast(sizes), "bank_id"), folder, "edges")
    ends = edges.select("bank_id", F.explode(F.array("a", "b")).alias("account_id"))
    nodes = ends.groupBy("bank_id", "account_id").agg(F.count(F.lit(1)).alias("degree")).withColumn("node", F.col("account_id"))
    nodes = materialize(nodes, folder, "nodes")
    fits = F.col("m") <= links_per_task
    found = _whole_banks(edges.where(fits).withColumn("links", F.lit(1).cast("long")), nodes)
    found = found.select("bank_id", F.col("node").alias("account_id"), F.col("into").alias("node"))
    large = sizes.where(~fits).select("bank_id")
    if not large.isEmpty():
        nodes = nodes.join(F.broadcast(large), "bank_id", "left_semi")
        found = found.unionByName(_in_rounds(edges.where(~fits), nodes, folder, refinements, moves, links_per_task).select(*found.columns))
    found = materialize(found, folder, "found")
    counts = found.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_nodes"))
    by_size = Window.partitionBy("bank_id").orderBy(F.desc("_nodes"), "node")
    numbers = counts.select(*PAIR, F.row_number().over(by_size).alias("community"))
    return found.join(numbers, PAIR).select("bank_id", "account_id", "community")


def _in_rounds(edges: DataFrame, nodes: DataFrame, folder: str, refinements: int, moves: int, links_per_task: int) -> DataFrame:
    """``nodes`` (bank_id, account_id, degree, node) of large banks with their communities ``node``."""
    nodes = _merged(edges, nodes, f"{folder}/merge0", links_per_task)
    for again in range(refinements):
        moved = False
        for step in range(moves * again, moves * (again + 1)):
            leaving = _moves(edges, nodes, folder, step)
            if not leaving.isEmpty():
                moved = True
                nodes = nodes.join(leaving, ["bank_id", "account_id"], "left").withColumn("node", F.coalesce("into", "node")).drop("into")
                nodes = materialize(nodes, folder, f"nodes{step}")
        if not moved:
            break
        nodes = _merged(edges, nodes, f"{folder}/merge{again + 1}", links_per_task)
    return nodes


def _merged(edges: DataFrame, nodes: DataFrame, folder: str, links_per_task: int) -> DataFrame:
    """``nodes`` (bank_id, account_id, degree, node) with their communities ``node`` merged as far as that raises modularity."""
    community = nodes.select("bank_id", "account_id", "node")
    links = (edges.join(community.select("bank_id", F.col("account_id").alias("a"), F.col("node").alias("to_a")), ["bank_id", "a"])
             .join(community.select("bank_id", F.col("account_id").alias("b"), F.col("node").alias("to_b")), ["bank_id", "b"])
             .select("bank_id", "m", F.col("to_a").alias("a"), F.col("to_b").alias("b"), F.lit(1).alias("links")))
    degrees, step = nodes, 0
    while True:
        degrees = materialize(degrees.groupBy(*PAIR).agg(F.sum("degree").alias("degree")), folder, f"degrees{step}")
        links = materialize(links.where("a != b").groupBy("bank_id", "m", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .agg(F.sum("links").alias("links")), folder, f"links{step}")
        # banks that fit a task by now are finished there; one row per bank
        fits = F.broadcast(links.groupBy("bank_id").count().where(F.col("count") <= links_per_task).select("bank_id"))
        last = materialize(_whole_banks(links.join(fits, "bank_id", "left_semi"), degrees), folder, f"last{step}")
        nodes, links = _moved(nodes, last, "node"), links.join(fits, "bank_id", "left_anti")
        merges = None if links.isEmpty() else _merges(links, degrees, folder, step)
        if merges is None or merges.isEmpty():
            return materialize(nodes, folder, "nodes")
        degrees, nodes = _moved(degrees, merges, "node"), _moved(nodes, merges, "node")
        links, step = _moved(_moved(links, merges, "a"), merges, "b"), step + 1
