"""Exchange networks: one simple undirected graph per bank.

Every bank's graph is computed in the same distributed job, never bank by bank:
edges are rows keyed by (bank_id, node_a, node_b), node degrees come from one
aggregation over both endpoints of all edges, and per-bank statistics from one
aggregation over the nodes.

Scale notes.  Node degrees aggregate map-side, so a hub node is one partial row
per task.  Bank statistics come from each bank's degree histogram (one row per
distinct degree, at most about sqrt(2m) rows for m edges), so the exact median
and the per-bank window never hold a bank's nodes in one task.  Per-bank tables
have one row per bank; adaptive execution broadcasts them at run time when they
are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbank.operators.ledger import leg_pairs


def directed_edges(cube: DataFrame) -> DataFrame:
    """Directed edges (giver -> receiver) with exchange count, total seconds and bank.

    ``cube`` is any :func:`hourbank.operators.ledger.exchange_cube` (or
    transfers_with_bank rows with ``n`` = 1): ``bank_id`` is the greatest bank of
    the pair's rows.
    """
    if "n" not in cube.columns:
        cube = cube.withColumn("n", F.lit(1).cast("long"))
    return (cube.groupBy("account_id_emis", "account_id_dest")
            .agg(F.sum("n").alias("n_transf"), F.sum("amount").alias("amount"),
                 F.max("bank_id").alias("bank_id")))


def member_activity_edges(legs: DataFrame, nodes_all: DataFrame) -> DataFrame:
    """Directed edges over the whole ledger history, self-exchanges included.

    Every (giving, receiving) leg pair of a transfer counts, with no window and no
    minimum size.  The bank is the giver's organization in ``nodes_all`` (the node
    table that keeps unknown accounts), else the receiver's; edges without a bank
    are dropped.  Pairs are aggregated before the node join.
    """
    pairs = leg_pairs(legs)
    edges = (pairs.groupBy("account_id_emis", "account_id_dest")
             .agg(F.count(F.lit(1)).alias("n_transf"), F.sum("amount").alias("amount")))
    org = nodes_all.select("account_id", "organization_id")
    giver = org.select(F.col("account_id").alias("account_id_emis"),
                       F.col("organization_id").alias("_org_emis"))
    receiver = org.select(F.col("account_id").alias("account_id_dest"),
                          F.col("organization_id").alias("_org_dest"))
    return (edges.join(giver, "account_id_emis", "left").join(receiver, "account_id_dest", "left")
            .select("account_id_emis", "account_id_dest", "n_transf", "amount",
                    F.coalesce("_org_emis", "_org_dest").alias("bank_id"))
            .where(F.col("bank_id").isNotNull()))


def undirected_edges(directed: DataFrame) -> DataFrame:
    """One edge per bank and unordered account pair, with both directions summed.

    A self-exchange (giver = receiver) becomes a self-loop edge (node_a = node_b).
    """
    return (directed
            .select("bank_id", F.least("account_id_emis", "account_id_dest").alias("node_a"),
                    F.greatest("account_id_emis", "account_id_dest").alias("node_b"),
                    "n_transf", "amount")
            .groupBy("bank_id", "node_a", "node_b")
            .agg(F.sum("n_transf").alias("n_transf"), F.sum("amount").alias("amount"),
                 F.count(F.lit(1)).cast("int").alias("n_directions")))


def node_centrality(undirected: DataFrame) -> DataFrame:
    """Degree and degree centrality of every node of every bank graph.

    degree = edges at the node (a self-loop counts 2); centrality = degree/(n-1)
    for a bank with n nodes, and 1.0 when n = 1.  Adds ``n_nodes`` per bank.
    """
    ends = undirected.select("bank_id", F.explode(F.array("node_a", "node_b")).alias("account_id"))
    degree = ends.groupBy("bank_id", "account_id").agg(F.count(F.lit(1)).alias("degree"))
    # one row per bank (banks are the fixed dimension of organizations), so it is
    # broadcast: the nodes of a large bank are never gathered on one join key
    sizes = degree.groupBy("bank_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    return (degree.join(F.broadcast(sizes), "bank_id")
            .withColumn("centrality",
                        F.when(F.col("n_nodes") == 1, F.lit(1.0))
                         .otherwise(F.col("degree") / (F.col("n_nodes") - 1))))


def degree_centrality(undirected: DataFrame, nodes: DataFrame) -> DataFrame:
    """Centrality of each (bank, account) node with the account's own bank and display type.

    ``organization_id`` and ``special_type`` come from the node table, so the
    account's own bank may differ from the graph's bank; nodes whose own bank is
    null are dropped.
    """
    attrs = nodes.select("account_id", "organization_id", "special_type")
    return (node_centrality(undirected).join(attrs, "account_id")
            .where(F.col("organization_id").isNotNull())
            .select("bank_id", "organization_id", "account_id", "special_type", "centrality"))


def degree_histogram(undirected: DataFrame) -> DataFrame:
    """Per bank and degree: number of nodes ``k`` with that degree, and their exchanges.

    Each edge's ``n_transf`` rides on its ``node_a`` end only, so ``flow`` sums to
    the bank's exchange count.  The table has one row per *distinct* degree of a
    bank, at most about sqrt(2 * edges) rows, whatever the bank's size.
    """
    ends = (undirected.select("bank_id", "n_transf", F.posexplode(F.array("node_a", "node_b")).alias("_end", "node"))
            .withColumn("_flow", F.when(F.col("_end") == 0, F.col("n_transf")).otherwise(0)))
    degree = ends.groupBy("bank_id", "node").agg(F.count(F.lit(1)).alias("degree"),
                                                 F.sum("_flow").alias("_flow"))
    return degree.groupBy("bank_id", "degree").agg(F.count(F.lit(1)).alias("k"),
                                                   F.sum("_flow").alias("flow"))


def _graph_summary(undirected: DataFrame, popular: float, with_median: bool) -> DataFrame:
    hist = degree_histogram(undirected)
    by_bank = Window.partitionBy("bank_id")
    n = F.sum("k").over(by_bank)
    cum = F.sum("k").over(by_bank.orderBy("degree").rowsBetween(Window.unboundedPreceding, 0))
    hist = hist.withColumn("_n", n).withColumn("_cum", cum).withColumn("_before", F.col("_cum") - F.col("k"))
    nn = F.col("_n")
    # centrality of a degree: degree / (n - 1), and 1.0 in a one-node graph
    cent = F.when(nn == 1, F.lit(1.0)).otherwise(F.col("degree") / (nn - 1))
    lo_pos, hi_pos = F.floor((nn + 1) / 2), F.ceil((nn + 1) / 2)

    def at(pos):
        return F.max(F.when((F.col("_before") < pos) & (pos <= F.col("_cum")), cent))

    aggs = [F.first("_n").alias("n_nodes"),
            (F.sum(F.col("degree") * F.col("k")) / 2).cast("long").alias("n_edges"),
            F.sum("flow").cast("long").alias("n_transf"),
            (F.sum(cent * F.col("k")) / F.first("_n")).alias("avg_centrality")]
    if with_median:
        aggs.append(((at(lo_pos) + at(hi_pos)) / 2).alias("median_centrality"))
    aggs += [F.min(cent).alias("min_centrality"), F.max(cent).alias("max_centrality"),
             F.sum(F.when(cent > popular, F.col("k")).otherwise(0)).cast("long").alias("n_popular_members")]
    out = hist.groupBy("bank_id").agg(*aggs)
    n_, m = F.col("n_nodes"), F.col("n_edges")
    density = F.when(n_ < 2, F.lit(0.0)).otherwise(2.0 * m / (n_ * (n_ - 1)))
    cols = ["bank_id", density.alias("density"), "n_transf", "n_edges", "n_nodes",
            "avg_centrality"] + (["median_centrality"] if with_median else []) + [
            "min_centrality", "max_centrality", "n_popular_members",
            (F.col("n_popular_members") / n_ * 100.0).alias("pc_popular_members")]
    return out.select(*cols)


def network_profile(undirected: DataFrame, popular: float = 0.2) -> DataFrame:
    """Per bank: density, size, centrality statistics (with exact median) and popular nodes.

    All nodes of the bank graph count, whatever their own bank.  ``n_transf`` is
    the bank's number of exchanges; a node is popular when its centrality >
    ``popular``.
    """
    return _graph_summary(undirected, popular, with_median=True)


def network_profile_basic(undirected: DataFrame, popular: float = 0.2) -> DataFrame:
    """As :func:`network_profile` without the median (the whole-history graph job)."""
    return _graph_summary(undirected, popular, with_median=False)


def median_centrality_approx(undirected: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bank, an approximate median centrality from a mergeable quantile sketch.

    The value is a centrality of some node; its rank is within n/accuracy of the
    middle.  The sketch has a bounded size whatever the size of the bank.
    """
    return (node_centrality(undirected).groupBy("bank_id")
            .agg(F.count(F.lit(1)).alias("n_nodes"),
                 F.percentile_approx("centrality", 0.5, accuracy).alias("median_centrality_approx")))


def bank_count(directed: DataFrame) -> DataFrame:
    """Number of banks with at least one edge (one row; 0 when there is none)."""
    return directed.agg(F.countDistinct("bank_id").alias("n_banks"))


def top_central_members(centrality: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most central accounts of each bank, ranked (ties by account id).

    The rank filter is planned as a partial per-bank top-k before the shuffle, so
    a large bank sends at most ``k`` rows per task.
    """
    order = Window.partitionBy("bank_id").orderBy(F.col("centrality").desc(), F.col("account_id"))
    return (centrality.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("bank_id", "rank", "account_id", "organization_id", "special_type", "centrality"))


def reciprocal_pairs(directed: DataFrame) -> DataFrame:
    """Account pairs of a bank that exchanged in both directions."""
    ab = directed.where(F.col("account_id_emis") < F.col("account_id_dest")).select(
        "bank_id", F.col("account_id_emis").alias("node_a"), F.col("account_id_dest").alias("node_b"),
        F.col("n_transf").alias("n_ab"), F.col("amount").alias("amount_ab"))
    ba = directed.where(F.col("account_id_emis") > F.col("account_id_dest")).select(
        "bank_id", F.col("account_id_dest").alias("node_a"), F.col("account_id_emis").alias("node_b"),
        F.col("n_transf").alias("n_ba"), F.col("amount").alias("amount_ba"))
    return (ab.join(ba, ["bank_id", "node_a", "node_b"])
            .select("bank_id", "node_a", "node_b", "n_ab", "n_ba", "amount_ab", "amount_ba"))


def node_communities(nodes: DataFrame, communities: DataFrame) -> DataFrame:
    """The node table with each node's 1-based ``community``; 0 for a node without one."""
    labels = communities.select("account_id", F.col("community").cast("int").alias("_community"))
    return (nodes.join(labels, "account_id", "left")
            .withColumn("community", F.coalesce(F.col("_community"), F.lit(0)).cast("int"))
            .drop("_community"))


def edge_communities(undirected: DataFrame, communities: DataFrame) -> DataFrame:
    """Label each edge with the community its two ends share, or 0 when they differ.

    ``communities`` maps ``account_id`` to a 1-based ``community`` (0 is reserved
    for edges across communities), in every bank or, if it has a ``bank_id``, in that
    one.  An end without a community makes the edge 0.
    """
    own = ["bank_id"] if "bank_id" in communities.columns else []
    ca = communities.select(*own, F.col("account_id").alias("node_a"), F.col("community").alias("community_a"))
    cb = communities.select(*own, F.col("account_id").alias("node_b"), F.col("community").alias("community_b"))
    out = (undirected.select("bank_id", "node_a", "node_b").join(ca, [*own, "node_a"], "left").join(cb, [*own, "node_b"], "left"))
    same = F.col("community_a") == F.col("community_b")
    community = F.when(same, F.col("community_a")).otherwise(F.lit(0)).cast("int")
    return out.select("bank_id", "node_a", "node_b", F.col("community_a").cast("int"),
                      F.col("community_b").cast("int"), community.alias("community"),
                      (community > 0).alias("internal"))
