import statistics
from collections import defaultdict

import pytest

from hourbank.operators import network

# Made-up directed edges: bank 1 has A->B with B->A, a triangle and a pendant;
# bank 2 is a star of 6; bank 3 two nodes; bank 4 only a self-loop.
EDGES = [
    (1, 1, 2, 3, -300), (1, 2, 1, 1, -100), (1, 2, 3, 1, -60), (1, 3, 1, 2, -60), (1, 1, 3, 1, -60),
    (1, 3, 4, 1, -60),
    (2, 10, 11, 1, -60), (2, 10, 12, 1, -60), (2, 13, 10, 1, -60), (2, 10, 14, 1, -60), (2, 10, 15, 1, -60),
    (3, 20, 21, 5, -600),
    (4, 30, 30, 2, -120),
]


def _directed(spark):
    return spark.createDataFrame(EDGES, "bank_id long, account_id_emis long, account_id_dest long, "
                                        "n_transf long, amount long")


def _brute_force(popular=0.2):
    """Per bank: graph summary computed with plain Python (simple undirected graph)."""
    adj = defaultdict(lambda: defaultdict(set))
    flows = defaultdict(int)
    for bank, a, b, n, _ in EDGES:
        adj[bank][a].add(b)
        adj[bank][b].add(a)
        flows[bank] += n
    out = {}
    for bank, g in adj.items():
        nodes = list(g)
        edges = {(min(a, b), max(a, b)) for a in g for b in g[a]}
        n = len(nodes)
        deg = {v: len(g[v]) + (1 if v in g[v] else 0) for v in nodes}
        cent = [1.0 if n == 1 else deg[v] / (n - 1) for v in nodes]
        out[bank] = dict(n_nodes=n, n_edges=len(edges), n_transf=flows[bank],
                         density=0.0 if n < 2 else 2 * len(edges) / (n * (n - 1)),
                         avg=sum(cent) / n, median=statistics.median(cent), min=min(cent), max=max(cent),
                         popular=sum(c > popular for c in cent))
    return out


def test_undirected_edges_merge_directions(spark):
    rows = {(r.bank_id, r.node_a, r.node_b): r for r in network.undirected_edges(_directed(spark)).collect()}
    assert rows[(1, 1, 2)].n_transf == 4 and rows[(1, 1, 2)].n_directions == 2
    assert rows[(1, 1, 3)].n_directions == 2 and rows[(4, 30, 30)].n_directions == 1
    assert len(rows) == 11


def test_network_profile_matches_brute_force(spark):
    directed = _directed(spark)
    summary = network.network_profile(network.undirected_edges(directed))
    expected = _brute_force()
    got = {r.bank_id: r for r in summary.collect()}
    assert set(got) == set(expected)
    for bank, e in expected.items():
        r = got[bank]
        assert (r.n_nodes, r.n_edges, r.n_transf, r.n_popular_members) == \
            (e["n_nodes"], e["n_edges"], e["n_transf"], e["popular"])
        assert r.density == pytest.approx(e["density"])
        assert r.avg_centrality == pytest.approx(e["avg"])
        assert r.median_centrality == pytest.approx(e["median"])
        assert (r.min_centrality, r.max_centrality) == (pytest.approx(e["min"]), pytest.approx(e["max"]))
        assert r.pc_popular_members == pytest.approx(100.0 * e["popular"] / e["n_nodes"])


def test_self_loop_counts_twice(spark):
    cent = {(r.bank_id, r.account_id): r.centrality
            for r in network.node_centrality(network.undirected_edges(_directed(spark))).collect()}
    assert cent[(4, 30)] == 1.0
    assert cent[(2, 10)] == 1.0 and cent[(2, 11)] == pytest.approx(0.2)
    # bank 1: degrees 2, 2, 3, 1 over n - 1 = 3
    assert sum(v for k, v in cent.items() if k[0] == 1) == pytest.approx(8 / 3)


def test_sum_of_degrees_is_twice_the_edges(spark):
    undirected = network.undirected_edges(_directed(spark))
    cent = network.node_centrality(undirected).collect()
    total_degree = sum(r.degree for r in cent)
    assert total_degree == 2 * undirected.count()


def test_reciprocal_pairs_and_top_k(spark):
    directed = _directed(spark)
    pairs = {(r.bank_id, r.node_a, r.node_b): (r.n_ab, r.n_ba)
             for r in network.reciprocal_pairs(directed).collect()}
    assert pairs == {(1, 1, 2): (3, 1), (1, 1, 3): (1, 2)}
    nodes = spark.createDataFrame([(a, 7, "Member") for a in [1, 2, 3, 4, 10, 11, 12, 13, 14, 15, 20, 21, 30]],
                                  "account_id long, organization_id long, special_type string")
    cent = network.degree_centrality(network.undirected_edges(directed), nodes)
    top = network.top_central_members(cent, 2).collect()
    ranked = {(r.bank_id, r.rank): r.account_id for r in top}
    assert ranked[(1, 1)] == 3 and ranked[(1, 2)] == 1 and ranked[(2, 1)] == 10 and ranked[(2, 2)] == 11
    assert ranked[(3, 1)] == 20 and ranked[(3, 2)] == 21 and (4, 2) not in ranked


def test_median_approx_is_a_node_value(spark):
    directed = _directed(spark)
    undirected = network.undirected_edges(directed)
    values = defaultdict(list)
    for r in network.node_centrality(undirected).collect():
        values[r.bank_id].append(r.centrality)
    for r in network.median_centrality_approx(undirected).collect():
        xs = sorted(values[r.bank_id])
        assert r.median_centrality_approx in xs
        positions = [i + 1 for i, x in enumerate(xs) if x == r.median_centrality_approx]
        assert any(abs(p - (len(xs) + 1) / 2) <= max(1, 0.01 * len(xs)) for p in positions)


def test_edge_communities(spark):
    undirected = network.undirected_edges(_directed(spark))
    communities = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2)], "account_id long, community int")
    rows = {(r.node_a, r.node_b): (r.community, r.internal)
            for r in network.edge_communities(undirected, communities).where("bank_id = 1").collect()}
    assert rows == {(1, 2): (1, True), (1, 3): (0, False), (2, 3): (0, False), (3, 4): (2, True)}


def test_bank_count(spark):
    assert network.bank_count(_directed(spark)).first().n_banks == 4
    empty = _directed(spark).where("bank_id < 0")
    assert network.bank_count(empty).first().n_banks == 0


def test_node_communities_label_unknown_nodes_zero(spark):
    nodes = spark.createDataFrame([(1, "Member"), (2, "Member"), (5, "Organization")],
                                  "account_id long, special_type string")
    communities = spark.createDataFrame([(1, 3), (2, 1)], "account_id long, community int")
    rows = {r.account_id: (r.special_type, r.community)
            for r in network.node_communities(nodes, communities).collect()}
    assert rows == {1: ("Member", 3), 2: ("Member", 1), 5: ("Organization", 0)}
