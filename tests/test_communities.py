"""Communities against a plain greedy merge, bank by bank."""

import os
import random
from collections import Counter, defaultdict

from hourbank.operators import network
from hourbank.operators.communities import detect_communities
from hourbank.plans import jobs

SCHEMA = "bank_id long, node_a long, node_b long"


def greedy_modularity(edges):
    """Merge the two communities that raise modularity most until none does; by trying all pairs each time."""
    m, between, degree = len(edges), Counter(), Counter()
    for a, b in edges:
        between[frozenset((a, b))] += 1
        degree.update((a, b))
    value = -sum(d * d for d in degree.values()) / (4 * m * m)
    while between:
        gain, pair = max(((2 * m * x - degree[min(p)] * degree[max(p)]) / (2 * m * m), sorted(p)) for p, x in between.items())
        if gain <= 0:
            break
        value, (into, gone) = value + gain, pair
        degree[into] += degree.pop(gone)
        joined = Counter()
        for p, x in between.items():
            ends = frozenset(into if e == gone else e for e in p)
            if len(ends) == 2:
                joined[ends] += x
        between = joined
    return value


def check(edges_by_bank, rows):
    own = defaultdict(dict)
    for r in rows:
        assert r.account_id not in own[r.bank_id]
        own[r.bank_id][r.account_id] = r.community
    assert own.keys() == edges_by_bank.keys()
    for bank, edges in edges_by_bank.items():
        label, m = own[bank], len(edges)
        assert label.keys() == {node for edge in edges for node in edge}
        sizes = Counter(label.values())
        assert [sizes[c] for c in range(1, len(sizes) + 1)] == sorted(sizes.values(), reverse=True)
        degree, inside, between = Counter(), Counter(), Counter()
        for a, b in edges:
            degree.update((label[a], label[b]))
            (inside if label[a] == label[b] else between)[frozenset((label[a], label[b]))] += 1
        assert all(2 * m * x <= degree[min(p)] * degree[max(p)] for p, x in between.items())
        value = sum(inside.values()) / m - sum((d / (2 * m)) ** 2 for d in degree.values())
        assert value >= 0.8 * greedy_modularity(edges) - 1e-9, bank


def made_up_graphs():
    rng = random.Random(7)
    return {
        1: [(a, b) for c in range(5) for a in range(8 * c, 8 * c + 8) for b in range(a + 1, 8 * c + 8)] + [(8 * c, (8 * c + 8) % 40) for c in range(5)],  # a ring of five cliques
        2: [(0, i) for i in range(1, 200)],  # a hub with members of its own
        3: [(2 * i, 2 * i + 1) for i in range(30)],  # pairs apart from each other
        4: [*{tuple(sorted(rng.sample(range(80), 2))) for _ in range(200)}],
        5: [(i, i + 1) for i in range(60)],
        6: [(7, 9)],
    }


def test_communities_of_made_up_graphs(spark):
    graphs = made_up_graphs()
    rows = [(bank, *edge) for bank, edges in graphs.items() for edge in edges]
    found = detect_communities(spark.createDataFrame([*rows, (1, 3, 3)], SCHEMA)).collect()  # with a self-loop
    check({bank: [tuple(e) for e in edges] for bank, edges in graphs.items()}, found)
    clique = {r.account_id: r.community for r in found if r.bank_id == 1}
    assert all(len({clique[i] for i in range(8 * c, 8 * c + 8)}) == 1 for c in range(5)) and len(set(clique.values())) == 5
    assert detect_communities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_banks_above_the_size_of_a_task(spark):
    """Some banks never fit a task, some do after a few rounds, and some do at once."""
    graphs = made_up_graphs()
    rows = spark.createDataFrame([(bank, *edge) for bank, edges in graphs.items() for edge in edges], SCHEMA)
    for links_per_task in (0, 50):
        check({bank: [tuple(e) for e in edges] for bank, edges in graphs.items()}, detect_communities(rows, 1, 2, links_per_task).collect())


def test_small_banks_take_one_pass(spark):
    """The number of Spark jobs doesn't grow with the rounds that a graph needs."""
    context = spark.sparkContext
    edges = spark.createDataFrame([(1, i, i + 1) for i in range(500)], SCHEMA)
    context.setJobGroup("communities", "communities of a long path")
    try:
        assert detect_communities(edges).count() == 501
        assert 0 < len(context.statusTracker().getJobIdsForGroup("communities")) < 50
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_communities_of_the_extracts(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    edges = defaultdict(list)
    for r in network.undirected_edges(network.directed_edges(jobs._cube(jobs._data(spark, base), jobs.LAST_FULL_YEAR_END))).collect():
        edges[r.bank_id].append((r.node_a, r.node_b))
    check(edges, jobs.community_detection_run_job(spark, base).collect())


def test_edges_take_the_community_of_their_own_bank(spark):
    edges = spark.createDataFrame([(1, 5, 6), (2, 5, 6), (2, 6, 7)], SCHEMA)
    found = spark.createDataFrame([(1, 5, 1), (1, 6, 2), (2, 5, 1), (2, 6, 1)], "bank_id long, account_id long, community int")
    assert {(r.bank_id, r.node_a, r.community) for r in network.edge_communities(edges, found).collect()} == {(1, 5, 0), (2, 5, 1), (2, 6, 0)}
