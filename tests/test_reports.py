"""Reports against plain loops over the small extracts, and on made-up rows with ties."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from hourbank.operators import ledger, reports
from hourbank.plans import jobs
from hourbank.plans.snapshots import snapshot_diff, write_snapshot
from hourbank.sources.tables import Ledger

START, END = dt.date(2013, 1, 1), dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def extract(spark, data_root):
    data = Ledger(spark, os.path.join(data_root, "sf0.001"))
    exchanges = ledger.interchange_activity(data.legs, data.transfers, data.posts, START, END)
    return data, exchanges.collect(), ledger.transfers_with_bank(exchanges, data.accounts).collect()


def test_totals_hold_every_subtotal(spark, extract):
    data, _, rows = extract
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        values = (r.bank_id, r.category_id, r.created_at.date().replace(day=1))
        for summed in product([False, True], repeat=3):
            total = want[(*(None if s else v for v, s in zip(values, summed, strict=True)), *summed)]
            total[0], total[1] = total[0] + 1, total[1] - r.amount
    got = jobs.exchange_totals_report_job(spark, data.base_dir).collect()
    assert {tuple(r)[:6]: (r.n_transf, r.hours) for r in got} == {k: (n, s / 3600) for k, (n, s) in want.items()} and len(got) == len(want)
    assert any(r.category_id is None and not r.all_categories for r in got)
    none = data.movements.limit(0)
    assert reports.exchange_totals(ledger.interchange_activity(none, data.transfers, data.posts, START, END), data.accounts).count() == 0


def test_posts_in_use_equal_a_walk_through_all_days(spark, extract):
    data, exchanges, _ = extract
    last, want = {}, Counter()
    for r in exchanges:
        if r.post_id is not None:
            last[r.post_id] = max(last.get(r.post_id, dt.date.min), r.created_at.date())
    for post in data.posts.collect():
        day = post.created_at.date()
        while post.id in last and day <= last[post.id]:
            want[post.organization_id, day] += 1
            day += dt.timedelta(1)
    got = jobs.posts_in_use_daily_job(spark, data.base_dir).collect()
    assert {(r.bank_id, r.day): r.n_posts for r in got} == want and len(got) == len(want)


def test_last_posts_equal_a_search_through_all_posts(spark, extract):
    data, _, rows = extract
    giver = {a.id: a.accountable_id for a in data.accounts.collect() if a.accountable_type == "Member"}
    posts = defaultdict(list)
    for post in data.posts.collect():
        posts[post.member_id].append((post.created_at, post.id))
    want = {}
    for r in rows:
        at, post = max((p for p in posts.get(giver.get(r.account_id_emis), []) if p[0] < r.created_at), default=(None, None))
        want[r.id_mov1, r.id_mov2] = (r.bank_id, r.created_at, post, at and (r.created_at - at).days)
    got = jobs.last_post_before_exchange_job(spark, data.base_dir).collect()
    assert {(r.id_mov1, r.id_mov2): tuple(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("block", ["hour", "day", "year"])
def test_newest_before_with_ties(spark, block):
    rng = random.Random(3)
    time = lambda: dt.datetime(2019, 12, 30) + dt.timedelta(hours=rng.randrange(90))
    rows = [(rng.choice([1, 2, 3, None]), time(), i) for i in range(300)]
    values = [(rng.choice([1, 1, 2, 4]), time(), i) for i in range(200)]
    found = reports.newest_before(spark.createDataFrame(rows, "key long, at timestamp_ntz, row long"), spark.createDataFrame(values, "key long, at timestamp_ntz, id long"), block)
    want = {i: max(((t, j) for k, t, j in values if k == key and t < at), default=None) for key, at, i in rows}
    assert {r.row: r.newest and tuple(r.newest) for r in found.collect()} == want


def test_rolling_accounts_from_stored_months(spark, extract):
    data, _, rows = extract
    months = defaultdict(lambda: defaultdict(list))
    for r in rows:
        months[r.bank_id][r.created_at.year * 12 + r.created_at.month - 1].append((r.account_id_emis, r.account_id_dest))
    want = {}
    for bank, own in months.items():
        for m in range(min(own), max(own) + 1):
            covered = [pair for k in range(m - 11, m + 1) for pair in own.get(k, [])]
            want[bank, dt.date(m // 12, m % 12 + 1, 1)] = (len(covered), len({a for pair in covered for a in pair}))
    got = {(r.bank_id, r.month): (r.n_transf, r.n_accounts_approx) for r in jobs.rolling_active_accounts_job(spark, data.base_dir).collect()}
    assert got.keys() == want.keys()
    for key, (n, accounts) in want.items():
        assert got[key][0] == n and abs(got[key][1] - accounts) <= max(1, 0.05 * accounts)
    summaries = reports.monthly_summaries(ledger.leg_pairs(data.legs, START, END, 60, True), data.accounts)
    for r in reports.active_between(summaries, dt.date(2018, 2, 10), dt.date(2018, 9, 1)).collect():
        covered = [pair for k in range(2018 * 12 + 1, 2018 * 12 + 9) for pair in months[r.bank_id].get(k, [])]
        assert r.n_transf == len(covered) and abs(r.n_accounts_approx - len({a for pair in covered for a in pair})) <= max(1, 0.05 * len(covered))


def test_snapshot_differences_equal_a_full_comparison(spark, tmp_dir):
    schema = "id long, note string, amount long"
    old = {i: (i, None if i % 7 == 0 else f"n{i}", i) for i in range(5000)}
    new = {**old, 10: (10, "n10", -1), 14: (14, "now known", 14), 6000: (6000, "new", 1), 1999: (1999, None, 1999)}
    del new[4321], new[0]
    for name, rows in (("old", old), ("new", new), ("none", {})):
        write_snapshot(spark.createDataFrame(list(rows.values()), schema).repartition(3), f"{tmp_dir}/{name}", ids_per_range=500)
    diff = lambda a, b: {tuple(r) for r in snapshot_diff(spark, f"{tmp_dir}/{a}", f"{tmp_dir}/{b}", "amount").collect()}
    want = {(10, "changed", 10, -1), (14, "changed", 14, 14), (1999, "changed", 1999, 1999), (6000, "added", None, 1), (4321, "removed", 4321, None), (0, "removed", 0, None)}
    assert diff("old", "new") == want
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert diff("new", "old") == {(i, turned[change], b, a) for i, change, a, b in want}
    assert diff("old", "old") == set() and len(diff("none", "old")) == 5000
    plan = snapshot_diff(spark, f"{tmp_dir}/old", f"{tmp_dir}/new", "amount")._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()  # equal ranges are not read


def test_snapshot_stores_a_small_range_as_one_file(spark, tmp_dir):
    write_snapshot(spark.range(1000).repartition(8), f"{tmp_dir}/s", ids_per_range=250)
    stored = spark.read.parquet(f"{tmp_dir}/s/rows")
    assert stored.count() == 1000
    assert len(stored.inputFiles()) == 4
