"""Statements, retention and engagement against plain loops over the small extracts, and on hand-made rows."""

import datetime as dt
import os
from collections import defaultdict
from statistics import median

import pytest

from hourbank.operators import engagement, ledger, statements, validation
from hourbank.plans import jobs
from hourbank.sources.tables import Ledger
from tests import ledger_fixture as fx
from tests.conftest import d, table, ts

START, END = dt.date(2013, 1, 1), dt.date(2020, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extract(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    data = Ledger(spark, base)
    return spark, base, data, data.legs.collect()


def test_statements_carry_the_balance_forward(extract):
    spark, base, data, legs = extract
    rows = sorted(jobs.account_statements_job(spark, base).distinct().collect(), key=lambda r: (r.account_id, r.month))
    amounts = defaultdict(list)
    for leg in legs:
        amounts[leg.account_id, leg.created_at.date().replace(day=1)].append(leg.amount)
    assert {(r.account_id, r.month) for r in rows} == amounts.keys()
    balance, last = defaultdict(int), {}
    for r in rows:
        own = amounts[r.account_id, r.month]
        assert r.opening == balance[r.account_id]
        balance[r.account_id] += sum(own)
        assert (r.n_legs, r.received, r.given, r.closing) == (len(own), sum(a for a in own if a > 0), -sum(a for a in own if a < 0), balance[r.account_id])
        last[r.account_id] = r.closing
    for r in validation.account_balance_check(data.accounts, data.legs).collect():
        assert last.get(r.account_id, 0) == r.ledger_balance


def test_statement_of_an_unknown_account(spark):
    rows = statements.account_statements(ledger.current_movements(fx.movements(spark)), fx.accounts(spark)).collect()
    assert [(r.organization_id, r.opening, r.given, r.closing) for r in rows if r.account_id == 99] == [(None, 0, 600, -600)]
    assert [(str(r.month), r.opening, r.received, r.given, r.closing) for r in rows if r.account_id == 2] == [
        ("2019-05-01", 0, 3630, 2400, 1230), ("2020-07-01", 1230, 600, 0, 1830)]


def quarter(day):
    return day.year * 4 + (day.month - 1) // 3


def retention_by_loops(legs, accounts, members, start, end):
    owner = {a.id: a.accountable_id for a in accounts if a.accountable_type == "Member"}
    active = {(owner[leg.account_id], quarter(leg.created_at)) for leg in legs if leg.account_id in owner}
    cohorts = defaultdict(list)
    for m in members:
        if m.organization_id is not None and m.entry_date and m.entry_date >= start and quarter(m.entry_date) < quarter(end):
            cohorts[m.organization_id, quarter(m.entry_date)].append(m.id)
    return {(bank, dt.date(q // 4, q % 4 * 3 + 1, 1), later - q): (len(ids), n := sum((i, later) in active for i in ids), n / len(ids))
            for (bank, q), ids in cohorts.items() for later in range(q, quarter(end))}


@pytest.mark.parametrize("bits", [62, 5])
def test_retention_equals_loops(extract, monkeypatch, bits):
    monkeypatch.setattr(engagement, "BITS", bits)  # few bits: the activity of a member takes several numbers
    spark, base, data, legs = extract
    want = retention_by_loops(legs, data.accounts.collect(), data.members.collect(), START, END)
    rows = jobs.member_retention_job(spark, base).collect()
    assert {(r.bank_id, r.cohort, r.quarters_since): (r.n_members, r.n_active, r.retention) for r in rows} == want
    assert len(rows) == len(want) and any(n == 0 for _, n, _ in want.values())


def test_engagement_equals_loops(extract):
    spark, base, data, legs = extract
    if base.endswith("odd"):
        pytest.skip("repeated keys multiply exchanges; the hand-made rows cover nulls")
    exchanges, balances, people = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in ledger.transfers_with_bank(ledger.interchange_activity(data.legs, data.transfers, data.posts, START, END), data.accounts).collect():
        exchanges[r.bank_id].append((-r.amount / 3600, r.created_at))
    accounts = [a for a in data.accounts.collect() if a.accountable_type == "Member"]
    for a in accounts:
        balances[a.organization_id].append(abs(a.balance) / 3600)
    bank = {m.id: m.organization_id for m in data.members.collect()}
    owner = {a.id: a.accountable_id for a in accounts}
    for leg in legs:
        if leg.account_id in owner:
            people[bank[owner[leg.account_id]]].add(owner[leg.account_id])
    recent = {t.id for t in data.transfers.collect() if t.created_at > dt.datetime(2019, 10, 1)}
    active = {owner[leg.account_id] for leg in legs if leg.transfer_id in recent and leg.account_id in owner}
    new = [m.organization_id for m in data.members.collect() if m.entry_date and dt.date(2019, 10, 1) < m.entry_date <= END]
    rows = {r.bank_id: r for r in jobs.engagement_profile_run_job(spark, base).collect()}
    assert rows.keys() == {o.id for o in data.organizations.collect()}
    for b, r in rows.items():
        hours = [h for h, _ in exchanges[b]]
        assert r.active_last_month == any(t > dt.datetime(2019, 12, 1) for _, t in exchanges[b])
        assert r.avg_hours == (pytest.approx(sum(hours) / len(hours)) if hours else None) and r.median_hours == (pytest.approx(median(hours)) if hours else None)
        assert r.avg_abs_balance == (pytest.approx(sum(balances[b]) / len(balances[b])) if balances[b] else None)
        assert (r.n_new_members, r.n_participants) == (new.count(b), len(people[b]))
        assert r.pc_still_active == (pytest.approx(100 * len(active & people[b]) / len(people[b])) if people[b] else None)


def test_engagement_of_hand_made_banks(spark):
    legs = ledger.current_movements(fx.movements(spark))
    pairs = ledger.leg_pairs(legs, START, fx.END, min_abs=60, drop_self=True)
    accounts = fx.accounts(spark).union(table(spark, "accounts", [(8, "Member", 15, 100, -7200, ts(fx.T0))]))
    rows = {r.bank_id: tuple(r)[1:] for r in engagement.engagement_profile(pairs, legs, fx.organizations(spark), fx.members(spark), accounts, fx.transfers(spark), d("2019-05-20")).collect()}
    # bank 100: exchanges of 3600, 2400 (twice) and 600 seconds; balances 5000, 200, 0 and 7200; members 10, 11, 12 and 14 have legs
    assert rows[100] == (True, 2250 / 3600, 2400 / 3600, 3100 / 3600, 1, 4, 100.0)
    assert rows[200] == (True, 0.5, 0.5, 0.0, 1, 2, 100.0)
    assert rows[300] == (False, None, None, None, 0, 0, None)
