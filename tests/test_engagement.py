import datetime as dt

from hourbank.operators import engagement, ledger, network
from tests import ledger_fixture as fx

START = dt.date(2013, 1, 1)


def _legs(spark):
    return ledger.current_movements(fx.movements(spark))


def test_partners_count_holders_once(spark):
    out = engagement.exchange_partners_per_member(_legs(spark), fx.accounts(spark), fx.members(spark), START, fx.END)
    assert {tuple(r) for r in out.collect()} == {(100, 4, 1.5, 1.5), (200, 2, 1.0, 1.0)}


def test_days_since_last_leg_ignore_later_legs_and_accounts_without_bank(spark):
    out = engagement.days_since_last_exchange(_legs(spark), fx.accounts(spark), fx.END)
    assert {tuple(r) for r in out.collect()} == {(100, 3, 284.0), (200, 2, 426.0)}


def test_active_members_per_month(spark):
    out = engagement.monthly_active_members(_legs(spark), fx.accounts(spark), fx.members(spark))
    may, july = dt.date(2019, 5, 1), dt.date(2020, 7, 1)
    assert {tuple(r) for r in out.collect()} == {(100, may, 3), (200, may, 2), (100, july, 3)}


def test_network_profile_pairs_the_legs_once(spark):
    exchanges = ledger.interchange_activity(_legs(spark), fx.transfers(spark), fx.posts(spark), START, fx.END)
    edges = network.undirected_edges(network.directed_edges(ledger.exchange_cube(exchanges, fx.accounts(spark))))
    plan = network.network_profile(edges)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join Inner" in node and "transfer_id" in node for node in plan.splitlines()) == 1
