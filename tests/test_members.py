import datetime as dt

from hourbank.operators import ledger, members
from tests import ledger_fixture as fx


def _legs(spark):
    return ledger.current_movements(fx.movements(spark))


def test_member_nodes_checks_account_type(spark):
    nodes = {r.account_id: r for r in members.member_nodes(_legs(spark), fx.accounts(spark),
                                                           fx.members(spark)).collect()}
    assert set(nodes) == {1, 2, 3, 5, 6, 7}
    assert nodes[1].special_type == "Manager" and nodes[1].member_id == 10
    assert nodes[2].manager is False and nodes[2].special_type == "Member"
    assert nodes[6].member_id == 100 and nodes[6].special_type == "Manager"
    everything = members.member_nodes(_legs(spark), fx.accounts(spark), fx.members(spark), keep_unknown=True)
    rows = {r.account_id: r for r in everything.collect()}
    assert set(rows) == {1, 2, 3, 5, 6, 7, 99} and "member_id" not in everything.columns
    assert rows[99].special_type is None and rows[99].manager is False


def test_bank_account_is_not_a_member(spark):
    legs = spark.createDataFrame([(1, 1, 4, -60, dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1))],
                                 fx.movements(spark).schema)
    node = members.member_nodes(legs, fx.accounts(spark), fx.members(spark)).first()
    assert node.accountable_type == "Organization" and node.member_id is None
    assert node.special_type == "Organization"


def test_nodes_export(spark):
    nodes = members.member_nodes(_legs(spark), fx.accounts(spark), fx.members(spark))
    out = {r.account_id: r.bank_name for r in members.nodes_export(nodes, fx.organizations(spark)).collect()}
    assert out == {1: " BANK ONE ", 2: " BANK ONE ", 7: " BANK ONE ", 5: "Bank two", 6: "Bank two"}


def test_active_members_and_users(spark):
    legs = _legs(spark)
    active = members.active_members(fx.transfers(spark), legs, fx.accounts(spark), fx.members(spark),
                                    dt.date(2019, 7, 31))
    assert {(r.member_id, r.organization_id) for r in active.collect()} == {
        (10, 100), (11, 100), (12, 100), (13, 200), (100, 200), (14, 100)}
    counts = {r.bank_id: r.n_active_members for r in members.active_member_counts(active).collect()}
    assert counts == {100: 4, 200: 2}
    users = members.active_users(legs, fx.accounts(spark), fx.members(spark), dt.date(2019, 1, 1),
                                 dt.date(2020, 7, 1), dt.date(2019, 9, 1), organization_id=200)
    assert {r.member_id for r in users.collect()} == {13, 100}


def test_inert_members_counts_each_account(spark):
    rows = {r.bank_id: r for r in members.inert_members(fx.members(spark), fx.accounts(spark),
                                                         _legs(spark)).collect()}
    assert (rows[100].n_memb_mov, rows[100].n_memb_nomov, rows[100].n_members) == (4, 1, 5)
    assert rows[100].pc_inert == 20.0


def test_delay_first_transfer(spark):
    legs = spark.createDataFrame([
        (1, 1, 1, -60, dt.datetime(2019, 1, 1, 0, 0), dt.datetime(2019, 1, 1)),
        (2, 2, 2, -60, dt.datetime(2019, 4, 29, 13, 0), dt.datetime(2019, 4, 29)),
        (3, 3, 5, -60, dt.datetime(2019, 5, 25, 12, 0), dt.datetime(2019, 5, 25)),
        (4, 4, 7, -60, dt.datetime(2019, 5, 2, 0, 0), dt.datetime(2019, 5, 2))],
        fx.movements(spark).schema)
    out = {r.bank_id: (r.avg_delay, r.weight) for r in members.delay_first_transfer(
        legs, fx.accounts(spark), fx.organizations(spark), fx.members(spark)).collect()}
    # member 10: 0 days; member 11: -11 h -> 0 days; member 14 joins after the leg (dropped);
    # member 13 of bank 200 joins before the bank was created (dropped).
    assert out == {100: (0.0, 2)}
