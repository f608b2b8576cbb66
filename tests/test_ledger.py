import datetime as dt

from pyspark.sql import functions as F

from hourbank.operators import ledger
from tests import ledger_fixture as fx


def _legs(spark):
    return ledger.current_movements(fx.movements(spark))


def test_current_movements_keeps_newest_version(spark):
    legs = {r.id: r for r in _legs(spark).collect()}
    assert len(legs) == 18
    assert legs[8].amount == -2400
    assert legs[1].amount == -3600


def test_interchange_activity_pairs(spark):
    rows = ledger.interchange_activity(_legs(spark), fx.transfers(spark), fx.posts(spark),
                                       dt.date(2013, 1, 1), fx.END).collect()
    pairs = {(r.id_mov1, r.id_mov2): r for r in rows}
    assert set(pairs) == {(1, 2), (8, 9), (8, 10), (11, 12), (15, 16), (17, 18)}
    assert pairs[(8, 9)].amount == -2400 and pairs[(8, 10)].category_id == 10
    assert pairs[(1, 2)].post_id == 1 and pairs[(1, 2)].category_id == 1
    assert pairs[(11, 12)].post_id == 3 and pairs[(11, 12)].category_id is None
    assert pairs[(15, 16)].post_id is None


def _interchanges(spark):
    return ledger.interchange_activity(_legs(spark), fx.transfers(spark), fx.posts(spark),
                                       dt.date(2013, 1, 1), fx.END)


def test_transfers_with_bank(spark):
    rows = ledger.transfers_with_bank(_interchanges(spark), fx.accounts(spark)).collect()
    banks = {(r.id_mov1, r.id_mov2): r.bank_id for r in rows}
    assert banks == {(1, 2): 100, (8, 9): 100, (8, 10): 100, (11, 12): 100, (17, 18): 200}


def test_totals_and_category_shares(spark):
    cube = ledger.exchange_cube(_interchanges(spark), fx.accounts(spark), ["category_id"])
    totals = {r.bank_id: (r.n_transf_tot, r.amount_tot) for r in ledger.bank_transfer_totals(cube).collect()}
    assert totals == {100: (4, -9000), 200: (1, -1800)}
    count = {r.bank_id: r for r in ledger.category_share_count(cube).collect()}
    assert count[100].pc_transf_nocat == 25.0 and count[100].pc_transf_cat1 == 25.0
    assert count[100].pc_transf_cat2 == 0.0 and count[200].pc_transf_cat2 == 100.0
    assert count[200].pc_transf_nocat == 0.0 and count[200].pc_transf_cat1 == 0.0
    assert count[100].pc_transf_cat3 is None and count[200].pc_transf_cat9 is None
    amount = {r.bank_id: r for r in ledger.category_share_amount(cube).collect()}
    assert amount[100].pc_amount_nocat == 6.67 and amount[100].pc_amount_cat1 == 40.0


def test_cube_agrees_with_row_level_attribution(spark):
    inter = _interchanges(spark)
    rows = ledger.transfers_with_bank(inter, fx.accounts(spark))
    by_rows = {(r.bank_id, r.n, r.s) for r in rows.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")).collect()}
    cube = ledger.exchange_cube(inter, fx.accounts(spark))
    by_cube = {(r.bank_id, r.n_transf_tot, r.amount_tot) for r in ledger.bank_transfer_totals(cube).collect()}
    assert by_rows == by_cube


def test_monthly_series_and_ranking(spark):
    inter = _interchanges(spark).withColumn("month", F.trunc(F.to_date("created_at"), "month"))
    monthly = ledger.monthly_hours_per_bank(ledger.exchange_cube(inter, fx.accounts(spark), ["month"]))
    got = {(r.bank_id, str(r.month)): (r.n_transf, r.hours) for r in monthly.collect()}
    assert got == {(100, "2019-05-01"): (3, 8400 / 3600), (100, "2020-07-01"): (1, 600 / 3600),
                   (200, "2019-05-01"): (1, 0.5)}
    totals = ledger.bank_transfer_totals(ledger.exchange_cube(_interchanges(spark), fx.accounts(spark)))
    ranking = ledger.bank_activity_ranking(totals, fx.organizations(spark)).orderBy("rank").collect()
    assert [(r.rank, r.bank_id, r.bank_name) for r in ranking] == [(1, 100, " BANK ONE "), (2, 200, "Bank two")]
    assert abs(sum(r.share for r in ranking) - 100.0) < 1e-9


def test_monthly_active_accounts(spark):
    rows = ledger.transfers_with_bank(_interchanges(spark), fx.accounts(spark))
    out = {(r.bank_id, str(r.month)): (r.n_transf, r.n_accounts_approx)
           for r in ledger.monthly_active_accounts_approx(rows).collect()}
    assert out[(100, "2019-05-01")] == (3, 3)
    assert out[(100, "2020-07-01")] == (1, 2)
