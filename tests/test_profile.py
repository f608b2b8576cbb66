import datetime as dt

from hourbank.operators import ledger, posts, profile
from tests import ledger_fixture as fx
from tests.conftest import d, table, ts


def _users(spark):
    rows = [(1000, d("1980-06-15"), "female"), (1001, d("2000-02-29"), "male"),
            (1002, d("1900-01-01"), ""), (1003, None, None), (1004, d("1901-01-01"), "prefer_not_to_answer"),
            (1005, d("1990-01-01"), " male"), (1006, d("1970-12-31"), "Female"), (2000, d("1985-01-01"), "male")]
    return table(spark, "users", [(i, b, g, True, ts(fx.T0), 0, None, None) for i, b, g in rows])


def test_organization_profile_days(spark):
    out = {r.bank_id: r for r in profile.organization_profile(
        fx.organizations(spark), _users(spark), fx.members(spark), d("2021-02-28"), "days").collect()}
    b = out[100]
    # bank 100: users 1000, 1001, 1002, 1005, 1006 (members 10, 11, 12, 14, 15)
    assert b.bank_name == " BANK ONE " and b.n_members == 5
    # ages 40, 20 (29 Feb 2000 to 28 Feb 2021), unknown (born 1900), 31, 50
    assert (b.max_age, b.min_age) == (50, 20)
    assert b.pc_known_age == 80.0
    assert (b.n_females, b.n_males, b.n_prefnoansw, b.n_gender_null) == (1, 1, 0, 1)
    assert (b.pc_females, b.pc_gender_null) == (20.0, 20.0)
    # entries 2019-01-01, 2019-04-30, null, 2021-01-01, 2019-02-01 -> 789, 670, 58, 758 days
    assert (b.max_seniority, b.min_seniority) == (789, 58)
    assert b.avg_seniority == 569.0
    assert b.avg_age == 35.0
    assert out[300].n_members is None and out[300].bank_name == "Empty bank"
    assert out[200].pc_known_age == 50.0


def test_organization_profile_years(spark):
    out = {r.bank_id: r for r in profile.organization_profile(
        fx.organizations(spark), _users(spark), fx.members(spark), d("2020-07-01"), "years").collect()}
    # entries after the reference date count as negative years; 1899 entries are unknown
    assert (out[100].max_seniority, out[100].min_seniority) == (1, 0)
    assert out[200].max_seniority == 1 and out[200].min_seniority == 1


def test_activity_last_year(spark):
    legs = ledger.current_movements(fx.movements(spark))
    rows = {r.bank_id: r for r in profile.activity_last_year(
        legs, fx.accounts(spark), fx.organizations(spark), dt.date(2020, 5, 1)).collect()}
    # giving legs 2019-05-01 .. 2020-05-01 per bank of the account: bank 100 accounts 1 (3600, 1800,
    # 1800, 30) and 2 (2400) -> 5 legs; bank 200 account 5 -> 1; account 3 (bank null) has none in range
    assert rows[100].n_transf_ly == 5 and rows[200].n_transf_ly == 1
    assert rows[100].bank_age_months == 23 and rows[100].threshold == 6 and rows[100].flag_active_ly == 0
    assert rows[200].bank_age_months == 1 and rows[200].threshold == 0 and rows[200].flag_active_ly == 1


def test_post_counts(spark):
    rows = {r.bank_id: r for r in posts.post_counts(fx.posts(spark), d("2013-01-01"), fx.END).collect()}
    assert (rows[100].n_posts, rows[100].n_offers, rows[100].n_inquiry, rows[100].n_group_post) == (2, 1, 1, 1)
    assert rows[100].ratio_inquiry_offer == 1.0 and rows[100].frac_group_posts == 0.5
    assert (rows[200].n_posts, rows[200].n_offers, rows[200].n_inquiry) == (2, 2, 0)
    assert rows[200].ratio_inquiry_offer == 0.0
