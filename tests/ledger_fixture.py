"""A hand-made ledger with the edge cases the operators must handle (made up for the tests).

Banks 100 and 200.  Accounts: 1, 2 members of bank 100; 3 a member account with
no bank; 4 the bank account of bank 100 (accountable id 100); 5 a member of bank
200; 6 the account of member id 100, an id that collides with bank 100's id.
Account 99 is deleted (absent from accounts).
"""

from tests.conftest import d, table, ts

T0 = "2019-05-01 10:00:00"
END = d("2020-07-01")


def accounts(spark):
    return table(spark, "accounts", [
        (1, "Member", 10, 100, 5000, ts(T0)), (2, "Member", 11, 100, -200, ts(T0)),
        (3, "Member", 12, None, 0, ts(T0)), (4, "Organization", 100, 100, 0, ts(T0)),
        (5, "Member", 13, 200, 0, ts(T0)), (6, "Member", 100, 200, 0, ts(T0)),
        (7, "Member", 14, 100, 0, ts(T0))])


def members(spark):
    return table(spark, "members", [
        (10, 1000, 100, 1, True, d("2019-01-01"), True, ts(T0)),
        (11, 1001, 100, 2, None, d("2019-04-30"), True, ts(T0)),
        (12, 1002, 100, 3, False, None, False, ts(T0)),
        (13, 1003, 200, 1, False, d("2019-05-10"), True, ts(T0)),
        (100, 1004, 200, 2, True, d("1899-06-01"), True, ts(T0)),
        (14, 1005, 100, 4, False, d("2021-01-01"), True, ts(T0)),
        (15, 1006, 100, 5, False, d("2019-02-01"), True, ts(T0))])


def organizations(spark):
    return table(spark, "organizations", [
        (100, " BANK ONE ", ts("2018-01-15 08:00:00"), ts(T0)),
        (200, "Bank two", ts("2019-11-20 08:00:00"), ts(T0)),
        (300, "Empty bank", ts("2019-12-01 00:00:00"), ts(T0))])


def posts(spark):
    return table(spark, "posts", [
        (1, 100, 10, "Offer", 1, True, "t", ts(T0)), (2, 100, 11, "Inquiry", 10, None, "t", ts(T0)),
        (3, 200, 13, "Offer", None, False, "t", ts(T0)), (4, 200, 13, "Offer", 2, False, "t", ts(T0)),
        (5, 200, 13, "offer", 2, False, "t", ts("2012-01-01 00:00:00"))])


def transfers(spark):
    return table(spark, "transfers", [
        (t, p, None, ts(T0), ts(T0)) for t, p in
        [(1, 1), (2, None), (3, None), (4, None), (5, 2), (6, 3), (7, None), (8, None), (9, 4)]])


def movements(spark):
    end0, end12 = "2020-07-01 00:00:00", "2020-07-01 12:00:00"
    rows = [
        (1, 1, 1, -3600, T0, T0), (2, 1, 2, 3600, T0, T0),           # plain exchange
        (1, 1, 1, -3600, T0, T0),                                     # exact copy
        (3, 2, 1, -1800, T0, T0), (4, 2, 1, 1800, T0, T0),           # self-transfer
        (5, 3, 1, -1800, T0, T0),                                     # missing receiving leg
        (6, 4, 1, -30, T0, T0), (7, 4, 2, 30, T0, T0),               # below 60 s
        (8, 5, 2, -3600, T0, T0), (9, 5, 1, 1800, T0, T0), (10, 5, 7, 1800, T0, T0),  # two receivers
        (8, 5, 2, -2400, T0, "2019-06-01 00:00:00"),                  # correction of leg 8
        (11, 6, 3, -600, end0, end0), (12, 6, 1, 600, end0, end0),   # giver without bank, at end midnight
        (13, 7, 1, -600, end12, end12), (14, 7, 2, 600, end12, end12),  # after end midnight
        (15, 8, 99, -600, T0, T0), (16, 8, 1, 600, T0, T0),          # deleted account
        (17, 9, 5, -1800, T0, T0), (18, 9, 6, 1800, T0, T0),         # bank 200
    ]
    return table(spark, "movements", [(i, t, a, m, ts(c), ts(u)) for i, t, a, m, c, u in rows])
