"""Per-bank demographic profile and last-year activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbank.functions.calendar import whole_years
from hourbank.functions.numeric import half_up_mean, half_up_share, int_div
from hourbank.params import DEFAULT_AGE_REF, midnight

PROFILE_COLUMNS = ["bank_id", "bank_name", "n_members", "pc_known_age", "max_age", "min_age",
                   "avg_age", "n_females", "n_males", "n_prefnoansw", "n_gender_null", "pc_females",
                   "pc_males", "pc_prefnoansw", "pc_gender_null", "max_seniority", "min_seniority",
                   "avg_seniority"]

# Gender values that are counted as such; everything else except '' and null is
# counted in no gender column.
FEMALE, MALE, PREFER_NOT = "female", "male", "prefer_not_to_answer"


def organization_profile(organizations: DataFrame, users: DataFrame, members: DataFrame,
                         ref: dt.date | Column | None, seniority: str = "days") -> DataFrame:
    """Per bank: member count, age, gender and seniority profile at the date ``ref``.

    Every user is matched with its memberships (a user without one gives a row
    without a bank).  Ages are whole years, known only for birth years after
    1900.  With ``seniority='days'`` seniority is the days from entry to ``ref``,
    known for entry years 1900..year(ref); with ``'years'`` it is whole years,
    known for entry years after 1900 (negative for entries after ``ref``).
    Percentages are of all rows of the bank, half up at 1 dp; the means are
    rounded half up to integers.  One row per bank of ``organizations``.
    ``ref=None`` takes the current date.
    """
    if seniority not in ("days", "years"):
        raise ValueError("seniority must be 'days' or 'years'")
    ref_col = F.current_date() if ref is None else (ref if isinstance(ref, Column) else F.lit(ref))
    mem = members.select(F.col("id").alias("member_id"), F.col("user_id").alias("_user_id"),
                         "organization_id", "entry_date")
    rows = users.select("id", "date_of_birth", "gender").join(
        mem, F.col("id") == F.col("_user_id"), "left")
    age = F.when(F.year("date_of_birth") > 1900, whole_years(F.col("date_of_birth"), ref_col))
    if seniority == "days":
        sen = F.when(F.year("entry_date").between(F.lit(1900), F.year(ref_col)),
                     F.datediff(ref_col, F.col("entry_date")).cast("long"))
    else:
        sen = F.when(F.year("entry_date") > 1900, whole_years(F.col("entry_date"), ref_col))
    rows = rows.select("organization_id", "member_id", "gender", age.alias("age"), sen.alias("sen"))
    n = F.count(F.lit(1))

    def count_gender(value: str) -> Column:
        return F.count_if(F.col("gender") == value)

    n_null = F.count_if((F.col("gender") == "") | F.col("gender").isNull())
    # Member ids are unique and each member joins one user, so within a bank the
    # non-null member ids are already distinct: count() equals count(distinct).
    stats = rows.groupBy("organization_id").agg(
        F.count("member_id").alias("n_members"),
        half_up_share(F.count("age"), n, 1).alias("pc_known_age"),
        F.max("age").alias("max_age"), F.min("age").alias("min_age"),
        half_up_mean(F.sum("age"), F.count("age"), 0).alias("avg_age"),
        count_gender(FEMALE).alias("n_females"), count_gender(MALE).alias("n_males"),
        count_gender(PREFER_NOT).alias("n_prefnoansw"), n_null.alias("n_gender_null"),
        half_up_share(count_gender(FEMALE), n, 1).alias("pc_females"),
        half_up_share(count_gender(MALE), n, 1).alias("pc_males"),
        half_up_share(count_gender(PREFER_NOT), n, 1).alias("pc_prefnoansw"),
        half_up_share(n_null, n, 1).alias("pc_gender_null"),
        F.max("sen").alias("max_seniority"), F.min("sen").alias("min_seniority"),
        half_up_mean(F.sum("sen"), F.count("sen"), 0).alias("avg_seniority"))
    banks = organizations.select(F.col("id").alias("bank_id"), F.col("name").alias("bank_name"))
    return (banks.join(stats, banks["bank_id"] == stats["organization_id"], "left")
            .select(*PROFILE_COLUMNS))


def activity_last_year(legs: DataFrame, accounts: DataFrame, organizations: DataFrame,
                       end: dt.date, age_ref: dt.date = DEFAULT_AGE_REF) -> DataFrame:
    """Per bank: giving legs in the year up to ``end``, bank age in months, activity flag.

    Giving legs (amount < 0) with ``end - 1 year <= created_at <= end`` (midnights)
    are counted per account, then per bank of the account (a null bank is its own
    row).  ``bank_age_months`` = days from the bank's creation date to ``age_ref``
    div 30; ``threshold`` = age div 2 for banks younger than 12 months, else 6;
    ``flag_active_ly`` = 1 when the count reaches the threshold.
    """
    hi = F.lit(midnight(end)).cast("timestamp_ntz")
    lo = F.add_months(F.lit(end), -12).cast("timestamp_ntz")
    per_account = (legs.where((F.col("amount") < 0) & F.col("created_at").between(lo, hi))
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("_n")))
    per_bank = (per_account.join(accounts.select(F.col("id").alias("account_id"), "organization_id"),
                                 "account_id")
                .groupBy(F.col("organization_id").alias("bank_id"))
                .agg(F.sum("_n").alias("n_transf_ly")))
    age = int_div(F.datediff(F.lit(age_ref), F.to_date("created_at")), F.lit(30)).cast("long")
    banks = organizations.select(F.col("id").alias("_org_id"), age.alias("bank_age_months"))
    out = per_bank.join(banks, per_bank["bank_id"] == banks["_org_id"], "left")
    threshold = (F.when(F.col("bank_age_months") < 12, int_div(F.col("bank_age_months"), F.lit(2)))
                 .otherwise(F.lit(6)).cast("long"))
    return (out.withColumn("threshold", threshold)
            .select("bank_id", "n_transf_ly", "bank_age_months", "threshold",
                    F.when(F.col("n_transf_ly") >= F.col("threshold"), 1).otherwise(0)
                     .cast("int").alias("flag_active_ly")))
