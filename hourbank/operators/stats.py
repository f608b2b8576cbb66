"""Equal-width histograms of bank indicators.

Values are binned by arithmetic on their variable's range, never by joining them
with the bins, so the work is one pass over the values plus one aggregation.
Bin ``i`` of a variable with range lo..hi covers [lo + i*w, lo + (i+1)*w) with
w = (hi - lo)/bins; the last bin ends at hi and is closed.  A variable whose
values are all equal gets the range lo-0.5 .. hi+0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Indicators of the exploratory histograms of banks with exchanges.
HISTOGRAM_VARIABLES = ["n_members", "n_active_members", "avg_delay", "n_transf_tot", "amount_tot",
                       "ntransf_per_member", "amount_per_member", "pc_active", "avg_seniority",
                       "pc_known_age", "avg_age", "pc_gender_null", "pc_females", "pc_males", "density",
                       "avg_centrality", "n_popular_members"]


def _values(df: DataFrame, variables: list[str], extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    return (df.select(*extra, *[F.col(v).cast("double").alias(v) for v in variables])
            .unpivot(extra, variables, "variable", "value")
            .where(F.col("value").isNotNull()))


def _ranges(values: DataFrame, bins: int) -> DataFrame:
    r = values.groupBy("variable").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    return (r.select("variable",
                     F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                     F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
            .withColumn("w", (F.col("hi") - F.col("lo")) / bins))


def _edge(i: Column, bins: int) -> Column:
    return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * F.col("w"))


def bin_index(bins: int) -> Column:
    """Bin of ``value`` given ``lo``, ``hi`` and ``w`` columns, consistent with the bin edges.

    The arithmetic guess is corrected by one bin where rounding put it across an edge.
    """
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    lower, upper = _edge(guess, bins), _edge(guess + 1, bins)
    return (F.when((F.col("value") < lower) & (guess > 0), guess - 1)
             .when((F.col("value") >= upper) & (guess < bins - 1), guess + 1)
             .otherwise(guess))


def _grid(ranges: DataFrame, bins: int) -> DataFrame:
    return (ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
            .withColumn("lower", _edge(F.col("bin"), bins))
            .withColumn("upper", _edge(F.col("bin") + 1, bins)))


def histogram(df: DataFrame, variables: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of each variable over its own range, empty bins included.

    One row per (variable, bin) for every variable with at least one value; nulls
    are ignored.
    """
    values = _values(df, variables)
    ranges = _ranges(values, bins)
    counts = (values.join(F.broadcast(ranges), "variable")
              .withColumn("bin", bin_index(bins))
              .groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("n")))
    return (_grid(ranges, bins).join(counts, ["variable", "bin"], "left")
            .select("variable", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def histogram_compare(cohort_a: DataFrame, cohort_b: DataFrame, variables: list[str],
                      bins: int = 20) -> DataFrame:
    """Density-normalised histograms of two cohorts on a shared range per variable.

    density = count in bin / (cohort's value count * bin width); null for a cohort
    without values of the variable.
    """
    values = (_values(cohort_a.withColumn("_cohort", F.lit("a")), variables, ["_cohort"])
              .unionByName(_values(cohort_b.withColumn("_cohort", F.lit("b")), variables, ["_cohort"])))
    ranges = _ranges(values, bins)
    binned = values.join(F.broadcast(ranges), "variable").withColumn("bin", bin_index(bins))
    counts = (binned.groupBy("variable", "bin")
              .agg(F.count_if(F.col("_cohort") == "a").alias("_na"),
                   F.count_if(F.col("_cohort") == "b").alias("_nb")))
    totals = (values.groupBy("variable")
              .agg(F.count_if(F.col("_cohort") == "a").alias("_ta"),
                   F.count_if(F.col("_cohort") == "b").alias("_tb")))
    out = _grid(ranges, bins).join(counts, ["variable", "bin"], "left").join(totals, "variable")

    def density(n: str, total: str) -> Column:
        return F.try_divide(F.coalesce(F.col(n), F.lit(0)).cast("double"),
                            F.col(total).cast("double") * F.col("w"))

    return out.select("variable", F.col("bin").cast("int"), "lower", "upper",
                      density("_na", "_ta").alias("density_a"), density("_nb", "_tb").alias("density_b"))


def medians_of_counts(counts: DataFrame, by: str, value: str, n: str) -> DataFrame:
    """Exact median of ``value`` per ``by``, from how often (``n``) each distinct value occurs.

    The counts come from an aggregation, so no task holds the single rows of a group.
    An even number of rows gives the mean of the middle two.
    """
    group = Window.partitionBy(by)
    upto = F.sum(n).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    rows = counts.withColumn("_upto", upto).withColumn("_all", F.sum(n).over(group))

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= place, F.col(value)))

    middle = (at(F.floor((F.col("_all") + 1) / 2)) + at(F.ceil((F.col("_all") + 1) / 2))) / 2
    return rows.groupBy(by).agg(middle.alias("median"))
