"""Posts: offers and requests published in a bank."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbank.params import midnight


def post_counts(posts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per bank: posts, offers, requests and group posts created in the window.

    Types match exactly ('Offer', 'Inquiry'); other types count only in
    ``n_posts``.  ``ratio_inquiry_offer`` is 0 when there is no offer.
    """
    lo = F.lit(midnight(start)).cast("timestamp_ntz")
    hi = F.lit(midnight(end)).cast("timestamp_ntz")
    counts = (posts.where(F.col("created_at").between(lo, hi))
              .groupBy(F.col("organization_id").alias("bank_id"))
              .agg(F.count(F.lit(1)).alias("n_posts"),
                   F.count_if(F.col("type") == "Offer").alias("n_offers"),
                   F.count_if(F.col("type") == "Inquiry").alias("n_inquiry"),
                   F.count_if(F.col("is_group")).alias("n_group_post")))
    return counts.select(
        "bank_id", "n_posts", "n_offers", "n_inquiry", "n_group_post",
        F.when(F.col("n_offers") > 0, F.col("n_inquiry") / F.col("n_offers"))
         .otherwise(F.lit(0.0)).alias("ratio_inquiry_offer"),
        F.when(F.col("n_posts") > 0, F.col("n_group_post") / F.col("n_posts"))
         .otherwise(F.lit(0.0)).alias("frac_group_posts"))
