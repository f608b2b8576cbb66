"""Mixing document sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbank.llm.words import word_count
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """Add to each row of (source, source_size) the ``target`` number of words the mix should take from it.

    Sources in code point order, null last, get the weights of ``cycle`` in turn
    and share the size of all sources in proportion to them.  No target passes
    ``max_repeats`` times its source's size: what is above goes to the other
    sources by weight.  There is one row per source, so the global order is cheap.
    """
    limit = F.col("source_size") * float(max_repeats)
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, cycle))), F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(cycle))) + 1)
    # Sources are filled in the order in which a rising level reaches their limits.
    # The level at a source is what the sources before it leave, per weight of the rest.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = (sizes.withColumn("weight", weight).withColumn("level", left / rest)
                .withColumn("full", limit <= F.col("level") * F.col("weight")))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return levelled.withColumn("final", level).select(
        "source", "source_size", F.when(F.col("full"), limit).otherwise(F.col("final") * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """How often each document goes into the mix: (document, size, source_size, target, copies).

    ``docs`` needs doc_id, text and source; all its columns are kept in the struct
    ``document``, so other names cannot clash.  A source's rate is its target by
    its size.  A document is taken floor(rate) times, and once more if a hash of
    its id and text, read as a number in [0, 1), is below the rate's fraction.
    So reruns agree, whatever the partitioning.  A null source is a source of its
    own.  Null and empty texts have size 0.  Rows that are equal get equal copies.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), word_count(docs["text"]).alias("size"),
                       docs["source"].alias("of"))
    sizes = rows.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("source_size"))
    # Written first: the join then knows how small the table of sources is, and moves no documents if it can be sent to them.
    targets = materialize(source_targets(sizes, cycle, max_repeats), new_work_dir(docs.sparkSession, "mix"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id", "document.text"), 11) * 2.0 ** -53
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return rows.join(targets, rows["of"].eqNullSafe(targets["source"])).select("document", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as ``plan_mix`` says, with the columns of ``docs``."""
    planned = plan_mix(docs, **options).filter("copies > 0")
    return planned.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mix(docs).select("document.doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
