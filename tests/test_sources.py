import pytest
from pyspark.sql import functions as F

from hourbank.sources.schemas import SchemaMismatch
from hourbank.sources.sinks import read_tsv, write_tsv
from hourbank.sources.tables import read_table


def test_read_table_checks_declared_schema(spark, tmp_dir):
    good = spark.createDataFrame([(1, "x", None, None)],
                                 "id long, name string, created_at timestamp_ntz, updated_at timestamp_ntz")
    good.write.parquet(f"{tmp_dir}/organizations.parquet")
    assert read_table(spark, tmp_dir, "organizations").count() == 1
    bad = spark.createDataFrame([(1.5, "x")], "id double, name string")
    bad.write.parquet(f"{tmp_dir}/x/organizations.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{tmp_dir}/x", "organizations")


def test_tsv_round_trip(spark, tmp_dir):
    # made-up names with a tab-free Unicode value and surrounding spaces
    df = spark.createDataFrame([(1, " Banc d'Hores ", 0.25), (2, None, None)], "bank_id long, name string, v double")
    write_tsv(df, f"{tmp_dir}/out")
    back = read_tsv(spark, f"{tmp_dir}/out", df.schema)
    assert sorted(back.collect(), key=lambda r: r.bank_id) == sorted(df.collect(), key=lambda r: r.bank_id)
    text = spark.read.text(f"{tmp_dir}/out").where(F.col("value").startswith("bank_id")).first().value
    assert text == "bank_id\tname\tv"


def test_partitioned_table_keeps_untouched_parts_and_empties_touched_ones(spark, tmp_dir):
    from pyspark.sql import types as T

    from hourbank.sources.sinks import PartitionedTable

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = PartitionedTable(f"{tmp_dir}/t", schema, F.col("k") % 3)
    rows = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (4, "d")], "k long, v string")
    assert table.commit(rows) == 1
    # version 2 rewrites part 1 with new rows and empties part 2; part 0 is not touched
    assert table.commit(spark.createDataFrame([(7, "e")], "k long, v string"), [1, 2]) == 2
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(0, "a"), (7, "e")]
    assert sorted(tuple(r) for r in table.read(spark, 1).collect()) == [(0, "a"), (1, "b"), (2, "c"), (4, "d")]
    assert [tuple(r) for r in table.read(spark, parts=[0]).collect()] == [(0, "a")]
    # a retried write of version 2 with the same rows gives the same table
    assert table.commit(spark.createDataFrame([(7, "e")], "k long, v string"), [1, 2], version=2) == 2
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(0, "a"), (7, "e")]


def test_partitioned_table_reads_empty_before_the_first_commit(spark, tmp_dir):
    from pyspark.sql import types as T

    from hourbank.sources.sinks import PartitionedTable

    table = PartitionedTable(f"{tmp_dir}/none", T.StructType([T.StructField("k", T.LongType())]), F.col("k"))
    assert table.read(spark).count() == 0


def test_partitioned_table_writes_a_small_part_as_one_file(spark, tmp_dir):
    from pyspark.sql import types as T

    from hourbank.sources.sinks import PartitionedTable

    table = PartitionedTable(f"{tmp_dir}/t", T.StructType([T.StructField("k", T.LongType())]), F.col("k") % 5)
    table.commit(spark.range(1000).select(F.col("id").alias("k")).repartition(8))
    assert table.read(spark).count() == 1000
    assert len(table.read(spark).inputFiles()) == 5
