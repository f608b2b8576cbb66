"""Allow and block rules for URLs, looked up in sorted arrays of digests on disk.

Tasks map the arrays into memory, so that all tasks of a machine share them, and
look up the digests of many URLs at once by binary search.  The full text of a rule
is stored beside its digest and settles whether the rule was meant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.files import located, new_file
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hosts include their subdomains, paths all that begin with them.
PAGE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host of a URL in small letters, and its path up to the query or fragment; both empty for null and without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def labels(host: Column) -> Column:
    """Number of names in a host that are parted by dots."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def write_rules(rules: DataFrame, folder: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Write ``rules`` (rule, verdict) as sorted arrays below ``folder``; gives (first, uri) of each file, by its first digest.

    A rule is a host in small letters and the beginning of a path, like ``example.org/news``.  Rules
    without a host or a path are left out.  Of equal rules with different verdicts,
    ``block`` counts.  Rules are dealt to files by ranges of digests, so no task holds
    more than about ``rows_per_file`` of them.
    """
    rules = rules.filter("rule rlike '^[^/]+/'").groupBy("rule").agg(F.max("verdict").alias("verdict")).withColumn("digest", F.xxhash64("rule"))
    files = max(1, -(-rules.count() // rows_per_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            uri, stream = new_file(folder, ".arrow")
            with stream, pa.ipc.new_file(stream, table.schema) as out:
                out.write_table(table, max_chunksize=len(table))
            yield pa.RecordBatch.from_pydict({"first": [table["digest"][0].as_py()], "uri": [uri]})

    dealt = rules.repartitionByRange(files, "digest").sortWithinPartitions("digest").select("digest", "rule", "verdict")
    return materialize(dealt.mapInArrow(write, "first long, uri string"), folder, "files")


def opened(uri: str) -> pa.Table:
    """A file of rules, mapped into memory if the store is a mounted folder."""
    store, path = located(uri)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)).read_all()


def matches(digests: np.ndarray, texts: pa.Array, rules: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``texts`` are rules, and where these stand in ``rules``."""
    keys = rules["digest"].chunk(0).to_numpy()
    at, end = np.searchsorted(keys, digests, "left"), np.searchsorted(keys, digests, "right")
    asked, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    left = np.flatnonzero(at < end)
    while len(left):  # once, but for different rules with equal digests
        same = pc.equal(rules["rule"].chunk(0).take(pa.array(at[left])), texts.take(pa.array(left))).to_numpy(zero_copy_only=False)
        asked.append(left[same])
        found.append(at[left[same]])
        at[left] += 1
        left = left[~same & (at[left] < end[left])]
    return np.concatenate(asked), np.concatenate(found)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``, which has a ``url``.

    ``rules`` has (rule, verdict), see ``write_rules``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The longest fitting rule
    decides, of equally long ones that with the longer host; without one, ``rule``
    is null and the verdict is ``otherwise``.  Null URLs and those without ``://``
    fit no rule.  Columns of ``pages`` with these four names are replaced.
    """
    spark = pages.sparkSession
    files = sorted(tuple(row) for row in write_rules(rules, new_work_dir(spark, "rules")).collect())
    # A rule can only be found by probing as many names of a host, and as many characters of a path, as it has.
    host, path = F.substring_index("rule", "/", 1), F.expr("substr(rule, instr(rule, '/'))")
    shapes = rules.filter("rule rlike '^[^/]+/'").select(labels(host).alias("names"), F.length(path).alias("length")).distinct().collect()
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    rows = pages.select(*own, host.alias("host"), path.alias("path"))
    probes = F.filter(F.array(*(F.when((labels(F.col("host")) >= s.names) & (F.length("path") >= s.length), F.concat(
        F.substring_index("host", ".", -s.names), F.substring("path", 1, s.length))) for s in shapes)).cast("array<string>"), lambda probe: probe.isNotNull())
    rows = rows.withColumn("_probes", probes).withColumn("_digests", F.transform("_probes", lambda probe: F.xxhash64(probe)))
    schema = rows.drop("_probes", "_digests").select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict")).schema
    names = schema.names

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, firsts = {}, np.array([first for first, _ in files], np.int64)
        for batch in batches:
            digests, texts = batch["_digests"].flatten().to_numpy(), batch["_probes"].flatten()
            row = np.repeat(np.arange(batch.num_rows), batch["_probes"].value_lengths().to_numpy(zero_copy_only=False))
            file = np.searchsorted(firsts, digests, "right") - 1
            hits = []
            for i in np.unique(file[file >= 0]):
                tables[i] = tables.get(i) or opened(files[i][1])
                mine = np.flatnonzero(file == i)
                asked, found = matches(digests[mine], texts.take(pa.array(mine)), tables[i])
                hits.append(pa.table({"row": row[mine[asked]], "rule": tables[i]["rule"].chunk(0).take(pa.array(found)), "verdict": tables[i]["verdict"].chunk(0).take(pa.array(found))}))
            rule, verdict = np.full(batch.num_rows, None, object), np.full(batch.num_rows, otherwise, object)
            if hits:
                hits = pa.concat_tables(hits)
                hits = hits.append_column("length", pc.utf8_length(hits["rule"])).append_column("host", pc.find_substring(hits["rule"], "/"))
                hits = hits.sort_by([("length", "ascending"), ("host", "ascending")])  # the last one written stays
                at = hits["row"].to_numpy()
                rule[at], verdict[at] = hits["rule"].to_numpy(), hits["verdict"].to_numpy()
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[:-2]), pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names)

    return rows.mapInArrow(judge, schema)


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the rules of ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(PAGE_RULES, "rule string, verdict string")).drop("url")
