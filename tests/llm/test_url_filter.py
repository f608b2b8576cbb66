"""URL rules against a search through all rules; the URLs are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from hourbank.llm import url_filter


def judged(url, rules):
    found = re.search("(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in found[1]), found[2]) if found else ("", "")
    fit = [(len(rule), rule.index("/"), rule, verdict) for rule, verdict in rules
           if ("." + host).endswith("." + rule[:rule.index("/")]) and path.startswith(rule[rule.index("/"):])]
    return host, path, *(max(fit)[2:] if fit else (None, "allow"))


def test_rules_equal_brute_force(spark):
    rng = random.Random(2)
    hosts = [".".join(rng.choices(["a", "b", "net", "é"], k=rng.randint(1, 4))) for _ in range(40)]
    paths = ["/" + "/".join(rng.choices(["x", "yy", "é", ""], k=rng.randint(0, 3))) for _ in range(40)]
    rules = list({rng.choice(hosts) + rng.choice(paths): rng.choice(["allow", "block"]) for _ in range(300)}.items())
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=a/b', '#top'])}" for _ in range(500)]
    urls += [None, "", "no-scheme.net/x", "HTTP://A.B.Net/x", "http://", "x://a.net", "http://a.net:80/x", "http://a.net\n/x", "a://b://c/d", f"http://{'a.' * 5000}net/x/{'y' * 50_000}"]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate([*urls, urls[0]])], "page_id long, url string, rule string").repartition(4)
    table = spark.createDataFrame([*rules, (None, "block"), ("no-path", "block"), ("/no-host", "block")], "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, table).collect()}
    assert got == {i: judged(url, rules) for i, url in enumerate([*urls, urls[0]])}


def test_rules_in_several_files_and_equal_digests(spark, tmp_dir):
    rules = spark.range(1000).select(F.concat("id", F.lit(".net/")).alias("rule"), F.lit("block").alias("verdict"))
    files = url_filter.write_rules(rules.union(rules), tmp_dir, rows_per_file=300).collect()
    tables = [url_filter.opened(f.uri) for f in sorted(files)]
    assert len(tables) > 2 and sum(map(len, tables)) == 1000
    same = tables[0].slice(0, 3).combine_chunks()
    same = same.set_column(0, "digest", [[4, 4, 4]])
    asked, found = url_filter.matches(same["digest"].to_numpy(), same["rule"].chunk(0), same)
    assert sorted(zip(asked, found, strict=True)) == [(0, 0), (1, 1), (2, 2)]


def test_without_rules_or_pages(spark):
    pages, rules = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string"), spark.createDataFrame(url_filter.PAGE_RULES, "rule string, verdict string")
    assert url_filter.judge_urls(pages, rules.limit(0), otherwise="block").first()[2:] == ("a", "/b", None, "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
