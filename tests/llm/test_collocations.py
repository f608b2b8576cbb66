"""Mined phrases against a count of every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

from hourbank.llm import collocations

SCHEMA = "lang string, text string, times int, words int"  # the last two clash with names inside


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_brute_force(rows, least, first, absorbed=100):
    totals, f = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    f = {phrase: count for phrase, count in f.items() if count >= least}
    holders = defaultdict(int)
    for (lang, *words), count in f.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                holders[(lang, *words[i:i + k])] = max(holders[(lang, *words[i:i + k])], count)
    found = defaultdict(list)
    for (lang, *words), a in f.items():
        if len(words) > 1 and 100 * holders.get((lang, *words), -1) < absorbed * a:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (x * y), k) for k, (x, y) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), *cuts[k], totals[lang]))
    return {(lang, i + 1, phrase.decode(), -a, x, y, n, -score) for lang, own in found.items() for i, (score, a, phrase, x, y, n) in enumerate(sorted(own)[:first])}


def odd_rows():
    rng = random.Random(1)
    words = ["the", "The", "of", "and", "Straße", "\xa0", "ÀB", "new", "york", "city", "a"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    passage = "it was the best of times it was the worst of times " * 12
    return [*((rng.choice(["en", "de", None, "und"]), t) for t in texts), *[("en", passage + t) for t in texts[:20]], *[("en", texts[0])] * 30,
            ("en", None), ("fr", ""), ("de", "x" * 50_000), ("fr", "ha " * 5000), ("fr", "a b;" * 40)]


def test_phrases_equal_brute_force(spark):
    rows = odd_rows()
    table = spark.createDataFrame([(*row, 1, 1) for row in rows], SCHEMA).repartition(5)
    for options in ({"least": 30, "first": 50}, {"least": 5, "first": 2000, "absorbed": 80}):
        got = [tuple(r) for r in collocations.collocations(table, **options).collect()]
        assert len(got) == len(set(got)) and set(got) == by_brute_force(rows, **options)


def test_every_word_is_counted_in_one_chunk(spark):
    rows = odd_rows()
    chunks = collocations.chunk_dictionary(spark.createDataFrame([(*row, 1, 1) for row in rows], SCHEMA)).collect()
    assert sum(r.own * r.times for r in chunks) == sum(len(re.findall("[^.,;:!?\x0a-\x0d \t]+", text or "")) for _, text in rows)
    assert max(r.times for r in chunks) >= 30  # the repeated text is parsed alike each time


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 1 << 15)
    monkeypatch.setattr(collocations, "PART_BITS", 1 << 15)
    rows = [("en", " ".join(f"w{i % 7}" for i in range(k, k + 40))) for k in range(50)]
    got = {tuple(r) for r in collocations.collocations(spark.createDataFrame([(*row, 1, 1) for row in rows], SCHEMA), 20).collect()}
    assert got == by_brute_force(rows, 20, 2000)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
