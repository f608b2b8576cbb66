"""The training-data operators on small tables made up for the tests, against brute force and exact round trips."""

import base64
import collections
import hashlib
import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hourbank.llm import ann, bpe, exact_search, language_id, mixing, ngram_lm, quality, shingle_join, token_files, warc

DOC = "doc_id long, text string, lang string, source string, size int"  # ``size`` clashes with a name inside the mix
ENGLISH, GERMAN = "the quick brown fox jumps over lazy dogs while it rains".split(), "der schnelle braune Fuchs springt über faule Hunde während es regnet".split()


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    near = [*base[:30], "other", *base[31:]]
    return [None, "", "   \n\t", "one", "one", "two words", " ".join(base), " ".join(base).upper(), " ".join(near), " ".join(near[4:]),
            "a  b \x1c c's don't 12345 \xa0 x y  ", "<|endoftext|> é🙂漢字", "a" * 3000, prose(rng, ENGLISH, 20_000), *(prose(rng, ENGLISH, 40) for _ in range(12))]


@pytest.fixture()
def docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, None, None if i % 5 == 0 else f"s{i % 3}", 7) for i, t in enumerate(odd_texts)], DOC)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def test_mix_reaches_targets_and_keeps_columns(spark):
    rows = [(i, "w " * (1 + i % 9), "en", None if i % 4 == 3 else f"s{i % 4}", 7) for i in range(4000)]
    table = spark.createDataFrame(rows, DOC)
    planned = mixing.plan_mix(table).select("document.doc_id", "document.source", "size", "source_size", "target", "copies").toPandas()
    assert (planned.copies <= 3).all()
    taken = (planned["size"] * planned.copies).groupby(planned.source.fillna("~")).sum()
    targets = planned.groupby(planned.source.fillna("~")).target.first()
    assert (abs(taken / targets - 1) < 0.1).all() and math.isclose(targets.sum(), planned["size"].sum())
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns and mixed.count() == planned.copies.sum()


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # c stops at 30 and the null source at 0; a and b share the other 1080 as 1 to 2, so a stops at 300
    assert got == {"a": 300, "b": 780, "c": 30, None: 0}


def test_archives_give_back_every_page(spark, tmp_dir):
    html = ["same", "same", "", None, "ü" * 100_000, "x", "same"]
    pages = spark.createDataFrame([(i, None if i == 1 else "http://a/\r\nb", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, frame int")
    index = warc.write_bundles(pages, tmp_dir)
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        first = min(j for j, x in enumerate(html) if (x or "") == (h or ""))
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == first else ("revisit", first))
        assert i != first or bytes(rows[i].payload) == payload
    assert warc.read_records(index.filter("page_id = 5")).first().payload == b"x"
    assert warc.read_records(warc.write_bundles(pages.limit(0), f"{tmp_dir}/none")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = [(i, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    rows[50:90] = [(i, rows[0][1]) for i in range(50, 90)]  # ties
    return rows, [(1000, None), (1001, [1.0, None] + [0.0] * 6), (1002, [float("nan")] * 8), (1003, [0.0] * 8), rows[3]]


def test_exact_search_equals_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors[0] + vectors[1], "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in exact_search.exact_top_k(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    valid = dict(vectors[0]) | {1003: [0.0] * 8}
    weights = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in valid.items()}
    asked = [i for i in weights if i % 50 == 0]
    assert got == {q: sorted((-int(weights[q] @ w), i) for i, w in weights.items() if i != q)[:5] for q in asked}


def test_exact_search_of_large_components(spark):
    schema = "vec_id long, embedding array<double>"
    search = lambda rows: [(r.vec_id, r.score) for r in exact_search.exact_top_k(spark.createDataFrame(rows, schema), F.col("vec_id") == 0, 5).orderBy("rank").collect()]
    assert search([(0, [1.0]), (1, [70_000.0]), (2, [100_000.0])]) == [(2, 256 * 25_600_000), (1, 256 * 17_920_000)]
    # the products pass 64 bits, their sum does not
    assert search([(0, [1e8, 1e8]), (1, [2e10, -2e10]), (2, [1.0, 0.0])]) == [(2, 256 * 25_600_000_000), (1, 0)]
    for rows in ([(0, [1e10]), (1, [1e10])], [(0, [1.0]), (1, [1e30])]):
        with pytest.raises(Exception, match="does not fit 64 bits"):
            search(rows)


def test_tree_search_recall_and_small_tables(spark, vectors):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame(vectors[0] + vectors[1], schema)
    got = ann.tree_search(table, F.col("vec_id") % 20 == 0, 20).toPandas()
    data = {i: np.array(v, np.float32).astype(float) for i, v in vectors[0]}
    hits = total = 0
    for q, own in got.groupby("query_id"):
        best = sorted((-float((data[q] * v).sum()), i) for i, v in data.items() if i != q)[:20]
        hits, total = hits + len({i for _, i in best} & set(own.vec_id)), total + 20
        assert np.allclose(own.sort_values("rank").score, [data[q] @ data[i] for i in own.sort_values("rank").vec_id])
    assert total == 30 * 20 and hits / total >= 0.9
    few = ann.tree_search(table.filter("vec_id < 4"), F.col("vec_id") == 0, 20)
    assert {r.vec_id for r in few.collect()} == {1, 2, 3}
    assert ann.tree_search(table.limit(0), F.lit(True), 5).count() == 0 == exact_search.exact_top_k(table.limit(0), F.lit(True), 5).count()


def test_bpe_equals_tiktoken_and_decodes(spark, docs, no_docs, odd_texts):
    ranks = bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    for r in bpe.encode_texts(docs, ranks).select("doc_id", "ids", bpe.decode_ids(F.col("ids"), ranks).alias("plain")).collect():
        text = odd_texts[r.doc_id] or ""
        assert r.ids == own.encode_ordinary(text) and bytes(r.plain) == text.encode()
    assert bpe.encode_texts(no_docs, ranks).count() == 0


def test_bpe_encodes_very_long_words(spark):
    ranks = bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choices("aeinrst", k=n)) for n in (63, 64, 65, 100_000)] + ["a" * 65]
    for r in bpe.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), ranks).collect():
        assert r.ids == own.encode_ordinary(r.text)


def test_learning_languages_unpacks_few_rows_at_once():
    rows = np.random.default_rng(3).integers(0, 256, (6000, language_id.WIDTH // 8), dtype=np.uint8)
    tracemalloc.start()
    try:
        marks, weights, languages = language_id.learn(rows, ["de", "en", "fr"] * 2000, landmarks=200, ridge=1.0)
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
    assert marks.shape == (200, language_id.WIDTH) and weights.shape == (200, 3) and languages == ["de", "en", "fr"]


def test_token_files_hold_the_library_ids(spark, docs, no_docs, tmp_dir, odd_texts):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    own, start = Tokenizer.from_file(path), 0
    own.encode_special_tokens = True
    places = token_files.write_token_files(docs, tmp_dir, path, end_id=2, length=64)
    for r in token_files.token_checksums(places).orderBy("doc_id").collect():
        ids = np.array([*own.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_checksums(token_files.write_token_files(no_docs, f"{tmp_dir}/none", path, 2)).count() == 0


def test_later_tasks_encode_only_new_words(monkeypatch, odd_texts):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        settings = file.read()
    encoder = token_files.shared_word_ids(settings, 3)
    texts = pa.array(odd_texts)
    ids, counts = encoder.encode(texts)
    own = [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 3] for t in odd_texts]
    assert ids.tolist() == sum(own, []) and counts.tolist() == [len(x) for x in own]
    later = token_files.shared_word_ids(settings, 3)
    forgetful = token_files.WordIds(encoder.tokenizer, 3, max_words=5)
    assert [forgetful.encode(texts.slice(i, 1))[0].tolist() for i in range(len(texts))] == own
    monkeypatch.setattr(later, "tokenizer", None)  # no word is left to encode
    assert later.encode(texts)[0].tolist() == ids.tolist()


def test_language_model_counts_and_beats_single_words(spark, no_docs):
    rng = random.Random(2)
    phrases = [prose(rng, [f"t{i}" for i in range(300)], 6) for _ in range(40)]
    texts = [None, "", *(" ".join(rng.choice(phrases) for _ in range(20)) for _ in range(300))]
    rows = ngram_lm.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 7 != 2, common_tokens=50).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = collections.Counter(w for i, own in tokens.items() if i % 7 != 2 for w in own)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own))
    held_out = [r for r in rows if r.doc_id % 7 == 2 and r.n_tokens > 1]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert ngram_lm.score_texts(no_docs, F.lit(True)).count() == 0


def test_language_model_scores_do_not_depend_on_memory(spark):
    rng = random.Random(8)
    texts = [None, "", *(prose(rng, [f"t{i}" for i in range(3000)], 200) for _ in range(200))]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5]), (None, texts[6])], "doc_id long, text string")
    whole, sliced = (sorted((r.doc_id or -1, r.score) for r in ngram_lm.score_texts(docs, F.col("doc_id") % 7 != 2, **most).collect()) for most in ({}, {"max_filter_bytes": 1 << 15}))
    assert len(whole) == len(texts) + 2 and np.allclose(sliced, whole, rtol=1e-9)


def groups_by_brute_force(texts):
    """Size of each text's set of shingles, and the smallest index in its group."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_shingle_groups_equal_brute_force(spark, docs, no_docs, odd_texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_by_shingles(docs).collect()}
    assert got == groups_by_brute_force(odd_texts)
    assert shingle_join.join_by_shingles(no_docs).count() == 0


def test_many_near_copies_form_one_group(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(400)]
    copies = [(i, " ".join(w if rng.random() > 0.01 else f"x{rng.random()}" for w in base)) for i in range(60)]
    got = shingle_join.join_by_shingles(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


@pytest.mark.parametrize("meetings", [1, 6])
def test_loose_copies_in_large_tiles_equal_brute_force(spark, monkeypatch, meetings):
    monkeypatch.setattr(shingle_join, "BLOCK_NODES", 20)
    monkeypatch.setattr(shingle_join, "MEETINGS", meetings)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(w if rng.random() > edits else f"x{rng.random()}" for w in base[:rng.randint(150, 200)]) for edits in (0.01, 0.03, 0.04, 0.05) for _ in range(35)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_by_shingles(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert got == groups_by_brute_force(texts)
    assert 10 < len({group for _, group in got.values()}) < 130


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(5)
    rows = [(i, prose(rng, GERMAN if i % 3 else ENGLISH, rng.randint(5, 60)), "de" if i % 3 else "en") for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "de"), (902, ENGLISH[0], None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(table, F.col("doc_id") % 4 != 2).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 4 == 2]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    assert language_id.identify_languages(no_docs, F.lit(True)).count() == 0


def test_corpus_keeps_only_languages_it_has_learned(spark):
    rng = random.Random(9)
    learned = {"en": ENGLISH, "de": GERMAN, "fr": "le renard brun rapide saute par dessus les chiens paresseux quand il pleut".split(),
               "es": "el rápido zorro marrón salta sobre los perros perezosos mientras llueve".split()}
    known = [(i, prose(rng, learned[lang], rng.randint(8, 60)), lang) for i, lang in enumerate([*learned] * 75)]
    other = ["Вчера вечером мы долго гуляли по набережной и говорили о том, как изменился город.", "Χθες το βράδυ περπατήσαμε στην παραλία και μιλήσαμε για την πόλη.",
             "昨天晚上我们沿着河边散步，谈到这座城市这些年来的变化。", "Wczoraj wieczorem długo spacerowaliśmy po nabrzeżu i rozmawialiśmy o mieście.",
             "Dün akşam sahilde uzun uzun yürüdük ve şehrin nasıl değiştiğini konuştuk.", "Tegnap este sokáig sétáltunk a parton, és a városról beszélgettünk."]
    long = [(2000 + 10 * k + i, prose(rng, words, 170_000 * k), None) for k in (1, 3) for i, words in enumerate(learned.values())]  # about 1 and 3 MB
    strange = [(3000 + i, text * 8000, None) for i, text in enumerate(other)]
    docs = spark.createDataFrame([*known, *long, *strange, *((1000 + i, text, None) for i, text in enumerate(other))], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, _, _ in known + long}


def test_quality_of_held_out_texts(spark, no_docs):
    rng = random.Random(6)
    texts = [prose(rng, ENGLISH, 60) if i % 4 else prose(rng, ["buy!!", "###", "NOW!!", "$$$"], 60) for i in range(800)]
    table = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)] + [(5, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score_quality(table, labels, F.col("doc_id") % 5 != 0).collect()}
    assert np.mean([(got[i] >= 0.3) == bool(i % 4) for i in range(0, 800, 5)]) > 0.95
    assert len(got) == 802 and all(0 <= s <= 1 for s in got.values())
    assert quality.score_quality(no_docs, labels.limit(0), F.lit(True)).count() == 0
