"""The language model's scores against the same model worked out from exact counts."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from hourbank.llm.ngram_lm import MIDDLE, count_levels, score_texts


def test_scores_equal_those_of_exact_counts(spark):
    rng = random.Random(9)
    phrases = [" ".join(rng.choice([f"t{i}" for i in range(300)]) for _ in range(6)) for _ in range(60)]
    texts = [None, "", "unseen words only", *(" ".join(rng.choice(phrases) for _ in range(20)) for _ in range(200))]
    tokens = [["<start>", *(t or "").split(), "<end>"] for t in texts]
    learnt = [own for i, own in enumerate(tokens) if i % 7 != 2]
    single, pair = Counter(w for own in learnt for w in own[1:]), Counter(p for own in learnt for p in pairwise(own))
    size = single.total() + len(single) + 1
    single["<start>"] = single["<end>"]  # as many texts begin as end
    level = lambda n: int(count_levels(np.array([n]))[0]) if n else 0
    seen, new = Counter(), Counter()
    for (first, _), n in pair.items():
        seen[level(single[first])] += n
        new[level(single[first])] += n == 1

    def chance(first, word):
        a, b, ab = level(single[first]), level(single[word]), level(pair[first, word])
        fresh = (new[a] + 1) / (seen[a] + 2) if a else 1.0
        return (1 - fresh) * min(MIDDLE[ab] / max(MIDDLE[a], 1), 1) + fresh * (MIDDLE[b] + 1) / size

    expected = [sum(np.log10(chance(*p)) for p in pairwise(own)) for own in tokens]
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 7 != 2).collect()
    # the filter errs on a few n-grams, always upwards
    off = np.array([r.score / expected[r.doc_id] for r in rows])
    assert len(rows) == len(texts) and np.median(np.abs(off - 1)) < 0.01 and np.abs(off - 1).max() < 0.2
