"""A bigram language model whose counts live in a log-frequency Bloom filter.

A count c is stored as the level 1 + floor(log c) to a small base, by entering
the n-gram once for every level up to its own.  Probing level after level until
one is missing gives the level back.  The filter errs seldom, and always upwards.

It grows with the number of distinct n-grams, so that it errs as seldom on a large
corpus as on a small one.  It is kept as a table of segments.  Workers get as many
of them at a time as fit in memory, and read the texts once for each such slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.learning import in_fold
from hourbank.llm.packed_keys import PACKED, by_segment, cut, pack, segment, segment_bits
from hourbank.llm.words import blocks, mix, word_hashes
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

START, END = np.uint64(0x5157A27), np.uint64(0xE2D)  # stand before the first word and after the last one
LEVEL_BASE = 1.5
BLOCK = 6 << 20
ENTRY_BITS = 16  # of the filter for each entry, which sets four of them
LEVELS = np.arange(80)
SEGMENT = "segment long, bits binary, tally array<long>"
# The middle of the counts that share a level; level 0 is a count of 0.
MIDDLE = np.where(LEVELS > 0, (np.ceil(LEVEL_BASE ** (LEVELS - 1.0)) + np.ceil(LEVEL_BASE ** LEVELS) - 1) / 2, 0)


@dataclass
class CountFilter:
    """Segments from number ``first`` on, laid end to end in ``bits``; ``starts`` has where each begins, and the end.

    The top ``segment_bits`` bits of a key name its segment.
    """
    bits: np.ndarray
    starts: np.ndarray
    first: int
    segment_bits: int

    def places(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit word of each key at a level, and its four bits in it."""
        own = segment(keys, self.segment_bits) - np.uint64(self.first)
        start, size = self.starts[own], np.diff(self.starts)[own]
        x = mix(keys + np.uint64(level * 0xD1342543DE82EF95 % (1 << 64)))
        mask = np.zeros(len(x), np.uint64)
        for shift in (40, 46, 52, 58):
            mask |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
        return start + ((x & np.uint64((1 << 32) - 1)) * size >> np.uint64(32)), mask

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether the segment of each key is among these."""
        own = segment(keys, self.segment_bits)
        return (own >= np.uint64(self.first)) & (own < np.uint64(self.first + len(self.starts) - 1))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        levels = count_levels(counts)
        for level in range(1, int(levels.max(initial=0)) + 1):
            np.bitwise_or.at(self.bits, *self.places(keys[levels >= level], level))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        found, open_, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(open_) and level < len(LEVELS):
            word, mask = self.places(keys[open_], level)
            open_ = open_[self.bits[word] & mask == mask]
            found[open_] = level
            level += 1
        return found


def count_levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts, each text closed by ``END``, and where each text's tokens begin."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def pair_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A key for each token and the one before it together."""
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = START
    return mix(before * np.uint64(0x9FB21C651E98DF25) + tokens)


def token_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in ``texts`` (text): (token, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"], BLOCK):
                tokens, n = np.unique(token_hashes(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], ["token", "n"])

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def filter_segment(number: int, bits: int, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
    """The segment that holds ``keys``, sized by their levels."""
    words = -(-int(count_levels(counts).sum()) * ENTRY_BITS // 64)
    own = CountFilter(np.zeros(words, np.uint64), np.array([0, words], np.uint64), number, bits)
    own.add(keys, counts)
    return own


def segment_row(own: CountFilter, tally: np.ndarray) -> pa.Table:
    return pa.table({"segment": pa.array([own.first]), "bits": pa.array([own.bits.tobytes()], pa.binary()), "tally": pa.array([tally.astype(np.int64)], pa.list_(pa.int64()))})


def token_segments(counts: DataFrame, bits: int) -> DataFrame:
    """The filter of single tokens, from (token, n).  The tally of a segment is how many tokens of the text have each level, as read from it."""

    def fill(rows: pa.Table) -> pa.Table:
        tokens, n = rows["token"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        own = filter_segment(rows["segment"][0].as_py(), bits, tokens, n)
        return segment_row(own, np.bincount(own.levels(tokens), n, len(LEVELS)))

    return counts.withColumn("segment", F.shiftrightunsigned("token", 64 - bits)).groupBy("segment").applyInArrow(fill, SEGMENT)


def pair_segments(rows: DataFrame, bits: int) -> DataFrame:
    """The filter of token pairs in ``rows`` (text, levels).  The tally of a segment is how many pairs that occur once follow a token of each level."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in blocks(batch["text"], BLOCK):
                pairs, some, n = np.unique(pair_keys(*token_hashes(block)), return_index=True, return_counts=True)
                yield pack(pairs, n, bits, levels_before(batch["levels"].slice(at, len(block)))[some])

    def fill(number: int, keys: np.ndarray, n: np.ndarray, before: np.ndarray) -> pa.Table:
        return segment_row(filter_segment(number, bits, keys, n), np.bincount(before[n == 1], minlength=len(LEVELS)))

    return by_segment(rows.mapInArrow(send, PACKED), bits, fill, SEGMENT)


def tallied(segments: DataFrame) -> np.ndarray:
    """The sum of all tallies, a number for each level."""
    out = np.zeros(len(LEVELS))
    for level, n in segments.select(F.posexplode("tally").alias("level", "n")).groupBy("level").agg(F.sum("n")).collect():
        out[level] = n
    return out


def slices(segments: DataFrame, segment_bits: int, most_bytes: int) -> list[tuple[int, np.ndarray]]:
    """Runs of segments of at most ``most_bytes``, or of one segment: the number of the first, and the size of each in words."""
    words = np.ones(1 << segment_bits, np.int64)  # a segment without keys is a word without bits
    for row in segments.select("segment", F.octet_length("bits").alias("bytes")).collect():
        words[row["segment"]] = row["bytes"] // 8
    runs, first = [], 0
    while first < len(words):
        last = max(first + 1, first + int(np.searchsorted(np.cumsum(words[first:]), most_bytes // 8, "right")))
        runs.append((first, words[first:last]))
        first = last
    return runs


def load(segments: DataFrame, segment_bits: int, first: int, words: np.ndarray) -> CountFilter:
    """A run of segments, as ``slices`` cuts them."""
    starts = np.concatenate([[0], np.cumsum(words)]).astype(np.uint64)
    bits = np.zeros(int(starts[-1]), np.uint64)
    for row in segments.select("segment", "bits").filter(F.col("segment").between(first, first + len(words) - 1)).toLocalIterator():
        at = int(starts[row["segment"] - first])
        bits[at:at + len(row["bits"]) // 8] = np.frombuffer(row["bits"], np.uint64)
    return CountFilter(bits, starts, first, segment_bits)


def joined(levels: pa.Array) -> np.ndarray:
    """The bytes of all texts' levels, one text after another."""
    levels = levels.cast(pa.large_binary())
    starts = np.frombuffer(levels.buffers()[1], np.int64)[levels.offset:levels.offset + len(levels) + 1]
    return np.frombuffer(levels.buffers()[2], np.uint8)[starts[0]:starts[-1]]


def levels_before(levels: pa.Array) -> np.ndarray:
    """The level of the token before each token; a text follows the end of another, as there are as many ends as starts."""
    return np.roll(joined(levels), 1)


def with_token_levels(rows: DataFrame, part: Broadcast, common: Broadcast) -> DataFrame:
    """Fill in the levels of the tokens that ``part`` of the filter holds, and look up the counts of common tokens.

    ``levels`` has a byte for each token of a text, ``known`` is how many are common,
    ``base`` the sum of log10(count + 1) of these, and ``rare`` has all others.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_, n_ = common.value
        for batch in batches:
            for at, block in blocks(batch["text"]):
                tokens, bounds = token_hashes(block)
                words, which = np.unique(tokens, return_inverse=True)
                place = np.minimum(np.searchsorted(tokens_, words.view(np.int64)), max(len(tokens_) - 1, 0))
                known = tokens_[place] == words.view(np.int64) if len(tokens_) else np.zeros(len(words), bool)
                base = np.where(known, np.log10((n_[place] if len(n_) else np.zeros(len(words))) + 1.0), 0.0)[which]
                own, found = part.value.holds(words), np.zeros(len(words), np.uint8)
                found[own] = part.value.levels(words[own])
                levels, before = found[which], batch["levels"].slice(at, len(block))
                if before.null_count == 0:
                    levels |= joined(before)  # only one part holds a token
                known = known[which]
                upto = np.concatenate([[0], np.cumsum(~known)])[bounds]
                sums = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(at, len(block)) for c in ("row", "doc_id", "text", "learnt")),
                     pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(levels)]), pa.array(np.diff(bounds)), sums(known.astype(np.int64)), sums(base),
                     pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(tokens.view(np.int64)[~known]))],
                    ["row", "doc_id", "text", "learnt", "levels", "n_tokens", "known", "base", "rare"])

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("row", "doc_id", "text", "learnt", "levels").mapInArrow(
        look_up, f"row long, doc_id {doc_id}, text string, learnt boolean, levels binary, n_tokens long, known long, base double, rare array<long>")


def pair_scores(rows: DataFrame, part: Broadcast, fresh: np.ndarray, size: int) -> DataFrame:
    """What the pairs that ``part`` of the filter holds add to each text's log10 probability: (row, score)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in blocks(batch["text"]):
                tokens, bounds = token_hashes(block)
                pairs = cut(pair_keys(tokens, bounds), part.value.segment_bits)
                own = np.flatnonzero(part.value.holds(pairs))
                levels = batch["levels"].slice(at, len(block))
                first, single, pair = levels_before(levels)[own], joined(levels)[own], part.value.levels(pairs[own])
                share = np.minimum(MIDDLE[pair] / np.maximum(MIDDLE[first], 1), 1)
                chance = (1 - fresh[first]) * share + fresh[first] * (MIDDLE[single] + 1) / size
                text = np.repeat(np.arange(len(block)), np.diff(bounds))[own]
                yield pa.RecordBatch.from_arrays([batch["row"].slice(at, len(block)), pa.array(np.bincount(text, np.log10(chance), len(block)))], ["row", "score"])

    return rows.select("row", "text", "levels").mapInArrow(add_up, "row long, score double")


def score_texts(docs: DataFrame, learn_from: Column, max_filter_bytes: int = 1 << 26, common_tokens: int = 200_000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those that meet ``learn_from``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, a row for
    each row of ``docs``.  Tokens are the words, and one end for each text; null counts as empty.

    ``base_score`` adds up log10((c + 1) / (N + V + 1)) with exact counts c.  The
    ``common_tokens`` most frequent ones are looked up where the texts are; only the
    others travel to be joined with their counts.

    ``score`` takes its counts from two filters, one of tokens and one of pairs.  A
    pair's share of its first token's count is mixed with the second token's own
    share.  The weight of the latter is how often a token after first tokens of about
    that count is new there, over the whole training text: a pair seen once would be
    new without that one occurrence.

    Workers hold at most ``max_filter_bytes`` of a filter at a time, and read the
    texts once for each such slice.  So set it as high as their memory allows: scores
    don't depend on it, but the number of passes does.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lm")
    counts = materialize(token_counts(docs.filter(learn_from).select("text")), folder, "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "token").limit(common_tokens).toArrow().sort_by("token")
    common = spark.sparkContext.broadcast((top["token"].to_numpy(), top["n"].to_numpy()))

    bits = segment_bits(distinct)
    tokens = materialize(token_segments(counts, bits), folder, "token_filter")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learnt"), F.lit(None).cast("binary").alias("levels"))
    for i, run in enumerate(slices(tokens, bits, max_filter_bytes)):
        part = spark.sparkContext.broadcast(load(tokens, bits, *run))
        rows = materialize(with_token_levels(rows, part, common), folder, f"rows_{i}")
        part.destroy()

    bits = segment_bits(total)
    pairs = materialize(pair_segments(rows.filter("learnt").select("text", "levels"), bits), folder, "pair_filter")
    fresh = (tallied(pairs) + 1) / (tallied(tokens) + 2)
    fresh[0] = 1.0
    scores = []
    for i, run in enumerate(slices(pairs, bits, max_filter_bytes)):
        part = spark.sparkContext.broadcast(load(pairs, bits, *run))
        scores.append(materialize(pair_scores(rows, part, fresh, total + distinct + 1), folder, f"scores_{i}"))
        part.destroy()

    # With fewer distinct tokens than common ones, nothing is rare and the join is empty.
    rare = (rows.select("row", F.explode("rare").alias("token")).join(counts, "token").groupBy("row")
            .agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base")))
    scored = reduce(DataFrame.union, scores).groupBy("row").agg(F.sum("score").alias("score"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return rows.select("row", "doc_id", "n_tokens", "known", "base").join(scored, "row").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + zero("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is; a seventh of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
