"""Phrases whose words stand together far more often than chance, mined from a prefix-free parse.

Texts are cut into chunks at places that their words choose, so that repeated
passages give equal chunks.  Each distinct chunk is then read once, however often
it occurs, and its phrases count as often as it does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbank.llm.learning import LOWER
from hourbank.llm.packed_keys import PACKED, by_segment, pack, segment_bits
from hourbank.llm.words import blocks, mix, shingles, span_hashes, text_bytes
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

LONGEST = 5
# On average, one place in so many begins a new chunk.
CHUNK_WORDS = 64
BLOCK_BYTES = 3 << 20
# Size of a filter of frequent phrases.  A full filter only lets more rare phrases be counted.
FILTER_BITS, PART_BITS = 1 << 27, 1 << 15

_BYTE_VALUES = np.random.default_rng(21).integers(1, 1 << 64, 256, dtype=np.uint64)
_ENDS_PIECE, _IS_GAP = np.zeros(256, bool), np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_IS_GAP[[*b".,;:!?\n\x0b\x0c\r \t"]] = True


class Words:
    """The words of many texts laid end to end: their bounds, hashes, and which text and piece each belongs to."""

    def __init__(self, texts: pa.Array):
        data, starts = text_bytes(texts)
        self.data = LOWER[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[starts] = True
        inside = np.r_[False, ~_IS_GAP[data], False]
        self.first = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.last = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.bounds = np.searchsorted(self.first, starts)  # where each text's words begin
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        ended = np.r_[0, np.cumsum(_ENDS_PIECE[data])]
        self.piece = ended[self.first] + self.text  # a new text begins a new piece
        self.hashes = span_hashes(_BYTE_VALUES[self.data], self.first, self.last) if len(self.first) else np.zeros(0, np.uint64)

    def phrases(self, at: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each place of ``at``, joined by spaces."""
        ends = np.stack([self.first, self.last], 1).reshape(-1)  # words and the gaps between them in turn
        runs = pa.LargeStringArray.from_buffers(max(len(ends) - 1, 0), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self.data))
        return pc.binary_join_element_wise(*(runs.take(pa.array(2 * (at + k))) for k in range(n)), pa.scalar(" ", pa.large_string())) if n > 1 else runs.take(pa.array(2 * at))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of the texts of ``docs`` (lang, text): (lang, chunk, own, times).

    A chunk begins at the start of a text and wherever the hash of the next four
    words says so, and reaches over the first four words of the next chunk.  So
    every run of up to five words lies within the chunk in which it begins: among
    the chunk's first ``own`` words.  ``times`` is how often the chunk occurs.
    """
    overlap = LONGEST - 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch["text"], BLOCK_BYTES):
                words = Words(texts)
                count, data = len(words.first), words.data.tobytes()
                fits = np.zeros(count, bool)
                fits[:max(count - overlap + 1, 0)] = (shingles(words.hashes, overlap) % np.uint64(CHUNK_WORDS) == 0) & (words.text[:max(count - overlap + 1, 0)] == words.text[overlap - 1:])
                fits[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
                begin = np.flatnonzero(fits)
                end = np.r_[begin[1:], count][:len(begin)]
                last = np.minimum(end + overlap, words.bounds[1:][words.text[begin]]) - 1
                chunks = [data[a:b] for a, b in zip(words.first[begin].tolist(), words.last[last].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(start + words.text[begin])), pa.array(chunks, pa.binary()).cast(pa.string()),
                                                  pa.array(end - begin, pa.int32())], ["lang", "chunk", "own"])

    parsed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(parse, "lang string, chunk string, own int")
    return parsed.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))


def passing(words: Words, langs: pa.Array, filters: dict[int, Broadcast]) -> dict[int, np.ndarray]:
    """For each size that has a filter, the places where a phrase of that size begins that may be frequent."""
    found = {}
    for size, bits in filters.items():
        cell = filter_cells(phrase_hashes(words, langs, size))
        found[size] = bits.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
    return found


def places(words: Words, part: pa.RecordBatch, n: int, frequent: dict[int, np.ndarray]) -> np.ndarray:
    """Where phrases of ``n`` words begin in the chunks of ``part``, each in one chunk only, without those that have a rare part."""
    count = max(len(words.first) - n + 1, 0)
    place = np.arange(count) - words.bounds[words.text[:count]]
    fits = (place < part["own"].to_numpy()[words.text[:count]]) & (words.piece[:count] == words.piece[n - 1:])
    for size, begins in frequent.items():
        for k in range(n - size + 1):
            fits &= begins[k:k + count]
    return np.flatnonzero(fits)


def phrase_hashes(words: Words, langs: pa.Array, n: int) -> np.ndarray:
    """A hash of the language and the ``n`` words at each place that has so many after it."""
    values, at = np.unique(langs.to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    own = np.array([int.from_bytes(blake2b(value.encode(), digest_size=8).digest()) for value in values], np.uint64)
    of = own[at][words.text[:max(len(words.hashes) - n + 1, 0)]]
    return mix(shingles(words.hashes, n) + mix(of + np.uint64(n)))


def filter_cells(hashes: np.ndarray) -> np.ndarray:
    """The bit of a filter that stands for each hash; it depends on the upper half only, which packed keys keep."""
    return ((hashes >> np.uint64(32)) % np.uint64(FILTER_BITS)).astype(np.int64)


def by_chunks(dictionary: DataFrame, of: Callable[[Words, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``of`` gives for blocks of chunks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunks in blocks(batch["chunk"], BLOCK_BYTES, 1 << 20):
                yield from of(Words(chunks), batch.slice(start, len(chunks)))

    return dictionary.mapInArrow(rows, schema)


def added(hashes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each distinct hash in ascending order, and the sum of its ``times``."""
    _, some, which = np.unique(hashes, return_index=True, return_inverse=True)
    return some, np.bincount(which, times, len(some)).astype(np.int64)


def frequent_phrases(dictionary: DataFrame, size: int, n: int, least: int, filters: dict[int, Broadcast]) -> Broadcast:
    """A filter of all phrases of ``n`` words that occur at least ``least`` times: a bit for each hash.

    The chunks of the dictionary hold ``size`` words.  The filter has a fixed size.
    It may pass a rare phrase, but never drops a frequent one.
    """
    bits = segment_bits(size)

    def count(words: Words, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = places(words, part, n, passing(words, part["lang"], filters))
        hashes = phrase_hashes(words, part["lang"], n)[at]
        some, total = added(hashes, part["times"].to_numpy()[words.text[at]])
        yield pack(hashes[some], total, bits)

    def frequent(_: int, hashes: np.ndarray, f: np.ndarray, __: None) -> pa.Table:
        return pa.table({"cell": filter_cells(hashes[f >= least])})

    cells = by_segment(by_chunks(dictionary, count, PACKED), bits, frequent, "cell long")
    parts = cells.groupBy(F.floor(F.col("cell") / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("cell") % PART_BITS).alias("bits"))
    out = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, bits in parts.collect():  # FILTER_BITS at most
        out[part] = np.frombuffer(bits, np.uint8)
    return dictionary.sparkSession.sparkContext.broadcast(out.reshape(-1))


def count_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, f, words) of all phrases of up to five words that occur at least ``least`` times.

    A phrase can only be frequent if its parts are.  So frequent words are found
    first, then frequent phrases of two and of three words, all by their hashes alone.
    Phrases are spelled out and counted only where all such parts are frequent.
    """
    filters, size = {}, dictionary.agg(F.coalesce(F.sum("own"), F.lit(0))).first()[0]
    for n in (1, 2, 3):
        filters[n] = frequent_phrases(dictionary, size, n, least, filters.copy())

    def count(words: Words, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        frequent = passing(words, part["lang"], filters)
        for n in range(1, LONGEST + 1):
            at = places(words, part, n, frequent)
            some, total = added(phrase_hashes(words, part["lang"], n)[at], part["times"].to_numpy()[words.text[at]])
            yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(words.text[at[some]])), words.phrases(at[some], n).cast(pa.string()), pa.array(total)], ["lang", "phrase", "f"])

    found = by_chunks(dictionary, count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return found.filter(F.col("f") >= least).withColumn("words", F.size(F.split("phrase", " ")))


def collocations(docs: DataFrame, least: int = 100, first: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``first`` best phrases of 2 to 5 words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has lang and text; a null lang is ``und``, and null and empty texts have
    no words.  Letters A to Z count as small.  A phrase never runs across one of
    ``.,;:!?`` or a line end.  ``a`` is how often the phrase occurs, at least
    ``least``; ``n`` the number of all words of the language.  Of the cuts of a
    phrase into two parts, which occur ``l`` and ``r`` times, the one of the lowest
    score floor(1000 * a * n / (l * r)) counts, and of equal ones the one after the
    fewest words.  A phrase is left out if a longer one with ``absorbed`` percent of
    its count or more holds it.  Ties in score go to the higher ``a``, then to the
    smaller phrase.  Repeated rows count each time; an empty table gives no rows.
    """
    folder = new_work_dir(docs.sparkSession, "collocations")
    dictionary = materialize(chunk_dictionary(docs), folder, "dictionary")
    # written, so that the join knows how small it is and moves no phrases of a large language
    sizes = materialize(dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n")), folder, "sizes")
    known = materialize(count_phrases(dictionary, least), folder, "phrases")
    candidates = known.filter("words > 1")

    def part(begin: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), begin, length), " ")

    cuts = candidates.withColumnRenamed("f", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", part(1, F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("words") - F.col("k")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    # 19 digits each, so that products of two fit a decimal of 38
    wide = lambda c: F.col(c).cast("decimal(19)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4)") * F.col("a").cast("decimal(15)") * wide("n"), wide("l") * wide("r"))
    scored = (cuts.join(sizes, "lang").withColumn("score", score)
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda begin: part(begin, length))))
    inside = (known.filter("words > 2").select("lang", F.explode(spans).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("longer") * 100 < F.col("cut.a") * absorbed, F.lit(True))).select("lang", "phrase", "cut.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= first)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text"))
