"""Byte-level BPE encoding and decoding.

Spark splits the texts into words by the tokenizer's pattern.  A word starts as its
single bytes; then the neighbours whose union has the lowest rank merge, until none
has a rank.  Each task merges all distinct words of a batch side by side.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import json
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.words import text_bytes

# How the .tiktoken vocabularies split a text into words, with Unicode's meaning of white space.
PATTERN = r"""(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bits that hold a rank; the bits above hold the left token of a pair.
RANK_BITS = 20
NO_RANK = 1 << RANK_BITS
WINDOW = 1024
# A step of the common merge passes over all bytes of its words, so longer words are merged alone.
LONG_WORD = 64
BLOCK_WORDS = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a .tiktoken file and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Which token two tokens become, as (cells, begins): cell begins[left] + right holds left and the new token's rank.

    A table of all pairs would be nearly empty.  So the rows of all left tokens are
    laid over each other, each shifted to where its cells are free.
    """
    rows = defaultdict(list)
    for token, rank in ranks.items():
        for k in range(1, len(token)):
            if token[:k] in ranks and token[k:] in ranks:
                rows[ranks[token[:k]]].append((ranks[token[k:]], rank))
    width = max(ranks.values(), default=0) + 1
    cells, begins = np.full(2 * width + 2 * sum(map(len, rows.values())) + WINDOW, -1), np.zeros(width, np.int64)
    spread = np.random.default_rng(6)  # trying from anywhere finds room sooner than filling up from the front
    for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
        right, new = np.array(row).T
        for tries in itertools.count():
            if tries % 100 == 99:
                cells = np.append(cells, np.full(len(cells) // 4, -1))
            free = spread.integers(0, len(cells) - width - WINDOW) + np.arange(WINDOW)
            for column in right:
                free = free[cells[free + column] < 0]
                if not len(free):
                    break
            else:
                break
        begins[left] = free[0]
        cells[free[0] + right] = left << RANK_BITS | new
    return cells, begins


def merge_words(data: np.ndarray, starts: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many words laid end to end, and how many each word has.

    ``tables`` are those of ``merge_table`` and the rank of each single byte.  A step
    joins the leftmost pair of lowest rank in every word that still has one.
    """
    cells, begins, single = tables
    parts, sizes, words = single[data], np.diff(starts), np.arange(len(starts) - 1)
    counts, done = np.zeros(len(words), np.int64), [(words[:0], parts[:0])]
    while len(words):
        ends = np.cumsum(sizes)
        # a cell of another left token differs in the upper bits, so it counts as no rank
        found = (cells[begins[parts[:-1]] + parts[1:]] ^ parts[:-1] << RANK_BITS).view(np.uint64)
        keys = np.minimum(np.append(found, NO_RANK), NO_RANK).astype(np.int64)
        keys[ends - 1] = NO_RANK
        least = np.minimum.reduceat(keys << 32 | np.arange(len(keys)), ends - sizes)
        merges = least >> 32 < NO_RANK
        at = least[merges] & 0xFFFFFFFF
        parts[at] = keys[at]
        going = np.repeat(merges, sizes)
        counts[words[~merges]] = sizes[~merges]
        done.append((np.repeat(words[~merges], sizes[~merges]), parts[~going]))
        going[at + 1] = False
        parts, sizes, words = parts[going], sizes[merges] - 1, words[merges]
    owner, ids = map(np.concatenate, zip(*done))
    return ids[np.argsort(owner, kind="stable")], counts


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word.  All pairs wait in a heap, so the time hardly grows faster than the word."""
    after, before, pairs = list(range(1, len(word) + 1)), list(range(-1, len(word))), []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < len(word) and word[left:after[right]] in ranks:
            heapq.heappush(pairs, (ranks[word[left:after[right]]], left, right, after[right]))

    for right in range(1, len(word)):
        offer(right - 1, right)
    while pairs:
        _, left, right, end = heapq.heappop(pairs)
        if after[left] == right and after[right] == end:  # both parts are still as they were
            after[left], after[right], before[end] = end, -1, left
            offer(before[left], left)
            offer(left, end)
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks.get(word[at:after[at]], 0))
        at = after[at]
    return ids


def encode_distinct(words: pa.Array, ranks: dict[bytes, int], tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each of the ``words``, one word's after another's, and how many each has."""
    tokens = pc.index_in(words.cast(pa.binary()), pa.array(list(ranks), pa.binary()))
    whole = tokens.is_valid().to_numpy(zero_copy_only=False)  # a word that is a token counts as one, even if no merges lead to it
    size = pc.binary_length(words).to_numpy(zero_copy_only=False)
    short, long = np.flatnonzero(~whole & (size <= LONG_WORD)), np.flatnonzero(~whole & (size > LONG_WORD))
    merged, counts = merge_words(*text_bytes(words.take(pa.array(short))), tables)
    alone = [merge_long_word(word.encode(), ranks) for word in words.take(pa.array(long)).to_pylist()]
    ids = np.concatenate([np.array(list(ranks.values()), np.int64)[tokens.drop_null().to_numpy()], merged, *map(np.array, alone)])
    order, sizes = np.concatenate([np.flatnonzero(whole), short, long]), np.concatenate([np.ones(whole.sum(), np.int64), counts, np.array([*map(len, alone)], np.int64)])
    place = np.argsort(order)
    return runs(ids, (np.cumsum(sizes) - sizes)[place], sizes[place]), sizes[place]


def runs(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[first:first + size]`` of every run, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to every row of ``docs``; null and empty texts have none.

    Special tokens in a text are ordinary words.  A column ``ids`` is replaced.
    """
    tables = (*merge_table(ranks), np.array([ranks.get(bytes([i]), 0) for i in range(256)]))

    def encode(texts: pa.Array) -> pa.Array:
        bounds, words = texts.offsets.to_numpy().astype(np.int64), texts.values
        ids, ends, row = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        while row < len(texts):
            last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_WORDS, "right")) - 1)
            block = words.slice(bounds[row], bounds[last] - bounds[row]).dictionary_encode()
            own, counts = encode_distinct(block.dictionary, ranks, tables)
            word = block.indices.to_numpy()
            sizes = counts[word]
            ids.append(runs(own.astype(np.int32), (np.cumsum(counts) - counts)[word], sizes))
            ends.append(ends[-1][-1] + np.append(0, np.cumsum(sizes))[bounds[row + 1:last + 1] - bounds[row]])
            row = last
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids)))

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PATTERN), F.lit(0))
    return docs.withColumn("ids", F.arrow_udf(encode, "array<int>")(words))


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``ids`` stand for, one token's after another's."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for token, r in ranks.items():
        pieces[r] = token.hex()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of what they decode to."""
    ranks = read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    docs = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), ranks)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
