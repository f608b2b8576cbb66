"""Token ids of documents as equal-length sequences in Arrow files.

Documents are encoded in the order of their ids, each followed by an end token,
and laid end to end.  A file holds one run of documents, cut into sequences of
equal length: a column of ids and a column of masks, both fixed-size lists.  The
last sequence of a file is padded, and its mask is false there.  Fixed sizes mean
that sequence ``i`` is found by its number alone, and a reader that maps the file
into memory gets it without a copy.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourbank.llm.files import located, new_file
from hourbank.llm.words import blocks, span_hashes, text_bytes
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

_BYTE_VALUES = np.random.default_rng(8).integers(1, 1 << 64, 256, dtype=np.uint64)
_SPACE, _LETTER, _MARK = (np.array([x in own for x in range(256)]) for own in (
    b"\t\n\v\f\r ", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


PLACES = "doc_id long, file string, first long, n_tokens long"


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bytes at which a text can be cut without changing its ids, for texts laid end to end.

    A byte-level tokenizer splits a text into words before it merges bytes.  A word
    never holds white space after something else, nor a punctuation mark after a letter.
    """
    closed = ~_SPACE[data]
    closed[1:] &= data[:-1] != 0xC2  # characters of these lead bytes may be white space too: no cut behind them
    closed[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    begins = np.zeros(len(data), bool)
    begins[1:] = closed[:-1] & _SPACE[data[1:]] | _LETTER[data[:-1]] & _MARK[data[1:]]
    begins[starts[:-1][starts[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


class WordIds:
    """Ids of texts, where each distinct word is encoded once.

    ``max_words`` bounds the words kept; beyond it they are forgotten and met anew.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, max_words: int = 1_000_000):
        self.tokenizer, self.end_id, self.max_words = tokenizer, end_id, max_words
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known words, ascending
        self.firsts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where their ids are in ``ids``
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, all in one call; ``hashes`` are theirs, ascending."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        at = np.searchsorted(self.hashes, hashes)
        self.firsts = np.insert(self.firsts, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end tokens included, and the number of ids of each text."""
        if len(self.hashes) > self.max_words:
            self._forget()
        data, starts = text_bytes(texts)
        first = piece_starts(data, starts)
        last = np.append(first[1:], len(data))
        words = pa.array(span_hashes(_BYTE_VALUES[data], first, last) if len(data) else np.zeros(0, np.uint64)).dictionary_encode()
        hashes, which = words.dictionary.to_numpy(), words.indices.to_numpy()
        sample = np.zeros(len(hashes), np.int64)
        sample[which] = np.arange(len(which))  # any place where the word stands
        order = np.argsort(hashes)
        ascending = hashes[order]  # sorted ones are looked up faster
        new = order[np.searchsorted(self.hashes, ascending) == np.searchsorted(self.hashes, ascending, "right")]
        if len(new):
            plain = data.tobytes()
            self._learn(hashes[new], [plain[a:b].decode() for a, b in zip(first[sample[new]].tolist(), last[sample[new]].tolist(), strict=True)])
        known = np.zeros(len(hashes), np.int64)
        known[order] = np.searchsorted(self.hashes, ascending)
        at = known[which]
        lengths = self.counts[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.firsts[at] - upto[:-1], lengths) + np.arange(upto[-1])]
        bounds = upto[np.searchsorted(first, starts)]
        return np.insert(ids, bounds[1:], self.end_id), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def shared_word_ids(tokenizer_json: str, end_id: int) -> WordIds:
    """The encoder of this Python process, which later tasks use with all words that earlier ones met."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # in a text, their names are ordinary words
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordIds(tokenizer, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) into files below ``folder``; return (doc_id, file, first, n_tokens, start).

    ``first`` is a document's first id in its file, ``start`` in all files, in
    ascending order of doc_id with null first.  Rows with the same id are all
    written, side by side.  Null and empty texts consist of the end token.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = shared_word_ids(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
        kind = pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
        uri, out, writer, rest, written = None, None, None, np.zeros(0, np.uint32), 0

        def sequences(ids: np.ndarray) -> None:
            padded = np.zeros(-(-len(ids) // length) * length, np.uint32)
            padded[:len(ids)] = ids
            columns = (pa.array(padded.astype(kind.to_pandas_dtype())), pa.array(np.arange(len(padded)) < len(ids)))
            writer.write_batch(pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(c, length) for c in columns], schema=schema))

        for batch in batches:
            for at, block in blocks(batch["text"]):
                if writer is None:
                    uri, out = new_file(folder, ".arrow")
                    writer = pa.ipc.new_file(out, schema)
                ids, counts = encoder.encode(block)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(block)), pa.array([uri] * len(block)), pa.array(written + np.cumsum(counts) - counts), pa.array(counts)],
                    ["doc_id", "file", "first", "n_tokens"])
                written += len(ids)
                rest = np.concatenate([rest, ids])
                if whole := len(rest) // length * length:
                    sequences(rest[:whole])
                    rest = rest[whole:]
        if writer is not None:
            if len(rest):
                sequences(rest)
            writer.close()
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    places = materialize(ordered.mapInArrow(write, PLACES), folder, "places")
    before = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    files = places.groupBy("file").agg(F.min("doc_id").alias("least"), F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row per file
    return places.join(files, "file").select(*places.columns, (F.col("before") + F.col("first")).alias("start"))


def token_checksums(places: DataFrame) -> DataFrame:
    """Read the documents that ``places`` names from their files; add the CRC-32 of their ids as 32-bit little-endian numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file, at, held = None, None, -1, None
        for batch in batches:
            sums = []
            for uri, first, count in zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens")), strict=True):
                if uri != opened:
                    store, path = located(uri)
                    file, opened, at = pa.ipc.open_file(store.open_input_file(path)), uri, -1
                    ends = np.cumsum([file.get_batch(i).num_rows for i in range(file.num_record_batches)]) * file.schema.field("ids").type.list_size
                crc = 0
                while count:
                    n = int(np.searchsorted(ends, first, "right"))
                    if n != at:
                        at, held = n, file.get_batch(n)["ids"].flatten().to_numpy()
                    offset = first - (int(ends[n]) - len(held))
                    part = held[offset:offset + count]
                    crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                    first, count = first + len(part), count - len(part)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return places.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, then list what the files hold for each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return token_checksums(write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer, end_id))
