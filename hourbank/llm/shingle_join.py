"""Documents that share most of their word n-grams, and the groups they form.

Two documents are linked if the Jaccard similarity of their sets of shingles
reaches a threshold.  Every link is found, or its two ends are joined by others:

1. Documents with equal sets become one node.  Each node offers the rarest shingles of
   its set, so many that two linked nodes must have one of them in common.
2. Nodes that share such a shingle form tiles by size, as linked sets are of similar
   size.  A bitmap of each set bounds the overlap of a pair from above, and only
   pairs that may pass are compared shingle by shingle, as sorted arrays.
3. A shingle offered by many nodes first compares each with one node of its tile.  That ties
   copies together.  Nodes which are still apart then meet with finer bitmaps in a few of
   their largest tiles, and only pairs that may pass leave the tile: first each node's most
   similar one, then all that are still apart.  Pairs without such a tile in common are listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.components import connected_components
from hourbank.llm.words import blocks, mix, shingles, word_hashes
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

CELL_BITS = 20
FEW = 8  # nodes of a shingle that are all compared with each other at once
MEETINGS = 6  # tiles to which a node brings its finer bitmap
BLOCK_NODES = 512  # a larger tile is dealt into blocks, and each two of them meet on their own
FINE = 16  # bits for each shingle in the finer bitmaps


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the ``n``-word shingles of each text; a shorter text is one shingle."""
    words, bounds = word_hashes(texts)
    runs, sets = shingles(words, n), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sets.append(np.unique(runs[a:b - n + 1] if b - a >= n else shingles(words[a:b], b - a) if b > a else runs[:0]))
    return sets


def fingerprint(own: np.ndarray) -> int:
    return int(mix(own ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64).view(np.int64))


def cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def cell_counts(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many hashes of all rows fall into each of ``2 ** CELL_BITS`` cells: a table of fixed size, summed in slices."""
    slices = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for found in hashes(batch):
                total += np.bincount(cell(found), minlength=len(total))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array([x.tobytes() for x in np.split(total, slices)])], ["slice", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in part["counts"].to_pylist())
        return pa.table({"slice": part["slice"][:1], "counts": pa.array([total.tobytes()])})

    kind, out = "slice int, counts binary", np.zeros((slices, (1 << CELL_BITS) // slices), np.int64)
    for row in rows.mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).collect():
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)


def bitmap(own: np.ndarray, width: int = 1) -> bytes:
    """A bit for each shingle's hash, in at least ``width`` times as many bits as there are shingles and a power of two."""
    bits = np.zeros(max(64, 1 << int(width * len(own) - 1).bit_length()), bool)
    bits[(own & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_pass(size_a: int, bits_a: bytes, size_b: int, bits_b: bytes, percent: int) -> bool:
    """Whether the bitmaps leave room for enough overlap: a bit that only one set has is a shingle that the other lacks."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    while len(a) > len(b):  # the wider one folds onto the other
        a = a[:len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] | b[len(b) // 2:]
    most = min(size_a - int(np.bitwise_count(a & ~b).sum()), size_b - int(np.bitwise_count(b & ~a).sum()))
    return 100 * most >= percent * (size_a + size_b - most)


def offered(docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Each document's set as (doc_id, size, node, bits, fine, rare): its fingerprint, bitmaps and rarest shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in blocks(batch["text"]):
                out = []
                for own in shingle_sets(block, n):
                    # Any order would do that is the same everywhere; the rarest first keeps passages of many documents out.
                    rare = own[np.argsort(common[cell(own)], kind="stable")][:len(own) - -(-len(own) * percent // 100) + 1]
                    out.append((len(own), fingerprint(own), bitmap(own), bitmap(own, FINE), rare.tobytes()))
                columns = zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(block)), *(pa.array(c, k) for c, k in columns)],
                                                 ["doc_id", "size", "node", "bits", "fine", "rare"])

    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, size long, node long, bits binary, fine binary, rare binary")


def shared_shingles(sets: DataFrame, segments: int) -> DataFrame:
    """The offered shingles that several nodes share: (shingle, nodes, sizes), nodes by size."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch["node"].to_numpy(), return_index=True)  # copies offer the same
            rare = [np.frombuffer(batch["rare"][int(i)].as_py(), np.uint64) for i in first]
            counts = [len(x) for x in rare]
            if not sum(counts):
                continue
            table = np.stack([np.concatenate(rare), *(np.repeat(batch[c].to_numpy()[first], counts).astype(np.uint64) for c in ("node", "size"))])
            part = table[0] % np.uint64(segments)
            order = np.argsort(part, kind="stable")
            cut = np.searchsorted(part[order], np.arange(segments + 1).astype(np.uint64))
            spans = [(s, a, b) for s, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _, _ in spans], pa.int32()), *(pa.array([x[order[a:b]].tobytes() for _, a, b in spans]) for x in (table[0], table[1], table[2].astype(np.uint32)))],
                ["segment", "shingles", "nodes", "sizes"])

    def meet(part: pa.Table) -> pa.Table:
        shingle, node, size = (np.frombuffer(b"".join(part[c].to_pylist()), k) for c, k in (("shingles", np.uint64), ("nodes", np.int64), ("sizes", np.uint32)))
        order = np.lexsort((node, size, shingle))
        shingle, node, size = shingle[order], node[order], size[order]
        new = np.append(True, (np.diff(shingle) != 0) | (np.diff(node) != 0))
        shingle, node, size = shingle[new], node[new], size[new]
        first = np.flatnonzero(np.append(True, np.diff(shingle) != 0))
        length = np.diff(np.append(first, len(shingle)))
        several = np.repeat(length > 1, length)
        ends = pa.array(np.concatenate([[0], np.cumsum(length[length > 1])]), pa.int32())
        return pa.table({"shingle": pa.array(shingle[first[length > 1]].view(np.int64)), "nodes": pa.ListArray.from_arrays(ends, pa.array(node[several])),
                         "sizes": pa.ListArray.from_arrays(ends, pa.array(size[several].astype(np.int64)))})

    return (sets.filter("size > 0").select("node", "size", "rare").mapInArrow(send, "segment int, shingles binary, nodes binary, sizes binary")
            .groupBy("segment").applyInArrow(meet, "shingle long, nodes array<long>, sizes array<long>"))


def first_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) to compare first: all of a shingle with few nodes, else each node with the smallest of its tile."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size = (batch[c].flatten().to_numpy() for c in ("nodes", "sizes"))
            length = batch["nodes"].value_lengths().to_numpy()
            rank = np.arange(len(node)) - np.repeat(np.cumsum(length) - length, length)
            few = np.repeat(length <= FEW, length)
            found = []
            for gap in range(1, FEW):
                at = np.flatnonzero(few & (rank >= gap))
                found.append(np.stack([at - gap, at]))
            tile = np.floor(np.log(size) / np.log(100 / percent)).astype(np.int64)
            opens = np.append(True, (np.diff(tile) != 0) | (rank[1:] == 0))[:len(tile)]
            hub = np.maximum.accumulate(np.where(opens, np.arange(len(tile)), 0))
            at = np.flatnonzero(~few & ~opens)
            a, b = np.concatenate([*found, np.stack([hub[at], at])], axis=1)
            near = 100 * size[a] >= percent * size[b]
            distinct = np.unique(np.sort(np.stack([node[a[near]], node[b[near]]], 1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(distinct[:, 0]), pa.array(distinct[:, 1])], ["a", "b"])

    return shared.select("nodes", "sizes").mapInArrow(pairs, "a long, b long").distinct()


def crowds(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The shingles with many nodes that links have not all joined: (shingle, members), each member with its size, node and root."""
    members = shared.filter(F.size("nodes") > FEW).select("shingle", F.explode(F.arrays_zip("nodes", "sizes")).alias("m")).select(
        "shingle", F.col("m.nodes").alias("of"), F.col("m.sizes").alias("size"))
    rooted = members.join(roots, F.col("of") == F.col("node"), "left").select("shingle", "size", F.col("of").alias("node"), F.coalesce("root", "of").alias("root"))
    several = rooted.groupBy("shingle").agg(F.collect_list(F.struct("size", "node", "root")).alias("members"), F.min("root").alias("r"), F.max("root").alias("s"))
    return several.filter("r != s").select("shingle", "members")


def meetings(crowded: DataFrame) -> DataFrame:
    """The largest crowds of every node: (node, size, root, tiles), in an order that is the same for all nodes."""
    member = crowded.select(F.struct((-F.size("members")).alias("order"), "shingle").alias("tile"), F.explode("members").alias("m")).select("tile", "m.*")
    return member.groupBy("node").agg(F.first("size").alias("size"), F.first("root").alias("root"),
                                      F.slice(F.array_sort(F.collect_list("tile")), 1, MEETINGS).alias("tiles"))


class Apart:
    """Finds the members of a tile that one of them has yet to be compared with.

    Members are sorted by size.  Two of the same root or with a tile in common in ``tiles`` are left out.
    """

    def __init__(self, size: np.ndarray, root: np.ndarray, tiles: list[list[int]], percent: int):
        self.root, self.tiles = root, tiles
        self.upto = np.searchsorted(size, size * 100 // percent, "right")
        flat = np.array([t for own in tiles for t in own], np.int64)
        order = np.argsort(flat, kind="stable")
        names, first = np.unique(flat[order], return_index=True)
        holders = np.repeat(np.arange(len(tiles)), [len(own) for own in tiles])[order]
        self.holders = dict(zip(names.tolist(), np.split(holders, first[1:]), strict=False))

    def after(self, i: int) -> np.ndarray:
        """Those after member ``i``."""
        done = self.root == self.root[i]
        for tile in self.tiles[i]:
            done[self.holders[tile]] = True
        return i + 1 + np.flatnonzero(~done[i + 1:self.upto[i]])


def pairs_met(met: DataFrame, sets: DataFrame, nodes: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """The pairs (a, b) that meet in a tile and may pass by their finer bitmaps; with ``nearest``, only each node's most similar one."""

    def folded(bits: bytes, length: int) -> np.ndarray:
        return np.bitwise_or.reduce(np.frombuffer(bits, np.uint64).reshape(-1, length), axis=0)

    def compared(part: pa.Table) -> pa.Table:
        part = part.sort_by([("size", "ascending"), ("node", "ascending")])
        size, node, root, block = (part[c].to_numpy() for c in ("size", "node", "root", "block"))
        tile, bits = part["tile"][0].as_py(), part["fine"].to_pylist()
        earlier = [own[:own.index(tile)] for own in part["tiles"].to_pylist()]  # a pair is compared in the first tile of both
        apart, lengths, found = Apart(size, root, earlier, percent), np.array([len(x) // 8 for x in bits]), [np.zeros((0, 2), np.int64)]
        two_blocks, start, table = part["left"][0] != part["right"][0], 0, None
        for i in range(len(node)):
            if table is None or lengths[i] != table.shape[1]:  # larger sets have longer bitmaps, which fold onto this one's length
                start, table = i, np.stack([folded(x, lengths[i]) for x in bits[i:]])
            j = apart.after(i)
            j = j[block[j] != block[i]] if two_blocks else j
            own, other = table[i - start], table[j - start]
            most = np.minimum(size[i] - np.bitwise_count(own & ~other).sum(1, dtype=np.int64), size[j] - np.bitwise_count(other & ~own).sum(1, dtype=np.int64))
            either = size[i] + size[j] - most
            best = np.argsort(-most / either, kind="stable")[:1 if nearest else None]
            j = j[best[100 * most[best] >= percent * either[best]]]
            found.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])], 1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    # One document stands for all with the same set.
    fine = met.join(nodes.select("node", "doc_id"), "node").join(sets.select("node", "doc_id", "fine"), ["node", "doc_id"])
    at = fine.select("node", "size", "root", "fine", F.col("tiles.shingle").alias("tiles"), F.explode("tiles").alias("t"))
    dealt = at.withColumn("blocks", F.ceil(-F.col("t.order") / BLOCK_NODES)).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select("node", "size", "root", "fine", "tiles", "block", F.col("t.shingle").alias("tile"), F.least("block", "other").alias("left"),
                        F.greatest("block", "other").alias("right")).groupBy("tile", "left", "right").applyInArrow(compared, "a long, b long")


def pairs_missed(crowded: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share a crowded shingle, but no tile in which they meet."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                size, node, root = (members.values.field(c).to_numpy() for c in ("size", "node", "root"))
                order = np.lexsort((node, size))
                size, node, root, tiles = size[order], node[order], root[order], members.values.field("tiles").take(pa.array(order)).to_pylist()
                apart = Apart(size, root, tiles, percent)
                for i in range(len(node)):
                    other = apart.after(i)
                    if len(other):
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[i], node[other])), pa.array(np.maximum(node[i], node[other]))], ["a", "b"])

    member = crowded.select("shingle", F.explode("members.node").alias("node")).join(met.withColumn("tiles", F.col("tiles.shingle")), "node")
    return member.groupBy("shingle").agg(F.collect_list(F.struct("size", "node", "root", "tiles")).alias("members")).select("members").mapInArrow(pairs, "a long, b long")


def links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int, folder: str) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough: by bitmap first, then by comparing the sets."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("size_a", "bits_a", "size_b", "bits_b")]
            keep = pa.array([may_pass(*x, percent) for x in zip(*columns, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda table, end, *names: table.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in names])
    near = pairs.join(side(nodes, "a", "size", "bits"), "a").join(side(nodes, "b", "size", "bits"), "b")
    near = materialize(near.select("a", "b", "size_a", "bits_a", "size_b", "bits_b").mapInArrow(bounded, "a long, b long"), folder, "near")
    wanted = cell_counts(near, lambda batch: (mix(batch[c].to_numpy().view(np.uint64)) for c in ("a", "b"))) > 0

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"]):
                own = {fingerprint(x): x for x in shingle_sets(block, n)}
                some = [x for x in own if wanted[cell(mix(np.array([x]).view(np.uint64)))[0]]]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([own[x].tobytes() for x in some], pa.binary())], ["node", "set"])

    # Only documents that may be in a pair send their sets; each pair then meets both of its own.
    found = docs.mapInArrow(sets, "node long, set binary").groupBy("node").agg(F.first("set").alias("set"))
    found = materialize(found, folder, "sets")
    return near.join(side(found, "a", "set"), "a").join(side(found, "b", "set"), "b").select("a", "b", "set_a", "set_b").mapInArrow(compared, "a long, b long")


def join_by_shingles(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Groups of similar documents: (doc_id, n_shingles, component_id), a row for each row of ``docs`` (doc_id, text).

    Words are in small letters.  Two documents are linked if their sets of
    ``n``-word shingles share at least ``percent`` per cent of their union.
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  A text with fewer words is one shingle.  Texts that are null or without
    words have no shingles and no links.  Sets are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    folder = new_work_dir(docs.sparkSession, "shingles")
    words = lambda batch: (shingles(word_hashes(block)[0], n) for _, block in blocks(batch["text"]))
    sets = materialize(offered(docs, n, percent, cell_counts(docs, words)), folder, "offered")
    nodes = materialize(sets.filter("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bits").alias("bits")), folder, "nodes")
    offers = sets.agg(F.coalesce(F.sum(F.octet_length("rare")), F.lit(0)) / 8).first()[0]
    shared = materialize(shared_shingles(sets, max(16, int(offers // 1_000_000))), folder, "shared")
    linked = materialize(links(first_pairs(shared, percent), nodes, docs, n, percent, f"{folder}/first"), folder, "links")
    for step in ("nearest", "all"):
        crowded = materialize(crowds(shared, connected_components(linked)), f"{folder}/{step}", "crowds")
        if crowded.isEmpty():
            break
        met = materialize(meetings(crowded), f"{folder}/{step}", "meetings")
        apart = pairs_met(met, sets, nodes, percent, step == "nearest")
        if step == "all":
            apart = apart.union(pairs_missed(crowded, met, percent))
        apart = materialize(apart.distinct(), f"{folder}/{step}", "apart")
        linked = linked.union(materialize(links(apart, nodes, docs, n, percent, f"{folder}/{step}"), f"{folder}/{step}", "links"))
    roots = connected_components(linked)
    rooted = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    member = materialize(rooted.join(least, "root").select("node", "component_id"), folder, "members")
    return sets.select("doc_id", "size", "node").join(member, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return join_by_shingles(spark.read.parquet(f"{sf_dir}/documents.parquet"))
