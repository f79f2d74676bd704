"""Group documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Candidates come from PartEnum signatures. Sets that similar differ in at most
a seventh of their sizes' sum. So if all possible shingles are dealt into more
parts than that, some parts hold the same shingles in both sets, and a hash of
such a part is a signature that both share. Sets are compared within bands of
size, which fix the number of parts.

Equal sets are one node throughout. All nodes with one signature gather at the
least of them, their home. Copies of a text share many signatures but have few
homes, so each node travels to a few places, not to one for each signature. A
small outline of each set rules out most pairs there without ever losing a
similar one. Whole sets follow only for the nodes that are left, and each home
returns just the links that join nodes not joined there before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import END, mix, slices, small_batches, split_words

SHINGLE = 5  # words
BLOCK = 512  # nodes; a home with more of them is compared as pairs of blocks
BLOCK_SHINGLES = 4_000_000  # in all sets of a block, about
BUCKET_SHINGLES = 8_000_000  # in all documents, for each bucket of signatures
SEEDS = np.random.default_rng(9).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; fewer words are one shingle, no words none."""
    for a, b in slices([len(t or "") for t in texts], 500_000):
        words = split_words(texts[a:b])
        ends = np.flatnonzero(words.data[words.starts] == END[0])
        hashes = words.hashes
        rolled = np.zeros(max(0, len(hashes) - SHINGLE + 1), np.uint64)
        for seed, i in zip(SEEDS, range(SHINGLE)):
            rolled += hashes[i:i + len(rolled)] * seed
        rolled = mix(rolled)
        start = 0
        for end in ends.tolist():
            n = end - start
            if n >= SHINGLE:
                yield np.unique(rolled[start:end - SHINGLE + 1])
            else:
                yield mix((hashes[start:end] * SEEDS[:n]).sum(keepdims=True) + np.uint64(n))[:n]
            start = end + 1


def digest_of(shingles: np.ndarray) -> int:
    """One number for the set; 0 for the empty one."""
    if not len(shingles):
        return 0
    return int(mix(mix(shingles ^ SEEDS[0]).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64)) or 1


def outline_of(shingles: np.ndarray) -> bytes:
    """Whether each part of all hashes has an odd number of the set's shingles, a bit each.

    There are as many parts as shingles or up to twice as many, a power of two from 256 to 65,536.
    """
    parts = 1 << min(16, max(8, len(shingles).bit_length()))
    odd = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


class Outlines:
    """Outlines of several sets, by rising size, and which of them can belong to similar sets.

    Each part that is odd in one of two sets only stands for a shingle that only
    one has, and similar sets have at most a seventh of their sizes' sum of these.
    """

    def __init__(self, sizes: np.ndarray, outlines: list[bytes]) -> None:
        self.sizes = sizes
        self.stops = np.searchsorted(3 * sizes, 4 * sizes, side="right")  # larger sets can't be similar
        widths = np.array([len(o) for o in outlines])
        self.levels = {}  # for each width: the first set that has it, and the outlines from there on, the next width folded
        for width in np.unique(widths).tolist():
            first, end = np.searchsorted(widths, [width, 2 * width + 1]).tolist()
            same = int(np.searchsorted(widths, width, side="right"))
            rows = np.frombuffer(b"".join(outlines[first:same]), np.uint64).reshape(-1, width // 8)
            if end > same:
                twice = np.frombuffer(b"".join(outlines[same:end]), np.uint64).reshape(-1, 2, width // 8)
                rows = np.concatenate([rows, twice[:, 0] ^ twice[:, 1]])
            self.levels[width] = first, rows
        self.widths = widths

    def partners(self, i: int) -> np.ndarray:
        """Numbers of the later sets that may be similar to set ``i``."""
        first, rows = self.levels[int(self.widths[i])]
        differ = np.bitwise_count(rows[i + 1 - first:self.stops[i] - first] ^ rows[i - first]).sum(axis=1, dtype=np.int64)
        return i + 1 + np.flatnonzero(7 * differ <= self.sizes[i] + self.sizes[i + 1:self.stops[i]])


def signatures(shingles: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set: any set with a similarity of 0.75 or more shares at least one.

    A set of n goes to the size bands of all partners that aren't smaller, and
    of itself. Of the parts that aren't empty, the first k + 1 are enough if k
    may differ. A set with too few of them also uses other ways to deal out the
    parts, and in the end its single shingles.
    """
    n, found = len(shingles), []
    for band in range(int(math.log2(n)), int(math.log2(4 * n // 3)) + 1):
        top = (2 << band) - 1  # the largest size in the band
        parts = 1 if 2 * top < 7 else max(2 * top // 7 + 1, math.ceil(0.36 * top) + 1)
        k = (n + min(4 * n // 3, top)) // 7
        for seed in range(4):
            dealt = shingles if seed == 0 else np.sort(mix(shingles + np.uint64(seed)))
            part = ((dealt >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            firsts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sums = np.add.reduceat(mix(dealt + np.uint64(band)), firsts)
            found.append(mix(sums + part[firsts] * np.uint64(64) + np.uint64(seed))[:k + 1])
            if len(firsts) > k:
                break
        else:
            found.append(mix(shingles ^ np.uint64(band + 1)))
    return np.concatenate(found)


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, and ``n_shingles``, ``digest`` and ``outline`` of each document's set."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(len(s), digest_of(s), outline_of(s)) for s in shingle_sets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"),
                                              pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.int64()),
                                              pa.array([f[2] for f in found], pa.binary())],
                                             names=["doc_id", "text_hash", "n_shingles", "digest", "outline"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sets, "doc_id long, text_hash long, n_shingles long, digest long, outline binary")


def find_homes(texts: DataFrame, buckets: int) -> DataFrame:
    """``node`` and ``home``: the digest of a set, and the least digest among the sets that share a signature with it.

    Only signatures that several sets have count, and a home is its own home
    too. Any two sets that share a signature have a home in common. Signatures
    travel as packed arrays: each task sends one row for each of ``buckets``
    ranges of signatures and about a thousand documents.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            nodes = {digest_of(s): s for s in shingle_sets(batch.column("text").to_pylist()) if len(s)}
            if nodes:
                marks = [signatures(s) for s in nodes.values()]
                owner = np.repeat(np.arange(len(nodes)), [len(m) for m in marks])
                marks = np.concatenate(marks)
                digests = np.fromiter(nodes, np.int64)
                bucket = (marks % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for b in np.unique(bucket).tolist():
                    chosen = order[cuts[b]:cuts[b + 1]]
                    who, times = np.unique(owner[chosen], return_counts=True)
                    rows.append((b, marks[chosen].tobytes(), digests[who].tobytes(), times.astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["bucket", "marks", "digests", "times"])

    def gather(table: pa.Table) -> pa.Table:
        marks, digests, times = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (
            ("marks", np.uint64), ("digests", np.int64), ("times", np.uint32)))
        nodes = np.repeat(digests, times)
        order = np.lexsort((nodes, marks))
        marks, nodes = marks[order], nodes[order]
        first = np.concatenate([[True], marks[1:] != marks[:-1]])
        homes = nodes[first][np.cumsum(first) - 1]
        away = nodes != homes
        nodes, homes = np.concatenate([nodes[away], homes[away]]), np.concatenate([homes[away], homes[away]])
        order = np.lexsort((nodes, homes))
        nodes, homes = nodes[order], homes[order]
        new = np.concatenate([[True], (nodes[1:] != nodes[:-1]) | (homes[1:] != homes[:-1])])[:len(nodes)]
        return pa.table({"node": nodes[new], "home": homes[new]})

    packed = texts.mapInArrow(deal, "bucket long, marks binary, digests binary, times binary")
    return packed.groupBy("bucket").applyInArrow(gather, "node long, home long").distinct()


def meetings(members: DataFrame, folder: str) -> DataFrame:
    """The same rows with ``x`` and ``y``, so that any two nodes of a ``home`` meet under one (home, x, y).

    Homes of at most ``BLOCK`` nodes have one such group. Larger ones are cut
    into blocks, and each pair of blocks is a group.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members.groupBy("home").agg(blocks.alias("blocks")).where("blocks > 1").write.parquet(f"{folder}/large_homes")
    large = members.sparkSession.read.schema("home long, blocks int").parquet(f"{folder}/large_homes")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    dealt = members.join(large, "home", "left").withColumn(
        "own", F.coalesce(F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.lit(0))).withColumn("other", other)
    return dealt.select("home", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                        "node", "n_shingles", "outline")


def with_partners(groups: DataFrame) -> DataFrame:
    """The rows of ``meetings`` whose outline leaves at least one partner in their group."""
    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("n_shingles")
        outlines = Outlines(table["n_shingles"].to_numpy(), table["outline"].to_pylist())
        chosen = np.zeros(len(table), bool)
        for i in range(len(table)):
            partners = outlines.partners(i)
            chosen[partners] = True
            chosen[i] |= len(partners) > 0
        return table.filter(pa.array(chosen))

    return groups.groupBy("home", "x", "y").applyInArrow(choose, groups.schema)


def whole_sets(texts: DataFrame, nodes: DataFrame, max_broadcast: int = 4_000_000) -> DataFrame:
    """``node`` and ``shingles``, the packed set, of at least the given nodes, once each."""
    known = None
    if nodes.count() <= max_broadcast:  # spares the shuffle the sets that nobody needs; a join drops them in any case
        known = texts.sparkSession.sparkContext.broadcast(nodes.toArrow()["node"].to_numpy())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, sent = None if known is None else set(known.value.tolist()), {0}
        for batch in small_batches(batches):
            found = {}
            for s in shingle_sets(batch.column("text").to_pylist()):
                d = digest_of(s)
                if d not in sent and (wanted is None or d in wanted):
                    found[d] = s.tobytes()
                    sent.add(d)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(found.values(), pa.binary())],
                                             names=["node", "shingles"])

    return texts.mapInArrow(sets, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))


def joining_links(groups: DataFrame) -> DataFrame:
    """``a`` and ``b``: similar nodes of a group, only as many as it takes to join all that links connect.

    ``groups`` has the columns of ``meetings`` and ``shingles``.
    """
    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("n_shingles")
        sizes, nodes = table["n_shingles"].to_numpy(), table["node"].to_numpy()
        outlines = Outlines(sizes, table["outline"].to_pylist())
        _, shingles = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        own = np.zeros(len(shingles), bool)
        root, links = np.arange(len(nodes)), []
        for i in range(len(nodes)):
            others = outlines.partners(i)
            others = others[root[others] != root[i]]
            if len(others):
                n = sizes[others]
                firsts = np.cumsum(n) - n
                mine = shingles[starts[i]:starts[i] + sizes[i]]
                own[mine] = True
                common = np.add.reduceat(own[shingles[np.arange(n.sum()) + np.repeat(starts[others] - firsts, n)]],
                                         firsts, dtype=np.int64)
                own[mine] = False
                similar = others[100 * common >= 75 * (sizes[i] + n - common)]
                joined, once = np.unique(root[similar], return_index=True)
                links.extend((nodes[i], nodes[j]) for j in similar[once])
                root[np.isin(root, joined)] = root[i]
        return pa.table([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return groups.groupBy("home", "x", "y").applyInArrow(verify, "a long, b long")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the least node that links lead to, for all linked nodes.

    Large-star and small-star steps in turn; each round is written to ``folder``.
    """
    spark = links.sparkSession
    last = None
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    for step in range(1000):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(roots, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where(
            "u <> v").distinct()
        small.write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("u long, v long").parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.toDF("node", "root")
        last = state
    raise RuntimeError("components did not settle")


def group_near_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``, the least document id of the group.

    A shingle is five consecutive words, ASCII letters lowered; a text with
    fewer words is one shingle. Documents without words, null texts among
    them, are alone. Repeated rows stay. Document ids are integers; where
    several texts have one, ``text_hash`` (``xxhash64``) tells them apart.
    Intermediate tables go to new folders in ``folder``, which all executors
    must share.
    """
    spark: SparkSession = docs.sparkSession
    narrow = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    describe(narrow).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    nodes = sets.where("digest <> 0").groupBy(F.col("digest").alias("node")).agg(
        F.first("n_shingles").alias("n_shingles"), F.first("outline").alias("outline"))
    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles // BUCKET_SHINGLES, 1)
    texts = narrow.select("text")
    find_homes(texts, buckets).write.parquet(f"{folder}/homes")
    members = spark.read.parquet(f"{folder}/homes").join(nodes, "node")
    with_partners(meetings(members, folder)).write.parquet(f"{folder}/partners")
    partners = spark.read.parquet(f"{folder}/partners")
    whole = whole_sets(texts, partners.select("node").distinct())
    joining_links(partners.join(whole, "node")).distinct().write.parquet(f"{folder}/links")
    groups = components(spark.read.parquet(f"{folder}/links"), f"{folder}/rounds")
    first = sets.where("digest <> 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    rooted = first.join(groups, first.digest == groups.node, "left").select(
        "digest", "first", F.coalesce("root", "digest").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("digest", "component_id")
    return sets.join(named, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
