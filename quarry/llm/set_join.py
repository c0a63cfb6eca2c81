"""Texts with similar sets of word n-grams, joined by signature trees.

1. Each text's distinct n-grams (shingles) are counted across the corpus; one that no other text has
   cannot be common to a pair. With those first and the most common ones last, two texts as similar as
   asked for must share one of their first few shingles. Most texts have nothing to share there and are
   done, and a line that very many texts hold brings none of them together.
2. The rest fall into clusters of texts that share such shingles, directly or over others.
3. In a cluster, a tree over its texts holds in each node the OR of their token bitmaps and the range of
   their sizes. Two trees are traversed together; a pair of nodes is dropped when the largest overlap
   that bitmaps and sizes allow is too small, or when all their texts are known to be connected already.
   What remains is compared exactly.
4. A cluster too large for one task is cut into cells. Each cell is joined with itself; then one text of
   each component found visits the other cells, and last every text outside the cluster's largest
   component does. So any two texts in different components have been compared, without all pairs.

Defined results: null texts and texts without words have an empty set and link with nothing; shorter
texts have all their words as the one shingle; rows that share an id count as one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.shards import SENT, contains, deal, levels, received, repeated, send, short, text_slices
from quarry.llm.words import _BASES, LOWER, NOT_SPACE, U64, Words, _ranges, mix, slices, split
from quarry.operators.reuse import reuse
from quarry.session import run_folder

CELL_TEXTS = 5000  # texts of a cluster joined in one task, and their shingles
CELL_TOKENS = 1_000_000
BITS = 1024        # of a token bitmap
FANOUT = 8
PORTION = 500_000  # tokens looked up at once
PORTIONS = 256     # that copies of one text are dealt into


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each text's distinct n-grams, sorted; a shorter text has one of all its words."""
    at, hashes = words.grams(n)
    text = np.searchsorted(words.first, at, "right") - 1
    sizes = np.diff(words.first)
    brief = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = _ranges(words.hashes, words.first[brief], words.first[brief + 1], _BASES[1])
    text, hashes = np.concatenate((text, brief)), np.concatenate((hashes, whole))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


class _Sets:
    """Sorted token sets of some texts, for exact overlaps of many pairs at once."""

    def __init__(self, tokens: list[np.ndarray], sizes: np.ndarray):
        self.sizes, self.lengths = sizes, np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        flat = np.concatenate(tokens)
        self.width = np.int64(len(flat) + 1)
        distinct, self.flat = np.unique(flat, return_inverse=True)
        owner = np.repeat(np.arange(len(tokens)), self.lengths)
        self.keys = np.sort(owner * self.width + self.flat)
        bit = (mix(distinct) >> U64(54)).astype(np.int64)[self.flat]
        full = np.zeros((len(tokens), BITS), bool)
        full[owner, bit] = True
        self.bitmaps = np.packbits(full, axis=1).view(np.uint64)
        self.hidden = self.lengths - np.bitwise_count(self.bitmaps).sum(axis=1)  # tokens that share a bit

    def similar(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of texts have at least ``percent`` of their union in common."""
        i, j = np.where(self.lengths[i] <= self.lengths[j], i, j), np.where(self.lengths[i] <= self.lengths[j], j, i)
        most = np.bitwise_count(self.bitmaps[i] & self.bitmaps[j]).sum(axis=1) + np.minimum(self.hidden[i], self.hidden[j])
        total = self.sizes[i] + self.sizes[j]
        found = 100 * most >= percent * (total - most)
        maybe = np.flatnonzero(found)
        read = np.cumsum(self.lengths[i[maybe]])  # in portions of about PORTION tokens
        for at in np.split(maybe, np.searchsorted(read, np.arange(PORTION, read[-1], PORTION))) if len(maybe) else ():
            if not len(at):
                continue
            n = self.lengths[i[at]]
            pair = np.repeat(np.arange(len(at)), n)
            token = self.flat[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.starts[i[at]], n)]
            want = j[at][pair] * self.width + token
            place = np.searchsorted(self.keys, want)
            place[place == len(self.keys)] = 0
            common = np.bincount(pair[self.keys[place] == want], minlength=len(at))
            found[at] = 100 * common >= percent * (total[at] - common)
        return found


class _Links:
    """Components that grow as links are found."""

    def __init__(self, labels: np.ndarray):
        self.labels = np.unique(labels, return_inverse=True)[1].astype(np.int64)
        self.i: list[np.ndarray] = []
        self.j: list[np.ndarray] = []

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        apart = self.labels[i] != self.labels[j]
        self.i.append(i[apart])
        self.j.append(j[apart])
        for a, b in zip(i[apart].tolist(), j[apart].tolist()):
            a, b = self.labels[a], self.labels[b]
            if a != b:
                self.labels[self.labels == max(a, b)] = min(a, b)


def _tree(sets: _Sets, members: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from the root down, each with its nodes' bitmap, hidden tokens, size range and children.

    Level by level, a node covers ``FANOUT`` nodes of the next; the last level are the texts, by size.
    """
    order = members[np.lexsort((sets.bitmaps[members, 0], sets.sizes[members]))]
    level = (sets.bitmaps[order], sets.hidden[order], sets.sizes[order], sets.sizes[order], order)
    levels = [level]
    while len(level[0]) > 1:
        cuts = np.arange(0, len(level[0]), FANOUT)
        level = (np.bitwise_or.reduceat(level[0], cuts), np.maximum.reduceat(level[1], cuts),
                 np.minimum.reduceat(level[2], cuts), np.maximum.reduceat(level[3], cuts), cuts)
        levels.append(level)
    return levels[::-1]


def _traverse(sets: _Sets, links: _Links, left: np.ndarray, right: np.ndarray, percent: int) -> None:
    """Find links between two groups of texts until all that could be linked are compared or connected."""
    trees = [_tree(sets, m) for m in (left, right)]
    depth = max(map(len, trees))
    trees = [[t[0]] * (depth - len(t)) + t for t in trees]  # the shorter tree waits at its root
    waits = [depth - len({id(x) for x in t}) for t in trees]

    def labels(tree: list, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest component below each node of a level."""
        low = high = links.labels[tree[-1][4]]
        for upper in reversed(tree[level:-1]):
            if len(upper[4]) != len(low) or len(low) > 1:
                low, high = np.minimum.reduceat(low, upper[4]), np.maximum.reduceat(high, upper[4])
        return low, high

    def walk(level: int, a: np.ndarray, b: np.ndarray) -> None:
        for at in range(0, len(a), 4096):  # depth first in portions, so what is found prunes the rest
            i, j = a[at:at + 4096], b[at:at + 4096]
            x, y = trees[0][level], trees[1][level]
            (low_x, high_x), (low_y, high_y) = labels(trees[0], level), labels(trees[1], level)
            apart = (low_x[i] != high_y[j]) | (high_x[i] != low_y[j])
            i, j = i[apart], j[apart]
            most = np.bitwise_count(x[0][i] & y[0][j]).sum(axis=1) + np.minimum(x[1][i], y[1][j])
            most = np.minimum(most, np.minimum(x[3][i], y[3][j]))
            least = np.maximum(x[2][i], y[2][j])  # the larger of two sets has at least this size
            fits = (100 * most >= percent * np.maximum(x[2][i] + y[2][j] - most, least))
            i, j = i[fits], j[fits]
            if level == depth - 1:
                i, j = x[4][i], y[4][j]
                for some in range(0, len(i), 2000):
                    p, q = i[some:some + 2000], j[some:some + 2000]
                    open_ = links.labels[p] != links.labels[q]
                    p, q = p[open_], q[open_]
                    near = sets.similar(p, q, percent)
                    links.add(p[near], q[near])
            elif len(i):
                walk(level + 1, *_children(i, j, level))

    def _children(i: np.ndarray, j: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        spans = []
        for nodes, tree, wait in ((i, trees[0], waits[0]), (j, trees[1], waits[1])):
            if level < wait:
                spans.append((nodes, np.ones(len(nodes), np.int64)))
            else:
                cuts = np.append(tree[level][4], len(tree[level + 1][0]))
                spans.append((cuts[nodes], cuts[nodes + 1] - cuts[nodes]))
        (first_i, n_i), (first_j, n_j) = spans
        n = n_i * n_j
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        per = np.repeat(n_j, n)
        return np.repeat(first_i, n) + step // per, np.repeat(first_j, n) + step % per

    walk(0, np.zeros(1, np.int64), np.zeros(1, np.int64))


def join_group(tokens: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray, visitor: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the texts of a group as far as similarity does.

    Texts with equal ``labels`` are connected already. With visitors, only they are compared with others.
    """
    sets, links = _Sets(tokens, sizes), _Links(labels)
    guests, hosts = np.flatnonzero(visitor), np.flatnonzero(~visitor)
    if not len(guests):
        guests = hosts
    # The texts with the most common tokens are similar to most others: try them first.
    weight = np.bincount(sets.flat)[sets.flat]
    common = np.bincount(np.repeat(np.arange(len(sizes)), sets.lengths), weight) / np.maximum(sizes, 1)
    for leader in hosts[np.argsort(-common[hosts], kind="stable")][:12]:
        rest = guests[links.labels[guests] != links.labels[leader]]
        near = sets.similar(rest, np.full(len(rest), leader), percent)
        links.add(rest[near], np.full(near.sum(), leader))
    if len(guests) and len(hosts) and len(np.unique(links.labels)) > 1:
        _traverse(sets, links, guests, hosts, percent)
    return np.concatenate([*links.i, []]).astype(np.int64), np.concatenate([*links.j, []]).astype(np.int64)


def _join_groups(members: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) found in each group of (group, id, size, tokens, label, visitor)."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):  # the rows come sorted by group
            if batch is not None:
                held.append(batch)
                if batch.num_rows == 0 or held[0].column("group")[0] == batch.column("group")[-1]:
                    continue
            if not held:
                continue
            rows = pa.Table.from_batches(held)
            group = rows.column("group").to_numpy()
            cuts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
            done = len(cuts) - 1 if batch is None else len(cuts) - 2  # the last group may go on
            found = [[], []]
            for lo, hi in zip(cuts[:done], cuts[1:done + 1]):
                if hi - lo < 2:
                    continue
                some = rows.slice(lo, hi - lo)
                ids = some.column("id").to_numpy()
                i, j = join_group([np.frombuffer(t, U64) for t in some.column("tokens").to_pylist()], some.column("size").to_numpy(),
                                  some.column("label").to_numpy(), some.column("visitor").to_numpy(zero_copy_only=False), percent)
                found[0].append(ids[i])
                found[1].append(ids[j])
            held = rows.slice(cuts[done]).to_batches() if batch is not None else []
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in found], names=["a", "b"])

    rows = members.select("group", "id", "size", "tokens", "label", "visitor")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(join, "a long, b long")


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_shingles and component_id, the smallest key reachable through
    pairs of texts whose common shingles are at least ``percent`` of their union. Keys are integers."""
    folder = run_folder(docs.sparkSession, "set-join")
    dealt = deal(docs.withColumn(key, F.col(key).cast("long")), key, text)
    buckets = dealt.buckets

    def offer(texts: pa.Table, _: None) -> pa.Table:
        found = [shingles(split(part.column("text"), NOT_SPACE, LOWER), n)[1] for part in text_slices(texts, slices)]
        return send(texts.column("shard")[0].as_py(), short(np.concatenate([np.zeros(0, U64), *found]), buckets), buckets, False)

    def select(texts: pa.Table, notes: pa.Table) -> pa.Table:
        shared, common, out = received(notes, False), levels(notes), {x: [] for x in ("size", "tokens", "probes", "hash", "check")}
        for part in text_slices(texts, slices):
            owner, hashes = shingles(split(part.column("text"), NOT_SPACE, LOWER), n)
            keys = short(hashes, buckets)
            live = contains(shared, keys)
            level = np.zeros(len(keys), np.uint8)
            level[live] = common[np.searchsorted(shared, keys[live])]
            cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                tokens = hashes[lo:hi][live[lo:hi]]
                size = int(hi - lo)
                first = size - -(-percent * size // 100) + 1 - (size - len(tokens))  # shared ones among the first
                use = size > 0 and first > 0
                rarest = np.argsort(level[lo:hi][live[lo:hi]], kind="stable")[:max(first, 0)]
                out["size"].append(size)
                out["tokens"].append(tokens.tobytes() if use else None)
                out["probes"].append(tokens[rarest].view(np.int64).tolist() if use else None)
                every = mix(hashes[lo:hi])
                out["hash"].append(int(every.sum().view(np.int64)) if use else None)
                out["check"].append(int(mix(every + U64(1)).sum().view(np.int64)) if use else None)
        return pa.table({"id": texts.column("key"), "size": pa.array(out["size"], pa.int64()),
                         "tokens": pa.array(out["tokens"], pa.binary()), "probes": pa.array(out["probes"], pa.list_(pa.int64())), "hash": pa.array(out["hash"], pa.int64()), "check": pa.array(out["check"], pa.int64())})

    shared = repeated(dealt.each(offer, SENT), whole=False, levelled=True)
    chosen = reuse(dealt.each(select, "id long, size long, tokens binary, probes array<long>, hash long, check long", shared),
                   "checkpoint", f"{folder}/texts")
    near = chosen.where(F.col("tokens").isNotNull() & F.col("id").isNotNull())
    # Equal sets are one text from here on, named by the smallest id.
    # Copies of a very common text meet in portions: each hands in its smallest id and gets the name back.
    same = ["hash", "size", "check"]
    copies = near.select("id", *same, F.pmod(F.xxhash64("id"), F.lit(PORTIONS)).alias("portion"))
    names = copies.groupBy(*same, "portion").agg(F.min("id").alias("least")).groupBy(*same).agg(
        F.min("least").alias("name"), F.collect_list("portion").alias("portions"))
    named = reuse(copies.join(names.select(*same, "name", F.explode("portions").alias("portion")), [*same, "portion"]).select(
        "id", "name"), "checkpoint", f"{folder}/names")
    texts = near.join(named.where("id = name").select("id").distinct(), "id").dropDuplicates(["id"])
    posted = texts.select("id", F.explode("probes").alias("probe"))
    met = posted.groupBy("probe").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    clusters = components(posted.join(met, "probe").select(F.col("id").alias("a"), F.col("lead").alias("b")))

    cells = F.ceil(F.greatest(F.count("*") / CELL_TEXTS, F.sum(F.octet_length("tokens")) / (8 * CELL_TOKENS))).cast("int")
    placed = texts.join(clusters, texts["id"] == clusters["node"])
    members = placed.join(placed.groupBy("component").agg(cells.alias("cells")), "component").select(
        "id", "size", "tokens", F.col("component").alias("cluster"), "cells",
        F.pmod(F.xxhash64("id"), F.col("cells")).cast("int").alias("cell"))
    members = reuse(members, "checkpoint", f"{folder}/members")
    alone = members.select("*", F.xxhash64("cluster", "cell").alias("group"), F.col("id").alias("label"), F.lit(False).alias("visitor"))
    edges = reuse(_join_groups(alone, percent), "checkpoint", f"{folder}/edges")

    large = members.where("cells > 1")
    if large.limit(1).count():
        for everyone in (False, True):
            found = components(edges)
            state = reuse(large.join(found, large["id"] == found["node"], "left").select(
                *members.columns, F.coalesce("component", "id").alias("label")), "checkpoint", f"{folder}/state{int(everyone)}")
            counts = state.groupBy("cluster", "label").agg(F.count("*").alias("n"), F.max(F.struct("size", "id")).alias("one"))
            largest = counts.groupBy("cluster").agg(F.max(F.struct("n", "label"))["label"].alias("largest"))
            if everyone:
                travel = state.join(largest, "cluster").where("label != largest").select(*state.columns)
            else:
                travel = state.join(counts.select(F.col("one.id").alias("id")), "id", "left_semi")
            # Visitors see every cell of their cluster; very many come in parties, and hosts meet each party.
            parties = travel.groupBy("cluster").agg(cells.alias("parties"))
            visits = travel.join(parties, "cluster").withColumn("party", F.pmod(F.xxhash64("id"), "parties").cast("int")).withColumn(
                "cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))).withColumn("visitor", F.lit(True))
            hosts = state.join(parties, "cluster").withColumn(
                "party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1))).withColumn("visitor", F.lit(False))
            both = visits.unionByName(hosts).withColumn("group", F.xxhash64("cluster", "cell", "party"))
            more = reuse(_join_groups(both, percent), "checkpoint", f"{folder}/edges{int(everyone)}")
            edges = edges.unionAll(more)

    linked = components(edges)
    reached = named.join(linked, named["name"] == linked["node"], "left").select(
        "id", F.coalesce("component", "name").alias("component")).distinct()
    return chosen.select("id", "size").join(reached, "id", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
