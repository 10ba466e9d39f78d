"""Link documents whose sets of word shingles have a given Jaccard similarity, and group what is linked.

The result is exact: every pair at or over the threshold is linked, none below it.

1. Each text becomes the set of its distinct shingle hashes. Equal sets share a signature and are one node
   from here on, so exact copies cost nothing further, however many there are.
2. Two sets of similarity t with s shingles in the smaller one differ in at most s * (1 - t) / t shingles.
   A set's shingles are hashed into more groups than that. If more groups than may differ hold shingles,
   one of them is equal in both; the few sets whose shingles crowd in fewer groups use as many of their
   smallest shingles instead. All groups have a fixed order, those that the fewest sets have first. Two
   similar sets also share one of their first groups in that order, one more than may differ. So texts that
   merely share a passage rarely meet. Sets that share such a group are candidates.
   Group numbers depend on the size; a set that may match one of the next size class is keyed for both.
3. Shingles are also hashed into COORDINATES counts. The counts of a set are a point in a packed R-tree. The
   summed minima of two points' coordinates bound the shingles that two sets share, and the same sum over a
   leaf's upper corner bounds all its points. Candidates that pass are connected; what is connected is a cluster.
   This needs no texts, and groups that the same sets share are looked at once.
4. Inside a cluster, what passes is verified on the sets. Only what tells components apart is verified: two
   sets that are connected already aren't compared.

A cluster with more than SLICE_SETS sets is dealt to many tasks. Each gets one slice and the cluster's hub,
the set that shares most groups. What isn't connected to the hub in its slice then meets all other slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobloom.llm.bitfilter import broadcast_filter, may_hold
from cargobloom.llm.components import components
from cargobloom.llm.wordhash import FOLDED, mix, read_words, slices
from cargobloom.session import materialize

SHINGLE_WORDS = 5
PERCENT = 80
COORDINATES = 32
LEAF_SETS = 32
SLICE_SETS = 1000
#: Group keys that a task packs at a time.
BLOCK_KEYS = 1 << 20
BLOCK_REPEATS = 16
#: Rows of sets with their groups that a task connects at a time; a group is not taken apart.
PART_ROWS = 20_000
#: Groups are ordered by how many of these numbers of sets have them.
COMMON = (2, 3, 5, 9, 17, 33, 65, 129, 257, 513, 1025)

_NO_ID = -(2**63)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, ascending in each row, and where each row begins (rows + 1).

    A text of fewer than `width` words is one shingle; a text without words has none.
    """
    words = read_words(column, FOLDED)
    counts = words.counts()
    hashes, whole = words.grams(width)
    row = np.repeat(np.arange(len(counts)), counts)[: len(hashes)]
    short = np.flatnonzero((counts > 0) & (counts < width))
    hashes = np.concatenate([hashes[whole], words.spans(words.first[short], words.first[short + 1])])
    row = np.concatenate([row[whole], short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def table_sets(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """`shingle_sets` of a table's texts. They are taken apart a slice at a time, as that needs many times their size."""
    parts = [shingle_sets(part.column("text"), width) for batch in table.select(["text"]).to_batches() for part in slices(batch, "text")]
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    return np.concatenate([hashes for hashes, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum modulo 2**64 of each run of values, given where the runs end."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[np.concatenate([[0], ends])]
    return total[1:] - total[:-1]


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set that doesn't depend on the order of its members."""
    return mix(_sums(mix(hashes), first[1:]) ^ np.diff(first).astype(np.uint64))


def _size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of the size classes; a set's partners lie in its own class or one beside it."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * max(1.5, 100 / percent))))
    return np.array(bounds)


def group_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The keys of each set's groups, one list for each size class that it is keyed for.

    Returns the set of each list, how many of its first keys are enough, its length, and the keys of all lists.
    Sets that can only match equal sets have none.
    """
    size = np.diff(first)
    bounds = _size_classes(percent, int(size.max(initial=1)) * 100 // percent + 1)
    own = np.searchsorted(bounds, size, side="right") - 1
    keys, entries, rows, enough = [], [], [], []
    for step in (0, 1):
        kind = np.maximum(own, 0) + step
        differ = (bounds[np.minimum(kind + 1, len(bounds) - 1)] - 1) * (100 - percent) // percent
        wanted = (own >= 0) & (differ > 0) & ((step == 0) | (size * 100 // percent >= bounds[np.minimum(kind, len(bounds) - 1)]))
        row = np.flatnonzero(wanted)
        kind, differ = kind[row], differ[row]
        groups = differ + 3 + differ * (100 - percent) * 4 // (3 * percent)
        begin = np.concatenate([[0], np.cumsum(groups)])
        member = hashes[np.repeat(wanted, size)]
        at = np.repeat(np.arange(len(row)), size[row])
        group = ((member >> np.uint64(32)) * groups[at].astype(np.uint64)) >> np.uint64(32)
        sizes = np.bincount(begin[at] + group.astype(np.int64), minlength=begin[-1])  # hashes ascend, so groups do
        of = np.repeat(np.arange(len(row)), groups)
        place = kind[of] << 32 | (np.arange(begin[-1]) - begin[of])
        content = _sums(mix(member), np.cumsum(sizes)) ^ mix(place.astype(np.uint64))
        filled = np.bincount(of[sizes > 0], minlength=len(row))
        few = filled <= differ
        rank = np.arange(len(member)) - np.concatenate([[0], np.cumsum(size[row])])[at]
        least = few[at] & (rank <= differ[at])
        keys += [mix(content[sizes > 0]), mix(member[least] ^ mix((~kind[at][least]).view(np.uint64)))]
        entries += [2 * row[of][sizes > 0] + step, 2 * row[at][least] + step]
        rows.append(2 * row + step)
        enough.append(differ + 1 + np.where(few, filled, 0))  # all keys of a crowded set
    keys, entries, rows, enough = (np.concatenate(x) for x in (keys, entries, rows, enough))
    order, by_row = np.argsort(entries, kind="stable"), np.argsort(rows)
    lengths = np.diff(np.append(np.searchsorted(entries[order], rows[by_row]), len(keys)))
    return rows[by_row] // 2, enough[by_row], lengths, keys[order]


def pack_keys(keys: np.ndarray) -> pa.RecordBatch:
    """The first 44 bits of each key: 12 name a bucket, 32 are stored in it. What repeats is kept up to BLOCK_REPEATS times."""
    short, times = np.unique(keys >> np.uint64(20), return_counts=True)
    short = np.repeat(short, np.minimum(times, BLOCK_REPEATS))
    bucket = (short >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = (4 * np.append(starts, len(short))).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(short.astype(np.uint32))])
    return pa.record_batch({"bucket": bucket[starts], "packed": packed})


def repeated_keys(bucket: pa.Table) -> pa.Table:
    """Keys that a bucket holds more than once, cut to the bits that were packed, and how often it holds them."""
    keys, times = np.unique(np.frombuffer(b"".join(bucket.column("packed").to_pylist()), np.uint32), return_counts=True)
    keys, times = keys[times > 1].astype(np.uint64), times[times > 1]
    return pa.table({"key": (np.uint64(bucket.column("bucket")[0].as_py()) << np.uint64(52) | keys << np.uint64(20)).view(np.int64), "times": times})


def coordinates(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall on each of COORDINATES places."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = (hashes & np.uint64(COORDINATES - 1)).astype(np.int64)
    return np.bincount(row * COORDINATES + place, minlength=(len(first) - 1) * COORDINATES).reshape(-1, COORDINATES)


class Points:
    """Sets known by their coordinates, in a packed R-tree of one level of leaves. All that may be linked is."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.counts, self.size, self.percent = counts, counts.sum(axis=1), percent

    def linked(self, q: int, other: int) -> bool:
        """Whether two sets are linked whose coordinates allow it."""
        return True

    def pack(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves over some of the sets: members, upper corners and smallest sizes."""
        at = at[np.lexsort((self.counts[at, 0], self.size[at]))]
        starts = np.arange(0, len(at), LEAF_SETS)
        return at, np.maximum.reduceat(self.counts[at], starts), np.minimum.reduceat(self.size[at], starts)

    def needed(self, a, b):
        """Shared shingles from which sets of these sizes are linked."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def connect(self, queries: np.ndarray, others: np.ndarray, label: np.ndarray, hub: int | None = None) -> Iterator[tuple[int, int]]:
        """Links between queries and others that join components; `label` holds each set's component and follows.

        If all others are queries too, one of them can be the hub: what is connected to it needn't ask, as all that isn't does.
        """
        if not len(queries) or not len(others):
            return
        members, corners, smallest = self.pack(others)
        for q in queries:
            if hub is not None and q != hub and label[q] == label[hub]:
                continue
            leaves = np.flatnonzero(np.minimum(self.counts[q], corners).sum(axis=1) >= self.needed(self.size[q], smallest))
            near = members[(leaves[:, None] * LEAF_SETS + np.arange(LEAF_SETS)).ravel().clip(max=len(members) - 1)]
            near = near[label[near] != label[q]]
            bound = np.minimum(self.counts[q], self.counts[near]).sum(axis=1)
            kept = bound >= self.needed(self.size[q], self.size[near])
            near = near[kept][np.argsort(-bound[kept], kind="stable")]
            while len(near):
                other, near = near[0], near[1:]
                if self.linked(q, other):
                    label[label == label[other]] = label[q]
                    near = near[label[near] != label[q]]
                    yield q, other


class Sets(Points):
    """Points that are linked only if their sets are."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, percent: int):
        super().__init__(coordinates(hashes, first), percent)
        self.sets = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]

    def linked(self, q: int, other: int) -> bool:
        shared = np.isin(self.sets[q], self.sets[other], assume_unique=True, kind="sort").sum()
        return shared >= self.needed(self.size[q], self.size[other])


def possible_links(key: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of rows that connect all sets with a common key whose coordinates allow a link."""
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.diff(key[order], prepend=key[order[:1]] - 1))
    sizes = np.diff(np.append(begins, len(key)))
    a, b = order[begins[sizes == 2]], order[begins[sizes == 2] + 1]
    two = Points(counts, percent)
    near = np.minimum(counts[a], counts[b]).sum(axis=1) >= two.needed(two.size[a], two.size[b])
    found = [np.stack([a[near], b[near]], axis=1)]
    for begin, size in zip(begins[sizes > 2], sizes[sizes > 2]):
        rows, every = order[begin : begin + size], np.arange(size)
        found.append(rows[np.array(list(Points(counts[rows], percent).connect(every, every, every.copy(), hub=0)), np.int64).reshape(-1, 2)])
    return np.concatenate(found)


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles and component_id, the smallest id reachable by links.

    A-Z count as a-z; words are what ASCII white space separates. Texts that are null or have no words have
    an empty set and are linked with nothing. A null doc_id comes before all others and stays null as a
    component. Rows with the same id are separate nodes; equal texts are linked like any others. Further
    columns of `docs` are left out.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_key"), F.coalesce("text", F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingle_sets(part.column("text"), shingle_words)
                yield pa.record_batch({"doc_key": part.column("doc_key"), "n_shingles": np.diff(first), "node": signatures(hashes, first).view(np.int64)})

    sets = materialize(keyed.mapInArrow(describe, "doc_key long, n_shingles long, node long"), "shingle-sets")
    firsts = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_key").alias("doc_key"))
    clusters = _clusters(keyed.select("text"), shingle_words, percent)
    joined = components(_links(keyed, clusters.join(firsts, "node"), shingle_words, percent))
    named = (
        firsts.join(joined, "node", "left")
        .select("node", "doc_key", F.coalesce("component", "node").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("doc_key").alias("component_id"))
    of_node = named.join(smallest, "component").select("node", "component_id")
    ids = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return sets.join(of_node, "node", "left").select(
        ids("doc_key").alias("doc_id"), "n_shingles", ids("component_id").alias("component_id")
    ).withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))


def _clusters(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Nodes that may be linked with others: node, cluster, shared (number of groups shared).

    All keys together can take more space than the texts. So they are made anew from the text for each use, never stored,
    and only some of their bits are shuffled to find those that several sets have.
    """

    def distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Nodes, hashes and where each set begins; of equal sets in one task, one is enough."""
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingle_sets(part.column("text"), shingle_words)
                node, size = signatures(hashes, first).view(np.int64), np.diff(first)
                fresh = np.array([n not in seen and not seen.add(n) for n in node.tolist()], bool)
                yield node[fresh], hashes[np.repeat(fresh, size)], np.concatenate([[0], np.cumsum(size[fresh])])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, hashes, first in distinct_sets(batches):
            held.append(group_keys(hashes, first, percent)[-1])
            if sum(map(len, held)) >= BLOCK_KEYS:
                yield pack_keys(np.concatenate(held))
                held = []
        if held:
            yield pack_keys(np.concatenate(held))

    # Copies of one set from several tasks count here too, and drop out with the groups that one set has.
    shared = texts.mapInArrow(packed, "bucket int, packed binary").groupBy("bucket").applyInArrow(repeated_keys, "key long, times long")
    shared = materialize(shared, "shared-groups")
    held = shared.agg(*(F.count_if(F.col("times") >= n) for n in COMMON)).first()
    shared_keys = [broadcast_filter(shared.where(F.col("times") >= n), "key", rows) for n, rows in zip(COMMON, held) if rows or n == COMMON[0]]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, hashes, first in distinct_sets(batches):
            of, enough, lengths, keys = group_keys(hashes, first, percent)
            row = np.repeat(np.arange(len(of)), lengths)
            hit = may_hold(shared_keys[0].value, keys)
            enough = enough - np.bincount(row[~hit], minlength=len(of))  # what no other set has comes first
            keys, row = keys[hit], row[hit]
            common = sum((may_hold(more.value, keys).astype(np.int8) for more in shared_keys[1:]), np.zeros(len(keys), np.int8))
            keys = keys.view(np.int64)
            order = np.lexsort((keys, common, row))
            keys, row = keys[order], row[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < enough[row]
            at = of[row[kept]]
            yield pa.record_batch({"key": keys[kept], "node": node[at], "counts": pa.nulls(len(at), pa.binary())})
            at = np.unique(at)
            counts = [c.tobytes() for c in coordinates(hashes, first)[at].astype(np.uint32)]
            yield pa.record_batch({"key": pa.nulls(len(at), pa.int64()), "node": pa.array(node[at]), "counts": pa.array(counts, pa.binary())})

    kept = materialize(texts.mapInArrow(candidates, "key long, node long, counts binary").distinct(), "kept-groups")
    pairs, points = kept.where("key is not null").select("key", "node"), kept.where("key is null").select("node", "counts")
    members = pairs.groupBy("key").agg(F.count("node").alias("n"), F.min("node").alias("least"), F.expr("bit_xor(xxhash64(node))").alias("all")).where("n > 1")
    once = members.groupBy("n", "least", "all").agg(F.min("key").alias("key"), F.count("key").alias("times")).select("key", "times")
    met = materialize(pairs.join(once, "key"), "candidates")

    def connect(table: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32).reshape(-1, COORDINATES).astype(np.int64)
        node = table.column("node").to_numpy()
        return pa.table(dict(zip("ab", node[possible_links(table.column("key").to_numpy(), counts, percent)].T)))

    part = F.pmod("key", F.lit(max(1, -(-met.count() // PART_ROWS))))
    edges = met.join(points, "node").select("key", "node", "counts", part.alias("part")).groupBy("part").applyInArrow(connect, "a long, b long")
    return components(edges).withColumnRenamed("component", "cluster").join(met.groupBy("node").agg(F.sum("times").alias("shared")), "node")


def _links(keyed: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect all that is similar. `clusters`: node, doc_key, cluster, shared."""
    clusters = materialize(clusters, "clusters")
    large = clusters.groupBy("cluster").agg(
        F.ceil(F.count("node") / SLICE_SETS).cast("int").alias("slices"), F.max_by("node", F.struct("shared", "node")).alias("hub")
    )
    clusters = materialize(clusters.join(large, "cluster").drop("shared"), "cluster-hubs")

    def connect(table: pa.Table) -> pa.Table:
        """Component within the slice of each of its sets; the hub's component has the hub as its name."""
        table = _one_row_each(table)
        node = table.column("node").to_numpy()
        points = Sets(*table_sets(table, shingle_words), percent)
        label, every = np.arange(len(node)), np.arange(len(node))
        hub = np.flatnonzero(node == table.column("hub")[0].as_py())
        for _ in points.connect(np.concatenate([hub, np.setdiff1d(every, hub)]), every, label, hub[0]):
            pass
        root = node[label]
        root[label == label[hub[0]]] = node[hub[0]]
        return pa.table({"cluster": table.column("cluster"), "node": node, "root": root})

    in_slice = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(F.expr("cast(pmod(node, slices) as int)")))
    dealt = _with_texts(keyed, clusters.withColumn("slice", F.explode(in_slice)), shingle_words)
    local = materialize(dealt.groupBy("cluster", "slice").applyInArrow(connect, "cluster long, node long, root long"), "slice-components")
    links = local.select(F.col("node").alias("a"), F.col("root").alias("b"))

    parted = large.where("slices > 1").select("cluster", "hub")
    apart = materialize(local.join(parted, "cluster").where("root != hub").select("cluster", "node", "root"), "apart")
    chunks = apart.groupBy("cluster").agg(F.ceil(F.count("node") / SLICE_SETS).cast("int").alias("chunks"))
    if apart.isEmpty():
        return links

    def across(table: pa.Table) -> pa.Table:
        """Links between the sets of one slice and a chunk of those that no slice connected to the hub."""
        table = _one_row_each(table)
        node, root, asks = (table.column(c).to_numpy() for c in ("node", "root", "asks"))
        points = Sets(*table_sets(table, shingle_words), percent)
        label = np.unique(root, return_inverse=True)[1]
        found = np.array(list(points.connect(np.flatnonzero(asks), np.flatnonzero(~asks), label)), np.int64).reshape(-1, 2)
        return pa.table({"a": node[found[:, 0]], "b": node[found[:, 1]]})

    labelled = clusters.join(chunks, "cluster").join(local.select("cluster", "node", "root").distinct(), ["cluster", "node"])
    slice_of, chunk_of = F.expr("cast(pmod(node, slices) as int)"), F.expr("cast(pmod(shiftright(node, 20), chunks) as int)")
    asked = labelled.withColumns({"slice": slice_of, "asks": F.lit(False)}).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    asking = labelled.where("root != hub").withColumns({"chunk": chunk_of, "asks": F.lit(True)}).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    columns = ["cluster", "slice", "chunk", "doc_key", "node", "root", "asks"]
    tiles = _with_texts(keyed, asked.select(columns).unionAll(asking.select(columns)), shingle_words)
    return links.unionAll(tiles.groupBy("cluster", "slice", "chunk").applyInArrow(across, "a long, b long"))


def _with_texts(keyed: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """`nodes` (doc_key, node, ...) with the text of each; once for each row that repeats id and text."""
    nodes = materialize(nodes, "nodes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"hash": mix(batch.column("doc_key").to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64)})

    wanted = materialize(nodes.select("doc_key").distinct().mapInArrow(hashed, "hash long"), "wanted")
    chosen = broadcast_filter(wanted, "hash", wanted.count())

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = mix(batch.column("doc_key").to_numpy(zero_copy_only=False).view(np.uint64))
            batch = batch.filter(pa.array(may_hold(chosen.value, key)))
            for part in slices(batch, "text"):
                node = signatures(*shingle_sets(part.column("text"), shingle_words)).view(np.int64)
                yield pa.record_batch({"doc_key": part.column("doc_key"), "node": node, "text": part.column("text")})

    found = keyed.mapInArrow(texts, "doc_key long, node long, text string")
    return found.join(nodes, ["doc_key", "node"]).drop("doc_key")


def _one_row_each(table: pa.Table) -> pa.Table:
    """One row for each node, and for each side it stands on."""
    node = table.column("node").to_numpy()
    if "asks" in table.column_names:
        node = np.rec.fromarrays([node, table.column("asks").to_numpy()])
    return table.take(np.unique(node, return_index=True)[1])


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of a corpus folder that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=90)
