"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles overlap by at
least 80 % of their union, and a group is everything reachable by links. No link
is missed and no list of candidates is cut short:

1. Equal sets are one set from then on, so exact copies cost nothing further.
2. Linked sets share at least ``_least_shared`` of their first ``_prefix``
   shingles in hash order. Only these shingles are shuffled; sets that share too
   few of them have no partner. The most frequent of the shared shingles can then
   be left out, as another one must be common too (prefix filter).
3. The sets that share one of the remaining shingles are a cluster, one for all
   shingles with the same smallest set, so near copies meet once. Every link lies
   within a cluster. Each is searched by T-occurrence: short inverted lists are
   merged and counted, long ones only probed by binary search (DivideSkip).
   Clusters too large for one task are dealt out so that any two sets meet in one.

Defined results: a null text or one without words has an empty set and stays
alone; repeated rows stay repeated; a row without an id is kept, but links nothing and
has no group (null).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.shingles import mixed, shingle_sets
from postpulse.llm.tables import stored
from postpulse.operators.components import connected_members
from postpulse.session import shared_dir

#: A pair is linked if PERCENT * union <= 100 * intersection.
PERCENT = 80
#: Shingles of a cluster that one task searches by itself (8 bytes each).
LOCAL_SHINGLES = 4_000_000
#: The weight of a binary search against reading a list's entries; more probes
#: pay off where lists are long.
PROBE_WEIGHT = 0.2
#: Queries that are sent to all sets of larger clusters, to find their largest groups.
QUERY_BLOCK = 100


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    local_shingles: int = LOCAL_SHINGLES,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``, the
    smallest id of its group."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sized = texts.mapInArrow(_describe, f"id {id_type}, n long, set_id long").checkpoint()
    first = sized.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.max("n").alias("n"))
    wanted = _clusters(_shared_shingles(texts, first)).join(first, "set_id").select("id", "set_id", "clusters", "n")
    sets = (
        texts.join(wanted, "id")
        .select("set_id", "clusters", "n", "text")
        .mapInArrow(_load, "set_id long, clusters array<long>, n long, shingles binary")
        .checkpoint()
        .select("set_id", F.explode("clusters").alias("cluster"), "n", "shingles")
    )
    sizes = sets.groupBy("cluster").agg(F.sum("n").alias("total"))
    small = sets.join(sizes.where(F.col("total") <= local_shingles), "cluster", "left_semi")
    large = sets.join(sizes.where(F.col("total") > local_shingles), "cluster", "left_semi")
    found = small.groupBy("cluster").applyInArrow(_search_cluster, "set_id long, class_id long")
    if not large.isEmpty():
        found = found.unionByName(_search_in_parts(large, local_shingles))
    # A set may be linked in several clusters. The links are read more than once, but searched once.
    links = stored(found.select(F.col("set_id").alias("member"), F.col("class_id").alias("bond")), "linked_sets")
    linked = connected_members(links)
    found = linked.withColumnsRenamed({"member": "set_id", "component": "class_id"})
    classes = first.join(found, "set_id", "left").select(
        "set_id", "id", F.coalesce("class_id", "set_id").alias("class_id")
    )
    smallest = classes.groupBy("class_id").agg(F.min("id").alias("component_id"))
    named = classes.join(smallest, "class_id").select("set_id", "component_id")
    return sized.join(named, "set_id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _spare(n: np.ndarray) -> np.ndarray:
    """Common shingles beyond the first that a set's prefix is long enough to show."""
    return np.maximum(1, n // 10)


def _least_overlap(n: np.ndarray) -> np.ndarray:
    """What any linked set has in common with a set of ``n`` shingles."""
    return -(-n * PERCENT // 100)


def _prefix(n: np.ndarray) -> np.ndarray:
    return n - _least_overlap(n) + _spare(n)


def _least_shared(n: np.ndarray) -> np.ndarray:
    """Shingles that the prefixes of linked sets share, whatever the partner's size."""
    return _spare(_least_overlap(n))


def _set_id(shingles: np.ndarray) -> np.int64:
    total = mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return mixed(np.array([total + np.uint64(len(shingles))])).view(np.int64)[0]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), _set_id(s)) for s in shingle_sets(batch.column(1))]
        n, ids = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.int64())],
            names=["id", "n", "set_id"],
        )


def _load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each wanted set; another text under the same id is dropped."""
    for batch in batches:
        sets = list(shingle_sets(batch.column(3)))
        loaded = pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["set_id", "clusters", "n", "shingles"],
        )
        same = [_set_id(s) == own.as_py() for s, own in zip(sets, batch.column(0), strict=True)]
        yield loaded.filter(pa.array(same, pa.bool_()))


def _shared_shingles(texts: DataFrame, first: DataFrame) -> DataFrame:
    """(member, bond): the sets that may have partners, and the shingles they share."""
    spark = texts.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.select("text").mapInArrow(
        _prefix_packer(buckets), "bucket int, settled boolean, bonds binary, members binary"
    )
    shared = packed.groupBy("bucket").applyInArrow(_keep_shared, "bond long, member long")
    shared = stored(shared.distinct(), "shared_shingles")
    least = first.select(
        F.col("set_id").alias("member"), F.expr(f"greatest(1, ceil(n * {PERCENT} / 100) div 10)").alias("least")
    )
    for _ in range(2):  # sets that go take shared shingles with them
        enough = shared.groupBy("member").agg(F.count("*").alias("n_shared")).join(least, "member")
        shared = shared.join(enough.where("n_shared >= least").select("member"), "member", "left_semi")
        counts = shared.groupBy("bond").agg(F.count("*").alias("frequency")).where("frequency > 1")
        shared = stored(
            shared.join(counts, "bond").select("member", "bond", "frequency"), "shared_shingles"
        )
        shared, ranked = shared.select("bond", "member"), shared
    rarest = Window.partitionBy("member").orderBy("frequency", "bond")
    rare = (
        ranked.withColumn("nth", F.row_number().over(rarest))
        .withColumn("n_shared", F.count("*").over(Window.partitionBy("member")))
        .join(least, "member")
        .where("nth <= n_shared - least + 1")
        .select("member", "bond")
    )
    return stored(rare, "shared_shingles")


def _clusters(shared: DataFrame) -> DataFrame:
    """(set_id, clusters): the clusters of every set that shares a shingle, each named
    after its smallest set."""
    smallest = shared.groupBy("bond").agg(F.min("member").alias("cluster"), F.count("*").alias("frequency"))
    named = shared.join(smallest.where("frequency > 1"), "bond")
    return named.groupBy(F.col("member").alias("set_id")).agg(F.collect_set("cluster").alias("clusters"))


def _prefix_packer(buckets: int):
    """Packs (shingle, set) pairs by bucket of the shingle. A shingle that several
    sets of a batch share is settled there: its pairs are only passed on, and one
    of them goes to the bucket on behalf of all."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = {
                int(_set_id(s)): s[: _prefix(np.int64(len(s)))].copy()
                for s in shingle_sets(batch.column(0))
                if len(s)
            }
            if not prefixes:
                continue
            bonds = np.concatenate(list(prefixes.values()))
            members = np.repeat(np.array(list(prefixes), np.int64), [len(p) for p in prefixes.values()])
            order = np.argsort(bonds, kind="stable")
            bonds, members = bonds[order], members[order]
            start = np.flatnonzero(np.concatenate([[True], bonds[1:] != bonds[:-1]]))
            shared = np.repeat(np.diff(np.append(start, len(bonds))) > 1, np.diff(np.append(start, len(bonds))))
            rows = []
            for settled, chosen in ((False, start), (True, np.flatnonzero(shared))):
                bucket = (bonds[chosen] % np.uint64(buckets)).astype(np.int32)
                by_bucket = np.argsort(bucket, kind="stable")
                chosen, bucket = chosen[by_bucket], bucket[by_bucket]
                edges = np.searchsorted(bucket, np.arange(buckets + 1))
                for b in np.unique(bucket):
                    own = chosen[edges[b] : edges[b + 1]]
                    rows.append((b, settled, bonds[own].tobytes(), members[own].tobytes()))
            columns = zip(*rows, strict=True)
            kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["bucket", "settled", "bonds", "members"],
            )

    return pack


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _keep_shared(bucket: pa.Table) -> pa.Table:
    settled = bucket.filter(bucket["settled"])
    rest = bucket.filter(pa.compute.invert(bucket["settled"]))
    bonds, members = _unpacked(rest["bonds"], np.int64), _unpacked(rest["members"], np.int64)
    order = np.lexsort((members, bonds))
    bonds, members = bonds[order], members[order]
    new_bond = np.concatenate([[True], bonds[1:] != bonds[:-1]])
    other = np.concatenate([[False], members[1:] != members[:-1]]) & ~new_bond
    group = np.cumsum(new_bond) - 1
    shared = np.bincount(group, other)[group] > 0
    return pa.table(
        {
            "bond": np.concatenate([bonds[shared], _unpacked(settled["bonds"], np.int64)]),
            "member": np.concatenate([members[shared], _unpacked(settled["members"], np.int64)]),
        }
    )


class ShingleIndex:
    """Inverted lists over some sets, for exact searches by overlap."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owners, shingles = owners[order], shingles[order]
        del order, owners
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        self.shingles = shingles[starts]
        self.edges = np.append(starts, len(shingles))

    def linked(self, query: np.ndarray) -> np.ndarray:
        """The sets whose overlap with ``query`` reaches PERCENT of the union."""
        # A shingle that no set has is given the place of the next larger one.
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        least = int(_least_overlap(len(query)))
        if len(at) < least:
            return np.empty(0, np.int64)
        lengths = self.edges[at + 1] - self.edges[at]
        # Lists set aside for probing: fewer than the overlap that is asked for.
        n_long = min(least - 1, int(least / (PROBE_WEIGHT * np.log2(lengths.max() + 1) + 1)))
        at = at[np.argsort(lengths, kind="stable")]
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        merged = np.concatenate([self.owners[self.edges[i] : self.edges[i + 1]] for i in short])
        counts = np.bincount(merged, minlength=1)
        found = np.flatnonzero(counts >= least - n_long)
        overlap = counts[found]
        for i in long:
            members = self.owners[self.edges[i] : self.edges[i + 1]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            overlap += members[place] == found
        union = self.sizes[found] + len(query) - overlap
        return found[100 * overlap >= PERCENT * union]


def classes_by_search(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of a set that stands for everything linked with it.

    The set with the longest lists is asked for first. A set that its group has
    taken in by then need not be asked for: every link that leads out of the group
    is found from its other end.
    """
    index = ShingleIndex(sets)
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    lengths = np.diff(index.edges)
    weight = [lengths[np.searchsorted(index.shingles, s)].mean() for s in sets]
    order = np.argsort(weight, kind="stable")[::-1]
    for n, i in enumerate(order):
        if n and root(i) == root(order[0]):
            continue
        for j in index.linked(sets[i]):
            parent[root(j)] = root(i)
    return np.array([root(i) for i in range(len(sets))])


def _search_cluster(cluster: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in cluster["shingles"]]
    ids = cluster["set_id"].to_numpy()
    return pa.table({"set_id": ids, "class_id": ids[classes_by_search(sets)]})


def _search_in_parts(sets: DataFrame, local_shingles: int) -> DataFrame:
    """Classes of clusters that one task cannot hold.

    A few queries to all sets find what most near copies belong to. Within the largest
    class of a cluster no more links are needed. All other sets are open: they are dealt
    into parts, as is the whole cluster, and each part of open sets is searched together
    with each part of the cluster.
    """
    block = sets.select("set_id").distinct().orderBy(F.xxhash64("set_id")).limit(QUERY_BLOCK)
    queries = sets.join(block, "set_id", "left_semi").select("set_id", "shingles").distinct().collect()
    links = sets.mapInArrow(_query_block([(q.set_id, bytes(q.shingles)) for q in queries]), "member long, bond long")
    joined = connected_members(stored(links.distinct(), "linked_sets")).withColumnsRenamed({"member": "set_id", "component": "class_id"})
    members = (
        sets.select("cluster", "set_id", "n")
        .distinct()
        .join(joined, "set_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "set_id"))
        .checkpoint()
    )
    per_class = members.groupBy("cluster", "class_id").agg(F.sum("n").alias("n"), F.count("*").alias("size"))
    largest = per_class.groupBy("cluster").agg(
        F.max_by("class_id", F.struct("n", "class_id")).alias("largest"),
        F.sum("n").alias("n_all"),
        F.sum("size").alias("size_all"),
        (F.sum("n") - F.max("n")).alias("n_open"),
        (F.sum("size") - F.max_by("size", F.struct("n", "class_id"))).alias("size_open"),
    )
    # Two parts fill a task; a part has one set at least.
    parts = largest.where("size_open > 0").select(
        "cluster",
        "largest",
        F.expr(f"least(size_all, ceil(2 * n_all / {local_shingles}))").alias("parts"),
        F.expr(f"least(size_open, ceil(2 * n_open / {local_shingles}))").alias("open_parts"),
    )
    place = F.expr(
        """explode(array_distinct(concat(
            transform(sequence(0, open_parts - 1), i -> i * parts + pmod(xxhash64(set_id), parts)),
            if(class_id = largest, array(),
               transform(sequence(0, parts - 1), i -> pmod(xxhash64(set_id), open_parts) * parts + i)))))"""
    )
    places = members.join(parts, "cluster").select("cluster", "set_id", place.alias("place"))
    found = (
        sets.join(places, ["cluster", "set_id"])
        .groupBy("cluster", "place")
        .applyInArrow(_search_cluster, "set_id long, class_id long")
    )
    return found.unionByName(joined)


def _query_block(queries: list[tuple[int, bytes]]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("set_id").to_numpy()
            index = ShingleIndex([np.frombuffer(s.as_py(), np.uint64) for s in batch.column("shingles")])
            for query, shingles in queries:
                linked = ids[index.linked(np.frombuffer(shingles, np.uint64))]
                members = np.append(linked, query)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members), pa.array(np.full(len(members), query))], names=["member", "bond"]
                )

    return search
