"""Near-duplicate documents by MinHash, banding and an exact check of the shingle sets.

1. Each document becomes its set of distinct word shingles. A few hundred universal hash functions
   each keep their minimum over the set; the minima form the signature, and runs of them (bands)
   the bucket keys. Documents with equal sets are one class from here on.
2. In each bucket every document is paired with the smallest one (the hub), never with all others.
   Pairs with similar signatures join documents into families; a bucket that still holds several
   families is searched for further such pairs between them.
3. Full shingle sets decide. Documents are first compared with one or two hubs. Where a family still
   falls apart, its documents meet in tiles of bounded size, which return only as many links as keep
   their documents connected. Connected components over all links give the result.

The number of minima in a band follows from the threshold, so that a pair exactly at the threshold
shares no bucket with a probability below ``MISS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from firmpanel.llm.components import connected_components, extended_components
from firmpanel.llm.tables import packed, saved, unpacked
from firmpanel.llm.word_arrays import blocks, mix, run_hashes
from firmpanel.session import in_small_batches

HASHES = 256
MISS = 1e-4
STAR = 64
TILE_SHINGLES = 200_000


def band_rows(threshold: float, hashes: int = HASHES) -> int:
    """The most minima in a band that still lose a pair at the threshold with probability under MISS."""
    fit = [r for r in range(1, hashes + 1) if (1 - threshold ** r) ** (hashes // r) < MISS]
    return max(fit, default=1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text with fewer words is one shingle, without words none."""
    for block in blocks(texts):
        hashes = block.word_hashes(lower=True)
        for begin, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            length = min(words, end - begin)
            if not length:
                yield np.zeros(0, np.uint64)
                continue
            own = hashes[begin:end]
            yield np.unique(run_hashes(own, np.arange(len(own) - length + 1), length))


def _signature(shingles: np.ndarray, factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factor), 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(low), 512):
        np.minimum(least, (factor * low[begin:begin + 512] + shift).min(axis=1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
    factor, shift = (seeds[:HASHES] | np.uint32(1))[:, None], seeds[HASHES:, None]
    bands = HASHES // rows
    for batch in batches:
        sizes, digests, minima = [], [], []
        for shingles in shingle_sets(batch.column(1), words):
            sizes.append(len(shingles))
            digests.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
            minima.append(_signature(shingles, factor, shift))
        table = np.array(minima, np.uint32).reshape(len(sizes), HASHES)
        keys = run_hashes(mix(table[:, :bands * rows].astype(np.uint64).ravel() + np.uint64(1)),
                          np.arange(0, len(sizes) * bands * rows, rows), rows).reshape(-1, bands) \
            if len(sizes) else np.zeros((0, bands), np.uint64)
        keys = mix(keys + np.arange(bands, dtype=np.uint64))
        brief = np.packbits((table * np.uint32(0x9E3779B1)) >> np.uint32(31), axis=1).view(np.int64)
        first, second = np.array(digests, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second),
             pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * bands, pa.int32()), pa.array(keys.view(np.int64).ravel())),
             pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * brief.shape[1], pa.int32()), pa.array(brief.ravel()))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "brief"])


def _differing(a: str, b: str) -> Column:
    """In how many bits two brief signatures differ; each bit is that of one minimum."""
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(HASHES // 64)])


def _most_differing(threshold: float) -> int:
    """Bits that differ at most for a pair at the threshold, but for one time in about 300,000.

    Equal minima give equal bits and different ones do half the time.
    """
    p = (1 - threshold) / 2
    return int(HASHES * (p + 4.5 * (p * (1 - p) / HASHES) ** 0.5)) + 1


def _tree(linked: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links of a symmetric matrix to keep its connected components."""
    free, tree = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if free[root]:
            free[root], queue = False, [root]
            while queue:
                near = np.flatnonzero(linked[at := queue.pop()] & free)
                free[near] = False
                tree += [(at, i) for i in near.tolist()]
                queue += near.tolist()
    return tree


def _linked(sets: list[np.ndarray], percent: float) -> np.ndarray:
    """Which pairs of non-empty shingle sets are similar enough, by exact intersection sizes."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    keep = count[place] > 1
    owner, place = owner[keep], common[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        part = slice(*np.searchsorted(place, [begin, begin + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], place[part] - begin] = 1
        both += has @ has.T
    np.fill_diagonal(both, 0)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: float) -> Iterator[pa.RecordBatch]:
    """Links within each tile of documents; the rows of a tile follow one another."""
    tile, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        pairs = _tree(_linked(sets, percent)) if len(sets) > 1 else []
        return pa.record_batch([pa.array([ids[i] for i, _ in pairs], pa.int64()), pa.array([ids[j] for _, j in pairs], pa.int64())],
                               names=["u", "v"])

    for batch in batches:
        for at, doc_id, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                        shingle_sets(unpacked(batch.column(2)), words)):
            if at != tile:
                yield links()
                tile, ids, sets = at, [], []
            if len(shingles):
                ids.append(doc_id)
                sets.append(shingles)
    yield links()


def _links(tiles: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Exact links within each tile of ``tiles(tile, doc_id)``, as few as keep its documents connected."""
    rows = tiles.join(texts, "doc_id").select("tile", "doc_id", "body").repartition("tile").sortWithinPartitions("tile")
    return saved(rows.mapInArrow(partial(_compare, words=words, percent=100 * threshold), "u long, v long"), "links")


def _star_tiles(pairs: DataFrame) -> DataFrame:
    """Each hub with its documents; a hub with many is repeated, once for every ``STAR`` of them or so."""
    copies = pairs.groupBy("hub").agg(F.ceil(F.count("*") / STAR).alias("copies"))
    tiles = pairs.join(copies, "hub").select(
        F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), "copies")).alias("tile"), "hub", "doc_id")
    return tiles.select("tile", "doc_id").union(tiles.select("tile", "hub").distinct())


def _family_tiles(members: DataFrame) -> DataFrame:
    """Tiles in which every two documents of a family meet that no link joins yet.

    ``members(doc_id, n_shingles, family, component)``. A family whose documents are all in one
    component needs none. The others are cut into blocks of about ``TILE_SHINGLES``, a large component
    into blocks of its own, and a tile is made of two blocks; two blocks of the same large component
    need not meet.
    """
    weight = F.sum(F.col("n_shingles") + 500)
    parts = saved(members.groupBy("family", "component").agg(weight.alias("weight")), "parts")
    open_families = parts.groupBy("family").agg(F.count("*").alias("_n")).where("_n > 1").select("family")
    parts = parts.join(open_families, "family", "left_semi").withColumn(
        "pool", F.when(F.col("weight") >= TILE_SHINGLES, F.col("component")))
    pools = parts.groupBy("family", "pool").agg(F.ceil(F.sum("weight") / TILE_SHINGLES).alias("blocks"))
    blocks = saved(pools.select("family", "pool", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
                   .withColumn("own", F.xxhash64("family", F.coalesce("pool", F.lit(-1)), "block")), "blocks")
    other = blocks.select("family", F.col("pool").alias("_pool"), F.col("own").alias("_own"))
    tiles = (blocks.join(other, "family").where("own <= _own AND (pool IS NULL OR NOT pool <=> _pool)")
             .select(F.xxhash64("own", "_own").alias("tile"), F.explode(F.array_distinct(F.array("own", "_own"))).alias("own")))
    placed = members.join(parts.select("family", "component", "pool"), ["family", "component"]).join(
        pools.select("family", F.col("pool").alias("_pool"), "blocks"), "family").where("pool <=> _pool")
    own = F.xxhash64("family", F.coalesce("pool", F.lit(-1)), F.pmod(F.xxhash64("doc_id"), "blocks"))
    return placed.select("doc_id", own.alias("own")).join(tiles, "own").select("tile", "doc_id")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``words``-word shingles (A-Z read as a-z) have a
    Jaccard similarity of at least ``threshold``; ``component_id`` is the smallest id that links
    reach and ``kept`` marks its document. A document with fewer words is one shingle; a null, empty
    or blank text has none and is linked with nothing. Rows that repeat an id are one document in the
    graph. A row without an id is kept, with a null component. Other columns are ignored.
    """
    rows = band_rows(threshold)
    sketches = saved(in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_sketch, words=words, rows=rows),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, brief array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "classes")

    first = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    entries = first.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = (entries.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last"))
            .where("hub < _last").drop("_last"))
    buckets = saved(entries.join(hubs, "bucket"), "buckets")
    most = _most_differing(threshold)
    briefs = saved(first.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                   .select("doc_id", "n_shingles", "brief").dropDuplicates(["doc_id"]), "briefs")
    pairs = saved(_alike(buckets.where("doc_id != hub").select("doc_id", "hub").distinct()
                         .join(briefs.select("doc_id", "brief"), "doc_id")
                         .join(briefs.select(F.col("doc_id").alias("hub"), F.col("brief").alias("hub_brief")), "hub"), most), "pairs")
    families = saved(connected_components(_ends(pairs)), "families")
    rest = saved(_rest(buckets, briefs, families, most), "pairs")
    pairs, families = pairs.union(rest), saved(extended_components(families, _ends(rest)), "families")
    texts = saved(packed(docs.where("doc_id IS NOT NULL")).join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "texts")

    best = pairs.groupBy("doc_id").agg(F.min("hub").alias("a"), F.min_by("hub", F.struct("differing", "hub")).alias("b"))
    stars = best.select("doc_id", F.explode(F.array_distinct(F.array("a", "b"))).alias("hub"))
    links = _links(_star_tiles(stars), texts, words, threshold)
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).join(
        briefs.select("doc_id", "n_shingles"), "doc_id")
    components = saved(connected_components(links), "components")
    members = saved(_with_component(members, components, "doc_id", "component"), "members")
    components = extended_components(components, _links(_family_tiles(members), texts, words, threshold))

    named = classes.join(components, classes["first_id"] == components["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("_component"))
    joined = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _with_component(df: DataFrame, components: DataFrame, column: str, name: str) -> DataFrame:
    own = components.select(F.col("node").alias(column), F.col("component").alias("_c"))
    return df.join(own, column, "left").withColumn(name, F.coalesce("_c", column)).drop("_c")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("hub").alias("u"), F.col("doc_id").alias("v"))


def _alike(pairs: DataFrame, most: int) -> DataFrame:
    return pairs.select("hub", "doc_id", _differing("brief", "hub_brief").alias("differing")).where(F.col("differing") <= most)


def _rest(buckets: DataFrame, briefs: DataFrame, families: DataFrame, most: int) -> DataFrame:
    """Pairs of a bucket with similar signatures that are not in one family yet."""
    members = _with_component(buckets.select("bucket", "doc_id"), families, "doc_id", "family")
    split = members.groupBy("bucket").agg(F.min("family").alias("_a"), F.max("family").alias("_b")).where("_a < _b")
    members = saved(members.join(split.select("bucket"), "bucket", "left_semi").join(briefs, "doc_id"), "split")
    other = members.select("bucket", F.col("doc_id").alias("hub"), F.col("family").alias("_family"), F.col("brief").alias("hub_brief"))
    return _alike(members.join(other, "bucket").where("hub < doc_id AND family != _family"), most).distinct()
