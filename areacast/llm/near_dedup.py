"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Equal sets are one node from the
start, so exact copies cost nothing further. The minima of many universal
hashes over a set are cut into bands; nodes that agree on a band share a
bucket. Candidates from the buckets are checked on their signatures and then
on their full sets, and confirmed links are joined into components.

No bucket is turned into all its pairs. In each round every node is tried only
against the node that leads one of its buckets and agrees with it on the most
bands. This soon joins even very large groups. What is left are buckets
whose nodes are in different components. There the signatures, and where they
agree the full sets, are compared block by block, so no link between components
goes unseen. Only links that join components come out, fewer than a block has
nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.components import connected_components
from areacast.llm.shared import read_table, version_of, written
from areacast.llm.word_hashes import RangeHash, mixed, sequence_hashes, word_blocks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Two sets of similarity 0.8 share none of 36 bands of 5 minima with a chance of one in 1.6 million.
BANDS, BAND_MINIMA = 36, 5
#: Share of equal minima below which full sets aren't compared; five standard deviations under 0.8.
LEAST_AGREEMENT = 0.65
#: Rounds in which nodes are tried against the leaders of their buckets.
LEADER_ROUNDS = 2
#: Shingles whose minima are taken together; a longer text is taken alone.
RUN_SHINGLES = 1 << 15
#: Nodes of a bucket, and bytes of their texts, that are compared at a time; a larger bucket is compared block by block.
BLOCK_NODES, BLOCK_BYTES = 512, 4 << 20

_random = np.random.default_rng(0xA11CE)
_FACTORS = _random.integers(1, 1 << 63, BANDS * BAND_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, BANDS * BAND_MINIMA, dtype=np.uint64)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``length`` words; A-Z count as a-z.

    A text of fewer words is one shingle, a text without words has none.
    """
    for _, bounds, words in word_blocks(texts, lower=True):
        shingles = sequence_hashes(words, length)
        whole = RangeHash(words)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= length:
                yield np.unique(shingles[begin:end - length + 1])
            else:
                yield whole(np.array([begin]), np.array([end])) if end > begin else words[:0]


def _described(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, band keys and signature of each of several sets, none of them empty."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat(shingles * factor + term, starts)
                       for factor, term in zip(_FACTORS, _TERMS)], axis=1)
    keys = sequence_hashes(minima.ravel(), BAND_MINIMA)[::BAND_MINIMA].reshape(-1, BANDS)
    return (mixed(np.add.reduceat(mixed(shingles), starts)).view(np.int64),
            mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64),
            (minima >> np.uint64(48)).astype(np.uint16))


def _signatures(length: int):
    """From (id, version, text) to set size, node, band keys and signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, run, held, described = [], [], 0, []
            for own in shingle_sets(batch.column(2), length):
                sizes.append(len(own))
                if len(own):
                    run.append(own)
                    held += len(own)
                if held >= RUN_SHINGLES:
                    described.append(_described(run))
                    run, held = [], 0
            if run:
                described.append(_described(run))
            nodes, keys, signatures = [], [], []
            for some in described:
                nodes.extend(some[0].tolist())
                keys.extend(some[1])
                signatures.extend(row.tobytes() for row in some[2])
            filled = pa.array(np.where(np.array(sizes, np.int64) > 0, np.cumsum(np.array(sizes) > 0) - 1, -1))
            filled = pc.if_else(pc.greater_equal(filled, 0), filled, None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()).take(filled), pa.array(keys, pa.list_(pa.int64())).take(filled),
                 pa.array(signatures, pa.binary()).take(filled)],
                ["id", "version", "n_shingles", "node", "keys", "signature"])
    return sign


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets, each a sorted array, have the similarity."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    places = np.minimum(np.searchsorted(other, one), len(other) - 1)
    shared = int(np.count_nonzero(other[places] == one))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _likely_pairs(band: int, block: np.ndarray, component: np.ndarray, signatures: np.ndarray, keys: np.ndarray,
                  least: float) -> Iterator[tuple[int, int]]:
    """Pairs across components with ``least`` equal minima; those of an earlier shared band are left to its bucket.

    Whether a band is shared shows in its key only: signatures of large sets often agree where their minima don't.
    Nodes are sorted by component. If they are of two blocks, pairs within one are left to the block itself.
    """
    minima = np.ascontiguousarray(signatures.T)
    beyond = np.searchsorted(component, component, "right")
    two_blocks = block.min() < block.max()
    for i in range(np.searchsorted(beyond, len(component))):
        equal = minima[:, beyond[i]:] == minima[:, i, None]
        likely = equal.view(np.uint8).sum(axis=0, dtype=np.uint8) >= least
        if two_blocks:
            likely &= block[beyond[i]:] != block[i]
        others = np.flatnonzero(likely)
        seen = (keys[beyond[i] + others, :band] == keys[i, :band]).any(axis=1)
        for j in others[~seen]:
            yield i, beyond[i] + j


def _links_in_buckets(length: int, percent: int):
    """From (band, nodes of one or two blocks of a bucket) to links that join their components."""
    least = LEAST_AGREEMENT * percent / SIMILARITY_PERCENT * len(_FACTORS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for band, nodes in zip(batch.column(0).to_pylist(), batch.column(1)):
                nodes = pa.RecordBatch.from_struct_array(nodes.values).sort_by("component")
                node, component, block = (nodes[c].to_numpy() for c in ("node", "component", "block"))
                signatures = np.frombuffer(b"".join(nodes["signature"].to_pylist()), np.uint16)
                keys = nodes["keys"].flatten().to_numpy().reshape(-1, BANDS)
                pairs = np.array(list(_likely_pairs(
                    band, block, component, signatures.reshape(-1, len(_FACTORS)), keys, least)), np.int64).reshape(-1, 2)
                needed = np.unique(pairs)
                sets = dict(zip(needed.tolist(), shingle_sets(nodes["text"].take(pa.array(needed)), length)))
                component = component.copy()
                for i, j in pairs.tolist():
                    if component[i] != component[j] and _similar(sets[i], sets[j], percent):
                        component[component == component[j]] = component[i]
                        found.append((node[i], node[j]))
            found = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
    return link


def _confirmed(length: int, percent: int):
    """From (a, b, signatures, texts) to the pairs whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, len(_FACTORS))
                          for i in (2, 3))
            likely = (one == other).mean(axis=1) >= LEAST_AGREEMENT * percent / SIMILARITY_PERCENT
            batch = batch.filter(pa.array(likely))
            similar = [_similar(x, y, percent) for x, y in
                       zip(shingle_sets(batch.column(4), length), shingle_sets(batch.column(5), length))]
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))
    return confirm


def _grouped_rows(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """For each row its id, version of the text, set size and component; the component is null without words."""
    if not 60 <= percent <= 100:
        raise ValueError("the bands are laid out for a similarity of 60 to 100 percent")
    texts = docs.select(F.col(id_col).alias("id"), version_of(F.col(text_col)).alias("version"),
                        F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = written(texts.mapInArrow(
        _signatures(shingle_words),
        f"id {id_type}, version long, n_shingles long, node long, keys array<long>, signature binary"), "signatures")

    entries = rows.select("node", F.posexplode("keys").alias("band", "key"))
    shared = entries.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    members = written(entries.join(shared.select("key"), "key").distinct(), "buckets")
    examples = rows.join(members.select("node").distinct(), "node").groupBy("node").agg(
        F.min_by(F.struct("id", "version", "signature", "keys"), F.struct("id", "version")).alias("at")).select("node", "at.*")
    candidates = written(texts.join(
        examples, texts["id"].eqNullSafe(examples["id"]) & (texts["version"] == examples["version"]))
        .dropDuplicates(["node"])
        .select("node", "signature", "keys", "text", F.octet_length("text").alias("size")), "candidates")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one, other = (candidates.select(*[F.col(c).alias(f"{c}_{side}") for c in ("node", "signature", "text")])
                      for side in "ab")
        return written(pairs.join(one, F.col("a") == F.col("node_a")).join(other, F.col("b") == F.col("node_b"))
                       .select("a", "b", "signature_a", "signature_b", "text_a", "text_b")
                       .mapInArrow(_confirmed(shingle_words, percent), "a long, b long"), "links")

    components = None

    def joined(links: DataFrame) -> DataFrame:
        """The components with more links between them."""
        if components is not None:
            links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return written(connected_components(links), "components")

    def grouped() -> DataFrame:
        """The bucket members with their components so far."""
        if components is None:
            return members.withColumn("component", F.col("node"))
        return members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    for turn in range(LEADER_ROUNDS):
        leaders = grouped().groupBy("key").agg(
            F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("leader"))
        tried = (grouped().join(leaders, "key").filter("component <> leader.component")
                 .groupBy("node", F.col("leader.node").alias("leader")).agg(F.count("*").alias("bands"))
                 .groupBy(F.col("node").alias("a")).agg(F.max_by("leader", F.struct("bands", "leader")).alias("b")))
        components = joined(confirmed(tried))

    split = grouped().join(candidates.select("node", "size"), "node").groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"),
    ).filter("low < high")
    placed = (grouped().join(split.select("key", "blocks"), "key").join(candidates.drop("size"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    found = placed.groupBy("band", "key", F.least("block", "other"), F.greatest("block", "other")).agg(
        F.collect_list(F.struct("node", "component", "block", "signature", "keys", "text")).alias("nodes")
    ).select("band", "nodes").mapInArrow(_links_in_buckets(shingle_words, percent), "a long, b long")
    components = joined(found)

    return rows.select("id", "version", "n_shingles", "node").join(components, "node", "left").select(
        "id", "version", "n_shingles", F.coalesce("component", "node").alias("component"))


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per input row with the group of near copies it belongs to.

    Two documents are linked if their sets of distinct shingles (lower-cased
    A-Z, words between ASCII white space) have a Jaccard similarity of at
    least ``percent``; groups are the connected components of the links.

    Returned: the id, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id of the group) and ``kept`` (the id is that one). A text without
    words is linked with nothing. A shorter text than a shingle is one
    shingle. Repeated rows are copies of each other. Null ids stand behind all
    others; a group of null ids only has a null ``component_id`` and is kept.
    Other columns are ignored.
    """
    rows = _grouped_rows(docs, id_col, text_col, shingle_words, percent)
    least = rows.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows that stay, with all their columns: one of each group of near copies.

    Of a group the row with the smallest id stays; null ids stand behind all
    others. Rows without words all stay. Rows that repeat both id and text
    count as one.
    """
    rows = _grouped_rows(docs, id_col, text_col, shingle_words, percent)
    first = rows.filter("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("without_id"), "id", "version")).alias("first"))
    kept = first.select("first.id", "first.version").unionByName(
        rows.filter("component is null").select("id", "version")).select(
        F.col("id").alias("__kept_id"), F.col("version").alias("__kept_version"))
    versions = docs.withColumn("__version", version_of(F.col(text_col)))
    return (versions.join(kept, F.col(id_col).eqNullSafe(F.col("__kept_id"))
                          & (F.col("__version") == F.col("__kept_version")), "left_semi")
            .dropDuplicates([id_col, "__version"]).drop("__version"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near copies, on shingles of four words."""
    return mark_near_copies(read_table(spark, tables, "documents"), shingle_words=4)
