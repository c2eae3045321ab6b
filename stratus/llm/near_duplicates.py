"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A permutation scatters a document's shingles over a ring; a second one, fixed,
gives each place of the ring a value.  Coordinate ``k`` of the signature is the
least value met when the second permutation is turned by ``k`` places, so two
permutations make all coordinates.  Bands of coordinates name the buckets in
which documents meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.blocks import dealt, roots, runs, shared
from stratus.llm.components import components
from stratus.llm.shingles import SIMILAR_PERCENT, shingle_sets
from stratus.llm.tables import bound_batches, stored
from stratus.llm.text_arrays import mix, utf8

#: 64 bands of 8 coordinates: a pair of similarity 0.75 meets with probability
#: 0.999, one of 0.9 always, one of 0.3 in 1 of 240 cases.
BANDS, ROWS = 64, 8
_RING_BITS = 20
#: Buckets of more members are compared inside tasks, in chunks of this size, instead of as pairs.
PAIRED, BLOCK = 24, 512


@lru_cache(maxsize=1)
def _ring() -> np.ndarray:
    """At row ``i``, the values of place ``i`` under every turn of the second permutation."""
    values = np.random.default_rng(7).permutation(1 << _RING_BITS).astype(np.uint32)
    turned = np.concatenate([values, values[: BANDS * ROWS]])
    return np.lib.stride_tricks.sliding_window_view(turned, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a set that isn't empty.  The shingles' hashes are the first permutation."""
    ring, place = _ring(), (shingles >> np.uint64(64 - _RING_BITS)).astype(np.int64)
    least = ring[place[:1024]].min(axis=0)
    for at in range(1024, len(place), 1024):
        np.minimum(least, ring[place[at : at + 1024]].min(axis=0), out=least)
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band; equal bands at other positions differ."""
    rows = coordinates.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, low, high, bands = [], [], [], []
        for own in shingle_sets(*utf8(batch.column("text"))):
            size.append(len(own))
            low.append(int(own.sum().view(np.int64)) if len(own) else 0)
            high.append(int(mix(own).sum().view(np.int64)) if len(own) else 0)
            bands.append(band_keys(signature(own)) if len(own) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "low", "high", "bands"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ours, theirs = shingle_sets(*utf8(batch.column("text_a"))), shingle_sets(*utf8(batch.column("text_b")))
        linked = []
        for x, y in zip(ours, theirs):
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(both > 0 and 100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    bound_batches(pairs.sparkSession)
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents whose sets of 5-word shingles have a similarity of at least 0.75
    are linked; ``component_id`` is the least id reachable over links and
    ``kept`` marks the document that bears it.

    Texts with the same set form a class that its least id stands for.  In each
    bucket, all classes are compared with the least and the greatest; these
    links join most of a group.  Only in buckets that still hold several
    components, the classes outside the largest are compared with every class
    of another component; in large ones that happens block by block, and one link
    a member leaves a block.  So no pair that could join two components is left
    out, and no step lists the pairs of a large group.

    A null or empty text, or one without words, has no shingle and no link.
    Rows that repeat an id belong to the same component.  A row without an id is
    kept and linked with nothing.  Other columns of ``docs`` are ignored.
    """
    bound_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(
        source.mapInArrow(_sketches, "doc_id long, n_shingles long, low long, high long, bands array<long>"), "sketches"
    )
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"))
    copies = (
        usable.join(classes.select("low", "high", "n_shingles", "rep"), ["low", "high", "n_shingles"])
        .where("doc_id != rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    )

    places = classes.select("rep", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least != most")
    members = stored(places.join(shared, "bucket"), "buckets")
    ends = F.explode(F.array("least", "most")).alias("end")
    first = stored(
        members.select("rep", ends).where("rep != end")
        .select(F.least("rep", "end").alias("a"), F.greatest("rep", "end").alias("b")).distinct(),
        "pairs",
    )
    wanted = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = stored(source.join(wanted, "doc_id", "left_semi"), "candidates")
    links = stored(_links(first, texts), "links")

    small, large = _open_buckets(members, components(links))
    rest = _open_pairs(small).join(first, ["a", "b"], "left_anti")
    all_links = links.union(_links(rest, texts)).union(_links_in_blocks(large, texts)).union(copies)
    found = components(all_links)
    joined = sketches.select("doc_id", "n_shingles").join(found, sketches.doc_id == found.node, "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _open_buckets(members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets that hold several components, with their own and the largest one.

    The second table has the buckets of more than ``PAIRED`` members, with the number of their chunks.
    """
    placed = members.select("bucket", "rep").join(found, F.col("rep") == found.node, "left").select(
        "bucket", "rep", F.coalesce("component", "rep").alias("part")
    )
    buckets = (
        placed.groupBy("bucket", "part").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"), F.sum("n").alias("size"))
        .where("parts > 1").select("bucket", F.col("top.part").alias("main"), F.ceil(F.col("size") / BLOCK).cast("int").alias("chunks"), "size")
    )
    open_ = stored(placed.join(buckets, "bucket"), "open")
    return open_.where(F.col("size") <= PAIRED), open_.where(F.col("size") > PAIRED)


def _open_pairs(open_: DataFrame) -> DataFrame:
    """Pairs of different components that share a bucket and have an end outside its largest component."""
    outside = open_.where("part != main").select("bucket", F.col("rep").alias("x"), F.col("part").alias("x_part"))
    return (
        outside.join(open_.select("bucket", "rep", "part"), "bucket").where("part != x_part")
        .select(F.least("x", "rep").alias("a"), F.greatest("x", "rep").alias("b")).distinct()
    )


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in runs(batches, ["bucket", "low", "high"]):
        ids, chunk = rows["rep"].to_numpy(), rows["chunk"].to_numpy()
        sets = list(shingle_sets(*utf8(rows["text"])))
        size = np.fromiter(map(len, sets), np.int64, len(sets))
        both = shared(np.repeat(np.arange(len(sets)), size), np.concatenate(sets), len(sets)).astype(np.int64)
        close = (both > 0) & (100 * both >= SIMILAR_PERCENT * (size[:, None] + size[None, :] - both))
        if chunk.min() != chunk.max():
            close &= chunk[:, None] != chunk[None, :]
        root = roots(ids, close)
        yield pa.RecordBatch.from_arrays([pa.array(ids[root != ids]), pa.array(root[root != ids])], ["a", "b"])


def _links_in_blocks(open_: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join the similar members of each bucket, all compared with each other; one a member at most."""
    members = open_.join(texts, open_.rep == texts.doc_id).select("bucket", "chunks", "rep", "text")
    return dealt(members, ["bucket"], F.col("rep")).mapInArrow(_compare_blocks, "a long, b long")
