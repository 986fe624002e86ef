"""Link documents whose sets of word shingles are similar, by a prefix-tree join.

Two sets can only be similar enough if the beginnings of both, in one order of
all shingles, have a shingle in common. So:

1. Each document posts the shingles of its set's beginning.
2. Every posted shingle names a centre: the least document that posts it. All
   documents that share a beginning's shingle meet at that centre. Of documents
   with equal sets only the least goes there; the others are linked to it.
3. A document leaves a centre where no other document's counts of shingles by
   hash range allow enough overlap. This drops most documents that merely
   quote the same passage, at a small part of the size of their sets.
4. The sets of those that stay go into one prefix tree for each centre, which
   finds the links. Centres with many documents are dealt out in parts, each
   with the centre's own set; documents that are not linked to the centre then
   also meet the other parts.
5. Links are closed to components.

The order puts shingles last that many documents have, by levels of their counts
in all documents, and sorts by hash besides. So few documents meet over a
passage, however many quote it. The order decides how much work there is,
never what is found.

Defined results: a null or blank text has an empty set and is linked with
nothing. A text with fewer words than a shingle has is one shingle. Rows that
repeat a document id count as one document that has all their links. A null
id keeps its row and links with nothing. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.joins import broadcast_if_small
from tidemark.llm.components import components
from tidemark.llm.prefix_tree import PrefixTree
from tidemark.llm.shingles import shingle_set
from tidemark.llm.stored import stored

PERCENT = 80
# A shingle comes the later, the more of these numbers of documents have it.
FREQUENT_IN = (10, 80, 640)
# Shingles are counted in so many equal ranges of the lower half of all hashes, and
# so many documents at a time are dealt out to them.
COUNT_RANGES, HALF, COUNTED_TOGETHER = 1024, np.uint64(1 << 63), 10_000
# Most documents and shingles that one tree takes before a centre is parted.
TREE_DOCUMENTS, TREE_SHINGLES = 2000, 4_000_000
# Bits of each filter of frequent shingles, shared shingles or wanted documents.
# The size is fixed; filters of more things than bits only spare less work.
FILTER_BITS = 1 << 26


def frequent_shingles(docs: DataFrame) -> list[np.ndarray]:
    """A filter of shingles for each number in FREQUENT_IN, from least to most frequent.

    All documents are counted. A shingle travels as four bytes, next to others of
    its hash range, and is told apart by these and the range.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, COUNTED_TOGETHER):
                sets = [shingle_set(text.as_py()) for text in batch["text"][at : at + COUNTED_TOGETHER]]
                # Beginnings lie in the lower half of the hashes, but for few documents.
                shingles = np.sort(np.concatenate([one[: np.searchsorted(one, HALF)] for one in sets]))
                ranges, starts = np.unique(shingles // (HALF // np.uint64(COUNT_RANGES)), return_index=True)
                parts = [part.tobytes() for part in np.split(shingles.astype(np.uint32), starts[1:])] if len(ranges) else []
                yield pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(parts, pa.binary())], ["range", "shingles"])

    def count(table: pa.Table) -> pa.Table:
        shingles, counts = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint32), return_counts=True)
        found = counts >= FREQUENT_IN[0]
        return pa.table({"place": shingles[found].astype(np.int64) & (FILTER_BITS - 1), "count": counts[found]})

    dealt = docs.select("text").mapInArrow(deal, "range int, shingles binary")
    frequent = stored(dealt.groupBy("range").applyInArrow(count, "place long, count long"), "frequent-shingles")
    return [bitmap(frequent.where(F.col("count") >= least)) for least in FREQUENT_IN]


def in_order(elements: np.ndarray, frequent: list[np.ndarray]) -> np.ndarray:
    """Ascending hashes, put in the order that all sets share."""
    places = (elements & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    level = np.zeros(len(elements), np.uint8)
    for one in frequent:
        level += is_set(one, places)
    return elements[np.argsort(level, kind="stable")]


def range_counts(elements: np.ndarray) -> np.ndarray:
    """How many elements fall in each of equal hash ranges, two to four on average.

    Hashes are spread evenly, so that no count comes near the limit of a byte.
    """
    bits = max(0, (len(elements) - 1).bit_length() - 2)
    return np.bincount((elements >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64), minlength=1 << bits).astype(np.uint8)


def features(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: set size, the beginning of its set, its range counts and a digest that equal sets share."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, beginnings, counts, digests = [], [], [], []
            for text in batch["text"]:
                elements = shingle_set(text.as_py())
                size = len(elements)
                start = in_order(elements, frequent.value)[: size - -(-percent * size // 100) + 1] if size else elements
                sizes.append(size)
                beginnings.append(start.view(np.int64))
                counts.append(range_counts(elements).tobytes() if size else b"")
                digests.append(hashlib.blake2b(elements, digest_size=16).digest())
            arrays = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(beginnings, pa.list_(pa.int64())), pa.array(counts, pa.binary()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "size", "beginning", "counts", "digest"])

    schema = "doc_id long, size long, beginning array<long>, counts binary, digest binary"
    return stored(docs.select("doc_id", "text").mapInArrow(describe, schema), "shingle-features")


def bitmap(places: DataFrame) -> np.ndarray:
    """One bit for each number below FILTER_BITS, set where ``places`` (place) has it, 32768 in a row."""
    number = F.col("place") + 1  # buckets are numbered from 1 on
    bits = places.select(F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit"))
    maps = bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    whole = np.zeros((FILTER_BITS // 32768 + 2, 4096), np.uint8)
    for bucket, one in zip(maps["bucket"].to_pylist(), maps["bits"].to_pylist()):
        whole[bucket] = np.frombuffer(one, np.uint8)
    return whole


def is_set(whole: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits of some places are set."""
    bucket, bit = places // 32768 + 1, places % 32768
    return ((whole[bucket, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)


def centres(described: DataFrame) -> DataFrame:
    """The centres at which each document meets others: (doc_id, centre)."""
    known = described.where("doc_id is not null").select("doc_id", "beginning")
    ends = known.select("doc_id", F.explode("beginning").alias("shingle")).groupBy("shingle")
    shared = stored(
        ends.agg(F.min("doc_id").alias("centre"), F.count("*").alias("posts")).where("posts > 1").select("shingle", "centre"),
        "shared-shingles",
    )
    place = F.col("shingle").bitwiseAND(FILTER_BITS - 1).alias("place")
    filled = known.sparkSession.sparkContext.broadcast(bitmap(shared.select(place)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["beginning"].flatten().to_numpy()
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), pa.compute.list_value_length(batch["beginning"]).to_numpy())
            found = is_set(filled.value, shingles & (FILTER_BITS - 1))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[found]), pa.array(shingles[found])], ["doc_id", "shingle"])

    # Most shingles stand in one document only and need not travel again.
    posted = known.mapInArrow(post, "doc_id long, shingle long")
    return posted.join(shared, "shingle").select("doc_id", "centre").distinct()


def may_match(sizes: np.ndarray, counts: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets' range counts allow enough overlap with another set of the list."""
    keep = np.zeros(len(sizes), bool)
    order = np.argsort(sizes, kind="stable")
    ranges = np.array([len(c) for c in counts])
    for width in np.unique(ranges):
        # Sets of this many ranges, and those of twice as many that are not too large.
        near = order[(ranges[order] == width) | (ranges[order] == 2 * width)]
        folded = np.stack([counts[i] if len(counts[i]) == width else counts[i].reshape(-1, 2).sum(1) for i in near])
        size = sizes[near]
        for at in range(int(np.count_nonzero(ranges[near] == width))):
            end = int(np.searchsorted(size, size[at] * 100 // percent, "right"))
            if end > at + 1:
                most = np.minimum(folded[at], folded[at + 1 : end]).sum(1)
                enough = (100 + percent) * most >= percent * (size[at] + size[at + 1 : end])
                keep[near[at + 1 : end][enough]] = True
                keep[near[at]] |= bool(enough.any())
    return keep


def distinct_sets(described: DataFrame) -> DataFrame:
    """The least document with each set that is not empty: (digest, first)."""
    known = described.where("doc_id is not null and size > 0")
    return stored(known.groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")


def meetings(described: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Who goes into which tree: (doc_id, centre, part, parts), only documents that are the first with a set."""
    posts = stored(centres(described).join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "centres")
    load = posts.join(described.select("doc_id", "size"), "doc_id").groupBy("centre").agg(F.count("*").alias("documents"), F.sum("size").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("documents") / TREE_DOCUMENTS, F.col("shingles") / TREE_SHINGLES)).cast("int")
    large = stored(load.select("centre", parts.alias("parts")).where("parts > 1"), "large-centres")
    # Few centres are large. A join that deals rows out by centre would put all parts of one in one task.
    met = posts.join(described.select("doc_id", "size", "counts"), "doc_id").join(broadcast_if_small(large), "centre", "left")
    met = met.withColumn("parts", F.coalesce("parts", F.lit(1)))
    met = met.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))

    def keep_possible(table: pa.Table) -> pa.Table:
        # In a centre of several parts, a partner may be in another part.
        if table["parts"][0].as_py() == 1:
            counts = [np.frombuffer(c.as_py(), np.uint8) for c in table["counts"]]
            table = table.filter(pa.array(may_match(table["size"].to_numpy(), counts, percent)))
        return table.select(["doc_id", "centre", "part", "parts"])

    kept = stored(met.groupBy("centre", "part").applyInArrow(keep_possible, "doc_id long, centre long, part int, parts int"), "possible")
    # A centre is spared if all its documents meet at one lower centre anyway.
    lowest = kept.groupBy("doc_id").agg(F.min("centre").alias("lowest"))
    homes = kept.join(lowest, "doc_id").groupBy("centre").agg(F.min("lowest").alias("low"), F.max("lowest").alias("high"))
    kept = kept.join(homes.where("low < high or low = centre").select("centre"), "centre")
    everywhere = F.when(F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    return stored(kept.select("doc_id", "centre", F.explode(everywhere).alias("part"), "parts").distinct(), "meetings")


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole shingle sets of at least the documents in ``wanted``: (doc_id, elements)."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("place")
    filled = docs.sparkSession.sparkContext.broadcast(bitmap(wanted.select(place)))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.flatnonzero(is_set(filled.value, batch["place"].to_numpy()))
            for at in range(0, len(found), 500):
                some = batch.take(pa.array(found[at : at + 500]))
                sets = [shingle_set(t.as_py()).tobytes() for t in some["text"]]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "elements"])

    placed = docs.where("doc_id is not null").select("doc_id", "text", place)
    return placed.mapInArrow(shingle, "doc_id long, elements binary")


def tree_links(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that each tree finds, as (a, b), and whether ``a`` is linked to the tree's centre."""

    def link(table: pa.Table) -> pa.Table:
        centre, tree = table["centre"][0].as_py(), PrefixTree(percent)
        sets = sorted(zip(table["doc_id"].to_pylist(), table["elements"]), key=lambda x: x[0])
        for doc_id, elements in sets:
            tree.add(doc_id, np.frombuffer(elements.as_py(), np.uint64))
        ids = [doc_id for doc_id, _ in sets]
        groups = [tree.groups.find(i) for i in ids]
        home = tree.groups.find(centre)
        n = len(ids)
        columns = {"a": ids, "b": groups, "centre": [centre] * n, "parts": table["parts"].slice(0, n), "loose": [g != home for g in groups]}
        return pa.table(columns)

    grouped = met.join(sets, "doc_id").groupBy("centre", "part")
    return grouped.applyInArrow(link, "a long, b long, centre long, parts int, loose boolean")


def similarity_links(docs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents, though not every pair of them."""
    firsts = distinct_sets(described)
    met = meetings(described, firsts, percent)
    sets = sets_of(docs, met)
    found = stored(tree_links(met, sets, percent), "tree-links")
    loose = found.where("parts > 1 and loose").select(F.col("a").alias("doc_id"), "centre", "parts").distinct()
    copies = described.join(firsts, "digest").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = found.select("a", "b").unionByName(copies)
    if loose.isEmpty():
        return links
    # Each block of loose documents meets every part of its centre.
    blocks = loose.groupBy("centre").agg(F.ceil(F.count("*") / TREE_DOCUMENTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int")
    visits = loose.join(blocks, "centre").select(
        "doc_id", "centre", "parts", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    hosts = met.join(blocks, "centre").select(
        "doc_id", "centre", "parts", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part"
    )
    again = visits.unionByName(hosts).distinct().withColumn("part", F.struct("part", "block"))
    return links.unionByName(tree_links(again, sets, percent).select("a", "b"))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles and component_id, the least document it is linked to."""
    described = features(docs, percent)
    found = components(similarity_links(docs, described, percent)).withColumnRenamed("id", "doc_id")
    return described.join(found, "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their five-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
