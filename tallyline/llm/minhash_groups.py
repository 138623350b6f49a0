"""Groups of near-duplicate documents, found by their MinHash signatures.

A signature holds one byte for each of ``CHUNKS * WIDTH`` hash functions.  Two
signatures that differ in at most ``RADIUS`` bytes differ in at most one byte
of some chunk.  So each chunk is looked up once for every byte it may be wrong
in, with that byte left out: no pair within the radius is missed.  Documents
with 80 % of their shingles in common differ in 8 bytes of 40 on average, and
even those beyond the radius share a chunk in all but 2 of 100,000 cases.

Links are confirmed on the full sets.  Documents that match well are brought
together first and grouped there, so that a large family of copies is joined
without comparing all its pairs.  After that only documents that share a chunk
with another group are left; they visit that group and are compared there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import components
from tallyline.llm.hashing import Words, mix, range_hashes, text_buffer, text_parts
from tallyline.llm.similarity_join import linked_roots
from tallyline.session import checkpoint

CHUNKS, WIDTH = 8, 5
RADIUS = 2 * CHUNKS - 1
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, CHUNKS * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Documents meet where this many hash functions agree in full, once for each group of functions.
MEETING, MEETINGS = 3, 2
GROUP = 2000  # sets compared in one place at a time
_SLICE = 1 << 14  # shingles hashed by all functions at a time

SIGNED = "doc_id bigint, n_shingles bigint, set_key bigint, signature array<bigint>, meetings array<bigint>"


def shingle_sets(column, n: int) -> list[np.ndarray]:
    """The sorted distinct runs of ``n`` words of each text; all words as one run if there are fewer."""
    words = Words(*text_buffer(column), lower=True)
    at, keys = words.windows(n)
    cuts = np.searchsorted(at, words.first)
    out = []
    for a, b, first, last in zip(cuts[:-1], cuts[1:], words.first[:-1], words.first[1:]):
        short = b == a and last > first
        out.append(range_hashes(words.hashes, np.array([first]), np.array([last])) if short else np.unique(keys[a:b]))
    return out


def least_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    parts = [(shingles[a : a + _SLICE, None] * _FACTORS).min(axis=0) for a in range(0, len(shingles), _SLICE)]
    return np.min(parts, axis=0)


def _set_key(shingles: np.ndarray) -> int:
    """One fingerprint for the whole set."""
    return int(range_hashes(shingles, np.array([0]), np.array([len(shingles)])).view(np.int64)[0])


def signed_documents(docs: DataFrame, n: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, signature, meetings)`` of every document; the last three NULL for texts without words."""

    def sign(batches):
        for batch in text_parts(batches):
            sets = shingle_sets(batch.column("text"), n)
            least = [least_hashes(s) if len(s) else None for s in sets]
            signatures = [None if m is None else (mix(m) & np.uint64(255)).astype(np.uint8).view(np.int64) for m in least]
            met = [None if m is None else mix(m[: MEETING * MEETINGS].reshape(MEETINGS, MEETING)).sum(axis=1, dtype=np.uint64).view(np.int64) for m in least]
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array(signatures, pa.list_(pa.int64())),
                pa.array(met, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature", "meetings"])

    return docs.mapInArrow(sign, SIGNED)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Lookup keys of each signature, a row of bytes: every chunk with each of its bytes left out."""
    chunks = signatures.reshape(-1, CHUNKS, WIDTH).astype(np.int64)
    keys = np.zeros((len(chunks), CHUNKS, WIDTH), np.int64)
    for out in range(WIDTH):
        for i in range(WIDTH):
            if i != out:
                keys[:, :, out] = keys[:, :, out] << 8 | chunks[:, :, i]
    return (np.arange(CHUNKS * WIDTH) << 32) | keys.reshape(len(chunks), -1)


def signature_keys(sets: DataFrame) -> DataFrame:
    """``(key, set_key)``: all lookup keys of all signatures."""

    def run(batches):
        for batch in batches:
            raw = batch.column("signature").flatten().to_numpy(zero_copy_only=False)
            keys = chunk_keys(np.ascontiguousarray(raw).view(np.uint8).reshape(batch.num_rows, -1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), batch.column("set_key").take(pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1])))], ["key", "set_key"]
            )

    return sets.select("set_key", "signature").mapInArrow(run, "key bigint, set_key bigint")


def _links_in_places(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links that connect all linked sets of one place; ``placed`` holds ``(set_key, place)``."""
    placed = checkpoint(placed)
    tasks = 1 + placed.count() // GROUP

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("set_key", "ascending")])
        keys, place = table.column("set_key").to_numpy(), table.column("place").to_numpy()
        shingles = table.column("shingles").combine_chunks()
        values, ends = shingles.flatten().to_numpy(), np.append(0, np.cumsum(shingles.value_lengths().to_numpy()))
        links = [np.zeros((2, 0), np.int64)]
        edges = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1], [True])))
        for low, high in zip(edges[:-1], edges[1:]):
            root = linked_roots([values[ends[i] : ends[i + 1]] for i in range(low, high)], percent)
            other = np.flatnonzero(root != np.arange(high - low))
            links.append(np.stack((keys[low + other], keys[low + root[other]])))
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": a, "b": b})

    full = placed.join(sets.select("set_key", "shingles"), "set_key").withColumn("task", F.pmod("place", F.lit(tasks)))
    return full.groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def _meeting_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links among sets for which a few hash functions agree."""
    met = sets.select("set_key", F.posexplode("meetings").alias("round", "meeting"))
    sizes = met.groupBy("round", "meeting").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A crowded meeting is dealt anew in each round, so that its parts still connect.
    part = F.pmod(F.xxhash64("set_key", "round"), F.ceil(F.col("n") / GROUP))
    return _links_in_places(met.join(sizes, ["round", "meeting"]).select("set_key", F.xxhash64("round", "meeting", part).alias("place")), sets, percent)


def _remaining_links(keys: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a key but are in different groups so far.

    The largest group of a key is its host, and the sets of all others are its
    guests.  A host's members and guests are compared in one place or, if they
    are many, in blocks: every block of guests with every block of all.
    """
    grouped = keys.join(found.withColumnRenamed("id", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    kinds = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    hosts = kinds.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("host"), F.count(F.lit(1)).alias("kinds"))
    invited = grouped.join(hosts.filter("kinds > 1").drop("kinds"), "key").withColumn("guest", F.col("component") != F.col("host"))
    invited = checkpoint(invited.groupBy("host", "set_key").agg(F.max("guest").alias("guest")))
    blocks = invited.groupBy("host").agg(F.ceil(F.count_if("guest") / GROUP).alias("rows"), F.ceil(F.count(F.lit(1)) / GROUP).alias("columns"))

    every = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("set_key", F.lit(n)), F.col(n))
    place = lambda row, column: F.xxhash64("host", row, column)
    down = F.transform(every("rows"), lambda row: place(row, own("columns")))
    across = F.when(F.col("guest"), F.transform(every("columns"), lambda column: place(own("rows"), column))).otherwise(F.array().cast("array<bigint>"))
    placed = invited.join(blocks, "host").select("set_key", F.explode(F.array_union(down, across)).alias("place"))
    return _links_in_places(placed, sets, percent)


def near_duplicate_groups(docs: DataFrame, n: int = 2, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: documents connected by sets of ``n``-word shingles ``percent`` % similar.

    Words are runs without ASCII white space, A-Z folded; a text of fewer than
    ``n`` words is one shingle.  ``component_id`` is the smallest id that links
    reach, the document's own if it links with nothing, as texts without words
    and NULL texts do.  ``kept`` marks the document of that id.  Repeated rows
    share an id and thus ``kept``; a NULL id is no group's smallest unless it
    is alone.  An empty table gives an empty result.  Other columns are not
    read.  Sets are told apart by 64-bit fingerprints.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = checkpoint(signed_documents(docs, n))
    # One document stands for all with the same set.
    sets = signed.filter("set_key IS NOT NULL").dropDuplicates(["set_key"])
    keys = signature_keys(sets)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    keys = checkpoint(keys.join(shared, "key"))
    partners = sets.join(keys.select("set_key").distinct(), "set_key", "left_semi")
    sets = checkpoint(_with_shingles(docs, partners, n))
    first = components(_meeting_links(sets, percent))
    joined = components(first.toDF("a", "b").union(_remaining_links(keys, sets, first, percent)))

    labelled = signed.join(joined.withColumnRenamed("id", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = labelled.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    out = labelled.join(least, "component", "left").withColumn("component_id", F.coalesce("least", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _with_shingles(docs: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """``sets`` with their shingles, read again from one of their texts."""

    def read(batches):
        for batch in text_parts(batches):
            found = shingle_sets(batch.column("text"), n)
            # An id may be repeated with another text.
            own = [i for i, (s, key) in enumerate(zip(found, batch.column("set_key").to_pylist())) if len(s) and _set_key(s) == key]
            columns = [batch.column(c).take(pa.array(own, pa.int64())) for c in ("set_key", "meetings")]
            shingles = pa.array([found[i].view(np.int64) for i in own], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns, shingles], ["set_key", "meetings", "shingles"])

    wanted = sets.select(F.col("doc_id").alias("id"), "set_key", "meetings")
    texts = docs.join(wanted, docs.doc_id.eqNullSafe(F.col("id")))
    texts = texts.select("text", "set_key", "meetings")
    return texts.mapInArrow(read, "set_key bigint, meetings array<bigint>, shingles array<bigint>")
