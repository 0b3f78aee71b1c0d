"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are collapsed to a single representative.
2. The index keys of all signatures are shuffled to find keys shared by multiple documents.
3. Documents that share a key are assigned to its *pivot*, the smallest doc_id among them. A
   *canopy* is the set of documents with the same pivot, so two documents that share a hundred keys
   co-occur in only a few canopies.
4. Each canopy is split into blocks of bounded size. A task processes a *tile* (a pair of blocks):
   it filters by signature distance, verifies matches on the full shingle sets, and emits only the
   links needed to connect them. Adjacent blocks are compared first, which connects most of a large
   cluster in linear time.
5. In canopies with more than two blocks, a second pass compares the remaining candidates that could
   still merge two components.

No step materializes all pairs in a cluster, and neither bucket sizes nor match counts are capped.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.llm.batches import split_batches_by_size, mix64, find_run_starts
from ballotstar.llm.columns import id_and_text_columns, positions, row_struct
from ballotstar.llm.execution import (
    PACKED_SCHEMA,
    Batches,
    hint_shuffle_hash,
    compute_num_groups,
    map_batches,
    pack_records,
    stage,
    unpack_records,
)
from ballotstar.llm.minhash import MinHashIndex
from ballotstar.operators.components import connected_components
from ballotstar.operators.joins import join_on, lookup_join

KEYS_PER_GROUP = 1_000_000
# For block sizing, a text counts as one document per this many bytes, so blocks hold fewer long texts.
DOCUMENT_BYTES = 8192
MIN_BLOCK_SIZE = 64

_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8")])


def group_near_duplicates(
    docs: DataFrame, index: MinHashIndex = MinHashIndex(), block_documents: int = 1000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Near-duplicate documents are linked and grouped into connected components. A component's id is
    its smallest doc_id, and that document is kept. The similarity threshold is inclusive.
    ``block_documents`` sizes the tiles to fit executor memory and does not affect the result.

    Null or empty texts are never linked, and texts are never truncated. Rows with a null id are
    never linked and are always kept. Rows that share an id are treated as one document with the
    links of all its texts, so they are kept or dropped together. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = docs.select(*id_and_text_columns())
    sketches = stage(
        map_batches(
            texts,
            partial(_compute_signatures, index=index),
            "doc_id long, n_shingles long, digest binary, signature binary",
        )
    )
    labels = _find_duplicate_components(texts, sketches, index, block_documents)
    component = F.coalesce("component", "doc_id")
    return join_on(sketches, labels, ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, index: MinHashIndex = MinHashIndex()
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, with all columns unchanged."""
    duplicate_ids = stage(
        group_near_duplicates(docs, index).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_struct())
    return join_on(rows, hint_shuffle_hash(duplicate_ids), ["doc_id"], "anti").select(
        "row.*"
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, index: MinHashIndex, block_documents: int
) -> DataFrame:
    """Return the ``component`` of every ``doc_id`` with at least one link."""
    valid_sketches = sketches.filter("n_shingles > 0 and doc_id is not null")
    representatives = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.first("signature").alias("signature")
        )
    )
    exact_links = lookup_join(
        valid_sketches.select("doc_id", "digest"),
        representatives.drop("signature"),
        ["digest"],
    )
    exact_links = exact_links.filter("doc_id != original").select("doc_id", "original")

    members = stage(_build_canopies(representatives, index))
    member_ids = hint_shuffle_hash(members.select("doc_id").distinct())
    texts = texts.join(member_ids, "doc_id", "semi").distinct()
    texts = stage(texts.withColumn("weight", _block_weight(members, block_documents)))
    members = stage(
        _assign_blocks(members.join(texts.drop("text"), "doc_id"), ["pivot"])
    )
    labels = _label_by_min_doc_id(
        exact_links.union(
            _find_component_links(_build_adjacent_tiles(members), texts, index)
        )
    )

    large_canopies = members.filter("blocks > 2").select("pivot", "doc_id", "weight")
    if large_canopies.isEmpty():
        return labels
    candidates = large_canopies.join(
        _filter_link_candidates(large_canopies, labels, texts, index), "doc_id"
    )
    new_links = stage(
        _find_component_links(_build_remaining_tiles(stage(candidates)), texts, index)
    )
    return labels if new_links.isEmpty() else _merge_components(labels, new_links)


def _compute_signatures(batches: Batches, index: MinHashIndex) -> Batches:
    for batch in split_batches_by_size(batches):
        shingle_sets = index.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": [
                    signature.tobytes() for signature in index.signatures(shingle_sets)
                ],
            }
        )


def _build_canopies(representatives: DataFrame, index: MinHashIndex) -> DataFrame:
    """Return (``pivot``, ``doc_id``) rows such that documents sharing a key also share a pivot."""
    num_keys = representatives.count() * index.key_count
    groups = compute_num_groups(representatives.sparkSession, num_keys, KEYS_PER_GROUP)
    partition_fn = partial(_partition_keys, index=index, groups=np.uint64(groups))
    shared_keys = stage(
        map_batches(
            representatives.select("original", "signature"), partition_fn, PACKED_SCHEMA
        )
        .groupBy("group")
        .applyInArrow(_find_shared_keys, "key long, doc_id long")
    )
    pivots = shared_keys.groupBy("key").agg(F.min("doc_id").alias("pivot"))
    assignments = stage(
        join_on(shared_keys, pivots, ["key"], "inner")
        .groupBy("pivot", "doc_id")
        .count()
    )
    # A large cluster has many pivots, each covering most of the cluster. Merging canopies loses no
    # candidate pairs, so merge each pivot's canopy into that of the smallest pivot similar to it.
    merge_targets = (
        assignments.filter(F.col("count") >= index.keys_shared_at_radius)
        .groupBy("doc_id")
        .agg(F.min("pivot"))
        .toDF("pivot", "heir")
    )
    merged = join_on(assignments, merge_targets, ["pivot"])
    return merged.select(
        F.coalesce("heir", "pivot").alias("pivot"), "doc_id"
    ).distinct()


def _partition_keys(
    batches: Batches, index: MinHashIndex, groups: np.uint64
) -> Batches:
    """Hash-partition keys into groups, emitting each distinct key once per batch.

    Entries whose key is already shared within the batch are also partitioned by doc_id into
    groups with negative ids.
    """
    for batch in split_batches_by_size(batches, 4 << 20, "signature"):
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        keys = index.keys(signatures.reshape(len(batch), -1))
        entries = np.empty(keys.shape, _ENTRY_DTYPE)
        entries["key"], entries["doc_id"] = keys, batch["original"].to_numpy()[:, None]
        distinct, shared = _group_entries_by_key(entries.ravel())
        yield pack_records(distinct["key"] % groups, distinct)
        yield pack_records(
            -1 - (mix64(shared["doc_id"].astype(np.uint64)) % groups).astype(np.int64),
            shared,
        )


def _find_shared_keys(rows: pa.Table) -> pa.Table:
    entries = unpack_records(rows, _ENTRY_DTYPE)
    shared = (
        entries if rows["group"][0].as_py() < 0 else _group_entries_by_key(entries)[1]
    )
    return pa.table({"key": shared["key"].astype(np.int64), "doc_id": shared["doc_id"]})


def _group_entries_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per distinct key, and all entries whose key occurs more than once."""
    entries = entries.take(np.argsort(np.ascontiguousarray(entries["key"])))
    run_starts = find_run_starts(entries["key"])
    run_lengths = np.diff(run_starts, append=len(entries))
    return entries.take(run_starts), entries[np.repeat(run_lengths > 1, run_lengths)]


def _block_weight(members: DataFrame, block_documents: int) -> Column:
    """Return the fraction of a block that a ``text`` occupies.

    The block size is reduced if there would otherwise be fewer tiles than tasks.
    """
    num_members = members.count()
    num_tiles = compute_num_groups(
        members.sparkSession, num_members, 2 * block_documents
    )
    block_size = max(
        num_members / (2 * num_tiles), min(block_documents, MIN_BLOCK_SIZE)
    )
    size_in_docs = F.greatest(F.octet_length("text") / DOCUMENT_BYTES, F.lit(1.0))
    return F.least(size_in_docs / block_size, F.lit(1.0))


def _assign_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add each group's number of ``blocks``, based on total weight, and each member's ``block``."""
    block_counts = members.groupBy(*keys).agg(
        F.ceil(F.sum("weight")).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("pivot", "doc_id"), "blocks").cast("int")
    return join_on(members, block_counts, keys, "inner").withColumn("block", block)


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, where tile ``i`` contains blocks ``i`` and ``i + 1``."""
    block = F.col("block")
    last_tile = F.greatest(F.col("blocks") - 2, F.lit(0))
    tile = F.explode(
        F.sequence(F.greatest(block - 1, F.lit(0)), F.least(block, last_tile))
    )
    return members.select(
        "pivot",
        tile.alias("tile"),
        "doc_id",
        F.col("doc_id").alias("component"),
        F.lit(False).alias("in_bulk"),
    )


def _filter_link_candidates(
    large_canopies: DataFrame, labels: DataFrame, texts: DataFrame, index: MinHashIndex
) -> DataFrame:
    """Return the ``doc_id`` and ``component`` of documents that could link to another component.

    A document qualifies only if enough of its shingles also occur in other components. This prunes,
    in linear time, the many documents in large canopies that share only boilerplate.
    """
    labelled_texts = join_on(
        join_on(texts, large_canopies, ["doc_id"], "semi"), labels, ["doc_id"]
    )
    shingle_sets = stage(
        map_batches(
            labelled_texts.select(
                "doc_id", F.coalesce("component", "doc_id").alias("component"), "text"
            ),
            partial(_append_shingles, index=index),
            "doc_id long, component long, shingles array<long>",
        )
    )
    doc_shingles = shingle_sets.select(
        "doc_id",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    cross_component_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("contested"))
        .filter("contested")
    )
    return (
        join_on(doc_shingles, cross_component_shingles, ["shingle"], "semi")
        .groupBy("doc_id", "component")
        .agg(F.count("*").alias("common"), F.min("size").cast("long").alias("size"))
        .filter(100 * F.col("common") >= index.min_percent * F.col("size"))
        .select("doc_id", "component")
    )


def _append_shingles(batches: Batches, index: MinHashIndex) -> Batches:
    for batch in split_batches_by_size(batches):
        shingle_sets = [
            shingles.view(np.int64) for shingles in index.shingle_sets(batch["text"])
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets)
        )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for all pairs in a canopy except those within its largest component (``bulk``)."""
    largest_components = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(F.max(F.struct("count", "component"))["component"].alias("bulk"))
    )
    flagged = join_on(members, largest_components, ["pivot"], "inner")
    flagged = flagged.withColumn("in_bulk", F.col("component") == F.col("bulk"))
    flagged = stage(_assign_blocks(flagged, ["pivot", "in_bulk"]))
    in_bulk = F.col("in_bulk")
    block_counts = flagged.groupBy("pivot").agg(
        F.max(F.when(~in_bulk, F.col("blocks")).otherwise(0)).alias("outer"),
        F.max(F.when(in_bulk, F.col("blocks"))).alias("inner"),
    )
    # Outer (non-bulk) blocks are numbered first and pair with every block. Bulk blocks pair only
    # with outer blocks.
    block_id = F.col("block") + F.when(in_bulk, F.col("outer")).otherwise(0)
    paired_ids = positions(
        F.col("outer") + F.when(in_bulk, 0).otherwise(F.col("inner"))
    )

    def encode_tile_id(other_id: Column) -> Column:
        return F.shiftleft(F.least(block_id, other_id).cast("long"), 32) + F.greatest(
            block_id, other_id
        )

    tiles = F.explode(F.transform(paired_ids, encode_tile_id)).alias("tile")
    return join_on(flagged, block_counts, ["pivot"], "inner").select(
        "pivot", tiles, "doc_id", "component", "in_bulk"
    )


def _find_component_links(
    tiles: DataFrame, texts: DataFrame, index: MinHashIndex
) -> DataFrame:
    """Compare the documents within each tile and return the pairs of components to merge."""
    tile_texts = join_on(tiles, texts.select("doc_id", "text"), ["doc_id"], "inner")
    sorted_tiles = tile_texts.repartition("pivot", "tile").sortWithinPartitions(
        "pivot", "tile", "in_bulk", "doc_id"
    )
    return map_batches(
        sorted_tiles,
        partial(_find_links_in_tiles, index=index),
        "doc_id long, component long",
    )


def _find_links_in_tiles(batches: Batches, index: MinHashIndex) -> Batches:
    def iter_members() -> Iterator[tuple]:
        for batch in split_batches_by_size(batches):
            shingle_sets = index.shingle_sets(batch["text"])
            tile_keys = zip(batch["pivot"].to_pylist(), batch["tile"].to_pylist())
            component_cols = (
                batch["component"].to_pylist(),
                batch["in_bulk"].to_pylist(),
            )
            yield from zip(
                tile_keys, *component_cols, shingle_sets, index.signatures(shingle_sets)
            )

    def to_record_batch(links: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.concatenate(links, axis=1)), ["doc_id", "component"]
        )

    link_buffer = []
    for _, tile in groupby(iter_members(), lambda member: member[0]):
        _, components, in_bulk, shingle_sets, signatures = zip(*tile)
        old_labels = np.array(components)
        new_labels = index.join_labels(
            old_labels, shingle_sets, np.stack(signatures), in_bulk.count(False)
        )
        link_buffer.append(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels]
        )
        if len(link_buffer) == 1000:
            yield to_record_batch(link_buffer)
            link_buffer = []
    if link_buffer:
        yield to_record_batch(link_buffer)


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update ``labels`` with new ``links`` between components, traversing only those links."""
    merged_labels = _label_by_min_doc_id(links)
    remapped = join_on(labels, merged_labels.toDF("component", "least"), ["component"])
    members = remapped.select(
        "doc_id", F.coalesce("least", "component").alias("component")
    )
    return stage(members.union(merged_labels).distinct())


def _label_by_min_doc_id(links: DataFrame) -> DataFrame:
    labelled = stage(connected_components(stage(links))).toDF("doc_id", "label")
    min_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component"))
    return stage(
        join_on(labelled, min_ids, ["label"], "inner").select("doc_id", "component")
    )
