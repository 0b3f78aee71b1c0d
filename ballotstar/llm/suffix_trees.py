"""Find repeated word sequences using a suffix tree partitioned by prefix.

Partitioning follows Mansour et al., "ERA" (2011): count the prefixes, extend those with too many
suffixes, and pack the subtrees under the rest into groups that fit in memory. Each group is then
built top-down in a single task.

The tree is truncated at the minimum repeat length, since all suffixes under a node at that depth
are repeats of each other. It branches at a few fixed depths, and each edge stores a fingerprint of
its words instead of a pointer into the corpus. As a result, a suffix takes 32 bytes and each task
reads only its own text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.llm.batches import (
    Words,
    split_batches_by_size,
    mix64,
    find_run_starts,
    to_utf8_bytes,
    extend_ngram_hashes,
)
from ballotstar.llm.execution import (
    PACKED_SCHEMA,
    Batches,
    compute_num_groups,
    map_batches,
    pack_records,
    unpack_records,
)

# Prefix lengths, in words, to try before falling back to the full window.
PREFIX_WORDS = (1, 3, 9)
# Caps the broadcast of overfull cells at 32 MB. A cell beyond the cap only makes its group larger.
MAX_OVERFULL_CELLS = 4_000_000

_LEAF_DTYPE = np.dtype([("passage", "<i8"), ("offset", "<i4")])
# The last edge uses two labels because it alone must distinguish all windows with a common prefix.
_SUFFIX_DTYPE = np.dtype(
    [("path", "<u4", len(PREFIX_WORDS) + 2), ("leaf", _LEAF_DTYPE)]
)


def find_repeated_spans(
    passages: DataFrame, min_words: int, cell_suffixes: int
) -> DataFrame:
    """Return the maximal spans covered by consecutive repeats of at least ``min_words`` words.

    Args:
        passages: a materialized DataFrame with a unique ``passage`` id, its ``text``, and its
            number of ``suffixes`` with at least ``min_words`` words.
        cell_suffixes: the maximum number of suffixes per group for each prefix length.

    Returns:
        One row per span: ``passage``, and the ``start`` and exclusive ``end`` as word offsets.
    """
    spark = passages.sparkSession
    texts = passages.select("passage", "text")
    num_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    tree = SplitTree(
        min_words, compute_num_groups(spark, 2 * num_suffixes, cell_suffixes)
    )
    overfull = spark.sparkContext.broadcast(
        find_overfull_cells(texts, tree, cell_suffixes)
    )
    return (
        map_batches(texts, partial(tree.deal, overfull=overfull), PACKED_SCHEMA)
        .groupBy("group")
        .applyInArrow(lambda table: tree.repeated_leaves(table), PACKED_SCHEMA)
        .groupBy("group")
        .applyInArrow(
            lambda table: tree.chain(table), "passage long, start int, end int"
        )
    )


def find_overfull_cells(
    texts: DataFrame, tree: "SplitTree", cell_suffixes: int
) -> np.ndarray:
    """Return the cells with more than ``cell_suffixes`` suffixes, which need a longer prefix."""
    cell_counts = (
        map_batches(texts, tree.count, "cell long, load long")
        .groupBy("cell")
        .sum("load")
    )
    overfull = cell_counts.filter(F.col("sum(load)") > cell_suffixes).orderBy(
        F.desc("sum(load)")
    )
    max_cells = min(MAX_OVERFULL_CELLS, len(PREFIX_WORDS) * tree.groups)
    return np.sort(overfull.limit(max_cells).toArrow()["cell"].to_numpy())


def find_deepest_internal_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of ``paths`` level by level, and return its deepest internal nodes.

    An edge with a single suffix ends in a leaf and is not expanded further.

    Returns:
        The indices of the suffixes under those nodes, sorted by node, and the node id of each.
    """
    suffix_idx = np.arange(len(paths))
    node_ids = np.zeros(len(paths), np.uint64)
    for level in range(paths.shape[1]):
        edges = node_ids << np.uint64(32) | paths[suffix_idx, level]
        order = np.argsort(edges)
        sizes = np.diff(find_run_starts(edges[order]), append=len(edges))
        suffix_idx = suffix_idx[order[np.repeat(sizes > 1, sizes)]]
        sizes = sizes[sizes > 1]
        node_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    return suffix_idx, node_ids


@dataclass(frozen=True)
class SplitTree:
    """Executor-side operations on the partitioned suffix tree.

    A cell is the set of prefixes of one length that hash to the same group.
    """

    min_words: int
    groups: int

    def count(self, batches: Batches) -> Batches:
        """Count the suffixes that each cell would receive."""
        for suffixes, cells, _ in self._suffixes(batches):
            cell_ids, counts = np.unique(cells[:-1], return_counts=True)
            yield pa.record_batch({"cell": cell_ids, "load": counts})

    def deal(self, batches: Batches, overfull: Broadcast) -> Batches:
        """Assign each suffix to the group of its shortest prefix whose cell is not overfull."""
        for suffixes, cells, repeated in self._suffixes(batches):
            full_cells = overfull.value
            has_capacity = np.searchsorted(full_cells, cells) == np.searchsorted(
                full_cells, cells, "right"
            )
            yield pack_records(
                np.choose(has_capacity.argmax(axis=0), cells) % self.groups, suffixes
            )
            yield pack_records(-1 - self._home(repeated), repeated)

    def repeated_leaves(self, table: pa.Table) -> pa.Table:
        """Return the leaves under one group's deepest internal nodes, regrouped by passage.

        A negative group id marks leaves that are already known to be repeats.
        """
        if table["group"][0].as_py() < 0:
            leaves = unpack_records(table, _LEAF_DTYPE)
        else:
            suffixes = unpack_records(table, _SUFFIX_DTYPE)
            leaves = suffixes["leaf"][
                np.sort(find_deepest_internal_nodes(suffixes["path"])[0])
            ]
        return pa.table(pack_records(self._home(leaves), leaves))

    def chain(self, table: pa.Table) -> pa.Table:
        """Merge leaves at consecutive positions in a passage into spans."""
        leaves = unpack_records(table, _LEAF_DTYPE)
        passage_ids, passage_idx = np.unique(leaves["passage"], return_inverse=True)
        positions = np.sort(passage_idx << 32 | leaves["offset"])
        positions = positions[find_run_starts(positions)]
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        start = positions[run_starts].astype(np.int32)
        end = (
            start
            + np.diff(run_starts, append=len(positions)).astype(np.int32)
            + self.min_words
            - 1
        )
        return pa.table(
            {
                "passage": passage_ids[positions[run_starts] >> 32],
                "start": start,
                "end": end,
            }
        )

    def _home(self, leaves: np.ndarray) -> np.ndarray:
        return (
            mix64(leaves["passage"].astype(np.uint64)) % np.uint64(self.groups)
        ).astype(np.int64)

    def _suffixes(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's distinct suffixes, their cells by prefix length, and repeated leaves.

        No prefix can separate identical windows, so each batch deduplicates its own in a local
        tree. A window is sent to its group only once per batch, however often it occurs.
        """
        depths = np.minimum([*PREFIX_WORDS, self.min_words], self.min_words)
        for batch in split_batches_by_size(batches, 4 << 20):
            words = Words.of(to_utf8_bytes(batch["text"]))
            text_idx, window_starts = words.windows(self.min_words)
            suffixes = np.empty(len(window_starts), _SUFFIX_DTYPE)
            suffixes["leaf"]["passage"] = batch["passage"].to_numpy()[text_idx]
            suffixes["leaf"]["offset"] = window_starts - words.bounds[text_idx]
            cells = np.empty((len(depths), len(window_starts)), np.int64)
            hashes, ngram_size = words.fingerprints(), 1
            for level, depth in enumerate(depths):
                hashes = extend_ngram_hashes(hashes, depth, ngram_size)
                ngram_size = depth
                prefix_hashes = hashes[window_starts]
                suffixes["path"][:, level] = prefix_hashes >> np.uint64(32)
                cells[level] = prefix_hashes % np.uint64(self.groups) + np.uint64(
                    level * self.groups
                )
            suffixes["path"][:, -1] = prefix_hashes

            repeated_idx, node_ids = find_deepest_internal_nodes(suffixes["path"])
            keep_mask = np.ones(len(suffixes), bool)
            keep_mask[repeated_idx] = False
            keep_mask[repeated_idx[find_run_starts(node_ids)]] = True
            yield suffixes[keep_mask], cells[:, keep_mask], suffixes["leaf"][
                np.sort(repeated_idx)
            ]
