"""Count-based pruning of terms that cannot be among a group's ``k`` most distinctive.

A term *dominates* another if its group count is at least as high, its language count is at most as high, and it sorts
earlier in UTF-8 order. It then ranks higher under any score that increases with the group count and decreases with the
language count, including on ties. The *k-skyband* (Papadias et al., "Progressive Skyline Computation in Database
Systems", 2005) is the set of terms with fewer than ``k`` dominators. It contains the top ``k`` and, however the group
is partitioned, is a subset of the union of the per-partition skybands.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.llm.batches import Batches, run_starts

_TERM_BATCH_SIZE = 512
_MAX_RETAINED_TERMS = 1 << 14


def _dominance_matrix(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Return a mask where ``[i, j]`` is true if earlier term ``j`` weakly dominates later term ``i`` on both counts."""
    return (earlier[0] >= later[0][:, None]) & (earlier[1] <= later[1][:, None])


def _in_skyband(counts: np.ndarray, retained: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the terms in the next chunk that belong to the k-skyband.

    Pruned terms can be ignored: a term with ``k`` dominators also has ``k`` among the retained terms.
    """
    order = np.lexsort(counts)
    run_offsets = run_starts(*counts[:, order])
    n_dominators = np.empty(len(order), np.int64)
    dominators_per_run = np.count_nonzero(
        _dominance_matrix(retained, counts[:, order[run_offsets]]), axis=1
    )
    n_dominators[order] = np.repeat(
        dominators_per_run, np.diff(run_offsets, append=len(order))
    )
    candidate_indices = np.flatnonzero(n_dominators < k)
    candidates = counts.take(candidate_indices, axis=1)
    n_dominators[candidate_indices] += np.count_nonzero(
        np.tril(_dominance_matrix(candidates, candidates), -1), axis=1
    )
    return n_dominators < k


def group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``keys``, followed by the batch length."""
    return np.append(
        run_starts(
            *(batch[name].dictionary_encode().indices.to_numpy() for name in keys)
        ),
        len(batch),
    )


def partition_skybands(terms: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Compute each group's k-skyband per partition from ``term``, ``uses`` and ``lang_uses``, without a shuffle.

    Once a skyband exceeds ``_MAX_RETAINED_TERMS``, the rest of the group starts a new one to keep the runtime linear.
    """

    def prune_terms(batches: Batches) -> Batches:
        current_key, retained = None, None
        for batch in batches:
            counts = np.stack([batch["uses"].to_numpy(), batch["lang_uses"].to_numpy()])
            keep_mask = np.zeros(len(batch), bool)
            for start, stop in pairwise(group_boundaries(batch, keys).tolist()):
                key = [batch[name][start] for name in keys]
                for chunk_start in range(start, stop, _TERM_BATCH_SIZE):
                    if key != current_key or retained.shape[1] > _MAX_RETAINED_TERMS:
                        current_key, retained = key, counts[:, :0]
                    chunk = slice(
                        chunk_start, min(chunk_start + _TERM_BATCH_SIZE, stop)
                    )
                    keep_mask[chunk] = _in_skyband(counts[:, chunk], retained, k)
                    retained = np.hstack(
                        [retained, counts[:, chunk].compress(keep_mask[chunk], axis=1)]
                    )
            yield batch.filter(keep_mask)

    return terms.sortWithinPartitions(*keys, "term").mapInArrow(
        prune_terms, terms.schema
    )
