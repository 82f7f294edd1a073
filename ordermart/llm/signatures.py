"""Prefix signatures built from token combinations (Wang et al., "Local Similarity Search", 2016).

Each set's tokens are sorted in a global order, rarest first, and assigned to classes by frequency.
A class-k token is indexed only in combinations of k tokens from its group, a hash partition of the
class. A candidate that shares no such combination matches at most k - 1 of the group's tokens, so
each additional token is a guaranteed mismatch. The prefix is extended until the mismatches exceed
what the similarity threshold allows. Similar sets therefore always share a signature.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

from ordermart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from ordermart.llm.tasks import Columns

# Minimum document frequencies at which tokens are indexed in pairs and triples, respectively.
CLASS_LIMITS = (64, 4_096)
SIGNATURE_SCHEMA = "signature long, doc_id long, size long, reach long"


def prefix_signatures(
    sets: pa.RecordBatch, percent: int, class_limits: tuple[int, ...]
) -> Columns:
    """Compute signatures for sets with the columns `doc_id`, `size`, `shared` and `holders`.

    `reach` is an upper bound on the overlap with a candidate if this is their first shared signature.
    """
    sizes = sets["size"].to_numpy()
    min_overlap = -(-sizes * percent // 100)
    # The group count doubles with set size to keep the signature count proportional. Two sets are
    # compared at the smaller one's scale, so emit signatures at every scale a candidate can have.
    min_scale = np.frexp(min_overlap)[1]
    max_scale = np.frexp(sizes)[1]
    expanded_idx = parent_indices(lengths_to_offsets(max_scale - min_scale + 1))
    scales = concat_ranges(min_scale, max_scale - min_scale + 1)
    combined, is_exhausted = _generate_signatures(
        sets.take(expanded_idx), min_overlap[expanded_idx], scales, class_limits
    )
    # Two sets too short to complete their prefixes might not match, so add single-token signatures.
    short_idx = np.unique(expanded_idx[is_exhausted])
    single_token, _ = _generate_signatures(
        sets.take(short_idx), min_overlap[short_idx], max_scale[short_idx], ()
    )

    signatures, max_overlap = (
        np.concatenate([combined[i], single_token[i]]) for i in (1, 2)
    )
    set_idx = np.concatenate([expanded_idx[combined[0]], short_idx[single_token[0]]])
    order = np.lexsort((signatures, set_idx))
    run_starts = run_offsets(set_idx[order], signatures[order])[:-1]
    set_idx = set_idx[order[run_starts]]
    signatures = signatures[order[run_starts]]
    max_overlap = np.maximum.reduceat(max_overlap[order], run_starts)
    return signatures, sets["doc_id"].take(set_idx), sizes[set_idx], max_overlap


def _generate_signatures(
    sets: pa.RecordBatch,
    min_overlap: np.ndarray,
    scales: np.ndarray,
    class_limits: tuple[int, ...],
) -> tuple[Columns, np.ndarray]:
    """Return (set index, signature, overlap bound) and a mask of sets that ran out of tokens."""
    offsets, token_ids = from_lists(sets["shared"])
    set_idx = parent_indices(offsets)
    tokens = mix64(token_ids).view(np.int64)
    arity = 1 + np.searchsorted(class_limits, from_lists(sets["holders"])[1], "right")
    n_groups = (1 << np.maximum(scales - 3, 0))[set_idx]
    group_keys = (
        set_idx << 36 | arity << 32 | np.where(arity > 1, tokens & (n_groups - 1), 0)
    )
    group_order = np.argsort(group_keys, kind="stable")
    rank_in_group = concat_ranges(0, np.diff(run_offsets(group_keys[group_order])))

    is_mismatch = np.empty(len(tokens), bool)
    is_mismatch[group_order] = rank_in_group + 1 >= arity[group_order]
    cum_mismatches = lengths_to_offsets(is_mismatch)
    max_overlap = (np.diff(offsets) + cum_mismatches[offsets[:-1]])[
        set_idx
    ] - cum_mismatches[:-1]
    is_exhausted = np.diff(offsets) - np.diff(cum_mismatches[offsets]) >= min_overlap

    # Each prefix token emits the combinations that end with it. Vectorize over tokens with the same
    # shape, meaning the same class and the same number of preceding tokens to combine with.
    prefix_positions = np.flatnonzero(
        (is_mismatch & (max_overlap >= min_overlap[set_idx]))[group_order]
    )
    classes = arity[group_order[prefix_positions]]
    shapes = np.where(classes > 1, rank_in_group[prefix_positions], 0) << 8 | classes
    grouped_tokens = tokens[group_order]
    last_idx_parts = [prefix_positions[:0]]
    signatures = [grouped_tokens[:0]]
    for shape in np.unique(shapes):
        positions = prefix_positions[shapes == shape]
        lags = np.array(
            list(combinations(range(1, (shape >> 8) + 1), (shape & 255) - 1)), np.int64
        )
        signatures.append(
            (
                grouped_tokens[positions, None]
                + grouped_tokens[positions[:, None, None] - lags].sum(axis=2)
            ).ravel()
        )
        last_idx_parts.append(np.repeat(group_order[positions], len(lags)))
    last_idx = np.concatenate(last_idx_parts)
    return (
        set_idx[last_idx],
        np.concatenate(signatures),
        max_overlap[last_idx],
    ), is_exhausted
