"""Find shingles shared between documents and compute their exact document frequencies.

Postings are shuffled as arrays, one row per input piece and bucket, since one row per posting would
be several times the size of the corpus. Bucket contents do not depend on how the input was
partitioned, so task retries are deterministic.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ordermart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    to_lists,
)
from ordermart.llm.tasks import (
    PIECE_BYTES,
    Columns,
    partition_by_hash,
    map_groups,
    map_pieces,
)
from ordermart.llm.words import SequenceHashes, Words

BUCKET_POSTINGS = 1_000_000
COMMON_SHINGLES = 50_000

_MIN_REPEATS_PER_PIECE = 8


def shared_shingles(
    texts: DataFrame, shingle_size: int, min_shared_percent: int
) -> DataFrame:
    """Return `doc_id`, `size`, `shared` and `holders` for each document that contains words.

    `size` is the number of distinct shingles. `shared` lists the IDs of those that also occur in
    other documents, rarest first, and `holders` lists their document frequencies. Both lists are
    empty if less than `min_shared_percent` of the document's shingles are shared.
    """
    n_postings, common_counts = _common_shingles(texts, shingle_size)
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_postings // BUCKET_POSTINGS,
    )

    def build_postings(piece: pa.RecordBatch) -> Columns:
        shingles, offsets = _hash_shingles(piece["text"], shingle_size)
        doc_ids = np.repeat(piece["doc_id"].to_numpy(), np.diff(offsets))
        partition_keys = shingles.view(np.uint64).copy()
        salted = common_counts.index.get_indexer(shingles) >= 0
        partition_keys[salted] = mix64(doc_ids[salted])
        return partition_by_hash(partition_keys, n_buckets, doc_ids, shingles)

    def count_frequencies(bucket: pa.Table) -> Columns:
        doc_ids, hashes = _flatten_columns(bucket, "docs", "shingles")
        first_id = len(common_counts) + bucket["bucket"][0].as_py()
        doc_ids, shingle_ids, doc_freqs = _count_document_frequencies(
            doc_ids, hashes, common_counts, first_id, n_buckets
        )
        return partition_by_hash(
            mix64(doc_ids), n_buckets, doc_ids, shingle_ids, doc_freqs
        )

    postings_schema = "bucket long, docs array<long>, shingles array<long>"
    postings = map_pieces(texts, build_postings, postings_schema, size=4 * PIECE_BYTES)
    frequencies = map_groups(
        postings, "bucket", count_frequencies, f"{postings_schema}, holders array<long>"
    )
    output_schema = "doc_id long, size long, shared array<long>, holders array<long>"
    return map_groups(
        frequencies,
        "bucket",
        lambda bucket: _group_postings_by_document(bucket, min_shared_percent),
        output_schema,
    )


def _hash_shingles(
    texts: pa.BinaryArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles, including duplicates, and their per-text offsets."""
    words = Words(texts, lower=True)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, shingle_size), counts)
    hashes = SequenceHashes(words.hashes()).of(
        concat_ranges(words.offsets[:-1], counts), lengths
    )
    return hashes, lengths_to_offsets(counts)


def _common_shingles(texts: DataFrame, shingle_size: int) -> tuple[int, pd.Series]:
    """Return the total shingle count and frequency lower bounds for the most common shingles.

    Any shingle that could skew a bucket appears in several documents within one piece. These
    bounds are used instead of the exact counts, which only affects the order of shingles.
    """

    def count_frequent_shingles(piece: pa.RecordBatch) -> Columns:
        shingles, offsets = _hash_shingles(piece["text"], shingle_size)
        sorted_shingles = np.sort(shingles)
        lead = sorted_shingles[_MIN_REPEATS_PER_PIECE:]
        lag = sorted_shingles[:-_MIN_REPEATS_PER_PIECE]
        candidates = np.unique(lead[lead == lag])
        candidate_idx = pd.Index(candidates).get_indexer(shingles)
        doc_freqs = np.bincount(
            pd.unique(
                (candidate_idx << 32 | parent_indices(offsets))[candidate_idx >= 0]
            )
            >> 32
        )
        is_frequent = doc_freqs > _MIN_REPEATS_PER_PIECE
        return [None, *candidates[is_frequent].tolist()], np.append(
            len(shingles), doc_freqs[is_frequent]
        )

    counts = map_pieces(
        texts, count_frequent_shingles, "shingle long, n long", size=4 * PIECE_BYTES
    )
    totals = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    top_counts = dict(
        totals.orderBy(desc("n"), "shingle").limit(COMMON_SHINGLES + 1).collect()
    )
    return top_counts.pop(None, 0), pd.Series(top_counts, dtype=np.int64)


def _count_document_frequencies(
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    common_counts: pd.Series,
    first_id: int,
    id_step: int,
) -> Columns:
    """Return deduplicated postings of shared shingles, by document, with document frequencies.

    Each shared shingle's hash is replaced with a small integer ID, which compresses better. The
    shingles unique to a document are aggregated into one posting that stores their negated count.
    """
    shingle_idx, hashes = pd.factorize(hashes)
    doc_idx, distinct_doc_ids = pd.factorize(doc_ids, sort=True)
    postings = np.sort(doc_idx << 32 | shingle_idx)
    postings = postings[run_offsets(postings)[:-1]]
    doc_idx = postings >> 32
    shingle_idx = postings & 0xFFFFFFFF
    doc_freqs = np.bincount(shingle_idx)
    shingle_ids = common_counts.index.get_indexer(hashes)
    doc_freqs[shingle_ids >= 0] = common_counts.to_numpy()[
        shingle_ids[shingle_ids >= 0]
    ]
    unassigned = np.flatnonzero((doc_freqs > 1) & (shingle_ids < 0))
    sorted_unassigned = unassigned[np.argsort(hashes[unassigned])]
    shingle_ids[sorted_unassigned] = first_id + id_step * np.arange(
        len(sorted_unassigned)
    )
    is_shared = doc_freqs[shingle_idx] > 1
    n_unshared = np.bincount(doc_idx[~is_shared], minlength=len(distinct_doc_ids))
    return (
        np.concatenate(
            [distinct_doc_ids[n_unshared > 0], distinct_doc_ids[doc_idx[is_shared]]]
        ),
        np.concatenate(
            [
                np.zeros_like(distinct_doc_ids[n_unshared > 0]),
                shingle_ids[shingle_idx[is_shared]],
            ]
        ),
        np.concatenate(
            [-n_unshared[n_unshared > 0], doc_freqs[shingle_idx[is_shared]]]
        ),
    )


def _group_postings_by_document(bucket: pa.Table, min_shared_percent: int) -> Columns:
    doc_ids, shingle_ids, doc_freqs = _flatten_columns(
        bucket, "docs", "shingles", "holders"
    )
    doc_idx, distinct_doc_ids = pd.factorize(doc_ids)
    n_shared = np.bincount(doc_idx[doc_freqs > 0], minlength=len(distinct_doc_ids))
    sizes = n_shared + np.bincount(doc_idx, np.maximum(-doc_freqs, 0)).astype(np.int64)
    is_candidate = 100 * n_shared >= min_shared_percent * sizes
    selected = np.flatnonzero((doc_freqs > 0) & is_candidate[doc_idx])
    selected = selected[
        np.lexsort((shingle_ids[selected], doc_freqs[selected], doc_idx[selected]))
    ]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    return (
        distinct_doc_ids,
        sizes,
        to_lists(offsets, shingle_ids[selected]),
        to_lists(offsets, doc_freqs[selected]),
    )


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [from_lists(table[name])[1] for name in names]
