"""Remove passages that already occur in an earlier document, using one FM-index per shard.

A window is a sequence of `window` consecutive words. It is a duplicate if it also occurs in a
document with a smaller ID.

1. Each window's anchor is its minimizer, the short n-gram with the smallest hash, so equal windows
   have equal anchors. Adjacent windows with the same anchor form a passage. Only passage locations
   are shuffled, and those whose anchor occurs in just one document are filtered out.
2. Passages are deduplicated and sharded by anchor. Each shard builds an FM-index and queries it
   with its passages. Wherever the matching statistics reach `window`, it emits the interval and
   the first document that contains it.
3. A hot anchor, such as a line that many documents share in different contexts, would skew its
   shard. Its passages are treated as documents and run through the same steps again, this time
   split into individual windows that use all their words as the anchor.
4. The intervals are joined back to every later document that contains the passage.

Words are delimited by ASCII whitespace and compared by 64-bit hash. A null text has no words. Rows
with the same ID count as one document, represented by their maximum text. Its other texts, and rows
with a null ID, are excluded from the search and left unchanged. Other columns are ignored, and
empty input produces empty output.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from ordermart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from ordermart.llm.corpus import (
    has_duplicate_ids,
    deduplicate_by_id,
    unpack_documents,
    pack_documents,
)
from ordermart.llm.fm_index import FMIndex
from ordermart.llm.tasks import Columns, map_partitions, map_pieces, store, text_bytes
from ordermart.llm.words import SequenceHashes, Words
from ordermart.operators.joins import lookup
from ordermart.operators.sizing import broadcast_if_small, get_shuffle_partitions
from ordermart.sources.storage import release

SHARD_WORDS = 250_000
HOT_ANCHOR_THRESHOLD = 1_000

# `holder` identifies a source text; the other columns are the first and last documents containing it.
_HOLDER_COLUMNS = ["holder", "doc_id", "last_doc_id"]
_OCCURRENCE_SCHEMA = "holder long, doc_id long, last_doc_id long, start int, length int, anchor long, wording long"
_PASSAGE_KEY = ["wording", "anchor"]


def repeated_spans(
    docs: DataFrame,
    window: int = 50,
    crowded: int = HOT_ANCHOR_THRESHOLD,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Find duplicate spans: `length` words of `doc_id` at `start` match windows of `first_doc_id`.

    Spans may overlap. `crowded` (the hot anchor threshold) and `shard_words` limit the work per
    task and do not affect which words are covered.
    """
    id_columns = (col("doc_id").alias(name) for name in _HOLDER_COLUMNS)
    source_texts = deduplicate_by_id(docs, "doc_id", "text").select(
        *id_columns, text_bytes()
    )
    spans = _RepeatFinder(window, crowded, shard_words).spans(
        source_texts, _extract_passages
    )
    return spans.withColumnRenamed("holder", "doc_id")


def remove_spans(
    docs: DataFrame, spans: DataFrame, single_blanks: bool = False
) -> DataFrame:
    """Remove spans from each row, returning `doc_id`, `n_words`, `n_removed`, `text` and `rest`.

    `rest` is a struct of all columns except the text. Each word is removed with its preceding
    whitespace, and all other whitespace is preserved. If `single_blanks` is set, the remaining
    words are joined with single spaces instead. A null text stays null.
    """

    def remove_from_piece(piece: pa.RecordBatch) -> Columns:
        return (
            piece["doc_id"],
            *_remove_piece_spans(piece, single_blanks),
            piece["rest"],
        )

    packed_docs = pack_documents(docs)
    spans_by_doc = spans.groupBy("doc_id").agg(
        expr("collect_list(struct(start, length)) AS places")
    )
    schema = f"doc_id long, n_words long, n_removed long, text binary, {packed_docs.schema[2:].toDDL()}"
    if has_duplicate_ids(docs, "doc_id"):
        searched_hashes = packed_docs.groupBy("doc_id").agg(
            xxhash64(F.max("text")).alias("wording")
        )
        spans_by_doc = spans_by_doc.join(searched_hashes, "doc_id")
        packed_docs = packed_docs.withColumn("wording", xxhash64("text"))
    join_keys = spans_by_doc.drop("places").columns
    cleaned_docs = map_pieces(
        packed_docs.join(store(spans_by_doc), join_keys, "left"),
        remove_from_piece,
        schema,
    )
    return cleaned_docs.withColumn("text", col("text").cast("string"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate passages from `text`, preserving all rows and columns of `docs`."""
    return unpack_documents(
        remove_spans(docs, repeated_spans(docs, window)), docs.columns
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Duplicate span search. `extractor` maps a piece of source texts to passage occurrences."""

    window: int
    crowded: int
    shard_words: int

    def spans(
        self, source_texts: DataFrame, extractor: Callable[..., Columns]
    ) -> DataFrame:
        """Return `holder`, `start`, `length` and `first_doc_id` for every duplicate span."""
        occurrences = self.shared_places(source_texts, extractor)
        passages = _distinct_passages(source_texts, occurrences)
        anchor_counts = passages.groupBy("anchor").count()
        hot_anchors = broadcast_if_small(
            store(anchor_counts.where(col("count") > self.crowded))
        )
        intervals = self.search(lookup(passages, hot_anchors, "anchor", "left_anti"))
        if not hot_anchors.isEmpty():
            hot_passages = lookup(passages, hot_anchors, "anchor", "left_semi")
            intervals = intervals.unionByName(self.search_by_windows(hot_passages))
        in_later_doc = col("last_doc_id") > col("first_doc_id")
        spans = lookup(
            occurrences.drop("length"),
            intervals,
            _PASSAGE_KEY,
            "inner",
            where=in_later_doc,
        )
        return spans.selectExpr(
            "holder", "start + skipped AS start", "length", "first_doc_id"
        )

    def shared_places(
        self, source_texts: DataFrame, extractor: Callable[..., Columns]
    ) -> DataFrame:
        """Return the passage occurrences whose anchor appears in at least two documents."""
        occurrences = store(
            map_pieces(
                source_texts, partial(extractor, window=self.window), _OCCURRENCE_SCHEMA
            )
        )
        anchors = occurrences.groupBy("anchor").agg(
            expr("min(doc_id) < max(last_doc_id) AS shared")
        )
        shared = store(
            lookup(occurrences, anchors.where("shared"), "anchor", "left_semi")
        )
        release(occurrences)
        return shared

    def search(self, passages: DataFrame) -> DataFrame:
        """Find duplicate intervals per passage: `skipped` (word offset), `length`, `first_doc_id`."""
        window = self.window
        shard_words = self.shard_words

        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                _find_repeated_intervals(shard, window)
                for shard in _split_into_shards(batches, shard_words)
            )

        partitioned = passages.repartition(
            get_shuffle_partitions(passages.sparkSession), "anchor"
        )
        schema = "wording long, anchor long, skipped int, length int, first_doc_id long"
        return map_partitions(
            partitioned.sortWithinPartitions("anchor"), search_shards, schema
        )

    def search_by_windows(self, passages: DataFrame) -> DataFrame:
        """Like `search`, but for hot anchors: match individual windows, then merge adjacent ones."""
        source_texts = store(
            passages.withColumn("holder", monotonically_increasing_id())
        )
        window_spec = Window.partitionBy("holder", "first_doc_id").orderBy("start")
        intervals = (
            self.spans(source_texts.select(*_HOLDER_COLUMNS, "text"), _extract_windows)
            .withColumn("stretch", col("start") - row_number().over(window_spec))
            .groupBy("holder", "first_doc_id", "stretch")
            .agg(
                F.min("start").alias("skipped"),
                F.max(expr("start + length")).alias("end"),
            )
        )
        return intervals.join(source_texts, "holder").selectExpr(
            *_PASSAGE_KEY, "skipped", "end - skipped AS length", "first_doc_id"
        )


def _distinct_passages(source_texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct passage with its `text` and the first and last documents containing it."""
    passages = occurrences.groupBy(*_PASSAGE_KEY, "length").agg(
        F.min("holder").alias("holder"),
        min_by("start", "holder").alias("start"),
        F.min("doc_id").alias("doc_id"),
        F.max("last_doc_id").alias("last_doc_id"),
    )
    passages_by_source = passages.groupBy("holder").agg(
        collect_list(struct("*")).alias("places")
    )
    schema = "wording long, anchor long, length int, doc_id long, last_doc_id long, text binary"
    with_texts = source_texts.select("holder", "text").join(
        passages_by_source, "holder"
    )
    return store(map_pieces(with_texts, _extract_passage_text, schema))


def _locate_occurrences(
    piece: pa.RecordBatch, words: Words
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return the flattened occurrences, their word offsets within the piece, and their lengths."""
    occurrences = piece["places"].flatten()
    text_start = np.repeat(
        words.offsets[:-1], piece["places"].value_lengths().fill_null(0)
    )
    return (
        occurrences,
        text_start + occurrences.field("start").to_numpy(),
        occurrences.field("length").to_numpy(),
    )


def _extract_passages(piece: pa.RecordBatch, window: int) -> Columns:
    words = Words(piece["text"])
    hashes = SequenceHashes(words.hashes())
    anchor_words = max(window // 5, 1)
    min_hashes = hashes.of(
        np.arange(words.offsets[-1] - anchor_words + 1), anchor_words
    )
    covered_words = anchor_words
    while covered_words < window:
        step = min(covered_words - anchor_words + 1, window - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step

    n_windows = np.maximum(words.counts - window + 1, 0)
    start_idx, text_idx = concat_ranges(words.offsets[:-1], n_windows), parent_indices(
        lengths_to_offsets(n_windows)
    )
    anchor_offsets = run_offsets(min_hashes[start_idx], text_idx)
    # Periodic text has the same anchor throughout, so split each run every `window` windows.
    first_windows = np.flatnonzero(
        concat_ranges(0, np.diff(anchor_offsets)) % window == 0
    )
    lengths = np.diff(first_windows, append=len(start_idx)) + window - 1
    start_idx, text_idx = start_idx[first_windows], text_idx[first_windows]
    starts_in_text = start_idx - words.offsets[text_idx]
    passage_hashes = hashes.of(start_idx, lengths)
    return (
        *(piece[name].take(text_idx) for name in _HOLDER_COLUMNS),
        starts_in_text,
        lengths,
        min_hashes[start_idx],
        passage_hashes,
    )


def _extract_windows(piece: pa.RecordBatch, window: int) -> Columns:
    words = Words(piece["text"])
    n_windows = words.counts - window + 1
    hashes = words.hashes()
    start_idx = concat_ranges(words.offsets[:-1], n_windows)
    text_idx = parent_indices(lengths_to_offsets(n_windows))
    return (
        *(piece[name].take(text_idx) for name in _HOLDER_COLUMNS),
        concat_ranges(0, n_windows),
        np.full(len(start_idx), window),
        SequenceHashes(mix64(hashes)).of(start_idx, window),
        SequenceHashes(hashes).of(start_idx, window),
    )


def _extract_passage_text(piece: pa.RecordBatch) -> Columns:
    words = Words(piece["text"])
    occurrences, start_idx, lengths = _locate_occurrences(piece, words)
    fields = (*_PASSAGE_KEY, "length", "doc_id", "last_doc_id")
    return *map(occurrences.field, fields), words.passages(start_idx, lengths)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by anchor into shards, never splitting an anchor across shards."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_offsets = run_offsets(rows["anchor"].to_numpy())
        word_offsets = lengths_to_offsets(rows["length"].to_numpy())[
            anchor_offsets[:-1]
        ]
        boundaries = anchor_offsets[run_offsets(word_offsets // shard_words)]
        shards = [rows.slice(start, end - start) for start, end in pairwise(boundaries)]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _find_repeated_intervals(shard: pa.RecordBatch, window: int) -> Columns:
    """Find the intervals of each passage that also occur in a document before its `last_doc_id`."""
    words = Words(shard["text"])
    symbols = pd.factorize(words.hashes())[0] + 1
    doc_ids, doc_idx = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    index = FMIndex(symbols, words.offsets, doc_idx, limit=window)
    doc_idx_limits = doc_ids.searchsorted(shard["last_doc_id"].to_numpy())
    lengths, first_doc_idx = index.matching_statistics(
        symbols, words.offsets, doc_idx_limits
    )

    starts = np.flatnonzero(lengths >= window)
    passage_idx = parent_indices(words.offsets)[starts]
    interval_offsets = run_offsets(
        starts - np.arange(len(starts)), first_doc_idx[starts], passage_idx
    )
    starts, passage_idx = (
        starts[interval_offsets[:-1]],
        passage_idx[interval_offsets[:-1]],
    )
    span_columns = (
        starts - words.offsets[passage_idx],
        np.diff(interval_offsets) + window - 1,
    )
    return (
        *(shard[key].take(passage_idx) for key in _PASSAGE_KEY),
        *span_columns,
        doc_ids[first_doc_idx[starts]],
    )


def _remove_piece_spans(piece: pa.RecordBatch, single_blanks: bool) -> Columns:
    words = Words(piece["text"].fill_null(b""))
    _, start_idx, lengths = _locate_occurrences(piece, words)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(start_idx, lengths)] = True
    n_removed = np.diff(np.flatnonzero(is_removed).searchsorted(words.offsets))
    texts = piece["text"].to_pylist()
    for text_idx in np.flatnonzero(n_removed):
        first, end = words.offsets[text_idx : text_idx + 2]
        boundaries = np.append(words.text_starts[text_idx], words.ends[first:end])
        retained_runs = (
            run
            for run in pairwise(run_offsets(is_removed[first:end]))
            if not is_removed[first + run[0]]
        )
        cleaned_text = b"".join(
            words.data[boundaries[start] : boundaries[stop]]
            for start, stop in retained_runs
        )
        texts[text_idx] = cleaned_text.lstrip() if is_removed[first] else cleaned_text
    if single_blanks:
        texts = [text and b" ".join(text.split()) for text in texts]
    return words.counts, n_removed, texts
