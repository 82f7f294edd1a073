"""Detect toxic passages as maximum-scoring segments of word log-odds.

Training learns a lexicon of cues (whole words or byte prefixes) and assigns each the log-odds of
toxic versus clean text under a Dirichlet prior. All other words share one slightly negative score.
Scoring finds every maximal segment of a text in linear time (Ruzzo and Tompa, 1999) and tests it
against the extreme-value distribution of segment scores (Karlin and Altschul, 1990), so a text is
not flagged merely for being long. Matching is case-insensitive in all scripts. Texts are never
shuffled.

Every input row produces one output row, including duplicates and rows with a null ID. Null and
empty texts score 0, as does every text if the labels lack toxic or clean examples. Other columns
are ignored.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, log, sqrt

from ordermart.llm.arrays import parent_indices, run_offsets
from ordermart.llm.corpus import (
    sample_labelled_documents,
    unpack_documents,
    pack_documents,
)
from ordermart.llm.tasks import PIECE_BYTES, Columns, map_pieces, store, text_bytes
from ordermart.llm.words import NOT_ALPHANUMERIC, Words

STEM_BYTES = (4, 6)
# A cue's log-odds must exceed this by one standard error.
MIN_LOG_ODDS = 1.5

_SCORE_SCHEMA = (
    "doc_id long, score double, "
    "passages array<struct<first_word: long, n_words: long, e_value: double, text: string>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Cues and their scores, by descending confidence. All other words score `background`.

    A clean text of n words is expected to have at most `rate * n * exp(-s)` segments scoring s or
    more. `clean_odds` is the ratio of clean to toxic documents.
    """

    cues: np.ndarray
    log_odds: np.ndarray
    background: float = -1.0
    rate: float = 1.0
    clean_odds: float = 1.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_cues: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels.toxic`."""
    examples = store(sample_labelled_documents(docs, labels, "toxic", max_examples))
    n_toxic, n_clean = examples.agg(
        count_if("positive"), count_if(~col("positive"))
    ).first()
    empty_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    if not n_toxic or not n_clean:
        return empty_model
    candidates = _select_candidate_cues(
        examples, n_toxic / (n_toxic + n_clean), max_cues
    )
    # Duplicates of a toxic text make all its rare words look toxic, but those are not its top cues.
    cues = candidates[_count_cue_occurrences(examples, candidates)[:-1, 2] >= 2]
    toxic_counts, clean_counts, _ = _count_cue_occurrences(examples, cues).T
    if not len(cues) or not clean_counts.any():
        return empty_model
    prior = 1 / (toxic_counts.sum() + clean_counts.sum())
    toxic_rates, clean_rates = (
        (counts / counts.sum() + prior) / (1 + prior * len(counts))
        for counts in (toxic_counts, clean_counts)
    )
    log_odds = np.log(toxic_rates / clean_rates)
    # For true log-odds, the distribution's scale is 1 and its rate is at most the drift of clean text.
    rate = max(-clean_rates @ log_odds, prior)
    return ToxicityModel(
        cues, log_odds[:-1], min(log_odds[-1], -prior), rate, n_clean / n_toxic
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 1.0
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and all significant `passages` for each document.

    A passage's E-value is the expected number of segments scoring at least as high in a clean text
    of the same length as the document. E-values up to `max_e_value` are multiplied, and the product
    is converted to the score using the Gumbel distribution.
    """

    def score_piece(piece: pa.RecordBatch) -> Columns:
        return piece["doc_id"], *_score_texts(piece["text"], model, max_e_value)

    return map_pieces(docs.select("doc_id", text_bytes()), score_piece, _SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""

    def keep_clean(piece: pa.RecordBatch) -> Columns:
        scores, _ = _score_texts(piece["text"].fill_null(b""), model)
        return piece.filter(scores < threshold).columns

    packed_docs = pack_documents(docs)
    return unpack_documents(
        map_pieces(packed_docs, keep_clean, packed_docs.schema.toDDL()), docs.columns
    )


def maximal_segments(
    positions: Iterable[int], scores: Iterable[float], background: float
) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (start, end, score).

    Words at `positions` (sorted ascending) have the positive `scores`; the rest score `background`.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, end = 0.0, 0
    for position, score in zip(positions, scores):
        start, low = position, total + (position - end) * background
        total, end = low + score, position + 1
        while True:
            # Each segment points to the last one with a lower starting total, keeping this linear.
            prev_idx = len(stack) - 1
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= total:
                break
            start, low = stack[prev_idx][0], stack[prev_idx][2]
            del stack[prev_idx:]
        stack.append((start, end, low, total, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _score_texts(
    texts: pa.BinaryArray, model: ToxicityModel, max_e_value: float = 1.0
) -> tuple[np.ndarray, list[list[tuple]]]:
    words = _lowercase_words(texts)
    word_scores = np.append(model.log_odds, model.background)[
        _best_cues(words, model.cues)
    ]
    hits = np.flatnonzero(word_scores > 0)
    hit_text_idx = np.searchsorted(words.offsets, hits, "right") - 1
    scores = np.zeros(len(texts))
    passages = [[] for _ in range(len(texts))]
    for first_hit, end_hit in pairwise(run_offsets(hit_text_idx)):
        text_idx, positions = hit_text_idx[first_hit], hits[first_hit:end_hit]
        segments = maximal_segments(
            positions.tolist(), word_scores[positions].tolist(), model.background
        )
        e_value_factor = model.rate * words.counts[text_idx]
        significant = [
            (start - words.offsets[text_idx], end - start, e_value)
            for start, end, segment_score in segments
            if (e_value := e_value_factor * math.exp(-segment_score)) <= max_e_value
        ]
        if significant:
            start_idx, lengths, e_values = map(np.array, zip(*significant))
            excerpts = Words(texts.slice(text_idx, 1), NOT_ALPHANUMERIC).passages(
                start_idx, lengths
            )
            passages[text_idx] = [
                (*segment, excerpt.decode(errors="replace"))
                for segment, excerpt in zip(significant, excerpts)
            ]
            scores[text_idx] = math.exp(-model.clean_odds * e_values.prod())
    return scores, passages


def _lowercase_words(texts: pa.BinaryArray) -> Words:
    """Tokenize after Unicode lowercasing, which may shift byte offsets but keeps the word count."""
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    return Words(
        pa.array([text.lower() for text in decoded], pa.binary()), NOT_ALPHANUMERIC
    )


def _word_cues(words: Words) -> list[np.ndarray]:
    """Return each word's hash and stems as cues. A stem's top byte encodes the prefix length."""
    stems = [words.stems(length) | np.uint64(length << 56) for length in STEM_BYTES]
    return [feature.view(np.int64) for feature in (words.hashes(), *stems)]


def _best_cues(words: Words, cues: np.ndarray) -> np.ndarray:
    """Return the index of each word's top-ranked cue, or `len(cues)` if none matches."""
    lexicon = pd.Index(cues)
    return np.minimum.reduce(
        [lexicon.get_indexer(f) % (len(cues) + 1) for f in _word_cues(words)]
    )


def _select_candidate_cues(
    examples: DataFrame, toxic_fraction: float, max_cues: int
) -> np.ndarray:
    """Select cues that are significantly more frequent in toxic documents, by descending confidence.

    The prior is one pseudo-document, split in proportion to the class sizes (Monroe et al., 2008).
    """

    def count_documents(piece: pa.RecordBatch) -> Columns:
        words = _lowercase_words(piece["text"])
        cue_idx, cues = pd.factorize(np.concatenate(_word_cues(words)))
        postings = np.sort(
            cue_idx << 32 | np.tile(parent_indices(words.offsets), 1 + len(STEM_BYTES))
        )
        postings = postings[run_offsets(postings)[:-1]]
        is_toxic = piece["positive"].to_numpy(zero_copy_only=False)[
            postings & 0xFFFFFFFF
        ]
        return cues, *(
            np.bincount(postings[mask] >> 32, minlength=len(cues))
            for mask in (is_toxic, ~is_toxic)
        )

    schema = "cue long, toxic long, clean long"
    toxic_count = F.sum("toxic") + toxic_fraction
    clean_count = F.sum("clean") + (1 - toxic_fraction)
    log_odds = log(toxic_count / toxic_fraction) - log(
        clean_count / (1 - toxic_fraction)
    )
    top_cues = (
        map_pieces(examples, count_documents, schema, size=4 * PIECE_BYTES)
        .groupBy("cue")
        .agg(
            log_odds.alias("log_odds"),
            sqrt(1 / toxic_count + 1 / clean_count).alias("error"),
        )
        .where(col("log_odds") - col("error") >= MIN_LOG_ODDS)
        .orderBy(expr("log_odds - 3 * error").desc(), "cue")
        .limit(max_cues)
    )
    return np.array([row.cue for row in top_cues.collect()], np.int64)


def _count_cue_occurrences(examples: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Count each cue's toxic occurrences, clean occurrences, and toxic texts where it ranks first.

    The last row covers words that match no cue.
    """

    def count_occurrences(piece: pa.RecordBatch) -> Columns:
        words = _lowercase_words(piece["text"])
        cue_idx = _best_cues(words, cues)
        is_toxic = piece["positive"].to_numpy(zero_copy_only=False)
        top_cue_idx = np.full(len(is_toxic), len(cues))
        np.minimum.at(top_cue_idx, parent_indices(words.offsets), cue_idx)
        in_toxic_doc = np.repeat(is_toxic, words.counts)
        cells = [
            3 * cue_idx[in_toxic_doc],
            3 * cue_idx[~in_toxic_doc] + 1,
            3 * top_cue_idx[is_toxic] + 2,
        ]
        counts = np.bincount(np.concatenate(cells))
        return np.flatnonzero(counts), counts[counts > 0]

    cue_counts = np.zeros((len(cues) + 1, 3))
    totals = (
        map_pieces(examples, count_occurrences, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
    )
    for cell, total in totals.collect():
        cue_counts.flat[cell] = total
    return cue_counts
