"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line that contains words is either good or bad. Its log-odds are linear in its own features and
those of the previous and next lines, and a coupling term rewards adjacent lines with the same label.
A document's quality is the length-weighted mean of its lines' forward-backward marginals. Only
documents are labelled, so the line labels are latent and training fits that mean to the label.

Every input row produces one output row, including duplicates and rows with a null id. A text that
is null or has no words scores 0. Without labelled examples, all other texts score 0.5. Other columns
are ignored. Texts are never shuffled.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.arrays import (
    from_lists,
    parent_indices,
    run_offsets,
    mix64,
    segment_sums,
    to_lists,
)
from ordermart.llm.corpus import sample_labelled_documents
from ordermart.llm.tasks import Columns, map_pieces, text_bytes
from ordermart.llm.words import SequenceHashes, Words

_PROSE_MARKS = b".,;:?'\"()-"
_BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_MARKS,
    string.punctuation.encode().translate(None, _PROSE_MARKS),
    bytes(range(0xC0, 0x100)),
)
_KIND_OF_BYTE = bytes(
    sum(class_id for class_id, members in enumerate(_BYTE_KINDS, 1) if byte in members)
    for byte in range(256)
)
_LINE_FEATURES = len(_BYTE_KINDS) + 8
_EPSILON = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """Line feature means (`centre`), standard deviations (`spread`) and CRF weights.

    The last weight is the coupling between adjacent lines.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_lines: int = 100_000,
    ridge: float = 1.0,
) -> QualityModel:
    """Fit the model on documents whose `labels.quality` is 0 or 1.

    Training runs in memory on a sample of at most `max_examples` documents, limited to `max_lines`
    lines in total.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        lines = _Lines(batch["text"])
        doc_idx = parent_indices(lines.offsets)
        features = to_lists(
            np.arange(len(doc_idx) + 1) * _LINE_FEATURES, lines.features.ravel()
        )
        sample_keys = batch["lot"].take(doc_idx)
        is_positive = batch["positive"].take(doc_idx)
        return sample_keys, lines.numbers, lines.lengths, features, is_positive

    examples = sample_labelled_documents(docs, labels, "quality", max_examples)
    schema = (
        "lot long, line long, length long, features array<double>, positive boolean"
    )
    line_features = map_pieces(examples, extract_features, schema)
    sample = line_features.orderBy(*line_features.columns).limit(max_lines).toArrow()
    features = from_lists(sample["features"])[1].reshape(-1, _LINE_FEATURES)
    mean = np.zeros(_LINE_FEATURES)
    std = np.ones(_LINE_FEATURES)
    if len(features):
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
    offsets = run_offsets(sample["lot"].to_numpy())
    chains = _Chains((features - mean) / std, sample["length"].to_numpy(), offsets)
    targets = sample["positive"].to_numpy()[offsets[:-1]]
    return QualityModel(mean, std, _fit_weights(chains, targets, ridge))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `bad_lines` for each document.

    `bad_lines` lists the zero-based numbers of the lines that are more likely bad than good.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        lines = _Lines(batch["text"])
        standardised = (lines.features - model.centre) / model.spread
        chains = _Chains(standardised, lines.lengths, lines.offsets)
        marginals = chains.marginals(model.weights)
        bad_idx = np.flatnonzero(marginals < 0.5)
        bad_lines = to_lists(
            np.searchsorted(bad_idx, lines.offsets), lines.numbers[bad_idx]
        )
        return batch["doc_id"], np.clip(chains.quality(marginals), 0, 1), bad_lines

    schema = "doc_id long, score double, bad_lines array<long>"
    return map_pieces(docs.select("doc_id", text_bytes()), score_batch, schema)


def line_marginals(
    log_odds: np.ndarray, coupling: float, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability that each line is good, using forward-backward vectorised over chains.

    With binary labels, each message between adjacent lines is a single log-odds value.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    damping = np.tanh(np.clip(coupling, -30, 30) / 2)
    belief = log_odds.copy()
    for endpoints, step in ((offsets[:-1], 1), (offsets[1:] - 1, -1)):
        positions = endpoints[longest_first]
        message = np.zeros(len(lengths))
        for n_active in active_counts:
            evidence = message[:n_active] + log_odds[positions[:n_active]]
            message = 2 * np.arctanh(damping * np.tanh(evidence / 2))
            positions = positions[:n_active] + step
            belief[positions] += message
    return (1 + np.tanh(belief / 2)) / 2


class _Lines:
    """Line numbers, lengths and features for a batch of texts, skipping lines without words."""

    def __init__(self, texts: pa.BinaryArray):
        words = Words(texts)
        data = np.frombuffer(words.data, np.uint8)
        newlines = np.flatnonzero(data == ord("\n"))
        line_offsets = np.unique(np.searchsorted(words.starts, newlines))
        starts = words.starts[line_offsets[:-1]]
        ends = words.ends[line_offsets[1:] - 1]
        self.offsets = np.searchsorted(line_offsets, words.offsets)
        self.lengths = ends - starts
        doc_idx = parent_indices(self.offsets)
        self.numbers = (
            newlines.searchsorted(starts)
            - newlines.searchsorted(words.text_starts)[doc_idx]
        )

        classes = np.frombuffer(words.data.translate(_KIND_OF_BYTE), np.uint8)
        class_positions = (
            np.flatnonzero(classes == i + 1) for i in range(len(_BYTE_KINDS))
        )
        class_counts = (
            pos.searchsorted(ends) - pos.searchsorted(starts) for pos in class_positions
        )
        n_words = np.diff(line_offsets)
        self.features = np.column_stack(
            [
                *(count / self.lengths for count in class_counts),
                np.log(n_words),
                np.log(self.lengths / n_words),
                segment_sums(words.ends - words.starts == 1, line_offsets) / n_words,
                np.isin(data[starts], list(_BYTE_KINDS[0])),
                np.isin(data[ends - 1], list(b'.?!"')),
                *self._repetition(words.hashes(), line_offsets, doc_idx),
            ]
        )

    @staticmethod
    def _repetition(
        hashes: np.ndarray, line_offsets: np.ndarray, doc_idx: np.ndarray
    ) -> list[np.ndarray]:
        """Compute three repetition features per line.

        These are the fraction of words that repeat the previous word, the fraction that repeat any
        earlier word in the line, and whether the line duplicates an earlier one in its document.
        """
        n_words = np.diff(line_offsets)
        line_word_keys = parent_indices(line_offsets) << 32 | (hashes >> 32).view(
            np.int64
        )
        repeat_ratios = [
            segment_sums(np.diff(keys, prepend=-1) == 0, line_offsets) / n_words
            for keys in (line_word_keys, np.sort(line_word_keys))
        ]
        line_hashes = SequenceHashes(hashes).of(line_offsets[:-1], n_words) + mix64(
            doc_idx
        ).view(np.int64)
        is_duplicate = np.ones(len(doc_idx))
        is_duplicate[np.unique(line_hashes, return_index=True)[1]] = 0
        return [*repeat_ratios, is_duplicate]


class _Chains:
    """Documents represented as linear chains of lines.

    Each design matrix row holds a line's features, an intercept, the features of its neighbours
    and indicators for whether those neighbours exist.
    """

    def __init__(self, features: np.ndarray, lengths: np.ndarray, offsets: np.ndarray):
        doc_idx = parent_indices(offsets)
        line_idx = np.arange(len(features))
        current = np.column_stack([features, np.ones(len(features))])
        lag = np.roll(current, 1, axis=0) * (line_idx > offsets[doc_idx])[:, None]
        lead = (
            np.roll(current, -1, axis=0)
            * (line_idx + 1 < offsets[doc_idx + 1])[:, None]
        )
        self.design = np.hstack([current, lag, lead])
        self.offsets = offsets
        self.shares = lengths / segment_sums(lengths, offsets)[doc_idx]

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        return line_marginals(self.design @ weights[:-1], weights[-1], self.offsets)

    def quality(self, marginals: np.ndarray) -> np.ndarray:
        return segment_sums(self.shares * marginals, self.offsets)

    def slopes(self, weights: np.ndarray) -> np.ndarray:
        """Return the finite-difference Jacobian of document quality with respect to the weights.

        Covariance is symmetric, so perturbing each line by its share of the document length gives
        the derivative of quality with respect to every line's log-odds in a single pass.
        """
        log_odds = self.design @ weights[:-1]
        marginals = self.marginals(weights)
        odds_perturbed = line_marginals(
            log_odds + _EPSILON * self.shares, weights[-1], self.offsets
        )
        coupling_perturbed = line_marginals(
            log_odds, weights[-1] + _EPSILON, self.offsets
        )
        deltas = np.add.reduceat(
            self.design * (odds_perturbed - marginals)[:, None], self.offsets[:-1]
        )
        return (
            np.column_stack([deltas, self.quality(coupling_perturbed - marginals)])
            / _EPSILON
        )


def _fit_weights(chains: _Chains, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the L2-regularised document log loss using Fisher scoring with step halving."""

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        quality = np.clip(chains.quality(chains.marginals(weights)), 1e-6, 1 - 1e-6)
        log_loss = -np.log(np.where(targets, quality, 1 - quality)).sum()
        return log_loss + ridge * weights @ weights / 2, quality

    weights = np.zeros(chains.design.shape[1] + 1)
    loss, quality = evaluate(weights)
    while len(targets):
        jacobian = chains.slopes(weights)
        scaled = jacobian.T / (quality * (1 - quality))
        fisher_info = scaled @ jacobian + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            fisher_info, scaled @ (targets - quality) - ridge * weights
        )
        candidates = (weights + step / 2**halvings for halvings in range(6))
        new_weights = next(
            (w for w in candidates if evaluate(w)[0] < 0.999 * loss), None
        )
        if new_weights is None:
            break
        weights, (loss, quality) = new_weights, evaluate(new_weights)
    return weights
