"""Random sampling routines for the Pitman-Yor Gibbs sampler.

Each draw is determined by a 64-bit key, so it is reproducible across clusters and task retries.
"""

import numpy as np

from ordermart.llm.arrays import lengths_to_offsets, concat_ranges, mix64

EXACT_CUSTOMERS = 256

# The five xxHash64 prime constants.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class TableSampler:
    """Samples the table count for a dish with c customers in a Chinese restaurant process.

    Given the weight w of opening a new table for the dish, the probability of t tables is
    proportional to S(c, t) * w ** t, where S are the generalised Stirling numbers for the
    discount. Above `EXACT_CUSTOMERS` customers, a saddle-point normal approximation is used.
    """

    def __init__(self, discount: float, exact_customers: int = EXACT_CUSTOMERS):
        self._discount = discount
        self._log_stirling = log_stirling = np.full((exact_customers + 1,) * 2, -np.inf)
        np.fill_diagonal(log_stirling, 0)
        for n in range(1, exact_customers):
            tables = np.arange(1, n + 1)
            log_existing = log_stirling[n, tables] + np.log(n - discount * tables)
            log_stirling[n + 1, tables] = np.logaddexp(
                log_stirling[n, tables - 1], log_existing
            )

    def draw(
        self, customers: np.ndarray, table_weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        tables = np.ones(len(keys), np.int64)
        log_weights = np.log(table_weights)
        use_approx = customers >= len(self._log_stirling)
        for mask, method in (
            (~use_approx & (customers > 1), self._exact),
            (use_approx, self._normal),
        ):
            tables[mask] = method(customers[mask], log_weights[mask], keys[mask])
        return np.clip(tables, 1, customers)

    def _exact(
        self, customers: np.ndarray, log_weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        offsets = lengths_to_offsets(customers)
        tables = concat_ranges(1, customers)
        row_offsets = np.repeat(customers * len(self._log_stirling), customers)
        logits = self._log_stirling.take(row_offsets + tables)
        logits += tables * np.repeat(log_weights, customers)
        logits -= np.repeat(np.maximum.reduceat(logits, offsets[:-1]), customers)
        cumulative = np.cumulative_sum(np.exp(logits.clip(-60)), include_initial=True)
        thresholds = cumulative[offsets[:-1]] + _uniform(keys, 0) * np.diff(
            cumulative[offsets]
        )
        return cumulative.searchsorted(thresholds) - offsets[:-1]

    def _normal(
        self, customers: np.ndarray, log_weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        discount = self._discount
        n_remaining = customers - 1
        # Solve n_remaining = w * z * (1 - z) ** (discount - 1) for logit(z) with Newton's method.
        logit = target = np.log(n_remaining) - log_weights
        for _ in range(12):
            log_complement = -np.logaddexp(0, logit)
            derivative = 1 + discount * np.expm1(log_complement)
            logit = logit - (logit + discount * log_complement - target) / derivative
        mean = -np.exp(log_weights) / discount * np.expm1(discount * log_complement)
        variance = mean - n_remaining * np.exp(log_complement) / derivative
        return np.rint(1 + mean + np.sqrt(variance.clip(0)) * _standard_normal(keys, 0))


def draw_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample unit-scale gamma variates using the rejection method of Marsaglia and Tsang (2000)."""
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    stream = 1
    while len(pending):
        shifted_shape = shapes[pending] + 2 / 3
        normal = _standard_normal(keys[pending], stream)
        cube = (1 + normal / np.sqrt(9 * shifted_shape)).clip(1e-90) ** 3
        log_acceptance = normal**2 / 2 + shifted_shape * (1 - cube + np.log(cube))
        samples[pending] = shifted_shape * cube
        pending = pending[np.log(_uniform(keys[pending], stream + 2)) >= log_acceptance]
        stream += 3
    return samples * _uniform(keys, 0) ** (1 / shapes)


def draw_keys(salt: int, *words: np.ndarray) -> np.ndarray:
    """Return the RNG keys for words or bigrams, matching `xxhash64(*words, salt)` on bigints."""
    p1, p2, p3, p4, p5 = map(np.uint64, _PRIMES)
    keys = np.full(len(words[0]), 42, np.uint64)
    for values in (*words, np.array([salt], np.int64)):
        lane = values.view(np.uint64) * p2
        keys = (keys + p5 + 8) ^ (lane << 31 | lane >> 33) * p1
        keys = (keys << 27 | keys >> 37) * p1 + p4
        keys = (keys ^ keys >> 33) * p2
        keys = (keys ^ keys >> 29) * p3
        keys ^= keys >> 32
    return keys.view(np.int64)


def _uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    return ((mix64(mix64(keys) + np.uint64(stream)) >> 12) + 0.5) / 2**52


def _standard_normal(keys: np.ndarray, stream: int) -> np.ndarray:
    radius = np.sqrt(-2 * np.log(_uniform(keys, stream)))
    return radius * np.cos(2 * np.pi * _uniform(keys, stream + 1))
