"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

Conditioned on all other variables, c customers occupy t tables with probability proportional to
S(c, t) * x ** t. S is the generalised Stirling number, which sums over all seating arrangements,
and x is the weight of a new table for that dish. Sampling t reseats all c customers in one step.
"""

from functools import lru_cache, partial

import numpy as np

from linemill.llm import arrays

# Above this customer count the distribution is concentrated, so a normal approximation is used.
_MAX_TABULATED_CUSTOMERS = 1024
_CHOICES_PER_BATCH = 1 << 18


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, between 1 and its customer count."""
    table_counts = np.ones(len(customers), np.int64)
    shared_dishes = np.flatnonzero(customers > 1)
    log_weights = np.log(np.maximum(weights[shared_dishes], 1e-300))
    size_buckets = np.frexp(
        np.minimum(customers[shared_dishes] - 1, _MAX_TABULATED_CUSTOMERS)
    )[1].astype(np.uint8)
    for size_bucket, indices in arrays.groups(size_buckets):
        width = 1 << size_bucket
        sampler = (
            partial(_sample_exact, width)
            if width <= _MAX_TABULATED_CUSTOMERS
            else _sample_asymptotic
        )
        for batch in np.array_split(
            indices, 1 + len(indices) * width // _CHOICES_PER_BATCH
        ):
            dishes = shared_dishes[batch]
            table_counts[dishes] = sampler(
                customers[dishes], log_weights[batch], discount, random
            )
    return table_counts


@lru_cache(maxsize=1)
def log_stirling_numbers(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for c <= 1024 using S(c + 1, t) = S(c, t - 1) + (c - d t) S(c, t)."""
    log_s = np.full(
        (_MAX_TABULATED_CUSTOMERS + 1, _MAX_TABULATED_CUSTOMERS + 1), -np.inf
    )
    np.fill_diagonal(log_s, 0)
    for c in range(1, _MAX_TABULATED_CUSTOMERS):
        log_coeffs = np.log(c - discount * np.arange(1, c + 1))
        log_s[c + 1, 1 : c + 1] = np.logaddexp(
            log_s[c, :c], log_coeffs + log_s[c, 1 : c + 1]
        )
    return log_s


def _sample_exact(
    width: int,
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    choices = np.arange(1, width + 1)[:, None]
    logits = log_stirling_numbers(discount)[customers, choices] + choices * log_weights
    cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
    return 1 + np.sum(
        cum_weights < random.random(len(customers)) * cum_weights[-1], axis=0
    )


def _sample_asymptotic(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample the normal approximation at the saddle point z: c - 1 = x z (1 - z) ** (d - 1)."""
    n_others = customers - 1
    logit, step = np.zeros(len(customers)), 2.0**14
    while step > 1e-9:
        log_z = -np.logaddexp(0, -logit)
        log_one_minus_z = -np.logaddexp(0, logit)
        is_above_root = log_weights + log_z + (discount - 1) * log_one_minus_z > np.log(
            n_others
        )
        logit = logit + np.where(is_above_root, -step, step)
        step = step / 2
    mean = -np.exp(log_weights) * np.expm1(discount * log_one_minus_z) / discount
    variance = mean - n_others * np.exp(log_one_minus_z) / (
        1 - discount * np.exp(log_z)
    )
    samples = random.normal(mean, np.sqrt(np.maximum(variance, 0)))
    return 1 + np.clip(np.rint(samples), 0, n_others).astype(np.int64)
