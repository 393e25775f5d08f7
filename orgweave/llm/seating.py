"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

A customer joins a table of n customers sharing the same dish with weight n - discount, or starts a new table.
Prediction needs only the table count per dish, not the full seating arrangement. Marginalizing over arrangements,
c customers occupy t tables with weight S(c, t) * rate^t, where S is a generalized Stirling number (Teh, 2006).
Conditioned on one auxiliary variable per restaurant, the rates are fixed and the dishes are independent, so all
table counts can be resampled in parallel.
"""

import numpy as np

from orgweave.llm.batches import iter_runs

MAX_TABULATED_CUSTOMERS = 512


def sample_new_table_weights(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary new-table weight, whose mean is `strength + discount * tables`."""
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count. Its rate is the new-table weight times its parent-restaurant probability."""
    tables = np.minimum(customers, 1)
    log_rates = np.log(np.maximum(rates, np.finfo(float).tiny))
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    log_stirling_numbers = log_stirling(
        int(customers[exact_idx].max(initial=1)), discount
    )
    for start, end in iter_runs(customers[exact_idx]):
        dishes = exact_idx[start:end]
        candidates = np.arange(1, customers[exact_idx[start]] + 1)
        log_weights = (
            log_stirling_numbers[candidates[-1], candidates, None]
            + candidates[:, None] * log_rates[dishes]
        )
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (
            cumulative < cumulative[-1] * rng.random(len(dishes))
        ).sum(axis=0)
    approx_idx = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    tables[approx_idx] = _sample_table_counts_asymptotic(
        customers[approx_idx], np.exp(log_rates[approx_idx]), discount, rng
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for customer and table counts up to `max_customers`."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, max_customers):
        log_join_weights = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 2] = np.logaddexp(
            log_s[c, : c + 1], np.append(log_join_weights, -np.inf)
        )
    return log_s


def _sample_table_counts_asymptotic(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts from the asymptotic distribution, at a cost independent of the customer count.

    The table count is Poisson, conditioned on the table sizes summing to the customer count. Exponentially tilting
    the sizes by (1 - tilt)^size until their expected sum equals that count gives the mean and variance for a
    moment-matched binomial sample.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(64):
        mid = (low + high) / 2
        exceeds_target = rates * -np.expm1(mid) > customers * np.exp(
            (1 - discount) * mid
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    tilt = np.exp(low)
    mean = rates / discount * -np.expm1(discount * low)
    success_prob = np.clip(
        customers * tilt / (1 - discount + discount * tilt) / mean, 1e-6, 1
    )
    trials = np.maximum(np.rint(mean / success_prob) - 1, 0).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, success_prob), customers)
