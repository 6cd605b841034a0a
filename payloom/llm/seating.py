"""Blocked Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

In a restaurant with discount d, strength a and T tables, the dishes are coupled only by a factor
proportional to d^T Gamma(a/d + T). They are conditionally independent given an auxiliary variable
g ~ Gamma(a/d + T): the c customers of a dish with parent probability p occupy t tables with weight
S(c, t) (d g p)^t, where the generalised Stirling number S sums over seating arrangements
(Teh, 2006). The dishes of one restaurant can therefore be resampled on different executors.

Each sample is determined by a 64-bit seed, regardless of where or how often it is computed.
"""

import numpy as np

from payloom.llm.arrays import GOLDEN_GAMMA, factorize, uniform

# Maximum customers per dish for which Stirling numbers are tabulated. Larger counts use an
# asymptotic approximation.
MAX_EXACT_CUSTOMERS = 256

# Minimum expected table count at which the asymptotic form uses a normal approximation.
_MANY_TABLES = 30

_WEIGHTS_PER_BATCH = 1 << 20


def _sample_normal(seeds: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(uniform(seeds))) * np.cos(
        2 * np.pi * uniform(seeds + GOLDEN_GAMMA)
    )


def sample_gamma(shape: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates for ``shape`` >= 1 using the method of Marsaglia and Tsang (2000)."""
    samples = np.empty(len(shape))
    pending = np.arange(len(shape))
    while len(pending):
        scale = shape[pending] - 1 / 3
        normal = _sample_normal(seeds)
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-30) ** 3
        seeds = seeds + GOLDEN_GAMMA + GOLDEN_GAMMA
        rejected = np.log(uniform(seeds)) >= normal**2 / 2 + scale * (
            1 - cube + np.log(cube)
        )
        samples[pending] = scale * cube
        pending = pending[rejected]
        seeds = seeds[rejected] + GOLDEN_GAMMA
    return samples


def log_stirling(
    discount: float, max_customers: int = MAX_EXACT_CUSTOMERS
) -> np.ndarray:
    """Tabulate log S(customers, tables), with both indices from 0 to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(max_customers):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers, tables - 1], existing_table_term
        )
        log_s[customers + 1, customers + 1] = 0
    return log_s


def _sample_categorical(
    log_terms: np.ndarray, rate: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample an integer t >= 1 for each rate, with weight exp(log_terms[t - 1]) rate^t."""
    samples = np.empty(len(rate), np.int64)
    batch_size = _WEIGHTS_PER_BATCH // len(log_terms)
    for start in range(0, len(rate), batch_size):
        batch = slice(start, start + batch_size)
        log_weights = log_terms[:, None] + np.arange(len(log_terms))[:, None] * np.log(
            rate[batch]
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        samples[batch] = 1 + (
            cum_weights < uniform(seeds[batch]) * cum_weights[-1]
        ).sum(axis=0)
    return samples


def _sample_saddle_point(
    customers: np.ndarray, rate: np.ndarray, discount: float, seeds: np.ndarray
):
    """Sample table counts using the saddle point z of the Stirling numbers' generating function."""
    low = np.full(len(rate), -600.0)
    high = np.zeros(len(rate))
    for _ in range(60):
        log1m_z = (low + high) / 2
        z = -np.expm1(log1m_z)
        overshoots = np.log(rate * z) + (discount - 1) * log1m_z > np.log(customers)
        low = np.where(overshoots, log1m_z, low)
        high = np.where(overshoots, high, log1m_z)
    mean = -np.expm1(discount * log1m_z) * rate / discount
    variance = np.maximum(
        mean - customers / (1 + (1 - discount) * z / np.exp(log1m_z)), 0
    )
    tables = np.rint(mean + variance / mean + np.sqrt(variance) * _sample_normal(seeds))
    # With few tables, one holds nearly all customers and the remaining table count is Poisson.
    use_poisson = mean < _MANY_TABLES
    log_factorials = np.log(np.maximum(np.arange(3 * _MANY_TABLES), 1)).cumsum()
    tables[use_poisson] = _sample_categorical(
        -log_factorials, mean[use_poisson], seeds[use_poisson]
    )
    return np.clip(tables, 1, customers)


def sample_table_counts(
    customers: np.ndarray, rate: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample a table count t for each dish, with weight S(customers, t) rate^t."""
    tables = np.minimum(customers, 1).astype(np.int64)
    log_s = log_stirling(
        discount, min(int(customers.max(initial=0)), MAX_EXACT_CUSTOMERS)
    )
    first_indices, group_ids = factorize(
        np.minimum(customers.astype(np.int64), MAX_EXACT_CUSTOMERS + 1)
    )
    dishes_by_count = np.split(group_ids.argsort(), np.bincount(group_ids).cumsum())
    for count, dishes in zip(customers[first_indices].tolist(), dishes_by_count):
        if count > MAX_EXACT_CUSTOMERS:
            large_counts = customers[dishes].astype(np.float64)
            tables[dishes] = _sample_saddle_point(
                large_counts, rate[dishes], discount, seeds[dishes]
            )
        elif count > 1:
            tables[dishes] = _sample_categorical(
                log_s[count, 1 : count + 1], rate[dishes], seeds[dishes]
            )
    return tables
