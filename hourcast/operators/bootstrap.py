"""Bootstrap confidence intervals for group means, computed from value counts rather than individual rows.

Sampling n values with replacement is a multinomial draw over the distinct values, so the cost does
not grow with n. High-cardinality groups are split into shards. Each shard reproduces the same
group-level allocation of draws to shards, and then samples only its own values.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.frames import aggregate, repartition_for_compute, derive, reduce_groups
from hourcast.operators.distributions import unpivot_user_types
from hourcast.operators.layout import Layout, window
from hourcast.operators.quantiles import count_values
from hourcast.operators.targets import with_calendar

RESAMPLES = 1000
SEED = 42

# Target distinct values per shard. Shard IDs seed the RNG, so sharding must depend only on the group's own values.
SHARD_VALUES = 25_000

_INTERVAL_PERCENTILES = (2.5, 97.5)
_DRAWS_IN_MEMORY = 200_000

# Values with at most this many occurrences are cheaper to sample individually than with a binomial draw.
_RARE_WEIGHT = 16

_SHARD_SCHEMA = {
    "n": "bigint",
    "total": "double",
    "low": "double",
    "high": "double",
    "sums": "binary",
}
_INTERVAL_SCHEMA = {
    "n": "bigint",
    "mean": "double",
    "ci_low": "double",
    "ci_high": "double",
}


def _draw_sums(
    rng: np.random.Generator, values: np.ndarray, weights: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sample with replacement for each sample size in ``draws`` and return the sum of each sample."""
    is_rare = weights <= _RARE_WEIGHT
    rare_values = np.repeat(values[is_rare], weights[is_rare].astype(int))
    probabilities = np.append(len(rare_values), weights[~is_rare]) / weights.sum()
    batch_size = max(_DRAWS_IN_MEMORY // (len(rare_values) + len(probabilities)), 1)
    sums = []
    for start in range(0, len(draws), batch_size):
        counts = rng.multinomial(draws[start : start + batch_size], probabilities)
        totals = counts[:, 1:] @ values[~is_rare]
        n_rare = counts[:, 0]
        if n_rare.any():
            totals[n_rare > 0] += np.add.reduceat(
                rng.choice(rare_values, n_rare.sum()),
                (n_rare.cumsum() - n_rare)[n_rare > 0],
            )
        sums.append(totals)
    return np.concatenate(sums)


def _resample_shard(shard: pa.Table, resamples: int) -> dict:
    """Compute this shard's summary statistics and its partial sum for each resample."""
    (row,) = shard.to_pylist()
    seed = row["seed"] % 2**64
    shard_ids, shard_weights = np.array(row["shards"]).T
    n = shard_weights.sum()
    draws_per_shard = np.random.default_rng(seed).multinomial(
        n, shard_weights / n, size=resamples
    )
    draws = draws_per_shard[:, np.searchsorted(shard_ids, row["shard"])]

    values, weights = np.array(row["tallies"]).T
    sums = _draw_sums(
        np.random.default_rng([seed, row["shard"] + 1]), values, weights, draws
    )
    return {
        "n": row["n"],
        "total": values @ weights,
        "low": values[0],
        "high": values[-1],
        "sums": sums.tobytes(),
    }


def _confidence_interval(shards: pa.Table) -> dict:
    partials = shards.sort_by("shard").to_pydict()
    n = sum(partials["n"])
    means = sum(np.frombuffer(sums) for sums in partials["sums"]) / n
    low, high = np.clip(
        np.percentile(means, _INTERVAL_PERCENTILES),
        min(partials["low"]),
        max(partials["high"]),
    )
    return {"n": n, "mean": sum(partials["total"]) / n, "ci_low": low, "ci_high": high}


def bootstrap_means(
    tallies: DataFrame,
    layout: Layout,
    resamples: int = RESAMPLES,
    seed: int = SEED,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Compute each group's mean and 95% percentile interval, independent of row order, layout and other groups."""
    keys = list(layout.keys)
    with_cardinality = layout.attach(tallies, n_values="count(*)")
    shards = aggregate(
        derive(
            with_cardinality,
            shard=f"pmod(xxhash64(value), ceil(n_values / {shard_values}))",
        ),
        [*keys, "shard"],
        n="sum(weight)",
        tallies="sort_array(collect_list(array(double(value), double(weight))))",
    )
    shards = derive(
        shards,
        shards=f"sort_array(collect_list(array(shard, n)) OVER ({window(keys)}))",
        seed=f"xxhash64({seed}, {', '.join(keys)})",
    )
    shard_keys = [*keys, "shard"]
    resample = partial(_resample_shard, resamples=resamples)
    sums = reduce_groups(
        repartition_for_compute(shards, shard_keys), shard_keys, resample, _SHARD_SCHEMA
    )
    return reduce_groups(sums, keys, _confidence_interval, _INTERVAL_SCHEMA)


def bootstrap_demand(
    cleaned: DataFrame, by: Sequence[str], factors: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Compute mean demand with a bootstrap confidence interval per user type and combination of factors."""
    values = unpivot_user_types(with_calendar(cleaned), [*by, *factors])
    return count_values(values, [*by, "user_type", *factors]).apply(
        bootstrap_means, seed=seed
    )
