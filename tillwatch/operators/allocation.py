"""Capacity-constrained assignment of at most one option per row, with near-optimal total benefit in each group.

Greedily filling one option at a time can be far from optimal: the best row for a review may be the only one that
benefits from a call. Instead, each option gets a price and each row takes the option with the highest surplus (benefit
minus price). Total benefit is maximized at the market-clearing prices, where demand meets capacity.

One group may hold a third of all rows, so a group's rows are never sent to a single task. Rows whose benefits match
within a tolerance form one *kind*, and Spark counts the rows per kind. The number of kinds depends on the range of the
benefits, not on the row count. One task per group solves for prices and quotas, which are joined back to the rows.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_running_totals
from tillwatch.sources.scratch import materialize
from tillwatch.sources.shipping import ship_package

# Benefits are scaled to roughly this total per group and rounded to integers so that ties are exact.
_BENEFIT_SCALE = 2**52
_KIND_BATCH_SIZE = 1 << 14


def compute_clearing_prices(
    benefits: np.ndarray, counts: np.ndarray, capacities: np.ndarray
) -> np.ndarray:
    """Find integer prices at which demand can fit every capacity and fill every option with a positive price.

    The prices minimize the dual objective: total row surplus plus the price of all capacity. It is L-convex (Murota,
    "Discrete Convex Analysis", 2003), so it is minimal if no subset of prices can be raised or lowered by 1 to reduce
    it. The search halves its step size down to 1, making a few moves at each size.
    """
    subsets = np.array(list(product((0, 1), repeat=len(capacities))))
    directions = np.vstack([subsets, -subsets[1:]])
    prices = np.zeros(len(capacities), np.int64)
    max_prices = counts @ benefits.max(axis=1, initial=0) // np.maximum(capacities, 1)
    step = int(benefits.max(initial=1))
    while step:
        candidates = np.clip(prices + step * directions, 0, max_prices)
        objectives = candidates @ capacities
        for offset in range(0, len(counts), _KIND_BATCH_SIZE):
            batch = slice(offset, offset + _KIND_BATCH_SIZE)
            objectives += (benefits[batch].T[:, None] - candidates.T[..., None]).max(
                axis=0, initial=0
            ) @ counts[batch]
        if best_index := objectives.argmin():
            prices = candidates[best_index]
        else:
            step //= 2
    return prices


def _distribute_demand(
    eligible: np.ndarray, sizes: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Split each cohort of rows across its ``eligible`` options, keeping option totals between ``lower`` and ``upper``.

    Each allocation is the largest that keeps the remainder feasible. By Hall's theorem, that holds as long as every
    subset of options has capacity for the rows restricted to it, and enough eligible rows to meet its lower bounds.
    """
    subsets = np.array(list(product((False, True), repeat=len(upper))))
    contained = ~(~subsets @ eligible.T)
    overlaps = subsets @ eligible.T
    allocations = np.zeros(eligible.shape, np.int64)
    for cohort, option in zip(*np.nonzero(eligible)):
        remaining = sizes - allocations.sum(axis=1)
        assigned = allocations.sum(axis=0)
        capacity_slack = (subsets @ (upper - assigned) - contained @ remaining)[
            subsets[:, option] & ~contained[:, cohort]
        ]
        demand_slack = (overlaps @ remaining - subsets @ (lower - assigned))[
            ~subsets[:, option] & overlaps[:, cohort]
        ]
        allocations[cohort, option] = min(
            [remaining[cohort], *capacity_slack, *demand_slack]
        )
    return allocations


def compute_optimal_quotas(
    benefits: np.ndarray, counts: np.ndarray, capacities: np.ndarray
) -> np.ndarray:
    """Compute how many rows of each kind to assign to each option to maximize the sum of integer ``benefits``."""
    prices = compute_clearing_prices(benefits, counts, capacities)
    # Model "unassigned" as an extra option with zero price and capacity for all rows.
    surplus = np.column_stack([benefits - prices, np.zeros_like(counts)])
    lower = np.append(capacities * (prices > 0), 0)
    upper = np.append(capacities, counts.sum())
    is_best = surplus == surplus.max(axis=1, keepdims=True)
    _, first_indices, cohort_ids = np.unique(
        is_best @ (1 << np.arange(len(upper))), return_index=True, return_inverse=True
    )
    quotas = np.zeros_like(surplus)
    for cohort, allocations in enumerate(
        _distribute_demand(
            is_best[first_indices],
            np.bincount(cohort_ids, counts).astype(int),
            lower,
            upper,
        )
    ):
        sizes = counts[cohort_ids == cohort, None]
        cumulative_quotas = np.clip(
            np.cumsum(allocations) - (np.cumsum(sizes, axis=0) - sizes), 0, sizes
        )
        quotas[cohort_ids == cohort] = np.diff(cumulative_quotas, prepend=0)
    return quotas[:, :-1]


def _solve_group(
    kinds: pa.Table, bin_width: float
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return one group's kinds in deterministic order, with their quantized benefits and per-option quotas."""
    capacities = np.array(kinds["limits"][0].as_py())
    bins = (
        kinds["grades"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(kinds), -1)
    )
    # Ties are broken by position, so sort to make the result independent of input order.
    sort_indices = np.lexsort(bins.T)
    kinds = kinds.take(sort_indices)
    bins = bins[sort_indices]
    counts = kinds["count"].to_numpy()
    benefits = np.nan_to_num(np.exp((bins - np.nanmax(bins)) * bin_width))
    scaled = np.ceil(
        benefits * (_BENEFIT_SCALE / (counts @ benefits.max(axis=1)))
    ).astype(np.int64)
    return (
        kinds,
        bins,
        compute_optimal_quotas(np.where(scaled > 0, scaled, -1), counts, capacities),
    )


def _plan_group(kinds: pa.Table, bin_width: float) -> pa.Table:
    """Return one group's kinds that have a nonzero quota, with their cumulative quotas over the options in ``served``."""
    kinds, _, quotas = _solve_group(kinds, bin_width)
    cumulative_quotas = np.cumsum(quotas, axis=1)
    quota_lists = pa.FixedSizeListArray.from_arrays(
        cumulative_quotas.ravel(), cumulative_quotas.shape[1]
    ).cast(pa.list_(pa.int64()))
    return (
        kinds.drop_columns("limits")
        .append_column("served", quota_lists)
        .filter(cumulative_quotas[:, -1] > 0)
    )


def _quantize_benefits(df: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
    """Quantize benefits into log-scale bins (``grades``). Return the rows with a positive benefit, and the bin width."""
    if not 0 < tolerance < 1:
        raise ValueError("tolerance must lie between 0 and 1")
    bin_width = -math.log1p(-tolerance)
    bins = expr(f"transform(benefits, benefit -> floor(ln(benefit) / {bin_width}D))")
    return (
        df.where("array_max(benefits) > 0").withColumn("grades", bins).drop("benefits"),
        bin_width,
    )


def allocate(
    df: DataFrame,
    capacities: DataFrame,
    key_col: str,
    group_col: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return the key of each assigned row and its ``option``, as an index into the row's ``benefits`` array.

    ``df`` must be materialized because it is read several times. ``capacities`` holds a ``limits`` array for each
    ``group_col`` value, which must not be null. No limit is exceeded, and rows are only assigned options with a positive
    benefit. Each group's total is at least ``1 - tolerance`` times the optimum. Within a kind, rows with smaller keys
    are assigned first and get the lower-indexed options.
    """
    (quantized, bin_width), kind_cols = _quantize_benefits(
        df.select(key_col, group_col, "benefits"), tolerance
    ), [group_col, "grades"]

    def plan_group(kinds: pa.Table) -> pa.Table:
        return _plan_group(kinds, bin_width)

    ship_package(df.sparkSession)
    kind_counts = quantized.groupBy(*kind_cols).count()
    schema = ", ".join([*map(" ".join, kind_counts.dtypes), "served array<bigint>"])
    grouped = lookup(kind_counts, capacities, group_col, "inner").groupBy(group_col)
    plans = materialize(grouped.applyInArrow(plan_group, schema), "quotas")

    # Only the few kinds that are split across options need row numbers.
    is_split = expr("exists(served, rows -> rows NOT IN (0, count))")
    unsplit, split = (
        lookup(quantized, plans.where(condition), kind_cols, "inner")
        for condition in (~is_split, is_split)
    )
    numbered = with_running_totals(
        split.withColumn("turn", lit(1)), kind_cols, [key_col], ["turn"]
    )
    assigned = numbered.unionByName(unsplit.withColumn("turn", lit(1))).where(
        "turn <= array_max(served)"
    )
    return assigned.selectExpr(
        key_col, "size(filter(served, rows -> rows < turn)) AS option"
    )


def evaluate_capacity_scenarios(
    df: DataFrame, scenarios: DataFrame, group_col: str, tolerance: float = 0.005
) -> DataFrame:
    """Compute the ``total`` benefit that ``allocate`` would achieve for each group and capacity ``scenario``.

    For each group, ``scenarios`` holds a column of the same name with an array of limit arrays, indexed by ``scenario``.
    ``df`` is read once regardless of the number of scenarios, and each is solved in its own task. ``used`` counts the
    rows assigned to each option. Benefits are rounded down by up to ``tolerance``, identically in all scenarios, so the
    total is always achievable and never decreases with more capacity. Groups with no positive benefit are omitted.
    """
    quantized, bin_width = _quantize_benefits(
        df.select(group_col, "benefits"), tolerance
    )

    def solve_scenario(kinds: pa.Table) -> pa.Table:
        kinds, bins, quotas = _solve_group(kinds, bin_width)
        total_benefit = (quotas * np.nan_to_num(np.exp(bins * bin_width))).sum()
        keys = {name: kinds[name][:1] for name in (group_col, "scenario")}
        return pa.table(
            {**keys, "total": [total_benefit], "used": [quotas.sum(axis=0)]}
        )

    ship_package(df.sparkSession)
    kinds = lookup(
        quantized.groupBy(group_col, "grades").count(),
        scenarios.select(group_col, "scenarios"),
        group_col,
        "inner",
    )
    kinds = kinds.selectExpr(
        group_col, "grades", "count", "posexplode(scenarios) AS (scenario, limits)"
    )
    # These rows are small but expensive to process, so repartition explicitly to stop AQE from coalescing partitions.
    kinds = kinds.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        group_col,
        "scenario",
    )
    schema = f"{group_col} {dict(df.dtypes)[group_col]}, scenario int, total double, used array<bigint>"
    return kinds.groupBy(group_col, "scenario").applyInArrow(solve_scenario, schema)
