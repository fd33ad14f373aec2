"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior over the domains, so a document with sampling rate r is
expected to add ``r * n_tokens * posterior`` tokens to each. Projected gradient descent finds
nonnegative per-document rates that minimize the squared error between those totals and the targets.

A document's gradient is its posterior times a small vector shared by all documents. The optimizer
state is therefore just the list of those vectors, and each pass is a single aggregation over two
materialized columns: rates are never collected or rewritten. Only built-in DataFrame functions are
used.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import prevent_filter_pushdown
from gustline.llm.domains import DomainClassifier
from gustline.llm.frames import array_literal, unique_column_name, expand_struct
from gustline.toolkit.scratch import materialize

logger = logging.getLogger(__name__)

# Each pass evaluates all these step sizes at once. The first never overshoots.
_STEP_SIZES = (1, 2, 4, 16, 64, 256)
_MIN_GAIN = 0.01
_DRAWS = 1 << 52


def _projected_gradient_step(rate: Column, step: Column, max_rate: float) -> Column:
    """Apply one gradient step to a row's rate and clip the result to ``[0, max_rate]``."""
    deltas = F.zip_with(
        "posteriors", step, lambda posterior, domain_step: posterior * domain_step
    )
    updated_rate = F.aggregate(deltas, rate, lambda acc, delta: acc + delta)
    return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))


def _expected_tokens(
    df: DataFrame, rates: Column, shape: tuple[int, int]
) -> list[list[float]]:
    """Return the expected token count per domain for each trial rate in ``rates``."""
    n_trials, n_domains = shape
    sum_exprs = (
        ", ".join(
            f"sum(rates[{trial}] * n_tokens * posteriors[{k}])"
            for k in range(n_domains)
        )
        for trial in range(n_trials)
    )
    with_rates = df.withColumn("rates", prevent_filter_pushdown(rates))
    trial_totals = with_rates.selectExpr(
        *(f"array({expr})" for expr in sum_exprs)
    ).first()
    # Round so that floating-point noise from the summation order does not affect the rates.
    return [
        [float(f"{tokens or 0:.9g}") for tokens in totals] for totals in trial_totals
    ]


def _max_supported_size(memberships: DataFrame, weights: Sequence[float]) -> float:
    """Return the mix size that exhausts the scarcest domain: the minimum of token share / weight.

    Domains with no tokens are ignored, since they cannot reach their weight at any size.
    """
    (available,) = _expected_tokens(memberships, F.lit([1.0]), (1, len(weights)))
    limits = (
        tokens / sum(available) / weight
        for tokens, weight in zip(available, weights)
        if tokens and weight
    )
    return min(limits, default=1.0)


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    size: float,
    max_rate: float,
    tolerance: float,
) -> Column:
    """Fit sampling rates for ``(n_tokens, posteriors)`` rows to best match the target weights.

    The loss sums each domain's squared error divided by its available tokens. Gradient descent
    starts from uniform rates. It stops when every error, relative to the total, is within
    ``tolerance``, or when the loss plateaus because the targets cannot all be met.
    """
    memberships = memberships.select("n_tokens", "posteriors")
    (available,) = _expected_tokens(memberships, F.lit([1.0]), (1, len(weights)))
    targets = [weight * size * sum(available) for weight in weights]

    def compute_direction(totals: Sequence[float]) -> list[float]:
        return [
            (t - actual) / max(tokens, 1)
            for t, actual, tokens in zip(targets, totals, available)
        ]

    def compute_loss(totals: Sequence[float]) -> float:
        return sum(
            (t - actual) * delta
            for t, actual, delta in zip(targets, totals, compute_direction(totals))
        )

    def apply_steps(steps: list[list[float]]) -> Column:
        step_array = array_literal(steps, "array<array<double>>")
        return F.aggregate(
            step_array,
            F.lit(initial_rate),
            lambda rate, step: _projected_gradient_step(rate, step, max_rate),
        )

    initial_rate, steps = float(min(size, max_rate)), []
    totals = [initial_rate * tokens for tokens in available]
    while any(
        abs(t - actual) > tolerance * sum(targets) for t, actual in zip(targets, totals)
    ):
        trials = [
            [step_size * delta for delta in compute_direction(totals)]
            for step_size in _STEP_SIZES
        ]
        rates = F.transform(
            array_literal(trials, "array<array<double>>"),
            lambda step: _projected_gradient_step(F.col("current"), step, max_rate),
        )
        current = memberships.withColumn(
            "current", prevent_filter_pushdown(apply_steps(steps))
        )
        trial_totals = _expected_tokens(current, rates, (len(trials), len(weights)))
        best_step, best_totals = min(
            zip(trials, trial_totals), key=lambda trial: compute_loss(trial[1])
        )
        if compute_loss(best_totals) > (1 - _MIN_GAIN) * compute_loss(totals):
            logger.warning("The mix gives %s tokens for targets of %s", totals, targets)
            break
        steps, totals = [*steps, best_step], best_totals
    return apply_steps(steps)


def plan_mix(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    size: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's ``n_tokens``, ``posteriors`` by domain, fitted ``rate`` and ``copies``.

    Tokens are words. ``copies`` is the rate stochastically rounded using a seeded hash of id and
    text, so its expected value is the rate and duplicate rows get the same count. Null and empty
    texts have no tokens and do not affect the fit. A classifier with no domains gives uniform rates.

    Args:
        weights: The target token share per domain, normalized to sum to 1 over the classifier's
            domains. Any of those domains omitted here gets a weight of 0.
        size: The token count of the mix as a multiple of the corpus's. If ``None``, use the largest
            size at which the scarcest domain can meet its weight without oversampling.
        max_rate: The maximum sampling rate per document. Use 1 to disable oversampling.
        carry: The input columns to return (default: all). Omit the text to avoid materializing it.
    """
    if (
        (size or 0) < 0
        or max_rate < 0
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "The size, the highest rate and the weights must not be negative"
        )
    domains = list(classifier.costs)
    total_weight = sum(weights.get(domain, 0) for domain in domains)
    if unknown := sorted(weights.keys() - domains):
        logger.warning("The classifier has seen no example of %s", unknown)

    random_col = unique_column_name(documents, "draw")
    uniform = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_DRAWS)) / _DRAWS
    memberships = expand_struct(
        documents.withColumn(random_col, uniform), classifier.membership(F.col("text"))
    )
    if carry is not None:
        memberships = memberships.select(
            *dict.fromkeys([*carry, random_col, "n_tokens", "posteriors"])
        )
    memberships = materialize(memberships)

    rate = F.lit(float(min(1 if size is None else size, max_rate)))
    if total_weight:
        shares = [weights.get(domain, 0) / total_weight for domain in domains]
        if size is None:
            size = _max_supported_size(
                memberships.select("n_tokens", "posteriors"), shares
            )
        rate = fit_rates(memberships, shares, size, max_rate, tolerance)
    by_domain = F.map_from_arrays(array_literal(domains, "array<string>"), "posteriors")
    return (
        memberships.withColumn("rate", rate)
        .withColumn("copies", F.floor(F.col("rate") + F.col(random_col)).cast("int"))
        .withColumn("posteriors", by_domain)
        .drop(random_col)
    )


def materialise_mix(mix_plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with a 0-based ``copy`` index."""
    sampled = mix_plan.filter("copies > 0")
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
