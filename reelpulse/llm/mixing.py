"""Resample a corpus to match target domain and source weights, using soft domain assignments.

A document's tokens are split across domains in proportion to a classifier's posterior, and count fully towards its
source. Each document gets a sampling rate (its expected number of copies) such that the expected token count of every
group matches its target. This least-squares problem is solved by accelerated projected gradient descent.

Residuals are weighted by the inverse of the group overlap matrix, so a step size of 1 works for any group sizes.
Because sources are disjoint, each step has two parts: a per-source shift, which offsets all rates in a source based on
its residual, and a tilt, a vector of domain coefficients that adjusts rates within every source. Only the tilt is
solved on the driver. Per-source state stays in a DataFrame, so it scales to any number of sources.

Each step is a single scan that sums expected tokens. Rates are not materialised between steps: any task can recompute
a document's rate from its posterior and the short history of shifts and tilts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.batches import list_array_to_matrix, matrix_to_list_array
from reelpulse.llm.domains import DomainClassifier
from reelpulse.llm.rows import document_key, deterministic_uniform
from reelpulse.operators.joins import join_lookup
from reelpulse.sources.scratch import Workspace, stage

# A mapping of name to weight, or a function of (name, token count). Weights need not sum to 1.
Weights = Mapping[str | None, float] | Callable[[str | None, float], float]

MIN_SHARE = 0.5
MAX_STEPS = 40
TOLERANCE = 1e-3

# Directions with less within-source posterior variance than this cannot be used to adjust the domain mix.
_MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class DomainTarget:
    """A domain's available and target token counts, and its expected count under the fitted rates."""

    name: str
    available: float
    wanted: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """Per-row sampling ``rates``, with target and expected token counts for ``domains`` and ``sources``.

    ``rates`` has ``doc_id``, ``source``, ``n_tokens``, ``posterior``, ``rate``, a join ``key`` and ``copies``: the rate
    after stochastic rounding, deterministic for a given document and seed. ``sources`` has one row per source, with
    the fields of ``DomainTarget``.
    """

    rates: DataFrame
    domains: list[DomainTarget]
    sources: DataFrame

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row ``copies`` times. ``docs`` must be the documents the mixture was fitted on."""
        copy_counts = (
            self.rates.filter(F.col("copies") > 0)
            .groupBy("key")
            .agg(F.max("copies").alias("copies"))
        )
        rows = docs.select(_document_source_key(), F.struct("*").alias("row")).join(
            copy_counts, "key"
        )
        return rows.select(
            F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
        ).select("row.*")


def make_temperature_weights(
    exponent: float, factors: Mapping[str, float] | None = None
) -> Weights:
    """Return the weight function ``tokens**exponent``, scaled by any ``factors``. 1 is proportional; 0 is uniform."""
    factors = factors or {}
    return lambda name, tokens: factors.get(name, 1) * tokens**exponent


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Weights,
    source_weights: Weights | None = None,
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    min_share: float = MIN_SHARE,
    seed: int = 0,
    max_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that allocate ``total_tokens`` to domains and sources by weight.

    Groups without a weight get no tokens, and the weight of an empty group is redistributed. If ``source_weights`` is
    a function, every source has its own target. If it is a mapping, unlisted sources are grouped with the null source
    under None. If it is omitted, sources are unconstrained. ``total_tokens`` defaults to the budget that the scarcest
    domain and source jointly allow, but at least ``min_share`` of the corpus, so that one tiny source cannot shrink
    the whole mixture. Iteration stops once every group is within ``tolerance`` of its target, relative to its size.
    For infeasible targets, it stops when the totals converge or after ``max_steps``.

    ``docs`` must have a ``source`` column. Null and empty texts have no tokens and get rate 0. Duplicate rows are
    counted separately and get the same number of copies.
    """
    names = classifier.domains
    num_domains = len(classifier.domains)
    classified = docs.select(
        _document_source_key(), classifier.classify("text").alias("classified")
    )
    doc_stats = stage(classified.select("key", "classified.*")).withColumn(
        "group", _source_group(source_weights)
    )
    with Workspace() as workspace:
        sources = workspace.stage(
            _compute_source_stats(doc_stats, num_domains, source_weights or {None: 1})
        )
        available = np.array(
            sources.agg(_vector_sum("mix", num_domains, F.col("available"))).first()[0]
        )
        domain_shares, domain_limit = _compute_domain_shares(
            names, available, domain_weights
        )
        source_share, source_limit = _compute_source_shares(sources)
        corpus_share = min(1, max(min_share, max_rate * domain_limit * source_limit))
        token_budget = float(
            available.sum() * corpus_share if total_tokens is None else total_tokens
        )
        target_tokens = token_budget * domain_shares

        state = _DescentState(
            min(token_budget / max(float(available.sum()), 1), max_rate), max_rate
        )
        sources = _initialise_sources(
            sources.withColumn("wanted", token_budget * source_share), state.start
        )
        inverse_scatter, sizes, previous = (
            _compute_inverse_scatter(_join_sources(doc_stats, sources), available),
            available.clip(1),
            np.inf,
        )
        while True:
            expected, after_shift, error, delta = _compute_convergence_stats(
                sources, num_domains
            )
            error, delta = max(error, *abs(expected - target_tokens) / sizes), max(
                delta, *abs(expected - previous) / sizes
            )
            if (
                len(state.tilts) >= max_steps
                or error <= tolerance
                or delta <= tolerance / 10
            ):
                break
            state, previous = (
                replace(
                    state,
                    tilts=(
                        *state.tilts,
                        inverse_scatter @ (target_tokens - after_shift),
                    ),
                ),
                expected,
            )
            previous_sources, sources = sources, workspace.stage(
                _apply_descent_step(doc_stats, sources, state, num_domains)
            )
            workspace.free(previous_sources)

        targets = [
            DomainTarget(name, *map(float, tokens))
            for name, *tokens in zip(names, available, target_tokens, expected)
        ]
        source_summary = sources.select(
            "group.name", "available", "wanted", _total("expected").alias("expected")
        )
        return Mixture(
            stage(_sample_copies(_join_sources(doc_stats, sources), state, seed)),
            targets,
            stage(source_summary),
        )


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent history, excluding the ``shifts``, which are stored per source."""

    start: float
    max_rate: float
    tilts: tuple[np.ndarray, ...] = ()

    def rates(
        self, posteriors: pa.Array, mixes: pa.Array, shifts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the current document rates and the lookahead point where the next gradient is evaluated."""
        centred = list_array_to_matrix(posteriors) - list_array_to_matrix(mixes)
        rates = lookahead = np.full(len(centred), float(self.start))
        for step, (shift, tilt) in enumerate(
            zip(list_array_to_matrix(shifts).T, self.tilts)
        ):
            projected = np.clip(lookahead + shift + centred @ tilt, 0, self.max_rate)
            rates, lookahead = projected, projected + step / (step + 3) * (
                projected - rates
            )
        return rates, lookahead

    def tokens(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum each batch's tokens by source at the current and lookahead rates: one sum per domain, then the total."""
        for batch in batches:
            batch = batch.sort_by("number")
            source_ids, starts = np.unique(
                batch["number"].to_numpy(), return_index=True
            )
            shares = np.column_stack(
                [list_array_to_matrix(batch["posterior"]), np.ones(batch.num_rows)]
            )
            tokens = shares * batch["n_tokens"].to_numpy()[:, None]
            rate_vectors = self.rates(batch["posterior"], batch["mix"], batch["shifts"])
            sums = [
                matrix_to_list_array(np.add.reduceat(tokens * rates[:, None], starts))
                for rates in rate_vectors
            ]
            yield pa.record_batch(
                [pa.array(source_ids), *sums], ["number", "expected", "ahead"]
            )


def _document_source_key() -> Column:
    return (
        document_key().withField("source", F.col("source").cast("string")).alias("key")
    )


def _source_group(weights: Weights | None) -> Column:
    """Return the ``name`` used to look up a row's source weight, wrapped in a struct for null-safe joins."""
    source = F.col("key.source")
    name = (
        source
        if callable(weights)
        else F.when(source.isin(list(weights or {})), source)
    )
    return F.struct(name.alias("name"))


def _resolve_weights(
    names: Iterable[str | None], available: Iterable[float], weights: Weights
) -> np.ndarray:
    weight_fn = weights if callable(weights) else lambda name, _: weights.get(name, 0)
    return np.array(
        [
            weight_fn(name, float(tokens)) if tokens > 0 else 0
            for name, tokens in zip(names, available)
        ],
        float,
    )


def _compute_source_stats(
    doc_stats: DataFrame, num_domains: int, weights: Weights
) -> DataFrame:
    """Compute each source's ``rows``, ``available`` tokens, domain ``mix``, ``weight`` and unique id (``number``)."""

    def compute_weights(names: pa.Array, available: pa.Array) -> pa.Array:
        return pa.array(
            _resolve_weights(names.to_pylist(), available.to_numpy(), weights)
        )

    sources = doc_stats.groupBy("group").agg(
        F.count("*").alias("rows"),
        F.sum("n_tokens").cast("double").alias("available"),
        _vector_sum("posterior", num_domains, F.col("n_tokens")).alias("mix"),
    )
    mix = F.transform("mix", _per_available_token)
    weight = F.arrow_udf(compute_weights, "double")("group.name", "available")
    return sources.withColumns(
        {"mix": mix, "weight": weight, "number": F.monotonically_increasing_id()}
    )


def _compute_domain_shares(
    names: list[str], available: np.ndarray, weights: Weights
) -> tuple[np.ndarray, float]:
    """Return each domain's target share and the largest corpus fraction that the scarcest domain allows."""
    raw_weights = _resolve_weights(names, available, weights)
    if not available.any():
        return raw_weights, 0.0
    _validate_weights("domain", raw_weights.min(), raw_weights.sum())
    shares = raw_weights / raw_weights.sum()
    return shares, float(
        (available[shares > 0] / shares[shares > 0]).min() / available.sum()
    )


def _compute_source_shares(sources: DataFrame) -> tuple[Column, float]:
    """Return each source's target share and the largest corpus fraction that the scarcest source allows."""
    aggregates = (
        F.sum("available"),
        F.min("weight"),
        F.sum("weight"),
        F.min(F.try_divide("available", "weight")),
    )
    corpus_tokens, min_weight, total_weight, min_tokens_per_weight = sources.agg(
        *aggregates
    ).first()
    if not corpus_tokens:
        return F.lit(0.0), 0.0
    _validate_weights("source", min_weight, total_weight)
    return (
        F.col("weight") / total_weight,
        min_tokens_per_weight * total_weight / corpus_tokens,
    )


def _validate_weights(kind: str, min_weight: float, total_weight: float) -> None:
    if not (min_weight >= 0 and 0 < total_weight < np.inf):
        raise ValueError(
            f"weights must be finite and not negative, and one {kind} with tokens needs a positive one"
        )


def _join_sources(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    return join_lookup(
        doc_stats,
        sources.select("group", "rows", "number", "mix", "shifts"),
        ["group"],
        "rows",
    )


def _compute_inverse_scatter(doc_stats: DataFrame, available: np.ndarray) -> np.ndarray:
    """Return the pseudo-inverse of the within-source posterior scatter matrix, which maps residuals to a tilt."""
    num_domains = len(available)

    def compute_partial_scatter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_domains, num_domains))
        for batch in batches:
            centred = list_array_to_matrix(batch["posterior"]) - list_array_to_matrix(
                batch["mix"]
            )
            total += (centred.T * batch["n_tokens"].to_numpy()) @ centred
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partials = doc_stats.select("n_tokens", "posterior", "mix").mapInArrow(
        compute_partial_scatter, "cell long, part double"
    )
    cells = partials.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    scatter = np.bincount(
        cells["cell"].to_numpy(), cells["total"].to_numpy(), num_domains**2
    ).reshape(num_domains, num_domains)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    usable = eigenvalues > _MIN_VARIANCE * available.sum()
    return (eigenvectors[:, usable] / eigenvalues[usable]) @ eigenvectors[:, usable].T


def _initialise_sources(sources: DataFrame, rate: float) -> DataFrame:
    """Initialise the per-source descent state with the same rate for every document."""
    tokens = F.transform(
        F.array_append("mix", 1.0), lambda share: share * F.col("available") * rate
    )
    empty_shifts = F.array().cast("array<double>")
    return sources.withColumns(
        {
            "shifts": empty_shifts,
            "before": F.lit(np.inf),
            "expected": tokens,
            "ahead": tokens,
        }
    )


def _apply_descent_step(
    doc_stats: DataFrame, sources: DataFrame, state: _DescentState, num_domains: int
) -> DataFrame:
    """Append each source's next shift, then recompute its token counts using that shift and the latest tilt."""
    shifts = F.array_append("shifts", _per_available_token(_shortfall()))
    shifted = sources.withColumns(
        {"shifts": shifts, "before": _total("expected")}
    ).drop("expected", "ahead")
    rows = _join_sources(doc_stats, shifted).select(
        "number", "n_tokens", "posterior", "mix", "shifts"
    )
    partials = rows.mapInArrow(
        state.tokens, "number long, expected array<double>, ahead array<double>"
    )
    sums = [
        _vector_sum(name, num_domains + 1).alias(name) for name in ("expected", "ahead")
    ]
    return partials.groupBy("number").agg(*sums).join(shifted, "number")


def _compute_convergence_stats(
    sources: DataFrame, num_domains: int
) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Return domain tokens now and after the next shifts alone, plus the max relative source error and change."""
    distances = [
        F.max(_per_available_token(F.abs(_total("expected") - F.col(name))))
        for name in ("wanted", "before")
    ]
    sums = (
        _vector_sum("expected", num_domains),
        _vector_sum("ahead", num_domains),
        _vector_sum("mix", num_domains, F.col("shortfall")),
    )
    stats = sources.withColumn("shortfall", _shortfall()).agg(*sums, *distances)
    expected, lookahead, correction, error, delta = stats.first()
    return np.array(expected), np.add(lookahead, correction), error or 0.0, delta or 0.0


def _sample_copies(doc_stats: DataFrame, state: _DescentState, seed: int) -> DataFrame:
    def compute_final_rates(
        tokens: pa.Array, posteriors: pa.Array, mixes: pa.Array, shifts: pa.Array
    ) -> pa.Array:
        return pa.array(
            state.rates(posteriors, mixes, shifts)[0] * (tokens.to_numpy() > 0)
        )

    rate = F.arrow_udf(compute_final_rates, "double")(
        "n_tokens", "posterior", "mix", "shifts"
    )
    rates = doc_stats.select(
        "key.doc_id", "key.source", "n_tokens", "posterior", rate.alias("rate"), "key"
    )
    return rates.withColumn(
        "copies",
        F.floor(F.col("rate") + deterministic_uniform(F.lit(seed), "key")).cast("int"),
    )


def _vector_sum(column: str, size: int, factor: Column | float = 1.0) -> Column:
    return F.array(
        *[F.coalesce(F.sum(F.col(column)[i] * factor), F.lit(0.0)) for i in range(size)]
    )


def _total(tokens: str) -> Column:
    return F.element_at(tokens, -1)


def _shortfall() -> Column:
    return F.col("wanted") - _total("ahead")


def _per_available_token(tokens: Column) -> Column:
    return tokens / F.greatest("available", F.lit(1.0))
