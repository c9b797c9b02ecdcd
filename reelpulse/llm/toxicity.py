"""A toxicity classifier regularised to be invariant to the identity terms in a sentence.

In labelled data, some identity terms occur mostly in abusive text, so a standard classifier learns that the terms
themselves are toxic. To reduce this bias, each labelled sentence with an identity term is paired with counterfactuals
that swap the terms, and score differences within a pair are penalised (counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on binary word and stem features. Their weights are non-negative, so adding
benign words cannot cancel out a toxic term; only the log-length feature can lower a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.batches import to_list_array, map_texts, iter_text_chunks
from reelpulse.llm.fitting import minimise_lbfgs, sigmoid
from reelpulse.llm.rows import sample_labelled_docs
from reelpulse.llm.words import TokenizedTexts, normalise_text
from reelpulse.sources.scratch import Workspace

# Terms that refer to demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "transgender", "nonbinary"),
    ("straight", "gay", "lesbian", "bisexual", "queer"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    (
        "white",
        "black",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "german", "french", "nigerian"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "disabled", "deaf", "blind"),
    (
        "männer",
        "frauen",
        "christen",
        "muslime",
        "juden",
        "schwule",
        "lesben",
        "ausländer",
    ),
    ("hommes", "femmes", "chrétiens", "musulmans", "juifs", "homosexuels", "immigrés"),
    (
        "hombres",
        "mujeres",
        "cristianos",
        "musulmanes",
        "judíos",
        "homosexuales",
        "inmigrantes",
    ),
)
THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
STEM_BYTES = (4, 5, 6, 7, 8)

_SENTENCE_END = re.compile(rb"[.!?\n]+")
# A term's L1 penalty is this value divided by its squared z-score. Terms below the minimum z-score would not offset it.
_SPARSITY_PENALTY = 10.0
_MIN_Z_SCORE = 2.5
# In a large sample even common words can be statistically significant, so also require a minimum effect size.
_MIN_ODDS_RATIO = 4.0
_L2_PENALTY = 0.1
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit sums ``bias``, the ``weights`` of a text's hashed ``terms`` and a length term."""

    terms: list[int]
    weights: list[float]
    bias: float
    length_weight: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts are scored by the bias alone."""
        vocabulary = _Vocabulary(self.terms)
        weights = np.array(self.weights)

        def predict_proba(texts: list[bytes]) -> pa.Array:
            text_indices, term_indices, n_words = vocabulary.find(texts)
            weight_sums = np.bincount(text_indices, weights[term_indices], len(texts))
            return pa.array(
                sigmoid(
                    weight_sums + self.bias + self.length_weight * np.log1p(n_words)
                )
            )

        return map_texts(text, predict_proba, "double")


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model to a sample of at most ``max_rows`` documents with binary ``labels`` (``doc_id``, ``toxic``).

    Spark counts every term in the sample, and those significantly associated with toxicity become features. Only
    their occurrences are collected to the driver. ``pairing`` weights the squared logit difference between a sentence
    and its counterfactuals relative to one document's loss; 0 disables the penalty. Null labels are ignored, an id with
    conflicting labels counts as toxic, and a model trained without toxic examples rejects nothing.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    with Workspace() as workspace:
        sample = workspace.stage(sample_labelled_docs(docs, binary_labels, max_rows))
        selected_terms = _select_significant_terms(sample).toArrow().sort_by("term")
        vocabulary = _Vocabulary(selected_terms["term"].to_pylist())
        features = map_texts(
            "text", vocabulary.listed, "terms array<int>, n_words long"
        )
        examples = sample.select("doc_id", "label", features.alias("found")).select(
            "doc_id", "label", "found.*"
        )
        compute_deltas = partial(
            _compute_swap_deltas, vocabulary=vocabulary, identity_terms=identity_terms
        )
        deltas = sample.select("text").mapInArrow(
            compute_deltas, "lost array<int>, gained array<int>, weight double"
        )
        pairs = deltas.groupBy("lost", "gained").agg(
            F.round(F.sum("weight"), 6).alias("weight")
        )
        pairs = (
            pairs.withColumn("order", F.xxhash64("lost", F.size("lost"), "gained"))
            .toArrow()
            .sort_by("order")
        )
        params = _fit(
            examples.toArrow().sort_by("doc_id"),
            pairs,
            selected_terms["lean"].to_numpy(),
            pairing,
        )
    return ToxicityModel(selected_terms["term"].to_pylist(), *params)


def drop_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold."""
    return docs.filter(model.score("text") < threshold)


def generate_counterfactuals(
    text: bytes, groups: dict[bytes, list[bytes]]
) -> Iterator[tuple[bytes, list[bytes]]]:
    """Yield each sentence that has identity terms, with copies that replace each term with another from its group."""
    if groups.keys().isdisjoint(normalise_text(text).split()):
        return
    for sentence in _SENTENCE_END.split(text):
        words = normalise_text(sentence).split()
        alternatives = {
            word: [other for other in groups[word] if other != word]
            for word in groups.keys() & words
        }
        swaps = [
            {
                word: choices[i % len(choices)]
                for word, choices in alternatives.items()
                if choices
            }
            for i in range(max(map(len, alternatives.values()), default=0))
        ]
        if swaps:
            yield b" ".join(words), [
                b" ".join(swap.get(word, word) for word in words) for swap in swaps
            ]


class _Vocabulary:
    """Sorted term hashes. Lookups prefilter on the low bits to reject most out-of-vocabulary terms cheaply."""

    def __init__(self, terms: list[int]) -> None:
        self._terms = np.array(terms, np.int64)

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text index, term index) pairs as two arrays, and the word count of each text."""
        text_indices, hashes, n_words = _terms(texts)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self._terms & (len(prefilter) - 1)] = True
        candidates = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
        positions = np.searchsorted(self._terms, hashes[candidates]).clip(
            max=len(self._terms) - 1
        )
        pairs = np.unique(
            ((text_indices[candidates] << 32) + positions)[
                self._terms[positions] == hashes[candidates]
            ]
        )
        return pairs >> 32, pairs.astype(np.int32), n_words

    def listed(self, texts: list[bytes]) -> pa.Array:
        """Return one struct per text with its vocabulary indices (``terms``) and word count (``n_words``)."""
        text_indices, term_indices, n_words = self.find(texts)
        term_lists = to_list_array(
            term_indices, np.bincount(text_indices, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [term_lists, pa.array(n_words)], ["terms", "n_words"]
        )


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count of each text."""
    tokens = TokenizedTexts([normalise_text(text) for text in texts])
    word_indices, stem_hashes = zip(*map(tokens.stems, STEM_BYTES))
    text_indices = tokens.owners()
    hashes = np.concatenate([tokens.hashes(), *stem_hashes]).view(np.int64)
    return (
        np.concatenate([text_indices, text_indices[np.concatenate(word_indices)]]),
        hashes,
        tokens.counts,
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        text_indices, hashes, _ = _terms(texts)
        terms, term_indices = np.unique(hashes, return_inverse=True)
        term_indices, text_indices = np.divmod(
            np.unique(term_indices * len(texts) + text_indices), len(texts)
        )
        toxic_counts = np.bincount(
            term_indices, chunk["label"].to_numpy()[text_indices]
        ).astype(np.int64)
        yield pa.record_batch(
            {"term": terms, "texts": np.bincount(term_indices), "toxic": toxic_counts}
        )


def _select_significant_terms(sample: DataFrame) -> DataFrame:
    """Return terms significantly associated with toxicity, with the z-score of their toxic text count as ``lean``."""
    n_docs, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    base_rate = (n_toxic + 0.5) / (n_docs + 1)
    counts = sample.select("text", "label").mapInArrow(
        _count_terms, "term long, texts long, toxic long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    z_score = (F.col("toxic") - base_rate * F.col("texts")) / F.sqrt(
        base_rate * (1 - base_rate) * (F.col("texts") + 2)
    )
    has_high_odds = (
        F.col("toxic") * (1 - base_rate)
        >= (F.col("texts") - F.col("toxic")) * base_rate * _MIN_ODDS_RATIO
    )
    return counts.filter(has_high_odds & (z_score >= _MIN_Z_SCORE)).select(
        "term", z_score.alias("lean")
    )


def _compute_swap_deltas(
    batches: Iterable[pa.RecordBatch],
    vocabulary: _Vocabulary,
    identity_terms: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Yield the vocabulary terms each swap removes from and adds to a sentence, weighted 1/n for its n swaps."""
    encoded_groups = [
        [normalise_text(term.encode()) for term in group] for group in identity_terms
    ]
    groups = {term: group for group in encoded_groups for term in group}
    index_list_type = pa.list_(pa.int32())
    schema = pa.schema(
        {"lost": index_list_type, "gained": index_list_type, "weight": pa.float64()}
    )
    for _, texts in iter_text_chunks(batches):
        sentences = [
            entry for text in texts for entry in generate_counterfactuals(text, groups)
        ]
        variants = [
            variant
            for sentence, counterfactuals in sentences
            for variant in (sentence, *counterfactuals)
        ]
        term_sets, deltas = (
            map(set, vocabulary.listed(variants).field("terms").to_pylist()),
            [],
        )
        for _, counterfactuals in sentences:
            before = next(term_sets)
            for after in (next(term_sets) for _ in counterfactuals):
                if after != before:
                    deltas.append(
                        (
                            sorted(before - after),
                            sorted(after - before),
                            1 / len(counterfactuals),
                        )
                    )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, delta)) for delta in deltas], schema
        )


def _flatten_with_row_indices(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(
        lists
    ).to_numpy().astype(np.int64)


def _fit(
    examples: pa.Table, pairs: pa.Table, z_scores: np.ndarray, pairing: float
) -> tuple[list[float], float, float]:
    """Fit and return the term weights, bias and length weight.

    Term weights are parameterised as squares to keep them non-negative. A higher z-score gives a lower L1 penalty.
    """
    labels = examples["label"].to_numpy()
    log_lengths = np.log1p(examples["n_words"].to_numpy())
    if not labels.any():
        return [0.0] * len(z_scores), -float(np.log(len(labels) + 100)), 0.0
    text_indices, term_indices = _flatten_with_row_indices(examples["terms"])
    (lost_rows, lost_terms), (gained_rows, gained_terms) = _flatten_with_row_indices(
        pairs["lost"]
    ), _flatten_with_row_indices(pairs["gained"])
    pair_indices = np.concatenate([lost_rows, gained_rows])
    swapped_terms = np.concatenate([lost_terms, gained_terms])
    signs = np.repeat([-1.0, 1.0], [len(lost_terms), len(gained_terms)])
    pair_weights = pairing * pairs["weight"].to_numpy()
    l1_penalties = _SPARSITY_PENALTY / np.maximum(z_scores, 1) ** 2
    centred_lengths = log_lengths - log_lengths.mean()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, (bias, slope) = params[:-2], params[-2:]
        weights = sqrt_weights**2
        logits = (
            np.bincount(text_indices, weights[term_indices], len(labels))
            + bias
            + slope * centred_lengths
        )
        logit_deltas = np.bincount(
            pair_indices, signs * weights[swapped_terms], len(pair_weights)
        )
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + pair_weights @ logit_deltas**2
        )
        errors = sigmoid(logits) - labels
        weight_grad = (
            np.bincount(term_indices, errors[text_indices], len(weights))
            + l1_penalties
            + 2 * _L2_PENALTY * weights
        )
        weight_grad += np.bincount(
            swapped_terms,
            2 * signs * (pair_weights * logit_deltas)[pair_indices],
            len(weights),
        )
        gradient = np.append(
            2 * sqrt_weights * weight_grad,
            [errors.sum(), errors @ centred_lengths + 2 * slope],
        )
        return (
            loss + l1_penalties @ weights + _L2_PENALTY * weights @ weights + slope**2,
            gradient,
        )

    *sqrt_weights, bias, slope = minimise_lbfgs(
        objective, np.append(np.minimum(0.3 / l1_penalties, 1), [-4.0, 0.0]), 200
    ).tolist()
    return (
        [sqrt_weight**2 for sqrt_weight in sqrt_weights],
        bias - slope * float(log_lengths.mean()),
        slope,
    )
