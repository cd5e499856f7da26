"""A second-order factorization machine over sets of hashed terms (Rendle, 2010).

The log-odds of a document are ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``. A
term's feature value ``x`` is its salience plus ``1 / sqrt(document length)``. Salience is not
length-normalized, so a predictive term keeps its influence in long documents, while L2
normalization keeps the remaining terms from outweighing it.
"""

from typing import NamedTuple

import numpy as np

from stewardry.llm.batches import lengths_to_offsets, concat_ranges

_BATCH_DOCS = 64
_MIN_STEPS = 400
_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.1
_INIT_SCALE = 0.05
_WEIGHT_DECAY = 0.002
# Confidence in a term's association with the label rises from 0 to 1 between these G-test values.
_CHANCE_G, _CERTAIN_G = 10.0, 30.0


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias and each term's salience, weight and factors, sorted by hash."""

    terms: np.ndarray
    salience: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def probabilities(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return P(label = 1) per document, given their concatenated distinct term hashes."""
        terms, lengths = _lookup_known_terms(self.terms, hashes, lengths)
        return _ForwardPass(self, terms, lengths).probabilities


class _ForwardPass:
    """Predictions for a batch of documents, with the intermediate values needed for gradients."""

    def __init__(
        self, model: FactorizationMachine, terms: np.ndarray, lengths: np.ndarray
    ):
        self.docs = np.repeat(np.arange(len(lengths)), lengths)
        self.values = model.salience[terms] + lengths[self.docs] ** -0.5
        self.scaled = model.factors[:, terms] * self.values
        self.sums = np.stack(
            [np.bincount(self.docs, row, len(lengths)) for row in self.scaled]
        )
        per_term_scores = (
            model.weights[terms] * self.values - (self.scaled**2).sum(axis=0) / 2
        )
        interactions = (self.sums**2).sum(axis=0) / 2
        log_odds = (
            model.bias
            + np.bincount(self.docs, per_term_scores, len(lengths))
            + interactions
        )
        self.probabilities = np.exp(-np.logaddexp(0, -log_odds))


def fit_factorization_machine(
    hashes: np.ndarray, lengths: np.ndarray, labels: np.ndarray, rank: int, epochs: int
) -> FactorizationMachine:
    """Minimize the logistic loss with AdaGrad, excluding terms that occur in only one document."""
    rng = np.random.default_rng(0)
    vocab, doc_freqs = np.unique(hashes, return_counts=True)
    vocab = vocab[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    all_terms, lengths = _lookup_known_terms(vocab, hashes, lengths)
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    positive_counts = np.bincount(
        all_terms[np.repeat(labels > 0, lengths)], minlength=len(vocab)
    )
    model = FactorizationMachine(
        vocab,
        _salience(positive_counts, doc_freqs, base_rate),
        np.zeros(len(vocab)),
        rng.normal(0, _INIT_SCALE, (rank, len(vocab))),
        np.log(base_rate / (1 - base_rate)),
    )
    if not len(vocab):
        return model

    offsets = lengths_to_offsets(lengths)
    num_batches = -(-len(labels) // _BATCH_DOCS)
    grad_sq_sums = np.ones((rank + 1, len(vocab))) * 0.1
    bias_grad_sq_sum = 1.0
    for _ in range(max(epochs, _MIN_STEPS // num_batches)):
        for batch in np.array_split(rng.permutation(len(labels)), num_batches):
            terms = all_terms[concat_ranges(offsets[batch], lengths[batch])]
            active, inverse = np.unique(terms, return_inverse=True)
            forward = _ForwardPass(model, terms, lengths[batch])
            errors = forward.probabilities - labels[batch]
            weight_grad = errors[forward.docs] * forward.values
            grads = [
                weight_grad,
                *(weight_grad * (forward.sums[:, forward.docs] - forward.scaled)),
            ]
            learning_rates = [_LEARNING_RATE, *[_FACTOR_LEARNING_RATE] * rank]
            for params, grad_sq_sum, grad, learning_rate in zip(
                [model.weights, *model.factors], grad_sq_sums, grads, learning_rates
            ):
                batch_grad = np.bincount(
                    inverse, grad + _WEIGHT_DECAY * params[terms], len(active)
                )
                grad_sq_sum[active] += batch_grad**2
                params[active] -= (
                    learning_rate * batch_grad / np.sqrt(grad_sq_sum[active])
                )
            bias_grad_sq_sum += errors.sum() ** 2
            bias_step = _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
            model = model._replace(bias=model.bias - bias_step)
    return model


def _lookup_known_terms(
    vocab: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocab`` indices of known hashes and the number of known terms per document."""
    terms = np.searchsorted(vocab, hashes).astype(np.int32)
    is_known = np.append(vocab, -1)[terms] == hashes
    return terms[is_known], np.diff(
        np.searchsorted(np.flatnonzero(is_known), lengths_to_offsets(lengths))
    )


def _salience(
    positive_counts: np.ndarray, doc_freqs: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each term's association with label 1 from 0 to 1, weighted by G-test confidence."""
    g_statistic = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (doc_freqs * rate))
        for observed, rate in (
            (positive_counts, base_rate),
            (doc_freqs - positive_counts, 1 - base_rate),
        )
    )
    confidence = np.clip((g_statistic - _CHANCE_G) / (_CERTAIN_G - _CHANCE_G), 0, 1)
    return (
        confidence
        * np.maximum(positive_counts / doc_freqs - base_rate, 0)
        / (1 - base_rate)
    )
