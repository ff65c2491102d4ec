"""Toxicity scoring for deobfuscated text, trained on labelled documents.

Texts are deobfuscated first (see ``deobfuscation``), so obfuscated and plain insults score alike.
A few words can make a whole document toxic, so the model is a logistic regression over the counts
of selected terms (*cues*): words and prefixes that are overrepresented in toxic documents. Prefixes
let the inflected forms of a word share a feature. There is no built-in word list.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import offsets_to_row_indices, struct_list_array
from logtally.llm.corpus import prepare_texts
from logtally.llm.deobfuscation import (
    CharacterModel,
    restore_texts,
    train_character_model,
)
from logtally.llm.tasks import map_texts
from logtally.llm.words import TokenizedTexts, split_words
from logtally.workspace import Workspace

MAX_EXAMPLES = 30_000

_PREFIX_LENGTHS = range(4, 9)
_MIN_LOG_LIKELIHOOD_RATIO = 7.0
_MIN_LIFT = 10.0
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``weights`` holds one weight per cue, then text length and intercept."""

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _extract_features(self.characters.restore(texts), self.cues) @ self.weights
        )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns, self.values**power * row_weights[self.rows], self.shape[1]
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a toxicity model from (doc_id, toxic) labels, where toxic is 0 or 1.

    The character model is trained on all documents. The classifier is fitted on at most
    ``max_examples`` labelled documents, sampled by a hash of doc_id and deduplicated by text. Null
    labels and labels without a document are ignored, and conflicting labels resolve to toxic. With
    no toxic examples, every score is below 0.5.
    """
    char_model = train_character_model(documents)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    valid_labels = doc_labels.dropna().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    with Workspace(documents.sparkSession) as workspace:
        sample = F.broadcast(
            workspace.keep(
                valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
            )
        )
        restored = restore_texts(
            documents.join(sample, "doc_id", "left_semi"), char_model
        )
        examples = workspace.keep(
            restored.join(sample, "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        terms = _select_features(examples)
        schema = "toxic int, features array<struct<column:int, value:float>>"
        table = map_texts(examples, partial(_featurize_chunk, terms), schema).toArrow()

    feature_lists = table["features"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = feature_lists.value_parent_indices().to_numpy()
    features = _SparseMatrix((table.num_rows, len(terms) + 2), rows, columns, values)
    return ToxicityModel(
        char_model, terms, _fit_logistic_regression(features, table["toxic"].to_numpy())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score): each document's toxicity probability, based only on its full text.

    Null and empty texts score as texts with no cues. See ``corpus.prepare_texts`` for how irregular
    rows are handled.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        prepare_texts(documents),
        lambda chunk: [chunk["doc_id"], broadcast_model.value.scores(chunk["text"])],
        "doc_id long, score double",
    )


def _iter_word_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the vocabulary as whole words with a trailing space, then as prefixes of each length."""
    yield pc.binary_join_element_wise(words.vocabulary, " ", "")
    lengths = pc.utf8_length(words.vocabulary)
    for length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)


def _compute_form_weights(chunk: pa.RecordBatch) -> list:
    """Return (form, weight in toxic texts, weight in clean texts, toxic document frequency)."""
    words = split_words(chunk["text"])
    rows = offsets_to_row_indices(words.bounds)
    is_toxic = chunk["toxic"].to_numpy() > 0
    tables = []
    for forms in map(pc.dictionary_encode, _iter_word_forms(words)):
        ids = forms.indices.fill_null(-1).to_numpy().astype(np.int64)[words.ids]
        pairs, counts = np.unique(
            (ids * chunk.num_rows + rows)[ids >= 0], return_counts=True
        )
        form_ids, toxic_mask = pairs // chunk.num_rows, is_toxic[pairs % chunk.num_rows]
        weight = np.log2(1 + np.minimum(counts, 7))
        sums = (
            np.bincount(form_ids, values, len(forms.dictionary)).astype(float)
            for values in (weight * toxic_mask, weight * ~toxic_mask, toxic_mask)
        )
        tables.append([forms.dictionary, *map(pa.array, sums)])
    return [pa.concat_arrays(column) for column in zip(*tables)]


def _select_features(examples: DataFrame) -> pa.Array:
    """Select word forms with high lift in toxic texts, in descending order of significance."""
    base_rate = examples.agg(
        (F.count_if(F.col("toxic") > 0) + 1) / (F.count("*") + 2)
    ).first()[0]
    sum_cols = ("toxic", "clean", "texts")
    schema = "form string, toxic double, clean double, texts double"
    weights = map_texts(examples, _compute_form_weights, schema)
    totals = weights.groupBy("form").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in sum_cols)
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_term(observed: Column, expected_share: float) -> Column:
        return F.zeroifnull(
            observed * F.log(observed / ((toxic + clean) * expected_share))
        )

    significance = log_likelihood_term(toxic, base_rate) + log_likelihood_term(
        clean, 1 - base_rate
    )
    selected = totals.filter(
        (F.col("texts") > 1)
        & (toxic / base_rate > _MIN_LIFT * clean / (1 - base_rate))
        & (significance >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    table = selected.select("form", significance.alias("significance")).toArrow()
    sort_keys = [("significance", "descending"), ("form", "ascending")]
    return table.sort_by(sort_keys)["form"].combine_chunks()


def _extract_features(restored_texts: pa.Array, terms: pa.Array) -> _SparseMatrix:
    """Build one row per text: log term counts, a negated log word count, and the intercept."""
    words = split_words(restored_texts)
    num_features, matches = len(terms) + 2, []
    for forms in _iter_word_forms(words):
        term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()
        positions = np.flatnonzero((term_ids >= 0)[words.ids])
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        matches.append(rows * num_features + term_ids[words.ids[positions]])
    flat_indices, counts = np.unique(np.concatenate(matches), return_counts=True)
    row_ends = num_features * np.arange(1, len(restored_texts) + 1)
    flat_indices = np.concatenate([flat_indices, row_ends - 2, row_ends - 1])
    values = np.concatenate(
        [np.log1p(counts), -np.log1p(words.counts / 100), np.ones(len(row_ends))]
    )
    order = np.argsort(flat_indices)
    return _SparseMatrix(
        (len(restored_texts), num_features),
        *np.divmod(flat_indices[order], num_features),
        values[order],
    )


def _featurize_chunk(terms: pa.Array, chunk: pa.RecordBatch) -> list:
    features = _extract_features(chunk["text"], terms)
    fields = {"column": features.columns, "value": features.values.astype(np.float32)}
    return [chunk["toxic"], struct_list_array(features.rows, chunk.num_rows, **fields)]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) == rhs`` by conjugate gradient with a Jacobi (diagonal) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = residual @ direction
    tolerance = 1e-12 * error
    while error > tolerance:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return solution


def _fit_logistic_regression(features: _SparseMatrix, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using the projected Newton method.

    Only the intercept may be negative, so a cue never lowers a score. An empty, non-toxic example
    is always appended to the training data.
    """
    num_examples, num_features = features.shape
    is_intercept = np.arange(num_features) == num_features - 1
    entries = features.rows, features.columns, features.values
    features = _SparseMatrix(
        (num_examples + 1, num_features),
        *map(np.append, entries, (num_examples, num_features - 1, 1.0)),
    )
    labels = np.append(labels > 0, False)
    penalty = np.where(is_intercept, 1e-3, _L2_PENALTY)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, np.where(labels, -logits, logits)).sum()
            + penalty @ weights**2 / 2
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = _sigmoid(features @ weights)
        gradient = features.column_sums(probabilities - labels) + penalty * weights
        is_free = is_intercept | (weights > 0) | (gradient < 0)
        variances = probabilities * (1 - probabilities)

        def apply_hessian(vector: np.ndarray) -> np.ndarray:
            return is_free * (
                features.column_sums(variances * (features @ vector)) + penalty * vector
            )

        return _solve_conjugate_gradient(
            apply_hessian,
            features.column_sums(variances, power=2) + penalty,
            is_free * gradient,
        )

    weights = np.zeros(num_features)
    for _ in range(100):
        step = newton_step(weights)
        lower_bounds = np.where(is_intercept, -np.inf, 0)
        candidates = (
            np.maximum(weights - step / 2**halvings, lower_bounds)
            for halvings in range(20)
        )
        loss_threshold = loss(weights) - 1e-3
        if (
            new_weights := next(
                (w for w in candidates if loss(w) < loss_threshold), None
            )
        ) is None:
            break
        weights = new_weights
    return weights
