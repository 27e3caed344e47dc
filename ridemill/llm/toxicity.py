"""Score toxicity using weak supervision, with few or no labels.

1. Labelled examples, if any, extend the labelling functions' lexicons to the corpus's languages.
2. The labelling functions vote on every distinct text, and the label model is fitted to the
   counts of each vote pattern.
3. A logistic regression is trained on term features to predict the label model's posteriors, so
   it generalises to abuse that no labelling function covers. Final scores come from this
   classifier alone and depend only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm import blocks, ragged
from ridemill.llm.label_model import (
    MAX_LABELING_FUNCTIONS,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from ridemill.llm.voters import (
    Terms,
    LabelingFunction,
    get_abusive_terms,
    ballots,
    build_default_labeling_functions,
)
from ridemill.operators.joins import join_lookup
from ridemill.operators.lineage import checkpoint, prepare_lookup
from ridemill.sources.literals import create_small_df

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 20_000

# Minimum precision and log-likelihood ratio against the base rate for a term to be selected.
MIN_PRECISION = 0.7
MIN_EVIDENCE = 5.0

# Leaves room for all the stems of one word family plus one other term.
TOP_TERMS_PER_EXAMPLE = 4

# Probabilities are summed as fixed-point integers so that results do not depend on task order.
PROBABILITY_SCALE = 1000

TRAINING_STEPS = 400
LEARNING_RATE = 0.3
TERM_PENALTY, SUMMARY_PENALTY = 1.0, 0.02


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame | None, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled and `max_examples` unlabelled distinct texts.

    Returns `digest`, `label` and `text`. Duplicate texts take their maximum label.
    """
    texts = texts.filter("id IS NOT NULL")
    digests = texts.select("id", "digest")
    if labels is None:
        digests = digests.withColumn("label", F.lit(None).cast("int"))
    else:
        labels_by_id = labels.groupBy("id").agg(F.max("label").alias("label"))
        digests = join_lookup(digests, labels_by_id, ["id"], "left")
    deduplicated = checkpoint(
        digests.groupBy("digest").agg(F.max("label").alias("label"))
    )
    labelled, unlabelled = (
        deduplicated.filter(predicate("label")).orderBy("digest").limit(max_examples)
        for predicate in (F.isnotnull, F.isnull)
    )
    sampled = texts.join(prepare_lookup(labelled.union(unlabelled)), "digest")
    return checkpoint(
        sampled.groupBy("digest", "label").agg(F.min("text").alias("text"))
    )


def _aggregate_term_counts(batches: blocks.Batches) -> blocks.Batches:
    for block in blocks.split_batches(batches, "text"):
        terms = Terms(block["text"])
        vocabulary = terms.names()
        text_idx, term_idx = terms.present(vocabulary)
        doc_counts = np.bincount(term_idx, minlength=len(vocabulary))
        toxic_sums = np.bincount(
            term_idx, block["chance"].to_numpy()[text_idx], len(vocabulary)
        ).astype(np.int64)
        yield pa.record_batch(
            {"term": vocabulary, "texts": doc_counts, "toxic": toxic_sums}
        ).filter(doc_counts > 0)


def _rank_toxic_terms(examples: DataFrame) -> pa.Array:
    """Return the terms in `text` that predict high toxicity (`chance`), strongest first."""
    base_rate = (examples.agg(F.avg("chance")).first()[0] or 0) / PROBABILITY_SCALE
    if not 0 < base_rate < 1:
        return pa.array([], pa.string())
    term_counts = blocks.map_batches(
        examples, _aggregate_term_counts, "term string, texts long, toxic long"
    )
    precision = F.col("toxic") / F.col("texts")
    kl_div = precision * F.log(precision / base_rate) + (1 - precision) * F.log(
        (1 - precision + 1e-12) / (1 - base_rate)
    )
    predictive_terms = (
        term_counts.groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            (F.sum("toxic") / PROBABILITY_SCALE).alias("toxic"),
        )
        .withColumn("evidence", F.col("texts") * kl_div)
        .filter(
            (precision >= max(MIN_PRECISION, base_rate))
            & (F.col("evidence") >= MIN_EVIDENCE)
        )
        .select("term", "evidence")
    )
    ranked = predictive_terms.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return ranked["term"].combine_chunks().cast(pa.string())


def _select_top_terms(candidates: pa.Array, batches: blocks.Batches) -> blocks.Batches:
    for block in blocks.split_batches(batches, "text"):
        text_idx, global_rank = Terms(block["text"]).present(candidates)
        rank_in_text = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        yield pa.record_batch(
            {"term": candidates.take(global_rank[rank_in_text < TOP_TERMS_PER_EXAMPLE])}
        )


def mine_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Mine abusive words and stems from rows of `text` and `label`.

    Each toxic example contributes only its top-ranked terms. Otherwise every rare word in a toxic
    document with many near-duplicates would be treated as abusive.
    """
    candidates = _rank_toxic_terms(
        labelled.select("text", (F.col("label") * PROBABILITY_SCALE).alias("chance"))
    )
    toxic_texts = labelled.filter("label = 1").select("text")
    top_terms = blocks.map_batches(
        toxic_texts, partial(_select_top_terms, candidates), "term string"
    )
    return frozenset(row.term for row in top_terms.distinct().collect())


def _count_vote_patterns(
    df: DataFrame, lfs: Sequence[LabelingFunction]
) -> dict[tuple[int, int | None], int]:
    if len(lfs) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"The label model takes at most {MAX_LABELING_FUNCTIONS} voters"
        )
    vote_mask = blocks.map_text_blocks(
        df.sparkSession, partial(ballots, lfs), "text", "long"
    )
    votes_per_text = df.select("digest", vote_mask.alias("ballot"), "label").distinct()
    counts = votes_per_text.groupBy("ballot", "label").count()
    return {(vote_mask, label): count for vote_mask, label, count in counts.collect()}


@dataclass(frozen=True)
class Features:
    """Feature extractor for the classifier: presence of each term, plus three summary features."""

    terms: pa.Array
    lexicon: frozenset[str]

    def extract(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's indices into `terms`, word count and number of `lexicon` matches."""
        terms = Terms(texts)
        return blocks.records(
            terms=ragged.to_list_array(*terms.present(self.terms), len(texts)),
            words=terms.words.per_text,
            abusive=terms.count(self.lexicon),
        )


class DesignMatrix:
    """Extracted features as a sparse matrix: the summary columns, then one column per term."""

    SUMMARIES = 3

    def __init__(self, features: pa.StructArray):
        terms, word_counts, abusive_counts = features.flatten()
        self.rows = terms.value_parent_indices().to_numpy()
        self.columns = terms.values.to_numpy()
        # Log scaling lets a linear model use the fraction of abusive words as well as their count.
        log_counts = np.log((word_counts.to_numpy() + 100) / 400), np.log1p(
            abusive_counts.to_numpy()
        )
        self.summary = np.column_stack([np.ones(len(terms)), *log_counts])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        summary_weights, term_weights = np.split(weights, [self.SUMMARIES])
        term_scores = np.bincount(
            self.rows, term_weights[self.columns], len(self.summary)
        )
        return self.summary @ summary_weights + term_scores

    def gradient(self, residuals: np.ndarray, term_count: int) -> np.ndarray:
        """Return the gradient with respect to the weights, `X.T @ residuals`."""
        term_gradient = np.bincount(self.columns, residuals[self.rows], term_count)
        return np.concatenate([residuals @ self.summary, term_gradient])


def _fit_weights(examples: DataFrame, features: Features) -> np.ndarray:
    """Fit ridge logistic regression to soft labels, using Adam over the distinct feature vectors.

    Term weights are constrained to be non-negative, so benign terms cannot offset abusive ones.
    """
    feature_schema = "terms array<int>, words long, abusive long"
    features_col = blocks.map_text_blocks(
        examples.sparkSession, features.extract, "text", feature_schema
    )
    # One synthetic example per class keeps the fit well defined on a single-class corpus.
    synthetic_examples = [
        {
            "features": {"terms": [], "words": 10, "abusive": abusive_count},
            "chance": probability,
        }
        for abusive_count, probability in ((0, 0), (3, PROBABILITY_SCALE))
    ]
    training_df = examples.select(features_col.alias("features"), "chance")
    table = (
        training_df.union(
            create_small_df(
                training_df.sparkSession, synthetic_examples, training_df.schema
            )
        )
        .groupBy("features")
        .agg(
            F.count("*").alias("texts"),
            (F.sum("chance") / PROBABILITY_SCALE).alias("toxic"),
        )
        .withColumn("order", F.xxhash64("features"))
        .toArrow()
        .sort_by("order")
    )
    design = DesignMatrix(table["features"].combine_chunks())
    doc_counts = table["texts"].to_numpy()
    toxic_sums = table["toxic"].to_numpy()

    penalties = np.repeat(
        [SUMMARY_PENALTY, TERM_PENALTY], [design.SUMMARIES, len(features.terms)]
    )
    weights, first_moment, second_moment = np.zeros((3, len(penalties)))
    for step in range(TRAINING_STEPS):
        residuals = doc_counts * sigmoid(design.times(weights)) - toxic_sums
        gradient = design.gradient(residuals, len(features.terms)) + penalties * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        weights[design.SUMMARIES :] = np.maximum(weights[design.SUMMARIES :], 0)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with its labelling functions and label model kept for inspection."""

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    features: Features
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(DesignMatrix(self.features.extract(texts)).times(self.weights))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    extra_labeling_functions: Sequence[LabelingFunction] = (),
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model to a corpus and optional `labels` with an id and `toxic` (0 or 1).

    Duplicates add no evidence, so texts are deduplicated by 64-bit hash throughout. Vote patterns
    are counted over all distinct texts. The lexicons and classifier are fitted to a hash-based
    sample of at most `max_examples` labelled and `max_examples` unlabelled texts. Null labels and
    labels without a matching document are ignored, and conflicting labels resolve to toxic.
    Documents with a null id contribute to the vote counts but are never sampled. An empty corpus
    still produces a model based on the built-in lexicons.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), blocks.to_valid_utf8(text_col).alias("text")
    )
    texts = texts.withColumn("digest", F.xxhash64("text"))
    if labels is not None:
        label = F.col("toxic").cast("boolean").cast("int")
        labels = labels.select(F.col(id_col).alias("id"), label.alias("label"))
    examples = _sample_training_examples(texts, labels, max_examples)
    labelled = examples.filter("label IS NOT NULL")

    mined_terms = mine_lexicon(labelled)
    lfs = [*build_default_labeling_functions(mined_terms), *extra_labeling_functions]
    all_texts = labelled.unionByName(texts.drop("id"), allowMissingColumns=True)
    label_model = fit_label_model(
        _count_vote_patterns(all_texts, lfs), [lf.votes_toxic for lf in lfs]
    )

    def predict_soft_labels(block: pa.Array) -> pa.Array:
        probabilities = label_model.posterior(ballots(lfs, block).to_numpy())
        return pa.array(np.rint(probabilities * PROBABILITY_SCALE).astype(np.int64))

    soft_label = blocks.map_text_blocks(
        docs.sparkSession, predict_soft_labels, "text", "long"
    )
    training_df = checkpoint(examples.select("text", soft_label.alias("chance")))
    features = Features(_rank_toxic_terms(training_df), get_abusive_terms(mined_terms))
    return ToxicityModel(
        lfs, label_model, features, _fit_weights(training_df, features)
    )


def _build_score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    return blocks.map_text_blocks(docs.sparkSession, model.score, text_col, "double")


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and toxicity `score` from 0 to 1, without a shuffle.

    Null and empty texts are scored as having no terms. Null ids and duplicate rows are scored
    normally, and identical texts get identical scores. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    return docs.select(
        id_col, _build_score_column(docs, model, text_col).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns regardless of name."""
    return docs.filter(_build_score_column(docs, model, text_col) < threshold)
