"""Test the label model on simulated labeling functions and the classifier on held-out labels.

All abusive texts here are synthetic test data.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridemill.llm import queries, toxicity
from ridemill.llm.label_model import fit_label_model
from ridemill.llm.voters import ballots, build_default_labeling_functions
from tests.llm.texts import to_multiset, documents, edge_case_documents, prose, table


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.1, 0.01, 0.3, 0.5], [0.7, 0.6, 0.8, 0.4, 0.3, 0.1]]
    )
    votes = rng.random((len(is_toxic), 6)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 3] & (rng.random(len(is_toxic)) < 0.8)])
    lf_labels = [1, 1, 1, 1, 1, 0, 1]
    masks = votes @ (1 << np.arange(7))

    model = fit_label_model(
        {(mask, None): n for mask, n in Counter(masks.tolist()).items()}, lf_labels
    )
    true_accuracies = [
        np.mean(is_toxic[votes[:, i]] == label) for i, label in enumerate(lf_labels)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.correlations[3, 6] > 0.7 and abs(model.correlations[0, 1]) < 0.05
    assert model.parents[6] == 3 or model.parents[3] == 6
    assert np.mean((model.posterior(masks) > 0.5) == is_toxic) > 0.93


@pytest.mark.parametrize(
    "text, voting",
    [
        ("", set()),
        ("The idiotic scumble, thank you.", {"courtesy"}),
        ("“IDIOT”", {"insult", "dense_abuse"}),
        ("Zörkish zörkery" + " ba" * 500, {"mined_stem", "repeated_abuse"}),
        ("Shut up or I'll hurt you, 1d1ot", {"dismissal", "threat", "disguised_abuse"}),
    ],
)
def test_expected_labeling_functions_fire(text, voting):
    lfs = build_default_labeling_functions({"zörk*"})
    (mask,) = ballots(lfs, pa.array([text])).to_pylist()
    assert {lf.name for i, lf in enumerate(lfs) if mask >> i & 1} == voting


def test_scores_edge_case_documents_without_labels(spark):
    toxic_rows = [(100 + n, f"stupid {prose(n)} worthless trash") for n in range(20)]
    benign_rows = edge_case_documents() + [(200 + n, prose(200 + n)) for n in range(80)]
    docs_df = documents(spark, benign_rows + toxic_rows)
    model = toxicity.fit_toxicity_model(docs_df)
    scores = toxicity.score_toxicity(docs_df, model).collect()
    assert len(scores) == len(benign_rows + toxic_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(benign_rows)


def test_learns_new_language_from_labels_without_bias_from_near_duplicates(spark):
    suffixes = ["ish", "ery", "on", "ette", "ul"]
    rows = [
        (n, f"{prose(n)} zörk{suffixes[n % 5]} zörk{suffixes[n % 3]}")
        for n in range(30)
    ]
    rows += [
        (100 + n, f"{prose(n, 2)} zörkish zörkul quince medlar sloe") for n in range(40)
    ]
    rows += [(200 + n, prose(200 + n)) for n in range(300)]
    label_rows = [(id_, int(id_ < 200)) for id_, _ in rows] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = table(spark, label_rows, "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(
        documents(spark, rows), labels_df, max_examples=300
    )
    assert "zörk*" in model.features.lexicon and "quince" not in model.features.lexicon
    unseen_texts = pa.array([f"{prose(900)} zörkade zörking", f"{prose(901)} quince"])
    assert [score >= 0.5 for score in model.score(unseen_texts).to_pylist()] == [
        True,
        False,
    ]


def test_duplicates_do_not_affect_sample_or_model(spark, either_join):
    rows = [(n, f"{prose(n)} zörkish zörkery") for n in range(30)]
    rows += [(100 + n, prose(100 + n)) for n in range(200)]

    def fit(rows: list[tuple]) -> toxicity.ToxicityModel:
        label_rows = [(id_, int("zörk" in text)) for id_, text in rows if id_ % 3]
        labels_df = table(spark, label_rows, "doc_id long, toxic int")
        return toxicity.fit_toxicity_model(
            documents(spark, rows), labels_df, max_examples=100
        )

    baseline = fit(rows)
    with_duplicates = fit(rows + [(1000 + n, rows[1][1]) for n in range(115)])
    assert with_duplicates.features == baseline.features
    assert np.array_equal(with_duplicates.label_model.joint, baseline.label_model.joint)
    assert np.array_equal(with_duplicates.weights, baseline.weights)


def test_all_discriminative_terms_get_positive_weights(spark):
    words = [f"q{n:05}" for n in range(33_000)]
    rows = [
        (n, f"stupid worthless trash {prose(n)} {' '.join(words)}") for n in range(5)
    ]
    rows += [(100 + n, prose(100 + n)) for n in range(100)]
    model = toxicity.fit_toxicity_model(documents(spark, rows))
    term_weights = model.weights[toxicity.DesignMatrix.SUMMARIES :]
    positive_terms = set(model.features.terms.filter(term_weights > 0).to_pylist())
    assert len(positive_terms.intersection(words)) == len(words)


def test_lexicon_covers_toxic_examples_with_low_ranked_terms(spark):
    passage = " ".join(f"q{n:04}" for n in range(3000))
    rows = [(f"{passage} {prose(n)}", 1) for n in range(10)]
    rows += [(f"{prose(10 + n)} zörkish zörkery", 1) for n in range(5)]
    rows += [(prose(100 + n), 0) for n in range(100)]
    assert "zörk*" in toxicity.mine_lexicon(
        table(spark, rows, "text string, label int")
    )


@pytest.mark.parametrize("share", [0.05, 1 / 3])
def test_held_out_precision_and_recall_with_many_toxic_duplicates(
    spark, data_root, share
):
    data_dir = str(data_root / "sf0.1")
    docs_df = queries.table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = queries.table(spark, data_dir, "labels").select("doc_id", "toxic")
    train_labels_df = labels_df.where(~queries.held_out())
    toxic_df = docs_df.join(train_labels_df, "doc_id").where(
        "toxic = 1 AND length(text) < 20000"
    )
    originals = toxic_df.orderBy(F.length("text").desc(), "doc_id").take(2)
    text = F.when(F.col("id") % 2 == 0, originals[0].text).otherwise(originals[1].text)
    ids_df = spark.range(-round(docs_df.count() * share / (1 - share)), 0)
    duplicates_df = ids_df.select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit(1).alias("toxic")
    )

    model = toxicity.fit_toxicity_model(
        docs_df.unionByName(duplicates_df.drop("toxic")),
        train_labels_df.unionByName(duplicates_df.drop("text")),
    )
    held_out_df = toxicity.score_toxicity(docs_df, model).join(
        labels_df.where(queries.held_out()), "doc_id"
    )
    confusion_matrix = to_multiset(
        held_out_df.select("toxic", F.col("score") >= toxicity.TOXICITY_THRESHOLD)
    )
    tp = confusion_matrix[1, True]
    fn = confusion_matrix[1, False]
    fp = confusion_matrix[0, True]
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.95, confusion_matrix


def test_empty_corpus_falls_back_to_builtin_lexicon(spark):
    empty_df = documents(spark, [])
    model = toxicity.fit_toxicity_model(
        empty_df, table(spark, [], "doc_id long, toxic int")
    )
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    benign_score, toxic_score = model.score(
        pa.array(["", "stupid worthless clown"])
    ).to_pylist()
    assert benign_score < 0.5 < toxic_score


def test_query_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    scores = (
        queries.toxicity_scores(spark, str(data_dir)).toPandas().set_index("doc_id")
    )
    labels = (
        pq.read_table(data_dir / "labels.parquet").to_pandas().join(scores, "doc_id")
    )
    held_out = labels[labels.held_out]
    assert held_out.query("predicted == 1").toxic.mean() > 0.95
    assert held_out.query("toxic == 1 and quality == 1").predicted.mean() > 0.98
    # Some low-quality documents are labeled toxic but have no abusive words, capping overall recall.
    assert held_out.query("toxic == 1").predicted.mean() > 0.9

    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_labels = labels.assign(toxic=labels.toxic ^ labels.held_out.astype(int))
    flipped_labels[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert rerun_scores.score.to_dict() == scores.score.to_dict()
