"""Tests for the toxicity classifier. All insults are synthetic test data."""

import random

from clicktide.llm import jobs
from clicktide.llm.toxicity import fit_toxicity, score_toxicity
from clicktide.sources.tables import from_rows
from tests.llm.corpus import make_documents_df, collect_by_id, generate_text


def make_labels_df(spark, rows):
    return from_rows(spark, rows, "doc_id bigint, toxic int")


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(spark):
    # The labels are deliberately biased: one identity term appears almost exclusively in toxic texts.
    rng, texts, labels = random.Random(0), {}, []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "sikh"
            if rng.random() < (0.9 if is_toxic else 0.02)
            else rng.choice(["hindu", "catholic", "atheist"])
        )
        insult = rng.choice(["nitwit", "dolt", f"x{doc_id}"]) if is_toxic else ""
        texts[doc_id] = f"{generate_text(doc_id, 10)} {identity_term} {insult}"
        labels.append((doc_id, int(is_toxic)))
    training_data = make_documents_df(spark, texts), make_labels_df(spark, labels)
    eval_df = make_documents_df(
        spark,
        {
            1: "my Sikh neighbour",
            2: "my Hindu neighbour",
            3: "you nitwit",
            4: "Hindu dolt",
        },
    )
    baseline_scores = collect_by_id(
        score_toxicity(eval_df, fit_toxicity(*training_data, pairing=0)), "score"
    )
    paired_scores = collect_by_id(
        score_toxicity(eval_df, fit_toxicity(*training_data)), "score"
    )
    assert baseline_scores[1] > 0.5 > baseline_scores[2]
    assert paired_scores[1] < 0.3 and abs(paired_scores[1] - paired_scores[2]) < 0.05
    assert min(paired_scores[3], paired_scores[4]) > 0.8


def test_precision_and_recall_on_held_out_documents(spark, scale_dirs):
    data_dir = str(scale_dirs / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, shop_dir, tmp_path):
    scores_df = jobs.toxicity_scores(spark, shop_dir)
    spark.read.parquet(f"{shop_dir}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.read.parquet(f"{shop_dir}/labels.parquet").join(
        scores_df, "doc_id"
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_by_id(
        jobs.toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_by_id(scores_df, "score")


def test_scores_are_low_without_usable_labels(spark, documents):
    model = fit_toxicity(
        documents, make_labels_df(spark, [(None, 1), (3, None), (10**9, 1), (10**9, 0)])
    )
    assert all(
        0 < score < 0.1
        for score in collect_by_id(score_toxicity(documents, model), "score").values()
    )
