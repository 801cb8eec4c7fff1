"""Test the toxicity classifier's held-out accuracy. All toxic text in these tests is synthetic."""

import random

from pyspark.sql import functions as F

from tarnhouse.llm import jobs
from tarnhouse.llm.corpus import load
from tarnhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id long, toxic int"
LISTED_TOXIC_TERMS = [
    "idiot",
    "moron",
    "worthless",
    "pathetic",
    "scum",
    "trash",
    "shut up",
]
UNLISTED_TOXIC_TERMS = ["zorblat", "zorblaten", "krenz"]


def generate_corpus(toxic_terms, count=300):
    """Generate documents, inserting terms sampled from ``toxic_terms`` into every fifth one."""
    rng = random.Random(0)
    rows = []
    for n in range(count):
        words = generate_text(n, rng.randint(60, 200)).split(" ")
        for _ in range(5 * (n % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(toxic_terms))
        rows.append((n, " ".join(words), "web"))
    return rows


def get_flagged_ids(scores):
    return {row.doc_id for row in scores if row.score >= 0.5}


def test_weak_supervision_generalizes_to_unlisted_terms(spark):
    docs_df = create_documents_df(
        spark, generate_corpus(LISTED_TOXIC_TERMS + UNLISTED_TOXIC_TERMS[:1])
    )
    model = fit_toxicity(docs_df)
    assert get_flagged_ids(score_toxicity(docs_df, model).collect()) == set(
        range(0, 300, 5)
    )
    assert model.voters.accuracies["listed_often"] > model.voters.accuracies["threats"]
    unseen_df = create_documents_df(
        spark, [(1, "zorblat " * 9, "web"), (2, "daffodil " * 9, "web")]
    )
    scores = dict(score_toxicity(unseen_df, model).collect())
    assert scores[1] > scores[2]


def test_learns_unlisted_terms_from_labels_and_scores_edge_cases(spark):
    rows = generate_corpus(UNLISTED_TOXIC_TERMS) + edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), max_training_rows=240
    )
    scores = score_toxicity(docs_df, model).collect()
    assert to_multiset([row[:1] for row in scores]) == to_multiset(
        [row[:1] for row in rows]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert get_flagged_ids(scores) == set(range(0, 300, 5))


def test_empty_tables(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
    non_toxic_df = create_documents_df(spark, [(1, generate_text(1, 50), "web")])
    assert not get_flagged_ids(score_toxicity(non_toxic_df, model).collect())


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    scores_df = spark.createDataFrame(jobs.document_toxicity(spark, data_dir).toArrow())
    labeled_df = scores_df.join(load(spark, data_dir, "labels"), "doc_id")
    assert (
        labeled_df.where("held_out")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
        > 0.95
    )

    flipped_labels_df = labeled_df.withColumn(
        "toxic", F.expr("if(held_out, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert to_multiset(jobs.document_toxicity(spark, str(tmp_path))) == to_multiset(
        scores_df
    )
