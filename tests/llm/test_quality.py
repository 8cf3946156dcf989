import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_dataframe,
    generate_text,
    with_clashing_columns,
)
from wardhouse.llm.jobs import in_fold, quality_scores, read_table
from wardhouse.llm.quality import fit_quality_model
from wardhouse.llm.text_statistics import STATISTICS, text_statistics


def labels(spark, rows):
    return make_dataframe(spark, rows, "doc_id long, quality int")


def test_text_statistics_are_independent_of_batching():
    texts = ["go", "Go go 42!\nGo go 42!", "", "42! stop."]
    batch_stats = text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats, np.vstack([text_statistics(pa.array([t])) for t in texts])
    )
    assert not batch_stats[2].any()
    shares = dict(zip(STATISTICS, np.sin(batch_stats[1]) ** 2))
    expected = {
        "capital_share": 2 / 29,
        "stutter_share": 2 / 16,
        "repeated_line_share": 1 / 12,
    }
    assert {name: shares[name] for name in expected} == pytest.approx(expected)


def test_scores_match_regularized_discriminant_analysis(spark):
    texts = [generate_text(n, 20 + n) + "!" * (n % 4) * (n % 3) for n in range(90)]
    classes = np.array([n % 3 == 0 for n in range(90)], int)
    docs = documents(spark, enumerate(texts)).repartition(3)
    model = fit_quality_model(
        docs, labels(spark, enumerate(classes.tolist())), 0.25, 0.2
    )

    features = text_statistics(pa.array(texts))
    groups = [features[classes == label] for label in (0, 1)]
    pooled_cov = sum(len(group) * np.cov(group.T, bias=True) for group in groups) / 90
    densities = []
    for group in groups:
        blended_cov = 0.75 * np.cov(group.T, bias=True) + 0.25 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * np.diag(features.var(axis=0) + 1e-6)
        centred = features - group.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(group) + 1) * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        score for _, score in collect_sorted_rows(docs.select("doc_id", model.score()))
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    source_dir = str(data_dir / "sf0.1")
    labels_df = read_table(spark, source_dir, "labels")
    scored = quality_scores(spark, source_dir).toPandas().sort_values("doc_id")
    held_out = scored[scored.held_out].merge(labels_df.toPandas())
    assert held_out.groupby("quality").predicted.mean().tolist() == pytest.approx(
        [0, 1], abs=0.03
    )
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]

    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    labels_df.where(~in_fold(0, 5)).write.parquet(str(tmp_path / "labels.parquet"))
    rescored = quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert np.allclose(rescored.score, scored.score)


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    rows = [
        (1, 0),
        (2, 0),
        (2, 0),
        (4, 1),
        (4, 0),
        (7, 1),
        (8, 1),
        (5, None),
        (6, 9),
        (None, 0),
    ]
    labels_df = with_clashing_columns(labels(spark, rows).toDF("doc_id", "label"))
    model = fit_quality_model(
        odd_docs, labels_df.withColumn("quality", labels_df["label"])
    )
    scores = collect_sorted_rows(odd_docs.select("doc_id", model.score()))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.3 < dict(scores)[7]
    accepted_df = model.accepted(odd_docs)
    assert accepted_df.columns == odd_docs.columns
    assert collect_sorted_rows(accepted_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.3
    ]


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, rows, score
):
    model = fit_quality_model(odd_docs, labels(spark, rows))
    assert collect_sorted_rows(odd_docs.select(model.score())) == [
        pytest.approx((score,))
    ] * len(EDGE_CASE_DOCUMENTS)


def test_handles_empty_input(spark, no_docs):
    assert (
        fit_quality_model(no_docs, labels(spark, [(1, 1)])).accepted(no_docs).isEmpty()
    )
