import numpy as np
import pytest

from freshet.llm import queries
from freshet.llm.quality import (
    STATISTICS,
    score_quality,
    train_quality_model,
    with_statistics,
)
from tests.llm.texts import generate_text, read_test_rows
from tests.support import create_df, collect_sorted_rows, get_test_data_dir

LABELLED_SCHEMA = "text string, quality int"


def test_per_class_recall_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_test_rows("sf0.1", "labels")
    }
    rows = queries.document_quality(spark, get_test_data_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= 0.97 * len(correct) > 0


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(0, 1.3, (40, num_features)),
        rng.normal(0.3, 1, (80, num_features)),
    ]
    points = np.vstack(class_samples)
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, covariance in zip(class_samples, covariances, strict=True):
        shrunk_cov = 0.9 * (
            0.8 * covariance + 0.2 * (covariances[0] + 2 * covariances[1]) / 3
        )
        shrunk_cov = shrunk_cov + 0.1 * np.diag(points.var(axis=0))
        deviations = points - samples.mean(axis=0)
        squared_distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(
            axis=1
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )

    rows = [(i, point, int(i >= 40)) for i, point in enumerate(points.tolist())]
    labelled_df = create_df(
        spark, "id int, statistics array<double>, quality int", rows
    ).repartition(3)
    scored_df = score_quality(
        labelled_df, train_quality_model(labelled_df, pooling=0.2, ridge=0.1)
    )
    assert [row[-1] for row in collect_sorted_rows(scored_df)] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_handles_edge_case_texts_invalid_labels_duplicates_and_column_collisions(spark):
    # The spam text is synthetic.
    spam_rows = [("BUY!! NOW$$ " * (5 + i), 0) for i in range(10)]
    rows = [
        *[(generate_text(seed, 40 + seed), 1) for seed in range(30)],
        *spam_rows,
        (None, 0),
        ("a", None),
        ("b", 7),
    ]
    model = train_quality_model(
        with_statistics(create_df(spark, LABELLED_SCHEMA, rows))
    )
    texts = [
        generate_text(99, 50),
        generate_text(99, 50),
        generate_text(99, 50) + " BUY!! NOW$$" * 100_000,
        None,
        "",
        "\n",
        "😀",
    ]
    docs_df = create_df(
        spark,
        "id int, text string, score int, statistics int",
        [(*row, 0, None) for row in enumerate(texts)],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(with_statistics(docs_df), model).select("id", "score")
        )
    ]
    assert scores[0] == scores[1] > 0.9 and scores[2] < 0.1 and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(("rows", "prior"), [([], 0.5), ([("only good", 1)] * 2, 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, prior):
    labelled_df = with_statistics(create_df(spark, LABELLED_SCHEMA, rows))
    model = train_quality_model(labelled_df)
    assert model.prior == prior
    assert collect_sorted_rows(score_quality(labelled_df, model).select("score")) == [
        (prior,)
    ] * len(rows)
