"""Test text statistics against reference counts and the outlier model against known results."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    read_rows,
    split_words,
)
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from tillhouse.llm.quality import drop_low_quality, evaluate_quality
from tillhouse.llm.queries import quality_outliers
from tillhouse.llm.robust_covariance import chi_square_quantile, fit_mcd


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_query_counts_match_brute_force(spark, corpus_dir):
    actual = quality_outliers(spark, corpus_dir).collect()
    expected = [(doc_id, *base_counts(text)) for doc_id, text in read_rows(corpus_dir)]
    assert_rows_equal([row[:7] for row in actual], expected)
    assert all(row.kept is False for row in actual if row.base_failed)
    assert all(row.kept is not None for row in actual)


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    predictions = dict(
        quality_outliers(spark, medium_dir).select("doc_id", "kept").collect()
    )
    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if is_good]) > 0.97
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.05
    )


def test_outliers_are_detected_per_source(spark):
    rng = Random(7)

    def make_table_row() -> str:
        return random_text(rng, 80).replace(" ", " | ")

    inliers = [(random_text(rng, 80), "en", None) for _ in range(70)]
    inliers += [(make_table_row(), None, "tables") for _ in range(35)]
    inliers += [
        (random_text(rng, 80), "en", "small source"),
        (random_text(rng, 80), "rare", "blog"),
    ]
    outliers = [(make_table_row(), "en", None) for _ in range(3)] + [
        (make_table_row(), "en", "small source")
    ]
    outliers += [
        (random_text(rng, 80), None, "tables"),
        (random_text(rng, 80).upper(), "rare", "blog"),
    ]
    rows = [(n, *row) for n, row in enumerate(inliers + outliers)]
    schema = "doc_id int, text string, lang string, source string"
    scored_df = evaluate_quality(create_df(spark, schema, rows))
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(n, n < len(inliers)) for n, *_ in rows]
    )


def test_small_corpus_falls_back_to_base_rules_and_preserves_columns(spark):
    rows = edge_case_documents()
    valid_rows = [row for row in rows if not base_counts(row[1])[-1]]
    assert_rows_equal(
        drop_low_quality(documents(spark, rows)), documents(spark, valid_rows)
    )


def test_mcd_fit_is_robust_to_20_percent_outliers_and_repartitioning(spark):
    rng = np.random.default_rng(8)
    covariance = np.array([[25.0, 12.0], [12.0, 16.0]])
    clean = rng.multivariate_normal([10, -5], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([40, -40], 3, (1000, 2))])
    samples = {
        "clean": clean,
        "spoiled": contaminated,
        "constant": np.full((5, 2), 3.0),
    }
    rows = [
        (name, vector) for name, sample in samples.items() for vector in sample.tolist()
    ]
    vectors_df = create_df(spark, "group string, vector array<double>", rows)
    models = dict(fit_mcd(vectors_df, 2).collect())

    def get_fitted_covariance(name: str) -> np.ndarray:
        whitening = np.reshape(models[name].whitening, (2, 2))
        return np.linalg.inv(whitening.T @ whitening)

    assert get_fitted_covariance("clean") == pytest.approx(covariance, rel=0.15)
    assert models["spoiled"].center == pytest.approx([10, -5], abs=0.3)
    assert (get_fitted_covariance("spoiled") / covariance).max() < 2
    assert get_fitted_covariance("constant") == pytest.approx(np.eye(2))
    assert dict(fit_mcd(vectors_df.repartition(5), 2).collect()) == models


@pytest.mark.parametrize(
    "probability, degrees, value", [(0.5, 1, 0.4549), (0.999, 7, 24.322)]
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)
