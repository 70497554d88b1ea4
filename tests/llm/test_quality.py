"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import plans
from playmart.llm.quality import train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def with_metadata_columns(docs_df):
    return docs_df.selectExpr(
        "*", "IF(doc_id % 2 = 0, 'en', NULL) AS lang", "CAST(NULL AS string) AS source"
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_few_labels_and_pseudo_labels_give_calibrated_scores_on_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        plans.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_labelled=300
    )
    assert min(model.pseudo_labels) > 1000
    is_misclassified = (F.col("score") >= 0.5) != (F.col("quality") == 1)
    mse_exprs = [
        F.avg(F.pow(F.col(name) - F.col("quality"), 2))
        for name in ("score", "content_score", "metadata_score")
    ]
    held_out_df = model.score(docs_df).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    error_rate, combined_mse, content_mse, metadata_mse = held_out_df.agg(
        F.avg(is_misclassified.cast("int")), *mse_exprs
    ).first()
    # Always predicting the base rate would give a mean squared error of 0.12.
    assert (
        error_rate < 0.005
        and combined_mse < 0.005
        and max(content_mse, metadata_mse) < 0.06
    )


def make_topic_page(doc_id, topic, source):
    """Build a synthetic page whose vocabulary depends only on its topic. Odd-numbered topics are high quality."""
    words = random.Random(doc_id).choices(generate_text(topic, 30, 10**9).split(), k=25)
    return doc_id, " ".join(word[-5:] for word in words), source, "en"


def reference_cotraining(pages, seed_labels, rounds):
    """Co-train naive Bayes models on words and on source, exchanging all confident pseudo-labels each round."""

    def compute_log_odds(view, labels):
        rows_by_class = [
            view[[doc_id for doc_id, label in labels.items() if label == target]]
            for target in (0, 1)
        ]
        log_p_bad, log_p_good = (
            np.log((rows.sum(axis=0) + 1) / (len(rows) + 2)) for rows in rows_by_class
        )
        return view @ (log_p_good - log_p_bad)

    views = []
    for bags in (
        [set(text.split()) for _, text, *_ in pages],
        [{source} for _, _, source, _ in pages],
    ):
        vocabulary = list(set().union(*bags))
        views.append(
            np.array([[token in bag for token in vocabulary] for bag in bags], float)
        )
    log_odds = [compute_log_odds(view, seed_labels) for view in views]
    for _ in range(rounds):
        pseudo_labels = [
            {
                doc_id: scores[doc_id] > 0
                for doc_id in np.flatnonzero(abs(scores) > np.log(19))
            }
            for scores in log_odds
        ]
        log_odds = [
            compute_log_odds(view, peer_labels | seed_labels)
            for view, peer_labels in zip(views, pseudo_labels[::-1])
        ]
    return sum(log_odds) > 0


def test_cotraining_learns_unlabelled_topics_from_sources_and_matches_reference(spark):
    def train_and_predict(rounds):
        scored = collect_by_id(
            train_quality_model(
                docs_df, make_labels_df(spark, list(seed_labels.items())), rounds=rounds
            ).score(docs_df)
        )
        return np.array([scored[doc_id].keep for doc_id in range(len(pages))])

    # Labels cover only 2 of the 20 topics, and the last 200 pages have a null source, which carries no signal.
    pages = [
        make_topic_page(
            doc_id, doc_id % (2 if doc_id < 120 else 20), f"site{doc_id % 4}"
        )
        for doc_id in range(1000)
    ]
    pages += [
        make_topic_page(doc_id, 2 + doc_id % 18, None) for doc_id in range(1000, 1200)
    ]
    docs_df = spark.createDataFrame(
        pages, "doc_id long, text string, source string, lang string"
    )
    seed_labels = {doc_id: doc_id % 2 for doc_id in range(120)}
    expected = np.arange(len(pages)) % 2 == 1
    predictions = train_and_predict(rounds=2)
    assert (predictions == expected)[1000:].mean() > 0.98 and (
        train_and_predict(rounds=0) == expected
    )[1000:].mean() < 0.8
    assert (predictions == reference_cotraining(pages, seed_labels, 2)).mean() > 0.99


def test_content_and_metadata_views_use_independent_features(spark, data_root):
    docs_df, labels_df = (
        plans.read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.drop("toxic"), rounds=0)
    text_changed = docs_df.withColumn("text", F.regexp_replace("text", "[!-~]", "x"))
    metadata_changed = docs_df.withColumns(
        {"source": F.lit("elsewhere"), "lang": F.lit("other")}
    )
    score_dfs = [
        model.score(df).select("doc_id", "content_score", "metadata_score")
        for df in (docs_df, text_changed, metadata_changed)
    ]
    baseline, text_changed, metadata_changed = (
        np.array(sorted(df.collect())).T for df in score_dfs
    )
    assert text_changed[2] == pytest.approx(baseline[2]) and text_changed[
        1
    ] != pytest.approx(baseline[1])
    assert metadata_changed[1] == pytest.approx(baseline[1]) and metadata_changed[
        2
    ] != pytest.approx(baseline[2])


def test_held_out_toxic_documents_are_rejected_and_clean_ones_kept(spark, data_root):
    docs_df, labels_df = (
        plans.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_df = labels_df.filter("doc_id % 4 = 0 AND quality = 1").select(
        "doc_id", F.col("toxic").alias("truth")
    )
    keep_rates_df = (
        model.score(docs_df)
        .join(held_out_df, "doc_id")
        .groupBy("truth")
        .agg(F.avg(F.col("keep").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[0] > 0.995 and keep_rates[1] < 0.15


def test_learns_toxic_terms_from_noisy_labels_and_ignores_single_mentions(spark):
    # The nonsense words "grawlix" and "jarns" stand in for toxic terms.
    texts = [
        generate_text(seed, 80) + (" Grawlix, jarns!" if seed % 8 == 0 else "")
        for seed in range(200)
    ]
    unlabelled = [
        generate_text(300, 40) + " jarns JARNS",
        generate_text(301, 40) + " jarns",
        generate_text(302, 900) + " grawlix jarns",
    ]
    docs_df = with_conflicting_columns(
        with_metadata_columns(
            make_documents_df(
                spark, [*texts, *unlabelled, *EDGE_CASE_TEXTS, (0, texts[0])]
            )
        ),
        "toxic",
        "label",
    )
    rows = [
        (doc_id, 1, int(doc_id % 8 == 0)) for doc_id in (*range(200), *range(203, 209))
    ]
    noisy_labels = [(1, 1, 1), (2, 1, None), (None, 1, 1), (999, 1, 1)]
    labels_df = spark.createDataFrame(
        rows + noisy_labels, "doc_id long, quality int, toxic int"
    )
    model = train_quality_model(docs_df, labels_df)
    assert {row.doc_id for row in model.score(docs_df).filter("toxic").collect()} == {
        *range(0, 200, 8),
        200,
    }
    assert {201, 202} <= set(collect_by_id(model.filter(docs_df))) and model.filter(
        docs_df
    ).filter("doc_id = 200").isEmpty()
    for degenerate_labels_df in (
        labels_df.filter("toxic = 1"),
        labels_df.filter("toxic = 0"),
        labels_df.limit(0),
    ):
        assert (
            train_quality_model(docs_df, degenerate_labels_df)
            .score(docs_df)
            .filter("toxic")
            .isEmpty()
        )


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    # Simulate low-quality documents by repeating a single word.
    texts = [
        generate_text(seed, 50 + seed) if seed % 4 else f"w{seed} " * (50 + seed)
        for seed in range(120)
    ]
    docs_df = make_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, (None, texts[1]), (1, texts[1])]
    )
    docs_df = with_conflicting_columns(with_metadata_columns(docs_df), "score", "keep")
    noisy_labels = [(5, 0), (6, 1), (7, None), (None, 1), (999, 0)]
    labels_df = make_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in range(60)] + noisy_labels
    )
    model = train_quality_model(docs_df, labels_df)
    filtered_df = model.filter(docs_df)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == docs_df.columns and ids.count(1) == 2 and None in ids
    assert {doc_id for doc_id in ids if doc_id is not None and doc_id < 123} == {
        doc_id for doc_id in range(120) if doc_id % 4
    }
    assert all(0 <= row.score <= 1 for row in model.score(docs_df).collect())


def test_falls_back_to_defaults_with_fewer_than_two_classes(spark):
    docs_df = with_metadata_columns(make_documents_df(spark, ["some words", None]))
    scored = collect_by_id(
        train_quality_model(docs_df, make_labels_df(spark, [])).score(docs_df)
    )
    assert (scored[0].keep, scored[1].keep) == (True, False)
    assert (
        train_quality_model(docs_df.limit(0), make_labels_df(spark, [(0, 1)]))
        .score(docs_df.limit(0))
        .isEmpty()
    )
