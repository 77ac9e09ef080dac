import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatledger.llm import quality
from chatledger.llm.jobs import quality_scores, train_quality_classifier
from chatledger.llm.quality import QualityClassifier, SubwordFeaturizer, TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    make_random_text,
    with_extra_columns,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouted(seed):
    """Generate synthetic low-quality text. Words never repeat, so only subwords can identify it."""
    return make_random_text(seed, 30, vocabulary=10**9).replace(" ", "!!! ")


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        make_random_text(n, 30, vocabulary=10**9) if n % 2 else shouted(n)
        for n in range(80)
    ]
    labels = [
        *((n, n % 2) for n in range(80)),
        (1, 1),
        (80, None),
        (81, 7),
        (None, 0),
        (999, 1),
    ]
    return QualityClassifier.train(
        documents(spark, texts + EDGE_CASE_TEXTS), table(spark, LABELS_SCHEMA, labels)
    )


def test_features_include_words_and_subword_ngrams():
    feature_groups = list(
        SubwordFeaturizer().of(pa.array(["é ab\nabcd ab", None, "ab"]))
    )
    eos_counts, word_counts, *other_counts = [
        np.bincount(owners, minlength=3).tolist() for owners, _ in feature_groups
    ]
    assert (eos_counts, word_counts) == ([1, 1, 1], [4, 0, 1])
    repeat_counts = other_counts[:3]
    ngram_counts = other_counts[3:]
    assert repeat_counts == [[0, 0, 0], [1, 0, 0], [0, 0, 0]]
    assert ngram_counts == [[9, 0, 2], [5, 0, 1], [2, 0, 0]]


def test_scores_unseen_words_by_subwords_without_truncating_text(spark, classifier):
    clean_text = make_random_text("good", 3000, vocabulary=10**9)
    texts = [
        clean_text,
        shouted("new"),
        " ".join([clean_text, *map(shouted, range(100, 900))]),
    ]
    scored_df = classifier.score(documents(spark, texts))
    assert sorted(rows(scored_df.select("doc_id", "predicted"))) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_scores_match_softmax_of_mean_embedding(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, shouted(1)]
    scored_df = classifier.score(
        with_extra_columns(documents(spark, texts), "id", "score")
    )
    assert preserves_extra_columns(scored_df, "id")
    for text, score in rows(scored_df.select("text", "score")):
        features, weights = classifier.subwords.shares(pa.array([text or ""]))
        exp_logits = np.exp(
            weights @ classifier.vectors[features] @ classifier.output + classifier.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_score_is_one_half_without_training_data(spark):
    untrained_classifier = QualityClassifier.train(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert rows(untrained_classifier.score(documents(spark, ["a"]))) == [
        (0, "a", 0.5, 1)
    ]
    assert rows(untrained_classifier.score(documents(spark, []))) == []


@pytest.mark.parametrize(
    "training, count",
    [(TrainingConfig(max_examples=7), 7), (TrainingConfig(max_bytes=55), 5)],
)
def test_training_sample_respects_size_limits(spark, training, count):
    texts_df = documents(spark, ["0123456789"] * 50).toDF("id", "text")
    labels_df = texts_df.select("id", F.lit(1).alias("label"))
    assert quality._sample_examples(texts_df, labels_df, training).count() == count


def test_high_recall_on_held_out_documents(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    labelled_df = quality_scores(spark, large_dir).join(labels_df, "doc_id")
    recall = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recall_by_class = dict(
        rows(labelled_df.filter("held_out").groupBy("quality").agg(recall))
    )
    assert recall_by_class[0] > 0.9 and recall_by_class[1] > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    docs, labels_df = (
        spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_model, flipped_model = (
        train_quality_classifier(docs, folder) for folder in (tiny_dir, str(tmp_path))
    )
    assert baseline_model.vectors.any() and np.array_equal(
        baseline_model.vectors, flipped_model.vectors
    )
