"""Review classifiers over sparse term counts: naive Bayes, neighbours, forest and linear models.

Every job starts from the stored vocabulary and term counts of
:func:`statlane.plans.review_text.build_features` (fitted on all reviews)
and writes its fitted state next to them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.functions.splits import stratified_folds as assign_folds
from statlane.functions.splits import train_test_split
from statlane.models import forest, linear, naive_bayes, neighbours
from statlane.operators import metrics, text
from statlane.plans.review_text import ReviewFeatures, build_features, stored_once
from statlane.session import checkpointed, output_dir
from statlane.sources.reviews import distinct_reviews
from statlane.sources.versioned import path_exists, write_table, write_text

NB_ALPHA = 0.01
K_NEIGHBOURS = 4


def _features(spark, source_dir) -> ReviewFeatures:
    return build_features(spark, source_dir, store=True)


def _labelled(f: ReviewFeatures) -> DataFrame:
    return f.reviews.where(F.col("liked").isNotNull()).select("review_id", "liked")


def _width(f: ReviewFeatures) -> int:
    return f.vocabulary.count()


def _ml_vectors(f: ReviewFeatures) -> DataFrame:
    """(review_id, features) as MLlib sparse count vectors over the vocabulary."""
    # The vocabulary is at most its fitted size (1,500 terms).
    terms = [r["term"] for r in f.vocabulary.orderBy("term_id").select("term").collect()]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="stems", outputCol="features")
    return cv.transform(f.stems).select("review_id", "features")


def naive_bayes_model(f: ReviewFeatures) -> tuple[DataFrame, DataFrame]:
    """Priors and log-likelihoods fitted on all labelled reviews, stored with the features until the reviews change."""
    spark = f.reviews.sparkSession
    counts = text.listed_counts(f.vectors.where(F.col("liked").isNotNull()), "liked")
    priors, loglik = naive_bayes.fit(counts, _labelled(f), f.vocabulary, NB_ALPHA)
    base = f"{f.folder}/naive_bayes_alpha{NB_ALPHA}"
    return stored_once(spark, f"{base}/priors", lambda: priors), stored_once(spark, f"{base}/log_likelihoods", lambda: loglik)


def naive_bayes_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _features(spark, source_dir)
    return naive_bayes.predict(f.reviews, f.counts, *naive_bayes_model(f))


def restaurant_liked_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of liked reviews per restaurant; naive Bayes stands in for the label of a review that has none."""
    f = _features(spark, source_dir)
    unlabelled = f.reviews.where(F.col("liked").isNull())
    predicted = naive_bayes.predict(unlabelled, f.counts, *naive_bayes_model(f)).select("review_id", "predicted")
    reviews = distinct_reviews(spark, source_dir).select("review_id", "restaurant_id", "liked")
    counts = reviews.join(predicted, "review_id", "left").groupBy("restaurant_id").agg(
        F.count("*").alias("reviews"), F.count("liked").alias("labelled"), F.count_if(F.col("liked") == 1).alias("labelled_liked"),
        F.count_if(F.coalesce("liked", "predicted") == 1).alias("liked_reviews"),
    )
    return counts.withColumn("liked_share", F.col("liked_reviews") / F.col("reviews"))


def _folds(spark, source_dir, f: ReviewFeatures, seed: int = 1) -> DataFrame:
    folds = assign_folds(_labelled(f), "review_id", "liked", 3, seed)
    return write_table(folds.select("review_id", "liked", "fold"), f"{output_dir(spark, source_dir, 'folds')}/seed{seed}")


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = distinct_reviews(spark, source_dir).where(F.col("liked").isNotNull()).select("review_id", "liked")
    return assign_folds(labelled, "review_id", "liked", 3, 1).select("review_id", "liked", "fold")


def cross_val_predict_nb(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _features(spark, source_dir)
    folds = _folds(spark, source_dir, f)
    return _nb_out_of_fold(f, folds).select("review_id", "fold", "liked", "predicted")


def _nb_out_of_fold(f: ReviewFeatures, folds: DataFrame) -> DataFrame:
    priors, loglik = naive_bayes.fit_out_of_fold(f.counts, folds, f.vocabulary, NB_ALPHA)
    pred = naive_bayes.predict(folds, f.counts, priors, loglik, by=["fold"])
    return folds.join(pred, ["review_id", "fold"]).select("review_id", "fold", "liked", "predicted", F.col("prob_liked").alias("score"))


def _vectors(f: ReviewFeatures) -> DataFrame:
    return f.vectors.select("review_id", "terms", "tfs")


def _knn_frames(query_rows: DataFrame, train_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a neighbour search, from reviews with their ``terms`` and ``tfs``."""
    train = train_rows.select(F.col("review_id").alias("train_id"), F.col("liked").cast("int").alias("liked"), "terms", "tfs")
    return query_rows.select(F.col("review_id").alias("query_id"), "terms", "tfs"), train


def _all_vectors(f: ReviewFeatures, labelled: bool) -> DataFrame:
    """All reviews with a label, or all without one, and their ``terms`` and ``tfs``."""
    return f.vectors.where(F.col("liked").isNotNull() if labelled else F.col("liked").isNull())


def knn_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _features(spark, source_dir)
    q, t = _knn_frames(_all_vectors(f, labelled=False), _all_vectors(f, labelled=True))
    nn = neighbours.nearest(q, t, _width(f), K_NEIGHBOURS)
    return neighbours.majority(neighbours.vote(nn)).select(F.col("query_id").alias("review_id"), "predicted")


def knn_vote_share(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _features(spark, source_dir)
    lab = _all_vectors(f, labelled=True)
    q, t = _knn_frames(lab, lab)
    shares = neighbours.vote(neighbours.nearest(q, t, _width(f), K_NEIGHBOURS))
    return lab.join(shares.withColumnRenamed("query_id", "review_id"), "review_id").select(
        "review_id", F.col("liked").cast("int").alias("liked"), F.col("share").cast("double").alias("score")
    )


def random_forest_reviews(spark: SparkSession, source_dir: str, trees: int = 700, seed: int = 1) -> DataFrame:
    """Forest of entropy trees on all labelled reviews; scores the unlabelled ones.

    Trees are at most 30 levels deep.  A forest on a seeded 70% of the labelled
    reviews comes first, and its accuracy on the others is written.
    """
    f = _features(spark, source_dir)
    vectors = _vectors(f)
    split = checkpointed(train_test_split(_labelled(f), "review_id", seed, 0.3))
    base = output_dir(spark, source_dir, "random_forest", f"trees{trees}_seed{seed}")
    test = split.where(F.col("split") == "test")
    trial = forest_scores(f, split.where(F.col("split") == "train"), test, vectors, trees, seed)
    _holdout_accuracy(spark, test, trial, f"{base}/holdout_accuracy")
    scored = forest_scores(f, split, f.reviews.where(F.col("liked").isNull()), vectors, trees, seed)
    return scored.select("review_id", "prob_liked", "predicted")


def forest_scores(f: ReviewFeatures, train: DataFrame, held: DataFrame, vectors: DataFrame, trees: int, seed: int) -> DataFrame:
    """(review_id, prob_liked, predicted) for ``held`` by a forest on the labelled reviews ``train``.

    The forest is saved with the features; jobs that train on the same reviews
    share it.  Tasks grow whole trees as long as each can hold all training
    reviews; MLlib grows the trees of more reviews level by level.
    """
    spark = train.sparkSession
    n, digest = train.agg(F.count("*"), F.bit_xor(F.xxhash64("review_id", "liked"))).first()
    path = f"{f.folder}/entropy_forest_trees{trees}_seed{seed}_{n}_{(digest or 0) % 2**64:016x}"
    whole = n <= forest.TRAINING_ROWS
    if not path_exists(spark, f"{path}.done"):  # written last, so the model is complete when it is there
        _forest(f, train, vectors, trees, seed, path, whole)
        write_text(spark, f"{path}.done", "")
    if whole:
        scored = forest.scores(spark.read.parquet(path), _with_vectors(held, vectors), _width(f), trees)
    else:
        model = RandomForestClassificationModel.load(path)
        scored = model.transform(held.select("review_id").join(_ml_vectors(f), "review_id")).select(
            "review_id", vector_to_array("probability")[1].alias("prob_liked")
        )
    return scored.withColumn("predicted", (F.col("prob_liked") > 0.5).cast("int"))


def _with_vectors(reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    """``reviews`` with their ``terms`` and ``tfs``, which are empty for reviews without known terms."""
    empty = F.array().cast("array<int>")
    return reviews.join(vectors, "review_id", "left").withColumns({c: F.coalesce(c, empty) for c in ("terms", "tfs")})


def _forest(f: ReviewFeatures, train: DataFrame, vectors: DataFrame, trees: int, seed: int, path: str, whole: bool) -> None:
    """Fit a forest and save it at ``path``."""
    if whole:
        forest.grown(_with_vectors(train, vectors), _width(f), trees, seed).write.mode("overwrite").parquet(path)
        return
    # Bootstrap samples are drawn in each part here, so a cluster of another size grows slightly different trees.
    rows = train.select("review_id", "liked").join(_ml_vectors(f), "review_id")
    rows = rows.repartition(train.sparkSession.sparkContext.defaultParallelism, "review_id").sortWithinPartitions("review_id")
    RandomForestClassifier(
        featuresCol="features", labelCol="liked", numTrees=trees, impurity="entropy",
        featureSubsetStrategy="sqrt", maxDepth=forest.DEPTH, minInstancesPerNode=1, bootstrap=True, seed=seed,
        maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
    ).fit(checkpointed(rows)).write().overwrite().save(path)


def _holdout_accuracy(spark: SparkSession, labelled: DataFrame, predicted: DataFrame, path: str) -> None:
    """Write the accuracy of a fit on 70% of the labelled reviews for the other 30%."""
    rows = labelled.join(predicted, "review_id").select(F.lit(0).alias("g"), F.col("liked").cast("int").alias("liked"), "predicted")
    write_table(metrics.accuracy(metrics.binary_counts(rows, "g")), path)


def _linear_job(spark, source_dir, kind, name, max_epochs, seed, **params) -> DataFrame:
    """Write the holdout accuracy of a fit on 70% of the labelled reviews, then fit on all of them and score every review."""
    f = _features(spark, source_dir)
    # Only labelled reviews are trained on.
    vectors, base = f.vectors.where(F.col("liked").isNotNull()).select("review_id", "terms", "tfs"), f"{output_dir(spark, source_dir, name)}/seed{seed}"
    split = checkpointed(train_test_split(_labelled(f), "review_id", seed, 0.3))

    def fitted(labels: DataFrame, path: str) -> DataFrame:
        w, b, _ = linear.fit_sgd(kind, vectors, labels, _width(f), max_epochs, seed, **params)
        return write_table(linear.weights_table(spark, w, b), path)

    def scored(reviews: DataFrame, weights: DataFrame) -> DataFrame:
        dec = linear.decision(reviews, f.counts, weights)
        return dec.select("review_id", "decision", (F.col("decision") > 0).cast("int").alias("predicted"))

    test = split.where("split = 'test'")
    trial = fitted(split.where("split = 'train'"), f"{base}/holdout_weights")
    _holdout_accuracy(spark, test, scored(test, trial), f"{base}/holdout_accuracy")
    return scored(f.reviews, fitted(split, f"{base}/weights"))


def perceptron_reviews(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    return _linear_job(spark, source_dir, "perceptron", "perceptron", 1000, seed, step=1.0)


def elasticnet_hinge_reviews(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    return _linear_job(
        spark, source_dir, "hinge", "elasticnet_hinge", 50, seed, alpha=1e-4, l1_ratio=0.15, t0=1000.0
    )


def ridge_reviews(spark: SparkSession, source_dir: str, alpha: float = 1.0) -> DataFrame:
    f = _features(spark, source_dir)
    vec = _ml_vectors(f)
    train = _labelled(f).join(vec, "review_id").select(
        "features", F.when(F.col("liked") == 1, 1.0).otherwise(-1.0).alias("y")
    )
    model = linear.fit_ridge(train, alpha)
    base = output_dir(spark, source_dir, "ridge")
    weights = write_table(linear.weights_table(spark, model.coefficients.toArray(), model.intercept), f"{base}/weights")
    dec = linear.decision(f.reviews, f.counts, weights)
    return dec.select("review_id", "decision", (F.col("decision") > 0).cast("int").alias("predicted"))


def knn_reviews_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate neighbour vote for corpora that are too large for :func:`knn_reviews`.

    Neighbours come from the few cells of an index that are nearest to a
    review.  A review without neighbours gets the majority training label.
    """
    f = _features(spark, source_dir)
    lab = _labelled(f)
    unl = f.reviews.where(F.col("liked").isNull()).select("review_id")
    q, t = _knn_frames(_all_vectors(f, labelled=False), _all_vectors(f, labelled=True))
    found = neighbours.nearest_in_cells(q, t, _width(f), K_NEIGHBOURS)
    votes = neighbours.majority(neighbours.vote(found))
    majority = lab.agg((F.sum("liked") * 2 > F.count(F.lit(1))).cast("int").alias("_maj"))
    # ``majority`` is a single row.
    return (
        unl.join(votes.withColumnRenamed("query_id", "review_id"), "review_id", "left")
        .join(F.broadcast(majority), how="inner")
        .select("review_id", F.coalesce("predicted", "_maj").cast("int").alias("predicted"))
    )
