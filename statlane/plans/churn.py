"""Churn jobs: encode current customers, split, scale, train the network, score and evaluate.

Encoders are fitted on current customers, the scaler and network on the
training split only.  The split, scaler, weights and scores are written to
shared storage so later steps (and the streaming scorer) read fixed state.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.functions.ranks import running_totals
from statlane.functions.splits import train_test_split
from statlane.models import network
from statlane.operators import features as feat
from statlane.operators import metrics
from statlane.session import checkpointed, output_dir
from statlane.sources.customers import latest_per_key, load_customers
from statlane.sources.versioned import latest_version, read_text, write_table, write_text

LAYERS_HIDDEN = [6, 6, 1]
NUMERIC_AFTER_GENDER = ["age", "tenure", "balance", "num_products", "has_card", "is_active", "estimated_salary"]
FEATURE_SOURCE = ["credit_score", "geography", "gender"] + NUMERIC_AFTER_GENDER


def churn_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest extract, with the columns that the churn jobs read.

    They are found once, as encoders, features and splits all go over them.
    """
    extracts = load_customers(spark, source_dir)
    return checkpointed(latest_per_key(extracts.select("customer_id", "extracted_at", *FEATURE_SOURCE, "exited")))


def _levels(cur: DataFrame, col: str) -> list[str]:
    """The fitted levels of a categorical column (a handful of values) in code order."""
    return [r["level"] for r in feat.fit_levels(cur, col).orderBy("code").collect()]


class ChurnEncoding:
    """Levels of geography and gender fitted on current customers."""

    def __init__(self, geography: list[str], gender: list[str]):
        self.geography = geography
        self.gender = gender

    @classmethod
    def fit(cls, cur: DataFrame) -> "ChurnEncoding":
        return cls(_levels(cur, "geography"), _levels(cur, "gender"))

    def to_json(self) -> str:
        return json.dumps({"geography": self.geography, "gender": self.gender})

    @classmethod
    def from_json(cls, text: str) -> "ChurnEncoding":
        d = json.loads(text)
        return cls(d["geography"], d["gender"])

    def code(self, col: str, levels: list[str]):
        value = feat.normalised(col)
        expr = F.lit(None).cast("int")
        for i, lv in enumerate(levels):
            expr = F.when(value == F.lit(lv), F.lit(i)).otherwise(expr)
        return expr

    def features(self):
        parts = feat.indicator_columns("geography", self.geography[1:])
        parts += [F.col("credit_score").cast("double"), self.code("gender", self.gender).cast("double")]
        parts += [F.col(c).cast("double") for c in NUMERIC_AFTER_GENDER]
        return F.array(*parts)

    @property
    def width(self) -> int:
        return len(self.geography) - 1 + 2 + len(NUMERIC_AFTER_GENDER)


def feature_rows(rows: DataFrame, enc: ChurnEncoding, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """(keys, features, label) for rows with all ten source columns present and levels that ``enc`` knows."""
    usable = rows.where(~feat.missing_any(rows, FEATURE_SOURCE))
    usable = usable.where(feat.normalised("geography").isin(*enc.geography) & feat.normalised("gender").isin(*enc.gender))
    return usable.select(*keys, enc.features().alias("features"), F.col("exited").cast("int").alias("label"))


def churn_label_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = churn_customers(spark, source_dir)
    geo = feat.fit_levels(cur, "geography")
    gen = feat.fit_levels(cur, "gender")
    out = feat.label_encode(cur, "geography", geo, "geography_code")
    out = feat.label_encode(out, "gender", gen, "gender_code")
    return out.select("customer_id", "geography_code", "gender_code")


def churn_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = churn_customers(spark, source_dir)
    return feat.one_hot_long(cur, "customer_id", "geography", feat.fit_levels(cur, "geography"))


def churn_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = churn_customers(spark, source_dir)
    return feature_rows(cur, ChurnEncoding.fit(cur))


def _split_rows(spark, source_dir, seed):
    """Feature rows with their split, stored once per seed."""
    cur = churn_customers(spark, source_dir)
    enc = ChurnEncoding.fit(cur)
    base = output_dir(spark, source_dir, "churn", f"seed{seed}")
    write_text(spark, f"{base}/encoding.json", enc.to_json())
    rows = train_test_split(feature_rows(cur, enc), "customer_id", seed, 0.3)
    return write_table(rows, f"{base}/split"), enc, base


def churn_train_test_split(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    rows, _, _ = _split_rows(spark, source_dir, seed)
    return rows.select("customer_id", "split")


def _scaled(spark, source_dir, seed):
    rows, enc, base = _split_rows(spark, source_dir, seed)
    stats = feat.fit_scaler(rows.where(F.col("split") == "train"), "features", enc.width).first()
    scaler = {"mean": list(stats["mean"]), "std": list(stats["std"])}
    write_text(spark, f"{base}/scaler.json", json.dumps(scaler))
    scaled = rows.select(
        "customer_id", "split", feat.scale_expr("features", scaler["mean"], scaler["std"]).alias("scaled"), "label"
    )
    return scaled, enc, base


def churn_standard_scale(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    return _scaled(spark, source_dir, seed)[0]


def _fitted(spark, source_dir, seed, epochs):
    scaled, enc, base = _scaled(spark, source_dir, seed)
    layers = [enc.width] + LAYERS_HIDDEN
    # Saved epochs belong to the rows they were trained on; other rows start a new fit.
    rows = latest_version(spark, f"{base}/split").where(F.col("split") == "train")
    n, digest = rows.agg(F.count("*"), F.bit_xor(F.xxhash64("customer_id", "features", "label"))).first()
    params = network.fit(
        scaled.where(F.col("split") == "train"), "customer_id", "scaled", "label", layers,
        f"{base}/network_state_e{epochs}_{n}_{(digest or 0) % 2**64:016x}", epochs=epochs, batch=10, seed=seed,
    )
    weights = write_table(network.params_table(spark, params), f"{base}/weights_e{epochs}")
    return scaled, params, weights, base


def churn_network_fit(spark: SparkSession, source_dir: str, seed: int = 1, epochs: int = 100) -> DataFrame:
    return _fitted(spark, source_dir, seed, epochs)[2]


def _scores(spark, source_dir, seed, epochs):
    scaled, params, _, base = _fitted(spark, source_dir, seed, epochs)
    scored = network.with_probability(scaled, params, "scaled", "probability")
    scored = scored.select(
        "customer_id", "split", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"), "label"
    )
    return write_table(scored, f"{base}/scores_e{epochs}")


def churn_network_scores(spark: SparkSession, source_dir: str, seed: int = 1, epochs: int = 100) -> DataFrame:
    return _scores(spark, source_dir, seed, epochs).select("customer_id", "split", "probability", "predicted")


def churn_network_evaluation(spark: SparkSession, source_dir: str, seed: int = 1, epochs: int = 100) -> DataFrame:
    scores = _scores(spark, source_dir, seed, epochs)
    test = scores.where(F.col("split") == "test").withColumn("g", F.lit(0))
    counts = metrics.binary_counts(test, "g", "label", "predicted")
    n_train = scores.agg(F.count_if(F.col("split") == "train").alias("n_train"))

    # Both sides are single rows.
    return n_train.join(counts, how="inner").select(
        "n_train", F.col("rows").alias("n_test"), "tn", "fp", "fn", "tp", *metrics.rates()
    )


def churn_network_holdout_curves(spark: SparkSession, source_dir: str, seed: int = 1, epochs: int = 100) -> DataFrame:
    """Precision-recall and ROC points of the network's probabilities for the test customers.

    ``x`` and ``y`` are recall and precision, by ascending threshold, or false
    and true positive rate, by descending threshold.
    """
    scores = _scores(spark, source_dir, seed, epochs).where(F.col("split") == "test")
    test = scores.select(F.lit("roc").alias("curve"), "probability", "label")
    roc = metrics.roc_curve(test, "curve", "label", "probability").withColumnsRenamed({"fpr": "x", "tpr": "y"})
    pr = metrics.pr_curve(test.withColumn("curve", F.lit("pr")), "curve", "label", "probability")
    # The end point has no threshold and comes last.
    placed = pr.select("*", F.coalesce("threshold", F.lit(float("inf"))).alias("place"), F.lit(1).alias("one"))
    pr = running_totals(placed, "curve", "place", ["one"]).select(
        "curve", F.col("one_before").cast("int").alias("point"), "threshold", F.col("recall").alias("x"), F.col("precision").alias("y")
    )
    return pr.unionByName(roc.select(*pr.columns))


def fitted_model(spark: SparkSession, source_dir: str, seed: int = 1, epochs: int = 100) -> tuple[ChurnEncoding, dict, list[dict]]:
    """Encoding, scaler and network weights; they are trained only if the current customers have no saved fit."""
    _, params, _, base = _fitted(spark, source_dir, seed, epochs)
    encoding, scaler = (read_text(spark, f"{base}/{name}.json") for name in ("encoding", "scaler"))
    return ChurnEncoding.from_json(encoding), json.loads(scaler), params
