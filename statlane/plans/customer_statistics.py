"""Statistics jobs over the customer extracts: tests, fits, bins and samples."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.functions.splits import train_test_split
from statlane.operators import distributions as dist
from statlane.operators import inference, profile
from statlane.session import checkpointed, output_dir
from statlane.sources import samples
from statlane.sources.customers import current_customers, load_customers
from statlane.sources.versioned import latest_version_path, write_table


def age_cumulative_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.cumulative_frequency(dist.observed(load_customers(spark, source_dir), "age"), 10)


def age_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.histogram(dist.observed(load_customers(spark, source_dir), "age"), 100)


def credit_score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.histogram(dist.observed(load_customers(spark, source_dir), "credit_score"), 100)


def salary_histogram_auto(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.histogram_auto(dist.observed(load_customers(spark, source_dir), "estimated_salary"), 50)


def age_kde(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.gaussian_kde(dist.observed(load_customers(spark, source_dir), "age"), 200)


def distribution_densities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density curves of credit score and of the three default samples, to compare their shapes."""
    series = {"credit_score": dist.observed(load_customers(spark, source_dir), "credit_score")}
    for name, sample in (("exponential", sample_exponential), ("normal", sample_normal), ("uniform", sample_uniform)):
        series[name] = dist.observed(sample(spark, source_dir), "value")
    curves = [dist.gaussian_kde(values, 200).select(F.lit(name).alias("series"), "*") for name, values in series.items()]
    return reduce(DataFrame.unionByName, curves)


def salary_by_age_ci(spark: SparkSession, source_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    df = load_customers(spark, source_dir)
    rows = df.where(
        F.col("age").isNotNull() & F.col("estimated_salary").isNotNull() & ~F.isnan("estimated_salary")
    )
    out = dist.bootstrap_mean_ci(
        rows, "age", "estimated_salary", ["customer_id", "extracted_at", "line_no"], replicates, seed
    )
    return out.select("age", "rows", F.col("mean").alias("mean_salary"), "ci_low", "ci_high")


def pearson_age_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return inference.pearson(load_customers(spark, source_dir), "age", "credit_score")


def pearson_salary_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return inference.pearson(load_customers(spark, source_dir), "estimated_salary", "age")


def spearman_age_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return inference.spearman(load_customers(spark, source_dir), "age", "credit_score")


def chisquare_tenure_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return inference.chisquare_rows(load_customers(spark, source_dir), "tenure", "credit_score")


def _salary_age_pairs(spark, source_dir):
    return inference.complete_pairs(load_customers(spark, source_dir), "age", "estimated_salary")


def ols_salary_on_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return inference.ols_fit(_salary_age_pairs(spark, source_dir))


def _in_sample_errors(spark, source_dir):
    pairs = _salary_age_pairs(spark, source_dir)
    return inference.regression_errors(pairs, inference.ols_fit(pairs))


def salary_age_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    return _in_sample_errors(spark, source_dir).select("n", "mae")


def salary_age_mse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _in_sample_errors(spark, source_dir).select("n", "mse")


def salary_age_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _in_sample_errors(spark, source_dir).select("n", "r2")


def _salary_age_split(spark, source_dir, seed):
    """Current customers with age ``x`` and salary ``y``, split 70/30 and stored."""
    cur = current_customers(spark, source_dir)
    usable = cur.where(
        F.col("age").isNotNull() & F.col("estimated_salary").isNotNull() & ~F.isnan("estimated_salary")
    ).select("customer_id", F.col("age").cast("double").alias("x"), F.col("estimated_salary").alias("y"))
    return write_table(
        train_test_split(usable, "customer_id", seed, 0.3),
        output_dir(spark, source_dir, "salary_age_holdout", f"split_seed{seed}"),
    )


def salary_age_holdout_predictions(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    """Salary that the line fitted on the training customers predicts for each holdout customer.

    Training customers are listed without a prediction, so the table also documents the split.
    """
    split = _salary_age_split(spark, source_dir, seed)
    fit = inference.ols_fit(split.where(F.col("split") == "train")).select("slope", "intercept")
    predicted = F.when(F.col("split") == "test", F.col("intercept") + F.col("slope") * F.col("x"))
    # ``fit`` is a single row.
    return split.join(F.broadcast(fit), how="inner").select(
        "customer_id", "split", F.col("x").cast("int").alias("age"), F.col("y").alias("estimated_salary"),
        predicted.alias("predicted_salary"),
    )


def salary_age_holdout_regression(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    """How well does age predict salary? Fit on a seeded 70% of current customers, score the rest.

    The split is written out first and everything after it reads the
    stored split, so the reported numbers are fixed given that table.
    """
    split = _salary_age_split(spark, source_dir, seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fit = inference.ols_fit(train)
    errs = inference.regression_errors(test, fit)
    counts = split.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    # Three single-row tables side by side.
    return counts.join(fit.drop("n"), how="inner").join(errs.drop("n"), how="inner").select(
        "n_train", "n_test", "slope", "intercept", "mae", "r2"
    )


def sample_comparison(customers: DataFrame, sample: DataFrame, name: str) -> DataFrame:
    """Moments of every numeric customer column beside those of a drawn sample, one pass each."""
    from statlane.sources.customers import numeric_columns

    cols = ["column", "count", "mean", "std", "skew", "min", "max"]
    cust = profile.moments(customers, numeric_columns(customers)).select(F.lit("bank_customers").alias("source"), *cols)
    drawn = profile.moments(sample.select(F.col("value").alias(name)), [name]).select(F.lit("sample").alias("source"), *cols)
    return cust.unionByName(drawn)


def _sample(spark, source_dir, distribution, n, loc, scale, seed):
    """Store the draws and, beside them, their moments next to the customer columns'."""
    base = output_dir(spark, source_dir, "samples", f"{distribution}_n{n}_loc{loc}_scale{scale}_seed{seed}")
    stored = write_table(samples.draw(spark, distribution, n, loc, scale, seed), f"{base}/draws")
    write_table(sample_comparison(load_customers(spark, source_dir), stored, distribution), f"{base}/comparison")
    return stored


def sample_exponential(spark: SparkSession, source_dir: str, n: int = 10_000, loc: float = 0.0,
                       scale: float = 1.0, seed: int = 0) -> DataFrame:
    return _sample(spark, source_dir, "exponential", n, loc, scale, seed)


def sample_normal(spark: SparkSession, source_dir: str, n: int = 5_000, loc: float = 0.0,
                  scale: float = 1.0, seed: int = 0) -> DataFrame:
    return _sample(spark, source_dir, "normal", n, loc, scale, seed)


def sample_uniform(spark: SparkSession, source_dir: str, n: int = 1_000, loc: float = 0.0,
                   scale: float = 1.0, seed: int = 0) -> DataFrame:
    return _sample(spark, source_dir, "uniform", n, loc, scale, seed)


SAMPLE_PLAN = [("exponential", 10_000, 80), ("normal", 5_000, 100), ("uniform", 1_000, 100)]


def sample_histograms(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Draw the three reference samples, store them, and bin each stored sample.

    Beside each stored sample goes its comparison with the customer columns
    (see :func:`sample_comparison`).
    """
    out = []
    customers = load_customers(spark, source_dir)
    for name, n, bins in SAMPLE_PLAN:
        base = output_dir(spark, source_dir, "sample_histograms", f"{name}_seed{seed}")
        stored = write_table(samples.draw(spark, name, n, 0.0, 1.0, seed), f"{base}/draws")
        write_table(sample_comparison(customers, stored, name), f"{base}/comparison")
        hist = dist.histogram(stored.select(F.col("value").alias("x")), bins)
        out.append(hist.select(F.lit(name).alias("distribution"), "*"))
    result = out[0]
    for h in out[1:]:
        result = result.unionByName(h)
    return result


#: Customer columns whose shape is compared with the samples.
SHAPED_COLUMNS = ["credit_score", "age", "tenure", "balance", "num_products", "has_card", "is_active", "estimated_salary"]
#: Mean and deviation of the laws that the samples are drawn from.
LAWS = {"exponential": (1.0, 1.0), "normal": (0.0, 1.0), "uniform": (0.5, math.sqrt(1 / 12))}


def _standard_bin(z):
    """Bin 0..100 of a standardised value: a tenth wide around -5, -4.9, ..., 5; the outer ones hold all beyond."""
    return F.greatest(F.lit(0), F.least(F.lit(100), F.floor((z + 5.05) * 10))).cast("int")


def sample_customer_comparison(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Which law does each customer column resemble: its standardised values binned beside the three samples.

    A constant column is all 0; a column without values has no rows.
    """
    summary = profile.value_summary(load_customers(spark, source_dir), SHAPED_COLUMNS)
    facts = profile.summary_moments(summary, SHAPED_COLUMNS).where("count > 0").select(
        "column", "mean", F.col("count").alias("n"), (F.col("std") * F.sqrt((F.col("count") - 1) / F.col("count"))).alias("deviation")
    )
    facts = checkpointed(facts)  # one row for each column
    z = F.when(F.col("deviation") > 0, (F.col("value") - F.col("mean")) / F.col("deviation")).otherwise(0.0)
    found = summary.where("value IS NOT NULL").join(F.broadcast(facts), "column").groupBy("column", _standard_bin(z).alias("bin")).agg(
        F.sum("rows").alias("rows")
    )
    bins = spark.range(101).select(F.col("id").cast("int").alias("bin"))
    for name, n, _ in SAMPLE_PLAN:
        mean, deviation = LAWS[name]
        drawn = samples.draw(spark, name, n, 0.0, 1.0, seed).groupBy(_standard_bin((F.col("value") - mean) / deviation).alias("bin"))
        density = drawn.agg((F.count("*") / (0.1 * n)).alias(f"{name}_density"))
        bins = bins.join(density, "bin", "left").fillna(0.0, [f"{name}_density"])
    # 101 bins for each column.
    grid = facts.select("column", "n").join(F.broadcast(bins), how="inner")
    rows = F.coalesce("rows", F.lit(0))
    return grid.join(found, ["column", "bin"], "left").select(
        "column", "bin", ((F.col("bin") * 10 - 505) / 100).alias("bin_lower"), ((F.col("bin") * 10 - 495) / 100).alias("bin_upper"),
        rows.alias("rows"), (rows / (0.1 * F.col("n"))).alias("density"), *(f"{name}_density" for name in LAWS),
    )


def customer_statistics_run(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    """The statistics job end to end, each step's table written to shared storage.

    Profiles the customer table, tests the age/credit and salary/age
    correlations, checks tenure against credit score, bins age, credit score
    and salary, estimates the age density, draws and bins the reference
    samples, and regresses salary on age in sample and on a holdout.  Returns
    one row per step: its name, where its table was written and its row count.
    """
    base = output_dir(spark, source_dir, "customer_statistics_run", f"seed{seed}")
    from statlane.plans import customer_profile

    steps = [
        ("profile", customer_profile.customer_profile_report),
        ("describe", customer_profile.customer_describe),
        ("table_info", customer_profile.table_info),
        ("quality_check", customer_profile.customer_quality_check),
        ("pearson_age_credit", pearson_age_credit),
        ("pearson_salary_age", pearson_salary_age),
        ("spearman_age_credit", spearman_age_credit),
        ("chisquare_tenure_credit", chisquare_tenure_credit),
        ("age_histogram", age_histogram),
        ("credit_score_histogram", credit_score_histogram),
        ("salary_histogram_auto", salary_histogram_auto),
        ("age_cumulative_frequency", age_cumulative_frequency),
        ("age_kde", age_kde),
        ("sample_histograms", sample_histograms),
        ("ols_salary_on_age", ols_salary_on_age),
        ("salary_age_r2", salary_age_r2),
        ("salary_age_holdout_regression", lambda s, d: salary_age_holdout_regression(s, d, seed)),
    ]
    manifest = []
    for name, job in steps:
        path = f"{base}/{name}"
        stored = write_table(job(spark, source_dir), path)
        manifest.append((name, latest_version_path(spark, path), stored.count()))
    # One row per step of the fixed list above.
    return spark.createDataFrame(manifest, "step string, path string, rows bigint")
