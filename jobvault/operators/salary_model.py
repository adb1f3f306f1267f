"""Estimate the salary figure of vacancies posted without one, from what they do carry.

One row per vacancy: its latest stage row (by load day). The target is the
reports' figure ``from + to / 2`` (a missing bound read as 0), learned on a log
scale. Features are the title's words, role, grade, experience label, area,
employer and currency, all hashed to a fixed width, so neither the driver nor the
model grows with the number of employers. A vacancy without a salary names no
currency either: it is estimated in the currency of most offers. Check the error
within that currency before relying on single estimates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.functions import rules

CATEGORIES = ["type", "grade", "experience_name", "area_name", "employer_key", "salary_currency"]


def vacancy_rows(stage: DataFrame) -> DataFrame:
    """The latest stage row of every vacancy, with role, grade, and the figure if it has a salary."""
    latest = stage.groupBy("id").agg(F.max_by(F.struct(*[c for c in stage.columns if c != "id"]), F.col("load_day")).alias("r"))
    v = latest.select("id", "r.*")
    has = F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull()
    return v.select(
        "id",
        F.coalesce(F.col("vacancy_name"), F.lit("")).alias("title"),
        F.coalesce(rules.classify_type(F.col("vacancy_name")), F.lit("none")).alias("type"),
        F.coalesce(rules.classify_grade(F.col("vacancy_name")), F.lit("none")).alias("grade"),
        F.coalesce(F.col("experience_name"), F.lit("none")).alias("experience_name"),
        F.coalesce(F.col("area_name"), F.lit("none")).alias("area_name"),
        F.coalesce(F.col("employer_id").cast("string"), F.lit("hidden")).alias("employer_key"),
        F.coalesce(F.col("salary_currency"), F.lit("none")).alias("salary_currency"),
        F.when(has, rules.salary_value(F.col("salary_from"), F.col("salary_to")).cast("double")).alias("value"),
    )


def pipeline(num_features: int = 1 << 14) -> Pipeline:
    labels = FeatureHasher(inputCols=CATEGORIES, outputCol="labels_v", numFeatures=num_features)
    tok = RegexTokenizer(inputCol="title", outputCol="words", pattern="\\W+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="title_v", numFeatures=num_features)
    asm = VectorAssembler(inputCols=["title_v", "labels_v"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[labels, tok, tf, asm, lr])


def training_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("value") > 0).withColumn("label", F.log1p(F.col("value")))


def fit(rows: DataFrame) -> PipelineModel:
    return pipeline().fit(training_rows(rows))


def main_currency(rows: DataFrame) -> str | None:
    """The currency of most offers, the first by name if several have as many."""
    counts = rows.where("value > 0").groupBy("salary_currency").agg(F.count("*").alias("n"))
    top = counts.orderBy(F.desc("n"), "salary_currency").first()
    return top and top["salary_currency"]


def estimate_missing(stage: DataFrame) -> DataFrame:
    """Vacancies without a salary, with the estimated figure and its currency."""
    rows = vacancy_rows(stage)
    model = fit(rows)
    missing = rows.where(F.col("value").isNull()).withColumn("salary_currency", F.lit(main_currency(rows)))
    scored = model.transform(missing)
    return scored.select(
        "id",
        "type",
        "grade",
        "experience_name",
        "area_name",
        F.expm1(F.col("prediction")).alias("estimate"),
        F.col("salary_currency").alias("currency"),
    )


def held_out_error(stage: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """RMSE on the log scale of the model and of the mean, on vacancies held out by id hash."""
    rows = training_rows(vacancy_rows(stage))
    bucket = F.abs(F.xxhash64(F.col("id"), F.lit(seed))) % 1000
    train = rows.where(bucket >= int(test_share * 1000))
    test = rows.where(bucket < int(test_share * 1000))
    model = pipeline().fit(train)
    mean = train.agg(F.avg("label")).scalar()
    scored = model.transform(test)
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(mean - F.col("label"), 2))).alias("mean_rmse"),
        F.count(F.lit(1)).alias("test_rows"),
    )
