"""Default-risk model: learn the chance a loan defaults from what is known when it is applied for.

Finished loans (Closed or Defaulted) are labelled 1 for Defaulted. Features
come only from the application and the borrower master (never payments or
statuses, which would leak the outcome). A keyed draw puts a fifth of the loans
in a held-out test set, so the split is stable across runs and clusters.
Training and scoring are Spark ML stages that run on the executors; the fitted
pipeline is saved so new applications can be scored with the same stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.draws import keyed_uniform
from lendspark.functions.keys import once_per_key
from lendspark.rules import SEED

CATEGORICAL = ["loan_purpose", "customer_profile", "employment_type", "kyc_status", "gender"]
NUMERIC = [
    "requested_amount",
    "base_interest_rate",
    "course_duration_months",
    "cibil_score",
    "annual_income",
    "age_at_application",
    "application_year",
]
TEST_SHARE = 0.2


def application_features(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Application-time features of every loan (once per id) joined to its borrower (once per id)."""
    apps = once_per_key(
        loans.select(
            "loan_id", "customer_id", "requested_amount", "base_interest_rate", "application_date",
            "loan_purpose", "course_duration_months", "current_loan_status",
        ),
        "loan_id",
    )
    people = once_per_key(
        customers.select(
            "customer_id", "date_of_birth", "gender", "employment_type", "customer_profile", "kyc_status",
            "annual_income", "cibil_score",
        ),
        "customer_id",
    )
    joined = apps.join(people, "customer_id", "left")
    return joined.select(
        "loan_id",
        "current_loan_status",
        *CATEGORICAL,
        F.col("requested_amount").cast("double").alias("requested_amount"),
        F.col("base_interest_rate").cast("double").alias("base_interest_rate"),
        F.col("course_duration_months").cast("double").alias("course_duration_months"),
        F.col("cibil_score").cast("double").alias("cibil_score"),
        F.log1p(F.col("annual_income").cast("double")).alias("annual_income"),
        (F.datediff("application_date", "date_of_birth") / F.lit(365.25)).alias("age_at_application"),
        F.year("application_date").cast("double").alias("application_year"),
    )


def labelled_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Finished loans with ``label`` and a keyed ``is_test`` flag (u < 0.2 on tag ``split``)."""
    finished = features.where(F.col("current_loan_status").isin("Closed", "Defaulted"))
    return finished.withColumns(
        {
            "label": (F.col("current_loan_status") == "Defaulted").cast("int"),
            "is_test": keyed_uniform(F.col("loan_id"), "split", seed) < F.lit(TEST_SHARE),
        }
    )


def default_risk_pipeline() -> Pipeline:
    """Impute, encode, scale and fit a class-weighted logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed + encoded, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=50),
        ]
    )


def _with_class_weight(train: DataFrame) -> DataFrame:
    """Weight each class by the other's share so the rare defaults are not ignored."""
    share = train.select(F.avg("label").alias("p")).scalar()
    return train.withColumn("weight", F.when(F.col("label") == 1, F.lit(1.0) - share).otherwise(share))


def train_default_model(train: DataFrame) -> PipelineModel:
    """Fit the default-risk pipeline on labelled training loans."""
    return default_risk_pipeline().fit(_with_class_weight(train))


def score_defaults(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Default probability of each loan from a fitted pipeline."""
    scored = model.transform(loans.withColumn("weight", F.lit(1.0)))
    return scored.withColumn("default_probability", vector_to_array("probability")[1])


def default_risk_model(loans: DataFrame, customers: DataFrame, model_path: str, seed: int = SEED) -> DataFrame:
    """Train on the non-test finished loans, save the model at ``model_path``, and score the test loans."""
    data = labelled_split(application_features(loans, customers), seed)
    train_default_model(data.where(~F.col("is_test"))).write().overwrite().save(model_path)
    # The saved model, as a freshly fitted one holds its training session and can't always be sent to the executors.
    return score_defaults(PipelineModel.load(model_path), data.where(F.col("is_test"))).select("loan_id", "label", "default_probability")
