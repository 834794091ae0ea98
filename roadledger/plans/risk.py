"""A model that scores each report's risk of a death.

Features are what is known about the accident itself: hour of day, day of
week, district, posted speed limit, weather, road surface and accident type.
The label is whether the report's people include a death (from the people
rows, not the report's own flag). Deaths are rare, so classes are weighted
to balance them. Training is Spark ML's distributed logistic regression over
one-hot encoded codes; scoring is a map-only pass, so both scale with the
report table. Unknown codes at scoring time get their own bucket rather than
failing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.timestamps import iso_day_of_week
from roadledger.plans.breakdowns import report_outcomes
from roadledger.plans.warehouse import Warehouse
from roadledger.session import checkpoint_root

CATEGORICAL = ("hora", "dia_semana", "cod_regional", "cod_tempo", "cod_pavimento", "tipo_acidente")
NUMERIC = ("velocidade", "velocidade_ausente")


def risk_features(reports: DataFrame, casualties: DataFrame) -> DataFrame:
    """One row per report: label ``obito`` (0/1) and the accident's features as model inputs."""
    rows = report_outcomes(
        reports,
        casualties,
        ["data_hora_boletim", "velocidade_permitida", "cod_regional", "cod_tempo", "cod_pavimento", "tipo_acidente"],
    )

    def code(c):
        return F.coalesce(c.cast("string"), F.lit("NA"))

    return rows.select(
        "numero_boletim",
        (F.col("obitos") >= 1).cast("double").alias("obito"),
        code(F.hour("data_hora_boletim")).alias("hora"),
        code(iso_day_of_week("data_hora_boletim")).alias("dia_semana"),
        code(F.col("cod_regional")).alias("cod_regional"),
        code(F.col("cod_tempo")).alias("cod_tempo"),
        code(F.col("cod_pavimento")).alias("cod_pavimento"),
        code(F.col("tipo_acidente")).alias("tipo_acidente"),
        F.coalesce(F.col("velocidade_permitida").cast("double"), F.lit(0.0)).alias("velocidade"),
        F.col("velocidade_permitida").isNull().cast("double").alias("velocidade_ausente"),
    )


def with_class_weights(features: DataFrame) -> DataFrame:
    """Adds ``peso`` so that deaths and non-deaths weigh the same in total."""
    stats = features.agg(F.count(F.lit(1)).alias("n"), F.sum("obito").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0.0
    if pos == 0 or pos == n:
        return features.withColumn("peso", F.lit(1.0))
    w_pos, w_neg = n / (2.0 * pos), n / (2.0 * (n - pos))
    return features.withColumn("peso", F.when(F.col("obito") == 1.0, w_pos).otherwise(w_neg))


def risk_estimator(max_iter: int = 100, reg: float = 0.01) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    onehot = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(inputCols=[*onehot, *NUMERIC], outputCol="atributos"),
            LogisticRegression(
                featuresCol="atributos", labelCol="obito", weightCol="peso", maxIter=max_iter, regParam=reg
            ),
        ]
    )


def train_risk_model(features: DataFrame, max_iter: int = 100, reg: float = 0.01) -> PipelineModel:
    return risk_estimator(max_iter, reg).fit(with_class_weights(features))


def score_reports(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(numero_boletim, obito, risco): the model's probability that the report records a death."""
    scored = model.transform(features)
    return scored.select(
        "numero_boletim",
        F.col("obito").cast("int").alias("obito"),
        vector_to_array("probability")[1].alias("risco"),
    )


def held_out_risks(features: DataFrame) -> DataFrame:
    """The risk of every report, from a model trained on the other half of the reports."""
    half = F.pmod(F.xxhash64("numero_boletim"), F.lit(2))
    parts = [features.filter(half == i) for i in (0, 1)]
    return score_reports(train_risk_model(parts[1]), parts[0]).union(score_reports(train_risk_model(parts[0]), parts[1]))


def fatality_risk_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each report's risk of a death, scored by a model that has not seen the report."""
    wh = Warehouse.from_raw(spark, raw_dir)
    checkpoint_root(spark)
    return held_out_risks(risk_features(wh.boletins, wh.casualties).checkpoint())
