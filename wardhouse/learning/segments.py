"""Cluster patients into segments by healthcare utilization."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model.table import Table
from wardhouse.plans.publishing import open_load
from wardhouse.reports.patients import utilization_per_patient
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import SourceLike
from wardhouse.sources.scratch import materialize

SEGMENTS = Table(
    "patient_segments",
    "Each segment's size, its centre in standardized logarithms, and its plain means.",
)

_UTILIZATION_COLUMNS = (
    "encounter_count",
    "inpatient_count",
    "er_count",
    "allowed_amount",
)


def segment_patients(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    segments: int = 6,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Assign each patient a k-means segment by visits and cost, and publish a segment summary.

    All four features are heavy-tailed, so they are log-transformed and standardized first.
    K-means can converge to a poor local optimum, so it runs once per seed and the best fit is kept.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    utilization = materialize(
        utilization_per_patient(tables)
        .withColumn("allowed_amount", F.greatest("total_allowed_amount", F.lit(0)))
        .select("patient_id", *_UTILIZATION_COLUMNS)
    )
    feature_cols = [f"centre_{name}" for name in _UTILIZATION_COLUMNS]
    features = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        _standardize_features(utilization)
    )
    if utilization.isEmpty():
        clustered = features.withColumn("segment", F.lit(0))
    else:
        fit_tasks = [
            partial(
                KMeans(k=segments, seed=seed, tol=1e-2, predictionCol="segment").fit,
                features,
            )
            for seed in seeds
        ]
        best_model = min(
            run_concurrently(spark, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        clustered = best_model.transform(features)
    summary = clustered.groupBy("segment").agg(
        F.count("*").alias("patients"),
        *(F.avg(name).alias(name) for name in feature_cols),
        *(
            F.avg(name).cast("double").alias(f"mean_{name}")
            for name in _UTILIZATION_COLUMNS
        ),
    )
    warehouse.publish_table(SEGMENTS, summary)
    return clustered.select(*utilization.columns, "segment")


def _standardize_features(df: DataFrame) -> DataFrame:
    """Add each feature's logarithm scaled to mean 0 and variance 1, or 0 if it is constant."""
    log_exprs = {f"centre_{name}": F.log1p(name) for name in _UTILIZATION_COLUMNS}
    moments = df.agg(
        *(F.struct(F.avg(expr), F.stddev_pop(expr)) for expr in log_exprs.values())
    ).first()
    return df.withColumns(
        {
            name: (expr - mean) / stddev if stddev else F.lit(0.0)
            for (name, expr), (mean, stddev) in zip(log_exprs.items(), moments)
        }
    )
