"""Evaluation metrics, published as a single-row table with each model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.model.table import Table

_RISK_BINS = 10_000


def evaluation_table(model_name: str) -> Table:
    """Return the table definition for a model's evaluation metrics."""
    return Table(
        f"{model_name}_evaluation", f"Held-out accuracy of the {model_name} model."
    )


def compute_risk_metrics(predictions_df: DataFrame, label_col: str) -> DataFrame:
    """Compute ROC AUC, Brier score and calibration of ``risk`` for rows with a non-null label.

    Risk scores are first grouped into a fixed number of bins, so only the bins need sorting.
    """
    label = F.col(label_col).cast("double")
    positives = F.col("positives")
    negatives = F.col("rows") - F.col("positives")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    return (
        predictions_df.filter(F.isnotnull(label_col))
        .groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("level"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(label).alias("positives"),
            F.sum("risk").alias("risk"),
            F.sum((F.col("risk") - label) ** 2).alias("squared_error"),
        )
        .withColumn("wins", positives * negatives_below)
        .agg(
            F.sum("rows").alias("evaluated_rows"),
            F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            ),
            (F.sum("squared_error") / F.sum("rows")).alias("brier_score"),
            (F.sum("risk") / F.sum("rows")).alias("mean_risk"),
            (F.sum(positives) / F.sum("rows")).alias("outcome_share"),
        )
    )


def compute_error_metrics(
    predictions_df: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a baseline."""
    return predictions_df.agg(
        F.count(label_col).alias("evaluated_rows"),
        F.avg(F.abs(F.col(label_col) - F.col(prediction_col))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col(label_col) - baseline)).alias("baseline_error"),
    )
