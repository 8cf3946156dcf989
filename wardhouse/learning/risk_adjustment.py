"""Compare provider readmission rates after adjusting for case mix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.numbers import coalesce_zero, share
from wardhouse.learning.linear import ESTIMATE, LinearModel
from wardhouse.learning.predictions import (
    case_mix_numeric_features,
    stays_with_case_mix,
)
from wardhouse.model.table import Table
from wardhouse.plans.publishing import checked_draft, open_load
from wardhouse.sources.reader import SourceLike
from wardhouse.sources.scratch import materialize

PROVIDER_OUTCOMES = Table(
    "provider_readmission_outcomes",
    "Observed against expected readmissions per provider.",
)

# The two-sided 99.8% control limit that funnel plots use to flag outliers.
OUTLIER_Z_THRESHOLD = 3.09


def risk_adjusted_provider_readmission(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    min_stays: int = 25,
) -> DataFrame:
    """Compare each provider's observed and case-mix expected readmissions, and flag outliers.

    Expected counts come from a model of age, gender, diagnoses and prior visits. It excludes
    factors the provider controls, such as procedures and length of stay. Only stays whose
    30-day readmission window has closed are included.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    model = LinearModel(
        "case_mix", True, case_mix_numeric_features(), ("gender", "main_diagnosis")
    )
    risk = F.col(ESTIMATE)
    with checked_draft(warehouse) as draft:
        stays = materialize(
            stays_with_case_mix(tables, as_of).filter(F.isnotnull("readmitted"))
        )
        model.fit(draft, stays, F.col("readmitted"))
        provider_totals = (
            model.score(draft, stays)
            .groupBy("provider_id")
            .agg(
                F.count("*").alias("stays"),
                F.count_if("readmitted").alias("readmitted"),
                F.sum(risk).alias("expected"),
                F.sum(risk * (1 - risk)).alias("variance"),
            )
        )
        providers = tables["providers"].select("provider_id", "specialty_id")
        outcomes = materialize(providers.join(provider_totals, "provider_id"))
        draft.replace(PROVIDER_OUTCOMES, compare_with_expected(outcomes, min_stays))
    return draft[PROVIDER_OUTCOMES.name]


def compare_with_expected(outcomes: DataFrame, min_stays: int) -> DataFrame:
    """Score and classify providers from ``stays``, ``readmitted``, ``expected`` and ``variance``.

    ``z_score`` is corrected for overdispersion across providers, estimated from winsorized
    scores so that outliers are not masked by inflating it (Spiegelhalter, "Handling
    over-dispersion of performance indicators", 2005). ``adjusted_rate`` is the expected rate for
    the average case mix, shrunk toward the overall rate for providers with little data.
    """
    residual = F.col("readmitted") - F.col("expected")
    variance = F.col("variance")
    z_score = coalesce_zero(F.try_divide(residual, F.sqrt(variance)))
    overall_rate, dispersion, effect_variance = outcomes.agg(
        coalesce_zero(F.sum("readmitted") / F.sum("stays")),
        F.greatest(
            F.avg(F.least(z_score**2, F.lit(OUTLIER_Z_THRESHOLD**2))), F.lit(1.0)
        ),
        F.greatest(F.try_divide(F.sum(z_score**2 - 1), F.sum(variance)), F.lit(0.0)),
    ).first()
    odds_ratio = F.exp(effect_variance * residual / (1 + effect_variance * variance))
    verdict = (
        F.when(F.col("stays") < min_stays, "too_few_stays")
        .when(F.col("z_score") > OUTLIER_Z_THRESHOLD, "higher")
        .when(F.col("z_score") < -OUTLIER_Z_THRESHOLD, "lower")
        .otherwise("as_expected")
    )
    return (
        outcomes.withColumns(
            {
                "observed_rate": share("readmitted", "stays"),
                "observed_to_expected": share("readmitted", "expected"),
                "adjusted_rate": overall_rate
                * odds_ratio
                / (1 + overall_rate * (odds_ratio - 1)),
                "z_score": z_score / dispersion**0.5,
            }
        )
        .withColumn("verdict", verdict)
        .drop("variance")
    )
