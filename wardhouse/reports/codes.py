"""Diagnosis and procedure co-occurrence reports."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.defaults import TOP_PAIRS
from wardhouse.functions.numbers import coalesce_zero, share
from wardhouse.operators.frames import union_all
from wardhouse.operators.itemsets import frequent_itemsets
from wardhouse.operators.joins import semi_join, lookup
from wardhouse.operators.pairs import build_baskets, count_pairs
from wardhouse.reports.common import code_links, with_specialty_name
from wardhouse.sources.reader import SourceLike, open_source
from wardhouse.sources.scratch import materialize

COUNT = "encounter_count"


def top_pairs_per_specialty(
    spark: SparkSession, source: SourceLike, top: int = TOP_PAIRS
) -> DataFrame:
    """Return the most frequent diagnosis-procedure code pairs for each specialty."""
    tables = open_source(spark, source)
    diagnoses, procedures = code_links(tables)
    diagnoses = diagnoses.join(tables["diagnosis_codes"], "diagnosis_id")
    procedures = procedures.join(tables["procedure_codes"], "procedure_id")
    baskets = build_baskets(
        diagnoses.select("encounter_id", "icd10_code"),
        procedures.select("encounter_id", "cpt_code"),
        "encounter_id",
    )
    specialties = with_specialty_name(tables["encounters"], tables).select(
        "encounter_id", "specialty_name"
    )
    # Spark pushes the top-N filter below the shuffle, so only each task's top rows are shuffled.
    window = Window.partitionBy("specialty_name").orderBy(
        F.desc(COUNT), "icd10_code", "cpt_code"
    )
    return (
        count_pairs(
            baskets.join(specialties.dropna(), "encounter_id"), "encounter_id", COUNT
        )
        .withColumn("position", F.row_number().over(window))
        .filter(F.col("position") <= top)
        .select("specialty_name", "position", "icd10_code", "cpt_code", COUNT)
    )


def diagnosis_procedure_lift(
    spark: SparkSession, source: SourceLike, min_encounters: int = 5
) -> DataFrame:
    """Compute confidence and lift for diagnosis-to-procedure association rules.

    The population is all encounters with at least one diagnosis and one procedure.
    """
    baskets = build_baskets(*code_links(open_source(spark, source)), "encounter_id")
    # A null item is a wildcard, so one aggregation also yields both marginals and the grand total.
    with_wildcard = baskets.withColumns(
        {
            name: F.concat(name, F.array(F.lit(None)))
            for name in ("diagnosis_id", "procedure_id")
        }
    )
    counts = materialize(
        count_pairs(with_wildcard, "encounter_id", COUNT).filter(
            F.col(COUNT) >= min_encounters
        )
    )

    def get_marginal_counts(code_type: str, other_type: str) -> DataFrame:
        totals = counts.filter(F.isnull(f"{other_type}_id")).select(
            f"{code_type}_id", COUNT
        )
        return totals.withColumnRenamed(COUNT, f"{code_type}_encounters")

    total_encounters = counts.agg(F.max(COUNT)).scalar()
    confidence = share(COUNT, "diagnosis_encounters")
    return (
        counts.join(get_marginal_counts("diagnosis", "procedure"), "diagnosis_id")
        .join(get_marginal_counts("procedure", "diagnosis"), "procedure_id")
        .select(
            "diagnosis_id",
            "procedure_id",
            COUNT,
            "diagnosis_encounters",
            "procedure_encounters",
            confidence.alias("confidence"),
            (confidence / (F.col("procedure_encounters") / total_encounters)).alias(
                "lift"
            ),
        )
    )


def approx_frequent_pairs(
    spark: SparkSession, source: SourceLike, min_share: float = 0.0005
) -> DataFrame:
    """Find the pairs that make up at least ``min_share`` of all pairs, using Apriori pruning.

    A pair is never more frequent than either of its codes, and at most ``1 / min_share`` codes
    of each type meet the threshold. Only pairs of those codes are counted, so the number of
    counters is bounded, as in a sketch, but ``approx_count`` is exact.
    """
    diagnoses, procedures = code_links(open_source(spark, source))
    code_counts = materialize(
        build_baskets(diagnoses, procedures, "encounter_id")
        .select(
            F.size("diagnosis_id").alias("diagnoses"),
            F.size("procedure_id").alias("procedures"),
            F.posexplode(F.concat("diagnosis_id", "procedure_id")).alias(
                "position", "code_id"
            ),
        )
        .groupBy(
            (F.col("position") < F.col("diagnoses")).alias("is_diagnosis"), "code_id"
        )
        .agg(F.count("*").alias(COUNT), F.sum("procedures").alias("pairs"))
    )
    (total_pairs,) = (
        code_counts.filter("is_diagnosis").agg(coalesce_zero(F.sum("pairs"))).first()
    )
    threshold = _min_count_for_share(min_share, total_pairs)

    def filter_frequent(links: DataFrame, is_diagnosis: bool) -> DataFrame:
        frequent_codes = code_counts.filter(
            (F.col("is_diagnosis") == is_diagnosis) & (F.col(COUNT) >= threshold)
        )
        return semi_join(
            links, frequent_codes.select(F.col("code_id").alias(links.columns[1]))
        )

    candidates = build_baskets(
        filter_frequent(diagnoses, True),
        filter_frequent(procedures, False),
        "encounter_id",
    )
    return (
        count_pairs(candidates, "encounter_id", "approx_count")
        .filter(F.col("approx_count") >= threshold)
        .withColumn("total_pairs", F.lit(total_pairs).cast("long"))
    )


def frequent_code_sets(
    spark: SparkSession,
    source: SourceLike,
    min_encounters: int = 5,
    min_share: float = 0.001,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more diagnosis or procedure codes.

    An itemset must occur in at least ``min_encounters`` encounters and in at least ``min_share``
    of the encounters that have any code.
    """
    code_cols = ["is_diagnosis", "code_id"]
    links = materialize(
        tagged_links(*code_links(open_source(spark, source))).distinct()
    )
    coded_encounter_count = links.select("encounter_id").distinct().count()
    min_support = max(
        min_encounters, _min_count_for_share(min_share, coded_encounter_count)
    )
    # Materialize the nondeterministic item ids before use so that task retries cannot change them.
    items = materialize(
        links.groupBy(*code_cols)
        .count()
        .filter(F.col("count") >= min_support)
        .select(*code_cols, F.monotonically_increasing_id().alias("item"))
    )
    # Only frequent items are collected, so basket size is at most the link count / min_support.
    baskets = (
        lookup(links, items, code_cols)
        .groupBy("encounter_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )

    def collect_code_ids(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("code_id"))))

    return (
        frequent_itemsets(baskets.select("items"), min_support, max_size)
        .withColumn("item", F.explode("items"))
        .join(items, "item")
        .groupBy("items", F.col("support").alias(COUNT))
        .agg(
            collect_code_ids(F.col("is_diagnosis")).alias("diagnosis_ids"),
            collect_code_ids(~F.col("is_diagnosis")).alias("procedure_ids"),
        )
        .select("diagnosis_ids", "procedure_ids", COUNT)
    )


def tagged_links(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Union diagnosis and procedure (encounter, code id) links, adding an ``is_diagnosis`` flag."""
    return union_all(
        links.toDF("encounter_id", "code_id").withColumn(
            "is_diagnosis", F.lit(is_diagnosis)
        )
        for links, is_diagnosis in ((diagnoses, True), (procedures, False))
    )


def _min_count_for_share(fraction: float, total: int) -> int:
    """Return ``ceil(fraction * total)`` without floating-point error."""
    return math.ceil(Fraction(str(fraction)) * total)
