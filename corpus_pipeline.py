"""Pipeline that turns raw documents into packed training sequences.

``python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR`` runs all stages. The corpus directory contains
``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Each stage takes the session,
the previous stage's output, and that directory. All but the last preserve their input columns.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.decontamination import decontaminate, with_long_lines
from wardhouse.llm.frames import SMALL_BATCH_CONF, unique_column_name, session_settings
from wardhouse.llm.jaccard_join import drop_near_duplicates
from wardhouse.llm.jobs import END_ID, PACKING_TOKENIZER, read_table
from wardhouse.llm.line_dedup import dedup_lines, is_blank
from wardhouse.llm.packing import pack_documents
from wardhouse.llm.quality import fit_quality_model
from wardhouse.session import build_session
from wardhouse.sources.scratch import iterate

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Apply ``SMALL_BATCH_CONF`` to the session before running a stage.

    The settings are not restored, because the stage's result is evaluated lazily after it returns.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SMALL_BATCH_CONF.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


@_with_small_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result.

    Text that was already null or blank is unchanged. Rows with the same id and text get
    the same result.
    """
    removed_lines_col = unique_column_name(docs, "removed_lines")
    became_blank = (F.size(removed_lines_col) > 0) & is_blank("text")
    deduped_df = dedup_lines(docs, column=removed_lines_col).filter(~became_blank)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn("n_chars", length)
    return deduped_df.drop(removed_lines_col)


@_with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents that share 80% of their five-word shingles.

    Documents with no words are all kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


@_with_small_batches
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Line deduplication may have removed part of a quoted item, so matching one of its long lines
    is enough.
    """
    return decontaminate(docs, with_long_lines(read_table(spark, sf_dir, "benchmark")))


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack it into sequences. Null text yields only the end token."""
    return pack_documents(docs, PACKING_TOKENIZER, END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each result as Parquet to the shared directory."""
    pending_stages = [stage for _, stage in STAGES]

    def run_next_stage(docs: DataFrame) -> DataFrame:
        return pending_stages.pop(0)(spark, docs, sf_dir)

    with session_settings(spark, SMALL_BATCH_CONF):
        first_stage_df = run_next_stage(read_table(spark, sf_dir, "documents"))
        return iterate(
            first_stage_df, run_next_stage, until=lambda _: not pending_stages
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir", help="a new Parquet folder")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir).write.parquet(options.output_dir)
