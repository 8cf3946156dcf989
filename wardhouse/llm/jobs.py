"""Jobs that run the operators on a corpus directory with one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import quality
from wardhouse.llm.decontamination import find_benchmark_items
from wardhouse.llm.jaccard_join import jaccard_components
from wardhouse.llm.lattice import Vocabulary
from wardhouse.llm.line_dedup import dedup_lines
from wardhouse.llm.lm_scoring import score_documents
from wardhouse.llm.packing import pack_documents
from wardhouse.llm.pii import replace_personal_data

# Files in ``TOKENIZER_DIR``, and the end-of-document token id used for packing.
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 0
SCORING_VOCABULARY = "piece_bpe_32k.model"

# Spark redacts this setting from its logs because the name contains "secret".
PII_KEY_SETTING = "spark.wardhouse.pii.secret"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, reproducible in any tool. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pseudonymized_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key in :data:`PII_KEY_SETTING`."""
    key = spark.conf.get(PII_KEY_SETTING, "").encode()
    replaced = replace_personal_data(
        read_table(spark, corpus_dir, "documents"), key or None
    )
    return replaced.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    packed = pack_documents(
        read_table(spark, corpus_dir, "documents"), PACKING_TOKENIZER, END_ID
    )
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def documents_without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(read_table(spark, corpus_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    return jaccard_components(docs, shingle_words=4, similarity=0.85)


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out one seventh of the documents from training."""
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    vocabulary = Vocabulary.from_sentencepiece(SCORING_VOCABULARY)
    return score_documents(docs, vocabulary, training=~F.col("held_out"))


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag contaminated documents and list the matching benchmark items with edit distances."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score document quality with a classifier, holding out one fifth of the labels."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    model = quality.fit_quality_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )
