"""Score documents by their marginal probability under a subword unigram model.

A document's *tokens* are its words (split on ASCII whitespace, with A-Z lowercased) followed by an
end-of-text token. Pieces never cross word boundaries, so a document's lattice is the concatenation
of its word lattices, and each distinct word is scored only once (:mod:`wardhouse.llm.lattice`).

The word table grows with the corpus, so it stays distributed. A fixed number of the most frequent
words are broadcast, which resolves most tokens map-side and removes hot keys from the join on the
remaining words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import coalesce_zero
from wardhouse.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    rebatch_by_bytes,
    hash_strings,
    split_words,
    segment_sums,
)
from wardhouse.llm.frames import broadcast, apply_text_udf, text_or_empty, working_space
from wardhouse.llm.lattice import Lattice, Vocabulary
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize

FITTING_PASSES = 2
MAX_COMMON_WORDS = 1 << 18

_COUNTING_BYTES = 1 << 22
_LATTICE_BYTES = 1 << 17

# Per-word statistics that are summed for each document.
_WORD_STAT_COLUMNS = ("known", "log_count", "log_probability")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training: Column | None = None,
    fitting_passes: int = FITTING_PASSES,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace each document's ``text`` with language model score columns.

    ``score`` is the log10 probability of the tokens, marginalized over all segmentations. The
    vocabulary's pieces are fixed, but their scores are first fitted on the rows matching
    ``training`` (all rows by default) with ``fitting_passes`` iterations of
    expectation-maximization. Pass 0 to skip fitting.

    ``base_score`` is an add-one smoothed baseline: the sum over tokens of
    ``log10((c + 1) / (N + V + 1))``, where ``c`` is the token's training count, ``N`` is the total
    number of training tokens and ``V`` is the number of distinct ones. ``train_tokens`` is ``N``,
    ``n_tokens`` is the document's token count, and ``n_known`` counts its tokens seen in training.

    Null or empty text has only the end-of-text token. Rows where ``training`` is null are excluded
    from training. If there are no training tokens, the vocabulary's original scores are used.
    Duplicate rows are counted and scored separately. Texts and words are never truncated. All other
    columns pass through.
    """
    spark = docs.sparkSession
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    with working_space(spark) as persist:
        word_counts = materialize(
            docs.select(text_or_empty().alias("text"), is_training.alias("training"))
            .mapInArrow(_count_tokens, "text string, trained long, seen long")
            .groupBy("text")
            .agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
        )
        train_words = word_counts.where(F.col("trained") > 0).select("text", "trained")
        num_train_tokens, num_distinct = train_words.agg(
            coalesce_zero(F.sum("trained")), F.count("*")
        ).first()
        for _ in range(fitting_passes if num_train_tokens else 0):
            vocabulary = vocabulary.reweighted(
                _expected_counts(train_words, vocabulary)
            )
        word_stats = materialize(
            word_counts.mapInArrow(
                partial(_compute_word_stats, broadcast(spark, vocabulary)),
                "word long, seen long, known double, log_count double, log_probability double",
            )
        )
        doc_stats = _aggregate_word_stats(docs, word_stats, common_words)
        scores = {
            "n_tokens": F.col("tokens"),
            "n_known": F.col("known").cast("long"),
            "train_tokens": F.lit(num_train_tokens).cast("long"),
            "base_score": F.col("log_count")
            - F.col("tokens") * F.log10(F.lit(num_train_tokens + num_distinct + 1)),
            "score": F.col("log_probability"),
        }
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in docs.drop("text", *scores).columns
        ]
        return persist(
            doc_stats.select(
                *passthrough_cols,
                *(value.alias(name) for name, value in scores.items()),
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct tokens, token IDs and per-text offsets. End-of-text is the empty string."""
    words, token_ids, offsets = split_words(texts)
    return (
        pa.concat_arrays([words, pa.array([""], words.type)]),
        np.insert(token_ids, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _COUNTING_BYTES):
        words, token_ids, offsets = _tokenize(batch["text"])
        is_training = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        train_counts = np.bincount(token_ids[is_training], minlength=len(words))
        yield pa.record_batch(
            {"text": words, "trained": train_counts, "seen": np.bincount(token_ids)}
        )


def _expected_counts(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    broadcast_vocab = broadcast(words.sparkSession, vocabulary)
    vocab_size = len(vocabulary.pieces)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for batch in rebatch_by_bytes(batches, _LATTICE_BYTES):
            lattice = Lattice(broadcast_vocab.value, batch["text"])
            counts += lattice.expected_counts(batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        words.mapInArrow(compute_partition_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(piece_ids, counts, vocab_size)


def _compute_word_stats(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _LATTICE_BYTES):
        train_counts = batch["trained"].to_numpy()
        lattice = Lattice(vocabulary.value, batch["text"])
        yield pa.record_batch(
            {
                "word": hash_strings(batch["text"]).view(np.int64),
                "seen": batch["seen"],
                "known": (train_counts > 0).astype(float),
                "log_count": np.log10(train_counts + 1),
                "log_probability": lattice.log_probabilities() / np.log(10),
            }
        )


def _aggregate_word_stats(
    docs: DataFrame, word_stats: DataFrame, common_words: int
) -> DataFrame:
    """Return each document as ``row``, with its ``tokens`` count and summed word statistics."""
    top_words = word_stats.orderBy(F.desc("seen"), "word").limit(common_words).toArrow()
    broadcast_stats = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(top_words["word"].to_numpy()),
            [top_words[name].to_numpy() for name in _WORD_STAT_COLUMNS],
        )
    )
    common_sums = apply_text_udf(
        partial(_sum_common_word_stats, broadcast_stats),
        "struct<tokens long, known double, log_count double, log_probability double,"
        " rare array<long>>",
    )
    row = F.struct("*").withField("text", F.lit(""))
    # The row IDs are only read after materialization, so task retries cannot change them.
    docs_with_ids = materialize(
        docs.select(row.alias("row"), common_sums.alias("settled")).select(
            F.monotonically_increasing_id().alias("number"), "row", "settled.*"
        )
    )
    rare_sums = (
        lookup(
            docs_with_ids.select("number", F.explode("rare").alias("word")),
            word_stats,
            "word",
        )
        .groupBy("number")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _WORD_STAT_COLUMNS))
    )
    return docs_with_ids.join(rare_sums, "number", "left").select(
        "row",
        "tokens",
        *(
            (F.col(name) + coalesce_zero(f"rare_{name}")).alias(name)
            for name in _WORD_STAT_COLUMNS
        ),
    )


def _sum_common_word_stats(common: Broadcast, texts: pa.Array) -> pa.Array:
    word_index, stats = common.value
    words, token_ids, offsets = _tokenize(texts)
    hashes = hash_strings(words).view(np.int64)
    indices = word_index.get_indexer(hashes)[token_ids]
    is_rare = indices < 0
    rare_offsets = offsets_from_sizes(segment_sums(is_rare, offsets))
    indices = indices[~is_rare]
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            *(segment_sums(stat[indices], offsets - rare_offsets) for stat in stats),
            to_list_array(hashes[token_ids[is_rare]], rare_offsets),
        ],
        ["tokens", *_WORD_STAT_COLUMNS, "rare"],
    )
