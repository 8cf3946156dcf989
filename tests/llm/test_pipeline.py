import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_dataframe, generate_text
from wardhouse.llm import frames
from wardhouse.llm.jobs import PACKING_TOKENIZER, read_table
from wardhouse.llm.tokens import resolve_tokenizer_path

FOOTER = generate_text("footer", 12)
ITEM = generate_text("item", 25)
CLEAN_TEXTS = {
    n: "\n".join(generate_text((n, line), 30 + n) for line in range(4))
    for n in range(20)
}
SPAM_TEXTS = {
    100 + n: generate_text(n, 80 + n).upper().replace(" ", "!! ") for n in range(10)
}
TEXTS = {
    **CLEAN_TEXTS,
    **SPAM_TEXTS,
    18: f"{CLEAN_TEXTS[18]}\n{FOOTER}",
    19: f"{CLEAN_TEXTS[19]}\n{FOOTER}.",
    200: CLEAN_TEXTS[1],
    # This duplicate has different line breaks, so line deduplication cannot detect it.
    201: CLEAN_TEXTS[2].replace("\n", " "),
    202: f"{generate_text('before', 40)} {ITEM} {generate_text('after', 40)}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [
        (doc_id, int(doc_id not in SPAM_TEXTS)) for doc_id in TEXTS if doc_id % 5
    ]
    tables = {
        "documents": documents(spark, TEXTS.items()).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": make_dataframe(spark, label_rows, "doc_id long, quality int"),
        "benchmark": make_dataframe(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents_with_broadcast_disabled(
    spark, corpus, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = read_table(spark, corpus, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.schema == docs.schema
        removed_ids[name] = [
            doc_id
            for doc_id, *_ in collect_sorted_rows(
                docs.join(output_df, "doc_id", "left_anti")
            )
        ]
        docs = output_df
    assert removed_ids == {
        "quality_classifier": list(SPAM_TEXTS),
        "line_dedup": [200],
        "jaccard_join": [201],
        "decontamination": [202],
    }
    assert collect_sorted_rows(docs.filter("doc_id = 19")) == [
        (19, CLEAN_TEXTS[19], len(CLEAN_TEXTS[19]))
    ]


def test_packed_sequences_match_cleaned_documents(spark, corpus, configure):
    for key in frames.SMALL_BATCH_CONF:
        configure(key, "5000")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    packed = collect_sorted_rows(corpus_pipeline.run(spark, corpus), "doc_id", "ids")
    assert [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in packed] == [
        (doc_id, [*tokenizer.encode(text).ids, 0])
        for doc_id, text in (CLEAN_TEXTS | {18: TEXTS[18]}).items()
    ]
    assert set(map(spark.conf.get, frames.SMALL_BATCH_CONF)) == {"5000"}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_handle_edge_case_and_empty_input(
    spark, corpus, odd_docs, no_docs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, odd_docs, corpus)
    if name == "packing":
        assert result.filter("piece = 0").count() == odd_docs.count()
    else:
        assert result.columns == odd_docs.columns
        assert (
            set()
            < set(collect_sorted_rows(result))
            <= set(collect_sorted_rows(odd_docs))
        )
    assert stage(spark, no_docs, corpus).isEmpty()
