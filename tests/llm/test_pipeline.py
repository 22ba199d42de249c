"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from forecourt.operators.sizing import BUCKET_BYTES_SETTING
from forecourt.session import scoped_settings
from forecourt.storage import materialize
from tests.helpers import make_arrow_table, make_df, collect_sorted_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns

BENCHMARK_TEXT = generate_text("item", 30)


def write_corpus(corpus_dir, documents) -> str:
    pq.write_table(
        make_arrow_table(documents, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_TEXT)], "item_id long, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = [
        (n, generate_text(n, 60, lang), lang, "ab"[n % 6 > 0])
        for n, lang in enumerate(["en", "de", "fr"] * 20)
    ]
    clean.append((60, generate_text("unlabelled", 60), None, None))
    non_alphabetic = [(70, None, "en"), (71, "", "en"), (72, "1 2 3", "en")]
    duplicates = [
        (80, *clean[0][1:]),
        (81, clean[3][1].upper(), "en"),
        clean[1],
        (None, generate_text("no id", 60), "en"),
    ]
    contaminated = (90, f"{generate_text('long', 30_000)} {BENCHMARK_TEXT}", "en")
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*clean, *non_alphabetic, *duplicates, contaminated],
            DOCUMENTS_SCHEMA,
        )
    )

    corpus_dir = write_corpus(tmp_path, [])
    stage_outputs = {}
    schema = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs[name] = Counter(
            collect_sorted_rows(docs.select("doc_id", "text"))
        )

    assert stage_outputs["language_id"] == Counter(
        row[:2] for row in [*clean, *duplicates, contaminated]
    )
    assert stage_outputs["near_dedup"] == Counter(
        row[:2] for row in [*clean, contaminated]
    )
    assert stage_outputs["decontaminate"] == Counter(row[:2] for row in clean)
    assert Counter(
        clean[doc_id][3] for doc_id, _ in stage_outputs["mix"].elements()
    ) == {"a": 30, "b": 28, None: 3}
    assert stage_outputs["shard"] == stage_outputs["mix"]
    assert collect_sorted_rows(docs.select("shard", "slot")) == sorted(
        (n % 24, n // 24) for n in range(61)
    )


def test_bucketed_run_matches_unbucketed_run(spark, tmp_path):
    documents = [
        (n, generate_text(n % 40, 200), "en", "ab"[n % 2]) for n in range(50)
    ] + [(50, BENCHMARK_TEXT, "en"), (None, "no id")]
    corpus_dir = write_corpus(tmp_path, documents)
    with scoped_settings(spark, {BUCKET_BYTES_SETTING: "10"}):
        bucketed_rows = collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir))
    assert len(bucketed_rows) == 40 and bucketed_rows == collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    )


def test_empty_input_returns_empty_result_and_cleans_up_intermediates(spark, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.isEmpty() and {"doc_id", "text", "shard", "slot"} <= set(
        result.columns
    )
    assert len(list((tmp_path / "shared").iterdir())) == 1
