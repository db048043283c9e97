"""Test that the tokenized output reflects every stage of the corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from shiftlens.llm.queries import load_default_tokenizer
from tests.llm.corpus import documents, apply_random_edits, make_prose
from tests.support.compare import collect_sorted_tuples


def write_data_folder(spark, data_dir, doc_rows, benchmark_rows) -> str:
    documents(spark, doc_rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_only_clean_text_is_encoded(spark, tmp_path):
    rng = random.Random(1)
    clean, page_body, duplicated, contaminated, secret_prefix, null_id_text = (
        make_prose(rng, 200) for _ in range(6)
    )
    item = make_prose(rng, 30)
    long_text = make_prose(rng, 150_000)
    rows = [
        (1, clean),
        (1, clean),
        (2, f"Home | News | Sport\n{page_body}"),
        (3, duplicated),
        (4, duplicated),
        (5, apply_random_edits(rng, duplicated, 2)),
        (6, f"{contaminated} {apply_random_edits(rng, item, 3)}"),
        # This is a dummy key, not a real credential.
        (7, f'{secret_prefix} token = "9f14a7029c8514dfe98aba92898d3231".'),
        (8, " | ".join(make_prose(rng, 100).split())),
        (9, None),
        (10, ""),
        (11, long_text),
        (None, null_id_text),
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows, [(1, item)])
    )
    decoded_df = tokens_df.select(
        "doc_id", load_default_tokenizer(spark).decode("token_ids").cast("string")
    )
    assert collect_sorted_tuples(decoded_df) == [
        (None, null_id_text),
        (1, clean),
        (2, page_body),
        (3, duplicated),
        (7, f'{secret_prefix} token = "[SECRET]".'),
        (11, long_text),
    ]


def test_quality_rules_update_n_chars_only_if_numeric(spark):
    body = make_prose(random.Random(2), 40)
    docs_df = spark.createDataFrame(
        [(1, f"{body}\nRead more", 0)], ["doc_id", "text", "n_chars"]
    )
    assert corpus_pipeline.apply_quality_rules(spark, docs_df, "").collect() == [
        (1, body, len(body))
    ]
    string_n_chars_df = docs_df.withColumn("n_chars", docs_df["n_chars"].cast("string"))
    assert corpus_pipeline.apply_quality_rules(
        spark, string_n_chars_df, ""
    ).collect() == [(1, body, "0")]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [])
    ).isEmpty()
