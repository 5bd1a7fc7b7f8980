"""End-to-end tests that the output shards reflect every stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.helpers import collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(30, 5000)


def run(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_mixes_and_shards_only_clean_documents(spark, odd_docs, tmp_path):
    clean_rows = [(n, generate_text(2000, n), "xx", "archive") for n in range(100, 104)]
    rejected_rows = [
        (200, "12 345 !!!", "xx", "archive"),
        (201, clean_rows[0][1].upper(), "xx", "archive"),
        (202, clean_rows[1][1] + " more", "xx", "archive"),
        (203, f"{generate_text(90, 203)} {BENCHMARK_ITEM}", "xx", "archive"),
    ]
    docs = odd_docs.unionByName(
        with_clashing_columns(make_documents(spark, clean_rows + rejected_rows))
    )
    result = run(spark, docs, tmp_path)
    copies = Counter(collect_rows(result.filter("source = 'archive'"), "doc_id"))
    assert copies == {(doc_id,): 3 for doc_id, *_ in clean_rows}
    assert result.filter("text is null or doc_id in (3, 4, 7)").isEmpty()
    assert set(collect_rows(result.filter("slot = 0"), "shard")) == {
        (n,) for n in range(8)
    }
    assert_extra_columns_preserved(result, "shard")


def test_handles_empty_input(spark, no_docs, tmp_path):
    result = run(spark, no_docs, tmp_path)
    assert result.isEmpty() and result.columns == [*no_docs.columns, "shard", "slot"]
