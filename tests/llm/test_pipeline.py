from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import documents, prose, read_table_rows, with_clashing_columns
from tests.support import frame

# Synthetic test data.
BENCHMARK_ITEM = prose(30, "item", "bb")


def run_stages(spark, docs, data_dir) -> list[list[dict]]:
    """Run the pipeline and return each stage's output rows in storage order."""
    frame(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(pq.read_table(f"{data_dir}/{name}").to_pylist())
    return results


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    sources = ["hot"] * 80 + ["b"] * 20 + [None] * 20
    clean = [(n, prose(300, n, "aa"), "aa", source) for n, source in enumerate(sources)]
    clean[-1] = (119, prose(50_000, 0, "bb"), "bb", None)
    non_alphabetic = [
        (200, None, None, "b"),
        (201, "", "aa", "b"),
        (None, "12 34", "aa", "b"),
    ]
    duplicates = [
        (300, clean[0][1].upper(), "aa", "b"),
        (301, clean[-1][1] + " ber", "bb", "b"),
        clean[5],
    ]
    contaminated = [(400, f"{prose(99, 'leak', 'bb')} {BENCHMARK_ITEM}", "bb", "b")]
    docs = with_clashing_columns(
        documents(spark, clean + non_alphabetic + duplicates + contaminated)
    )
    identified, deduplicated, decontaminated, mixed, tokens = run_stages(
        spark, docs, tmp_path
    )

    for actual, expected in [
        (identified, clean + duplicates + contaminated),
        (deduplicated, clean + contaminated),
        (decontaminated, clean),
    ]:
        assert sorted(row["doc_id"] for row in actual) == sorted(
            row[0] for row in expected
        )
    assert Counter(row["source"] for row in mixed) == {"hot": 40, "b": 20, None: 20}
    assert Counter(row["source"] for row in mixed[:16]) == {"hot": 8, "b": 4, None: 4}
    tokens.sort(key=lambda row: row["start"])
    assert [row["doc_id"] for row in tokens] == [row["doc_id"] for row in mixed]


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert run_stages(spark, documents(spark, []), tmp_path) == [[]] * 5


def test_pipeline_produces_contiguous_deduplicated_token_stream(spark, small_data):
    rows = corpus_pipeline.run(spark, small_data).orderBy("start").collect()
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small_data, "documents")
    }
    assert 0.8 * len(texts) < len(rows) == len({texts[row.doc_id] for row in rows})
    assert [row.start for row in rows] == [
        0,
        *[row.start + row.n_tokens for row in rows[:-1]],
    ]
