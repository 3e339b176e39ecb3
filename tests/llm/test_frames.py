from itertools import accumulate

from pyspark.sql import Window
from pyspark.sql import functions as F

from dialtone.llm.expressions import running
from dialtone.llm.frames import (
    pack_rows,
    unpack_rows,
    with_group_totals,
    salted_lookup_join,
    with_prefix_sum,
)
from dialtone.llm.workers import create_file, open_file, split_text
from tests.support import frame, collect_tuples


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 5).cast("string")
    )
    return spark.range(300).select(
        "id", key.alias("name"), (F.col("id") % 4).alias("weight")
    )


def test_group_totals_match_window_function(spark, like_a_cluster):
    df = make_skewed_df(spark)
    actual_df = with_group_totals(
        df, "name", F.col("id"), total=(F.sum, F.col("weight"))
    )
    expected_df = df.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("name"))
    )
    assert collect_tuples(actual_df.orderBy("id")) == collect_tuples(
        expected_df.orderBy("id")
    )


def test_exclusive_prefix_sum_matches_window_function(spark, like_a_cluster):
    df = make_skewed_df(spark)
    actual_df = with_prefix_sum(
        df,
        "sum",
        key=F.col("name"),
        stretch=F.floor(F.col("id") / 16),
        order=["id"],
        amount=df.weight,
    )
    running_total = F.sum("weight").over(Window.partitionBy("name").orderBy("id"))
    expected_df = df.withColumn("sum", running_total - df.weight)
    assert collect_tuples(actual_df.orderBy("id")) == collect_tuples(
        expected_df.orderBy("id")
    )


def test_salted_lookup_join_matches_null_keys_and_keeps_unmatched_rows(
    spark, like_a_cluster
):
    lookup_df = frame(spark, [("hot", 1), (None, 2)], "name string, value int")
    rows = salted_lookup_join(
        make_skewed_df(spark), lookup_df, "name", F.col("id")
    ).collect()
    assert len(rows) == 300
    assert all(row.value == {"hot": 1, None: 2}.get(row.name) for row in rows)


def test_result_column_replaces_input_column_case_insensitively(spark):
    packed_df = pack_rows(
        frame(spark, [(1, "old")], "id int, Score string"), score=F.lit(0.5)
    )
    assert unpack_rows(packed_df, "score").first().asDict() == {"id": 1, "score": 0.5}


def test_running_sum_handles_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    sums = running(F.col("values"), lambda a, b: a + b)
    actual_df = frame(
        spark, [(values,) for values in arrays], "values array<int>"
    ).select(sums)
    assert collect_tuples(actual_df) == [
        (list(accumulate(values)),) for values in arrays
    ]


def test_split_text_is_lossless_and_respects_word_boundaries():
    text = "ab cde\tf  " + "g" * 20 + "\nhi"
    chunks = list(split_text(text, 3))
    assert "".join(chunks) == text
    assert [word for chunk in chunks for word in chunk.split()] == text.split()


def test_worker_file_io_accepts_hadoop_style_paths(tmp_path):
    with create_file(f"file:{tmp_path}/a b%20#c.zst") as stream:
        stream.write(b"plain")
    with open_file(f"{tmp_path}/a b%20#c.zst") as file:
        assert file.read() == b"plain"
