"""JSON and CSV round-trip tests, verified with stdlib parsers. Malformed files are synthetic."""

import csv
import io
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dialtone.schema import CALL_LOGS
from dialtone.sources.array_parts import read_json_array_parts, write_json_array_parts
from dialtone.sources.array_reader import WHOLE_FILE_BYTES, read_json_arrays
from dialtone.sources.array_writer import write_json_arrays
from dialtone.sources.csv_files import read_csv, write_csv
from tests.support import (
    frame,
    make_raw_rows,
    read_output_text,
    session_settings,
    collect_tuples,
)

TEXTS = ["a\nb", "a\r\nb", "a\rb", " padded ", "", None, "मराठी😀"]
TEXTS += ['q"uote', "back\\", '\\"', "#x", "a,b"]

JSON_ELEMENTS = [
    '{"b": 1.50, "a": NaN}',
    '{\n  "nested": {"deep": [{"x": {}}, {}]},\n  "text": "}, {\\"not\\": \\"a record\\"}]"\n}',
    "null",
    '"{\\"a string\\": \\"that looks like an object\\"}"',
    '{"ends in a backslash": "\\\\", "é": "😀 ["}',
    "-1.5e3",
    "[]",
    "[{}, {}]",
    "{}",
    "true",
]

parametrize_read_mode = pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "split"]
)


@pytest.fixture
def tiny_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "211"}):
        yield


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    df = frame(
        spark,
        [(t, timestamp, t) for t in TEXTS],
        "a string, at timestamp_ntz, z string",
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_tuples(df)

    text = read_output_text(tmp_path / "out")
    assert (
        text.startswith("a,at,z\r\n") and text.endswith("\r\n") and '"q""uote"' in text
    )
    assert list(csv.reader(io.StringIO(text, newline="")))[1:] == [
        [t or "", timestamp.isoformat(), t or ""] for t in TEXTS
    ]


def test_every_csv_part_has_header_even_when_empty(spark, tmp_path):
    write_csv(spark.range(0, 2, numPartitions=2), str(tmp_path / "two"))
    write_csv(spark.range(5).filter("id < 0"), str(tmp_path / "none"))
    assert read_output_text(tmp_path / "two") == "id\r\n0\r\nid\r\n1\r\n"
    assert read_output_text(tmp_path / "none") == "id\r\n"


def test_overwrite_commits_only_on_success_and_archives_previous_output(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    write_csv(spark.range(1), path)
    with pytest.raises(Exception, match="disk on fire"):
        write_csv(spark.range(1).filter(F.raise_error("disk on fire").isNull()), path)
    assert read_output_text(path) == "id\r\n0\r\n"

    previous_df = read_csv(spark, path, spark.range(1).schema)
    write_csv(previous_df.withColumn("id", F.col("id") + 1), path)
    assert read_output_text(path) == "id\r\n1\r\n"
    assert [
        read_output_text(backup) for backup in (tmp_path / "_replaced").iterdir()
    ] == ["id\r\n0\r\n"]


@parametrize_read_mode
def test_reads_array_elements_verbatim_and_in_order(
    spark, tmp_path, like_a_cluster, tiny_splits, whole_file_bytes
):
    elements_by_file = {
        "a b+c%20.json": JSON_ELEMENTS * 6,
        "b.json": JSON_ELEMENTS[::-1],
        "none.json": [],
    }
    for name, elements in elements_by_file.items():
        (tmp_path / name).write_text(
            " [\n" + " ,\r\n".join(elements) + "\n]\n", encoding="utf-8"
        )
    result_df = read_json_arrays(spark, str(tmp_path), whole_file_bytes).drop("file")
    assert sorted(collect_tuples(result_df)) == [
        (name, position, text)
        for name, texts in elements_by_file.items()
        for position, text in enumerate(texts)
    ]


def test_reads_small_and_large_array_files_together(spark, tmp_path):
    (tmp_path / "large.json").write_text(
        "[" + ",".join(JSON_ELEMENTS * 1200) + "]", encoding="utf-8"
    )
    (tmp_path / "small.json").write_text("[{}]")
    assert sorted(
        collect_tuples(read_json_arrays(spark, str(tmp_path), 200_000).drop("file"))
    ) == [
        *[
            ("large.json", position, text)
            for position, text in enumerate(JSON_ELEMENTS * 1200)
        ],
        ("small.json", 0, "{}"),
    ]


@parametrize_read_mode
@pytest.mark.parametrize(
    "content",
    [
        b"[{}, {}",
        b'[{}, {"a": "x',
        b"[{} {}]",
        b"[{},]",
        b"[{}] [{}]",
        b'{"a": [{}]}',
        b'[{"a": "\xff"}]',
    ],
)
def test_malformed_array_error_includes_file_name(
    spark, tmp_path, content, whole_file_bytes
):
    (tmp_path / "damaged.json").write_bytes(content)
    with pytest.raises(Exception, match="Not a JSON array: .*damaged.json"):
        read_json_arrays(spark, str(tmp_path), whole_file_bytes).collect()


def test_missing_or_empty_array_files_raise(spark, tmp_path):
    for path in (tmp_path / "nowhere", tmp_path):
        with pytest.raises(FileNotFoundError):
            read_json_arrays(spark, str(path))
    (tmp_path / "empty.json").touch()
    with pytest.raises(ValueError, match="empty file"):
        read_json_arrays(spark, str(tmp_path))


def test_parallel_write_produces_one_array_file_per_input_file(spark, tmp_path):
    record_counts = {"huge.json": 300, "007": 2, "": 1, "_a/b: é+%.json": 3}
    rows = []
    for name, size in record_counts.items():
        rows += make_raw_rows([{"n": n} for n in range(size)], name, first_seq=0)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_json_arrays(frame(spark, rows[::-1], CALL_LOGS), str(tmp_path / "out"))

    arrays = [
        json.loads(file.read_text()) for file in (tmp_path / "out").glob("[!._]*")
    ]
    assert (tmp_path / "out" / "huge.json").is_file()
    assert sorted(arrays, key=len) == [
        [{"n": n} for n in range(size)] for size in (1, 2, 3, 300)
    ]
    result_df = read_json_arrays(spark, str(tmp_path / "out")).drop("file")
    assert sorted(collect_tuples(result_df)) == sorted(
        (r["input_file"], r["seq"], r["payload"]) for r in rows
    )


def test_large_input_is_written_as_part_files_by_multiple_tasks(
    spark, tmp_path, like_a_cluster
):
    rows = []
    for name, size in {"huge.json": 300, "007": 2, "": 1, "_a/b: é+%.json": 3}.items():
        rows += make_raw_rows([{"n": n} for n in range(size)], name, first_seq=0)
    output_dir = tmp_path / "out"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_json_array_parts(
            frame(spark, rows[::-1], CALL_LOGS), str(output_dir), part_bytes=200
        )

    arrays = {
        file: json.loads(file.read_text())
        for file in output_dir.glob("arrays/*/part-*")
    }
    assert sum(map(len, arrays.values())) == len(rows)
    assert max(file.stat().st_size for file in arrays) < 220
    assert (
        len(
            {
                file.name.split("-")[1]
                for file, array in arrays.items()
                if len(array) > 3
            }
        )
        > 1
    )
    result_df = read_json_array_parts(spark, str(output_dir)).drop("file")
    assert sorted(collect_tuples(result_df)) == sorted(
        (r["input_file"], r["seq"], r["payload"]) for r in rows
    )
