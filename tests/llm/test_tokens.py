import zlib
from dataclasses import replace
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dialtone.llm.queries import token_files, load_word_vocabulary
from dialtone.llm.tokens import encoder
from dialtone.llm.tokens.output import (
    read_token_files,
    file_order_columns,
    write_token_files,
)
from dialtone.llm.tokens.planes import PlaneLayout, PlaneReader, PlaneWriter
from tests.llm.corpus import documents, prose, read_table_rows, with_clashing_columns
from tests.support import session_settings, collect_tuples

WORD_VOCAB = load_word_vocabulary()
BYTE_VOCAB = replace(
    WORD_VOCAB,
    path=WORD_VOCAB.path.replace("word_bpe_49k", "byte_bpe_50k"),
    by_word=False,
)
EDGE_CASE_FRAGMENTS = [
    *"aΣİ'sd1 \t\n\x0b\x1c\x85\xa0́ !😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def definition(vocabulary) -> str:
    return Path(vocabulary.path.removeprefix("file:")).read_text(encoding="utf-8")


@cache
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(definition(vocabulary))


def reference_token_ids(text: str | None, vocabulary=WORD_VOCAB) -> list[int]:
    return tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def reference_token_stream(docs, vocabulary=WORD_VOCAB) -> list[tuple]:
    rows, start = [], 0
    for doc_id, text in docs:
        ids = np.array([*reference_token_ids(text, vocabulary), 2], "<u4")
        rows.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return rows


def serialize_token_ids(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, part in enumerate(np.array_split(ids, 3)):
        writer.append([doc_id], part, [len(part)])
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    word_encoder = encoder.shared_encoder(definition(WORD_VOCAB), True)
    assert word_encoder.encode(texts).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoder, "_MAX_REMEMBERED_WORDS", 20)
    word_encoder = encoder.CachedWordEncoder(definition(WORD_VOCAB))
    for text in (prose(80, seed) for seed in range(4)):
        assert word_encoder.encode([text]).to_pylist() == [reference_token_ids(text)]


@pytest.mark.parametrize(
    "limit", ["_MAX_REMEMBERED_BYTES", "_MAX_REMEMBERED_IDS", "_SLOTS"]
)
def test_cache_overflow_and_collisions_do_not_change_token_ids(monkeypatch, limit):
    monkeypatch.setattr(encoder, limit, 20)
    word_encoder = encoder.CachedWordEncoder(definition(WORD_VOCAB))
    for text in (prose(80, seed) for seed in (0, 1, 0, 2)):
        assert word_encoder.encode([text]).to_pylist() == [reference_token_ids(text)]


def test_short_text_allocates_little_memory_with_large_cache():
    word_encoder = encoder.CachedWordEncoder(definition(WORD_VOCAB))
    word_encoder.encode([" ".join(f"word{number}" for number in range(20_000))])
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    assert word_encoder.encode(["word7 unseen"]).to_pylist() == [
        reference_token_ids("word7 unseen")
    ]
    assert pool.total_bytes_allocated() - bytes_before < 100_000


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("chunk_ids", [1, 13, 100, 1000])
def test_reads_arbitrary_token_ranges(plane_bits, chunk_ids):
    ids = np.random.default_rng(0).integers(0, 2**32, 200, np.uint32)
    reader = PlaneReader(
        pa.BufferReader(serialize_token_ids(ids, PlaneLayout(chunk_ids, plane_bits)))
    )
    assert reader.documents()["length"].tolist() == [67, 67, 66]
    for start, end in [(0, 200), (0, 1), (12, 14), (99, 101), (199, 200)]:
        assert np.array_equal(reader.ids(start, end), ids[start:end])


def test_plane_format_improves_compression_and_detects_corruption():
    ids = np.random.default_rng(0).integers(0, 3000, 100_000, np.uint32)
    for plane_bits in (1, 8):
        content = bytearray(
            serialize_token_ids(ids, PlaneLayout(plane_bits=plane_bits))
        )
        assert len(content) < 0.85 * len(zstandard.compress(ids.tobytes(), 1))
        content[500] ^= 1
        with pytest.raises(zstandard.ZstdError):
            PlaneReader(pa.BufferReader(content)).ids(0, 10)


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCAB, BYTE_VOCAB], ids=["by word", "whole texts"]
)
def test_writes_edge_case_rows_in_doc_id_order(spark, tmp_path, vocabulary):
    edge_cases = [
        (-5, None),
        (-4, ""),
        (-3, "twice"),
        (-3, "twice"),
        (-1, prose(60_000, 0)),
    ]
    docs = [*edge_cases, *[(n, prose(n, n)) for n in range(60)], (None, "no id")]
    df = with_clashing_columns(documents(spark, reversed(docs)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(df, f"{tmp_path}/out", vocabulary, layout=PlaneLayout(500, 1))
    assert len(list(tmp_path.glob("out/ids/*.planes"))) > 1
    (tmp_path / "out/ids/000000-000-lost-attempt.planes").write_bytes(b"cut off")
    result = read_token_files(spark, f"{tmp_path}/out").orderBy("start")
    assert collect_tuples(result) == reference_token_stream(docs, vocabulary)


def test_can_preserve_file_order_of_sorted_input(spark, tmp_path):
    docs = documents(spark, [(n, "a") for n in range(200)])
    descending_df = docs.repartitionByRange(12, F.desc("doc_id")).sortWithinPartitions(
        F.desc("doc_id")
    )
    descending_df.write.parquet(f"{tmp_path}/docs")
    stored_df = spark.read.parquet(f"{tmp_path}/docs")
    write_token_files(
        stored_df, f"{tmp_path}/out", WORD_VOCAB, order=file_order_columns()
    )
    rows = read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
    assert [row.doc_id for row in rows] == list(range(199, -1, -1))


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/out", WORD_VOCAB)
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []


def test_query_matches_reference_token_stream(spark, small_data):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_data, "documents")
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in reference_token_stream(docs)]
    assert sorted(collect_tuples(token_files(spark, small_data))) == expected
