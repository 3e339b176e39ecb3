"""Write a corpus as one ordered stream of token ids in plane files, and read it back.

The output folder contains ``ids/*.planes`` and a Parquet ``manifest`` with each file's ``start``
offset in the stream. Each task attempt uses unique file names, and only the attempt that Spark
commits is recorded in the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dialtone.llm.frames import document_identity, text_or_empty, with_prefix_sum
from dialtone.llm.tokens.encoder import shared_encoder, flatten_with_end_ids
from dialtone.llm.tokens.planes import PlaneLayout, PlaneReader, PlaneWriter
from dialtone.llm.workers import (
    iter_rows,
    create_file,
    batch_by_size,
    open_file,
    ship_library,
)
from dialtone.operators.skew import shuffle_partition_count
from dialtone.session import materialize_table
from dialtone.sources import files

_CHARACTERS_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 20
_PARTS_PER_RANGE_BUCKET = 1024

# Per-row overhead added to the text length, so long runs of empty texts are also split into batches.
_ROW_CHARACTERS = 64

_WRITTEN_FILE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and the end-of-document token id.

    ``by_word`` enables per-word caching. It is several times faster, but only correct if the
    tokenizer drops whitespace and no token spans it.
    """

    path: str
    end_id: int
    by_word: bool = False


def file_order_columns() -> list[Column]:
    """Return sort keys that reproduce a scan's on-disk row order, e.g. after a sorted write."""
    file = F.input_file_name()
    return [
        F.length(file),
        file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    order: Sequence[Column] = (),
    layout: PlaneLayout = PlaneLayout(),
    file_ids: int = 1 << 28,
) -> None:
    """Tokenize each ``text`` in full and write the ids sorted by ``order``, then ``doc_id``.

    A file is closed once it reaches ``file_ids`` tokens, and documents never span files. Null text
    is treated as empty and produces only the end id. Null document ids sort last, ties are broken
    by text hash, duplicate rows are preserved, and empty input produces no token files.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        files.read_small_file(spark, vocabulary.path)
    )
    sort_key = F.struct(*order, document_identity()).alias("place")
    sorted_docs = (
        docs.select(
            sort_key, F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        .repartitionByRange("place")
        .sortWithinPartitions("place")
        .drop("place")
    )
    with files.replacing(spark, folder) as target:
        ids_folder = files.qualify_path(
            spark, files.make_folder(spark, files.join_path(target, "ids"))
        )
        write = partial(
            _write_files, ids_folder, definition, vocabulary, layout, file_ids
        )
        manifest = with_prefix_sum(
            materialize_table(
                sorted_docs.mapInArrow(write, from_arrow_schema(_WRITTEN_FILE_SCHEMA))
            ),
            "start",
            key=F.lit(0),
            stretch=F.floor(F.col("part") / _PARTS_PER_RANGE_BUCKET),
            order=["part", "number"],
            amount=F.col("n_tokens"),
        )
        manifest.select("file", "start", "n_tokens").write.parquet(
            files.join_path(target, "manifest")
        )
    definition.unpersist()


def _write_files(
    folder: str,
    definition: Broadcast,
    vocabulary: Vocabulary,
    layout: PlaneLayout,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(definition.value, vocabulary.by_word)
    partition_id = TaskContext.get().partitionId()
    rows = iter_rows(batches)
    row_batches = batch_by_size(
        rows, lambda row: len(row[1]) + _ROW_CHARACTERS, _CHARACTERS_PER_BATCH
    )
    for file_index, first_batch in enumerate(row_batches):
        name = f"{partition_id:06d}-{file_index:03d}-{uuid.uuid4().hex}.planes"
        with create_file(files.join_path(folder, name)) as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], row_batches):
                doc_ids, texts = map(list, zip(*batch))
                writer.append(
                    doc_ids,
                    *flatten_with_end_ids(encoder.encode(texts), vocabulary.end_id),
                )
                if writer.id_count >= file_ids:
                    break
            writer.finish()
        yield pa.record_batch(
            [[partition_id], [file_index], [name], [writer.id_count]],
            _WRITTEN_FILE_SCHEMA,
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end id.
    """
    ship_library(spark)
    manifest_path = files.require_exists(
        spark, files.join_path(folder, "manifest"), "manifest of token files"
    )
    manifest = (
        spark.read.parquet(manifest_path)
        .select("file", "start")
        .repartition(shuffle_partition_count(spark))
    )
    read = partial(
        _read_files, files.qualify_path(spark, files.join_path(folder, "ids"))
    )
    return manifest.mapInArrow(read, from_arrow_schema(_DOCUMENT_SCHEMA))


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, file_start in iter_rows(batches):
        with open_file(files.join_path(folder, name)) as file:
            reader = PlaneReader(file)
            documents = reader.documents()
            ends = documents["length"].cumsum()
            split_points = np.flatnonzero(np.diff(ends // _IDS_PER_BATCH)) + 1
            for batch, batch_ends in zip(
                np.split(documents, split_points), np.split(ends, split_points)
            ):
                starts = batch_ends - batch["length"]
                ids = reader.ids(int(starts[0]), int(batch_ends[-1]))
                token_bytes = [
                    tokens.tobytes() for tokens in np.split(ids, starts[1:] - starts[0])
                ]
                doc_ids = pa.array(batch["doc_id"].copy(), mask=~batch["has_id"])
                columns = [
                    doc_ids,
                    file_start + starts,
                    batch_ends - starts,
                    token_bytes,
                ]
                yield pa.record_batch(columns, _DOCUMENT_SCHEMA)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files, replacing each document's ``ids`` with an ``ids_crc32`` checksum."""
    documents = read_token_files(spark, folder)
    return documents.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
