"""Write pages to an archive of seekable bundles, and read them back in full or by record id.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each
record id to a bundle, a frame and an offset in that frame. Each task attempt writes uniquely named
files, and only the attempt that Spark commits is indexed. All reads use the index, so orphaned
files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dialtone.llm.frames import text_or_empty, with_group_totals, salted_lookup_join
from dialtone.llm.warc.records import parse_record, serialize_record, record_id
from dialtone.llm.warc.seekable import SeekableReader, SeekableWriter
from dialtone.llm.workers import iter_rows, create_file, open_file, ship_library
from dialtone.operators.skew import shuffle_partition_count
from dialtone.session import materialize_table
from dialtone.sources import files

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# Assign adjacent frames to the same task so that it opens their bundle only once.
_FRAMES_PER_READ = 8


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response, and the others as revisits that refer to it. Null ids sort first, and
    rows tied for the highest id are all responses. Rows identical in all three columns share a
    record id. Null html is treated as empty. Every URL, including null, round-trips unchanged.
    Empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    ship_library(spark)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _plan_records(pages, min_revisit_bytes).select(
        "page.record_id",
        "page.page_id",
        serialize_record(F.col("page"), warc_date).alias("content"),
    )
    with files.replacing(spark, folder) as target:
        bundles_dir = files.qualify_path(
            spark, files.make_folder(spark, files.join_path(target, "bundles"))
        )
        write_partition = partial(
            _write_bundles, bundles_dir, frame_bytes, bundle_bytes, level
        )
        index = records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        index.write.parquet(files.join_path(target, "index"))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    ).withColumn(
        "record_id", record_id(F.col("page_id"), F.col("url"), F.col("digest"))
    )
    df = with_group_totals(
        df, "digest", F.col("record_id"), last=(F.max, F.struct("page_id", "record_id"))
    )
    is_canonical = F.col("page_id").eqNullSafe(F.col("last.page_id"))
    is_revisit = (F.length("payload") >= min_revisit_bytes) & ~is_canonical
    page = F.struct(
        "*",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(is_revisit, F.col("last.record_id")).alias("refers_to_record"),
    )
    return df.select(page.alias("page"))


def _write_bundles(
    folder: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write bundles, rolling over by size, and yield each one's index entries once it is closed."""
    records = iter_rows(batches)
    for first_record in records:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        with create_file(files.join_path(folder, bundle)) as stream:
            writer = SeekableWriter(stream, frame_bytes, level)
            for warc_id, page_id, content in chain([first_record], records):
                entries.append(
                    (warc_id, page_id, bundle, *writer.append(content), len(content))
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*entries)), _INDEX_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which has one row per record.

    The columns are ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
    """
    path = files.require_exists(
        spark, files.join_path(folder, "index"), "archive index"
    )
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)


def read_records(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read the archive's records, with the fields of :class:`~dialtone.llm.warc.records.Record`.

    If ``record_ids``, a DataFrame with a ``record_id`` column, is given, only the frames that
    contain those records are read and decompressed.
    """
    ship_library(spark)
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    locations = (
        index.select("bundle", "frame", "offset")
        .repartition(
            shuffle_partition_count(spark),
            "bundle",
            F.floor(F.col("frame") / _FRAMES_PER_READ),
        )
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    bundles_dir = files.qualify_path(spark, files.join_path(folder, "bundles"))
    return locations.mapInArrow(
        partial(_read_records_at_offsets, bundles_dir),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _read_records_at_offsets(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle, bundle_rows in groupby(iter_rows(batches), itemgetter(0)):
        with open_file(files.join_path(folder, bundle)) as file:
            reader = SeekableReader(file)
            for frame, frame_rows in groupby(bundle_rows, itemgetter(1)):
                content = reader.frame(frame)
                records = [
                    vars(parse_record(content, offset)) for _, _, offset in frame_rows
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Derive columns from each response's ``payload`` and join them onto its revisits.

    ``resolve_revisits(records, html=F.col("payload").cast("string"))`` restores the pages. Returns
    ``page_id``, ``url``, ``record_type``, the derived columns, and ``refers_to``: for a revisit,
    the page id of its response.
    """
    derived_columns = [column.alias(name) for name, column in payload_exprs.items()]
    is_response = F.col("record_type") == "response"
    df = materialize_table(
        records.select(
            "page_id",
            "url",
            "record_type",
            F.coalesce("refers_to_record", "record_id").alias("holder"),
            F.when(is_response, F.struct("page_id", *derived_columns)).alias(
                "response"
            ),
        )
    )
    responses = (
        df.where(is_response).select("holder", "response").dropDuplicates(["holder"])
    )
    resolved = salted_lookup_join(
        df.drop("response"), responses, "holder", F.struct("page_id", "url")
    )
    return resolved.select(
        "page_id",
        "url",
        "record_type",
        *[F.col("response")[name].alias(name) for name in payload_exprs],
        F.when(~is_response, F.col("response.page_id")).alias("refers_to"),
    )
