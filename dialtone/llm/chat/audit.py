"""Content digests for verifying formatted conversations against their source data."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dialtone.llm.chat.template import parse_turns, extract_loss_text
from dialtone.llm.workers import iter_rows, ship_library

_ROWS_PER_BATCH = 4096
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute conversation digests from ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Returns one row per conversation with the turn count, the SHA-256 of the newline-terminated
    roles and texts, the length and SHA-256 of the text in the loss spans, and the length of the
    formatted text. Lengths are in code points. Parts with a null ``formatted`` are skipped.

    Parts are parsed before the shuffle. SHA-256 cannot be parallelised, so a single task then
    hashes a conversation's parts incrementally, one at a time.
    """
    ship_library(parts.sparkSession)
    formatted = F.col("formatted")
    turn_texts = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed = (
        parts.where(formatted.isNotNull())
        .withColumn("turns", parse_turns(formatted))
        .select(
            F.col("conv_id").cast("long"),
            "part",
            F.size("turns").alias("turns"),
            F.array_join(turn_texts, "").alias("said"),
            extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
            F.length(formatted).alias("length"),
        )
    )
    sorted_parts = (
        parsed.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    return sorted_parts.mapInArrow(
        _digest_sorted_parts, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(iter_rows(batches), itemgetter(0))
    digests = ((conv_id, *_digest(parts)) for conv_id, parts in conversations)
    for rows in batched(digests, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), _DIGEST_SCHEMA)


def _digest(parts: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_length = formatted_length = 0
    for _, part_turn_count, turns_text, loss_text, part_length in parts:
        turns_hash.update(turns_text.encode())
        loss_hash.update(loss_text.encode())
        turn_count += part_turn_count
        loss_length += len(loss_text)
        formatted_length += part_length
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_length,
        loss_hash.hexdigest(),
        formatted_length,
    )
