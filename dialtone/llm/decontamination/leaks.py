"""Find and drop documents that contain an exact or near-duplicate copy of a benchmark item.

Each item is compared with windows of the same word count, or with the whole document if that is
shorter. A shingle index finds all candidate windows, which are then verified by exact similarity.
The benchmark is broadcast in blocks, so the search never shuffles the documents.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dialtone.llm.decontamination.fingerprints import (
    hash_shingles,
    window_fingerprints,
    hash_words,
)
from dialtone.llm.decontamination.hamming import HammingIndex
from dialtone.llm.decontamination.overlap import OverlapIndex
from dialtone.llm.frames import (
    document_identity,
    hash_range_bucket,
    pack_rows,
    text_or_empty,
    unpack_rows,
    with_group_totals,
    with_prefix_sum,
)
from dialtone.llm.workers import batch_by_size, ship_library
from dialtone.session import materialize_table

# Windows fingerprinted per batch, sized so that their counters fit in the CPU cache.
_WINDOWS_PER_BATCH = 12_000
_WORDS_PER_BATCH = 1 << 18

_LEAK_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "word_start": pa.int64(),
        "word_end": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and benchmark block size for leak detection.

    Similarity is the fraction of an item's shingle weight that the window contains. Shingles are
    weighted by inverse document frequency (IDF) across items, so shared templates count for little.
    One block is held in memory at a time. It has at most ``block_words`` words plus one more item,
    and costs one pass over the documents.

    Setting ``radius`` restricts the search to item-sized windows whose SimHash is within that
    Hamming distance of the item's. Similar texts can be further apart, so this reduces recall.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    block_words: int = 500_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per matching document and item, describing the earliest best-scoring window.

    Columns are ``doc_id``, ``item_id``, ``word_start``, ``word_end`` (exclusive), the SimHash
    ``distance`` and the ``similarity``. Case and punctuation are ignored. An item shorter than a
    shingle matches only a document of exactly its words. Null and empty texts match nothing,
    duplicate documents are each reported, duplicate items count once, and empty inputs give no rows.
    """
    return _scan_for_leaks(docs, benchmark, search).select(
        "identity.doc_id", *_LEAK_SCHEMA.names
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the documents in which :func:`find_leaks` finds no leaks, unchanged."""
    contaminated = _scan_for_leaks(docs, benchmark, search).select("identity")
    packed = pack_rows(docs, identity=document_identity())
    return unpack_rows(packed.join(contaminated, "identity", "left_anti"))


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    spark = docs.sparkSession
    ship_library(spark)
    items = _compute_shingle_weights(benchmark, search)
    texts = docs.select(
        document_identity().alias("identity"), text_or_empty().alias("text")
    )
    schema = StructType([texts.schema["identity"], *from_arrow_schema(_LEAK_SCHEMA)])
    results = []
    for (block_id,) in items.select("block").distinct().collect() or [(0,)]:
        broadcast = spark.sparkContext.broadcast(
            items.where(F.col("block") == block_id).toArrow()
        )
        results.append(
            materialize_table(
                texts.mapInArrow(partial(_scan, broadcast, search), schema)
            )
        )
        broadcast.unpersist()
    return reduce(lambda acc, df: acc.union(df), results)


def _compute_shingle_weights(
    benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return each item's ``item_id``, ``text``, shingle IDF ``weights`` and assigned ``block``."""

    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingles = [
            _shingles(hash_words(text), search.shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(shingles, pa.list_(pa.int64()))

    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    hash_cols = {
        "item": F.xxhash64("item_id", "text"),
        "shingles": extract_shingles("text"),
    }
    items = materialize_table(items.distinct().withColumns(hash_cols)).where(
        F.size("shingles") > 0
    )

    postings = items.select(
        "item", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    postings = with_group_totals(
        postings, "shingle", F.col("item"), users=(F.sum, F.lit(1))
    )
    idf = F.struct("shingle", F.log1p(items.count() / F.col("users")))
    weights = postings.groupBy("item").agg(
        F.map_from_entries(F.collect_list(idf)).alias("weights")
    )
    items = with_prefix_sum(
        items,
        "words_before",
        key=F.lit(0),
        stretch=hash_range_bucket(items.sparkSession, "item"),
        order=["item"],
        amount=F.size("shingles") + search.shingle_words - 1,
    )
    block_id = F.floor(F.col("words_before") / search.block_words).alias("block")
    weighted_items = items.join(weights, "item")
    return materialize_table(
        weighted_items.select("item_id", "text", "weights", block_id)
    )


def _shingles(words: np.ndarray, length: int) -> list[int]:
    """Return signed shingle hashes. Non-empty input shorter than ``length`` forms one shingle."""
    if not len(words):
        return []
    return hash_shingles(words, min(length, len(words))).view(np.int64).tolist()


def _fingerprint(words: np.ndarray) -> int:
    [(_, fingerprints)] = window_fingerprints(words, [len(words)])
    return fingerprints.item()


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    fingerprint: int
    shingles: Counter
    weights: dict[int, float]

    def similarity(self, window_shingles: list[int]) -> float:
        return self._weigh(self.shingles & Counter(window_shingles)) / self._weigh(
            self.shingles
        )

    def _weigh(self, shingles: Counter) -> float:
        return math.fsum(
            self.weights[shingle] * count for shingle, count in shingles.items()
        )


class _BenchmarkBlock:
    """One block of the benchmark, indexed by shingles, or by fingerprints if a radius is set."""

    def __init__(self, table: pa.Table, search: LeakSearchConfig):
        self._search = search
        self._short_items = defaultdict(list)
        self._items = defaultdict(list)
        self._fewest_words = max(2, search.shingle_words)
        for row in table.to_pylist():
            words = hash_words(row["text"])
            if len(words) < self._fewest_words:
                self._short_items[words.tobytes()].append(row["item_id"])
                continue
            shingles = Counter(_shingles(words, search.shingle_words))
            item = _BenchmarkItem(
                row["item_id"], _fingerprint(words), shingles, dict(row["weights"])
            )
            self._items[len(words)].append(item)
        self._overlaps = OverlapIndex(search.min_similarity)
        self._indexes = {}
        for size, items in self._items.items():
            if search.radius is None:
                for item_idx, item in enumerate(items):
                    self._overlaps.add((size, item_idx), item.shingles, item.weights)
            else:
                fingerprints = np.array([item.fingerprint for item in items], np.uint64)
                self._indexes[size] = HammingIndex(fingerprints, search.radius)

    def leaks(self, documents: list[np.ndarray]) -> Iterator[tuple]:
        """Yield one tuple per leak: the document's index, then the ``_LEAK_SCHEMA`` fields."""
        doc_starts = np.cumsum([0, *map(len, documents)])
        words = np.concatenate(documents)
        best_matches = {}
        use_overlap = self._search.radius is None
        for start, size, item_idx in (
            self._overlapping(words) if use_overlap else self._near(words)
        ):
            doc_idx = int(doc_starts.searchsorted(start, side="right")) - 1
            offset = start - int(doc_starts[doc_idx])
            window = documents[doc_idx][offset : offset + size]
            min_words = self._fewest_words if use_overlap and offset == 0 else size
            best_similarity = best_matches.get((doc_idx, size, item_idx), (0.0,))[-1]
            if len(window) < min_words or best_similarity == 1.0:
                continue
            item = self._items[size][item_idx]
            similarity = item.similarity(_shingles(window, self._search.shingle_words))
            if best_similarity < similarity >= self._search.min_similarity:
                best_matches[doc_idx, size, item_idx] = item, offset, window, similarity
        for (doc_idx, _, _), (item, offset, window, similarity) in best_matches.items():
            distance = (item.fingerprint ^ _fingerprint(window)).bit_count()
            yield doc_idx, item.item_id, offset, offset + len(
                window
            ), distance, similarity
        for doc_idx, doc_words in enumerate(documents):
            if len(doc_words) < self._fewest_words:
                for item_id in self._short_items.get(doc_words.tobytes(), ()):
                    yield doc_idx, item_id, 0, len(doc_words), 0, 1.0

    def _overlapping(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(window start, size, item index)`` for candidates with enough shingle overlap."""
        shingles = hash_shingles(words, self._search.shingle_words).view(np.int64)
        return (
            (start, *item_key) for item_key, start in self._overlaps.search(shingles)
        )

    def _near(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(window start, size, item index)`` for candidates within the Hamming radius."""
        max_size = max(self._indexes, default=0)
        step = max(_WINDOWS_PER_BATCH, max_size)
        for chunk_start in range(0, len(words), step):
            chunk = words[chunk_start : chunk_start + step + max_size]
            for size, fingerprints in window_fingerprints(chunk, self._indexes):
                for offset, item_idx, _ in self._indexes[size].search(
                    fingerprints[:step]
                ):
                    yield chunk_start + offset, size, item_idx


def _scan(
    shipped: Broadcast, search: LeakSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = _BenchmarkBlock(shipped.value, search)
    for batch in batches:
        row_offset = 0
        hashed_docs = (hash_words(text.as_py()) for text in batch["text"])
        for documents in batch_by_size(hashed_docs, len, _WORDS_PER_BATCH):
            if leaks := list(block.leaks(documents)):
                doc_indices, *columns = zip(*leaks)
                identity = batch["identity"].take(np.add(doc_indices, row_offset))
                yield pa.record_batch(columns, _LEAK_SCHEMA).add_column(
                    0, "identity", identity
                )
            row_offset += len(documents)
