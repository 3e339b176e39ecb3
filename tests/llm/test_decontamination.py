"""Benchmark decontamination tests. All benchmark items here are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dialtone.llm.decontamination.fingerprints import (
    hash_shingles,
    window_fingerprints,
    hash_words,
)
from dialtone.llm.decontamination.hamming import HammingIndex
from dialtone.llm.decontamination.leaks import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from dialtone.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support import frame

BENCHMARK_SCHEMA = "item_id long, text string"
TEMPLATE = "choose the best of the following four answers to this question"
BENCHMARK_ITEMS = {
    1: prose(15, "one"),
    2: prose(60, "two"),
    3: "Straße Ölfeld 天气很好我们出去走走",
    4: f"{TEMPLATE} {prose(9, 'four')}",
    5: f"{TEMPLATE} {prose(9, 'five')}",
    6: "Yes indeed",
    7: None,
    8: " ?! ",
}


def pad_passage(passage: str, before: int = 30) -> str:
    return f"{prose(before, passage, 'bb')} {passage} {prose(20, 0, 'bb')}"


def replace_word(text: str, index: int) -> str:
    return " ".join(
        "edit" if n == index else word for n, word in enumerate(text.split())
    )


DOCS = [
    (1, pad_passage(BENCHMARK_ITEMS[1])),
    (1, pad_passage(BENCHMARK_ITEMS[1])),
    (2, pad_passage(BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n"))),
    (3, pad_passage(replace_word(BENCHMARK_ITEMS[2], 30))),
    (4, pad_passage("STRASSE, ÖLFELD “天气很好,我们出去走走”")),
    (5, pad_passage(BENCHMARK_ITEMS[4])),
    (6, "yes, indeed!"),
    (
        7,
        pad_passage(BENCHMARK_ITEMS[2], before=11_990)
        + " "
        + pad_passage(BENCHMARK_ITEMS[1], before=280_000),
    ),
    (None, BENCHMARK_ITEMS[1]),
    (20, pad_passage(f"{TEMPLATE} {prose(9, 'other')}")),
    (21, pad_passage("yes indeed")),
    (22, pad_passage(" ".join(reversed(BENCHMARK_ITEMS[2].split())))),
    (23, " ".join(BENCHMARK_ITEMS[2].split()[:30])),
    (24, " ".join(BENCHMARK_ITEMS[2].split()[30:])),
    (25, None),
    (26, ""),
    (1, "a clean text under the id of a leaking one"),
]
EXPECTED_LEAKS = [
    (1, 1),
    (1, 1),
    (2, 1),
    (3, 2),
    (4, 3),
    (5, 4),
    (6, 6),
    (7, 1),
    (7, 2),
    (None, 1),
]


def plain_simhash(hashed_words: np.ndarray) -> int:
    features = hash_shingles(hashed_words, 2)
    bits = np.unpackbits(features.view(np.uint8), bitorder="little").reshape(-1, 64)
    return int(
        np.packbits(2 * bits.sum(0) > len(bits), bitorder="little").view(np.uint64)[0]
    )


@pytest.mark.parametrize(
    "count, size", [(300, 2), (300, 14), (300, 300), (40_000, 39_990)]
)
def test_window_fingerprints_match_reference_simhash(count, size):
    hashes = hash_words(prose(count, 0))
    expected = [
        plain_simhash(hashes[start : start + size]) for start in range(count - size + 1)
    ]
    assert dict(window_fingerprints(hashes, [size]))[size].tolist() == expected


@pytest.mark.parametrize(
    "text", [prose(140, 1), "same " * 140], ids=["prose", "unanimous"]
)
def test_incremental_window_sizes_match_reference_simhash(text):
    hashes = hash_words(text)
    sizes = [*range(2, 20), 31, 32, 33, 64, 65, 66, 129, 140]
    actual = dict(window_fingerprints(hashes, [141, *reversed(sizes)]))
    assert list(actual) == sizes
    for size, fingerprints in actual.items():
        windows = [
            hashes[start : start + size] for start in range(len(hashes) - size + 1)
        ]
        assert fingerprints.tolist() == list(map(plain_simhash, windows))


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 13])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 40, np.uint64).repeat(2)
    flip_masks = np.packbits(rng.random((4000, 64)) < radius / 64).view(np.uint64)
    probes = rng.choice(indexed, 4000) ^ flip_masks
    distances = np.bitwise_count(probes[:, None] ^ indexed)
    expected = [(i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)]
    assert HammingIndex(indexed, radius).search(probes) == expected


def test_finds_all_leaks_regardless_of_benchmark_block_size(spark):
    docs_df = frame(spark, DOCS, "doc_id long, text string").coalesce(1)
    benchmark_df = frame(
        spark, [*BENCHMARK_ITEMS.items(), (1, BENCHMARK_ITEMS[1])], BENCHMARK_SCHEMA
    )
    leaks = find_leaks(docs_df, benchmark_df).collect()
    assert Counter(leak[:2] for leak in leaks) == Counter(EXPECTED_LEAKS)
    leaks_by_key = {leak[:2]: leak for leak in leaks}
    assert leaks_by_key[7, 2][2:] == (11_990, 12_050, 0, 1.0)
    assert leaks_by_key[3, 2].similarity == pytest.approx(51 / 56)
    assert Counter(
        find_leaks(docs_df, benchmark_df, LeakSearchConfig(block_words=50)).collect()
    ) == Counter(leaks)


@pytest.mark.parametrize(
    "search, most_bits", [(LeakSearchConfig(), 64), (LeakSearchConfig(radius=11), 11)]
)
def test_leak_search_matches_brute_force(spark, search, most_bits):
    items = [TEMPLATE.split() + words(10 + 4 * n, n) for n in range(8)]
    texts = [
        pad_passage(replace_word(" ".join(items[n % 8]), n % 23), before=5).split()
        for n in range(80)
    ]

    def count_shingles(tokens: list[str]) -> Counter:
        return Counter(zip(*[tokens[offset:] for offset in range(5)]))

    def sum_tf_idf(counts: Counter) -> float:
        return sum(
            count * math.log1p(len(items) / doc_freq[shingle])
            for shingle, count in counts.items()
        )

    def compute_fingerprint(tokens: list[str]) -> int:
        return plain_simhash(hash_words(" ".join(tokens)))

    doc_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            for start in range(len(text) - len(item) + 1):
                window = text[start : start + len(item)]
                similarity = sum_tf_idf(
                    count_shingles(item) & count_shingles(window)
                ) / sum_tf_idf(count_shingles(item))
                if similarity < 0.8:
                    continue
                if (
                    compute_fingerprint(item) ^ compute_fingerprint(window)
                ).bit_count() <= most_bits:
                    expected[doc_id, item_id] = max(
                        similarity, expected.get((doc_id, item_id), 0)
                    )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = frame(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks = find_leaks(docs_df, benchmark_df, search).collect()
    assert 20 < len(expected) < 80
    assert {leak[:2]: leak.similarity for leak in leaks} == pytest.approx(expected)


def test_finds_edited_and_truncated_items_regardless_of_hamming_distance(spark):
    items = [words(40, n) for n in range(60)]
    texts = []
    for item in items:
        # Synthetic edits: a word substitution, and a truncation with and without surrounding text.
        truncated = " ".join(item[:34])
        texts += [
            pad_passage(replace_word(" ".join(item), 20)),
            pad_passage(truncated),
            truncated,
        ]
    benchmark_df = frame(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark_df).collect()
    expected = {(n, n // 3): (30 if n % 3 else 31) / 36 for n in range(len(texts))}
    assert len(leaks) == len(expected)
    assert {leak[:2]: leak.similarity for leak in leaks} == pytest.approx(expected)
    assert (
        max(leak.distance for leak in leaks if leak.word_end - leak.word_start == 40)
        > 11
    )


def test_selects_earliest_best_window_with_repeated_shingles(spark):
    rng = random.Random(0)
    item = rng.choices(["ka", "mu"], k=24)
    texts = [rng.choices(["ka", "mu"], k=rng.randrange(90)) for _ in range(300)]

    def count_shingles(tokens: list[str]) -> Counter:
        return Counter(zip(*[tokens[offset:] for offset in range(5)]))

    expected = {}
    for doc_id, text in enumerate(texts):
        windows = [text[start : start + 24] for start in range(max(1, len(text) - 23))]
        overlaps = [
            (count_shingles(item) & count_shingles(window)).total()
            for window in windows
        ]
        if max(overlaps) >= 13:
            expected[doc_id] = overlaps.index(max(overlaps))

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = frame(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    leaks = find_leaks(
        docs_df, benchmark_df, LeakSearchConfig(min_similarity=0.62)
    ).collect()
    assert 20 < len(expected) < 280
    assert {leak.doc_id: leak.word_start for leak in leaks} == expected


def test_only_contaminated_rows_are_dropped(spark, like_a_cluster):
    docs_df = with_clashing_columns(documents(spark, DOCS))
    clean_df = drop_contaminated(
        docs_df,
        with_clashing_columns(frame(spark, BENCHMARK_ITEMS.items(), BENCHMARK_SCHEMA)),
    )
    rows = clean_df.collect()
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in rows) == Counter(DOCS[9:])
    assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []),
            frame(spark, BENCHMARK_ITEMS.items(), BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, DOCS[:3]), frame(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 3
    )


def test_benchmark_leaks_query_finds_all_verbatim_matches(spark, medium_data):
    def read_normalised_texts(table: str, key: str) -> dict:
        rows = read_table_rows(medium_data, table)
        return {
            row[key]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].casefold()))} "
            for row in rows
        }

    docs = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    leaks = benchmark_leaks(spark, medium_data).collect()
    assert expected and {leak[:2] for leak in leaks if leak.similarity == 1} == expected
