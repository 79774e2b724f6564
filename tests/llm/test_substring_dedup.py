import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoalmesh.llm.substring_dedup import remove_duplicate_substrings
from shoalmesh.llm.suffix_array import (
    MergedSuffixIndex,
    compute_lcp_array,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    sort_rows,
    generate_text,
)
from tests.llm.plain import without_repeats

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=40
).map(bytes)
REPETITIVE_BYTE_STRINGS = st.tuples(
    SHORT_BYTE_STRINGS, st.integers(1, 6), SHORT_BYTE_STRINGS
).map(lambda p: p[0] * p[1] + p[2])


def removed(docs, **options):
    return sort_rows(
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_duplicate_substrings(docs, **options).collect()
    )


@given(REPETITIVE_BYTE_STRINGS, st.integers(1, 50))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text + b"\x02", np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [data[start : start + depth].tobytes() for start in suffix_array]

    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    assert compute_lcp_array(data, suffix_array, depth).tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


@given(REPETITIVE_BYTE_STRINGS, st.integers(1, 20))
def test_merge_keeps_first_occurrence_of_each_substring(text, length):
    text += bytes(length)
    starts = range(len(text) - length + 1)
    merged = MergedSuffixIndex(np.frombuffer(text, np.uint8), length)

    def find_first_occurrences(offsets):
        first_offsets = {
            text[offset : offset + length]: offset for offset in reversed(offsets)
        }
        return [offset for _, offset in sorted(first_offsets.items())]

    for batch_start in starts[::17]:
        merged.merge(
            np.array(find_first_occurrences(starts[batch_start : batch_start + 17]))
        )

    assert merged.starts.tolist() == find_first_occurrences(starts)


def test_duplicate_documents_shared_passages_and_periodic_text(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    originals = [generate_text(rng, rng.randint(5, 300)) for _ in range(25)]
    texts = [
        *originals,
        *originals[:5],
        *(replace_random_words(rng, text, 3) for text in originals[5:15]),
        *(
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
            for _ in range(10)
        ),
        *("x" * n for n in (99, 100, 101, 10_000)),
        "é漢" * 300,
        "\x00" * 150,
        generate_text(rng, 12_000) + passage,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]

    assert removed(make_documents(spark, reversed(rows))) == without_repeats(rows, 100)


def test_boilerplate_in_most_documents_across_many_shards(spark, as_if_huge):
    rng = random.Random(2)
    texts = (
        f"{generate_text(rng, 6, 3)} all rights reserved {generate_text(rng, 6, 3)}"
        for _ in range(400)
    )
    rows = list(enumerate(texts))

    result = removed(make_documents(spark, rows), min_bytes=24, shard_bytes=500)

    assert result == without_repeats(rows, 24)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(3), 100).replace("ö", "o")[:120]
    rows = [(1, text[:60]), (2, text[60:]), (3, text)]

    assert [row[2] for row in removed(make_documents(spark, rows))] == [0, 0, 0]


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text, other_text = (generate_text(random.Random(seed), 50) for seed in (4, 5))
    rows = [(1, text), (1, text), (2, text), (None, text)]
    docs = make_documents(spark, [*rows, (3, other_text + "a"), (3, other_text + "b")])
    result = removed(
        docs.withColumns(dict.fromkeys(("place", "count", "bounds"), F.lit("x")))
    )

    assert [row for row in result if row[0] != 3] == without_repeats(rows, 100)
    assert sorted(row[2] for row in result if row[0] == 3) == [
        0,
        len(other_text.encode()),
    ]


def test_empty_input_and_invalid_min_bytes(spark):
    assert removed(make_documents(spark, [])) == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(make_documents(spark, []), min_bytes=3)
