import json
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoalmesh.llm import bpe
from shoalmesh.llm.inputs import load_default_vocabulary
from shoalmesh.llm.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, table

EDGE_CASE_FRAGMENTS = [
    *"ab z\n\t'.1é漢🙂\u00a0\u2003\u0085\x1c\u3000",
    *(
        "  ",
        "\n\n",
        "'ll",
        "'s",
        " the",
        "1234",
        "<|endoftext|>",
        "<|endof",
        "....",
        " \u00a0",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def assert_equal_to_library(spark, vocabulary, texts, **options):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    docs = make_documents(spark, enumerate(texts))
    rows = bpe.encode(docs, vocabulary, round_trip=True, **options).collect()

    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_repairs_chunk_boundaries_in_words_whitespace_and_special_tokens(
    spark, vocabulary
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=2000)) for _ in range(60)]
    texts += [
        "".join(rng.choices("漢字仮名交", k=3000)),
        "".join(rng.choices(" \n\t", k=3000)),
    ]

    assert_equal_to_library(spark, vocabulary, texts + EDGE_CASE_TEXTS)


@pytest.mark.parametrize("shared_chunks", [0, 5, 1000])
def test_shared_passages_and_duplicate_rows(spark, vocabulary, shared_chunks):
    rng = random.Random(2)
    passage = generate_text(rng, 800)
    texts = [
        generate_text(rng, n) + passage + generate_text(rng, 9) for n in range(1, 20)
    ] + [passage] * 5

    assert_equal_to_library(spark, vocabulary, texts, shared_chunks=shared_chunks)


def test_very_long_texts(spark, vocabulary):
    texts = [generate_text(random.Random(3), 50_000), " " * 1_100_000 + "x"]

    assert_equal_to_library(spark, vocabulary, texts)


def test_windows_grow_when_merges_cross_word_boundaries(spark, vocabulary, tmp_path):
    # Synthetic vocabulary whose merges pair adjacent words, counting from the start of a run.
    merges = [
        ["Ġ", "a"],
        ["Ġ", "b"],
        ["Ġa", "Ġa"],
        ["Ġa", "Ġb"],
        ["ĠaĠa", "ĠaĠa"],
        ["Ġb", "Ġb"],
    ]
    tokens = ["a", "b", "Ġ", *map("".join, merges)]
    spec = json.loads(vocabulary.definition) | {"added_tokens": []}
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "pairs.json").write_text(json.dumps(spec))
    rng = random.Random(4)
    texts = [
        "".join(rng.choices([" a", " b", "b"], [8, 2, 1], k=5000)) for _ in range(20)
    ]

    assert_equal_to_library(spark, Vocabulary.from_file(tmp_path / "pairs.json"), texts)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    partial_char_ids = tokenizer.encode("漢").ids[:1]
    id_lists = [
        [15496, 50256],
        [*partial_char_ids, 64],
        [99_999, 64],
        [],
        None,
        [None, -1, 64],
    ]
    encoded = table(spark, list(enumerate(id_lists)), "row long, ids array<int>")

    decoded = [
        row.decoded for row in bpe.decode(encoded, vocabulary).orderBy("row").collect()
    ]

    assert decoded[:4] == tokenizer.decode_batch(
        id_lists[:4], skip_special_tokens=False
    )
    assert decoded[4:] == ["", "a"]


def test_empty_input_and_column_name_collisions(spark, vocabulary):
    docs = make_documents(spark, [(None, "a")]).withColumns(
        {"ids": F.lit("x"), "key": F.lit("y")}
    )

    assert bpe.encode(make_documents(spark, []), vocabulary).count() == 0
    assert tuple(bpe.encode(docs, vocabulary).first()) == (None, "a", [64], "y")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
