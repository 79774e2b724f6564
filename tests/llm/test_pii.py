import random

from pyspark.sql import functions as F

from shoalmesh.llm.pii import BASIC_PII_KINDS, detect_pii, mask_pii
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.plain import find_pii_spans

# All addresses, numbers and secrets in this file are synthetic test data.
MASKING_CASES = {
    "🙂 Write to Jo.Doe+x@mail.example.com.": "🙂 Write to <EMAIL>.",
    "from 192.0.2.1 or 2001:db8::8a2e:7334": "from <IP> or <IPV6>",
    "pay 4111-1111 1111 1111, call +1 (202) 555-0100.": "pay <CARD>, call <PHONE>.",
    "me@192.0.2.1": "<EMAIL>",
    "ftp://jo:hunter2@localhost/x": "ftp://<LOGIN>@localhost/x",
    'Password=abc12345. "token": "0f0f0f0f0f"': 'Password=<SECRET>. "token": "<SECRET>"',
    "key AKIA" + "EXAMPLE0" * 2 + " here": "key <SECRET> here",
    "IBAN: GB82 WEST 1234 5698 7654 32 please": "IBAN: <ACCOUNT> please",
    "account no. 1234-5678, SSN 000-12-3456": "account no. <ACCOUNT>, SSN <ACCOUNT>",
    '<a href="tel:555-0100">': '<a href="tel:<PHONE_LINK>">',
    "at 12 Old Example Road, upstairs": "at <STREET>, upstairs",
}
NON_PII_TEXTS = [
    "version 1.2.3 and 256.1.1.1 at 12:30:45, see std::abc::def",
    "a@b, 4111 1111 1111 1112 and +1 555",
    "the secret: patience, on account of 3 tokens, 5 miles down the road",
    "IBAN GB83 WEST 1234 5698 7654 32 at https://example.com:8080/a",
]


def test_parsers_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"01..@@+- (aZé_",
        "1.2",
        "0255",
        "256",
        "a.b",
        "0000",
        "4111111111111111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(6000)]

    detected = detect_pii(make_documents(spark, enumerate(texts))).collect()

    assert {span.kind for row in detected for span in row.spans} == set(BASIC_PII_KINDS)
    for row in detected:
        assert row.spans == find_pii_spans(row.text), row.text


def test_masks_pii_without_false_positives(spark):
    texts = [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]

    masked = (
        mask_pii(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )

    assert [row.text for row in masked] == [
        MASKING_CASES.get(text, text) for text in texts
    ]


def test_very_long_runs_of_anchors_take_linear_time(spark):
    anchors = [
        "1",
        "1.",
        "a@",
        "+1",
        "1:",
        "://",
        "token=",
        "iban ab12",
        " road",
        "akia",
        "account ",
    ]
    texts = [anchor * 20_000 + " a@example.com" for anchor in anchors] + [
        "0" * 9000 + ".1.1.1"
    ]

    detected = (
        detect_pii(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )

    assert [row.spans[-1].kind for row in detected] == ["email"] * len(anchors) + ["ip"]


def test_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs = make_documents(spark, [(None, "a@b.c")] * 2).withColumn("spans", F.lit("x"))

    assert collect_sorted_rows(mask_pii(docs)) == sort_rows(
        [(None, "<EMAIL>", "x")] * 2
    )
    assert detect_pii(docs).first().spans == [("email", 0, 5)]
    assert detect_pii(make_documents(spark, [])).count() == 0
