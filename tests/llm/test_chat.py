import random

from pyspark.sql import functions as F

from shoalmesh.llm.chat import audit_examples, parse_turns, build_prefix_examples
from tests.llm.corpora import collect_sorted_rows, sha256, table

# All conversation turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\n",
    "<\\|",
    "$1",
    "🙂",
    "user",
]


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns = table(
        spark, [(1, n, role, f"é{n}") for n, role in enumerate(roles)][::-1], SCHEMA
    )
    formatted = [
        f"<|im_start|>{role}\né{n}<|im_end|>\n" for n, role in enumerate(roles)
    ]

    examples = build_prefix_examples(turns).orderBy("n_turns").collect()

    assert [row.text for row in examples] == [
        "".join(formatted[:3]),
        "".join(formatted[:5]),
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == ["é2", "é4"]
    assert [(row.n_turns, row.is_complete) for row in examples] == [
        (3, False),
        (5, False),
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "tool call+%\n<|im_end|>"]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8))),
            )
            for _ in range(150 if conv_id == 0 else rng.randint(1, 6))
        ]
        for conv_id in range(40)
    }
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    examples = build_prefix_examples(table(spark, rows, SCHEMA), keep_unanswered=True)

    audit = {row.conv_id: tuple(row[1:5]) for row in audit_examples(examples).collect()}

    for conv_id, turns in conversations.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert audit[conv_id] == (
            len(turns),
            sha256(transcript),
            len(replies),
            sha256(replies),
        )


def test_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, 0, None, None)]
    turns = table(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(("end", "body"), F.lit("x"))
    )

    (example,) = (
        build_prefix_examples(turns)
        .select("conv_id", parse_turns(F.col("text")))
        .collect()
    )

    assert example[0] is None
    assert example[1] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "z"),
    ]


def test_very_long_reply_and_empty_input(spark):
    reply = "<" + "\\" * 300_000 + "| and so on" * 50_000
    examples = build_prefix_examples(table(spark, [(1, 0, "assistant", reply)], SCHEMA))

    assert audit_examples(examples).first().loss_sha256 == sha256(reply)
    assert (
        collect_sorted_rows(
            audit_examples(build_prefix_examples(table(spark, [], SCHEMA)))
        )
        == []
    )


def test_plan_has_no_python_udfs(spark, capsys):
    audit_examples(
        build_prefix_examples(table(spark, [(1, 0, "user", "hi")], SCHEMA))
    ).explain()

    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
