r"""Convert chat transcripts to one training example per assistant reply with native DataFrame operations.

A turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. Within the text, `<|` is escaped as
`<\|`, and any run of backslashes already between the two characters gains one more. This prevents
marker injection, leaves all other text unchanged, and is reversible. Roles are percent-encoded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def build_prefix_examples(
    turns: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 32
) -> DataFrame:
    """Build one example per assistant turn, with earlier turns as context and the reply as target.

    `turns` must have conv_id, turn, role and text; other columns are ignored. The result has
    conv_id, `n_turns`, the formatted `text`, the reply's code point offsets [`loss_start`,
    `loss_end`), and `is_complete`, which marks examples that contain the whole conversation. With
    `keep_unanswered`, a conversation that does not end with a reply gets a final, complete example
    with an empty loss span.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null conv_id
    form one conversation. Empty input produces no examples.

    Each example includes all preceding turns, so a conversation must fit in a single value. Output
    size is quadratic in conversation length, so examples are built in groups of `examples_per_task`.
    """
    ends_example = F.col("is_reply") | (F.col("is_complete") & F.lit(keep_unanswered))
    example_bounds = F.struct("n_turns", "end", "loss_start", "loss_end", "is_complete")
    conversations = (
        _format_turns_with_offsets(turns)
        .groupBy("conv_id")
        .agg(
            _concat_in_order(F.col("formatted"), F.col("n_turns")).alias("transcript"),
            F.sort_array(F.collect_list(F.when(ends_example, example_bounds))).alias(
                "cuts"
            ),
        )
        .where(F.size("cuts") > 0)
    )
    group_start = F.explode(
        F.sequence(F.lit(1), F.size("cuts"), F.lit(examples_per_task))
    )
    groups = (
        conversations.withColumn("first_cut", group_start)
        .withColumn("cuts", F.slice("cuts", "first_cut", examples_per_task))
        .withColumn("transcript", F.left("transcript", F.element_at("cuts", -1)["end"]))
        .repartition("conv_id", "first_cut")
    )
    return groups.select("conv_id", "transcript", F.inline("cuts")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
        "is_complete",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript into an array of structs with each turn's original role and text."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            F.url_decode(role_and_text[0]).alias("role"),
            _unescape(role_and_text[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts from examples built with `keep_unanswered`.

    The checksums can be reconciled with the source: `turns_sha256` covers each turn's role and
    text, both followed by a line feed, and `loss_sha256` covers all trainable text in order.
    `formatted_chars` is the length of the complete example, and `example_chars` is the total length
    of all examples.
    """
    text = F.col("text")
    loss_length = F.col("loss_end") - F.col("loss_start")
    lines = F.transform(
        parse_turns(text),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    parsed_df = examples.select(
        "conv_id",
        F.length(text).cast("long").alias("n_chars"),
        F.when(F.col("is_complete"), lines).alias("lines"),
        _unescape(F.substring(text, F.col("loss_start") + 1, loss_length)).alias(
            "reply"
        ),
    )
    totals_df = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("lines")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join("lines", ""), 256)).alias("turns_sha256"),
        _concat_in_order(F.col("reply"), F.col("n_chars")).alias("trainable"),
        F.max("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
        F.sum("n_chars").alias("example_chars"),
    )
    return totals_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trainable").cast("long").alias("loss_chars"),
        F.sha2("trainable", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
        "example_chars",
    )


def _concat_in_order(text: Column, sort_key: Column) -> Column:
    """Return an aggregate expression that concatenates a group's texts ordered by `sort_key`."""
    parts = F.collect_list(F.struct(sort_key.alias("order"), text.alias("text")))
    return F.array_join(F.sort_array(parts)["text"], "")


def _format_turns_with_offsets(turns: DataFrame) -> DataFrame:
    """Format each turn and add its row number and offsets within the conversation's transcript."""
    turns = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    loss_length = F.when(F.col("is_reply"), F.length("body")).otherwise(0)
    return (
        turns.repartition("conv_id")
        .withColumns(
            {"body": _escape(F.col("text")), "is_reply": F.col("role") == "assistant"}
        )
        .withColumn("formatted", F.concat(header, "body", F.lit(TURN_END)))
        .withColumns(
            {
                "n_turns": F.row_number().over(turn_window),
                "end": F.sum(F.length("formatted")).over(cumulative_window).cast("int"),
                "is_complete": F.lead("is_reply").over(turn_window).isNull(),
            }
        )
        .withColumn("loss_end", F.col("end") - len(TURN_END))
        .withColumn("loss_start", F.col("loss_end") - loss_length)
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")
