"""Tests for chat formatting. All chat turns are synthetic."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from starhouse.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
)
from starhouse.llm.expressions import exclusive_prefix_sums
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, create_df, collect_tuples

TEMPLATE = ChatTemplate()
# Text that ends in "@" overlaps with this template's closing delimiter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", {"user": ("U>", "@@"), "assistant": ("A>", "@@")}, ("R>", "T>", "@@")
)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def format_and_parse(spark, rows, template=TEMPLATE) -> list[tuple]:
    formatted_df = format_conversations(
        create_turns_df(spark, rows).repartition(3), template
    )
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"), template)
    return collect_sorted(
        formatted_df.select("conv_id", template.parse(col("formatted")), loss_texts)
    )


def test_only_conflicting_text_is_escaped(spark):
    rows = [(1, 2, "assistant", "é</s> <b>"), (1, 0, "system", "a & <b> [1]")]
    rows += [(1, 1, "user", "&#60;"), (1, 3, "tool", "")]
    formatted_df = format_conversations(create_turns_df(spark, rows), TEMPLATE)
    text = "<s><<SYS>>a & <b> [1]<</SYS>>[INST]&#38;#60;[/INST][ANSWER]é&#60;/s> <b></s>[ROLE]tool[TEXT][/TEXT]"
    assert collect_tuples(formatted_df) == [(1, text, [(text.index("é"), 14)])]
    assert_no_python_udfs(formatted_df)


@pytest.mark.parametrize("template", [TEMPLATE, OVERLAPPING_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = Random(0)
    fragments = [*template.control_strings, *"".join(template.control_strings)]
    fragments += ["&", "&#38;", "&#60;", "&#64;", "#91;", "\n"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations.append(
        [
            ("assistant", text)
            for text in [
                *EDGE_CASE_TEXTS[1:],
                generate_text(0, 100_000),
                "<[" * 100_000,
            ]
        ]
    )
    conversations.append([("assistant", str(n)) for n in range(3000)])
    rows = [
        (conv_id, turn, role, text)
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    expected = [
        (conv_id, turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in enumerate(conversations)
    ]
    assert format_and_parse(spark, rows, template) == expected


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, "assistant", None), (None, 0, None, "x")]
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert format_and_parse(spark, rows) == [
        (None, [("", "x")], []),
        (1, expected_turns, [""]),
    ]


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        "<s>[INST]<s>[/INST]",
        None,
    ]
    parsed_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        TEMPLATE.parse(col("text"))
    )
    assert collect_tuples(parsed_df) == [(None,)] * len(texts)


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate(begin="[INST")


def test_empty_table(spark):
    assert format_and_parse(spark, []) == []


@pytest.mark.parametrize("count", [0, 1, 64, 200])
def test_exclusive_prefix_sums(spark, count):
    numbers = F.slice(sequence(lit(1), lit(200)), 1, count)
    assert spark.range(1).select(exclusive_prefix_sums(numbers)).first()[0] == list(
        accumulate(range(count))
    )
