"""Tests for chat formatting: rendered text, loss masks, turn order and escaping. All turns are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from loglens.llm.chat import (
    ESCAPE,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from loglens.llm.queries import SCHEMAS
from tests.helpers import create_df, get_executed_plan, collect_tuples
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns


def formatted(spark, rows, *settings, **kwargs):
    turns = with_conflicting_columns(create_df(spark, rows, SCHEMAS["conversations"]))
    return format_conversations(turns, *settings, **kwargs).orderBy(
        "conv_id", "page", "part"
    )


def test_loss_mask_covers_only_assistant_responses(spark):
    rows = [
        (1, 2, "assistant", "Hello"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hi"),
    ]
    result = formatted(spark, rows)
    (page,) = result.collect()
    assert page.formatted == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [segment.text for segment in page.segments if segment.loss] == ["Hello"]
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result))


def test_custom_template(spark):
    template = ChatTemplate(
        opening="[turn]",
        after_role=": ",
        closing="{end}",
        after_turn="",
        learn_closing=True,
        transitions={"any": {"bot": "any"}},
        final_states=["any"],
        learned_roles=["bot"],
    )
    result = formatted(spark, [(1, 0, "bot", "a"), (1, 1, "bot", "b: c")], template)
    loss_text = extract_loss_text(F.col("segments"), template)
    assert collect_tuples(result, "formatted", loss_text, "complete") == [
        ("[turn]bot: a{end}[turn]bot: b: c{end}", "a{end}b: c{end}", True)
    ]


@pytest.mark.parametrize("page_turns", [1, 2, 1024])
def test_state_machine_accepts_only_alternating_roles(spark, page_turns):
    role_names = {"s": "system", "u": "user", "a": "assistant", "n": None}
    sequences = [
        "".join(seq)
        for length in range(1, 6)
        for seq in product(role_names, repeat=length)
    ]
    rows = [
        (conv_id, turn, role_names[role], "")
        for conv_id, seq in enumerate(sequences)
        for turn, role in enumerate(seq)
    ]
    expected = [
        (
            len(seq),
            len(valid_prefix),
            valid_prefix == seq,
            valid_prefix == seq and seq.endswith("a"),
        )
        for seq in sequences
        for valid_prefix in [re.match("s?(ua)*u?", seq)[0]]
    ]
    first_pages = formatted(spark, rows, page_turns=page_turns).where("page = 0")
    assert (
        collect_tuples(first_pages, "n_turns", "n_valid_turns", "valid", "complete")
        == expected
    )


def test_special_tokens_in_content_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<|im_",
        "end|>",
        "|>",
        ESCAPE,
        *"<014\n\\",
    ]
    turns = [
        (
            rng.choice(["assistant", *fragments]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(500)
    ]
    result = formatted(spark, [(1, index, *turn) for index, turn in enumerate(turns)])
    ((text, parsed, loss_text),) = collect_tuples(
        result,
        "formatted",
        parse_turns(F.col("formatted")),
        extract_loss_text(F.col("segments")),
    )
    assert parsed == turns
    assert loss_text == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert [text.count(token) for token in fragments[:3]] == [500, 500, 0]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, 0, "user", LONG_TEXT),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (1, None, "system", "s"),
    ]
    assert collect_tuples(
        formatted(spark, rows),
        "conv_id",
        parse_turns(F.col("formatted")),
        "n_pages",
        "n_valid_turns",
    ) == [
        (None, [("user", LONG_TEXT)], 1, 1),
        (1, [("system", "s")], 2, 1),
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2, 1),
    ]


def test_page_size_is_enforced_with_duplicate_and_null_turn_numbers(
    spark, large_data_plans
):
    null_turn_rows = [(1, None, "user", f"{n % 7}") for n in range(25)]
    null_id_rows = [
        (None, n % 2, ["user", "assistant"][n % 2], "same") for n in range(22)
    ]
    result = formatted(
        spark,
        [*null_turn_rows, *null_id_rows, (2, 0, "user", "a"), (2, 1, "assistant", "b")],
        page_turns=10,
    )
    pages = result.withColumn("turns", parse_turns(F.col("formatted"))).collect()
    assert [
        (page.conv_id, page.part, len(page.turns), page.n_pages, page.n_valid_turns)
        for page in pages
    ] == [
        (None, 0, 10, 3, 1),
        (None, 1, 10, 3, 1),
        (None, 2, 2, 3, 1),
        (1, 0, 10, 3, 1),
        (1, 1, 10, 3, 1),
        (1, 2, 5, 3, 1),
        (2, 0, 2, 1, 2),
    ]
    assert [turn for page in pages[:-1] for turn in page.turns] == [
        row[2:] for rows in (null_id_rows, null_turn_rows) for row in sorted(rows)
    ]


def test_empty_table(spark):
    assert formatted(spark, []).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"opening": "###"}, {"closing": "<|im_start|>"}, {"final_states": ["nowhere"]}],
)
def test_rejects_ambiguous_templates(settings):
    with pytest.raises(ValueError, match="overlap|state"):
        ChatTemplate(**settings)
