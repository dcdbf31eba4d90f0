"""Round-trip tests for chat formatting. All conversation data is synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, table
from tillworks.llm.chats import ChatTemplate, format_chats, extract_loss_text
from tillworks.llm.queries import compute_chat_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"\\\\#<>|: \n\r$é😀a",
    "### ",
    "</turn>",
    "</turn>\n",
    "### assistant: ",
    "||",
    "<<",
]


def generate_adversarial_turns():
    rng = random.Random(1)

    def random_content():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    def random_role():
        return rng.choice(["user", "assistant", "assistant", None, random_content()])

    turn_numbers = [None, *range(8)]
    rows = [
        (rng.randrange(200), rng.choice(turn_numbers), random_role(), random_content())
        for _ in range(2000)
    ]
    return [
        *rows,
        rows[0],
        (None, 0, "assistant", None),
        (-1, 0, "assistant", "\\### " * 100_000),
    ]


def group_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<<", "::", "||", "")]
)
def test_adversarial_content_round_trips(spark, template):
    rows = generate_adversarial_turns()
    text_col = F.col("text")
    formatted = format_chats(
        table(spark, TURNS_SCHEMA, rows), template, turns_per_part=None
    )
    loss_text_col = extract_loss_text(text_col, F.col("loss_spans"))
    parsed = formatted.select("conv_id", template.parse(text_col), loss_text_col)
    expected = group_by_conversation(rows)
    assert parsed.count() == len(expected)
    for conv_id, turns, loss_text in parsed.collect():
        assert list(map(tuple, turns)) == expected[conv_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize(
    "parts", [("#",), ("||", ": ", "<|", ""), ("a<|b", ": ", "<|", "")]
)
def test_rejects_template_with_ambiguous_delimiters(parts):
    with pytest.raises(ValueError):
        ChatTemplate(*parts)


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 1, "assistant", r"\### x </turn>", 0), (1, 0, "user", "é: ## <b>", 0)]
    (chat,) = format_chats(table(spark, f"{TURNS_SCHEMA}, part int", rows)).collect()
    assert (
        chat.text
        == "### user: é: ## <b></turn>\n### assistant: \\\\#\\## x <\\/turn></turn>\n"
    )
    assert [chat.text.encode()[start:end] for start, end in chat.loss_spans] == [
        rb"\\#\## x <\/turn>"
    ]


def test_long_conversation_is_split_losslessly(spark):
    turns = table(
        spark, TURNS_SCHEMA, [(1, n, "assistant", f"{n}\\") for n in range(5000)]
    )
    parts = sorted(format_chats(turns, turns_per_part=1000).collect())
    (full_chat,) = format_chats(turns, turns_per_part=None).collect()
    assert [len(part.loss_spans) for part in parts] == [1000] * 5
    assert "".join(part.text for part in parts) == full_chat.text


def test_digests_match_input_with_one_shuffle_and_no_python_udfs(spark):
    def compute_expected_digests(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_hash, len(loss_text), loss_hash

    rows = generate_adversarial_turns()
    result = compute_chat_digests(table(spark, TURNS_SCHEMA, rows)).drop(
        "formatted_chars"
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    expected = [
        compute_expected_digests(*item) for item in group_by_conversation(rows).items()
    ]
    assert sort_rows(result) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(table(spark, TURNS_SCHEMA, [])).collect() == []
