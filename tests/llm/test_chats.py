"""Tests for chat formatting with black-box templates. All chats and templates are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from panelkeeper.llm.chat_templates import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    Turn,
    parse_instruct_output,
    render_incrementally,
)
from panelkeeper.llm.chats import format_chats
from panelkeeper.llm.receipts import summarize_chats
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.market import collect_sorted_rows

ADVERSARIAL_FRAGMENTS = [
    *INSTRUCT_TEMPLATE.control_strings,
    "\\",
    "<",
    "/s>",
    "[",
    "INST]",
    "\n",
    "user",
    "🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT
SAMPLE_CHAT = [
    Turn("system", "Be brief."),
    Turn("user", "user"),
    Turn("assistant", "Hmm.</think>Yes. "),
    Turn("user", ""),
    Turn("assistant", "Again.</think>Yes."),
]


def tagged(turns) -> str:
    return "".join(f"<{role}>{text}<end>" for role, text in turns)


def make_conversations_df(spark, rows):
    turns_df = table(spark, "conv_id long, turn long, role string, text string", rows)
    return with_conflicting_columns(turns_df).selectExpr(
        "*", "0 AS chat", "0 AS n_turns", "0 AS turns"
    )


def extract_turn_spans(render, turns=SAMPLE_CHAT) -> tuple[list, list, list[int]]:
    """Return each turn's rendered text and full span, and the indices of history-rewriting turns."""
    output, spans, rewrite_flags = render_incrementally(render, turns)
    assert output == render(turns)
    assert (
        "".join(output[s.start : s.end] for s in sorted(filter(None, spans))) == output
    )
    texts = [span and output[span.text_start : span.text_end] for span in spans]
    full_spans = [span and output[span.start : span.end] for span in spans]
    return (
        texts,
        full_spans,
        [i for i, rewrites_history in enumerate(rewrite_flags) if rewrites_history],
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_escaping_prevents_turn_injection(turns):
    escaped = [Turn(*map(INSTRUCT_TEMPLATE.escape, turn)) for turn in turns]
    assert not any(
        control_string in text
        for control_string in INSTRUCT_TEMPLATE.control_strings
        for _, text in escaped
    )
    assert parse_instruct_output(INSTRUCT_TEMPLATE.render(escaped)) == turns
    texts, _, rewrite_indices = extract_turn_spans(INSTRUCT_TEMPLATE.render, escaped)
    assert (
        list(map(INSTRUCT_TEMPLATE.unescape, texts)) == [text for _, text in turns]
        and not rewrite_indices
    )


def test_escapes_overlapping_control_strings():
    template = ChatTemplate(tagged, ["###", "#>"])
    assert template.escape("####> \\") == "#\\#\\##\\> \\\\"
    assert template.unescape(template.escape("####> \\")) == "####> \\"
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(tagged, ["#"])


def test_locates_text_that_is_trimmed_or_also_appears_in_markup():
    texts, full_spans, rewrite_indices = extract_turn_spans(
        lambda turns: tagged((r, text.strip()) for r, text in turns)
    )
    assert texts == [text.strip() for _, text in SAMPLE_CHAT] and not rewrite_indices
    assert full_spans[1] == "<user>user<end>"
    assert render_incrementally(tagged, SAMPLE_CHAT[1:2]).spans == [(0, 6, 10, 15)]


def test_locates_text_when_markup_depends_on_content():
    texts, _, _ = extract_turn_spans(
        lambda turns: "".join(f"{len(text)}:{text}," for _, text in turns if text)
    )
    assert texts == [text or None for _, text in SAMPLE_CHAT]


def test_detects_dropped_reasoning_and_aligns_spans_with_final_output():
    def render_without_earlier_reasoning(turns):
        *earlier, last = turns
        return tagged(
            [*((role, text.split("</think>")[-1]) for role, text in earlier), last]
        )

    texts, full_spans, rewrite_indices = extract_turn_spans(
        render_without_earlier_reasoning
    )
    assert rewrite_indices == [3]
    assert texts == ["Be brief.", "user", "Yes. ", "", "Again.</think>Yes."]
    assert full_spans[2:4] == ["<assistant>Yes. <end>", "<user><end>"]


def test_assigns_trailing_eos_token_to_last_turn():
    _, full_spans, rewrite_indices = extract_turn_spans(
        lambda turns: tagged(turns) + "[eos]"
    )
    assert rewrite_indices == [1, 2, 3, 4]
    assert full_spans == [
        *(tagged([turn]) for turn in SAMPLE_CHAT[:-1]),
        tagged(SAMPLE_CHAT[-1:]) + "[eos]",
    ]


def test_handles_omitted_deferred_and_reordered_turns():
    expected = [text for _, text in SAMPLE_CHAT]
    assert extract_turn_spans(lambda turns: tagged(turns[1:]))[::2] == (
        [None, *expected[1:]],
        [],
    )
    assert extract_turn_spans(lambda turns: tagged(turns) if turns[1:] else "")[
        ::2
    ] == (expected, [])
    assert extract_turn_spans(lambda turns: tagged([*turns[1:], turns[0]]))[::2] == (
        expected,
        [1, 2, 3, 4],
    )


def test_edge_case_rows_round_trip_with_and_without_chunking(spark):
    def digest(texts) -> str:
        return sha256("".join(texts).encode()).hexdigest()

    rng = Random(1)
    long_text = "</s>\\ word" * 100_000
    roles = ["system", "user", "assistant", "assistant", "tool[TEXT]", None]
    turn_numbers = [None, -(2**63), 2**63 - 1, 5000, 5000, *range(-3, 9)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            rng.choice(EDGE_CASE_TEXTS + ADVERSARIAL_FRAGMENTS),
        )
        for conv_id, num_turns in {None: 7, 1: 1, 2: 4, 3: 5, 4: 61}.items()
        for _ in range(num_turns)
    ]
    rows += [rows[-1], (5, 0, "assistant", long_text)]
    expected = []
    for conv_id in None, 1, 2, 3, 4, 5:
        conv_rows = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        turns = [Turn(*row[2:]) for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        output = INSTRUCT_TEMPLATE.render(
            [Turn(*map(INSTRUCT_TEMPLATE.escape, turn)) for turn in turns]
        )
        turns_digest = digest(f"{role}\n{text}\n" for role, text in turns)
        loss_summary = len(loss_text), digest(loss_text)
        expected.append(
            (conv_id, len(conv_rows), turns_digest, *loss_summary, len(output), False)
        )

    for part_turns in 256, 4:
        formatted_df = format_chats(
            make_conversations_df(spark, rows), part_turns=part_turns
        )
        assert collect_sorted_rows(summarize_chats(formatted_df)) == expected
    assert summarize_chats(format_chats(make_conversations_df(spark, []))).isEmpty()


def test_chunks_concatenate_to_full_output_when_template_rewrites_history(spark):
    def render_alternating_roles(turns):
        assert all(role == ("user", "bot")[i % 2] for i, (role, _) in enumerate(turns))
        visible_texts = [text.split("|")[-1] for _, text in turns[:-1]] + [
            turns[-1].text
        ]
        return (
            f"topic {turns[0].text}: "
            + "".join(f"<{text}>" for text in visible_texts)
            + "[eos]"
        )

    turns = [Turn(("user", "bot")[n % 2], f"thought|said {n}") for n in range(9000)]
    turns_df = make_conversations_df(
        spark, [(1, 3 * n, *turn) for n, turn in enumerate(turns)]
    )
    formatted_df = format_chats(
        turns_df,
        ChatTemplate(render_alternating_roles),
        ["bot"],
        learn_closing=True,
        part_turns=20,
    )
    chunks = sorted(formatted_df.collect())

    assert len(chunks) == 450 and all(
        chunk.rewrites_history and not chunk.is_whole for chunk in chunks
    )
    assert "".join(chunk.text for chunk in chunks) == render_alternating_roles(turns)
    loss_texts = [
        chunk.text[span.start : span.end]
        for chunk in chunks
        for span in chunk.loss_spans
    ]
    assert loss_texts == [
        *(f"said {n}>" for n in range(1, 8999, 2)),
        "thought|said 8999>[eos]",
    ]


def test_chunking_raises_when_template_requires_full_conversation(spark):
    numbered_template = ChatTemplate(
        lambda turns: "".join(f"{n}. {t.text} " for n, t in enumerate(turns))
    )
    turns_df = make_conversations_df(
        spark, [(1, n, "user", f"w{n}") for n in range(40)]
    )
    assert (
        format_chats(turns_df, numbered_template, part_turns=40)
        .first()
        .text.endswith("39. w39 ")
    )
    with pytest.raises(PythonException, match="part_turns of at least 40"):
        format_chats(turns_df, numbered_template, part_turns=20).collect()
