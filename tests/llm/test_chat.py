"""Tests for chat templates and formatting. All conversations defined here are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tests.llm.corpora import with_conflicting_columns
from tractwise.llm.chat import (
    INSTRUCT,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from tractwise.llm.templates import (
    Block,
    Constant,
    Output,
    Template,
    TemplateError,
    Variable,
)
from tractwise.runtime import create_literal_df
from tractwise.sources.tables import read_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

adversarial_text = st.lists(
    st.sampled_from([*INSTRUCT.controls, *"\\[]</s> \n😀"])
).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), turns_digest, len(loss_text), loss_digest


def test_per_turn_rendering_matches_full_rendering():
    source = """{# a comment #}{{ bos -}}
        {% for m in messages -%}
            {% set tag = upper(m.role) if m.role in ('user', 'bot') else '?' -%}
            {{ tag }}{{ loop.index0 + 1 }}/{{ loop.length }}:
            {%- if m.role == 'bot' and not loop.first %}
                {%- generation %}{{ trim(m.text) }}.{% endgeneration %}
            {%- elif length(m.text) % 2 or loop.last %}odd{% else %}even{% endif %}
        {%- endfor %}!"""
    render = Template.parse(source, {"bos": "^"}).compile()
    turns = [("user", "😀😀"), ("bot", " é "), ("tool", "")]
    rendered = render(turns, 0, 3)
    assert rendered.text == "^USER1/3:evenBOT2/3:é.?3/3:odd!"
    assert [rendered.text[start:end] for start, end in rendered.spans] == ["é."]
    assert (
        "".join(render([turn], i, 3).text for i, turn in enumerate(turns))
        == rendered.text
    )


def test_parse_applies_constant_folding():
    conditional = "{% if n > 2 %}{{ n }}{% else %}{{ m.role }}{% endif %}"
    body = "{% set n = 1 + 2 %}<{{ upper(tag) }}" + conditional + ">{{ m.text }}"
    template = Template.parse(wrap_in_message_loop(body), {"tag": "x"})
    assert template.turn == Block(
        (Output(Constant("<X3>")), Output(Variable("m.text")))
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.text.upper() }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ 'a' * 1000 }}"),
        wrap_in_message_loop("{{ [x for x in m.text] }}"),
        wrap_in_message_loop("{{ messages }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{% if m.role %}"),
        wrap_in_message_loop("{{ m.text"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        "{{ m.text }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        Template.parse(source, {})


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    escaped = [tuple(map(INSTRUCT.escape, turn)) for turn in turns]
    assert not any(
        token in text
        for turn in escaped
        for text in turn
        for token in INSTRUCT.controls
    )
    rendered = Template.parse(INSTRUCT.template, INSTRUCT.constants).compile()(
        escaped, 0, len(turns)
    )
    assert list(parse_turns(rendered.text)) == turns
    loss_texts = [
        INSTRUCT.unescape(rendered.text[start:end]) for start, end in rendered.spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_formats_conversation_with_loss_mask(spark):
    turns_df = create_literal_df(
        spark, [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    expected_text = r"<s>[INST] Hi [/INST][REPLY] 😀<\/s></s>"
    assert rows(format_conversations(turns_df)) == [
        (1, 0, True, expected_text, [(28, 34)])
    ]
    assert rows(audit_conversations(format_conversations(turns_df.limit(0)))) == []


@pytest.mark.parametrize("part_bytes", [300, 1 << 22])
def test_edge_case_rows_round_trip_with_and_without_splitting(spark, part_bytes):
    long_conversation = [
        ("assistant" if n % 2 else "user", f"turn {n}") for n in range(40)
    ]
    long_conversation.append(("assistant", "[INST]" * 100_000))
    records = [
        (2, None, "user", "last"),
        (2, 0, None, None),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
    ]
    records += [(3, 0, "assistant", "")] * 2 + [
        (None, n, *turn) for n, turn in enumerate(long_conversation)
    ]
    turns_df = with_conflicting_columns(
        create_literal_df(spark, records, TURNS_SCHEMA).coalesce(2), "formatted"
    )
    audit_rows = rows(
        audit_conversations(format_conversations(turns_df, part_bytes=part_bytes))
    )
    assert [row[:-1] for row in audit_rows] == [
        (None, *expected_digests(long_conversation)),
        (
            2,
            *expected_digests(
                [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
            ),
        ),
        (3, *expected_digests([("assistant", "")] * 2)),
    ]


def test_split_conversation_concatenates_to_full_text(spark):
    turns_df = create_literal_df(
        spark, [(7, n // 2, "user", "again") for n in range(30)], TURNS_SCHEMA
    )
    parts = rows(
        format_conversations(turns_df, part_bytes=400),
        "first_turn",
        "whole",
        "formatted",
    )
    assert len(parts) > 4 and not any(is_whole for _, is_whole, _ in parts)
    assert "".join(text for *_, text in parts) == "<s>" + "[INST] again [/INST]" * 30


def test_sample_conversations_round_trip(spark, medium_dir):
    source_table = pq.read_table(f"{medium_dir}/conversations.parquet")
    turns_by_id = defaultdict(list)
    for turn in source_table.sort_by("turn").to_pylist():
        turns_by_id[turn["conv_id"]].append((turn["role"], turn["text"]))
    formatted_df = format_conversations(read_table(spark, medium_dir, "conversations"))
    actual = {row[0]: row[1:-1] for row in rows(audit_conversations(formatted_df))}
    assert actual == {
        conv_id: expected_digests(turns) for conv_id, turns in turns_by_id.items()
    }
