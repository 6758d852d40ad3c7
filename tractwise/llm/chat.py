"""Render conversation turns as training text with a loss mask.

A normal-sized conversation takes one shuffle and becomes one row. A conversation too large for one
task is indexed by a distributed sort and rendered in parts that concatenate to the same text.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tractwise.llm.batches import map_groups
from tractwise.llm.columns import get_column, text_or_empty
from tractwise.llm.templates import Template
from tractwise.operators.joins import LookupTable
from tractwise.operators.ranking import running_totals
from tractwise.runtime import materialize, ship_package

PART_BYTES = 4 << 20

# Added to each turn's role and text size so that parts made of empty turns are also bounded.
_TURN_OVERHEAD_BYTES = 64

_RENDERED_SCHEMA = "formatted string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


@dataclass(frozen=True)
class ChatFormat:
    """A chat ``template``, its ``constants`` and the ``controls`` strings that delimit turns.

    Roles and text are escaped before rendering, so message content cannot inject a control string.
    """

    template: str
    controls: tuple[str, ...]
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters, and none may be a backslash"
            )

    def escape(self, text: str) -> str:
        """Double every backslash and insert one after each control string's first character."""
        controls = self.controls
        if not any(special in text for special in ("\\", *controls)):
            return text
        patterns = (
            f"{re.escape(first)}(?={re.escape(''.join(rest))})"
            for first, *rest in controls
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT = ChatFormat(
    template="""
        {{- bos -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                [INST] {{ message.text }} [/INST]
            {%- elif message.role == 'assistant' -%}
                [REPLY] {% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT] {{ message.text }} [/ROLE]
            {%- endif -%}
        {%- endfor -%}
        {%- if generation_prompt %}[REPLY] {% endif -%}
    """,
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
    constants={"bos": "<s>", "eos": "</s>", "generation_prompt": False},
)

_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\] (?P<other>.*?) \[/ROLE\]",
    re.DOTALL,
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``first_turn``, ``whole``, ``formatted`` and ``loss_spans``: the start and
    exclusive end, in code points, of each span that the template marks as generated. A
    conversation larger than ``part_bytes`` may be split into several rows with ``whole`` set to
    false; concatenate them in ``first_turn`` order.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are preserved.
    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = (
        F.make_valid_utf8(text_or_empty(turns_df, name)) for name in ("role", "text")
    )
    turn = get_column(turns_df, "turn")
    messages_df = turns_df.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(get_column(turns_df, "conv_id")).alias("key"),
        F.struct(
            turn.isNull().alias("unnumbered"),
            turn,
            role.alias("role"),
            text.alias("text"),
        ).alias("message"),
        (F.octet_length(role) + F.octet_length(text) + _TURN_OVERHEAD_BYTES).alias(
            "bytes"
        ),
    )
    sizes_df = messages_df.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized_keys_df = materialize(
        sizes_df.filter(F.col("bytes") > part_bytes).select("key")
    )
    if oversized_keys_df.count():
        lookup = LookupTable(oversized_keys_df, "key")
        regular_df = lookup.join(messages_df, "left_anti")
        oversized_df = lookup.matching(messages_df)
        parts_df = _group_whole_conversations(regular_df).union(
            _split_conversations(oversized_df, part_bytes)
        )
    else:
        parts_df = _group_whole_conversations(messages_df)

    ship_package(turns_df.sparkSession)
    rendered = _make_renderer(chat_format)(
        "messages.role", "messages.text", "first_turn", "total"
    )
    return parts_df.select("*", rendered.alias("rendered")).select(
        "key.conv_id", "first_turn", "whole", "rendered.*"
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in an ``INSTRUCT``-formatted string."""
    for match in _INSTRUCT_TURN_PATTERN.finditer(formatted):
        role = match["role"] if match.lastgroup == "other" else match.lastgroup
        yield INSTRUCT.unescape(role), INSTRUCT.unescape(match[match.lastgroup])


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse and checksum ``INSTRUCT`` conversations, so lost or injected content can be detected.

    Returns one row per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's
    newline-terminated role and text; ``loss_chars`` and ``loss_sha256``, over the unescaped text in
    the loss spans; and ``formatted_chars``. Hashing is sequential, so a single task streams through
    all parts of a conversation.
    """

    def audit_conversation(parts: Iterator[dict]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        num_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text = part["formatted"]
            for role, content in parse_turns(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                num_turns += 1
            spans = (text[span["start"] : span["end"]] for span in part["loss_spans"])
            loss_text = "".join(map(INSTRUCT.unescape, spans))
            loss_hash.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(text)
        yield part[
            "conv_id"
        ], num_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    split_df = formatted_df.filter("NOT whole").repartition("conv_id")
    ordered_df = formatted_df.filter("whole").union(
        split_df.sortWithinPartitions("conv_id", "first_turn")
    )
    id_type = formatted_df.schema["conv_id"].dataType.simpleString()
    return map_groups(
        ordered_df,
        "conv_id",
        f"conv_id {id_type}, {_DIGESTS_SCHEMA}",
        audit_conversation,
    )


def _collect_sorted_messages() -> Column:
    return F.sort_array(F.collect_list("message")).alias("messages")


def _group_whole_conversations(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy("key").agg(
        _collect_sorted_messages(),
        F.lit(0).cast("long").alias("first_turn"),
        F.count("*").alias("total"),
        F.lit(True).alias("whole"),
    )


def _split_conversations(messages_df: DataFrame, part_bytes: int) -> DataFrame:
    increments = {"turns": F.lit(1), "end": F.col("bytes")}
    return (
        running_totals(messages_df, ["message"], increments, by=["key"])
        .groupBy(
            "key", F.floor((F.col("end") - F.col("bytes")) / part_bytes).alias("part")
        )
        .agg(
            _collect_sorted_messages(),
            (F.min("turns") - 1).alias("first_turn"),
            F.max("turns_total").alias("total"),
            F.lit(False).alias("whole"),
        )
        .drop("part")
    )


def _make_renderer(chat_format: ChatFormat):
    """Build an Arrow UDF that renders parts. The template is validated here and compiled per task."""
    template = Template.parse(chat_format.template, chat_format.constants)
    return_type = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(return_type)
    escape = chat_format.escape

    @F.arrow_udf(return_type)
    def render_parts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        render = template.compile()
        for batch in batches:
            parts = (
                render(
                    list(zip(map(escape, roles), map(escape, texts))),
                    first_turn,
                    total_turns,
                )
                for roles, texts, first_turn, total_turns in zip(
                    *(column.to_pylist() for column in batch)
                )
            )
            yield pa.array([(part.text, part.spans) for part in parts], arrow_type)

    return render_parts
