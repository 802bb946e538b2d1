"""Chat template formatting for training data, with round-trip validation, using only native Spark expressions.

A template defines a small grammar: a begin marker followed by turns, each made of an opening marker, a
body with no control strings, and a closing marker. Every turn is rendered, parsed back and compared
with the original. On a mismatch it is retried with stricter escaping, so safe text is left unchanged
and no text can inject a turn.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from starhouse.llm.expressions import let, exclusive_prefix_sums

_TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a conversation and its turns.

    No marker may contain another or start with a digit, ``&``, ``#`` or ``;``. ``frames`` maps each
    known role to its opening and closing markers. Any other role name is written between the first two
    markers of ``named``. Characters are escaped as decimal HTML entities, such as ``&#60;`` for ``<``.
    """

    begin: str = "<s>"
    frames: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self):
        markers = self.control_strings
        openers = [self.named[0], *(opener for opener, _ in self.frames.values())]
        has_overlap = any(a != b and a in b for a in markers for b in markers)
        if (
            has_overlap
            or len(set(openers)) < len(openers)
            or any(re.match(r"[\d&#;]", marker) for marker in markers)
        ):
            raise ValueError("the template's markers are ambiguous")

    @property
    def control_strings(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.named,
                *(marker for frame in self.frames.values() for marker in frame),
            }
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as ``opener``, ``body`` and ``closer``, using the lowest escape level that round-trips."""
        expected = array(struct(role.alias("role"), text.alias("text")))

        def check_round_trip(turn: Column) -> Column:
            return when(
                self._parse_turns(concat(turn.opener, turn.body, turn.closer))
                == expected,
                turn,
            )

        attempts = (
            self._frame(role, self._escape(role, level), self._escape(text, level))
            for level in range(3)
        )
        error = raise_error("a turn does not read back under this chat template")
        return coalesce(
            *(let(attempt, check_round_trip) for attempt in attempts), error
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into each turn's ``role`` and ``text``, or return null if it is malformed."""
        turns = self._parse_turns(substr(formatted, lit(len(self.begin) + 1)))
        return when(formatted.startswith(self.begin), turns)

    def unescape(self, body: Column) -> Column:
        return _replace_all(
            body,
            [
                (_to_html_entity(character), character)
                for character in reversed(self._escapable)
            ],
        )

    @property
    def _escapable(self) -> list[str]:
        return ["&", *sorted({marker[0] for marker in self.control_strings})]

    def _escape(self, text: Column, level: int) -> Column:
        """Escape nothing (level 0), control strings and escape sequences (1), or all their leading characters (2)."""
        targets = (
            [],
            [*map(_to_html_entity, self._escapable), *self.control_strings],
            self._escapable,
        )[level]
        return _replace_all(
            text,
            [(target, _to_html_entity(target[0]) + target[1:]) for target in targets],
        )

    def _frame(self, role: Column, escaped_role: Column, body: Column) -> Column:
        def get_marker(side: int, default: Column) -> Column:
            return coalesce(
                *(
                    when(role == name, frame[side])
                    for name, frame in self.frames.items()
                ),
                default,
            )

        prefix, separator, suffix = map(lit, self.named)
        opener = get_marker(0, concat(prefix, escaped_role, separator))
        closer = get_marker(1, suffix)
        return struct(
            opener.alias("opener"), body.alias("body"), closer.alias("closer")
        )

    def _parse_turns(self, rendered: Column) -> Column:
        """Parse concatenated turns. A body ends at the first control string, so the grammar is unambiguous."""
        first_chars = re.escape("".join(self._escapable[1:]))
        body = f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.control_strings))})[{first_chars}])*+"
        turn_pattern = "|".join(
            body.join(map(re.escape, markers))
            for markers in (*self.frames.values(), self.named)
        )

        def strip_markers(turn: Column, opener: str, closer: str) -> Column:
            return substr(
                turn, lit(len(opener) + 1), length(turn) - len(opener) - len(closer)
            )

        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(turn: Column) -> Column:
            prefix, separator, suffix = self.named
            parts = split(strip_markers(turn, prefix, suffix), re.escape(separator), 2)
            known_role_cases = (
                when(
                    turn.startswith(opener),
                    build_turn(lit(role), strip_markers(turn, opener, closer)),
                )
                for role, (opener, closer) in self.frames.items()
            )
            return coalesce(
                *known_role_cases,
                build_turn(self.unescape(get(parts, 0)), get(parts, 1)),
            )

        def parse_all(text: Column) -> Column:
            matches = regexp_extract_all(text, lit(turn_pattern), 0)
            return let(
                matches,
                lambda turns: when(
                    array_join(turns, "") == text, transform(turns, parse_turn)
                ),
            )

        return let(rendered, parse_all)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each row as ``id``, ``turn``, ``role``, ``opener``, ``body`` and ``closer``, without a shuffle.

    Rendered turns are safe to concatenate, so this also works for conversations too large for a single
    value. A null role or text is treated as an empty string.
    """
    input_df = turns.select(
        col(id_column).alias("id"),
        col(order_column).alias("turn"),
        coalesce(role_column, lit("")).alias("role"),
        coalesce(text_column, lit("")).alias("text"),
    )
    return input_df.select(
        "id", "turn", "role", inline(array(template.render(col("role"), col("text"))))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per conversation with its id, ``formatted`` text and the ``loss_spans`` to train on.

    Each span is the ``start`` and ``length``, in UTF-8 bytes, of one assistant message after escaping.
    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows produce duplicate
    turns. A null role or text is treated as empty, rows with a null id form one conversation, and empty
    input returns no rows. Each conversation is collected into one value, so it must fit in a task's memory.
    """
    rendered = format_turns(
        turns, template, id_column, order_column, role_column, text_column
    )
    sortable_turn = struct(
        isnull("turn").alias("is_unnumbered"),
        "turn",
        "role",
        "body",
        "opener",
        "closer",
    )
    conversations = rendered.groupBy("id").agg(
        sort_array(collect_list(sortable_turn)).alias("turns")
    )

    def assemble(sorted_turns: Column) -> Column:
        texts = transform(
            sorted_turns, lambda turn: concat(turn.opener, turn.body, turn.closer)
        )

        def build_span(turn: Column, offset: Column) -> Column:
            start = len(template.begin.encode()) + offset + octet_length(turn.opener)
            span = struct(
                start.cast("int").alias("start"),
                octet_length(turn.body).alias("length"),
            )
            return when(turn.role == _TRAINED_ROLE, span)

        spans = zip_with(
            sorted_turns,
            exclusive_prefix_sums(transform(texts, lambda text: octet_length(text))),
            build_span,
        )
        formatted = concat(lit(template.begin), array_join(texts, ""))
        return struct(
            formatted.alias("formatted"),
            F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans"),
        )

    return conversations.select(
        col("id").alias(id_column), inline(transform(array("turns"), assemble))
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(data: Column) -> Column:
        bodies = transform(
            loss_spans,
            lambda span: substr(data, span.start + 1, span.length).cast("string"),
        )
        return transform(bodies, lambda body: template.unescape(body))

    return let(formatted.cast("binary"), extract_spans)


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
