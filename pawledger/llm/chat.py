"""Chat transcript formatting for training, validated by a round trip through the template's grammar.

    transcript = { opening role separator text closing }

Each turn is rendered unescaped, parsed back and compared with its source. On a mismatch, the control
strings are escaped; if that still fails, so is every character that could start one. Ordinary text
is therefore unchanged, and no text can inject a turn. No Python code runs on the executors.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from pawledger.functions.quoting import identifier, literal, is_in
from pawledger.llm.expressions import let
from pawledger.llm.frames import text_column
from pawledger.operators.columns import with_columns, with_column_no_pushdown
from pawledger.operators.relational import aggregate_by

UNESCAPED, CONTROL_STRINGS, CONTROL_CHARACTERS = range(3)
TURNS_PER_PART = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a chat turn. Methods take and return Spark SQL expression strings.

    An escape sequence is the ``escape`` character plus one digit, so escaped text contains no control strings.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    escape: str = "\\"

    def __post_init__(self) -> None:
        delimiters = (self.opening, self.closing, self.separator)
        if (
            len(self.escape) != 1
            or not all(delimiters)
            or any(self.escape in delimiter for delimiter in delimiters)
        ):
            raise ValueError(
                "a template needs three marks and one escape character that is in none of them"
            )
        if any(control[0].isdigit() for control in (self.escape, *self._controls)):
            raise ValueError(
                "digits are the escape codes, so no mark may begin with one"
            )

    @property
    def _controls(self) -> list[str]:
        """Control strings not allowed in a role. The last one, the separator, is allowed in a turn's text."""
        return [
            delimiter.strip() or delimiter
            for delimiter in (self.opening, self.closing, self.separator)
        ]

    @property
    def _codes(self) -> dict[str, str]:
        reserved = dict.fromkeys(
            [self.escape, *self._controls, *(control[0] for control in self._controls)]
        )
        return {
            string: f"{self.escape}{digit}" for digit, string in enumerate(reserved)
        }

    def escaped(self, text: str, level: int, is_role: bool = False) -> str:
        if level == UNESCAPED:
            return text
        controls = self._controls if is_role else self._controls[:-1]
        to_escape = (
            controls
            if level == CONTROL_STRINGS
            else [control[0] for control in controls]
        )
        return _replace_each(
            text,
            ((string, self._codes[string]) for string in (self.escape, *to_escape)),
        )

    def unescaped(self, text: str) -> str:
        decoded = _replace_each(
            "coded", ((code, string) for string, code in reversed(self._codes.items()))
        )
        return let(
            "coded",
            text,
            f"if(contains(coded, {literal(self.escape)}), {decoded}, coded)",
        )

    def head(self, role: str) -> str:
        return f"concat({literal(self.opening)}, {role}, {literal(self.separator)})"

    def rendered(self, role: str, text: str) -> str:
        return f"concat({self.head(role)}, {text}, {literal(self.closing)})"

    def parsed(self, transcript: str) -> str:
        """Parse a transcript into an array of (``role``, ``text``) structs, or null if it is malformed."""
        opening = literal(self.opening)
        separator = literal(self.separator)
        has_control_string = " OR ".join(
            f"contains(body, {literal(control)})" for control in self._controls[:-1]
        )
        role = self.unescaped(f"substring_index(body, {separator}, 1)")
        text = self.unescaped(
            f"substr(body, instr(body, {separator}) + {len(self.separator)})"
        )
        is_valid_turn = f"startswith(piece, {opening}) AND contains(body, {separator}) AND NOT ({has_control_string})"
        turn = let(
            "body",
            f"substr(piece, {len(self.opening) + 1})",
            f"if({is_valid_turn}, named_struct('role', {role}, 'text', {text}), NULL)",
        )
        turns = let(
            "found",
            f"transform(slice(pieces, 1, size(pieces) - 1), piece -> {turn})",
            "if(element_at(pieces, -1) = '' AND forall(found, one -> one IS NOT NULL), found, NULL)",
        )
        closing_regex = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.closing
        )
        return let("pieces", f"split({transcript}, {literal(closing_regex)})", turns)


def _replace_each(text: str, replacements: Iterable[tuple[str, str]]) -> str:
    return reduce(
        lambda sql, pair: f"replace({sql}, {literal(pair[0])}, {literal(pair[1])})",
        replacements,
        text,
    )


def render_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return each turn's ``conv_id``, ``turn``, ``role`` and ``text`` with its rendered ``head`` and ``body``.

    ``escape_level`` is the lowest level at which the turn round-trips. Turns are self-delimiting, so this
    needs no shuffle and handles conversations of any length. A null role or text becomes an empty string.
    """
    selected_df = turns.select(
        identifier(key), identifier(turn), text_column(role), text_column(text)
    )
    normalized_df = selected_df.toDF("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )

    def escape_fields(level: int) -> tuple[str, str]:
        return template.escaped("role", level, is_role=True), template.escaped(
            "text", level
        )

    def round_trips(level: int) -> str:
        return f"{template.parsed(template.rendered(*escape_fields(level)))} = array(struct(role, text))"

    def build_struct(level: int) -> str:
        escaped_role, body = escape_fields(level)
        return f"struct({level} AS escape_level, {template.head(escaped_role)} AS head, {body} AS body)"

    when_clauses = " ".join(
        f"WHEN {round_trips(level)} THEN {build_struct(level)}"
        for level in (UNESCAPED, CONTROL_STRINGS)
    )
    return normalized_df.selectExpr(
        "*",
        f"inline(array(CASE {when_clauses} ELSE {build_struct(CONTROL_CHARACTERS)} END))",
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    learned_roles: Iterable[str] = ("assistant",),
    turns_per_part: int | None = TURNS_PER_PART,
    **columns: str,
) -> DataFrame:
    """Build transcripts: ``conv_id``, ``part``, ``formatted``, ``loss_spans``, ``escaped_turns``, ``round_trip``.

    Loss spans locate the text of the ``learned_roles`` in ``formatted``, with zero-based offsets in both
    code points and UTF-8 bytes. ``round_trip`` is true if the whole transcript parses back to its turns.
    Conversations are split by turn number into parts that concatenate to the full transcript, so no
    task collects an unbounded conversation. Pass ``turns_per_part=None`` to disable splitting.

    Rows are ordered by turn (nulls last), role and text. Duplicate rows are kept as repeated turns, and
    null IDs form one conversation. ``columns`` names the input columns as in ``render_turns``; other
    columns are ignored. Empty input produces an empty result.
    """
    rendered_df = with_columns(
        render_turns(turns, template, **columns),
        part=(
            f"coalesce(floor(turn / {turns_per_part}), {2**63 - 1})"
            if turns_per_part
            else "0L"
        ),
        rendered=f"concat(head, body, {literal(template.closing)})",
    )
    running_window = "OVER (PARTITION BY conv_id, part ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)"
    rendered_df = with_columns(
        rendered_df,
        start=f"sum(length(rendered)) {running_window} - length(rendered) + length(head)",
        byte_start=f"sum(octet_length(rendered)) {running_window} - octet_length(rendered) + octet_length(head)",
    )
    span = "struct(start, length(body) AS length, byte_start, octet_length(body) AS byte_length)"
    conversations_df = aggregate_by(
        rendered_df,
        ["conv_id", "part"],
        turns="sort_array(collect_list(struct(start, rendered, struct(role, text) AS source)))",
        loss_spans=f"sort_array(collect_list({span}) FILTER (WHERE {is_in('role', learned_roles)}))",
        escaped_turns=f"count_if(escape_level != {UNESCAPED})",
    )
    formatted_df = with_column_no_pushdown(
        conversations_df, "formatted", "array_join(turns.rendered, '')"
    )
    round_trip = f"{template.parsed('formatted')} <=> turns.source AS round_trip"
    return formatted_df.selectExpr(
        "conv_id", "part", "formatted", "loss_spans", "escaped_turns", round_trip
    )


def transcript_digests(
    transcripts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each row of ``format_conversations`` and return counts and SHA-256 digests of its turns and loss text."""
    span_text = template.unescaped(
        "string(substr(bytes, int(span.byte_start) + 1, span.byte_length))"
    )
    loss_text = let(
        "bytes",
        "binary(formatted)",
        f"array_join(transform(loss_spans, span -> {span_text}), '')",
    )
    parsed_df = with_column_no_pushdown(
        with_column_no_pushdown(transcripts_df, "turns", template.parsed("formatted")),
        "loss_text",
        loss_text,
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(transform(turns, one -> concat(one.role, '\\n', one.text, '\\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "escaped_turns",
        "round_trip",
    )
