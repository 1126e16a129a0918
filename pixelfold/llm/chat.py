"""Render conversations as round-trip-verified training text, using built-in functions only.

    conversation = { turn }
    turn         = "[SYS]" body "[/SYS]" | "[INST]" body "[/INST]" | "<s>" body "</s>"
                 | "[ROLE]" body newline body "[/ROLE]"
    body         = text without any of these control strings, in which "&#60;" stands for "<" etc.

Each turn is rendered, parsed and compared with its source, raising the escape level until they
match. Ordinary text is therefore left unchanged, and no text can inject a fake turn.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from pixelfold.llm.frames import null_to_empty

MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_MARKERS = ("[ROLE]", "[/ROLE]")
LOSS_ROLE = "assistant"
TURNS_PER_RECORD = 1024

_MARKER_PAIRS = [*MARKERS.values(), OTHER_MARKERS]
_CONTROLS = [control for pair in _MARKER_PAIRS for control in pair]
_ANY_OPENER = "|".join(re.escape(opener) for opener, _ in _MARKER_PAIRS)
_ANY_CONTROL = "|".join(map(re.escape, _CONTROLS))

# Escape levels: none, control strings only, or control strings and ampersands.
_NOTHING, _CONTROL_STRINGS, _AMPERSANDS = range(3)


def format_chats(
    turns_df: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` as ``conv_id, part, formatted, loss_spans``.

    ``loss_spans`` lists the zero-based ``start`` and ``length``, in code points, of every assistant
    text in ``formatted``. A typical conversation produces one record. Longer ones are split by turn
    number into parts, which are assembled in separate tasks and concatenate to the full text.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are preserved.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Invalid UTF-8 becomes U+FFFD. Other columns are ignored, and empty input produces no records.
    """
    role, text = (
        make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    df = turns_df.select(
        "conv_id", get_part_index(turns_per_record).alias("part"), "turn", role, text
    )
    df = df.withColumn("text", render_turn(col("role"), col("text")))

    # Break ties on the source text, parsed from the rendered turn to avoid shuffling both.
    record_window = Window.partitionBy("conv_id", "part")
    ordered_window = record_window.orderBy(
        asc_nulls_last("turn"), "role", _parse_turn(col("text"))["text"]
    )
    end_offset = F.sum(length("text")).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    opener, closer = MARKERS[LOSS_ROLE]
    span = struct(
        (col("end") - length("text") + len(opener)).cast("int").alias("start"),
        (length("text") - len(opener + closer)).alias("length"),
    )
    rendered_turns = sort_array(collect_list(struct("end", "text")))["text"]
    spans = sort_array(collect_list(when(col("role") == LOSS_ROLE, span)))
    grouped_turns = df.withColumn("end", end_offset).groupBy("conv_id", "part")
    return grouped_turns.agg(
        array_join(rendered_turns, "").alias("formatted"), spans.alias("loss_spans")
    )


def get_part_index(turns_per_record: int) -> Column:
    """Return a turn's part index within its conversation. Null turn numbers form the last part."""
    return coalesce(floor(col("turn") / turns_per_record), lit(2**63 - 1))


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips through the parser."""
    expected = array(struct(role.alias("role"), text.alias("text")))
    rendered = raise_error(concat(lit("A turn does not parse back: "), text))
    for level in (_AMPERSANDS, _CONTROL_STRINGS, _NOTHING):
        candidate = _render(role, text, level)
        rendered = when(parse_chat(candidate) == expected, candidate).otherwise(
            rendered
        )
    return rendered


def parse_chat(formatted: Column | str) -> Column:
    """Parse each turn into ``role, text``, or null if it ends in the wrong control string."""
    turns = regexp_extract_all(
        formatted, lit(f"(?s)(?:{_ANY_OPENER}).*?(?:{_ANY_CONTROL})"), 0
    )
    return transform(turns, _parse_turn)


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text of each loss span."""

    def extract_span(span: Column) -> Column:
        return unescape(substring(formatted, span["start"] + 1, span["length"]))

    return transform(loss_spans, extract_span)


def unescape(body: Column) -> Column:
    """Decode an escaped turn body to its original text."""
    return _replace_each(
        body, [(_to_html_entity(character), character) for character in "<[\n&"]
    )


def _render(role: Column, text: Column, level: int) -> Column:
    def wrap_in_markers(markers: tuple[str, str], *bodies: Column) -> Column:
        return concat(lit(markers[0]), *bodies, lit(markers[1]))

    body = _escape(text, level)
    escaped_role = _escape(role, level, "\n")
    rendered = wrap_in_markers(OTHER_MARKERS, escaped_role, lit("\n"), body)
    for known_role, markers in MARKERS.items():
        rendered = when(role == known_role, wrap_in_markers(markers, body)).otherwise(
            rendered
        )
    return rendered


def _parse_turn(turn: Column) -> Column:
    def match_markers(opener: str, closer: str) -> tuple[Column, Column]:
        content = substring(turn, len(opener) + 1, length(turn) - len(opener + closer))
        return turn.startswith(opener) & turn.endswith(closer), content

    def build_turn_struct(role: Column, body: Column) -> Column:
        return struct(role.alias("role"), unescape(body).alias("text"))

    is_match, content = match_markers(*OTHER_MARKERS)
    escaped_role, body = (get(split(content, "\n", 2), i) for i in (0, 1))
    parsed = when(is_match, build_turn_struct(unescape(escaped_role), body))
    for role, markers in MARKERS.items():
        is_match, body = match_markers(*markers)
        parsed = parsed.when(is_match, build_turn_struct(lit(role), body))
    return parsed


def _escape(text: Column, level: int, *extra_controls: str) -> Column:
    reserved_tokens = ["&"] * (level >= _AMPERSANDS)
    reserved_tokens += [*_CONTROLS, *extra_controls] * (level >= _CONTROL_STRINGS)
    return _replace_each(
        text,
        [(token, _to_html_entity(token[0]) + token[1:]) for token in reserved_tokens],
    )


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
