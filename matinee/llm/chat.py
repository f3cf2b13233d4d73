"""Convert a chat service's event log into training texts with loss masks.

The log has one row per event: ``conv_id``, ``seq`` (event order within the conversation), ``turn`` (position
of the affected message), ``kind``, ``role`` and ``text``. A ``delta`` appends to its message. A ``message``,
``edit`` or ``regenerate`` overwrites the message text, and a ``delete`` removes the message.
This module uses only built-in DataFrame functions.
"""

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.documents import text_or_empty
from matinee.validation import require_columns, require_positive

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

# Opening and closing delimiters per role. Any other role's name is written between _ROLE_OPEN and _ROLE_TEXT.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE_OPEN = "[ROLE]"
_ROLE_TEXT = "[TEXT]"
_ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    *chain(*TURN_DELIMITERS.values()),
    _ROLE_OPEN,
    _ROLE_TEXT,
    _ROLE_CLOSE,
    "<s>",
)

# Unicode SYMBOL FOR ESCAPE; the character that follows it is treated as literal text.
ESCAPE_CHAR = "␛"


def events_from_turns(turns: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """Convert completed conversations (``conv_id, turn, role, text``) to a log with one ``message`` per row.

    Each row becomes a separate message, and other columns are ignored. Ties on ``turn`` are broken by role and
    text, and null turns sort last. Setting ``turns_per_part`` limits each window partition to that many turns
    of a conversation without changing the output.
    """
    require_columns(turns.columns, ["conv_id", "turn", "role", "text"], "turns")
    df = turns.select("conv_id", "turn", "role", "text")
    partition_cols = ["conv_id"]
    seq_offset = F.lit(0)
    if turns_per_part is not None:
        require_positive(turns_per_part=turns_per_part)
        df = df.withColumn(
            "part",
            F.struct(
                "conv_id", F.floor(F.col("turn") / turns_per_part).alias("number")
            ),
        )
        part_window = Window.partitionBy("part.conv_id").orderBy(
            F.asc_nulls_last("part.number")
        )
        part_counts = (
            df.groupBy("part")
            .count()
            .withColumn("so_far", F.sum("count").over(part_window))
        )
        df = df.join(part_counts, "part")
        partition_cols = ["part"]
        seq_offset = F.col("so_far") - F.col("count")
    turn_window = Window.partitionBy(partition_cols).orderBy(
        F.asc_nulls_last("turn"), text_or_empty("role"), text_or_empty()
    )
    numbered = df.withColumn(
        "seq", (seq_offset + F.row_number().over(turn_window) - 1).cast("long")
    )
    return numbered.select(
        "conv_id",
        "seq",
        F.col("seq").alias("turn"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def format_conversations(
    events: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Resolve a log to its final messages and render them: ``conv_id, part, n_turns, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length`` of each assistant text, in UTF-8 bytes of
    ``formatted``. The log is shuffled once. With ``turns_per_part``, a conversation is split into parts of
    that many turns that are rendered by separate tasks, which bounds the work per task for long conversations;
    concatenating the parts in order gives the full text. Otherwise each conversation is a single part, 0.

    Duplicate events are deduplicated, and ties on ``seq`` are broken by kind, role and text. A null ``seq``
    sorts first, a null ``turn`` sorts last, and null conversation ids form one conversation. Null texts are
    treated as empty; a message takes the last non-null role of its events, or an empty string. Events with a
    null or unknown kind are ignored. A conversation without messages produces no rows, as does an empty log.
    Texts are never truncated, and other columns are ignored regardless of their names.
    """
    messages = resolve_final_messages(events, turns_per_part)
    opening, closing = _role_delimiters(F.col("role"))
    delimited = messages.withColumns(
        {
            "opening": opening,
            "body": escape_control_strings(F.col("text")),
            "closing": closing,
        }
    )
    delimited = delimited.withColumn("rendered", F.concat("opening", "body", "closing"))

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn")
    )
    end_offset = F.sum(F.octet_length("rendered")).over(turn_window)
    body_bytes = F.octet_length("body").cast("long")
    span = F.struct(
        (F.col("end") - F.octet_length("closing") - body_bytes).alias("start"),
        body_bytes.alias("length"),
    )
    return (
        delimited.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"],
                "",
            ).alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == "assistant", span))
            ).alias("loss_spans"),
        )
    )


def resolve_final_messages(
    events: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Replay the event log and return the final state of each message: ``conv_id, part, turn, role, text``.

    See :func:`format_conversations` for how parts, duplicates and invalid events are handled.
    """
    require_columns(
        events.columns, ["conv_id", "seq", "turn", "kind", "role", "text"], "events"
    )
    event = F.struct(
        "seq",
        "kind",
        F.col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
    )
    log = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id", "turn", event.alias("event")
    )
    if turns_per_part is None:
        log = log.repartition("conv_id").withColumn("part", F.lit(0).cast("long"))
    else:
        require_positive(turns_per_part=turns_per_part)
        log = log.withColumn(
            "part", F.floor(F.col("turn") / turns_per_part)
        ).repartition("conv_id", "part")

    history = F.col("history")
    last_reset_index = F.array_max(
        F.transform(history, lambda x, i: F.when(x["kind"] != "delta", i).otherwise(0))
    )
    return (
        log.groupBy("conv_id", "part", "turn")
        .agg(F.sort_array(F.collect_set("event")).alias("history"))
        .withColumn("restart", last_reset_index)
        .filter(history[F.col("restart")]["kind"] != "delete")
        .select(
            "conv_id",
            "part",
            "turn",
            F.coalesce(
                F.try_element_at(F.array_compact(history["role"]), F.lit(-1)), F.lit("")
            ).alias("role"),
            F.array_join(
                F.slice(history["text"], F.col("restart") + 1, F.size(history)), ""
            ).alias("text"),
        )
    )


def escape_control_strings(text: Column) -> Column:
    """Escape every control string in a text, so that message content cannot inject a turn."""
    text = F.replace(text, F.lit(ESCAPE_CHAR), F.lit(2 * ESCAPE_CHAR))
    for control in CONTROL_STRINGS:
        text = F.replace(
            text, F.lit(control), F.lit(control[0] + ESCAPE_CHAR + control[1:])
        )
    return text


def unescape_control_strings(text: Column) -> Column:
    """Restore the original text; the inverse of :func:`escape_control_strings`."""
    return F.regexp_replace(text, f"(?s){ESCAPE_CHAR}(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""
    closing_pattern = "|".join(
        re.escape(tag)
        for tag in [*(tags[1] for tags in TURN_DELIMITERS.values()), _ROLE_CLOSE]
    )

    def parse_turn(turn: Column) -> Column:
        def build_message(role: Column, body: Column) -> Column:
            return F.struct(
                role.alias("role"), unescape_control_strings(body).alias("text")
            )

        def strip_prefix(prefix: str) -> Column:
            return F.substr(turn, F.lit(len(prefix) + 1))

        custom_role = F.substring_index(strip_prefix(_ROLE_OPEN), _ROLE_TEXT, 1)
        parsed = build_message(
            unescape_control_strings(custom_role),
            F.substring_index(turn, _ROLE_TEXT, -1),
        )
        for role, (opening, _) in TURN_DELIMITERS.items():
            parsed = F.when(
                turn.startswith(opening),
                build_message(F.lit(role), strip_prefix(opening)),
            ).otherwise(parsed)
        return parsed

    return F.transform(
        F.array_remove(F.split(formatted, closing_pattern), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a conversation's loss mask, in order."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape_control_strings(
                F.substr(data, span["start"] + 1, span["length"]).cast("string")
            ),
        )

    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _role_delimiters(role: Column) -> tuple[Column, Column]:
    opening = F.concat(
        F.lit(_ROLE_OPEN), escape_control_strings(role), F.lit(_ROLE_TEXT)
    )
    closing = F.lit(_ROLE_CLOSE)
    for role_name, delimiters in TURN_DELIMITERS.items():
        opening = F.when(role == role_name, delimiters[0]).otherwise(opening)
        closing = F.when(role == role_name, delimiters[1]).otherwise(closing)
    return opening, closing
