"""Convert conversations into one training example per reply, using only built-in functions.

An example is a conversation prefix ending in an assistant turn, and only that final reply
contributes to the training loss::

    <s>[SYS] Be brief. [/SYS][INST] Hi [/INST] Hello!</s>[INST] Bye [/INST] Goodbye.</s>

Other roles are formatted as ``[ROLE] tool [SAYS] 42 [/ROLE]``. If a text or role contains one of
these delimiters, its first character is escaped as ``&lt;`` or ``&#91;``, and an ``&`` that would
be parsed as an escape becomes ``&amp;``. This prevents turn injection and makes parsing lossless.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"

_BOS_TOKEN = "<s>"

# The (prefix, suffix) delimiters for each standard role.
_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    ASSISTANT: (" ", "</s>"),
}
_OTHER_OPEN = "[ROLE] "
_OTHER_SAYS = " [SAYS] "
_OTHER_CLOSE = " [/ROLE]"

# Each entry is (character, escape sequence, lookahead pattern that triggers escaping).
_ESCAPES = (
    ("&", "&amp;", "amp;|lt;|#91;"),
    ("<", "&lt;", "/?s>"),
    ("[", "&#91;", r"/?(?:SYS|INST|ROLE|SAYS)\]"),
)


def build_prefix_examples(
    turns: DataFrame, keep_unanswered: bool = False, train_on_end_marker: bool = False
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    The output columns are ``conv_id``, ``n_turns`` (in this example), ``text``, ``loss_start`` and
    ``loss_length`` (the trainable span, in code points, zero-based) and ``is_complete`` (whether
    the example covers the whole conversation). With ``keep_unanswered``, a conversation that does
    not end with a reply also produces an example of all its turns, with an empty trainable span.

    A null text or role is treated as empty. Turns are sorted by ``turn``, nulls last, with ties
    broken by role and text; duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored.

    A task holds one conversation in memory at a time, which is no larger than its longest example.
    """
    turn_struct = F.struct(
        F.isnull("turn").alias("unplaced"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    conversations = (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("said"))
        .select(
            "conv_id",
            F.col("said.role").alias("roles"),
            F.transform(
                "said", lambda turn: _format_turn(turn["role"], turn["text"])
            ).alias("blocks"),
        )
    )
    position = F.col("position")
    is_reply = F.col("role") == ASSISTANT
    is_complete = position == F.size("blocks") - 1
    examples = (
        conversations.select(
            "conv_id", "blocks", F.posexplode("roles").alias("position", "role")
        )
        .filter(is_reply | (is_complete & keep_unanswered))
        .select(
            "conv_id",
            (position + 1).alias("n_turns"),
            F.concat_ws(
                "", F.lit(_BOS_TOKEN), F.slice("blocks", 1, position + 1)
            ).alias("text"),
            F.when(is_reply, F.length(F.get("blocks", position))).alias("reply_block"),
            is_complete.alias("is_complete"),
        )
    )
    prefix_length, suffix_length = map(len, _ROLE_DELIMITERS[ASSISTANT])
    length_with_suffix = F.col("reply_block") - prefix_length
    loss_length = (
        length_with_suffix
        if train_on_end_marker
        else length_with_suffix - suffix_length
    )
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (F.length("text") - F.coalesce(length_with_suffix, F.lit(0))).alias(
            "loss_start"
        ),
        F.coalesce(loss_length, F.lit(0)).alias("loss_length"),
        "is_complete",
    )


def escape(text: Column) -> Column:
    for char, escaped, lookahead in _ESCAPES:
        text = F.regexp_replace(text, f"{re.escape(char)}(?={lookahead})", escaped)
    return text


def unescape(text: Column) -> Column:
    for char, escaped, _ in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def trainable_text() -> Column:
    """Return the unescaped text of an example's trainable span."""
    return unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))


def parse_turns(example: Column | str) -> Column:
    """Parse a formatted example into an array of turns, each with a ``role`` and ``text``."""
    suffix_pattern = "|".join(
        map(
            re.escape,
            [*(suffix for _, suffix in _ROLE_DELIMITERS.values()), _OTHER_CLOSE],
        )
    )
    body = F.substr(example, F.lit(len(_BOS_TOKEN) + 1))
    return F.transform(
        F.regexp_extract_all(body, F.lit(f"(?s).*?(?:{suffix_pattern})"), 0),
        _parse_turn,
    )


def _format_turn(role: Column, text: Column) -> Column:
    prefix = F.concat(F.lit(_OTHER_OPEN), escape(role), F.lit(_OTHER_SAYS))
    suffix = F.lit(_OTHER_CLOSE)
    for role_name, (role_prefix, role_suffix) in _ROLE_DELIMITERS.items():
        prefix = F.when(role == role_name, role_prefix).otherwise(prefix)
        suffix = F.when(role == role_name, role_suffix).otherwise(suffix)
    return F.concat(prefix, escape(text), suffix)


def _parse_turn(block: Column) -> Column:
    def strip_delimiters(prefix: str, suffix: str) -> Column:
        return F.substr(
            block, F.lit(len(prefix) + 1), F.length(block) - len(prefix + suffix)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    custom_role_body = strip_delimiters(_OTHER_OPEN, _OTHER_CLOSE)
    parsed = build_turn(
        *(F.substring_index(custom_role_body, _OTHER_SAYS, side) for side in (1, -1))
    )
    for role_name, (prefix, suffix) in _ROLE_DELIMITERS.items():
        standard_turn = build_turn(F.lit(role_name), strip_delimiters(prefix, suffix))
        parsed = F.when(block.endswith(suffix), standard_turn).otherwise(parsed)
    return parsed
