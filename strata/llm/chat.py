r"""Conversations as training texts that can be read back exactly.

Every turn is written between two markers that name its role: ``[INST]`` for
users, ``<s>`` for assistants, ``<<SYS>>`` for system turns and ``[TURN=name]``
for any other role, each with its closing form and one space inside. The result
is parsed again by a fixed grammar, in which no text holds a bare marker, and
compared with the source. Where the two differ, markers inside texts get one
more backslash in front, which the parser takes off again, and the text is
parsed once more. A conversation that still read back differently would fail
the job. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing marker by role.
MARKERS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER_CLOSE = "[/TURN]"
OPENING = r"\[INST\]|<s>|<<SYS>>|\[TURN=[\w.*%+-]*\]"
CLOSING = r"\[/INST\]|</s>|<</SYS>>|\[/TURN\]"
MARKER = f"(?:{OPENING}|{CLOSING})"
TURN = rf"(?s)(?<!\\)({OPENING}) (.*?) (?<!\\)(?:{CLOSING})"


def _by_role(role: Column, side: int, other: Column) -> Column:
    chosen = other
    for name, markers in MARKERS.items():
        chosen = F.when(role == name, F.lit(markers[side])).otherwise(chosen)
    return chosen


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)(\\*+)({MARKER})", r"\\$1$2")


def unescape(text: Column) -> Column:
    """A text as it was before markers in it were escaped."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+)({MARKER})", r"$1$2")


def _parts(turns: Column, write) -> Column:
    """Pieces of the formatted text in order, each with its place in the loss mask."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(_by_role(t["role"], 0, F.concat(F.lit("[TURN="), F.url_encode(t["role"]), F.lit("]"))),
                       F.lit(" ")), F.lit(False)),
        piece(write(t["text"]), t["role"] == "assistant"),
        piece(F.concat(F.lit(" "), _by_role(t["role"], 1, F.lit(OTHER_CLOSE))), F.lit(False)))))


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def parse_conversation(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    opening = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))

    def role(marker: Column) -> Column:
        found = F.url_decode(F.regexp_extract(marker, r"\[TURN=(.*)\]", 1))
        for name, (start, _) in MARKERS.items():
            found = F.when(marker == start, F.lit(name)).otherwise(found)
        return found

    return F.zip_with(opening, texts, lambda o, t: F.struct(role(o).alias("role"), unescape(t).alias("text")))


def _reads_back(formatted: Column, turns: Column) -> Column:
    bare = F.regexp_count(formatted, F.lit(rf"(?<!\\){MARKER}"))
    return (bare == 2 * F.size(turns)) & (parse_conversation(formatted) == turns)


def format_conversations(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``parts``.

    ``parts`` are the pieces of ``formatted`` in order; those with ``loss`` true
    are the assistants' texts, which a model is trained on. Turns are ordered by
    ``turn_col`` (null first), ties by role and text; repeated rows are turns of
    their own. Null roles and texts count as empty; messages with a null id form
    one conversation. An empty table gives an empty result.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    gathered = (messages.select(F.col(id_col).alias("id"), turn.alias("message"))
                .groupBy("id").agg(F.sort_array(F.collect_list("message")).alias("turns"))
                .withColumn("turns", F.transform("turns", lambda t: F.struct(
                    t["role"].alias("role"), t["text"].alias("text")))))
    plain = (gathered.withColumn("parts", _parts(F.col("turns"), lambda text: text))
             .withColumn("formatted", _joined(F.col("parts")))
             .withColumn("clean", _reads_back(F.col("formatted"), F.col("turns"))))
    escaped = (plain.withColumn("parts", F.when(F.col("clean"), F.col("parts"))
                                .otherwise(_parts(F.col("turns"), _escape)))
               .withColumn("formatted", _joined(F.col("parts"))))
    checked = F.when(F.col("clean") | _reads_back(F.col("formatted"), F.col("turns")), F.col("formatted")) \
        .otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its source")))
    return escaped.select(F.col("id").alias(id_col), checked.alias("formatted"), "parts")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the output.

    Turn texts come from parsing ``formatted``, loss texts from the parts under
    the loss mask.
    """
    turns = parse_conversation(F.col("formatted"))
    written = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    return (format_conversations(messages)
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                    F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), loss.alias("loss"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
