"""Format conversations as training text with a loss mask, using DataFrame functions only.

A declarative template names the control strings around a turn, the order in which
roles may speak, and the roles whose texts are trained on.  A finite-state machine
runs over each conversation's roles.  Control strings inside texts are escaped, and ``read_chats`` undoes it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written: ``<opening><role><after_role><text><closing>`` for every turn.

    ``follows`` maps a state to the roles that may speak next; the state is the
    last role, or ``start``.  Texts of ``trained`` roles carry the loss.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    trained: tuple[str, ...] = ("assistant",)

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """Strings that texts must not hold and what stands for them, the escape sign first."""
        return [(ESCAPE, ESCAPE + "e"), (self.opening.strip(), ESCAPE + "o"), (self.after_role, ESCAPE + "r"),
                (self.closing.strip(), ESCAPE + "c")]


def _escape(text: Column, template: ChatTemplate) -> Column:
    for plain, escaped in template.escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, template: ChatTemplate) -> Column:
    # The escape sign comes last: what it yields must not be read as an escape again.
    for plain, escaped in reversed(template.escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, segments, valid_order) from one row per turn (conv_id, turn, role, text).

    ``segments`` are the pieces of the formatted text in order, each with its loss
    flag; joined they are the text to train on.  Turns are ordered by their
    number, then role and text, nulls first; repeated rows are turns of their own.
    A null role or text counts as empty, and a role that the template doesn't know is
    written like any other but makes ``valid_order`` false.

    One conversation is one text by nature, so all its turns must fit in a task.
    """
    role = F.coalesce("role", F.lit(""))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    of_turn = F.array(
        segment(F.concat(F.lit(template.opening), _escape(role, template), F.lit(template.after_role)), F.lit(False)),
        segment(_escape(F.coalesce("text", F.lit("")), template), role.isin(*template.trained)),
        segment(F.lit(template.closing), F.lit(False)))
    chats = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), of_turn.alias("segments")).alias("t"))
    ordered = chats.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    moves = F.create_map(*(F.lit(x) for state, roles in template.follows.items()
                           for r in roles for x in (f"{state}>{r}", r)))
    last = F.aggregate("turns", F.lit("start"),
                       lambda state, t: F.coalesce(moves[F.concat(state, F.lit(">"), t["role"])], F.lit("stuck")))
    return ordered.select("conv_id", F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"),
                          (last != "stuck").alias("valid_order"))


def formatted_text(segments: str | Column = "segments") -> Column:
    """The whole text to train on."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str | Column = "segments", template: ChatTemplate = ChatTemplate()) -> Column:
    """The texts under the loss mask, unescaped, with nothing between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: _unescape(s["text"], template)), "")


def read_turns(formatted: str | Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted text, as they were before formatting."""
    bodies = F.split(formatted, rf"\Q{template.closing}\E")
    # The last piece is what follows the last closing string: nothing.
    bodies = F.slice(bodies, 1, F.size(bodies) - 1)

    def turn(body: Column) -> Column:
        at = F.instr(body, template.after_role)
        return F.struct(
            _unescape(F.substring(body, F.lit(len(template.opening) + 1), at - 1 - len(template.opening)), template).alias("role"),
            _unescape(F.substring(body, at + len(template.after_role), F.length(body)), template).alias("text"))

    return F.transform(bodies, turn)


def chat_report(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation, read back from the formatted text and its mask."""
    chats = format_chats(turns.select("conv_id", "turn", "role", "text"), template).select(
        "conv_id", "valid_order", formatted_text().alias("formatted"), loss_text(template=template).alias("loss"))
    return chats.withColumn("turns", read_turns("formatted", template)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
               .cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
