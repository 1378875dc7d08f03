"""Turning conversations into training text with a loss mask, from a declarative template.

A finite-state machine over the roles says whether the turns come in a valid
order. The text of a conversation is a list of segments, each with a flag that says
whether the model is trained on it. Control strings inside the texts are escaped, and
``read_turns`` restores the turns from the formatted text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``[role]`` text ``close`` for every turn; a backslash escapes what looks like a mark.

    ``after`` gives the roles that may follow a role; "" is the beginning.
    """

    open_left: str = "[["
    open_right: str = "]]\n"
    close: str = "[/]\n"
    trained: tuple[str, ...] = ("assistant",)
    after: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )


def _escape(text: Column) -> Column:
    """Every mark begins with a bracket, so an escape before each bracket and backslash hides them all."""
    return F.regexp_replace(text, r"([\\\[\]])", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text).

    Returns conv_id, ``valid`` (the roles come in an allowed order), ``segments``
    (array of text and ``loss``) and ``formatted``, the segments joined. Only the texts of trained roles
    are under the loss, not their marks.

    Turns are sorted by number, null first, and rows with the same number by role and text; repeated rows
    are turns like others. A null text or role counts as empty, and a null conv_id is one
    conversation. Other columns are ignored.
    """
    template = template or Template()
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    talks = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    steps = F.array(*(F.lit(f"{a}\n{b}") for a, following in template.after.items() for b in following))
    follow = lambda state, t: F.when(
        state.isNotNull() & F.array_contains(steps, F.concat(state, F.lit("\n"), t["role"])), t["role"]
    )
    valid = F.aggregate("turns", F.lit(""), follow).isNotNull()

    def segments(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(template.open_left), _escape(t["role"]), F.lit(template.open_right)), F.lit(False)),
            piece(_escape(t["text"]), t["role"].isin(*template.trained)),
            piece(F.lit(template.close), F.lit(False)),
        )

    made = talks.select("conv_id", valid.alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))
    return made.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns of a formatted text, as an array of (role, text).

    Inside a text every bracket follows an escape, so ``[/]`` with a bare closing bracket is a mark.
    """
    template = template or Template()
    quoted = lambda mark: r"\Q" + mark + r"\E"
    parts = F.split(formatted, quoted(template.close))
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        halves = F.split(part, quoted(template.open_right), 2)
        role = F.substring(halves[0], F.lit(len(template.open_left) + 1), F.length(halves[0]))
        return F.struct(_unescape(role).alias("role"), _unescape(halves[1]).alias("text"))

    return F.transform(turns, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")
