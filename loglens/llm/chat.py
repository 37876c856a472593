"""Rendering conversations for fine-tuning, with built-in functions only.

A declarative template holds a finite-state machine over roles, the markers around each turn and the roles that
a model learns from. A long conversation is rendered in pages. Each page records what it does to every state,
and only those few numbers are brought together to judge the order of the whole conversation.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.crowds import split_skewed_groups

TURNS_PER_PAGE = 1024
# A control string in a text is written as this character and the string's number, as is the character itself.
ESCAPE = "\N{SYMBOL FOR ESCAPE}"

# For each state, the roles that may speak and the state that follows. The first state is the start.
ALTERNATING_TURNS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}
_REJECTED = -1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``.

    The texts of ``learned_roles`` are under the loss, with their closing marker if ``learn_closing``.
    ``reserved`` are further control strings that no text may smuggle in.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: Sequence[str] = ("<|endoftext|>",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TURNS.copy
    )
    final_states: Sequence[str] = ("answered",)
    learned_roles: Sequence[str] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        named = {
            *self.final_states,
            *(state for moves in self.transitions.values() for state in moves.values()),
        }
        if not self.transitions or not named <= set(self.transitions):
            raise ValueError("every state needs an entry in the transitions")
        controls = self.role_controls[1:]
        if len(controls) > 9 or any(
            not control or ESCAPE in control or control[0].isdigit()
            for control in controls
        ):
            raise ValueError(
                "needs at most nine control strings, not empty, without the escape or a leading digit"
            )
        tails = [
            control[start:] for control in controls for start in range(len(control))
        ]
        overlaps = sum(
            tail.startswith(control) or control.startswith(tail)
            for tail in tails
            for control in controls
        )
        if overlaps > len(controls):
            raise ValueError(
                "control strings must not overlap themselves or each other"
            )

    @property
    def text_controls(self) -> list[str]:
        """What is escaped in a text."""
        return [ESCAPE, self.opening, self.closing, *self.reserved]

    @property
    def role_controls(self) -> list[str]:
        """What is escaped in a role."""
        return [*self.text_controls, self.after_role]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as one row per ``page`` of ``page_turns`` turn numbers.

    A page has its ``segments`` (text, loss) and their concatenation, ``formatted``. It also tells of its whole
    conversation ``n_pages``, ``n_turns``, how many of them the machine took as ``n_valid_turns``, whether it took
    all, ``valid``, and whether it then stood in a final state, ``complete``. Invalid conversations are rendered too.

    A null text or role is empty, and no state accepts an empty role. A null turn comes first, and equal turns go
    by role and text. Repeated rows are repeated turns, and rows without a ``conv_id`` form one conversation. Where
    that puts more than ``page_turns`` turns on a page, it comes in several rows, numbered by ``part`` from 0. Long
    texts stay whole, other columns are ignored, and an empty table gives an empty result.
    """
    paged = _paginate_turns(turns, page_turns)

    def pages(*fields: str) -> DataFrame:
        return paged.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
        )

    segments = F.flatten(
        F.transform("turns", lambda turn: _build_segments(turn, template))
    )
    verdicts = _validate_role_sequences(pages("turn", "role"), template)
    rendered = (
        pages("turn", "role", "text")
        .join(verdicts, "key")
        .withColumn("segments", segments)
    )
    formatted = F.array_join("segments.text", "").alias("formatted")
    return rendered.select(
        "key.*", *verdicts.drop("key").columns, "segments", formatted
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The original (role, text) of each turn of a formatted page."""

    def parse(turn: Column) -> Column:
        parts = F.split(
            F.substring_index(turn, template.closing, 1),
            re.escape(template.after_role),
            2,
        )
        role = unescape(parts[0], template.role_controls)
        text = unescape(parts[1], template.text_controls)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.filter(
            F.split(formatted, re.escape(template.opening)), lambda _, place: place > 0
        ),
        parse,
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All that lies under the loss in a page, unescaped."""
    learned = F.filter(segments, lambda segment: segment["loss"])
    return unescape(F.array_join(learned["text"], ""), template.text_controls)


def escape(text: Column, controls: Sequence[str]) -> Column:
    """``text`` without any of the ``controls``, the first of which is the escape character."""
    return reduce(
        lambda done, pair: F.replace(done, *pair), _build_escape_codes(controls), text
    )


def unescape(text: Column, controls: Sequence[str]) -> Column:
    """The inverse of ``escape``."""
    return reduce(
        lambda done, pair: F.replace(done, *reversed(pair)),
        reversed(_build_escape_codes(controls)),
        text,
    )


def _paginate_turns(turns: DataFrame, page_turns: int) -> DataFrame:
    """The turns under a ``key`` (conv_id, page, part) that at most ``page_turns`` of them share."""
    paged = turns.select(
        F.struct("conv_id", F.floor(F.col("turn") / page_turns).alias("page")).alias(
            "key"
        ),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    crowded = (
        paged.groupBy("key").count().filter(F.col("count") > page_turns).select("key")
    )
    if crowded.isEmpty():
        parted = paged.withColumn("part", F.lit(0).cast("long"))
    else:
        parted = split_skewed_groups(
            paged, crowded, page_turns, ["turn", "role", "text"]
        )
    return parted.withColumn("key", F.col("key").withField("part", F.col("part"))).drop(
        "part"
    )


def _build_escape_codes(controls: Sequence[str]) -> list[tuple[Column, Column]]:
    return [
        (F.lit(control), F.lit(f"{ESCAPE}{number}"))
        for number, control in enumerate(controls)
    ]


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    learned = turn["role"].isin(*template.learned_roles)
    header = F.concat(
        F.lit(template.opening),
        escape(turn["role"], template.role_controls),
        F.lit(template.after_role),
    )
    parts = [
        (header, F.lit(False)),
        (escape(turn["text"], template.text_controls), learned),
        (F.lit(template.closing), learned & F.lit(template.learn_closing)),
        (F.lit(template.after_turn), F.lit(False)),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )


def _validate_role_sequences(pages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the machine over each page from every state, and chain the pages of each conversation."""
    number = {state: place for place, state in enumerate(template.transitions)}
    moves = [
        F.lit(part)
        for state, allowed in template.transitions.items()
        for role, following in allowed.items()
        for part in (f"{number[state]} {role}", number[following])
    ]

    def progress(state: Column | int, n_taken: Column | int) -> Column:
        return F.struct(
            F.lit(state).alias("state"), F.lit(n_taken).cast("long").alias("n_taken")
        )

    def take_turn(so_far: Column, turn: Column) -> Column:
        following = F.try_element_at(
            F.create_map(*moves), F.concat_ws(" ", so_far["state"], turn["role"])
        )
        return progress(
            F.coalesce(following, F.lit(_REJECTED)),
            so_far["n_taken"] + following.isNotNull().cast("int"),
        )

    def take_page(so_far: Column, page: Column) -> Column:
        effect = F.get(page["effects"], so_far["state"])
        moved = progress(effect["state"], so_far["n_taken"] + effect["n_taken"])
        return F.when(so_far["state"] == _REJECTED, so_far).otherwise(moved)

    states = F.lit(list(number.values()))
    effects = F.transform(
        states, lambda state: F.aggregate("turns", progress(state, 0), take_turn)
    )
    summary = F.struct(
        "key.page",
        "key.part",
        F.size("turns").alias("n_turns"),
        effects.alias("effects"),
    )
    chained = (
        pages.select("key", summary.alias("summary"))
        .groupBy("key.conv_id")
        .agg(
            F.collect_list("key").alias("keys"),
            F.sum("summary.n_turns").alias("n_turns"),
            F.aggregate(
                F.sort_array(F.collect_list("summary")), progress(0, 0), take_page
            ).alias("end"),
        )
    )
    return chained.select(
        F.explode("keys").alias("key"),
        F.size("keys").alias("n_pages"),
        "n_turns",
        F.col("end.n_taken").alias("n_valid_turns"),
        (F.col("end.state") != _REJECTED).alias("valid"),
        F.col("end.state")
        .isin([number[state] for state in template.final_states])
        .alias("complete"),
    )
