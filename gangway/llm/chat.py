"""Format conversations for training, with turn order validation and a loss mask.

All logic uses DataFrame expressions; no Python runs on the executors.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)

ROLE, TEXT = "{role}", "{text}"
START_STATE = "<start>"

_TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Segment:
    """A segment of a formatted turn.

    `parts` holds literal strings and the `ROLE` or `TEXT` placeholders. The segment counts towards
    the loss in turns whose role is in `loss_roles`.
    """

    name: str
    parts: Sequence[str]
    loss_roles: Sequence[str] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """A turn format, plus the finite-state machine that validates the order of roles.

    The state machine starts in `START_STATE`, and each turn moves it to that turn's role.
    `may_follow` maps each state to its allowed next roles, and `may_end` lists the accepting states.

    Each turn is delimited by control tokens from `controls`, and a line break follows its role. A control
    token inside a text or role is escaped by inserting the `escape` character after its first character.
    The `escape` character is also inserted before itself, and before any line break in a role.
    """

    segments: Sequence[Segment]
    controls: Sequence[str]
    may_follow: Mapping[str, Sequence[str]]
    may_end: Sequence[str]
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        parts = self.parts
        first_chars = {control[0] for control in self.controls}
        if (
            parts.count(ROLE) != 1
            or parts.count(TEXT) != 1
            or parts[-1] in (ROLE, TEXT)
        ):
            raise ValueError(
                "a turn must hold its role once and its text once, and end with neither"
            )
        after_role, after_text = (parts[parts.index(slot) + 1] for slot in (ROLE, TEXT))
        if not (
            after_role.startswith("\n")
            and parts[0] in self.controls
            and after_text in self.controls
        ):
            raise ValueError(
                "a turn must begin with a control string; one must follow its text, a line break its role"
            )
        if (
            len(self.escape) != 1
            or self.escape in "".join((*parts, *self.controls))
            or parts.count(parts[0]) != 1
        ):
            raise ValueError(
                "the escape character must be unused otherwise, and a turn's opening used only once"
            )
        if any(
            len(control) < 2 or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, and must not be able to overlap"
            )

    @property
    def parts(self) -> list[str]:
        """The parts of all segments, in order."""
        return [part for segment in self.segments for part in segment.parts]

    def escaped(self, text: Column, *, line_breaks: bool = False) -> Column:
        """Escape control tokens, the escape character and, optionally, line breaks in the text."""
        control_patterns = [
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        pattern = "|".join(
            [
                f"(?={re.escape(self.escape)})",
                *control_patterns,
                *["(?=\n)"] * line_breaks,
            ]
        )
        reserved_tokens = [self.escape, *self.controls, *["\n"] * line_breaks]
        needs_escaping = greatest(*[text.contains(token) for token in reserved_tokens])
        # The backslash makes the regex replacement treat the escape character as a literal.
        return when(
            needs_escaping, regexp_replace(text, pattern, "\\" + self.escape)
        ).otherwise(text)

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


# The ChatML format, with the loss computed only on assistant message text.
CHAT_ML = ChatTemplate(
    segments=(
        Segment("header", ("<|im_start|>", ROLE, "\n")),
        Segment("body", (TEXT,), loss_roles=("assistant",)),
        Segment("footer", ("<|im_end|>", "\n")),
    ),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    may_follow={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    may_end=("assistant",),
)


def _add_turn_context(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based `position`, the `previous` role, if any, and an `is_last` flag.

    To avoid skew from a very long conversation, the turn-level window is partitioned by blocks of
    consecutive turn numbers. One summary row per block carries context across block boundaries.
    """
    sort_key = struct(isnull("turn"), "turn", "role", "text")
    idx = floor(col("turn") / _TURNS_PER_BLOCK)
    turns_df = turns_df.withColumn(
        "block",
        struct("conv_id", idx.isNull().alias("unnumbered"), idx.alias("number")),
    )

    conv_window = Window.partitionBy("block.conv_id").orderBy("block")
    last_turn = F.max(struct("turn", "role"))
    blocks_df = turns_df.groupBy("block").agg(
        count("*").alias("turns"), last_turn["role"].alias("last_role")
    )
    blocks_df = blocks_df.select(
        "block",
        (F.sum("turns").over(conv_window) - col("turns")).alias("turns_before"),
        lag("last_role").over(conv_window).alias("role_before"),
        lead("turns").over(conv_window).isNull().alias("is_last_block"),
    )

    block_window = Window.partitionBy("block").orderBy(sort_key)
    return turns_df.join(blocks_df, "block").select(
        "conv_id",
        "role",
        "text",
        (col("turns_before") + row_number().over(block_window) - 1).alias("position"),
        coalesce(lag("role").over(block_window), "role_before").alias("previous"),
        (col("is_last_block") & lead("role").over(block_window).isNull()).alias(
            "is_last"
        ),
    )


def _check_transition(template: ChatTemplate) -> Column:
    """Validate a turn's state transition and return the violation name, or null if it is valid."""
    role, is_allowed = col("role"), lit(False)
    for state, roles in template.may_follow.items():
        is_allowed |= col("previous").eqNullSafe(
            None if state == START_STATE else state
        ) & role.isin(*roles)
    known_roles = sorted(
        {name for roles in template.may_follow.values() for name in roles}
    )
    return (
        when(~role.isin(known_roles), "unknown_role")
        .when(~is_allowed, "out_of_order")
        .when(col("is_last") & ~role.isin(*template.may_end), "unfinished")
    )


def format_segments(turns_df: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Apply the template to rows of `conv_id`, `turn`, `role` and `text`, producing one row per segment.

    The result has `conv_id`, the turn's zero-based `position`, its `role`, the `segment` index within
    the turn, and the segment's `name`, `text` and `loss` flag. No turn is dropped. An invalid turn has
    its `violation` set to `unknown_role`, `out_of_order` or, if the conversation ends in a non-accepting
    state, `unfinished`; validation then continues from that turn's role.

    A null role or text is treated as empty, and null `conv_id`s form one conversation. Null turn numbers
    sort last. Rows with the same turn number, including duplicates, are separate turns ordered by role
    and text. Other columns are ignored, and empty input produces empty output.
    """
    string_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    slots = {ROLE: col("safe_role"), TEXT: col("safe_text")}
    segments = [
        struct(
            lit(index).alias("segment"),
            lit(segment.name).alias("name"),
            concat(
                *[slots[part] if part in slots else lit(part) for part in segment.parts]
            ).alias("text"),
            col("role").isin(list(segment.loss_roles)).alias("loss"),
        )
        for index, segment in enumerate(template.segments)
    ]
    escaped_cols = {
        "safe_role": template.escaped(col("role"), line_breaks=True),
        "safe_text": template.escaped(col("text")),
    }
    return (
        _add_turn_context(turns_df.select("conv_id", "turn", *string_cols))
        .withColumns(escaped_cols)
        .select(
            "conv_id",
            "position",
            "role",
            _check_transition(template).alias("violation"),
            inline(array(segments)),
        )
    )


def assemble_examples(
    segments_df: DataFrame, turns_per_example: int | None = 1024
) -> DataFrame:
    """Aggregate segments into training examples: `conv_id`, zero-based `part`, `text`, `segments` and `violations`.

    `segments` lists the `text` and `loss` flag of each segment in the example. A conversation longer
    than `turns_per_example` turns is split into multiple parts. With None, each conversation becomes a
    single row, which must fit in a task's memory.
    """
    part = (
        floor(col("position") / turns_per_example)
        if turns_per_example
        else lit(0).cast("long")
    )
    examples_df = segments_df.groupBy("conv_id", part.alias("part")).agg(
        sort_array(collect_list(struct("position", "segment", "text", "loss"))).alias(
            "ordered"
        ),
        sort_array(collect_set("violation")).alias("violations"),
    )
    return examples_df.select(
        "conv_id",
        "part",
        array_join("ordered.text", "").alias("text"),
        arrays_zip("ordered.text", "ordered.loss").alias("segments"),
        "violations",
    )


def parse_turns(text: Column, template: ChatTemplate = CHAT_ML) -> Column:
    """Parse formatted text back into an array of (`role`, `text`) structs, one per turn."""
    start_token, *parts = template.parts
    escape = re.escape(template.escape)
    capture_groups = {ROLE: f"((?:[^\n{escape}]++|{escape}.)*+)", TEXT: "(.*)"}
    pattern = (
        "(?s)\\A"
        + "".join(capture_groups.get(part) or re.escape(part) for part in parts)
        + "\\z"
    )
    group_idx = {
        slot: index for index, slot in enumerate(filter(capture_groups.get, parts), 1)
    }

    def parse_turn(turn: Column) -> Column:
        role, content = (
            template.unescaped(regexp_extract(turn, pattern, group_idx[slot]))
            for slot in (ROLE, TEXT)
        )
        return struct(role.alias("role"), content.alias("text"))

    return transform(array_remove(split(text, re.escape(start_token)), ""), parse_turn)
