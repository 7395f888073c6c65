"""Format conversations for training, using a role state machine defined by a declarative template.

The state is the role of the previous turn. Each turn is a transition that is validated against the template
and emits three segments, each with a loss mask flag: a prefix, the escaped text and a suffix.
The output has one row per turn, so a conversation never has to fit in a single task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The state before the first turn.
START_STATE = None

# Conversations are partitioned into blocks of 2^10 turn numbers.
BLOCK_BITS = 10

_ESCAPE = "\\"
_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, order_errors bigint, ends_well boolean
"""


def _default_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, its role, ``role_end``, its text, ``turn_end`` and ``separator``.

    ``transitions`` maps each state to the roles that may follow it, and ``final_roles`` lists the roles that may
    end a conversation. Text from ``loss_roles`` is included in the loss, as are those turns' suffixes if
    ``loss_on_closing`` is set. ``reserved`` lists control strings to escape in addition to the two turn markers.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_default_transitions
    )
    final_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closing: bool = False

    def __post_init__(self):
        controls = self.control_strings
        if any(len(control) < 2 or _ESCAPE in control for control in controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        if any(
            right.startswith(left[i:])
            for left in controls
            for right in controls
            for i in range(1, len(left))
        ):
            raise ValueError(
                "The end of a control string must not begin one, or a text could complete it."
            )
        if len(self.role_end) != 1 or self.role_end in _ESCAPE.join(controls):
            raise ValueError(
                "A role must end with one character that is no backslash and in no control string."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The turn markers and reserved strings, none of which appear in escaped text."""
        return (self.turn_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` by replacing each escape sequence with the character after the backslash."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid."""
        allowed = F.lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(F.lit(from_state)) & role.isin(*next_roles)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's prefix, escaped text and suffix as an array of ``text`` and ``loss`` structs."""
        escaped_role = F.replace(
            self.escape(role), F.lit(self.role_end), F.lit(_ESCAPE + self.role_end)
        )
        is_loss_role = role.isin(*self.loss_roles)
        parts = [
            (
                F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (self.escape(text), is_loss_role),
            (
                F.lit(self.turn_end + self.separator),
                is_loss_role & self.loss_on_closing,
            ),
        ]
        return F.array(
            *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def parse(self, formatted_text: Column) -> Column:
        """Extract each turn's ``role`` and ``text`` from formatted text, using only the markers."""
        start, end, role_end = map(
            re.escape, (self.turn_start, self.turn_end, self.role_end)
        )
        pattern = F.lit(rf"(?s){start}((?:[^\\{role_end}]|\\.)*+){role_end}(.*?){end}")
        roles, texts = (
            F.transform(
                F.regexp_extract_all(formatted_text, pattern, group), self.unescape
            )
            for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(role.alias("role"), text.alias("text")),
        )


def _with_states(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``state`` (the previous role) and ``is_last`` flag.

    Long conversations are partitioned into blocks. Cross-block context is computed from one summary
    row per block and prepended to each block as a header row, so the text is shuffled only once.
    """
    turns = turns.withColumn("block", F.shiftright("turn", BLOCK_BITS))
    conversation_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("block")
    )
    block_headers = (
        turns.groupBy("conv_id", "block")
        .agg(
            F.count("*").alias("turns"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "conv_id",
            "block",
            F.lag("last_role").over(conversation_window).alias("role"),
            (F.sum("turns").over(conversation_window) - F.col("turns")).alias("before"),
            F.sum("turns").over(Window.partitionBy("conv_id")).alias("total"),
        )
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        F.col("before").isNull(), "turn", "role", "text"
    )
    position = (
        F.first("before").over(block_window) + F.row_number().over(block_window) - 2
    )
    state_columns = {
        "position": position,
        "state": F.lag("role").over(block_window),
        "is_last": position == F.first("total").over(block_window) - 1,
    }
    rows = turns.unionByName(block_headers, allowMissingColumns=True).withColumns(
        state_columns
    )
    return rows.where(F.col("before").isNull())


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per turn with its zero-based ``position``, ``segments``, ``in_order`` (the role transition is
    valid), ``is_last`` and ``ends_well`` (false only for a last turn whose role is not in ``final_roles``).
    Concatenating the segments by position gives the conversation's text. Invalid conversations are still formatted
    in full; callers can filter them on the flags. After an invalid transition, validation resumes from that turn's role.

    Turns are ordered by number, nulls last, with ties broken by role and then text. Duplicate rows are kept as
    separate turns. A null role or text becomes an empty string, and rows with a null ``conv_id`` form one
    conversation. Empty input gives an empty result. A text can be any length that fits in a single task.
    """
    template = template or ChatTemplate()
    role, text = F.col("role"), F.col("text")
    filled_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    return _with_states(
        turns.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled_columns
        )
    ).select(
        "conv_id",
        "position",
        "role",
        template.segments(role, text).alias("segments"),
        template.allows(F.col("state"), role).alias("in_order"),
        "is_last",
        (~F.col("is_last") | role.isin(*template.final_roles)).alias("ends_well"),
    )


def _digest_conversation(conv_id: int | None, turns: Iterable[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "order_errors"), 0
    )
    for turn in turns:
        transcript_hash.update(turn["transcript"])
        loss_hash.update(turn["trained"])
        totals = {name: total + turn[name] for name, total in totals.items()}
    digests = {
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests, "ends_well": turn["ends_well"]}


def _digest_if_complete(conv_id: int | None, turns: Iterator[dict]) -> Iterator[dict]:
    """Yield a digest for a complete, ordered conversation that fits in one chunk; otherwise pass the turns through."""
    for chunk in batched(turns, 2**BLOCK_BITS):
        is_complete = chunk[-1]["is_last"] and all(
            turn["position"] == index for index, turn in enumerate(chunk)
        )
        yield from [_digest_conversation(conv_id, chunk)] if is_complete else chunk


def _get_or_compute_digest(conv_id: int | None, rows: Iterator[dict]) -> Iterator[dict]:
    first_row = next(rows)
    yield (
        first_row
        if first_row["turns_sha256"]
        else _digest_conversation(conv_id, chain([first_row], rows))
    )


def _map_conversations(
    rows: DataFrame, func: Callable[..., Iterator[dict]], schema: StructType
) -> DataFrame:
    """Stream each group of consecutive rows with the same ``conv_id`` through ``func``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for chunk in batched(
            (row for group in groups for row in func(*group)), 2**BLOCK_BITS
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(schema))

    return rows.mapInArrow(map_partition, schema)


def conversation_digests(
    formatted_turns: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted turns and compute per-conversation checksums and counts to validate an export against its source.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss. Turns must be hashed in
    order. A short conversation that is already contiguous and ordered within a partition is hashed there; any
    other is shuffled and streamed through a single task, which holds only one batch of turns at a time.
    """
    template = template or ChatTemplate()
    formatted_text = F.array_join("segments.text", "")
    parsed = formatted_turns.withColumns(
        {
            "turns": template.parse(formatted_text),
            "trained": template.unescape(
                F.array_join(
                    F.filter("segments", lambda segment: segment["loss"])["text"], ""
                )
            ),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    turn_stats = parsed.select(
        "conv_id",
        "position",
        "is_last",
        "ends_well",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("transcript"),
        F.col("trained").cast("binary"),
        F.length("trained").alias("loss_chars"),
        F.length(formatted_text).alias("formatted_chars"),
        (~F.col("in_order")).cast("int").alias("order_errors"),
    )
    partial_schema = StructType.fromDDL(
        f"{_DIGEST_SCHEMA}, position long, is_last boolean, transcript binary, trained binary"
    )
    partial_results = _map_conversations(
        turn_stats, _digest_if_complete, partial_schema
    )
    sorted_results = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return _map_conversations(
        sorted_results, _get_or_compute_digest, StructType.fromDDL(_DIGEST_SCHEMA)
    )
