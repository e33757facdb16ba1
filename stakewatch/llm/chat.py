"""Format conversations as training windows that fit a token budget.

Window boundaries come from prefix sums of token counts and always fall between turns. Each window
after the first begins with the conversation's system turn and as many preceding turns as the
history budget allows. These repeated turns are context only: every assistant text is covered by the
loss mask in exactly one window.

Everything runs in the JVM. Very long conversations are summed in slices and windowed in segments of
a few dozen times the token budget, which bounds how much of a conversation a task holds.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from stakewatch.functions.columns import all_not_null, integer_divide
from stakewatch.llm.text import let, regex_class_chars, null_to_empty
from stakewatch.partitioning.running import running_totals

SYSTEM, ASSISTANT = "system", "assistant"

# Template overhead: three delimiter tokens and the role.
TOKENS_PER_TURN = 4

# Each match approximates one subword token.
_TOKEN_PATTERN = r"[A-Za-z]{1,4}|[0-9]{1,3}|\S"

_BUDGETS_PER_SEGMENT = 32
_TURN_ORDER = ("is_unnumbered", "turn", "role", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    These delimiters are escaped within a turn, as are the ``reserved`` strings, which common
    tokenizers also treat as control tokens. Escaping inserts a backslash after their first
    character and doubles existing backslashes.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        # Checking the first character before the alternation makes the regex much faster.
        first_chars = regex_class_chars({token[0] for token in self.controls})
        return regexp_replace(
            text, rf"(?=[\\{first_chars}])(?:\\|{'|'.join(patterns)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, escaped: Column) -> Column:
        opening, separator, closing = map(
            lit, (self.opening, self.separator, self.closing)
        )
        return concat(opening, self.escape(role), separator, escaped, closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = split(
                raw_turn, f"{re.escape(self.separator)}|{re.escape(self.closing)}"
            )
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), parse_turn
        )


def estimate_tokens(text: Column | str = "text") -> Column:
    return regexp_count(null_to_empty(text), lit(_TOKEN_PATTERN))


def _escape_turns(
    turns: DataFrame, tokens: Column, template: ChatTemplate
) -> DataFrame:
    return turns.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
        template.escape(null_to_empty("text")).alias("escaped"),
        (greatest(tokens.cast("long"), lit(0)) + TOKENS_PER_TURN).alias("tokens"),
    )


def _get_system_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each conversation's leading ``system`` turn, if any. No other text is shuffled."""
    role = col("role")
    formatted = template.render(role, col("escaped")).alias("formatted")
    system_turn = when(role == SYSTEM, struct("tokens", formatted)).alias("system")
    first_turns = turns.groupBy("conv_id").agg(
        F.min(struct(*_TURN_ORDER, system_turn)).alias("first")
    )
    return first_turns.select("conv_id", "first.system").filter(all_not_null("system"))


def _add_turn_offsets(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each formatted turn with its token and character offsets in the struct ``placed``."""
    role = col("role")
    escaped = col("escaped")
    token_count = col("tokens")
    formatted = template.render(role, escaped)
    sum_exprs = {"number": lit(1), "end": token_count, "char_end": F.length(formatted)}
    text_end = col("char_end") - len(template.closing)
    turn_struct = struct(
        (col("end") - token_count).alias("start"),
        "end",
        (col("number") - 1).alias("number"),
        (col("char_end") - F.length(formatted)).alias("char_start"),
        (text_end - F.length(escaped)).alias("text_start"),
        text_end.alias("text_end"),
        role,
        formatted.alias("formatted"),
    )
    totals_df = running_totals(turns, _TURN_ORDER, sum_exprs, keys=["conv_id"])
    return totals_df.select("conv_id", turn_struct.alias("placed"))


def _split_into_segments(turns: DataFrame, length: int, history: int) -> DataFrame:
    """Group turns into segments of ``length`` tokens by their start offset.

    Segments overlap: each also includes the turns that start up to ``history`` tokens before it.
    """
    start = col("placed.start")
    segment_ids = sequence(
        integer_divide(start, length), integer_divide(start + history, length)
    )
    return (
        turns.withColumn("segment", explode(segment_ids))
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list("placed")).alias("turns"))
        .withColumn("segment_start", col("segment") * length)
    )


def _window_spans(budget: int, history: int) -> Column:
    """Return a segment's windows as the token offsets of their start, first new turn and limit."""
    system_tokens = coalesce("system.tokens", lit(0))
    available_tokens = budget - system_tokens

    def create_span(turn: Column) -> Column:
        min_start = greatest(
            turn.start - history, turn.end - available_tokens, system_tokens
        )
        start = array_min(
            F.filter(
                "turns.start", lambda offset: offset >= least(min_start, turn.start)
            )
        )
        limit = greatest(start, system_tokens) + available_tokens
        return struct(
            start.alias("start"), turn.start.alias("fresh"), limit.alias("limit")
        )

    def assign_turn(spans: Column, turn: Column) -> Column:
        fits_last_span = turn.end <= try_element_at(spans, lit(-1)).limit
        return when(fits_last_span, spans).otherwise(
            array_append(spans, create_span(turn))
        )

    segment_turns = F.filter("turns", lambda turn: turn.start >= col("segment_start"))
    empty_spans = array().cast("array<struct<start: long, fresh: long, limit: long>>")
    return aggregate(segment_turns, empty_spans, assign_turn)


def _build_window(span: Column) -> Column:
    def build_struct(turns: Column) -> Column:
        first, last = turns[0], element_at(turns, -1)
        system_turn = when(span.start > 0, col("system"))
        new_turns = F.filter(turns, lambda turn: turn.start >= span.fresh)
        char_offset = F.length(null_to_empty(system_turn.formatted)) - first.char_start
        loss_spans = transform(
            F.filter(new_turns, lambda turn: turn.role == ASSISTANT),
            lambda turn: struct(
                (turn.text_start + char_offset).alias("start"),
                (turn.text_end + char_offset).alias("end"),
            ),
        )
        repeated_count = (
            size(turns) - size(new_turns) + system_turn.isNotNull().cast("int")
        )
        return struct(
            new_turns[0].number.alias("first_turn"),
            repeated_count.alias("repeated_turns"),
            (last.end - first.start + coalesce(system_turn.tokens, lit(0))).alias(
                "n_tokens"
            ),
            concat_ws("", system_turn.formatted, turns.formatted).alias("text"),
            loss_spans.alias("loss_spans"),
        )

    def is_in_window(turn: Column) -> Column:
        return (turn.start >= span.start) & (
            (turn.start <= span.fresh) | (turn.end <= span.limit)
        )

    return let(F.filter("turns", is_in_window), build_struct)


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    tokens: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build training windows from (conv_id, turn, role, text) rows.

    Returns conv_id, first_turn (zero-based index of the first new turn), repeated_turns (number of
    leading turns repeated as context), n_tokens, text and loss_spans (end-exclusive code point
    offsets into the text). ``tokens`` is the token count of a turn's text, estimated by default.

    Turns are never truncated: one that doesn't fit with the system turn gets an over-budget window.
    Null texts and roles are treated as empty. Rows with a null conv_id form one conversation, in
    which system turns get no special handling. Null turn numbers sort last, ties are broken by role
    and text hash, and duplicate rows are kept.
    """
    if not 0 <= history < budget:
        raise ValueError(
            "The history has to be less than the budget, and not negative."
        )
    escaped_df = _escape_turns(
        turns, estimate_tokens() if tokens is None else tokens, template
    )
    segments = _split_into_segments(
        _add_turn_offsets(escaped_df, template), _BUDGETS_PER_SEGMENT * budget, history
    )
    return segments.join(
        _get_system_turns(escaped_df, template), "conv_id", "left"
    ).select(
        "conv_id", inline(transform(_window_spans(budget, history), _build_window))
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's text into its new ``turns`` and the ``targets`` its loss mask covers."""
    text = col("text")
    repeated_count = col("repeated_turns")

    def extract_target(span: Column) -> Column:
        start = (span.start + 1).cast("int")
        length = (span.end - span.start).cast("int")
        return template.unescape(text.substr(start, length))

    turns = F.filter(template.parse(text), lambda _, index: index >= repeated_count)
    return windows.withColumns(
        {"turns": turns, "targets": transform("loss_spans", extract_target)}
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return per-conversation counts and SHA-256 digests of the :func:`parse_windows` output.

    These verify that formatting neither dropped nor duplicated content. A digest can't be partially
    aggregated, so unlike formatting, this audit requires each conversation to fit in memory.
    """

    def compute_digest(column: str) -> Column:
        ordered_parts = sort_array(collect_list(struct("first_turn", column)))[column]
        return sha2(array_join(ordered_parts, ""), 256)

    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    text_columns = {
        "transcript": array_join(lines, ""),
        "loss": array_join("targets", ""),
    }
    return (
        parse_windows(windows, template)
        .withColumns(text_columns)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            compute_digest("transcript").alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            compute_digest("loss").alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
