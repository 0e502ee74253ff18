"""Format preference pairs as a prompt and two completions with loss masks, without UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.expressions import running_sums, text_or_empty

# Far more turns than fit in a context window, so only abnormally long conversations are split.
TURNS_PER_PART = 4096

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role``, role, ``before_text``, text, ``after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(turns, lambda turn: self._render_turn(turn)), ""
        )

    def loss_mask(self, turns: Column) -> Column:
        """Return the spans of rendered text from ``trained_role``, including end-of-turn markers."""

        def build_span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn["text"]) - len(self.after_text)
            is_trained_role = turn["role"] == self.trained_role
            return F.when(
                is_trained_role, F.struct(start.alias("start"), end.alias("end"))
            )

        end_offsets = running_sums(
            F.transform(turns, lambda turn: F.length(self._render_turn(turn)))
        )
        return F.array_compact(F.zip_with(turns, end_offsets, build_span))

    def _render_turn(self, turn: Column) -> Column:
        header = F.concat(
            F.lit(self.before_role), turn["role"], F.lit(self.before_text)
        )
        return F.concat(header, turn["text"], F.lit(self.after_text))


CHAT_MARKUP = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_MARKUP,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by conversation.

    ``prompt`` is the longest common prefix of turns, compared by role and text, and
    ``prompt_turns`` is its number of turns. The remaining turns form ``chosen`` and ``rejected``.
    ``chosen_mask`` and ``rejected_mask`` hold the spans of those texts that count towards the loss,
    as code point offsets with an exclusive end. ``trainable`` is true if both masks are non-empty.

    Returns one row per ``conv_id`` and ``part`` (the turn number divided by ``turns_per_part``), so
    no task collects an unbounded conversation. Concatenating the parts in order gives the full pair.

    A null text is treated as empty, a null role becomes ``unknown``, and a null turn number sorts
    first. Rows are deduplicated, and distinct turns with the same number are ordered by role and
    text. Rows with a null id form one conversation. Identical sides produce only a prompt, and a
    missing side is empty. Other columns are ignored, and empty inputs return no rows.
    """
    turns = _prepare_turns(chosen, True, turns_per_part).union(
        _prepare_turns(rejected, False, turns_per_part)
    )

    def collect_turns(is_chosen: bool) -> Column:
        messages = F.collect_set(
            F.when(F.col("is_chosen") == is_chosen, F.col("message"))
        )
        return F.transform(
            F.sort_array(messages), lambda message: message.dropFields("turn")
        )

    pairs = turns.groupBy("key").agg(
        collect_turns(True).alias("chosen"), collect_turns(False).alias("rejected")
    )
    mismatches = F.zip_with(
        "chosen", "rejected", lambda left, right: ~left.eqNullSafe(right)
    )
    pairs = pairs.withColumn(
        "fork", F.nullif(F.array_position(mismatches, True), F.lit(0))
    )

    conv_window = Window.partitionBy("key.conv_id").orderBy("key.part")
    prior_divergence = F.max("fork").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    diverged_parts = pairs.select(
        "key", prior_divergence.alias("earlier_fork")
    ).dropna()
    prefix_len = F.coalesce(F.col("fork") - 1, F.size("chosen")).cast("int")
    with_prompt_turns = pairs.join(diverged_parts, "key", "left").withColumn(
        "prompt_turns", F.when(F.isnull("earlier_fork"), prefix_len).otherwise(0)
    )

    def slice_completion(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.size(name))

    rendered = with_prompt_turns.select(
        "key.*",
        "prompt_turns",
        template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        template.render(slice_completion("chosen")).alias("chosen"),
        template.render(slice_completion("rejected")).alias("rejected"),
        template.loss_mask(slice_completion("chosen")).alias("chosen_mask"),
        template.loss_mask(slice_completion("rejected")).alias("rejected_mask"),
    )
    is_trainable = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return rendered.withColumn("trainable", is_trainable)


def _prepare_turns(turns: DataFrame, is_chosen: bool, turns_per_part: int) -> DataFrame:
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part")
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    return turns.select(
        F.struct("conv_id", part).alias("key"),
        F.lit(is_chosen).alias("is_chosen"),
        F.struct("turn", role, text_or_empty().alias("text")).alias("message"),
    )
