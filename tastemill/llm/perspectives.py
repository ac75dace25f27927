"""Chat training examples from dialogues of any number of speakers, one per participant.

In a participant's perspective their own turns are the assistant's, and carry the loss; everybody
else is a user with a name. Everything is computed by built-in functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import null_to_empty
from tastemill.llm.expressions import let, prefix_sums
from tastemill.llm.lookups import null_safe_join, sparse_left_join
from tastemill.llm.ordering import running_total
from tastemill.scratch import materialise

SYSTEM, UNKNOWN = "system", "unknown"
_TURN_KEY = ["conv_id", "turn", "speaker", "text_hash"]
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A message is ``opening``, the role, a line break, the text, ``closing`` and a line break."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Break up the markers within a text by a space, so that it can't forge a message."""
        markers = "|".join(map(re.escape, (self.opening, self.closing)))
        return F.regexp_replace(text, f"(?={markers})(.)", "$1 ")

    def header(self, speaker: Column, participant: Column) -> Column:
        """What precedes a speaker's text in the perspective of ``participant``."""
        name = self.defuse(F.regexp_replace(speaker, r"\R", " "))
        role = F.when(speaker == SYSTEM, SYSTEM).when(
            speaker == participant, "assistant"
        )
        role = role.otherwise(F.concat(F.lit("user name="), name))
        return F.concat(F.lit(self.opening), role, F.lit("\n"))

    def render(self, turns: Column, participant: Column) -> Column:
        """A struct of the ``text`` of an array of turns, and its ``loss_spans``."""
        ending = F.lit(f"{self.closing}\n")

        def message(turn: Column) -> Column:
            return F.concat(
                self.header(turn["speaker"], participant), turn["text"], ending
            )

        def loss_span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn["text"]) - F.length(ending)
            span = F.struct(start.alias("start"), (end - 1).alias("end"))
            return F.when(turn["speaker"] == participant, span)

        def rendered(messages: Column) -> Column:
            ends = prefix_sums(F.transform(messages, lambda each: F.length(each)))
            spans = F.array_compact(F.zip_with(turns, ends, loss_span))
            return F.struct(
                F.array_join(messages, "").alias("text"), spans.alias("loss_spans")
            )

        return let(F.transform(turns, message), rendered)


def _assign_segments(turns: DataFrame, max_chars: int, max_turns: int) -> DataFrame:
    """The ``segment`` of each distinct turn, worked out from lengths without moving any text."""
    weight = F.greatest(F.length("text"), F.lit(-(-max_chars // max_turns))).alias(
        "weight"
    )
    sized = materialise(turns.select(*_TURN_KEY, weight).distinct())
    conversation = [F.col("conv_id").isNull(), F.coalesce("conv_id", F.lit(0))]
    order = [*conversation, F.col("turn"), F.col("text_hash")]
    placed = materialise(running_total(sized, order, F.col("weight")))
    starts = placed.groupBy("conv_id").agg(F.min("before").alias("start"))
    segment = F.expr(f"(before - start) div {max_chars} AS segment")
    return null_safe_join(placed, starts, ["conv_id"], "inner").select(
        *_TURN_KEY, segment
    )


def render_perspectives(
    conversations: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_chars: int = 1 << 22,
    max_turns: int = 1024,
) -> DataFrame:
    """Render every dialogue (``conv_id``, ``turn``, ``speaker``, ``text``) once per participant.

    Returns ``conv_id``, ``participant``, ``segment``, ``n_turns``, ``text`` and ``loss_spans``. A
    span covers one of the participant's texts with its closing marker, in code points from 0, end
    exclusive. So that no row is unbounded, a dialogue continues in a higher ``segment`` after
    ``max_turns`` turns or about ``max_chars`` characters; most have only segment 0.

    ``system`` is no participant, so a dialogue of system turns alone gives no row. A null or empty
    speaker is ``unknown``, a null text is empty, and a long one is never cut. Turns without a
    number come last, turns with equal numbers go by a hash of speaker and text, and repeated rows
    count once. Rows without a ``conv_id`` form one dialogue. Other columns are ignored, and an
    empty table gives an empty result.
    """
    named = F.nullif(F.col(speaker).cast("string"), F.lit(""))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG)).alias("turn"),
        F.coalesce(named, F.lit(UNKNOWN)).alias("speaker"),
        null_to_empty().alias("text"),
    ).withColumn("text_hash", F.xxhash64("speaker", "text"))
    segments = materialise(_assign_segments(turns, max_chars, max_turns))
    continued = segments.filter("segment > 0")

    said = F.struct(
        "turn", "text_hash", "speaker", template.defuse(F.col("text")).alias("text")
    )
    gathered = (
        sparse_left_join(turns, continued, _TURN_KEY)
        .groupBy("conv_id", F.coalesce("segment", F.lit(0)).alias("segment"))
        .agg(F.sort_array(F.collect_set(said)).alias("turns"))
    )
    # A dialogue of one segment holds all its participants. Only longer ones have to look them up.
    cast = null_safe_join(
        segments, continued.select("conv_id").distinct(), ["conv_id"], "inner"
    )
    seen = sparse_left_join(
        gathered, cast.select("conv_id", "speaker").distinct(), ["conv_id"]
    )
    speakers = F.nvl2("speaker", F.array("speaker"), F.array_distinct("turns.speaker"))
    seen = seen.withColumn("participant", F.explode(F.array_remove(speakers, SYSTEM)))
    rendered = F.inline(F.array(template.render(F.col("turns"), F.col("participant"))))
    return seen.select(
        "conv_id", "participant", "segment", F.size("turns").alias("n_turns"), rendered
    )
