"""Chat formatting by prefix-target expansion: one training example per assistant turn.

A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. An example is the transcript up to and
including one assistant turn, and its loss mask covers only that reply. Turns are shuffled once to
build the transcript. Examples are sliced from it afterwards, so the quadratically larger output is
never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.llm.documents import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
_EXAMPLES_PER_BLOCK = 64


def escape(text: Column) -> Column:
    r"""Escape every `<|` with a backslash so that the text cannot contain a special token.

    `<\|` in turn becomes `<\\|` and so on, which makes it reversible. Other text is unchanged.
    """
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def expand_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Each example has `conv_id`, `n_turns` (the last turn is the reply), `text`, a loss mask from
    `loss_start` to `loss_end` (code points, end exclusive), and `is_whole`, which is true if it
    contains the full conversation. With `keep_unanswered`, a conversation that does not end in a
    reply gets an extra example with an empty mask, so that no turn is lost.

    A null text or role is treated as empty, and an empty reply yields an example with an empty mask.
    Turns are ordered by `turn` (nulls last), then by role and text, and are not deduplicated. Rows
    with a null `conv_id` form one conversation. Nothing is truncated, so a conversation must fit in
    one string, as its last example does. Empty input yields no examples. Other columns are ignored.
    """
    transcripts = _build_transcripts(turns, keep_unanswered)
    is_long = F.size("cuts") > _EXAMPLES_PER_BLOCK
    block_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(_EXAMPLES_PER_BLOCK))
    long_transcript_blocks = (
        transcripts.filter(is_long)
        .withColumn("first_cut", F.explode(block_starts))
        .withColumn("cuts", F.slice("cuts", "first_cut", _EXAMPLES_PER_BLOCK))
        .repartition("conv_id", "first_cut")
        .drop("first_cut")
    )
    blocks = transcripts.filter(~is_long).unionByName(long_transcript_blocks)
    return blocks.select("conv_id", "transcript", F.inline("cuts")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
        "is_whole",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""
    roles, texts = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, body: F.struct(
            F.url_decode(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substr("text", start + 1, end - start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for reconciling examples with their source.

    Returns one row per `conv_id` with `n_turns` and `turns_sha256` (role, newline, text, newline for
    each turn) from the full-conversation example, `loss_chars` and `loss_sha256` over all training
    targets in order, and the examples' total length (`formatted_chars`) and count (`n_examples`).
    """
    turns = parse_turns(F.when(F.col("is_whole"), F.col("text")))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    parsed = examples.select(
        "conv_id",
        turns.alias("turns"),
        F.struct("n_turns", extract_loss_masked_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build each conversation's formatted `transcript` and its example boundaries (`cuts`)."""
    role = text_or_empty("role")
    text = text_or_empty()
    # Percent-encode the role so that it cannot contain newlines or special tokens.
    header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    formatted = F.concat(header, escape(text), F.lit(TURN_END))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    ).select(
        "conv_id",
        formatted.alias("formatted"),
        F.length(header).alias("header_length"),
        (role == ASSISTANT).alias("is_reply"),
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length(formatted)).over(cumulative_window).cast("int").alias("end"),
        F.lead("role").over(turn_window).isNull().alias("is_whole"),
    )
    text_start = F.col("end") - F.length("formatted") + F.col("header_length")
    text_end = F.col("end") - len(TURN_END)
    boundary = F.struct(
        "n_turns",
        "end",
        F.when(F.col("is_reply"), text_start).otherwise(text_end).alias("loss_start"),
        text_end.alias("loss_end"),
        "is_whole",
    )
    ends_example = F.col("is_reply") | (F.col("is_whole") & F.lit(keep_unanswered))
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["formatted"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, boundary))).alias("cuts"),
    )
