"""Chat formatting with a loss mask, proven reversible by parsing what was rendered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import scratch_path

# A turn is OPEN role \n text CLOSE; OPEN_ESCAPED says that role and text are escaped.
OPEN, OPEN_ESCAPED, CLOSE = "<s>", "<s&>", "</s>\n"
# What a text must not contain unescaped.
CONTROL = ["<s>", "<s&>", "</s>"]
# In this order for escaping, in reverse for reading.
ESCAPES = [("&", "&amp;"), ("<", "&lt;")]
LINE_END = ("\n", "&nl;")


def _escape(text: Column, rules) -> Column:
    for raw, safe in rules:
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def _unescape(text: Column, rules) -> Column:
    for raw, safe in reversed(rules):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, array<struct<role, text>>.

    The grammar is a sequence of turns and nothing else. A plain turn that
    holds a control string has no valid reading: its role and text are NULL.
    """
    def turn(part: Column) -> Column:
        escaped = F.startswith(part, F.lit(OPEN_ESCAPED))
        rest = F.when(escaped, F.substr(part, F.lit(len(OPEN_ESCAPED) + 1))).when(
            F.startswith(part, F.lit(OPEN)), F.substr(part, F.lit(len(OPEN) + 1)))
        role = F.substring_index(rest, "\n", 1)
        text = F.substr(rest, F.char_length(role) + 2)
        clean = ~F.contains(rest, F.lit(CONTROL[0]))
        for mark in CONTROL[1:]:
            clean &= ~F.contains(rest, F.lit(mark))
        return F.struct(
            F.when(escaped, _unescape(role, [*ESCAPES, LINE_END])).when(clean, role).alias("role"),
            F.when(escaped, _unescape(text, ESCAPES)).when(clean, text).alias("text"))

    parts = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame, train_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the spans that count for the loss.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. NULL roles and texts count as empty. Turns are taken in order
    of turn, role, text, a NULL turn first; repeated rows are kept.

    Each turn is rendered plainly and parsed again. Where the parser doesn't
    return exactly the source turn, because its text holds control strings, it is
    rendered escaped instead. ``identical`` then says that the whole conversation
    parses back to its source.

    Returns conv_id, formatted, n_turns, loss_spans (start from 1 and length in
    code points, and whether the span is escaped), identical.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    plain = F.concat(F.lit(OPEN), "role", F.lit("\n"), "text", F.lit(CLOSE))
    source = F.array(F.struct("role", "text"))
    rows = (rows.withColumn("rendered", plain)
            .withColumn("escaped", ~parse_turns(F.col("rendered")).eqNullSafe(source)))
    role = F.when(F.col("escaped"), _escape(F.col("role"), [*ESCAPES, LINE_END])).otherwise(F.col("role"))
    body = F.when(F.col("escaped"), _escape(F.col("text"), ESCAPES)).otherwise(F.col("text"))
    opening = F.when(F.col("escaped"), OPEN_ESCAPED).otherwise(OPEN)
    rows = rows.withColumns({"head": F.concat(opening, role, F.lit("\n")), "body": body})
    length = F.char_length("head") + F.char_length("body") + len(CLOSE)
    line = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumns({
        "place": F.row_number().over(line),
        "end": F.sum(length).over(line.rowsBetween(Window.unboundedPreceding, 0))})
    start = F.col("end") - len(CLOSE) - F.char_length("body") + 1
    span = F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length"), "escaped")
    piece = F.struct("place", F.concat("head", "body", F.lit(CLOSE)).alias("piece"),
                     F.struct("role", "text").alias("turn"), F.when(F.col("role") == train_role, span).alias("span"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("p"))
    return (grouped.select("conv_id", F.array_join(F.col("p.piece"), "").alias("formatted"),
                           F.size("p").cast("long").alias("n_turns"),
                           F.filter(F.col("p.span"), lambda s: s.isNotNull()).alias("loss_spans"),
                           F.col("p.turn").alias("source"))
            .withColumn("identical", parse_turns(F.col("formatted")).eqNullSafe(F.col("source"))).drop("source"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    def read(span: Column) -> Column:
        text = F.substr(formatted, span["start"].cast("int"), span["length"].cast("int"))
        return F.when(span["escaped"], _unescape(text, ESCAPES)).otherwise(text)

    return F.array_join(F.transform(spans, read), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, write them, and describe what can be read back.

    Returns conv_id, n_turns, turns_sha256 (over role, line end, text, line end
    of every turn), loss_chars, loss_sha256, formatted_chars, identical.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "chat")
    format_conversations(turns).write.parquet(path)
    turn_text = F.array_join(F.transform(
        parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (spark.read.parquet(path)
            .withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", "n_turns", F.sha2(turn_text, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "identical"))
