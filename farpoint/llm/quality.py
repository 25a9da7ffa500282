"""Rule-based document quality, compiled from a threshold table into one projection.

Everything is a column expression: counts of words, symbols, stop words,
repeated lines and repeated three-word windows, ratios of those counts, and
one comparison for each rule.  No row leaves its partition.

Words are runs of characters other than ASCII white space.  Null and empty
texts have no words and fail the length rule.  Repeated rows are judged
alike, other columns are kept, and a column that has a result's name is
replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "the be to of and that have with is in for on it as was by this are "
    "der die das und ist ein eine nicht mit von zu den des im auf für sich dem "
    "le la les de et un une est dans que pour qui sur pas au du en "
    "el los las y una por con para se no su al lo del"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails when its metric lies outside [lowest, highest]."""

    name: str
    metric: str
    lowest: float = float("-inf")
    highest: float = float("inf")


RULES = (
    Rule("length", "n_words", lowest=50),
    Rule("repetition", "repeat_word_ratio", highest=0.5),
    Rule("word_length", "mean_word_length", lowest=2, highest=15),
    Rule("symbols", "symbol_ratio", highest=0.1),
    Rule("stop_words", "stop_word_ratio", lowest=0.01),
    Rule("repeated_lines", "dup_line_ratio", highest=0.5),
)


def repeated_windows(hashes: Column, span: Column) -> Column:
    """Sorted keys of three-word windows: a hash in the high bits, the position in the low ones."""

    def key(first: Column, i: Column) -> Column:
        window = F.xxhash64(first, F.get(hashes, i + 1), F.get(hashes, i + 2))
        return window.bitwiseAND(-span).bitwiseOR(i.cast("long"))

    return F.sort_array(F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))), key))


def positions_of_repeats(keys: Column, hashes: Column, span: Column) -> Column:
    """Positions of the windows whose three words also stand elsewhere in the text, ascending."""

    def same(a: Column, b: Column) -> Column:
        p, q = (x.bitwiseAND(span - 1).cast("int") for x in (a, b))
        words = [F.get(hashes, p + i) == F.get(hashes, q + i) for i in range(3)]
        return F.coalesce((a.bitwiseAND(-span) == b.bitwiseAND(-span)) & words[0] & words[1] & words[2], F.lit(False))

    twice = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
    return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(span - 1)))


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios that rules can name, as columns."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stops = F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS)))
    covered = F.transform(
        "_repeats", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_repeats", i + 1) - p, F.lit(3)))
    )
    # Always true, but not deterministic, so a later filter isn't moved below these columns.
    # There it would repeat their whole expressions for every word.
    once = F.spark_partition_id() >= 0
    counted = (
        docs.withColumns({"_words": F.filter(F.split(text, SPACE), lambda w: w != ""), "_lines": lines})
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_stop_words": stops.cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "_span": F.expr("shiftleft(1L, cast(ceil(log2(size(_words) + 1)) as int))"),
        })
        .withColumn("_keys", repeated_windows(F.col("_hashes"), F.col("_span")))
        .withColumn("_repeats", positions_of_repeats(F.col("_keys"), F.col("_hashes"), F.col("_span")))
        .withColumn("n_repeat_words", F.when(once, F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)))
    )
    words = F.greatest("n_words", F.lit(1))
    return counted.withColumns({
        "mean_word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "repeat_word_ratio": F.col("n_repeat_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }).drop("_words", "_lines", "_hashes", "_span", "_keys", "_repeats")


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules``, the names of the rules a document breaks, and ``kept``."""
    broken = [F.when(~F.col(r.metric).between(r.lowest, r.highest), F.lit(r.name)) for r in rules]
    failed = F.array_compact(F.array(*broken)).alias("failed_rules")
    return measured.withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)
