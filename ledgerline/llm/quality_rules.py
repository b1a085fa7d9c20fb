"""Rule-based text quality: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, let

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "was", "on", "are", "as", "this",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "den", "mit", "von", "zu", "des", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "qui", "dans", "pour", "du",
    "el", "los", "las", "y", "en", "que", "una", "por", "con", "del", "se", "su", "para", "lo")

WINDOW = 5


class Rule(NamedTuple):
    """A text passes when `least` <= 1000 * measure / per <= `most`; texts under `words` words pass anyway."""

    name: str
    measure: str
    per: str
    least: int
    most: int
    words: int = 10


#: The default thresholds, in thousandths.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2000, 16000),
    Rule("symbols", "n_symbols", "n_words", 0, 200),
    Rule("exclamations", "n_exclamations", "n_words", 0, 200),
    Rule("capitals", "n_capitals", "word_chars", 0, 400),
    Rule("stop_words", "n_stop_words", "n_words", 15, 1000, words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 600),
)


def _repeated_words(hashes: Column) -> Column:
    """Words in windows that occur twice or more, from the hashes of a text's words."""
    windows = F.when(F.size(hashes) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))

    def starts(ordered: Column) -> Column:
        hash_at = lambda k: F.get(ordered, k)["h"]
        again = F.filter(ordered, lambda x, k: x["h"].eqNullSafe(hash_at(k - 1)) | x["h"].eqNullSafe(hash_at(k + 1)))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def repeats(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Only texts that repeat a window pay for finding where.
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, lambda o: let(starts(o), covered)))

    return F.coalesce(let(windows, repeats), F.lit(0))


def text_measures(text: Column) -> Column:
    """The measures of a text that the rules refer to, as a struct.

    `n_words`, `word_chars` (code points in words), `n_symbols` (of #*$%&|<>), `n_exclamations`,
    `n_capitals` (A-Z and accented Latin capitals), `n_stop_words`, `n_lines` (lines with a word),
    `n_dup_lines` (of those, equal to an earlier line) and `n_repeat_words` (words in five-word
    windows that occur twice or more in the text). Null and empty texts measure 0 throughout.
    """
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    stripped = F.trim(text, F.lit(SPACES))
    words = F.when(stripped != "", F.split(stripped, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n"),
        F.size(F.filter(w, lambda x: x.isin(*sorted(set(STOP_WORDS))))).cast("long").alias("stop"),
        let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))
    return let(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda m: F.struct(
        m["words"]["n"].alias("n_words"),
        (F.length(text) - count(r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count("!").alias("n_exclamations"),
        count("[A-ZÀ-ÖØ-Þ]").alias("n_capitals"),
        m["words"]["stop"].alias("n_stop_words"),
        m["lines"]["n"].alias("n_lines"),
        m["lines"]["repeated"].alias("n_dup_lines"),
        m["words"]["repeated"].alias("n_repeat_words")))


def judge_text(documents: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 10,
               most_repeated: int = 20, into: str = "rules") -> DataFrame:
    """Add the verdict of the quality rules on each `text`, as the struct column `into`.

    Beside the measures, the struct has `base_failed` (fewer than `least_words` words, or over
    `most_repeated` percent of them in repeated windows), `failed` (names of the broken rules) and
    `kept` (neither). Everything is one projection of built-in functions, so the job has no shuffle
    and each text is judged where it is read.

    Needs `text`; other columns pass through, except one named like `into`. Null, empty and blank
    texts have no words and fail. Repeated rows are judged alike; an empty table stays empty.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_capitals", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")

    def verdict(m: Column) -> Column:
        base = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > most_repeated * m["n_words"])
        broken = F.filter(F.array(*[
            F.when((m["n_words"] >= rule.words) & ~(1000 * m[rule.measure]).between(rule.least * m[rule.per], rule.most * m[rule.per]),
                   F.lit(rule.name)) for rule in rules]), lambda name: name.isNotNull())
        return let(broken, lambda failed: F.struct(
            *[m[name].alias(name) for name in names], base.alias("base_failed"), failed.alias("failed"),
            (~base & (F.size(failed) == 0)).alias("kept")))

    return documents.withColumn(into, let(text_measures(F.col("text")), verdict))
