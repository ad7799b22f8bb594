"""Rule-based text quality as a short-circuit cascade of DataFrame expressions."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that the array holds twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (_WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, _WINDOW)))

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def beside(w: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(w, k)["h"] == x["h"], F.lit(False))
            return F.filter(w, lambda x, k: same(x, k - 1) | same(x, k + 1))

        at = F.array_sort(F.transform(F.transform(F.array(placed), beside)[0], lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last"))
        add = lambda a, i: F.struct((a["n"] + F.least(F.lit(_WINDOW), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(at, start, add, lambda a: a["n"])

    # Most texts repeat nothing, which a hash set shows without sorting.
    counted = F.transform(F.array(windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > _WINDOW, counted[0]).otherwise(0)


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of each whole text: the id, ``text``, ``words``, ``lines`` with a word, and ``STATISTICS``.

    Words are runs without a space or the ASCII controls from tab to carriage return. ``word_chars``
    counts their characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines equal to
    an earlier one, and ``n_repeat_words`` the words in repeated windows of five words. A null text
    is empty. One row for each input row.
    """
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    words = F.array_remove(F.split(F.translate("text", _SPACES, " " * len(_SPACES)), " "), "")
    lines = F.filter(F.split("text", "\n"), lambda x: _without(x, _SPACES + " ") != "")
    rows = rows.withColumns({"words": words, "lines": lines})
    return rows.select(
        F.col("id").alias(id_column), "text", "words", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), _SPACES + " ")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def quality_rules() -> dict[str, Column]:
    """What fails a text with words, by name; each is an expression over ``text_statistics``."""
    words = F.col("n_words")
    over = lambda part, share: F.size(part) > share * words
    return {
        "word_length": ~F.col("word_chars").between(2 * words, 14 * words),
        "symbols": F.col("n_symbols") > 0.1 * words,
        "duplicate_lines": F.col("n_dup_lines") > 0.5 * F.size("lines"),
        "stutters": over(F.filter("words", lambda w, i: w == F.get(F.col("words"), i - 1)), 0.3),
        "words_without_letters": over(F.filter("words", lambda w: ~w.rlike("\\p{L}")), 0.2),
        "bullet_lines": F.size(F.filter("lines", lambda x: x.rlike("^\\s*[-*•]\\s"))) > 0.9 * F.size("lines"),
        "open_ends": F.size(F.filter("lines", lambda x: x.rlike("(\\.\\.\\.|…)\\s*$"))) > 0.3 * F.size("lines"),
        "capitals": F.length(F.regexp_replace("text", "\\P{Lu}+", "")) > 0.5 * F.col("word_chars"),
    }


def order_rules(docs: DataFrame, rules: Mapping[str, Column], rows: int = 1000, text_column: str = "text") -> list[str]:
    """The rules by how many texts they reject for the time they take, best first.

    Both are measured on a sample of about ``rows`` documents. The order changes only the time that the
    cascade takes, never its verdicts.
    """
    share = min(1.0, rows / max(1, docs.count()))
    sample = text_statistics(docs.select(F.lit(0).alias("id"), text_column).sample(share, seed=7), "id", text_column).checkpoint()
    sample.agg(F.max("n_words")).collect()
    worth = {}
    for name, fails in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(fails)).first()[0]
        worth[name] = (rejected + 0.5) / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def passes(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Whether no rule fails; a rule is evaluated only on texts that those before it let through."""
    verdict = F
    for name in order:
        verdict = verdict.when(F.coalesce(rules[name], F.lit(False)), False)
    return verdict.otherwise(True)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and ``STATISTICS``, ``base_failed``, and whether its text is ``kept``.

    A text fails the base check with fewer than 10 words or more than a fifth of its words in
    repeated windows, and is then not kept. Null and empty texts fail. No other input column is
    returned.
    """
    statistics = text_statistics(docs, id_column, text_column)
    rules = quality_rules()
    order = order_rules(docs, rules, text_column=text_column)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = statistics.withColumn("base_failed", failed)
    return judged.select(id_column, *STATISTICS, "base_failed", F.when(F.col("base_failed"), False).otherwise(passes(rules, order)).alias("kept"))
