"""Line-first quality rules: clean a text line by line, then judge what is left.

Lines fail on their own merits:

- navigation: menus and link lists, cut up by bars, bullets or arrows;
- boilerplate: consent banners, script notices, log-in and sharing prompts that
  fill much of the line;
- punctuation: a line of several words with more than one mark for every two
  words, sentence marks aside.

Failed lines are taken out. A document is rejected if that removes more than
`max_lost` of its letters and marks, or if its whole text fails the base rules:
fewer than 50 words, or more than half of its words in repeated three-word
windows.

Everything is built-in column expressions, so a text stays in the JVM. Repeated
windows are found inside each row by sorting window hashes; nothing is shuffled.

A null or empty text has no words and is rejected. Rows are judged one by one:
repeated rows get the same verdict, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5
WINDOW = 3

# ASCII white space; anything else belongs to a word.
SPACE = "[ \\t-\\r]"
SYMBOL = "[#*$%&|<>]"
# Marks between the entries of a menu, and how many of them make a line a menu.
MENU_MARK = "[|•·»›]"
MENU_MARKS = 3
# Marks that sentences do without.
ODD_MARK = "[#*$%&|<>~^=_\\\\/{}\\[\\]@+•·»›]"
# Phrases of page furniture in English, German, French and Spanish, in any case. Sentences hold them too, so they
# count by how much of a line they fill: this share makes it boilerplate, whatever its length.
BOILERPLATE = (
    "javascript", "cookie policy", "use of cookies", "our website uses cookies", "uses cookies", "accept cookies", "accept all", "you can opt out",
    "you can opt-out", "improve your experience", "you're ok with this", "privacy policy", "terms of use", "terms of service", "all rights reserved",
    "lorem ipsum", "sign in", "log in", "subscribe to", "share on", "click here", "read more", "skip to content", "back to top",
    "alle rechte vorbehalten", "verwenden cookies", "mehr erfahren", "datenschutzerklärung", "nach oben",
    "tous droits réservés", "utilisons des cookies", "en savoir plus", "politique de confidentialité", "haut de page",
    "todos los derechos reservados", "utilizamos cookies", "leer más", "política de privacidad", "volver arriba",
)
BOILERPLATE_SHARE = 0.4


def _any_phrase(phrases: tuple[str, ...]) -> str:
    """A pattern for any of the phrases, grouped by first letter, so that most words are passed over quickly."""
    groups = {x[0]: [y[1:] for y in phrases if y[0] == x[0]] for x in phrases}
    return "(?iu)\\b(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in groups.items()) + ")(?!\\w)"


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate or made of marks."""
    odd = F.regexp_count(line, F.lit(ODD_MARK))
    n_words = F.regexp_count(line, F.lit(SPACE)) + 1
    # Most lines have fewer than two such marks, with which no rule applies; they are not searched any further.
    marked = F.when(
        odd >= 2, (F.regexp_count(line, F.lit(MENU_MARK)) >= MENU_MARKS) | ((n_words >= WINDOW) & (odd * 2 > n_words))
    ).otherwise(False)
    phrase = _any_phrase(BOILERPLATE)
    # Few lines hold a phrase at all; only theirs are measured.
    filled = F.length(line) - F.length(F.regexp_replace(line, phrase, ""))
    return marked | F.when(line.rlike(phrase), filled >= F.length(line) * BOILERPLATE_SHARE).otherwise(False)


def _repeated_words(hashes: str) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    # Sorted by hash and place, equal windows are neighbours.
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Sorting names the array once; a lambda's parameter keeps it from being sorted again for each element.
    starts = F.flatten(F.transform(F.array(placed), lambda p: F.sort_array(F.transform(
        F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])), lambda x: x["i"]
    ))))
    # Each start covers the words up to the next start, but no more than a window.
    spans = F.flatten(F.transform(F.array(starts), lambda s: F.transform(
        s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))
    )))
    return F.aggregate(spans, F.lit(0), lambda total, n: total + n)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars", "clean_text")


def measure(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """The measures, cleaned text and verdict of each row, beside a struct `row` of its own columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row", "text",
        F.filter(F.split("text", SPACE + "+"), lambda w: w != "").alias("words"),
        F.split("text", "\n").alias("lines"),
    )
    n = F.size("words")
    windows = F.transform(
        F.slice("words", 1, F.greatest(n - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WINDOW))),
    )
    spoken = F.filter("lines", lambda x: x.rlike("[^ \\t-\\r]"))
    counted = split.select(
        "row", "text", n.cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        spoken.alias("spoken"), windows.alias("windows"),
        F.array_join(F.filter("lines", lambda x: ~line_fails(x)), "\n").alias("clean_text"),
    )
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words("windows")).otherwise(0)
    ruled = counted.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        "clean_text", (F.length("text") - F.length("clean_text")).alias("lost_chars"), F.length("text").alias("chars"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = ruled.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_chars") <= max_lost * F.col("chars"))
    )
    # Behind a generator, a filter on a measure reads its value. Pushed below, it would work it out anew.
    return judged.select("row", F.inline(F.array(F.struct(*MEASURES))))


def clean(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """`docs` without rejected rows and failed lines; other columns stay as they are."""
    own = [F.col("clean_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return measure(docs, max_lost).where("kept").select(own)
