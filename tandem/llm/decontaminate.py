"""Finding benchmark questions in documents, re-parameterised and edited ones too.

Texts become templates: numbers, the units after them and names are replaced by typed
placeholders, letters are lower-cased, and signs around words are left out. Windows of
five template words are hashed and joined with those of the benchmark, so a question
is found again after its numbers or names were exchanged. Any word with a capital counts as a
name, and a run of them as one, so names of one and of two words agree. As capitals say
nothing in texts that have only capitals or none, each text has a second, plain form
with all its words.

A document holds an item when windows found in one place cover at least 80 % of the
item's words in one of the forms, and the slots are consistent there: wherever the item
repeats a value, the document repeats the one that stands for it. Every place is judged
by itself.

Everything is declared with DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"

#: Units that count as such right after a number.
UNITS = (
    "%", "°c", "°f", "mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "cl", "l", "s", "sec", "min", "h",
    "hr", "hrs", "kb", "mb", "gb", "tb", "w", "kw", "kwh", "v", "a", "hz", "khz", "mhz", "ghz", "kmh", "km/h", "mph", "$", "€", "£", "usd", "eur",
    "inch", "inches", "feet", "foot", "miles", "mile", "meters", "metres", "meter", "metre", "grams", "gram", "pounds", "pound", "liters", "litres",
    "seconds", "second", "minutes", "minute", "hours", "hour", "days", "day", "weeks", "week", "months", "month", "years", "year", "dollars",
    "dollar", "euros", "euro", "cents", "cent", "percent", "degrees", "degree",
)

#: Numbers written as words. "One" is left out, as it is mostly a pronoun.
NUMBER_WORDS = {
    "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9, "ten": 10, "eleven": 11, "twelve": 12, "thirteen": 13,
    "fourteen": 14, "fifteen": 15, "sixteen": 16, "seventeen": 17, "eighteen": 18, "nineteen": 19, "twenty": 20, "thirty": 30, "forty": 40, "fifty": 50,
    "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90,
}

NUMBER, UNIT, NAME = "⟨n⟩", "⟨u⟩", "⟨p⟩"

#: Words that a document may have gained or lost inside a question.
SLACK = 8

_LETTER = r"\p{L}\p{M}\p{N}"
_SIGN = r"!-/:-@\[-`{-~¡-¿‐-⁞₠-⃀、-】！-／：-？"


def joined_names(text: Column) -> Column:
    """The text with words that start with capitals and follow each other made one word."""
    return F.regexp_replace(text, rf" (?=\p{{Lu}})(?<=(?<![{_LETTER}])\p{{Lu}}[{_LETTER}'’-]{{0,40}} )", "_")


def _without_signs(text: Column) -> Column:
    """The text without the signs before and after its words; words made of signs alone stay."""
    after, before = rf"(?<=[{_LETTER}])[{_SIGN}]++(?![^\x20\x09-\x0D])", rf"(?<![^\x20\x09-\x0D])[{_SIGN}]++(?=[{_LETTER}])"
    return F.regexp_replace(text, rf"(?=[{_SIGN}])(?:{after}|{before})", "")


def template(text: Column, names: bool = True) -> Column:
    """The text with placeholders, for names only on demand; the number and order of its words stay."""
    bare = _without_signs(text)
    named = F.regexp_replace(bare, rf"(?=\p{{Lu}})(?<![{_LETTER}])\p{{Lu}}[{_LETTER}_'’-]*+", NAME) if names else bare
    numbers = rf"\p{{N}}+(?:[.,:/]\p{{N}}+)*|(?=[efnst])(?<![{_LETTER}])(?:{'|'.join(NUMBER_WORDS)})(?![{_LETTER}])"
    counted = F.regexp_replace(F.lower(named), numbers, NUMBER)
    units = "|".join(sorted((u.replace("$", r"\$") for u in UNITS), key=len, reverse=True))
    return F.regexp_replace(counted, rf"({NUMBER}{SPACE}?)(?:{units})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}")


def words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for a text without any."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the lambdas in ``body`` use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _window_hashes(template_words: Column, width: int) -> Column:
    """Hash of every run of ``width`` words, by its start."""

    def runs(ws: Column) -> Column:
        last = F.size(ws) - width
        run = lambda i: F.xxhash64(*[F.get(ws, i + j) for j in range(width)])  # slice() would copy each run
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run))

    return _once(template_words, runs)


def _windows(rows: DataFrame, text: str, width: int) -> DataFrame:
    """The rows without ``text``, one for each window of each form: ``plain`` (with all words), ``place`` and ``hash``."""
    kept = [c for c in rows.columns if c != text]
    none = F.array().cast("array<bigint>")
    hashes = lambda form: F.coalesce(_window_hashes(words(form), width), none)
    return (
        rows.select(*kept, hashes(template(joined_names(F.col(text)))).alias("named"), hashes(template(F.col(text), names=False)).alias("worded"))
        .select(*kept, F.size("named").alias("n"), F.posexplode(F.concat("named", "worded")).alias("i", "hash"))
        .select(*kept, (F.col("i") >= F.col("n")).alias("plain"), F.when(F.col("i") >= F.col("n"), F.col("i") - F.col("n")).otherwise(F.col("i")).alias("place"), "hash")
    )


def _covered(starts: Column, width: int) -> Column:
    """The places of the words that windows with these starts cover."""
    return F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + width - 1))))


def _is_slot(word: Column) -> Column:
    return F.regexp_like(word, F.lit(f"{NUMBER}|{UNIT}|{NAME}"))


def _alignments(hits: Column, near: Column, width: int) -> Column:
    """Ways to lay an item over a document: arrays of ``(at, shift)`` with one place for each window found.

    Each shift of the group ``near`` starts two. One takes the hits with just this
    shift. The other follows words that the document gained or lost: it takes for each
    window the hit whose shift is nearest to that of the window before. Only windows
    without common words may differ in shift, so no word gets two places.
    """
    pair = lambda h: F.struct(h["at"].alias("at"), h["shift"].alias("shift"))

    def follow(start: Column) -> Column:
        def step(taken: Column, at: Column) -> Column:
            last = F.get(taken, F.size(taken) - 1)
            shift, free = F.coalesce(last["shift"], start), F.coalesce(last["at"] + width, F.lit(0))
            fits = lambda h: (h["shift"] == shift) | ((at >= free) & (last["at"].isNull() | (at + h["shift"] >= free + shift)))
            here = F.filter(hits, lambda h: (h["at"] == at) & (F.abs(h["shift"] - start) <= SLACK) & fits(h))
            best = F.array_min(F.transform(here, lambda h: F.struct(F.abs(h["shift"] - shift).alias("gap"), h["at"].alias("at"), h["shift"].alias("shift"))))
            return F.when(F.size(here) > 0, F.concat(taken, F.array(pair(best)))).otherwise(taken)

        return F.aggregate(F.array_sort(F.array_distinct(hits["at"])), F.array().cast("array<struct<at:int,shift:int>>"), step)

    starts = F.array_distinct(F.transform(F.filter(hits, lambda h: F.floor(h["shift"] / (2 * SLACK)) == near), lambda h: h["shift"]))
    straight = lambda start: F.array_sort(F.filter(hits, lambda h: h["shift"] == start))
    return F.array_distinct(F.concat(F.transform(starts, straight), F.transform(starts, follow)))


def _found_word_for_word(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id)``: texts that hold all words of an item in a row."""
    sought = items.where(F.size("item_words") > 0).select("item_id", F.size("item_words").alias("length"), F.xxhash64("item_words").alias("hash"))
    runs = lambda ws: F.transform(F.sequence(F.lit(1), F.size(ws) - F.col("length") + 1), lambda i: F.xxhash64(F.slice(ws, i, F.col("length"))))
    return (
        texts.crossJoin(F.broadcast(sought.select("length").distinct()))
        .withColumn("hash", F.explode(_once(F.transform(words(F.col("doc_text")), F.lower), lambda ws: F.when(F.size(ws) >= F.col("length"), runs(ws)))))
        .join(sought, ["length", "hash"]).select("doc_id", "item_id").distinct()
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, share, changed_slots)``: documents that hold a benchmark item, one row per pair.

    ``share`` is the part of the item's words that windows found cover, ``changed_slots`` the
    number of its values that the document exchanged, both at the place with the largest share.
    Items of fewer than ``width`` words, and those made of placeholders almost alone,
    are found only word for word, in any letter case.
    The first word of a longer item is left out, as the text before it may run into it. Null
    and empty texts hold nothing; rows without an id are left out. Repeated document ids count as
    one document. Empty tables give an empty result.
    """
    item_text = F.col(item_text_col)
    # In the plain form names are no slots: they must stand there as they are.
    is_name = lambda w: F.regexp_like(_without_signs(w), F.lit(r"^\p{Lu}"))
    names = F.when(F.upper(item_text) != item_text, F.filter(F.transform(words(item_text), lambda w, i: F.when(is_name(w), i)), lambda i: i.isNotNull()))
    questions = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item_id"), item_text.alias("item_text"), names.alias("names"),
        words(template(joined_names(item_text))).alias("named_marks"), words(template(item_text, names=False)).alias("plain_marks"),
    )
    marks = F.when(F.col("plain"), F.col("plain_marks")).otherwise(F.col("named_marks"))
    items = questions.withColumn("plain", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "item_id", "plain", marks.alias("marks"),
        F.transform(words(F.when(F.col("plain"), F.col("item_text")).otherwise(joined_names(F.col("item_text")))), F.lower).alias("item_words"),
    )
    telling = lambda at: F.size(F.filter(F.slice("marks", at + 1, width), lambda w: ~_is_slot(w))) >= 2
    # No join or aggregate here: the planner sees that the table is small and leaves the windows of the documents where they are.
    item_windows = (
        _windows(questions, "item_text", width).withColumnRenamed("place", "at").withColumn("marks", marks)
        .where((F.col("at") >= F.when(F.size("marks") > width, 1).otherwise(0)) & telling(F.col("at"))).select("item_id", "plain", "at", "hash", "names")
    )
    sizes = (
        item_windows.groupBy("item_id", "plain").agg(_covered(F.collect_set("at"), width).alias("covered"), F.first("names").alias("names"))
        .select("item_id", "plain", F.size("covered").alias("n_words"), F.when(F.col("plain"), F.array_intersect("covered", "names")).alias("names"))
    )
    doc_windows = _windows(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text")), "doc_text", width)
    # Hits of one occurrence differ little in shift, so they meet in a group of near shifts, whatever else the document holds.
    found = (
        doc_windows.join(item_windows.drop("names"), ["plain", "hash"])
        .select("doc_id", "item_id", "plain", "at", (F.col("place") - F.col("at")).alias("shift"))
        .withColumn("near", F.floor((F.col("shift") - SLACK) / (2 * SLACK)))
        .withColumn("near", F.explode(F.array(F.col("near"), F.col("near") + 1)))
        .groupBy("doc_id", "item_id", "plain", "near").agg(F.collect_set(F.struct("at", "shift")).alias("hits"))
        .join(sizes, ["item_id", "plain"])
        .where(F.size(_covered(F.array_distinct("hits.at"), width)) >= share * F.col("n_words"))
        .withColumn("places", F.explode(_alignments(F.col("hits"), F.col("near"), width)))
        .withColumn("covered", _covered(F.col("places.at"), width))
        .withColumn("share", F.size("covered") / F.col("n_words"))
        .where((F.col("share") >= share) & (F.col("names").isNull() | (F.size(F.array_except("names", "covered")) == 0)))
        .groupBy("doc_id", "item_id", "plain").agg(F.collect_set(F.struct("share", "places")).alias("occurrences"))
    )
    # Only documents with enough windows are read again, for the values in the slots.
    digits = F.create_map(*[F.lit(x) for word, n in NUMBER_WORDS.items() for x in (word, str(n))])
    bare = lambda w: _once(_without_signs(w), lambda v: F.coalesce(F.try_element_at(digits, v), v))
    values = lambda doc_words, h: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.struct(
            F.get("marks", h["at"] + j).alias("mark"),
            bare(F.get("item_words", h["at"] + j)).alias("item"),
            bare(F.lower(F.get(doc_words, h["at"] + h["shift"] + j))).alias("doc"),
        )),
        lambda v: _is_slot(v["mark"]),
    )
    slots = lambda doc_words, places: F.array_distinct(F.transform(
        F.flatten(F.transform(places, lambda h: values(doc_words, h))), lambda v: F.struct(v["item"], v["doc"])
    ))
    read = lambda doc_words: F.transform("occurrences", lambda o: F.struct(o["share"].alias("share"), slots(doc_words, o["places"]).alias("slots")))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text"))
    short = _found_word_for_word(texts.where("doc_id IS NOT NULL"), items.where("plain").join(sizes, "item_id", "left_anti"))
    judged = (
        texts.join(found, "doc_id").join(items, ["item_id", "plain"])
        .withColumn("form", F.when(F.col("plain"), F.col("doc_text")).otherwise(joined_names(F.col("doc_text"))))
        .select("doc_id", "item_id", F.explode(_once(words(F.col("form")), read)).alias("o"))
        .where(F.size(F.array_distinct("o.slots.item")) == F.size("o.slots"))
        .select("doc_id", "item_id", "o.share", F.size(F.filter("o.slots", lambda v: v["item"] != v["doc"])).alias("changed_slots"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"), F.min_by("changed_slots", F.struct(-F.col("share"), "changed_slots")).alias("changed_slots"))
    )
    return judged.unionByName(short.select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).alias("changed_slots")))
