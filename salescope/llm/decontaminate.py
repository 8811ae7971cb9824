"""Benchmark questions in training text, also with other numbers, names and units.

A question leaks even if "Tom buys 5 kg" has become "Ann buys 7 lb". So texts are compared as templates: numbers, capitalised
words and units give way to typed placeholders, and every window of template words is looked up among the benchmark's windows
by its hash.

A word more or less in a quote moves all that follows it. So the windows found at different distances add up as long as they lie
closer together than the question is long. Names have to be replaced consistently for the most part: one old name stands for one
new name, and no new name for two old ones. Numbers and units may change each on its own, since equal ones are often so by chance.

A template says little if it is short or made of placeholders: "Paris" would be found in every name. So questions shorter than a
window, and windows with few words of their own, count only where the very words stand.

All of it is DataFrame expressions. Only windows that match leave the scan of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.rows import keyed, stored

SPLIT = r"[\x20\x09-\x0D]+"
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
NAME = r"\p{Lu}[\p{Ll}'-]+"
UNITS = "mm cm m km in ft yd mi g kg mg lb oz ml l s min h hours minutes seconds days weeks months years miles meters metres feet inches pounds dollars euros cents percent"
#: Benchmark windows up to this number are sent to every executor (some 100 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Words besides placeholders that a window needs to be found by its template.
PLAIN_WORDS = 3


def spaced(text: Column) -> Column:
    """The text with a space between a number and its unit, so that ``5kg`` and ``5 kg`` are the same two words."""
    return F.regexp_replace(text, rf"(?i)(?<=[0-9])(?=(?:{UNITS.replace(' ', '|')})(?![\p{{L}}\p{{N}}]))", " ")


def template(text: Column) -> Column:
    """The text with ``#`` for numbers, ``@`` for capitalised words and ``~`` for units after a number, in lower case."""
    text = F.regexp_replace(F.regexp_replace(text, NUMBER, "#"), NAME, "@")
    return F.regexp_replace(F.lower(text), rf"(?<=#[\x20\x09-\x0D]?)(?:{UNITS.replace(' ', '|')})(?![\p{{L}}\p{{N}}])", "~")


def bare(word: Column) -> Column:
    """The word in lower case without punctuation at its ends, unless it has nothing else."""
    inner = F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    return F.when(inner != "", inner).otherwise(word)


def _windows(words: Column, width: int) -> Column:
    """Hash of each ``width`` words in a row."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))


def _longest_run(places: Column) -> Column:
    """Length of the longest run of consecutive numbers in a sorted array without repeats."""
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def step(seen: Column, place: Column) -> Column:
        run = F.when(place == seen["last"] + 1, seen["run"] + 1).otherwise(1)
        return F.struct(place.alias("last"), run.alias("run"), F.greatest(seen["longest"], run).alias("longest"))

    return F.aggregate(places, start, step, lambda seen: seen["longest"])


def _consistent(names: Column) -> Column:
    """Whether at least half of the ``names`` are replaced as most others with the same old name, and with the same new one, are."""

    def agrees(s: Column) -> Column:
        both = F.size(F.filter(names, lambda o: (o["asked"] == s["asked"]) & (o["given"] == s["given"])))
        return (2 * both > F.size(F.filter(names, lambda o: o["asked"] == s["asked"]))) & (2 * both > F.size(F.filter(names, lambda o: o["given"] == s["given"])))

    return 2 * F.size(F.filter(names, agrees)) >= F.size(names)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_share: float = 0.5, least_run: int = 13) -> DataFrame:
    """Documents of ``docs`` that hold an item of ``benchmark`` (``item_id``, ``text``), also with other values in its slots.

    One row for each document and item: ``doc_id``, ``item_id``, ``share`` (of the item's windows found in one place), ``n_slots``
    (distinct values in its slots) and ``n_changed`` (those that the document replaced). An item is found if its share is at least
    ``least_share``, or if ``least_run`` of its words stand there in an unbroken row, however long the item is. Windows are
    ``width`` words long. A shorter item is one window and is found by its very words only, whatever their case and the punctuation around them.

    Null or empty texts match nothing. Rows that repeat a doc_id are judged each on its own and reported once for each item,
    with the largest share. Other columns are ignored; empty tables give an empty result.
    """
    items = benchmark.select(F.col("item_id"), F.btrim(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(" \t\n\v\f\r")).alias("text")).where("text != ''").distinct()
    items = items.withColumn("text", spaced(F.col("text")))
    items = items.select("item_id", F.split(template(F.col("text")), SPLIT).alias("shape"), F.split("text", SPLIT).alias("filled"))
    items = items.withColumn("width", F.least(F.size("shape"), F.lit(width)))
    lengths = sorted(r.width for r in items.select("width").distinct().collect())
    if not lengths:
        lengths = [width]

    def compared(length: int, shape: str, words: str) -> Column:
        return F.col(shape) if length == width else F.transform(words, bare)

    def item_windows(length: int) -> DataFrame:
        own = items.where(F.col("width") == length)
        own = own.select("item_id", "shape", "filled", F.posexplode(_windows(compared(length, "shape", "filled"), length)).alias("item_at", "window"))
        cut = [F.slice(c, F.col("item_at") + 1, length) for c in ("shape", "filled")]
        asked = F.transform(F.arrays_zip(cut[0].alias("shape"), cut[1].alias("filled")), lambda w: F.when(w["shape"] != F.lower(w["filled"]), w["filled"]))
        return own.select("window", F.lit(length).alias("length"), "item_id", "item_at", (F.size("shape") - length + 1).alias("n_windows"), asked.alias("asked"))

    known = stored(reduce(DataFrame.union, map(item_windows, lengths)), "benchmark-windows")
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    texts = keyed(docs).where("text != ''").withColumn("text", spaced(F.col("text")))
    texts = texts.select("doc_id", "row", F.split("text", SPLIT).alias("words"), F.split(template(F.col("text")), SPLIT).alias("shape"))

    def matches(length: int) -> DataFrame:
        own = texts.select("doc_id", "row", "words", F.posexplode(_windows(compared(length, "shape", "words"), length)).alias("at", "window"))
        found = own.join(known.where(F.col("length") == length), "window")
        # The words of a shorter item are known to be the same but for case and punctuation.
        given = F.slice("words", F.col("at") + 1, length) if length == width else F.col("asked")
        pairs = F.arrays_zip("asked", given.alias("given"))
        slots = F.transform(pairs, lambda s, k: F.struct((F.col("item_at") + k).alias("place"), s["asked"].alias("asked"), s["given"].alias("given")))
        slots = F.filter(slots, lambda s: s["asked"].isNotNull())
        as_asked = F.forall(slots, lambda s: F.lower(s["asked"]) == F.lower(s["given"]))
        found = found.where((length - F.size(slots) >= PLAIN_WORDS) | as_asked)
        return found.select("doc_id", "row", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "n_windows", "length", slots.alias("slots"))

    item = ["doc_id", "row", "item_id"]
    in_line = reduce(DataFrame.union, map(matches, lengths)).groupBy(*item, "shift")
    # A group is one item in one place, so what it collects is no longer than the item.
    in_line = in_line.agg(
        F.array_sort(F.collect_set("item_at")).alias("found"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.max("n_windows").alias("n_windows"), F.max("length").alias("length"),
    )
    # Two quotes of an item lie at least its length apart; what is closer belongs to one quote with words added or left out.
    by_shift = Window.partitionBy(*item).orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) >= F.col("n_windows") + F.col("length") - 1, F.lit(True))
    in_line = in_line.withColumn("apart", apart.cast("int")).withColumn("quote", F.sum("apart").over(by_shift))
    # Each stretch also counts alone, so that another one beside it can't spoil its names.
    in_line = in_line.withColumn("stretch", F.explode(F.array(F.lit(None).cast("long"), F.col("shift").cast("long"))))
    part = F.struct(F.size("found").alias("size"), "shift", "found", "slots")
    quotes = in_line.groupBy(*item, "quote", "stretch").agg(
        F.sort_array(F.collect_list(part), asc=False).alias("parts"), F.max("n_windows").alias("n_windows"),
        F.max(_longest_run(F.col("found")) + F.col("length") - 1).alias("run"),
    )
    # Where two stretches fill the same slot, the longer one tells its value.
    filled = F.aggregate(
        F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["slots"],
        lambda own, p: F.concat(own, F.filter(p["slots"], lambda s: ~F.exists(own, lambda o: o["place"] == s["place"]))),
    )
    share = F.size(F.array_distinct(F.flatten("parts.found"))) / F.col("n_windows")
    quotes = quotes.select(*item, share.alias("share"), "run", filled.alias("slots"))
    quotes = quotes.where(((F.col("share") >= least_share) | (F.col("run") >= least_run)) & _consistent(F.filter("slots", lambda s: s["asked"].rlike(NAME))))
    values = F.array_distinct(F.transform("slots", lambda s: F.struct(s["asked"].alias("asked"), s["given"].alias("given"))))
    leaks = quotes.select("doc_id", "item_id", "share", values.alias("slots"))
    leaks = leaks.select("doc_id", "item_id", "share", F.size("slots").alias("n_slots"), F.size(F.filter("slots", lambda s: s["asked"] != s["given"])).alias("n_changed"))
    best = F.max(F.struct("share", -F.col("n_changed"), "n_slots", "n_changed")).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.share", "best.n_slots", "best.n_changed")
