"""Finding benchmark questions in documents, also when their numbers, names or units were changed.

Texts are turned into templates: a number, a name and a unit each become a
placeholder. Five-word windows of the templates that say enough are joined by
hash, which shows where a question may stand in a document. There the whole
question is compared: its words in runs of five or more must agree, and each
slot value of the question must stand for one value in the document.

Names are told by their capital letter, so a copy in other case has another
template. Windows of the plain lower-case words are therefore joined too, and
words agree when either form does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import stored
from pairpath.llm.shingles import SHINGLE_WORDS, words

NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
# Units that are read as such after a number.
UNITS = "%|mm|cm|m|km|mg|g|kg|t|ml|l|s|ms|min|h|days?|weeks?|years?|hours?|minutes?|seconds?|miles?|€|\\$|dollars?|euros?"
COVERED = 0.8
# Windows with more placeholders than this are looked up only for questions that have no better ones.
MOST_SLOTS = 2
# In a line of marks, those in runs of fewer than five.
SHORT_RUNS = rf"(?:(?<!x)(?!x{{{SHINGLE_WORDS}}})|\G(?<=x))x"
# Up to this many benchmark windows (some 100 MB) are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def template(text: Column) -> Column:
    """Numbers, units after them and capitalised words within a sentence as placeholders; the rest in lower case.

    White space stays, so words and template words correspond by position.
    """
    text = F.regexp_replace(text, rf"(?<!\S)[^\s\d]*+\d\S*(?:(\s)(?:{UNITS})(?=[\s.,;:!?]|$))?", f"{NUMBER}$1{UNIT}")
    return F.lower(F.regexp_replace(text, r"(?<=[^\s.!?:;]\s)\p{Lu}\S*", NAME))


def _read(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(key, words(F.lower("text")).alias("words"), words(template(F.col("text"))).alias("template"))


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NUMBER, UNIT, NAME)


def _window_hash(word_list: str) -> Column:
    return F.xxhash64(*[F.get(word_list, F.col("at") + k) for k in range(SHINGLE_WORDS)])


def _lookups(questions: DataFrame) -> DataFrame:
    """The windows ``(question, length, item_at, hash)`` by which questions of ``length`` words are found.

    These are all windows of its plain words, and those of its template with few
    placeholders, or the fewest that the question offers. A question of nothing
    but placeholders can't be told from a list and has none.
    """
    slots = F.transform(F.sequence(F.lit(0), F.size("template") - SHINGLE_WORDS), lambda at: F.size(
        F.filter(F.slice("template", at + 1, SHINGLE_WORDS), _is_slot)))
    windows = questions.withColumn("slots", slots).select(
        "question", "template", "words", F.array_min("slots").alias("fewest"), F.posexplode("slots").alias("at", "held"))
    telling = F.when(F.col("held") <= F.greatest("fewest", F.lit(MOST_SLOTS)), _window_hash("template"))
    return windows.where(F.col("fewest") < SHINGLE_WORDS).select(
        "question", F.size("template").alias("length"), F.col("at").alias("item_at"),
        F.explode(F.array_distinct(F.array(telling, _window_hash("words")))).alias("hash")).where("hash IS NOT NULL")


def _in_runs(same: Column) -> Column:
    """Places of the true values that stand in runs of five or more."""
    marks = F.array_join(F.transform(same, lambda s: F.when(s, "x").otherwise("-")), "")
    marks = F.split(F.regexp_replace(marks, SHORT_RUNS, "-"), "")
    return F.filter(F.transform(marks, lambda mark, i: F.when(mark == "x", i)), lambda i: i.isNotNull())


def _agree(pairs: Column) -> Column:
    """No slot value of the question stands for two values in the document."""
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p["asked"]))) == F.size(pairs)


def _beside_question(met: DataFrame) -> DataFrame:
    """``words`` and ``template`` cut down to the part of the document that lies beside the question.

    A long document may meet questions in thousands of places, and Spark holds
    all rows made from one document in memory at once.
    """
    part = lambda column: F.slice(column, F.greatest("shift", F.lit(0)) + 1, F.col("length") + F.least("shift", F.lit(0)))
    return met.withColumns({"words": part("words"), "template": part("template")})


def _compared(met: DataFrame) -> DataFrame:
    """``(order, places, pairs)``: the places of the question's words that agree at ``shift``, most first.

    A place is the word's index ``asked`` in the question and ``found`` in the
    document, ``pairs`` are the slot values there. Where other slot values
    contradict each other, only equal words agree.
    """
    # A question that begins before the document does has no words beside its first ones.
    there = lambda column, i: F.get(column, i + F.least("shift", F.lit(0)))
    aligned = F.transform("item_template", lambda word, i: F.struct(
        _is_slot(word).alias("slot"), F.get("item_words", i).alias("asked"), there("words", i).alias("found"),
        F.coalesce(F.get("item_words", i) == there("words", i), F.lit(False)).alias("equal"),
        F.coalesce(word == there("template", i), F.lit(False)).alias("alike")))
    met = met.select("doc_id", "item_id", "question", "length", "shift", aligned.alias("aligned"))

    def slot_pairs(places: Column) -> Column:
        slots = F.filter(F.transform(places, lambda i: F.get("aligned", i)), lambda w: w["slot"])
        return F.array_distinct(F.transform(slots, lambda w: F.struct(w["asked"].alias("asked"), w["found"].alias("found"))))

    met = met.withColumn("places", _in_runs(F.transform("aligned", lambda w: w["equal"] | w["alike"])))
    met = met.withColumn("places", F.when(_agree(slot_pairs(F.col("places"))), F.col("places")).otherwise(
        _in_runs(F.col("aligned.equal"))))
    both = F.transform("places", lambda i: F.struct(i.alias("asked"), (i + F.col("shift")).alias("found")))
    fit = F.struct((-F.size("places")).alias("order"), both.alias("places"), slot_pairs(F.col("places")).alias("pairs"))
    return met.select("doc_id", "item_id", "question", "length", "shift", fit.alias("fit")).where("fit.order < 0")


def _joined(compared: DataFrame) -> DataFrame:
    """What each occurrence of a question covers, with words put in or left out: ``places`` and ``pairs``.

    Such words shift the rest, so an occurrence may agree in parts. Parts
    count together if they are shifted by less than the question's length, and
    each is added to the larger ones only if their slot values agree, and with
    no word of the document that already stands for another. Every shift lies
    in two overlapping ranges, so that no range's border parts an occurrence.
    """
    near = F.explode(F.array(F.floor(F.col("shift") / F.col("length")) * 2,
                             F.floor(F.col("shift") / F.col("length") + 0.5) * 2 + 1)).alias("range")
    parts = compared.select("doc_id", "item_id", "question", "length", near, "fit").groupBy(
        "doc_id", "item_id", "question", "length", "range").agg(F.sort_array(F.collect_set("fit")).alias("fits"))

    def add(whole: Column, part: Column) -> Column:
        pairs = F.array_union(whole["pairs"], part["pairs"])
        unused = F.filter(part["places"], lambda p: ~F.array_contains(whole["places"]["found"], p["found"]))
        both = F.struct(part["order"].alias("order"), F.array_union(whole["places"], unused).alias("places"), pairs.alias("pairs"))
        return F.when(_agree(pairs), both).otherwise(whole)

    return parts.withColumn("whole", F.aggregate("fits", F.get("fits", F.lit(0)), add)).select(
        "doc_id", "item_id", "length", "whole.places", "whole.pairs")


def find_leaks(documents: DataFrame, benchmark: DataFrame, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """One row ``(doc_id, item_id, coverage, n_changed)`` per document and benchmark question it holds.

    ``coverage`` is the share of the question's words that agree in runs of
    five or more in one occurrence, at least ``COVERED``, and ``n_changed`` how
    many slot values differ there. Questions under five words or of
    nothing but numbers can't be told from chance and are skipped, as are NULL
    texts. Rows that repeat a ``doc_id`` count together, extra columns are
    ignored, and no documents or no questions give no rows.
    """
    questions = _read(benchmark, "item_id").where(F.size("template") >= SHINGLE_WORDS).select(
        "item_id", "template", "words", F.monotonically_increasing_id().alias("question"))
    questions = stored(questions, "decontamination")
    lookups = stored(_lookups(questions), "decontamination")
    questions = questions.withColumnsRenamed({"template": "item_template", "words": "item_words"})
    texts = _read(documents, "doc_id")
    # The outer form keeps Spark from reading every text twice to look for empty ones.
    starts = F.sequence(F.lit(0), F.greatest(F.size("template") - SHINGLE_WORDS, F.lit(0)))
    windows = texts.select("*", F.explode_outer(starts).alias("at")).select(
        "*", _window_hash("template").alias("hash"), _window_hash("words").alias("plain"))
    # Most windows have no placeholder and one hash.
    windows = windows.withColumn("hash", F.explode(F.array("hash", F.nullif("plain", "hash")))).drop("plain")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    if lookups.count() <= broadcast_windows:
        met = windows.join(F.broadcast(lookups), "hash").select(
            "doc_id", "words", "template", "question", "length", "at", "item_at", shift)
        met = _beside_question(met).join(F.broadcast(questions), "question")
        # Where the window before agrees word by word, it has been met at the same shift, and one comparison is enough.
        before = (F.col("at") > 0) & (F.col("item_at") > 0) & (
            F.slice("words", F.greatest(F.col("item_at") + F.least("shift", F.lit(0)), F.lit(1)), SHINGLE_WORDS)
            == F.slice("item_words", F.greatest("item_at", F.lit(1)), SHINGLE_WORDS))
        met = met.where(~before)
    else:
        met = windows.select("doc_id", "at", "hash").join(lookups, "hash").select(
            F.col("doc_id").alias("held_by"), "question", "length", shift).distinct()
        met = _beside_question(met.join(texts, F.col("held_by").eqNullSafe(F.col("doc_id")))).join(questions, "question")
    leaks = _joined(_compared(met)).select(
        "doc_id", "item_id", (F.size(F.array_distinct("places.asked")) / F.col("length")).alias("coverage"),
        F.size(F.filter("pairs", lambda p: p["asked"] != p["found"])).cast("long").alias("n_changed"))
    # Each occurrence gives a row, and so does each question of one item_id.
    return leaks.where(F.col("coverage") >= COVERED).groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.min("n_changed").alias("n_changed"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark question."""
    leaks = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
