"""Find benchmark questions in documents, also with other numbers and names.

Texts are turned into templates: numbers, names and the units after numbers
become typed placeholders.  Windows of template words are joined by hash.  A
question that was copied with new values still matches, if its slots are
filled consistently: one value of the question always stands for one value
of the document, and the other way round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.tables import by_row, corpus_table, settled, without_rows

#: Short rows that may be sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Units of measure whose word after a number is a slot of its own.
UNITS = (
    "km m cm mm kg g mg l ml h s ms kb mb gb mile miles feet inch inches pound pounds ton tons liter liters litre "
    "litres meter meters metre metres second seconds minute minutes hour hours day days week weeks month months year "
    "years dollar dollars euro euros cent cents percent degree degrees"
).split()
#: Words that are no names where they begin a sentence.
PLAIN = (
    "The An And But Or So If When While As In On At By For From With To Of Then That This These Those There Here He She It "
    "We They You His Her Its Our My Your Their Not No Yes How What Which Who Why Where Is Are Was Were Do Does Did Can Could "
    "Will Would Should Has Have Had Each Every All Some Both One Two Three After Before Since Because Although However Find "
    "Let Suppose Given Calculate Choose Select Der Die Das Ein Eine Wenn Wie Was Wer Le La Les Un Une Si El Los Las Una"
).split()
#: Codes of the placeholders.
NUMBER, NAME, UNIT = 1, 2, 3


def template_words(text: Column) -> Column:
    """Lower-case words of a text without marks.  A name starts with ``~``: a
    capitalised word, also at the start of a sentence, other than the common
    words that begin one.  Decimal numbers are one word."""
    name = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}~])(?!(?:{'|'.join(dict.fromkeys(PLAIN))})(?!\p{{L}}))"
    named = F.regexp_replace(F.coalesce(text, F.lit("")), name, "~")
    return F.array_remove(F.split(F.lower(named), r"(?:[^\p{L}\p{N}~.,]|[.,](?!\d))+"), "")


def slot_kind(word: Column, before: Column) -> Column:
    """The placeholder for a word, or null for a plain one."""
    return (
        F.when(word.startswith("~"), NAME)
        .when(word < ":", NUMBER)  # digits sort before the colon, letters after it
        .when((before < ":") & word.isin(UNITS), UNIT)
    )


def template_windows(texts: DataFrame, key: str, size: int) -> DataFrame:
    """Every window of ``size`` template words: ``key``, ``place``, ``hash``.

    Windows of placeholders alone would meet in every table of numbers.  They
    are hashed by their own words instead, so they only meet exact copies."""
    words = texts.select(key, template_words(F.col("text")).alias("words"))
    form = lambda word, i: F.coalesce(slot_kind(word, F.get("words", i - 1)).cast("long"), F.xxhash64(word))
    forms = words.select(key, "words", F.transform("words", form).alias("forms"))

    def window(form: Column, i: Column) -> Column:
        inside = [form, *[F.get("forms", i + step) for step in range(1, size)]]
        bare = reduce(Column.__and__, [code.between(NUMBER, UNIT) for code in inside])  # stops at the first plain word
        own = F.xxhash64(*[F.get("words", i + step) for step in range(size)])
        return F.when(bare, own).otherwise(F.xxhash64(*inside))

    windows = F.slice(F.transform("forms", window), 1, F.greatest(F.size("forms") - size + 1, F.lit(0)))
    return forms.select(key, F.posexplode(windows).alias("place", "hash"))


def item_templates(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id``, ``item_words``, the ``slots`` of these words, and the places
    of the windows that are placeholders alone (``bare``)."""
    items = benchmark.select("item_id", template_words(F.col("text")).alias("item_words"))
    kind = lambda word, i: slot_kind(word, F.get("item_words", i - 1))
    items = items.withColumn("slots", F.transform("item_words", kind))
    whole = lambda kind, i: F.when(F.forall(F.slice("slots", i + 1, size), lambda k: k.isNotNull()) & (i + size <= F.size("slots")), i)
    return items.withColumn("bare", F.array_compact(F.transform("slots", whole)))


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has few rows, else as it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def one_to_one(filled: Column) -> Column:
    """Whether no value of either side stands for two of the other."""
    return (F.size(F.array_distinct(filled["a"])) == F.size(filled)) & (F.size(F.array_distinct(filled["b"])) == F.size(filled))


def largest_copy(parts: Column) -> Column:
    """The most places that parts of one copy cover together.

    ``parts`` have ``places`` and ``filled``, the largest first.  An edited
    copy has parts at several shifts, and a document can hold several copies
    with other values, or stray windows.  So each part in turn is joined by
    all others whose slots agree with those taken before."""
    everything = F.size(F.array_distinct(F.flatten(parts["places"])))

    def join(copy: Column, part: Column) -> Column:
        filled = F.array_union(copy["filled"], part["filled"])
        both = F.struct(F.array_union(copy["places"], part["places"]).alias("places"), filled.alias("filled"))
        return F.when(one_to_one(filled), both).otherwise(copy)

    def better(most: Column, part: Column) -> Column:
        copy = F.aggregate(parts, F.struct(part["places"].alias("places"), part["filled"].alias("filled")), join)
        return F.when(most == everything, most).otherwise(F.greatest(most, F.size(copy["places"])))

    return F.aggregate(parts, F.lit(0), better)


def consistent(pairs: DataFrame, docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``item_id`` and ``shared``: how many windows of the item
    the document has with slots that are filled one to one.

    ``pairs`` has ``doc_id``, ``item_id``, ``shift`` and ``places``, the first
    words of the shared windows in the item; in the document they lie
    ``shift`` later.  Windows of placeholders alone that the document fills
    at the same shift are added to them.  Only slots within all these windows
    count.  ``items`` are the templates of the benchmark."""
    texts = docs.select("doc_id", "text").join(small(pairs), "doc_id").join(small(items), "item_id")
    texts = texts.withColumn("words", template_words(F.col("text")))
    there = lambda i: slot_kind(F.get("words", i + F.col("shift")), F.get("words", i + F.col("shift") - 1))
    same = lambda place: reduce(Column.__and__, [there(place + i).eqNullSafe(F.get("slots", place + i)) for i in range(size)])
    texts = texts.withColumn("places", F.array_union("places", F.filter("bare", same)))
    within = lambda i: F.exists("places", lambda place: (place <= i) & (i < place + size))
    slot = lambda word, i: F.when(
        F.get("slots", i).isNotNull() & within(i),
        F.struct(F.ltrim(word, F.lit("~")).alias("a"), F.ltrim(F.get("words", i + F.col("shift")), F.lit("~")).alias("b")),
    )
    filled = F.array_distinct(F.array_compact(F.transform("item_words", slot)))
    # of rows that repeat an id, only those with the shared windows have all values
    parts = texts.select("doc_id", "item_id", F.array_sort("places").alias("places"), filled.alias("filled"))
    parts = parts.where(one_to_one(F.col("filled")) & ~F.exists("filled", lambda s: s["b"].isNull()))
    part = F.struct((-F.size("places")).alias("order"), "places", "filled")
    copies = parts.groupBy("doc_id", "item_id").agg(F.array_sort(F.collect_set(part)).alias("parts"))
    return copies.select("doc_id", "item_id", largest_copy(F.col("parts")).cast("long").alias("shared"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that hold benchmark items.

    Returns ``doc_id``, ``item_id``, ``shared`` and ``windows``: of the item's
    template windows of ``size`` words, how many the document has with
    consistent slots, and how many there are.  Only pairs that share at least
    ``share`` of them are returned.  Items shorter than a window, null texts
    and null ids match nothing; of rows that repeat a document or item id,
    any may match.  Copies in letters of one case match with their own names
    only, as names are told by their capital.  Other columns are not read.
    """
    docs, benchmark = docs.where("doc_id is not null"), benchmark.where("item_id is not null")
    # in small letters an item has no names, like a copy in letters of one case
    either = benchmark.select("item_id", F.explode(F.array("text", F.lower("text"))).alias("text"))
    items = settled(template_windows(either, "item_id", size).withColumnRenamed("place", "item_place").distinct())
    templates = settled(item_templates(benchmark, size))
    bare = templates.groupBy("item_id").agg(F.max(F.size("bare")).alias("bare"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows")).join(bare, "item_id")
    met = template_windows(docs, "doc_id", size).join(small(items), "hash")
    copies = met.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
    copies = copies.agg(F.collect_set("item_place").alias("places"))

    def enough(counts: DataFrame, open_: Column) -> DataFrame:
        counts = counts.join(sizes, "item_id").where(F.col("shared") + open_ >= share * F.col("windows"))
        return counts.select("doc_id", "item_id", "shared", "windows")

    copies = settled(copies)
    shared = F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("shared")
    # windows of placeholders alone are only compared for the pairs found by others
    likely = enough(copies.groupBy("doc_id", "item_id").agg(shared), F.col("bare")).select("doc_id", "item_id")
    likely = settled(copies.join(likely, ["doc_id", "item_id"]))
    return enough(consistent(likely, docs, templates, size), F.lit(0))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay.
    Rows that repeat an id with another text are judged on their own."""
    return without_rows(docs, leaked_items(by_row(docs), benchmark))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all ``documents`` hold which ``benchmark`` items."""
    return leaked_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
