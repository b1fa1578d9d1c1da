"""Benchmark decontamination by winnowing.

Texts are compared by windows of ten words. Of the six runs of five words in each window the
one with the smallest hash is its fingerprint, so two texts that share a window share its
fingerprint. Documents without a benchmark fingerprint are settled by that; for the others
all windows are compared, which gives the exact extent of every leaked passage.

Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
GRAM_WORDS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and characters beyond U+007F, A-Z as a-z."""
    return F.coalesce(_split(F.translate(text, _UPPER, _LOWER)), F.array().cast("array<string>"))


def _split(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _computed(rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows.select(*columns)``, computed once per row.

    Catalyst would otherwise put an array's expression into each of the many places that
    later columns read it from, inside their loops.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


def _grams(hashes: str, size: int) -> Column:
    """Hashes of all runs of ``size`` entries of an array column."""
    count = F.size(hashes) - size + 1
    return F.when(count > 0, F.transform(
        F.slice(hashes, 1, F.greatest(count, F.lit(0))),
        lambda x, i: F.xxhash64(F.lit(size), x, *[F.get(F.col(hashes), i + j) for j in range(1, size)])))


def _fingerprints(rows: DataFrame, window: int, short: list[int]) -> DataFrame:
    """``rows`` (key, text) to distinct (key, print); windows of the ``short`` sizes in full."""
    size = min(GRAM_WORDS, window)
    hashed = _computed(rows, F.col("key"), F.transform(_split(F.translate("text", _UPPER, _LOWER)), lambda w: F.xxhash64(w)).alias("hashes"))
    grams = _computed(hashed, F.col("key"), F.col("hashes"), _grams("hashes", size).alias("grams"))
    width = window - size + 1
    least = F.when(F.size("grams") >= width, F.transform(
        F.slice("grams", 1, F.greatest(F.size("grams") - width + 1, F.lit(0))),
        lambda x, i: F.least(x, *[F.get(F.col("grams"), i + j) for j in range(1, width)]) if width > 1 else x))
    none = F.array().cast("array<bigint>")
    sets = [F.coalesce(least, none), *[F.coalesce(_grams("hashes", n), none) for n in short]]
    return grams.select("key", F.explode(F.array_distinct(F.concat(*sets))).alias("print"))


def _windows(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """``rows`` (key, words) to (key, at, size, window) for all windows of the given sizes."""
    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
        return F.when(F.size("words") >= size, F.transform(starts, lambda at: F.struct(
            at.alias("at"), F.lit(size).alias("size"), F.xxhash64(F.slice("words", at, size)).alias("window"))))

    none = F.array().cast("array<struct<at:int,size:int,window:bigint>>")
    return rows.select("key", F.inline(F.concat(*[F.coalesce(of(n), none) for n in sizes])))


def _leaks(rows: DataFrame, benchmark: DataFrame, item_column: str, item_text_column: str, window: int) -> DataFrame:
    """``rows`` (key, text) to (key, n_hit, items) of those that hold a window."""
    items = benchmark.select(F.col(item_column).cast("string").alias("key"), F.col(item_text_column).alias("text"))
    items = _computed(items, F.col("key"), F.col("text"), words_of(F.col("text")).alias("words")).where(
        F.size("words") > 0)
    # At most one row per size below the window's.
    short = sorted(r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect())

    prints = _fingerprints(items.select("key", "text"), window, short).select("print").distinct()
    suspects = _fingerprints(rows.select("key", "text"), window, short).join(prints, "print", "left_semi").select(
        "key").distinct()
    suspects = rows.join(suspects, "key", "left_semi").dropDuplicates(["key"])
    suspects = _computed(suspects, F.col("key"), words_of(F.col("text")).alias("words"))

    long = items.where(F.size("words") >= window)
    item_windows = _windows(long.select("key", "words"), [window])
    for n in short:
        item_windows = item_windows.union(_windows(items.where(F.size("words") == n).select("key", "words"), [n]))
    item_windows = item_windows.groupBy("size", "window").agg(F.collect_set("key").alias("items"))
    hits = _windows(suspects, [*short, window]).join(item_windows, ["size", "window"])
    words = hits.select("key", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("word")).distinct()
    return words.groupBy("key").agg(F.count("*").alias("n_hit")).join(
        hits.select("key", F.explode_outer("items").alias("item")).groupBy("key").agg(
            F.array_sort(F.collect_set("item")).alias("items")), "key")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text",
               window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit``, ``n_items``, ``items`` and
    ``contaminated``.

    A benchmark item's windows are its runs of ``window`` words; an item with fewer words is one
    window. A document's word is hit if it lies in a place where a window occurs. ``items``
    holds the ids, as text and in text order, of the items with a window in the document.
    Null and empty texts have no words and no windows; an item with a null id can hit words
    but isn't listed. Repeated rows give equal results; other columns are ignored.
    """
    rows = _keyed(docs, id_column, text_column)
    leaks = _leaks(rows, benchmark, item_column, item_text_column, window)
    return rows.select("key", "id", F.size(words_of(F.col("text"))).cast("long").alias("n_words")).join(
        leaks, "key", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their columns."""
    leaks = _leaks(_keyed(docs, id_column, text_column), benchmark, item_column, item_text_column, window)
    return docs.join(leaks, F.xxhash64(docs[id_column], docs[text_column]) == leaks["key"], "left_anti")
