"""Rule-based document quality, in built-in SQL functions only.

A document first has to pass base rules on its length and its repeated passages.
It is then compared with what is usual in its language: the Jensen-Shannon distance
between its histogram of character classes and that of all documents of the language,
and the same for the language's most common words.  Texts below a minimum length are
not compared, since a histogram of a few words lies far from any reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import row_key, SPACE, stored

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Character classes of the histogram besides lower-case letters, as patterns.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,]",
           "mark": r"[\p{P}&&[^.,]]", "symbol": r"[\p{S}]"}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five words that occurs at least twice in the text.

    Windows are compared by 64-bit hashes within one text.  Texts without a repeated
    window are done after one distinct; otherwise windows are sorted by hash, and the
    starts of equal neighbours are put back in order to count the words they cover.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts(ordered: Column) -> Column:
        equal = lambda w, other: F.coalesce(w["hash"] == other["hash"], F.lit(False))
        marked = F.transform(ordered, lambda w, i: F.when(
            equal(w, F.get(ordered, i - 1)) | equal(w, F.get(ordered, i + 1)), w["at"]))
        return F.sort_array(F.array_compact(marked))

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(_let(ordered, starts), covered))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(hashes, count))


def text_measures(text: Column) -> Column:
    """A struct of word, symbol, line and repetition counts and the character classes of a text.

    A NULL text counts as empty: every measure is 0.
    """
    text = F.coalesce(text, F.lit(""))
    removed = lambda s, pattern: F.length(s) - F.length(F.regexp_replace(s, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def measures(words: Column) -> Column:
        chars = F.length(F.array_join(words, ""))
        # What is left without white space and lower-case letters is short; classes are counted there.
        marks = F.regexp_replace(text, rf"[{SPACE}\p{{Ll}}]+", "")
        return _let(marks, lambda m: F.struct(
            F.size(words).cast("long").alias("n_words"),
            chars.cast("long").alias("word_chars"),
            removed(m, SYMBOLS).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.array((chars - F.length(m)).cast("double"),
                    *[removed(m, f"{p}+").cast("double") for p in CLASSES.values()]).alias("classes")))

    return _let(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), measures)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of counts of equal length."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    def distance(sums: Column) -> Column:
        terms = F.zip_with(p, q, lambda a, b: _let(
            F.struct((a / sums["p"]).alias("a"), (b / sums["q"]).alias("b")),
            lambda s: part(s["a"], (s["a"] + s["b"]) / 2) + part(s["b"], (s["a"] + s["b"]) / 2)))
        return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))

    return _let(F.struct(total(p).alias("p"), total(q).alias("q")),
                lambda s: F.when((s["p"] > 0) & (s["q"] > 0), distance(s)))


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _occurrences(found: Column, top_words: Column) -> Column:
    """How often each of ``top_words`` is among the words ``found``."""
    return F.transform(top_words, lambda w: (F.size(found) - F.size(F.array_remove(found, w))).cast("double"))


def common_words(docs: DataFrame, top: int) -> DataFrame:
    """The most common words of each language over all documents: ``lang, top_words, word_counts``.

    ``word_counts`` says how often each of them occurs, followed by the number of all other words.
    """
    words = docs.select("lang", F.explode(_words("text")).alias("word"))
    return (words.groupBy("lang")
            .agg(F.count(F.lit(1)).cast("double").alias("language_words"),
                 F.expr(f"approx_top_k(word, {top}, {max(1000, 50 * top)})").alias("top"))
            .filter(F.col("lang").isNotNull())
            .select("lang", F.col("top.item").alias("top_words"),
                    _with_rest(F.col("top.count").cast("array<double>"), F.col("language_words")).alias("word_counts")))


def nearest_languages(texts: DataFrame, words: DataFrame) -> DataFrame:
    """The language of :func:`common_words` whose histogram is nearest to each ``text``: ``text_key, lang``."""
    # A language that shares no common word with a text is the nearer, the more other words it has.
    # The one with most is therefore tried for every text, by an empty word that all texts get.
    total = F.aggregate("word_counts", F.lit(0.0), lambda s, x: s + x)
    plainest = words.agg(F.max_by("lang", F.struct(F.element_at("word_counts", -1) / total, "lang"))).first()[0]
    extra = F.when(F.col("lang") == plainest, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    listed = words.select("lang", F.explode(F.concat("top_words", extra)).alias("word"))
    found = (texts.select("text").distinct()
             .select(F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
             .select("text_key", F.size("words").cast("double").alias("n_words"),
                     F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
             .join(listed, "word").groupBy("text_key", "n_words", "lang").agg(F.collect_list("word").alias("found")))
    distance = js_distance(_with_rest(_occurrences(F.col("found"), F.col("top_words")), F.col("n_words")),
                           F.col("word_counts"))
    return (found.join(words, "lang").select("text_key", "lang", distance.alias("distance"))
            .groupBy("text_key").agg(F.min_by("lang", F.struct("distance", "lang")).alias("lang")))


def _with_rest(counts: Column, total: Column) -> Column:
    """``counts`` followed by what they leave of ``total``."""
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)))


def _reference(measures: DataFrame, top: int) -> DataFrame:
    """One row per language: the summed histograms of the documents that state it."""
    summed = lambda name, n: F.array(*[F.coalesce(F.sum(F.get(F.col(name), F.lit(i))), F.lit(0.0))
                                       for i in range(n)])
    return (measures.filter("stated").filter(F.col("common").isNotNull()).groupBy("lang")
            .agg(summed("classes", len(CLASSES) + 1).alias("language_classes"),
                 summed("common", top + 1).alias("language_common")))


def _distances(measures: DataFrame, reference: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """``measures`` with both distances to the document's language."""
    return (measures.join(reference, "lang", "left")
            .withColumn("class_distance", F.when(
                F.col("word_chars") >= min_chars, js_distance(F.col("classes"), F.col("language_classes"))))
            .withColumn("word_distance", F.when(
                F.col("n_words") >= min_words, js_distance(F.col("common"), F.col("language_common"))))
            .drop("language_classes", "language_common"))


def judge_documents(docs: DataFrame, *, top: int = 20,
                    min_words: int = 40, min_chars: int = 160,
                    max_class_distance: float = 0.2, max_word_distance: float = 0.35) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id, text, lang``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, class_distance, word_distance, kept``.  A document fails the base
    rules with fewer than 10 words, or when repeated five-word windows cover more than
    a fifth of its words.  A distance is NULL, and does not count against the document,
    when the text is shorter than ``min_chars`` or ``min_words``.  Every language is a
    reference, however rare; documents with a NULL ``lang`` are compared with the nearest
    one, or with none if no document states a language.  NULL and empty texts fail the base rules;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", "lang")
    words = stored(common_words(docs, top), "common-words")
    unstated = docs.filter(F.col("lang").isNull()).drop("lang")
    nearest = stored(nearest_languages(unstated, words), "nearest-languages")
    placed = (unstated.withColumn("text_key", F.xxhash64("text")).join(nearest, "text_key", "left")
              .select("doc_id", "text", "lang", F.lit(False).alias("stated")))
    joined = (docs.filter(F.col("lang").isNotNull()).withColumn("stated", F.lit(True)).unionByName(placed)
              .join(words.select("lang", "top_words"), "lang", "left"))
    counted = (joined
               .withColumn("_words", _words("text"))
               .withColumn("_common", F.filter("_words", lambda w: F.array_contains("top_words", w)))
               .select("doc_id", "lang", "stated", text_measures(F.col("text")).alias("m"),
                       _occurrences(F.col("_common"), F.col("top_words")).alias("common")))
    measures = stored(counted.select("doc_id", "lang", "stated", "m.*", "common"), "text-measures")

    # The second reference holds the half of each language nearest to the first one, so
    # that junk, unless it is the larger half, doesn't pull the reference towards itself.
    compared = measures.withColumn("common", _with_rest(F.col("common"), F.col("n_words")))
    first = _distances(compared, stored(_reference(compared, top), "first-reference"), min_chars, min_words).filter("stated")
    middle = first.filter(F.col("common").isNotNull()).groupBy("lang").agg(F.percentile_approx("class_distance", 0.5).alias("middle"))
    usual = (first.join(stored(middle, "middle-distances"), "lang")
             .filter(F.col("middle").isNull() | (F.col("class_distance") <= F.col("middle"))))
    judged = _distances(compared, stored(_reference(usual, top), "language-reference"), min_chars, min_words)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judged.withColumn("base_failed", base_failed)
    kept = (~F.col("base_failed")
            & F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True))
            & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "class_distance", "word_distance",
                         kept.alias("kept"))


def drop_poor_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns.

    ``limits`` are the parameters of :func:`judge_documents`.
    """
    key = row_key("doc_id", "text", "lang")
    keyed = docs.select(key.alias("doc_id"), "text", "lang")
    kept = judge_documents(keyed, **limits).filter("kept").select(F.col("doc_id").alias("key")).distinct()
    return docs.select(key.alias("key"), F.struct("*").alias("doc")).join(kept, "key", "left_semi").select("doc.*")
