"""Quality rules whose thresholds adapt to language and source.

Fixed cut-offs misjudge languages with long words or sources full of tables.
Here every (language, source) pair has KLL quantile sketches of each measure,
and a document fails a rule when it lies far outside its own pair's middle
half.  Sketches merge, so a pair with few documents is judged by its whole
language instead, from the same sketches.  The thresholds, one row per pair,
are then joined to the documents.

Only DataFrame functions are used; no text is shuffled, and a hot source sends
one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.native import documents, let, saved, text_of, words_of

SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20  # per cent of words in repeated windows
SPREAD = 6.0
MIN_GROUP = 100
SKETCH_SIZE = 200

# Measures and the share of a language's documents that are ordinary whatever their
# own group is like: without it, a group of near-equal documents would reject the
# first that differs at all.  Few texts repeat lines, and most of those are sound.
MEASURES = {"word_length": 0.9, "symbol_share": 0.9, "dup_line_share": 0.99}
ERRORS = 2.0  # standard errors of a count by which a text must be over the limit


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more, the first included."""

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))
        places = let(ranked, lambda s: F.array_sort(F.transform(F.filter(
            s, lambda e, i: F.coalesce(e["v"] == F.get(s, i - 1)["v"], F.lit(False))
            | F.coalesce(e["v"] == F.get(s, i + 1)["v"], F.lit(False))), lambda e: e["i"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(places, covered))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(hashed, lambda h: let(windows(h), repeats)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, base_failed``.

    A null text has no words.  ``base_failed`` marks texts under ten words or
    with more than a fifth of their words in repeated five-word windows.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    text = text_of()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words_of(text), lambda w: F.struct(F.size(w), _repeated_words(w)))
    chars = text
    for blank in " \t\n\v\f\r":
        chars = F.replace(chars, F.lit(blank), F.lit(""))
    out = docs.drop(*counts, "base_failed").withColumn("_m", F.struct(
        counted.alias("w"), F.length(chars).alias("c"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).alias("s"),
        let(lines, lambda x: F.struct(F.size(x), F.size(x) - F.size(F.array_distinct(x)))).alias("l")))
    values = [F.col("_m.w.col1"), F.col("_m.c"), F.col("_m.s"), F.col("_m.l.col1"), F.col("_m.l.col2"), F.col("_m.w.col2")]
    out = out.withColumns({n: v.cast("long") for n, v in zip(counts, values)}).drop("_m")
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))


def _derived(errors: float = 0.0) -> dict[str, Column]:
    """The measures; shares are lowered by so many standard errors of their counts."""

    def share(count: str, whole: str) -> Column:
        return (F.col(count) - errors * F.sqrt(count)) / F.greatest(F.col(whole), F.lit(1))

    return {"word_length": F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)),
            "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines")}


def thresholds(measured: DataFrame, spread: float = SPREAD, min_group: int = MIN_GROUP) -> DataFrame:
    """Per ``lang`` and ``source``: the range ``<measure>_low`` to ``<measure>_high`` of ordinary texts.

    The range reaches ``spread`` interquartile distances beyond the quartiles,
    and at least as far as the language's mean and the bulk of its documents.
    Groups under ``min_group`` documents take their language's quartiles.
    """
    ordinary = measured.where(~F.col("base_failed")).select("lang", "source", *[v.alias(k) for k, v in _derived().items()])
    groups = saved(ordinary.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(k, F.lit(SKETCH_SIZE)).alias(k) for k in MEASURES],
        *[F.sum(k).alias(f"{k}_sum") for k in MEASURES]))
    langs = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(k) for k in MEASURES],
                                       *[(F.sum(f"{k}_sum") / F.sum("n")).alias(f"{k}_mean") for k in MEASURES])
    both = groups.alias("g").join(langs.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    ends = []
    for name, bulk in MEASURES.items():
        sketch = F.when(F.col("g.n") >= min_group, F.col(f"g.{name}")).otherwise(F.col(f"l.{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        least, most = (F.kll_sketch_get_quantile_double(F.col(f"l.{name}"), F.lit(q)) for q in (1 - bulk, bulk))
        reach, mean = spread * (high - low), F.col(f"l.{name}_mean")
        ends += [F.least(low - reach, least, mean).alias(f"{name}_low"), F.greatest(high + reach, most, mean).alias(f"{name}_high")]
    return both.select("g.lang", "g.source", *ends)


def judge(measured: DataFrame, spread: float = SPREAD, min_group: int = MIN_GROUP) -> DataFrame:
    """Add ``kept`` to documents with the columns of :func:`text_measures`, ``lang`` and ``source``.

    Null languages and sources are groups of their own.  A document is kept
    unless ``base_failed`` is true or a measure lies outside its group's
    range.  A few symbols or repeated lines in a short text say little, so the
    shares must be over the limit by more than chance.  An empty table stays empty.
    """
    measured = measured.drop("kept")
    ranges = thresholds(measured, spread, min_group)
    same = F.col("d.lang").eqNullSafe(F.col("r.lang")) & F.col("d.source").eqNullSafe(F.col("r.source"))
    kept = ~F.col("base_failed")
    for name, value in _derived(ERRORS).items():
        inside = value <= F.col(f"r.{name}_high")
        if name == "word_length":  # no text has too few symbols or repeated lines
            inside = inside & (value >= F.col(f"r.{name}_low"))
        kept = kept & F.coalesce(inside, F.lit(True))
    return measured.alias("d").join(ranges.alias("r"), same, "left").select("d.*", kept.alias("kept"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether it is kept for training."""
    docs = documents(spark, tables_dir).select("doc_id", "lang", "source", "text")
    measured = saved(text_measures(docs).drop("text"))
    return judge(measured).drop("lang", "source", "n_lines")
