"""Quality rules for documents: text statistics and a hashed n-gram likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets.  Two multinomials
over the buckets are estimated: one from trusted documents, one from the whole
corpus.  A document's score is its log-likelihood ratio per n-gram; below a fixed
threshold it is rejected.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.names import unused

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 15
MIN_WORDS = 50
# A document is kept from this mean log ratio per n-gram on.
THRESHOLD = -0.08
# Occurrences that every bucket is given beforehand, in trusted documents as in all.
PRIOR = 5.0
# Trusted documents to learn from, at most; they are broadcast, so their number must be bounded.
TRUSTED = 20_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """Words covered by a three-word window that occurs at least twice."""
    windows = _let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"])))
        return _let(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def n_gram_buckets(words: Column) -> Column:
    """Bucket of each word and of each pair of neighbours."""
    return F.concat(
        F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")),
        _let(words, lambda all_words: F.transform(
            F.slice(all_words, 2, F.greatest(F.size(all_words) - 1, F.lit(0))),
            lambda w, i: F.pmod(F.xxhash64(all_words[i], w), F.lit(BUCKETS)).cast("int"))))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, the log of its count in trusted documents over the count its share in ``docs`` predicts.

    ``trusted`` lists ``doc_id``s; at most TRUSTED of them are used, chosen by
    hash.  PRIOR is added to both counts, so buckets too rare to judge by stay
    neutral however few documents are trusted.  Only one row per bucket reaches the
    driver.
    """
    chosen = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct().orderBy(
        F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED)
    grams = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
    counts = grams.select(
        F.explode(n_gram_buckets(words_of(F.col("text")))).alias("bucket"),
        F.col("trusted_id").isNotNull().cast("long").alias("is_trusted"),
    ).groupBy("bucket").agg(F.count("*").alias("n"), F.sum("is_trusted").alias("n_trusted"))
    totals = counts.agg((F.sum("n_trusted") / F.sum("n")).alias("trusted_share"))
    rows = counts.crossJoin(F.broadcast(totals)).select("bucket", F.log(
        (F.col("n_trusted") + PRIOR) / (F.col("n") * F.col("trusted_share") + PRIOR)).alias("ratio")).collect()
    ratios = [0.0] * BUCKETS
    for row in rows:
        ratios[row["bucket"]] = row["ratio"]
    return ratios


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add text statistics, ``score``, ``base_failed`` and ``kept`` to ``docs``.

    Statistics: ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a
    word that equal an earlier line); ``n_repeat_words`` (words in three-word
    windows that occur twice or more).  ``base_failed``: under MIN_WORDS words,
    or over half of them repeated.  ``kept``: not ``base_failed``, and a score of
    at least ``threshold``.  Null text has no words.  Without trusted documents
    every score is 0.  Columns of ``docs`` with these names are replaced.
    """
    some_trusted = not trusted.where("doc_id is not null").isEmpty()
    ratios = log_ratios(docs, trusted) if some_trusted else [0.0] * BUCKETS
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = words_of(text)
    facts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_words(w).alias("n_repeat_words"),
        (F.aggregate(n_gram_buckets(w), F.lit(0.0), lambda total, b: total + F.get(table, b))
         / F.greatest(2 * F.size(w) - 1, F.lit(1))).alias("score")))
    key = unused(docs, "facts")
    out = docs.withColumn(key, facts).withColumns({
        "n_words": F.col(f"{key}.n_words"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col(f"{key}.n_repeat_words"),
        "score": F.col(f"{key}.score"),
    }).drop(key)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
