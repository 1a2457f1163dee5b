"""Documents whose text statistics do not fit their language and source.

The usual range of each language and source is a robust mean and covariance
by the minimum covariance determinant (MCD): of the half of the documents that
lie closest together, so that almost half may be junk. It is found by concentration steps,
each one aggregation over a table of numbers: measure all distances, keep the
nearest half, estimate again. Documents far from the mean by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import WORD, attach, map_batches, read_table, stored, text_or_empty

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in which a repeat counts
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Smallest spread that a component is given, so that a text is not rejected for
# one sign where all others have none: log mean word length, log rate of symbols
# (per word, from 0.02 up), repeated lines per word, share of repeated words.
TOLERANCE = [0.1, 0.4, 0.02, 0.1]
P = len(TOLERANCE)
PAIRS = list(combinations_with_replacement(range(P), 2))
NEAREST = 0.5
CONSISTENCY = 2.109  # makes the covariance of the nearest half that of all, for normal data in four dimensions
CUTOFF = 40.0  # squared distance; a normal vector exceeds it once in 20 million
MIN_ROWS = 50  # a source with fewer documents is judged by its language
STEPS = 5
UNIT = 1000  # components are rounded to 1/1000, so that their sums are exact in any order


def statistics(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, lines equal to an earlier one, words in repeated 8-word windows."""
    words = WORD.findall(text)
    n = len(words)
    lines = [line for line in text.split("\n") if WORD.search(line)] if "\n" in text else []
    repeated = 0
    if n > WINDOW:
        codes = np.fromiter(map(hash, words), np.int64, n).astype(np.uint64)
        windows = np.zeros(n - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k:n - WINDOW + 1 + k]
        order = np.sort(windows)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(windows, twice))
            steps = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
            repeated = int(np.count_nonzero(np.cumsum(steps)))
    return n, sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def measure(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """rows with the five statistics as further columns."""
    at = rows.columns.index(text_col)
    columns = ", ".join(f"{name} long" for name in STATISTICS)

    def start():
        def added(*arrays):
            found = [statistics(t.as_py() or "") for t in arrays[at]]
            return [*arrays, *(list(zip(*found, strict=True)) or [[]] * len(STATISTICS))]
        return added

    kept = rows.schema.simpleString()[len("struct<"):-1]
    return map_batches(rows, start, ", ".join(x for x in (kept, columns) if x))


def base_failed() -> Column:
    """Too short, or over 30 % of the words repeat."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


def _components() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    found = [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), F.log(0.02 + F.col("n_symbols") / words),
             F.col("n_dup_lines") / words, F.col("n_repeat_words") / words]
    return [F.round(x * UNIT).alias(f"x{i}") for i, x in enumerate(found)]


def _distance(mean: str = "mean", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance; the inverse is stored by PAIRS."""
    away = [F.col(f"x{i}") - F.col(mean)[i] for i in range(P)]
    return sum((1 if i == j else 2) * away[i] * away[j] * F.col(inverse)[k] for k, (i, j) in enumerate(PAIRS))


def _concentrate(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: estimates from the points nearest to the given ones.

    Points are summed by steps of distance first, so no task sees a whole
    group; then steps are taken, nearest first, up to the wanted share. The last
    one counts by the part of it that is still wanted.
    """
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(P)] + \
        [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in PAIRS]
    by_step = (attach(points, estimates, "area", "inner")
               .groupBy("area", F.floor(16 * F.log2(1 + _distance())).alias("step"))
               .agg(F.count(F.lit(1)).alias("n"), *sums))
    share = by_step.selectExpr("*", "sum(n) OVER (PARTITION BY area) AS of_area",
                               "sum(n) OVER (PARTITION BY area ORDER BY step) - n AS nearer")
    wanted = (NEAREST * F.col("of_area") - F.col("nearer")) / F.col("n")
    share = share.withColumn("part", F.least(wanted, F.lit(1.0))).filter("part > 0")
    whole = F.col("part") == 1
    near = share.groupBy("area").agg(
        *[(F.sum(F.when(whole, F.col(c)).otherwise(0)) + F.min("part") * F.sum(F.when(whole, 0).otherwise(F.col(c)))).alias(c)
          for c in by_step.columns[2:]], F.max("of_area").alias("of_area"))

    def start():
        floor = np.diag(np.square(TOLERANCE)) * UNIT ** 2

        def solve(area, of_area, n, *sums):
            n, *sums = (np.asarray(x, dtype=float) for x in (n, *sums))
            mean = np.stack(sums[:P], 1) / n[:, None]
            spread = np.empty((len(n), P, P))
            for s, (i, j) in zip(sums[P:], PAIRS, strict=True):
                spread[:, i, j] = spread[:, j, i] = s / n - mean[:, i] * mean[:, j]
            inverse = np.linalg.inv(CONSISTENCY * spread + floor) if len(n) else spread
            return [area, of_area, list(mean), [[m[i, j] for i, j in PAIRS] for m in inverse]]

        return solve

    return stored(map_batches(near.select("area", "of_area", "n", *by_step.columns[3:]), start,
                              "area string, of_area long, mean array<double>, inverse array<double>"))


def _areas(lang_col: str, source_col: str) -> tuple[Column, Column]:
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(""))
    return F.concat(lang, F.lit("\n"), F.coalesce(F.col(f"`{source_col}`").cast("string"), F.lit(""))), lang


def estimate(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """MCD mean and inverse covariance for each language and source, and for each whole language.

    Texts that fail the base rules are left out.
    """
    points = stored(measured.filter(~base_failed())
                    .select(F.explode(F.array(*_areas(lang_col, source_col))).alias("area"), *_components()))
    centre = points.groupBy("area").agg(F.array(*[F.median(f"x{i}") for i in range(P)]).alias("mean"))
    wide = [1 / (UNIT * TOLERANCE[i]) ** 2 if i == j else 0.0 for i, j in PAIRS]
    found = stored(centre.withColumn("inverse", F.array(*map(F.lit, wide))))
    for _ in range(STEPS):
        found = _concentrate(points, found)
    return found.filter(F.col("of_area") >= MIN_ROWS).select("area", "mean", "inverse")


def judge(measured: DataFrame, estimates: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """measured with base_failed, distance (squared; null without an estimate) and kept."""
    by_source, by_lang = _areas(lang_col, source_col)
    found = attach(measured.withColumns({"_source": by_source, "_lang": by_lang}),
                   estimates.selectExpr("area AS _source", "mean AS _mean", "inverse AS _inverse"), "_source")
    found = attach(found, estimates.selectExpr("area AS _lang", "mean AS _lang_mean", "inverse AS _lang_inverse"), "_lang")
    found = found.select(*measured.columns, *_components(), F.coalesce("_mean", "_lang_mean").alias("_mean"),
                         F.coalesce("_inverse", "_lang_inverse").alias("_inverse"), base_failed().alias("base_failed"))
    found = found.withColumn("distance", _distance("_mean", "_inverse"))
    return found.select(*measured.columns, "base_failed", "distance",
                        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"))


def drop_outliers(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of docs that pass the base rules and fit their language and source, with the columns of docs.

    A null text counts as empty and fails the base rules, a null language or
    source counts as an empty name. Each row is judged by itself, whatever its
    id. Where a language has under 50 documents, only the base rules apply.
    """
    names = [text_col, lang_col, source_col]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       *[F.col(f"`{c}`").alias(x) for c, x in zip(names, ("_text", "lang", "source"), strict=True)])
    estimates = estimate(measure(rows.drop("_row"), "_text"))
    return judge(measure(rows, "_text"), estimates).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", text_or_empty("text").alias("text"))
    measured = stored(measure(docs).drop("text"))
    return judge(measured, estimate(measured)).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")
