"""Quality rules: plain counts per text, then robust outliers among texts of one language and source.

Texts that pass the plain rules are described by three transformed statistics. For every
(language, source) a minimum-covariance-determinant estimate is found by C-steps: keep the
half of the texts nearest to the current centre, take their mean and covariance, repeat.
A text is rejected when its Mahalanobis distance from its group's estimate is too large.

Each C-step is one aggregation. Distances are binned on a fine logarithmic scale and moments are
summed per (group, bin), so that a group of any size arrives as a few hundred rows. Estimates of
small groups are drawn towards the whole corpus as if ``PRIOR_ROWS`` typical texts were added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.texts import on_columns, utf8
from ratelens.session import materialize

UPPER = bytes(range(65, 91))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")

#: Share of texts in the subset of smallest covariance determinant.
SUBSET = 0.5
#: Makes the covariance of that subset consistent for normal data in three dimensions.
CONSISTENCY = 2.46
C_STEPS = 4
PRIOR_ROWS = 30
#: Largest Mahalanobis distance of a text that is kept.
MAX_DISTANCE = 8.0
BINS_PER_DOUBLING = 8


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text. Words are runs without ASCII white space."""
    words = text.split()
    run = b"".join(words)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    without = lambda chars: len(run) - len(run.translate(None, chars))
    return (
        len(words), len(run.decode("utf-8", "replace")), without(SYMBOLS), len(lines) - len(set(lines)),
        _repeated_words(words), without(UPPER), without(MARKS),
    )


@on_columns(f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>")
def quality_counts(text: pa.Array) -> pa.Array:
    columns = zip(*map(text_counts, utf8(text))) if len(text) else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def base_failed(counts: Column) -> Column:
    """Too short, or more than half of the words repeat."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _features(counts: Column) -> list[Column]:
    """Log word length; square roots of the shares of punctuation and capitals, which evens their spread."""
    chars = F.greatest(counts["word_chars"], F.lit(1))
    return [
        F.log(chars / F.greatest(counts["n_words"], F.lit(1))),
        F.sqrt(counts["n_marks"] / chars),
        F.sqrt(counts["n_upper"] / chars),
    ]


def _distance2(x: list[Column]) -> Column:
    """Squared Mahalanobis distance of ``x`` from the estimate in ``centre`` and ``precision``."""
    gap = [x[i] - F.col("centre")[i] for i in range(len(x))]
    terms = [gap[i] * gap[j] * F.col("precision")[i * len(x) + j] for i in range(len(x)) for j in range(len(x))]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(0.0))


ESTIMATE = "grp struct<lang:string,source:string>, centre array<double>, precision array<double>"


def _estimates(prior_mean: np.ndarray, prior_var: np.ndarray):
    """Turn one row of summed moments per group into a centre and a precision matrix."""
    d = len(prior_mean)
    upper = np.triu_indices(d)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for grp, n, sums, products in zip(rows["grp"], rows["n"], rows["sums"], rows["products"]):
                own = np.zeros((d, d))
                own[upper] = products
                own = own + np.triu(own, 1).T
                mean = (np.asarray(sums) + PRIOR_ROWS * prior_mean) / (n + PRIOR_ROWS)
                about = own - np.outer(mean, sums) - np.outer(sums, mean) + n * np.outer(mean, mean)
                cov = (CONSISTENCY * about + PRIOR_ROWS * np.diag(prior_var)) / (n + PRIOR_ROWS)
                out.append((grp, mean, np.linalg.inv(cov).ravel()))
            yield pd.DataFrame(out, columns=["grp", "centre", "precision"])

    return solve


def fit_estimates(counted: DataFrame, steps: int = C_STEPS) -> DataFrame:
    """Robust centre and precision per group, from rows of ``grp`` (lang, source) and ``counts``.

    ``counted`` is read once for every step, so it should be a written table. Null languages and
    sources form groups of their own. Only rows that pass the plain rules take part; with none,
    the result is empty.
    """
    rows = counted.where(~base_failed(F.col("counts"))).select("grp", *[
        x.alias(f"x{i}") for i, x in enumerate(_features(F.col("counts")))])
    x = [F.col(c) for c in rows.columns[1:]]
    steps_of_5 = [F.percentile_approx(c, [i / 20 for i in range(21)], 1000) for c in x]
    overall = np.array([q or [0.0] * 21 for q in rows.agg(*steps_of_5).first()])
    # The width of the shortest half stays that of good texts as long as these are the majority.
    mean, half = overall[:, 10], (overall[:, 10:] - overall[:, :11]).min(axis=1)
    var = np.maximum(half / 1.349, 1e-3) ** 2
    start = F.array(*[F.lit(float(v)) for v in np.diag(1 / var).ravel()])
    estimates = rows.groupBy("grp").agg(F.array(*[F.percentile_approx(c, 0.5, 1000) for c in x]).alias("centre")).withColumn("precision", start)
    estimates = materialize(estimates, "quality-start")
    pairs = [x[i] * x[j] for i in range(len(x)) for j in range(i, len(x))]
    nearest = Window.partitionBy("grp").orderBy("bin")
    for _ in range(steps):
        width = F.floor(BINS_PER_DOUBLING * F.log2(_distance2(x) + F.lit(1e-6)))
        bins = rows.join(estimates, "grp").groupBy("grp", F.least(width, F.lit(400)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(c).alias(f"s{i}") for i, c in enumerate(x)],
            *[F.sum(c).alias(f"p{i}") for i, c in enumerate(pairs)],
        )
        inside = bins.withColumns({
            "before": F.sum("n").over(nearest) - F.col("n"),
            "all": F.sum("n").over(Window.partitionBy("grp")),
        }).where(F.col("before") < SUBSET * F.col("all"))
        moments = inside.groupBy("grp").agg(
            F.sum("n").alias("n"),
            F.array(*[F.sum(f"s{i}") for i in range(len(x))]).alias("sums"),
            F.array(*[F.sum(f"p{i}") for i in range(len(pairs))]).alias("products"),
        )
        estimates = materialize(moments.mapInPandas(_estimates(mean, var), ESTIMATE), "quality-estimates")
    return estimates


def with_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Wrap each row of ``docs`` as ``doc`` and add its group and counts; no column name can clash."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.struct(F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source")).alias("grp"),
        quality_counts(F.col(text_col)).alias("counts"),
    )


def judge(counted: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to counted rows."""
    joined = counted.join(estimates, "grp", "left")
    failed = base_failed(F.col("counts"))
    distance = F.sqrt(_distance2(_features(F.col("counts"))))
    return joined.select(
        *counted.columns, failed.alias("base_failed"), distance.alias("distance"),
        (~failed & F.coalesce(distance <= MAX_DISTANCE, F.lit(True))).alias("kept"),
    )


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, distance and verdict for every row of ``docs``.

    A null text has no words and fails, as an empty one does. Repeated rows are judged alike,
    each in its own row.
    """
    counted = materialize(with_counts(docs).select(F.col(f"doc.{id_col}").alias("id"), "grp", "counts"), "quality-counts")
    judged = judge(counted, fit_estimates(counted))
    return judged.select(
        F.col("id").alias(id_col), *[f"counts.{c}" for c in COUNTS[:5]], "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    counted = with_counts(docs)
    estimates = fit_estimates(materialize(counted.select("grp", "counts"), "quality-counts"))
    return judge(counted, estimates).where("kept").select("doc.*")
