"""Catalogue feature engineering: unpivots, tag explosion, mean imputation and PCA."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import CountVectorizer, PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.operators.relational import with_scalars


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                    name_col: str, value_col: str) -> DataFrame:
    """One row per (id, column) with the column's name and value (cast to string)."""
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), name_col, value_col
    )


def explode_tags(df: DataFrame, id_col: str, tags: Column, tag_col: str) -> DataFrame:
    """Distinct (id, tag) rows from an array-of-tags expression."""
    return df.select(id_col, F.explode(tags).alias(tag_col)).distinct()


def fill_with_mean(df: DataFrame, col: str, filled_col: str, flag_col: str) -> DataFrame:
    """Add ``col`` filled with its table mean where null, and a flag for filled rows."""
    mean = df.agg(F.avg(col).alias("_mean"))
    return with_scalars(df, mean).select(
        *df.columns,
        F.coalesce(F.col(col), F.col("_mean")).alias(filled_col),
        F.col(col).isNull().alias(flag_col),
    )


#: Spark's PCA refuses wider vectors, as their covariance matrix would not fit in an array.
MAX_PCA_COLUMNS = 65_535


def indicator_pca(df: DataFrame, id_col: str, tokens_col: str, k: int,
                  components_col: str = "components",
                  explained_col: str = "explained") -> DataFrame:
    """Top ``k`` principal components of 0/1 token indicators, centred by their means.

    The indicator vectors are built with ``CountVectorizer(binary=True)``, centred with
    ``StandardScaler(withMean=True, withStd=False)`` and projected with ``PCA``, whose
    covariance is a distributed tree aggregate. Only the d × k loading matrix reaches the
    driver, to fix each component's sign: its largest-magnitude loading is positive.
    """
    cv = CountVectorizer(inputCol=tokens_col, outputCol="_ind", binary=True, minDF=1.0,
                         vocabSize=MAX_PCA_COLUMNS + 1).fit(df)
    if len(cv.vocabulary) > MAX_PCA_COLUMNS:
        raise ValueError(f"PCA takes at most {MAX_PCA_COLUMNS} distinct tokens")
    vec = cv.transform(df)
    centred = StandardScaler(inputCol="_ind", outputCol="_centred", withMean=True,
                             withStd=False).fit(vec).transform(vec)
    k_eff = min(k, len(cv.vocabulary))
    model = PCA(k=k_eff, inputCol="_centred", outputCol="_pc").fit(centred)
    loadings = model.pc.toArray()
    signs = []
    for j in range(k_eff):
        col = loadings[:, j]
        signs.append(1.0 if col[int(np.argmax(np.abs(col)))] >= 0 else -1.0)
    explained = [float(v) for v in model.explainedVariance.toArray()]
    coords = vector_to_array(F.col("_pc"))
    components = F.array(*[coords[j] * F.lit(signs[j]) for j in range(k_eff)])
    return model.transform(centred).select(
        id_col,
        components.alias(components_col),
        F.array(*[F.lit(v) for v in explained]).alias(explained_col),
    )
