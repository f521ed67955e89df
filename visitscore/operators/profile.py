"""Profiling of a feature snapshot, every column at once.

Each report is one or two aggregation passes over the snapshot, however many
columns it has: scalar statistics come from a single wide aggregate reshaped
to long form, and per-value statistics from one ``(column, value)`` count
table. Quantiles and rankings use the exact distributed helpers in
:mod:`visitscore.functions`.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ID, LABEL
from ..functions.columns import categorical_columns, numeric_columns, type_name
from ..functions.quantiles import exact_quantiles, long_values, quantile_table
from ..functions.ranking import running_totals

NON_FEATURES = (ID, "target_date")


def roles(df: DataFrame, exclude: tuple[str, ...] = NON_FEATURES) -> tuple[list[str], list[str]]:
    """(numeric, categorical) columns: bigint/int/double vs string/boolean."""
    return numeric_columns(df, exclude), categorical_columns(df, exclude)


def _wide_to_long(row_df: DataFrame, columns: list[str], stats: dict[str, str],
                  types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Reshape a one-row aggregate with columns ``{stat}__{col}`` to one row per column."""
    structs = []
    for c in columns:
        fields = [F.lit(c).alias("column_name")]
        for stat, dtype in stats.items():
            fields.append(F.col(f"`{stat}__{c}`").cast(dtype).alias(stat))
        structs.append(F.struct(*fields))
    return row_df.select(F.inline(F.array(*structs)))


def text_long(df: DataFrame, columns: list[str], extra: list[str] = ()) -> DataFrame:
    """``(column_name, value)`` with values as text (NULL kept), plus ``extra`` columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(*extra, F.inline(cells))


def value_table(df: DataFrame, columns: list[str], label: str | None = None) -> DataFrame:
    """Rows and (optionally) positives per ``(column_name, value)``, NULL value included."""
    extra = [label] if label else []
    long = text_long(df, columns, extra)
    aggs = [F.count(F.lit(1)).alias("count")]
    if label:
        aggs.append(F.sum(F.col(label)).cast("long").alias("positives"))
    return long.groupBy("column_name", "value").agg(*aggs)


# ------------------------------------------------------------------ column reports

def column_info(df: DataFrame) -> DataFrame:
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(F.col(c)).alias(f"non_null__{c}") for c in cols])
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                        F.col(f"`non_null__{c}`").cast("long").alias("non_null"),
                        F.col("__n").cast("long").alias("n_rows")) for c in cols]
    return row.select(F.inline(F.array(*structs)))


def missing_report(df: DataFrame) -> DataFrame:
    info = column_info(df)
    missing = (F.col("n_rows") - F.col("non_null")).cast("long")
    w = Window.orderBy(F.col("missing").desc(), F.col("column_name"))
    return (info.select("column_name", missing.alias("missing"),
                        F.when(F.col("n_rows") > 0,
                               100.0 * missing / F.col("n_rows")).alias("missing_pct"))
            .withColumn("rank", F.row_number().over(w)))


def zero_counts(df: DataFrame) -> DataFrame:
    num, cat = roles(df)
    bools = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.BooleanType) and f.name in cat]
    cols = num + bools
    aggs = []
    for c in cols:
        cond = (F.col(c) == F.lit(False)) if c in bools else (F.col(c) == 0)
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"zeros__{c}"))
    return _wide_to_long(df.agg(*aggs), cols, {"zeros": "long"})


def duplicate_value_counts(df: DataFrame) -> DataFrame:
    """Rows minus distinct values per column, NULL counted as one value."""
    vt = value_table(df, df.columns)
    return (vt.groupBy("column_name")
            .agg((F.sum("count") - F.count(F.lit(1))).cast("long").alias("duplicates")))


def cardinality(df: DataFrame, small: int = 50) -> DataFrame:
    """Distinct non-NULL values of every column; text columns with few of them list them."""
    _, cat = roles(df)
    vt = value_table(df, df.columns)
    distinct = vt.groupBy("column_name").agg(F.count("value").alias("distinct"))
    vt = vt.where(F.col("value").isNotNull())
    small_cols = (distinct.where(F.col("column_name").isin(cat) & (F.col("distinct") < small))
                  .select("column_name"))
    listed = (vt.join(F.broadcast(small_cols), "column_name")
              .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("values")))
    return (distinct.join(listed, "column_name", "left")
            .select("column_name", F.col("distinct").cast("long"), "values"))


def value_counts(df: DataFrame, max_classes: int = 50) -> DataFrame:
    _, cat = roles(df)
    vt = value_table(df, cat).where(F.col("value").isNotNull())
    ok = (vt.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
          .where(F.col("k") <= max_classes).select("column_name"))
    return (vt.join(F.broadcast(ok), "column_name")
            .select("column_name", "value", F.col("count").cast("long")))


def describe(df: DataFrame) -> DataFrame:
    num, _ = roles(df)
    aggs = []
    for c in num:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"std__{c}"), F.min(x).alias(f"min__{c}"),
                 F.max(x).alias(f"max__{c}")]
    base = _wide_to_long(df.agg(*aggs), num, {"count": "long", "mean": "double", "std": "double",
                                               "min": "double", "max": "double"})
    q = quantile_table(long_values(df, num), {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return (base.join(q, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def distribution_moments(df: DataFrame) -> DataFrame:
    num, _ = roles(df)
    aggs = []
    for c in num:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean__{c}"), F.stddev_pop(x).alias(f"std__{c}"),
                 F.skewness(x).alias(f"skewness__{c}"), F.kurtosis(x).alias(f"kurtosis__{c}")]
    base = _wide_to_long(df.agg(*aggs), num, {"mean": "double", "std": "double",
                                               "skewness": "double", "kurtosis": "double"})
    med = quantile_table(long_values(df, num), {"median": 0.5})
    return (base.join(med, "column_name", "left")
            .select("column_name", "mean", "median", "std", "skewness", "kurtosis"))


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 10,
              by: str | None = None) -> DataFrame:
    """Equal-width bins from min to max; bin i covers [lo, hi), the last also the max.

    With ``by``, counts are split by that column (empty cells included).
    """
    if columns is None:
        columns, _ = roles(df)
    extra = [by] if by else []
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in columns])
    vals = df.select(*extra, F.inline(cells)).where(F.col("value").isNotNull())
    rng = vals.groupBy("column_name").agg(F.min("value").alias("vmin"),
                                          F.max("value").alias("vmax"),
                                          F.count(F.lit(1)).alias("n"))
    width = (F.col("vmax") - F.col("vmin")) / F.lit(float(bins))
    edges = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)),
                        lambda i: F.col("vmin") + i * width)
    binned = (vals.join(F.broadcast(rng), "column_name")
              .withColumn("bin", F.when(F.col("vmin") == F.col("vmax"), F.lit(1))
                          .otherwise(F.size(F.filter(edges, lambda e: e <= F.col("value"))) + 1)))
    counts = binned.groupBy("column_name", *extra, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "vmin", "vmax", "n",
                      F.explode(F.when(F.col("vmin") == F.col("vmax"), F.array(F.lit(1)))
                                .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    if by:
        levels = vals.select(by).distinct()
        grid = grid.crossJoin(F.broadcast(levels))
    out = grid.join(counts, ["column_name", *extra, "bin"], "left")
    lo = F.when(F.col("vmin") == F.col("vmax"), F.col("vmin")).otherwise(
        F.col("vmin") + (F.col("bin") - 1) * width)
    hi = F.when(F.col("vmin") == F.col("vmax"), F.col("vmax")).otherwise(
        F.when(F.col("bin") == bins, F.col("vmax")).otherwise(F.col("vmin") + F.col("bin") * width))
    return out.select("column_name", *extra, F.col("bin").cast("int"), lo.alias("lo"),
                      hi.alias("hi"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "n")


def histogram_report(df: DataFrame, bins: int = 10) -> DataFrame:
    h = histogram(df, bins=bins)
    density = F.when(F.col("hi") > F.col("lo"),
                     F.col("count") / (F.col("n") * (F.col("hi") - F.col("lo"))))
    return h.select("column_name", "bin", "lo", "hi", "count", density.alias("density"))


def class_conditional_histogram(df: DataFrame, column: str = "historic_session",
                                floor: float = 1, label: str = LABEL, bins: int = 10) -> DataFrame:
    rows = df.where(F.col(column) > floor)
    h = histogram(rows, [column], bins=bins, by=label)
    per_label = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_label"))
    return (h.join(F.broadcast(per_label), label)
            .select(F.col(label).cast("int").alias(label), "bin", "lo", "hi", "count",
                    (F.col("count") / F.col("n_label")).alias("share")))


def class_conditional_mean(df: DataFrame, column: str = "historic_session", floor: float = 1,
                           label: str = LABEL) -> DataFrame:
    return (df.where(F.col(column) > floor).groupBy(label)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(column).alias(f"mean_{column}"))
            .select(F.col(label).cast("int").alias(label), "n", f"mean_{column}"))


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col(label) == 1).alias("positives")).select(
        "n_rows", "positives",
        F.when(F.col("n_rows") > 0, F.col("positives") / F.col("n_rows")).alias("rate"))


def label_distribution_by_group(df: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    long = text_long(df, columns, [label])
    counts = long.groupBy("column_name", "value", label).agg(F.count(F.lit(1)).alias("count"))
    # A window, unlike a join, keeps the group of the NULL value.
    group = Window.partitionBy("column_name", "value")
    return (counts.withColumn("total", F.sum("count").over(group))
            .select("column_name", "value", F.col(label).cast("int").alias(label),
                    F.col("count").cast("long"), (F.col("count") / F.col("total")).alias("share")))


def _breakdown(df: DataFrame, label: str) -> tuple[DataFrame, list[str]]:
    _, cat = roles(df)
    return value_table(df, cat, label), cat


def feature_predictability(df: DataFrame, label: str = LABEL, max_classes: int = 50,
                           z: float = 1.96) -> DataFrame:
    vt, _ = _breakdown(df, label)
    ok = (vt.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
          .where(F.col("k") <= max_classes).select("column_name"))
    n = F.col("count").cast("double")
    rate = F.col("positives") / n
    centre = rate + z * z / (2 * n)
    spread = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    denom = 1 + z * z / n
    return (vt.join(F.broadcast(ok), "column_name").where(F.col("value").isNotNull())
            .select("column_name", "value", F.col("count").cast("long").alias("n"),
                    rate.alias("rate"), ((centre - spread) / denom).alias("ci_low"),
                    ((centre + spread) / denom).alias("ci_high")))


def cardinality_breakdown(df: DataFrame, label: str = LABEL) -> DataFrame:
    vt, _ = _breakdown(df, label)
    rows = (vt.where(F.col("value").isNotNull() & (F.col("positives") > 0))
            .withColumn("rate", F.col("positives") / F.col("count")))
    ranked = running_totals(rows, ["column_name"], [F.col("rate").desc(), F.col("value")],
                            position="rank")
    return ranked.select("column_name", "value", F.col("count").cast("long"),
                         F.col("positives").cast("long"), "rate", F.col("rank").cast("int"))


def top_k(df: DataFrame, column: str = "device_operatingSystem", k: int = 20,
          label: str = LABEL) -> DataFrame:
    rows = (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum(label).cast("long").alias("positives"))
            .where(F.col("positives") > 0))
    top = rows.orderBy(F.col("positives").desc(), F.col("value")).limit(k)
    w = Window.orderBy(F.col("positives").desc(), F.col("value"))
    return top.select("value", F.col("count").cast("long"), "positives",
                      (F.col("positives") / F.col("count")).alias("rate"),
                      F.row_number().over(w).cast("int").alias("rank"))


def _pair_corr(x: Column, y: Column) -> Column:
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_pop(xx, yy), F.stddev_pop(xx) * F.stddev_pop(yy))


def label_correlation(df: DataFrame, label: str = LABEL) -> DataFrame:
    num, _ = roles(df)
    cols = [c for c in num if c != label]
    row = df.agg(*[_pair_corr(F.col(c), F.col(label)).alias(f"r__{c}") for c in cols])
    long = _wide_to_long(row, cols, {"r": "double"})
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def pairwise_moments(df: DataFrame, columns: list[str]) -> dict[str, np.ndarray]:
    """Pairwise-complete counts and sums for every column pair, in one pass.

    Each partition turns its rows into p x p matrices (rows where both columns
    are present: count, sums, sums of squares and cross-products, of values
    shifted by the column means for precision); the partials are tree-reduced.
    """
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).collect()[0]
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in columns])
    p = len(columns)
    cells = F.array(*[F.col(c).cast("double") for c in columns]).alias("x")

    def partial(batches):
        import pandas as pd

        acc = np.zeros((5, p, p))
        for b in batches:
            if b.empty:
                continue
            x = np.array([np.array(v, dtype=float) for v in b["x"]]).reshape(len(b), p)
            present = ~np.isnan(x)
            m = present.astype(float)
            x0 = np.where(present, x - shift[None, :], 0.0)
            acc[0] += m.T @ m
            acc[1] += x0.T @ m
            acc[2] += (x0 ** 2).T @ m
            acc[3] += x0.T @ x0
        yield pd.DataFrame({"acc": [acc.tobytes()]})

    total = (df.select(cells).mapInPandas(partial, "acc binary").rdd
             .map(lambda r: np.frombuffer(r.acc)).treeReduce(lambda a, b: a + b, depth=2))
    acc = np.array(total).reshape(5, p, p)
    return {"n": acc[0], "sx": acc[1], "sxx": acc[2], "sxy": acc[3]}


def correlation_matrix(df: DataFrame) -> DataFrame:
    """All ordered pairs of numeric columns, Pearson r over rows where both are present."""
    num, _ = roles(df)
    mom = pairwise_moments(df, num)
    n, sx, sxx, sxy = mom["n"], mom["sx"], mom["sxx"], mom["sxy"]
    rows = []
    for i, a in enumerate(num):
        for j, b in enumerate(num):
            k = n[i, j]
            r = None
            if k >= 2:
                # sx[i, j]: sum of column i over rows where j is present too.
                cov = sxy[i, j] - sx[i, j] * sx[j, i] / k
                vx = sxx[i, j] - sx[i, j] ** 2 / k
                vy = sxx[j, i] - sx[j, i] ** 2 / k
                if vx > 1e-12 * abs(sxx[i, j]) and vy > 1e-12 * abs(sxx[j, i]):
                    r = float(max(-1.0, min(1.0, cov / math.sqrt(vx * vy))))
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "x string, y string, r double")


VIF_EXCLUDED = (LABEL, "last_visitId", "latest_visit_id", "visitId_threshold", "earliest_visit_id")


def gram_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """X'X over rows with no NULL in ``columns``: one aggregation of p(p+1)/2 sums."""
    complete = df.dropna(subset=columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    row = complete.agg(*[F.sum(F.col(columns[i]).cast("double") * F.col(columns[j]).cast("double"))
                         .alias(f"g{k}") for k, (i, j) in enumerate(pairs)]).collect()[0]
    p = len(columns)
    g = np.zeros((p, p))
    for k, (i, j) in enumerate(pairs):
        v = row[f"g{k}"] or 0.0
        g[i, j] = g[j, i] = v
    return g


def vif_from_gram(g: np.ndarray, rtol: float = 1e-10) -> list[float]:
    """Uncentred VIF per column: total sum of squares over the no-intercept RSS."""
    p = g.shape[0]
    out = []
    for i in range(p):
        others = [j for j in range(p) if j != i]
        gii = g[i, i]
        if gii <= 0:
            out.append(float("nan"))
            continue
        if not others:
            out.append(1.0)
            continue
        sub = g[np.ix_(others, others)]
        gi = g[others, i]
        beta, *_ = np.linalg.lstsq(sub, gi, rcond=None)
        rss = gii - gi @ beta
        out.append(math.inf if rss <= rtol * gii else float(gii / rss))
    return out


def vif(df: DataFrame, exclude: tuple[str, ...] = VIF_EXCLUDED) -> DataFrame:
    num, _ = roles(df)
    cols = [c for c in num if c not in exclude]
    values = vif_from_gram(gram_matrix(df, cols))
    spark = df.sparkSession
    return spark.createDataFrame(list(zip(cols, values)), "column_name string, vif double")


def duplicate_rows(df: DataFrame, exclude: tuple[str, ...] = NON_FEATURES) -> DataFrame:
    cols = [c for c in df.columns if c not in exclude]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return (groups.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_k"))).alias("_copy"))
            .drop("_copy"))


def approx_cardinality(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors and page paths per daily shard (HyperLogLog++)."""
    visitors = rows.groupBy("date").agg(
        F.approx_count_distinct("clientId", rsd).alias("visitors"))
    pages = (rows.select("date", F.explode(F.array_distinct(
        F.filter(F.col("hits.page.pagePath"), lambda p: p.isNotNull()))).alias("page"))
        .groupBy("date").agg(F.approx_count_distinct("page", rsd).alias("pages")))
    return (visitors.join(pages, "date", "left")
            .select("date", F.col("visitors").cast("long"),
                    F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages")))


def approx_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded-memory sketch, rank error about 1/accuracy."""
    num, _ = roles(df)
    cols = [c for c in num if c != LABEL]
    q = (long_values(df, cols).groupBy("column_name")
         .agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")))
    return q.select("column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, missing, distinct, duplicates, zeros and moments."""
    info = column_info(df)
    miss = missing_report(df).select("column_name", "missing", "missing_pct")
    vt = value_table(df, df.columns)
    distinct = vt.groupBy("column_name").agg(
        F.count(F.col("value")).alias("distinct"),
        F.count(F.lit(1)).alias("distinct_with_null"))
    zeros = zero_counts(df)
    desc = describe(df).select("column_name", "mean", "std", "min", "max")
    mom = distribution_moments(df).select("column_name", "median", "skewness", "kurtosis")
    return (info.join(miss, "column_name")
            .join(distinct, "column_name")
            .join(zeros, "column_name", "left")
            .join(desc, "column_name", "left")
            .join(mom, "column_name", "left")
            .select("column_name", "data_type", "n_rows", "missing", "missing_pct",
                    F.col("distinct").cast("long"),
                    (F.col("n_rows") - F.col("distinct_with_null")).cast("long").alias("duplicates"),
                    "zeros", "mean", "std", "min", "max", "median", "skewness", "kurtosis"))
