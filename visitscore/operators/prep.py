"""Cleaning and encoding: fitted once on training rows, reapplied unchanged.

Each ``fit_*`` function runs one or a few aggregations and returns a small
parameter object (means, scales, vocabularies, bin edges) held on the Spark
driver; its ``transform`` adds plain column expressions, so applying it to
test or scoring data is a projection that stays in whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LABEL
from ..functions.quantiles import exact_quantiles, long_values, quantile_table
from ..functions.ranking import running_totals
from .profile import NON_FEATURES, missing_report, roles, value_table


# ------------------------------------------------------------------ missing values

def sparse_columns_report(df: DataFrame, max_missing_pct: float = 30.0) -> DataFrame:
    """Per column (ids and dates aside): missing share and whether it exceeds the limit."""
    cols = [c for c in df.columns if c not in NON_FEATURES]
    rep = missing_report(df.select(*cols))
    return rep.select("column_name", "missing_pct",
                      (F.col("missing_pct") > max_missing_pct).alias("dropped"))


def drop_flagged(df: DataFrame, report: DataFrame) -> DataFrame:
    """``df`` without the columns a report marks ``dropped`` (a bounded list of names)."""
    dropped = [r.column_name for r in report.where("dropped").select("column_name").collect()]
    return df.drop(*dropped)


@dataclass
class MeanImputer:
    """Column means fitted on training rows, applied unchanged to later data."""

    fill: dict[str, float] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v))
                               for c, v in self.fill.items() if c in df.columns})


def fit_mean_imputer(df: DataFrame, max_missing_pct: float = 30.0,
                     columns: list[str] | None = None) -> tuple[MeanImputer, DataFrame]:
    """Means of numeric columns with some, but at most ``max_missing_pct`` %, missing.

    Returns the imputer and a report ``(column_name, fill_value, filled)``.
    """
    num = columns if columns is not None else roles(df)[0]
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(F.col(c)).alias(f"nn__{c}") for c in num],
                 *[F.avg(F.col(c).cast("double")).alias(f"mean__{c}") for c in num]).collect()[0]
    n = row["__n"]
    fill, report = {}, []
    for c in num:
        missing = n - row[f"nn__{c}"]
        pct = 100.0 * missing / n if n else 0.0
        if missing > 0 and pct <= max_missing_pct and row[f"mean__{c}"] is not None:
            fill[c] = float(row[f"mean__{c}"])
            report.append((c, fill[c], int(missing)))
    rep = df.sparkSession.createDataFrame(report, "column_name string, fill_value double, filled bigint")
    return MeanImputer(fill), rep


# ------------------------------------------------------------------ categorical columns

def high_cardinality_report(df: DataFrame, limit: int = 50) -> DataFrame:
    """Categorical columns with their distinct count (NULL as a value) and the drop flag."""
    _, cat = roles(df)
    vt = value_table(df, cat)
    return (vt.groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct"))
            .select("column_name", "distinct", (F.col("distinct") >= limit).alias("dropped")))


@dataclass
class ClassCombiner:
    """Keeps the most frequent classes per column; all others and NULL become 'Other'."""

    keep: dict[str, list[str]] = field(default_factory=dict)
    other: str = "Other"

    def column(self, c: str) -> Column:
        v = F.col(c).cast("string")
        return F.when(v.isin(self.keep[c]), v).otherwise(F.lit(self.other))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.keep if c in df.columns})


def fit_class_combiner(df: DataFrame, top: int = 3) -> tuple[ClassCombiner, DataFrame]:
    """Top ``top`` non-NULL classes per categorical column (ties by value), with a report."""
    _, cat = roles(df)
    vt = value_table(df, cat)
    ranked = running_totals(vt.where(F.col("value").isNotNull()), ["column_name"],
                            [F.col("count").desc(), F.col("value")], position="pos")
    kept = ranked.where(F.col("pos") <= top).select("column_name", "value")
    keep: dict[str, list[str]] = {c: [] for c in cat}
    for r in kept.collect():
        keep[r.column_name].append(r.value)
    flag = F.lit(False)
    for c, vals in keep.items():
        if vals:
            flag = F.when(F.col("column_name") == c, F.col("value").isin(vals)).otherwise(flag)
    report = vt.select("column_name", "value",
                       F.when(F.col("value").isNotNull() & flag, F.col("value"))
                       .otherwise(F.lit("Other")).alias("combined"),
                       F.col("count").cast("long"))
    return ClassCombiner(keep), report


def indicator_vector(df: DataFrame, levels: dict[str, list[str]], output: str,
                     null_levels: bool = False) -> DataFrame:
    """Add a sparse vector with one place per level, in the order of ``levels``.

    Values are looked up in one hash table, so the plan does not grow with the
    number of levels. NULL has a place after each column's levels if ``null_levels``.
    """
    def term(c: str) -> Column:
        text = F.col(c).cast("string")
        absent = F.lit(f"{c}\x01") if null_levels else F.lit(None)
        return F.coalesce(F.concat(F.lit(f"{c}\x00"), text), absent)

    vocabulary = [t for c, values in levels.items()
                  for t in [*(f"{c}\x00{v}" for v in values), *([f"{c}\x01"] if null_levels else [])]]
    if not vocabulary:
        return df.withColumn(output, array_to_vector(F.array().cast("array<double>")))
    found = df.withColumn("_terms", F.array_compact(F.array(*[term(c) for c in levels])))
    return (CountVectorizerModel.from_vocabulary(vocabulary, "_terms", output)
            .transform(found).drop("_terms"))


def joined_vector(df: DataFrame, numbers: list[Column], indicators: str, output: str,
                  places: int) -> DataFrame:
    """Add a vector of ``numbers`` followed by the vector column ``indicators``."""
    sized = df.withColumn("_numbers", array_to_vector(F.array(*numbers).cast("array<double>")))
    for column, size in (("_numbers", len(numbers)), (indicators, places)):
        sized = VectorSizeHint(inputCol=column, size=size, handleInvalid="optimistic").transform(sized)
    return (VectorAssembler(inputCols=["_numbers", indicators], outputCol=output)
            .transform(sized).drop("_numbers"))


@dataclass
class OneHot:
    """Fitted vocabulary: first sorted level dropped; NULL and unseen values give zeros."""

    levels: dict[str, list[str]] = field(default_factory=dict)
    drop_first: bool = True

    def kept(self) -> list[tuple[str, str]]:
        out = []
        for c, vals in self.levels.items():
            out += [(c, v) for v in (vals[1:] if self.drop_first else vals)]
        return out

    def names(self) -> list[str]:
        return [f"{c}_{v}" for c, v in self.kept()]

    def transform(self, df: DataFrame, numeric: list[str] = (), output: str = "features") -> DataFrame:
        """Add one vector per row: ``numeric`` columns (NULL as NaN), then the kept indicators."""
        kept = {c: v[1:] if self.drop_first else v for c, v in self.levels.items()}
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in numeric]
        return joined_vector(indicator_vector(df, kept, "_indicators"), numbers, "_indicators", output,
                             len(self.kept())).drop("_indicators")


def level_report(df: DataFrame, columns: list[str] | None = None, drop_first: bool = True) -> DataFrame:
    """Every level of the categorical columns with its rows; the first level gets no indicator."""
    vt = value_table(df, columns if columns is not None else roles(df)[1]).where("value is not null")
    first = vt.groupBy("column_name").agg(F.min("value").alias("first"))
    return vt.join(F.broadcast(first), "column_name").select(
        "column_name", F.col("value").alias("level"),
        F.concat_ws("_", "column_name", "value").alias("feature_name"),
        ((F.col("value") == F.col("first")) & F.lit(drop_first)).alias("dropped_first"),
        F.col("count").cast("long").alias("rows"))


def fit_one_hot(df: DataFrame, columns: list[str] | None = None,
                drop_first: bool = True) -> tuple[OneHot, DataFrame]:
    """Vocabulary of each categorical column (text, code-point order) and a level report."""
    cat = columns if columns is not None else roles(df)[1]
    report = level_report(df, cat, drop_first)
    levels: dict[str, list[str]] = {c: [] for c in cat}
    for r in report.select("column_name", "level").toLocalIterator():
        levels[r.column_name].append(r.level)
    for values in levels.values():
        values.sort()
    return OneHot(levels, drop_first), report


def encode_label(df: DataFrame, label: str = LABEL, id_col: str = "clientId") -> DataFrame:
    """Codes 0, 1, ... for the distinct non-NULL label values in ascending order."""
    known = df.where(F.col(label).isNotNull()).select(id_col, label)
    codes = running_totals(known.select(label).distinct(), [], [label], position="_code")
    return known.join(codes, label).select(id_col, (F.col("_code") - 1).cast("int").alias("label_code"))


def nullify_sentinels(df: DataFrame, sentinel: str = "(not set)") -> DataFrame:
    """Whole-value, case-sensitive replacement of ``sentinel`` by NULL in text columns."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == F.lit(sentinel), F.lit(None).cast("string"))
                           .otherwise(F.col(c)) for c in strings})


# ------------------------------------------------------------------ scaling

@dataclass
class StandardScaler:
    """z = (x - mean) / s with the sample deviation; s = 0 gives 0; NULL stays NULL."""

    mean: dict[str, float] = field(default_factory=dict)
    std: dict[str, float] = field(default_factory=dict)

    def column(self, c: str) -> Column:
        x = F.col(c).cast("double")
        s = self.std.get(c) or 0.0
        if s == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(self.mean[c])) / F.lit(s)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.mean})


def fit_standard_scaler(df: DataFrame, columns: list[str]) -> StandardScaler:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m__{c}") for c in columns],
                 *[F.stddev_samp(F.col(c).cast("double")).alias(f"s__{c}") for c in columns]
                 ).collect()[0]
    mean = {c: row[f"m__{c}"] if row[f"m__{c}"] is not None else 0.0 for c in columns}
    std = {c: row[f"s__{c}"] if row[f"s__{c}"] is not None else 0.0 for c in columns}
    return StandardScaler(mean, std)


@dataclass
class MinMaxScaler:
    """(x - min) / (max - min), clamped to [0, 1]; max = min gives 0; NULL stays NULL."""

    lo: dict[str, float] = field(default_factory=dict)
    hi: dict[str, float] = field(default_factory=dict)

    def column(self, c: str) -> Column:
        x = F.col(c).cast("double")
        lo, hi = self.lo[c], self.hi[c]
        if lo is None or hi is None or hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return F.least(F.greatest((x - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0)), F.lit(1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.lo})


def fit_min_max_scaler(df: DataFrame, columns: list[str]) -> MinMaxScaler:
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo__{c}") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"hi__{c}") for c in columns]).collect()[0]
    return MinMaxScaler({c: row[f"lo__{c}"] for c in columns}, {c: row[f"hi__{c}"] for c in columns})


# ------------------------------------------------------------------ binning

def quantile_buckets(df: DataFrame, column: str = "days_since_last_visit",
                     probs=(0.25, 0.5, 0.75)) -> tuple[list[float], Column]:
    """Equal-frequency edges (smallest value with at least p*n values at or below it)."""
    q = exact_quantiles(long_values(df, [column]), list(probs), method="lower").collect()
    edges = sorted({r.value for r in q})
    x = F.col(column).cast("double")
    bucket = F.lit(1)
    for e in edges:
        bucket = bucket + F.when(x >= F.lit(e), F.lit(1)).otherwise(F.lit(0))
    return edges, F.when(x.isNotNull(), bucket).cast("int")


def quantile_labels(df: DataFrame, column: str = "count_hit",
                    labels=("zero", "low", "high")) -> Column:
    """Right-closed bins at linear quantiles 0, 0.75, 0.9, 1 labelled ``labels``."""
    q = quantile_table(long_values(df, [column]), {"q75": 0.75, "q90": 0.9}).collect()
    x = F.col(column).cast("double")
    if not q:
        return F.lit(None).cast("string")
    q75, q90 = q[0].q75, q[0].q90
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x <= F.lit(q75), F.lit(labels[0]))
            .when(x <= F.lit(q90), F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


@dataclass
class KMeansBins:
    """Ordinal bins from 1-D k-means centres; a value equal to an edge goes up."""

    centres: dict[str, list[float]] = field(default_factory=dict)
    lo: dict[str, float] = field(default_factory=dict)
    hi: dict[str, float] = field(default_factory=dict)

    def edges(self, c: str) -> list[float]:
        cs = sorted(self.centres[c])
        return [(a + b) / 2 for a, b in zip(cs, cs[1:])]

    def column(self, c: str) -> Column:
        x = F.col(c).cast("double")
        b = F.lit(0)
        for e in self.edges(c):
            b = b + F.when(x >= F.lit(e), F.lit(1)).otherwise(F.lit(0))
        return F.when(x.isNotNull(), b).cast("int")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.centres})


def fit_kmeans_bins(df: DataFrame, bins: dict[str, int]) -> KMeansBins:
    """Lloyd steps on per-value counts, started at the midpoints of equal-width bins.

    Each step is one aggregation over the distinct ``(column, value)`` table,
    which is persisted once; centres travel as literals. An empty cluster
    keeps its centre; iteration stops when no centre moves by more than rounding.
    """
    from ..sources.tables import materialize

    cols = list(bins)
    vc = materialize(long_values(df, cols).groupBy("column_name", "value")
                     .agg(F.count(F.lit(1)).alias("c")), "kmeans-values")
    rng = {r.column_name: (r.lo, r.hi) for r in
           vc.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
           .collect()}
    centres = {}
    for c in cols:
        if c not in rng:
            continue
        lo, hi = rng[c]
        k = bins[c]
        w = (hi - lo) / k
        centres[c] = [lo + (i + 0.5) * w for i in range(k)]
    while True:
        arr = F.lit(None).cast("array<double>")
        for c, cs in centres.items():
            arr = F.when(F.col("column_name") == c, F.array(*[F.lit(float(v)) for v in cs])).otherwise(arr)
        v = F.col("value")
        best = F.aggregate(
            F.sequence(F.lit(0), F.size("cs") - 1),
            F.struct(F.lit(0).alias("i"), F.lit(float("inf")).alias("d")),
            lambda acc, i: F.when(F.abs(v - F.element_at("cs", i + 1)) < acc["d"],
                                  F.struct(i.alias("i"), F.abs(v - F.element_at("cs", i + 1)).alias("d")))
            .otherwise(acc))
        step = (vc.withColumn("cs", arr).withColumn("idx", best["i"])
                .groupBy("column_name", "idx")
                .agg((F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("m")).collect())
        new = {c: list(cs) for c, cs in centres.items()}
        for r in step:
            new[r.column_name][r.idx] = float(r.m)
        moved = any(abs(a - b) > 1e-12 * max(abs(a), abs(b))
                    for c in centres for a, b in zip(new[c], centres[c]))
        centres = new
        if not moved:
            break
    return KMeansBins({c: sorted(cs) for c, cs in centres.items()},
                      {c: rng[c][0] for c in centres}, {c: rng[c][1] for c in centres})


def kmeans_report(df: DataFrame, model: KMeansBins) -> DataFrame:
    binned = model.transform(df.select(*model.centres))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bin"))
                      for c in model.centres])
    counts = {(r.column_name, r.bin): r["count"] for r in
              binned.select(F.inline(cells)).where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").count().collect()}
    rows = []
    for c, cs in model.centres.items():
        edges = model.edges(c)
        for b, centre in enumerate(cs):
            lower = model.lo[c] if b == 0 else edges[b - 1]
            upper = model.hi[c] if b == len(cs) - 1 else edges[b]
            rows.append((c, b, float(centre), float(lower), float(upper), int(counts.get((c, b), 0))))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, bin int, centre double, lower_edge double, upper_edge double, "
              "count bigint")
