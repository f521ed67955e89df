"""Column helpers shared by the jobs: exact rounding, ratios and text views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.ShortType, T.ByteType,
                 T.FloatType, T.DecimalType)


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``round(num / den, places)`` half away from zero for counts ``num, den >= 0``.

    Integer arithmetic keeps ties exact; a zero denominator gives NULL.
    """
    scale = 10 ** places
    q = F.floor((num * (2 * scale) + den) / (den * 2))
    return F.when(den != 0, (q / F.lit(float(scale))).cast("double"))


def safe_ratio(num: Column, den: Column, zero: Column | None = None) -> Column:
    """``num / den`` as double; ``zero`` (default NULL) when ``den`` is 0 or NULL."""
    out = F.when(den != 0, (num / den).cast("double"))
    return out if zero is None else F.coalesce(out, zero)


def text_of(c: Column) -> Column:
    """Text view of a value: booleans as 'true'/'false', numbers as Spark prints them."""
    return c.cast("string")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Columns of bigint, int or double type, in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType))
            and f.name not in exclude]


def categorical_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Columns of string or boolean type, in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.BooleanType)) and f.name not in exclude]


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type: string, bigint, int, double, boolean, date, ..."""
    return dtype.simpleString()
