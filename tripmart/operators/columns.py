"""Column-name and type alignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Lower-case every column name, then apply ``renames`` to the lower-cased names."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.withColumnsRenamed(renames) if renames else lowered


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns, in its order, cast to its types.

    A value that does not fit its declared type (say, a count beyond 32 bits)
    becomes NULL instead of failing the whole load; the NOT NULL check then
    reports it.
    """
    return df.select([(F.col(f.name) if df.schema[f.name].dataType == f.dataType
                       else F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema.fields])


def align_to_layout(df: DataFrame, schema: T.StructType, lower_names: bool = True,
                    extra: list[Column] | None = None) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by name ignoring case and cast to its types.

    Columns the file lacks become NULL; columns the layout does not know are
    dropped. A value that cannot be represented in the target type (for example
    a fractional passenger count read as a whole number) becomes NULL rather
    than failing the load. Output names are the schema's, lower-cased when
    ``lower_names`` is set; ``extra`` columns are appended as given.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for f in schema.fields:
        out = f.name.lower() if lower_names else f.name
        found = by_lower.get(f.name.lower())
        if found is None:
            cols.append(F.lit(None).cast(f.dataType).alias(out))
        elif df.schema[found].dataType == f.dataType:
            cols.append(F.col(f"`{found}`").alias(out))
        else:
            cols.append(F.col(f"`{found}`").try_cast(f.dataType).alias(out))
    return df.select(cols + (extra or []))
