"""Schema enforcement and type-family validation for any table.

``enforce_schema`` casts the columns a schema names and the table has, in
one projection: floating NaN becomes NULL, and fractional values bound for an
integer column are rounded half to even first (2.5 becomes 2, 6460033.5
becomes 6460034).  Columns the schema does not name pass through untouched;
columns it names but the table lacks are skipped.

``type_family_check`` compares a table's column types with expected
families using only the schema, so it never scans data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from marketprep.functions.columns import nan_to_null

_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)

# Type families by Spark type name: integer, numeric and text.
INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
NUMERIC_TYPES = INTEGER_TYPES | {"float", "double"}
TEXT_TYPES = {"string"}


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the schema's columns cast to their declared types."""
    wanted = {f.name: f.dataType for f in schema.fields}
    columns = []
    for field in df.schema.fields:
        c = F.col(field.name)
        target = wanted.get(field.name)
        if target is not None:
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                c = nan_to_null(c)
            if isinstance(target, T.IntegralType) and isinstance(field.dataType, _FRACTIONAL):
                c = F.bround(c, 0)
            c = c.cast(target)
        columns.append(c.alias(field.name))
    return df.select(*columns)


def in_family(actual: str | None, family: str) -> bool:
    """Whether a Spark type name belongs to 'integer', 'numeric' or 'text'."""
    if actual is None:
        return False
    if family == "integer":
        return actual in INTEGER_TYPES
    if family == "numeric":
        return actual in NUMERIC_TYPES or actual.startswith("decimal")
    if family == "text":
        return actual in TEXT_TYPES or actual.startswith("varchar") or actual.startswith("char")
    raise ValueError(f"unknown type family {family!r}")


def stored_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas among the Parquet files under ``path``.

    Executors read the footer of every file.  Files that agree on each type
    they share count as one schema, in which a column may be absent from some.
    """
    try:
        return [spark.read.option("mergeSchema", "true").parquet(path).schema]
    except Py4JJavaError as error:
        if error.java_exception.getCondition() != "CANNOT_MERGE_SCHEMAS":
            raise

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for uri in batch.column("file").to_pylist():
                files, name = fs.FileSystem.from_uri(uri)
                found.add(from_arrow_schema(pq.read_schema(name, filesystem=files)).json())
            yield pa.RecordBatch.from_pydict({"stored": sorted(found)})

    paths = spark.createDataFrame([(f,) for f in spark.read.parquet(path).inputFiles()], "file string")
    found = paths.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read_footers, "stored string").distinct()
    return [T.StructType.fromJson(json.loads(r.stored)) for r in found.orderBy("stored").collect()]


def type_family_check(
    spark: SparkSession, schema: T.StructType | list[T.StructType], expected: list[tuple[str, str]]
) -> DataFrame:
    """One row per expected column: column, expected family, actual type (NULL if absent), passed.

    Of several schemas, all types of a column are listed, and each must belong to the family.
    """
    schemas = [schema] if isinstance(schema, T.StructType) else schema
    rows = []
    for name, family in expected:
        actual = sorted({f.dataType.simpleString() for s in schemas for f in s.fields if f.name == name})
        passed = bool(actual) and all(in_family(a, family) for a in actual)
        rows.append((name, family, ", ".join(actual) or None, passed))
    return spark.createDataFrame(rows, "column string, expected string, actual string, passed boolean")
