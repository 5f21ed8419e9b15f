"""Readers for raw feeds and layer tables.

Raw feeds arrive as CSV with a header, JSON records or Parquet. A declared
schema is always preferred: it skips the inference pass over the data, keeps
codes with leading zeros as text, and lets Spark split large files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header. Without a schema every column is text; an empty
    field is NULL and leading zeros survive."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


#: What an empty field without quotes reads as. Quoted fields are never equal to
#: it, so NULL and empty text stay apart.
_NO_VALUE = "\x00no value\x00"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header in which quoted fields may hold line breaks and doubled
    quotes, ``""`` is empty text and an empty field is NULL. Outer spaces stay.
    A record that does not fit the schema, or another header, raises an error.
    A file without line breaks in its fields is read by many tasks, another by one."""
    several = not _is_one_record_a_line(spark, path, len(schema))
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    reader = reader.option("multiLine", several).option("escape", '"').option("nullValue", _NO_VALUE).option("emptyValue", "")
    return reader.option("columnPruning", False).csv(path)


def _is_one_record_a_line(spark: SparkSession, path: str, fields: int) -> bool:
    """Whether every line of a quoted CSV file is a record by itself, with so many fields."""
    field = r"""(?:[^",]*+|(?:"[^"]*+")++)"""
    return spark.read.text(path).where(~F.col("value").rlike(rf"\A{field}(?:,{field}){{{fields - 1}}}\z")).isEmpty()


#: A line of a JSON array that holds one record, or only a bracket of the array.
_ARRAY_LINE = r"\A[ \t]*\[?[ \t]*,?[ \t]*(?:\{[^{}\[\]]*+\})?[ \t]*,?[ \t]*\]?[ \t]*\z"
_JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of a JSON array. If each has a line of its own, many tasks read
    the file; otherwise, or where anything is amiss, one task reads it as a whole.
    A malformed record raises an error."""
    lines = spark.read.text(path)
    if not _is_array_by_lines(lines):
        return read_json(spark, path, schema, multiline=True)
    record = F.btrim("value", F.lit(" \t,[]"))
    # An array of one record, as a plain column would be parsed again for every field.
    return lines.where(F.col("value").contains("{")).select(F.inline(F.array(F.from_json(record, schema, {"mode": "FAILFAST"}))))


def _is_array_by_lines(lines: DataFrame) -> bool:
    """Whether the lines are those of one well-formed array with a record on each:
    brackets at both ends and a comma between any two records."""
    line, blank = F.col("value"), " \t"
    fits = line.rlike(_ARRAY_LINE) | F.regexp_replace(line, _JSON_TEXT, "0").rlike(_ARRAY_LINE)
    # A block of a file is read by one task, from its first line to its last.
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    parts = lines.where(F.btrim(line, F.lit(blank)) != "").select(
        place.alias("place"),
        fits.alias("fits"),
        F.btrim(line, F.lit(blank)).startswith("[").alias("opens"),
        F.btrim(line, F.lit(blank + "[")).startswith(",").alias("led"),
        line.contains("{").alias("record"),
        F.btrim(line, F.lit(blank + "]")).endswith(",").alias("followed"),
        F.btrim(line, F.lit(blank)).endswith("]").alias("closes"),
    )
    marks, records = F.struct("place", "opens", "led", "record", "followed", "closes"), F.col("record")
    found = parts.agg(
        F.bool_and("fits").alias("fits"), F.count_if("opens").alias("opens"), F.count_if("closes").alias("closes"), F.count_if("record").alias("records"),
        F.count_if(F.col("led")).alias("led"), F.count_if(F.col("followed")).alias("followed"), F.bool_and(records | ~(F.col("led") | F.col("followed"))).alias("joined"),
        F.min(marks).alias("first"), F.max(marks).alias("last"), F.min(F.when(records, marks)).alias("first_record"), F.max(F.when(records, marks)).alias("last_record"),
    ).first()
    if not (found["fits"] and found["joined"] and found["records"] and found["opens"] == found["closes"] == 1 and found["first"]["opens"] and found["last"]["closes"]):
        return False
    behind = found["led"] == 0 and found["followed"] == found["records"] - 1 and not found["last_record"]["followed"]
    before = found["followed"] == 0 and found["led"] == found["records"] - 1 and not found["first_record"]["led"]
    return behind or before


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """JSON records. ``multiline=True`` reads one JSON array per file (such a
    file is read by one task); JSON Lines files split across tasks. With a
    schema, time fields declared as text stay as written, and a record that is
    malformed, or an array read line by line, raises an error."""
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE" if schema is None else "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet file or folder, optionally projected onto a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_any(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str | None = None) -> DataFrame:
    """Dispatch on ``fmt`` or the file extension: csv, csv_quoted (line breaks in
    quoted fields), json (one record a line), json_array (one array a file) or
    parquet."""
    kind = (fmt or path.rsplit(".", 1)[-1]).lower()
    if kind == "csv_quoted":
        return read_quoted_csv(spark, path, schema)
    if kind == "csv":
        return read_csv(spark, path, schema)
    if kind == "json_array" and schema is not None:
        return read_json_array(spark, path, schema)
    if kind in ("json", "jsonl", "json_array"):
        return read_json(spark, path, schema, multiline=kind == "json_array")
    return read_parquet(spark, path, schema)


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_table(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table ``<root>/<layer>/<name>``, on any Hadoop-supported URI."""
    return spark.read.format(fmt).load(table_path(root, layer, name))


def register_sources(spark: SparkSession, sources: Mapping[str, str | DataFrame]) -> None:
    """Bind names to Parquet paths (or DataFrames) as temporary views for SQL."""
    for name, src in sources.items():
        df = src if isinstance(src, DataFrame) else spark.read.parquet(src)
        df.createOrReplaceTempView(name)
