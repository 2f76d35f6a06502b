"""Raw log lines to cleaned, typed tables.

One declarative function turns any log of ``logspecs.SPECS`` into its cleaned
table: each line is parsed once, fields are read by name, the member log is
masked, registration sources are decoded.  Lines that are not JSON objects
are kept apart as rejects, never silently lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.functions.codes import decode_reg_source
from tutorlake.functions.json_fields import (
    int_sql, is_json_object, money_sql, parse_line, score_sql, text_sql, timestamp_sql, top_level,
)
from tutorlake.functions.masking import mask_fullname, mask_password, mask_phone
from tutorlake.sources.logspecs import KIND_TYPES, LINE_TABLES, SPECS, Field, LogSpec
from tutorlake.sources.raw import DIMENSION_LINE_SCHEMA, LINE_SCHEMA, read_lines, spread, table_path

_PARSED = "__parsed"
_TOP = "__top"


def field_sql(f: Field, parsed: str = _PARSED, line: str = _TOP) -> str:
    """SQL expression of one cleaned column, aliased to its name."""
    if f.kind in ("int", "long", "sint"):
        expr = int_sql(parsed, f.keys, KIND_TYPES[f.kind], missing_as_zero=f.kind != "sint")
    elif f.kind == "text":
        expr = text_sql(parsed, line, f.keys)
    elif f.kind in ("score", "score0"):
        expr = score_sql(parsed, f.keys, missing_as_zero=f.kind == "score0")
    elif f.kind == "money":
        expr = money_sql(parsed, f.keys)
    elif f.kind == "ts":
        expr = timestamp_sql(parsed, f.keys)
    else:
        raise ValueError(f"unknown field kind {f.kind!r}")
    return f"CAST({expr} AS {KIND_TYPES[f.kind]}) AS `{f.name}`"


_SPLIT = "__split"


def _parsed_objects(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects, with their parsed VARIANT.

    The projection carries the (nondeterministic) task id and the filter uses
    it, so the optimizer keeps the parse where it is written: after the lines
    were spread over the cluster, not inside the scan that feeds the spread.
    """
    line = F.col("line")
    return (lines.select("line_id", line, parse_line(line).alias(_PARSED), top_level(line).alias(_TOP), F.spark_partition_id().alias(_SPLIT))
            .where((F.col(_SPLIT) >= 0) & is_json_object(line, F.col(_PARSED))))


def _cleaned(parsed: DataFrame, spec: LogSpec, *more: str) -> DataFrame:
    """The columns of ``spec`` (and ``more``) of parsed lines."""
    out = parsed.selectExpr(*[field_sql(f) for f in spec.fields], *more)
    if spec.mask:
        out = out.withColumns({
            "fullname": mask_fullname(F.col("fullname")),
            "phone": mask_phone(F.col("phone")),
            "password": mask_password(F.col("password")),
        })
    if spec.decode_source:
        out = out.withColumn("regsourcename", decode_reg_source(F.col("regsource")))
    return out.select(*spec.columns, *more)


def clean_lines(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Cleaned rows of a log: one per line that is a JSON object, in spec column order."""
    return _cleaned(_parsed_objects(lines), spec)


def checked_lines(lines: DataFrame, spec: LogSpec, day: str | None = None) -> DataFrame:
    """Every line, parsed once: ``kept`` tells rows of the table from rejects.

    A line that is a JSON object has its cleaned columns, any other its text in ``rejected``.
    With a ``day``, rows of other days are left out, but no rejects.  Other columns of
    ``lines`` stay.
    """
    line, parsed, others = F.col("line"), F.col(_PARSED), [c for c in lines.columns if c != "line"]
    checked = lines.select(*others, line, parse_line(line).alias(_PARSED), top_level(line).alias(_TOP), F.spark_partition_id().alias(_SPLIT))
    checked = checked.withColumn("kept", F.coalesce(is_json_object(line, parsed), F.lit(False)))
    out = _cleaned(checked.withColumn("rejected", F.when(~F.col("kept"), line)), spec, "kept", "rejected", _SPLIT, *others)
    if day is not None:
        out = out.where((F.col(_SPLIT) >= 0) & (~F.col("kept") | (F.col("dt") == day)))  # see _parsed_objects
    return out.drop(_SPLIT)


def reject_lines(lines: DataFrame, source: Column | str) -> DataFrame:
    """``source``, ``line_id``, ``line`` of every line that is not a JSON object."""
    source_col = F.lit(source) if isinstance(source, str) else source
    line = F.col("line")
    checked = lines.select("*", F.spark_partition_id().alias(_SPLIT))
    return (checked.where((F.col(_SPLIT) >= 0) & ~F.coalesce(is_json_object(line, parse_line(line)), F.lit(False)))
            .select(source_col.cast("string").alias("source"), "line_id", "line"))


@dataclass
class Ingested:
    """Cleaned rows and rejected lines of one log (both read the same lines)."""

    lines: DataFrame
    spec: LogSpec

    @property
    def clean(self) -> DataFrame:
        return clean_lines(self.lines, self.spec)

    @property
    def rejects(self) -> DataFrame:
        return reject_lines(self.lines, self.spec.log_file or self.spec.source_table)


def ingest_log(spark: SparkSession, root: str, name: str) -> Ingested:
    """Clean the log ``name`` (a key of ``SPECS``) landed under ``root``."""
    spec = SPECS[name]
    return Ingested(read_lines(spark, root, spec.source_table, spec.log_file), spec)


def clean_table(spark: SparkSession, root: str, name: str, day: str | None = None) -> DataFrame:
    """Cleaned table of log ``name``, optionally restricted to business day ``day``."""
    df = ingest_log(spark, root, name).clean
    if day is not None and "dt" in SPECS[name].columns:
        df = df.where(F.col("dt") == day)
    return df


def all_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected line of every line table, with its source.

    ``source`` is the table name, or the file name for the shared dimension table.
    """
    parts = []
    for table in LINE_TABLES:
        schema = DIMENSION_LINE_SCHEMA if table == "dimension_log" else LINE_SCHEMA
        df = spark.read.schema(schema).parquet(table_path(root, table))
        source = F.col("log") if table == "dimension_log" else F.lit(table)
        lines = df.select("line_id", "line", source.alias("_src"))
        if table != "dimension_log":
            lines = spread(lines)
        parts.append(reject_lines(lines, F.col("_src")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
