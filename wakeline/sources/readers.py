"""Readers that bind columns by name and enforce declared types.

Text formats (CSV, JSON) are read without schema inference: inference costs a
full pass over the data, and an explicit CSV schema would bind by position and
could silently swap columns. Every column is instead read as it is stored and
then converted by name with ``try_cast``, so a bad value becomes NULL instead
of failing the job on an ANSI-mode session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wakeline.sources import schemas
from wakeline.sources.csv_files import read_by_header

TEXT_FORMATS = ("csv", "json", "text")


@dataclass(frozen=True)
class Source:
    """A table, or a folder of tables, in any format that Spark reads.

    Every job takes one in place of a folder's path, which stands for Parquet:
    ``Source("/data/ais", "csv", {"sep": ";"})``.
    """

    path: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return self.path if self.fmt == "parquet" else f"{self.path} ({self.fmt})"

    @staticmethod
    def of(source: str | Source) -> Source:
        return source if isinstance(source, Source) else Source(source)

    def table(self, name: str) -> Source:
        """The table of this folder that is named ``name.<format>``."""
        return Source(f"{self.path.rstrip('/')}/{name}.{self.fmt}", self.fmt, self.options)

    def reader_options(self) -> dict[str, str]:
        """The given options, with those that keep text from being guessed at or bound by position."""
        if self.fmt not in TEXT_FORMATS:
            return dict(self.options)
        # A file whose header differs from what was read as such is an error, never swapped values.
        return {"header": "true", **self.options, "inferSchema": "false", "enforceSchema": "false"}


def _convert(column: Column, source: DataType, target: DataType) -> Column:
    """Convert one column to its declared type without ever failing."""
    if source == target:
        return column
    if isinstance(source, StringType) and isinstance(target, (IntegerType, LongType)):
        # Text such as "257000001.0" is a valid integer for a decoder; a plain
        # try_cast would drop it.
        return F.coalesce(column.try_cast(target), column.try_cast("double").try_cast(target))
    return column.try_cast(target)


def bind_by_name(
    df: DataFrame,
    schema: StructType,
    required: Iterable[str] | None = None,
    keep_extra: bool = True,
) -> DataFrame:
    """Project ``df`` onto the declared columns, matched by exact name.

    Declared columns that are absent are added as NULL unless listed in
    ``required``, in which case a ``ValueError`` names them. Undeclared
    columns are kept after the declared ones when ``keep_extra`` is set.
    """
    fields = [(field.name, field.dataType) for field in df.schema.fields]
    present = dict(fields)
    missing = [name for name in (required or ()) if name not in present]
    if missing:
        raise ValueError(f"input lacks required columns {missing}; has {sorted(present)}")
    if fields == [(field.name, field.dataType) for field in schema.fields]:
        return df
    columns = []
    for field in schema.fields:
        if field.name in present:
            columns.append(
                _convert(F.col(f"`{field.name}`"), present[field.name], field.dataType).alias(field.name)
            )
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_extra:
        declared = set(schema.fieldNames())
        columns.extend(F.col(f"`{name}`") for name in present if name not in declared)
    return df.select(*columns)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    required: Iterable[str] | None = None,
    keep_extra: bool = True,
) -> DataFrame:
    """Read one source with any Spark format and bind it to ``schema`` by name."""
    options = Source(path, fmt, options or {}).reader_options()
    if fmt == "csv":
        bound = (bind_by_name(part, schema, required, keep_extra) for part in read_by_header(spark, path, options))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), bound)
    reader = spark.read.format(fmt).options(**options)
    if fmt == "json":
        # JSON binds by name; declared names spare the pass that would infer them.
        reader = reader.schema(StructType([StructField(f.name, StringType()) for f in schema.fields]))
    return bind_by_name(reader.load(path), schema, required=required, keep_extra=keep_extra)


def read_messages(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the raw message feed with its declared types."""
    return read_table(
        spark, path, schemas.MESSAGE_SCHEMA, fmt, options, required=schemas.REQUIRED_MESSAGE_COLUMNS
    )


def read_flags(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the MID to flag-state lookup with its declared types."""
    return read_table(spark, path, schemas.FLAG_SCHEMA, fmt, options, required=("mid",))


def read_watch_lists(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the named watch lists of vessels."""
    return read_table(
        spark, path, schemas.WATCH_LIST_SCHEMA, fmt, options, required=("list_name", "mmsi"), keep_extra=False
    )


def read_search_areas(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the named search boxes."""
    return read_table(
        spark,
        path,
        schemas.SEARCH_AREA_SCHEMA,
        fmt,
        options,
        required=("area_id", "lat_min", "lat_max", "lon_min", "lon_max"),
        keep_extra=False,
    )


def read_ports(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the ports and the search areas they lie in."""
    return read_table(
        spark, path, schemas.PORT_SCHEMA, fmt, options, required=("port_name", "area_id"), keep_extra=False
    )


def read_joined_sources(
    spark: SparkSession,
    messages_path: str,
    lookup_paths: Iterable[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the message feed and any number of MID lookups, joined left to right on ``mid``.

    The first lookup is normally the flag table; further lookups keyed by
    MID add their columns in turn.
    """
    from wakeline.operators.enrich import with_lookups

    keyed = StructType([schemas.FLAG_SCHEMA["mid"]])
    lookups = [
        read_table(spark, p, schemas.FLAG_SCHEMA if i == 0 else keyed, fmt, options, required=("mid",))
        for i, p in enumerate(lookup_paths)
    ]
    return with_lookups(read_messages(spark, messages_path, fmt, options), lookups)


class Tables:
    """The input tables of one folder, each read lazily by name.

    ``root`` holds ``ais_messages``, ``mid_flags``, ``watch_lists``,
    ``search_areas`` and ``ports``, each with its format as the ending of its name.
    """

    def __init__(self, spark: SparkSession, root: str | Source):
        self.spark = spark
        self.root = Source.of(root)

    def _read(self, read: Callable[..., DataFrame], name: str) -> DataFrame:
        table = self.root.table(name)
        return read(self.spark, table.path, table.fmt, table.options)

    def messages(self) -> DataFrame:
        return self._read(read_messages, schemas.MESSAGES_TABLE)

    def flags(self) -> DataFrame:
        return self._read(read_flags, schemas.FLAGS_TABLE)

    def watch_lists(self) -> DataFrame:
        return self._read(read_watch_lists, schemas.WATCH_LISTS_TABLE)

    def search_areas(self) -> DataFrame:
        return self._read(read_search_areas, schemas.SEARCH_AREAS_TABLE)

    def ports(self) -> DataFrame:
        return self._read(read_ports, schemas.PORTS_TABLE)
