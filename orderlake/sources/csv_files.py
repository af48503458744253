"""CSV readers and writers that resolve columns by header name and round-trip without loss.

Given a schema, Spark resolves CSV columns by position and would silently swap reordered ones. To
avoid this, headers are read first and only files with identical headers are scanned together.

A line break may fall inside a quoted field, so files are not splittable: each is parsed from the
start by a single task, with the same rules regardless of size. Files and part files are read in
parallel, and records from large files are repartitioned before casting.
"""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.errors import SourceRejected
from orderlake.functions import parsing
from orderlake.operators.sizes import split_bytes
from orderlake.schemas import undeclared_columns
from orderlake.sources.files import FileEntry, FileSystemClient
from orderlake.sources.scratch import create_control_df, create_empty_df

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_HEADER_THREADS = 16
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

Header = tuple[str, ...]


@dataclass(frozen=True)
class CsvSource:
    """A single CSV file, or a folder of part files that each have a header."""

    entry: FileEntry
    headers: dict[FileEntry, Header]

    @property
    def columns(self) -> list[str] | None:
        """The column names common to all part files, or None if no file has a header."""
        if not self.headers:
            return None
        return sorted(set.intersection(*map(set, self.headers.values())))


def open_csv(spark: SparkSession, path: str) -> CsvSource:
    """Read the headers at `path`. Raise FileNotFoundError if the path does not exist."""
    fs = FileSystemClient(spark)
    entry = fs.describe(path)
    if entry.is_folder:
        parts = fs.entries(path)
        with ThreadPoolExecutor(_HEADER_THREADS) as pool:
            header_lines = list(pool.map(fs.first_line, [part.path for part in parts]))
    else:
        parts, header_lines = [entry], [fs.first_line(path)]
    headers = {
        part: tuple(next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK)])))
        for part, line in zip(parts, header_lines, strict=True)
        if line is not None
    }
    return CsvSource(entry, headers)


def read_csv_text(
    spark: SparkSession,
    sources: Iterable[CsvSource],
    columns: Sequence[str] | Mapping[str, str],
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read `columns` from `sources` as strings, adding `file_name` and `is_ragged`.

    Empty fields, `null_values` and missing columns become null, and extra columns are dropped.
    `is_ragged` flags records whose field count differs from the header's, as in a truncated file.
    Pass a mapping as `columns` to rename them.
    """
    aliases = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    parts_by_layout = defaultdict(list)
    for source in sources:
        for part, header in source.headers.items():
            parts_by_layout[header, source.entry.is_folder].append(part)
    if not parts_by_layout:
        columns_ddl = ", ".join(f"{name} string" for name in aliases.values())
        return create_control_df(
            spark, [], f"file_name string, {columns_ddl}, is_ragged boolean"
        )
    scans = [
        _scan_fields(spark, parts, header).select(
            _source_file_name(in_folder).alias("file_name"),
            *(
                _field_column(header, name, null_values).alias(alias)
                for name, alias in aliases.items()
            ),
            F.col("malformed").isNotNull().alias("is_ragged"),
        )
        for (header, in_folder), parts in parts_by_layout.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def read_csv(
    spark: SparkSession,
    path: str,
    types: dict[str, str],
    null_values: Sequence[str] = (),
    *,
    keep_others: bool = False,
) -> DataFrame:
    """Read a CSV source and cast it to `types`. An invalid record fails the job that evaluates it.

    With `keep_others`, columns not declared in `types` are appended as strings.
    """
    source = open_csv(spark, path)
    if source.columns is None:
        raise SourceRejected(f"{path} is empty")
    if missing := [name for name in types if name not in source.columns]:
        raise SourceRejected(f"{path} lacks the columns {', '.join(missing)}")
    header_columns = dict.fromkeys(
        name for header in source.headers.values() for name in header
    )
    extra_columns = undeclared_columns(header_columns, types) if keep_others else {}
    aliases = {name: name for name in types}
    aliases |= {name: f"other_{index}" for index, name in enumerate(extra_columns)}
    parsed_df = read_csv_text(spark, [source], aliases, null_values).selectExpr(
        "*",
        *(
            f"{parsing.parse(name, data_type)} AS parsed_{name}"
            for name, data_type in types.items()
        ),
    )
    field_count_error = "if(is_ragged, 'a record does not match its header', NULL)"
    parse_errors = (
        f"if({parsing.is_invalid(name, f'parsed_{name}')}, 'invalid {name}: ' || {name}, NULL)"
        for name in types
    )
    first_column, *remaining_columns = types
    return parsed_df.withColumn(
        "problem", F.expr(f"coalesce({field_count_error}, {', '.join(parse_errors)})")
    ).select(
        F.expr(
            f"if(problem IS NULL, parsed_{first_column}, raise_error(problem)) AS {first_column}"
        ),
        *(F.col(f"parsed_{name}").alias(name) for name in remaining_columns),
        *(
            F.col(aliases[name]).alias(output_name)
            for name, output_name in extra_columns.items()
        ),
    )


def write_partitioned_csv(
    df: DataFrame, folder: str, column: str, *, keep_others: bool = False
) -> None:
    """Write `df` as CSV partitioned by `column`, overwriting any previous export.

    With `keep_others`, dynamic partition overwrite preserves partitions absent from `df`.
    Rebalancing splits skewed partitions across several tasks and files.
    """
    if not keep_others:
        FileSystemClient(df.sparkSession).require_only(folder, f"{column}=*")
    writer = df.hint("rebalance", column).write.options(**CSV_OPTIONS, emptyValue="")
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(column).mode("overwrite").csv(folder)


def truncate_csv_partitions(
    template_df: DataFrame, folder: str, column: str, values: Iterable
) -> None:
    """Truncate the given `write_partitioned_csv` partitions to a header, skipping missing ones."""
    spark = template_df.sparkSession
    for path in (f"{folder}/{column}={value}" for value in values):
        if FileSystemClient(spark).exists(path):
            empty_df = create_empty_df(spark, template_df.drop(column).schema)
            empty_df.write.options(**CSV_OPTIONS).mode("overwrite").csv(path)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a `write_partitioned_csv` export, given the schema of the exported DataFrame."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(folder).select(*schema.names)


def _scan_fields(
    spark: SparkSession, files: Sequence[FileEntry], header: Header
) -> DataFrame:
    """Read files that share `header` into `file_path`, `field_0` to `field_N`, and `malformed`."""
    positional_names = [
        *(f"field_{index}" for index in range(len(header))),
        "malformed",
    ]
    # Spark logs a warning per file unless the schema matches the header, so use the header's
    # names when they are valid and unique.
    schema_names = [*header, "malformed"]
    if len(
        {name.lower() for name in schema_names if re.fullmatch(r"[A-Za-z]\w*", name)}
    ) < len(schema_names):
        schema_names = positional_names
    # Spark treats every path as a glob, so escape wildcard characters.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]
    records_df = (
        spark.read.options(
            **CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord="malformed"
        )
        .schema(StructType([StructField(name, StringType()) for name in schema_names]))
        .csv(paths)
        .select("_metadata.file_path", "*")
        .toDF("file_path", *positional_names)
    )
    num_partitions = sum(math.ceil(file.size / split_bytes(spark)) for file in files)
    if num_partitions > len(files):
        return records_df.repartition(num_partitions, F.monotonically_increasing_id())
    return records_df


def _source_file_name(in_folder: bool) -> Column:
    """Return the base name of a record's source file, or of the parent folder for a part file."""
    path_suffix = F.substring_index("file_path", "/", -2 if in_folder else -1)
    # A plus sign is literal in a URI path, so escape it to stop it being decoded as a space.
    return F.url_decode(
        F.replace(F.substring_index(path_suffix, "/", 1), F.lit("+"), F.lit("%2B"))
    )


def _field_column(header: Header, name: str, null_values: Sequence[str]) -> Column:
    if name not in header:
        return F.lit(None).cast("string")
    raw_value = F.col(f"field_{header.index(name)}")
    return (
        F.when(~raw_value.isin(*null_values), raw_value) if null_values else raw_value
    )
