"""Normalising raw source CSV records into typed event rows.

The source arrives as one row per physical CSV record (``file_name``,
``record_no`` with 0 for the header, ``record``). Files differ in header
spelling, column order and width, so every step works per file:

* records are split into cells at commas outside double quotes, quotes removed;
* each file's header becomes safe, unique, lower-case column names;
* data cells are aligned to their file's header by position (short records
  padded with NULL, surplus cells dropped) through a join with the header
  table, which has one row per file;
* cells are stripped, missing-value tokens become NULL, and each column of each
  file gets one inferred type.

A record stays one row (with arrays of names and cells) until a long format is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.casts import strip_spaces

# A UTF-8 byte-order mark at the start of a header record.
BYTE_ORDER_MARK = "^\ufeff"

# A comma and the cell behind it: in quotes, or up to the next comma.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Cell texts that mean "missing", compared after stripping and lower-casing.
NULL_TOKENS = ("", "null", "none", "nan", "na", "n/a")

# Namespace and prefix of the pseudonymous patient id: 'P-' plus the first 12
# hex digits of SHA-256 over '<namespace>:<row number>'.
PATIENT_ID_NAMESPACE = "hospital_clinical_deterioration"
PATIENT_ID_PREFIX = "P-"
PATIENT_ID_HEX_DIGITS = 12


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(cell)


def split_cells(record: Column) -> Column:
    """RFC 4180 cells of one record, unquoted; doubled quotes read as one.

    Every cell follows a comma once one is put in front, and is either quoted or
    free of commas, so one pass over the record finds them all.
    """
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), F.lit(1))
    return F.transform(cells, _unquote)


def sanitize_name(raw: Column) -> Column:
    """Safe lower-case column name.

    Trim, lower-case, turn each run of characters outside ``a-z0-9_`` into
    ``_``, collapse and strip ``_``; an empty result is ``column`` and a
    leading digit gets ``col_``. NULL becomes ``unknown_column``.
    """
    x = F.lower(strip_spaces(raw))
    x = F.regexp_replace(x, "[^a-z0-9_]+", "_")
    x = F.regexp_replace(x, "_+", "_")
    x = F.regexp_replace(x, "^_+|_+$", "")
    x = F.when(x == "", F.lit("column")).otherwise(x)
    x = F.when(x.rlike("^[0-9]"), F.concat(F.lit("col_"), x)).otherwise(x)
    return F.when(raw.isNull(), F.lit("unknown_column")).otherwise(x)


def headers(records: DataFrame) -> DataFrame:
    """One row per file and header position: raw and unique sanitized names.

    The header is record 0 with a leading byte-order mark removed. Within a
    file, the first use of a name keeps it and the k-th use becomes
    ``name_k``. The window partitions by (file, name), so it never holds more
    than one header's worth of rows.
    """
    head = records.filter(F.col("record_no") == 0).select(
        "file_name", split_cells(F.regexp_replace("record", BYTE_ORDER_MARK, "")).alias("_raw"))
    cells = head.select("file_name", F.posexplode("_raw").alias("_pos", "raw_name")).select(
        "file_name", (F.col("_pos") + 1).alias("position"), "raw_name",
        sanitize_name(F.col("raw_name")).alias("_base"))
    nth = F.row_number().over(Window.partitionBy("file_name", "_base").orderBy("position"))
    return cells.withColumn("_k", nth).select(
        "file_name", "position", "raw_name",
        F.when(F.col("_k") == 1, F.col("_base"))
        .otherwise(F.concat_ws("_", F.col("_base"), F.col("_k").cast("string"))).alias("column_name"))


def header_arrays(header_rows: DataFrame) -> DataFrame:
    """One row per file: its column names in position order."""
    return header_rows.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_h")
    ).select("file_name", F.col("_h.column_name").alias("column_names"))


def aligned_records(records: DataFrame, header_rows: DataFrame | None = None) -> DataFrame:
    """Data records with their file's column names and cells aligned to them.

    One row per data record (``record_no >= 1``): ``file_name``, ``record_no``,
    ``column_names`` and ``cells`` of the same length - padded with NULL when
    the record is short, surplus cells dropped.
    """
    header_rows = header_rows if header_rows is not None else headers(records)
    data = records.filter(F.col("record_no") >= 1).select(
        "file_name", "record_no", split_cells(F.col("record")).alias("_cells"))
    joined = data.join(header_arrays(header_rows), "file_name")
    cells = F.transform(F.col("column_names"), lambda _, i: F.try_element_at(F.col("_cells"), i + 1))
    return joined.select("file_name", "record_no", "column_names", cells.alias("cells"))


def record_cells(aligned: DataFrame) -> DataFrame:
    """Long format: one row per data record and header position."""
    zipped = F.arrays_zip(F.col("column_names").alias("column_name"), F.col("cells").alias("cell"))
    return aligned.select("file_name", "record_no", F.posexplode(zipped).alias("_pos", "_z")).select(
        "file_name", "record_no", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_z.column_name").alias("column_name"), F.col("_z.cell").alias("cell"))


def clean_value(cell: Column, tokens=NULL_TOKENS) -> Column:
    """Stripped cell text; NULL for a NULL cell or a missing-value token (any case)."""
    stripped = strip_spaces(cell)
    return F.when(cell.isNull() | F.lower(stripped).isin(list(tokens)), F.lit(None).cast("string")).otherwise(stripped)


def value_kind(value: Column) -> Column:
    """'boolean', 'integer', 'decimal' or 'text' for a cleaned non-NULL value."""
    return (F.when(F.lower(value).isin("true", "false"), F.lit("boolean"))
            .when(value.rlike(r"^-?[0-9]+$"), F.lit("integer"))
            .when(value.rlike(r"^-?[0-9]+\.[0-9]+$"), F.lit("decimal"))
            .otherwise(F.lit("text")))


def infer_column_types(values: DataFrame, keys=("file_name", "column_name")) -> DataFrame:
    """One type per column: boolean, bigint, double or string, with value counts.

    ``values`` has one row per cell with a cleaned ``value``. A column is
    boolean if every non-NULL value is, bigint if every one is an integer,
    double if every one is an integer or decimal, else string (also when it
    has no values).
    """
    kind = value_kind(F.col("value"))
    nonnull = F.col("value").isNotNull()
    agg = values.groupBy(*keys).agg(
        F.count_if(nonnull).alias("non_null_values"),
        F.count_if(~nonnull).alias("null_values"),
        F.count_if(nonnull & (kind == "boolean")).alias("_b"),
        F.count_if(nonnull & (kind == "integer")).alias("_i"),
        F.count_if(nonnull & (kind == "decimal")).alias("_d"))
    n = F.col("non_null_values")
    inferred = (F.when(n == 0, F.lit("string"))
                .when(F.col("_b") == n, F.lit("boolean"))
                .when(F.col("_i") == n, F.lit("bigint"))
                .when(F.col("_i") + F.col("_d") == n, F.lit("double"))
                .otherwise(F.lit("string")))
    return agg.select(*keys, inferred.alias("inferred_type"),
                      F.col("non_null_values").cast("bigint"), F.col("null_values").cast("bigint"))


def patient_surrogate_key(row_number: Column, namespace: str = PATIENT_ID_NAMESPACE,
                          prefix: str = PATIENT_ID_PREFIX, digits: int = PATIENT_ID_HEX_DIGITS) -> Column:
    """Stable pseudonymous id: prefix plus leading SHA-256 hex digits of 'namespace:row'."""
    digest = F.sha2(F.concat(F.lit(f"{namespace}:"), row_number.cast("string")), 256)
    return F.concat(F.lit(prefix), F.substring(digest, 1, digits))


def lookup(column_names: Column, cells: Column, name: str) -> Column:
    """The cell of column ``name`` in a record's aligned cells, NULL if the file lacks it."""
    pos = F.array_position(column_names, F.lit(name))
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))
