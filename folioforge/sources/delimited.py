"""Pipe-delimited export files: scanning, conforming and writing.

The files are unquoted: fields are separated by '|', a field of exactly
``\\N`` is null, an empty field is the empty string, and there is no other
escape.  Lines end in CRLF or LF.  Spark's CSV reader turns empty fields into
nulls, so the files are read as text and split with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioforge.sources.tables import TableSpec

NULL_TEXT = "\\N"
HEADER_PREFIXES = ("users_", "portfolio_")


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Split on every '|' keeping empty fields; ``\\N`` becomes null."""
    parts = F.split(text, r"\|", -1)
    return F.transform(parts, lambda x: F.when(x != F.lit(NULL_TEXT), x))


def scan_lines(lines: DataFrame, header_prefixes: Sequence[str] = HEADER_PREFIXES) -> DataFrame:
    """Data lines of export files as ``file_name, line_no, fields``.

    Input rows are ``file_name, line_no, line``.  Line 1 of files whose name
    starts with a header prefix is dropped, as are lines that are empty once
    one trailing CR is removed.
    """
    text = strip_cr(F.col("line"))
    is_header = (F.col("line_no") == 1) & F.lit(False)
    for prefix in header_prefixes:
        is_header = is_header | ((F.col("line_no") == 1) & F.col("file_name").startswith(prefix))
    return (lines.where(~is_header & (text != ""))
            .select("file_name", "line_no", split_fields(text).alias("fields")))


def of_kind(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix))


@dataclass(frozen=True)
class Field:
    name: str
    width: int | None = None       # text cut to this many characters
    kind: str = "text"             # "text", "balance", "time" or a decimal type


def layout_of(spec: TableSpec) -> tuple[Field, ...]:
    """The fields of a file that holds a declared table's columns in their order."""
    kinds = {"string": "text", "timestamp_ntz": "time"}
    return tuple(Field(c.name, c.width, kinds.get(c.dtype.simpleString(), c.dtype.simpleString())) for c in spec.columns)


# Field layouts of the three export files.
USER_FIELDS = (Field("uuid", 36), Field("first_name", 50), Field("last_name", 50),
               Field("email_address", 50))
PORTFOLIO_FIELDS = (Field("uuid", 36), Field("user_id", 36), Field("name", 140),
                    Field("balance", kind="balance"))
ASSET_FIELDS = (Field("uuid", 36), Field("symbol", 10), Field("name", 50))

_DECIMAL_TEXT = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"


def parse_decimal(raw: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale`` places.

    Null when the text is not ``[sign]digits[.digits]`` or when the rounded
    value does not fit.  Half-up rounding depends only on the first decimal
    that goes, so the fraction is cut behind it before the exact decimal cast.
    """
    ok = raw.rlike(_DECIMAL_TEXT)
    sign = F.regexp_extract(raw, _DECIMAL_TEXT, 1)
    whole = F.regexp_replace(F.regexp_extract(raw, _DECIMAL_TEXT, 2), "^0+(?=[0-9])", "")
    frac = F.rpad(F.substring(F.regexp_extract(raw, _DECIMAL_TEXT, 3), 1, scale + 1), scale + 1, "0")
    num = F.concat(sign, whole, F.lit("."), frac).try_cast(f"decimal(38,{scale + 1})")
    rounded = F.round(num, scale)
    return F.when(ok & (F.abs(rounded) < 10 ** (precision - scale)), rounded.cast(f"decimal({precision},{scale})"))


def parse_balance(raw: Column) -> Column:
    """A balance as DECIMAL(10,2), see ``parse_decimal``."""
    return parse_decimal(raw, 10, 2)


def parse_time(raw: Column) -> Column:
    """A time written as ``yyyy-MM-dd HH:mm:ss``; null when it is written otherwise or does not exist."""
    return F.when(raw.rlike(r"^[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}\z"), raw.try_cast("timestamp_ntz"))


def conform_fields(scanned: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Bind fields by position and convert them to the declared types.

    Adds one column per field and ``issues``: an array of
    ``(column_name, code)`` for every truncated text, unparsable number or
    time, missing or extra field.  Characters are counted as code points.
    """
    n = F.size("fields")
    cols, issues = [], []
    for i, f in enumerate(layout):
        raw = F.get(F.col("fields"), i)
        if f.kind != "text":
            if f.kind == "time":
                value = parse_time(raw)
            elif f.kind == "balance":
                value = parse_balance(raw)
            else:
                kind = T.DataType.fromDDL(f.kind)
                value = parse_decimal(raw, kind.precision, kind.scale)
            issues.append(F.when(raw.isNotNull() & value.isNull(),
                                 F.struct(F.lit(f.name).alias("column_name"),
                                          F.lit("bad_time" if f.kind == "time" else "bad_number").alias("code"))))
        else:
            value = F.substring(raw, 1, f.width) if f.width else raw
            if f.width:
                issues.append(F.when(F.length(raw) > f.width,
                                     F.struct(F.lit(f.name).alias("column_name"),
                                              F.lit("truncated").alias("code"))))
        cols.append(value.alias(f.name))
    none = F.lit(None).cast("string")
    issues.append(F.when(n < len(layout), F.struct(none.alias("column_name"),
                                                   F.lit("too_few_fields").alias("code"))))
    issues.append(F.when(n > len(layout), F.struct(none.alias("column_name"),
                                                   F.lit("too_many_fields").alias("code"))))
    found = F.filter(F.array(*issues), lambda x: x.isNotNull())
    return scanned.select("file_name", "line_no", *cols, found.alias("issues"))


def needs_quoting(*cols: str) -> Column:
    """True when any of the columns holds '|', CR or LF."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c).rlike("[|\r\n]"), F.lit(False))
    return cond


def join_fields(*cols: str) -> Column:
    """Fields joined by '|', null written as an empty field."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_named_files(spark: SparkSession, lines: DataFrame, out: str, line_sep: str = "\r\n") -> list[str]:
    """Write ``file_name, line_no, line`` rows as one text file per file name.

    Each file's rows go to one task (hash-partitioned by file name) and are
    sorted by line number; the part files are then renamed to their file
    names under ``out``.  Only the staging folder this call created is removed.
    """
    staging = f"{out}/_staging"
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name")
     .option("lineSep", line_sep).text(staging))
    fs, root, jvm = _hadoop_fs(spark, staging)
    written = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("file_name="):
            continue
        target_name = jvm.java.net.URLDecoder.decode(name[len("file_name="):], "UTF-8")
        parts = [s.getPath() for s in fs.listStatus(status.getPath())
                 if s.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(f"{out}/{target_name}")
        if len(parts) == 1:
            fs.rename(parts[0], target)
        else:
            jvm.org.apache.hadoop.fs.FileUtil.copy(
                fs, status.getPath(), fs, target, False, spark.sparkContext._jsc.hadoopConfiguration())
        written.append(f"{out}/{target_name}")
    fs.delete(root, True)
    return written


def write_in_order(lines: DataFrame, group: str, order: str, out: str, line_sep: str = "\r\n") -> None:
    """Write ``line`` as text files below ``<out>/<group>=<value>/``, a new folder.

    A group's lines may take several files; read by name, these keep ``order``.  Rows are
    cut into ranges over group and order, so a group with most lines is written by many tasks.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.select(group, order, "line").repartitionByRange(tasks, group, order).sortWithinPartitions(group, order)
     .select(group, "line").write.partitionBy(group).option("lineSep", line_sep).text(out))


def write_delimited(df: DataFrame, folder: str, prefix: str, run_date: str,
                    header: bool = True, line_sep: str = "\r\n") -> str:
    """Write ``df`` as unquoted pipe-delimited ``<prefix>_<run_date>.csv``.

    Fails before writing when a value holds '|', CR or LF.  The output is a
    folder of part files written in parallel: ``part-00000`` holds only the
    header line, so reading the parts in name order gives the header first.
    Returns the output path.
    """
    cols = df.columns
    if df.where(needs_quoting(*cols)).limit(1).count() > 0:
        raise ValueError(f"values of {prefix} need quoting; unquoted output would be ambiguous")
    path = f"{folder}/{prefix}_{run_date}.csv"
    spark = df.sparkSession
    body = df.select(join_fields(*cols).alias("value"))
    if header:
        head = spark.createDataFrame([("|".join(cols),)], "value string").coalesce(1)
        body = head.unionByName(body)
    body.write.option("lineSep", line_sep).text(path)
    return path


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str],
                   header: bool = False) -> DataFrame:
    """Read pipe-delimited text files into string columns bound by position.

    CRLF and LF endings are both accepted; with ``header`` the header line
    (the column names joined by '|') is dropped from each file.
    """
    text = spark.read.text(path).select(strip_cr(F.col("value")).alias("value"))
    if header:
        text = text.where(F.col("value") != "|".join(columns))
    text = text.where(F.col("value") != "")
    fields = split_fields(F.col("value"))
    return text.select(*[F.get(fields, i).alias(c) for i, c in enumerate(columns)])
