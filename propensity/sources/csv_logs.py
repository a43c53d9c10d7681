"""Raw logs as CSV files with a header, read and written without loss.

Every record is read as texts first, so none can stop a job.  A record that lacks fields, has too many, or holds something
else than a whole number where one belongs is marked as damaged and keeps its texts; the jobs set it aside with them.
A null is an empty field without quotes, or the word an exporter writes for it; an empty text is a pair of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from propensity.schema import CSV_HEADER_NAMES

#: Records in one file that ``write_csv_log`` makes: files with line breaks inside texts are read by one task each.
FILE_RECORDS = 1_000_000

_RECORD = "_record"
# Stands for null while a file is read, where no word does.
_NO_TEXT = "\x01null\x02"
_KEEP_SPACE = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A comma and the field after it: in quotes, where a quote is written twice, or up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def export_columns(log: DataFrame) -> list[Column]:
    """The columns of a raw log under the names, and in the order, of a CSV export."""
    return [log[column].alias(header) for header, column in CSV_HEADER_NAMES.items() if column in log.columns]


def csv_record(*columns: Column | str) -> Column:
    """One CSV record as text."""
    return F.to_csv(F.struct(*columns), _KEEP_SPACE)


def write_csv_log(log: DataFrame, path: str) -> None:
    """Write a raw log as gzipped CSV; read it with ``null_text=None`` and nothing has changed."""
    log.select(*export_columns(log)).write.options(
        header=True, maxRecordsPerFile=FILE_RECORDS, compression="gzip", **_KEEP_SPACE).csv(path)


def record_fields(record: Column, null_text: str | None) -> Column:
    """The field texts of one CSV record, however many it has."""

    def text(field: Column) -> Column:
        inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        found = F.when(quoted, inside).when(field != "", field)
        return found if null_text is None else F.nullif(found, F.lit(null_text))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), text)


def _whole_number(text: Column, kind: str) -> Column:
    """A number without fraction, also if written as ``3.0``; null for any other text."""
    return F.when(text.rlike(r"^[+-]?[0-9]+([.]0*)?$"), F.regexp_replace(text, "[.].*", "").try_cast(kind))


def read_csv_log(spark: SparkSession, path: str, schema: StructType, null_text: str | None = "null",
                 line_breaks: bool = True) -> DataFrame:
    """A raw log in its declared schema, plus ``fields`` (each record's texts as they came) and ``damaged``.

    Columns are found by their header names.  ``null_text`` is the word that stands for null beside an empty field.
    With ``line_breaks=False`` texts are taken to hold none, and large files are split among tasks.
    """
    headers = spark.read.options(header=True, **_KEEP_SPACE).csv(path).columns
    names = [CSV_HEADER_NAMES.get(h, h) for h in headers]
    if missing := [f.name for f in schema.fields if f.name not in names]:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    texts = [f"_{i}" for i in range(len(names))]
    raw = spark.read.schema(", ".join(f"{t} string" for t in [*texts, _RECORD])).options(
        header=True, multiLine=line_breaks, nullValue=_NO_TEXT if null_text is None else null_text, mode="PERMISSIVE",
        columnNameOfCorruptRecord=_RECORD, columnPruning=False, **_KEEP_SPACE).csv(path)
    columns, damaged = [], F.col(_RECORD).isNotNull()
    for field in schema.fields:
        text = F.col(texts[names.index(field.name)])
        if field.dataType.typeName() in ("long", "integer"):
            number = _whole_number(text, field.dataType.simpleString())
            damaged = damaged | (F.coalesce(text, F.lit("")) != "") & number.isNull()
            text = number
        columns.append(text.alias(field.name))
    fields = F.when(F.col(_RECORD).isNull(), F.array(*texts)).otherwise(record_fields(F.col(_RECORD), null_text))
    return raw.select(*columns, fields.alias("fields"), damaged.alias("damaged"))
