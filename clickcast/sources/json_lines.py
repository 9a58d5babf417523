"""Impression records delivered as JSON Lines text.

A line is classified in the JVM, without Python:

* blank    only JSON whitespace; it gives no record
* object   exactly one JSON object, with blanks around it allowed and
           single-quoted names and strings accepted
* corrupt  anything else: broken or truncated text, a trailing comma, two
           values on one line, a bare ``null``, an array, a string, ...

"Exactly one object" is tested by parsing the line as the first of two elements
of a JSON array, the second being a marker. Two objects on a line then give
invalid JSON or more elements, and text after a closing bracket hides the marker;
a plain parse of the line would silently cut all these to the first object.

Objects are then written as text files, from which Spark's JSON reader takes the
declared 15 fields, or whatever fields it infers. Unlike a parse of a column, it
keeps a number in a text field as it was written (``1.50``, ``1e3``). Each field's
JSON kind is checked as well, since the text fields accept only strings and
numbers and the bid floor only numbers. Of a repeated key, the last value counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.schema import IMPRESSION_SCHEMA
from clickcast.sources import storage

CORRUPT = "_corrupt_record"
_BLANK = r"^[ \t\r\n]*$"
_OPENS_OBJECT = r"^[ \t\r\n]*\{"
_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
_LAST = "the line ends here"

# JSON kinds reported for a value, from the variant type Spark parses it into.
KINDS = ("string", "integer", "decimal", "boolean", "null", "array", "object")


def _wrapped(line: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',"{_LAST}"]')), "array<variant>", _JSON_OPTIONS)


def is_blank(line: Column) -> Column:
    """True for a missing line or one holding only JSON whitespace."""
    return line.isNull() | line.rlike(_BLANK)


def classify(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_kind`` ('blank', 'object' or 'corrupt') and ``_value`` (the object, as a variant).

    The wrapped parse is computed once in a single projection. Filter blank
    lines out with ``is_blank`` on the raw text rather than on ``_kind``: a
    filter on a derived column is pushed below the projection by repeating its
    expression, which would parse every line twice.
    """
    # else an object with a repeated key would count as broken
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.col("_parsed")
    ends = F.variant_get(F.get(parsed, 1), "$", "string") == F.lit(_LAST)
    is_object = (F.size(parsed) == F.lit(2)) & ends & F.col(line).rlike(_OPENS_OBJECT)
    kind = (
        F.when(is_blank(F.col(line)), F.lit("blank"))
        .when(F.coalesce(is_object, F.lit(False)), F.lit("object"))
        .otherwise(F.lit("corrupt"))
    )
    value = F.when(F.coalesce(is_object, F.lit(False)), F.get(parsed, 0))
    return (
        lines.withColumn("_parsed", _wrapped(F.col(line)))
        .select("*", kind.alias("_kind"), value.alias("_value"))
        .drop("_parsed")
    )


def kind_of_type(schema: Column) -> Column:
    """JSON kind from the variant type name of a value (see ``schema_of_variant``).

    Integers are numbers written without fraction or exponent. A decimal whose
    fraction is zero (``1.0``) parses to a scale-0 decimal of at most 18
    digits, which no integer of that size does, so it still counts as decimal.
    """
    small_scale0 = schema.rlike(r"^DECIMAL\(([1-9]|1[0-8]),0\)$")
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") & ~small_scale0 & schema.endswith(",0)"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lower(schema))
    )


# Variant type names (from ``schema_of_variant``) a field accepts. VOID is
# JSON null. Spark's own parser already rejects every other kind for the long,
# boolean and array fields; it is lenient only for text fields (which take any
# value as its JSON text) and for doubles (which take the strings NaN and
# Infinity), so only those are checked, and only for values that could be one
# of those leniencies.
_NUMBER_TYPES = r"TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT"


def _kind_check(obj: Column, field: T.StructField, value: Column) -> Column | None:
    """True unless the field's JSON kind is one the declared type must refuse."""
    t = field.dataType
    if isinstance(t, T.StringType):
        allowed = rf"^(STRING|VOID|{_NUMBER_TYPES})$"
        suspicious = value.isin("true", "false") | value.startswith("{") | value.startswith("[")
    elif isinstance(t, T.DoubleType):
        allowed = rf"^(VOID|{_NUMBER_TYPES})$"
        suspicious = F.isnan(value) | value.isin(float("inf"), float("-inf"))
    else:
        return None
    kind = F.schema_of_variant(F.variant_get(obj, f"$.{field.name}", "variant"))
    return F.when(F.coalesce(suspicious, F.lit(False)), F.coalesce(kind.rlike(allowed), F.lit(True))).otherwise(
        F.lit(True)
    )


def _write_records(classified: DataFrame, line: str, record: Column, start: Column) -> str:
    """Write a JSON text file with an object for each line: ``start`` and, if the line is an object, ``record``."""
    folder = storage.scratch_dir(classified.sparkSession, "json-lines")
    # a line break between an object's parts would end the record's line
    text = F.when(F.col("_kind") == F.lit("object"), F.concat(F.lit(',"record":'), F.translate(record, "\r\n", "  ")))
    classified.select(F.concat(start, F.coalesce(text, F.lit("")), F.lit("}")).alias("value")).write.text(folder)
    return folder


def parse_typed(lines: DataFrame, line: str = "line", schema: T.StructType = IMPRESSION_SCHEMA) -> DataFrame:
    """Type every non-blank line with the declared schema.

    Keeps the input columns and adds the declared fields, ``_corrupt_record``
    (the line's text when it does not fit, else NULL) and ``_fits``. A line
    that does not fit has NULL in every declared field. Blank lines are dropped.
    """
    spark = lines.sparkSession
    classified = classify(lines.filter(~is_blank(F.col(line))), line)
    row = F.concat(F.lit('{"row":'), F.to_json(F.struct(*lines.columns)))
    folder = _write_records(classified, line, F.col(line), row)
    fields = [("row", lines.schema), ("record", schema), (CORRUPT, T.StringType())]
    read = spark.read.options(**_JSON_OPTIONS, columnNameOfCorruptRecord=CORRUPT).schema(
        T.StructType([T.StructField(*f) for f in fields])
    ).json(folder)
    fits = F.col("record").isNotNull() & F.col(CORRUPT).isNull()
    value = F.get(_wrapped(F.col(f"row.{line}")), 0)
    for f in schema.fields:
        check = _kind_check(value, f, F.col("record").getField(f.name))
        if check is not None:
            fits = fits & check
    typed = read.select("row.*", "record", F.coalesce(fits, F.lit(False)).alias("_fits"))
    fields = [F.when(F.col("_fits"), F.col("record").getField(f.name)).alias(f.name) for f in schema.fields]
    return typed.select(
        *lines.columns,
        *fields,
        F.when(~F.col("_fits"), F.col(line)).alias(CORRUPT),
        F.col("_fits"),
    )


def scan_typed(lines: DataFrame, line: str = "line") -> DataFrame:
    """The declared 15 fields and ``_corrupt_record``, one row per non-blank line."""
    names = [f.name for f in IMPRESSION_SCHEMA.fields]
    return parse_typed(lines, line).select(*names, CORRUPT)


@dataclass
class IngestReport:
    valid: int
    quarantined: int
    blank: int

    @property
    def total(self) -> int:
        return self.valid + self.quarantined + self.blank


def ingest(
    lines: DataFrame,
    typed_path: str,
    quarantine_path: str,
    keys: Iterable[str] = ("source", "line_no"),
    line: str = "line",
    report_path: str | None = None,
) -> IngestReport:
    """Write typed rows and quarantined lines as two Parquet tables; count valid, quarantined, blank.

    Typed rows carry ``keys`` and the 15 declared fields; quarantined lines
    carry ``keys`` and the line's text. The lines are parsed once, into a
    table in the shared folder from which both are written. With ``report_path``
    the three counts are also written there as a one-row table.
    """
    keys = list(keys)
    names = [f.name for f in IMPRESSION_SCHEMA.fields]
    # the text of a line that fits is no longer needed
    text = F.when(~F.col("_fits"), F.col(line)).alias(line)
    parsed = storage.materialize(parse_typed(lines.select(*keys, line), line).select(*keys, *names, text, "_fits"), "parsed-lines")
    parsed.filter(F.col("_fits")).select(*keys, *names).write.parquet(typed_path)
    parsed.filter(~F.col("_fits")).select(*keys, F.col(line)).write.parquet(quarantine_path)
    counts = parsed.agg(F.count_if("_fits").alias("valid"), F.count_if(~F.col("_fits")).alias("bad")).first()
    report = IngestReport(counts["valid"], counts["bad"], lines.filter(is_blank(F.col(line))).count())
    if report_path is not None:
        lines.sparkSession.createDataFrame(
            [(report.valid, report.quarantined, report.blank)],
            "valid bigint, quarantined bigint, blank bigint",
        ).coalesce(1).write.parquet(report_path)
    return report


def infer_and_scan(spark: SparkSession, lines: DataFrame, line: str = "line") -> DataFrame:
    """Read JSON lines with no schema given, inferring every field's type from all lines.

    Columns: ``_corrupt_record``, then one per key seen, in ascending name order.
    Corrupt lines have NULL fields and their text in ``_corrupt_record``. Lists
    stay lists if they hold whole numbers only; others become their JSON text.
    An object with a repeated key has its numbers in their standard spelling.
    """
    classified = classify(lines.select(line).filter(~is_blank(F.col(line))), line)
    keys = F.json_object_keys(line)
    repeated = F.coalesce(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(False))
    record = F.when(repeated, F.to_json("_value")).otherwise(F.col(line))
    text = F.when(F.col("_kind") == F.lit("corrupt"), F.col(line))
    folder = _write_records(classified, line, record, F.concat(F.lit('{"text":'), F.to_json(F.array(text))))
    inferred = spark.read.options(**_JSON_OPTIONS).json(folder).schema
    fields = inferred["record"].dataType.fields if "record" in inferred.names else []
    lists = T.ArrayType(T.LongType())
    fields = [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) and f.dataType != lists else f.dataType)
        for f in sorted(fields, key=lambda f: f.name)
    ]
    schema = T.StructType([T.StructField("text", T.ArrayType(T.StringType())), T.StructField("record", T.StructType(fields))])
    read = spark.read.options(**_JSON_OPTIONS).schema(schema).json(folder)
    return read.select(F.get("text", 0).alias(CORRUPT), *[F.col("record").getField(f.name).alias(f.name) for f in fields])


def field_kinds(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per top-level key and JSON kind: in how many object lines the key holds that kind."""
    # Non-object lines have a NULL value, which explodes to nothing.
    objects = classify(lines.select(line).filter(~is_blank(F.col(line))), line)
    entries = objects.select(F.explode(F.variant_get(F.col("_value"), "$", "map<string,variant>")))
    typed = entries.select(F.col("key").alias("field"), F.schema_of_variant(F.col("value")).alias("_t"))
    return (
        typed.select("field", kind_of_type(F.col("_t")).alias("kind"))
        .groupBy("field", "kind")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
