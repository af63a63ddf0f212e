"""Profile JSON files for what the bronze load does not report: dropped records and unknown fields.

Every function takes one row per file, with the file's text in `content`. Only the objects that the
bronze load reads are considered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tillbook.functions.text import strip_byte_order_mark
from tillbook.operators.gate import is_valid
from tillbook.schema import KEY, RAW_COLUMNS

STRING_LITERAL = r"""(?s)(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""
CORRUPT_VERDICTS = ("broken", "trailing_text")

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_OBJECT_SCHEMA = "map<string, string>"

# Spark returns every JSON value as a string, so "7" and 7 are indistinguishable. Prefixing each
# string literal with this tag before parsing, field names included, preserves the difference.
_STRING_TAG = "s"

# Maps the finer-grained kinds from `_value_kind` to standard JSON types.
_JSON_KINDS = {
    "empty": "string",
    "integer": "number",
    "huge": "number",
    "fraction": "number",
}

# A field is inferred as the first of these types that covers all its value kinds, or else as string.
_KINDS_BY_TYPE = {
    "bigint": ["integer"],
    "decimal": ["integer", "huge"],
    "double": ["integer", "huge", "fraction"],
    "boolean": ["boolean"],
    "struct": ["object"],
    "array": ["array"],
}


def with_verdict(files_df: DataFrame) -> DataFrame:
    """Add each file's `verdict`: the first of these that applies.

    * blank: only whitespace.
    * broken: the first value has a syntax error, is truncated, or is not one or more objects.
    * trailing_text: content follows the first value, and the bronze load ignores it.
    * no_records: an empty array.
    * sound: none of the above.
    """
    return _parse_and_classify(files_df).drop("_objects")


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return the verdict, size, bronze row count and invalid row count for each `file_id`."""
    group_cols = ["file_id", "feed_date", "verdict", "size_bytes"]
    # Unlike the bronze reader, `from_json` wraps an unquoted infinity in quotes. Adding a space after
    # every escaped quote stops real strings from matching that form, and changes no verdict.
    padded_content = F.regexp_replace("content", r'\\(?:"|u0022)', "$0 ")
    sized_df = files_df.withColumn("size_bytes", F.octet_length("content").cast("long"))
    records_df = (
        _parse_and_classify(sized_df.withColumn("content", padded_content))
        .select(*group_cols, F.explode_outer("_objects").alias("record"))
        .withColumns(
            {name: _field_text(F.col("record"), name) for name in (KEY, "amount")}
        )
        .replace('"-Infinity"', "-Infinity", "amount")
    )
    is_bronze_row = F.col("record").isNotNull() | (F.col("verdict") == "broken")
    return records_df.groupBy(*group_cols).agg(
        F.count_if(is_bronze_row).alias("bronze_rows"),
        F.count_if(is_bronze_row & ~is_valid()).alias("error_rows"),
    )


def infer_fields(files_df: DataFrame) -> DataFrame:
    """Infer the type and count the populated values of every top-level field.

    Nulls and empty strings are ignored. Unlike `spark.read.json`, this returns the schema as rows,
    so it handles any number of field names, including names that differ only in case.
    """
    is_populated = ~F.col("kind").isin("null", "empty")
    fields_df = (
        _field_kinds(files_df)
        .filter(F.col("kind") != "absent")
        .groupBy("field_name")
        .agg(
            F.collect_set(F.when(is_populated, F.col("kind"))).alias("kinds"),
            F.sum(F.when(is_populated, F.col("objects")).otherwise(0)).alias(
                "filled_count"
            ),
        )
    )
    type_expr = F.when(F.size("kinds") == 0, "string")
    for type_name, allowed_kinds in _KINDS_BY_TYPE.items():
        type_expr = type_expr.when(
            F.size(F.array_except("kinds", F.lit(allowed_kinds))) == 0, type_name
        )
    inferred_type = type_expr.otherwise("string").alias("inferred_type")
    return fields_df.select("field_name", inferred_type, "filled_count")


def preview_rows(files_df: DataFrame, max_fields: int = 1000) -> DataFrame:
    """Return one row per object and one column per field, using the types from `infer_fields`.

    Columns are sorted by name, and names that differ only in case get trailing underscores. Raises
    ValueError if there are more than `max_fields` fields, as the names are then probably data.
    """
    fields = (
        infer_fields(files_df).orderBy("field_name").limit(max_fields + 1).collect()
    )
    if len(fields) > max_fields:
        raise ValueError(
            f"The files have over {max_fields} fields; `infer_fields` lists them"
        )
    # Fall back to the key column, because a table without columns cannot be stored.
    field_types = {field.field_name: field.inferred_type for field in fields} or {
        KEY: "string"
    }
    raw_values = {name: _field_text(F.col("record"), name) for name in field_types}
    items = _pushdown_barrier(
        _parse_first_value(strip_byte_order_mark(F.col("content")))
    ).alias("items")
    records_df = files_df.select(items).select(
        F.explode(_objects_or_null(F.col("items"))).alias("record")
    )

    nested_fields = [
        name
        for name, type_name in field_types.items()
        if type_name in ("struct", "array")
    ]
    schema_aggs = [
        F.schema_of_variant_agg(F.try_parse_json(raw_values[name]))
        for name in nested_fields
    ]
    nested_schemas = (
        dict(zip(nested_fields, records_df.agg(*schema_aggs).first()))
        if nested_fields
        else {}
    )

    columns: dict[str, Column] = {}
    for name, type_name in field_types.items():
        if name not in nested_schemas:
            value = raw_values[name].try_cast(
                "decimal(38, 0)" if type_name == "decimal" else type_name
            )
        else:
            data_type = _to_storable_type(
                DataType.fromDDL(nested_schemas[name].replace("OBJECT<", "STRUCT<"))
            )
            value = (
                raw_values[name]
                if data_type == StringType()
                else F.from_json(raw_values[name], data_type)
            )
        while not name or name.lower() in columns:
            name += "_"
        columns[name.lower()] = value.alias(name)
    return records_df.select(*columns.values())


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Count objects per feed, field and JSON type, with the feed in which that type first appeared.

    An object missing one of the eight raw fields is counted as `absent` for that field.
    """
    counts_df = (
        _field_kinds(files_df, "feed_date")
        .replace(_JSON_KINDS, subset=["kind"])
        .groupBy("feed_date", "field_name", F.col("kind").alias("json_kind"))
        .agg(F.sum("objects").alias("object_count"))
    )
    field_kind_window = Window.partitionBy("field_name", "json_kind")
    return counts_df.withColumns(
        {
            "in_schema": F.col("field_name").isin(*RAW_COLUMNS),
            "first_feed_date": F.min("feed_date").over(field_kind_window),
        }
    )


def _to_storable_type(data_type: DataType) -> DataType:
    """Recursively replace void, variant, and empty or ambiguously named structs with string."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, StructType) and 0 < len(data_type) == len(
        {*map(str.lower, data_type.names)}
    ):
        return StructType(
            [
                StructField(field.name, _to_storable_type(field.dataType))
                for field in data_type
            ]
        )
    return (
        StringType()
        if data_type.typeName() in ("struct", "variant", "void")
        else data_type
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown, which would recompute it."""
    return F.explode(F.array(value))


def _parse_first_value(text: Column) -> Column:
    """Parse a leading array, or a leading object as a one-element array; null if malformed."""
    single_object = F.when(
        text.rlike(rf"^{_WHITESPACE_PATTERN}\{{"),
        F.array(F.from_json(text, _OBJECT_SCHEMA)),
    )
    return single_object.otherwise(F.from_json(text, f"array<{_OBJECT_SCHEMA}>"))


def _parse_single_value(text: Column, value_type: str) -> Column:
    """Parse the text as `value_type`; null if it does not match or has trailing content."""
    # The parser reaches the sentinel field only if the text is exactly one value. The text cannot
    # forge the sentinel, because it cannot contain its own digest.
    sentinel = F.md5(text)
    wrapped_json = F.concat(
        F.lit('{"text":'), text, F.lit(',"'), sentinel, F.lit('":null}')
    )
    parsed = F.array(F.from_json(wrapped_json, f"map<string, {value_type}>"))
    fully_parsed = F.filter(
        parsed, lambda obj: F.map_keys(obj) == F.array(F.lit("text"), sentinel)
    )
    return F.get(fully_parsed, 0)["text"]


def _objects_or_null(items: Column) -> Column:
    return F.when(F.forall(items, F.isnotnull), items)


def _parse_and_classify(files_df: DataFrame) -> DataFrame:
    """Add `verdict` and `_objects`. A well-formed array, the common case, is parsed only once."""
    text = F.col("_text")
    array = F.col("_array")
    objects = F.col("_objects")
    verdict = (
        F.when(text.rlike(rf"^{_WHITESPACE_PATTERN}\z"), "blank")
        .when(objects.isNull(), "broken")
        .when(
            array.isNull() & _parse_single_value(text, _OBJECT_SCHEMA).isNull(),
            "trailing_text",
        )
        .when(F.size(objects) == 0, "no_records")
        .otherwise("sound")
    )
    return (
        files_df.withColumn("_text", strip_byte_order_mark(F.col("content")))
        .withColumn(
            "_array",
            _pushdown_barrier(_parse_single_value(text, f"array<{_OBJECT_SCHEMA}>")),
        )
        .withColumn(
            "_items", _pushdown_barrier(F.coalesce(array, _parse_first_value(text)))
        )
        .withColumn("_objects", _objects_or_null(F.col("_items")))
        .withColumn("verdict", verdict)
        .drop("_text", "_array", "_items")
    )


def _field_text(record: Column, name: str) -> Column:
    """Return a field's value as a string, using the last occurrence of a duplicate key."""
    position_from_end = F.array_position(F.reverse(F.map_keys(record)), name).cast(
        "int"
    )
    return F.get(F.map_values(record), F.size(record) - position_from_end)


def _value_kind(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value == _STRING_TAG, "empty")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(~value.rlike(r"^-?\d++\z"), "fraction")
        .when(value.try_cast("bigint").isNull(), "huge")
        .otherwise("integer")
    )


def _field_kinds(files_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return partial `objects` counts by `field_name` and `kind`, for the caller to sum.

    Objects are pre-aggregated by schema, so only the few distinct schemas are exploded into
    fields, rather than every object.
    """
    names, kinds = F.col("names"), F.col("kinds")
    text = strip_byte_order_mark(F.col("content"))
    tagged_text = F.regexp_replace(text, STRING_LITERAL, f"$1$3{_STRING_TAG}$2$4")
    schema_counts_df = (
        files_df.select(*group_cols, _pushdown_barrier(tagged_text).alias("text"))
        .select(
            *group_cols,
            _pushdown_barrier(_parse_first_value(F.col("text"))).alias("items"),
        )
        .select(
            *group_cols, F.explode(_objects_or_null(F.col("items"))).alias("record")
        )
        .groupBy(
            *group_cols,
            F.map_keys("record").alias("names"),
            F.transform(F.map_values("record"), _value_kind).alias("kinds"),
        )
        .agg(F.count("*").alias("objects"))
        .withColumn("names", F.transform(names, lambda name: F.substr(name, F.lit(2))))
    )
    field_name = F.explode(F.array_union(names, F.lit(list(RAW_COLUMNS))))
    # If an object has duplicate keys, use the last occurrence.
    position_from_end = F.array_position(F.reverse(names), F.col("field_name")).cast(
        "int"
    )
    kind = F.coalesce(F.get(F.reverse(kinds), position_from_end - 1), F.lit("absent"))
    return schema_counts_df.withColumn("field_name", field_name).select(
        *group_cols, "field_name", kind.alias("kind"), "objects"
    )
