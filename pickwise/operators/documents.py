"""JSON parsing that rejects invalid syntax but tolerates type mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    StructType,
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unparsed')"
)


def with_parsed_document(
    df: DataFrame, json_column: str, schema: StructType
) -> DataFrame:
    """Add `document`: `json_column` parsed with `schema`, or null unless it is exactly one JSON object.

    A value of the wrong type becomes null without affecting other values. `from_json` alone guarantees neither:
    it ignores trailing text and can null out a whole array because of one mismatched element. The input is
    therefore parsed as the middle element of an array, between two sentinels that contain its hash. An input
    cannot contain its own hash, so both sentinels stay in position only if it is a single complete value.

    The rare record that `from_json` reports as corrupt is reparsed as a VARIANT and cast value by value. Both
    parsers keep the last value of a duplicate key. For the VARIANT fallback, this function enables
    `spark.sql.variant.allowDuplicateKeys` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = StructType().add(
        "values", ArrayType(StructType([*schema]).add("_seal", LongType()))
    )
    sentinel_sql = """'{"_seal":', text_hash, '}'"""
    wrapped_sql = f"""concat('{{"values":[', {sentinel_sql}, ',', `{json_column}`, ',', {sentinel_sql}, ']}}')"""
    envelope_ddl = (
        f"values {envelope['values'].dataType.simpleString()}, unparsed string"
    )
    fallback_sql = f"transform(array(try_parse_json({wrapped_sql})), root -> {cast_variant_sql('root', envelope)})[0]"
    has_valid_sentinels = "size(parsed) = 3 AND parsed[0]._seal = text_hash AND parsed[2]._seal = text_hash"
    # The generator blocks predicate pushdown, so downstream filters cannot cause a record to be parsed again.
    return (
        df.selectExpr("*", f"xxhash64(`{json_column}`) AS text_hash")
        .selectExpr(
            "*",
            f"from_json({wrapped_sql}, '{envelope_ddl}', {_STRICT_JSON_OPTIONS}) AS quick",
        )
        .selectExpr(
            "*",
            f"explode(array(if(quick.unparsed IS NULL, quick.values, {fallback_sql}.values))) AS parsed",
        )
        .selectExpr("*", f"if({has_valid_sentinels}, parsed[1], NULL) AS document")
        .drop("text_hash", "quick", "parsed")
    )


def cast_variant_sql(variant_sql: str, data_type: DataType, path: str = "$") -> str:
    """Build SQL that casts a VARIANT to `data_type`, with null for each value whose JSON type does not match."""

    def variant_get_sql(type_name: str) -> str:
        return f"try_variant_get({variant_sql}, '{path}', '{type_name}')"

    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{field.name}', {cast_variant_sql(variant_sql, field.dataType, f'{path}.{field.name}')}"
            for field in data_type
        )
        return f"if({variant_get_sql('map<string, variant>')} IS NULL, NULL, named_struct({fields_sql}))"
    if isinstance(data_type, ArrayType):
        return f"transform({variant_get_sql('array<variant>')}, item -> {cast_variant_sql('item', data_type.elementType)})"
    value_sql = variant_get_sql(data_type.simpleString())
    if isinstance(data_type, BooleanType | IntegralType):
        json_type = "BOOLEAN" if isinstance(data_type, BooleanType) else "BIGINT"
        return f"if(schema_of_variant({variant_get_sql('variant')}) = '{json_type}', {value_sql}, NULL)"
    return value_sql
