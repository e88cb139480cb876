"""Validate JSON messages against a declared layout and parse them into typed rows.

``from_json`` ignores trailing text and coerces any value to a string, so messages are parsed as variants, which
preserve the JSON type of each field.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from pacetally.functions.fields import with_pushdown_barrier, parse_date
from pacetally.operators.csv_rows import CsvLayout

LOADED = "loaded"
# RFC 8259 allows duplicate keys. With this setting the last value is used; without it the message fails to parse.
ALLOW_DUPLICATE_KEYS_CONFIG = {"spark.sql.variant.allowDuplicateKeys": True}


def validate_json(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate the message in the binary ``value`` column, adding ``outcome`` and the layout's columns.

    The layout's columns are null unless the outcome is ``loaded``. The outcome is ``bad_json`` if the message is not
    strict UTF-8 JSON. It is ``bad_value`` unless the message is an object with a key for every header name, each
    holding null or a value of its column's type: a 64-bit integer without a fraction or exponent, a string, or, for
    dates, an empty string or a valid ``yyyy-MM-dd`` string. Extra keys are ignored.
    """
    values, checks = {}, []
    for heading, (name, sql_type) in zip(
        layout.headings, layout.types.items(), strict=True
    ):
        path = f'$["{heading}"]'
        json_type = "bigint" if sql_type == "bigint" else "string"
        checks.append(
            schema_of_variant(try_variant_get("json", path, "variant")).isin(
                "VOID", json_type.upper()
            )
        )
        values[name] = field = try_variant_get("json", path, json_type)
        if sql_type == "date":
            values[name] = parse_date(field)
            checks.append(field.isNull() | (field == "") | values[name].isNotNull())
    outcome = (
        when(col("json").isNull(), "bad_json")
        .when(reduce(and_, checks), LOADED)
        .otherwise("bad_value")
    )
    return (
        records.withColumn(
            "json", with_pushdown_barrier(_parse_strict_json(col("value")))
        )
        .withColumn("outcome", with_pushdown_barrier(outcome))
        .withColumns(
            {
                name: when(col("outcome") == LOADED, value)
                for name, value in values.items()
            }
        )
        .drop("json")
    )


def _parse_strict_json(message: Column) -> Column:
    """Parse the message as a variant, returning null if it is not strict JSON.

    Spark's parser stops after the first value. To detect trailing text, the message is wrapped in an array and
    followed by a sentinel that it can't contain, its own MD5 digest. The message is exactly one JSON value if the
    sentinel is parsed as the second element.
    """
    text = message.cast("string")
    sentinel = md5(message)
    wrapped = when(
        is_valid_utf8(text),
        try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]'))),
    )

    def unwrap_single_value(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(is_single_value, try_variant_get(parsed, "$[0]", "variant"))

    return get(transform(array(wrapped), unwrap_single_value), 0)
