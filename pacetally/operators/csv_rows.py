"""Parse unquoted CSV lines with a declared layout into typed rows or JSON messages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, to_json, when

from pacetally.functions.fields import PARSERS, with_pushdown_barrier, split_fields

_ERROR_REASONS_BY_TYPE = {"bigint": "bad_number", "date": "bad_date"}


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's header line and the table columns that its fields map to by position.

    ``schema`` lists ``name type`` pairs; the supported types are ``string``, ``bigint`` and ``date``.
    """

    header: str
    schema: str

    def __post_init__(self) -> None:
        if len(self.headings) != len(self.types):
            raise ValueError(
                "the header and the schema must have the same number of columns"
            )
        if unsupported_types := set(self.types.values()) - {"string", *PARSERS}:
            raise ValueError(f"unsupported column types: {sorted(unsupported_types)}")

    @property
    def headings(self) -> list[str]:
        return self.header.split(",")

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


# Layouts of the four file types that senders upload.
FITNESS = CsvLayout(
    "Member_ID,First_Name,Last_Name,Gender,Birth_Date,Height,Weight,Hours_Sleep,Calories_Consumed,"
    "Exercise_Calories_Burned,Date",
    "member_id bigint, first_name string, last_name string, gender string, birth_date date, height bigint, "
    "weight bigint, hours_sleep bigint, calories_consumed bigint, exercise_calories_burned bigint, record_date date",
)
CALORIE_NEEDS = CsvLayout(
    "Gender,Min_Age,Max_Age,Sedentary,Moderately_Active,Active",
    "gender string, min_age bigint, max_age bigint, sedentary bigint, moderately_active bigint, active bigint",
)
SLEEP_NEEDS = CsvLayout(
    "Age_Group,Min_Age,Max_Age,Min_Sleep_Hours_Per_Day,Max_Sleep_Hours_Per_Day",
    "age_group string, min_age bigint, max_age bigint, min_sleep_hours_per_day bigint, max_sleep_hours_per_day bigint",
)
CODED_VALUES = CsvLayout(
    "ID,Code,Value,Date", "id string, code string, code_value string, date_text string"
)


def validate_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse and validate the ``line`` column, adding the layout's typed columns and a ``fault`` column.

    Lines that contain the header or have no content are skipped. Missing fields are null, as are empty numbers and
    dates. ``fault`` is null for a valid line, and otherwise holds ``reason`` and ``field_no``.
    """
    fields = col("fields")
    num_columns = len(layout.columns)
    field_count_error = when(
        size(fields) > num_columns,
        _build_error_struct("too_many_fields", num_columns + 1),
    )
    data_lines = lines.where(~col("line").contains(layout.header))
    return _parse_typed_fields(data_lines, layout.types, field_count_error)


def validate_messages(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate each line, adding ``fault`` and ``message``, a compact JSON object keyed by the header names.

    Consumers expect every key, so missing fields are an error; extra fields are ignored. Only numbers are validated,
    since everything else is a JSON string. Lines that equal the header or have no content are skipped.
    """
    column_types = {
        f"value_{position}": sql_type if sql_type == "bigint" else "string"
        for position, sql_type in enumerate(layout.types.values())
    }
    num_fields = size("fields")
    field_count_error = when(
        num_fields < len(column_types),
        _build_error_struct("too_few_fields", num_fields + 1),
    )
    validated = _parse_typed_fields(
        lines.where(col("line") != layout.header), column_types, field_count_error
    )
    record = struct(
        *(
            col(name).alias(heading)
            for name, heading in zip(column_types, layout.headings, strict=True)
        )
    )
    return validated.withColumn(
        "message", to_json(record, {"ignoreNullFields": "false"})
    ).drop(*column_types)


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where(col("fault").isNull()).drop("fault", "line")


def get_rejected_rows(validated: DataFrame, *source_columns: str) -> DataFrame:
    """Return ``reason``, ``field_no`` and ``line`` for each invalid row, with the ``source_columns`` that locate it."""
    return validated.where(col("fault").isNotNull()).select(
        *source_columns, "fault.reason", "fault.field_no", "line"
    )


def get_complete_rows(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the accepted rows with no nulls in the layout's columns."""
    return get_accepted_rows(validate_lines(lines, layout)).dropna(
        subset=layout.columns
    )


def _build_error_struct(reason: str, field_no: Column | int) -> Column:
    return struct(lit(reason).alias("reason"), lit(field_no).alias("field_no"))


def _parse_typed_fields(
    lines: DataFrame, column_types: dict[str, str], field_count_error: Column
) -> DataFrame:
    """Parse each line's fields as ``column_types``. ``field_count_error``, an expression over ``fields``, takes precedence."""
    values, errors = {}, [field_count_error]
    for position, (name, sql_type) in enumerate(column_types.items()):
        text = get("fields", position)
        values[name] = PARSERS[sql_type](text) if sql_type in PARSERS else text
        if sql_type in PARSERS:
            errors.append(
                when(
                    (text != "") & col(name).isNull(),
                    _build_error_struct(_ERROR_REASONS_BY_TYPE[sql_type], position + 1),
                )
            )
    return (
        lines.where(col("line").rlike("[^,]"))
        .withColumn("fields", with_pushdown_barrier(split_fields(col("line"))))
        .withColumns(values)
        .withColumn("fault", with_pushdown_barrier(coalesce(*errors)))
        .drop("fields")
    )
