"""Parse and validate exported event lines.

Each line gets the first status that applies: malformed, bad_user, bad_time or ok. Event fields
are populated only for ok lines, where an invalid post or recipient id becomes null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    from_json,
    get,
    get_json_object,
    lit,
    nullif,
    replace,
    when,
)

from daybrief.sources.schemas import (
    FEED_ACTIONS,
    FEED_LINES,
    MESSAGE_ACTIONS,
    MESSAGE_LINES,
    TableSchema,
)

STATUS_OK = "ok"

# Patterns for valid ids and timestamps. Eighteen digits always fit in a bigint.
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Represents null in tab-separated exports.
_NULL_MARKER = r"\N"

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


@dataclass(frozen=True)
class LineFormat:
    """An export format: its raw line schema, target event schema and payload parser.

    ``split`` adds the given fields to the lines as string columns, plus a ``well_formed`` flag.
    """

    lines: TableSchema
    events: TableSchema
    split: Callable[[DataFrame, Mapping[str, str]], DataFrame]

    @property
    def fields(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.events.types.items()
            if name != "loaded_at"
        }


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return one row per input line with its status and typed fields, in batch or streaming.

    Only rejected lines keep their payload, which reduces the size of downstream shuffles.
    """
    fields = line_format.fields
    parsed = line_format.split(line_format.lines.conform(lines), fields)
    typed = parsed.withColumns(
        {
            name: _validate_and_cast(col(name), data_type)
            for name, data_type in fields.items()
        }
    )
    status = (
        when(~col("well_formed").eqNullSafe(True), "malformed")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("time").isNull(), "bad_time")
        .otherwise(STATUS_OK)
    )
    is_accepted = col("status") == STATUS_OK
    return typed.withColumn("status", status).select(
        "line_id",
        "status",
        *(when(is_accepted, col(name)).alias(name) for name in fields),
        when(~is_accepted, col("payload")).alias("payload"),
        "loaded_at",
    )


def _validate_and_cast(raw_value: Column, data_type: str) -> Column:
    pattern = {"bigint": _ID_PATTERN, "timestamp_ntz": _TIME_PATTERN}.get(data_type)
    return (
        when(raw_value.rlike(pattern), raw_value.try_cast(data_type))
        if pattern
        else raw_value
    )


def _split_json(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    # Read every field as a string, so that quoted and unquoted ids are validated the same way.
    schema = ", ".join(f"{name} string" for name in [*fields, "unparsed"])
    parsed = lines.withColumn("json", from_json("payload", schema, _JSON_OPTIONS))
    values = {
        name: _extract_json_id(name) if data_type == "bigint" else col("json")[name]
        for name, data_type in fields.items()
    }
    well_formed = col("json").isNotNull() & col("json.unparsed").isNull()
    return parsed.withColumns({**values, "well_formed": well_formed})


def _extract_json_id(name: str) -> Column:
    """Extract an id as a string. The parser turns -0 into 0, so zeros are checked for a sign."""
    raw_value = col("json")[name]
    signed_value = get_json_object(
        replace("payload", lit("-0"), lit("-1")), f"$.{name}"
    )
    return when(raw_value == "0", signed_value).otherwise(raw_value)


def _split_tsv(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    # Spark's CSV reader would interpret quotes and turn empty fields into null.
    parsed = lines.withColumn("parts", F.split("payload", "\t", -1))
    values = {
        name: nullif(get("parts", position), lit(_NULL_MARKER))
        for position, name in enumerate(fields)
    }
    return parsed.withColumns(
        {**values, "well_formed": array_size("parts") == len(fields)}
    )


FEED_JSON = LineFormat(FEED_LINES, FEED_ACTIONS, _split_json)
MESSAGE_TSV = LineFormat(MESSAGE_LINES, MESSAGE_ACTIONS, _split_tsv)
