"""Input table schemas and schema validation."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_add, unix_micros

from daybrief.functions.dates import timestamp_ntz_literal

# For each declared type, the other types that can be cast to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name and column types. ``optional`` columns are required only by some jobs."""

    name: str
    types: Mapping[str, str]
    optional: Collection[str] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(
        self,
        df: DataFrame,
        column_mapping: Mapping[str, str] | None = None,
        need: Collection[str] = (),
    ) -> DataFrame:
        """Validate ``df`` and conform it to the declared names, types and column order.

        ``column_mapping`` maps declared names to source names where they differ, and ``need``
        lists optional columns that the caller requires. All errors are reported together.
        """
        source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
        selected, errors = [], []
        for column, expected_type in self.types.items():
            source_name = (column_mapping or {}).get(column, column)
            source_name, actual_type = source_columns.get(
                source_name.lower(), (source_name, None)
            )
            if actual_type is None:
                if (
                    column not in self.optional
                    or column in need
                    or source_name != column
                ):
                    errors.append(f"column '{source_name}' is missing")
            elif actual_type == expected_type or actual_type in _COMPATIBLE_TYPES.get(
                expected_type, ()
            ):
                selected.append(
                    _cast_column(df, source_name, actual_type, expected_type).alias(
                        column
                    )
                )
            else:
                errors.append(
                    f"column '{source_name}' is {actual_type}, expected {expected_type}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.select(*selected)


def _cast_column(
    df: DataFrame, column: str, actual_type: str, expected_type: str
) -> Column:
    value = col(f"`{column}`")
    if actual_type == expected_type:
        return value
    if (
        actual_type == "timestamp"
        and df.sparkSession.conf.get("spark.sql.session.timeZone") != "UTC"
    ):
        # A cast allows date filter pushdown, but would give session-local time instead of UTC.
        epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
        return timestamp_add("MICROSECOND", unix_micros(value), epoch)
    return value.cast(expected_type)


FEED_ACTIONS = TableSchema(
    "feed_actions",
    {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp_ntz",
        "os": "string",
        "source": "string",
        "loaded_at": "timestamp_ntz",
    },
    optional=("loaded_at",),
)

MESSAGE_ACTIONS = TableSchema(
    "message_actions",
    {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp_ntz",
        "os": "string",
        "loaded_at": "timestamp_ntz",
    },
    optional=("receiver_id", "loaded_at"),
)

_LINE_COLUMN_TYPES = {
    "line_id": "bigint",
    "payload": "string",
    "loaded_at": "timestamp_ntz",
}
FEED_LINES = TableSchema("feed_lines", _LINE_COLUMN_TYPES)
MESSAGE_LINES = TableSchema("message_lines", _LINE_COLUMN_TYPES)

REPORT_RUNS = TableSchema(
    "report_runs",
    {
        "run_id": "bigint",
        "report": "string",
        "as_of": "date",
        "started_at": "timestamp_ntz",
        "outcome": "string",
    },
)
