"""Parsing and validation of readings uploaded as text lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.predicates import all_of
from freshet.functions.times import parse_utc
from freshet.schemas import MEASURE_TYPE, READINGS

STATUS_OK = "ok"
MAX_REMARK_LENGTH = 200

# Each line contains the reading columns except the ID, in schema order. Only the last field may contain commas.
FIELDS = READINGS.value_columns
_MEASURE_FIELDS = [name for name in FIELDS if READINGS.types[name] == MEASURE_TYPE]
# Error statuses in validation order, mapped to the fields that each check covers.
_FIELDS_BY_ERROR_STATUS = {
    "bad_user": ["user_id"],
    "bad_number": _MEASURE_FIELDS,
    "bad_date": ["consumption_date"],
    "long_remark": ["remark"],
}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each line into ``line_id``, ``status`` and typed fields. The fields are null unless the status is ok.

    An empty field is a valid null, and a missing date defaults to ``received_at``.
    """
    split_df = uploads.withColumn("_parts", F.split("line_text", ",", len(FIELDS)))
    trimmed_df = split_df.withColumns(
        {
            f"_{name}": F.nullif(F.trim(F.get("_parts", index)), F.lit(""))
            for index, name in enumerate(FIELDS)
        }
    )
    parsed_df = trimmed_df.withColumns(
        {name: _parse_field(name, F.col(f"_{name}")) for name in FIELDS}
    )

    status = F.when(~F.array_size("_parts").eqNullSafe(len(FIELDS)), "bad_shape")
    for error_status, names in _FIELDS_BY_ERROR_STATUS.items():
        status = status.when(
            ~all_of(F.isnull(f"_{name}") | F.isnotnull(name) for name in names),
            error_status,
        )
    validated_df = parsed_df.withColumns(
        {
            "status": status.otherwise(STATUS_OK),
            "consumption_date": F.coalesce("consumption_date", "received_at"),
        }
    )
    is_valid = F.col("status") == STATUS_OK
    return validated_df.select(
        "line_id",
        "status",
        *[F.when(is_valid, F.col(name)).alias(name) for name in FIELDS],
    )


def _parse_field(name: str, text: Column) -> Column:
    """Parse ``text`` as the field ``name``, returning null if it is invalid."""
    if name == "user_id":
        return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
    if name in _MEASURE_FIELDS:
        return F.when(
            text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(MEASURE_TYPE)
        )
    if name == "consumption_date":
        return F.date_trunc("millisecond", parse_utc(text, max_fraction_digits=6))
    return F.when(F.length(text) <= MAX_REMARK_LENGTH, text)
