"""Parsing and validation of user-supplied backtest configs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    when,
)

from alphaloom.conventions import DEFAULT_SIGNAL_NAME, GAMMA, ZERO_BETA, ZERO_INVESTMENT
from alphaloom.functions.numeric import or_zero

STATUS_OK = "ok"

_DEFAULTS = {
    "signal_name": DEFAULT_SIGNAL_NAME,
    "gamma": str(GAMMA),
    "constraints_json": "[]",
}
_INTEGER_PATTERN = r"^ *([+-]?[0-9]{1,18}) *\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def check_backtest_configs(configs: DataFrame, signals: DataFrame) -> DataFrame:
    """Parse each config into gamma, zero_beta and zero_investment, and add a validation `status`.

    The status is the first failed check, in order: 'bad_gamma' (not a positive integer),
    'missing_signal', 'bad_constraints' (valid JSON, but not a list of known names). Otherwise it
    is 'ok'. Null settings use their defaults, and malformed JSON is treated as no constraints.
    """
    raw_json = col("constraints_json")
    constraints = col("constraints")
    known_signals = signals.select(
        "signal_name", lit(True).alias("has_signal")
    ).distinct()
    is_list = raw_json.rlike(r"^\s*\[")
    all_known = forall(constraints, lambda name: name.isin(ZERO_BETA, ZERO_INVESTMENT))
    status = (
        when(or_zero("gamma") < 1, "bad_gamma")
        .when(col("has_signal").isNull(), "missing_signal")
        .when(all_known, STATUS_OK)
        .otherwise("bad_constraints")
    )
    return (
        configs.fillna(_DEFAULTS)
        .withColumn(
            "gamma", regexp_extract("gamma", _INTEGER_PATTERN, 1).try_cast("long")
        )
        .withColumn(
            "constraints_json", when(_is_valid_json(raw_json), raw_json).otherwise("[]")
        )
        .withColumn("constraints", when(is_list, _parse_string_array(raw_json)))
        .join(known_signals, "signal_name", "left")
        .select(
            "config_id",
            "signal_name",
            "gamma",
            array_contains(constraints, ZERO_BETA).eqNullSafe(True).alias("zero_beta"),
            array_contains(constraints, ZERO_INVESTMENT)
            .eqNullSafe(True)
            .alias("zero_investment"),
            status.alias("status"),
        )
    )


def _parse_string_array(json_list: Column) -> Column:
    return from_json(json_list, "array<string>", _STRICT_JSON_OPTIONS)


def _is_valid_json(text: Column) -> Column:
    """Check that the entire text is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    text in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = md5(text)
    parsed = _parse_string_array(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return get(parsed, 1) == sentinel
