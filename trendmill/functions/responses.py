"""Classification and parsing of the exchange's JSON responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmill.functions.columns import bind

NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
REFUSED = "refused"
OK = "ok"

# Statuses where the exchange returned a valid response, even if it contained no bars.
USABLE_STATUSES = (REFUSED, OK)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# A possible unquoted number with a fraction or an exponent, which Spark would parse as a double.
_INEXACT_NUMBER = r"(?:\.|\d[eE][+-]?)\d++[,\]\s]"

# Match the next number or string value, capturing the skipped tokens in group 1.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)(-?\d[\d.eE+-]*+)'
_NEXT_TEXT_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'


def classify_response(http_status: Column, body: Column) -> Column:
    """Return the first status that applies: NO_ANSWER, HTTP_ERROR, BAD_BODY, REFUSED or OK.

    Spark's JSON parser stops after the first value and ignores trailing text. To detect it, the
    body is wrapped in an array and must be followed directly by a sentinel. The sentinel is a hash
    of the body, so the body cannot spoof it.
    """
    sentinel = F.md5(body)

    def classify_body(parsed: Column) -> Column:
        response = F.get(parsed, 0)
        trailer = F.get(parsed, 1)
        has_sentinel = (F.size(parsed) == 2) & (trailer["stat"] == sentinel)
        is_single_object = response.isNotNull() & has_sentinel
        status = F.when(response["stat"] == "OK", OK).otherwise(REFUSED)
        return F.when(is_single_object, status).otherwise(BAD_BODY)

    wrapped = F.concat(F.lit("["), body, F.lit(',{"stat":"'), sentinel, F.lit('"}]'))
    return (
        F.when(http_status.isNull(), NO_ANSWER)
        .when(http_status >= 400, HTTP_ERROR)
        .otherwise(
            bind(
                F.from_json(
                    wrapped, "array<struct<stat: string>>", _STRICT_JSON_OPTIONS
                ),
                classify_body,
            )
        )
    )


def parse_data_rows(body: Column) -> Column:
    """Parse the body's `data` field into rows of strings. Non-array elements become null rows.

    Parsing the whole array at once is fastest, but fails on any malformed element and reads
    unquoted decimals as doubles. Bodies that may be affected fall back to quoting the numbers and
    parsing each element separately.
    """

    def parse_data(text: Column, element_type: str) -> Column:
        return F.from_json(text, f"data array<{element_type}>", _STRICT_JSON_OPTIONS)[
            "data"
        ]

    def parse_row(element: Column, shape: Column) -> Column:
        return F.when(
            shape.startswith("["),
            F.from_json(element, "array<string>", _STRICT_JSON_OPTIONS),
        )

    # Blank out string values to distinguish real arrays from strings that contain a JSON array.
    shapes = parse_data(F.regexp_replace(body, _NEXT_TEXT_VALUE, '$1""'), "string")
    elements = parse_data(F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"'), "string")
    fast_path = F.when(~body.rlike(_INEXACT_NUMBER), parse_data(body, "array<string>"))
    return F.coalesce(fast_path, F.zip_with(elements, shapes, parse_row))
