"""Date parsing. Malformed and invalid dates return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmill.functions.text import WHITE_SPACE, strip

# Year 1 of the Republic of China calendar is 1912.
ROC_YEAR_OFFSET = 1911
LAST_YEAR = 9999

_COMMON_ROC_DATE = r"^\d{3}/\d\d/\d\d\z"
_ROC_DATE = r"^\d+/\d+/\d+\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_roc_date(text: str) -> Column:
    """Parse a y/m/d date in the Republic of China calendar, e.g. '113/5/6' as 2024-05-06."""
    well_formed = f"regexp_extract(btrim({text}, '{WHITE_SPACE}'), r'{_ROC_DATE}', 0)"
    return F.expr(f"""try_cast(CASE WHEN {text} RLIKE r'{_COMMON_ROC_DATE}'
            THEN concat(
                int(left({text}, 3)) + {ROC_YEAR_OFFSET}, replace(substr({text}, 4), '/', '-'))
            ELSE transform(array(try_cast(split({well_formed}, '/') AS ARRAY<INT>)), part ->
                CASE WHEN part[0] <= {LAST_YEAR - ROC_YEAR_OFFSET}
                    THEN concat(part[0] + {ROC_YEAR_OFFSET}, '-', part[1], '-', part[2]) END)[0]
        END AS DATE)""")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, ignoring leading and trailing whitespace."""
    return F.regexp_extract(strip(text), _ISO_DATE, 0).try_cast("date")


def epoch_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    elapsed = f"{timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"bigint(CAST({elapsed} AS DECIMAL(20, 6)) * 1000000)")
