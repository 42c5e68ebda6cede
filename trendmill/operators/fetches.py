"""Health and failover metrics for the feed's two endpoints, derived from landed responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions import responses as statuses
from trendmill.functions.dates import epoch_micros
from trendmill.functions.series import cumulative_frame
from trendmill.operators.payloads import is_usable, with_status
from trendmill.operators.skew import salted_join
from trendmill.schemas import MONTH_KEY

PRIMARY_ENDPOINT = 0
FALLBACK_ENDPOINT = 1

# A failed fetch counts as recovered if the fallback responds within one minute.
FALLBACK_WINDOW_MICROS = 60_000_000

HEALTH_COUNTS = {
    "no_answer": statuses.NO_ANSWER,
    "http_errors": statuses.HTTP_ERROR,
    "bad_bodies": statuses.BAD_BODY,
    "refused": statuses.REFUSED,
    "ok_count": statuses.OK,
}


def summarize_hourly_health(classified_responses: DataFrame) -> DataFrame:
    """Count responses by `status` for each hour and endpoint."""
    return (
        classified_responses.withColumn(
            "hour_start", F.window("fetched_at", "1 hour")["start"]
        )
        .groupBy("hour_start", "endpoint_rank")
        .agg(
            F.count("*").alias("response_count"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in HEALTH_COUNTS.items()
            ),
        )
    )


def get_failures_and_fallbacks(responses: DataFrame) -> DataFrame:
    """Return the distinct failed primary fetches and usable fallback fetches."""
    rank = F.col("endpoint_rank")
    return (
        with_status(responses.filter(rank.isin(PRIMARY_ENDPOINT, FALLBACK_ENDPOINT)))
        .filter(is_usable() == (rank == FALLBACK_ENDPOINT))
        .select(
            "response_id", *MONTH_KEY, rank, epoch_micros("fetched_at").alias("micros")
        )
        .distinct()
    )


def match_fallbacks(attempts: DataFrame) -> DataFrame:
    """Match each failure to the earliest fallback for the same month within a minute, if any.

    This forward as-of join avoids building every failure-fallback pair. Distinct timestamps are
    bucketed by minute, each bucket also receives the next minute's fallbacks, and each is scanned
    once in descending time order.
    """
    rank = F.col("endpoint_rank")
    micros = F.col("micros")
    bucket = F.col("_minute")
    minute_start = micros - F.pmod(micros, FALLBACK_WINDOW_MICROS)
    is_fallback = F.col("fallback_id").isNotNull()
    descending_window = cumulative_frame(
        Window.partitionBy(*MONTH_KEY, bucket).orderBy(micros.desc())
    )
    next_fallbacks = (
        attempts.groupBy(*MONTH_KEY, micros)
        .agg(
            F.min(F.when(rank == FALLBACK_ENDPOINT, F.col("response_id"))).alias(
                "fallback_id"
            )
        )
        .withColumn(
            "_minute",
            F.explode(F.array(minute_start, minute_start - FALLBACK_WINDOW_MICROS)),
        )
        .filter(is_fallback | (bucket == minute_start))
        .withColumn(
            "_next",
            F.last(F.when(is_fallback, F.struct("fallback_id", micros)), True).over(
                descending_window
            ),
        )
        .filter(bucket == minute_start)
        .select(
            *MONTH_KEY,
            micros,
            "_next.fallback_id",
            (F.col("_next.micros") - micros).alias("wait_micros"),
        )
        .filter(F.col("wait_micros") <= FALLBACK_WINDOW_MICROS)
    )
    failures = attempts.filter(rank == PRIMARY_ENDPOINT).drop("endpoint_rank")
    return salted_join(
        failures, next_fallbacks, [*MONTH_KEY, "micros"], "response_id", how="left"
    )
