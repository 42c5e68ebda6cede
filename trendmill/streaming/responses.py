"""Streaming jobs that process the exchange's responses as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendmill.operators import fetches, payloads
from trendmill.operators.keyed import first_row_per_key
from trendmill.operators.skew import salted_join
from trendmill.schemas import (
    BAR_KEY,
    BIGINT,
    DATE,
    INT,
    MONTH_KEY,
    TEXT,
    TIMESTAMP,
    VALUE_TYPES,
    schema_of,
)
from trendmill.session import cached
from trendmill.streaming.changelog import last_batch_wins
from trendmill.streaming.job import StreamJob

_RESPONSE_SCHEMA = schema_of(
    response_id=BIGINT, load_id=BIGINT, stock_code=TEXT, request_date=TEXT
)

LOADED_PRICES_SCHEMA = schema_of(
    stock_code=TEXT, trade_date=DATE, load_id=BIGINT, response_id=BIGINT, **VALUE_TYPES
)
SELECTED_RESPONSES_SCHEMA = schema_of(
    *_RESPONSE_SCHEMA, endpoint_rank=INT, displaced_id=BIGINT
)
CANDIDATE_ROWS_SCHEMA = schema_of(
    *_RESPONSE_SCHEMA,
    row_pos=INT,
    trade_date=DATE,
    **VALUE_TYPES,
    cells=ArrayType(TEXT),
    fault=TEXT,
)
REJECTED_ROWS_SCHEMA = schema_of(
    *_RESPONSE_SCHEMA, row_pos=INT, cells=ArrayType(TEXT), reason=TEXT
)
FETCH_HEALTH_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    endpoint_rank=INT,
    response_count=BIGINT,
    **dict.fromkeys(fetches.HEALTH_COUNTS, BIGINT),
)
COUNTED_RESPONSES_SCHEMA = schema_of(
    response_id=BIGINT, fetched_at=TIMESTAMP, endpoint_rank=INT, status=TEXT
)
FETCH_ATTEMPTS_SCHEMA = schema_of(*_RESPONSE_SCHEMA, endpoint_rank=INT, micros=BIGINT)
FALLBACK_MATCHES_SCHEMA = schema_of(
    *_RESPONSE_SCHEMA, fallback_id=BIGINT, wait_micros=BIGINT
)


class PayloadLoad(StreamJob):
    """Incrementally maintains a price table equivalent to a full load of all responses so far.

    A late response can supersede a month's selected response and reinstate bars from an older load.
    The job therefore stores every response ever selected in `choices` and all their candidate bars
    in `offers`. A batch recomputes only the days for which it adds or retracts a candidate bar.
    """

    source = "raw_payload"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = self.change_log(
            "prices", LOADED_PRICES_SCHEMA, last_batch_wins(BAR_KEY)
        )
        self.quarantine = self.change_log("quarantine", REJECTED_ROWS_SCHEMA)
        self.choices = self.change_log(
            "choices", SELECTED_RESPONSES_SCHEMA, cluster_by=["load_id", "response_id"]
        )
        self.offers = self.change_log(
            "offers", CANDIDATE_ROWS_SCHEMA, cluster_by=["response_id"]
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(self._better_choices(batch_df, batch_no)) as preferred_df:
            selections_df = self.choices.append(preferred_df, batch_no)
            candidates_df = self.offers.append(
                payloads.parse_candidate_bars(preferred_df), batch_no
            )
        self.quarantine.append(payloads.faults(candidates_df), batch_no)
        self.table.append(
            self._settle(
                selections_df, candidates_df.filter("fault IS NULL"), batch_no
            ),
            batch_no,
        )

    def _better_choices(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Return responses that outrank their month's current selection, with its ID as `displaced_id`."""
        preference = F.struct("endpoint_rank", "response_id")
        current_selections_df = (
            self.choices.earlier_entries(batch_no, batch_df.select("load_id"))
            .groupBy(*MONTH_KEY)
            .agg(F.min(preference).alias("standing"))
        )
        return (
            payloads.select_preferred_responses(batch_df)
            .filter(payloads.is_usable())
            .join(current_selections_df, list(MONTH_KEY), "left")
            .filter(F.col("standing").isNull() | (preference < F.col("standing")))
            .withColumn("displaced_id", F.col("standing.response_id"))
        )

    def _settle(
        self, selections_df: DataFrame, candidates_df: DataFrame, batch_no: int
    ) -> DataFrame:
        """Return the highest-precedence bar for each affected key, or a tombstone if none remains."""
        superseded_df = _get_superseded_responses(selections_df)
        retraction_candidates_df = self.offers.earlier_entries(
            batch_no, superseded_df.select("response_id")
        )
        retracted_df = retraction_candidates_df.filter("fault IS NULL").join(
            superseded_df, "response_id"
        )
        affected_keys_df = candidates_df.select(*BAR_KEY).union(
            retracted_df.select(*BAR_KEY)
        )
        prior_df = self.offers.earlier_entries(
            batch_no, affected_keys_df.select("trade_date")
        )
        all_selections_df = self.choices.earlier_entries(
            batch_no, prior_df.select("load_id")
        ).union(selections_df)
        prior_candidates_df = salted_join(
            prior_df.filter("fault IS NULL"),
            affected_keys_df.distinct(),
            BAR_KEY,
            spread_by="response_id",
        ).join(_get_superseded_responses(all_selections_df), "response_id", "left")
        all_candidates_df = candidates_df.unionByName(
            prior_candidates_df, allowMissingColumns=True
        )
        order_by = [F.col("is_displaced").asc_nulls_first(), *payloads.bar_precedence()]
        return first_row_per_key(all_candidates_df, BAR_KEY, order_by).withColumn(
            "is_deleted", F.col("is_displaced")
        )


def _get_superseded_responses(selections_df: DataFrame) -> DataFrame:
    return selections_df.filter("displaced_id IS NOT NULL").select(
        F.col("displaced_id").alias("response_id"), F.lit(True).alias("is_displaced")
    )


class FetchHealth(StreamJob):
    """Maintains hourly response counts by endpoint and status, deduplicating against the `counted` log."""

    source = "raw_payload"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = self.change_log("health", FETCH_HEALTH_SCHEMA, _sum_health_counts)
        self.counted = self.change_log(
            "counted", COUNTED_RESPONSES_SCHEMA, cluster_by=["response_id"]
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        classified_df = (
            payloads.with_status(batch_df)
            .select(*COUNTED_RESPONSES_SCHEMA.names)
            .distinct()
        )
        prior_df = self.counted.earlier_entries(
            batch_no, batch_df.select("response_id")
        )
        new_responses_df = self.counted.append(
            classified_df.join(prior_df, "response_id", "anti"), batch_no
        )
        self.table.append(fetches.summarize_hourly_health(new_responses_df), batch_no)


def _sum_health_counts(entries: DataFrame) -> DataFrame:
    key_cols = FETCH_HEALTH_SCHEMA.names[:2]
    count_cols = FETCH_HEALTH_SCHEMA.names[2:]
    return entries.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


class FallbackMatches(StreamJob):
    """Matches each failed primary fetch to its successful fallback, if any."""

    source = "raw_payload"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = self.change_log(
            "matches", FALLBACK_MATCHES_SCHEMA, last_batch_wins(["response_id"])
        )
        self.attempts = self.change_log(
            "attempts", FETCH_ATTEMPTS_SCHEMA, cluster_by=["load_id", "response_id"]
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        new_attempts_df = self.attempts.append(
            fetches.get_failures_and_fallbacks(batch_df), batch_no
        )
        prior_df = self.attempts.earlier_entries(
            batch_no, new_attempts_df.select("load_id")
        )
        months_df = new_attempts_df.select(*MONTH_KEY).distinct()
        related_df = salted_join(
            prior_df, months_df, MONTH_KEY, spread_by="response_id"
        )
        attempts_df = (
            new_attempts_df.unionByName(related_df)
            .select(*FETCH_ATTEMPTS_SCHEMA.names)
            .distinct()
        )
        self.table.append(fetches.match_fallbacks(attempts_df), batch_no)
