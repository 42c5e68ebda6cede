"""Conversation validation and structural repair using minimum-cost edits.

The input has one row per turn, with `conv_id`, `turn`, `role` and `text`. Turns are ordered by
`turn` (nulls first), then by role and text. A null role or text is treated as empty, and rows with
a null `conv_id` form one conversation. Texts are compared in full, without truncation.

Spark detects faults and groups turns into segments; the parser receives only two characters per
turn. Most conversations fit in one segment and need one shuffle. Longer ones are range-partitioned
into segments that are parsed in parallel, and only a few numbers per segment go to a single task.
"""

import hashlib
import string
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from trendmill.llm.frames import sanitize_text, temp_column_name
from trendmill.llm.role_parser import (
    ACCEPTED,
    BOTTOM,
    DELETE,
    INSERT,
    KEEP,
    RoleGrammar,
    RoleParser,
    Turn,
    best_route,
)
from trendmill.operators.skew import find_hot_keys_from_counts, salted_join
from trendmill.schemas import BIGINT, TEXT, schema_of
from trendmill.session import written

# Fault types in priority order. Only the first that applies to a turn is reported.
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
SENTENCE_TERMINATORS = ".!?"

SEGMENT_TURNS = 2_048

_SORT_COLUMNS = ("turn", "role", "text")
_COUNTER_FIELDS = (*FAULTS, "illegal", "cost")
_REPORTS_PER_BATCH = 4_096


def with_repairs(
    turns: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return all input and inserted turns with `position`, `fault`, `edit`, `cost` and `new_role`.

    A turn is blank if it has only ASCII whitespace, a duplicate if its role and text occur earlier
    in the conversation (including repeated rows), and truncated if it lacks a final sentence
    terminator. Blank and duplicate turns are always deleted. `edit` is D (delete), I (insert),
    K (keep) or R (reassign role); cost ties are broken by the lexicographic order of the edits.
    `position` increases within a conversation. An inserted turn has its `conv_id`, an empty text,
    and nulls in the other input columns.
    """
    row_col, step = temp_column_name(), F.col("step")
    packed = turns.select("conv_id", *_SORT_COLUMNS, F.struct("*").alias("row"))
    segments = reduce(
        DataFrame.union, _parse_segments(packed, RoleParser(grammar), segment_turns)
    )
    steps = segments.select("*", F.posexplode("steps").alias("index", "step"))
    source = F.get("turns", step["source"])
    is_inserted = step["action"] == INSERT
    outputs = {
        "conv_id": F.col("conversation.conv_id"),
        "text": F.when(is_inserted, "").otherwise(source["row"]["text"]),
        "position": F.struct("segment", "index"),
        "fault": source["fault"],
        "edit": step["action"],
        "cost": step["cost"],
        "new_role": _repaired_role(step),
    }
    result_col = temp_column_name()
    fields = F.struct(*(value.alias(name) for name, value in outputs.items()))
    edited = steps.select(
        source["row"].alias(row_col), fields.alias(result_col)
    ).select(f"{row_col}.*", result_col)
    return edited.withColumns({name: F.col(result_col)[name] for name in outputs}).drop(
        result_col
    )


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Apply the edits from `with_repairs` and return the well-formed conversations."""
    repaired = repairs.where(F.col("edit") != DELETE).withColumn(
        "role", F.col("new_role")
    )
    return repaired.drop("fault", "edit", "cost", "new_role")


def repair_report(
    turns: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Summarize `with_repairs` faults and edits per conversation. Empty input yields no rows.

    `gaps` counts missing turn numbers between the minimum and maximum, and `illegal` counts role
    transitions that the grammar never allows. `audit` is the edit sequence, and `repaired_sha256`
    is the digest of the repaired turns, formatted as `role:text` and joined by newlines.
    """
    parser = RoleParser(grammar)
    transitions = parser.neighbours
    metric_fields = dict.fromkeys(("gaps", *_COUNTER_FIELDS), BIGINT)
    key_type = turns.select("conv_id").schema[0].dataType
    schema = schema_of(
        conv_id=key_type, **metric_fields, audit=TEXT, repaired_sha256=TEXT
    )
    arrow_schema = to_arrow_schema(schema)

    def build_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        reports = (
            {"conv_id": conv_id, **_build_report(group, transitions)}
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        while rows := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    parsed = _parse_segments(
        turns.select("conv_id", *_SORT_COLUMNS), parser, segment_turns
    )
    short_df, *long_dfs = (
        _summarize_segments(segments, transitions) for segments in parsed
    )
    sorted_dfs = (
        df.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
        for df in long_dfs
    )
    return reduce(
        DataFrame.union,
        (df.mapInArrow(build_reports, schema) for df in (short_df, *sorted_dfs)),
    )


def _parse_segments(
    turns: DataFrame, parser: RoleParser, segment_turns: int
) -> Iterator[DataFrame]:
    """Yield segments with `turns` and `steps`: short conversations first, then any split ones."""
    if segment_turns < 1:
        raise ValueError("a segment needs at least one turn")
    df = turns.withColumns(
        {"role": sanitize_text("role"), "text": sanitize_text("text")}
    )
    # Wrap the ID in a struct to make the join key null-safe.
    df = df.withColumn("conversation", F.struct("conv_id")).drop("conv_id")
    long_counts = written(
        df.groupBy("conversation").count().where(F.col("count") > segment_turns)
    )
    if long_counts.isEmpty():
        yield _with_edit_steps(_pack_conversations(df), parser)
        return
    indexed = written(df.withColumn("place", F.monotonically_increasing_id()))
    hot_keys = find_hot_keys_from_counts(long_counts, ["conversation"], segment_turns)
    joined = salted_join(
        indexed, long_counts, ["conversation"], "place", "left", hot_keys
    )
    yield _with_edit_steps(
        _pack_conversations(joined.where("count IS NULL").drop("count")), parser
    )
    segments = _split_long_conversations(
        joined.where("count IS NOT NULL").drop("count"), segment_turns
    )
    yield _with_edit_steps(_with_boundary_states(segments, parser), parser)


def _pack_conversations(df: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "place"
    )
    indexed = df.withColumn("place", F.row_number().over(turn_window).cast("long"))
    flagged = indexed.withColumn("is_repeat", F.row_number().over(duplicate_window) > 1)
    segment_cols = {
        "segment": F.lit(0).cast("long"),
        "start": F.lit(BOTTOM),
        "end": F.lit(ACCEPTED),
    }
    return _pack_turns(flagged, "conversation").withColumns(segment_cols)


def _split_long_conversations(df: DataFrame, segment_turns: int) -> DataFrame:
    """Split into consecutive segments, using `place` to spread identical rows across partitions."""
    sort_cols = "conversation", *_SORT_COLUMNS, "place"
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = written(sorted_df.withColumn("place", F.monotonically_increasing_id()))
    first_occurrences = indexed.groupBy(
        "conversation", "role", F.sha2("text", 256)
    ).agg(F.min("place").alias("place"), F.lit(False).alias("is_repeat"))
    flagged = (
        indexed.join(first_occurrences.select("place", "is_repeat"), "place", "left")
        .fillna({"is_repeat": True})
        .withColumn("segment", F.expr(f"place DIV {segment_turns}"))
    )
    return written(_pack_turns(flagged, "conversation", "segment"))


def _pack_turns(df: DataFrame, *keys: str) -> DataFrame:
    """Collect ordered `turns` per key and encode their role and fault initials as `shape`."""
    last_char = F.right(F.rtrim("text", F.lit(string.whitespace)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    passthrough_cols = [name for name in df.columns if name == "row"]
    initial = F.rpad("role", 1, " ").alias("initial")
    turn = F.struct(
        "place", *_SORT_COLUMNS, initial, fault.alias("fault"), *passthrough_cols
    )
    turns = F.array_sort(
        F.collect_list(turn), lambda a, b: F.signum(a.place - b.place).cast("int")
    )
    encoded_turns = F.transform(
        "turns",
        lambda x: F.concat(x.initial, F.rpad(F.ifnull(x.fault, F.lit("")), 1, " ")),
    )
    packed = df.groupBy(*keys).agg(turns.alias("turns"))
    return packed.withColumn("shape", F.array_join(encoded_turns, ""))


def _decode_turns(shape: str, grammar: RoleGrammar) -> list[Turn]:
    penalties = {" ": 0, TRUNCATED[0]: grammar.truncated_cost}
    return [
        Turn(initial, penalties.get(fault))
        for initial, fault in zip(shape[::2], shape[1::2])
    ]


def _map_distinct(
    function: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply `function` as an Arrow UDF, calling it once per distinct row in each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(function), *(array.to_pylist() for array in arrays)), arrow_type
        )

    return F.arrow_udf(map_batch, result_type).asNondeterministic()(*columns)


def _with_boundary_states(segments: DataFrame, parser: RoleParser) -> DataFrame:
    """Add each segment's `start` and `end` top-of-stack states for the minimum-cost repair."""

    def find_routes(shape: str, is_last: bool) -> list[tuple[int, ...]]:
        return parser.routes(_decode_turns(shape, parser.grammar), is_last)

    def select_best_routes(conversations: pa.Array) -> pa.Array:
        return pa.array(
            map(best_route, conversations.to_pylist()), pa.list_(pa.int32())
        )

    join_keys = ["conversation", "segment"]
    last_segments = segments.groupBy("conversation").agg(
        F.max("segment").alias("segment"), F.lit(True).alias("is_last")
    )
    routes = _map_distinct(
        find_routes, "array<array<long>>", "shape", F.isnotnull("is_last")
    )
    states = F.arrow_udf(select_best_routes, "array<int>")("segments.routes")
    boundaries = (
        segments.join(last_segments, join_keys, "left")
        .withColumn("routes", routes)
        .groupBy("conversation")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", "routes"))).alias(
                "segments"
            )
        )
        .select(
            "conversation",
            F.col("segments.segment").alias("numbers"),
            states.alias("tops"),
        )
        .select("*", F.posexplode("numbers").alias("index", "segment"))
        .selectExpr(*join_keys, "tops[index] AS start", "tops[index + 1] AS end")
    )
    return segments.join(boundaries, join_keys)


def _with_edit_steps(segments: DataFrame, parser: RoleParser) -> DataFrame:
    """Add the edits as `steps`, each with the index of its `source` turn within the segment."""

    def compute_steps(shape: str, start: int, end: int) -> list[tuple]:
        edits = parser.repair(_decode_turns(shape, parser.grammar), start, end)
        source_indices = iter(range(len(edits)))
        return [
            (*edit, None if edit.action == INSERT else next(source_indices))
            for edit in edits
        ]

    schema = "array<struct<action: string, role: string, cost: long, source: int>>"
    steps = _map_distinct(compute_steps, schema, "shape", "start", "end")
    return segments.select("conversation", "segment", "turns", steps.alias("steps"))


def _repaired_role(step: Column) -> Column:
    source_role = F.get("turns", step["source"])["role"]
    return F.when(step["action"] == KEEP, source_role).when(
        step["action"] != DELETE, step["role"]
    )


def _summarize_segments(segments: DataFrame, transitions: list[str]) -> DataFrame:
    """Compute per-segment report fields. `lines` holds the repaired turns as `role:text`."""
    initials = F.col("turns.initial")

    def format_line(step: Column) -> Column:
        text = F.ifnull(F.get("turns", step["source"])["text"], F.lit(""))
        return F.concat_ws(":", _repaired_role(step), text)

    def is_illegal(turn: Column, index: Column) -> Column:
        return ~F.concat(turn.initial, F.get("turns", index + 1).initial).isin(
            transitions
        )

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("turns.fault", lambda x: x == fault)).alias(fault)

    return segments.select(
        "conversation.conv_id",
        "segment",
        *map(count_faults, FAULTS),
        F.size(F.filter("turns", is_illegal)).alias("illegal"),
        F.expr("aggregate(steps.cost, 0L, (total, cost) -> total + cost)").alias(
            "cost"
        ),
        F.array_distinct(F.array_compact("turns.turn")).alias("numbers"),
        F.concat(F.element_at(initials, 1), F.element_at(initials, -1)).alias(
            "outer_initials"
        ),
        F.array_join("steps.action", "").alias("audit"),
        F.transform(
            F.filter("steps", lambda step: step.action != DELETE), format_line
        ).alias("lines"),
    )


def _build_report(segments: Iterator[dict], transitions: list[str]) -> dict:
    """Aggregate a conversation's segments in one pass. Only the audit trail grows in memory."""
    totals = dict.fromkeys(("gaps", *_COUNTER_FIELDS), 0)
    audits = []
    digest = hashlib.sha256()
    turn_numbers, last_initial, separator = [], None, ""
    for segment in segments:
        for name in _COUNTER_FIELDS:
            totals[name] += segment[name]
        turn_numbers = turn_numbers[-1:] + segment["numbers"]
        totals["gaps"] += sum(
            max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)
        )
        if last_initial is not None:
            totals["illegal"] += (
                last_initial + segment["outer_initials"][0] not in transitions
            )
        last_initial = segment["outer_initials"][1]
        audits.append(segment["audit"])
        for line in segment["lines"]:
            digest.update((separator + line).encode())
            separator = "\n"
    return totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
