"""Format chat logs for training: join tool results to their calls, then order and validate both.

Logs record results in arrival order and calls in the order the model generated them. In the
output, each message's calls are topologically sorted by dependency, and the results follow the
message in the same order. Calls and results are hash-joined on call id. Conversations are never
collected into a single row or task, so they can be arbitrarily long.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridemill.llm import blocks, json_values
from ridemill.llm.json_values import Schema
from ridemill.operators.joins import salted_join
from ridemill.operators.lineage import checkpoint, prepare_lookup, checkpoint_to_parquet

TOOL_CALLS_TYPE = "array<struct<id string, name string, arguments string>>"
FORMATTED_MESSAGE_SCHEMA = "message string, problems array<string>, calls array<struct<id string, needs array<string>>>"


def topological_sort(
    call_ids: Sequence[str | None], dependencies: Sequence[set[str]]
) -> list[int]:
    """Return call positions in dependency order, breaking ties by input order.

    Dependencies outside `call_ids` are ignored. Calls in or downstream of a cycle are omitted.
    """
    known_ids = set(call_ids)
    dependants = defaultdict(list)
    pending_deps = [deps & known_ids for deps in dependencies]
    for position, deps in enumerate(pending_deps):
        for call_id in deps:
            dependants[call_id].append(position)
    ready = [position for position, deps in enumerate(pending_deps) if not deps]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for position in dependants.pop(call_ids[order[-1]], ()):
            pending_deps[position].remove(call_ids[order[-1]])
            if not pending_deps[position]:
                heapq.heappush(ready, position)
    return order


def _validate_call(call: dict, tools: Mapping[str, Schema]) -> tuple[dict, list[str]]:
    errors = [] if call["id"] is not None else ["missing_call_id"]
    if call["name"] not in tools:
        errors.append("unknown_tool")
    try:
        arguments = json_values.parse_json(call["arguments"] or "{}")
    except ValueError:
        return call, [*errors, "malformed_arguments"]
    violations = json_values.violations(arguments, tools.get(call["name"], True))
    errors.extend(
        f"invalid_arguments: {call['name']} {violation}" for violation in violations
    )
    return call | {"arguments": arguments}, errors


def format_message(row: dict, tools: Mapping[str, Schema]) -> dict:
    """Return a message's canonical JSON, message-level validation errors and sorted calls."""
    validated = [
        _validate_call(call, tools) for call in row["tool_calls"] or () if call
    ]
    calls = [call for call, _ in validated]
    errors = {error for _, call_errors in validated for error in call_errors}
    dependencies = [json_values.results_used(call["arguments"]) for call in calls]
    order = topological_sort([call["id"] for call in calls], dependencies)
    if blocked := sorted(set(range(len(calls))).difference(order)):
        errors.add("dependency_cycle")
    order += blocked

    message = {"role": row["role"], "content": row["text"]}
    if calls:
        message["tool_calls"] = [calls[position] for position in order]
    if row["role"] == "tool":
        message["tool_call_id"] = row["call_id"]
    elif row["role"] is None:
        errors.add("missing_role")
    return {
        "message": json_values.canonical(message),
        "problems": sorted(errors),
        "calls": [
            {"id": calls[p]["id"], "needs": sorted(dependencies[p])} for p in order
        ],
    }


def _format_batches(
    tools: Mapping[str, Schema], result_type: pa.DataType, batches: blocks.Batches
) -> blocks.Batches:
    for block in blocks.split_batches(batches, "text"):
        rows = block.select(["role", "text", "tool_calls", "call_id"]).to_pylist()
        formatted = pa.array([format_message(row, tools) for row in rows], result_type)
        yield block.drop_columns(["text", "tool_calls"]).append_column(
            "formatted", formatted
        )


def _format_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Apply `format_message` to each row and add a `source` key shared only by identical messages."""

    def optional_column(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(
            data_type
        )

    projected = messages.select(
        "conv_id",
        "turn",
        F.col("role").cast("string"),
        F.when(
            F.col("role") == "tool", optional_column("tool_call_id", "string")
        ).alias("call_id"),
        blocks.to_valid_utf8("text").alias("text"),
        optional_column("tool_calls", TOOL_CALLS_TYPE).alias("tool_calls"),
    )
    result_type = StructType.fromDDL(FORMATTED_MESSAGE_SCHEMA)
    schema = (
        projected.drop("text", "tool_calls")
        .schema.add("formatted", result_type)
        .toNullable()
    )
    format_partition = partial(_format_batches, dict(tools), to_arrow_type(result_type))
    formatted = blocks.map_batches(projected, format_partition, schema)
    source_key = F.struct(
        "conv_id", "turn", F.xxhash64("formatted.message").alias("digest")
    )
    columns = (
        "conv_id",
        "turn",
        "role",
        "call_id",
        "formatted.*",
        source_key.alias("source"),
    )
    return checkpoint_to_parquet(formatted.select(*columns))


def _call_join_key(call_id_col: str) -> Column:
    """Build a call's join key. Using a struct lets it match even when `conv_id` is null."""
    return F.struct("conv_id", F.col(call_id_col).alias("id")).alias("link")


def _build_flag_array(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _ledger(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate `first_call`, `n_calls` and `n_results` per join key, excluding null call ids."""
    first_call = F.min(F.struct("turn", "step")).alias("first_call")
    call_counts = calls.groupBy("link").agg(first_call, F.count("*").alias("n_calls"))
    result_counts = results.groupBy("link").agg(F.count("*").alias("n_results"))
    call_stats = call_counts.join(result_counts.hint("shuffle_hash"), "link", "left")
    return checkpoint(call_stats.where("link.id IS NOT NULL"))


def _skew_join_call_stats(df: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Left-join `call_stats` with a salted hash join to handle skew from reused or missing ids."""
    return salted_join(df, call_stats, ["link"], "left", "shuffle_hash")


def _find_call_link_errors(calls: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Return the distinct `link_problems` for each `source` message with call linking errors."""
    error_flags = _build_flag_array(
        missing_result=F.isnull("n_results"), duplicate_call_id=F.col("n_calls") > 1
    )
    calls_with_stats = _skew_join_call_stats(calls.select("source", "link"), call_stats)
    dependencies = calls.select(
        "source", "conv_id", "turn", F.explode("needs").alias("needed")
    )
    unresolved = (
        _skew_join_call_stats(
            dependencies.select("source", "turn", _call_join_key("needed")), call_stats
        )
        .where(F.isnull("first_call") | (F.col("first_call.turn") > F.col("turn")))
        .select("source", F.lit("unresolved_dependency"))
    )
    errors = calls_with_stats.select(
        "source", F.explode(error_flags).alias("problem")
    ).union(unresolved)
    error_types = F.collect_set("problem").alias("link_problems")
    return prepare_lookup(errors.groupBy("source").agg(error_types))


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Join tool results to their calls and return one formatted, validated row per message.

    `messages` requires `conv_id`, `turn`, `role` and `text`. Optional columns are `tool_calls`
    (structs of id, name and JSON arguments) and, for the `tool` role, `tool_call_id`. An argument
    of the form `{"$result": id}` references that call's result. `tools` maps each tool name to its
    JSON Schema.

    The output columns are `conv_id`, `turn`, `step`, `logged_turn`, `role`, `message` (canonical
    JSON) and `problems`. Sorting by the first three gives the transcript. A result takes its call's
    turn, with the call's 1-based position as its step; other messages keep their turn and have
    step 0. Nothing is dropped or repaired. `problems` is a sorted list of validation errors:

    - calls: `unknown_tool`, `malformed_arguments` (kept as text; null or empty is read as `{}`),
      `invalid_arguments: ...`, `dependency_cycle` (those calls sort last), `unresolved_dependency`
      (on an unknown or later call), `missing_call_id`, `missing_result` and `duplicate_call_id`
      (results are matched to the earliest call with that id);
    - results: `orphan_result`, `result_before_call` and `duplicate_result`;
    - any message: `missing_role` and `missing_turn`.

    Null text becomes empty content, and rows with a null `conv_id` form one conversation. Duplicate
    rows and rows that share a turn are preserved; they are flagged as duplicates only if they
    repeat a call id. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    for schema in tools.values():
        json_values.check_schema_supported(schema)
    formatted = _format_messages(messages, tools)
    is_result = F.col("role").eqNullSafe("tool")

    calls = formatted.select(
        "source", "conv_id", "turn", F.posexplode("calls").alias("place", "call")
    )
    step = (F.col("place") + 1).alias("step")
    calls = calls.select(
        "source", "conv_id", "turn", step, _call_join_key("call.id"), "call.needs"
    )
    results = formatted.where(is_result).select("*", _call_join_key("call_id"))
    call_stats = _ledger(calls, results)

    result_errors = _build_flag_array(
        orphan_result=F.isnull("first_call"),
        result_before_call=F.col("turn") < F.col("first_call.turn"),
        duplicate_result=F.col("n_results") > 1,
    )
    has_calls = F.size("calls") > 0
    call_errors = _find_call_link_errors(calls, call_stats)
    linked = (
        _skew_join_call_stats(results, call_stats)
        .withColumn("link_problems", result_errors)
        .unionByName(
            formatted.where(~is_result & has_calls).join(call_errors, "source", "left"),
            True,
        )
        .unionByName(formatted.where(~is_result & ~has_calls), True)
    )
    link_errors = F.coalesce("link_problems", F.array())
    errors = F.concat(
        "problems", link_errors, _build_flag_array(missing_turn=F.isnull("turn"))
    )
    return linked.select(
        "conv_id",
        F.nvl2("first_call", "first_call.turn", "turn").alias("turn"),
        F.coalesce("first_call.step", F.lit(0)).alias("step"),
        F.col("turn").alias("logged_turn"),
        "role",
        "message",
        F.sort_array(errors).alias("problems"),
    )
