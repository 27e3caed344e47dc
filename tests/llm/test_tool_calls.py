"""Test tool call linking, ordering, validation and canonical JSON. All chat turns are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridemill.llm import json_values, queries
from ridemill.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    format_message,
    link_tool_calls,
    topological_sort,
)
from tests.llm.texts import to_multiset, table

LOG_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": ["integer", "null"], "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["C", 1.0]}},
        "at": {"anyOf": [{"type": "number"}, {"type": "string", "pattern": "^noon$"}]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "locate": {"type": "object"}}


def call(call_id, uses=None, name="locate", arguments=None) -> dict:
    if uses:
        name = "weather"
        arguments = json.dumps({"city": {"$result": uses}})
    return {"id": call_id, "name": name, "arguments": arguments}


def tool_call_row(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_row(conv_id, turn, call_id) -> tuple:
    return conv_id, turn, "tool", "done", None, call_id


@pytest.mark.parametrize(
    "arguments, broken",
    [
        ('{"city": "Oslo", "days": 7.0, "units": ["C", 1], "at": "noon"}', []),
        ('{"city": {"$result": "a"}, "days": null, "at": 1.5}', []),
        (
            '{"days": true, "x": 1}',
            ["$.city required", "$.days type", "$.x not allowed"],
        ),
        ('{"city": "", "days": 8}', ["$.city minLength", "$.days maximum"]),
        (
            '{"city": "a", "units": [true], "at": "dusk"}',
            ["$.at anyOf", "$.units[0] enum"],
        ),
        ("[]", ["$ type"]),
    ],
)
def test_schema_violations(arguments, broken):
    assert (
        list(json_values.violations(json_values.parse_json(arguments), WEATHER_SCHEMA))
        == broken
    )


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema_supported({"properties": {"a": {"oneOf": []}}})


@pytest.mark.parametrize(
    "text", ["{", "NaN", "1e999", "[" * 99 + "]" * 99, "[" * 10**5], ids=len
)
def test_preserves_malformed_arguments_as_text(text):
    row = {"role": "assistant", "text": "", "tool_calls": [call("a", arguments=text)]}
    formatted = format_message(row, TOOLS)
    assert formatted["problems"] == ["malformed_arguments"]
    assert json.loads(formatted["message"])["tool_calls"][0]["arguments"] == text


def test_canonical_json_normalizes_key_order_numbers_and_escapes():
    value = json_values.parse_json('{ "b": [1.0, 2.5, 1e2], "a": "\\u00e9\\n\\ud800" }')
    assert json_values.canonical(value) == '{"a":"é\\n\\ud800","b":[1,2.5,100]}'


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.sampled_from("abcdefg"), max_size=2), max_size=6))
def test_topological_sort_picks_first_ready_call(deps):
    ids, expected = list("abcdef"[: len(deps)]), []
    for _ in ids:
        pending = {ids[i] for i in range(len(ids)) if i not in expected}
        ready = [
            i for i, id_ in enumerate(ids) if id_ in pending and not deps[i] & pending
        ]
        expected += ready[:1]
    assert topological_sort(ids, deps) == expected


def test_results_follow_calls_in_dependency_order(spark):
    rows = [
        (1, 0, "user", "Rain?", None, None),
        tool_call_row(1, 1, call("w", uses="l"), call("l")),
        tool_result_row(1, 2, "w"),
        (1, 3, "assistant", "No.", [], None),
        tool_result_row(1, 4, "l"),
    ]
    linked = (
        link_tool_calls(table(spark, rows, LOG_SCHEMA), TOOLS)
        .sort("turn", "step")
        .collect()
    )
    assert not any(row.problems for row in linked)
    assert [row.message for row in linked] == [
        '{"content":"Rain?","role":"user"}',
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{},"id":"l","name":"locate"},'
        '{"arguments":{"city":{"$result":"l"}},"id":"w","name":"weather"}]}',
        '{"content":"done","role":"tool","tool_call_id":"l"}',
        '{"content":"done","role":"tool","tool_call_id":"w"}',
        '{"content":"No.","role":"assistant"}',
    ]


def test_edge_case_rows_are_preserved_and_flagged(spark, either_join):
    cases = [
        (tool_call_row(1, 1, call("a")), ["missing_result"]),
        (tool_call_row(1, 1, call("b"), None), []),
        (tool_result_row(1, 0, "b"), ["result_before_call"]),
        (tool_result_row(2, 2, "a"), ["orphan_result"]),
        (
            tool_call_row(2, 3, call(None, name=None)),
            ["missing_call_id", "missing_result", "unknown_tool"],
        ),
        (tool_result_row(2, 4, None), ["orphan_result"]),
        (
            tool_call_row(3, 1, call("a", "b"), call("b", "a")),
            ["dependency_cycle", "missing_result"],
        ),
        (
            tool_call_row(4, 1, call("a", "b")),
            ["missing_result", "unresolved_dependency"],
        ),
        (tool_call_row(4, 2, call("b", "a")), []),
        *[(tool_result_row(4, 3, "b"), ["duplicate_result"])] * 500,
        *[(tool_call_row(None, 1, call("a")), ["duplicate_call_id"])] * 500,
        (tool_result_row(None, 2, "a"), []),
        ((5, None, None, None, None, None), ["missing_role", "missing_turn"]),
        ((5, 1, "user", "x" * 3_000_000, None, None), []),
    ]
    linked_df = link_tool_calls(
        table(spark, [row for row, _ in cases], LOG_SCHEMA), TOOLS
    )
    expected = [(*row[:3], problems) for row, problems in cases]
    assert to_multiset(
        linked_df.select("conv_id", "logged_turn", "role", "problems")
    ) == to_multiset(expected)


def test_flags_call_id_reused_across_turns(spark, either_join):
    rows = [
        row
        for n in range(0, 600, 2)
        for row in (tool_call_row(1, n, call("a")), tool_result_row(1, n + 1, "a"))
    ]
    linked_df = link_tool_calls(table(spark, rows, LOG_SCHEMA), TOOLS)
    calls = [(n, 0, n, ["duplicate_call_id"]) for n in range(0, 600, 2)]
    results = [(0, 1, n, ["duplicate_result"]) for n in range(1, 600, 2)]
    assert to_multiset(
        linked_df.select("turn", "step", "logged_turn", "problems")
    ) == to_multiset(calls + results)


def test_empty_input(spark):
    assert link_tool_calls(table(spark, [], LOG_SCHEMA), TOOLS).collect() == []


def test_conversations_without_tools_round_trip(spark, data_dir):
    log_df = queries.table(spark, data_dir, "conversations")
    linked = [
        (row, json.loads(row.message)) for row in link_tool_calls(log_df, {}).collect()
    ]
    assert to_multiset(
        (r.conv_id, r.turn, m["role"], m["content"]) for r, m in linked
    ) == to_multiset(log_df)
