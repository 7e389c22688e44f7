"""Chat formatting with tool-call linking, using only built-in Spark functions.

Messages have `conv_id`, `turn`, `role` and `text`. Two roles hold JSON as their text:

    tool_call    {"id": "c2", "name": "fetch", "arguments": {"page": 3}, "after": ["c1"]}
    tool_result  {"id": "c2", "content": "any JSON value"}

`after` is optional and lists the calls whose results this one depends on. `arguments` may also be a
JSON-encoded string. Ids are scoped to their conversation.
"""

import functools
import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from installcast.llm.argument_checks import (
    merge_errors,
    error_if,
    find_schema_violations,
)
from installcast.llm.documents import null_to_empty
from installcast.operators.lookup import Lookup, join_lookups
from installcast.operators.ordering import number_rows
from installcast.sources.scratch import stage

CALL = "tool_call"
RESULT = "tool_result"
MAX_MESSAGES_PER_PART = 1024

_KEY = ["conv_id", "id"]
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    part_messages: int = MAX_MESSAGES_PER_PART,
) -> DataFrame:
    """Format each conversation as canonical JSON in `chat`, with counts and its distinct message `errors`.

    `tools` maps each tool to the JSON Schema of its arguments. Canonical JSON has sorted keys at every depth,
    no extra whitespace, and no trailing zeros in numbers, so equal chats serialize identically.

    Messages are ordered by turn, nulls first, with ties broken by id and content. A call is moved after its
    dependencies and is immediately followed by its result. If several calls or results share an id, the
    earliest is used. Invalid messages are not dropped; they stay at their turn and list their `errors`:
    malformed, duplicate_id, unknown_tool, missing_result, orphan_result, unknown_dependency,
    cyclic_dependency, missing_role, or the schema violations of their arguments.

    A conversation longer than `part_messages` is split into several rows, numbered by `part` from 0, to bound
    task memory. Null text is treated as empty, rows are deduplicated, rows with a null `conv_id` are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be at least 1")
    rows = messages.filter(isnotnull("conv_id")).select(
        "conv_id", "turn", "role", null_to_empty().alias("text")
    )
    is_tool = coalesce(col("role").isin(CALL, RESULT), lit(False))
    parsed = stage(
        _parse_tool_messages(rows.filter(is_tool), tools).distinct(), "tool-messages"
    )
    entries = _build_text_entries(rows.filter(~is_tool)).unionByName(
        _build_tool_entries(parsed)
    )

    counts = (
        size(F.filter(f"entries.{flag}", lambda is_set: is_set))
        for flag in ("is_call", "is_linked")
    )
    n_calls, n_linked = (count.cast("bigint") for count in counts)
    return (
        _assign_parts(entries, rows, part_messages)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set("entry")).alias("entries"))
        .select(
            "conv_id",
            "part",
            size("entries").cast("bigint").alias("n_messages"),
            n_calls.alias("n_calls"),
            n_linked.alias("n_linked"),
            merge_errors([flatten("entries.errors")]).alias("errors"),
            concat(
                lit('{"messages":['), array_join("entries.json", ","), lit("]}")
            ).alias("chat"),
        )
    )


def _build_entry(
    sort_keys: list[Column], fields: Mapping[str, Column], is_linked: Column
) -> Column:
    """Build a message struct ordered by `sort_keys`: anchor turn, depth, turn, id and step."""
    errors = col("errors")
    fields = {**fields, "errors": when(size(errors) > 0, errors), "role": col("role")}
    json_text = to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        _IGNORE_NULLS_OPTIONS,
    )
    return struct(
        *(key.alias(f"place_{index}") for index, key in enumerate(sort_keys)),
        json_text.alias("json"),
        errors,
        col("role").eqNullSafe(CALL).alias("is_call"),
        is_linked.alias("is_linked"),
    ).alias("entry")


def _build_text_entries(messages: DataFrame) -> DataFrame:
    sort_keys = [col("turn"), lit(0), col("turn"), lit(None).cast("string"), lit(0)]
    validated = messages.withColumn(
        "errors", merge_errors([error_if(isnull("role"), "missing_role")])
    )
    return validated.select(
        "conv_id", _build_entry(sort_keys, {"content": col("text")}, lit(False))
    )


def _parse_tool_messages(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Parse and validate calls and results, storing their arguments or content as canonical JSON in `payload`."""

    def get_field(name: str, data_type: str) -> Column:
        return try_variant_get("body", f"$.{name}", data_type)

    is_call = col("role") == CALL
    name = col("name")
    value = col("value")
    # Reading as a string yields JSON text for both an object and a JSON-encoded string.
    arguments = try_parse_json(coalesce(get_field("arguments", "string"), lit("{}")))
    dependencies = sort_array(
        array_distinct(array_compact(get_field("after", "array<string>")))
    )
    parsed = messages.withColumn("body", try_parse_json("text")).withColumns(
        {
            "id": get_field("id", "string"),
            "name": when(is_call, get_field("name", "string")),
            "after": when(is_call & (size(dependencies) > 0), dependencies),
            "value": when(is_call, arguments).otherwise(
                get_field("content", "variant")
            ),
            "unreadable_after": isnull(dependencies)
            & isnotnull(get_field("after", "string")),
        }
    )

    is_malformed = isnull("id") | (is_call & (isnull(value) | col("unreadable_after")))
    errors = error_if(is_malformed, "malformed").when(~is_call, None)
    for tool, schema in tools.items():
        errors = errors.when(name == tool, find_schema_violations(value, schema))
    return parsed.select(
        "conv_id",
        "turn",
        "role",
        *(
            when(~is_malformed, col(column)).alias(column)
            for column in ("id", "name", "after")
        ),
        to_json(when(is_malformed, col("text").cast("variant")).otherwise(value)).alias(
            "payload"
        ),
        errors.otherwise(array(lit("unknown_tool"))).alias("errors"),
    )


def _build_tool_entries(parsed: DataFrame) -> DataFrame:
    """Link calls to results. The build side of each hash join has one row per key, so it has no hot keys."""
    message = struct("turn", "name", "after", "payload")

    def get_earliest_messages(role: str, alias: str) -> DataFrame:
        with_id = parsed.filter((col("role") == role) & isnotnull("id"))
        return with_id.groupBy(*_KEY).agg(F.min(message).alias(alias))

    links = get_earliest_messages(CALL, "call").join(
        get_earliest_messages(RESULT, "result").hint("shuffle_hash"), _KEY, "full"
    )
    links = stage(links, "tool-links")
    call_order = _sort_calls_topologically(
        links.filter(isnotnull("call")).select(*_KEY, "call.turn", "call.after")
    )
    ordered_links = links.join(call_order.hint("shuffle_hash"), _KEY, "left")
    linked = parsed.join(ordered_links.hint("shuffle_hash"), _KEY, "left")

    is_call = col("role") == CALL
    has_id = isnotnull("id")
    is_first = message.eqNullSafe(when(is_call, col("call")).otherwise(col("result")))
    uses_call_order = is_first & isnotnull("call")
    errors = [
        col("errors"),
        error_if(has_id & ~is_first, "duplicate_id"),
        error_if(is_first & isnull("result"), "missing_result"),
        error_if(is_first & isnull("call"), "orphan_result"),
        error_if(is_first & is_call & col("needs_unknown"), "unknown_dependency"),
        error_if(is_first & is_call & col("is_stuck"), "cyclic_dependency"),
    ]
    turn = when(uses_call_order, col("call.turn")).otherwise(col("turn"))
    sort_keys = [
        when(uses_call_order, col("anchor")).otherwise(turn),
        when(uses_call_order, col("depth")).otherwise(0),
        turn,
        col("id"),
        when(~uses_call_order, 2).when(is_call, 0).otherwise(1),
    ]
    payload = try_parse_json("payload")
    fields = {
        "id": col("id"),
        "name": when(uses_call_order, col("call.name")).otherwise(col("name")),
        "after": col("after"),
        "arguments": when(is_call & has_id, payload),
        "content": when(~(is_call & has_id), payload),
    }
    entry = _build_entry(sort_keys, fields, is_linked=uses_call_order & ~is_call)
    return linked.withColumn("errors", merge_errors(errors)).select("conv_id", entry)


def _sort_calls_topologically(calls: DataFrame) -> DataFrame:
    """Compute a topological order with Kahn's algorithm, one level at a time across all conversations.

    A call's `anchor` is the latest turn among itself and its transitive dependencies, and `depth` orders calls
    with the same anchor. Conversations whose calls depend only on earlier turns are already in order and need
    no further iterations.
    """
    upstream_calls = calls.select(
        "conv_id", col("id").alias("need"), struct("turn").alias("provider")
    )
    deps = calls.select(*_KEY, "turn", explode("after").alias("need"))
    deps = stage(
        deps.join(upstream_calls.hint("shuffle_hash"), ["conv_id", "need"], "left"),
        "tool-needs",
    )
    edges = deps.filter(isnotnull("provider"))
    is_earlier = coalesce(col("provider.turn") < col("turn"), lit(False))
    out_of_order = Lookup.build(
        edges.filter(~is_earlier).select("conv_id").distinct(), ["conv_id"]
    )
    edges = join_lookups(edges, out_of_order, how="inner").select(*_KEY, "need")

    updates = [
        calls.select(*_KEY, "turn", col("turn").alias("anchor"), lit(0).alias("open")),
        deps.filter(isnull("provider")).select(*_KEY, lit(True).alias("needs_unknown")),
        edges.select(*_KEY, lit(1).alias("open")),
    ]
    levels = []
    for depth in itertools.count():
        aggs = [F.max(name).alias(name) for name in ("turn", "anchor", "needs_unknown")]
        state = stage(
            _union_by_name(updates)
            .groupBy(*_KEY)
            .agg(*aggs, F.sum("open").alias("open")),
            "tool-order",
        )
        ready = state.filter(col("open") == 0)
        blocked = state.filter(col("open") > 0)
        levels.append(ready.withColumn("depth", lit(depth)))
        if ready.isEmpty() or blocked.isEmpty():
            break
        resolved_calls = ready.select(
            "conv_id", col("id").alias("need"), "anchor"
        ).hint("shuffle_hash")
        resolved_edges = edges.join(resolved_calls, ["conv_id", "need"])
        updates = [
            blocked,
            resolved_edges.select(*_KEY, "anchor", lit(-1).alias("open")),
        ]
    unresolved = blocked.withColumns(
        {"anchor": col("turn"), "depth": lit(0), "is_stuck": lit(True)}
    )
    return _union_by_name([*levels, unresolved]).select(
        *_KEY, "anchor", "depth", "needs_unknown", "is_stuck"
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _assign_parts(
    entries: DataFrame, messages: DataFrame, part_messages: int
) -> DataFrame:
    """Add each entry's `part`. Distributed row numbering runs only on conversations that may need splitting."""
    oversized = Lookup.build(
        messages.groupBy("conv_id").count().filter(col("count") > part_messages),
        ["conv_id"],
    )
    single_part = entries.withColumn("part", lit(0).cast("bigint"))
    if not oversized.n_bytes:
        return single_part
    entries_to_split = join_lookups(entries, oversized, how="inner").distinct()
    numbered = stage(
        number_rows(entries_to_split, ["conv_id", "entry"], "place"), "long-chats"
    )
    start_offsets = Lookup.build(
        numbered.groupBy("conv_id").agg(F.min("place").alias("start")), ["conv_id"]
    )
    part = floor((col("place") - col("start")) / part_messages)
    multi_part = join_lookups(numbered, start_offsets).select(
        "conv_id", "entry", part.alias("part")
    )
    return (
        join_lookups(single_part, oversized)
        .filter(isnull("count"))
        .drop("count")
        .unionByName(multi_part)
    )
