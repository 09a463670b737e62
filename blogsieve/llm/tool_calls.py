"""Convert chat logs with tool calls into validated, canonical JSON for training.

Each input row is a turn with ``conv_id``, ``turn``, ``role`` and ``text``. Assistant turns may
contain tool calls, and tool or user turns may contain results, which can arrive in any order::

    <tool_call>{"id": "b", "name": "search", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

Messages are reordered so that each result directly follows its call, and each call follows the
results it depends on.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blogsieve.llm.json_schema import (
    canonical,
    check_schema,
    parse_object,
    find_violations,
)
from blogsieve.llm.storage import write_shared_table
from blogsieve.operators.ranking import add_preceding_sum
from blogsieve.operators.skew import join_lookup

_CALL = "tool_call"
_RESULT = "tool_result"
_TEXT = "text"
_TAG_OF_ROLE = {"assistant": _CALL, "tool": _RESULT, "user": _RESULT}

# ``needs`` lists the ids of a call's dependencies that are not in the same turn.
_MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, tie bigint, slot int, kind string, json string, "
    "call_id string, needs array<string>, problems array<string>"
)


def _extract_tagged_blocks(text: str, tag: str) -> tuple[str, list[dict], list[str]]:
    """Return the remaining text, the parsed valid blocks, and one problem per malformed block."""
    plain_text, *segments = text.split(f"<{tag}>")
    text_parts = [plain_text]
    blocks = []
    problems = []
    for segment in segments:
        body, closing_tag, plain_text = segment.partition(f"</{tag}>")
        block = parse_object(body) if closing_tag else None
        if block and isinstance(block.get("id"), str):
            blocks.append(block)
            text_parts.append(plain_text)
        else:
            problems.append(f"malformed_{tag}")
            text_parts.append(f"<{tag}>{segment}")
    return "".join(text_parts).strip() if blocks else text, blocks, problems


def _get_dependencies(call: dict) -> list[str]:
    depends_on = call.get("depends_on") or []
    ids = depends_on if isinstance(depends_on, list) else [depends_on]
    return sorted(
        {dep_id if isinstance(dep_id, str) else canonical(dep_id) for dep_id in ids}
    )


def topological_order(calls: list[dict]) -> list[int]:
    """Sort call indices with Kahn's algorithm, ties in input order. Omit calls a cycle blocks."""
    ids = {call["id"] for call in calls}
    in_degree = [0] * len(calls)
    dependents = defaultdict(list)
    for index, call in enumerate(calls):
        for dep_id in ids.intersection(_get_dependencies(call)):
            in_degree[index] += 1
            dependents[dep_id].append(index)
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents.pop(calls[order[-1]]["id"], ()):
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return order


def _build_call_messages(
    calls: list[dict], tools: Mapping[str, Mapping]
) -> Iterator[dict]:
    order = topological_order(calls)
    ids = {call["id"] for call in calls}
    blocked = set(range(len(calls))).difference(order)
    for index in [*order, *sorted(blocked)]:
        call, problems = calls[index], ["dependency_cycle"] * (index in blocked)
        name = call.get("name")
        arguments = call.get("arguments", {})
        if (
            isinstance(arguments, str)
            and (parsed := parse_object(arguments)) is not None
        ):
            arguments = parsed
        if isinstance(name, str) and name in tools:
            violations = find_violations(arguments, tools[name])
            problems += [f"invalid_argument {violation}" for violation in violations]
        else:
            problems.append("unknown_tool")
        depends_on = _get_dependencies(call)
        body = {
            "id": call["id"],
            "name": name,
            "arguments": arguments,
            "depends_on": depends_on,
        }
        yield {
            "kind": _CALL,
            "json": canonical({"role": _CALL, **body}),
            "call_id": call["id"],
            "needs": [dep_id for dep_id in depends_on if dep_id not in ids],
            "problems": problems,
        }


def _build_turn_messages(
    role: str, text: str, tools: Mapping[str, Mapping]
) -> Iterator[dict]:
    """Yield a turn's text message, followed by its tool calls or results."""
    tag = _TAG_OF_ROLE.get(role)
    content, blocks, problems = (
        _extract_tagged_blocks(text, tag) if tag else (text, [], [])
    )
    if not tag and role != "system":
        problems.append("unknown_role")
    if content or not blocks:
        body = canonical({"role": role, "content": content})
        yield {"kind": _TEXT, "json": body, "problems": problems}
    if tag == _CALL:
        yield from _build_call_messages(blocks, tools)
        return
    for block in blocks:
        body = canonical(
            {"role": _RESULT, "id": block["id"], "content": block.get("content")}
        )
        yield {"kind": _RESULT, "json": body, "call_id": block["id"], "problems": []}


def _parse_turns(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message, with a ``chat`` join key and its log position in ``place``."""
    schema = to_arrow_schema(StructType.fromDDL(_MESSAGE_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages = [
                {**turn, **message, "slot": slot}
                for turn in batch.to_pylist()
                for slot, message in enumerate(
                    _build_turn_messages(turn["role"], turn["text"], tools)
                )
            ]
            yield pa.RecordBatch.from_pylist(messages, schema)

    rows = turns.select(
        "conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("tie")
    )
    position = F.struct(F.col("turn").isNull().alias("last"), "turn", "tie", "slot")
    return (
        rows.fillna({"text": ""})
        .mapInArrow(parse_batches, _MESSAGE_SCHEMA)
        .withColumns({"chat": F.struct("conv_id"), "place": position})
        .drop("conv_id", "turn", "tie", "slot")
    )


def _collect_flags(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def _link_results_to_calls(messages: DataFrame) -> DataFrame:
    """Add an ``anchor`` sort key: the message's own position, or that of its matching call."""
    is_call = F.col("kind") == _CALL
    is_result = F.col("kind") == _RESULT
    tool_messages = messages.where(is_call | is_result)
    join_keys = ["chat", "call_id"]
    # Aggregate to one row per id, so a heavily reused id cannot cause join fan-out.
    call_stats = write_shared_table(
        tool_messages.groupBy(*join_keys).agg(
            F.count_if(is_call).alias("calls"),
            F.count_if(is_result).alias("results"),
            F.min(F.when(is_call, F.col("place"))).alias("called_at"),
        )
    ).hint("shuffle_hash")

    n_calls = F.col("calls")
    n_results = F.col("results")
    problems = _collect_flags(
        repeated_call_id=is_call & (n_calls > 1),
        missing_result=is_call & (n_results == 0),
        repeated_result=is_result & (n_results > 1),
        orphan_result=is_result & (n_calls == 0),
    )
    linked_df = tool_messages.join(call_stats, join_keys).withColumns(
        {
            "anchor": F.when(n_calls == 1, F.col("called_at")).otherwise(
                F.col("place")
            ),
            "problems": F.concat("problems", problems),
        }
    )
    dependencies = tool_messages.selectExpr(
        "chat", "place", "call_id AS caller", "explode(needs) AS call_id"
    )
    unmet_df = dependencies.join(call_stats, join_keys, "left").where(
        "called_at IS NULL OR called_at > place"
    )
    dependency_problems = unmet_df.selectExpr(
        "chat", "place", "caller AS call_id", "array('unmet_dependency') AS problems"
    )
    unlinked_df = messages.where(F.col("kind") == _TEXT).unionByName(
        dependency_problems, allowMissingColumns=True
    )
    columns = ["chat", "anchor", "place", "kind", "json", "call_id", "problems"]
    self_anchored_df = unlinked_df.withColumn("anchor", F.col("place"))
    return self_anchored_df.select(columns).union(linked_df.select(columns))


def _assign_parts(messages: DataFrame, sort_key: Column, max_bytes: int) -> DataFrame:
    """Add a ``part`` number. Only chats over ``max_bytes`` need the range sort and running sum."""
    sized_df = messages.withColumn(
        "bytes", 1 + F.octet_length(F.coalesce("json", "call_id"))
    )
    chat_sizes = sized_df.groupBy("chat").agg(F.sum("bytes").alias("total"))
    long_chats = write_shared_table(chat_sizes.where(F.col("total") > max_bytes))
    if long_chats.isEmpty():
        return messages.withColumn("part", F.lit(0).cast("long"))
    chat_starts = write_shared_table(
        add_preceding_sum(long_chats, ["chat"], "total", "chat_start")
    )
    joined_df = join_lookup(
        sized_df, chat_starts, ["chat"], "left", spread_by=["place"]
    )
    offsets = add_preceding_sum(
        joined_df.where("total IS NOT NULL"), ["chat", sort_key], "bytes", "offset"
    )
    parts = offsets.selectExpr(
        *messages.columns, f"(offset - chat_start) div {max_bytes} AS part"
    )
    return parts.union(
        joined_df.where("total IS NULL").select(*messages.columns, F.lit(0))
    )


def format_chats(
    turns: DataFrame, tools: Mapping[str, Mapping], max_part_bytes: int = 1 << 20
) -> DataFrame:
    """Serialise each conversation and validate its calls against the schemas in ``tools``.

    Returns ``conv_id``, ``part``, ``json``, ``n_messages``, ``n_calls``, ``problems`` (with their
    turn and call id) and ``valid``. A conversation is one row unless it exceeds ``max_part_bytes``,
    in which case it is split at message boundaries into parts with increasing numbers.

    No data is dropped. Malformed blocks stay in the text, results without exactly one matching call
    keep their position, and calls in a cycle come last in their turn. Each case is reported in
    ``problems``, as is a dependency on a later turn. Null text is treated as empty and a null role
    as unknown. Null ``conv_id``s form one conversation, null turns sort last, ties are broken by a
    content hash, and duplicate rows produce duplicate messages. Other columns are ignored, and
    empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    sort_key = F.struct(
        "anchor", F.col("kind").eqNullSafe(_RESULT).alias("is_result"), "place"
    )
    messages = _assign_parts(
        _link_results_to_calls(write_shared_table(_parse_turns(turns, tools))),
        sort_key,
        max_part_bytes,
    )

    def add_location(problem: Column) -> Column:
        return F.struct("place.turn", "call_id", problem.alias("problem"))

    entry = F.struct(
        sort_key, "json", F.transform("problems", add_location).alias("problems")
    )
    chats = messages.groupBy("chat", "part").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.count("json").alias("n_messages"),
        F.count_if(F.col("kind") == _CALL).alias("n_calls"),
    )
    messages_json = F.array_join("entries.json", ",")
    problems = F.flatten("entries.problems")
    return chats.select(
        "chat.conv_id",
        "part",
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
        "n_messages",
        "n_calls",
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
    )
