"""Repair the structure of conversations and record an audit trail of every edit.

A typical conversation is shuffled once and repaired in a single search. A long one is split into
parts that run in separate tasks: each part's edit cost is computed for every pair of start and end
stages, a shortest-path search over those costs picks the boundary stages, and each part is then
edited independently. The result is identical to searching the whole conversation at once.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.frames import Workspace, broadcast_if_small
from touchline.llm.shortest_path import Node, find_shortest_path
from touchline.llm.tasks import Batches, map_partitions
from touchline.llm.turn_edits import (
    CLOSED,
    DELETE,
    INSERT,
    OPEN_STAGES,
    START,
    EditCosts,
    cheapest_edits,
    apply_edits,
    encode_turn,
)
from touchline.operators.shaping import look_up

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Maximum number of turns held in memory for a single search.
MAX_TURNS_PER_PART = 2048

_DEFAULT_COSTS = EditCosts()
_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_UNUSABLE_FAULTS = ("blank", "duplicate")

_SORT_KEYS = ("turn", "role", "text")
_PART_KEYS = ("conv_id", "part")
_AUDIT_SCHEMA = f"{', '.join(f'{name} long' for name in COUNT_COLUMNS)}, audit string"
_REPAIRED_SCHEMA = f"conv_id long, part long, {_AUDIT_SCHEMA}, messages array<struct<role: string, text: string>>"
_PATH_COSTS_SCHEMA = """conv_id long, part long, last_turn long, last_role string,
    ways array<struct<first_stage: int, last_stage: int, cost: long>>"""
_PART_BOUNDARIES_SCHEMA = """conv_id long, part long, first_stage int, last_stage int, turn_before long,
    role_before string"""

Rows = Iterable[dict]


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = _DEFAULT_COSTS,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Repair conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation with at most ``part_turns`` rows produces one row, flagged ``whole``. A longer
    one produces a row per part, ordered by ``part``, with additive counts. Each row contains:

    ``blank``, ``duplicate``, ``truncated``
        Row counts by first matching fault: whitespace only; same role and text as an earlier row;
        no final full stop, question mark or exclamation mark. The first two are always deleted.
    ``gaps``, ``illegal``
        Counts of skipped turn numbers and of invalid role transitions between adjacent rows.
    ``cost``, ``audit``
        The minimum-cost edits, one letter each: Keep, Rerole, Delete or Insert. Ties are broken
        by the alphabetical order of the audit trail.
    ``messages``
        The roles and full texts after applying the edits.

    Roles are identified by their first letter. Rows are sorted by turn (nulls first), role and
    text. A null role or text is treated as an empty string, repeated rows count as duplicates, and
    rows with a null ID are dropped. Other columns are ignored. Empty input gives empty output.
    """
    valid_df = turns_df.where(col("conv_id").isNotNull()).select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    long_ids_df = (
        valid_df.groupBy("conv_id")
        .count()
        .where(col("count") > part_turns)
        .select("conv_id")
    )
    long_count = long_ids_df.count()
    if not long_count:
        return _repair_whole(valid_df, costs)
    long_ids_df = broadcast_if_small(long_ids_df, long_count)
    parts_df = _repair_in_parts(
        valid_df.join(long_ids_df, "conv_id", "semi"), costs, part_turns
    )
    return _repair_whole(
        valid_df.join(long_ids_df, "conv_id", "anti"), costs
    ).unionByName(parts_df)


def build_repair_report(repaired_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the counts, audit trail and ``repaired_sha256`` per ``conv_id`` in ``expected_df``.

    The digest covers the messages as ``role:text`` lines and is computed incrementally over the
    parts of a long conversation. A conversation missing from ``repaired_df`` gets zero counts and
    an empty audit trail.
    """
    lines = transform(
        "messages", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    serialized_df = repaired_df.withColumn("lines", array_join(lines, "\n")).drop(
        "messages"
    )
    whole_df = serialized_df.where("whole").withColumn(
        "repaired_sha256", sha2("lines", 256)
    )
    schema = f"conv_id long, {_AUDIT_SCHEMA}, repaired_sha256 string"
    merged_df = _map_sorted_groups(
        serialized_df.where("NOT whole"), ["conv_id"], ["part"], _merge_parts, schema
    )
    report_df = merged_df.unionByName(whole_df.select(merged_df.columns))
    ids_df = expected_df.select(col("conv_id").cast("long")).dropna().distinct()
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids_df.join(report_df, "conv_id", "left").fillna(
        dict.fromkeys(COUNT_COLUMNS, 0) | defaults
    )


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are numbered consecutively from 0. Turns flagged ``inserted`` have empty text that must
    be filled in or masked later. Conversations with no messages left produce no rows, and other
    columns are ignored. For a long conversation, only the part sizes are shuffled to a single task.
    """
    parts_df = repaired_df.where("NOT whole").select(*_PART_KEYS, "messages")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    offsets_df = parts_df.select(*_PART_KEYS, size("messages").alias("size")).select(
        *_PART_KEYS, (F.sum("size").over(part_window) - col("size")).alias("start")
    )
    whole_df = repaired_df.where("whole").select(
        *_PART_KEYS, "messages", lit(0).alias("start")
    )
    return (
        whole_df.unionByName(parts_df.join(offsets_df, list(_PART_KEYS)))
        .select("conv_id", "start", posexplode("messages").alias("place", "message"))
        .select("conv_id", (col("start") + col("place")).alias("turn"), "message.*")
        .withColumn("inserted", col("text") == "")
    )


def _repair_whole(turns_df: DataFrame, costs: EditCosts) -> DataFrame:
    repaired_df = _map_sorted_groups(
        turns_df,
        ["conv_id"],
        _SORT_KEYS,
        partial(_repair_part, costs=costs),
        _REPAIRED_SCHEMA,
    )
    return repaired_df.withColumn("whole", lit(True))


def _repair_in_parts(
    turns_df: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Collapse identical rows into a ``copies`` count, then range-partition and repair each part.

    Part sizes stay bounded regardless of how the turn numbers are distributed.
    """
    deduped_df = turns_df.groupBy("conv_id", *_SORT_KEYS).agg(
        count("*").alias("copies")
    )
    deduped_df = deduped_df.withColumn("digest", sha2("text", 256))
    message_keys = ["conv_id", "role", "digest"]
    position = struct("turn")
    first_seen_df = deduped_df.groupBy(*message_keys).agg(
        F.min(position).alias("first_place")
    )
    sorted_df = (
        look_up(deduped_df, first_seen_df, message_keys, "inner")
        .select(
            "conv_id",
            *_SORT_KEYS,
            "copies",
            (position > col("first_place")).alias("said_before"),
        )
        .repartitionByRange("conv_id", *_SORT_KEYS)
        .sortWithinPartitions("conv_id", *_SORT_KEYS)
        .withColumn("part", expr(f"monotonically_increasing_id() div {part_turns:d}"))
    )
    # Materialize the parts, since recomputing the range partitioning could move their boundaries.
    parts_df = Workspace(turns_df.sparkSession).save(sorted_df, lasting=True)
    path_costs_df = _map_sorted_groups(
        parts_df,
        _PART_KEYS,
        _SORT_KEYS,
        partial(_compute_path_costs, costs=costs),
        _PATH_COSTS_SCHEMA,
    )
    boundaries_df = _map_sorted_groups(
        path_costs_df,
        ["conv_id"],
        ["part"],
        _resolve_part_boundaries,
        _PART_BOUNDARIES_SCHEMA,
    )
    joined_df = parts_df.join(boundaries_df, list(_PART_KEYS))
    repaired_df = _map_sorted_groups(
        joined_df,
        _PART_KEYS,
        _SORT_KEYS,
        partial(_repair_part, costs=costs),
        _REPAIRED_SCHEMA,
    )
    return repaired_df.withColumn("whole", lit(False))


def _detect_faults(rows: Rows) -> list[dict]:
    """Annotate each row of a part with its first matching ``fault``, or None."""
    rows, seen = list(rows), set()
    for row in rows:
        message_key = (row["role"], row["text"])
        stripped_text = row["text"].rstrip(_WHITESPACE)
        if not stripped_text:
            row["fault"] = "blank"
        elif message_key in seen or row.get("said_before"):
            row["fault"] = "duplicate"
        else:
            row["fault"] = (
                None if stripped_text.endswith(_SENTENCE_ENDS) else "truncated"
            )
        seen.add(message_key)
    return rows


def _filter_usable_rows(rows: Rows) -> list[dict]:
    """Exclude blank and duplicate rows from the edit search.

    Deleting such a row immediately adds no cost, and its audit trail sorts before one that inserts
    ahead of the row.
    """
    return [row for row in rows if row["fault"] not in _UNUSABLE_FAULTS]


def _encode_symbols(usable_rows: Rows) -> str:
    return "".join(
        encode_turn(row["role"], row["fault"] == "truncated") for row in usable_rows
    )


def _repair_part(part: Rows, costs: EditCosts) -> Iterator[dict]:
    rows = _detect_faults(part)
    first_row = rows[0]
    usable_rows = _filter_usable_rows(rows)
    first_stage = first_row.get("first_stage", START)
    last_stage = first_row.get("last_stage", CLOSED)
    cost, edits = cheapest_edits(
        _encode_symbols(usable_rows), costs, first_stage, last_stage
    )
    counts = _count_faults(rows)
    counts["cost"] = cost + costs.delete * sum(
        counts[fault] for fault in _UNUSABLE_FAULTS
    )
    yield {name: counts[name] for name in COUNT_COLUMNS} | {
        "conv_id": first_row["conv_id"],
        "part": first_row.get("part", 0),
        "audit": "".join(_build_audit_trail(rows, edits)),
        "messages": list(
            apply_edits(
                map(itemgetter("role", "text"), usable_rows), edits, first_stage
            )
        ),
    }


def _count_faults(rows: list[dict]) -> Counter:
    """Count a part's row faults, turn gaps and invalid role transitions."""
    counts = Counter(row["fault"] for row in rows)
    for row in rows:
        if extra_copies := row.get("copies", 1) - 1:
            counts["blank" if row["fault"] == "blank" else "duplicate"] += extra_copies
            counts["illegal"] += extra_copies
    turn_roles = [(row["turn"], row["role"]) for row in rows]
    if rows[0].get("role_before") is not None:
        turn_roles.insert(0, (rows[0]["turn_before"], rows[0]["role_before"]))
    for (prev_turn, prev_role), (turn, role) in pairwise(turn_roles):
        counts["illegal"] += prev_role[:1] + role[:1] not in _VALID_ROLE_TRANSITIONS
        if prev_turn is not None:
            counts["gaps"] += max(turn - prev_turn - 1, 0)
    return counts


def _build_audit_trail(rows: Rows, edits: str) -> Iterator[str]:
    """Yield the edits for usable rows, interleaved in row order with deletions for the rest."""
    row_edits = iter(re.findall(f"{INSERT}*.?", edits))
    for row in rows:
        yield DELETE if row["fault"] in _UNUSABLE_FAULTS else next(row_edits)
        yield DELETE * (row.get("copies", 1) - 1)
    yield from row_edits


def _compute_path_costs(part: Rows, costs: EditCosts) -> Iterator[dict]:
    """Compute a part's minimum cost for each feasible stage pair, ordered by audit trail."""
    rows = _detect_faults(part)
    symbols = _encode_symbols(_filter_usable_rows(rows))
    last_row = rows[-1]
    paths = sorted(
        (result[1], (first_stage, last_stage, result[0]))
        for first_stage, last_stage in product(OPEN_STAGES, (*OPEN_STAGES, CLOSED))
        if (result := cheapest_edits(symbols, costs, first_stage, last_stage))
    )
    yield {name: last_row[name] for name in _PART_KEYS} | {
        "last_turn": last_row["turn"],
        "last_role": last_row["role"][:1],
        "ways": [path for _, path in paths],
    }


def _resolve_part_boundaries(priced: Rows) -> Iterator[dict]:
    """Yield each part's first and last stage on the minimum-cost path through a conversation."""
    parts = list(priced)

    def get_edges(part_index: int) -> Iterable[tuple[int, dict]]:
        return enumerate(
            parts[part_index]["ways"] if 0 <= part_index < len(parts) else ()
        )

    def get_outgoing_edges(node: Node) -> Iterator:
        for rank, edge in get_edges(node[0]):
            if edge["first_stage"] == node[1]:
                yield rank, edge["cost"], (node[0] + 1, edge["last_stage"])

    def get_incoming_edges(node: Node) -> Iterator:
        for rank, edge in get_edges(node[0] - 1):
            if edge["last_stage"] == node[1]:
                yield rank, edge["cost"], (node[0] - 1, edge["first_stage"])

    path = find_shortest_path(
        (0, START), (len(parts), CLOSED), get_outgoing_edges, get_incoming_edges
    )
    boundary = {"first_stage": START}
    for part, (_, (_, stage)) in zip(parts, path.steps, strict=True):
        yield {name: part[name] for name in _PART_KEYS} | boundary | {
            "last_stage": stage
        }
        boundary = {
            "first_stage": stage,
            "turn_before": part["last_turn"],
            "role_before": part["last_role"],
        }


def _merge_parts(parts: Rows) -> Iterator[dict]:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        counts.update({name: part[name] for name in COUNT_COLUMNS})
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(f"{separator}{part['lines']}".encode())
            separator = "\n"
    merged = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    yield {"conv_id": part["conv_id"], **counts, **merged}


def _map_sorted_groups(
    df: DataFrame,
    group_keys: Iterable[str],
    sort_keys: Iterable[str],
    func: Callable[[Rows], Rows],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func``, flushing results as new batches arrive."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        indexed_rows = (
            (n, row) for n, batch in enumerate(batches) for row in batch.to_pylist()
        )
        results, last_flush_index, batch_index = [], 0, 0

        def track_batch_index(group: Iterable[tuple[int, dict]]) -> Rows:
            nonlocal batch_index
            for batch_index, row in group:
                yield row

        get_key = itemgetter(*group_keys)
        for _, group in groupby(indexed_rows, lambda item: get_key(item[1])):
            results += func(track_batch_index(group))
            if batch_index > last_flush_index:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, last_flush_index = [], batch_index
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return map_partitions(
        df.repartition(*group_keys).sortWithinPartitions(*group_keys, *sort_keys),
        process_partition,
        schema,
    )
