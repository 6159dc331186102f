"""Repair the structure of conversations ``(conv_id, turn, role, text)`` with minimum-cost edits.

A repaired conversation is empty, or has an optional system message followed by pairs of user and assistant messages.
Roles are identified by their first character. Ties between minimum-cost repairs go to the lexicographically smallest
audit string, which consists of the initials of the edits: Delete, Insert, Keep and Rerole.

A message has at most one fault, the first that applies: *blank* (only ASCII whitespace), *duplicate* (same role and
text as an earlier message), or *truncated* (its last non-whitespace character is not one of ``.!?``). Blank and
duplicate messages are always deleted.

Messages are ordered by turn (nulls first), then role, then text. A null role or text is treated as empty, a repeated
row is a duplicate, and rows with a null ``conv_id`` form one ordinary conversation. Other columns are ignored.

Each conversation is collected into one row in a single shuffle, and only one byte per message is sent to Python.
Oversized conversations are split into parts, whose boundary states are resolved by a tree reduction of
``repair_paths`` transfer matrices.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    char,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_count,
    rpad,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pagesift.llm import repair_paths as paths
from pagesift.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    slice_by_bytes,
    to_struct_array,
    text_buffer,
    sanitized_text,
)
from pagesift.llm.repair_paths import RepairCosts
from pagesift.operators.joins import lookup_join
from pagesift.operators.ordering import with_position
from pagesift.workspace import checkpoint, materialize

FAULTS = ("blank", "duplicate", "truncated")

_MESSAGE_ORDER = ["conv_id", "turn", "role", "text"]
_MESSAGES_PER_CALL = 2**14
_TRANSFER_SHAPE = (2, paths.N_STATES, paths.N_STATES)
_FIRST_CODE = ord("A")
_ILLEGAL_PAIR = r"(?s)(?!su|ua|au).(?=.)"


def repair_conversations(
    conversations: DataFrame,
    costs: RepairCosts = RepairCosts(),
    *,
    part_messages: int = 1024,
) -> DataFrame:
    """Return ``(conv_id, part, whole, cost, edits)`` with one row per conversation, or per part if not ``whole``.

    ``edits`` lists ``(edit, turn, fault, old_role, role, text)`` in order, and ``part`` orders the rows. An inserted
    message has empty text and a null turn and old role. No task holds more than ``part_messages`` messages of a
    conversation, and that limit does not affect the repair. An empty input produces no rows.
    """
    if part_messages < 2:
        raise ValueError("a part must have room for two messages")
    role = coalesce("role", lit("")).alias("role")
    join_key = xxhash64("conv_id").alias("key")
    messages = conversations.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        role,
        sanitized_text(),
        join_key,
    )
    oversized_keys = checkpoint(
        messages.groupBy("key")
        .count()
        .filter(col("count") > part_messages)
        .select("key")
    )
    if oversized_keys.isEmpty():
        return _with_edits(_group_whole_conversations(messages), costs)
    within_limit, oversized = (
        lookup_join(messages, oversized_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    parts = materialize(_parts(oversized, part_messages), "conversation-parts")
    transfers = checkpoint(
        parts.select("conv_id", "part", _transfer_matrix(costs).alias("transfer"))
    )
    parts_with_states = parts.join(
        _resolve_boundary_states(transfers, costs, part_messages, part_messages**2),
        "part",
    )
    return _with_edits(
        _group_whole_conversations(within_limit).unionByName(
            parts_with_states.withColumn("whole", lit(False))
        ),
        costs,
    )


def repaired_messages(repairs: DataFrame) -> DataFrame:
    """Return the repaired messages as ``(conv_id, part, step, turn, role, text)``; ``(part, step)`` is the sort key."""
    steps = repairs.select(
        "conv_id", "part", posexplode(surviving_edits()).alias("step", "kept")
    )
    return steps.select(
        "conv_id", "part", "step", "kept.turn", "kept.role", "kept.text"
    )


def surviving_edits() -> Column:
    """Return the ``edits`` column with deletions filtered out."""
    return F.filter("edits", lambda edit: edit["edit"] != "Delete")


def repair_report(repairs: DataFrame, *aggregates: Column) -> DataFrame:
    """Summarize faults and repairs as ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``.

    ``gaps`` counts the missing numbers between the lowest and highest turn, and ``illegal`` counts invalid role
    transitions between adjacent messages. Each conversation's row collects two characters per message, not the text.
    Any ``aggregates`` are computed per conversation and appended as extra columns.
    """
    turns = array_distinct(array_compact(col("edits")["turn"]))
    part_summary = struct(
        "part",
        _edit_initials("edit").alias("audit"),
        _edit_initials("old_role").alias("roles"),
        array_compact(array_distinct(array(array_min(turns), array_max(turns)))).alias(
            "outer_turns"
        ),
    )
    fault_counts = (
        size(F.filter(col("edits")["fault"], lit(fault).eqNullSafe)) for fault in FAULTS
    )
    totals = repairs.groupBy("conv_id").agg(
        sort_array(collect_list(part_summary)).alias("parts"),
        F.sum(size(turns)).alias("n_turns"),
        F.sum("cost").alias("cost"),
        *(F.sum(count).alias(fault) for count, fault in zip(fault_counts, FAULTS)),
        struct(*aggregates).alias("further"),
    )
    # Correct for double counting: a turn that spans several parts is the first or last turn of each.
    boundary_turns = flatten(col("parts")["outer_turns"])
    parts = col("parts")
    n_turns = (
        col("n_turns") - size(boundary_turns) + size(array_distinct(boundary_turns))
    )
    return totals.select(
        "conv_id",
        zeroifnull(
            array_max(boundary_turns) - array_min(boundary_turns) - n_turns + 1
        ).alias("gaps"),
        *FAULTS,
        regexp_count(concat_ws("", parts["roles"]), lit(_ILLEGAL_PAIR))
        .cast("long")
        .alias("illegal"),
        "cost",
        concat_ws("", parts["audit"]).alias("audit"),
        "further.*",
    )


def _group_whole_conversations(messages: DataFrame) -> DataFrame:
    parts = _group_messages(
        messages.withColumns({"part": lit(0).cast("long"), "seen": lit(False)}), []
    )
    return parts.withColumns(
        {"entry": lit(paths.START), "exit": lit(paths.CLOSE), "whole": lit(True)}
    )


def _parts(messages: DataFrame, part_messages: int) -> DataFrame:
    """Number messages with a range sort and split them into parts, each uniquely keyed by its first message number."""
    numbered = with_position(
        messages.select(*_MESSAGE_ORDER), _MESSAGE_ORDER
    ).withColumnRenamed("position", "part")
    first_occurrences = numbered.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("part").alias("part")
    )
    flagged = numbered.join(
        first_occurrences.select("part", lit(False).alias("seen")), "part", "left"
    ).fillna({"seen": True})
    return _group_messages(flagged, [expr(f"part DIV {part_messages}")])


def _group_messages(messages: DataFrame, group_keys: list[Column]) -> DataFrame:
    """Group into ``(conv_id, part, messages)``, adding each message's ``fault``. ``seen`` flags known duplicates."""

    def with_fault(message: Column, index: Column) -> Column:
        role = message["role"]
        text = message["text"]
        preceding = F.slice("listed", 1, index)
        is_duplicate = message["seen"] | exists(
            preceding, lambda other: (other["text"] == text) & (other["role"] == role)
        )
        conditions = ~text.rlike(r"\S"), is_duplicate, ~text.rlike(r"[.!?]\s*+\z")
        return message.withField("fault", coalesce(*map(when, conditions, FAULTS)))

    sorted_messages = sort_array(
        collect_list(struct("turn", "role", "text", "seen"))
    ).alias("listed")
    parts = messages.groupBy("conv_id", *group_keys).agg(
        F.min("part").alias("part"), sorted_messages
    )
    return parts.select(
        "conv_id", "part", transform("listed", with_fault).alias("messages")
    )


def _resolve_boundary_states(
    transfers: DataFrame, costs: RepairCosts, fan_in: int, span: int
) -> DataFrame:
    """Return ``(part, entry, exit)`` by grouping parts per ``span`` messages and recursing with the groups as parts."""

    @arrow_udf("array<long>")
    def compose_transfers(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                reduce(paths.compose, matrices).ravel()
                for matrices in _unpack_transfer_matrices(groups)
            ]
        )

    @arrow_udf("array<struct<entry: int, exit: int>>")
    def resolve_part_states(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        boundary_states = map(
            costs.seams,
            _unpack_transfer_matrices(groups),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(
            map(list, boundary_states),
            pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()})),
        )

    members = sort_array(collect_list(struct("part", "transfer"))).alias("members")
    groups = transfers.groupBy("conv_id", expr(f"part DIV {span}")).agg(
        F.min("part").alias("part"), members
    )
    groups, flat_transfers = checkpoint(groups), flatten(col("members")["transfer"])
    if groups.groupBy("conv_id").count().filter("count > 1").isEmpty():
        groups = groups.withColumns(
            {"entry": lit(paths.START), "exit": lit(paths.CLOSE)}
        )
    else:
        group_transfers = groups.select(
            "conv_id", "part", compose_transfers(flat_transfers).alias("transfer")
        )
        groups = groups.join(
            _resolve_boundary_states(group_transfers, costs, fan_in, span * fan_in),
            "part",
        )
    part_states = groups.select(
        col("members")["part"].alias("part"),
        resolve_part_states(flat_transfers, "entry", "exit").alias("seam"),
    )
    return part_states.select(inline(arrays_zip("part", "seam"))).select(
        "part", "seam.*"
    )


def _transfer_matrix(costs: RepairCosts) -> Column:
    @arrow_udf("array<long>")
    def compute_transfers(sequences: pa.Array) -> pa.Array:
        matrices = np.concatenate(
            [
                costs.transfers(*_decode_messages(sequences[s]))
                for s in slice_by_bytes(sequences, _MESSAGES_PER_CALL)
            ]
        )
        return to_list_array(
            pa.array(matrices.ravel()), np.arange(len(sequences) + 1) * matrices[0].size
        )

    return compute_transfers(_encode_messages())


def _with_edits(parts: DataFrame, costs: RepairCosts) -> DataFrame:
    def repair_slice(
        sequences: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.StructArray:
        repairs = costs.repairs(
            *_decode_messages(sequences),
            entry_states.to_numpy()[:, None],
            exit_states.to_numpy(),
        )
        assigns_role = np.isin(repairs.edit, [paths.INSERT, paths.REROLE])
        steps = to_struct_array(
            edit=pa.array(paths.EDITS).take(repairs.edit),
            place=pa.array(
                repairs.place.astype(np.int32), mask=repairs.edit == paths.INSERT
            ),
            role=pa.array(paths.EXPECTED_ROLES).take(
                pa.array(repairs.state, mask=~assigns_role)
            ),
        )
        return to_struct_array(
            cost=repairs.cost, steps=to_list_array(steps, repairs.bounds)
        )

    @arrow_udf("cost long, steps array<struct<edit: string, place: int, role: string>>")
    def repair_batch(
        sequences: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                repair_slice(sequences[s], entry_states[s], exit_states[s])
                for s in slice_by_bytes(sequences, _MESSAGES_PER_CALL)
            ]
        )

    def build_edit(step: Column) -> Column:
        message = get("messages", step["place"])
        return struct(
            step["edit"].alias("edit"),
            message["turn"].alias("turn"),
            message["fault"].alias("fault"),
            message["role"].alias("old_role"),
            coalesce(step["role"], message["role"]).alias("role"),
            coalesce(message["text"], lit("")).alias("text"),
        )

    repaired = parts.withColumn(
        "repair", repair_batch(_encode_messages(), "entry", "exit")
    )
    edits = transform("repair.steps", build_edit).alias("edits")
    return repaired.select("conv_id", "part", "whole", "repair.cost", edits)


def _encode_messages() -> Column:
    """Encode the speaker and condition of each of the ``messages`` as one letter for the repair search."""

    def encode_message(message: Column) -> Column:
        speaker_position = array_position(
            lit(list(paths.SPEAKERS)), substring(message["role"], 1, 1)
        )
        speaker = pmod(speaker_position - 1, lit(len(paths.SPEAKERS) + 1))
        fault = message["fault"]
        condition = when(fault.isNull(), paths.SOUND).when(
            fault == "truncated", paths.TRUNCATED
        )
        return char(
            _FIRST_CODE
            + speaker * len(paths.CONDITIONS)
            + condition.otherwise(paths.UNUSABLE)
        )

    return concat_ws("", transform("messages", encode_message))


def _decode_messages(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buffer, offsets = text_buffer(sequences)
    return np.frombuffer(buffer, np.uint8) - _FIRST_CODE, offsets


def _unpack_transfer_matrices(groups: pa.Array) -> list[np.ndarray]:
    flat_groups = np.split(
        groups.flatten().to_numpy(),
        sizes_to_offsets(groups.value_lengths().to_numpy())[1:-1],
    )
    return [transfers.reshape(-1, *_TRANSFER_SHAPE) for transfers in flat_groups]


def _edit_initials(field: str) -> Column:
    """Concatenate the first character of ``field`` across ``edits``, using a space if empty and skipping nulls."""
    return concat_ws(
        "", transform(col("edits")[field], lambda value: rpad(value, 1, " "))
    )
