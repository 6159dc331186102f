"""Reference implementation of conversation repair, using either exhaustive search or dynamic programming."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product

from pagesift.llm.repair_paths import RepairCosts

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")

EditScript = tuple[int, str, tuple[tuple[str, str], ...]]


def find_message_errors(messages: list[tuple[str, str]]) -> list[str | None]:
    errors, seen = [], set()
    for message in messages:
        stripped_text = message[1].strip(" \t\n\v\f\r")
        checks = {
            "blank": not stripped_text,
            "duplicate": message in seen,
            "truncated": stripped_text[-1:] not in ".!?",
        }
        errors.append(
            next((error for error, applies in checks.items() if applies), None)
        )
        seen.add(message)
    return errors


def choices(
    messages: list[tuple[str, str]], costs: RepairCosts
) -> list[list[EditScript]]:
    """Return the candidate edits for each gap and message in order, as ``(cost, edit codes, output messages)``."""
    insertable_roles = [
        roles
        for count in range(3)
        for roles in product(ROLES, repeat=count)
        if len(set(roles)) == count
    ]
    insert_options = [
        (
            costs.insert * len(roles),
            "I" * len(roles),
            tuple((role, "") for role in roles),
        )
        for roles in insertable_roles
    ]
    steps = [insert_options]
    for (role, text), error in zip(messages, find_message_errors(messages)):
        options, penalty = [(costs.delete, "D", ())], costs.truncated * (
            error == "truncated"
        )
        if error in (None, "truncated"):
            options += [(penalty, "K", ((role, text),))]
            options += [
                (costs.rerole + penalty, "R", ((new_role, text),)) for new_role in ROLES
            ]
        steps += [options, insert_options]
    return steps


def get_role_initials(messages) -> str:
    return "".join(role[:1] or " " for role, _ in messages)


def find_best_edit_script(
    messages: list[tuple], costs: RepairCosts = RepairCosts(), *, try_all: bool = False
) -> EditScript:
    """Return the lowest-cost edit script that produces a valid role sequence.

    Unless ``try_all`` is set, candidates are pruned after each message to the best script per final role.
    """
    scripts = [(0, "", ())]
    for step, options in enumerate(choices(messages, costs)):
        candidates = (
            tuple(a + b for a, b in zip(script, option))
            for script in scripts
            for option in options
        )
        scripts = [
            script
            for script in candidates
            if VALID_ROLE_PREFIX.fullmatch(get_role_initials(script[2]))
        ]
        if step % 2 and not try_all:
            scripts = {
                get_role_initials(script[2][-1:]): script
                for script in sorted(scripts, reverse=True)
            }.values()
    return min(
        script
        for script in scripts
        if VALID_ROLE_SEQUENCE.fullmatch(get_role_initials(script[2]))
    )


def group_and_sort_messages(
    rows: list[tuple],
) -> dict[object, list[tuple[int | None, str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(conv_rows, key=lambda row: (row[0] is not None, row))
        for key, conv_rows in conversations.items()
    }


def build_expected_manifest(rows: list[tuple], expected_ids=()) -> list[tuple]:
    manifest = []
    for conv_id, conv_rows in (
        dict.fromkeys(expected_ids, []) | group_and_sort_messages(rows)
    ).items():
        turns, messages = {row[0] for row in conv_rows} - {None}, [
            row[1:] for row in conv_rows
        ]
        cost, edit_codes, repaired_messages = find_best_edit_script(messages)
        n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        error_counts = map(
            find_message_errors(messages).count, ("blank", "duplicate", "truncated")
        )
        n_invalid_transitions = sum(
            previous + current not in ("su", "ua", "au")
            for previous, current in pairwise(get_role_initials(messages))
        )
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_messages)).encode()
        ).hexdigest()
        manifest.append(
            (
                conv_id,
                n_missing_turns,
                *error_counts,
                n_invalid_transitions,
                cost,
                edit_codes,
                digest,
            )
        )
    return manifest
