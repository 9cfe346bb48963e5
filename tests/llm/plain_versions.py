"""Slow, simple reference implementations that share no logic with the operators under test."""

import hashlib
import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable

# Maps the previous role's initial to the initials allowed next. The accepting states are "" and "a".
ALTERNATING_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def repair_conversation(
    rows: Iterable[tuple],
    may_follow=ALTERNATING_TRANSITIONS,
    new_roles=("user", "assistant"),
) -> tuple:
    """Repair (turn, role, text) rows by best-first search and return the defect counts, cost, audit and digest."""
    rows = sorted(
        ((turn is not None, turn or 0), role or "", text or "")
        for turn, role, text in rows
    )
    turns = {turn for (has_turn, turn), _, _ in rows if has_turn}
    messages = [row[1:] for row in rows]
    defects = []
    for index, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\v\f\r")
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in messages[:index],
            "truncated": stripped[-1:] not in ".!?",
        }
        defects.append(
            next((defect for defect, detected in checks.items() if detected), None)
        )
    valid_transitions = {
        state + initial
        for state, initials in may_follow.items()
        if state
        for initial in initials
    }
    counts = (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role[:1] + next_role[:1] not in valid_transitions
            for (prev_role, _), (next_role, _) in zip(messages, messages[1:])
        ),
    )

    # An audit that is a prefix of another with equal cost may still lose the tie-break, so expand both.
    queue = [(0, "", 0, "", ())]
    min_costs = {}
    seen = set()
    while True:
        cost, audit, consumed, state, lines = heapq.heappop(queue)
        if consumed == len(rows) and state in ("", "a"):
            return (
                *counts,
                cost,
                audit,
                hashlib.sha256("\n".join(lines).encode()).hexdigest(),
            )
        if (
            min_costs.setdefault((consumed, state), cost) < cost
            or (consumed, state, len(audit)) in seen
        ):
            continue
        seen.add((consumed, state, len(audit)))
        edits = [("I", 2, role, "") for role in new_roles]
        if consumed < len(rows):
            heapq.heappush(queue, (cost + 3, audit + "D", consumed + 1, state, lines))
            if defects[consumed] in (None, "truncated"):
                (role, text), penalty = (
                    messages[consumed],
                    defects[consumed] is not None,
                )
                edits += [
                    ("K", penalty, role, text),
                    *(("R", 2 + penalty, new_role, text) for new_role in new_roles),
                ]
        for op, edit_cost, role, text in edits:
            if role and role[0] in may_follow[state]:
                successor = (
                    cost + edit_cost,
                    audit + op,
                    consumed + (op != "I"),
                    role[0],
                    (*lines, f"{role}:{text}"),
                )
                heapq.heappush(queue, successor)


def build_repair_reports(rows: Iterable[tuple], **grammar) -> list[tuple]:
    """Group (conv_id, turn, role, text) rows by conversation and apply ``repair_conversation`` to each group."""
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [
        (conv_id, *repair_conversation(turns, **grammar))
        for conv_id, turns in conversations.items()
    ]


def find_spelling_variants(words: Iterable[str]) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) for each eligible word by trying every single-character edit."""
    counts = {
        word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3
    }
    letters = {"", *"".join(counts)}
    neighbours = {}
    forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + num_removed :])
            for i in range(len(word) + 1)
            for num_removed in (0, 1)
        ]
        neighbours[word] = (
            {head + letter + tail for head, tail in splits for letter in letters}
            - {word}
        ) & counts.keys()
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]
