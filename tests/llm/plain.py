"""Unoptimized reference implementations of spelling variant grouping and conversation repair."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def extract_letter_runs(text):
    return re.findall("[a-zÀ-ÿ]+", (text or "").translate(_ASCII_LOWERCASE_TABLE))


def find_variant_groups(words, min_length=6, min_count=5, ratio=5):
    """Group spelling variants by enumerating every single-character edit of every word."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbors, parents = {}, {}
    for word in counts:
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        candidates = {
            head + letter + tail for head, tail in splits for letter in letters
        }
        neighbors[word] = [
            other for other in candidates if other != word and other in counts
        ]
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        if best and counts[best] >= ratio * counts[word]:
            parents[word] = best

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def group_conversations(rows):
    """Map each conversation ID to its sorted ``(turn, role, text)`` tuples."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, *fields in rows:
        turns_by_conv[conv_id].append(
            (turn, *(" " if value is None else value for value in fields))
        )
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in turns_by_conv.items()
    }


def find_violations(rows):
    seen, violations = set(), []
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        violations.append(
            next((name for name, is_violated in checks.items() if is_violated), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows):
    """Return ``(cost, audit, turns)`` for the cheapest valid edit script, ties broken by audit."""
    violations = find_violations(rows)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, row_index, turns = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if row_index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (row_index, initials[-1:]) in visited
        ):
            continue
        visited.add((row_index, initials[-1:]))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 5, audit + "I", row_index, (*turns, (role, ""))))
        if row_index < len(rows):
            _, original_role, text = rows[row_index]
            heappush(queue, (cost + 2, audit + "D", row_index + 1, turns))
            if violations[row_index] in (None, "truncated"):
                cost += 5 if violations[row_index] else 0
                for edit, edit_cost, role in (
                    ("K", 0, original_role),
                    ("R", 1, "user"),
                    ("R", 1, "assistant"),
                ):
                    heappush(
                        queue,
                        (
                            cost + edit_cost,
                            audit + edit,
                            row_index + 1,
                            (*turns, (role, text)),
                        ),
                    )


def build_repair_report(rows):
    """Return the report row, without ``conv_id``, for one conversation's sorted rows."""
    cost, audit, turns = find_min_cost_repair(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    violation_counts = Counter(find_violations(rows))
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(violation_counts[name] for name in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )
