"""A small catalog of edge cases: nulls, ties, duplicates, dangling foreign keys and hot keys.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support.data import at

CURSOR = at(1)

WORDS = (
    "the is a of running runs captain's crew’s Voyage voyages star war wars I ox 3.14 x_y "
    "книги книга Звёздные войны и её ее ΟΔΟΣ İzmir café café <b> 🎬 𝒜𝒜 don't und ponies"
).split()
TEXTS = [
    None,
    "",
    " ",
    "the of a",
    "?!",
    'Say "hi"\\\r\n{"index":1} ',
    "war war war war",
]
NAMES = [
    None,
    "",
    "Ann Lee",
    "Ann Lee",
    "ann  LEE",
    "Lee Ann",
    "Bob Ray",
    "Иван Петров",
    "?",
]
# These two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES += ["😀", "ｚ"]
ROLES = ["actor"] * 4 + [
    "writer",
    "writer",
    "director",
    "producer",
    "Actor",
    "genre",
    "",
    None,
]
RATINGS = [None, float("nan"), -1.0, 0.0, 5.5, 5.5, 7.0, 8.6, 10.0, 73.0]
TIMESTAMPS = [
    None,
    at(1, days=-30),
    at(1, days=-30),
    CURSOR,
    at(1, microseconds=1),
    at(2),
    at(2),
]

BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"id": "a"}]',
    '"{}"',
    "{}",
    ' {"id": "padded"}\n',
    '{"id": "cut off", "actors": [{"id": "p',
    '{"id": "a"} trailing',
    '{"id": "a"}]',
    '{"id": "a"},1]',
    '{"id": "a"},{"id": "b"}',
    "{'id': 'single quotes'}",
    '{"id": 7.0, "title": 1.50, "description": true, "rating": "8.5", "genre": "Drama"}',
    '{"title": "1 \\"2\\" \\\\", "rating": 7, "director": [1e3, null, "A", "A", false, -0.0]}',
    '{"rating": "7,5"}',
    '{"rating": " 7"}',
    '{"rating": "7\\n"}',
    '{"rating": "07"}',
    '{"rating": "NaN"}',
    '{"rating": "-1.5E+1", "title": null, "genre": null, "actors": null, "writers": []}',
    '{"rating": true, "title": {"en": "x"}, "genre": [["x"]], "id": []}',
    '{"rating": [7]}',
    '{"Title": "x", "budget": null, "": 1, "release": {"year": 1}, "rating": {}}',
    '{"actors": {"id": "p1", "name": 5}, "writers": [null, {}, {"name": "\\u0416"}]}',
    '{"actors": [{"id": "p1", "age": null}, {"age": 3}], "writers": {"ID": 1}, "actors.age": 1}',
    '{"actors": ["Ann Lee", [{"age": 1}], 4], "writers": "{\\"age\\": 1}"}',
    '{"actors": [{"id": {"age": 1}}], "title": "{\\"budget\\": 1}"}',
    '{"actors": [{"f1": "p1", "f2": "Ann"}, "{\\"f1\\": 1}", {"f1": null, "id": "p2", "f2": 7.0}]}',
    '{"writers": {"f1": {"z": 1, "a": [true]}, "name": "Bob", "F2": "x"}, "Actors": [{"f1": 1}]}',
    '{"genre": "[\\"not a list\\"]", "actors_names": [], "description": "line\\nbreak"}',
]

MALFORMED_RESPONSES = [
    None,
    "<html>Bad gateway</html>",
    '{"items": [{"index": {"_id": "f1", "error": {"type": "cut off"}}}, {"ind',
    '{"items": [{"index": {"_id": "f1", "error": {"type": "trailed"}}}]} x',
    '[{"items": [{"index": {"_id": "f1", "error": {"type": "in a list"}}}]}]',
    '{"items": {"index": {"_id": "f1", "error": {"type": "not a list"}}}}',
    '{"error": {"type": "node_closed"}, "status": 503}',
]
ERRORS = [
    None,
    {},
    "plain text",
    {"type": "busy"},
    {"type": "bad", "reason": 'say "ё"', "more": 1},
]


def generate_edge_case_tables(seed=1):
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def rand_id(prefix, count):
        """Return a skewed ID: the hot key a third of the time, and occasionally out of range."""
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + 3)}"

    def rand_fk(prefix, count):
        return None if rng.random() < 0.05 else rand_id(prefix, count)

    def rand_text():
        if rng.random() < 0.2:
            return pick(TEXTS)
        return pick([" ", "-", ", ", " "]).join(
            rng.choices(WORDS, k=rng.randint(1, 12))
        )

    def rand_ts():
        return at(
            pick([7, 8, 8, 9]),
            hours=pick([0, 3]),
            minutes=pick([0, 0, 5, 10, 14, 21, 60]),
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_row_change(change_id):
        source, prefix, count = pick(
            [("film_work", "f", 70)] * 4
            + [("person", "p", 40)] * 2
            + [("genre", "g", 4)]
        )
        committed_at = rand_ts() + timedelta(microseconds=pick([0, 1]))
        lag = timedelta(seconds=pick([-1, 0, 1, 59, 60, 3600, 10**7]))
        title = pick([None, "Star War", rand_text()])
        name = pick(NAMES)
        return (
            change_id,
            committed_at,
            "studio" if rng.random() < 0.05 else source,
            rand_id(prefix, count),
            *(title, pick([None, None, rand_text()]), pick(RATINGS[:3]), name),
            None if rng.random() < 0.1 else committed_at - lag,
        )

    def make_silent_edit(edit_id):
        kind = pick(
            ["link_person", "unlink_person"] * 3
            + ["link_genre", "unlink_genre"] * 2
            + ["delete_film", "delete_person", "rename_studio"]
        )
        film, person, role = pick(credits[:25] + [(rand_fk("f", 70), None, None)])
        genre_film, genre = pick(
            genre_links[:12] + [(rand_fk("f", 70), rand_fk("g", 4))]
        )
        if kind.startswith("delete"):
            film = pick([None, "f3", "f71", "f9"])
            person = pick([None, "p2", "p41", "p7"])
        return (
            edit_id,
            rand_ts(),
            kind,
            genre_film if "genre" in kind else film,
            person,
            genre,
            role,
        )

    def make_response_body():
        if rng.random() < 0.3:
            return pick(MALFORMED_RESPONSES)
        results = [
            {
                "_id": rand_fk("f", 20),
                "status": pick([201, 400, None]),
                "error": pick(ERRORS),
            }
            for _ in range(rng.randint(0, 5))
        ]
        bad_items = [
            None,
            5,
            {"index": None},
            {"delete": {"error": {}}},
            {"index": {"_id": "f0"}},
        ]
        items = [pick(bad_items), *({"index": result} for result in results)]
        return json.dumps({"errors": False, "items": items})

    credits = [(rand_fk("f", 45), rand_fk("p", 25), pick(ROLES)) for _ in range(220)]
    costar_chain = [
        (f"f{50 + n}", f"p{29 + n + end}", "actor") for n in range(9) for end in (0, 1)
    ]
    genre_links = [(rand_fk("f", 70), rand_fk("g", 4)) for _ in range(130)]
    genres = ["Drama", "Drama", "drama ", None, "", "Western"]
    query_kinds = ["match", "phrase", "person", "fuzzy"]
    queries = [
        None,
        "",
        "the",
        "war",
        "war war",
        "star the wars",
        "Lee, ANN",
        "книгу",
        "voyge x",
    ]
    listing_filters = [
        (g, r) for g in (None, "Drama", "drama", "") for r in (None, 7.0, float("nan"))
    ]
    cases = [(kind, query, "Drama", 9.0) for kind in query_kinds for query in queries]
    cases += [("listing", "ignored", *filters) for filters in listing_filters]
    return {
        "film_work": [
            (f"f{n}", rand_text(), rand_text(), pick(RATINGS), pick(TIMESTAMPS))
            for n in range(70)
        ],
        "person": [
            (
                f"p{n}",
                pick(NAMES) if n < 29 else pick(["Una Link", "una-link"]),
                pick(TIMESTAMPS),
            )
            for n in range(40)
        ],
        "genre": [
            (f"g{n}", name, pick(TIMESTAMPS))
            for n, name in zip((0, 1, 2, 3, 4, 9), genres)
        ],
        "person_film_work": with_duplicates(credits + costar_chain),
        "genre_film_work": with_duplicates(genre_links),
        "sync_state": [("film_work", CURSOR), ("person", CURSOR), ("studio", at(30))],
        "row_changes": with_duplicates(
            [make_row_change(7 * n - 20) for n in range(160)]
        ),
        "silent_edits": with_duplicates([make_silent_edit(3 * n) for n in range(70)]),
        "bulk_actions": with_duplicates(
            [(n, n % 12, rand_ts(), f"only{n}", body) for n, body in enumerate(BODIES)]
            + [
                (n, rng.randrange(12), rand_ts(), rand_id("f", 20), pick(BODIES))
                for n in range(100, 170)
            ]
        ),
        "bulk_responses": with_duplicates(
            [
                (
                    n,
                    rng.randrange(2, 15),
                    1,
                    rand_ts(),
                    pick([200, 200, 503, None]),
                    make_response_body(),
                )
                for n in range(70)
            ]
        ),
        "stop_words": [(word, "en") for word in ("the", "is", "a", "of", "don't")]
        + [("и", "ru"), ("ее", "ru"), ("run", "ru"), ("und", "de")],
        "search_cases": [(n, *case) for n, case in enumerate(cases)],
    }
