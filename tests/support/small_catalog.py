"""Five synthetic films that cover the differences between the three document rule sets."""

from tests.support.data import at

OLD, CURSOR, NEW = at(1), at(2), at(3)

TABLES = {
    "film_work": [
        ("f1", "Star Voyage", "The crew is running", 8.5, OLD),
        ("f2", "Звёздные войны", None, None, OLD),
        ("f3", "No Genre", "Unfiled", 5.0, OLD),
        ("f4", "Namesakes", "Two actors, one name", 7.0, CURSOR),
        ("f5", "Dangling", 'Broken "links"\nhere', 6.5, NEW),
    ],
    "person": [
        ("p1", "Ann Lee", NEW),
        ("p2", "Bob Ray", OLD),
        ("p3", "Bob Ray", CURSOR),
        ("p4", "Иван Петров", OLD),
        ("p5", "Una Linked", NEW),
    ],
    "genre": [("g1", "Drama", OLD), ("g2", "Sci-Fi", NEW)],
    "person_film_work": [
        ("f1", "p1", "actor"),
        ("f1", "p1", "actor"),
        ("f1", "p1", "writer"),
        ("f1", "p2", "actor"),
        ("f1", "p4", "director"),
        ("f3", "p1", "actor"),
        ("f4", "p2", "actor"),
        ("f4", "p3", "actor"),
        ("f5", "p9", "actor"),
        ("f5", "p4", "producer"),
    ],
    "genre_film_work": [
        ("f1", "g1"),
        ("f1", "g2"),
        ("f2", "g2"),
        ("f4", "g1"),
        ("f5", "g1"),
        ("f5", "g9"),
    ],
    "sync_state": [("film_work", CURSOR), ("person", CURSOR), ("genre", CURSOR)],
    "stop_words": [("the", "en"), ("is", "en"), ("и", "ru")],
}
