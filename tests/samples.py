"""A small test corpus covering edge-case rows. All names, texts and malformed payloads are synthetic."""

from tests.support import utc

WORD_LISTS = {
    "stop_words": [
        (word,) for word in "the the a and was were is not very but of it".split()
    ],
    "lemmas": [
        *{
            "dishes": "dish",
            "pies": "pie",
            "its": "it",
            "as": "a",
            "geeses": "geese",
            "geese": "goose",
        }.items()
    ],
    "valence_lexicon": [
        ("good", 2.0),
        ("bad", -2.0),
        ("great", 3.1),
        ("meh", -0.2),
        ("kind", 1.7),
        ("die", -2.3),
        ("no", -1.1),
        ("super", 3.0),
        ("yet", 0.4),
        (":)", 2.5),
        (":d", 3.0),
        ("soigné", 2.4),
        ("rip-off", -3.6),
        ("fed up", -1.5),
    ],
    "rule_words": [
        *((word, "negator") for word in ("not", "no", "never", "n't")),
        *((word, "booster") for word in ("very", "so", "super")),
        ("slightly", "dampener"),
        ("but", "contrast"),
        ("yet", "contrast"),
    ],
    "polarity_lexicon": [
        ("good", 1, 0.7, 0.4, 1.0, False),
        ("good", 2, 0.5, 0.6, 1.0, False),
        ("bad", 1, -0.4, 0.7, 1.0, False),
        ("great", 1, 0.9, 0.9, 1.0, False),
        ("very", 1, 0.2, 0.3, 2.0, True),
        ("very", 2, 0.0, 0.1, 1.0, False),
        ("slightly", 1, -0.1, 0.2, 0.5, True),
        ("never", 1, -0.05, 0.1, 1.2, True),
        ("fine", 1, 0.05, 1.0, 1.0, False),
        ("👍", 1, 0.8, 1.0, 1.0, False),
    ],
    "food_keywords": [
        ("soup", 5, ["broth"]),
        ("pie", 1, ["pie", " pie ", "pies", "pot pie"]),
        ("ale", 2, ["ale ", "pale ale"]),
        ("kale salad", 3, ["kale", " ", None]),
        ("crêpes", 4, ["crêpe", "饺子", "b.l.t.", "lunch (set)"]),
        ("pastry", 6, ["pot pie"]),
        ("house platter", 7, []),
    ],
    "name_rules": [(3, "Inn", "I."), (1, "(Annex)", ""), (2, "Inn & Garden", "I&G")],
    "special_phrases": [
        ("off the charts", "idiom", 3.5),
        ("a bit", "hedge", -0.2),
        ("far from", "multiplier", -0.5),
    ],
}

REVIEWS = [
    (1, "Alder Inn", 2, "Cold pie, bad crust.", utc("2024-01-31T23:59:59.999999")),
    (2, "Alder Inn", 5, "Good PIE with pale ale!", utc("2024-02-01T00:00:00")),
    (4, "Cedar", 4, "The pies were fine.", utc("2024-02-11T10:00:00")),
    (5, "Birch", 4, "The pies were fine.", None),
    (
        7,
        "Dune",
        3,
        "A stale piece. Not very good... but the kale? GREAT :D",
        utc("2024-04-01T12:00:00"),
    ),
    (
        8,
        "Alder Inn (Annex)",
        None,
        "Pot pie wasn't bad!!\r\nNever so good. " * 5,
        utc("2024-04-02T12:00:00"),
    ),
    (9, None, 1, "Great broth, very very good 👍", utc("2023-12-24T08:00:00")),
    (10, "", 0, "Bad crêpe; a RIP-OFF", utc("1969-12-31T23:59:59.5")),
    (11, " alder inn ", 10, None, utc("2024-01-05T00:00:00")),
    (
        12,
        'The "Elm", Inn & Garden',
        5,
        "Bad bad ale?? 饺子 b.l.t. lunch (set)",
        utc("2024-01-05T00:00:00"),
    ),
    (13, "Alder Inn", -1, "", utc("2024-04-05T00:00:00")),
    (14, "Île", 3, "  \t　", None),
    (15, "Île", 5, "SO GOOD PIE", utc("2024-03-05T00:00:00")),
    (
        -3,
        "Cedar",
        1,
        "It’s slightly meh, the dishes were top-notch: geeses as 10 dishes",
        utc("2024-03-05T00:00:00"),
    ),
]

EDITS = [
    (1, 1, "upsert", utc("2025-01-05T00:00:00"), "Birch", 5, "Great pie now", None),
    (
        2,
        1,
        "upsert",
        utc("2025-01-02T00:00:00"),
        "Dune",
        1,
        "An older edit, with bad ale",
        None,
    ),
    (3, 7, "delete", utc("2025-01-09T00:00:00")),
    (4, 7, "upsert", utc("2025-01-08T00:00:00"), "Dune", 4, "Good kale", None),
    (5, 4, "delete", utc("2025-01-03T00:00:00")),
    (6, 4, "upsert", utc("2025-01-03T00:00:00"), None, None, None, None),
    (7, 90, "delete", utc("2025-01-03T00:00:00")),
    (
        8,
        91,
        "upsert",
        utc("2025-01-04T00:00:00"),
        "Fir",
        None,
        "Good broth",
        utc("2024-05-05T00:00:00"),
    ),
    (
        8,
        91,
        "upsert",
        utc("2025-01-04T00:00:00"),
        "Fir",
        None,
        "Good broth",
        utc("2024-05-05T00:00:00"),
    ),
]

QUERIES = [
    (1, 1, "\t KALE SALAD ", utc("2025-01-01T10:00:00")),
    (2, 1, "kale", utc("2025-01-01T11:00:00")),
    (3, 1, "soups", utc("2025-01-01T11:30:00.000001")),
    (4, 2, "sushi", utc("2025-01-01T06:00:00")),
    (4, 2, "sushi", utc("2025-01-01T06:00:00")),
    (5, 2, "pye", utc("2025-01-01T06:00:00")),
    (6, None, "Pot Pies", utc("2025-01-02T00:00:00")),
    (7, 3, " Quit", utc("2025-01-02T00:00:00")),
    (8, 3, None, utc("2025-01-02T00:00:00")),
    (9, 3, " ", utc("2025-01-02T00:00:00")),
    (10, 3, ".*", utc("2025-01-02T00:00:00")),
    (11, 3, "rêp", utc("2025-01-02T00:10:00")),
    (12, 1, "platter", utc("2025-01-01T10:30:00")),
]

_RECEIVED_AT = utc("2025-01-10T12:00:00")
FEED = [
    (
        1,
        _RECEIVED_AT,
        '{"restaurant": "Fir", "rating": 5, "review": "Good pie", "posted_at": "2025-01-09T12:00:00Z"}',
    ),
    (
        1,
        _RECEIVED_AT,
        '{"restaurant": "Fir", "rating": 5, "review": "Good pie", "posted_at": "2025-01-09T12:00:00Z"}',
    ),
    (
        2,
        _RECEIVED_AT,
        '{"review": "The pies were fine.", "restaurant": "Fir", "posted_at": "2025-01-09T11:59:59Z"}',
    ),
    (3, _RECEIVED_AT, '{"restaurant": "Fir"}'),
    (4, _RECEIVED_AT, '{"restaurant": "Fir", "rating": 4.5}'),
    (5, utc("2025-01-11T00:00:00"), '{"restaurant": "Fi'),
    (6, utc("2025-01-11T00:00:00"), None),
]

ROWS_BY_TABLE = {
    "reviews": REVIEWS,
    "review_edits": EDITS,
    "food_queries": QUERIES,
    "review_feed": FEED,
}
