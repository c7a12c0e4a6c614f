"""Small edge-case datasets for every table, covering the extremes that the schemas allow.

All data is synthetic, including the malformed lines and invalid byte sequences.
"""

from __future__ import annotations

import datetime as dt
import random

BOM = "\N{BYTE ORDER MARK}"
NEXT_LINE = "\N{NEXT LINE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
FEATURED = "Copper Velmouth (1994)"

HOT_USER, HOT_MOVIE = 2**40, 7
USER_IDS = [*range(-2, 60), HOT_USER, 2**63 - 1]
MOVIE_IDS = [*range(-2, 40), 100, 2**35, -(2**63)]

TITLES = [
    FEATURED,
    "Velmouth (1994)",
    "VELMOUTH  (1994) ",
    "Harbor, The (1990)",
    "the harbor (1990)",
    f"Two{LINE_SEPARATOR}Lines, The (1990)",
    f"The Two{LINE_SEPARATOR}Lines (1990)",
    f"Ends Oddly (2001){NEXT_LINE}",
    "Years (1991-1994)",
    '"Quoted" \\ 100%_: Part II (0000)',
    "Café (2003)",
    "Cafe\N{COMBINING ACUTE ACCENT} (2003)",
    "CAFÉ (2003)",
    "🎞🎞 Reel (2020)",
    "Long " * 500 + "(1999)",
    "Up",
    "Heat",
    " ",
    "",
]
GENRES = [
    "Action",
    "Drama",
    "Action|Drama|Action",
    "Live-Action|Comedy",
    "Docudrama",
    "|Drama||War|",
    " Drama|comedy",
    "Comédie|🎞|\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "a,b|it's",
    f"War|{NEXT_LINE}",
    "||",
    "",
]
GENDERS = ["M", "M", "M", "F", "F", "m", "M ", ""]
ZIPS = [
    "01234",
    "01234",
    "01234",
    "01234-5678",
    "01299",
    "90210",
    "123",
    " 90210",
    "",
    "K1A 0B1",
]
ODD_ZIPS = [f"55555{NEXT_LINE}", "１２３４５", "555\t55"]
NUMBERS = [
    "007",
    "+3",
    "-1",
    " 4",
    "4 ",
    "4.",
    ".5",
    "4,5",
    "1e3",
    "NaN",
    "٣",
    "9" * 19,
    "",
    "x",
]
BROKEN_LINES = [
    "",
    "   ",
    "::::",
    ":",
    "1",
    "1::2",
    "1:::A::",
    "1:2:3:4:5",
    "a\tb",
    "j" * 7000,
]
DAY_ZERO = dt.date(2023, 6, 1)


def edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "ratings": _ratings(rng),
        "users": _number_and_shuffle(rng, [_random_user(rng) for _ in range(130)]),
        "movies": _number_and_shuffle(rng, [_random_movie(rng) for _ in range(90)]),
        "user_lines": _lines(
            rng, "users", [_random_user_line(rng) for _ in range(300)]
        ),
        "movie_lines": _lines(
            rng, "movies", [_random_movie_line(rng) for _ in range(150)]
        ),
        "rating_lines": _lines(
            rng, "ratings", [_random_rating_line(rng) for _ in range(900)]
        ),
        "movie_files": _number_and_shuffle(
            rng, [_random_movie_file(rng) for _ in range(30)] + [(None, b"")]
        ),
        "title_requests": _number_and_shuffle(
            rng, [(_random_request(rng),) for _ in range(90)]
        ),
    }


def null_tables() -> dict[str, list[tuple]]:
    """Return a few rows per table, with null or empty values wherever allowed."""
    lines = [(line_number, "", "") for line_number in range(3)]
    return {
        "ratings": [(None, None, None, None, DAY_ZERO)] * 3,
        **dict.fromkeys(["users", "movies", "title_requests"], [(1,), (2,)]),
        **dict.fromkeys(["user_lines", "movie_lines", "rating_lines"], lines),
        "movie_files": [(1, None, b"")],
    }


def _ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        user_id = (
            HOT_USER if rng.random() < 0.33 else rng.choice([*USER_IDS, 999, None])
        )
        movie_id = (
            HOT_MOVIE if rng.random() < 0.33 else rng.choice([*MOVIE_IDS, 999, None])
        )
        rating = rng.choice(
            [5.0] * 12 + [4.5] * 6 + [4.0] * 6 + [3.0, 1.0, 0.0, -1.0, 10.0, None]
        )
        load_date = DAY_ZERO + dt.timedelta(
            rng.choice([0, 1, 2, 9, 30, 61, 122, 123, 200])
        )
        ts = _midnight_ts(load_date) - 86_400 * rng.choice(
            [0] * 8 + [-1, 1, 2, 7, 8, 121, 200]
        )
        ts += rng.choice([0, 1, 1800, 1801, 3600, 3601, 5402, 86_399])
        ts = rng.choice(
            [ts] * 40 + [None, 0, -1, 1, 2**32 - 1, 2**32, ts * 1000, 2**63 - 1]
        )
        rows.append((user_id, movie_id, rating, ts, load_date))
    rows += rng.sample(rows, 100)
    rows += [(*row[:4], row[4] + dt.timedelta(70)) for row in rng.sample(rows, 100)]
    chain = [
        (5000 + i, 5000 + i + step, 4.0, None, DAY_ZERO)
        for i in range(12)
        for step in (0, 1)
    ]
    return rng.sample(rows + chain, len(rows) + len(chain))


def _midnight_ts(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400


def _random_user(rng: random.Random) -> tuple:
    return (
        rng.choice([*USER_IDS, 777, None]),
        rng.choice([*GENDERS, None]),
        rng.choice([17, 18, 34, 35, 54, 55, 0, -1, 1984, 2**31 - 1, None]),
        rng.choice([0, 20, 99, None]),
        rng.choice([*ZIPS, *ODD_ZIPS, None]),
    )


def _random_movie(rng: random.Random) -> tuple:
    title = rng.choice([*TITLES, "Tab\tand\r\nbreak (1980)", "Break (1980)\n", None])
    return rng.choice([*MOVIE_IDS, 777, None]), title, rng.choice([*GENRES, None])


def _random_number_field(rng: random.Random, typical_values: list) -> str:
    return (
        rng.choice(NUMBERS) if rng.random() < 0.1 else str(rng.choice(typical_values))
    )


def _random_user_line(rng: random.Random) -> list[str]:
    user_id = _random_number_field(rng, USER_IDS)
    age = _random_number_field(rng, [9, 18, 25, 17.5, 40, 40, 10**10])
    return [
        user_id,
        rng.choice(GENDERS),
        age,
        _random_number_field(rng, [0, 20]),
        rng.choice(ZIPS + ODD_ZIPS),
    ]


def _random_movie_line(rng: random.Random) -> list[str]:
    return [
        _random_number_field(rng, MOVIE_IDS),
        rng.choice(TITLES),
        rng.choice(GENRES),
    ]


def _random_rating_line(rng: random.Random) -> list[str]:
    user_id = _random_number_field(rng, [HOT_USER] * 30 + [f"{BOM}1"] * 12 + USER_IDS)
    ts = _random_number_field(
        rng,
        [_midnight_ts(DAY_ZERO) + offset for offset in (-1, 0, 1800, 9**8)]
        + [0, 2**32],
    )
    fields = [
        user_id,
        _random_number_field(rng, MOVIE_IDS),
        _random_number_field(rng, [4, 4.5, 5, 4.625]),
        ts,
    ]
    return fields[: rng.randint(3, 9)]


def _lines(
    rng: random.Random, table_name: str, records: list[list[str]]
) -> list[tuple]:
    """Generate lines interleaved across files with names that can break file systems or readers."""
    paths = [f"in/{table_name}.dat"] * 4 + [
        f"in/_{table_name}.dat.gz",
        f"../a b/.{table_name}.dat[1]:100%",
        f"{table_name}.dat.d/chunk",
        "users.dat+movies.dat+ratings.dat",
    ]
    lines = [
        "::".join(fields) + rng.choice([""] * 9 + ["::", "::extra"])
        for fields in records
    ]
    lines = rng.sample(lines + BROKEN_LINES, len(lines) + len(BROKEN_LINES))
    chunk_paths = rng.sample(paths * 2, 2 * len(paths))
    return _number_and_shuffle(
        rng,
        [
            (chunk_paths[i * len(chunk_paths) // len(lines)], line)
            for i, line in enumerate(lines)
        ],
    )


def _random_movie_file(rng: random.Random) -> tuple:
    lines = ["::".join(_random_movie_line(rng)) for _ in range(4)] + rng.sample(
        BROKEN_LINES, 2
    )
    text = "".join(line + rng.choice(["\n", "\r", "\r\n", "\n\r"]) for line in lines)
    text = rng.choice(["", BOM, BOM * 2]) + text
    data = text.encode(rng.choice(["utf-8", "latin-1"]), "replace")
    trailing_bytes = rng.choice(
        [b"", b"1::\xed\xa0\x80::\xf0\x9f\x8e", b"2::\xc0\xaf::\xe2\x82\n3::\x85::"]
    )
    return (
        rng.choice(["UTF-8", "ISO-8859-1", "iso-8859-1", None]),
        data + trailing_bytes,
    )


def _random_request(rng: random.Random) -> str | None:
    request = rng.choice(["", ",", " and "]).join(
        rng.choices(TITLES, k=rng.randint(1, 4))
    )
    return rng.choice(
        [request, request, request[1:], request[:-1], FEATURED, FEATURED, "", None]
    )


def _number_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend an increasing sequence number that has gaps and exceeds 32 bits, then shuffle."""
    numbered = [
        (3 * i - 6 + (2**33 if i > 40 else 0), *row) for i, row in enumerate(rows)
    ]
    return rng.sample(numbered, len(numbered))
