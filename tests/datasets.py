"""Synthetic input tables for the tests, including deliberately corrupt lines and archives."""

import io
import itertools
import math
import random
import zipfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.inputs import SCHEMAS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NEW_YEAR_EPOCH_SECONDS = 1_735_689_600
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_USER_IDS = [-4, 0, LARGEST, *range(1, 58)]
_MOVIE_IDS = [-9, 5_000_000_000, *range(1, 49)]
_GENRES = [
    "Farce",
    "Epic",
    "Epic|Farce",
    "Farce|Epic",
    "Spy|Spy|",
    "épic ",
    "Ghost|Spy",
    "NA",
    "",
    None,
]
_TITLES = [
    "Plain ({})",
    '"Quoted", The ({}) ',
    "Back\\slash\\ ({})\t",
    " 2140 (a.k.a. Other) ({})\n",
    "Two\r\nLines\rOr\nThree ({})",
    "影 ({}) [recut]",
    "({})",
    "NA",
    "",
    None,
]
_MOVIE_LINES = [
    "1::Old (1990)::Epic",
    "1::New (1991)::Farce",
    " 2 ::A::B::C",
    "3::Short",
    "4",
    "",
    "x::Bad::Epic",
    '5::"Open::NA',
    "7:::Colon::",
    "::No id::Epic",
    "950::Fresh (2020)::Spy",
    "9::Plain (1990)::Spy|Spy|",
]
_LABELLED_CSV_LINES = [
    '"","userId","movieId","rating","timestamp","title","genres"',
    '"1",1,2e+09,3.5,7,"A ""B"", C\\","Epic"',
    '"2",NA,"NA",NA,,"NA",""',
    '"3",+1,-2,.5,1.0,bare,',
    '"4",1,2,four,7,"T","G"',
    '"5",1.5,2,3,7,"T","G"',
    '"6",1,2,3',
    '"7",1,2,3,7,"T","G",1',
    '"8",1,2,3,7,"T","Cut',
    '"9",1,2,3,7,st"ray,"G"',
    '"10",1e19,2,3,7,T,G',
]


def write_tables(output_dir, **rows):
    """Write every input table as Parquet and return the directory. Tables with no rows given are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive built from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_line_rows(lines, file_name="delivery.dat"):
    """Convert lines to (line number, file name, line) rows, numbered from 1."""
    return [
        (line_number, file_name, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_timestamp(seconds):
    """Return the UTC timestamp `seconds` after NEW_YEAR_EPOCH_SECONDS."""
    return datetime.fromtimestamp(NEW_YEAR_EPOCH_SECONDS, timezone.utc) + timedelta(
        seconds=seconds
    )


def write_edge_case_tables(output_dir):
    """Write edge-case tables skewed towards one user, one movie and one group of duplicate rows."""
    rng = random.Random(7)
    ratings = _make_edge_case_ratings(rng)
    feed = _make_edge_case_feed(rng)
    requests = _make_edge_case_requests(rng, feed)
    rating_lines = _make_edge_case_rating_lines(ratings)
    return write_tables(
        output_dir,
        ratings=rng.sample(ratings, len(ratings)),
        movies=_make_edge_case_movies(),
        rating_feed=feed,
        score_requests=requests,
        rating_lines=[
            (-1, "bad.dat", ""),
            *((i, f"{i % 3 // 2}.dat", line) for i, line in enumerate(rating_lines)),
        ],
        movie_lines=make_line_rows(_MOVIE_LINES),
        saved_split_lines=make_line_rows(_LABELLED_CSV_LINES, "train.csv"),
        rating_archives=_make_edge_case_archives(rating_lines),
    )


def _make_edge_case_movies():
    titles = itertools.cycle(_TITLES)
    return [
        (movie_id, title and title.format(1980 + i), _GENRES[i * 7 % 11 % len(_GENRES)])
        for i, (movie_id, title) in enumerate(zip([*_MOVIE_IDS[:-3], 900, 901], titles))
    ]


def _random_rating(rng, user_id, movie_id):
    return min(10, max(1, 6 + user_id % 3 - movie_id % 4 + rng.randint(-3, 4))) / 2


def _make_edge_case_ratings(rng):
    def make_row(user_id, movie_id):
        return (
            user_id,
            movie_id,
            _random_rating(rng, user_id, movie_id),
            rng.randrange(1_500_000_000, NEW_YEAR_EPOCH_SECONDS),
        )

    ratings = [
        make_row(rng.choice(_USER_IDS), rng.choice(_MOVIE_IDS)) for _ in range(1_100)
    ]
    ratings += [make_row(1, rng.choice(_MOVIE_IDS)) for _ in range(500)]
    ratings += [make_row(rng.choice(_USER_IDS), 2) for _ in range(500)]
    ratings += [make_row(1_000 + i, rng.choice([3, 4, 2_000 + i])) for i in range(90)]
    ratings += [make_row(rng.choice(_USER_IDS), 3_000 + i) for i in range(40)]
    ratings += ratings[:200] + [(5, 5, 3.0, 1_600_000_000)] * 900
    ratings += [
        (6, 7, 4.0, timestamp)
        for timestamp in (0, -1, LARGEST, SMALLEST, 253_402_300_799, 253_402_300_800)
    ]
    ratings += [
        (6, 8, value, 9) for value in (None, math.nan, 0.0, -1.0, 3.25, 99.0, 2.0, 2.5)
    ]
    return ratings + [
        (None, 9, 4.0, 9),
        (6, None, 4.0, 9),
        (6, 9, 4.0, None),
        (None, None, None, None),
    ]


def _make_edge_case_feed(rng):
    feed = []
    for event_id in range(400):
        user_id = rng.choice([1, 1, 777, rng.choice(_USER_IDS)])
        movie_id = rng.choice([2, 900, rng.choice(_MOVIE_IDS)])
        op = rng.choice(["rate"] * 12 + ["delete", "delete", "RATE", "flag", None])
        offset = rng.randrange(40) * 43_200
        delay = rng.choice([0, 5, 3_600, 3_600.000001, 700_000])
        rating = None if op == "delete" else _random_rating(rng, user_id, movie_id)
        feed.append(
            (
                event_id,
                op,
                user_id,
                movie_id,
                rating,
                NEW_YEAR_EPOCH_SECONDS + offset,
                make_timestamp(offset + delay),
            )
        )
    edge_case_events = [
        ("rate", None, 2, 3.0, NEW_YEAR_EPOCH_SECONDS),
        ("rate", 1, None, 3.0, NEW_YEAR_EPOCH_SECONDS),
        ("rate", 1, 2, math.nan, NEW_YEAR_EPOCH_SECONDS),
        ("rate", 1, 2, 3.0, None),
        ("rate", 8, 8, 3.0, LARGEST),
        ("rate", 8, 8, 1.0, SMALLEST),
        ("rate", 6, 8, 0.5, 9),
        ("delete", 5, 5, 4.0, 1_600_000_000),
        ("delete", 888, 888, None, NEW_YEAR_EPOCH_SECONDS),
    ]
    feed += [
        (-1 - i, *event, make_timestamp(86_399.999999))
        for i, event in enumerate(edge_case_events)
    ]
    return feed + feed[:30] + [feed[3]] * 200


def _make_edge_case_requests(rng, feed):
    delays = [0, 1, 604_800, 604_801, -1, 90_000]
    requests = [(i, *feed[i][2:4], feed[i][5] - rng.choice(delays)) for i in range(150)]
    requests += [(200, None, 2, 5), (201, 1, None, 5), (202, None, None, 5)]
    requests += [(203, 8, 8, SMALLEST), (204, 8, 8, LARGEST)]
    return requests + requests[:20] + [requests[0]] * 90


def _make_edge_case_rating_lines(ratings):
    lines = ["::".join(map(str, row)) for row in ratings[1_050:1_150]]
    lines += [f"{70 + i % 9}::{i % 12}::{1 + i % 4}.5::{i}" for i in range(200)] + [
        "70::1::3::5"
    ] * 150
    lines += [
        "",
        "user::movie::rating::time",
        "1::2::3",
        "1::2::3::4::",
        "1:::2::3::4",
        " 1 \t02:: 4.50 ::7 ",
    ]
    return lines + [
        "1::2::3,5::4",
        "1::2::４::4",
        "1::2::5.::4",
        "1::2::7::4",
        "1::2::1e0::4",
        "1" * 19 + "::2::3::4",
    ]


def _make_edge_case_archives(rating_lines):
    ratings, ratings_subset, movies = map(
        "\n".join, (rating_lines, rating_lines[100:200], _MOVIE_LINES)
    )
    return [
        (9, "b.zip", make_zip([("x/ratings.dat", ratings), ("x/movies.dat", movies)])),
        (
            10,
            "a.zip",
            make_zip(
                [
                    ("movies.dat", b"1::Latest::Spy\r\n2::\xff::Spy"),
                    ("old_ratings.dat", "1::1::1::1"),
                ]
            ),
        ),
        (
            -3,
            "a.zip",
            make_zip(
                [("ratings.dat", ratings_subset), ("movies.dat", "1::First::Ghost\n")]
            ),
        ),
        (11, "cut.zip", make_zip([("ratings.dat", ratings)])[:-30]),
        (12, "none.zip", None),
    ]
