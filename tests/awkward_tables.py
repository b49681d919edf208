"""Small synthetic test tables with nulls, duplicates, boundary values and corrupt records."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playlens.operators.catalog import SPLITS
from playlens.sources.tables import SCHEMAS, table_path
from tests.pictures import make_image, png

MAX_INT, MAX_LONG = 2**31 - 1, 2**63 - 1
USER_IDS = [None, 0, -7, 9, 10, 2**32 + 9, MAX_LONG, -MAX_LONG - 1, *range(100, 110)]
SONG_IDS = [None, 0, -1, 2**40, MAX_LONG, *range(200, 220)]

LOG_LINES = [
    *[
        "1,10,5",
        "2,10",
        "3,10,",
        "4,10, 5",
        " 5,10,4",
        "6,10,3,9",
        "7,10,3,",
        "8,,4",
        "9,abc,4",
    ],
    *[
        "10,10,x",
        "11,10,4.5",
        ",10,4",
        "",
        "  ",
        "\t\x01",
        ",,",
        "userId,songid,rating",
        "12",
    ],
    *[
        "2147483648,10,1",
        "-2147483648,10,1",
        "12,10, ",
        "13,10,-2",
        "+14,+10,+3",
        "0015,010,03",
    ],
    *[
        '"16","10","4"',
        '"1,7",10,4',
        '17,"1""0",4',
        '18,10,""',
        "19;10;4",
        "20,10,\t3",
        "21,10,,3",
    ],
    *[
        "22,10,4\x7f",
        "23,10,4\u00a0",
        "24,10,★",
        "25,10,1e1",
        "26,10,-",
        "#27,10,4",
        '28,"\\",4',
    ],
    "29,10," + "0" * 40 + "2",
    "30,10,4 " * 12_000,
    *[f"31,{song_id},{MAX_INT}" for song_id in range(10)],
    *[f"200,{song_id},{MAX_INT}" for song_id in range(10)],
]
CATALOG_FILES = {
    "train.csv": [
        "imageId,articleTypeId,articleTypeName,categoryId,blurb",
        '1,0,"Tops, ""lined""",0,"' + 'a, ""b"" ' * 2000 + '"',
        "",
        "2,0,Shirts,0,x",
        "   ",
        "3,1,,1",
        "4,1,Boots,one",
        "NA,2,NA",
        '"5",+3, Cafe\u0301 ,007',
        ' 6,2147483648,"",1.0',
        ",,,",
        "1,0,Shirts,0,x,surplus",
    ],
    "new_test.csv": [
        'blurb,"imageId",categoryId,articleTypeName,articleTypeId',
        '"a,b",6,2,Hats,39',
    ],
    "main_test.csv": [
        "imageId,articleTypeId,articleTypeName,categoryId",
        "2,39,Caps,4",
        "99,1,B,",
    ],
    "main_support.csv": ["imageId,articletypeid,categoryId", "7,1,5", "8"],
    "new_support.csv": ["imageId,articleTypeId,articleTypeName,categoryId"],
    "merged_test.csv": ["imageId,articleTypeId,articleTypeName,categoryId"] * 2,
    "merged_support.csv": [
        "imageId,articleTypeId,articleTypeName,categoryId",
        "3,1,Boots,1",
    ],
}
IMAGES = {
    "1.jpg": make_image(1),
    "2.jpg": make_image(2, 5, 2, 1),
    "3.jpg": make_image(3, channels=4),
}
CORRUPT_FILES = {
    "4.jpg": b"",
    "5.jpg": png(make_image(5))[:45],
    "6.jpg": b"<html>not found</html>",
}


def _build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    ratings = [None, None, -2, 1, 2, 3, 4, 5]
    plays = [
        (rng.choice(USER_IDS), rng.choice(SONG_IDS), rng.choice(ratings))
        for _ in range(500)
    ]
    plays += [(9, 200, 4)] * 250 + [
        (user_id, 1000 + user_id, 3) for user_id in range(300, 312)
    ]
    plays += [(77, None, MAX_INT)] * 12 + [(78, 201, None)] + [(None, None, None)] * 3

    midnight = datetime(2024, 3, 5, tzinfo=timezone.utc)
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
    ]
    timestamps += [
        midnight + timedelta(seconds=s) for s in (-0.5, 0, 1, 86_399, 86_400 * 400)
    ]
    events = [
        (
            i - 5,
            rng.choice([*USER_IDS, 555, 556]),
            rng.choice([*SONG_IDS, 999]),
            *map(rng.choice, pools),
        )
        for i, pools in enumerate([(ratings, timestamps)] * 400)
    ]
    events += rng.choices(events, k=60) + [events[0]] * 200
    rng.shuffle(events)

    sizes = [(1, 1), (5, 3), (3, 9), (24, 18)]
    shapes = [(*rng.choice(sizes), rng.choice([1, 3, 4])) for _ in range(30)]
    bitmaps = [
        (i, *shape, make_image(i % 20, *shape).tobytes())
        for i, shape in enumerate(shapes)
    ]
    bitmaps += [(30 + i, 2, 2, 3, bytes(12)) for i in range(8)] + [
        (MAX_LONG, 1, 1, 1, b"\xff")
    ]
    bitmaps += [(40, -1, -1, -1, b""), (41, 2, 2, 3, bytes(11)), (42, 2, 2, 3, None)]
    bitmaps += [
        (43, 2, 2, 2, bytes(8)),
        (44, -2, -2, 1, bytes(4)),
        (45, MAX_INT, MAX_INT, 4, b""),
    ]
    bitmaps += [(46, 0, 3, 3, b""), (60, 1, 1, 3, b"abc"), (61, 1, 1, 3, b"")]

    row_ids = [-MAX_LONG - 1, MAX_LONG, *rng.sample(range(-1000, 10**15), 400)]
    catalog_choices = (
        SPLITS,
        [None, MAX_LONG, *range(50)],
        [None, -1, 0, 1, 9, 10, 39, 500, MAX_INT],
        [None, "", "NA", "Tops", "tops", "Tops ", "Café", "Cafe\u0301"],
        [None, 0, 1, 12],
    )
    requested_splits = [*SPLITS, None, "Train", "other"]
    requested_positions = [None, -1, 0, 0, 1, 40, 57, 58, MAX_LONG]
    texts = [
        "wind  with wind",
        "Wind with, twin\r\nwi\rwi\twi\n\n wi ",
        "",
        None,
        "wi\u00a0wi é",
    ]
    files = {name: png(image) for name, image in IMAGES.items()} | CORRUPT_FILES
    files |= {
        name: files["1.jpg"] for name in ("7.JPG", "8.jpg.txt", "1 (copy)+%20é.jpg")
    }
    catalog_lines = [
        (name, line) for name, lines in CATALOG_FILES.items() for line in lines
    ]
    return {
        "plays": plays,
        "play_lines": [
            (3 * i - 9, f"{i % 3}.csv", line) for i, line in enumerate(LOG_LINES)
        ],
        "play_feed": events,
        "listener_requests": list(enumerate([*USER_IDS, 9, 9, 78, 12345, None])),
        "catalog_rows": [
            (row_id, *map(rng.choice, catalog_choices)) for row_id in row_ids
        ],
        "catalog_lines": [(5 * i, *line) for i, line in enumerate(catalog_lines)][::-1],
        "position_requests": [
            (i, rng.choice(requested_splits), rng.choice(requested_positions))
            for i in range(150)
        ],
        "image_bitmaps": bitmaps,
        "image_files": list(files.items()),
        "documents": list(enumerate(texts * 2)),
    }


TABLES = _build_tables()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``; tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)
