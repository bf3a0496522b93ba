"""Small edge-case test tables. All posts, malformed messages and price quotes are synthetic."""

import json
import math
from datetime import date, datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_FLIGHT = {
    "flight_year": "2007",
    "flight_month": "3",
    "day_of_month": "5",
    "day_of_week": "1",
    "dep_time": "945",
    "crs_dep_time": "0940",
    "crs_arr_time": "1345",
    "unique_carrier": "Q1",
    "flight_num": "7",
    "tail_num": "OLD",
    "crs_elapsed_time": "245",
    "arr_delay": "12",
    "dep_delay": "5",
    "origin": "AAA",
    "dest": "BBB",
    "distance": "800",
    "taxi_out": "11",
    "cancelled": "0",
}
NUMERIC_STRINGS = [
    None,
    "NA",
    "",
    " ",
    " 4 ",
    "+3",
    "-0",
    "2.5",
    "5.",
    ".5",
    "1e2",
    "1,204",
    "NaN",
]
NUMERIC_STRINGS += ["-Infinity", "1e999", "1d", "0x1p3", "-", "١٢", "007"]
FLIGHT_VARIANTS = {
    "arr_delay": [*NUMERIC_STRINGS, "-30", "600"],
    "dep_delay": [*NUMERIC_STRINGS, "2147483648"],
    "taxi_out": ["NA", None, "2.5", "40"],
    "dep_time": ["5", "2400", "2401", "1275", "9:45", "-5", " 945", "+945", "", None],
    "flight_year": ["2008", "2009", "0", "99999", "NA"],
    "flight_month": ["13", "0", "2", None],
    "day_of_month": ["31", "32", "0"],
    "day_of_week": ["6", "7", "9", "-1", "NA"],
    "origin": [None, "NA", "aaa", "BBB", "CCC", "DDD", "ZZZ", "\U0001f600", "～"],
    "tail_num": [None, "NA", "NEW", "BARE", "ZERO", "GONE"],
    "unique_carrier": [None, "NA", 'line\nbreak, "quote"'],
}
TEXTS = [
    None,
    "",
    "NA",
    " \t\u00a0",
    "  Good\u00a0GOOD bad day  ",
    "#Top_10Hits #tophits #2020 #ab #a#bcd # #España #Espan\u0303a #the #t_he #COM",
    "the red and blue\nsky, the. end_the 1the2",
    "see https://t.example/a|b and HTTP://x @some_one's com.com tco €5 🎉 wow",
    'say "hi", \\"there\\" “curly” {braces}\r\nnext',
    "xVELMIRAx",
    "one\nvelmito",
    "vélmira velmıra",
    "mixed mixed joyful joyful\u3000ПРИВЕТ привет",
    "😀😀 😀😀😀 \U0001d400com ～～～",
    "good " * 3000 + "#last bad",
]
LANGUAGES = ["en", "es", "ES", "es ", "und", None]
BASE_POST = {
    "post_date": "2016-04-16",
    "post_hour": "7:05",
    "latitude": "40.4",
    "longitude": "-3.7",
}
POST_VARIANTS = {
    "post_date": [
        None,
        "2016-04-31",
        "2016-4-5",
        " 2016-04-14 ",
        "2016-04-23",
        "2016-04-15T",
    ],
    "post_hour": [
        None,
        "07:05",
        "24:00",
        "23:59",
        "0:00",
        "12:61",
        "7:5",
        "705",
        "--:--",
    ],
    "latitude": [None, "NA", "NaN", "", "40,4", "35", "44", " 41.2 ", "3.65e1", "0"],
    "longitude": [None, "-12", "7", "-0.0", "2.25", "Infinity"],
}
TIMESTAMP_STRINGS = [
    "1579259070363",
    " 1579262041034 ",
    None,
    "",
    "unknown",
    "1.5",
    "999999999999999999",
]
TIMESTAMP_STRINGS += ["1579345470363"]
RING = [[[-4.0, 40.0], [-4.0, 41.0], [-3.0, 41.0], [-3.0, 40.0]]]
POINTS = [
    [-3.37, 40.5],
    [],
    None,
    [-3.37],
    [4.354341, 44.144845],
    [20.0, 40.0],
    [None, 40.0],
]
BOUNDING_BOXES = [
    RING,
    [],
    None,
    [[[4.354341, 30.0], [9.0, 35.650688]]],
    [[[30.0, 1.0]]],
]
INVALID_MESSAGES = [
    None,
    "",
    " \r\n\u00a0",
    "420",
    "null",
    "[]",
    '[{"id": 1}]',
    "{}",
    '{"limit": {"id": 3}, "timestamp_ms": "5"}',
    '{"id": "7"}',
    '{"id": 1.5}',
    '{"id": 99999999999999999999}',
    '{"id": 1',
    "{'id': 1}",
    '{"id": 1} trailing',
    '{"id": 1},{"id": 2}',
    '{"id": 1}]}',
    '{"id": 1}],"items":[{"id": 2}',
    '{"id": 1, "user": {"id": tru}}',
    '{"id": 1, "list": [{"a": 1}{"id": 2}]}',
    '}{"id": 1}',
    '{"id": 1}{"id": 2',
    '{"id": 1, "text": "}{ \\" \\\\"}{"limit": 1} \n {"id": 2, "lang": "es"} ',
]
EDGE_CASE_POSTS = [
    '\u00a0\n{\n  "id": 9007199254740993,\n  "text": "}{"\n}\r\n',
    '{"id": -4, "lang": "en", "user": {"id": "none", "followers_count": 3}, "timestamp_ms": "-1"}',
    '{"id": 5, "coordinates": {"coordinates": [0, 40]}, "timestamp_ms": "-62135596800000"}',
    '{"id": 5, "coordinates": {"coordinates": [0, 40]}, "timestamp_ms": 253402300799999}',
]


def write_edge_case_tables(schema_dir: str, output_dir: Path) -> str:
    """Write the edge-case tables, using the schemas of the tables in ``schema_dir``."""
    return _write_tables(_build_tables(), schema_dir, output_dir)


def write_empty_tables(schema_dir: str, output_dir: Path) -> str:
    """Write an empty version of each edge-case table."""
    return _write_tables({name: [] for name in _build_tables()}, schema_dir, output_dir)


def _write_tables(tables: dict[str, list], schema_dir: str, output_dir: Path) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _build_tables() -> dict[str, list]:
    base_date = date(2019, 1, 15)
    return {
        "flights": [BASE_FLIGHT] * 3
        + _build_variant_rows(BASE_FLIGHT, FLIGHT_VARIANTS),
        "airports": [
            ("AAA", "A", 'Aville, "Old"', "S1"),
            ("BBB", "B", "NA", "NA"),
            ("CCC", "C", None, "S2"),
            ("DDD", "D", "", None),
        ],
        "planes": [
            {"tail_num": tail_num, "built_year": year}
            for tail_num, year in {
                "OLD": "1990",
                "NEW": "2010",
                "BARE": None,
                "ZERO": "0000",
            }.items()
        ],
        "post_export": _build_export_rows(),
        "post_docs": _build_document_rows(),
        "post_feed": _build_feed_rows(),
        "stop_words": [
            *[
                (lang, word)
                for lang in ("en", "es")
                for word in ("the", "the", "and", "day.", " ")
            ],
            ("es", "red"),
            ("en", "it's"),
        ],
        "lexicon": [
            *[
                (word, "positive")
                for word in ("good", "good", "mixed", "joyful", "${x}\\'")
            ],
            *[(word, "negative") for word in ("bad", "mixed", "sky,")],
            *[(word, "joy") for word in ("joyful", "joyful", "good", "unused")],
        ],
        "stems": [("good", "goo"), ("goo", "go"), ("bad", "b")],
        "prices": [
            (
                "ZQIDX",
                base_date + timedelta(days=offset),
                1.0,
                math.inf,
                None,
                close,
                2**40,
                -2.0,
            )
            for offset in (-3000, -31, 0, 0, 31, 62, 93, 400)
            for close in (10.0, 0.0, math.nan)
        ]
        + [("EMPTY", base_date, None, None, None, None, None, None)],
        "price_index": [
            (date(2019, month, 1), cpi)
            for month, cpi in {1: 100.0, 2: None, 3: 110.0, 4: math.nan, 5: 0.0}.items()
        ],
        "counties": [
            (i, name, 10, white_pct, 5.0, None, 100.1)
            for i, (name, white_pct) in enumerate(
                zip(
                    cycle(["a,one", "a,two,three", "plain", None, ",x"]),
                    [
                        20.0,
                        45.0,
                        70.0,
                        50.0,
                        None,
                        math.nan,
                        math.inf,
                        100.2,
                        95.0,
                        -1.0,
                        65.0,
                    ],
                )
            )
        ],
    }


def _build_variant_rows(base_row: dict, variants: dict[str, list]) -> list[dict]:
    return [
        {**base_row, column: value}
        for column, values in variants.items()
        for value in values
    ]


def _build_export_rows() -> list[dict]:
    posts = [
        {**BASE_POST, "post_text": text, "lang": lang}
        for text in TEXTS
        for lang in LANGUAGES
    ]
    posts += _build_variant_rows(
        {**BASE_POST, "post_text": "#velmira", "lang": "es"}, POST_VARIANTS
    )
    return [{**post, "post_id": str(i % 100)} for i, post in enumerate(posts)] * 2


def _build_document_rows() -> list[dict]:
    documents = []
    text_lang_pairs = ((text, lang) for lang in LANGUAGES for text in TEXTS)
    field_values = zip(
        text_lang_pairs, cycle(TIMESTAMP_STRINGS), cycle(POINTS), cycle(BOUNDING_BOXES)
    )
    for i, ((text, lang), timestamp_ms, point, rings) in enumerate(field_values):
        hashtags = [
            {"text": "Tag"},
            {"text": "tag"},
            {"text": None},
            None,
            {"text": f"t{i % 3}"},
        ]
        friends_count = i % 9 or None
        author = {"id": i % 4, "followers_count": i**3, "friends_count": friends_count}
        place = {
            "name": "Town",
            "country_code": None,
            "bounding_box": {"coordinates": rings},
        }
        documents.append(
            {
                "post_id": 2**60 + i % 50,
                "timestamp_ms": timestamp_ms,
                "post_text": text,
                "lang": lang,
                "possibly_sensitive": [None, True, False][i % 3],
                "author": author if i % 11 else None,
                "geo": None if point is None else {"coordinates": point[::-1]},
                "coordinates": None if point is None else {"coordinates": point},
                "place": place if i % 13 else None,
                "entities": {"hashtags": hashtags} if i % 4 else None,
            }
        )
    return documents + documents[:8]


def _build_feed_rows() -> list[tuple]:
    key_mapping = {"post_id": "id", "post_text": "text", "author": "user"}
    posts = [
        json.dumps(
            {key_mapping.get(k, k): v for k, v in document.items()},
            ensure_ascii=ensure_ascii,
        )
        for document, ensure_ascii in zip(
            _build_document_rows(), cycle([True, False, True])
        )
    ]
    start_time = datetime(2020, 1, 17, 11, 4, 59, 999999, tzinfo=timezone.utc)
    return [
        (1000 - 3 * i, start_time + timedelta(minutes=i % 10 * 20), payload)
        for i, payload in enumerate([*posts, *INVALID_MESSAGES, *EDGE_CASE_POSTS])
    ]
