"""Generate a small edge-case dataset with many ties, nulls, hot keys and unusual text.

All data is synthetic, including the deliberately malformed text.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelex.sources import tables as known

SCHEMAS = known.SCHEMAS | {
    "trip_reissues": "vendorid bigint, tpep_dropoff_datetime timestamp_ntz, "
    "tpep_pickup_datetime timestamp_ntz, passenger_count int, dolocationid bigint, "
    "pulocationid bigint, payment_type double, trip_distance double, fare_amount double, "
    "tip_amount double, airport_fee double, total_amount double, file_month int, issue_no int"
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The first two exercise New York's daylight saving time gap and overlap.
EDGE_TIMESTAMPS = [
    datetime(2022, 3, 13, 1, 30),
    datetime(2022, 11, 6, 0, 30),
    datetime(2022, 1, 31, 23, 0),
    datetime(2022, 2, 21, 23, 0),
    datetime(2022, 9, 1, 21, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 0),
    datetime(2035, 3, 1),
]
EDGE_TOKENS = [
    "\t",
    "(a-b)",
    "42",
    "a\tb",
    "a\xa0b",
    "“ab”",
    "e\u0301",
    "İB",
    "ΟΔΟΣ",
    "\U0001f600",
]
EDGE_TOKENS += ["ｚ", "...", "", "a'b", "\ufeffab", "a\u2028b", "\x85"]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    trips = _generate_trips(rng)
    word_lists = _generate_word_lists(rng)
    words = [
        lemma + suffix
        for lemma, _, _ in word_lists["lexicon"]
        for suffix in ("", "s", "es", "ed")
    ]
    words += (
        [form for form, _, _ in word_lists["irregular_forms"]]
        + EDGE_TOKENS * 4
        + ["ba", "b"] * 40
    )
    return word_lists | {
        "taxi_trips": trips,
        "trip_reissues": _generate_reissues(rng, trips),
        "text_lines": _generate_lines(rng, words),
        "text_uploads": _generate_uploads(rng, words),
    }


def write_folder(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as one Parquet file and return the folder's path."""
    for name, rows in rows_by_table.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of ``table_name``."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def _generate_trips(rng: random.Random) -> list[tuple]:
    def pick_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def generate_trip(vendor, distance, amount, payment_type):
        pickup = rng.choice(EDGE_TIMESTAMPS) + timedelta(minutes=30 * rng.randrange(8))
        dropoff = pickup + timedelta(
            minutes=rng.choice([0, 0, -30, 30, 30, 60, 7, 3000])
        )
        zones = pick_or_null(1, 1, 2, 3), pick_or_null(1, 2, 3, 2**40)
        extra_fields = (
            pick_or_null(0.0, -0.0, 8.5),
            pick_or_null(0.0, 1.5),
            pick_or_null(0, 1, 2),
            pick_or_null("N", "n", "Y", ""),
        )
        month = rng.choice([1, 2, 2, 3, 9, 11, 12])
        timestamps = pick_or_null(pickup), pick_or_null(dropoff)
        return (
            vendor,
            month,
            *timestamps,
            distance,
            *zones,
            payment_type,
            amount,
            *extra_fields,
        )

    rows = [
        generate_trip(
            pick_or_null(1, 1, 2, 3, 0, -5, 2**53, 2**53 + 1),
            pick_or_null(0.0, 0.01, 0.1, 0.3, 0.9, 1.1, 1.1, 2.2, 3.3, -1.1, 14001.89),
            pick_or_null(0.0, 0.01, 0.25, 1.25, -1.25, 59.9, -59.9, 10.0, 1936.76),
            pick_or_null(0, 1, 1, 2, 3, 4),
        )
        for _ in range(900)
    ]
    rows += [
        generate_trip(vendor, 0.1 * n, 0.3 * n, 2)
        for vendor in (10, 11, 12)
        for n in (10, 20, 40)
    ]
    rows += [
        generate_trip(13, None, 5.0, 1),
        generate_trip(14, 2.0, None, 1),
        generate_trip(15, 1.0, 9.0, 2),
    ]
    rows += [generate_trip(16, 1.0, 0.01, 1) for _ in range(5)] + [
        generate_trip(16, 1.0, 0.03, 1)
    ]
    rows += [
        generate_trip(17, miles, 7.0, 1)
        for miles in [1.0, 1.1] * 60 + [2.0, 5.0, 50.0, 5000.0]
    ]
    rows += [(*row[:8], -row[8], *row[9:]) for row in rows[:60] if row[8]]
    rows += [
        (
            1,
            2,
            EDGE_TIMESTAMPS[2],
            EDGE_TIMESTAMPS[3],
            2.2,
            1,
            1,
            1,
            12.25,
            9.0,
            1.0,
            1,
            "N",
        )
    ] * 500
    rng.shuffle(rows)
    return rows


def _generate_reissues(rng: random.Random, trips: list[tuple]) -> list[tuple]:
    rows = []
    for month, issue_no, source_month in [(3, 2, 3), (3, 1, 3), (9, 1, 9), (7, 4, 1)]:
        for (
            vendor,
            file_month,
            pickup,
            dropoff,
            miles,
            pu_zone,
            do_zone,
            payment_type,
            total,
            *rest,
        ) in trips:
            if file_month == source_month and vendor != 3 and rng.random() < 0.9:
                payment_type = (
                    rng.choice([1.5, 1e30, float("nan")])
                    if rng.random() < 0.1
                    else payment_type
                )
                leading_fields = (
                    vendor,
                    dropoff,
                    pickup,
                    rest[2],
                    do_zone,
                    pu_zone,
                    payment_type,
                    miles,
                )
                rows.append(
                    (*leading_fields, rest[0], rest[1], 1.25, total, month, issue_no)
                )
    return rows + rows[:20]


def _generate_word_lists(rng: random.Random) -> dict[str, list[tuple]]:
    stems = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("abes", repeat=n)
    ]
    entries = [(stem, pos) for stem in stems for pos in "nvar" if rng.random() < 0.13]
    irregular_forms = [
        (rng.choice(stems), *rng.choice(entries)[::-1]) for _ in range(40)
    ]
    irregular_forms += [
        (stem + "s", pos, "nowhere") for stem, pos in entries[:8]
    ] + irregular_forms[:5]
    return {
        "stop_words": [
            (word,) for word in ["ba", "ba", "b", "a'b", "4'2", "(A-B)", "ses"]
        ],
        "lexicon": [
            (stem, pos, rng.choice("as") if pos == "a" else pos)
            for stem, pos in entries
        ],
        "irregular_forms": irregular_forms,
        "suffix_rules": [
            ("n", 1, "s", ""),
            ("n", 2, "ses", "s"),
            ("v", 1, "s", ""),
            ("v", 2, "es", "e"),
            ("v", 3, "es", ""),
            ("v", 4, "ed", "e"),
            ("v", 5, "ed", ""),
            ("a", 1, "es", ""),
        ],
    }


def _generate_sentence(rng: random.Random, words: list[str]) -> str:
    templates = ["{}", "{}", "{}", "{},", '"{}"', "{}'s", " {}", "[{}]?!"]
    tokens = [
        rng.choice(templates).format(rng.choice(words)) for _ in range(rng.randrange(9))
    ]
    return " ".join(token.upper() if rng.random() < 0.1 else token for token in tokens)


def _generate_lines(rng: random.Random, words: list[str]) -> list[tuple]:
    line_counts = {1: 300, 2: 150, -3: 40, 2**40: 80, 5: 1}
    repeated_line = _generate_sentence(rng, words) + " abs abs abs"
    rows = [
        (
            work_id,
            line_no * 700 - 900,
            rng.choice([None, repeated_line, *[_generate_sentence(rng, words)] * 8]),
        )
        for work_id, line_count in line_counts.items()
        for line_no in range(line_count)
    ]
    return rows + [
        (6, 1, None),
        (7, 1, "ba b BA"),
        (8, 1, "abs\rabe\nsea"),
        (9, 1, "  "),
    ]


def _generate_uploads(rng: random.Random, words: list[str]) -> list[tuple]:
    def generate_text():
        lines = (
            _generate_sentence(rng, words) + rng.choice(["\n", "\r\n", "\r", "\n\r"])
            for _ in range(6)
        )
        return (
            rng.choice(["", "\ufeff", "\ufeff\ufeff"])
            + "".join(lines)
            + rng.choice(["", "abs"])
        )

    work_ids = [2, 20, 21, 2**41]
    rows = [
        (100 - n, rng.choice(work_ids), rng.choice(EDGE_TIMESTAMPS), generate_text())
        for n in range(30)
    ]
    blank_texts = [None, "", "\ufeff", "\n", "\r\n\r\n"]
    rows += [
        (n, work_id, EDGE_TIMESTAMPS[0], blank_texts[n])
        for n, work_id in enumerate([-3, 5, 22, 23, 24])
    ]
    return rows + rows[:3] * 4
