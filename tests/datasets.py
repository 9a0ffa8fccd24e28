"""Builders for the test input tables. All names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

ENTRY_HEADER = "ID,Name,NOC,Games,Year,Sport,Event,Medal"

TEXT = pa.string()
ENTRY_FIELDS = {
    "athlete_id": pa.int64(),
    "athlete_name": TEXT,
    "noc": TEXT,
    "games": TEXT,
    "year": pa.int32(),
    "sport": TEXT,
    "event": TEXT,
    "medal": TEXT,
}
LINE_FIELDS = {
    "line_id": pa.int64(),
    "file_name": TEXT,
    "line_no": pa.int64(),
    "line": TEXT,
}
TIMES = {"decided_at": pa.timestamp("us"), "sent_at": pa.timestamp("us")}
FIELDS = {
    "entries": ENTRY_FIELDS,
    "regions": {"noc": TEXT, "region": TEXT},
    "team_sizes": {"event": TEXT, "team_size": pa.decimal128(4, 1)},
    "entry_lines": LINE_FIELDS,
    "region_lines": LINE_FIELDS,
    "entry_updates": {"update_id": pa.int64(), "kind": TEXT, **ENTRY_FIELDS, **TIMES},
}

REGIONS = [
    ("URS", "Russia"),
    ("UKR", "Ukraine"),
    ("GEO", "Georgia "),
    ("JPN", "Japan"),
    ("JPN", "Japan"),
    ("CHN", "China"),
    ("CHN", "Taiwan"),
    ("NOR", "Norway"),
    ("NAM", "NA"),
    ("ÅLA", "Åland"),
    ("", ""),
    ("UNK", None),
    (None, "Nowhere"),
    *[(f"X{i}", f"Region {i}") for i in range(8)],
]
TEAM_SIZES = [
    ("Hockey M", "22"),
    ("Hockey M", "21"),
    ("Hockey M", "21.9"),
    ("Relay, 5,000 m", "3.5"),
    ("Relay, 5,000 m", "3.5"),
    ("Pairs", None),
    ("Pairs", "2"),
    ('The "Mile"', "0"),
    ("Luge", "-2.5"),
    ("Never held", "3"),
    (None, "4"),
]
MALFORMED_LINES = [
    "",
    "   ",
    ENTRY_HEADER,
    "\t",
    '"ID","Name","NOC","Games","Year","Sport","Event","Medal"',
    f"{ENTRY_HEADER},Extra",
    '6,"Carriage\rreturn",NOR,1988 Winter,1988,Skating,Sprint,Gold',
    ",,,,,,,",
    ",",
    "7",
    "8,Short,NOR,1988 Winter,1988",
    "9,Long,NOR,1988 Winter,1988,Skating,Sprint,Gold,extra",
    "10,Shifted, by a comma,NOR,1988 Winter,1988,Skating,Sprint,Gold",
    "NA,No id,NOR,1988 Winter,1988,Skating,Sprint,Gold",
    "#11,Hash,NOR,1988 Winter,1988,Skating,Sprint,Gold",
    " 12,Padded id,NOR,1988 Winter,1988,Skating,Sprint,Gold ",
    "+13,Signed,NOR,1988 Winter,-1988,Skating,Sprint,Gold",
    "9223372036854775807,Largest,NOR,1988 Winter,2147483647,Skating,Sprint,",
    "9223372036854775808,Too large,NOR,1988 Winter,1988,Skating,Sprint,NA",
    "14,Late,NOR,1988 Winter,2147483648,Skating,Sprint,NA",
    "15.0,Fraction,NOR,1988 Winter,19??,Skating,Sprint,NA",
    '"16","","NOR","1988 Winter","1988","Skating","""Sprint""","Gold"',
    '"",Back\\slash,NOR,1988 Winter,"",Skating,"Sprint\\",Gold',
    '\0,"Control\0, \uffff",NOR,1988 Winter,1988,Skating,\tSprint,\u2028',
]
REGION_LINES = [
    "URS,Russia",
    "JPN,Japan",
    "JPN,Japan",
    "CHN,",
    "007,NA",
    "NOR",
    "",
    'UKR,"A, ""B""",note',
]
REGION_LINES += ["\t", '"NOC","region"', "NOC,region,notes", 'X1,"Carriage\rreturn"']


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table as a directory of two Parquet files. Tables missing from ``tables`` are written empty."""
    for table_name in FIELDS:
        data = tables.get(table_name, [])
        write_part(data_dir, table_name, 0, data[::2])
        write_part(data_dir, table_name, 1, data[1::2])
    return str(data_dir)


def write_part(
    data_dir: Path, table_name: str, part_index: int, data: list[tuple]
) -> None:
    """Write one Parquet part file to a table's directory."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(FIELDS[table_name], row, strict=True)) for row in data]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(FIELDS[table_name])),
        path / f"part-{part_index}.parquet",
    )


def csv_line(values: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def write_entry_file(path: Path, entries: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([ENTRY_HEADER, *map(csv_line, entries)]) + "\n", encoding="utf-8"
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with frequent key collisions, and with nulls, duplicates and near matches in every column."""
    rng = Random(1)
    entries = [_make_edge_case_entry(rng) for _ in range(1500)]
    entries += rng.sample(entries, 100) + [entries[0]] * 50
    entries.append(
        (
            1,
            ' Line\nbreak, "quoted"\r\nand a\rreturn ',
            "NOR",
            "1988 Winter\n",
            1988,
            "",
            "",
            "",
        )
    )
    entries.append(
        (
            -(2**63),
            "Lowest numbers",
            "NOR",
            "1988 Winter",
            -(2**31),
            "Skating",
            "Sprint",
            "Gold",
        )
    )

    csv_lines = [csv_line(_make_edge_case_entry(rng)) for _ in range(900)]
    files = {
        "a.csv": csv_lines[:100] + MALFORMED_LINES,
        "b [2]+%.csv": csv_lines[50:],
        "_c.csv": csv_lines[:9],
    }
    return {
        "entries": entries,
        "regions": REGIONS,
        "team_sizes": [(event, size and Decimal(size)) for event, size in TEAM_SIZES],
        "entry_lines": _make_line_rows({**files, "header only.csv": []}, ENTRY_HEADER),
        "region_lines": _make_line_rows({"regions.csv": REGION_LINES}, "NOC,region"),
        "entry_updates": _make_edge_case_updates(rng, entries),
    }


def _make_edge_case_entry(rng: Random) -> tuple:
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    year = rng.choice(
        [1968, 1972, 1976, 1980, 1984, 1988, 1988, 1992, 1992, 1994, 1996, 1998, 2002]
    )
    games = f"{year} {rng.choice(['Winter', 'Winter', 'Summer'])}"
    sport, event = rng.choice(
        [
            ("Hockey", "Hockey M"),
            ("Skating", "Sprint"),
            ("Skating", 'The "Mile"'),
            ("Skating", "Pairs"),
            ("Skiing", "Relay, 5,000 m"),
            ("Luge", "Luge"),
        ]
    )
    noc_index = rng.randrange(9) if rng.random() < 0.7 else rng.randrange(len(REGIONS))
    athlete_id = 2**33 + 100 * noc_index + rng.randrange(30)
    return (
        maybe_replace(athlete_id, None),
        maybe_replace(
            f"Ann, Č {athlete_id}",
            None,
            "",
            " padded ",
            "back\\slash",
            "😀",
            "007",
            "a,\0",
        ),
        maybe_replace(REGIONS[noc_index][0], None, None, None, None, f"Z{noc_index}"),
        maybe_replace(games, None, "", games.lower(), f"{games} "),
        maybe_replace(year, None, 1987, 2006),
        maybe_replace(sport, None, sport.upper()),
        maybe_replace(event, None, f"{event} "),
        maybe_replace(
            rng.choice(["Gold", "Silver", "Bronze", "NA", "NA", "NA", "NA"]),
            None,
            "",
            "gold",
            "DNF",
        ),
    )


def _make_edge_case_updates(rng: Random, entries: list[tuple]) -> list[tuple]:
    updates = []
    for update_id in range(400):
        target = rng.choice(entries[:120])
        new_entry = _make_edge_case_entry(rng)
        corrected = (
            target[0],
            *new_entry[1:3],
            target[3],
            *new_entry[4:6],
            target[6],
            new_entry[7],
        )
        decided_at = datetime(2024, 3, 9, 2, 30) + timedelta(
            hours=rng.choice([0, 21, 22, 24, 48])
        )
        sent_at = decided_at + timedelta(
            hours=24, microseconds=rng.choice([-(10**9), 0, 1])
        )
        kind = rng.choice(["put", "put", "put", "remove", "remove", "PUT", None])
        payload = corrected if rng.random() < 0.8 else new_entry
        updates.append(
            (
                update_id,
                kind,
                *payload,
                None if rng.random() < 0.05 else decided_at,
                sent_at,
            )
        )
    updates += rng.choices(updates, k=80)
    rng.shuffle(updates)
    return updates


def _make_line_rows(files: dict[str, list[str]], header: str) -> list[tuple]:
    lines = [
        (name, line_no, line)
        for name, body in files.items()
        for line_no, line in enumerate([header, *body], 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
