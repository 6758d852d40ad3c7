"""Small synthetic source tables covering the edge cases that the jobs must handle."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tractwise.domain import COUNT_COLUMNS, FLAG_COLUMNS, INCOMPLETE_COUNT_COLUMNS

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "NA",
    "",
    " padded ",
    'say "hi", twice',
    "two\r\nlines",
    "#hash",
    "￮",
    "\U0001f30d",
]
NAMES = [*EDGE_CASE_NAMES, "Café", "Café", *(f"State {i}" for i in range(70))]
TIED_STATES = NAMES[10:38]
LARGEST_STATE = NAMES[-1]

_VALUE_TYPES = {
    "state": pa.string(),
    "county": pa.string(),
    **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
    **dict.fromkeys(FLAG_COLUMNS, pa.int32()),
}
_TIME = pa.timestamp("us")


def _timestamp_for_day(day_offset: float) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=day_offset)


def _random_tract_values(rng: random.Random, state: str | None) -> dict:
    return {
        "state": state,
        "county": rng.choice(["North", "north", "South"]),
        **{column: rng.randrange(9000) for column in COUNT_COLUMNS},
        **{column: rng.randrange(2) for column in FLAG_COLUMNS},
    }


def _tracts(rng: random.Random) -> pa.Table:
    rows = []
    for state in [*NAMES, "Only tracts"]:
        state_rng = random.Random("twin" if state in TIED_STATES else state)
        for _ in range(110 if state == LARGEST_STATE else state_rng.randint(1, 4)):
            rows.append(
                {
                    "censustract": len(rows),
                    **_random_tract_values(state_rng, state),
                    "pctgqtrs": rng.choice([rng.random(), 0.1, math.nan, math.inf]),
                    "povertyrate": rng.choice([0.1, 0.1, None, math.nan]),
                    "medianfamilyincome": rng.choice([None, rng.randrange(10**5)]),
                    **{
                        name: rng.choice([None, rng.randrange(99)])
                        for name in INCOMPLETE_COUNT_COLUMNS
                    },
                    **{
                        "lapop20": None,
                        "edition": 2023,
                        "countycode": "007",
                        "reviewed": True,
                    },
                }
            )
    rows[0] |= {"pop2010": -1, "urban": 9, "lapop20": 5}
    rows += [rows[-1]] * 40 + [rows[3] | {"pop2010": 1}]
    rng.shuffle(rows)
    column_types = {
        "censustract": pa.int64(),
        **_VALUE_TYPES,
        **dict.fromkeys(("pctgqtrs", "povertyrate"), pa.float64()),
        **dict.fromkeys(("medianfamilyincome", *INCOMPLETE_COUNT_COLUMNS), pa.int64()),
        **{"edition": pa.int32(), "countycode": pa.string()},
        **{"reviewed": pa.bool_(), "remarks": pa.string()},
    }
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def _build_profile_table() -> pa.Table:
    rows = []
    for i, name in enumerate([*NAMES[:-3], LARGEST_STATE, "No tracts"]):
        state_rng = random.Random("twin" if name in TIED_STATES else name)
        rows.append(
            {
                "geo_id": f"{'AZ'[i % 2]}{i:03d}",
                "name": name,
                "whole": state_rng.choice([" 7 ", "+12", "-3", "0040"]),
                "pay.median": state_rng.choice(["1e3", ".5", "7.", "2.25"]),
                "overflows": "1e999" if i == 5 else str(state_rng.randrange(9)),
                "constant": "0.1",
                "look_alike": state_rng.choice(["(x)", "0.4(X)", "1,000", "1d"]),
                "late_gap": "null" if name == "No tracts" else "1",
                "suppressed": "(X)" if i == 2 else "4",
                "annotation": None,
            }
        )
    rows.insert(30, dict.fromkeys(rows[0], "Description") | {"geo_id": "Geography"})
    return pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(rows[0], pa.string())))


def _rates(rng: random.Random) -> pa.Table:
    names = [name for name in NAMES if name not in ("State 3", "State 40", "#hash")]
    rows = [
        {
            "name": name,
            "obesity": rng.choice([30.0, 29.99, round(rng.uniform(20, 38), 1)]),
            "land_area": 1.0 if name in TIED_STATES else rng.uniform(1, 900),
            "respondents": rng.randrange(5000),
            "provisional": False,
            "footnote": rng.choice([None, "NA"]),
        }
        for name in names
    ]
    rows.append(
        rows[0] | {"name": "No tracts", "obesity": math.nan, "respondents": None}
    )
    rows.append(rows[0] | {"name": "state 3", "obesity": None})
    return pa.Table.from_pylist(rows)


def _build_revisions_table(rng: random.Random, tracts: pa.Table) -> pa.Table:
    withdrawn_tract_ids = [
        row["censustract"] for row in tracts.to_pylist() if row["state"] == "State 50"
    ]
    rows = []
    for tract_id in [
        *[7] * 40,
        *(rng.randrange(420) for _ in range(80)),
        *withdrawn_tract_ids,
    ]:
        withdrawn = tract_id in withdrawn_tract_ids or rng.random() < 0.2
        values = _random_tract_values(
            rng, rng.choice([None, "  ", "No tracts", *NAMES[:12]])
        )
        values[rng.choice(["pop2010", "urban", "county"])] = None
        timestamps = {
            "revised_at": _timestamp_for_day(rng.randrange(4)),
            "received_at": _timestamp_for_day(rng.random() * 99),
        }
        keys = {
            "revision_id": len(rows),
            "censustract": tract_id,
            "withdrawn": withdrawn,
        }
        rows.append(keys | timestamps | ({} if withdrawn else values))
    rows += rows[::9]
    rng.shuffle(rows)
    column_types = {"revision_id": pa.int64(), "censustract": pa.int64()}
    column_types |= {
        "revised_at": _TIME,
        "received_at": _TIME,
        "withdrawn": pa.bool_(),
        **_VALUE_TYPES,
    }
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def _scores(rng: random.Random) -> pa.Table:
    probability_samplers = {
        "spread": rng.random,
        "few values": lambda: rng.choice([0.0, 0.2, 1.0, None, math.nan, math.inf]),
        "bunched": lambda: 0.5 + rng.randrange(40) * 2.0**-53,
        "constant": lambda: 0.3,
        "one class": rng.random,
    }
    rows = []
    for score_id in range(420):
        model = rng.choice(list(probability_samplers))
        rows.append(
            {
                **{"score_id": score_id, "model": model, "case_id": score_id % 50},
                "fold": rng.choice([None, 0, 1, 4]),
                "label": (
                    0 if model == "one class" else rng.choice([0, 0, 1, 1, 1, None, 2])
                ),
                "prediction": (
                    0 if model == "constant" else rng.choice([0, 0, 1, 1, None, -1])
                ),
                "probability": probability_samplers[model](),
                "margin": rng.choice(
                    [rng.gauss(0, 1), rng.gauss(0, 1), None, math.nan]
                ),
                "scored_at": _timestamp_for_day(rng.random() * 3),
            }
        )
    column_types = {"score_id": pa.int64(), "model": pa.string(), "case_id": pa.int64()}
    column_types |= dict.fromkeys(("fold", "label", "prediction"), pa.int32())
    column_types |= {
        "probability": pa.float64(),
        "margin": pa.float64(),
        "scored_at": _TIME,
    }
    return pa.Table.from_pylist(rows + rows[::7], pa.schema(column_types))


def write_edge_case_tables(output_dir: Path) -> None:
    """Write the five typed source tables to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    tracts = _tracts(rng)
    tables = {
        "food_access": tracts,
        "education_profile": _build_profile_table(),
        "obesity_rates": _rates(rng),
        "tract_revisions": _build_revisions_table(rng, tracts),
        "model_scores": _scores(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
