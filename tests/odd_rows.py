"""Small edge-case tables. All data, including the malformed response bodies, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.rows import (
    FORECAST_BODY,
    HOME_STATION,
    WAVE_BODY,
    WEATHER_BODY,
    at,
    make_document_row,
    feed,
    make_forecast_row,
    landed,
    make_observation_row,
    make_snapshot_row,
)

NAN = float("nan")
HEADER = "#YY MM DD hh mm WVHT\n#units\n"

# (feed body, expected rejection reason, offending data line); valid bodies have no reason.
FEED_CASES = [
    (None, "empty_body", None),
    (" \r\n\t", "empty_body", None),
    ("<html>\n<body>Try later</body>\n</html>", "bad_header", None),
    ("#YY MM DD HH mm\n#units\n2024 03 10 02 30", "bad_header", None),
    ("#YY MM DD hh mm WVHT WVHT\n#units\n", "bad_header", None),
    (
        HEADER + "2024 03 10 02 30 x\n\n2024 02 30 00 00 1\n2024 03 10 02 30 1 2",
        "long_line",
        3,
    ),
    (HEADER + "2024 03 10 02 30 x\n2023 02 29 00 00 1", "bad_time", 2),
    (HEADER + "2024 03 10", "bad_time", 1),
    (HEADER + "2024 03 10 24 00 1", "bad_time", 1),
    (HEADER + "2024 MM 10 02 30 1", "bad_time", 1),
    (
        HEADER + "2024 03 10 02 30 1\n2024 03 10 02 00 1.2.3\n2024 03 10 01 30 mm",
        "bad_number",
        2,
    ),
    (HEADER + "2024 03 10 02 30 Infinity", "bad_number", 1),
    (HEADER + "2024 03 10 02 30 1d", "bad_number", 1),
    (HEADER + "2024 03 10 02 30 1\N{NO-BREAK SPACE}", "bad_number", 1),
    ("#YY MM DD hh mm", None, None),
    (HEADER + "2024 03 10 02 30 +.5\n2024 03 10 02 30 -2.\n2024 3 10 3 0", None, None),
    (
        HEADER + "2024 03 10 03 00 NaN\n2024 03 10 02 15 null\n2024 03 10 01 59 NA",
        None,
        None,
    ),
    (
        "\n ##mm\thh DD MM YY SAL WTMP\r\n\r\n \t30\t02 10 03 2024 salty 9.5 \r\n\r\n",
        None,
        None,
    ),
    ("#YY MM DD hh mm SwD\n2024 03 10 03 00 N\n2024 03 10 02 30 nne", None, None),
]
PARTNER_BODY = (
    "#YY MM DD hh mm WSPD WVHT WTMP\n#units\n"
    "2024 03 10 02 30 1 0.5 8\n2024 03 10 02 30 2 MM\n2024 03 10 02 00 3 1\n2024 03 10 03 30 4 1"
)


def _make_hourly_body(**arrays) -> str:
    return json.dumps({"hourly": arrays}, indent=1)


TWO_HOURS = ["2024-03-10T02:00", "2024-03-10T03:00"]

# (forecast document body, expected validation result)
DOCUMENT_CASES = [
    (None, "bad_json"),
    ("", "bad_json"),
    (FORECAST_BODY[:-10], "bad_json"),
    (FORECAST_BODY + FORECAST_BODY, "bad_json"),
    (FORECAST_BODY + "}", "bad_json"),
    (FORECAST_BODY.replace('"', "'"), "bad_json"),
    (FORECAST_BODY + ',"elevation":0', "bad_json"),
    (FORECAST_BODY + ',"closed":true} junk', "bad_json"),
    (FORECAST_BODY + ',"seal":""} junk', "bad_json"),
    (FORECAST_BODY + ",1", "bad_json"),
    ('1,"x":2', "bad_json"),
    ('{"x": 1, "x": 2, "hourly": {"time": [], "wave_height": "high"}}', "bad_array"),
    ("null", "no_time"),
    (f"[{FORECAST_BODY}]", "no_time"),
    ('{"hourly": 3}', "no_time"),
    ('{"Hourly": {"time": []}}', "no_time"),
    (_make_hourly_body(time=json.dumps(TWO_HOURS)), "no_time"),
    (_make_hourly_body(time=None, wave_height="high"), "no_time"),
    (_make_hourly_body(time=TWO_HOURS, wave_height=[1]), "bad_array"),
    (_make_hourly_body(wave_height=[1, "2"], time=TWO_HOURS), "bad_array"),
    (_make_hourly_body(time=TWO_HOURS, wave_height=[1, "NaN"]), "bad_array"),
    (_make_hourly_body(time=TWO_HOURS, wave_period=[True, 1]), "bad_array"),
    (_make_hourly_body(time=TWO_HOURS, wave_period=[[1], {"a": 2}]), "bad_array"),
    (_make_hourly_body(time=["soon"], wind_wave_height=1.5), "bad_array"),
    (_make_hourly_body(time=["2023-02-29T00:00"]), "bad_time"),
    (_make_hourly_body(time=["2024-03-10T02:00:00"]), "bad_time"),
    (_make_hourly_body(time=["2024-03-10T02:00\n"]), "bad_time"),
    (_make_hourly_body(time=[None, 5]), "bad_time"),
    (_make_hourly_body(time=[], wave_height=[]), "ok"),
    (
        _make_hourly_body(
            time=TWO_HOURS, wave_height=[2, None], wave_period=None, tide="ebb"
        ),
        "ok",
    ),
    (
        _make_hourly_body(
            time=TWO_HOURS + TWO_HOURS[:1], wave_height=[1e-7, 2.5, 3.25]
        ),
        "ok",
    ),
]

STATIONS = [
    HOME_STATION,
    {
        "station_id": "TWIN1",
        "coast": "Date line",
        "latitude": -17.0,
        "longitude": 179.9,
    },
    {
        "station_id": "TWIN2",
        "coast": "Date line",
        "latitude": -17.0,
        "longitude": 179.9,
    },
    {
        "station_id": "EAST1",
        "latitude": -17.1,
        "longitude": -179.9,
        "time_zone": "Pacific/Chatham",
    },
    {
        "station_id": "EAST2",
        "latitude": -17.1,
        "longitude": -179.1,
        "time_zone": "Asia/Kathmandu",
    },
    {
        "station_id": "POLE1",
        "station_name": "Ísjaki 🧊",
        "latitude": 89.95,
        "longitude": 0.0,
    },
]


def tables() -> dict[str, list[dict]]:
    """Return edge-case rows for each of the seven input tables."""
    rng = random.Random(7)
    return {
        "buoy_stations": STATIONS,
        "buoy_feeds": _make_feeds(),
        "forecast_documents": _make_documents(),
        "buoy_snapshots": _make_observation_files(),
        "forecast_snapshots": _make_forecast_files(),
        "raw_buoy_observations": _make_observations(rng),
        "raw_marine_forecasts": _make_forecasts(rng),
    }


def _make_feeds() -> list[dict]:
    rows = [feed("txt", WEATHER_BODY), *[feed("spec", WAVE_BODY)] * 3]
    for minute, (body, _, _) in enumerate(FEED_CASES):
        # Two pulls within the same second, both in the session time zone's DST gap.
        early = f"2024-03-10 02:{minute:02d}:00"
        late = f"2024-03-10 02:{minute:02d}:00.5"
        rows += [feed("txt", body, early), feed("spec", PARTNER_BODY, early)]
        rows += [feed("spec", body, late), feed("txt", PARTNER_BODY, late)]
    return rows + [
        feed("txt", WEATHER_BODY, "2024-04-01"),
        feed("spec", None, "2024-04-02", http_status=None),
        feed("txt", WEATHER_BODY, "2024-04-02", http_status=503, run_id=2),
    ]


def _make_documents() -> list[dict]:
    cases = enumerate(DOCUMENT_CASES)
    return [
        *[make_document_row(FORECAST_BODY)] * 2,
        *(
            make_document_row(body, f"2024-03-10 02:{minute:02d}:00.25")
            for minute, (body, _) in cases
        ),
        make_document_row(FORECAST_BODY, "2024-04-01", http_status=429, run_id=3),
        make_document_row(None, "2024-04-02", http_status=None),
    ]


def _make_observation_files() -> list[dict]:
    corrections = [
        make_snapshot_row("2024-03-10 02:30", wvht=NAN, swh=1.0, steepness="SWELL"),
        make_snapshot_row("2024-03-10 02:30", wvht=2.0),
        make_snapshot_row("2024-11-03 08:30", wvht=1.0),
        make_snapshot_row("2024-11-03 09:30", wvht=1.1),
        make_snapshot_row(None, wvht=0.5),
        make_snapshot_row(None),
    ]
    return [
        landed("in/buoy_TWIN1_20240310T030000Z.parquet", corrections, "2020-01-01"),
        landed("in/buoy_x é/buoy_TWIN1_20240310T030000Z.parquet", corrections[:1]),
        landed(
            "z/buoy_TWIN1_20240309T030000Z.parquet",
            [make_snapshot_row("2024-11-03 08:30", wvht=9.0)],
        ),
        landed("buoy_EAST1.parquet", corrections[1:2]),
        landed("in/buoy_EAST1_empty.parquet", []),
        landed("in/buoy_EAST1_unreadable.parquet", None),
        landed("in/buoy_EAST1_1.parquet/notes.txt", corrections),
        landed("in/Buoy_EAST1_1.parquet", corrections),
    ]


def _make_forecast_files() -> list[dict]:
    records = [
        make_snapshot_row("2024-03-10 02:00", wave_height=NAN),
        make_snapshot_row(None, wave_height=1.5),
    ]
    return [
        landed(
            "a/marine_20240310T023000Z.parquet", records, latitude=1.0, longitude=2.0
        ),
        landed("b/marine_20240310T023000Z.parquet", records, latitude=1.0),
        landed("marine_20240311T000000Z.parquet", []),
        landed("a/marine_20240312T000000Z.parquet", None),
        landed("a/marine_20240230T000000Z.parquet", records),
        landed("a/marine_20240310T023060Z.parquet", records),
        landed("a/marine_latest.parquet", records),
    ]


def _make_timestamps(rng: random.Random, start: datetime, count: int) -> list[datetime]:
    """Generate mostly half-hourly timestamps, with gaps at and just above the report thresholds."""
    steps = rng.choices([30] * 60 + [1, 29, 120, 121, 180, 181, 360, 361], k=count)
    return [start + timedelta(minutes=sum(steps[:i])) for i in range(count)]


def _make_observations(rng: random.Random) -> list[dict]:
    def sample_sea_state() -> dict:
        return {
            "wvht": rng.choice([None, 0.0, 0.9, 1.5, 2.0, 2.0, 2.5, 3.0, 6.1]),
            "swh": rng.choice([None, 0.4, 1.0, 1.7]),
            "swp": rng.choice([None, 8.0, 14.0]),
            "wwh": rng.choice([0.0, 0.8]),
            "wwp": 5.0,
            "apd": rng.choice([None, 6.5]),
            "mwd": rng.choice(
                [None, -99.0, 0.0, 10.0, 11.25, 180.0, 348.75, 350.0, 360.0]
            ),
            "wdir": rng.choice([None, 90.0, 90.0, 999.0]),
            "wtmp": rng.choice([None, -17.8, -32.25, 12.25]),
            "swd": rng.choice([None, "N", "S", "nne", ""]),
            "steepness": rng.choice([None, "SWELL", "STEEP", "swell", "STEEP ", ""]),
        }

    # Cover the spring DST transition, a week boundary and, for one station, an earlier year boundary.
    spans = [
        (station_id, "2024-03-08", 200)
        for station_id in ("TWIN1", "TWIN2", "EAST1", "EAST2", "twin1")
    ]
    spans += [
        ("TWIN1", "2021-12-30", 150),
        ("TWIN1", "2022-03-01", 30),
        ("POLE1", "2024-03-10", 1),
    ]
    rows = [
        make_observation_row(None, wvht=3.0),
        make_observation_row(None),
        make_observation_row(None, station_id=None),
    ]
    rows.append(
        make_observation_row(
            "2024-03-10 02:30", station_id=None, wvht=3.0, steepness="CHOPPY"
        )
    )
    for station_id, start, count in spans:
        state = sample_sea_state()
        for time in _make_timestamps(rng, at(start), count):
            state = sample_sea_state() if rng.random() < 0.25 else state
            for delay_days in rng.choices(
                [-1, 1, 1, 2, 9, 30], k=rng.choice([1, 1, 2, 5])
            ):
                measurements = sample_sea_state() if rng.random() < 0.05 else state
                load_time = str(time.date() + timedelta(days=delay_days))
                rows.append(
                    make_observation_row(
                        str(time), load_time, station_id=station_id, **measurements
                    )
                )
    return rows + [rows[50]] * (len(rows) // 2)


def _make_forecasts(rng: random.Random) -> list[dict]:
    def sample_forecast(model_run: int, valid_at: datetime) -> dict:
        model_rng = random.Random(f"{model_run} {valid_at.date()} {valid_at.hour // 4}")
        return {
            "wave_height": model_rng.choice(
                [1.0, 1.5, 2.0, 3.0, model_rng.random()] * 4 + [None]
            ),
            "wave_direction": model_rng.choice([None, 0.0, 180.0, 360.0, 400.0]),
            "swell_wave_height": model_rng.choice([None, 1.0, 1.0, 2.0]),
            "swell_wave_period": model_rng.choice([9.9, 10.0, 10.0, 15.0]),
            "swell_wave_direction": model_rng.choice([None, -5.0, 0.0, 33.75, 180.0]),
            "wind_wave_height": model_rng.choice([None, 0.5, 1.0]),
        }

    rows = [
        make_forecast_row(
            None, "2024-03-10 02:00", wave_height=1.0, latitude=-17.0, longitude=179.9
        )
    ]
    rows += [
        make_forecast_row(None, None),
        make_forecast_row("2024-03-10", "2024-03-10 02:00", latitude=None),
    ]
    rows.append(
        make_forecast_row("2024-03-10", "2024-03-10", latitude=89.95, longitude=180.0)
    )
    rows.append(
        make_forecast_row("2024-03-10", "2024-03-10", latitude=-17.0, longitude=-179.99)
    )
    issue_times = [
        "2021-12-30 06:00",
        "2024-03-07 02:00",
        "2024-03-08 12:00",
        "2024-03-10 02:00",
    ]
    issue_times += [
        "2024-03-10 02:30",
        "2024-03-10 23:59",
        "2024-03-11 00:00",
        "2024-03-11 00:01",
    ]
    for latitude, longitude in [(-17.0, 179.9), (-17.1, -179.9)]:
        for issue_time, model_run in zip(issue_times, [1, 2, 3, 4, 4, 5, 5, 5]):
            for hour in range(84):
                valid_at = at(issue_time[:10]) + timedelta(hours=hour)
                load_count = rng.choice([1] * 60 + [0, 2, 3])
                for delay_minutes in rng.choices([1, 60, 61, 9000], k=load_count):
                    load_time = str(at(issue_time) + timedelta(minutes=delay_minutes))
                    coordinates = {"latitude": latitude, "longitude": longitude}
                    is_revised = delay_minutes == 9000 and longitude < 0
                    variables = sample_forecast(model_run + is_revised, valid_at)
                    rows.append(
                        make_forecast_row(
                            issue_time,
                            str(valid_at),
                            load_time,
                            **coordinates,
                            **variables,
                        )
                    )
    return rows + rows[::9]
