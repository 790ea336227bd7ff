"""Small test tables covering the edge cases their schemas allow. All data, including the corrupt text, is synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.building import (
    DAY,
    HOUR,
    make_rate_card,
    make_export_file,
    format_export_name,
    make_hourly_timestamps,
    make_timestamp,
    format_time_label,
    make_meter,
    make_period,
    make_reading,
)

CROWDED = -7
HALF_PAST = 2
SHIFTING = 3
SPARSE = 4
ONLY_INVALID = 5
SILENT = 6
UNREGISTERED = 2**62
METER_IDS = (
    CROWDED,
    0,
    HALF_PAST,
    SHIFTING,
    SPARSE,
    ONLY_INVALID,
    SILENT,
    *range(10, 20),
)

# Ranges start just before both DST transitions, a year boundary, and June 1 in two consecutive years.
DATE_RANGE_STARTS = (
    date(2025, 5, 29),
    date(2025, 9, 26),
    date(2025, 12, 30),
    date(2026, 4, 3),
    date(2026, 5, 29),
)

PLAN_IDS = (
    "distinct",
    "twin",
    "taxed",
    "pays_back",
    "Distinct",
    "distinct ",
    "twice",
    "gappy",
    "",
    None,
)
AREAS = ("north", "south", "", None)

INVALID_TIME_LABELS = (
    "",
    "junk",
    "13:00PM 5th April 2026",
    "0:00AM 5th April 2026",
    "1:60AM 5th April 2026",
    "1:00AM 31st April 2026",
    "1:00AM 5th Apr 2026",
    " 1:00AM 5th April 2026",
    "1:00AM 5th April 2026 ",
    "1:00AM  5th April 2026",
    "1:00AM 5th April 26",
    "2:00AM 28th September 2025",
    "2:30AM 28th September 2025",
    "2:00AM 5th April 2026",
    "02:00am 05TH APRIL 2026",
    "2:30AM 5 April 2026",
    "1:00AM 0th April 2026",
    "١:00AM 5th April 2026",
)
EXPORTS_WITHOUT_READINGS = (
    None,
    "",
    "",
    "\n\r\n",
    "﻿",
    "date,usage",
    "Date,Usage\n1,2",
    "<html>\n</html>",
)
EDGE_CASE_USAGE_TEXTS = (
    "",
    "kWh",
    " kWh",
    "1.0005 kWh",
    "-1.0005 kWh",
    "+2 kWh",
    "  3.5  kWh",
    "1e3 kWh",
    ".5 kWh",
    "5. kWh",
    "NaN kWh",
    "123456789 kWh",
    "0.00049999999999999999999999999999999999999999 kWh",
    "1.25⚡⚡⚡⚡",
    "\t1 kWh",
    "1,5 kWh",
    "640 Wh",
)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    periods = _generate_periods(rng)
    return {
        "tariffs": _make_tariffs(),
        "meters": _meters(rng),
        "readings": _generate_readings(rng),
        "export_files": _generate_export_files(rng),
        "portal_days": _generate_portal_days(rng),
        "billing_periods": periods,
        "invoices": _generate_invoices(rng, periods),
        "plan_changes": _generate_plan_changes(rng),
        "area_weather": _generate_weather(rng),
    }


def _random_day(rng: random.Random) -> date:
    return rng.choice(DATE_RANGE_STARTS) + rng.randrange(-1, 7) * DAY


def _make_tariffs() -> list[dict]:
    return [
        make_rate_card(),
        make_rate_card("twin"),
        make_rate_card(
            "taxed", "116.29", "11.12", "23.32", "23.32", "11.12", "1.15", "0.08"
        ),
        make_rate_card("pays_back", "0", "-5.55", "90", "0", "33.33", "1.15", "0.0333"),
        make_rate_card("", "10", "31", "31", "31", "31", "1", "0"),
        make_rate_card("dear", "99999.99", "999", "999", "999", "999", "9.99", "0"),
        make_rate_card("twice"),
        make_rate_card("twice"),
        make_rate_card("gappy", discount=None),
    ]


def _meters(rng: random.Random) -> list[dict]:
    return [
        make_meter(
            meter_id,
            PLAN_IDS[index % 4] if meter_id < 10 else PLAN_IDS[meter_id - 10],
            account_id=rng.choice((1, 1, 2, None)),
            area=rng.choice(AREAS[:2] if meter_id < 4 else AREAS),
            dwelling=rng.choice(("house", "house", "shop", None)),
            replaces_meter_id=rng.choice(
                (None, meter_id, 999, rng.choice(METER_IDS), rng.choice(METER_IDS))
            ),
            has_ev=rng.choice((True, False, None)),
        )
        for index, meter_id in enumerate(METER_IDS)
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []

    def add_reading(meter_id, ts, kwh=None, delay=None):
        kwh = (
            rng.choice((0, 0.5, 1, 3, 3, -1.5, rng.uniform(0, 5)))
            if kwh is None
            else kwh
        )
        landed_at = ts + (delay or rng.choice((-1, 30, 72, 73, 24 * 70)) * HOUR)
        file_name = rng.choice(
            ("a.csv", "B.csv", "é.csv", format_export_name(ts.date()))
        )
        rows.append(
            make_reading(
                meter_id,
                ts,
                kwh,
                landed_at,
                source_file=file_name,
                line_no=rng.randint(1, 3),
            )
        )

    for meter_id in (CROWDED, 0, HALF_PAST, SHIFTING):
        offset = timedelta(minutes=30 if meter_id == HALF_PAST else 0)
        for ts in (
            ts + offset
            for first_day in DATE_RANGE_STARTS
            for ts in make_hourly_timestamps(first_day, 6)
        ):
            for _ in range(
                1 if meter_id == 0 else rng.choices((0, 1, 2), (2, 20, 1))[0]
            ):
                add_reading(meter_id, ts)
            if meter_id != 0 and rng.random() < 0.05:
                add_reading(
                    meter_id,
                    ts
                    + rng.choice(
                        (
                            HOUR / 2,
                            timedelta(microseconds=1),
                            HOUR - timedelta(milliseconds=1),
                        )
                    ),
                )
    for meter_id in (*range(10, 20), UNREGISTERED):
        constant_kwh = rng.choice((0, 1.25, -2, None, None))
        for ts in make_hourly_timestamps(rng.choice(DATE_RANGE_STARTS), 3)[
            : rng.choice((1, 23, 24, 72, 72))
        ]:
            add_reading(meter_id, ts, constant_kwh)
    for _ in range(40):
        add_reading(
            SPARSE,
            make_timestamp(
                _random_day(rng), rng.randrange(24), rng.choice((0, 0, 0, 45))
            ),
        )
    add_reading(SPARSE, make_timestamp(DATE_RANGE_STARTS[0] - 9 * DAY))
    add_reading(SPARSE, make_timestamp(DATE_RANGE_STARTS[-1] + 9 * DAY, 5, 45))
    add_reading(
        SHIFTING, make_timestamp(DATE_RANGE_STARTS[0] - DAY, 12, 30), delay=400 * DAY
    )
    add_reading(0, make_timestamp(DATE_RANGE_STARTS[1], 8), 5000)
    add_reading(11, make_timestamp(DATE_RANGE_STARTS[0]) - timedelta(microseconds=7))

    skewed_ts = make_timestamp(DATE_RANGE_STARTS[3], 18)
    for _ in range(500):
        add_reading(CROWDED, skewed_ts)
    rows += [rows[-1]] * 1000 + rng.sample(rows, 50)
    rows += [
        make_reading(meter_id, *fields)
        for meter_id in (0, ONLY_INVALID)
        for fields in ((None, 1), (skewed_ts, None))
    ]
    rng.shuffle(rows)
    return rows


def _generate_export_files(rng: random.Random) -> list[dict]:
    files = {}
    for meter_id in (CROWDED, 0, HALF_PAST, 14, 18, 19, UNREGISTERED):
        first_day = rng.choice((DATE_RANGE_STARTS[1], DATE_RANGE_STARTS[3]))
        days = [first_day + offset * DAY for offset in (0, 1, 2, 2, 2, 4)]
        if meter_id in (0, HALF_PAST):
            days += [date(2026, 7, 1), date(2026, 7, 29)]
        for day in days:
            name = format_export_name(day)
            name = rng.choice(
                (
                    name,
                    name,
                    f"x {name}",
                    name.replace("_", " "),
                    name.upper(),
                    f"{name}.tmp",
                    f"{name}\n",
                )
            )
            minutes = 30 if meter_id == HALF_PAST else 0
            text = _generate_export_text(
                rng,
                [ts + timedelta(minutes=minutes) for ts in make_hourly_timestamps(day)],
            )
            files[meter_id, name] = text
            if rng.random() < 0.2:
                files[
                    meter_id, format_export_name(day + rng.choice((7, 500)) * DAY)
                ] = text
        for index, text in enumerate(EXPORTS_WITHOUT_READINGS):
            files[meter_id, f"{index} to 11_59PM {27 + index}th february 2026.csv"] = (
                text
            )
    return [
        make_export_file(text, name, meter_id, make_timestamp(_random_day(rng)))
        for (meter_id, name), text in files.items()
    ]


def _generate_usage_text(rng: random.Random) -> str:
    return f"{rng.choice((1, 3, rng.uniform(-1, 4))):.2f} kWh"


def _generate_export_text(rng: random.Random, timestamps: list) -> str:
    header = rng.choice(
        (
            ["date", "usage"],
            ["usage", "date"],
            ["note", "date", "", "usage", "read_type", "phase"],
        )
    )
    always_quote = rng.random() < 0.3

    def format_csv_line(fields) -> str:
        quoted = (
            (
                '"{}"'.format(f.replace('"', '""'))
                if always_quote or "," in f or '"' in f
                else f
            )
            for f in fields
        )
        return ",".join(quoted)

    lines = [format_csv_line(header)]
    for ts in timestamps[:: rng.choice((1, 1, -1))]:
        values = {
            "date": (
                rng.choice(INVALID_TIME_LABELS)
                if rng.random() < 0.1
                else format_time_label(ts)
            ),
            "usage": (
                rng.choice(EDGE_CASE_USAGE_TEXTS)
                if rng.random() < 0.15
                else _generate_usage_text(rng)
            ),
            "note": rng.choice(("", 'a "b", c', " padded ", "電表", "back\\slash")),
        }
        fields = [values.get(name, "x") for name in header] + ["surplus"] * (
            rng.random() < 0.05
        )
        intact = [format_csv_line(fields)]
        dropped = []
        duplicated = [format_csv_line(fields)] * 2
        truncated = [format_csv_line(fields[:1])]
        blank = ["", " "]
        lines += rng.choices(
            (intact, dropped, duplicated, truncated, blank), (30, 1, 1, 1, 1)
        )[0]
    line_ending = rng.choice(("\n", "\r\n"))
    return (
        rng.choice(("", "", "\ufeff", line_ending))
        + line_ending.join(lines)
        + rng.choice(("", line_ending))
    )


def _generate_portal_days(rng: random.Random) -> list[dict]:
    boundary_days = [date(2023, 3, day) for day in range(3, 8)] + [
        date(2026, 7, day) for day in range(21, 24)
    ]
    return [
        {
            "meter_id": rng.choice((*METER_IDS[:7], 14, 16, UNREGISTERED)),
            "usage_day": rng.choice(
                (_random_day(rng), _random_day(rng), rng.choice(boundary_days), None)
            ),
            "has_data": rng.choice((True, True, True, False, None)),
            "seen_at": make_timestamp(_random_day(rng)),
        }
        for _ in range(900)
    ]


def _generate_periods(rng: random.Random) -> list[dict]:
    date_ranges = [
        ("01/01/1990", "31/12/2200"),
        ("29/05/2025", "03/06/2026"),
        ("01/01/2030", "31/01/2030"),
        ("01/02/2026", "28/02/2026"),
        ("1/4/2026", "30/04/2026"),
        ("31/04/2026", "05/05/2026"),
        (None, "05/05/2026"),
        ("01/04/2026 ", ""),
        ("05/04/2026", "04/04/2026"),
        ("2026-04-01", "30/04/26"),
    ]
    raw_periods = [
        (meter_id, *date_range)
        for meter_id in (0, HALF_PAST, SPARSE)
        for date_range in date_ranges
    ]
    raw_periods += [
        (0, f"{day:%d/%m/%Y}", f"{day + days * DAY:%d/%m/%Y}")
        for day in DATE_RANGE_STARTS
        for days in (0, 1, 2, 5)
    ]
    raw_periods += [(CROWDED, "03/04/2026", "06/04/2026")] * 60
    for _ in range(120):
        first_day = _random_day(rng)
        date_strings = (
            f"{day:%d/%m/%Y}"
            for day in (first_day, first_day + rng.choice((0, 1, 2, 3, 30)) * DAY)
        )
        raw_periods.append(
            (rng.choice((*METER_IDS[:5], *METER_IDS, UNREGISTERED)), *date_strings)
        )
    rng.shuffle(raw_periods)
    return [
        make_period(index - 5, start, end, meter_id)
        for index, (meter_id, start, end) in enumerate(raw_periods)
    ]


def _generate_invoices(rng: random.Random, periods: list[dict]) -> list[dict]:
    invoices = [
        {
            "invoice_id": invoice_id,
            "period_id": rng.choice(
                (None, 10**6, *[rng.choice(periods)["period_id"]] * 10)
            ),
            "issued_at": make_timestamp(rng.choice(DATE_RANGE_STARTS[:2])),
            "billed_kwh": rng.choice((None, Decimal("12.5"))),
            "billed_amount": rng.choice(
                (None, *(Decimal(amount) for amount in (5, 9, 12, 18, 60)))
            ),
            "is_estimate": rng.choice((True, False, None)),
        }
        for invoice_id in range(400)
    ]
    return invoices + invoices[:30]


def _generate_plan_changes(rng: random.Random) -> list[dict]:
    changes = [
        {
            "change_id": change_id,
            "meter_id": rng.choice(
                (CROWDED, CROWDED, 0, HALF_PAST, SILENT, UNREGISTERED)
            ),
            "effective_day": rng.choice((None, *[_random_day(rng)] * 9)),
            "plan_id": rng.choice((*PLAN_IDS, "distinct", "distinct", None)),
            "recorded_at": make_timestamp(rng.choice(DATE_RANGE_STARTS[:2])),
        }
        for change_id in range(200)
    ]
    return changes + changes[:20]


def _generate_weather(rng: random.Random) -> list[dict]:
    return [
        {
            "area": area,
            "weather_day": day + offset * DAY,
            "mean_temp_c": rng.choice(
                (None, *[Decimal(rng.randrange(-20, 220)) / 10] * 9)
            ),
        }
        for area in AREAS[:2]
        for day in DATE_RANGE_STARTS
        for offset in range(6)
        for _ in range(rng.choice((2, 3)))
    ]
