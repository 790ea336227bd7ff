"""Builders for small input tables. All meters, accounts and prices in the tests are synthetic."""

import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from meterflow.sources.tables import SCHEMAS

AUCKLAND = ZoneInfo("Pacific/Auckland")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DEFAULT_LANDED_AT = datetime(2026, 7, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, **tables: Iterable[dict]) -> Path:
    """Write every input table as a Parquet directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, ()))
    return folder


def append_rows(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _to_arrow_type(sql_type)) for column, sql_type in fields
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_export_folders(root: Path, files: Iterable[dict]) -> Path:
    """Write export files into one partition directory per meter."""
    for file in files:
        path = root / f"meter_id={file['meter_id']}" / file["source_file"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["csv_text"] or "").encode())
        os.utime(path, (file["landed_at"].timestamp(),) * 2)
    return root


def _to_arrow_type(sql_type: str) -> pa.DataType:
    return _ARROW_TYPES.get(sql_type) or pa.decimal128(
        *map(int, sql_type.removeprefix("decimal(").rstrip(")").split(","))
    )


def collect_rows(df, *sort_cols: str) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return (df.orderBy(*sort_cols) if sort_cols else df).toArrow().to_pylist()


def make_timestamp(
    day: date, hour: int = 0, minute: int = 0, zone: ZoneInfo = AUCKLAND
) -> datetime:
    return datetime.combine(day, time(hour, minute), zone).astimezone(UTC)


def make_hourly_timestamps(
    first_day: date, days: int = 1, zone: ZoneInfo = AUCKLAND
) -> list[datetime]:
    """Return a UTC timestamp for every hour of the given local days."""
    start = make_timestamp(first_day, zone=zone)
    end = make_timestamp(first_day + days * DAY, zone=zone)
    return [start + offset * HOUR for offset in range(-((start - end) // HOUR))]


def format_day(day: date) -> str:
    suffix = (
        "th"
        if day.day in (11, 12, 13)
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    return f"{day.day}{suffix} {day:%B %Y}"


def format_time_label(ts: datetime, zone: ZoneInfo = AUCKLAND) -> str:
    local_ts = ts.astimezone(zone)
    return f"{local_ts.hour % 12 or 12}:{local_ts:%M%p} {format_day(local_ts.date())}"


def format_export_name(day: date) -> str:
    return f"12_00AM {format_day(day)} to 11_59PM {format_day(day)}.csv"


def make_export_file(
    csv_text: str | None,
    file_name: str = "export.csv",
    meter_id: int = 1,
    landed_at: datetime = DEFAULT_LANDED_AT,
) -> dict:
    return {
        "meter_id": meter_id,
        "source_file": file_name,
        "landed_at": landed_at,
        "csv_text": csv_text,
    }


def make_daily_export(
    day: date,
    timestamps: Iterable[datetime] | None = None,
    kwh: str = "1.00",
    meter_id: int = 1,
) -> dict:
    lines = [
        f"{format_time_label(ts)},{kwh} kWh"
        for ts in (make_hourly_timestamps(day) if timestamps is None else timestamps)
    ]
    return make_export_file(
        "\n".join(["date,usage", *lines, ""]), format_export_name(day), meter_id
    )


def make_reading(
    meter_id: int,
    ts: datetime | None,
    kwh=1,
    landed_at: datetime = DEFAULT_LANDED_AT,
    **overrides,
) -> dict:
    usage = None if kwh is None else Decimal(f"{kwh:.3f}")
    row = {
        "meter_id": meter_id,
        "source_file": "a.csv",
        "line_no": 1,
        "ts": ts,
        "usage_kwh": usage,
        "landed_at": landed_at,
    }
    return row | overrides


def make_rate_card(
    plan_id="distinct",
    daily="240",
    night="10",
    peak="40",
    off_peak="30",
    weekend="20",
    tax="1",
    discount="0.1",
) -> dict:
    """Build a rate card. The four default unit prices are distinct so that tests catch a misassigned band."""
    prices = {
        "daily": daily,
        "night": night,
        "peak": peak,
        "off_peak": off_peak,
        "weekend": weekend,
    }
    terms = {f"{name}_cents": cents for name, cents in prices.items()} | {
        "tax_multiplier": tax,
        "discount": discount,
    }
    return {"plan_id": plan_id} | {
        name: None if value is None else Decimal(value) for name, value in terms.items()
    }


def make_meter(
    meter_id: int = 1, plan_id: str | None = "distinct", **overrides
) -> dict:
    return {"meter_id": meter_id, "plan_id": plan_id} | overrides


def make_period(
    period_id: int, first_day: str | None, last_day: str | None, meter_id: int = 1
) -> dict:
    return {
        "period_id": period_id,
        "meter_id": meter_id,
        "first_day": first_day,
        "last_day": last_day,
    }
