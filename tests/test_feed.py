"""Feed validation against a csv-module brute force, and landing from files."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from rentlens.schema import SOURCE_COLUMNS, SOURCE_TYPES
from rentlens.streaming.feed import FeedStream

HEADER = ",".join(SOURCE_COLUMNS)


def _parses(v: str, kind: str) -> bool:
    try:
        if kind in ("bigint", "int"):
            int(v)
            return re.fullmatch(r"\s*[+-]?\d+\s*", v) is not None
        if kind == "double":
            float(v)
            return True
        if kind == "boolean":
            return v.lower() in ("true", "false")
        if kind == "date":
            dt.date.fromisoformat(v)
            return re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) is not None
        return True
    except ValueError:
        return False


def brute_status(line: str) -> str:
    s = line[1:] if line.startswith("﻿") else line
    if s == HEADER:
        return "header"
    if line.strip() == "":
        return "blank"
    if line.count('"') % 2:
        return "invalid"
    fields = next(csv.reader([line]))
    if len(fields) != len(SOURCE_COLUMNS) or fields[0] == "":
        return "invalid"
    for v, c in zip(fields, SOURCE_COLUMNS):
        if v != "" and not _parses(v, SOURCE_TYPES[c]):
            return "invalid"
    return "valid"


def _record(**over) -> str:
    # A made-up listing record for the test.
    values = {"id": "17", "log_price": "4.5", "property_type": "Apartment", "room_type": "Entire home/apt",
              "amenities": '"{Wifi,""Cable TV""}"', "accommodates": "2", "bathrooms": "1.5",
              "bed_type": "Real Bed", "cancellation_policy": "strict", "cleaning_fee": "True",
              "city": "Alderport", "description": '"Quiet, ""sunny"" flat"', "first_review": "2020-01-02",
              "host_has_profile_pic": "t", "host_identity_verified": "f", "host_response_rate": "95%",
              "host_since": "2019-05-06", "instant_bookable": "f", "last_review": "2021-03-04",
              "latitude": "41.5", "longitude": "-70.25", "name": "Flat", "neighbourhood": "",
              "number_of_reviews": "12", "review_scores_rating": "97.0", "thumbnail_url": "",
              "zipcode": "04410", "bedrooms": "1", "beds": "2"}
    values.update(over)
    return ",".join(values[c] for c in SOURCE_COLUMNS)


def _deliver(folder, name: str, lines: list[str], at: int) -> None:
    (folder / name).write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    os.utime(folder / name, (at, at))


def test_delivered_files_share_a_stream_batch(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in (1, 2, 3):
        record = f"{i}" + "," * (len(SOURCE_COLUMNS) - 1)
        (tmp_path / "landing" / f"listings-2026-04-0{i}-00000{i}.csv").write_text(f"{HEADER}\n{record}\n")
    stream = FeedStream(spark, *(str(tmp_path / name) for name in ("landing", "raw", "quarantine", "checkpoint")))
    stream.run_available()
    assert sorted(row.id for row in stream.records().collect()) == [1, 2, 3]
    assert [path.name for path in (tmp_path / "checkpoint" / "commits").glob("[0-9]*")] == ["0"]
