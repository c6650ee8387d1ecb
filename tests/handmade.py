"""A tiny source folder with hand-made rows covering the load's edge cases.

All rows are made up for the tests: three stations, four locks, three riders, eight rides and two
weather reports, chosen so that each rule of the load is exercised once.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from tripmart.sources.schemas import SOURCE_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Made-up stations: station 3 has no street, zipcode or coordinates and a district of two spaces.
STATIONS = [
    (1, "o1", "001", "DUBBELZIJDIG", "SINT-JANSPLEIN", "25a", "2000", "NOORD", "(51.2,4.4)", "", None, None),
    (2, "o2", "002", "enkelzijdig ", "kade", None, "2100", "OOST", "(51.21,4.42)", None, None, None),
    (3, "o3", "003", None, None, "7", None, "  ", None, None, None, None),
]
LOCKS = [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 1)]
# Made-up riders: 1 lives in 2000 Antwerpen, 2 in 2100 Sint-Job (two subscription types), 3 never rides.
RIDERS = [
    (1, "Rider One", "r1@example.org", "Lange Straat", "1", "2000", "Antwerpen", "BE"),
    (2, "Rider Two", "r2@example.org", "Korte Straat", "2", "2100", "Sint-Job", "BE"),
    (3, "Rider Three", "r3@example.org", "Plein", "3", "2018", "Antwerpen", "NL"),
]
SUBSCRIPTIONS = [
    (11, 1, 1, dt.date(2022, 1, 1)), (21, 2, 1, dt.date(2022, 2, 1)), (22, 2, 2, dt.date(2022, 3, 1)),
    (31, 3, 3, dt.date(2022, 6, 1)),
]
RIDES = [
    (1, ts("2023-01-02 08:10"), ts("2023-01-02 08:30"), 1, 3, 11, 101, "(51.2,4.4)", "(51.21,4.42)"),
    (2, ts("2023-01-02 08:20"), ts("2023-01-02 08:20"), 1, 1, 21, 102, "(51.2,4.4)", "(51.2,4.4)"),
    (3, ts("2023-01-02 09:00"), ts("2023-01-02 10:30"), 1, None, 11, 101, "(51.2,4.4)", None),
    (4, ts("2023-01-03 08:00"), ts("2023-01-03 07:59"), 3, 1, 11, 101, "(51.21,4.42)", "(51.2,4.4)"),
    (5, ts("2023-01-03 10:00"), ts("2023-01-03 10:10"), None, 1, 11, None, None, "(51.2,4.4)"),
    (6, ts("2023-01-03 11:00"), ts("2023-01-03 11:10"), 3, 99, 11, 102, "(51.21,4.42)", None),
    (7, ts("2023-01-03 12:00"), None, 3, 1, 11, 102, "(51.21,4.42)", "(51.2,4.4)"),
    (8, ts("2023-01-04 07:00"), ts("2023-01-04 07:15"), 3, 2, 21, None, "(51.21,4.42)", "(51.2,4.4)"),
]
VEHICLES = [(101, "SN-101", 1, "fiets", "Antwerpen", ts("2022-12-01 00:00")),
            (102, "SN-102", 2, "E-BIKE ", None, None)]
BIKELOTS = [(1, dt.date(2021, 1, 1), 1), (2, None, 2)]
BIKE_TYPES = [(1, "Standaard fiets", 28), (2, "E-bike", 28)]


def _report(zipcode: int, main: str, kelvin: float) -> str:
    return json.dumps({"zipCode": zipcode, "weather": [{"id": 800, "main": main, "description": "", "icon": ""}],
                       "main": {"temp": kelvin}, "dt": 0, "timezone": 3600}, indent=2)


# Made-up weather files: two clear reports for zipcode 2000, one above and one at exactly 15 degrees C,
# plus one empty and one truncated file.
WEATHER = [
    ("weather/2000_2023-01-02_08h.json", _report(2000, "Clear", 289.15)),
    ("weather/2000_2023-01-02_09h.json", _report(2000, "Clear", 288.15)),
    ("weather/2100_2023-01-03_08h.json", "   "),
    ("weather/2100_2023-01-03_09h.json", '{"zipCode": 2100, "weather": [{"main": "Ra'),
    ("weather/2100_2023-02-30_09h.json", _report(2100, "Rain", 280.0)),
]
# Made-up address changes: rider 1 moves twice (sent out of order, once repeated), rider 2 repeats its address.
ADDRESS_CHANGES = [
    (1, "Nieuwe Straat", "9", "2060", "Antwerpen", "BE", ts("2023-01-03 12:00")),
    (1, "Oude Straat", "4", "2018", "Antwerpen", "BE", ts("2023-01-02 12:00")),
    (1, "Nieuwe Straat", "9", "2060", "Antwerpen", "BE", ts("2023-01-03 12:00")),
    (2, "Korte Straat", "2", "2100", "Sint-Job", "BE", ts("2023-01-02 18:00")),
    (77, "Nergens", "1", "9999", "Nowhere", "BE", ts("2023-01-02 18:00")),
]

TABLES = {"stations": STATIONS, "lock_slots": LOCKS, "riders": RIDERS, "subscriptions": SUBSCRIPTIONS,
          "bike_rides": RIDES, "vehicles": VEHICLES, "bikelots": BIKELOTS, "bike_types": BIKE_TYPES,
          "weather_files": WEATHER, "address_changes": ADDRESS_CHANGES}


def write_sources(spark, folder: str, **changed: list) -> str:
    """Write all tables to ``folder``, those in ``changed`` with the rows given there."""
    for name, rows in (TABLES | changed).items():
        (spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
