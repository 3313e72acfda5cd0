"""Small tables with an edge-case row for nearly every rule.

All names, figures and malformed files are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

from tests.support import day, parse_utc

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
CAR_EMOJI = "\N{AUTOMOBILE}"

LATEST_SHEET = "\n".join(
    [
        'Make,Model,Logo,janv-25,"Feb-25",Feb  25,mars-69,DEC-68,août-25,Sept-25,Jan-2025, Jan-24,Total',
        "Acme,Bolt,a.png,10,20,20.0,5,6,7,8,9,1,99",
        "Acme,Bolt,b.png,10,25,,2.5,-0,7",
        "",
        '"Brel, Olv & Co","Arc 19"" Sport","x,y","1,234", 12 ,+3,1e2,.5,5.,,,,,beyond,the,header',
        "Acme ,bolt,,NaN,12d,Infinity,1e999,0x10,N/A",
        "NA,Bolt,,1,1,1,1,1,1",
        'Acme,"",,1,1,1,1,1,1',
        "null,N/A,,1",
        "Na,NULL,,3000000000,2147483647.4,2147483647.5,0.49999999999999994,1.4",
        " ",
        f"Žurnik,{CAR_EMOJI},,1.4,1.2,,,,4",
    ]
)

SHEET_FILES = [
    ("loose.csv", parse_utc("2025-01-01T00:00"), "Make,Model,Jan-20\nAcme,Bolt,1\n"),
    (
        "export_1/a.csv",
        parse_utc("2025-01-05T23:59:59.999999"),
        "make,model,Jan-25\nAcme,Bolt,4\n",
    ),
    (
        "export_1/b.csv",
        parse_utc("2025-01-06T00:00"),
        "Make,Model,Jan-25\nAcme,Cub,4\n",
    ),
    (
        "export_2/a.csv",
        parse_utc("2025-02-05T12:00"),
        "Make,Model,Jan-25,déc-24\nAcme,Bolt,-3,-8\n",
    ),
    ("export_3/a.csv", parse_utc("2025-03-05T12:00"), "Make,Model,Jan-25\r\n\r\n"),
    ("export_3/b.csv", parse_utc("2025-03-05T12:00"), ""),
    ("export_4/a.csv", parse_utc("2025-04-05T12:00"), "Make,Model,Total\nAcme,Bolt,7"),
    (
        "export_5/x/a.csv",
        parse_utc("2025-09-05T12:00"),
        "Make,Model,Jan-25,Feb-25,Jun-24\nAcme,Bolt,10.0,21,2",
    ),
    ("export_6/a.csv", parse_utc("2025-06-05T12:00"), LATEST_SHEET),
    (
        "export_6/b.csv",
        parse_utc("2025-06-06T12:00"),
        "juil-24,Model,Make\r\n7,Cub,Nova\r\n8,Cub\r\n",
    ),
    (
        "export_7/a.csv.tmp",
        parse_utc("2025-07-05T12:00"),
        "Make,Model,Jan-25\nAcme,Bolt,1",
    ),
    ("export_8/a.CSV", parse_utc("2025-08-05T12:00"), "Make,Model,Jan-25\nAcme,Bolt,1"),
]


def payload(*observations: object) -> str:
    records = [
        dict(zip(("date", "value"), obs)) if isinstance(obs, tuple) else obs
        for obs in observations
    ]
    return json.dumps({"observations": records})


MESSY_PAYLOAD = payload(
    ("2024-01-01", "1.5"),
    ("2024-01-01", "1.25"),
    ("2025-01-01", 2),
    ("2025-01-01", 2),
    ("2025-02-01", " -3e1 "),
    ("2024-02-29", "0"),
    ("2025-02-29", "1"),
    ("0000-01-01", "1"),
    ("2025-3-1", "1"),
    ("2025-03-01T00:00", "1"),
    ("", "1"),
    (20991231, "1"),
    (None, "1"),
    *(
        ("2025-12-01", invalid_value)
        for invalid_value in (
            ".",
            "NaN",
            "3.5d",
            "1,204.5",
            "",
            None,
            True,
            [1],
            "1e999",
        )
    ),
    {"Date": "2025-04-01", "Value": "1"},
    {"date": "2025-05-01", "value": "7", "note": {"extra": 1}},
    "text",
    None,
)

SERIES_RESPONSES = [
    (9, "JOBLESS", parse_utc("2025-07-01T23:30"), 200, MESSY_PAYLOAD),
    (8, "JOBLESS", parse_utc("2025-07-01T23:30"), 200, payload(("2025-06-01", "8"))),
    (7, "JOBLESS", parse_utc("2025-07-01T23:45"), 500, payload(("2025-06-01", "9"))),
    (
        6,
        "JOBLESS",
        parse_utc("2025-07-02T00:00"),
        304,
        payload(("2025-01-01", "2.0"), ("2025-02-01", "5")),
    ),
    (
        5,
        "JOBLESS",
        parse_utc("2025-07-03T08:00"),
        200,
        payload(("2025-02-01", "-30"), ("2023-01-01", "4")),
    ),
    (10, "jobless", parse_utc("2025-07-01T01:00"), None, None),
    (
        11,
        "jobless",
        parse_utc("2025-07-01T01:00"),
        200,
        '{"observations": [{"date": "2025-01',
    ),
    (
        12,
        "jobless",
        parse_utc("2025-07-01T02:00"),
        200,
        payload(("2025-01-01", "1")) + " trailing",
    ),
    (13, "jobless", parse_utc("2025-07-02T02:00"), 200, ' \n{"observations": []} '),
    (14, "jobless", parse_utc("2025-07-03T02:00"), 200, '[{"observations": [1]}]'),
    (15, "jobless", parse_utc("2025-07-04T02:00"), 200, "<html></html>"),
    (
        16,
        "QUIET",
        parse_utc("2025-07-01T05:00"),
        200,
        '{"Observations": [1], "observations": "none"}',
    ),
    (
        17,
        "QUIET",
        parse_utc("2025-07-02T05:00"),
        200,
        '{"observations": {"date": "2025-01-01"}}',
    ),
    (18, "DOWN", parse_utc("2025-07-01T05:00"), 400, "{}"),
    (19, "DOWN", parse_utc("2025-07-01T06:00"), 200, None),
    (
        20,
        "a/b=c %",
        parse_utc("2025-07-01T05:00"),
        200,
        payload({"period": "2025-01-01", "value": None}),
    ),
    (21, "a/b=c %", parse_utc("2025-07-01T06:00"), 200, payload(("1900-01-01", "1"))),
    (22, "", parse_utc("1969-12-31T23:59:59.5"), 200, payload(("1969-12-01", "1"))),
    (23, "PRICES", parse_utc("2025-07-01T06:00"), 200, payload(("2020-01-01", "1"))),
]

RECALL = {
    "Vehicle_Make": "Acme",
    "Vehicle_Model": "Bolt",
    "Recall_ID": "R1",
    "Component": "Brakes",
}
RECORDS = [
    {
        **RECALL,
        "Safety": {"Rating": "5"},
        "Year": 2001,
        "Vehicle_Types": ["Van", " Cab"],
    },
    {
        "Vehicle_Types": ["Van", " Cab"],
        "SAFETY": {"RATING": 5.0, "Score": None},
        **RECALL,
    },
    {**RECALL, "Safety": {"Rating": "5"}, "Vehicle_Types": ["Van", "Cab"]},
    {
        **RECALL,
        "Vehicle_Make": f"{NO_BREAK_SPACE}Acme\t",
        "Recall_ID": f"R2{EM_SPACE}",
        "Model_Year": " 2020 ",
    },
    {
        **RECALL,
        "Recall_ID": "R3",
        "Units_Affected": 5,
        "Remedy": {"Do_Not_Drive": True, "Steps": []},
    },
    {
        **RECALL,
        "Recall_ID": "R3",
        "Units_Affected": "5",
        "Remedy": {"Do_Not_Drive": True, "Steps": []},
    },
    {
        **RECALL,
        "Recall_ID": " ",
        "Model_Year": "unknown",
        "Safety": {"Score": [1], "Rating": False},
    },
    {"vehicle_make": "Nova", "vehicle_model": "Cub", "recall_id": None, "Safety": {}},
    {
        "Vehicle_Make": "Zeta",
        "Vehicle_Model": "Arc",
        "Recall_ID": "R9",
        "Summary": 'A "{quoted}"\nline',
    },
    {
        "Manufacturer": {
            "Name": "Acme",
            "Site": {"Country": "Valdoré", "Operating_State": "on"},
        },
        "ÉTAT": "x",
    },
    {"a": {"b": {"c": {"d": {"e": {"f": {"g": "deep", "OBJECT<": [{"h": 1}]}}}}}}},
    {},
]

RECORD_FILES = [
    (
        "year=2024/month=12/day=31/a.json",
        parse_utc("2025-01-01T23:00"),
        json.dumps({"results": RECORDS}),
    ),
    (
        "year=2025/month=01/day=01/a.json",
        parse_utc("2025-01-01T01:00"),
        json.dumps({"Results": RECORDS[:4]}),
    ),
    (
        "year=2025/month=01/day=01/b.json",
        parse_utc("2025-01-01T02:00"),
        json.dumps([1, None, RECALL, [RECALL]]),
    ),
    (
        "year=2025/month=01/day=01/b.metadata.json",
        parse_utc("2025-03-01T02:00"),
        '{"source": "x"}',
    ),
    (
        "year=2025/month=01/day=02/a.json",
        parse_utc("2025-01-02T02:00"),
        '{"results": [{"Recall_ID": "R',
    ),
    ("year=2025/month=01/day=02/b.json", parse_utc("2025-01-02T02:00"), ""),
    (
        "year=2025/month=01/day=02/c.json",
        parse_utc("2025-01-02T02:00"),
        json.dumps([RECALL]) + "]",
    ),
    (
        "year=2025/month=01/day=02/d.json.tmp",
        parse_utc("2025-01-02T02:00"),
        json.dumps([RECALL]),
    ),
    (
        "year=unknown/year=2020/a.json",
        parse_utc("2025-01-03T02:00"),
        json.dumps(RECALL),
    ),
    (
        "fiscal_year=2019/a.json",
        parse_utc("2025-01-03T02:00"),
        json.dumps({"results": None, **RECALL}),
    ),
    (
        "archive/a.json",
        parse_utc("2025-01-03T02:00"),
        json.dumps({"results": [], "Results": [RECALL]}),
    ),
    (
        "archive/b.json",
        parse_utc("2025-01-03T02:00"),
        json.dumps({"results": 1, "Results": [RECALL]}),
    ),
    ("year=2021.json", parse_utc("2025-01-03T02:00"), "null"),
]

STG_SALES = [
    (day("2025-01-01"), "Acme", "Bolt", 11, 2025, 1),
    (day("2025-01-01"), "Acme", "Bolt", 11, 2025, 1),
    (day("2025-01-01"), "Acme", "Bolt", -2, 2025, 1),
    (day("2025-01-01"), "Acme", "Bolt", None, 2025, 1),
    (day("2025-02-01"), "Acme", "Bolt", 5, None, 2),
    (day("2024-07-15"), "Nova", "Cub", None, 1999, 9),
    (day("2024-08-01"), "Nova", "Cub", None, 2024, 8),
    (day("2021-01-01"), "Acme", "Bolt", 1, 2021, 1),
    (day("2021-01-01"), "Acme", "Blank", None, 2021, 1),
    (day("2021-01-01"), "", f"{NO_BREAK_SPACE}", 0, 2021, 1),
    (day("2021-01-01"), None, "X", 1, 2021, 1),
    (day("2021-01-01"), "X", None, 1, 2021, 1),
    (None, "Acme", f"Bolt{EM_SPACE}", 1, None, None),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
]

STG_SERIES = [
    (day("2025-01-01"), "JOBLESS", None, None, None),
    (day("2025-01-01"), "PRICES", math.nan, 2025, 1),
    (day("2025-01-01"), "PRICES", 3.0, 2025, 1),
    (day("2025-02-01"), "PRICES", math.nan, 2025, 2),
    (day("2025-02-01"), None, 0.0, 2025, 2),
    (None, " NEW", -0.0, None, None),
    *(
        (date(2024, 1, day_of_month), "DAILY", 1.0, 2024, 1)
        for day_of_month in (1, 2, 2, 3, 6, 7, 11, 12, 31)
    ),
    *(
        (date(2024, 1, day_of_month), "PAIR", 1.0, 2024, 1)
        for day_of_month in (1, 5, 12)
    ),
]

STG_RECALLS = [
    ("Acme", "Bolt", "R1", 2024, day("2024-01-09")),
    ("Acme", "Bolt", "R1", 2024, day("2024-01-09")),
    ("Acme", "Bolt", "R1", 2024, day("2024-01-10")),
    ("Acme", "Bolt ", "R1", 2024, day("2024-01-10")),
    ("Acme", "Bolt", "R5", 2019, None),
    ("Acme", "Bolt", "R5", None, day("2022-03-31")),
    ("Acme", "Bolt", "R5", 2023, day("2022-03-31")),
    ("Acme", "Bolt", "R6", None, day("2020-01-01")),
    ("Acme", "Bolt", "R6", 2021, day("2021-01-01")),
    ("Nova", "Cub", None, 2024, day("2023-05-01")),
    ("Nova", "Cub", None, 2024, None),
    ("Ghost", CAR_EMOJI + "long " * 9_000, "", 0, day("2024-06-01")),
    (None, None, None, None, None),
]

MONTHS = [date(year, month, 1) for year in range(2020, 2025) for month in range(1, 13)]
LEAP_DAYS = [
    date(year, 2, 20) + timedelta(days)
    for year in (2023, 2024, 2025)
    for days in range(1, 16, 2)
]
DAYS = sorted({*MONTHS, *LEAP_DAYS})
DATE_IDS = {calendar_date: 500 - 3 * i for i, calendar_date in enumerate(DAYS)}

DIM_DATE = [
    *(
        (
            DATE_IDS[calendar_date],
            calendar_date,
            None,
            13,
            f"{calendar_date:%B}".ljust(9),
        )
        for calendar_date in DAYS
    ),
    (1, None, 2020, 1, None),
    (2, None, None, None, None),
]

DIM_VEHICLE = [
    (7, "Acme", "Bolt"),
    (3, "ACME", f" bolt{NO_BREAK_SPACE}"),
    (4, "Acme", "Blank"),
    (5, "Acme", "Bo-lt"),
    (6, "Acme", "Bo  lt"),
    (8, "Acme", "Bolt GT"),
    (10, "Žurnik", 'Arc, 19" \\ "Sport"\r\n# two\nlines\r'),
    (11, "žurnik", CAR_EMOJI),
    (12, "ŽURNIK", f"{CAR_EMOJI}{CAR_EMOJI}"),
    (13, "", ""),
    (14, "#null", "null"),
    (15, None, "Bolt"),
    (16, None, "Bolt"),
    (17, "Acme", None),
    (-4, "Nova", "Cub"),
    (18, "Flat", "Line"),
]

DIM_INDICATOR = [
    (1, "JOBLESS"),
    (2, "BASERATE"),
    (3, "SENTIMENT"),
    (4, "OUTPUT"),
    (5, "FLAT"),
    (6, None),
]


def _build_fact_sales() -> list[tuple]:
    rng = random.Random(1)
    rows = [(DATE_IDS[day("2021-01-01")], 4, None), (1, 7, 5), (9_999, 7, 5)]
    rows += [(DATE_IDS[month], 18, 6) for month in MONTHS]
    rows += [(DATE_IDS[day("2025-02-21")], 7, 5), (DATE_IDS[day("2025-02-23")], 10, -5)]
    for vehicle_id in (7, 5, 6, 8, 10, 11, 13, 14, 15, 17, 404):
        for calendar_date in DAYS:
            if calendar_date.year < 2025 and rng.random() < 0.85:
                typical_units = rng.randint(8, 12) + calendar_date.month * (
                    vehicle_id % 3
                )
                units = rng.choices(
                    [typical_units, None, 0, -7, 2_000_000_000], [40, 1, 1, 1, 1]
                )[0]
                rows.append((DATE_IDS[calendar_date], vehicle_id, units))
    return [(2 * i, *row) for i, row in enumerate(rows)]


def _build_fact_macro() -> list[tuple]:
    rng = random.Random(2)
    rows = [(DATE_IDS[month], 5, 0.1) for month in MONTHS] + [
        (1, 1, 1.0),
        (9_999, 1, 1.0),
    ]
    rows += [(DATE_IDS[month], 4, float(i)) for i, month in enumerate(MONTHS[6:30:3])]
    for indicator_id in (1, 2, 3, 6, 404):
        for calendar_date in DAYS:
            if rng.random() < 0.95:
                typical_value = round(rng.uniform(-5, 20), 2)
                value = rng.choices(
                    [typical_value, None, 0.0, math.nan, math.inf], [90, 1, 3, 1, 1]
                )[0]
                rows.append((DATE_IDS[calendar_date], indicator_id, value))
    return [(-i, *row) for i, row in enumerate(rows)]


FACT_RECALLS = [
    (1, 7, "R1", 2024),
    (2, 3, "R1", 2023),
    (3, 3, "r1", 2023),
    (4, 12, "r1", 0),
    (5, -4, None, 2022),
    (6, 8, None, 2024),
    (7, 404, "R7", None),
    (8, 16, "R7", 2019),
    (9, 8, "R8", 2019),
    (10, 5, "R8", 2019),
]

EDGE_CASE_TABLES = {
    "sheet_files": SHEET_FILES,
    "series_responses": SERIES_RESPONSES,
    "record_files": RECORD_FILES,
    "stg_sales": STG_SALES,
    "stg_series": STG_SERIES,
    "stg_recalls": STG_RECALLS,
    "dim_date": DIM_DATE,
    "dim_vehicle": DIM_VEHICLE,
    "dim_indicator": DIM_INDICATOR,
    "fact_sales": _build_fact_sales(),
    "fact_macro": _build_fact_macro(),
    "fact_recalls": FACT_RECALLS,
}
