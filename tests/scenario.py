"""A three-day vacancy scenario with hand-computed expectations (rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

from jobvault.schemas import DAY_STAGE_SCHEMA

LOW = ("between1And3", "От 1 года до 3 лет")
MID = ("between3And6", "От 3 до 6 лет")
NONE_ = ("noExperience", "Нет опыта")
HIGH = ("moreThan6", "Более 6 лет")
NORTH = (1, "North")
SOUTH = (2, "South")


def row(day, vid, name, published, is_open, emp, exp, area, sal):
    eid, ename = emp
    xid, xname = exp if exp else (None, None)
    aid, aname = area if area else (None, None)
    lo, hi, cur, gross = sal
    return (
        day,
        vid,
        name,
        dt.datetime.fromisoformat(published),
        False,
        is_open,
        eid,
        ename,
        False,
        xid,
        xname,
        aid,
        aname,
        None if lo is None else Decimal(lo),
        None if hi is None else Decimal(hi),
        cur,
        gross,
    )


D1, D2, D3 = dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3)

ROWS = [
    row(D1, 1, "Junior Data Engineer", "2024-01-31 10:00:00", True, (10, "Acme"), LOW, NORTH, ("100", "200", "RUR", True)),
    row(D1, 2, "Senior Data Engineer", "2024-01-20 09:00:00", True, (10, "Acme"), MID, NORTH, ("300", None, "RUR", False)),
    row(D1, 3, "Data Engineer Intern", "2024-01-01 00:00:00", True, (20, "Birch"), NONE_, SOUTH, (None, "80", "RUR", False)),
    row(D1, 4, "Стажер Инженер данных", "2024-01-01 00:00:01", False, (20, "Birch"), NONE_, SOUTH, (None, None, None, False)),
    row(D1, 5, "Старший Аналитик данных", "2024-01-25 12:00:00", True, (None, "Anonymous"), HIGH, NORTH, ("1000", "2000", "USD", False)),
    row(D1, 6, "data engineer", "2024-01-25 12:00:00", True, (20, "Birch"), LOW, SOUTH, ("100", "200", "RUR", True)),
    row(D1, 7, "Team Lead Data Scientist", "2024-01-25 12:00:00", True, (10, "Acme"), None, None, (None, None, None, False)),
    row(D2, 1, "Junior Data Engineer", "2024-02-01 10:00:00", True, (10, "Acme Ltd"), LOW, NORTH, ("200", "400", "RUR", True)),
    row(D2, 2, "Senior Data Engineer", "2024-01-20 09:00:00", True, (10, "Acme Ltd"), MID, NORTH, ("300", None, "RUR", False)),
    row(D3, 3, "Data Engineer Intern", "2024-02-02 08:00:00", True, (20, "Birch"), NONE_, SOUTH, (None, "80", "RUR", False)),
]


def stage(spark, rows=ROWS):
    return spark.createDataFrame(rows, DAY_STAGE_SCHEMA)


def days(spark, ds=(D1, D2, D3)):
    return spark.createDataFrame([(d,) for d in ds], "load_day date")
