"""Star schema definition for border arrivals: columns, dimensions, defaults and date bounds."""

from __future__ import annotations

from datetime import date

from landfall.functions.days import to_day_number
from landfall.model import DayColumn, Dimension, StarSchema

# Arrivals after the run date are invalid. This is the cutoff date of the 2016 reporting year;
# it is fixed so that reports do not depend on the current date.
RUN_DATE = date(2017, 6, 30)

# Inclusive upper bound for departures, which may fall after the run date.
MAX_DEPARTURE_DAY = to_day_number(date(2060, 1, 1))

# Columns selected from each source file, with their target SQL types.
COLUMNS = {
    "cicid": "bigint",
    "i94yr": "int",
    "i94mon": "int",
    "arrdate": "int",
    "depdate": "int",
    "i94res": "int",
    "i94port": "string",
    "i94mode": "int",
    "i94addr": "string",
    "i94visa": "int",
    "visatype": "string",
    "i94bir": "int",
    "biryear": "int",
    "gender": "string",
    "matflag": "string",
    "dtaddto": "string",
    "insnum": "int",
    "admnum": "bigint",
}

# The six dimensions: table name, key, label columns, raw foreign key column and default member.
STATES = Dimension("addr", "addr_id", ("state_name",), "i94addr", "99")
COUNTRIES = Dimension(
    "resid",
    "country_id",
    ("country_name", "region_name"),
    "i94res",
    "999",
    numeric=True,
)
MODES = Dimension(
    "arrival_modes", "arr_mode_id", ("mode_name",), "i94mode", "9", numeric=True
)
VISA_CATEGORIES = Dimension(
    "visa_categories",
    "visacategory_id",
    ("category_name",),
    "i94visa",
    "9",
    numeric=True,
)
VISA_TYPES = Dimension(
    "visa_types", "visatype_id", ("visa_name", "law_section"), "visatype", "888"
)
PORTS = Dimension("ports", "port_id", ("location",), "i94port", "888")

DIMENSIONS = (STATES, COUNTRIES, MODES, VISA_CATEGORIES, VISA_TYPES, PORTS)

# Raw codes for the visa categories and the air arrival mode.
BUSINESS, LEISURE, STUDY = 1, 2, 3
AIR_MODE = 1


def build_arrivals_star(run_date: date = RUN_DATE) -> StarSchema:
    """Build the arrivals star schema, with ``run_date`` as the latest valid arrival date."""
    month_cols = ("i94yr", "i94mon")
    return StarSchema(
        fact_name="i94records",
        columns=COLUMNS,
        key="cicid",
        partition_by=month_cols,
        dimensions=DIMENSIONS,
        days=(
            DayColumn(
                "arrival_date",
                "arrdate",
                "arr_date",
                to_day_number(run_date),
                fallback=month_cols,
            ),
            DayColumn("depart_date", "depdate", "dep_date", MAX_DEPARTURE_DAY),
        ),
        calendar_date="arr_date",
    )
