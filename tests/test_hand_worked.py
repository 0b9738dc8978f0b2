"""Test every mart and audit on six synthetic rows against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from landfall.registry import queries
from tests.comparison import assert_same_rows
from tests.made_up import arrival, write_folder

LISTS = {
    "states": [("AA", "Alba"), ("BB", "Boria"), ("CC", "Coria"), ("99", "Not stated")],
    "countries": [
        ("101", "Aria", "North"),
        ("102", "Doria", "South"),
        ("999", "Other", None),
    ],
    "arrival_modes": [("1", "Air"), ("02", "Sea"), ("9", "Not stated")],
    "visa_categories": [
        ("1", "Business"),
        ("2", "Leisure"),
        ("2", "Leisure"),
        (None, "No key"),
    ],
    "visa_types": [
        ("B1", "Trade", None),
        ("B2", "Visit", None),
        ("B2", "Holiday", None),
    ],
    "entry_ports": [("AAA", "Harbour"), ("BBB", "Collapsed (AAA)"), ("888", "Unknown")],
    "airport_codes": [("1", "airport", "Strip", None, None, "BBB", None)],
}

# Record 1 is duplicated in file a and revised in file b with a departure and a new admission number.
# Record 2 overstays by a day. Record 3 has a mistyped state, no departure, and record 2's admnum.
ROWS = [
    arrival(source_file="a", cicid=1, depdate=None, matflag=None),
    arrival(source_file="a", cicid=1, depdate=None, matflag=None),
    arrival(source_file="a", cicid=None),
    arrival(
        source_file="a",
        cicid=2,
        depdate=20462,
        i94res=102,
        i94port="BBB",
        i94mode=2,
        i94addr="BB",
        i94visa=1,
        i94bir=45,
        biryear=1971,
        gender="M",
        dtaddto="01082016",
        admnum=600,
    ),
    arrival(source_file="b", cicid=1, admnum=501),
    arrival(
        source_file="b",
        cicid=3,
        i94mon=2,
        arrdate=20485,
        depdate=None,
        i94addr="bb",
        admnum=600,
    ),
]
AGES_AS_TEXT = ["", "x", "3000000000", "7.5", "7.0", " 8"]

JAN_1, JAN_7, JAN_8, JAN_9, JAN_14, JAN_17 = (
    date(2016, 1, day) for day in (1, 7, 8, 9, 14, 17)
)
FEB_1, FEB_8 = date(2016, 2, 1), date(2016, 2, 8)
BASELINE_KEYS = ("101", "1", "2", "B2", "AAA")
BASELINE_LABELS = ("Aria", "North", "Air", "Leisure", "Holiday", "Harbour")

EXPECTED = {
    "admission_linkage": [(500, 500, 2, 1), (501, 500, 2, 1), (600, 600, 1, 2)],
    "arrivals_by_age": [(2016, 30, "F", 3, 0.75, 30.0), (2016, 40, "M", 1, 0.25, 45.0)],
    "arrivals_by_destination": [
        ("AA", "Alba", 2, 2, 1),
        ("BB", "Boria", 1, 1, 2),
        ("99", "Not stated", 1, 1, 2),
        ("CC", "Coria", 0, 0, 4),
    ],
    "arrivals_by_mode": [
        (2016, 1, "1", "Air", 2, 2 / 3),
        (2016, 1, "02", "Sea", 1, 1 / 3),
        (2016, 2, "1", "Air", 1, 1.0),
    ],
    "arrivals_by_port": [
        (2016, 1, "AAA", "Harbour", 2, 2 / 3),
        (2016, 1, "BBB", "Strip", 1, 1 / 3),
        (2016, 2, "AAA", "Harbour", 1, 1.0),
    ],
    "arrivals_by_visa_type": [
        (2016, "1", "B2", "Business", "Holiday", 1, 1.0),
        (2016, "2", "B2", "Leisure", "Holiday", 3, 1.0),
    ],
    "arrivals_cube": [
        ("AAA", "1", "AA", "B2", 30, 0, 2),
        ("AAA", "1", "99", "B2", 30, 0, 1),
        ("BBB", "02", "BB", "B2", 40, 0, 1),
        ("AAA", None, None, None, None, 15, 3),
        ("BBB", None, None, None, None, 15, 1),
        (None, None, None, None, None, 31, 4),
    ],
    "collapsed_port_resolution": [
        ("AAA", "AAA", 0, 3, 4),
        ("BBB", "AAA", 1, 1, 4),
        ("888", "888", 0, 0, 0),
    ],
    "country_month_pivot": [
        (2016, "101", "Aria", 2, 1, *[0] * 11, 3),
        (2016, "102", "Doria", 1, 0, *[0] * 11, 1),
    ],
    "departure_curve": [("1", 2, 1, 1, 0.0), ("2", 10, 2, 1, 0.5)],
    "labelled_arrivals": [
        (1, "a", "Alba", *BASELINE_LABELS),
        (1, "b", "Alba", *BASELINE_LABELS),
        (2, "a", "Boria", "Doria", "South", "Sea", "Business", "Holiday", "Strip"),
        (3, "b", "Not stated", *BASELINE_LABELS),
    ],
    "monthly_region_series": [
        ("North", 2016, 1, 2, 2, None),
        ("North", 2016, 2, 1, 3, -0.5),
        ("North", 2016, 3, 0, 3, -1.0),
        ("South", 2016, 1, 1, 1, None),
        ("South", 2016, 2, 0, 1, -1.0),
        ("South", 2016, 3, 0, 1, None),
    ],
    "overstay_rates": [("B2", 3, 1, 1, 2 / 3)],
    "port_daily_trend": [
        ("AAA", JAN_7, 2, 2 / 7, 2, None),
        ("AAA", JAN_14, 0, 0.0, 2, 2),
        ("AAA", FEB_1, 1, 1 / 7, 3, 0),
        ("AAA", FEB_8, 0, 0.0, 3, 1),
        ("BBB", JAN_7, 1, 1 / 7, 1, None),
        ("BBB", JAN_14, 0, 0.0, 1, 1),
    ],
    "port_state_flows": [
        ("AAA", "AA", 2, 2 / 3, 1.0, 4 / 3),
        ("AAA", "99", 1, 1 / 3, 1.0, 4 / 3),
        ("BBB", "BB", 1, 1.0, 1.0, 4.0),
    ],
    "repeat_entry_gaps": [(600, 2, FEB_1, 25, 23)],
    "residence_rollup": [
        (2016, "country", "North", "101", 3, 3),
        (2016, "country", "South", "102", 1, 1),
        (2016, "region", "North", None, 3, 3),
        (2016, "region", "South", None, 1, 1),
        (2016, "total", None, None, 4, 3),
    ],
    "stay_length_stats": [
        ("B2", "1", 1, 10, 10.0, 10, 10),
        ("B2", "02", 1, 2, 2.0, 2, 2),
    ],
    "top_markets_by_state": [
        ("AA", 1, "101", 2, 1.0),
        ("BB", 1, "102", 1, 1.0),
        ("99", 1, "101", 1, 1.0),
    ],
    "travel_pattern_rules": [
        ("i94mode=1", "i94addr=AA", 2, 2 / 3, 4 / 3),
        ("i94port=AAA", "i94addr=AA", 2, 2 / 3, 4 / 3),
        ("i94res=101", "i94addr=AA", 2, 2 / 3, 4 / 3),
        ("visatype=B2", "i94addr=AA", 2, 0.5, 1.0),
    ],
    "visitor_nights_by_month": [("101", JAN_1, 10, 1), ("102", JAN_1, 2, 1)],
    "visitors_present_daily": [
        ("AA", JAN_8, 1, 0),
        ("AA", JAN_9, 1, 0),
        ("BB", JAN_8, 1, 0),
        ("99", FEB_1, 1, 1),
    ],
    "cast_loss_audit": [("a", "i94bir", 1, 1, 1, 1, 2)],
    "column_profile": [
        ("depdate", 3, 2, 5, 5, "20470", 2),
        ("i94addr", 0, 3, 2, 2, "AA", 4),
        ("insnum", 6, 0, None, None, None, 0),
    ],
    "day_number_check": [
        (1, "a", 20460, None, 1, -1, JAN_7, None),
        (1, "b", 20460, 20470, 1, 1, JAN_7, JAN_17),
        (2, "a", 20460, 20462, 1, 1, JAN_7, JAN_9),
        (3, "b", 20485, None, 1, -1, FEB_1, None),
    ],
    "delivery_drift": [
        ("b", "i94addr", "a", 0.5, 1, 1),
        ("b", "visatype", "a", 0.0, 0, 0),
        *(
            ("b", name, "a", 0.5, 0, 1)
            for name in ("i94res", "i94mode", "i94visa", "i94port")
        ),
    ],
    "dimension_key_audit": [
        ("addr", 4, 0, 4, 4, False, False),
        ("visa_categories", 4, 1, 2, 2, False, False),
        ("visa_types", 3, 0, 3, 2, True, False),
        *(
            (name, 3, 0, 3, 3, False, False)
            for name in ("resid", "arrival_modes", "ports")
        ),
    ],
    "fact_key_audit": [("a", 4, 1, 2, 2, 0, 0, False), ("b", 2, 0, 2, 2, 0, 1, False)],
    "foreign_key_check": [
        (1, "a", "AA", *BASELINE_KEYS, 0),
        (1, "b", "AA", *BASELINE_KEYS, 0),
        (2, "a", "BB", "102", "02", "1", "B2", "BBB", 0),
        (3, "b", None, *BASELINE_KEYS, 1),
    ],
    "invalid_value_sample": [("b", "i94addr", 1, 1, 3, "bb")],
    "late_record_report": [(JAN_1, "a", 2, 2, 1.0), (FEB_1, "b", 1, 1, 1.0)],
    "orphan_code_suggestions": [("i94addr", "bb", 1, "BB", 0)],
    "orphan_codes": [("i94addr", "bb", 1, 1, "b", "b")],
    "ports_merge_audit": [
        ("AAA", 1, 0, 0, "listed"),
        ("BBB", 1, 1, 1, "replaced"),
        ("888", 1, 0, 0, "listed"),
    ],
    "quality_report": [
        ("a", "depart_date", 1, 0, 1),
        ("b", "depart_date", 1, 0, 1),
        ("b", "addr", 0, 1, 0),
    ],
    "record_consistency_audit": [
        *((name, "departure_order", 1, 0) for name in "ab"),
        *((name, rule, 2, 0) for name in "ab" for rule in ("reporting_month", "age")),
        ("a", "match_flag", 2, 0),
        ("b", "match_flag", 2, 1),
    ],
    "record_revisions": [
        (1, "b", "depdate", "a", None, "20470"),
        (1, "b", "matflag", "a", None, "M"),
        (1, "b", "admnum", "a", "500", "501"),
    ],
    "revision_overcount": [(2016, 1, 3, 2, 0.5), (2016, 2, 1, 1, 0.0)],
    "shared_admission_numbers": [(600, 2, 1971, 1986, True)],
    "unused_members": [
        ("addr_id", "CC"),
        ("country_id", "999"),
        ("arr_mode_id", "9"),
        ("visatype_id", "B1"),
        ("port_id", "888"),
    ],
    "visa_category_conflicts": [("B2", "1", 1, 0.25, "2")],
}

# Filters that narrow results with hundreds of rows to the hand-calculated subset.
RESULT_FILTERS = {
    "arrivals_cube": "rolled_up IN (0, 15, 31)",
    "monthly_region_series": "i94mon <= 3",
    "port_daily_trend": "arrival_count > 0 OR week_before > 0",
    "travel_pattern_rules": "consequent = 'i94addr=AA' AND antecedent NOT LIKE '%&%'",
    "visitors_present_daily": "present_count > 0 AND dayofyear(night_date) IN (8, 9, 32)",
    "cast_loss_audit": "column_name = 'i94bir'",
    "column_profile": "column_name IN ('depdate', 'i94addr', 'insnum')",
    "quality_report": "null_before + incorrect + null_after > 0",
}

# Seven visitors from two countries at one port on one day, and one at another port.
BUSY_DAY = [arrival(cicid=n, i94res=101 + (n > 2)) for n in range(7)]
BUSY_DAY += [arrival(cicid=7, i94res=102, i94port="BBB")]
EXPECTED_ON_BUSY_DAY = {
    "port_market_similarity": [("AAA", 1, "BBB", 0.8), ("BBB", 1, "AAA", 0.8)],
    "port_volume_anomalies": [("AAA", JAN_7, 7, 0.0, 7.0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    text_rows = [{"source_file": "a", "i94bir": age} for age in AGES_AS_TEXT]
    return write_folder(
        tmp_path_factory.mktemp("six"), arrivals=ROWS, arrivals_text=text_rows, **LISTS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    result_df = queries()[name](spark, data_dir).filter(
        RESULT_FILTERS.get(name, "true")
    )
    assert_same_rows(result_df.collect(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_ON_BUSY_DAY)
def test_query_returns_expected_rows_on_busy_day(spark, tmp_path, name):
    result_df = queries()[name](
        spark, write_folder(tmp_path, arrivals=BUSY_DAY, **LISTS)
    )
    assert_same_rows(result_df.collect(), EXPECTED_ON_BUSY_DAY[name])


def test_every_mart_and_audit_has_a_test_case():
    packages = ("landfall.marts", "landfall.audits")
    report_names = {
        name
        for name, query in queries().items()
        if query.__module__.startswith(packages)
    }
    assert report_names == {*EXPECTED, *EXPECTED_ON_BUSY_DAY}
