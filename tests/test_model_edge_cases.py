"""Hand-computed answers for the models' surprising but intended behaviour."""

from __future__ import annotations

from decimal import Decimal

from builders import car, crash, table
from crashlens.plans import facts, marts, quality
from crashlens.plans.staging import stg_accident, stg_vehicle


def staged(spark, crashes, cars):
    return stg_accident(table(spark, "accident", crashes)), stg_vehicle(table(spark, "vehicle", cars))


def test_integer_mean_truncates_but_decimal_mean_rounds(spark):
    a, _ = staged(spark, [crash(1, weather="Clear", fatals=1), crash(2, weather="CLEAR ", fatals=2)], [])
    (row,) = facts.fct_accident_by_weather(a).collect()
    assert (row.total_accidents, row.total_fatalities, row.avg_fatalities) == (2, 3, 1)
    (avg,) = marts.mrt_avg_fatalities_by_weather(a).collect()
    assert avg.avg_fatalities == Decimal("1.50")


def test_vehicle_grain_counts(spark):
    a, v = staged(spark, [crash(1, fatals=2, hour=8)],
                  [car(1, 1, dr_drink="Yes"), car(2, 1), car(3, 1)])
    (hour,) = marts.mrt_accidents_by_time_of_day(a, v).collect()
    assert (hour.total_accidents, hour.total_vehicles, hour.total_fatalities) == (3, 3, 6)
    (year,) = marts.mrt_annual_fatality_summary(a, v).collect()
    assert (year.total_accidents, year.alcohol_accidents, year.non_alcohol_accidents,
            year.total_fatalities, year.total_vehicles) == (1, 1, 1, 6, 3)


def test_crash_without_vehicles(spark):
    a, v = staged(spark, [crash(1, hour=None)], [])
    (hour,) = marts.mrt_accidents_by_time_of_day(a, v).collect()
    assert (hour.total_accidents, hour.total_vehicles, hour.time_of_day_order) == (1, 0, 5)
    (year,) = marts.mrt_annual_fatality_summary(a, v).collect()
    assert (year.alcohol_accidents, year.non_alcohol_accidents, year.total_vehicle_deaths) == (0, 0, None)


def test_placeholder_labels_ignore_case(spark):
    a, v = staged(spark, [crash(1, city="Not Applicable"), crash(2, city="Elm")],
                  [car(1, 1, dr_drink="yes ", body_typ="Truck, unknown type"),
                   car(2, 2, dr_drink="Yes", body_typ="Van")])
    (alc,) = marts.mrt_alcohol_related_accidents(a, v).collect()
    assert alc.total_accidents == 1 and alc.most_common_city == "Elm"
    assert [r.city for r in marts.mrt_top_states(a).collect()] == ["Elm"]
    assert [r.body_typ for r in marts.mrt_body_type_accident_outcomes(a, v).collect()] == ["Van"]


def test_hour_buckets_first_match_wins(spark):
    hours = [5, 6, 9, 10, 16, 17, 19, 20, 23, 99, None]
    a, v = staged(spark, [crash(i, hour=h) for i, h in enumerate(hours)], [])
    got = {r.hour: r.time_of_day_order for r in marts.mrt_accidents_by_time_of_day(a, v).collect()}
    assert [got[h] for h in hours] == [5, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_top_ten_ties_break_by_name(spark):
    bodies = [f"Body {c}" for c in "KJIHGFEDCBA"]
    a, v = staged(spark, [crash(1)], [car(i, 1, body_typ=b) for i, b in enumerate(bodies)])
    got = [r.body_typ for r in marts.mrt_body_type_accident_outcomes(a, v).collect()]
    assert sorted(got) == [f"Body {c}" for c in "ABCDEFGHIJ"]


def test_death_anomalies(spark):
    cases = [(3, "2"), (-1, "2"), (0, "-1"), (1, None)]
    _, v = staged(spark, [crash(1)], [car(i, 1, deaths=d, numoccs=o) for i, (d, o) in enumerate(cases)])
    got = {r.vehicle_id: r.inconsistency_reason for r in quality.qa_anomalies_vehicle_deaths(v).collect()}
    assert got == {0: "Too many fatalities", 1: "Negative values", 2: "Too many fatalities"}


def test_flags(spark):
    _, v = staged(spark, [crash(1)], [
        car(1, 1, tow_veh=0, rollover="Rollover, Untripped"),
        car(2, 1, tow_veh=1, rollover=None),
        car(3, 1, tow_veh=9, rollover="ROLLOVER, TRIPPED BY OBJECT/VEHICLE "),
        car(4, 1, tow_veh=None, rollover="Rollover, Tripped by Object/Vehicle")])
    got = {r.vehicle_id: (r.towed, r.rolled_over) for r in v.collect()}
    assert got == {1: (False, False), 2: (True, False), 3: (True, True), 4: (None, True)}


def test_no_drinking_drivers_still_one_row(spark):
    a, v = staged(spark, [crash(1)], [car(1, 1)])
    (alc,) = marts.mrt_alcohol_related_accidents(a, v).collect()
    assert alc.total_accidents == 0 and alc.total_fatalities is None and alc.most_common_state is None
    (veh,) = marts.mrt_alcohol_related_vehicles(a, v).collect()
    assert tuple(veh)[:7] == (0, 0, 0, 0, 0, 0, Decimal("0.0"))
    assert tuple(veh)[7:] == (None, None, None)


def test_vehicle_profile_prefers_newest_year(spark):
    a, v = staged(spark, [crash(1)], [car(1, 1, dr_drink="Yes", make="Ford", mod_year=2010, body_typ="Van"),
                                      car(2, 1, dr_drink="Yes", make="Ford", mod_year=2015, body_typ="Van")])
    (veh,) = marts.mrt_alcohol_related_vehicles(a, v).collect()
    assert (veh.top_vehicle_make, veh.top_model_year, veh.top_body_type) == ("Ford", 2015, "Van")


def test_make_normalization(spark):
    _, v = staged(spark, [crash(1)], [car(1, 1, make=" NORVALE "), car(2, 1, make="Norvale"),
                                      car(3, 1, make="   "), car(4, 1, make=None)])
    (row,) = marts.mrt_top_vehicle_makes(v).collect()
    assert tuple(row) == ("norvale", 2, 1)


def test_rounding_is_half_away_from_zero(spark):
    a, _ = staged(spark, [crash(1, weather="Rain", fatals=1), crash(2, weather="Rain", fatals=0),
                          crash(3, weather="Rain", fatals=0), crash(4, weather="Rain", fatals=0),
                          crash(5, weather="Rain", fatals=0), crash(6, weather="Rain", fatals=0),
                          crash(7, weather="Rain", fatals=0), crash(8, weather="Rain", fatals=0)], [])
    (avg,) = marts.mrt_avg_fatalities_by_weather(a).collect()
    assert avg.avg_fatalities == Decimal("0.13")  # 1/8 = 0.125
