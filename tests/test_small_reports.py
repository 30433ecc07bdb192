"""Reports on a few made-up persons, with results worked out by hand."""

import datetime as dt

import pytest

from cohortlab.operators import validation
from cohortlab.plans import gaps, history, reports
from cohortlab.sources import schemas

MONTHS = [dt.datetime(2024, 1, 31, 23, 30), dt.datetime(2024, 2, 1, 0, 30)]
COLUMNS = (
    "person_id long, site_code string, measured_at timestamp, runner_cat string, weekly_km double, calories double, protein_g double, sugar_g double, "
    "fiber_g double, sodium_mg double, bmi double, sleep_hrs double, stress_score double, obese int, htn int, diabetes_risk int, ckd_risk int, ckd_prob double, "
    "flag_high_sugar int, flag_low_fiber int"
)
PERSONS = [
    (1, "AA111", MONTHS[0], "Sedentary", 0.0, 2000.0, 60.0, 90.0, 10.0, 3000.0, 31.0, 6.0, 7.0, 1, 1, 1, 1, 0.9, 1, 1),
    (2, "AA111", MONTHS[0], "Sedentary", 0.0, 3000.0, 80.0, 30.0, 30.0, 2000.0, 25.0, 8.0, 3.0, 0, 0, 0, 1, 0.3, 0, 0),
    (3, "BB222", MONTHS[1], "High (40+km/wk)", 50.0, 2500.0, 100.0, 50.0, None, 1000.0, 21.0, 7.0, 2.0, 0, 1, None, 0, 0.1, 0, None),
    (4, "BB222", MONTHS[1], "High (40+km/wk)", 70.0, 2700.0, None, 60.0, 20.0, 1500.0, 23.0, 9.0, 4.0, 0, 0, 0, None, 0.15, 1, 0),
]


@pytest.fixture(scope="module")
def persons(spark):
    return spark.createDataFrame(PERSONS, COLUMNS)


def rows(df, key=lambda r: str(r[0])):
    return [tuple(r) for r in sorted(df.collect(), key=key)]


def test_monthly(persons):
    assert rows(reports.monthly(persons)) == [(dt.date(2024, 1, 1), 2, 100.0, 50.0, 50.0, 50.0), (dt.date(2024, 2, 1), 2, 0.0, 0.0, 0.0, 50.0)]


def test_by_site(spark, persons):
    sites = spark.createDataFrame([("AA111", "North", "Alpha")], "site_code string, region string, site_name string")
    assert rows(reports.by_site(persons, sites)) == [("AA111", "North", "Alpha", 2, 0.0, 100.0, 50.0, 50.0), ("BB222", None, None, 2, 60.0, 0.0, 0.0, 0.0)]


def test_diet_profile(persons):
    assert rows(reports.diet_profile(persons)) == [("High (40+km/wk)", 2600.0, 100.0, 55.0, 20.0, 1250.0), ("Sedentary", 2500.0, 70.0, 60.0, 20.0, 2500.0)]


def test_prevalence_difference(persons):
    assert rows(reports.difference(persons)) == [("ckd_risk", 0.0, 100.0, -100.0), ("diabetes_risk", 0.0, 50.0, -50.0), ("obese", 0.0, 50.0, -50.0)]


def test_formula_tiers(persons):
    got = rows(reports.tier_table(persons, "ckd_prob"))
    assert [r[:3] for r in got] == [("High", 1, 100.0), ("Low", 2, 0.0), ("Moderate", 1, 100.0)]
    assert got[1][3:] == pytest.approx((12.5, 60.0, 22.0, 8.0, 3.0))


def test_gap_interval_of_a_known_example(spark):
    """56 of 70 against 48 of 80 differ by 20 points, from 5.24 to 33.39."""
    made = [(50.0, int(i < 56)) for i in range(70)] + [(0.0, int(i < 48)) for i in range(80)]
    df = spark.createDataFrame([(km, y, None, y) for km, y in made], "weekly_km double, ckd_risk int, diabetes_risk int, obese int")
    got = {r.outcome: r for r in gaps.prevalence_gaps(df).collect()}
    r = got["ckd_risk"]
    assert (r.exposed_n, r.baseline_n) == (70, 80) and (r.exposed_pct, r.baseline_pct) == pytest.approx((80.0, 60.0))
    assert (round(r.difference_pp, 2), round(r.difference_low, 2), round(r.difference_high, 2)) == (20.0, 5.24, 33.39)
    assert tuple(got["diabetes_risk"])[1:] == (0, None, None, None, 0, None, None, None, None, None, None)


def test_diet_effect(persons):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in gaps.diet_effects(persons).collect()}
    assert len(got) == 32
    assert got["Sedentary", "flag_high_sugar", "obese"] == (1, 1, 100.0, 0.0, 100.0, 0.0)
    assert got["High (40+km/wk)", "flag_high_sugar", "htn"] == (1, 1, 0.0, 100.0, -100.0, -200.0)
    assert got["High (40+km/wk)", "flag_low_fiber", "obese"] == (0, 1, None, 0.0, None, None)
    assert got["Low (<20km/wk)", "flag_low_fiber", "htn"] == (0, 0, None, None, None, None)


def forms(spark, given):
    names = [f.name for f in schemas.SURVEY_SUBMISSIONS.fields]
    usual = {"person_id": 1, "site_code": "AA111", "measured_at": MONTHS[0], "sex": 1, "is_runner": 0, "age": 40.0}
    return spark.createDataFrame([tuple((usual | g).get(n) for n in names) for g in given], schemas.SURVEY_SUBMISSIONS)


def test_site_rejections_and_validation_summary(spark):
    sites = spark.createDataFrame([("AA111",)], "site_code string")
    given = [
        {"submission_id": 1, "received_at": MONTHS[0]},
        {"submission_id": 1, "received_at": MONTHS[0]},
        {"submission_id": 2, "received_at": MONTHS[0], "site_code": " aa111\t", "age": 5.0, "bmi": 999.0, "sex": 9},
        {"submission_id": 3, "received_at": MONTHS[1], "site_code": "ZZ999", "person_id": None},
    ]
    checked = validation.validate(forms(spark, given), sites)
    got = {(r.site_code, r.month, r.rule): (r.n_forms, r.n_rejected, r.rejected_pct) for r in history.rejection_rates(checked).collect()}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == {
        ("AA111", january, "missing_person"): (2, 0, 0.0), ("AA111", january, "unknown_site"): (2, 0, 0.0), ("AA111", january, "bad_code"): (2, 1, 50.0),
        ("AA111", january, "out_of_range"): (2, 1, 50.0), ("AA111", january, "any"): (2, 1, 50.0),
        (None, february, "missing_person"): (1, 1, 100.0), (None, february, "unknown_site"): (1, 1, 100.0), (None, february, "bad_code"): (1, 0, 0.0),
        (None, february, "out_of_range"): (1, 0, 0.0), (None, february, "any"): (1, 1, 100.0),
    }
    summary = validation.rule_counts(validation.rejected(checked, "submission_id", "received_at"), "submission_id")
    assert rows(summary, key=str) == sorted(
        [("bad_code", "sex", 1), ("missing_person", "person_id", 1), ("out_of_range", "age", 1), ("out_of_range", "bmi", 1), ("unknown_site", "site_code", 1)], key=str
    )


def test_history_of_a_corrected_record(spark):
    given = [
        {"submission_id": 1, "received_at": MONTHS[0], "age": 40.0},
        {"submission_id": 2, "received_at": MONTHS[0], "age": 41.0},
        {"submission_id": 3, "received_at": MONTHS[1], "age": 42.0, "bmi": 25.0},
        {"submission_id": 4, "received_at": MONTHS[1], "person_id": 2},
    ]
    got = history.versions(forms(spark, given)).orderBy("person_id", "received_at").collect()
    assert [(r.person_id, r.submission_id, r.age, r.valid_to, r.changed) for r in got] == [
        (1, 2, 41.0, MONTHS[1], []), (1, 3, 42.0, None, ["age", "bmi"]), (2, 4, 40.0, None, []),
    ]
