"""Root causes, impact and decomposition recover what was planted in regular traffic."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedgauge.models.decomposition import COMPONENTS, decompose_metrics
from feedgauge.models.impact import estimate_incident_impact
from feedgauge.operators import causes
from feedgauge.operators.changes import compute_ctr_significance
from feedgauge.operators.incidents import compute_detection_delays
from feedgauge.plans import alerts, alerts_sql, predictions
from feedgauge.sources.schemas import FEED, INCIDENTS, MESSAGES, USERS
from tests.tables import QUARTER_HOUR, assert_same_rows, at, make_df, run_sql

START = at("2025-03-03")
HOUR = timedelta(hours=1)


def test_the_search_finds_the_slices_that_went_dark(spark):
    people = [
        {
            "user_id": n,
            "os": ("ios", None)[n % 2],
            "country": "ABCDE"[n % 5],
            "acquired_via": "xyz"[n % 3],
        }
        for n in range(1500)
    ]
    outages = {
        10: lambda person: person["os"] is None,
        30: lambda person: person["country"] == "B" and person["acquired_via"] == "z",
        50: lambda person: person["country"] in "AD",
        70: lambda person: person["user_id"] >= 750,
    }
    rows = [
        {
            **person,
            "action": action,
            "app_version": "1",
            "time": START + QUARTER_HOUR * bucket,
        }
        for bucket in range(91)
        for person in people
        if not (bucket in outages and outages[bucket](person))
        for action in (
            ["view"] if bucket == 90 and person["country"] == "E" else ["view", "like"]
        )
    ]
    found = causes.find_root_causes(
        make_df(spark, FEED, rows),
        make_df(spark, MESSAGES, []),
        make_df(spark, USERS, people),
    )

    culprits = [
        (10, "os", None, None, None, 0.0, 750.0, 1.0),
        (30, "country,acquired_via", None, "B", "z", 0.0, 100.0, 1.0),
        (50, "country", None, "A", None, 0.0, 300.0, 0.5),
        (50, "country", None, "D", None, 0.0, 300.0, 0.5),
        (70, causes.ALL_VALUES, None, None, None, 750.0, 1500.0, 1.0),
    ]
    no_likes = (90, "country", None, "E", None, 0.0, 300.0, 1.0)
    expected = [
        (metric, *row) for metric in ("dau", "views", "likes") for row in culprits
    ]
    expected += [("likes", *no_likes), ("ctr", *no_likes)]
    assert_same_rows(
        found.select(
            "metric",
            "ts",
            "dimensions",
            "os",
            "country",
            "acquired_via",
            "actual",
            "expected",
            "explained",
        ),
        [
            (metric, START + QUARTER_HOUR * bucket, *rest)
            for metric, bucket, *rest in expected
        ],
    )


def test_one_explanation_mixes_dimensions_and_counts_their_overlap_once(spark):
    people = [
        {"user_id": n, "app_version": "123456"[n % 6], "country": "ABCDEF"[n // 6 % 6]}
        for n in range(1800)
    ]
    rows = [
        {**person, "action": "view", "time": START + QUARTER_HOUR * bucket}
        for bucket in range(9)
        for person in people
        if bucket < 8 or (person["app_version"] != "1" and person["country"] != "A")
    ]
    found = causes.find_root_causes(
        make_df(spark, FEED, rows),
        make_df(spark, MESSAGES, []),
        make_df(spark, USERS, people),
    )
    assert_same_rows(
        found.where("metric = 'views'").select(
            "place", "dimensions", "app_version", "country", "explained"
        ),
        [
            (1, "app_version", "1", None, round(6 / 11, 9)),
            (2, "country", None, "A", round(5 / 11, 9)),
        ],
    )


def test_every_alert_in_awkward_rows_gets_one_explanation(spark, awkward_folder):
    found = (
        alerts.anomaly_root_cause_search(spark, awkward_folder)
        .where("place = 1")
        .select("metric", "ts")
    )
    every_alert = (
        f"SELECT metric, ts FROM ({alerts_sql.BUCKET_VERDICTS}) WHERE is_alert"
    )
    assert_same_rows(found, run_sql(awkward_folder, every_alert))


def test_a_real_change_in_ctr_is_told_from_the_noise_of_moody_users(spark):
    rng = np.random.default_rng(5)
    days = 61
    users = 100
    views = 20
    moods = rng.beta(0.5, 2, (days, users))
    moods[-1] = rng.beta(2, 2, users)
    rows = [
        {"user_id": user, "action": action, "time": START + timedelta(days=day)}
        for (day, user), likes in np.ndenumerate(rng.binomial(views, moods))
        for action in ["view"] * views + ["like"] * likes
    ]
    *ordinary, planted = (
        compute_ctr_significance(make_df(spark, FEED, rows)).orderBy("day").collect()
    )
    assert planted.is_significant and sum(day.is_significant for day in ordinary) <= 1
    assert np.std(
        [(day.ctr - day.previous_ctr) / day.standard_error for day in ordinary]
    ) == pytest.approx(1, abs=0.25)


DAYS = 21
OUTAGE_START = START + timedelta(days=10, hours=12)
END = START + timedelta(days=DAYS)


@pytest.fixture(scope="module")
def traffic() -> pd.DataFrame:
    """Views per bucket: a level of 30, a daily wave, busier weekends, noise, and a two-hour outage."""
    times = pd.date_range(START, END, freq=QUARTER_HOUR, inclusive="left")
    parts = pd.DataFrame(index=times)
    parts["daily"] = -12 * np.cos(2 * np.pi * (times.hour + times.minute / 60) / 24)
    parts["weekly"] = np.where(times.dayofweek >= 5, 5.0, -2.0)
    noise = np.random.default_rng(0).normal(0, 1.5, len(times))
    parts["undisturbed"] = (30 + parts.daily + parts.weekly + noise).round().astype(int)
    parts["views"] = parts.undisturbed.mask(
        (times >= OUTAGE_START) & (times < OUTAGE_START + 2 * HOUR), 0
    )
    return parts


@pytest.fixture(scope="module")
def logs(spark, traffic):
    rows = [
        {"user_id": user, "action": "view", "time": time.to_pydatetime()}
        for time, views in traffic.views.items()
        for user in range(views)
    ]
    return make_df(spark, FEED, rows), make_df(spark, MESSAGES, [])


def test_the_decomposition_recovers_both_rhythms_and_alerts_on_the_outage(
    logs, traffic
):
    parts = decompose_metrics(*logs).where("metric = 'views'").toArrow().to_pandas()
    parts = parts.set_index("ts").sort_index()
    assert parts.value.tolist() == traffic.views.tolist()
    assert (parts.trend - 30).abs().max() < 1
    assert (parts.daily - traffic.daily).abs().mean() < 0.6
    assert (parts.weekly - traffic.weekly).abs().mean() < 0.6
    assert (
        parts.index[parts.is_alert].tolist()
        == traffic.index[traffic.views == 0].tolist()
    )


def test_the_components_of_awkward_rows_add_up(spark, awkward_folder):
    parts = (
        predictions.seasonal_trend_decomposition(spark, awkward_folder)
        .toArrow()
        .to_pandas()
    )
    covered = parts[~parts.is_stray]
    stray = parts[parts.is_stray]
    days = covered.ts.dt.date.nunique()
    assert (
        covered.groupby(["country", "metric"], dropna=False).size().tolist()
        == [days * 96] * 15
    )
    assert np.allclose(
        covered[list(COMPONENTS)].sum(axis=1, skipna=False),
        covered.value,
        equal_nan=True,
    )
    assert set(stray.ts.dt.year) == {1969, 1970} and stray.trend.isna().all()
    views = run_sql(
        awkward_folder, "SELECT count(time) FROM feed_actions WHERE action = 'view'"
    )
    assert_same_rows(views, [(parts[parts.metric == "views"].value.sum(),)])


def test_the_impact_range_holds_the_true_loss(spark, logs, traffic):
    harmless = OUTAGE_START + timedelta(days=2, minutes=20)
    incidents = [
        {
            "incident_id": 1,
            "started_at": OUTAGE_START,
            "ended_at": OUTAGE_START + 2 * HOUR,
        },
        {"incident_id": 2, "started_at": harmless, "ended_at": None},
        {
            "incident_id": 3,
            "started_at": at("2020-01-01"),
            "ended_at": at("2020-01-02"),
        },
        {"incident_id": 4, "started_at": END - HOUR, "ended_at": END + 3 * HOUR},
    ]
    estimates = estimate_incident_impact(*logs, make_df(spark, INCIDENTS, incidents))
    outage, unclosed, unlogged, straddling = (
        estimates.where("metric = 'views'").orderBy("incident_id").collect()
    )

    lost = (traffic.undisturbed - traffic.views).sum()
    assert (outage.actual, outage.controls) == (0, DAYS - 2)
    assert -1.1 * lost < outage.impact_low < -lost < outage.impact_high < -0.9 * lost
    assert unclosed.end_assumed and unclosed.impact_low < 0 < unclosed.impact_high
    assert (unlogged.impact, unlogged.controls, unlogged.coverage) == (None, 0, 0)
    assert (outage.coverage, straddling.coverage, straddling.actual) == (
        1,
        0.25,
        traffic.views[-4:].sum(),
    )


def test_an_open_incident_lasts_as_long_as_its_effect(spark, logs, traffic):
    incidents = make_df(
        spark, INCIDENTS, [{"incident_id": 1, "started_at": OUTAGE_START - 1.5 * HOUR}]
    )
    outage = (
        estimate_incident_impact(*logs, incidents).where("metric = 'views'").first()
    )
    assert (outage.end_assumed, outage.ended_at) == (True, OUTAGE_START + 2 * HOUR)
    assert (
        outage.impact_low
        < (traffic.views - traffic.undisturbed).sum()
        < outage.impact_high
        < 0
    )


def test_an_open_incident_is_noticed_however_late(spark):
    verdicts = spark.sql(
        "SELECT 'views' AS metric, TIMESTAMP_NTZ '2031-01-01 01:00' AS ts, true AS is_alert"
    )
    start = at("2030-12-31 23:30")
    incidents = [
        {"incident_id": n, "started_at": start, "ended_at": end}
        for n, end in enumerate([None, start + HOUR])
    ]
    delays = compute_detection_delays(verdicts, make_df(spark, INCIDENTS, incidents))
    assert_same_rows(
        delays.select("end_assumed", "alerts", "minutes_to_detect"),
        [(True, 1, 105.0), (False, 0, None)],
    )


@pytest.mark.parametrize(
    "plan",
    [
        predictions.seasonal_trend_decomposition,
        predictions.incident_impact_estimate,
        alerts.incident_detection_delays,
    ],
    ids=lambda plan: plan.__name__,
)
def test_moving_all_inputs_by_ten_weeks_moves_the_result(
    spark, awkward_folder, tmp_path, plan
):
    def moved(table: pa.Table) -> pa.Table:
        shift = timedelta(weeks=10)
        return pa.table(
            [pc.add(c, shift) if pa.types.is_timestamp(c.type) else c for c in table],
            table.column_names,
        )

    for table in (FEED, MESSAGES, INCIDENTS):
        name = f"{table.name}.parquet"
        pq.write_table(
            moved(pq.read_table(f"{awkward_folder}/{name}")), tmp_path / name
        )
    assert_same_rows(
        plan(spark, str(tmp_path)), moved(plan(spark, awkward_folder).toArrow())
    )


def test_the_actual_figures_of_awkward_incidents_are_exact(spark, awkward_folder):
    users = """
        SELECT incident_id, count(DISTINCT user_id)
        FROM incident_labels LEFT JOIN (FROM feed_actions UNION ALL BY NAME FROM message_actions)
            ON time >= started_at AND time < ended_at
        WHERE started_at > '2025-01-01' AND ended_at > started_at GROUP BY 1"""
    estimates = predictions.incident_impact_estimate(spark, awkward_folder)
    logged = estimates.where("metric = 'users' AND coverage = 1 AND NOT end_assumed")
    assert_same_rows(
        logged.select("incident_id", "actual"), run_sql(awkward_folder, users)
    )
