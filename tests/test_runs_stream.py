import datetime
import random
import shutil

import pytest

from retainly.sources.io import write_parquet
from retainly.streaming.runs_stream import agent_usage, daily_activity, merged_runs

SCHEMA = "run_id string, agent_id string, run_started_at timestamp_ntz, customer_billed_cost string"
MAY = datetime.datetime(2025, 5, 1)


@pytest.fixture
def run_rows():
    """Runs made up for the test, in arrival order: late ones, copies in later files, missing agents and starts."""
    dice = random.Random(4)
    rows = []
    for i in range(120):
        start = None if i % 17 == 0 else MAY + datetime.timedelta(days=i / 8 - (9 if i % 11 == 0 else 0), hours=3)
        rows.append((f"r{i}", None if i % 13 == 0 else f"a{i % 5}", start, dice.choice(["1.25", " 2 ", "\\N", None, "x", "0.10"])))
        if i % 6 == 0:
            rows.append(rows[dice.randrange(len(rows))])
    return rows


def arrive(spark, feed, tmp_path, rows, number):
    """One more file in the feed."""
    made = tmp_path / f"made-{number}"
    write_parquet(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(made))
    feed.mkdir(exist_ok=True)
    shutil.copy(next(made.glob("*.parquet")), feed / f"{number:03}.parquet")


JOBS = {
    "runs": lambda spark, feed, state, agents: merged_runs(spark, feed, state),
    "usage": lambda spark, feed, state, agents: agent_usage(spark, feed, state, agents),
    "activity": lambda spark, feed, state, agents: daily_activity(spark, feed, state),
}


@pytest.mark.parametrize("name", JOBS)
def test_stopping_between_files_gives_the_table_of_one_run(spark, tmp_path, run_rows, name):
    agents = spark.createDataFrame([(f"a{i}", MAY) for i in range(6)], "agent_id string, agent_created_at timestamp_ntz")
    job, feed = JOBS[name], tmp_path / "feed"
    for number, cut in enumerate((0, 50, 55, 100)):
        arrive(spark, feed, tmp_path, run_rows[cut : (50, 55, 100, None)[number]], number)
        resumed = job(spark, str(feed), str(tmp_path / "state"), agents)
        whole = job(spark, str(feed), str(tmp_path / f"anew-{number}"), agents)
        assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))
    again = job(spark, str(feed), str(tmp_path / "state"), agents)  # nothing new has arrived
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_daily_activity_counts_each_run_once(spark, tmp_path, run_rows):
    feed = tmp_path / "feed"
    for number in range(3):
        arrive(spark, feed, tmp_path, run_rows[number::3], number)
    expected = {}
    for run, agent, start, cost in set(run_rows):
        if agent and start:
            runs, total = expected.get((agent, start.date()), (0, None))
            value = {"1.25": 1.25, " 2 ": 2.0, "0.10": 0.1}.get(cost)
            expected[agent, start.date()] = (runs + 1, total if value is None else (total or 0) + value)
    found = {(row.agent_id, row.activity_date): (row.runs, row.billed_cost) for row in daily_activity(spark, str(feed), str(tmp_path / "state")).collect()}
    assert found.keys() == expected.keys()
    for key, (runs, cost) in found.items():
        assert runs == expected[key][0] and (cost is None if expected[key][1] is None else float(cost) == pytest.approx(expected[key][1]))


def test_a_replayed_batch_replaces_its_first_attempt(spark, tmp_path, run_rows):
    feed, state = tmp_path / "feed", tmp_path / "state"
    for number in range(2):
        arrive(spark, feed, tmp_path, run_rows[60 * number : 60 * number + 60], number)
    whole = sorted(map(str, daily_activity(spark, str(feed), str(state)).collect()))
    for name in ("1", ".1.crc"):  # as if the job had ended after writing the second batch, before noting its progress
        (state / "progress" / "commits" / name).unlink()
    assert sorted(map(str, daily_activity(spark, str(feed), str(state)).collect())) == whole
