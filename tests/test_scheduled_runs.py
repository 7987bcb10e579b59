"""The recurring job: stored counts, alerts as of each run, replays and runs in several calls."""

import os

import pytest

from fermata.operators.health import silent_sensors
from fermata.plans.scheduled_runs import replay_scheduled_runs


@pytest.fixture(scope="module")
def replayed(spark, sf0001, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("replay") / "store")
    return store, replay_scheduled_runs(spark, sf0001, store).orderBy("run_at").collect()


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_second_replay_changes_nothing(spark, sf0001, replayed):
    store, runs = replayed
    before = files(store)
    assert replay_scheduled_runs(spark, sf0001, store).orderBy("run_at").collect() == runs
    assert files(store) == before
