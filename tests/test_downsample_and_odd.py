"""Downsampling rules, and whole jobs over the odd-rows copy of the tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest

H = 3_600_000_000


SERIES = "batch_id long, time_utc timestamp, sg decimal(18,13), temp decimal(18,13), target decimal(18,13)"


def number(x):
    return None if x is None else Decimal(x)


def _kept(points):
    """Times kept by a plain walk over one series of (micros, sg, temp, target)."""
    points = [(t, *map(number, rest)) for t, *rest in points]
    kept = []
    for i, (t, sg, temp, target) in enumerate(points):
        def moved(a, b, delta):
            return a is not None and b is not None and abs(a - b) >= Decimal(delta)
        if (not kept or t >= points[-1][0] - 6 * H or target != points[i - 1][3] or t - kept[-1][0] >= 3 * H
                or moved(sg, kept[-1][1], "0.001") or moved(temp, kept[-1][2], "0.2")):
            kept.append((t, sg, temp))
    return [t for t, *_ in kept]


def test_slow_drift_is_kept_only_by_the_heartbeat_and_spikes_are_kept():
    step = H // 2
    drift = [(i * step, f"1.0500{i % 10}", "20.00", "18") for i in range(30)]
    spike = list(drift)
    spike[5] = (5 * step, "1.0713", "25.38", "18")
    kept = _kept(drift)
    assert kept[0] == 0 and kept[-1] == 29 * step
    assert 6 * step in kept and 5 * step not in kept          # heartbeat after 3 h
    assert 5 * step in _kept(spike) and 6 * step in _kept(spike)  # spike and the return from it


def test_target_changes_and_tail_are_always_kept():
    step = H
    pts = [(i * step, "1.0500", "20.00", "18" if i < 4 else None) for i in range(20)]
    kept = _kept(pts)
    assert 4 * step in kept                                   # 18 -> NULL is a change
    assert all(m in kept for m in range(13 * step, 20 * step, step))  # last six hours


ODD_JOBS = ["ingest_pill_readings", "sync_devices", "sync_recipes", "sync_yeasts", "phase_timeline",
            "error_rows", "parse_model_verdicts", "start_batches", "stable_gap", "fallback_gap"]
KEYS = {"ingest_pill_readings": ["device_id", "time_utc"], "sync_devices": ["device_id"],
        "sync_recipes": ["recipe_id"], "sync_yeasts": ["yeast_id"], "phase_timeline": ["batch_id", "from_at", "phase"],
        "error_rows": ["failure_id"], "parse_model_verdicts": ["response_id"], "start_batches": ["command_id"],
        "stable_gap": ["batch_id", "cutoff"], "fallback_gap": ["batch_id", "cutoff"]}


@pytest.mark.parametrize("name", ODD_JOBS)
def test_jobs_on_odd_rows_have_unique_keys(spark, odd_root, name):
    from fermata.plans import batch_jobs, command_jobs, fleet_jobs, snapshot_jobs, verdict_jobs
    modules = (fleet_jobs, batch_jobs, command_jobs, verdict_jobs, snapshot_jobs)
    job = next(getattr(m, name) for m in modules if hasattr(m, name))
    df = job(spark, odd_root)
    total = df.count()
    assert df.select(*KEYS[name]).distinct().count() == total
