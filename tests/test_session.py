"""Tests for concurrent execution of job steps."""

import threading
from functools import partial

import pytest

from matinee.session import iter_concurrent_results


def test_steps_run_concurrently_and_yield_results_in_order(spark):
    second_step_done = threading.Event()
    steps = [lambda: second_step_done.wait(30), second_step_done.set, lambda: "third"]
    assert list(iter_concurrent_results(spark, steps, at_once=2)) == [
        True,
        None,
        "third",
    ]
    assert list(iter_concurrent_results(spark, [], at_once=2)) == []


def test_failure_yields_in_flight_results_and_skips_pending_steps(spark):
    started_steps, results = [], []

    def run_step(index):
        started_steps.append(index)
        if index == 1:
            raise RuntimeError("power cut")
        return index

    with pytest.raises(RuntimeError, match="power cut"):
        for result in iter_concurrent_results(
            spark, [partial(run_step, index) for index in range(6)], at_once=2
        ):
            results.append(result)
    assert (sorted(started_steps), results) == ([0, 1, 2], [0, 2])
