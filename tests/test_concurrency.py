"""Tests for concurrent job execution."""

from __future__ import annotations

from threading import Barrier
from unittest.mock import Mock

import pytest

from tallyhaul.concurrency import run_concurrently


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_and_return(value: str) -> str:
        barrier.wait()
        return value

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_other_actions_still_run_when_one_fails(spark):
    other_action = Mock()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, other_action)
    other_action.assert_called_once()
