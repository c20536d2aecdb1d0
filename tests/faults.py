"""Fault injection helpers for crashing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from sluice.storage import Location


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job crash."""


def crash_after_renames(max_renames: int, job: Callable[[], object]) -> bool:
    """Run ``job``, failing every rename after the first ``max_renames``. Return whether it crashed."""
    original_move_to = Location.move_to
    rename_counter = count()

    def move_or_crash(source: Location, target: Location) -> None:
        if next(rename_counter) >= max_renames:
            raise SimulatedCrash(source.path)
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash):
        try:
            job()
        except SimulatedCrash:
            return True
    return False
