"""Fault injection: crash a job after its data is written but before the run is committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from stockwarden.sources.files import Location


@contextmanager
def crash_in_run(number: int) -> Iterator[None]:
    """Inject a crash just before run `number` commits, and assert that the block raises it."""
    original_create_json = Location.create_json

    def create_or_crash(location: Location, record: dict) -> None:
        if record["number"] == number:
            raise OSError("simulated crash")
        original_create_json(location, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Location, "create_json", create_or_crash)
        yield
