"""Stopping a job part-way, as a lost machine would."""

from collections.abc import Callable
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gustline import Warehouse


class Stopped(Exception):
    """A stop that a test brings about."""


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Stop the job after its first write, start it again and stop it after its second, and so on.

    Returns the number of stops before the job got through.
    """
    save = Warehouse._save
    for stops in count():
        writes = count()

        def save_and_stop(*arguments, writes=writes, allowed=stops):
            if (done := next(writes)) <= allowed:
                save(*arguments)
            if done >= allowed:
                raise Stopped

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Warehouse, "_save", save_and_stop)
            try:
                job()
                return stops
            except Stopped:
                pass
            except StreamingQueryException as failure:
                if Stopped.__name__ not in str(failure):
                    raise
