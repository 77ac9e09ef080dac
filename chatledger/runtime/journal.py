"""A journal of completed steps, so that an interrupted run resumes instead of starting over."""

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from chatledger.runtime.folders import Folder

log = logging.getLogger(__name__)


class RunStopped(RuntimeError):
    """Raised once the run has completed its ``stop_after`` step."""


class Attempt(NamedTuple):
    """The recorded state of one attempt at a named run."""

    number: int
    name: str
    steps_done: list[str]
    finished: bool


def list_attempts(spark: SparkSession, path: str) -> Iterator[Attempt]:
    """Yield the attempts recorded under ``path``, latest first."""
    for attempt_dir in reversed(Folder(spark, path).names()):
        number, _, name = attempt_dir.partition("-")
        markers = Folder(spark, f"{path}/{attempt_dir}").names()
        steps_done = [
            marker.removesuffix(".done")
            for marker in markers
            if marker.endswith(".done")
        ]
        yield Attempt(int(number), name, steps_done, "finished" in markers)


class Journal:
    """Tracks one attempt at a named run, with a marker file for each completed step.

    The latest attempt under ``path`` is resumed if it has the same name, is incomplete and is
    accepted by ``resume`` (a boolean, or a predicate on its completed steps). Otherwise a new
    attempt starts, since another run may have overwritten the output of the earlier steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        stop_after: str | None = None,
        resume: bool | Callable[[list[str]], bool] = True,
    ):
        latest = next(list_attempts(spark, path), Attempt(0, "", [], True))
        is_resumable = latest.name == name and not latest.finished
        should_resume = is_resumable and (
            resume(latest.steps_done) if callable(resume) else resume
        )
        self.number = latest.number if should_resume else latest.number + 1
        self._folder = Folder(spark, f"{path}/{self.number:08}-{name}")
        self._folder.mark("started")
        self._stop_after = stop_after
        self._stopped = False

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action``, which must be idempotent, unless this attempt already completed it."""
        self._raise_if_stopped()
        if self.has_done(name):
            log.info("skipping %s, which finished before the restart", name)
        else:
            action()
            self.note(name)
            log.info("finished %s", name)
        if name == self._stop_after:
            self._stopped = True
        self._raise_if_stopped()

    def note(self, name: str) -> None:
        """Mark a step as completed."""
        self._folder.mark(f"{name}.done")

    def has_done(self, name: str) -> bool:
        """Return whether this attempt has completed the given step."""
        return self._folder.has(f"{name}.done")

    def finish(self) -> None:
        """Mark the attempt as finished, so the next run with this name starts a new one."""
        self._folder.mark("finished")

    def _raise_if_stopped(self) -> None:
        if self._stopped:
            raise RunStopped(f"stopped after {self._stop_after}")
