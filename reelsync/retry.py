"""Retries with exponential backoff, to avoid overloading a recovering server."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import TypeVar

T = TypeVar("T")
logger = logging.getLogger(__name__)

# During a long outage, log only the first failure and every Nth one after it.
_LOG_EVERY_N_ATTEMPTS = 60


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff policy, configured by ``spark.reelsync.retry.*``.

    Delays are in seconds. A ``max_attempts`` of 0 retries indefinitely.
    """

    first_delay: float = 0.1
    factor: float = 2.0
    longest_delay: float = 10.0
    max_attempts: int = 0

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers starting at 1, sleeping before each retry."""
        delay = self.first_delay
        for attempt in count(1):
            yield attempt
            if attempt == self.max_attempts:
                return
            self.wait(delay)
            delay = min(delay * self.factor, self.longest_delay)

    def call(
        self, action: Callable[[], T], is_transient: Callable[[Exception], bool]
    ) -> tuple[T, int]:
        """Run ``action``, retrying transient errors, and return its result and the attempt count."""
        for attempt in self.attempts():
            try:
                return action(), attempt
            except Exception as error:
                if attempt == self.max_attempts or not is_transient(error):
                    raise
                if attempt % _LOG_EVERY_N_ATTEMPTS == 1:
                    logger.warning(
                        "Attempt %d failed and will be repeated: %s", attempt, error
                    )

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


class SimulatedBackoff(Backoff):
    """Backoff that never sleeps, for fakes whose outages last a fixed number of attempts."""

    def wait(self, seconds: float) -> None:
        logger.debug("A real outage would now be waited out for %.1f s", seconds)
