"""Per-task concurrency and retry handling for model calls."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from askframe.functions.status import format_error


class FatalModelError(Exception):
    """An error affecting every call, such as an invalid endpoint or token. Unlike other errors, it fails the job."""


class CallRejectedError(Exception):
    """A non-retryable error raised when the model rejects an input."""


class RateLimitError(Exception):
    """The call was rate limited, with a requested retry delay of `seconds`."""

    def __init__(self, message: str, seconds: float = 0.0):
        super().__init__(message)
        self.seconds = seconds


class CallResult(NamedTuple):
    """A call's return value, or its last error message and whether the input was rejected."""

    value: Any
    error: str | None = None
    rejected: bool = False


@dataclass(frozen=True)
class CallPolicy:
    """Limits each task to `calls_per_task` concurrent calls and each call to `attempts` total attempts."""

    attempts: int = 3
    first_pause_seconds: float = 1.0
    longest_pause_seconds: float = 60.0
    calls_per_task: int = 1

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.calls_per_task < 1:
            raise ValueError("attempts and calls_per_task must be at least 1")

    def call_each(
        self, function: Callable[[Any], Any], arguments: Sequence[Any]
    ) -> list[CallResult]:
        """Call `function` on each argument with retries, and return the results in input order."""
        call = partial(self._call, function)
        if self.calls_per_task == 1:
            return [call(argument) for argument in arguments]
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            return list(pool.map(call, arguments))

    def _call(
        self, function: Callable[[Any], Any], argument: Any, attempt: int = 1
    ) -> CallResult:
        try:
            return CallResult(function(argument))
        except FatalModelError:
            raise
        except CallRejectedError as error:
            return CallResult(None, format_error(error), rejected=True)
        except Exception as error:
            if attempt == self.attempts:
                return CallResult(None, format_error(error))
            retry_after = error.seconds if isinstance(error, RateLimitError) else 0.0
        # Use exponential backoff with jitter so tasks that fail together do not retry at the same time.
        backoff = (
            self.first_pause_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.0)
        )
        time.sleep(min(max(backoff, retry_after), self.longest_pause_seconds))
        return self._call(function, argument, attempt + 1)
