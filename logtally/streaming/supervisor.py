"""Run a job's streaming outputs together, stopping all of them if any one fails."""

import logging
import re
import threading
import time
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.times import format_duration
from logtally.session import settings
from logtally.streaming.defaults import default_settings
from logtally.streaming.outputs import Output

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
# Stay within the 30-second termination grace period that cluster managers commonly allow.
_STOP_GRACE_SECONDS = 20
_PYTHON_ERROR_LINE = re.compile(r"^[\w.]*(?:Error|Exception): .*", re.MULTILINE)

# A query copies the session config on start. Serialize starts so overrides don't leak between them.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class OutputResult:
    """Final status of an output: finished its input, failed with ``cause``, or was stopped."""

    output: str
    status: Literal["finished", "failed", "stopped"]
    cause: str | None = None
    error: Exception | None = field(default=None, repr=False, compare=False)


class OutputFailedError(RuntimeError):
    """Raised when one of a job's outputs fails, after all the others have been stopped."""

    def __init__(self, outcomes: Sequence[OutputResult]):
        self.outcomes = list(outcomes)
        failures = (result for result in outcomes if result.status == "failed")
        super().__init__(
            "\n".join(f"{result.output} failed: {result.cause}" for result in failures)
        )


def supervise(
    outputs: Sequence[Output],
    interval: timedelta | None = None,
    stop_event: threading.Event | None = None,
) -> list[OutputResult]:
    """Run until all outputs finish, one fails, ``stop_event`` is set or the user interrupts.

    With an ``interval``, trigger a micro-batch at that interval. Without one, process the available
    data and finish. Other queries in the session are neither monitored nor stopped.
    """
    stop_event = stop_event or threading.Event()
    queries: list[StreamingQuery] = []
    with ExitStack() as stack:
        try:
            for output in outputs:
                queries.append(_start_query(output, interval))
                stack.callback(queries[-1].stop)
            while True:
                stop_requested = stop_event.wait(_POLL_SECONDS)
                results = [_get_current_result(*pair) for pair in zip(outputs, queries)]
                statuses = {result.status for result in results}
                if stop_requested or "failed" in statuses or "stopped" not in statuses:
                    break
            if stop_requested:
                _stop_between_batches(queries)
        except KeyboardInterrupt:
            results = [
                OutputResult(output.name, "stopped", "interrupted")
                for output in outputs
            ]
    for result in results:
        log.log(
            logging.ERROR if result.status == "failed" else logging.INFO, "%s", result
        )
    return results


def run_outputs(
    outputs: Sequence[Output],
    interval: timedelta | None = None,
    stop_event: threading.Event | None = None,
) -> None:
    """Run the outputs with ``supervise`` and raise ``OutputFailedError`` if any fails."""
    results = supervise(outputs, interval, stop_event)
    for result in results:
        if result.status == "failed":
            raise OutputFailedError(results) from result.error


def run_available_now(output: Output) -> DataFrame:
    """Process all available data and return the output's contents."""
    run_outputs([output])
    return output.read()


def _start_query(output: Output, interval: timedelta | None) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": format_duration(interval)}
    )
    writer = (
        output.writer()
        .trigger(**trigger)
        .option("checkpointLocation", output.checkpoint)
    )
    with _start_lock:
        defaults = default_settings(output.spark, output.checkpoint)
        with settings(output.spark, defaults | output.settings):
            return writer.queryName(output.folder).start()


def _stop_between_batches(queries: Sequence[StreamingQuery]) -> None:
    """Stop queries as they go idle during the grace period. Unfinished batches rerun on restart."""
    deadline = time.monotonic() + _STOP_GRACE_SECONDS
    while time.monotonic() < deadline and any(query.isActive for query in queries):
        for query in queries:
            if not query.status["isTriggerActive"]:
                query.stop()
        time.sleep(_POLL_SECONDS)


def _get_current_result(output: Output, query: StreamingQuery) -> OutputResult:
    if query.isActive:
        return OutputResult(output.name, "stopped")
    error = query.exception()
    if error is None:
        return OutputResult(output.name, "finished")
    return OutputResult(output.name, "failed", _root_cause(str(error)), error)


def _root_cause(error_message: str) -> str:
    """Return the last error line of a Python traceback, falling back to Spark's own message."""
    python_errors = _PYTHON_ERROR_LINE.findall(error_message)
    if python_errors:
        return python_errors[-1]
    return error_message.partition("\n")[0].rpartition("terminated with exception: ")[2]
