"""Signal handling for graceful shutdown of long-running jobs."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def deferred_interrupt() -> Iterator[Callable[[], bool]]:
    """Defer SIGINT and SIGTERM until the block exits, then raise ``KeyboardInterrupt``.

    Yields a function that returns whether a stop was requested. A second signal is not deferred.
    With PySpark's default handling, an interrupt would break the in-flight JVM call.
    """
    received_signals: list[int] = []
    previous_handlers = {}

    def restore_handlers() -> None:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler or signal.SIG_DFL)

    def defer_signal(signum: int, _frame: object) -> None:
        received_signals.append(signum)
        restore_handlers()
        log.info("Stopping at the next safe point")

    # Signal handlers only run in the main thread.
    if threading.current_thread() is threading.main_thread():
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handlers[signum] = signal.signal(signum, defer_signal)
    try:
        yield lambda: bool(received_signals)
    finally:
        restore_handlers()
    if received_signals:
        raise KeyboardInterrupt
