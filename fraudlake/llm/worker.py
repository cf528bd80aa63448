"""What a Python worker keeps from one task to the next, and for how long.

Spark keeps idle workers for later jobs, several for each core. Word tables
that speed up one job must not fill the executor while another one runs, so
a worker drops them when no task has asked for them for a few seconds.
"""

from __future__ import annotations

import ctypes
import gc
import threading
import time
from collections.abc import Callable
from typing import Any

IDLE_SECONDS = 3

_kept: dict[Any, Any] = {}
_used = 0.0


def keep(key: Any, make: Callable[[], Any]) -> Any:
    """The tool that ``make`` builds, built once for all tasks in a row that ask for ``key``.

    Only the latest tool stays, until it has been idle for ``IDLE_SECONDS``.
    """
    global _used
    _used = time.monotonic()
    tool = _kept.get(key)
    if tool is None:
        _kept.clear()
        tool = _kept[key] = make()
        if not any(thread.name == __name__ for thread in threading.enumerate()):
            threading.Thread(target=_drop_when_idle, name=__name__, daemon=True).start()
    return tool


def _drop_when_idle() -> None:
    while time.monotonic() - _used < IDLE_SECONDS:
        time.sleep(IDLE_SECONDS / 4)
    _kept.clear()
    gc.collect()
    release()


def release() -> None:
    """Give freed memory back to the system, which the C library otherwise keeps for the process."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
