"""What a worker keeps from one task to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def kept(make: Callable, *args) -> Any:
    """``make(*args)``, made once and kept until another such value is asked for.

    A worker goes through all stages of a job and keeps what it has made for
    them.  Values that take much memory would add up, so it has one at a time.
    """
    key = (make, args)
    if key not in _kept:
        # Gone before the new one takes its room.
        let_go()
        _kept[key] = make(*args)
    return _kept[key]


def let_go() -> None:
    """Give up the value that is kept, before work that needs none of it."""
    if _kept:
        _kept.clear()
        give_back()


def give_back() -> None:
    """Return freed memory to the system.  A worker outlives its tasks, and what
    it no longer uses would be missing elsewhere on the machine."""
    pa.default_memory_pool().release_unused()
    # Only glibc holds freed memory back, and only there is this function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
