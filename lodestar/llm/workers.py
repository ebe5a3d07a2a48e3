"""State that Python workers keep between tasks."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable


def kept_by_worker(key: tuple, make: Callable[[], object]) -> object:
    """Return the worker's object for ``key``, made at its first use.

    Spark reuses a Python worker for many tasks, but unpickles the task's
    functions, and with them their module's globals, each time. A module of
    the interpreter itself outlives that, so models load once a worker.
    """
    store = sys.modules.setdefault("lodestar_kept_by_worker", types.ModuleType("lodestar_kept_by_worker")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
