"""Fault injection for simulating a job crash at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from nestcensus.sources.files import Storage


@contextmanager
def crash_at_marker(*parts: str, written: bool = False) -> Iterator[None]:
    """Inject and expect a crash on a write to a path that contains all of ``parts``.

    The crash happens just before the write, or just after it if ``written`` is true.
    """
    original_write = Storage.write

    def write_or_crash(storage: Storage, path: str, text: str = "") -> None:
        should_crash = all(part in path for part in parts)
        if written or not should_crash:
            original_write(storage, path, text)
        if should_crash:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "write", write_or_crash)
        with pytest.raises(Exception, match="simulated crash"):
            yield
