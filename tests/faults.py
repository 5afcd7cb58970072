"""Fault injection helpers for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from waypost.sources.folders import Folder


@contextmanager
def crash_after_each_move(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate a crash after each write is committed but before the writer sees it succeed."""
    original_move_to = Folder.move_to

    def move_and_crash(source: Folder, target: Folder) -> None:
        original_move_to(source, target)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_to", move_and_crash)
        yield
