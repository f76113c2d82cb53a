"""Fault injection helper for simulating a job crash at a chosen call."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Patch `owner.name` to raise and assert that the block fails with the injected error.

    If `after` is true, the original call completes before the error is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
