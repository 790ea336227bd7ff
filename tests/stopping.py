"""Fault injection helpers that simulate a cluster failure partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def inject_failure(
    owner: type,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Raise on the first call to ``method`` whose arguments satisfy ``when``, and assert that the block fails."""
    original = getattr(owner, method)

    def failing_method(self, *args, **kwargs):
        if not when(*args):
            return original(self, *args, **kwargs)
        if after:
            original(self, *args, **kwargs)
        raise InjectedFailure("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, failing_method)
        yield
