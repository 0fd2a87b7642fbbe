"""Helpers for injecting failures and inspecting the files a job wrote."""

from __future__ import annotations

from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock


class StagedFailure(Exception):
    pass


def inject_failure(target: type, method_name: str) -> AbstractContextManager:
    """Patch a method to raise ``StagedFailure`` instead of running."""
    return mock.patch.object(target, method_name, side_effect=StagedFailure)


def inject_failure_after(target: type, method_name: str) -> AbstractContextManager:
    """Patch a method to raise ``StagedFailure`` after it completes."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args: object, **kwargs: object) -> None:
        original_method(*args, **kwargs)
        raise StagedFailure

    return mock.patch.object(target, method_name, call_then_fail)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))
