"""The command-line entry point runs a named job and stores its result."""

from __future__ import annotations

import os

import pytest

from termweight.__main__ import find_job


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
