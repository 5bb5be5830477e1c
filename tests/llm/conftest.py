"""Fixture for a corpus with enough labelled data to evaluate models."""

from __future__ import annotations

from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def large_export(exports: Path) -> str:
    return str(exports / "sf0.1")
