from __future__ import annotations

import random
from collections.abc import Iterator

import pytest

from tests.llm.support import NO_BROADCASTS
from tillhouse.session import configured


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    with configured(spark, NO_BROADCASTS):
        yield
