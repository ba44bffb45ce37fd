from collections.abc import Iterator

import pandas as pd
import pytest

from tests.support import get_physical_plan
from tractwise.llm import scratch
from tractwise.settings import HOT_KEY_ROWS


@pytest.fixture(scope="session")
def corpus_dir(city) -> str:
    """Path to the sample dataset with 1,000 documents."""
    return city


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every scratch table written during the test."""
    plans, original_write = [], scratch._written

    def record_and_write(df, folder):
        plans.append(get_physical_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_written", record_and_write)
    return plans


@pytest.fixture
def without_python(stored_plans) -> Iterator[None]:
    """Fail if a scratch table's plan runs Python on executors or has a cross/nested-loop join."""
    yield
    assert stored_plans
    for node in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in stored_plans), node


@pytest.fixture
def hot_keys(configure, stored_plans) -> Iterator[None]:
    """Treat keys with more than ten rows as hot, and fail the test if no plan uses salting."""
    configure(HOT_KEY_ROWS.key, 10)
    yield
    assert any("_salt" in plan for plan in stored_plans)
