import pytest

from lakeloom.llm.pii.detection import train_detector
from lakeloom.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpus import CLASHING_NAMES


@pytest.fixture(scope="session")
def documents(frame):
    """Return a DataFrame factory for (doc_id, text) pairs, adding columns that collide with operator internals."""
    extra_ddl = "".join(f", `{name}` string" for name in CLASHING_NAMES)
    return lambda rows: frame(
        f"doc_id long, text string{extra_ddl}",
        *((*row, *CLASHING_NAMES) for row in rows),
    )


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))
