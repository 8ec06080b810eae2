"""Sample corpus fixtures and a serialization check for all code sent to executors."""

import inspect
import io

import pytest
from pyspark import cloudpickle


class _StrictPickler(cloudpickle.Pickler):
    def reducer_override(self, obj):
        reduced = super().reducer_override(obj)
        by_reference = reduced is NotImplemented and (
            inspect.isclass(obj) or inspect.isfunction(obj)
        )
        assert not (
            by_reference and obj.__module__.startswith("cardflow")
        ), f"{obj} does not travel with the task"
        return reduced


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail if cardflow code is pickled by reference: local executors can import it, but a cluster may not have it."""

    def strict_dumps(obj, protocol=None):
        buffer = io.BytesIO()
        _StrictPickler(buffer, protocol).dump(obj)
        return buffer.getvalue()

    monkeypatch.setattr(cloudpickle, "dumps", strict_dumps)


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(data_root):
    return str(data_root / "sf0.1")
