from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest

from forumpulse import schemas
from forumpulse.operators.words import StopWords
from forumpulse.session import build_session
from forumpulse.store.catalog import Store
from forumpulse.store.files import StoragePath
from tests.odd_tables import LEXICON, STOP_WORDS, generate_edge_case_tables
from tests.support import Stopped, create_df, write_inputs

_TEST_FUTURES: dict[pytest.Function, Future] = {}


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request):
    """Run a module's ``side_by_side`` tests in a thread pool, because one small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if item.module is request.module and item.get_closest_marker(
                "side_by_side"
            ):
                params = item.callspec.params if hasattr(item, "callspec") else {}
                arg_names = inspect.signature(item.function).parameters
                if (
                    "sample_dir" in item.fixturenames
                    and "TEST_DATA_DIR" not in os.environ
                ):
                    continue
                args = [
                    params[name] if name in params else request.getfixturevalue(name)
                    for name in arg_names
                ]
                _TEST_FUTURES[item] = pool.submit(item.function, *args)
        yield
        pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test that is already running in a thread, instead of calling it again."""
    if pyfuncitem not in _TEST_FUTURES:
        return None
    _TEST_FUTURES.pop(pyfuncitem).result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # The jobs are too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def new_folder(tmp_path_factory):
    """Return a thread-safe factory for unique temporary paths."""
    base_dir = tmp_path_factory.mktemp("folders")
    return lambda: base_dir / uuid4().hex


@pytest.fixture(scope="session")
def new_store(spark, new_folder):
    """Return a factory for stores that use one-day time slices, as the largest tables do."""
    return lambda seed=None: Store(spark, str(new_folder()), seed, slice_days=1)


@pytest.fixture(scope="session")
def stop_before():
    """Yield a function that makes the next job writing to a directory fail just before committing its output."""
    failure_prefixes = set()
    original_rename = StoragePath._rename_to

    def rename_or_fail(staging_path: StoragePath, target: StoragePath) -> None:
        for prefix in list(failure_prefixes):
            if target.path.startswith(prefix):
                failure_prefixes.discard(prefix)
                raise Stopped(target.path)
        original_rename(staging_path, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "_rename_to", rename_or_fail)
        yield lambda folder: failure_prefixes.add(folder.path)


@pytest.fixture(scope="session")
def lexicon(spark):
    return create_df(spark, schemas.LEXICON, LEXICON)


@pytest.fixture(scope="session")
def stop_words(spark) -> StopWords:
    return StopWords(create_df(spark, "word string", STOP_WORDS))
