import os
import sys
import tempfile

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path[:0] = [os.path.dirname(HERE), HERE]


from table_folders import table_dirs


@pytest.fixture(scope="session")
def spark():
    from mirrorlake.session import build_session

    s = build_session("local[4]", "mirrorlake-tests", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mirrorlake-test-"))
    yield s
    s.stop()


@pytest.fixture(params=table_dirs(), ids=lambda p: os.path.basename(p))
def tables(request):
    return request.param


@pytest.fixture(scope="session", autouse=True)
def shared_listing_runs():
    """Reuse one listing pass and one job generation per table folder across
    tests: their results are written once and never change, and recomputing
    them for every test only repeats the same Spark jobs."""
    from mirrorlake import runs

    listing, generation = runs._listing, runs._generation
    listings, generations = {}, {}

    def cached_listing(spark, d):
        if d not in listings:
            listings[d] = listing(spark, d)
        return listings[d]

    def cached_generation(spark, d):
        if d not in generations:
            generations[d] = generation(spark, d)
        return generations[d]

    runs._listing, runs._generation = cached_listing, cached_generation
    yield
    runs._listing, runs._generation = listing, generation
