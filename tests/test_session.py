"""Tests for running Spark jobs in parallel."""

from threading import Barrier

from starmill.session import run_in_parallel


def test_parallel_jobs_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def run_job(name):
        inherited = sc.getLocalProperty("starmill.test")
        sc.setLocalProperty("starmill.test", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("starmill.test")

    sc.setLocalProperty("starmill.test", "caller")
    assert run_in_parallel(spark, run_job, "abc") == {
        name: ("caller", name) for name in "abc"
    }
    assert sc.getLocalProperty("starmill.test") == "caller"
