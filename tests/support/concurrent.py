"""Run the cases of a slow parametrized test concurrently.

Jobs on small inputs spend most of their time in Spark planning and scheduling, so several can share
one machine. Each case still passes or fails independently.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

N_WORKERS = min(6, os.cpu_count() or 1)

Case = Callable[[SparkSession, Path, str], None]


def parametrize_concurrently(names: Iterable[str]) -> Callable[[Case], Callable]:
    """Parametrize a test over ``names``, passing each concurrent case its own session, temp directory and name."""

    def decorate(case: Case) -> Callable:
        futures: dict[str, Future] = {}

        @pytest.mark.parametrize("name", list(names))
        def test(spark: SparkSession, tmp_path_factory, request, name: str) -> None:
            if not futures:
                selected_items = [
                    item for item in request.session.items if item.function is test
                ]
                with ThreadPoolExecutor(N_WORKERS) as pool:
                    for case_name in (
                        item.callspec.params["name"] for item in selected_items
                    ):
                        folder = tmp_path_factory.mktemp(case_name)
                        futures[case_name] = pool.submit(
                            _run_case, case, spark, folder, case_name
                        )
            futures[name].result()

        test.__doc__ = case.__doc__
        return test

    return decorate


def _run_case(case: Case, spark: SparkSession, folder: Path, name: str) -> None:
    case(spark.newSession(), folder, name)
