"""Run parametrized test cases concurrently, since a small Spark job uses only one core."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[str, Future]:
    """Run `run_case(name)` for each selected test that uses the requesting fixture.

    Return futures keyed by case name, so each test fails independently when it calls `result()`.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    case_names = {item.callspec.params["name"] for item in test_items}
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in sorted(case_names)}
