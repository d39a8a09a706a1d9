"""Test that transitive dependents exactly match a brute-force pairwise search."""

import random

import pytest

from holdfast.operators import dependencies
from holdfast.operators.dependencies import find_transitive_dependents
from holdfast.session import SERIAL_ROWS
from holdfast.sources.scratch import materialize
from tests.support.running import run_selected_jobs, session_with


def generate_locks(seed, num_requests, num_keys):
    """Generate random locks, a third of them on one hot key that is rarely locked exclusively."""
    rng = random.Random(seed)
    samples = (
        (seq, rng.randrange(-num_keys // 2, num_keys))
        for seq in range(num_requests)
        for _ in range(2)
    )
    return [
        (seq, max(key, 0), rng.random() < (0.7 if key > 0 else 0.01))
        for seq, key in samples
    ]


def brute_force_reachable(locks, seeds):
    reachable = set(seeds)
    for seq, key, exclusive in sorted(locks):
        if any(
            s < seq and s in reachable and k == key and (exclusive or x)
            for s, k, x in locks
        ):
            reachable.add(seq)
    return sorted(reachable)


def found(spark, locks, seeds):
    locks_df = materialize(
        spark.createDataFrame(locks, "seq long, key long, sole boolean")
    )
    seeds_df = spark.createDataFrame([(seq,) for seq in seeds], "seq long")
    return sorted(
        row.seq for row in find_transitive_dependents(locks_df, seeds_df).collect()
    )


# Each case is (locks, seeds, maximum rows processed serially by one task).
CASES = {
    "nothing held": ([], [3, 3], 1000),
    "no seeds": ([(1, 1, True), (2, 1, True)], [], 1000),
    "shared holds commute": ([(n, 1, n == 3) for n in range(6)], [1], 1000),
    "sparse": (generate_locks(1, 600, 250), [5, 40, 300, 9999], 10_000),
    "in stretches": (generate_locks(2, 300, 60), [20, 21], 200),
}


@pytest.fixture(scope="module")
def results(request, spark):
    def run_case(name):
        locks, seeds, serial_rows = CASES[name]
        return found(session_with(spark, {SERIAL_ROWS: serial_rows}), locks, seeds)

    return run_selected_jobs(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_dependents_match_brute_force(results, name):
    assert results[name].result() == brute_force_reachable(*CASES[name][:2])


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls, original = [], dependencies._next_in_line
    monkeypatch.setattr(
        dependencies, "_next_in_line", lambda *args: calls.append(1) or original(*args)
    )
    chain = [(seq, seq + offset, True) for seq in range(2000) for offset in (0, 1)]
    assert found(spark, chain, [1000]) == list(range(1000, 2000))
    assert len(calls) <= 4
