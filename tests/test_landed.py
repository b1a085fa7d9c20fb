"""The published reports as one set: stopped switches, and landed files applied and withdrawn in any order."""

import pytest

from ledgerline.operators import activation, quality
from ledgerline.plans import landed, reports, tables
from ledgerline.sources import datasets
from ledgerline.sources.events import parse_event_lines


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return tables.log(spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return tables.arrivals(spark, str(data_dir / "sf0.001")).cache()


def check_changes(changes, before, after):
    for row in changes.collect():
        old, new = before[row.dataset], after[row.dataset]
        if row.dataset == "account-activation":
            assert tuple(row)[1:] == (1, 1, 1, 1)
        else:
            assert tuple(row)[1:] == (old.total(), new.total(), (new - old).total(), (old - new).total())


def test_a_switch_stopped_at_any_step_leaves_one_whole_set(spark, scratch, monkeypatch):
    write = lambda value, path: spark.range(value, value + 1).write.parquet(path)
    value = lambda root, name: datasets.finish_switch(spark, root) or spark.read.parquet(f"{root}/{name}").first()[0]
    real, outcomes = datasets.move, set()
    for steps in range(9):
        root = f"{scratch}/{steps}"
        for name in ("one", "two", "gone"):
            write(1, f"{root}/{name}")
        for name in ("one", "two", "three"):
            write(2, f"{root}/_new/{name}")
        left = iter(range(steps))

        def stopping(*args):
            if next(left, None) is None:
                raise InterruptedError
            real(*args)

        monkeypatch.setattr(datasets, "move", stopping)
        moves = [(f"{root}/_new/{name}", name) for name in ("one", "two", "three")] + [(None, "gone")]
        try:
            datasets.switch(spark, root, moves)
        except InterruptedError:
            pass
        monkeypatch.setattr(datasets, "move", real)
        found = [value(root, name) for name in ("one", "two")]
        there = [datasets.exists(spark, f"{root}/{name}") for name in ("three", "gone")]
        assert (found, there) in (([1, 1], [False, True]), ([2, 2], [True, False]))
        outcomes.add(found[0])
        datasets.switch(spark, root, [])
        assert [value(root, name) for name in ("one", "two")] == found
    assert outcomes == {1, 2}
