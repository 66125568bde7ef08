"""Sending the package to the workers."""

from concurrent.futures import ThreadPoolExecutor
from time import sleep
from types import SimpleNamespace

from demandlens.session import ship_library


def test_threads_ship_one_archive():
    shipped = []

    def add(path):
        sleep(0.2)
        shipped.append(path)

    session = SimpleNamespace(sparkContext=SimpleNamespace(addPyFile=add))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(ship_library, [session] * 4))
    assert len(shipped) == 1
