"""Running the jobs of many parametrized tests at once; alone, each leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def precompute_for_tests(request, work):
    """Finish ``work(name)`` for each selected test that uses the fixture; return the futures."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(work, name) for name in names}
