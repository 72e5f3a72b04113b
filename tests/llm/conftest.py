from pathlib import Path


def pytest_collection_modifyitems(items):
    """Schedule the corpus tests, which leave most cores idle, while the patent jobs run in the background.

    The first test in ``test_every_job`` starts all of its jobs; the remaining tests only wait for the results.
    """
    job_tests = [item for item in items if item.path.name == "test_every_job.py"]
    corpus_tests = [item for item in items if item.path.parent == Path(__file__).parent]
    items[:] = dict.fromkeys([*job_tests[:1], *corpus_tests, *job_tests, *items])
