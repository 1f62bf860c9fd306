import os

# Python workers import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.abspath(os.path.join(os.path.dirname(__file__), "..", "..")), os.environ.get("PYTHONPATH", "")])

import pytest

LONG = " ".join(f"word{i} of a long text" for i in range(9000))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: NULL, empty, blank, tiny, repeated, accented, very long, and near copies."""
    base = " ".join(f"alpha{i} beta{i * 7 % 31} gamma" for i in range(120))
    near = base.replace("alpha7 ", "delta ")
    return [None, "", " \n\t ", "a", "Ab cD", "ab cd", base, base, near, "é ü ñ " * 90, LONG, "aaaa " * 200, base.upper(), "intro words here " + base]


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, "x" if i % 3 else None, None if t is None else len(t), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, count int")
