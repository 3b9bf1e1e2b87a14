"""Every job with a reference SQL statement matches DuckDB over the same tables.

Runs at sf0.01 and on the ``odd`` copy of the tables (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from wayfarer import queries
from wayfarer.reference_sql import available

STATEMENTS = available()
SCALES = ["sf0.01", "odd"]
_CONNECTIONS = {}


def connection(root):
    if root not in _CONNECTIONS:
        _CONNECTIONS[root] = duck(root)
    return _CONNECTIONS[root]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_root, scale, name):
    root = os.path.join(data_root, scale)
    job = getattr(queries, name)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(connection(root), STATEMENTS[name]), name)
