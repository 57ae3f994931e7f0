"""Each job with a SQL statement of its result must return exactly the statement's rows (as a multiset).

Where the statement fails (a null among the top k of some window), the job must fail too.
"""

import duckdb
import pytest

from conftest import data_dir
from helpers import duck, rows_of
from txwatch import warehouse as W
from txwatch.oracle import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, name, scale):
    warehouse = str(data_dir() / scale)
    try:
        cols, expected = duck(warehouse, ORACLES[name])
    except duckdb.Error as e:
        assert "null among the top k" in str(e)
        with pytest.raises(Exception, match="null metric ranks among the top k"):
            getattr(W, name)(spark, warehouse).collect()
        return
    df = getattr(W, name)(spark, warehouse)
    assert df.columns == cols
    assert rows_of(df) == expected
