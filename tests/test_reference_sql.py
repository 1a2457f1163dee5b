import os

import pytest

from oracle import same_rows

from shelfwise.plans import queries as q
from shelfwise.plans.reference_sql import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, sf):
    folder = f"{data_dir}/{sf}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} data")
    only_spark, only_sql = same_rows(getattr(q, name)(spark, folder), folder, ORACLE_SQL[name])
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
