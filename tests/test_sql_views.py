"""SQL text over registered views, with named parameters, agrees with the
DataFrame jobs."""

from __future__ import annotations

from seasonflow.plans import weekly
from seasonflow.sources.tables import SCHEMAS, register_views
from tests.compare import assert_same_rows
from tests.conftest import data_dir

NET_OF_PRODUCTS = """
SELECT regionid, product, yearweek, sum(qty) AS volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY loaded_at DESC) AS version_rank
  FROM weekly_sellout WHERE yearweek RLIKE '^[0-9]{6}$') latest
WHERE version_rank = 1 AND qty IS NOT NULL AND array_contains(:products, product)
GROUP BY regionid, product, yearweek
"""


def test_views_answer_parameterised_sql(spark):
    folder = data_dir("odd")
    assert register_views(spark, folder) == list(SCHEMAS)
    got = spark.sql(NET_OF_PRODUCTS, args={"products": ["PRODUCT1", "PRODUCT2"]}).toPandas()
    want = weekly.product_in_list(spark, folder).toPandas()
    assert_same_rows(got, want)
    for name in SCHEMAS:
        spark.catalog.dropTempView(name)
    assert not [t for t in spark.catalog.listTables() if t.name in SCHEMAS]
