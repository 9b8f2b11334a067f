"""Loading products as of an earlier price-list extract."""

import os

from stockmart.plans.jobs import load_products


def test_products_of_the_first_extract(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    listed = spark.read.parquet(f"{root}/price_list.parquet").select("extract_date", "brand").distinct().collect()
    for day in ("2017-01-01", None):
        wanted = day or str(max(r.extract_date for r in listed))
        found = [r.product_id for r in load_products(spark, root, day).collect()]
        assert found == sorted(r.brand for r in listed if str(r.extract_date) == wanted)
