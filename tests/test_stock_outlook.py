import datetime as dt
from decimal import Decimal

import pytest

from caisse.jobs import sensors as jobs
from caisse.operators import stock


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 9, day, hour)


@pytest.fixture
def readings(spark):
    levels = [(1, 9, 50), (1, 12, 44), (2, 9, 40), (2, 10, 60), (3, 9, 56)]
    rows = [(1, 7, at(d, h), at(d, h), 0, i, level, 3) for i, (d, h, level) in enumerate(levels)]
    rows.append((1, 8, at(1, 9), at(1, 9), 0, 99, 5, 3))
    return spark.createDataFrame(rows, "magasin_id bigint, produit_id bigint, event_at timestamp, horodatage timestamp, "
                                       "kafka_partition int, kafka_offset bigint, niveau_stock int, capteur_id bigint")


@pytest.fixture
def sold(spark):
    return spark.createDataFrame([(1, 7, at(1, 9), 9), (1, 7, at(1, 10), 5), (1, 7, at(3, 9), 6), (2, 7, at(2, 9), 4)],
                                 "magasin_id bigint, produit_id bigint, achat_le timestamp, quantite int")


def test_reconciliation_adds_falls_and_rises_over_days(spark, readings, sold):
    produit = spark.createDataFrame([(7, Decimal("2.50"))], "produit_id bigint, prix decimal(10,2)")
    [row] = stock.stock_sales_reconciliation(readings, sold, produit).collect()
    assert tuple(row) == (1, 7, at(1, 9), at(3, 9), 5, 14, 20, 11, 3, Decimal("7.50"))


def test_depletion_at_the_recent_rate(readings, sold):
    got = {r.produit_id: r for r in stock.stock_depletion_forecast(readings, sold, days=10).collect()}
    assert got[7].units_per_day == 2.0 and got[7].days_left == 28.0
    assert got[7].empty_at == at(3, 9) + dt.timedelta(days=28)
    assert got[8].units_per_day == 0.0 and got[8].empty_at is None


@pytest.mark.parametrize("name", ["stock_depletion_forecast", "stock_sales_reconciliation"])
def test_jobs_give_one_row_per_store_and_product(spark, odd, name):
    rows = getattr(jobs, name)(spark, odd)
    assert rows.count() == rows.select("magasin_id", "produit_id").distinct().count()
