"""One market's page: its quote and depth curve at one offset, from the stored tables.

A dashboard asks for one market at a time. ``register_market_page`` offers
that as a table function in SQL:

    SELECT * FROM market_page('EZE-USD', 25)

It reads the ``quotes`` and ``order_book`` tables that ``build_models`` stored,
and of the book only the folder of the market asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.prices import SIZE_DECIMAL
from ladderflow.plans import jobs
from ladderflow.sources.tables import database_name, read_input

# The band and its order are those of ``depth_curve``, the sums those of ``sum_of_sizes``.
MARKET_PAGE = """
CREATE OR REPLACE TEMPORARY FUNCTION market_page(wanted STRING, bps INT)
RETURNS TABLE (
    product_id STRING, bps_offset INT, nbb_price DOUBLE, nbb_size DOUBLE, nbo_price DOUBLE, nbo_size DOUBLE,
    nbbo_midpoint DOUBLE, nbbo_spread DOUBLE, side STRING, level_rank INT, price DOUBLE, size DOUBLE, cumulative_size DOUBLE
)
RETURN
    WITH quote AS (SELECT * FROM {database}.quotes WHERE product_id = wanted),
    band AS (
        SELECT b.product_id, b.side, b.price, b.size, b.message_key, coalesce(try_cast(b.size AS {decimal}), 0) AS exact
        FROM {database}.order_book b JOIN quote q ON b.product_id = q.product_id
        WHERE b.market <=> nullif(wanted, '') AND (
            b.side = 'buy' AND b.price >= q.nbb_price * (CAST(10000 - bps AS DOUBLE) / 10000D) AND b.price < q.nbb_price
            OR b.side = 'sell' AND b.price > q.nbo_price AND b.price <= q.nbb_price * (CAST(10000 + bps AS DOUBLE) / 10000D))
    ),
    curve AS (
        SELECT product_id, side, price, size, row_number() OVER best_first AS level_rank,
            CAST(sum(exact) OVER so_far AS DOUBLE) + sum(size - CAST(exact AS DOUBLE)) OVER so_far AS cumulative_size
        FROM band
        WINDOW best_first AS (PARTITION BY side ORDER BY CASE side WHEN 'buy' THEN -price ELSE price END, message_key NULLS LAST),
            so_far AS (PARTITION BY side ORDER BY CASE side WHEN 'buy' THEN -price ELSE price END, message_key NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    )
    SELECT q.product_id, bps, q.nbb_price, q.nbb_size, q.nbo_price, q.nbo_size, q.nbbo_midpoint, q.nbbo_spread,
        c.side, c.level_rank, c.price, c.size, c.cumulative_size
    FROM quote q LEFT JOIN curve c ON c.product_id = q.product_id
"""


def register_market_page(spark: SparkSession, database: str) -> None:
    """Offer ``market_page(market, bps)`` in this session's SQL, over the tables stored in ``database``."""
    spark.sql(MARKET_PAGE.format(database=database, decimal=SIZE_DECIMAL))


def most_requested_market(spark: SparkSession, data_dir: str) -> str | None:
    """The listed market that most view requests name exactly; ties go to the smallest id."""
    requests = read_input(spark, data_dir, "view_requests").groupBy("product_id").count()
    listed = requests.join(read_input(spark, data_dir, "markets").select("product_id"), "product_id", "left_semi")
    first = listed.orderBy(F.desc("count"), "product_id").first()
    return first and first.product_id


def market_page(spark: SparkSession, data_dir: str, product_id: str | None = None, bps: int = 10) -> DataFrame:
    """Quote and depth curve of one market, by default the most requested one, after a fresh build of the models."""
    jobs.build_models(spark, data_dir)
    register_market_page(spark, database_name(data_dir))
    wanted = most_requested_market(spark, data_dir) if product_id is None else product_id
    return spark.sql("SELECT * FROM market_page(:market, :bps)", args={"market": wanted, "bps": bps})
