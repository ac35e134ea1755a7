"""Declared schemas of the raw tables and readers that apply them.

Every reader passes an explicit schema, so no job depends on inference and a
file whose types drift fails loudly at the scan instead of deep in a plan.
Parquet column pruning and filter pushdown apply as usual: jobs select only
the columns they use and Catalyst pushes their filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # clickstream
    "page_events": _schema(("visit_id", _S), ("cookie_id", _S), ("page_id", _I),
                           ("event_type", _I), ("sequence_number", _I), ("event_time", _TS)),
    "visitors": _schema(("user_id", _L), ("cookie_id", _S), ("start_date", _TS)),
    "page_catalog": _schema(("page_id", _I), ("page_name", _S), ("product_category", _S),
                            ("product_id", _I)),
    "campaigns": _schema(("campaign_id", _L), ("products", _S), ("campaign_name", _S),
                         ("start_date", _TS), ("end_date", _TS)),
    # delivery
    "pizza_lines": _schema(("order_id", _L), ("customer_id", _L), ("pizza_id", _I),
                           ("exclusions", _S), ("extras", _S), ("order_time", _TS)),
    "courier_trips": _schema(("order_id", _L), ("runner_id", _I), ("pickup_time", _S),
                             ("distance", _S), ("duration", _S), ("cancellation", _S)),
    "pizza_recipes": _schema(("pizza_id", _I), ("pizza_name", _S), ("toppings", _S)),
    # subscriptions
    "plan_changes": _schema(("customer_id", _L), ("plan_id", _I), ("start_date", _DATE)),
    # weekly sales
    "weekly_raw": _schema(("week_date", _S), ("region", _S), ("platform", _S), ("segment", _S),
                          ("customer_type", _S), ("transactions", _I), ("sales", _I)),
    # retail baskets
    "basket_lines": _schema(("txn_id", _S), ("prod_id", _S), ("qty", _I), ("price", _I),
                            ("discount", _I), ("member", _B), ("start_txn_time", _TS)),
    "product_catalog": _schema(("product_id", _S), ("product_name", _S), ("segment_name", _S),
                               ("category_name", _S), ("price", _I)),
    # interest metrics
    "interest_raw": _schema(("_month", _S), ("_year", _S), ("month_year", _S),
                            ("interest_id", _S), ("composition", _D), ("index_value", _D),
                            ("ranking", _I), ("percentile_ranking", _D)),
    "interest_map": _schema(("id", _L), ("interest_name", _S), ("interest_summary", _S),
                            ("created_at", _TS), ("last_modified", _TS)),
    # banking
    "bank_regions": _schema(("region_id", _L), ("region_name", _S)),
    "bank_allocations": _schema(("customer_id", _L), ("region_id", _L), ("node_id", _L),
                                ("start_date", _DATE)),
    "bank_transactions": _schema(("customer_id", _L), ("txn_date", _DATE), ("txn_type", _S),
                                 ("txn_amount", _I)),
    # general star schema, used for stand-in loyalty and banking data
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                      ("o_totalprice", _D), ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L),
                        ("l_linenumber", _I), ("l_quantity", _D), ("l_extendedprice", _D),
                        ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S),
                        ("l_linestatus", _S), ("l_shipdate", _TS)),
    "part": _schema(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
                    ("p_size", _I), ("p_retailprice", _D)),
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I),
                        ("c_acctbal", _D), ("c_mktsegment", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
}


def table_file(base_dir: str, name: str) -> str:
    """Location of a raw table below ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_file(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables at once, in the order named."""
    return [read_table(spark, base_dir, n) for n in names]
